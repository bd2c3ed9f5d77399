"""Column expressions on the feed's text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import LIST_DELIMITER


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: str | Column, delimiter: str = LIST_DELIMITER) -> Column:
    """Split a delimited list exactly on ``delimiter``; null stays null.

    Tokens are kept as delivered: nothing is trimmed or case-folded, a list without the
    space after its comma is one token, and empty tokens (from an empty string or a
    trailing delimiter) are kept, because ``split`` with limit -1 keeps trailing empties.
    """
    return F.split(_col(c), re.escape(delimiter), -1)


def distinct_tokens(c: str | Column, delimiter: str = LIST_DELIMITER) -> Column:
    """The distinct tokens of a list in order of first occurrence; null for a null list."""
    return F.array_distinct(split_list(c, delimiter))


def salted_sha256(c: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by the value; null stays null."""
    value = _col(c)
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), value), 256))


def null_tokens(c: str | Column, tokens: list[str]) -> Column:
    """Turn empty strings and missing-value tokens into null; keep any other text unchanged."""
    value = _col(c)
    return F.when(~value.isin(*tokens) & (value != F.lit("")), value)


def contains_ignore_case(c: str | Column, needle: str) -> Column:
    """True when the text contains ``needle``, both sides lower-cased; null text never matches."""
    return F.coalesce(F.lower(_col(c)).contains(needle.lower()), F.lit(False))
