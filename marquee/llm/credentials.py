"""Finding credentials in texts, alone and as parts that belong together.

Three kinds of credential are sure enough on their own: values assigned to a name such as
``password``, cloud access ids, and long hexadecimal strings. Other strings are weak
candidates: secret keys without a name, user names and service addresses. A weak candidate is
reported only when complementary parts occur close to each other. Each part reaches over a
scope, an interval around it, and is joined with the parts that its scope overlaps: an access
identifier needs a secret, a secret needs an identifier or an address, an address needs both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
SCOPE_CHARS = 300

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.IGNORECASE | re.ASCII)
_SECRET = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(r"\b(?:https?|ftp|s3|jdbc:\w+|postgres(?:ql)?|mysql|redis|mongodb|amqp)://[^\s\"'<>]{4,}", re.ASCII)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def sure_spans(text: str) -> list[Span]:
    """Credentials that stand on their own; places are in code points, ends exclusive."""
    found = []
    if "=" in text or ":" in text:
        found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def _mixed(word: str) -> bool:
    """Whether a string looks random: it has capitals, small letters and digits."""
    return bool(re.search("[A-Z]", word) and re.search("[a-z]", word) and re.search("[0-9]", word))


def linked_spans(text: str, sure: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """Weak candidates that have complementary parts within ``scope`` characters."""
    weak = [Span(m.start(), 4, m.end()) for m in _SECRET.finditer(text) if _mixed(m[0])]
    if "://" in text:
        weak += [Span(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    if not sure and not weak:
        return []
    weak += [Span(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text)]
    role = {0: "secret", 1: "identifier", 2: "secret", 3: "identifier", 4: "secret", 5: "endpoint"}
    parts: dict[str, list[Span]] = {"secret": [], "identifier": [], "endpoint": []}
    for span in sorted([*sure, *weak]):
        parts[role[span.kind]].append(span)
    starts = {name: [span.start for span in spans] for name, spans in parts.items()}
    ends = {name: sorted(span.end for span in spans) for name, spans in parts.items()}

    def near(span: Span, name: str) -> bool:
        """Whether a part that begins before the scope ends has not ended before it begins."""
        return bisect_left(starts[name], span.end + scope) > bisect_left(ends[name], span.start - scope)

    needs = {3: lambda s: near(s, "secret"), 4: lambda s: near(s, "identifier") or near(s, "endpoint"), 5: lambda s: near(s, "secret") and near(s, "identifier")}
    taken = lambda s: any(t.start < s.end and s.start < t.end for t in sure[max(0, bisect_left(sure, (s.start,)) - 3) :][:6])
    return sorted(span for span in weak if needs[span.kind](span) and not taken(span))


def find_credentials(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, kind, end, sure) in order of start and kind. Places count
    code points and ends are exclusive. A null text has no spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("sure", pa.bool_())])
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                whole = text.as_py() or ""
                sure = sure_spans(whole)
                spans = sorted([(*span, True) for span in sure] + [(*span, False) for span in linked_spans(whole, sure, scope)])
                rows.append([{"start": a, "kind": KINDS[k], "end": b, "sure": s} for a, k, b, s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, "doc_id long, spans array<struct<start: long, kind: string, end: long, sure: boolean>>")
