"""Token counts of every prefix of a text.

A text's pieces are encoded once. The count at the end of each piece is the count at the end
of the piece before it plus the piece's own, so one pass fills a table that holds the exact
token count of every prefix: at the end of a piece it is read off, inside a piece only the part
that is cut off is encoded. Where a budget ends inside a piece, counts are found for every
character of the word that crosses it, so a text is cut at the last character that fits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import Encoder, chunks, encoder


_SHORT_WORD = 24


class _WordPrefixes:
    """Token counts of all prefixes of a long word under byte pair merges, in one pass.

    The last token of a prefix is the one that merges leave apart from the last token of the
    prefix before it, so each count is one more than an earlier one.
    """

    def __init__(self, tokenizer: Encoder) -> None:
        from tokenizers.models import BPE

        model = json.loads(tokenizer.tokenizer.to_str())["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        inner = BPE(self.vocabulary, [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        split = lambda of: lru_cache(1 << 16)(lambda a, b: [t.value for t in of.tokenize(a + b)])
        self.inner, self.final = split(inner), split(tokenizer.model)

    def counts(self, symbols: str, limit: int) -> list[int] | None:
        """Counts of the prefixes as whole words, up to where no longer one has at most ``limit``.

        None if the vocabulary lacks a symbol.
        """
        last, inside, whole = [""], [0], [0]
        for i in range(1, len(symbols) + 1):
            if min(inside[-self.longest :]) >= limit:
                break
            for split, end, found in ((self.final, self.end, whole), (self.inner, "", inside)):
                for start in range(i - 1, max(-1, i - 1 - self.longest), -1):
                    token, before = symbols[start:i], last[start]
                    if token + end in self.vocabulary and split(before, token) == [*([before] if before else []), token + end]:
                        found.append(inside[start] + 1)
                        break
                else:
                    return None
            last.append(token)
        return whole


@cache
def _word_prefixes(tokenizer: Encoder) -> _WordPrefixes:
    return _WordPrefixes(tokenizer)


def _fitting_characters(tokenizer: Encoder, piece: str, limit: int) -> int:
    """Characters of the longest prefix of ``piece``, which has more than ``limit`` tokens, that fits."""
    found = tokenizer.tokenizer.encode(piece, add_special_tokens=False)
    words = found.word_ids
    first = words.index(words[limit])  # the tokens of the words before are the same in every longer prefix
    start, end = found.offsets[first][0], found.offsets[len(words) - 1 - words[::-1].index(words[limit])][1]
    word, limit = piece[start:end], limit - first
    if len(word) > _SHORT_WORD and type(tokenizer.model).__name__ == "BPE":
        normal = tokenizer.tokenizer.normalizer.normalize_str if tokenizer.tokenizer.normalizer else str
        symbols = lambda text: "".join(s for s, _ in tokenizer.tokenizer.pre_tokenizer.pre_tokenize_str(normal(text)))
        own = [symbols(c) for c in word]
        if "".join(own) == symbols(word) and (counts := _word_prefixes(tokenizer).counts("".join(own), limit)):
            ends = np.cumsum([0, *map(len, own)])
            return start + max(i for i, at in enumerate(ends) if at < len(counts) and counts[at] <= limit)
    return start + next(i for i in range(len(word), -1, -1) if len(tokenizer.whole(word[:i])) <= limit)


class PrefixCounts:
    """The exact token count of every prefix of one text (null counts as empty)."""

    def __init__(self, tokenizer: Encoder, text: str | None) -> None:
        if not tokenizer.by_piece:
            raise ValueError("prefix counts need a tokenizer that drops white space and splits words from punctuation")
        self.tokenizer, self.data = tokenizer, (text or "").encode()
        if tokenizer.fits(self.data):
            self.starts, self.ends, entries = tokenizer.entries(self.data)
            counts = tokenizer.count[entries]
        else:
            self.starts, self.ends = chunks(self.data)
            counts = [len(tokenizer.whole(self.data[a:b].decode())) for a, b in zip(self.starts, self.ends, strict=True)]
        self.counts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])

    @property
    def total(self) -> int:
        return int(self.counts[-1])

    def at(self, n_bytes: int) -> int:
        """The token count of the first ``n_bytes`` bytes, which end with a whole character."""
        i = int(np.searchsorted(self.ends, n_bytes, "right"))
        if i == len(self.starts) or n_bytes <= self.starts[i]:
            return int(self.counts[i])
        return int(self.counts[i]) + len(self.tokenizer.whole(self.data[self.starts[i] : n_bytes].decode()))

    def fitting(self, limit: int) -> int:
        """Bytes of the longest prefix of whole characters that has at most ``limit`` tokens."""
        if self.total <= limit:
            return len(self.data)
        i = int(np.searchsorted(self.counts, limit, "right")) - 1
        piece = self.data[self.starts[i] : self.ends[i]].decode()
        return int(self.starts[i]) + len(piece[: _fitting_characters(self.tokenizer, piece, limit - int(self.counts[i]))].encode())


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, fitting_bytes) for every row of ``docs``.

    ``tokenizer`` is the path of a tokenizer file that every executor can open. A null text is
    empty and has no tokens. ``fitting_bytes`` is where to cut a text that is over the limit.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                counts = PrefixCounts(known, text.as_py())
                rows.append((len(counts.data), counts.total, counts.fitting(limit)))
            sizes = [pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else [()] * 3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sizes], names=["doc_id", "n_bytes", "n_tokens", "fitting_bytes"])

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, fitting_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_bytes")
