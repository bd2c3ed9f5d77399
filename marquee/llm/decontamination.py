"""Benchmark decontamination: finding and removing benchmark passages in training documents.

A benchmark item is cut into windows of 13 consecutive words (an item with fewer words is one
window). The sorted hashes of all windows go to every task, in parts of bounded size: a
benchmark with more windows than one part holds is scanned part by part. Each task hashes the
same runs of words in its documents, looks them up, and compares the words of every hit with
the words of the window before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .words import ALPHANUMERIC, run_hashes, word_hashes, word_spans

WINDOW_WORDS = 13
PART_WINDOWS = 500_000  # windows sent to every task at once: 4 MB of hashes, about 50 MB of words
_WINDOWS = "item_id string, n_words int, hash long, words binary"


def _words(data: bytes) -> list[bytes]:
    starts, ends = word_spans(data, ALPHANUMERIC)
    return [data[a:b].lower() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item, text in zip(batch.column("item_id"), batch.column("text"), strict=True):
            data = (text.as_py() or "").encode()
            words = _words(data)
            n = min(WINDOW_WORDS, len(words))
            hashes = run_hashes(word_hashes(data, ALPHANUMERIC), n).view(np.int64).tolist() if n else []
            rows += [(item.as_py(), n, h, b" ".join(words[i : i + n])) for i, h in enumerate(hashes)]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.binary()), strict=True)], names=["item_id", "n_words", "hash", "words"])


class _Windows:
    """Windows of one length: sorted hashes, a bit table that rules out most words, and items."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, set[str]] = {}
        for row in rows:
            self.items.setdefault(bytes(row.words), set()).add(row.item_id)
        self.hashes = np.unique(np.array([row.hash for row in rows], np.int64).view(np.uint64))
        self.table = np.zeros(1 << 22, bool)
        self.table[self.hashes >> np.uint64(42)] = True

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Places in ``runs`` whose hash is one of the windows'."""
        maybe = np.flatnonzero(self.table[runs >> np.uint64(42)])
        found = np.searchsorted(self.hashes, runs[maybe])
        return maybe[self.hashes[np.minimum(found, len(self.hashes) - 1)] == runs[maybe]]


def _merged(ranges: list[list[int]]) -> list[list[int]]:
    """Sorted half-open ranges, overlapping and touching ones joined."""
    merged: list[list[int]] = []
    for a, b in sorted(ranges):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return merged


_HITS = "n_words long, spans array<array<int>>, items array<string>"
_HIT_TYPES = (pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.string()))


def _scan(shared):
    """Adds the hits of one part of the windows to those found so far, which may be null."""

    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        windows: dict[int, _Windows] = shared.value
        rows = []
        for text, old in zip(texts, before, strict=True):
            data = (text.as_py() or "").encode()
            hashes = word_hashes(data, ALPHANUMERIC)
            old = old.as_py() or {"spans": [], "items": []}
            hit, found, words = old["spans"], set(old["items"]), None
            for n, known in windows.items():
                for i in known.hits(run_hashes(hashes, n)).tolist():
                    words = words or _words(data)
                    if owners := known.items.get(b" ".join(words[i : i + n])):
                        found |= owners
                        hit.append([i, i + n])
            rows.append((len(hashes), _merged(hit), sorted(found)))
        columns = zip(*rows, strict=True) if rows else [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _HIT_TYPES, strict=True)], ["n_words", "spans", "items"])

    return scan


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a further column, and its name: a struct (n_words, spans, items) for each whole text.

    ``spans`` lists the half-open ranges of words that lie in a benchmark window, ``items`` the
    sorted ids (as strings) of the items of ``benchmark`` (item_id, text) with such windows.
    Texts that are null or have no words have neither; nor has any text when the benchmark is
    empty. An item without words has no windows; a null item_id reads as "null".

    Tasks hold ``PART_WINDOWS`` windows at a time. A larger benchmark is scanned for in several
    passes, and what one has found is stored before the next part is sent.
    """
    name = "hits"
    while name in map(str.lower, docs.columns):
        name += "_"
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    windows = reliable_checkpoint(items.mapInArrow(_item_windows, _WINDOWS).distinct())
    n_parts = -(-windows.count() // PART_WINDOWS) or 1
    found: Column = F.from_json(F.lit(None).cast("string"), _HITS)
    for part in range(n_parts):
        by_length: dict[int, list] = {}
        for row in windows.filter(F.pmod("hash", F.lit(n_parts)) == part).toLocalIterator():
            by_length.setdefault(row.n_words, []).append(row)
        shared = benchmark.sparkSession.sparkContext.broadcast({n: _Windows(rows) for n, rows in by_length.items()})
        docs, found = docs.withColumn(name, _scan(shared)("text", found)), F.col(name)
        if part < n_parts - 1:
            docs = reliable_checkpoint(docs)
            shared.destroy()
    return docs, name


def _n_hit(hits: str) -> Column:
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])


def _is_contaminated(n_hit: Column, n_words: Column, min_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def contamination(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every row of ``docs`` (doc_id, text).

    A document is contaminated when at least ``min_percent`` of its words, and at least one,
    lie in benchmark windows.
    """
    hits, _ = with_benchmark_hits(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark)
    counted = hits.select("doc_id", "hits.n_words", _n_hit("hits").alias("n_hit"), "hits.items")
    return counted.withColumn("contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """``docs`` without contaminated documents, all columns unchanged."""
    hits, name = with_benchmark_hits(docs, benchmark)
    bad = _is_contaminated(_n_hit(name), F.col(f"{name}.n_words"), min_percent)
    return hits.filter(~bad).select(docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text, all columns unchanged.

    Each passage of hit words goes with what stands between its words; the rest of the text
    stays as it is. A null text stays null.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest = []
        for text, ranges in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if text and ranges:
                data, at, stay = text.encode(), 0, []
                starts, ends = word_spans(data, ALPHANUMERIC)
                for a, b in ranges:
                    stay.append(data[at : starts[a]])
                    at = ends[b - 1]
                text = b"".join([*stay, data[at:]]).decode()
            rest.append(text)
        return pa.array(rest, pa.string())

    hits, name = with_benchmark_hits(docs, benchmark)
    return hits.withColumn("text", cut("text", F.col(f"{name}.spans"))).select(docs.columns)
