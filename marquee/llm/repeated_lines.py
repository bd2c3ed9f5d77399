"""Removing lines that many documents repeat, such as navigation, licences and notices.

Lines are compared by a key: white space stripped at both ends, ASCII capitals folded. Each
document gives the hashes of its distinct keys. Counting documents per hash finds the repeated
lines, and only their hashes travel back to the documents that lose them. Each document is then
put together again from the lines that stay, in their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_SPACE = " \t\n\v\f\r"


def _key_hash(line: str, min_chars: int) -> bytes | None:
    """A 128-bit hash of a line's key; None for a key that is too short to count."""
    key = line.strip(_SPACE)
    return blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [list({h for line in (text.as_py() or "").split("\n") if (h := _key_hash(line, min_chars))}) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(hashes, pa.list_(pa.binary()))], names=["doc_id", "hashes"])

    return run


def _reassemble(min_chars: int):
    """Puts texts together without the lines whose hashes are in ``gone``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                lines = (text.as_py() or "").split("\n")
                drop = set(gone.as_py() or ())
                stay = [line for line in lines if _key_hash(line, min_chars) not in drop] if drop else lines
                texts.append("\n".join(stay))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs`` (doc_id, text).

    A line whose key has ``min_chars`` characters and occurs in ``min_documents`` documents
    stays only in the document with the largest doc_id that has it, there as often as it
    occurs. A null text is one empty line. Each row counts as a document, and rows that share
    the largest doc_id all keep the line. Rows without a doc_id count, but keep such lines only
    if no other document has them. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = reliable_checkpoint(docs.mapInArrow(_hash_lines(min_chars), "doc_id long, hashes array<binary>"))
    lines = hashed.select("doc_id", F.explode("hashes").alias("hash"))
    counted = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))
    # Stored, so that the join below can split the documents that share a very common line.
    repeated = reliable_checkpoint(counted.filter(F.col("documents") >= min_documents))
    losers = lines.join(repeated, "hash").filter(~F.col("doc_id").eqNullSafe(F.col("last_id"))).groupBy("doc_id").agg(F.collect_set("hash").alias("gone"))
    marked = docs.join(losers.withColumnRenamed("doc_id", "loser"), F.col("doc_id").eqNullSafe(F.col("loser")), "left")
    return marked.select("doc_id", "text", "gone").mapInArrow(_reassemble(min_chars), "doc_id long, text string, n_lines long, n_dropped long")
