"""Packing documents into training sequences of one length, with hardly any padding.

Documents are dealt out at random and packed in groups of ``GROUP_TOKENS`` tokens, each group by
itself, so memory doesn't grow with the corpus. A document longer than a sequence fills whole
sequences; what is left of it is packed with the others, first-fit decreasing: from the longest
to the shortest, each into the first sequence with enough room. A tournament tree over the rooms
finds that sequence. What room remains is filled by cutting up the emptiest sequences, and the
last one of a group is split into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

GROUP_TOKENS = 1 << 22
LEAST_ROOM = 16  # less room than this isn't worth cutting a document for
_PIECES = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])
_BATCH_BYTES = 1 << 23

Piece = tuple[int, int, int]  # item, its first token, number of tokens


class RoomTree:
    """A tournament tree over the rooms of ``n`` bins: each match is won by the larger room."""

    def __init__(self, n: int, capacity: int) -> None:
        self.leaves = 1 << max(n - 1, 0).bit_length()
        self.rooms = [capacity] * (2 * self.leaves)

    def first(self, size: int) -> int:
        """The first bin with at least ``size`` room; there must be one."""
        node = 1
        while node < self.leaves:
            node *= 2
            node += self.rooms[node] < size
        return node - self.leaves

    def room(self, bin_: int) -> int:
        return self.rooms[bin_ + self.leaves]

    def take(self, bin_: int, size: int) -> None:
        node = bin_ + self.leaves
        self.rooms[node] -= size
        while node > 1:
            node //= 2
            self.rooms[node] = max(self.rooms[2 * node], self.rooms[2 * node + 1])


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item; sizes are from 1 to ``capacity``.

    Items of equal size that fit into the same bin are placed at once.
    """
    bins = np.zeros(len(sizes), np.int64)
    # Two bins in a row together hold more than one bin's worth.
    tree = RoomTree(min(len(sizes), 2 * int(sizes.sum()) // capacity + 2), capacity)
    order = np.argsort(-sizes, kind="stable")
    starts = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for at, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True):
        size = int(sizes[order[at]])
        while at < end:
            bin_ = tree.first(size)
            n = min(end - at, tree.room(bin_) // size)
            bins[order[at : at + n]] = bin_
            tree.take(bin_, n * size)
            at += n
    return bins


def _cut(pieces: list[Piece], length: int) -> list[Piece]:
    """Takes ``length`` tokens off the end of ``pieces``."""
    taken = []
    while length:
        item, start, size = pieces.pop()
        if size > length:
            pieces.append((item, start, size - length))
            start, size = start + size - length, length
        taken.append((item, start, size))
        length -= size
    return taken


def pack(sizes: np.ndarray, capacity: int, least_room: int = LEAST_ROOM) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of every item once."""
    if not len(sizes):
        return []
    bins = first_fit_decreasing(sizes, capacity)
    sequences: list[list[Piece]] = [[] for _ in range(int(bins.max()) + 1)]
    for item, (bin_, size) in enumerate(zip(bins.tolist(), sizes.tolist(), strict=True)):
        sequences[bin_].append((item, 0, size))
    filled = lambda pieces: sum(size for _, _, size in pieces)
    sequences.sort(key=filled, reverse=True)
    at = 0
    while at < len(sequences) - 1:
        room = capacity - filled(sequences[at])
        if room < least_room:
            at += 1
            continue
        sequences[at] += _cut(sequences[-1], min(room, filled(sequences[-1])))
        if not sequences[-1]:
            sequences.pop()
    if capacity - (left := filled(sequences[-1])) >= least_room:
        last = sequences.pop()
        sequences += [_cut(last, 1 << bit) for bit in range(left.bit_length()) if left >> bit & 1]
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): pieces of packed documents.

    Every row of ``docs`` (doc_id, text) is a document: its token ids and then ``end_id``. Each
    id lies in exactly one piece, which begins ``start`` ids into its document and ``offset`` ids
    into its sequence. ``ids`` are little-endian unsigned 32-bit integers. A sequence holds at
    most ``length`` ids without gaps; one that is neither almost full nor a power of two long
    doesn't occur. Null and empty texts are the end id alone, rows that share a doc_id are packed
    as documents of their own, an empty table gives no pieces. Other columns are ignored. Every
    executor must be able to open the file ``tokenizer``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sequence = encoder(tokenizer), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        written = held = 0
        rests: list[tuple[int | None, int, np.ndarray]] = []  # doc_id, ids before, ids

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [()] * 7, _PIECES, strict=True)], schema=_PIECES)

        def add(rest: tuple[int | None, int, np.ndarray], start: int, size: int, offset: int) -> None:
            doc_id, before, ids = rest
            rows.append((doc_id, before + start, size, before + len(ids), sequence, offset, ids[start : start + size].astype("<u4").tobytes()))

        def pack_rests() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows, written
            for pieces in pack(np.array([len(ids) for _, _, ids in rests], np.int64), length):
                offset = 0
                for item, start, size in pieces:
                    add(rests[item], start, size, offset)
                    offset += size
                sequence, written = sequence + 1, written + offset
                if 4 * written > _BATCH_BYTES:
                    yield packed()
                    rows, written = [], 0

        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for ids, counts in known.batches(text.as_py() for text in batch.column("text")):
                for own in np.split(ids, np.cumsum(counts)[:-1]):
                    doc_id, own = next(doc_ids), np.append(own, np.uint32(end_id))
                    whole = len(own) // length * length
                    for start in range(0, whole, length):
                        rows.append((doc_id, start, length, len(own), sequence, 0, own[start : start + length].astype("<u4").tobytes()))
                        sequence, written = sequence + 1, written + length
                        if 4 * written > _BATCH_BYTES:
                            yield packed()
                            rows, written = [], 0
                    if whole < len(own):
                        rests.append((doc_id, whole, own[whole:].copy()))
                        held += len(own) - whole
                    if held >= GROUP_TOKENS:
                        yield from pack_rests()
                        rests, held = [], 0
        yield from pack_rests()
        yield packed()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("_deal"))
    dealt = docs.repartition("_deal").sortWithinPartitions("_deal").select("doc_id", "text")
    return dealt.mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
