"""Token files: documents as compressed token ids with random access to each.

A zstandard dictionary is trained on a bounded sample of serialized id arrays and shared by all
documents. Every document is its own zstandard frame, so one document is read by its offset and
length alone, and short documents still compress well. An index (Parquet) keeps for each
document its file, offset, length, position in the whole token stream and the hash of the
dictionary that its frame needs.

Folder: ``ids/*.zst`` frames, ``dictionary/<sha256>`` the dictionary, ``index`` the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import tee

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .files import NewFile, open_folder, read_records
from .tokens import encoder

SAMPLE_DOCUMENTS, SAMPLE_TOKENS = 2000, 2048
DICTIONARY_BYTES = 64 << 10
_INDEX = "doc_id long, part int, place long, part_start long, n_tokens long, file string, offset long, length long, width int, dictionary string"
_INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), *((c, pa.int64()) for c in ("place", "part_start", "n_tokens")), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("width", pa.int32()), ("dictionary", pa.string())])


def _serialize(ids: np.ndarray) -> tuple[bytes, int]:
    """The ids as little-endian unsigned integers of 2 bytes where they fit, else of 4."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return ids.astype(f"<u{width}").tobytes(), width


def _train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from the first tokens of up to ``SAMPLE_DOCUMENTS`` documents.

    The dictionary only affects the size of the files. Too few samples give an empty one. Tasks
    encode the samples, so the driver never holds the tokenizer and its table of pieces.
    """

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, counts in encoder(tokenizer).batches(text.as_py() for text in batch.column("text")):
                samples = [_serialize(x[:SAMPLE_TOKENS])[0] for x in np.split(ids, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], names=["ids"])

    texts = docs.select(F.substring("text", 1, 8 * SAMPLE_TOKENS).alias("text")).filter("text <> ''")
    drawn = texts.mapInArrow(first_ids, "ids binary").limit(SAMPLE_DOCUMENTS)
    samples = [bytes(row.ids) for row in drawn.collect()]  # reads only as many partitions as it needs
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Writes the token ids of all ``docs`` (doc_id, text) to ``folder``; returns the index.

    Documents lie in ascending doc_id order, equal ids by text, null ids first. Each has
    ``end_id`` appended. A null or empty text is the end id alone. An empty table gives an
    empty index. ``folder`` and ``tokenizer`` must be open to every executor.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    trained = _train_dictionary(docs, tokenizer)
    name = sha256(trained).hexdigest()
    system, path = open_folder(folder)
    system.create_dir(f"{path}/dictionary", recursive=True)
    with system.open_output_stream(f"{path}/dictionary/{name}", compression=None) as out:
        out.write(trained)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = encoder(tokenizer), TaskContext.get().partitionId()
        frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        file, place, start = None, 0, 0
        for batch in batches:
            file = file or NewFile(f"{folder}/ids", ".zst")
            rows = []
            for ids, counts in known.batches(text.as_py() for text in batch.column("text")):
                for own in np.split(ids, np.cumsum(counts)[:-1]):
                    data, width = _serialize(np.append(own, np.uint32(end_id)))
                    frame = frames.compress(data)
                    rows.append((part, place, start, len(own) + 1, file.name, file.add(frame), len(frame), width, name))
                    place, start = place + 1, start + len(own) + 1
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "place", "part_start", "n_tokens", "file", "offset", "length", "width", "dictionary"), row, strict=True)) | {"doc_id": d} for d, row in zip(batch.column("doc_id").to_pylist(), rows, strict=True)], schema=_INDEX_SCHEMA)
        if file:
            file.close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    totals = parts.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row for each written file
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = parts.join(F.broadcast(totals.select("part", before.alias("before"))), "part")
    return index.select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "file", "offset", "length", "width", "dictionary")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of the documents in ``index``, which may be any part of the whole.

    The frames of a stretch of a file are read together. ``ids`` are little-endian unsigned
    32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        readers: dict[str, zstandard.ZstdDecompressor] = {}
        for batch in batches:
            rows, places = tee(batch.to_pylist())
            done: list[tuple[int, int, bytes]] = []
            size = 0
            for row, frame in zip(rows, read_records(f"{folder}/ids", ((r["file"], r["offset"], r["length"]) for r in places)), strict=True):
                if (name := row["dictionary"]) not in readers:
                    trained = system.open_input_file(f"{path}/dictionary/{name}").read()
                    if sha256(trained).hexdigest() != name:
                        raise ValueError(f"dictionary {name} of {folder} is damaged")
                    readers[name] = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
                ids = np.frombuffer(readers[name].decompress(frame), f"<u{row['width']}").astype("<u4").tobytes()
                done.append((row["doc_id"], row["start"], ids))
                size += len(ids)
                if size > 1 << 24:
                    yield _ids_batch(done)
                    done, size = [], 0
            yield _ids_batch(done)

    stretch = F.floor(F.col("offset") / (32 << 20))
    return index.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInArrow(read, "doc_id long, start long, ids binary")


def _ids_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["doc_id", "start", "ids"])


def token_digests(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Writes token files for ``docs``, reads them back and returns (doc_id, start, n_tokens, ids_crc32)."""
    folder = scratch_path(docs.sparkSession, "tokens")
    ids = read_token_files(write_token_files(docs, folder, tokenizer, end_id), folder)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
