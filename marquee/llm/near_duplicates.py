"""Near-duplicate documents: MinHash with tensored banding, then exact confirmation.

Every document becomes the set of its 5-word shingles. Documents with equal sets form one
class and go on as one. Ordinary banding would need ``tables * rows`` MinHash values; here two
small collections of half-keys are computed (``left_keys`` of ``left_rows`` values and
``right_keys`` of ``right_rows``), and each table's key is one pair of them, so 46 values serve
80 tables. A pair with a similarity of 0.85 shares some table key with probability above
0.9998, one of 0.80 with probability above 0.998, and more similar pairs almost surely.

Documents that share a key meet through the smallest id of the key, its hub, never as pairs.
Each is compared with its hubs on a sketch of 256 bytes. Those that resemble a hub form a
candidate group with it. The others, which may share no more than a passage that is found all
over the corpus, are compared with each other on their sketches, in bounded blocks, so common
passages don't tie unlike documents together.

Inside a group every document is compared with all others on its full shingle set, by counting
common shingles through an inverted index. A large group is cut into
bounded blocks, which one common document ties together; only what that leaves unlinked is then
compared across blocks. No task holds a whole large group, and a block returns only the links
that connect its documents: at most one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import reliable_checkpoint
from .words import NOT_SPACE, mix, shingle_set, word_hashes

SHINGLE_WORDS = 5
LEFT_KEYS, LEFT_ROWS = 10, 3
RIGHT_KEYS, RIGHT_ROWS = 8, 2
BLOCK_SHINGLES = 500_000
BLOCK_SKETCHES = 2048

#: Documents at least this much alike by their sketches join the group of their hub.
HUB_LIKENESS = 0.5
#: How far the likeness of two sketches may fall below the similarity of the texts: four
#: standard deviations.
SKETCH_ERROR = 0.1

_N_LEFT = LEFT_KEYS * LEFT_ROWS
_FACTORS = np.random.default_rng(7).integers(1, 2**63, _N_LEFT + RIGHT_KEYS * RIGHT_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("halves", pa.list_(pa.int64())), ("sketch", pa.binary())])


def _text_shingles(text: str | None) -> np.ndarray:
    return shingle_set(word_hashes((text or "").encode(), NOT_SPACE), SHINGLE_WORDS)


def _half_keys(shingles: np.ndarray) -> np.ndarray:
    """The two collections of half-keys: each folds a few MinHash values into one hash."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    left, right = mix(least[:_N_LEFT]).reshape(LEFT_KEYS, LEFT_ROWS), mix(least[_N_LEFT:]).reshape(RIGHT_KEYS, RIGHT_ROWS)
    fold = lambda half: mix((half * _FACTORS[: half.shape[1]]).sum(axis=1, dtype=np.uint64) + np.arange(len(half), dtype=np.uint64))
    return np.concatenate([fold(left), fold(right)]).view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """A byte of the smallest shingle in each of 256 bins; 0 for an empty bin."""
    sketch = np.zeros(256, np.uint8)
    bins, smallest = np.unique(shingles.astype(np.uint8), return_index=True)
    sketch[bins] = (shingles[smallest] >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return sketch.tobytes()


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, row by row: equal bins among those that either fills."""
    return ((a == b) & (a > 0)).sum(axis=-1) / ((a | b) > 0).sum(axis=-1)


def _read_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 256)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, halves, sketches = [], [], [], []
        for text in batch.column("text"):
            shingles = _text_shingles(text.as_py())
            sizes.append(len(shingles))
            contents.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            halves.append(_half_keys(shingles) if len(shingles) else None)
            sketches.append(_sketch(shingles) if len(shingles) else None)
        columns = [batch.column("doc_id"), *map(pa.array, (sizes, contents, halves, sketches), _SIGNATURES.types[1:])]
        yield pa.RecordBatch.from_arrays(columns, schema=_SIGNATURES)


class _Forest:
    """Union-find over the places of a list."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def block_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets at or above the similarity ``percent``: a spanning forest.

    Common shingles are counted for one set against all earlier ones through the places where
    each shingle occurs, so sets without common shingles cost nothing.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    owner, new = owner[order], np.ones(len(order), bool)
    new[1:] = shingles[order][1:] != shingles[order][:-1]
    first = np.flatnonzero(new)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1  # for each shingle of each set, its group of equal ones
    counts = np.diff(np.append(first, len(order)))
    ends = np.cumsum(sizes)
    forest, links = _Forest(len(sets)), []
    for i in range(1, len(sets)):
        mine = group[ends[i] - sizes[i] : ends[i]]
        mine = mine[counts[mine] > 1]
        if not len(mine):
            continue
        n = counts[mine]
        places = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(owner[places], minlength=len(sets))[:i]
        for j in np.flatnonzero(100 * common >= percent * (sizes[:i] + sizes[i] - common)):
            if forest.join(i, int(j)):
                links.append((i, int(j)))
    return links


def sketch_links(sketches: list[bytes], least: float) -> list[tuple[int, int]]:
    """Links that connect all sketches with a likeness of ``least`` or more: a spanning forest."""
    rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, 256)
    forest, links = _Forest(len(rows)), []
    for i in range(1, len(rows)):
        for j in np.flatnonzero(_likeness(rows[:i], rows[i]) >= least):
            if forest.join(i, int(j)):
                links.append((i, int(j)))
    return links


def _compare_with_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        likeness = _likeness(_read_sketches(batch.column("sketch")), _read_sketches(batch.column("hub_sketch")))
        yield pa.RecordBatch.from_arrays([batch.column("hub"), batch.column("doc_id"), pa.array(likeness)], names=["hub", "doc_id", "likeness"])


def _links_in_blocks(column: str, read: Callable, find: Callable):
    """Finds links in rows sorted by block; a block's rows are all in one task.

    ``read`` turns a value of ``column`` into what ``find`` compares.
    """

    def links_of(ids: list[int], values: list) -> pa.RecordBatch:
        links = find(values) if len(values) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in links], pa.int64()), pa.array([ids[j] for _, j in links], pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, values = None, [], []
        for batch in batches:
            for at, doc_id, value in zip(*(batch.column(c) for c in ("block", "doc_id", column)), strict=True):
                if (at := at.as_py()) != block:
                    yield links_of(ids, values)
                    block, ids, values = at, [], []
                ids.append(doc_id.as_py())
                values.append(read(value.as_py()))
        yield links_of(ids, values)

    return run


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, component) for the documents of ``links``, a pair of ids in each row."""
    links = links.toDF("hub", "doc_id")
    return reliable_checkpoint(connected_components(links.union(links.select("hub", "hub")), "hub", "doc_id").select("doc_id", "component"))


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _first_blocks(groups: DataFrame) -> DataFrame:
    """(doc_id, block): every group cut into blocks, and its smallest document in all of them.

    Most documents of a large group of near copies resemble that one, or others that do.
    """
    places = F.when(F.col("doc_id") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_own_block("blocks")))
    return groups.select("doc_id", "component", F.explode(places).alias("place")).select("doc_id", F.concat_ws("-", "component", "place").alias("block"))


def _other_blocks(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """(doc_id, block): pairs of blocks for all comparisons that the first blocks have left open.

    Documents of a group's largest linked part need no comparison with each other. The rest is
    compared with itself and with that part, so the work grows with the rest.
    """
    parts = groups.join(linked.select("doc_id", F.col("component").alias("part")), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    weights = parts.groupBy("component", "part").agg(F.sum("n_shingles").alias("weight"))
    largest = weights.groupBy("component").agg(F.max(F.struct("weight", "part")).alias("main"), F.sum("weight").alias("weight"))
    n_blocks = lambda weight: F.ceil(weight / BLOCK_SHINGLES).cast("int")
    largest = largest.select("component", F.col("main.part").alias("main"), n_blocks(F.col("main.weight")).alias("main_blocks"), n_blocks(F.col("weight") - F.col("main.weight")).alias("rest_blocks"))
    open_parts = parts.join(reliable_checkpoint(largest.filter("rest_blocks > 0")), "component")
    in_rest = F.col("part") != F.col("main")
    own = F.when(in_rest, _own_block("rest_blocks")).otherwise(F.col("rest_blocks") + _own_block("main_blocks"))
    others = F.col("rest_blocks") + F.when(in_rest, F.col("main_blocks")).otherwise(0)
    paired = open_parts.select("doc_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    return paired.select("doc_id", F.concat_ws("-", "component", F.least("own", "other"), F.greatest("own", "other")).alias("block"))


def _confirmed(blocks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar documents within each block."""
    dealt = blocks.join(texts, "doc_id").select("block", "doc_id", "text").repartition("block").sortWithinPartitions("block")
    find = _links_in_blocks("text", _text_shingles, partial(block_links, percent=percent))
    return reliable_checkpoint(dealt.mapInArrow(find, "a long, b long"))


def candidate_links(near: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that tie together all documents that may be similar.

    ``near`` holds (hub, doc_id): documents and the hubs of their keys; ``sketches`` holds
    (doc_id, sketch). Two similar documents differ in few bins, so their likeness to a common
    hub is nearly the same: if one stays outside the hub's group, the other is at most
    ``1 - least`` above the limit. Only documents below that sum are compared with each other.
    """
    least = percent / 100 - SKETCH_ERROR
    hubs = sketches.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"))
    compared = near.join(sketches, "doc_id").join(hubs, "hub").select("hub", "doc_id", "sketch", "hub_sketch")
    compared = reliable_checkpoint(compared.mapInArrow(_compare_with_hubs, "hub long, doc_id long, likeness double"))

    apart = compared.filter(F.col("likeness") < HUB_LIKENESS + 1 - least)
    counts = apart.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.min("likeness").alias("lowest"))
    counts = counts.filter((F.col("n") > 1) & (F.col("lowest") < HUB_LIKENESS))
    blocks = F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int")
    apart = apart.join(reliable_checkpoint(counts.select("hub", blocks.alias("blocks"))), "hub")
    paired = apart.select("hub", "doc_id", _own_block("blocks").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    paired = paired.select("doc_id", F.concat_ws("-", "hub", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    dealt = paired.join(sketches, "doc_id").select("block", "doc_id", "sketch").repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(_links_in_blocks("sketch", bytes, partial(sketch_links, least=least)), "a long, b long")
    return compared.filter(F.col("likeness") >= HUB_LIKENESS).select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).union(found)


def near_duplicates(docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches over links, itself
    included, and ``kept`` marks the document that represents its component. A text that is
    null or has no words has no shingles and no links; a text of fewer than five words is one
    shingle. Rows that share a doc_id count as one document. A null doc_id is never linked: its
    row has a null component and is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = reliable_checkpoint(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, content binary, halves array<long>, sketch binary"))
    known = signed.filter("content IS NOT NULL AND doc_id IS NOT NULL")
    # Stored, so that the join can split a large class.
    classes = reliable_checkpoint(known.groupBy("content").agg(F.min("doc_id").alias("class_id")))
    member = reliable_checkpoint(known.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id"))

    left, right = F.slice("halves", 1, LEFT_KEYS), F.slice("halves", LEFT_KEYS + 1, RIGHT_KEYS)
    tables = F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))
    keyed = known.join(member.filter("doc_id = class_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode(tables).alias("key"))
    # Stored, so that the join can split a key that very many documents share.
    shared = reliable_checkpoint(keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last").select("key", "hub"))
    near = reliable_checkpoint(keyed.join(shared, "key").filter("doc_id <> hub").select("hub", "doc_id").distinct())
    sketches = known.select("doc_id", "sketch").distinct()  # several where texts share an id
    groups = _components(candidate_links(near, sketches, similarity_percent))

    sized = groups.join(signed.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    groups = reliable_checkpoint(sized.join(blocks, "component"))
    texts = docs.join(groups.select("doc_id"), "doc_id", "left_semi")
    found = _confirmed(_first_blocks(groups), texts, similarity_percent)
    linked = _components(found)
    more = _confirmed(_other_blocks(groups.filter("blocks > 1"), linked), texts, similarity_percent)
    linked = _components(linked.select("component", "doc_id").union(more))
    component = (
        member.join(linked.select(F.col("doc_id").alias("class_id"), "component"), "class_id", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("component", "class_id")).alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles")
        .join(component, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    The document with the smallest doc_id stays. Repeated rows (equal doc_id and text) stay once.
    """
    gone = near_duplicates(docs, similarity_percent).filter(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
