"""The tree of conversation beginnings: what conversations share before they part.

A node stands for one sequence of first turns and all conversations that begin with it. Caching
or training on a node's turns once saves repeating them for each of its conversations.

Conversations are sorted by their turns, so those with a common beginning lie side by side, and
the number of turns that two neighbours share is all the tree needs. Each range of the sorted
order builds its own forest: links between neighbours are taken from the longest common
beginning to the shortest and joined by union-find, and every joining makes or widens a node
where conversations part. Nodes that reach across the end of a range are the only ones that
ranges share; each range reduces them to sums, and these are added up by node.

Turns are compared by hash, so texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_RUN_IDS = 50_000
_NODES = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ending long, parent_conv_id long, node binary, parent_node binary"
_NODE_SCHEMA = pa.schema([*((c, pa.int64()) for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ending", "parent_conv_id")), ("node", pa.binary()), ("parent_node", pa.binary())])


def _prefix_names(turns: list[bytes], depth: int) -> list[bytes]:
    """A name for the node of each number of first turns from 0 to ``depth``."""
    name = blake2b(digest_size=16)
    names = [name.digest()]
    for turn in turns[: max(depth, 0)]:
        name.update(turn)
        names.append(name.digest())
    return names


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


class Forest:
    """The nodes of one range of distinct conversations, sorted by their turns.

    ``before`` and ``after`` are the numbers of turns that the first and the last of them share
    with their neighbours in other ranges, -1 where there is none.
    """

    def __init__(self, turns: list[list[bytes]], ids: list[int], copies: list[int], before: int, after: int) -> None:
        n = len(turns)
        self.turns, self.before, self.after, self.last = turns, before, after, n - 1
        # The last 8 bytes of a turn hold its length; bytes[i][d] is the length of i's first d turns.
        self.bytes = [np.cumsum([0, *(int.from_bytes(turn[-8:], "big") for turn in own)]).tolist() for own in turns]
        shared = [before, *(_common(a, b) for a, b in zip(turns, turns[1:], strict=False)), after]
        self.left_names, self.right_names = _prefix_names(turns[0], before), _prefix_names(turns[-1], after)
        # Per joined run of conversations, at its first one: the deepest node that all share, and sums.
        self.first, self.end = list(range(n)), list(range(n))
        self.depth = [len(own) for own in turns]
        self.ids, self.copies = list(ids), list(copies)
        self.ending = list(ids)
        self.total = [m * size[-1] for m, size in zip(copies, self.bytes, strict=True)]
        self.below, self.children = [0] * n, [0] * n
        self.leaves = [int(shared[i + 1] != len(own)) for i, own in enumerate(turns)]
        self.slot: list[int | None] = [None] * n
        self.slots: list[int] = []  # row of each node that others have as parent
        self.rows: list[tuple] = []
        self.parents: list[int | None] = []  # a row, or ~slot
        # Equal depths from left to right: a node then only ever grows to the right.
        for right in sorted(range(1, n), key=lambda i: (-shared[i], i)):
            self._join(self._find(right - 1), right, shared[right])
        self._emit(0, -1, None)

    def _find(self, i: int) -> int:
        while self.first[i] != i:
            self.first[i] = self.first[self.first[i]]
            i = self.first[i]
        return i

    def _join(self, left: int, right: int, depth: int) -> None:
        if self.depth[left] > depth:
            slot = self._new_slot()
            self._emit(left, depth, slot)
            self.below[left] += self.bytes[left][self.depth[left]] - self.bytes[left][depth]
            self.depth[left], self.children[left], self.slot[left] = depth, 1, slot
        elif self.slot[left] is None:
            self.slot[left] = self._new_slot()
        self._emit(right, depth, self.slot[left])
        self.below[left] += self.below[right] + self.bytes[right][self.depth[right]] - self.bytes[right][depth]
        self.children[left] += 1
        for sums in (self.copies, self.total, self.leaves):
            sums[left] += sums[right]
        self.ids[left] = min(self.ids[left], self.ids[right])
        self.end[left], self.first[right] = self.end[right], left

    def _new_slot(self) -> int:
        self.slots.append(-1)
        return len(self.slots) - 1

    def _emit(self, i: int, above: int, parent: int | None) -> None:
        """Adds the nodes of the run at ``i`` that are deeper than ``above``."""
        size, top = self.bytes[i], self.depth[i]
        for depth in range(above + 1, top + 1):
            before = size[max(depth - 1, 0)]
            distinct = self.below[i] + size[top] - before
            children = self.children[i] if depth == top else 1
            name = None
            if i == 0 and depth <= self.before:  # earlier ranges have counted what they share
                name = self.left_names[depth]
                distinct -= size[self.before] - before
                children -= depth < self.before
            elif self.end[i] == self.last and depth <= self.after:
                name = self.right_names[depth]
            ending = self.ending[i] if depth == len(self.turns[i]) else None
            self.parents.append(len(self.rows) - 1 if depth > above + 1 else None if parent is None else ~parent)
            self.rows.append((depth, self.ids[i], self.copies[i], children, self.leaves[i], self.total[i] - self.copies[i] * before - distinct, ending, name))
        if self.slot[i] is not None:
            self.slots[self.slot[i]] = len(self.rows) - 1

    def nodes(self) -> Iterator[tuple]:
        """Rows of ``_NODES``. Nodes shared with other ranges have a name and partial sums."""
        for row, parent in zip(self.rows, self.parents, strict=True):
            above = None if parent is None else self.rows[parent if parent >= 0 else self.slots[~parent]]
            *values, name = row
            yield (*values, *((None, name, None) if above is None else (above[1] if above[-1] is None else None, name, above[-1])))


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each range; a range's rows follow each other in order."""
    part, rows = None, []

    def built() -> Iterator[pa.RecordBatch]:
        if rows:
            turns, ids, copies, before, after = zip(*rows, strict=True)
            nodes = list(Forest(list(turns), list(ids), list(copies), before[0], after[0]).nodes())
            for i in range(0, len(nodes), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes[i : i + 100_000], strict=True), _NODE_SCHEMA, strict=True)], schema=_NODE_SCHEMA)

    for batch in batches:
        for at, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "turns", "conv_id", "copies", "before", "after")), strict=True):
            if at != part:
                yield from built()
                part, rows = at, []
            rows.append(row)
    yield from built()


def _shared_turns(a: str, b: str) -> F.Column:
    """How many first turns two different sequences have in common; -1 if one is null."""
    return F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1, F.lit(-1))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and which conversations are equal.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty, a null turn
    comes first, and turns of equal number are in the order of a hash of their content. Conversations
    that only ``conversations`` (conv_id) lists have no turns. Other columns are ignored, as are
    rows without a conv_id; no conversations give no nodes.

    The first result has a row per node: conv_id (the smallest of its conversations, which with
    depth identifies the node), depth (number of turns, 0 for the root), parent_conv_id (null for
    the root), n_convs, n_children, n_leaves (nodes without children in its subtree),
    saved_bytes (over its subtree, bytes of each node's last text times its conversations but
    one) and ending (the smallest conversation that ends there, null if none does). The second has
    each conv_id with the smallest conversation of equal turns, ``ending``.

    A conversation's turns meet in one row of about 40 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    # A hash, then the text's length in 8 bytes.
    turn = F.unhex(F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(size), 16, "0")))
    said = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn.alias("said")).alias("turn"))
    if conversations is not None:
        said = said.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = said.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["said"]).alias("turns"))
    whole = reliable_checkpoint(whole.withColumn("content", F.md5(F.array_join(F.transform("turns", F.hex), "").cast("binary"))))
    distinct = reliable_checkpoint(whole.groupBy("content").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    equal = whole.select("conv_id", "content").join(distinct.select("content", F.col("conv_id").alias("ending")), "content").select("conv_id", "ending")

    firsts = whole.join(distinct.select("conv_id", "copies"), "conv_id")
    ranges = reliable_checkpoint(firsts.repartitionByRange("turns").select("turns", "conv_id", "copies", F.spark_partition_id().alias("part")))
    order = Window.orderBy("part")  # a row for each range
    ends = ranges.groupBy("part").agg(F.min("turns").alias("least"), F.max("turns").alias("most"))
    ends = ends.withColumns({"earlier": F.lag("most").over(order), "later": F.lead("least").over(order)})
    ends = reliable_checkpoint(ends.select("part", _shared_turns("earlier", "least").alias("before"), _shared_turns("most", "later").alias("after")))
    nodes = reliable_checkpoint(ranges.join(F.broadcast(ends), "part").repartition("part").sortWithinPartitions("part", "turns").mapInArrow(_forests, _NODES))

    sums = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    across = nodes.filter("node IS NOT NULL").groupBy("node", "depth", "parent_node").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums), F.min("ending").alias("ending"))
    across = reliable_checkpoint(across)
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ending"]
    within = nodes.filter("node IS NULL")
    below = within.filter("parent_node IS NOT NULL").drop("node", "parent_conv_id").unionByName(across.filter("parent_node IS NOT NULL").drop("node"))
    # Stored, so that the join can split a node with very many children.
    below = reliable_checkpoint(below).join(across.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")), "parent_node")
    root = across.filter("parent_node IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return within.filter("parent_node IS NULL").select(columns).union(below.select(columns)).union(root.select(columns)), equal


def id_list_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """(group, digest): SHA-256 in hex of each group's numbers, ascending and joined by commas.

    Sorted stretches of a group are joined where they lie, and then hashed one after the other,
    so a group of any size needs little memory.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, numbers = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
            starts = np.union1d(starts, np.arange(0, len(groups), _RUN_IDS)).astype(int)
            joined = [",".join(map(str, part.tolist())) for part in np.split(numbers, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(groups[starts]), pa.array(numbers[starts]), pa.array(joined, pa.string())], names=["group", "first", "joined"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, hashed = None, sha256()
        for batch in batches:
            done = []
            for at, joined in zip(batch.column("group").to_pylist(), batch.column("joined").to_pylist(), strict=True):
                if at == group:
                    hashed.update(b",")
                else:
                    done.append((group, hashed.hexdigest()))
                    group, hashed = at, sha256()
                hashed.update(joined.encode())
            yield digests(done)
        yield digests([(group, hashed.hexdigest())])

    def digests(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        done = [row for row in done if row[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([g for g, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=["group", "digest"])

    ordered = rows.select(F.col(group).cast("long").alias("group"), F.col(number).cast("long").alias("number")).filter("group IS NOT NULL AND number IS NOT NULL")
    ordered = ordered.repartitionByRange("group", "number").sortWithinPartitions("group", "number")
    runs = ordered.mapInArrow(join, "group long, first long, joined string")
    return runs.repartition("group").sortWithinPartitions("group", "first").select("group", "joined").mapInArrow(digest, "group long, digest string").withColumnRenamed("group", group)
