"""Mixing sources to target weights, dealt out over shuffled shards.

Each source gets a target in words from its weight. It is cut into blocks of documents by a
hash. Whole passes over a source take all its blocks; the rest of the target takes blocks in
random order, and of the last block as many documents as are needed. The document at the very
end is taken if that brings the source nearer to its target. Documents are never cut.

A splitting tree deals the blocks to output shards. Its root holds the number of blocks of
every source. Each node gives half of its shards a random half of its blocks: how many of each
source follows the multivariate hypergeometric distribution, drawn exactly. Every shard thus
knows its quota of each source, takes that many blocks from the source's random order, disjoint
from those of all other shards, and shuffles its documents by itself. All draws are hashes of a
seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCUMENTS, MOST_BLOCKS = 64, 512  # documents aimed at per block; blocks per source
TREE_LEVELS = 5  # 32 shards


def _ordered(kind: str) -> Column:
    return F.col(kind).asc_nulls_last()


def source_targets(sizes: DataFrame, percent: int = 150, most_passes: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, rank, documents, source_size, target) for each source of ``sizes`` (source, size).

    Sources in order, null last, weigh ``weights`` in turn and share ``percent`` of all words.
    No target exceeds ``most_passes`` times its source; what that leaves over goes to the other
    sources by weight. All targets are therefore ``weight * level`` or the source's limit, for
    one common level, which is found by ordering sources by where they reach their limit. The
    windows here run over one row per source.
    """
    everything = Window.partitionBy(F.lit(1))
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(everything.orderBy(_ordered("source"))) - 1
    sources = sources.withColumn("rank", rank).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most_passes
    by_limit = everything.orderBy(limit / F.col("weight"), "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * percent / 100
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The level if all sources before this one are at their limit; it holds at the first one below its own.
    leveled = sources.withColumn("level", level).withColumn("free", F.col("weight") * F.col("level") <= limit)
    common = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return leveled.select("source", "rank", "documents", "source_size", F.when(F.col("free"), F.col("weight") * common).otherwise(limit).cast("double").alias("target"))


def _draw(below: Column, *key: Column) -> Column:
    """A number from 0 up to ``below``, from a hash of ``key``."""
    return F.pmod(F.xxhash64(*key), below)


def _left_quotas(seed: int) -> Column:
    """How many blocks of each source go to the left half of a node.

    Blocks are looked at one by one. Each goes left with the chance that a random choice of half
    of all blocks, given the choices so far, would have it.
    """

    def source(state: Column, quota: Column) -> Column:
        start = F.struct(state["left"].alias("left"), state["all"].alias("all"))

        def block(rest: Column, _: Column) -> Column:
            goes = _draw(rest["all"], F.lit(seed), F.col("node"), rest["all"]) < rest["left"]
            return F.struct((rest["left"] - goes.cast("long")).alias("left"), (rest["all"] - 1).alias("all"))

        rest = F.when(quota > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(quota, F.lit(1))), start, block)).otherwise(start)
        return F.aggregate(F.array(rest), state, lambda s, r: F.struct(r["left"].alias("left"), r["all"].alias("all"), F.concat(s["quotas"], F.array(s["left"] - r["left"])).alias("quotas")))

    whole = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
    half = F.floor((whole + _draw(F.lit(2), F.lit(seed), F.col("node"))) / 2)
    start = F.struct(half.cast("long").alias("left"), whole.alias("all"), F.expr("CAST(array() AS array<bigint>)").alias("quotas"))
    return F.aggregate("quotas", start, source)["quotas"]


def shard_quotas(blocks: DataFrame, levels: int = TREE_LEVELS, seed: int = 0) -> DataFrame:
    """(rank, ends) from ``blocks`` (rank, quota): after each shard, how many blocks of a source are dealt."""
    in_order = F.array_sort(F.collect_list(F.struct("rank", "quota")))
    nodes = blocks.groupBy().agg(in_order.alias("s")).select(F.lit(1).cast("long").alias("node"), F.col("s.quota").alias("quotas"), F.col("s.rank").alias("ranks"))
    for _ in range(levels):
        halves = nodes.withColumn("left", _left_quotas(seed))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        children = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("quotas")), F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))
        nodes = halves.select("ranks", F.explode(children).alias("child")).select("child.node", "child.quotas", "ranks")
    dealt = nodes.select("node", F.explode(F.arrays_zip("ranks", "quotas")).alias("q")).groupBy("q.ranks").agg(F.array_sort(F.collect_list(F.struct("node", "q.quotas"))).alias("by_shard"))
    sums = F.aggregate("by_shard", F.expr("CAST(array() AS array<bigint>)"), lambda ends, q: F.concat(ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + q["quotas"])))
    return dealt.select(F.col("ranks").alias("rank"), sums.alias("ends"))


def plan_mixture(docs: DataFrame, percent: int = 150, most_passes: int = 2, levels: int = TREE_LEVELS, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, placements) for every row of ``docs`` (doc_id, source, text).

    ``placements`` has (shard, position, words) for each time the mixture takes the document,
    always with all its words. Within a shard, documents are in order of position. A null text
    has size 0, a null source is a source of its own. Documents without words are taken with
    their block and add nothing. Rows that repeat a doc_id are separate documents; only rows
    with the same doc_id, source and text are taken alike. An empty table gives an empty plan.
    """
    return _plan(docs, percent, most_passes, levels, seed).select("doc_id", "size", "source_size", "target", "placements")


def _plan(docs: DataFrame, percent: int, most_passes: int, levels: int, seed: int) -> DataFrame:
    """The plan with each row's ``source`` and ``text_hash``, which with its doc_id tell it apart."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = reliable_checkpoint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64("text").alias("text_hash"), size.alias("size")))
    targets = reliable_checkpoint(source_targets(sizes, percent, most_passes))

    n_blocks = F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.floor(F.col("documents") / BLOCK_DOCUMENTS)))
    target = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(target / F.greatest(F.col("source_size"), F.lit(1)))).otherwise(0).cast("long")
    sources = targets.select("source", "rank", "source_size", "target", n_blocks.alias("n_blocks"), passes.alias("passes"), (target - passes * F.col("source_size")).alias("rest"))
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    placed = placed.withColumn("block", _draw(F.col("n_blocks"), F.lit(seed), F.col("doc_id"), F.lit("block")))

    in_source = Window.partitionBy("rank").orderBy(F.xxhash64(F.lit(seed), "rank", "block"), "block")
    blocks = placed.groupBy("rank", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
    blocks = blocks.select("rank", "block", "passes", F.row_number().over(in_source).alias("turn"), F.count(F.lit(1)).over(Window.partitionBy("rank")).alias("turns"), "words", (F.col("rest") - F.sum("words").over(in_source) + F.col("words")).alias("left"))
    blocks = reliable_checkpoint(blocks.withColumn("last", F.col("left") > 0).withColumn("wanted", F.greatest(F.lit(0).cast("long"), F.least("left", "words"))))
    quotas = blocks.groupBy("rank").agg(F.sum(F.col("passes") + F.col("last").cast("long")).alias("quota"))
    dealt = blocks.join(shard_quotas(quotas, levels, seed), "rank")
    # A source's blocks queue up pass after pass; a shard takes those up to its end.
    shard = lambda turn: F.size(F.filter("ends", lambda end: end < turn))
    last = F.when(F.col("last"), F.array(F.col("passes"))).otherwise(F.expr("CAST(array() AS array<bigint>)"))
    whole = F.when(F.col("passes") > 0, F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)).otherwise(F.expr("CAST(array() AS array<bigint>)"))
    shards = F.transform(F.concat(whole, last), lambda k: shard(k * F.col("turns") + F.col("turn")))
    dealt = dealt.select("rank", "block", "last", "wanted", F.col("words").alias("block_words"), shards.alias("shards"), "passes")

    found = placed.drop("passes", "rest", "n_blocks").join(dealt, ["rank", "block"])
    # Only a block that is taken in part needs its documents in order.
    partial = (F.col("wanted") > 0) & (F.col("wanted") < F.col("block_words"))
    in_block = Window.partitionBy("rank", "block").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "text_hash")
    alike = F.sum("size").over(Window.partitionBy("rank", "block", "doc_id", "text_hash"))
    through = F.sum("size").over(in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cut = found.filter(partial).withColumn("alike", alike).withColumn("before", through - F.col("alike"))
    left = F.col("wanted") - F.col("before")
    cut = cut.withColumn("extra", F.when((left > 0) & (2 * left >= F.col("alike")), F.col("size")).otherwise(0).cast("long")).drop("alike")
    full = found.filter(~partial).withColumn("before", F.lit(0).cast("long")).withColumn("extra", F.when(F.col("last"), F.col("size")).otherwise(0).cast("long"))
    position = lambda k: F.xxhash64(F.lit(seed), F.col("doc_id"), k)
    placements = F.transform("shards", lambda s, k: F.struct(s.alias("shard"), position(k).alias("position"), F.when(k < F.col("passes"), F.col("size")).otherwise(F.col("extra")).alias("words")))
    used = F.filter(placements, lambda p: (p["words"] > 0) | (F.col("size") == 0))
    return full.unionByName(cut).select("doc_id", "source", "text_hash", "size", "source_size", "target", used.alias("placements"))


def mix_sources(docs: DataFrame, percent: int = 150, most_passes: int = 2, levels: int = TREE_LEVELS, seed: int = 0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, repeated or left out as planned, all columns unchanged.

    Rows come shard by shard, each shard in its shuffled order.
    """
    plan = _plan(docs, percent, most_passes, levels, seed).filter(F.size("placements") > 0)
    plan = plan.select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "text_hash", "placements"))).dropDuplicates(["_doc_id", "_source", "_text_hash"])
    whole = docs.select(F.struct("*").alias("row"))  # keeps the columns apart from the plan's
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("_doc_id")) & F.col("row.source").eqNullSafe(F.col("_source")) & (F.xxhash64("row.text") == F.col("_text_hash"))
    taken = whole.join(plan, same).select("row", F.explode("_placements").alias("taken"))
    return taken.repartitionByRange("taken.shard", "taken.position").sortWithinPartitions("taken.shard", "taken.position").select("row.*")
