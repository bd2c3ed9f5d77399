"""Merging differing spellings of one director, actor or genre.

Names are compared by a key: composed Unicode, white space trimmed and single, case folded.
Accents count. Of the cleaned spellings with one key, the one that most films hold stands for
all. Names are counted with partial aggregation, so a genre that a third of all films share
never meets in one task.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_LIST = ", ?"  # a comma and at most one space separate the names of a list


def _forms(name: str) -> Column:
    """A struct (clean, key) for each name; each distinct name of a batch is worked out once."""

    @F.arrow_udf("clean string, key string")
    def forms(names: pa.Array) -> pa.Array:
        known = names.dictionary_encode()
        clean = [" ".join(normalize("NFC", n).split()) for n in known.dictionary.to_pylist()]
        keys = [normalize("NFC", c.casefold()) for c in clean]
        return pa.StructArray.from_arrays([pa.array(clean, pa.string()), pa.array(keys, pa.string())], ["clean", "key"]).take(known.indices)

    return forms(name)


def held_names(films: DataFrame) -> DataFrame:
    """(movie_id, kind, pos, name, clean, key): each film's names, each once per kind, in list order.

    Names that are blank are left out.
    """
    kinds = {"director": F.array("director"), "actor": F.split("stars", _LIST, -1), "genre": F.split("genre", _LIST, -1)}
    lists = F.array(*(F.struct(F.lit(kind).alias("kind"), F.array_distinct(names).alias("names")) for kind, names in kinds.items()))
    held = films.select("movie_id", F.inline(lists)).select("movie_id", "kind", F.posexplode("names").alias("pos", "name"))
    return held.filter("name IS NOT NULL").select("*", _forms("name").alias("form")).select("movie_id", "kind", "pos", "name", "form.*").filter("key <> ''")


def conform_names(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The names with their merged spelling, and ``films`` under the merged names.

    The first has (kind, name, canonical_name, films), a row per exact name. In the second each
    list holds a name once, in list order; a blank director becomes null. Merging the merged
    films again changes nothing.
    """
    held = reliable_checkpoint(held_names(films))
    spellings = held.dropDuplicates(["movie_id", "kind", "clean"]).groupBy("kind", "key", "clean").agg(F.count(F.lit(1)).alias("holders"))
    first = F.min(F.struct((-F.col("holders")).alias("order"), "clean"))["clean"]
    canonical = reliable_checkpoint(spellings.groupBy("kind", "key").agg(first.alias("canonical_name")))
    counted = held.groupBy("kind", "name", "key").agg(F.count(F.lit(1)).alias("films"))
    names = counted.join(canonical, ["kind", "key"]).select("kind", "name", "canonical_name", "films")

    merged = held.join(canonical, ["kind", "key"])
    in_order = lambda kind: F.array_distinct(F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("pos", "canonical_name"))))["canonical_name"])
    lists = merged.groupBy("movie_id").agg(*(in_order(kind).alias(f"_{kind}") for kind in ("director", "actor", "genre")))
    joined = lambda column, names: F.when(F.col(column).isNotNull(), F.coalesce(F.array_join(names, ", "), F.lit("")))
    renamed = {"director": F.get("_director", F.lit(0)), "stars": joined("stars", "_actor"), "genre": joined("genre", "_genre")}
    return names, films.join(lists, "movie_id", "left").withColumns(renamed).select(films.columns)


def director_names(films: DataFrame) -> DataFrame:
    """(movie_id, name): each film's director in composed Unicode without outer white space, blank ones left out."""

    @F.arrow_udf("string")
    def trimmed(names: pa.Array) -> pa.Array:
        known = names.dictionary_encode()
        return pa.array([normalize("NFC", name).strip() for name in known.dictionary.to_pylist()], pa.string()).take(known.indices)

    return films.filter("director IS NOT NULL").select("movie_id", trimmed("director").alias("name")).filter("name <> ''")


def _shortened(name: Column) -> Column:
    """A hash of every text that deleting up to two characters leaves of a name."""
    without = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    once = lambda text: F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: without(text, i))).otherwise(F.array().cast("array<string>"))
    ones = F.array_distinct(once(name))
    return F.transform(F.array_distinct(F.concat(F.array(name), ones, F.flatten(F.transform(ones, once)))), lambda text: F.xxhash64(text))


def misspelt_names(names: DataFrame) -> DataFrame:
    """(name_a, name_b, edits, films_a, films_b): pairs of different names at most two edits apart.

    ``names`` has a row per film with its ``name``. Two names that close leave a common text when up
    to two characters are deleted from each, so only names that share one are compared. Such texts
    are as rare as the names, unlike shared first names, which very many people have. A name of n
    characters has about n * n / 2 of them.
    """
    counted = reliable_checkpoint(names.groupBy("name").agg(F.count(F.lit(1)).alias("films")))
    keyed = reliable_checkpoint(counted.select("name", F.explode(_shortened(F.col("name"))).alias("key")))
    shared = keyed.groupBy("key").agg(F.min("name").alias("least"), F.max("name").alias("most")).filter("least < most").select("key")
    keyed = reliable_checkpoint(keyed.join(shared, "key"))
    pairs = keyed.select("key", F.col("name").alias("name_a")).join(keyed.select("key", F.col("name").alias("name_b")), "key")
    pairs = pairs.filter("name_a < name_b").select("name_a", "name_b").distinct()
    near = pairs.select("*", F.levenshtein("name_a", "name_b", 2).alias("edits")).filter("edits BETWEEN 1 AND 2")
    films = lambda side: counted.select(F.col("name").alias(f"name_{side}"), F.col("films").alias(f"films_{side}"))
    return near.join(films("a"), "name_a").join(films("b"), "name_b").select("name_a", "name_b", "edits", "films_a", "films_b")
