"""Spelling variants: words of a corpus that differ by one letter, and the form each stands for.

Comparing every word with every other is out of the question, and so is sending all possible
misspellings of every word through a shuffle. Instead each word's one-letter edits are made in
memory as hashes and looked up in Bloom filters of the vocabulary. Only edits that a filter
admits are shuffled, to an exact join with the vocabulary that removes false positives.

The filters are sharded by word length, since an edit's length is known, and blocked: a word
sets one bit in each of the eight 64-bit parts of a single block, so Spark builds them with
``bit_or`` and a lookup touches one place in memory. Their size is bounded: a vocabulary too
large for ``MOST_BLOCKS`` blocks is looked up in several passes, each with its own filters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .words import mix

BLOCK_WORDS, PARTS = 32, 8  # 16 bits a word
MOST_BLOCKS = 1 << 19  # 32 MB
LONGEST_SHARD = 64  # all longer words share a shard
_MOST_COUNTED = 500_000
_AT_ONCE = 1 << 20

_RANDOM = np.random.default_rng(31)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def _letters_hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over each row of letter codes, and the factor of each place."""
    factors = np.full(codes.shape[1], _BASE, np.uint64)
    factors[:1] = 1
    factors = np.multiply.accumulate(factors)
    sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    np.cumsum(codes * factors, axis=1, out=sums[:, 1:])
    return sums, factors


def _places(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(_BASE)) >> np.uint64(1)).view(np.int64)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length: which words have it, and their letters, a word in each row."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, _AT_ONCE // int(length))
        for i in range(0, len(at), step):
            yield at[i : i + step], np.frombuffer(b"".join(words[j] for j in at[i : i + step]), np.uint8).reshape(-1, length)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit key for each word; an edit of a word has the key of the word that it makes."""
    keys = np.zeros(len(words), np.uint64)
    for at, letters in _by_length(words):
        keys[at] = mix(_letters_hash(_CODES[letters])[0][:, -1])
    return keys


def edit_keys(words: list[bytes], alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(places of the words, keys of their edits, length of the edits), many at a time.

    Edits delete one letter, or replace one by a later letter of the alphabet. Seen from both
    words these are all insertions, deletions and replacements, each pair of words once.
    """
    for at, letters in _by_length(words):
        length = letters.shape[1]
        codes = _CODES[letters]
        sums, factors = _letters_hash(codes)
        whole = sums[:, -1:]
        shorter = sums[:, :-1] + (whole - sums[:, 1:]) * _INVERSE
        first = np.ones(letters.shape, bool)  # deleting any of several equal letters is the same
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, place = np.nonzero(first)
        yield at[row], mix(shorter[row, place]), length - 1
        step = max(1, _AT_ONCE // letters.size)
        for i in range(0, len(alphabet), step):
            new = alphabet[i : i + step]
            row, place, letter = np.nonzero(letters[:, :, None] < new)
            yield at[row], mix(whole[row, 0] + (_CODES[new[letter]] - codes[row, place]) * factors[place]), length


def count_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """(word, n): how often each word of at least ``least_letters`` letters occurs in ``docs`` (text).

    A word is a run of ASCII letters and the characters U+00C0 to U+00FF; A-Z count as a-z.
    """
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Latin-1 holds just the letters asked for, and bytes.lower() folds only A-Z.
                counts.update(word.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > _MOST_COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
        keys = word_keys(words)
        shards = pa.array([min(len(word), LONGEST_SHARD) for word in words], pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, shards, pa.array(keys.view(np.int64)), pa.array(_places(keys))], names=["word", "n", "shard", "key", "place"])


def _admitted(vocabulary: DataFrame) -> DataFrame:
    """(key, edit): the key of each word with those of its edits that may be words themselves."""
    spark = vocabulary.sparkSession
    alphabet = np.array(sorted(ord(row[0]) for row in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if row[0]), np.uint8)
    words = {row["shard"]: row["count"] for row in vocabulary.groupBy("shard").count().collect()}  # at most LONGEST_SHARD rows
    firsts, sizes, total = np.zeros(LONGEST_SHARD + 1, np.int64), np.zeros(LONGEST_SHARD + 1, np.int64), 0
    for shard in sorted(words):
        firsts[shard], sizes[shard] = total, -(-words[shard] // BLOCK_WORDS)
        total += int(sizes[shard])
    at = lambda numbers: F.element_at(F.array(*map(F.lit, numbers.tolist())), F.col("shard") + 1)
    bit = lambda part: F.expr(f"shiftleft(1L, CAST(shiftright(key, {6 * part}) & 63 AS INT))")
    blocks = vocabulary.select((at(firsts) + F.col("place") % at(sizes)).alias("block"), *(bit(i).alias(f"part_{i}") for i in range(PARTS)))
    blocks = reliable_checkpoint(blocks.groupBy("block").agg(*(F.bit_or(f"part_{i}").alias(f"part_{i}") for i in range(PARTS))))

    def admitted(start: int) -> DataFrame:
        found = blocks.filter(F.col("block").between(start, start + MOST_BLOCKS - 1)).toArrow()
        bits = np.zeros((min(MOST_BLOCKS, total - start), PARTS), np.uint64)
        for i in range(PARTS):
            bits[found["block"].to_numpy() - start, i] = found[f"part_{i}"].to_numpy().view(np.uint64)
        filters = spark.sparkContext.broadcast(bits)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = filters.value
            for batch in batches:
                own = batch.column("key").to_numpy()
                for rows, edits, length in edit_keys([word.encode("latin-1") for word in batch.column("word").to_pylist()], alphabet):
                    shard = min(length, LONGEST_SHARD)
                    if not sizes[shard]:
                        continue
                    block = firsts[shard] - start + _places(edits) % sizes[shard]
                    left = np.flatnonzero((block >= 0) & (block < len(bits)))
                    for i in range(PARTS):
                        left = left[bits[block[left], i] >> (edits[left] >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1) == 1]
                    yield pa.RecordBatch.from_arrays([pa.array(own[rows[left]]), pa.array(edits[left].view(np.int64))], names=["key", "edit"])

        return reliable_checkpoint(vocabulary.select("word", "key").mapInArrow(look_up, "key long, edit long"))

    return reduce(DataFrame.union, [admitted(start) for start in range(0, max(total, 1), MOST_BLOCKS)])


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead in the end.

    Each round doubles the steps taken. A form is far more frequent than its word, so chains
    are short.
    """
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = reliable_checkpoint(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent enough word of ``docs`` (text).

    Words are those of ``count_words`` that occur ``least_count`` times or more. Two are near
    if one letter inserted, deleted or replaced turns one into the other; ``n_near`` counts a
    word's near words. Its ``form`` is the most frequent of them, the first in code-point order
    among equals, if it occurs at least ``ratio`` times as often, else null. ``root`` is where
    following forms ends, the word itself if it has none. Null and empty texts have no words;
    without words the result is empty. Other columns of ``docs`` are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead back to their words")
    frequent = count_words(docs, least_letters).filter(F.col("n") >= least_count)
    vocabulary = reliable_checkpoint(frequent.mapInArrow(_keyed, "word string, n long, shard int, key long, place long"))
    # Different words can have equal keys. A pair of keys must then be there once, and its words are compared.
    admitted = _admitted(vocabulary).repartition("edit").distinct()
    made = vocabulary.select(F.col("key").alias("edit"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = admitted.join(made, "edit").join(vocabulary.select("key", "word", "n"), "key").filter(F.levenshtein("word", "near") == 1)
    pairs = reliable_checkpoint(pairs.select("word", "n", "near", "near_n"))
    pairs = pairs.union(pairs.select("near", "near_n", "word", "n"))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"))
    # Of the near words, few are frequent enough to be a form.
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    forms = pairs.filter(F.col("near_n") >= ratio * F.col("n")).groupBy("word").agg(first)
    forms = reliable_checkpoint(forms.select("word", F.col("first.near").alias("form"), (-F.col("first.less")).alias("form_n")))
    roots = forms.join(_last_forms(forms), "word")
    return (
        vocabulary.select("word", "n")
        .join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
