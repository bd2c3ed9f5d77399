"""Spelling variants against trying every edit of every word, on words made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from marquee.llm import spelling

LETTERS = "abcé"


def made_up_texts() -> list[str]:
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list(LETTERS), rng.integers(2, 6))) for _ in range(120)]
    shares = 1 / np.arange(1, 121) ** 1.5  # some words are far more frequent than others
    return [" ".join(rng.choice(words, 60, p=shares / shares.sum())) for _ in range(40)]


def expected(counts: Counter, ratio: int) -> dict:
    def near(word: str) -> list[str]:
        made = {word[:i] + c + word[i + cut :] for i in range(len(word) + 1) for cut in (0, 1) for c in ("", *LETTERS) if i + cut <= len(word)}
        return sorted(w for w in made - {word} if w in counts)

    best = {w: min(near(w), key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near(w)), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("most_blocks", [1 << 19, 1])
def test_variants_match_trying_every_edit(spark, monkeypatch, most_blocks):
    # With room for one block only, the vocabulary is looked up in several passes.
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "12 --"]], "text string, word string")
    counts = Counter(w for t in texts for w in t.split() if len(w) >= 2)
    counts = Counter({w: n for w, n in counts.items() if n >= 2})
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs, 2, 2, 2).collect()}
    assert any(form and form != root for form, root, *_ in got.values())
    assert got == expected(counts, 2)


def test_only_latin_letters_make_words_and_only_ascii_folds(spark):
    docs = spark.createDataFrame([("Ünïcode ünïcode ABCDEFG1abcdefg ſabcdefg",)], "text string")
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {"Ünïcode": 1, "ünïcode": 1, "abcdefg": 3}


def test_very_long_words_and_no_words(spark):
    long = "ab" * 20_000
    docs = spark.createDataFrame([(f"{long} {long} {long[:-1]} {long[:-1]}",)], "text string")
    assert {r["n_near"] for r in spelling.spelling_variants(docs).collect()} == {1}
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()
