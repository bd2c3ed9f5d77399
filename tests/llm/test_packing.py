"""Packing: every token once, hardly any padding, and first-fit decreasing as by hand."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import packing
from marquee.llm.tokens import Encoder, tokenizer_path


@pytest.mark.parametrize("seed", range(5))
def test_bins_are_those_of_first_fit_decreasing(seed):
    sizes = np.random.default_rng(seed).integers(1, 101, 300)
    rooms, want = [], np.zeros(300, int)
    for i in np.argsort(-sizes, kind="stable"):
        bin_ = next((b for b, room in enumerate(rooms) if room >= sizes[i]), len(rooms))
        rooms += [100] * (bin_ == len(rooms))
        rooms[bin_] -= sizes[i]
        want[i] = bin_
    assert packing.first_fit_decreasing(sizes, 100).tolist() == want.tolist()


@pytest.mark.parametrize("sizes", [[1], [100], [51] * 9, [7, 93, 60, 3], list(range(1, 100)), []])
def test_sequences_hold_each_token_once(sizes):
    sequences = packing.pack(np.array(sizes, np.int64), 100, 4)
    held = sorted((item, start + i) for pieces in sequences for item, start, size in pieces for i in range(size))
    assert held == [(item, i) for item, size in enumerate(sizes) for i in range(size)]
    for pieces in sequences:
        length = sum(size for _, _, size in pieces)
        assert 96 < length <= 100 or length.bit_count() == 1


def test_documents_come_back_whole(spark, monkeypatch):
    # Made-up texts: null, empty, repeated rows, one longer than many sequences.
    texts = [(1, None), (2, ""), (3, "one two three"), (3, "one two three"), (None, "no id"), (4, "long words " * 9000)] + [(i, "some words " * (i % 90)) for i in range(10, 200)]
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id int, text string, start int")
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, length=256).collect()
    known = Encoder(path)
    want = sorted(((d is None, d or 0, [*known.whole(t or "").tolist(), 1]) for d, t in texts), key=str)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"])
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    got = []
    for doc_id, own in documents.items():
        copies = sum(p["start"] == 0 for p in own)
        ids = [i for p in sorted(own, key=lambda p: p["start"])[::copies] for i in np.frombuffer(p["ids"], "<u4").tolist()]
        assert len(ids) == own[0]["doc_tokens"]
        got += [(doc_id is None, doc_id or 0, ids)] * copies
    assert sorted(got, key=str) == want
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    assert packing.pack_documents(docs.limit(0), path).isEmpty()
