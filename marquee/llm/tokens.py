"""Encoding texts with a tokenizer file, piece by piece.

Where a tokenizer drops white space and splits words from punctuation, a text's tokens are
those of its pieces, one after the other: runs of letters, and what stands between them. Each
distinct piece is encoded once and then looked up by its hash, many texts at a time. That is
many times faster than encoding whole texts and gives the same ids. Tokenizers without that
property, and texts in which pieces could interact, are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

from .words import span_hashes

_LETTERS = "a-zß-öø-ÿ"  # Latin letters that no normaliser changes
_WORD = re.compile(f"[{_LETTERS}]+")
_MOST_PIECES = 1_500_000
_SLOTS = 1 << 22
_GROUP_BYTES, _MOST_BYTES = 1 << 17, 1 << 24

_SPACE, _LETTER, _OTHER, _APOSTROPHE, _WIDE = range(5)
_KIND = np.array([_WIDE if b >= 0x80 else _SPACE if b == 0x20 or 9 <= b <= 13 else _LETTER if chr(b).isalpha() else _APOSTROPHE if b == 0x27 else _OTHER for b in range(256)], np.int8)
#: Whether a piece ends between two kinds of byte. An apostrophe may begin a suffix such as 's.
_ENDS = np.zeros((5, 5), bool)
_ENDS[_SPACE, 1:] = _ENDS[1:, _SPACE] = True
_SPACE_ENDS = _ENDS.copy()
_ENDS[_LETTER, [_OTHER, _APOSTROPHE]] = _ENDS[_OTHER, _LETTER] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spans(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kinds = np.zeros(len(data) + 2, np.int8)
    kinds[1:-1] = _KIND[np.frombuffer(data, np.uint8)]
    cuts = np.flatnonzero(ends.ravel()[kinds[:-1] * np.int8(5) + kinds[1:]])
    inside = kinds[cuts[:-1] + 1] != _SPACE
    return cuts[:-1][inside], cuts[1:][inside]


def pieces(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each piece of a text starts and ends."""
    return _spans(data, _ENDS)


def chunks(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each run of anything but ASCII white space starts and ends."""
    return _spans(data, _SPACE_ENDS)


class Encoder:
    """A tokenizer file with a table of the pieces seen so far, kept to a fixed number."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        probe = "Ab's, it'll (cd) e-f.\n\n1a b2 'tis \t#x&& y..."
        # Pieces are looked up in small letters, which a tokenizer that keeps capitals doesn't allow.
        cut = [probe.encode()[a:b].lower().decode() for a, b in zip(*pieces(probe.encode()), strict=True)]
        self.by_piece = self.whole(probe).tolist() == [i for piece in cut for i in self.whole(piece).tolist()]
        letters = [chr(c) for c in range(256) if _WORD.fullmatch(chr(c))]
        self.by_letter = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters} if self.by_piece else {}
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(_SLOTS, np.uint64)
        self.entry = np.zeros(_SLOTS, np.int32)
        self.first, self.count = np.zeros(_MOST_PIECES + 1, np.int64), np.zeros(_MOST_PIECES + 1, np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.known = self.pooled = 0

    def whole(self, text: str) -> np.ndarray:
        """The ids of a text, encoded as a whole."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        left, slots = np.arange(len(hashes)), (hashes >> np.uint64(42)).astype(np.int64)
        while len(left):
            there = self.hashes[slots]
            hit = there == hashes[left]
            found[left[hit]] = self.entry[slots[hit]]
            on = ~hit & (there != 0)
            left, slots = left[on], (slots[on] + 1) % _SLOTS
        return found

    def _piece_ids(self, piece: str) -> list[int]:
        if _WORD.fullmatch(piece):
            return [t.id for t in self.model.tokenize(piece.translate(self.by_letter))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, new: list[str]) -> None:
        """Adds pieces that aren't in the table; their hashes are distinct."""
        ids = [self._piece_ids(piece) for piece in new]
        counts = np.array([len(x) for x in ids])
        pooled = self.pooled + int(counts.sum())
        if pooled > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(pooled, np.uint32)])
        self.pool[self.pooled : pooled] = [i for x in ids for i in x]
        entries = self.known + np.arange(len(new))
        self.first[entries], self.count[entries] = self.pooled + np.cumsum(counts) - counts, counts
        self.known, self.pooled = self.known + len(new), pooled
        slots = (hashes >> np.uint64(42)).astype(np.int64)
        while len(hashes):
            free = np.flatnonzero(self.hashes[slots] == 0)
            _, one_each = np.unique(slots[free], return_index=True)
            placed = free[one_each]
            self.hashes[slots[placed]], self.entry[slots[placed]] = hashes[placed], entries[placed]
            rest = np.ones(len(hashes), bool)
            rest[placed] = False
            hashes, entries, slots = hashes[rest], entries[rest], (slots[rest] + 1) % _SLOTS

    def entries(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each piece of a text its start, its end and its entry in the table."""
        starts, ends = pieces(data)
        hashes = span_hashes(data, starts, ends)
        found = self._find(hashes)
        if len(new := np.flatnonzero(found < 0)):
            _, at = np.unique(hashes[new], return_index=True)
            if self.known + len(at) > _MOST_PIECES:
                self._clear()
                new = np.arange(len(hashes))
                _, at = np.unique(hashes, return_index=True)
            new = new[at]
            self._learn(hashes[new], [data[a:b].lower().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            found = self._find(hashes)
        return starts, ends, found

    def fits(self, data: bytes) -> bool:
        """Whether pieces can't interact: special tokens, combining marks, one huge text."""
        return self.by_piece and len(data) <= _MOST_BYTES and b"<|" not in data and b"\xcc" not in data and b"\xcd" not in data

    def batches(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of texts in order: all their ids, and the number of ids of each text."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode()
            if not self.fits(data):
                yield from self._group(group)
                group, size = [], 0
                ids = self.whole(text or "")
                yield ids, np.array([len(ids)])
                continue
            group.append(data)
            size += len(data) + 1
            if size > _GROUP_BYTES:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, group: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not group:
            return
        starts, _, found = self.entries(b"\n".join(group))
        counts = self.count[found].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self.first[found] - before[:-1], counts) + np.arange(before[-1])
        text_ends = np.cumsum([len(data) + 1 for data in group])
        yield self.pool[places], np.diff(before[np.searchsorted(starts, text_ends)], prepend=0)


@cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; later tasks go on using its table."""
    return Encoder(path)
