"""Token ids of many texts at once: equal pieces are found by hash and encoded once.

A tokenizer first splits a text into pieces (words, numbers, other symbols) and
encodes each by itself. For texts of plain letters the split is computed for a
whole batch with array operations; other texts go through the tokenizer's own
pattern one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from ledger_spark.llm.frames import document_runs, text_bytes
from ledger_spark.llm.hashing import R_INVERSE, RUN_BYTES, byte_table, mixed, powers, running_sums

SPACE, LETTER, DIGIT, OTHER = range(4)
#: Encoded pieces that a worker remembers, beyond which it starts anew.
MOST_PIECES = 1_000_000
#: Lead byte of the letters from A with grave to y with diaeresis; the two signs among them are no letters.
LATIN, SIGNS = 0xC3, (0x97, 0xB7)


def byte_classes() -> np.ndarray:
    out = np.full(256, OTHER, np.uint8)
    out[[9, 10, 13, 32]] = SPACE
    out[48:58] = DIGIT
    out[65:91] = out[97:123] = out[128:] = LETTER
    return out


def _marked(*codes: int) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(codes)] = True
    return out


APOSTROPHES_AND_CONTROLS = _marked(39, 127, *(c for c in range(32) if c not in (9, 10, 13)))
AFTER_LATIN = _marked(*(c for c in range(0x80, 0xC0) if c not in SIGNS))


def plain_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold only ASCII without apostrophes and rare controls, and accented Latin letters."""
    odd = APOSTROPHES_AND_CONTROLS[data]
    wide = np.flatnonzero(data >= 0x80)
    odd[wide] = (data[wide] != LATIN) & ~((data[wide - 1] == LATIN) & AFTER_LATIN[data[wide]])
    seen = np.append(0, np.cumsum(odd))
    return seen[offsets[1:]] == seen[offsets[:-1]]


class PieceEncoder:
    """Encodes whole texts; remembers the ids of pieces by hash.

    ``encode`` gives the joined ids of a list of pieces and the number of ids of each, ``bounds`` the starts and
    ends of the pieces of plain texts from their bytes and document edges, and
    ``encode_text`` the ids of any single text.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], encode_text: Callable[[str], list[int]],
                 bounds: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], lower_case: bool,
                 most_pieces: int = MOST_PIECES):
        self.encode, self.encode_text, self.bounds, self.lower_case = encode, encode_text, bounds, lower_case
        self.table, self.most_pieces = byte_table(fold_case=False), most_pieces
        self.clear()

    def clear(self) -> None:
        # Sorted hashes and the place of each piece, up to a last entry that stands for none.
        self.hashes, self.places = np.array([2**64 - 1], np.uint64), np.array([-1], np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def batch_ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text (NULL: none)."""
        data, offsets = text_bytes(texts)
        out: list[np.ndarray] = []
        for a, b in document_runs(offsets, RUN_BYTES):
            run, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            plain = plain_texts(run, edges)
            if plain.all():
                out += self._plain_ids(run, edges)
                continue
            some = texts.slice(a, b - a)
            found = iter(self._plain_ids(*_own_bytes(some.filter(pa.array(plain)))))
            out += [next(found) if p else np.array(self.encode_text(t.as_py()), np.int32) for p, t in zip(plain, some)]
        return out

    def _plain_ids(self, data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.int32)] * (len(edges) - 1)
        if self.lower_case:
            latin = (np.append(np.uint8(0), data[:-1]) == LATIN) & (data < 0x9F)
            data = data + np.uint8(32) * (((data >= 65) & (data <= 90)) | latin)
        starts, ends = self.bounds(data, edges)
        sums = running_sums(data, self.table)
        hashes = mixed((sums[ends] - sums[starts]) * powers(R_INVERSE, len(data))[starts])
        which, unique = pd.factorize(hashes)
        if len(self.places) > self.most_pieces:
            self.clear()
        near = np.searchsorted(self.hashes, unique)
        place = np.where(self.hashes[near] == unique, self.places[near], -1)
        unseen = np.flatnonzero(place < 0)
        if len(unseen):
            raw, first = data.tobytes(), np.zeros(len(unique), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            at = first[unseen]
            place[unseen] = self._remember(unique[unseen], near[unseen],
                                           [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist())])
        place = place[which]
        size = self.sizes[place]
        after = np.append(0, np.cumsum(size))
        steps = np.arange(after[-1]) + np.repeat(self.starts[place] - after[:-1], size)
        return np.split(self.ids[steps], after[np.searchsorted(starts, edges[1:-1])])

    def _remember(self, keys: np.ndarray, near: np.ndarray, pieces: list[str]) -> np.ndarray:
        flat, sizes = self.encode(pieces)
        n = len(self.places) - 1
        self.ids = _room(self.ids, self.used + len(flat))
        self.starts, self.sizes = _room(self.starts, n + len(keys)), _room(self.sizes, n + len(keys))
        self.ids[self.used:self.used + len(flat)] = flat
        self.sizes[n:n + len(keys)] = sizes
        self.starts[n:n + len(keys)] = self.used + np.cumsum(sizes) - sizes
        self.used += len(flat)
        new, order = np.arange(n, n + len(keys)), np.argsort(keys)
        self.hashes = np.insert(self.hashes, near[order], keys[order])
        self.places = np.insert(self.places, near[order], new[order])
        return new


def _own_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def class_runs(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each byte, and where a run of one class starts within a document."""
    kinds = byte_classes()[data]
    starts = np.append(True, kinds[1:] != kinds[:-1])
    starts[edges[edges < len(data)]] = True
    return kinds, starts
