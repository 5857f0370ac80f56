"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merge ranks are compiled lazily. Reading a piece of text byte by byte, a
state holds every way to go on that may still become the encoding: tokens found
but not yet certain, the token before them, and the bytes of a token still being
read. Two tokens may follow each other only if merging their joined bytes gives
the two back. Tokens on which all ways agree are emitted at once, after at most
one token length of lookahead; states that differ only in what was emitted are
one state. Each transition is computed once and then looked up. States are kept
as packed bytes, and both they and the pieces remembered are bounded, so a worker's
memory does not grow with the texts it has read.
"""

from __future__ import annotations

import base64
import codecs
import marshal
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark.llm.pieces import SPACE, PieceEncoder, class_runs

#: Splits text before merging: contractions, letters, digits, other symbols, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Compiled states of a worker, beyond which it starts anew.
MOST_STATES = 200_000
#: Encoded pieces that a worker remembers, beyond which it starts anew.
MOST_PIECES = 300_000
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class MergeTransducer:
    """Encodes pieces of text into token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.below: dict[int, int] = {}  # trie: node * 256 + byte to node
        self.token_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                node = self.below.get(key) or self.below.setdefault(key, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.clear()

    def clear(self) -> None:
        start = _packed((((), -1, 0),))
        self.numbers, self.states = {start: 0}, [start]
        self.moves: dict[int, int] = {}  # state * 256 + byte to state
        self.emitted: dict[int, tuple[int, ...]] = {}  # the tokens of those moves that make some certain
        self.follows: dict[int, bool] = {}

    def merge(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; (-1, -1) if merging its bytes doesn't give it."""
        if token not in self.halves:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else (-1, -1)
        return self.halves[token]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are merged.

        Merges are undone from the last to the first, always at the border. If the
        two parts at the border make a token that would have been merged before
        the merge just undone, the border does not hold.
        """
        if len(self.tokens[token]) > 1 and self.merge(token)[0] < 0:
            return False
        if before < 0:
            return True
        left, right, undone = before, token, len(self.tokens) + 1
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < undone:
                return False
            single_left, single_right = len(self.tokens[left]) == 1, len(self.tokens[right]) == 1
            if single_left and single_right:
                return True
            if single_right or (not single_left and left > right):
                undone, left = left, self.merge(left)[1]
            else:
                # Of equal merges the left one comes first, here the one across the border.
                undone, right = right + 1, self.merge(right)[0]

    def move(self, state: int, byte: int) -> int:
        """The next state; remembers it and the tokens that become certain."""
        ways = []
        for waiting, before, node in marshal.loads(self.states[state]):
            node = self.below.get(node << 8 | byte)
            if node is None:
                continue
            ways.append((waiting, before, node))
            token = self.token_at[node]
            if token >= 0:
                pair = before << 32 | token
                fits = self.follows.get(pair)
                if fits is None:
                    fits = self.follows[pair] = self.may_follow(before, token)
                if fits:
                    ways.append(((*waiting, token), token, 0))
        sure = ways[0][0]
        for waiting, _, _ in ways:
            while sure != waiting[:len(sure)]:
                sure = sure[:-1]
        key = state << 8 | byte
        if sure:
            self.emitted[key] = sure
            ways = [(waiting[len(sure):], before, node) for waiting, before, node in ways]
        after = _packed(tuple(ways))
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        self.moves[key] = number
        return number

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MOST_STATES:
            self.clear()
        state, tokens, moves, emitted = 0, [], self.moves, self.emitted
        for byte in piece:
            key = state << 8 | byte
            state = moves.get(key)
            if state is None:
                state = self.move(key >> 8, byte)
            if key in emitted:
                tokens += emitted[key]
        return tokens + list(next(waiting for waiting, _, node in marshal.loads(self.states[state]) if not node))


def _packed(ways: tuple) -> bytes:
    """A state in a fraction of its memory; version 2 gives equal states equal bytes."""
    return marshal.dumps(ways, 2)


def piece_bounds(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The split of ``PIECES`` for plain texts; the pieces leave no gap.

    A run of letters, digits or other symbols takes one blank before it along.
    The last character of a run of white space before other text is otherwise a
    piece of its own, and so are those before it.
    """
    kinds, starts = class_runs(data, edges)
    gap = kinds == SPACE
    last = gap & np.append(~gap[1:] & starts[1:], False)
    last[edges[1:][edges[1:] > 0] - 1] = False
    taken = np.append(False, (last & (data == 32))[:-1])
    starts = np.flatnonzero((starts | last) & ~taken)
    return starts, np.append(starts[1:], len(data))


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    transducer, cut = MergeTransducer(read_ranks(path)), regex.compile(PIECES).findall

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [transducer.encode(piece.encode()) for piece in pieces]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.array([len(x) for x in ids], np.int64)

    def encode_text(text: str) -> list[int]:
        return encode(cut(text))[0].tolist()

    return PieceEncoder(encode, encode_text, piece_bounds, lower_case=False, most_pieces=MOST_PIECES)


@lru_cache(maxsize=2)
def _tokens_of(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and where each rank's bytes start."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens]))


def stream_text(ids: np.ndarray, tokens: tuple[np.ndarray, np.ndarray], at_once: int = 65_536) -> Iterator[str]:
    """Decode a stretch of tokens at a time; a character whose bytes end in a later stretch waits for it."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    data, starts = tokens
    for at in range(0, len(ids), at_once):
        some = ids[at:at + at_once]
        size = starts[some + 1] - starts[some]
        steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - starts[some], size)
        yield utf8.decode(data[steps].tobytes())
    yield utf8.decode(b"", final=True)


def _encoded(rank_file: str):
    def run(batches):
        encoder = _encoder(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = encoder.batch_ids(rows["text"])
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))], ["id", "ids"])
    return run


def _decoded(rank_file: str):
    def run(batches):
        tokens = _tokens_of(rank_file)
        for batch in batches:
            ids = batch["ids"]
            cuts = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())).tolist()
            flat = ids.flatten().to_numpy()
            texts = ["".join(stream_text(flat[a:b], tokens)) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], ids, pa.array(texts, pa.string())], ["id", "ids", "text"])
    return run


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids``, one row per input row (NULL: no tokens).

    ``rank_file`` must be readable at the same path on every executor.
    """
    return _mapped(docs, id_col, text_col, _encoded(rank_file), "ids array<int>")


def decode_texts(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every list of token ids: ``id_col``, ``ids``, ``text``. NULL lists give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decoded(rank_file), f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode again in one worker: ``id_col``, ``ids`` and the decoded ``text``."""
    encode, decode = _encoded(rank_file), _decoded(rank_file)
    return _mapped(docs, id_col, text_col, lambda batches: decode(encode(batches)), "ids array<int>, text string")


def _mapped(docs: DataFrame, id_col: str, text_col: str, run, columns: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
