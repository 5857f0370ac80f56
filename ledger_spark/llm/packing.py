"""Packing of tokenised documents into sequences of bounded length by sum of squares."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from ledger_spark.llm.pieces import DIGIT, SPACE, PieceEncoder, class_runs
from ledger_spark.session import stored

ROWS_AT_ONCE = 500
#: Pieces packed together by one task.
GROUP_PIECES = 100_000


def word_bounds(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters or of other symbols, and single digits, of plain texts."""
    kinds, starts = class_runs(data, edges)
    starts |= kinds == DIGIT
    cuts = np.append(np.flatnonzero(starts), len(data))
    words = kinds[cuts[:-1]] != SPACE
    return cuts[:-1][words], cuts[1:][words]


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    """Encoder for a tokenizer file that lower-cases, splits as ``word_bounds`` does and marks word ends with ``</w>``."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(tokenizer.encode(" ".join(words), add_special_tokens=False).ids, np.int32)
        return ids, np.diff(np.flatnonzero(last[ids]), prepend=-1)

    return PieceEncoder(encode, lambda text: tokenizer.encode(text, add_special_tokens=False).ids, word_bounds,
                        lower_case=True, most_pieces=300_000)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids``, the token ids as little-endian unsigned 32-bit
    integers. A NULL or empty text is the end id alone. ``tokenizer_file`` must be
    readable at the same path on every executor.
    """
    def run(batches):
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = [np.append(x, end_id).astype("<u4") for x in encoder.batch_ids(rows["text"])]
                cuts = [(i, k) for i, x in enumerate(ids) for k in range(0, len(x), capacity)]
                owner = np.array([i for i, _ in cuts])
                start = np.array([k for _, k in cuts], np.int64)
                bodies = [ids[i][k:k + capacity].tobytes() for i, k in cuts]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"].take(pa.array(owner)), pa.array((start // capacity).astype(np.int32)), pa.array(start),
                     pa.array([len(b) // 4 for b in bodies], pa.int64()), pa.array(bodies, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
        encoder.clear()  # Spark keeps the worker for other tasks

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest first.

    A piece goes into the open bin that leaves the smallest sum of squared
    counts of open bins per residual gap, which keeps many different gaps open;
    a new bin is opened only if no open one has room.
    """
    open_bins = np.zeros(capacity + 1, np.int64)  # by gap; full bins are closed
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        before, after = open_bins[n:], open_bins[:capacity + 1 - n]
        # Moving a bin from gap g to g - n changes the sum by 2 * (count[g - n] - count[g] + 1), or less if it gets full.
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if before[0]:
            change[0] = 1 - 2 * before[0]
        gap = n + int(change.argmin())
        if not open_bins[gap]:
            gap = capacity
            by_gap[gap].append(used)
            open_bins[gap] += 1
            used += 1
        bins[i], offsets[i] = by_gap[gap].pop(), capacity - gap
        open_bins[gap] -= 1
        if gap > n:
            by_gap[gap - n].append(int(bins[i]))
            open_bins[gap - n] += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``id_col``, ``piece``, ``length`` and any others).

    Pieces are dealt to groups by hash and each group is packed by one task, in an
    order that their ids fix. Only the last few sequences of a group stay partly
    filled. ``pieces`` is read twice, so store it first if it is costly. Repeated
    rows are packed each.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(id_col, "piece", "start"), F.lit(groups)).cast("int"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([id_col, "piece"], kind="stable", ignore_index=True)
        bins, rows["offset"] = pack_lengths(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows["__group"].to_numpy(np.int64) * 2**32 + bins
        return rows

    schema = StructType([*dealt.schema, StructField("offset", LongType()), StructField("sequence_id", LongType())])
    return dealt.groupBy("__group").applyInPandas(pack, schema).drop("__group")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise and pack ``docs``: the token ids of every piece and their place.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids`` (see :func:`token_pieces`), ``offset``,
    ``sequence_id`` and ``ids_crc32``, a checksum of the ids; the ids of a sequence in order of ``offset`` are its tokens. The ids are stored once and only
    lengths are packed, so no task holds the tokens of a whole group.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id)
    pieces = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "token_pieces")
    placed = stored(pack_pieces(pieces.drop("ids"), id_col, capacity).select("__row", "offset", "sequence_id"), "places")
    return pieces.join(placed, "__row").drop("__row").withColumn("ids_crc32", F.crc32("ids"))
