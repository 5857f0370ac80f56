"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of the hash range in which the rows of a shard are numbered separately.
SLICE_BITS = 12


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it jumps ahead through shard counts until it would pass ``shards``.

    Growing to one more shard moves a key only into the new shard.
    """
    state = keys.astype(np.uint64)
    shard = np.full(len(state), -1, np.int64)
    ahead = np.zeros(len(state), np.int64)
    while len(moving := np.flatnonzero(ahead < shards)):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
    return shard


PLACE = ("shard", "slot", "grown_shard")


def shard_of(key_hash: Column, shards: int) -> Column:
    """Shard number of a 64-bit hash column."""
    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_shards(keys.to_numpy(np.int64), shards).astype(np.int32))
    return assign(key_hash)


def assign_shards(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` (the shard with one more shard) to ``rows``, or replace columns of these names.

    Only the key and the number of shards decide the shard; equal keys share it,
    NULL keys too. Slots number a shard's rows from 0 without gaps, in hash
    order. The hash range is cut into slices that are counted first and then
    numbered side by side, so no shard is sorted by one task.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key_hash = F.xxhash64(key_col)

    def placed(df: DataFrame) -> DataFrame:
        return (df.withColumn("__hash", key_hash).withColumn("shard", shard_of(F.col("__hash"), shards))
                .withColumn("__slice", F.shiftrightunsigned("__hash", 64 - SLICE_BITS)))

    counts = placed(rows.select(key_col)).groupBy("shard", "__slice").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__slice").orderBy("__hash", key_col)
    return (placed(rows).join(starts, ["shard", "__slice"])
            .withColumn("slot", F.col("__start") + F.row_number().over(within) - 1)
            .withColumn("grown_shard", shard_of(F.col("__hash"), shards + 1))
            .select(*[c for c in rows.columns if c not in PLACE], *PLACE))


def write_shards(rows: DataFrame, key_col: str, shards: int, path: str) -> None:
    """Write ``rows`` as Parquet, one folder per shard."""
    (assign_shards(rows, key_col, shards).drop("grown_shard").hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))
