"""Join helpers: dimension key checks and NULL-safe joins.

Joins are written without broadcast hints. Spark broadcasts a side only when
its size (estimated from statistics, and measured again at run time by
adaptive execution) is below ``spark.sql.autoBroadcastJoinThreshold`` and
``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that it plans a
shuffle join, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count ``n_rows``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_unique_keys(df: DataFrame, keys: Sequence[str], name: str = "dimension") -> None:
    """Raise ValueError when a key of ``df`` occurs on more than one row.

    A join to a dimension with repeated keys multiplies fact rows; call this
    before an enrichment that must keep the fact's row count.
    """
    bad = duplicate_keys(df, keys).limit(5).collect()
    if bad:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise ValueError(f"{name} has repeated keys {list(keys)}: {shown}")


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the key columns appear once.

    The right side's keys are renamed first, so both sides may derive from the
    same frame without ambiguous column references.
    """
    keys = list(keys)
    tmp = {k: f"__r_{i}" for i, k in enumerate(keys)}
    r = right.withColumnsRenamed(tmp)
    cond = [F.col(k).eqNullSafe(F.col(tmp[k])) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*tmp.values())
