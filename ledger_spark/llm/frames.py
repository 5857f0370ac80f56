"""Helpers shared by the corpus operators: stored intermediates and Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledger_spark.session import shared_dir


def share_package(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package from the folder where the driver found it.

    Not needed where the package is installed on the executors or sent with
    ``--py-files``; harmless there.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
    return spark


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand texts to Python workers in smaller batches than Spark's default, unless the session sets its own size.

    Whole documents are large rows, and a worker needs several times the bytes of a batch.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, rows)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Every executor can read the copy, so a lost executor costs a re-read and
    not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), at.astype(np.int64)


def document_runs(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs (first, end) of about ``limit`` bytes; a longer document is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(first + 1, end))
        yield first, end
        first = end


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each run of equal ``key`` values in a partition sorted by ``key``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)
