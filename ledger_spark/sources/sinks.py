"""Writers: partitioned Parquet tables, named views and headered CSV reports."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def arrange(df: DataFrame, partition_by=("fy", "sector")) -> DataFrame:
    """Rebalance rows by the partition columns they will be written by.

    Adaptive execution splits a (fy, sector) pair that holds a large share of the rows
    into several tasks of the advisory partition size and merges small ones, so
    each task writes one file of a sensible size instead of every task writing
    a small file for every pair it happens to hold.
    """
    return df.hint("rebalance", *partition_by)


@contextmanager
def _open_files(spark: SparkSession, most: int = 20):
    """Let tasks keep a file open for each part they hold, up to ``most``, instead of sorting their rows by part.

    A sort holds all rows of a task in memory; an open file holds them encoded.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def publish_table(df: DataFrame, path: str, partition_by=("fy", "sector"),
                  mode: str = "overwrite", arranged: bool = False) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``partition_by`` and read it back.

    Partitioning by year and sector lets later year filters prune whole folders.
    Before writing, rows are dealt to tasks by :func:`arrange`. Rows that went through it before they were
    joined to small tables, or were read from a table with the same
    partitions, are ``arranged`` already and are written without moving them again.
    """
    cols = list(partition_by or ())
    if not cols:
        df.write.mode(mode).parquet(path)
    elif not arranged:
        arrange(df, cols).write.mode(mode).partitionBy(*cols).parquet(path)
    else:
        with _open_files(df.sparkSession):
            df.write.mode(mode).partitionBy(*cols).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def publish_named(df: DataFrame, tables: str, name: str, partition_by=("fy", "sector"), arranged: bool = False) -> DataFrame:
    """Replace the table ``name`` in the folder ``tables`` atomically and read it back by name.

    The rows go to a fresh version folder. Only after that write has succeeded
    is the version added to the table's list, as one small file; until then, and
    if the write fails, readers keep the version before. Old versions stay.
    """
    version = uuid.uuid4().hex
    publish_table(df, f"{tables}/{name}/{version}", partition_by, arranged=arranged)
    entry = df.sparkSession.range(1).select(
        F.current_timestamp().alias("published_at"), F.lit(version).alias("version"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
    entry.coalesce(1).write.mode("append").parquet(f"{tables}/{name}/versions")
    return read_named(df.sparkSession, tables, name)


def read_named(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The newest version of a table from :func:`publish_named`, in this session or a later one."""
    last = spark.read.parquet(f"{tables}/{name}/versions").orderBy(F.desc("published_at"), "version").first()
    return spark.read.parquet(f"{tables}/{name}/{last['version']}").select(*last["columns"])


def replace_parts(df: DataFrame, tables: str, name: str, parts: DataFrame, partition_by=("fy", "sector")) -> DataFrame:
    """Replace the listed ``parts`` of the table ``name`` by the rows of ``df``; all other parts stay as they are.

    ``parts`` has the partition columns, one row per part; one without rows in
    ``df`` becomes empty. The rows go to a new version of these parts only. After that write has succeeded, one small
    file names the version of every part, so a failed load changes nothing and readers never see half of one.
    """
    spark, by, version = df.sparkSession, list(partition_by), uuid.uuid4().hex
    with _open_files(spark):
        (arrange(df, by).withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("version", *by).parquet(f"{tables}/{name}/rows"))
    replaced = {tuple(r) for r in parts.select(by).distinct().toLocalIterator()}
    held = {tuple(r) for r in spark.read.schema(_with_version(df.schema)).parquet(f"{tables}/{name}/rows")
            .where(F.col("version") == version).select(by).distinct().toLocalIterator()}
    if not held <= replaced:
        raise ValueError(f"rows of parts that are not to be replaced: {sorted(held - replaced)}")
    last = _last_list(spark, f"{tables}/{name}/parts")
    stay = [(p["version"], p["key"]) for p in (last["parts"] if last else []) if tuple(p["key"]) not in replaced]
    entry = spark.createDataFrame([(stay + [(version, list(key)) for key in sorted(held)],)],
                                  "parts array<struct<version: string, key: array<string>>>")
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{tables}/{name}/parts")
    return read_parts(spark, tables, name, df.schema, by)


def read_parts(spark: SparkSession, tables: str, name: str, schema, partition_by=("fy", "sector")) -> DataFrame | None:
    """The present rows of a table from :func:`replace_parts`; None if there is no such table."""
    last = _last_list(spark, f"{tables}/{name}/parts")
    if last is None:
        return None
    rows = spark.read.schema(_with_version(schema)).parquet(f"{tables}/{name}/rows")
    present = F.lit(False)
    for version in sorted({p["version"] for p in last["parts"]}):
        keys = ["/".join(p["key"]) for p in last["parts"] if p["version"] == version]
        present |= (F.col("version") == version) & F.concat_ws("/", *partition_by).isin(keys)
    return rows.where(present).select(*schema.names)


def _with_version(schema: StructType) -> StructType:
    return StructType([*schema, StructField("version", StringType())])


def _last_list(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path).orderBy(F.desc("published_at")).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def export_csv(df: DataFrame, path: str, order_by=None) -> None:
    """Write a report as headered CSV, keeping leading and trailing spaces.

    With ``order_by`` the rows are in that order within and across the part
    files. Adaptive execution merges the partitions of a small report into one.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a headered CSV, such as one of :func:`export_csv`, with a declared schema; values may hold line breaks."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
