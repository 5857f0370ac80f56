"""Readers for the landing tables of the returns pipeline.

Each table is one Parquet dataset named after the table inside a data folder.
Schemas are declared, so a reader never has to infer them, and columns are
selected by name so extra columns in newer deliveries do not leak through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETURN_ROWS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("org_name", T.StringType()),
    T.StructField("worksheet_name", T.StringType()),
    T.StructField("table_id", T.IntegerType()),
    T.StructField("main_code", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("sub_code", T.StringType()),
    T.StructField("amount_text", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RETURN_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SHEET_LIST = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("max_row", T.IntegerType()),
    T.StructField("max_col", T.IntegerType()),
])

WORKBOOK_CELLS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()),
])

PROVIDER_REGISTER = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("org_name_raw", T.StringType()),
    T.StructField("first_fy_seen", T.StringType()),
    T.StructField("last_fy_seen", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("org_name_canonical", T.StringType()),
])

CODE_LIST = T.StructType([
    T.StructField("fy", T.StringType()),
    T.StructField("WorkSheetName", T.StringType()),
    T.StructField("SubCode", T.StringType()),
    T.StructField("subcode_label", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("TableID", T.IntegerType()),
])

LINE_CATALOG = T.StructType([
    T.StructField("TableID", T.IntegerType()),
    T.StructField("MainCode", T.StringType()),
    T.StructField("SubCode", T.StringType()),
    T.StructField("RowNumber", T.IntegerType()),
    T.StructField("line_label", T.StringType()),
    T.StructField("category_1", T.StringType()),
    T.StructField("category_2", T.StringType()),
    T.StructField("is_digital_data_it", T.StringType()),
    T.StructField("notes", T.StringType()),
])

SCHEMAS = {
    "return_rows": RETURN_ROWS,
    "return_files": RETURN_FILES,
    "sheet_list": SHEET_LIST,
    "workbook_cells": WORKBOOK_CELLS,
    "provider_register": PROVIDER_REGISTER,
    "code_list": CODE_LIST,
    "line_catalog": LINE_CATALOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.names)


def small_splits(spark: SparkSession, size: int = 16 << 20) -> None:
    """Read files in smaller pieces than Spark's default, unless the session sets its own size.

    Return rows repeat few values and take some 14 times their file size in memory, so a task that sorts
    or groups a piece of Spark's default size needs gigabytes.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(setting) == "134217728b":
        spark.conf.set(setting, size)


def more_parts(rows: DataFrame) -> None:
    """Let shuffles start with at least two parts for each piece in which ``rows`` is read.

    A session's fixed number of parts makes each grow with the table, and a task that merges whole rows
    holds its part in memory. Adaptive execution joins parts that turn out small.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    parts = int(conf.get(setting, None) or conf.get("spark.sql.shuffle.partitions"))
    conf.set(setting, max(parts, 2 * rows.rdd.getNumPartitions()))


class Tables:
    """Lazy access to the landing tables of one data folder: ``Tables(spark, d).code_list``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        small_splits(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
