"""The long fact table of returns, built from the rows of the yearly data workbooks.

Rows arrive in a ``return_rows`` table: one row per sheet row of a workbook's
all-data sheet, keyed by (file_id, sheet_index). The year and sector of a row
come only from its file's name, so the loader builds a small manifest of data
files and their all-data sheets, checks it, and joins it to the rows.

The manifest holds one row per data workbook and is stored before the join, so
Spark knows its size and broadcasts it: the rows join inside their scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.text import parse_amount
from ledger_spark.session import stored
from ledger_spark.sources import headers, manifest as mf

FACT_COLUMNS = [
    "org_name_raw", "WorkSheetName", "TableID", "MainCode", "RowNumber", "SubCode",
    "amount", "fy", "sector", "source_file", "schema_version",
]


def data_sheet_manifest(files: DataFrame, sheets: DataFrame, cells: DataFrame,
                        folder: str = config.RETURNS_FOLDER,
                        aliases: dict = config.DATA_ALIASES,
                        required=tuple(config.DATA_REQUIRED)) -> DataFrame:
    """One row per globbed data workbook with its all-data sheet and header check.

    Columns: file_id, file_name, sector, fy, valid, sheet_index, sheet_name,
    found, missing (required target columns absent from the header row).
    The sheet choice and the header check are two independent aggregates over
    the sheet list and the header cells.
    """
    cand = mf.data_file_candidates(files, folder)
    chosen = mf.select_data_sheets(cand.filter("valid"), sheets).drop("file_name")
    targets = headers.header_targets(cells, aliases)
    need = F.array(*[F.lit(t) for t in required])
    return (
        cand.join(chosen, "file_id", "left")
        .join(targets, ["file_id", "sheet_index"], "left")
        .select("file_id", "file_name", "sector", "fy", "valid", "sheet_index", "sheet_name",
                F.coalesce("found", F.lit(False)).alias("found"),
                F.when(F.col("sheet_index").isNotNull(),
                       F.array_except(need, F.coalesce("targets", F.array().cast("array<string>"))))
                .otherwise(F.array().cast("array<string>")).alias("missing"))
    )


def check_manifest(manifest: DataFrame) -> int:
    """Raise on the load guards with one small aggregate job; return the workbook count."""
    row = manifest.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~F.col("valid"), F.col("file_name"))).alias("malformed"),
        F.min(F.when(F.col("valid") & ~F.col("found"), F.col("file_name"))).alias("no_sheet"),
        F.min(F.when(F.size("missing") > 0,
                     F.concat_ws(" lacks required columns: ", "file_name", F.array_join("missing", ", ")))).alias("no_column"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("no data workbook found in the folder")
    if row["malformed"] is not None:
        raise ValueError(f"data workbook name does not match the pattern: {row['malformed']}")
    if row["no_sheet"] is not None:
        raise ValueError(f"data workbook has no all-data sheet: {row['no_sheet']}")
    if row["no_column"] is not None:
        raise ValueError(f"all-data sheet of {row['no_column']}")
    return row["n"]


def checked_data_sheets(files: DataFrame, sheets: DataFrame, cells: DataFrame,
                        folder: str = config.RETURNS_FOLDER, check: bool = True) -> DataFrame:
    """The checked data sheets (file_id, sheet_index, file_name, sector, fy).

    The manifest has one row per data workbook, like a file listing. It is
    stored once, checked from the stored copy and joined from there: Spark
    broadcasts it into the scan of the return rows while its size allows.
    """
    manifest = stored(data_sheet_manifest(files, sheets, cells, folder), "manifest")
    if check:
        check_manifest(manifest)
    return manifest.filter(F.col("valid") & F.col("found")).select("file_id", "sheet_index", "file_name", "sector", "fy")


def rows_to_fact(rows: DataFrame, sheets: DataFrame, lineage: bool = False) -> DataFrame:
    """Join return rows to their data sheets and project the fact columns.

    ``sheets`` has file_id, sheet_index, file_name, sector, fy (one row per data
    sheet).
    Repeated rows stay separate rows; amounts that are not plain numbers become
    NULL and their rows are kept. With ``lineage``, line_no and loaded_at are
    kept for operators that need a stable row identity.
    """
    s = sheets.select("file_id", "sheet_index", F.col("file_name").alias("source_file"), "sector", "fy")
    cols = [
        F.col("org_name").alias("org_name_raw"),
        F.col("worksheet_name").alias("WorkSheetName"),
        F.col("table_id").alias("TableID"),
        F.col("main_code").alias("MainCode"),
        F.col("row_number").alias("RowNumber"),
        F.col("sub_code").alias("SubCode"),
        parse_amount("amount_text").alias("amount"),
        "fy", "sector", "source_file",
        F.col("fy").alias("schema_version"),
    ]
    if lineage:
        cols += ["line_no", "loaded_at"]
    return rows.join(s, ["file_id", "sheet_index"]).select(*cols)


def build_fact(files: DataFrame, sheets: DataFrame, cells: DataFrame, rows: DataFrame,
               folder: str = config.RETURNS_FOLDER, check: bool = True,
               lineage: bool = False) -> DataFrame:
    """The fact table: one row per return row of a data workbook's all-data sheet."""
    good = checked_data_sheets(files, sheets, cells, folder, check)
    return rows_to_fact(rows, good, lineage=lineage)

