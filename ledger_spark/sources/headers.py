"""Header resolution for headered sheets whose column names drift between years.

Cells come from a ``workbook_cells`` table (file_id, sheet_index, row_idx,
col_idx, value, kind). The header row is row 0; each header is normalised and
matched against ordered alias lists, so 'Organisation Name', 'OrgName' and
'Provider name' all land in ``org_name_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.text import norm


def alias_table(spark: SparkSession, aliases: dict) -> DataFrame:
    """(target, alias, priority) rows of an alias dict; a constant, tiny table."""
    rows = [(t, a, i) for t, names in aliases.items() for i, a in enumerate(names)]
    return spark.createDataFrame(rows, "target string, alias string, priority int")


def header_cells(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Row-0 text cells of the given (file_id, sheet_index) sheets, with their norm."""
    return (
        cells.filter((F.col("row_idx") == 0) & (F.col("kind") == "text"))
        .join(sheets.select("file_id", "sheet_index").distinct(), ["file_id", "sheet_index"], "left_semi")
        .select("file_id", "sheet_index", "col_idx", "value", norm("value").alias("key"))
    )


def resolve_columns(cells: DataFrame, sheets: DataFrame, aliases: dict) -> DataFrame:
    """Map each sheet's header cells to target columns.

    For each target the first alias (in list order) present among the headers
    wins; among headers with the same norm, the rightmost column wins. One row
    per sheet and target found: file_id, sheet_index, target, col_idx, header.
    """
    spark = cells.sparkSession
    al = alias_table(spark, aliases)
    h = header_cells(cells, sheets)
    return (
        h.join(al, h["key"] == al["alias"])
        .groupBy("file_id", "sheet_index", "target")
        .agg(F.min(F.struct(
            F.col("priority"), (-F.col("col_idx")).alias("neg_col"), F.col("col_idx"), F.col("value")
        )).alias("m"))
        .select("file_id", "sheet_index", "target", F.col("m.col_idx").alias("col_idx"),
                F.col("m.value").alias("header"))
    )


def header_targets(cells: DataFrame, aliases: dict) -> DataFrame:
    """Per sheet, the sorted target columns its row-0 headers resolve to.

    Covers every sheet with a header row in one grouped aggregate, so a load
    can check all its sheets in a single pass over the header cells.
    """
    al = alias_table(cells.sparkSession, aliases)
    h = (cells.filter((F.col("row_idx") == 0) & (F.col("kind") == "text"))
         .select("file_id", "sheet_index", norm("value").alias("key")))
    return (
        h.join(al, h["key"] == al["alias"])
        .groupBy("file_id", "sheet_index")
        .agg(F.array_sort(F.collect_set("target")).alias("targets"))
    )


def missing_columns(resolved: DataFrame, sheets: DataFrame, required) -> DataFrame:
    """(file_id, sheet_index, target) for each required target a sheet lacks."""
    need = sheets.select("file_id", "sheet_index").distinct().select(
        "file_id", "sheet_index", F.explode(F.array(*[F.lit(t) for t in required])).alias("target")
    )
    return need.join(resolved.select("file_id", "sheet_index", "target"),
                     ["file_id", "sheet_index", "target"], "left_anti")


def check_required_columns(resolved: DataFrame, sheets: DataFrame, required, what: str) -> None:
    """Raise when any sheet lacks a required target column."""
    bad = missing_columns(resolved, sheets, required).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"{what} sheet {r['sheet_index']} of workbook {r['file_id']} "
                         f"has no column for {r['target']}")


def sheet_rows(cells: DataFrame, resolved: DataFrame, targets) -> DataFrame:
    """Turn the body of headered sheets into rows with one column per target.

    Each cell below the header row is matched to its target through the
    resolved column map, then cells of one sheet row are gathered into a row.
    Columns: file_id, sheet_index, row_idx, and one string column per target
    (NULL where the row has no cell).
    """
    body = cells.filter(F.col("row_idx") > 0).select("file_id", "sheet_index", "row_idx", "col_idx", "value")
    placed = body.join(resolved.select("file_id", "sheet_index", "col_idx", "target"),
                       ["file_id", "sheet_index", "col_idx"])
    return placed.groupBy("file_id", "sheet_index", "row_idx").agg(
        *[F.max(F.when(F.col("target") == t, F.col("value"))).alias(t) for t in targets]
    )
