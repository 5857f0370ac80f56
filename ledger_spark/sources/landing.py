"""Landing tables from a folder of workbook files.

The jobs read workbooks as tables: the files, their sheets, the cells of forms and
headers, and the rows of all-data sheets. :func:`land_folder` makes these four from the
files themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.session import stored
from ledger_spark.sources import headers, manifest, submissions, workbooks
from ledger_spark.sources.tables import RETURN_ROWS, SHEET_LIST, WORKBOOK_CELLS, read_table, table_path

ID_BITS, ROW_BITS = 42, 21  # a sheet has at most 2**20 rows
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def workbook_files(spark: SparkSession, source: str) -> DataFrame:
    """Every workbook below the folder ``source``, given in full, with its bytes in ``content``.

    ``file_id`` is a hash of the path below ``source``, so it stays the same when files are added. ``path`` puts that path
    below the landing area that the jobs expect.
    """
    root = re.sub(_SCHEME, "", source).rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(source))
    below = F.substring(F.regexp_replace("path", _SCHEME, ""), len(root) + 2, 1 << 20)
    return files.select(
        F.shiftrightunsigned(F.xxhash64(below), 64 - ID_BITS).alias("file_id"),
        F.concat(F.lit(config.LANDING_FOLDER), below).alias("path"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"), "content")


def land_folder(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Write the landing tables of all workbooks below ``source`` into the folder ``data_dir``, which must not hold them yet.

    ``source`` holds the yearly data workbooks in ``returns`` and the form templates in
    ``templates``. A workbook that cannot be read in full stays in the file list without sheets and
    does not stop the others. The first all-data sheet of a workbook gives return rows; of it only the header is
    among the cells. ``loaded_at`` of a row is when its file was last changed, and a sheet's size is that of its cells that are not blank.

    Returns one row per file: ``file_id``, ``path``, ``sheets``, ``rows`` (return rows) and ``fault`` (NULL if it was read).
    """
    found = workbook_files(spark, source)
    found.drop("content").write.parquet(table_path(data_dir, "return_files"))
    files = read_table(spark, data_dir, "return_files")
    if files.groupBy("file_id").count().where("count > 1").count():
        raise ValueError("two workbooks have the same id; rename one of them")
    unpacked = workbooks.unpack_workbooks(found)
    sheets = unpacked.sheets().join(unpacked.faults(), "file_id", "left_anti")
    key = ["file_id", "sheet_index"]
    data_sheets = stored(manifest.pick_sheets(sheets, manifest.norm_name_is(config.ALL_DATA_SHEET)), "data_sheets")
    data_cells = stored(unpacked.cells(data_sheets), "data_cells")
    forms = unpacked.cells(sheets.join(data_sheets, key, "left_anti"))
    forms.unionByName(data_cells.where("row_idx = 0")).select(*WORKBOOK_CELLS.names).write.parquet(table_path(data_dir, "workbook_cells"))

    cells = read_table(spark, data_dir, "workbook_cells")
    used = cells.select(*key, "row_idx", "col_idx").union(data_cells.select(*key, "row_idx", "col_idx")).groupBy(*key).agg(
        (F.max("row_idx") + 1).alias("max_row"), (F.max("col_idx") + 1).alias("max_col"))
    sheets.join(used, key, "left").fillna(0, ["max_row", "max_col"]).select(*SHEET_LIST.names).write.parquet(
        table_path(data_dir, "sheet_list"))

    columns = headers.resolve_columns(data_cells, data_sheets, config.DATA_ALIASES)
    rows = submissions.data_rows(data_cells, columns).join(files.select("file_id", F.col("modified_at").alias("loaded_at")), "file_id")
    rows.select(
        (F.shiftleft("file_id", ROW_BITS) + F.col("row_idx")).alias("line_no"), *key, F.col("org_name_raw").alias("org_name"),
        F.col("WorkSheetName").alias("worksheet_name"), F.col("TableID").alias("table_id"), F.col("MainCode").alias("main_code"),
        F.col("RowNumber").alias("row_number"), F.col("SubCode").alias("sub_code"), F.col("amount").alias("amount_text"), "loaded_at",
    ).select(*RETURN_ROWS.names).write.parquet(table_path(data_dir, "return_rows"))

    n_sheets = read_table(spark, data_dir, "sheet_list").groupBy("file_id").agg(F.count("*").alias("sheets"))
    n_rows = read_table(spark, data_dir, "return_rows").groupBy("file_id").agg(F.count("*").alias("rows"))
    return (files.select("file_id", "path").join(n_sheets, "file_id", "left").join(n_rows, "file_id", "left")
            .fillna(0, ["sheets", "rows"]).join(unpacked.faults(), "file_id", "left"))
