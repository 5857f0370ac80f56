"""Fact rows from workbooks given as file bytes: those of single organisations, and published ones with their corrections.

A faulty workbook is set aside with its reason and does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.text import parse_amount, truncate_to_int
from ledger_spark.session import stored
from ledger_spark.sources import headers, manifest, sinks, workbooks

#: Cells that one task sorts to put rows together; they take some 100 bytes each.
CELLS_PER_TASK = 500_000


def read_submissions(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact rows of ``books`` (book_id, file_name, content), and the workbooks set aside (book_id, file_name, reason).

    The workbooks are unpacked once, and the cells of their data sheets stored. One that cannot be read in full is set aside. A row is kept if any of the fact's columns has a
    value; repeated rows stay. Amounts that are not numbers are NULL.
    """
    books = books.filter("book_id IS NOT NULL").withColumnRenamed("book_id", "file_id")
    names = books.select("file_id", "file_name", *manifest.data_file_name_parts()).dropDuplicates(["file_id"])
    unpacked = workbooks.unpack_workbooks(books)
    sheets = unpacked.sheets()
    chosen = stored(manifest.select_data_sheets(names, sheets).filter("found").select("file_id", "sheet_index"), "data_sheets")
    cells = stored(unpacked.cells(chosen), "submitted_cells")
    columns = stored(headers.resolve_columns(cells, chosen, config.DATA_ALIASES), "data_columns")

    need = F.array(*[F.lit(c) for c in config.DATA_REQUIRED])
    found = columns.groupBy("file_id").agg(F.collect_set("target").alias("targets"))
    missing = F.array_except(need, F.coalesce("targets", F.array().cast("array<string>")))
    reason = (F.when(~F.col("valid"), "the file name does not give sector and year")
              .when(F.col("fault").isNotNull(), F.col("fault"))
              .when(F.col("sheet_index").isNull(), "no all-data sheet")
              .when(F.size(missing) > 0, F.concat(F.lit("no column for "), F.array_join(missing, ", "))))
    checked = stored(
        names.join(unpacked.faults(), "file_id", "left")
        .join(chosen, "file_id", "left").join(found, "file_id", "left")
        .select("file_id", "file_name", "sector", "fy", reason.alias("reason")), "submissions")

    rows = data_rows(cells, columns).withColumn("amount", parse_amount("amount"))
    fact = rows.join(checked.filter("reason IS NULL").drop("sheet_index"), "file_id").select(
        F.col("file_id").alias("book_id"), "row_idx", *config.DATA_ALIASES, "fy", "sector",
        F.col("file_name").alias("source_file"), F.col("fy").alias("schema_version"))
    return fact, checked.filter("reason IS NOT NULL").select(F.col("file_id").alias("book_id"), "file_name", "reason")


def data_rows(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Rows (file_id, sheet_index, row_idx) of all-data sheets below their header, with a value per resolved column.

    The amount stays text; table and row numbers are integers and only taken from number cells.
    Cells are dealt to tasks by row before they are put together. The number of tasks follows that of the
    cells, so a task sorts no more of them in a larger table.
    """
    key, tasks = ["file_id", "sheet_index"], -(-cells.count() // CELLS_PER_TASK)
    body = cells.filter("row_idx > 0").join(columns.drop("header"), [*key, "col_idx"]).repartition(max(1, tasks), *key, "row_idx")
    value = {t: F.max(F.when(F.col("target") == t, F.col("value"))) for t in config.DATA_ALIASES}
    for t in ("TableID", "RowNumber"):
        value[t] = truncate_to_int(F.max(F.when((F.col("target") == t) & (F.col("kind") == "number"), F.col("value"))))
    return body.groupBy(*key, "row_idx").agg(*[v.alias(t) for t, v in value.items()])


def load_releases(releases: DataFrame, tables: str, name: str = "published_returns") -> tuple[DataFrame, DataFrame]:
    """Bring the table ``name`` up to date with published workbooks, and list the versions set aside.

    ``releases`` (release_id, path, file_name, released_at, content) holds versions of
    the workbooks at their paths, ordered by ``released_at``, then ``release_id``. The last good version
    of a path replaces all rows loaded from that path before; a faulty one
    changes nothing. Only the years and sectors of changed workbooks are written. Loading the
    versions together or one by one gives the same table.
    """
    order = F.struct("released_at", "release_id")
    fact, aside = read_submissions(releases.withColumnRenamed("release_id", "book_id"))
    versions = releases.select("release_id", "path", "released_at")
    good = versions.join(aside.select(F.col("book_id").alias("release_id")), "release_id", "left_anti")
    last = good.groupBy("path").agg(F.max(order).alias("new"))
    rows = fact.withColumnRenamed("book_id", "release_id").join(versions, "release_id")
    before = sinks.read_parts(releases.sparkSession, tables, name, rows.schema)
    if before is None:
        before = rows.limit(0)
    loaded = before.groupBy("path").agg(F.max(order).alias("old"))
    changed = stored(last.join(loaded, "path", "left").where("old IS NULL OR new > old")
                     .select("path", "new.release_id"), "changed_workbooks")
    new = stored(rows.join(changed, ["path", "release_id"], "left_semi"), "changed_rows")
    part = ["fy", "sector"]
    parts = stored(new.select(part).union(before.join(changed, "path", "left_semi").select(part)).distinct(), "changed_parts")
    stay = before.join(parts, part, "left_semi").join(changed, "path", "left_anti")
    return sinks.replace_parts(stay.unionByName(new), tables, name, parts), aside.withColumnRenamed("book_id", "release_id")
