"""How the columns of yearly sheets change from one year to the next."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SHEET = ["sector", "role", "fy"]


def moved_columns(pairs: list[tuple[int, int]]) -> list[int]:
    """New positions of the fewest (old, new) pairs without which all others keep their order.

    Of equally small choices, the one whose sorted positions come first.
    """
    def longest(rows: list[tuple[int, int]]) -> int:
        ends: list[int] = []
        for _, old in rows:
            at = bisect_left(ends, old)
            ends[at:at + 1] = [old]
        return len(ends)

    rows = left = sorted((new, old) for old, new in pairs)
    most, moved = longest(rows), []
    for row in rows:
        others = [r for r in left if r != row]
        if row not in left or longest(others) == most:
            left = others
            moved.append(row[0])
        else:  # it stays, so what crosses it moves
            left = [r for r in left if r == row or (r[0] < row[0]) == (r[1] < row[1])]
    return moved


@F.pandas_udf(ArrayType(IntegerType()))
def _moved(pairs: pd.Series) -> pd.Series:
    return pairs.map(lambda rows: moved_columns([(r["old"], r["new"]) for r in rows]))


def compare_layouts(columns: DataFrame, sheets: DataFrame) -> DataFrame:
    """Columns added, removed, renamed or moved since the latest earlier year of the same sector and role.

    ``sheets`` lists sector, role and fy; ``columns`` has their header cells: col_idx, header, its normalised ``key`` and the
    ``target`` it resolves to, if any. Columns pair by key, repeated ones in order, the rest by target.
    """
    years = sheets.select(*SHEET).distinct().withColumn(
        "previous_fy", F.lag("fy").over(Window.partitionBy("sector", "role").orderBy("fy"))).where("previous_fy IS NOT NULL")
    place = F.row_number().over(Window.partitionBy(*SHEET, "key").orderBy("col_idx"))
    cells = columns.withColumn("nth", place)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*SHEET, "key", "nth", F.col("target").alias(f"{name}_target"), F.col("header").alias(f"{name}_header"),
                           F.col("col_idx").alias(f"{name}_col_idx"))

    new = side(cells.join(years, SHEET), "new")
    old = side(cells.withColumnRenamed("fy", "previous_fy").join(years, ["sector", "role", "previous_fy"]), "old")
    both = old.join(new, [*SHEET, "key", "nth"], "full").drop("key", "nth")
    gone = both.where("new_col_idx IS NULL").select(*SHEET, "old_target", "old_header", "old_col_idx")
    come = both.where("old_col_idx IS NULL").select(*SHEET, "new_target", "new_header", "new_col_idx")
    rest = gone.withColumn("target", F.coalesce("old_target", F.concat(F.lit("old "), "old_col_idx"))).join(
        come.withColumn("target", F.coalesce("new_target", F.concat(F.lit("new "), "new_col_idx"))), [*SHEET, "target"], "full")
    kept = both.where("old_col_idx IS NOT NULL AND new_col_idx IS NOT NULL").withColumn("change", F.lit("moved"))
    change = (F.when(F.col("old_col_idx").isNull(), "added").when(F.col("new_col_idx").isNull(), "removed").otherwise("renamed"))
    out = ["old_header", "new_header", "old_col_idx", "new_col_idx", "change"]
    rows = kept.select(*SHEET, *out).unionByName(rest.withColumn("change", change).select(*SHEET, *out))

    paired = F.when(F.col("old_col_idx").isNotNull() & F.col("new_col_idx").isNotNull(),
                    F.struct(F.col("old_col_idx").alias("old"), F.col("new_col_idx").alias("new")))
    moves = rows.groupBy(*SHEET).agg(F.collect_list(paired).alias("pairs")).select(*SHEET, _moved("pairs").alias("moves"))
    moved = F.coalesce(F.array_contains("moves", F.col("new_col_idx")), F.lit(False))
    return (rows.join(moves, SHEET).join(years, SHEET).withColumn("moved", moved).where("moved OR change != 'moved'")
            .select("sector", "role", "fy", "previous_fy", "change", "moved", "old_header", "new_header", "old_col_idx", "new_col_idx"))
