"""Profiles of the fact and the dimensions: counts, distinct counts, amount
statistics, value frequencies, NULL shares and schemas.

All measures are grouped aggregates, so Spark computes them with a partial
aggregate in every scan task and shuffles only one row per group and task.
Shares over all rows are taken over the (small) aggregated result with an
unpartitioned window, never by joining a total back to the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_spark import config


def _records() -> Column:
    return F.count(F.lit(1)).alias("records")


def _total() -> Column:
    return F.sum("amount").cast("decimal(38,6)").alias("total_amount")


def _avg() -> Column:
    return F.avg("amount").cast("double").alias("avg_amount")


def _pct_of_all(c: str) -> Column:
    return 100.0 * F.col(c) / F.sum(c).over(Window.partitionBy())


def orgs_per_period(fact: DataFrame) -> DataFrame:
    """Distinct organisations per (fy, sector), with the whole fact's row count on every row."""
    return (
        fact.groupBy("fy", "sector")
        .agg(F.countDistinct("org_name_raw").alias("orgs"), _records())
        .select("fy", "sector", "orgs", F.sum("records").over(Window.partitionBy()).alias("total_rows"))
    )


def dataset_overview(fact: DataFrame) -> DataFrame:
    """One row: distinct years, sectors, organisations, sheets, main codes and
    codes, with row and amount totals.

    Rows are first grouped by who reported and by what was reported, so the exact
    distinct counts run over the few groups. Row and amount totals come from the first grouping.
    """
    who, what = ["fy", "sector", "org_name_raw"], ["WorkSheetName", "MainCode", "SubCode"]
    groups = fact.groupingSets([who, what], *who, *what).agg(
        F.grouping("fy").alias("by_code"), _records(), F.count("amount").alias("amounts"), F.sum("amount").alias("amount"))

    def total(c: str) -> Column:
        return F.sum(F.when(F.col("by_code") == 0, F.col(c)))

    return groups.agg(
        F.countDistinct("fy").alias("unique_years"),
        F.countDistinct("sector").alias("unique_sectors"),
        F.countDistinct("org_name_raw").alias("unique_orgs"),
        F.countDistinct("WorkSheetName").alias("unique_worksheets"),
        F.countDistinct("MainCode").alias("unique_maincodes"),
        F.countDistinct("SubCode").alias("unique_subcodes"),
        F.coalesce(total("records"), F.lit(0)).alias("total_records"),
        F.coalesce(total("amounts"), F.lit(0)).alias("non_null_amounts"),
        total("amount").cast("decimal(38,6)").alias("total_amount"),
        F.try_divide(total("amount").cast("double"), total("amounts").cast("double")).alias("avg_amount"),
    )


def overview_metrics(overview: DataFrame) -> DataFrame:
    """The overview row as (metric, value) text rows, without exponents.

    Counts are integers, total_amount keeps 6 fraction digits and avg_amount is
    rounded half away from zero to 6 fraction digits.
    """
    fmt = {
        "total_amount": F.col("total_amount").cast("decimal(38,6)").cast("string"),
        "avg_amount": F.round(F.col("avg_amount"), 6).cast("decimal(38,6)").cast("string"),
    }
    cols = [fmt.get(c, F.col(c).cast("string")).alias(c) for c in overview.columns]
    return overview.select(*cols).unpivot([], overview.columns, "metric", "value")


def by_year(fact: DataFrame) -> DataFrame:
    """Per financial year: rows, organisations, codes and amount totals."""
    return fact.groupBy("fy").agg(
        _records(),
        F.countDistinct("org_name_raw").alias("orgs"),
        F.countDistinct("SubCode").alias("subcodes"),
        _total(), _avg(),
    )


def by_sector(fact: DataFrame) -> DataFrame:
    """Per sector: rows, organisations, years, amount totals and share of all rows."""
    return (
        fact.groupBy("sector")
        .agg(_records(), F.countDistinct("org_name_raw").alias("orgs"),
             F.countDistinct("fy").alias("years"), _total(), _avg())
        .withColumn("pct_records", _pct_of_all("records"))
    )


def top_worksheets(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sheet names with the most rows; ties by name, NULL first."""
    return (
        fact.groupBy("WorkSheetName")
        .agg(_records(), F.countDistinct("org_name_raw").alias("orgs"), _total(), _avg())
        .orderBy(F.desc("records"), F.asc_nulls_first("WorkSheetName"))
        .limit(k)
    )


def top_organisations(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (organisation, sector) pairs with the most rows."""
    return (
        fact.groupBy("org_name_raw", "sector")
        .agg(_records(), F.countDistinct("fy").alias("years"), _total(), _avg())
        .orderBy(F.desc("records"), F.asc_nulls_first("org_name_raw"), F.asc_nulls_first("sector"))
        .limit(k)
    )


def sector_trends(fact: DataFrame) -> DataFrame:
    """Per (fy, sector): rows and amount totals."""
    return fact.groupBy("fy", "sector").agg(_records(), _total(), _avg())


def sector_growth(fact: DataFrame) -> DataFrame:
    """Per (fy, sector): rows and total amount against the sector's previous listed year.

    prev_fy is the latest earlier year with rows of the same sector (a gap in
    the returns is skipped, not treated as zero). change_amount = total_amount
    - prev_total_amount; growth_pct = 100 * change / |prev_total_amount|, NULL
    in a sector's first year or when the previous total is NULL or 0. The
    window runs over the aggregated rows (one per year and sector), so it adds
    no work that grows with the fact.
    """
    per = fact.groupBy("fy", "sector").agg(_records(), _total())
    w = Window.partitionBy("sector").orderBy("fy")
    prev_total = F.lag("total_amount").over(w)
    return (
        per.select("fy", "sector", "records", "total_amount",
                   F.lag("fy").over(w).alias("prev_fy"), prev_total.alias("prev_total_amount"))
        .withColumn("change_amount",
                    (F.col("total_amount") - F.col("prev_total_amount")).cast("decimal(38,6)"))
        .withColumn("growth_pct",
                    F.when(F.col("prev_total_amount") != 0,
                           100.0 * F.col("change_amount").cast("double")
                           / F.abs(F.col("prev_total_amount")).cast("double")))
    )


def worksheet_summary(fact: DataFrame) -> DataFrame:
    """Per (fy, sector, WorkSheetName): rows, organisations, codes and amount statistics."""
    return fact.groupBy("fy", "sector", "WorkSheetName").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.countDistinct("org_name_raw").alias("unique_orgs"),
        F.countDistinct("SubCode").alias("unique_subcodes"),
        _total(), _avg(),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def amount_stats(df: DataFrame) -> DataFrame:
    """One row: all rows, non-null amounts, and sum, mean, min and max of amounts."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("amount").alias("non_null_amounts"),
        _total(), _avg(),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def load_qc(fact: DataFrame) -> DataFrame:
    """Per (fy, sector): count of non-null amounts and their sum, 0 when none."""
    return fact.groupBy("fy", "sector").agg(
        F.count("amount").alias("amount_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,6)").alias("amount_sum"),
    )


def value_counts(df: DataFrame, column: str, k: int | None = None, label: str | None = None) -> DataFrame:
    """Rows per value of ``column`` (NULL is a value); the ``k`` most frequent when given.

    Columns: column_name, value (as text), n_rows. Ties by value, NULL first.
    """
    out = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    if k is not None:
        out = out.orderBy(F.desc("n_rows"), F.asc_nulls_first("value")).limit(k)
    return out.select(F.lit(label or column).alias("column_name"), "value", "n_rows")


def fact_value_counts(fact: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The standard frequency lists: all years and sectors, the top ``k`` sheets
    and organisations, and the code list's years.

    The fact is read once and counted per combination of the listed columns, of
    which there are few; only those are unfolded into one (column, value) pair per
    column. The top-``k`` cut is taken per column over the counted values.
    """
    full, top = ["fy", "sector"], ["WorkSheetName", "org_name_raw"]
    groups = fact.groupBy(*full, *top).agg(F.count(F.lit(1)).alias("n"))
    pairs = groups.select("n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in full + top
    ])).alias("p")).select("n", "p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.sum("n").alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc_nulls_first("value"))
    ranked = (
        counts.filter(F.col("column_name").isin(top))
        .withColumn("rk", F.row_number().over(w))
        .filter(F.col("rk") <= k)
        .drop("rk")
    )
    return (counts.filter(F.col("column_name").isin(full))
            .unionByName(ranked)
            .unionByName(value_counts(codes, "fy", label="code_list.fy")))


def null_profile(tables: dict, warn_pct: float = config.NULL_WARN_PCT, columns: dict | None = None,
                 only_with_nulls: bool = False) -> DataFrame:
    """Per (table, column): NULL count, NULL percentage of the table's own rows
    and status 'pass' below ``warn_pct``, else 'warning'.

    ``columns`` maps a table name to the columns to check (for example the
    key columns of the fact); other tables are checked in full. With
    ``only_with_nulls`` the columns without a NULL are left out. Each table
    is scanned once: one aggregate counts NULLs of all its checked columns.
    """
    columns = columns or {}
    parts = []
    for name, df in tables.items():
        cols = list(columns.get(name, df.columns))
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        )
        long = counts.unpivot(["__rows"], cols, "column_name", "null_count")
        if only_with_nulls:
            long = long.filter(F.col("null_count") > 0)
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "null_count",
            F.when(F.col("__rows") > 0, 100.0 * F.col("null_count") / F.col("__rows")).alias("null_percentage"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status", F.when(F.col("null_percentage") < warn_pct, "pass").otherwise("warning")
    )


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, to show beside its profile."""
    return df.limit(n)


def table_profile(tables: dict) -> DataFrame:
    """Per (table, column): position from 1, type, and the table's row and column counts."""
    spark = next(iter(tables.values())).sparkSession
    schema_rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), len(df.columns))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = spark.createDataFrame(
        schema_rows, "table_name string, column_name string, position int, data_type string, column_count int"
    )
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return schema.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "data_type", "row_count", "column_count"
    )


def approx_orgs_per_period(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (fy, sector): HyperLogLog++ estimate of distinct organisations, exact row count.

    Sketches merge without a shuffle of the names themselves; with ``rsd`` 0.01
    the relative standard error is 1%, well inside a 5% bound.
    """
    return fact.groupBy("fy", "sector").agg(
        F.approx_count_distinct("org_name_raw", rsd).alias("orgs_estimate"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_dataset_overview(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct organisations, sheets and codes; exact row counts."""
    return fact.agg(
        F.approx_count_distinct("org_name_raw", rsd).alias("orgs_estimate"),
        F.approx_count_distinct("WorkSheetName", rsd).alias("worksheets_estimate"),
        F.approx_count_distinct("SubCode", rsd).alias("subcodes_estimate"),
        F.count(F.lit(1)).alias("total_records"),
        F.count("amount").alias("non_null_amounts"),
    )


def double_counted_amounts(fact: DataFrame) -> DataFrame:
    """Per (fy, sector): rows and amounts of rows that repeat another in every column.

    All but one of equal rows (NULLs alike) are surplus. Equal rows are counted
    before the shuffle, so a row repeated very often moves once per task.
    """
    surplus, amount = F.col("copies") - 1, F.coalesce("amount", F.lit(0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)")
    return fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies")).groupBy("fy", "sector").agg(
        F.sum("copies").alias("total_rows"), F.sum(surplus).alias("surplus_rows"),
        total(amount * F.col("copies")).alias("total_amount"), total(amount * surplus).alias("surplus_amount"),
        total(F.abs(amount) * surplus).alias("abs_surplus"))
