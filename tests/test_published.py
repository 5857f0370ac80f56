"""Reports from published tables, and figures kept per year."""

from landing import row, write_landing
from pyspark.sql import functions as F

from ledger_spark.operators.spans import NAMES, overview_by_span, summarise_years
from ledger_spark.plans import jobs
from ledger_spark.sources import sinks
from ledger_spark.sources.sinks import read_named


def test_reports_of_published_tables(spark, data_root, tmp_path):
    folder, tables = f"{data_root}/odd", str(tmp_path)
    got = {(r.report, r.fy, r.sector, r.measure): r.value for r in jobs.publish_report_pack(spark, folder, tables).collect()}
    count = 0
    for name in ("load_qc", "orgs_per_period", "sector_trends", "provider_coverage", "strict_code_coverage",
                 "weighted_code_coverage", "unmapped_summary"):
        for row in getattr(jobs, name)(spark, folder).collect():
            for measure in set(row.asDict()) - {"fy", "sector"}:
                want, value = row[measure], got[name, row.fy, row.sector, measure]
                assert want is value is None or abs(float(want) - value) <= 1e-9 * abs(value), (name, row, measure)
                count += 1
    assert count == len(got)
    assert read_named(spark, tables, "fact_enriched").count() >= read_named(spark, tables, "fact").count() > 0

    # A report on one year reads only that year's part of the published fact.
    for job in (jobs.theme_snapshot_it, jobs.intangibles_snapshot):
        report = job(spark, folder, tables=tables)
        assert sorted(map(repr, report.collect())) == sorted(map(repr, job(spark, folder).collect()))
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(fy" in plan
    assert sorted(map(repr, jobs.top_lines(spark, folder, tables=tables).collect())) == sorted(map(repr, jobs.top_lines(spark, folder).collect()))


def _published_plans(monkeypatch):
    """Plans of the named tables as they are published."""
    plans, publish = {}, sinks.publish_named

    def noted(df, tables, name, *args, **options):
        plans.setdefault(name, []).append((df._jdf.queryExecution().optimizedPlan().toString(), options.get("arranged", False)))
        return publish(df, tables, name, *args, **options)

    monkeypatch.setattr(sinks, "publish_named", noted)
    return plans


def test_enriched_rows_of_the_pack_stay_where_the_fact_has_them(spark, data_root, tmp_path, monkeypatch):
    plans = _published_plans(monkeypatch)
    jobs.publish_report_pack(spark, f"{data_root}/odd", str(tmp_path))
    assert [arranged for _, arranged in plans["fact_enriched"]] == [True]


def test_fact_rows_are_dealt_to_tasks_before_they_get_labels(spark, tmp_path, monkeypatch):
    rows = [row(1, 1, None, "TAC08", "EXP1", "1"), row(2, 1, "Org A", None, "EXP1", "2"), row(3, 1, "Org A", "TAC08", None, "3"),
            row(4, 1, "Org A", "tac 08", "EXP1", None), row(5, 1, "Org A", "tac 08", "EXP1", None), row(6, 2, "Org A", "TAC08", "EXP1", "4")]
    folder = write_landing(spark, tmp_path, rows=rows, providers=[("FT", "Org A", None, None, 1, "P1", "A"), ("FT", "Org A", None, None, 1, "P2", "A")],
                           codes=[("2022-23", "TAC08", "EXP1", "Rent", "t.xlsx", 1)])
    plans, publish = [], sinks.publish_table

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return publish(df, *args, **options)

    monkeypatch.setattr(sinks, "publish_table", noted)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    enriched = jobs.enrich_returns(spark, folder)
    joined, _ = plans[0].split("RebalancePartitions")  # once, below the joins with both lists
    assert joined.count("Join LeftOuter") == 2
    assert spark.conf.get(setting) == before
    got = sorted(((r.org_name_raw, r.ws_key, r.SubCode, r.amount and int(r.amount), r.provider_id, r.subcode_label, r.sector) for r in enriched.collect()), key=repr)
    two = [(*r[:4], p, *r[4:]) for p in ("P1", "P2") for r in (
        ("Org A", None, "EXP1", 2, None, "FT"), ("Org A", "tac08", None, 3, None, "FT"), *[("Org A", "tac08", "EXP1", None, "Rent", "FT")] * 2)]
    assert got == sorted([(None, "tac08", "EXP1", 1, None, "Rent", "FT"), ("Org A", "tac08", "EXP1", 4, None, None, "Trust"), *two], key=repr)


def test_both_versions_come_from_one_stored_fact(spark, data_root, tmp_path, monkeypatch):
    plans, folder = _published_plans(monkeypatch), f"{data_root}/odd"
    codes = jobs.Tables(spark, folder).code_list
    jobs.republish_enriched_returns(spark, folder, codes.limit(0), tables=str(tmp_path))
    assert [arranged for _, arranged in plans["fact_enriched"]] == [True, True]
    assert not any("amount_text" in plan for plan, _ in plans["fact_enriched"])


def test_overview_of_year_spans(spark, data_root, tmp_path):
    fact = jobs._fact(jobs.Tables(spark, f"{data_root}/odd")).cache()
    years = sorted(r.fy for r in fact.select("fy").distinct().collect())
    want = set()
    for i, first in enumerate(years):
        for last in years[i:]:
            part = fact.where(F.col("fy").between(first, last))
            want.add((first, last, *part.agg(*[F.countDistinct(c) for c in NAMES], F.count("*"), F.count("amount"),
                                             F.sum("amount").cast("decimal(38,6)")).first()))
    assert set(map(tuple, overview_by_span(*summarise_years(fact, str(tmp_path / "once"))).collect())) == want
    steps = str(tmp_path / "steps")
    for year in [years[2], years[0], years[2], *years[3:], years[1]]:
        spans = overview_by_span(*summarise_years(fact.where(F.col("fy") == year), steps))
    assert set(map(tuple, spans.collect())) == want
