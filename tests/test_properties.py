"""Properties of the randomised and approximate jobs, and plan checks."""

from compare import rows_of
from ledger_spark.operators import profiling
from ledger_spark.plans import jobs
from ledger_spark.sources.returns import build_fact
from ledger_spark.sources.tables import Tables


def _fact(spark, d, lineage=False):
    t = Tables(spark, d)
    return build_fact(t.return_files, t.sheet_list, t.workbook_cells, t.return_rows, lineage=lineage)


def test_distinct_estimates_within_five_percent(spark, data_root):
    fact = _fact(spark, f"{data_root}/sf0.01")
    est = {(r["fy"], r["sector"]): r for r in profiling.approx_orgs_per_period(fact).collect()}
    exact = {(r["fy"], r["sector"]): r for r in fact.groupBy("fy", "sector").agg(
        {"org_name_raw": "approx_count_distinct"}).collect()}
    truth = {(r["fy"], r["sector"]): (r["o"], r["n"]) for r in fact.groupBy("fy", "sector").agg(
        __import__("pyspark.sql.functions", fromlist=["F"]).countDistinct("org_name_raw").alias("o"),
        __import__("pyspark.sql.functions", fromlist=["F"]).count("*").alias("n")).collect()}
    assert est.keys() == exact.keys() == truth.keys()
    for k, (orgs, n) in truth.items():
        assert abs(est[k]["orgs_estimate"] - orgs) <= 0.05 * orgs
        assert est[k]["records"] == n
    one = profiling.approx_dataset_overview(fact).collect()[0]
    ov = profiling.dataset_overview(fact).collect()[0]
    assert abs(one["orgs_estimate"] - ov["unique_orgs"]) <= 0.05 * ov["unique_orgs"]
    assert abs(one["subcodes_estimate"] - ov["unique_subcodes"]) <= 0.05 * ov["unique_subcodes"]
    assert one["total_records"] == ov["total_records"]


def test_fact_plan_joins_in_the_scan_and_uses_no_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = jobs.unmapped_summary(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = jobs.top_worksheets(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,sheet_index:int,org_name:string,worksheet_name:string,amount_text:string>" in scan


def test_results_survive_repartitioning(spark, data_root):
    d = f"{data_root}/odd"
    fact = _fact(spark, d)
    a = profiling.worksheet_summary(fact).collect()
    b = profiling.worksheet_summary(fact.repartition(7, "org_name_raw")).collect()
    assert rows_of(a) == rows_of(b)


def test_join_key_diagnosis_scans_the_fact_once(spark, data_root):
    df = jobs.diagnose_join_keys(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("return_rows.parquet") == 1
    assert plan.count("ReusedExchange") >= 2
