"""Every job with an exactly defined result matches its DuckDB expected-result SQL."""

import pytest

from compare import diff, duck, duck_rows, rows_of, same_rows, spark_rows
from ledger_spark.plans import jobs
from ledger_spark.plans.expected_sql import names, expected_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(duck(data_dir), expected_sql(name))
    assert same_rows(got, want), diff(rows_of(got), rows_of(want))
