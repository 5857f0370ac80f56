import pytest


@pytest.fixture(autouse=True)
def workers_find_package(spark):
    from ledger_spark.llm.frames import share_package

    share_package(spark)
