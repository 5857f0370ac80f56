"""Incremental loads: stops and restarts neither lose nor double rows."""

import pyarrow.parquet as pq

from compare import rows_of
from landing import  row, write_landing
from ledger_spark.plans import jobs
from ledger_spark.sources.returns import build_fact
from ledger_spark.sources.tables import RETURN_ROWS, Tables


def _rows():
    # Made-up rows: repeated rows, junk amounts and a late arrival.
    out = []
    for i in range(40):
        file_id = 1 if i % 3 else 2
        out.append(row(i, file_id, f"Org {i % 4}", "TAC08 Op Exp", f"EXP{i % 5:04d}",
                       None if i % 7 == 0 else ("n/a" if i % 11 == 0 else str(i * 10 - 150))))
    out.append(out[5][:0] + (100,) + out[5][1:])
    return out


def _write_batches(spark, folder, rows, size, tag):
    for k in range(0, len(rows), size):
        df = spark.createDataFrame(rows[k:k + size], RETURN_ROWS)
        pq.write_table(df.toArrow(), f"{folder}/{tag}-{k:05d}.parquet")


def test_stream_jobs_take_a_folder_of_files_and_resume(spark, tmp_path):
    rows = _rows()
    providers = [("FT", "Org 1", "2022-23", "2022-23", 1, "P1", "Org 1")] * 2
    codes = [("2022-23", "TAC08 OP EXP", "EXP0001", "IT", "t.xlsx", 1), ("2023-24", "TAC08 Op Exp", "EXP0002", None, "t.xlsx", 1)]
    d = write_landing(spark, tmp_path / "landing", rows=rows[:15], providers=providers, codes=codes)
    streams = [(jobs.incremental_return_load, jobs.load_returns), (jobs.streaming_load_qc, jobs.load_qc),
               (jobs.streaming_unmapped_summary, jobs.unmapped_summary), (jobs.streaming_stratified_sample, jobs.stratified_sample)]
    for stream, _ in streams:
        stream(spark, d, str(tmp_path / stream.__name__))
    _write_batches(spark, f"{d}/return_rows.parquet", rows[15:], 9, "later")
    for stream, batch in streams:
        got, want = stream(spark, d, str(tmp_path / stream.__name__)), batch(spark, d)
        assert rows_of(got.select(*want.columns).collect()) == rows_of(want.collect())
