"""The nightly refresh and the publishing runs write every output."""

import os

from pyspark.sql import functions as F

from curveworks import jobs
from curveworks.plans import nightly, publish
from curveworks.sources.tables import read_table


def test_nightly_refresh_publishes_everything(spark, sf0001, scratch):
    pages = read_table(spark, sf0001, "quote_pages")
    run = nightly.latest_run(pages)
    curve = nightly.nightly_refresh(spark, sf0001, scratch, run_id=run).collect()
    assert curve and {r["run_id"] for r in curve} == {run}
    assert sorted(r["pos"] for r in curve) == list(range(len(curve)))
    for sub in ("archive", "outputs_csv", "reports/Data_Vertical", "reports/Context", "combined"):
        assert os.path.exists(os.path.join(scratch, sub)), sub
    raw = spark.read.option("header", True).csv(os.path.join(scratch, "outputs_csv"))
    run_rows = jobs.ingest_pages(spark, sf0001).where(F.col("run_id") == run)
    assert raw.count() == run_rows.count()
    archived = spark.read.parquet(os.path.join(scratch, "archive"))
    assert archived.count() == pages.where(F.col("run_id") == run).select("page_id").distinct().count()
    report = spark.read.parquet(os.path.join(scratch, "reports", "Data_Vertical"))
    assert report.count() == len(curve)
    history = spark.read.parquet(os.path.join(scratch, "combined", "Combined History", "Combined_Vertical"))
    report_date = [r for r in curve if r["pos"] == 0][0]["collected_date"]
    assert history.where(F.col("report_id") == f"Combined Output {report_date}").count() > 0


def test_publish_runs_write_rejects(spark, sf001, scratch):
    published = publish.publish_backfill(spark, sf001, os.path.join(scratch, "daily"))
    assert sorted(published.collect()) == sorted(jobs.backfill(spark, sf001).collect())
    rejects = spark.read.parquet(os.path.join(scratch, "daily", "_rejects"))
    assert sorted(rejects.collect()) == sorted(jobs.snapshot_rejects(spark, sf001).collect())
    written, gate_rejects = publish.publish_combined_history(spark, sf001, [os.path.join(scratch, "combined")])
    path = written.collect()[0]["path"]
    assert spark.read.parquet(f"{path}/_rejects").count() == gate_rejects.count()
    rows, without = publish.ingest_and_archive(spark, sf001, os.path.join(scratch, "archive"))
    archived = spark.read.parquet(os.path.join(scratch, "archive"))
    assert archived.select("page_id").distinct().count() == rows.select("page_id").distinct().count()
    assert without.count() == jobs.pages_without_table(spark, sf001).count()


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from curveworks.__main__ import job_names, main

    assert {"daily_curve", "backfill", "combined_history"} <= set(job_names())
    out = os.path.join(scratch, "curve")
    assert main(["daily_curve", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == jobs.daily_curve(spark, sf0001).count()
