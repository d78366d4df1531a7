"""The nightly refresh: one collection run from pages to published history.

For run R: its pages are archived, turned into raw snapshot rows and
written as the next snapshot version; the rows are shaped into R's daily
curve (the same shaping the backfill uses, keyed by run instead of file),
published as R's daily report, and the combined history is rebuilt from
the stored reports with R's report in place. A run that yields no rows or
repeats a quote key publishes nothing. A repeated refresh adds further
versions of the archive and the snapshot, and replaces the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.functions.dates import standardize_date
from curveworks.functions.text import MISSING_TOKENS, blank_to_null, snake_name
from curveworks.operators import context as ctx
from curveworks.operators import history as hist
from curveworks.plans.curves import shape_curves, template_columns, template_projection
from curveworks.sinks import reports as rsink
from curveworks.sinks import snapshots as ssink
from curveworks.sources import pages as pg
from curveworks.sources import reports as rep
from curveworks.sources.snapshots import snapshot_manifest
from curveworks.sources.tables import read_table
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def latest_run(pages: DataFrame):
    """The run holding the latest capture (ties to the higher run id)."""
    row = pages.agg(F.max_by("run_id", F.struct("captured_at", "run_id")).alias("r")).collect()[0]
    return row["r"]


def latest_run_date(pages: DataFrame) -> str:
    """Date of the latest capture, as yyyy-MM-dd text."""
    row = pages.agg(F.date_format(F.max("captured_at"), "yyyy-MM-dd").alias("d")).collect()[0]
    return row["d"] or "0000-00-00"


def run_quotes(rows: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw snapshot rows read as the curve job reads a snapshot file: the
    five quote fields, missing-value tokens null, collected date
    standardized."""
    cols = [blank_to_null(F.col(c), tokens).alias(c)
            for c in ("metric_id", "month", "prior_settle", "updated", "collected_date")]
    return (rows.select("run_id", F.col("row_pos").alias("line_no"), *cols)
            .withColumn("collected_date", standardize_date(F.col("collected_date"))))


def curve_as_report_rows(curve: DataFrame, report_id: str, template) -> DataFrame:
    """A shaped curve laid out as stored report rows (header and text cells)."""
    cells = F.array(*[F.col(snake_name(h)).cast("string") for h in template])
    return curve.select(F.lit(report_id).alias("report_id"), "pos",
                        F.array(*[F.lit(h) for h in template]).alias("header"), cells.alias("cells"))


def nightly_refresh(spark: SparkSession, root: str, dest: str, run_id=None, name: str = "Combined Output",
                    spec: CurveSpec = DEFAULT_SPEC, base_name: str = "Combined History") -> DataFrame:
    """Run the refresh for ``run_id`` (default: the latest run) and return
    its curve rows (``run_id``, ``pos`` and the template's columns)."""
    all_pages = read_table(spark, root, "quote_pages")
    run_id = latest_run(all_pages) if run_id is None else run_id
    template = template_columns(read_table(spark, root, "report_templates"))
    pages = all_pages.where(F.col("run_id") == F.lit(run_id)).dropDuplicates(["page_id"])
    rows = pg.ingest_pages(pg.first_tables(pages)).persist()
    curve = template_projection(shape_curves(run_quotes(rows), "run_id", spec), template, "run_id", spec,
                                extra=("report_date",)).persist()
    try:
        if curve.limit(1).count() == 0:
            return curve.drop("report_date").limit(0)
        ssink.archive_pages(spark, pages, f"{dest}/archive")
        runs = pages.groupBy("run_id").agg(F.min("captured_at").alias("first_capture"))
        snapshots = f"{dest}/outputs_csv"
        known = [x.select(*ssink.SNAPSHOT_KEY) for x in (
            snapshot_manifest(read_table(spark, root, "snapshot_files")), ssink.written_versions(spark, snapshots))]
        versions = ssink.assign_snapshot_versions(runs, known[0].unionByName(known[1]), name)
        ssink.write_raw_snapshots(spark, rows, versions, snapshots, name)
        report_date = curve.where(F.col("pos") == 0).select("report_date").collect()[0]["report_date"]
        data = curve.select(F.lit(name).alias("name"), "report_date", F.col("run_id").alias("file_id"),
                            "pos", *[snake_name(h) for h in template])
        entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
        reports = data.select(F.col("name").alias("report_name"), "report_date").distinct()
        rsink.write_daily_reports(data, ctx.daily_context(reports, entries, spec.source_label), f"{dest}/reports",
                                  template, spec)
        report_id = name if report_date is None else f"{name} {report_date}"
        stored = rep.daily_report_scan(read_table(spark, root, "report_rows")).where(
            F.col("report_id") != F.lit(report_id))
        scan = stored.unionByName(curve_as_report_rows(curve, report_id, template))
        history = hist.combined_history(scan, template, spec)
        context = ctx.combined_context(hist.date_span(history), entries, spec.source_label)
        rsink.write_combined(spark, history, context, [f"{dest}/combined"], base_name, str(report_date))
        return curve.drop("report_date")
    finally:
        rows.unpersist()
