"""Whole publishing runs: compute, write every output table, return results.

These are what a nightly scheduler calls. Each writes its outputs and its
quarantine list next to them, so a run's gaps are visible without reading
logs:

- :func:`publish_backfill`: daily reports (``Data_Vertical``, ``Context``,
  ``_columns``) for the latest snapshot of every date and name, plus
  ``_rejects`` (snapshot files the curve job could not use).
- :func:`publish_combined_history`: ``Combined_Vertical`` and ``Context`` at
  every destination, plus ``_rejects`` (reports failing the template gate).
- :func:`ingest_and_archive`: raw snapshot rows of every run, with the pages
  they use archived and the pages without a table listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.operators import context as ctx
from curveworks.operators import history as hist
from curveworks.plans import backfill as bf
from curveworks.plans.curves import template_columns
from curveworks.plans.nightly import latest_run_date
from curveworks.sinks import reports as rsink
from curveworks.sinks import snapshots as ssink
from curveworks.sources import pages as pg
from curveworks.sources import reports as rep
from curveworks.sources.tables import read_table
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def publish_backfill(spark: SparkSession, root: str, dest: str, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the backfill's daily reports and its rejects under ``dest``;
    return the published data rows as read back."""
    template = template_columns(read_table(spark, root, "report_templates"))
    files = read_table(spark, root, "snapshot_files")
    listing = read_table(spark, root, "snapshot_files", for_parsing=False)
    data = bf.backfill(files, template, spec, listing=listing).persist()
    try:
        reports = data.select(F.col("name").alias("report_name"), "report_date").distinct()
        entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
        rsink.write_daily_reports(data, ctx.daily_context(reports, entries, spec.source_label), dest, template, spec)
        bf.snapshot_rejects(files, spec, listing_files=listing).write.mode("overwrite").parquet(f"{dest}/_rejects")
    finally:
        data.unpersist()
    return rsink.read_daily_reports(spark, dest, template, spec)


def publish_combined_history(spark: SparkSession, root: str, destinations, base_name: str = "Combined History",
                             fmt: str = "parquet", spec: CurveSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Gate, trim and stack the stored reports, write the history and its
    context to every destination (with a versioned fallback name) and the
    gate's rejects beside each. Returns (destinations written, rejects)."""
    rows = read_table(spark, root, "report_rows")
    template = template_columns(read_table(spark, root, "report_templates"))
    history = hist.combined_history(rep.daily_report_scan(rows), template, spec)
    rejects = hist.schema_rejects(rep.report_headers(rows), template)
    entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
    context = ctx.combined_context(hist.date_span(history), entries, spec.source_label)
    run_date = latest_run_date(read_table(spark, root, "quote_pages", for_parsing=False))
    written = rsink.write_combined(spark, history, context, destinations, base_name, run_date, fmt)
    for row in written.collect():
        rejects.write.mode("overwrite").parquet(f"{row['path']}/_rejects")
    return written, rejects


def ingest_and_archive(spark: SparkSession, root: str, archive_dest: str | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """Raw snapshot rows of every run and the pages without a table; when
    ``archive_dest`` is given, the pages the rows come from are archived
    there first (append only)."""
    pages = read_table(spark, root, "quote_pages")
    parsed = pg.first_tables(pages)
    rows = pg.ingest_pages(parsed)
    if archive_dest:
        used = pages.join(rows.select("page_id").distinct(), "page_id", "left_semi").dropDuplicates(["page_id"])
        ssink.archive_pages(spark, used, archive_dest)
    return rows, pg.pages_without_table(parsed)
