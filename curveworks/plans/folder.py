"""The nightly loop over shared folders: pages become snapshot files, all
snapshot files become daily reports, and all reports become the history.

Each step writes its files and reads them back from their folder, beside what
the folder held before, so a later run picks up where this one ended.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.functions.text import snake_name
from curveworks.operators import context as ctx
from curveworks.operators import history as hist
from curveworks.plans.backfill import Part, folder_backfill, snapshot_rejects
from curveworks.plans.curves import template_columns
from curveworks.plans.nightly import latest_run_date
from curveworks.session import scratch_path
from curveworks.sinks import reports as rsink
from curveworks.sinks import snapshots as ssink
from curveworks.sources import pages as pg
from curveworks.sources import reports as rep
from curveworks.sources.snapshots import SNAPSHOT_FOLDER, snapshot_manifest
from curveworks.sources.tables import read_table
from curveworks.spec import DEFAULT_SPEC, CurveSpec


def land_pages(spark: SparkSession, root: str, dest: str, name: str) -> DataFrame:
    """Write every run's pages as a new snapshot file of ``dest``, in a version
    that neither the stored folder nor ``dest`` has yet; return the new files."""
    rows = pg.stored_page_rows(read_table(spark, root, "quote_pages"))
    pages = read_table(spark, root, "quote_pages", for_parsing=False)
    stored = snapshot_manifest(read_table(spark, root, "snapshot_files", for_parsing=False))
    ssink.land_snapshots(spark, rows, ssink.runs_with_rows(pages, rows), stored, dest, name)
    landed, path = ssink.landed_files(spark, dest, SNAPSHOT_FOLDER), scratch_path(spark, "landed-files")
    landed.write.parquet(path)  # so that the many small files are opened once
    return spark.read.schema(landed.schema).parquet(path)


def land_together(spark: SparkSession, root: str, dest: str, name: str = "Combined Output", writers: int = 4) -> DataFrame:
    """Land every run's pages in ``dest`` by several writers at once, each with
    runs of its own. Returns the landed runs: their snapshot's identity and
    ``n_rows``, the rows that its file holds.

    The pages are parsed once; each writer reads its share of the rows. A writer
    that fails fails the call, and what the others landed stays.
    """
    share = F.pmod(F.xxhash64("run_id"), F.lit(writers)).cast("int")
    rows = pg.ingest_pages(pg.first_tables(read_table(spark, root, "quote_pages"))).withColumn("writer", share)
    shares = f"{dest}/_shares/{uuid.uuid4().hex}"
    rows.write.partitionBy("writer").parquet(shares)
    rows = spark.read.schema(rows.schema).parquet(shares)
    pages = read_table(spark, root, "quote_pages", for_parsing=False)
    stored = snapshot_manifest(read_table(spark, root, "snapshot_files", for_parsing=False))

    def land(writer: int) -> None:
        own = rows.where(F.col("writer") == writer)
        ssink.land_snapshots(spark, own, ssink.runs_with_rows(pages.where(share == writer), own), stored, dest, name)

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(land, range(writers)))
    return ssink.read_raw_snapshots(spark, dest).groupBy("run_id", *ssink.SNAPSHOT_KEY, "file_name").agg(
        F.count(F.lit(1)).alias("n_rows"))


def folder_parts(spark: SparkSession, root: str, landed: DataFrame) -> list[Part]:
    """The stored snapshot files and the landed ones as parts of one folder."""
    def stored(for_parsing: bool) -> DataFrame:
        return read_table(spark, root, "snapshot_files", for_parsing).withColumn("file_id", F.col("file_id").cast("string"))

    return [Part(stored(True), stored(False)), Part(landed, landed.drop("content"), header_lines=1)]


def pages_to_reports(spark: SparkSession, root: str, dest: str, name: str = "Combined Output",
                     spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Land all pages under ``dest/outputs_csv`` and publish the daily reports of
    the whole snapshot folder under ``dest/reports``, with the snapshots that
    give none, and why, in ``_rejects``. Returns the reports as published; each
    row names the ``path`` of its snapshot file."""
    template = template_columns(read_table(spark, root, "report_templates"))
    parts = folder_parts(spark, root, land_pages(spark, root, f"{dest}/{SNAPSHOT_FOLDER}", name))
    reports = f"{dest}/reports"
    data = folder_backfill(parts, template, spec).persist()
    try:
        names = data.select(F.col("name").alias("report_name"), "report_date").distinct()
        entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
        rsink.write_daily_reports(data, ctx.daily_context(names, entries, spec.source_label), reports, template, spec, "path")
    finally:
        data.unpersist()
    rejects = [snapshot_rejects(p.files, spec, p.listing, p.header_lines) for p in parts]
    reduce(DataFrame.unionByName, rejects).write.mode("overwrite").parquet(f"{reports}/_rejects")
    return rsink.read_daily_reports(spark, reports, template, spec, "path")


def published_history(published: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Published reports (backfill columns) as history rows: tail-trimmed, their
    values unchanged. A report is called by its name and date, or by its name
    alone if it has no date."""
    columns = [snake_name(h) for h in template]
    incomplete = reduce(lambda a, b: a | b, [F.col(snake_name(h)).isNull() for h in spec.checked_prices])
    flagged = published.select(F.struct("name", "report_date").alias("_report"), "pos", *columns, incomplete.cast("int").alias("incomplete"))
    return hist.trim_incomplete_tail(flagged, key="_report").select(
        F.concat_ws(" ", "_report.name", "_report.report_date").alias("report_id"), "pos", *columns)


def published_names(published: DataFrame) -> DataFrame:
    """The ``report_id`` of every published report."""
    return published.select(F.concat_ws(" ", "name", "report_date").alias("report_id")).distinct()


def folder_history(rows: DataFrame, published: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """The combined history of stored report ``rows`` and published reports. A
    published report replaces a stored one of the same name, also if nothing of
    it is left after the trim."""
    stored = rep.daily_report_scan(rows).join(published_names(published), "report_id", "left_anti")
    return hist.combined_history(stored, template, spec).unionByName(published_history(published, template, spec))


def reports_to_history(spark: SparkSession, root: str, dest: str, destinations, base_name: str = "Combined History",
                       spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Publish the reports of all snapshots under ``dest`` and rebuild the
    combined history from them and the stored reports (:func:`folder_history`).

    History and context go to every destination,
    with the stored reports that fail the template gate in ``_rejects``.
    Returns the history; a repeated run gives the same.
    """
    template = template_columns(read_table(spark, root, "report_templates"))
    parts = [Part(read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_files", for_parsing=False))]
    entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
    data = folder_backfill(parts, template, spec).persist()
    try:
        names = data.select(F.col("name").alias("report_name"), "report_date").distinct()
        rsink.write_daily_reports(data, ctx.daily_context(names, entries, spec.source_label), dest, template, spec)
    finally:
        data.unpersist()
    published = rsink.read_daily_reports(spark, dest, template, spec)
    rows = read_table(spark, root, "report_rows")
    history = folder_history(rows, published, template, spec)
    context = ctx.combined_context(hist.date_span(history), entries, spec.source_label)
    run_date = latest_run_date(read_table(spark, root, "quote_pages", for_parsing=False))
    written = rsink.write_combined(spark, history, context, destinations, base_name, run_date)
    rejects = hist.schema_rejects(rep.report_headers(rows).join(published_names(published), "report_id", "left_anti"), template)
    paths = [row["path"] for row in written.collect()]  # one row for each destination
    for path in paths:
        rejects.write.mode("overwrite").parquet(f"{path}/_rejects")
    return spark.read.schema(history.schema).parquet(f"{paths[0]}/Combined_Vertical")
