"""Backfill that publishes nothing from a snapshot with any fault.

The ordinary backfill reads around faulty lines. Here the latest snapshot of a
date and name is stopped by the first fault that a strict reader meets, and
the fault is named, so that somebody can mend the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.operators import context as ctx
from curveworks.operators.quotes import field_faults
from curveworks.operators.versions import latest_version_per_date
from curveworks.plans.backfill import Part, folder_backfill
from curveworks.plans.curves import template_columns
from curveworks.sinks import reports as rsink
from curveworks.sources.snapshots import clean_quotes, has_data_lines, prune_columns, snapshot_manifest
from curveworks.sources.tables import read_table
from curveworks.spec import CORE_INSTRUMENTS, DEFAULT_SPEC, CurveSpec


class StoppedSnapshots(ValueError):
    """Raised on request when a snapshot can't be published."""


def first_causes(files: DataFrame, manifest: DataFrame, core=CORE_INSTRUMENTS) -> DataFrame:
    """Per latest snapshot of a date and name, the first cause that stops it:
    ``snapshot_date``, ``name``, ``file_id``, ``stopped_by`` (null if none
    applies), and ``line_no`` and ``value`` of the first faulty line for causes
    that lie in one field.

    In order: ``no_data``, ``missing_column``, ``collected_date``, ``updated``,
    ``duplicate_quote``, ``month``, ``prior_settle``, ``missing_instrument``.
    One grouping by quote and one by file find them all.
    """
    latest = latest_version_per_date(manifest).select("snapshot_date", "name", "file_id")
    kept = files.join(latest.select("file_id"), "file_id", "left_semi")
    shape = prune_columns(kept).select("file_id", "valid").join(
        kept.select("file_id", has_data_lines().alias("has_data")), "file_id")
    quotes = clean_quotes(kept, keep_raw_date=True)
    faults = field_faults(quotes)
    by_quote = quotes.groupBy("file_id", "metric_id", "month").agg(
        F.count("*").alias("lines"), *[F.min(F.when(bad, F.struct("line_no", text.alias("value")))).alias(f"bad_{field}")
                                       for field, (bad, text) in faults.items()])
    by_file = by_quote.groupBy("file_id").agg(
        (F.max("lines") > 1).alias("repeated"),
        F.size(F.collect_set(F.when(F.col("metric_id").isin(*core), F.col("metric_id")))).alias("core"),
        *[F.min(f"bad_{field}").alias(f"bad_{field}") for field in faults])

    def cause(name: str, applies, fault=None):
        line, value = (fault["line_no"], fault["value"]) if fault is not None else (F.lit(None).cast("int"), F.lit(None).cast("string"))
        return F.when(applies, F.struct(F.lit(name).alias("stopped_by"), line.alias("line_no"), value.alias("value")))

    def field(name: str):
        return cause(name, F.col(f"bad_{name}").isNotNull(), F.col(f"bad_{name}"))

    first = F.coalesce(
        cause("no_data", ~F.col("has_data")), cause("missing_column", ~F.col("valid")), field("collected_date"), field("updated"),
        cause("duplicate_quote", F.col("repeated")), field("month"), field("prior_settle"),
        cause("missing_instrument", F.coalesce("core", F.lit(0)) < len(core)))
    return (latest.join(shape, "file_id").join(by_file, "file_id", "left").withColumn("_first", first)
            .select("snapshot_date", "name", "file_id", "_first.stopped_by", "_first.line_no", "_first.value"))


def strict_backfill(spark: SparkSession, root: str, dest: str, strict: bool = False,
                    spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Publish the reports of snapshots without a fault under ``dest``, and
    return the causes of :func:`first_causes`, which are kept there too. With
    ``strict``, any stopped snapshot fails the run before anything is published."""
    files = read_table(spark, root, "snapshot_files")
    listing = read_table(spark, root, "snapshot_files", for_parsing=False)
    template = template_columns(read_table(spark, root, "report_templates"))
    first_causes(files, snapshot_manifest(listing)).write.mode("overwrite").parquet(f"{dest}/_causes")
    causes = spark.read.parquet(f"{dest}/_causes")
    stopped = causes.where(F.col("stopped_by").isNotNull())
    if strict and (some := stopped.orderBy("snapshot_date", "name").take(5)):
        raise StoppedSnapshots(f"{stopped.count()} snapshots can't be published, first: " + "; ".join(
            f"{r['snapshot_date']} {r['name']} (file {r['file_id']}): {r['stopped_by']}"
            + (f" in line {r['line_no']}: {r['value']!r}" if r["line_no"] else "") for r in some))
    sound = causes.where(F.col("stopped_by").isNull()).select("file_id")
    data = folder_backfill([Part(files, listing)], template, spec, only=sound).persist()
    try:
        reports = data.select(F.col("name").alias("report_name"), "report_date").distinct()
        entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
        rsink.write_daily_reports(data, ctx.daily_context(reports, entries, spec.source_label), dest, template, spec)
    finally:
        data.unpersist()
    return causes
