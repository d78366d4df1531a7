"""Daily reports, combined history and their contexts as one release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.operators import context as ctx
from curveworks.operators import history as hist
from curveworks.plans.backfill import backfill
from curveworks.plans.curves import template_columns
from curveworks.plans.folder import folder_history
from curveworks.sinks.releases import current_release, publish_release
from curveworks.sources.tables import read_table
from curveworks.spec import DEFAULT_SPEC, CurveSpec

#: The tables of a release; those of the first kind hold many reports.
BY_REPORT, COMBINED = ("Data_Vertical", "Daily_Context"), ("Combined_Vertical", "Combined_Context")


def publish_all(spark: SparkSession, root: str, dest: str, spec: CurveSpec = DEFAULT_SPEC) -> str:
    """Publish everything that the stored snapshots and reports give; return the release's folder."""
    template = template_columns(read_table(spark, root, "report_templates"))
    entries = ctx.catalog_entries(read_table(spark, root, "instruments"))

    def daily(done: dict[str, DataFrame]) -> DataFrame:
        names = done["Data_Vertical"].select(F.col("name").alias("report_name"), "report_date").distinct()
        return ctx.daily_context(names, entries, spec.source_label)

    return publish_release(spark, dest, {
        "Data_Vertical": lambda done: backfill(read_table(spark, root, "snapshot_files"), template, spec,
                                               read_table(spark, root, "snapshot_files", for_parsing=False)),
        "Daily_Context": daily,
        "Combined_Vertical": lambda done: folder_history(read_table(spark, root, "report_rows"), done["Data_Vertical"], template, spec),
        "Combined_Context": lambda done: ctx.combined_context(hist.date_span(done["Combined_Vertical"]), entries, spec.source_label)})


def release_contents(spark: SparkSession, dest: str) -> DataFrame:
    """What the current release holds: ``table_name``, ``name``, ``report_date``
    and ``n_rows``, with a row for each report and for each combined table."""
    release = current_release(spark, dest)
    if release is None:
        raise FileNotFoundError(f"nothing was published in {dest} yet")
    counts = []
    for table in BY_REPORT:
        rows = spark.read.parquet(f"{release}/{table}")
        name = "report_name" if "report_name" in rows.columns else "name"
        counts.append(rows.groupBy(F.col(name).alias("name"), "report_date").agg(F.count("*").alias("n_rows")).select(
            F.lit(table).alias("table_name"), "name", "report_date", "n_rows"))
    for table in COMBINED:
        none = F.lit(None).cast("string")
        counts.append(spark.read.parquet(f"{release}/{table}").agg(F.count("*").alias("n_rows")).select(
            F.lit(table).alias("table_name"), none.alias("name"), none.alias("report_date"), "n_rows"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
