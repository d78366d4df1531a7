"""Backfill: the daily report of the latest snapshot of every date and name.

Plan, with its shuffles:

1. The manifest (one small row per file, no CSV text) picks the latest
   version per (date, name) with a grouped ``max_by``, and a semi join
   keeps their files, so older versions are never parsed. Spark broadcasts
   the list when it is small.
2. The kept snapshots are split, matched to their headers and shaped
   (:func:`~curveworks.plans.curves.shape_curves`): one aggregation and one
   window, both keyed by ``file_id``.
3. Curve rows join their snapshot identity on ``file_id`` and one window
   keyed by (name, report date) keeps the highest (date, version) per
   report. Shaping runs once; nothing is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curveworks.functions.text import snake_name
from curveworks.operators.versions import latest_version_per_date
from curveworks.plans.curves import shape_curves, template_projection
from curveworks.sources.snapshots import clean_quotes, has_data_lines, prune_columns, snapshot_manifest
from curveworks.spec import CORE_INSTRUMENTS, DEFAULT_SPEC, CurveSpec


def latest_files(files: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest version of every (date, name), as identity rows, and the
    snapshot files of those versions. How the two meet is left to Spark."""
    latest = latest_version_per_date(manifest).select("file_id", "snapshot_date", "name", "version")
    return latest, files.join(latest.select("file_id"), "file_id", "left_semi")


def pick_reports(curves: DataFrame, identity: DataFrame) -> DataFrame:
    """Curve rows of the snapshots that publish a report.

    ``identity`` lists candidate snapshots (file_id, snapshot_date, name,
    version). Per (name, report date) the candidate with the highest
    (snapshot date, version) wins. The window is keyed by report, which
    holds a handful of snapshots, so it stays small whatever the skew of
    names.
    """
    rows = curves.join(identity, "file_id")
    rank = F.struct("snapshot_date", "version")
    best = F.max(rank).over(Window.partitionBy("name", "report_date"))
    return rows.withColumn("_best", best).where(rank == F.col("_best")).drop("_best")


@dataclass(frozen=True)
class Part:
    """Snapshot files of one folder that share a layout. ``listing`` has their
    listing columns; ids are unique over all parts."""

    files: DataFrame
    listing: DataFrame
    header_lines: int = 2


def folder_backfill(parts: list[Part], template, spec: CurveSpec = DEFAULT_SPEC, only: DataFrame | None = None
                    ) -> DataFrame:
    """Curve rows of every report that the files of all parts give together:
    ``name``, ``report_date``, ``file_id``, ``path``, ``pos`` and the template's
    columns. With ``only``, latest snapshots whose ``file_id`` it lacks publish
    nothing, and nothing takes their place."""
    manifest = reduce(DataFrame.unionByName, [snapshot_manifest(p.listing) for p in parts])
    identity = latest_version_per_date(manifest).select("file_id", "snapshot_date", "name", "version", "path")
    if only is not None:
        identity = identity.join(only, "file_id", "left_semi")
    quotes = reduce(DataFrame.unionByName, [
        clean_quotes(p.files.join(identity.select("file_id"), "file_id", "left_semi"), p.header_lines) for p in parts])
    projected = template_projection(shape_curves(quotes, "file_id", spec), template, "file_id", spec, extra=("report_date",))
    return pick_reports(projected, identity).select(
        "name", "report_date", "file_id", "path", "pos", *[snake_name(h) for h in template])


def backfill(files: DataFrame, template, spec: CurveSpec = DEFAULT_SPEC, listing: DataFrame | None = None) -> DataFrame:
    """Curve rows of every published daily report: ``name``,
    ``report_date``, ``file_id``, ``pos`` and the template's columns.

    A latest version that cannot be shaped leaves its date and name without
    a report; an older version is never used instead. ``listing`` is the
    same folder read for its listing columns only (default: ``files``).
    """
    return folder_backfill([Part(files, files if listing is None else listing)], template, spec).drop("path")


def report_date_conflicts(files: DataFrame, spec: CurveSpec = DEFAULT_SPEC,
                          listing: DataFrame | None = None) -> DataFrame:
    """Report dates claimed by two or more latest snapshots of one name, the
    one the published report keeps and the ones it drops."""
    manifest = snapshot_manifest(files if listing is None else listing)
    identity, kept = latest_files(files, manifest)
    heads = shape_curves(clean_quotes(kept), "file_id", spec).where(F.col("pos") == 0).select(
        "file_id", "report_date")
    cand = heads.join(identity, "file_id")
    grouped = cand.groupBy("name", "report_date").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max_by("file_id", F.struct("snapshot_date", "version")).alias("kept_file_id"),
        F.collect_list("file_id").alias("_all"),
    ).where(F.col("n_snapshots") >= 2)
    return grouped.select(
        "name", "report_date", "n_snapshots", "kept_file_id",
        F.array_sort(F.filter("_all", lambda f: f != F.col("kept_file_id"))).alias("dropped_file_ids"))


def report_dates(files: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Each shaped snapshot's report date: the collected date of its first
    curve row (not the most frequent one)."""
    curves = shape_curves(clean_quotes(files), "file_id", spec)
    return curves.where(F.col("pos") == 0).select("file_id", "report_date")


def missing_instruments(files: DataFrame, spec: CurveSpec = DEFAULT_SPEC,
                        core=CORE_INSTRUMENTS) -> DataFrame:
    """Per usable snapshot: each core instrument it does not quote at all."""
    quotes = clean_quotes(files)
    usable = shape_curves(quotes, "file_id", spec).where(F.col("pos") == 0).select("file_id")
    quoted = quotes.where(F.col("metric_id").isin(*core)).groupBy("file_id").agg(
        F.collect_set("metric_id").alias("_have"))
    core_arr = F.array(*[F.lit(c) for c in core])
    return (usable.join(quoted, "file_id", "left")
            .select("file_id", F.explode(F.filter(core_arr, lambda c: ~F.coalesce(
                F.array_contains(F.col("_have"), c), F.lit(False)))).alias("metric_id")))


def snapshot_rejects(files: DataFrame, spec: CurveSpec = DEFAULT_SPEC, listing_files: DataFrame | None = None,
                     header_lines: int = 2) -> DataFrame:
    """Snapshot files the curve job cannot use, one row per reason:
    ``not_in_manifest``, ``no_data``, ``missing_column`` (detail: the
    missing fields) and ``duplicate_quote`` (detail: how many keys repeat)."""
    src = files if listing_files is None else listing_files
    listing = src.select("file_id", "path")
    manifest = snapshot_manifest(src).select("file_id")
    not_listed = listing.join(manifest, "file_id", "left_anti").select(
        "file_id", F.lit("not_in_manifest").alias("reason"), "path", F.lit(None).cast("string").alias("detail"))
    no_data = files.where(~has_data_lines(header_lines)).select(
        "file_id", F.lit("no_data").alias("reason"), "path", F.lit(None).cast("string").alias("detail"))
    pruned = prune_columns(files).where(~F.col("valid")).join(listing, "file_id").select(
        "file_id", F.lit("missing_column").alias("reason"), "path", F.array_join("missing", ",").alias("detail"))
    dups = (clean_quotes(files, header_lines).groupBy("file_id", "metric_id", "month").count().where(F.col("count") > 1)
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("_k")).join(listing, "file_id")
            .select("file_id", F.lit("duplicate_quote").alias("reason"), "path",
                    F.col("_k").cast("string").alias("detail")))
    return not_listed.unionByName(no_data).unionByName(pruned).unionByName(dups)


def _backfill_sql() -> str:
    from curveworks.plans.curves import DAILY_CURVE_SQL
    from curveworks.sources.snapshots import SNAPSHOT_MANIFEST_SQL

    return f"""
WITH manifest AS ({SNAPSHOT_MANIFEST_SQL}),
curve AS ({DAILY_CURVE_SQL}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, name
                                              ORDER BY version DESC, modified_at DESC, path DESC) AS rn
                 FROM manifest) WHERE rn = 1),
cand AS (
  SELECT l.file_id, l.name, l.snapshot_date, l.version, c.collected_date AS report_date
  FROM latest l JOIN curve c ON c.file_id = l.file_id AND c.pos = 0),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, report_date
                                              ORDER BY snapshot_date DESC, version DESC) AS rn
                 FROM cand) WHERE rn = 1)
SELECT w.name, w.report_date, c.file_id, c.pos, c.lookup_key, c.month, c.month_rank, c.brent, c.gasoline_rbob,
       c.nyh_ulsd_heating_oil, c.usgc_hsfo_bbl, c.usgc_ulsd, c.wti, c.updated_time_zone, c.collected_date,
       c.updated_date, c.updated_time, c.usgc_hsfo
FROM curve c JOIN win w ON c.file_id = w.file_id
"""


# Reference SQL (DuckDB) for backfill with the default template, over the
# snapshot_files view.
BACKFILL_SQL = _backfill_sql()


def _report_date_sql() -> str:
    from curveworks.plans.curves import DAILY_CURVE_SQL
    return f"SELECT file_id, collected_date AS report_date FROM ({DAILY_CURVE_SQL}) WHERE pos = 0"


# Reference SQL (DuckDB) for report_date over the snapshot_files view.
REPORT_DATE_SQL = _report_date_sql()


def _snapshot_sql(body: str) -> str:
    from curveworks.plans.curves import DAILY_CURVE_SQL
    from curveworks.sources.snapshots import CLEAN_QUOTES_SQL, SNAPSHOT_MANIFEST_SQL

    return f"""
WITH manifest AS ({SNAPSHOT_MANIFEST_SQL}),
q AS ({CLEAN_QUOTES_SQL}),
curve AS ({DAILY_CURVE_SQL}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, name
                                              ORDER BY version DESC, modified_at DESC, path DESC) AS rn
                 FROM manifest) WHERE rn = 1)
{body}"""


# Reference SQL (DuckDB) for the snapshot quality and pick jobs, over the
# snapshot_files view.
MISSING_INSTRUMENTS_SQL = _snapshot_sql(f"""
SELECT u.file_id, c.metric_id
FROM (SELECT DISTINCT file_id FROM curve) u,
     (SELECT unnest({list(CORE_INSTRUMENTS)}) AS metric_id) c
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.file_id = u.file_id AND q.metric_id = c.metric_id)
""")

REPORT_DATE_CONFLICTS_SQL = _snapshot_sql("""
, cand AS (SELECT l.file_id, l.name, l.snapshot_date, l.version, c.collected_date AS report_date
           FROM latest l JOIN curve c ON c.file_id = l.file_id AND c.pos = 0),
g AS (SELECT name, report_date, count(*) AS n_snapshots,
             arg_max(file_id, (snapshot_date, version)) AS kept_file_id, list(file_id) AS all_ids
      FROM cand GROUP BY name, report_date HAVING count(*) >= 2)
SELECT name, report_date, n_snapshots, kept_file_id,
       list_sort(list_filter(all_ids, lambda f: f <> kept_file_id)) AS dropped_file_ids
FROM g
""")

LATEST_SNAPSHOT_FOR_DATE_SQL = _snapshot_sql("""
, pick AS (SELECT file_id FROM manifest WHERE snapshot_date = (SELECT max(snapshot_date) FROM manifest)
           ORDER BY version DESC, modified_at DESC, path DESC LIMIT 1)
SELECT * FROM q WHERE file_id IN (SELECT file_id FROM pick)
""")


def _snapshot_rejects_sql() -> str:
    from curveworks.sources.snapshots import PRUNE_COLUMNS_SQL, RAW_SNAPSHOT_SCAN_SQL

    return _snapshot_sql(f"""
, scan AS ({RAW_SNAPSHOT_SCAN_SQL}),
pruned AS ({PRUNE_COLUMNS_SQL}),
dups AS (SELECT file_id, count(*) AS k FROM (SELECT file_id FROM q GROUP BY file_id, metric_id, month
                                             HAVING count(*) > 1) GROUP BY file_id)
SELECT file_id, 'not_in_manifest' AS reason, path, CAST(NULL AS VARCHAR) AS detail FROM snapshot_files
  WHERE file_id NOT IN (SELECT file_id FROM manifest)
UNION ALL SELECT file_id, 'no_data', path, NULL FROM snapshot_files
  WHERE file_id NOT IN (SELECT file_id FROM scan)
UNION ALL SELECT p.file_id, 'missing_column', f.path, array_to_string(p.missing, ',')
  FROM pruned p JOIN snapshot_files f ON p.file_id = f.file_id WHERE NOT p.valid
UNION ALL SELECT d.file_id, 'duplicate_quote', f.path, CAST(d.k AS VARCHAR)
  FROM dups d JOIN snapshot_files f ON d.file_id = f.file_id
""")


SNAPSHOT_REJECTS_SQL = _snapshot_rejects_sql()
