"""Ready-to-run jobs: each takes a Spark session and the folder holding the
stored tables, and returns its result as a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads only
the tables (and columns) it needs; Spark plans the rest. Jobs that publish
write under a fresh folder of the shared checkpoint area and return what
they read back, so a run never touches another run's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.operators import checks, changes
from curveworks.operators import context as ctx
from curveworks.operators import history as hist
from curveworks.operators import quotes as qo
from curveworks.operators import realign, revisions
from curveworks.operators import versions as ver
from curveworks.operators.profile import column_widths as _column_widths
from curveworks.plans import backfill as bf
from curveworks.plans import curves as cv
from curveworks.plans import folder as fd
from curveworks.plans import nightly as nt
from curveworks.plans import prices as pr
from curveworks.plans import publish as pub
from curveworks.plans import release as rl
from curveworks.plans import strict as st
from curveworks.session import scratch_path
from curveworks.sinks import reports as rsink
from curveworks.sinks import snapshots as ssink
from curveworks.sources import pages as pg
from curveworks.sources import reports as rep
from curveworks.sources import snapshots as snap
from curveworks.sources.tables import read_table
from curveworks.spec import DEFAULT_SPEC
from curveworks.streaming import pages as page_stream

SNAPSHOT_NAME = "Combined Output"


def _files(spark, root):
    return read_table(spark, root, "snapshot_files")


def _listing(spark, root):
    return read_table(spark, root, "snapshot_files", for_parsing=False)


def _quotes(spark, root):
    return snap.clean_quotes(_files(spark, root))


def _parsed(spark, root):
    return pg.first_tables(read_table(spark, root, "quote_pages"))


def _template(spark, root, name="default"):
    return cv.template_columns(read_table(spark, root, "report_templates"), name)


def _scan(spark, root):
    return rep.daily_report_scan(read_table(spark, root, "report_rows"))


# ---- pages -----------------------------------------------------------------

def html_first_table(spark: SparkSession, root: str) -> DataFrame:
    """First table of every stored quote page: header levels and body rows."""
    return pg.html_first_table(_parsed(spark, root))


def pages_without_table(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages holding no quote table (error pages and the like)."""
    return pg.pages_without_table(_parsed(spark, root))


def flatten_header(spark: SparkSession, root: str) -> DataFrame:
    """Each page table's top-level column names."""
    return pg.flatten_header(_parsed(spark, root))


def drop_footer(spark: SparkSession, root: str) -> DataFrame:
    """Every page table's body rows without the trailing legend row."""
    return pg.drop_footer(_parsed(spark, root))


def tag_provenance(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Page rows tagged with instrument and capture time (``legacy``: one
    full time stamp and no date, as the older collector wrote)."""
    return pg.tag_provenance(_parsed(spark, root), legacy=legacy)


def union_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Each run's page tables stacked by column name."""
    return pg.union_instruments(_parsed(spark, root))


def ingest_pages(spark: SparkSession, root: str, archive_dest: str | None = None) -> DataFrame:
    """Raw snapshot rows of every collection run; with ``archive_dest`` the
    pages used are archived there too."""
    rows, _ = pub.ingest_and_archive(spark, root, archive_dest)
    return rows


# ---- snapshot folder -------------------------------------------------------

def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot folder listing with date, name, version and time."""
    return snap.snapshot_manifest(_listing(spark, root))


def distinct_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates holding at least one snapshot file."""
    return ver.distinct_snapshot_dates(snapshot_manifest(spark, root))


def latest_version_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Highest-version snapshot of every date and collector name."""
    return ver.latest_version_per_date(snapshot_manifest(spark, root))


def most_recent_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recently modified snapshot file."""
    return ver.most_recent_snapshot(snapshot_manifest(spark, root))


def next_version(spark: SparkSession, root: str) -> DataFrame:
    """Next free snapshot version of every date and name in the folder."""
    return ver.next_version(snapshot_manifest(spark, root))


def snapshot_name(spark: SparkSession, root: str) -> DataFrame:
    """Next snapshot file name and report file name per date and name."""
    return ver.snapshot_names(next_version(spark, root))


def latest_snapshot_for_date(spark: SparkSession, root: str, snapshot_date=None, name=None) -> DataFrame:
    """Quotes of the latest snapshot of one date (default: the newest date)."""
    files = _files(spark, root)
    pick = ver.latest_for_date(snap.snapshot_manifest(_listing(spark, root)), snapshot_date, name).select("file_id")
    # One row at most (a global top-1), so it is broadcast into the file scan.
    return snap.clean_quotes(files.join(F.broadcast(pick), "file_id", "left_semi"))


def raw_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """All-text data lines of every snapshot file, with each file's header."""
    return snap.raw_snapshot_scan(_files(spark, root))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot file's header names, raw and normalized."""
    return snap.normalize_columns(_files(spark, root))


def prune_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot file: kept header names, missing quote fields, validity."""
    return snap.prune_columns(_files(spark, root))


def clean_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The five quote fields of every data line of every snapshot file."""
    return _quotes(spark, root)


def standardize_date(spark: SparkSession, root: str) -> DataFrame:
    """Every collected date rewritten as zero-padded YYYY-MM-DD text."""
    return snap.collected_dates(_files(spark, root))


def parse_updated(spark: SparkSession, root: str) -> DataFrame:
    """Every quote's update stamp split into date, times and zone."""
    return qo.parsed_updates(_quotes(spark, root))


def month_number(spark: SparkSession, root: str) -> DataFrame:
    """Month tokens of update stamps and their two-digit numbers."""
    return qo.month_tokens(_quotes(spark, root))


def contract_month_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every contract-month label and its sortable 20YYMM rank."""
    return qo.month_ranks(_quotes(spark, root))


def to_price(spark: SparkSession, root: str) -> DataFrame:
    """Every settlement price text and its number."""
    return qo.prices(_quotes(spark, root))


def split_column(spark: SparkSession, root: str) -> DataFrame:
    """Quotes with the update stamp replaced by its four parts."""
    return qo.split_column(_quotes(spark, root))


def coalesce_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and month label: the first instrument's collected date."""
    return qo.coalesce_columns(_quotes(spark, root))


def coalesce_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and month label: update and collection fields collapsed."""
    return qo.coalesce_by_pattern(qo.split_column(_quotes(spark, root)))


def pivot_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and month label: every instrument's five fields as maps."""
    return qo.pivot_curves(qo.split_column(_quotes(spark, root)))


def duplicate_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote keys found on more than one line of a snapshot."""
    return qo.duplicate_quotes(_quotes(spark, root))


def sort_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot instrument's quotes in calendar order."""
    return qo.sort_by_contract(_quotes(spark, root))


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    """Calendar position and lookup key of every curve row."""
    split = qo.split_column(_quotes(spark, root))
    pivoted = qo.pivot_curves(split)
    return cv.lookup_keys(pivoted, qo.coalesce_by_pattern(split))


def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quote fields a strict parser would fail on, with their text."""
    return qo.quote_rejects(snap.clean_quotes(_files(spark, root), keep_raw_date=True))


def overnight_captures(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose quotes carry more than one collected date."""
    return qo.overnight_captures(_quotes(spark, root))


def display_columns(spark: SparkSession, root: str) -> DataFrame:
    """Internal curve column names and their published display names."""
    return qo.display_names(_quotes(spark, root))


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files the curve job cannot use, with every reason."""
    return bf.snapshot_rejects(_files(spark, root), listing_files=_listing(spark, root))


def missing_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Core instruments each usable snapshot does not quote."""
    return bf.missing_instruments(_files(spark, root))


# ---- curves and reports ----------------------------------------------------

def daily_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every usable snapshot shaped into its forward curve (default template)."""
    return cv.daily_curve(_quotes(spark, root), _template(spark, root))


def template_projection(spark: SparkSession, root: str, template: str = "legacy_order") -> DataFrame:
    """Daily curves projected onto a chosen report template."""
    return cv.daily_curve(_quotes(spark, root), _template(spark, root, template))


def report_date(spark: SparkSession, root: str) -> DataFrame:
    """Each daily curve's report date (collected date of its first row)."""
    return bf.report_dates(_files(spark, root))


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily report rows of the latest snapshot of every date and name."""
    return bf.backfill(_files(spark, root), _template(spark, root), listing=_listing(spark, root))


def report_date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Report dates claimed by several latest snapshots, and the winner."""
    return bf.report_date_conflicts(_files(spark, root), listing=_listing(spark, root))


def source_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The instrument catalog as name to page address, later rows winning."""
    return ctx.source_catalog(read_table(spark, root, "instruments"))


def daily_context(spark: SparkSession, root: str) -> DataFrame:
    """Context table of every backfill report."""
    reports = backfill(spark, root).select(F.col("name").alias("report_name"), "report_date").distinct()
    entries = ctx.catalog_entries(read_table(spark, root, "instruments"))
    return ctx.daily_context(reports, entries)


def daily_report_sink(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Publish the backfill's daily reports (and its rejects) and read the
    data table back."""
    return pub.publish_backfill(spark, root, dest or scratch_path(spark, "daily-reports"))


def daily_report_scan(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every stored daily report with the report's header."""
    return _scan(spark, root)


def report_scan_skips(spark: SparkSession, root: str) -> DataFrame:
    """Files the daily report scan leaves out, with the reason."""
    return rep.report_scan_skips(read_table(spark, root, "report_rows"))


def schema_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every stored report header and every template."""
    return hist.schema_fingerprints(rep.report_headers(read_table(spark, root, "report_rows")),
                                    read_table(spark, root, "report_templates"))


def schema_gate(spark: SparkSession, root: str, template: str = "default") -> DataFrame:
    """Rows of stored reports whose column list matches the template."""
    return hist.schema_gate(_scan(spark, root), _template(spark, root, template))


def schema_rejects(spark: SparkSession, root: str, template: str = "default") -> DataFrame:
    """Stored reports failing the template gate."""
    return hist.schema_rejects(rep.report_headers(read_table(spark, root, "report_rows")),
                               _template(spark, root, template))


def flag_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Per stored report row: incomplete when a checked price is missing."""
    return hist.flag_incomplete(_scan(spark, root))


def trim_incomplete_tail(spark: SparkSession, root: str) -> DataFrame:
    """Gated report rows kept by the published tail trim."""
    return hist.trimmed_flags(_scan(spark, root), _template(spark, root)).select("report_id", "pos", "incomplete")


def trim_incomplete_tail_exact(spark: SparkSession, root: str) -> DataFrame:
    """Gated report rows kept by the exact tail trim."""
    return hist.trimmed_flags(_scan(spark, root), _template(spark, root), exact=True).select(
        "report_id", "pos", "incomplete")


def combined_history(spark: SparkSession, root: str) -> DataFrame:
    """Gated, trimmed stored reports stacked into one typed history."""
    return hist.combined_history(_scan(spark, root), _template(spark, root))


def curve_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day settlement change per core instrument and contract month
    along the combined history."""
    return changes.curve_changes(combined_history(spark, root))


def stale_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose update stamp lags their collected date by more than three days."""
    return checks.stale_quotes(_quotes(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Business days within the combined history that have no report."""
    return checks.history_gaps(combined_history(spark, root))


def curve_shape_checks(spark: SparkSession, root: str) -> DataFrame:
    """Missing prices between two quoted contract months."""
    return checks.curve_shape_checks(combined_history(spark, root))


def front_month_series(spark: SparkSession, root: str) -> DataFrame:
    """The continuous front-month price of each desk and instrument."""
    return checks.front_month_series(combined_history(spark, root))


def union_history(spark: SparkSession, root: str) -> DataFrame:
    """Gated, trimmed stored reports stacked with their raw cells."""
    return hist.union_history(_scan(spark, root), _template(spark, root))


def barrel_to_gallon(spark: SparkSession, root: str) -> DataFrame:
    """Per-barrel settlements of per-gallon instruments converted to gallons."""
    return qo.per_gallon_prices(_quotes(spark, root))


def date_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last collected date of the combined history."""
    return hist.date_span(combined_history(spark, root))


def combined_context(spark: SparkSession, root: str) -> DataFrame:
    """Context table of the combined history."""
    return ctx.combined_context(date_span(spark, root), ctx.catalog_entries(read_table(spark, root, "instruments")))


def combined_report_sink(spark: SparkSession, root: str, destinations=None, base_name: str = "Combined History",
                         fmt: str = "parquet") -> DataFrame:
    """Write the combined history, its context and the gate's rejects to
    every destination; one row per destination with the path used."""
    destinations = destinations or [scratch_path(spark, "combined-a"), scratch_path(spark, "combined-b")]
    written, _ = pub.publish_combined_history(spark, root, destinations, base_name, fmt)
    return written


def column_widths(spark: SparkSession, root: str) -> DataFrame:
    """Display width of every column of every stored report sheet."""
    return _column_widths(read_table(spark, root, "report_rows"))


def realigned_reports(spark: SparkSession, root: str) -> DataFrame:
    """History rows of reports whose columns only stand in another order or are
    spelt in another case."""
    return realign.realigned_reports(_scan(spark, root), _template(spark, root))


def quote_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Prices that a snapshot version changed, added or withdrew."""
    return revisions.quote_revisions(_files(spark, root), _listing(spark, root))


def strict_backfill(spark: SparkSession, root: str, dest: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the reports of faultless snapshots; per latest snapshot, what
    stopped it. With ``strict``, a stopped one fails the run instead."""
    return st.strict_backfill(spark, root, dest or scratch_path(spark, "strict-backfill"), strict)


def pages_to_reports(spark: SparkSession, root: str, dest: str | None = None, name: str = SNAPSHOT_NAME) -> DataFrame:
    """Land every run's pages as snapshot files and publish the reports that the
    whole snapshot folder then gives."""
    return fd.pages_to_reports(spark, root, dest or scratch_path(spark, "landing"), name)


def reports_to_history(spark: SparkSession, root: str, dest: str | None = None, destinations=None) -> DataFrame:
    """Publish the backfill's reports into the report folder and rebuild the
    combined history from all that it then holds."""
    dest = dest or scratch_path(spark, "report-folder")
    return fd.reports_to_history(spark, root, dest, destinations or [f"{dest}/combined"])


def published_release(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Publish daily reports, combined history and their contexts as one
    release; what it holds, as read back."""
    dest = dest or scratch_path(spark, "releases")
    rl.publish_all(spark, root, dest)
    return rl.release_contents(spark, dest)


def price_store(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Merge the prices of all pages, then those of all snapshot files, into one
    stored table; the table as read back."""
    dest = dest or scratch_path(spark, "price-store")
    for captures in pr.all_captures(spark, root):
        pr.merge_prices(spark, captures, dest)
    return pr.stored_prices(spark, dest)


def history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every price of the combined history against all that was captured."""
    aside = scratch_path(spark, "captures")
    pages, files = pr.all_captures(spark, root)
    pages.unionByName(files).write.parquet(aside)
    return pr.history_audit(combined_history(spark, root), spark.read.schema(pages.schema).parquet(aside))


def live_page_ingest(spark: SparkSession, root: str, dest: str | None = None, idle_minutes: int = 30) -> DataFrame:
    """Follow the captured pages as a stream; every run as last landed."""
    dest = dest or scratch_path(spark, "live-pages")
    # A pattern, since a file stream can't name a table that is a single file.
    source = f"{root.rstrip('/')}/quote_pages.parque[t]"
    page_stream.follow_pages(spark, source, f"{dest}/state", f"{dest}/checkpoint", idle_minutes)
    return page_stream.landed_runs(spark, f"{dest}/state")


def shared_folder_landing(spark: SparkSession, root: str, dest: str | None = None, name: str = SNAPSHOT_NAME,
                          writers: int = 4) -> DataFrame:
    """Land every run in one snapshot folder by several writers at once."""
    return fd.land_together(spark, root, dest or scratch_path(spark, "shared-folder"), name, writers)


# ---- sinks of the collection side --------------------------------------------

def page_archive_sink(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Archive every captured page once and read the archive back."""
    dest = dest or scratch_path(spark, "page-archive")
    pages = read_table(spark, root, "quote_pages", for_parsing=False).dropDuplicates(["page_id"])
    ssink.archive_pages(spark, pages, dest)
    return ssink.read_archive(spark, dest)


def raw_snapshot_sink(spark: SparkSession, root: str, dest: str | None = None, name: str = SNAPSHOT_NAME) -> DataFrame:
    """Write each run's raw rows as a new snapshot version and read back."""
    dest = dest or scratch_path(spark, "raw-snapshots")
    rows = pg.stored_page_rows(read_table(spark, root, "quote_pages"))
    pages = read_table(spark, root, "quote_pages", for_parsing=False)
    versions = ssink.assign_snapshot_versions(ssink.runs_with_rows(pages, rows), snapshot_manifest(spark, root), name)
    ssink.write_raw_snapshots(spark, rows, versions, dest, name)
    return ssink.read_raw_snapshots(spark, dest)


def nightly_refresh(spark: SparkSession, root: str, run_id=None, name: str = SNAPSHOT_NAME,
                    dest: str | None = None) -> DataFrame:
    """One collection run end to end: archive, snapshot, report, history."""
    dest = dest or scratch_path(spark, "nightly")
    return nt.nightly_refresh(spark, root, dest, run_id=run_id, name=name)

