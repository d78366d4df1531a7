"""Snapshot and report folders: versions compared, faults named, files landed and read back. All files are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from curveworks import jobs
from curveworks.operators import history, realign, revisions
from curveworks.plans import folder, nightly, strict
from curveworks.sources import reports
from curveworks.sources.snapshots import snapshot_manifest
from curveworks.spec import CORE_INSTRUMENTS, DEFAULT_TEMPLATE

TEMPLATE = list(DEFAULT_TEMPLATE)
HEADER = "Metric ID,Month,Prior Settle,Updated,Collected Date"
STAMP = "16:05:09 CT 04 Mar 2024"
WHOLE = [(c, "MAY 2024", "1.5", STAMP, "2024-03-05") for c in CORE_INSTRUMENTS]


def snapshot_files(spark, files):
    """Files (path, lines or None, header) as the snapshot folder lists them."""
    rows = []
    for i, (path, lines, *header) in enumerate(files):
        text = "\n".join([header[0] if header else HEADER, ",,,,", *[",".join(x or "" for x in line) for line in lines]])
        rows.append((i, path, dt.datetime(2024, 3, 5, 12, i), len(text), text))
    return spark.createDataFrame(rows, "file_id long, path string, modified_at timestamp_ntz, size_bytes long, content string")


def test_quote_revisions(spark):
    def quotes(*prices):
        return [(m, month, p, STAMP, "2024-03-05") for m, month, p in prices]

    name = "outputs_csv/2024-03-05 ~ Desk ~ v{}.csv"
    got = revisions.quote_revisions(snapshot_files(spark, [
        (name.format(2), quotes(("WTI", "MAY 2024", "80"), ("WTI", "JUN 2024", "81"), ("Brent", "MAY 2024", "-"), ("Brent", "JUL 2024", "70"))),
        (name.format(3), []),                                                       # 1: holds no quotes
        (name.format(4), quotes(("WTI", "May-24", "80.5"), ("WTI", "JUN 2024", "9"), ("WTI", "JUN 2024", "81"), ("Brent", "MAY 2024", "69"),
                                ("WTI", "sometime", "5"), (None, "MAY 2024", "5"), ("Gas", "MAY 2024", "-"))),
        (name.format(10), quotes(("WTI", "MAY 2024", "1"))),                        # 3: replaced by the next, modified later
        (name.format(10), quotes(("WTI", "MAY 2024", "80.5"), ("Brent", "MAY 2024", "69"))),
        (name.format(11), quotes(("WTI", "MAY 2024", "0")), "Metric ID,Month,Updated,Collected Date,Other"),
        ("outputs_csv/2024-03-06 ~ Desk ~ v1.csv", quotes(("WTI", "MAY 2024", "3")))])).collect()
    assert {tuple(r) for r in got} == {
        (2, "WTI", 202405, 0, 80.0, 80.5), (2, "Brent", 202405, 0, None, 69.0), (2, "Brent", 202407, 0, 70.0, None),
        (4, "WTI", 202406, 2, 81.0, None)}
    assert len(got) == 4


def faulty(**change):
    """The whole snapshot with fields of its second quote (line 4) changed."""
    names = ("metric_id", "month", "prior_settle", "updated", "collected_date")
    line = tuple(change.get(n, v) for n, v in zip(names, WHOLE[1], strict=True))
    return [WHOLE[0], line, *WHOLE[2:]]


CAUSES = [
    ("none", WHOLE, None, None, None),
    ("no_data", [], "no_data", None, None),
    ("bad date", faulty(collected_date="2024-03", updated=None), "collected_date", 4, "2024-03"),
    ("no stamp", faulty(updated=None, month="never"), "updated", 4, None),
    ("repeated", [*faulty(month="never"), WHOLE[0]], "duplicate_quote", None, None),
    ("bad month", faulty(month="never", prior_settle="x"), "month", 4, "never"),
    ("bad price", [*faulty(prior_settle="71.20a"), ("Other", "MAY 2024", "y", STAMP, "2024-03-05")], "prior_settle", 4, "71.20a"),
    ("missing", WHOLE[1:], "missing_instrument", None, None),
]


def test_first_causes_that_stop_a_snapshot(spark):
    files = [(f"outputs_csv/2024-03-05 ~ {name} ~ v2.csv", lines) for name, lines, *_ in CAUSES]
    files.append(("outputs_csv/2024-03-05 ~ bad price ~ v1.csv", WHOLE))
    files.append(("outputs_csv/2024-03-05 ~ column ~ v1.csv", WHOLE, HEADER.replace("Month", "Term")))
    table = snapshot_files(spark, files)
    got = {r["name"]: (r["stopped_by"], r["line_no"], r["value"]) for r in
           strict.first_causes(table, snapshot_manifest(table)).collect()}
    assert got == {name: tuple(want) for name, _, *want in CAUSES} | {"column": ("missing_column", None, None)}


def test_realigned_reports(spark):
    def cells(i, **change):
        row = dict(zip(TEMPLATE, [f"2024-03-05 - {i}", f"M{i}", "202404", "70.5", "2.1", "2.2", "50.4", "2.5", "80.1", "CT", "2024-03-05",
                                  "2024-03-04", "04:13 PM", "1.2"], strict=True))
        return row | change

    swapped = [TEMPLATE[1], TEMPLATE[0], *TEMPLATE[2:]]
    respelt = ["month rank " if h == "Month Rank" else h for h in TEMPLATE]
    doubled = ["wti", *TEMPLATE]
    lacking = [h for h in TEMPLATE if h != "WTI"]
    data = []
    for name, header in {"good": TEMPLATE, "swapped": swapped, "respelt": respelt, "doubled": doubled, "lacking": lacking}.items():
        rows = [cells(0), cells(1), cells(2, WTI="-")]
        data.append((f"{name}.xlsx", "Data_Vertical", 0, header))
        for i, row in enumerate(rows):
            plain = {k.strip().lower(): v for k, v in row.items()}
            values = [plain[h.strip().lower()] for h in header]
            if name == "doubled":
                values[0] = ("", "99")[i % 2]  # an empty cell gives way to the next column
            data.append((f"{name}.xlsx", "Data_Vertical", i + 1, values))
    table = spark.createDataFrame(data, "report_file string, sheet string, row_pos int, cells array<string>")
    scan = reports.daily_report_scan(table)
    got = {(r["report_id"], r["pos"]): r for r in realign.realigned_reports(scan, TEMPLATE).collect()}
    good = history.combined_history(scan, TEMPLATE).collect()
    assert [r["pos"] for r in good] == [0]
    assert set(got) == {("swapped", 0), ("respelt", 0), ("doubled", 0)}
    for r in got.values():
        assert r[2:] == good[0][2:]
    left = realign.still_rejected(reports.report_headers(table), TEMPLATE).collect()
    assert [(r["report_id"], r["lacking"]) for r in left] == [("lacking", ["WTI"])]
    first = scan.where("report_id = 'doubled'").select(
        "pos", realign.coalesce_by_pattern(F.col("header"), F.col("cells"), "(?i)^wti$").alias("cell")).orderBy("pos").collect()
    assert [r["cell"] for r in first] == ["80.1", "99", "-"]


def test_pages_land_as_files_and_become_reports(spark, sf0001, scratch):
    published = jobs.pages_to_reports(spark, sf0001, scratch).collect()
    rows = jobs.ingest_pages(spark, sf0001)
    direct = nightly.shape_curves(nightly.run_quotes(rows), "run_id")
    dated = {}
    for r in direct.collect():
        dated.setdefault((r["report_date"], r["pos"]), []).append((r["month"], r["wti"], r["brent"], r["lookup_key"]))
    landed = [r for r in published if r["name"] == jobs.SNAPSHOT_NAME]
    assert landed and all((r["month"], r["wti"], r["brent"], r["lookup_key"]) in dated[r["report_date"], r["pos"]] for r in landed)
    assert {r["report_date"] for r in landed} == {d for d, _ in dated}
    stored = {tuple(r[c] for c in ("name", "report_date", "pos", "wti")) for r in jobs.backfill(spark, sf0001).collect()}
    assert stored <= {tuple(r[c] for c in ("name", "report_date", "pos", "wti")) for r in published}
    # Landing the same pages again gives higher versions and the same reports.
    again = jobs.pages_to_reports(spark, sf0001, scratch).drop("path").collect()
    assert sorted(again, key=str) == sorted(((*r[:2], *r[3:]) for r in published), key=str)
    assert spark.read.parquet(os.path.join(scratch, "reports", "_rejects")).columns == ["file_id", "reason", "path", "detail"]


def test_reports_become_history(spark, sf001, scratch):
    first = jobs.reports_to_history(spark, sf001, scratch).collect()
    backfilled = {(r["name"] + (f" {r['report_date']}" if r["report_date"] else ""), r["pos"]): r for r in jobs.backfill(spark, sf001).collect()}
    names = {k for k, _ in backfilled}
    stored = {(r["report_id"], r["pos"]): r for r in jobs.combined_history(spark, sf001).collect() if r["report_id"] not in names}
    got = {(r["report_id"], r["pos"]): r for r in first}
    assert len(got) == len(first) and {k for k in got if k[0] not in names} == set(stored)
    for key, row in got.items():
        want = stored.get(key) or backfilled[key]
        assert all(row[c] == want[c] for c in row.asDict() if c != "report_id")
    assert sorted(jobs.reports_to_history(spark, sf001, scratch).collect(), key=str) == sorted(first, key=str)


def test_published_reports_are_trimmed_by_report(spark):
    prices = ["brent", "gasoline_rbob", "nyh_ulsd_heating_oil", "usgc_hsfo_bbl", "usgc_ulsd", "wti", "usgc_hsfo"]
    data = spark.createDataFrame(
        [("A.b combined", None, i, None if i == 3 else 1.0) for i in range(4)] + [("C", "2024-03-05", 0, 1 / 3)],
        "name string, report_date string, pos int, price double")
    data = data.withColumns({p: F.col("price") for p in prices}).withColumn("month_rank", F.lit(202404)).withColumns({
        c: F.lit("x") for c in ("lookup_key", "month", "updated_time_zone", "collected_date", "updated_date", "updated_time")})
    got = {(r["report_id"], r["pos"], r["wti"]) for r in folder.published_history(data, TEMPLATE).collect()}
    assert got == {("A.b combined", 0, 1.0), ("A.b combined", 1, 1.0), ("C 2024-03-05", 0, 1 / 3)}


def test_releases_are_seen_whole_or_not_at_all(spark, scratch):
    from curveworks.sinks import releases

    assert releases.current_release(spark, scratch) is None
    first = releases.publish_release(spark, scratch, {"a": lambda done: spark.range(3), "b": lambda done: done["a"].limit(2)})

    def breaks(done):
        raise OSError("the disk is full")

    with pytest.raises(OSError):
        releases.publish_release(spark, scratch, {"a": lambda done: spark.range(9), "b": breaks})
    assert releases.current_release(spark, scratch) == first and spark.read.parquet(f"{first}/b").count() == 2
    os.makedirs(os.path.join(scratch, "_claims"), exist_ok=True)
    open(os.path.join(scratch, "_claims", "2"), "w").close()  # another writer is about to publish
    assert releases.publish_release(spark, scratch, {"a": lambda done: spark.range(1)}).endswith("release-3")
    assert spark.read.parquet(f"{first}/a").count() == 3


def test_published_release(spark, sf0001, scratch):
    got = jobs.published_release(spark, sf0001, scratch).collect()
    counts = {tuple(r[:3]): r["n_rows"] for r in got}
    assert len(counts) == len(got)
    reports_ = {}
    for r in jobs.backfill(spark, sf0001).collect():
        reports_[r["name"], r["report_date"]] = reports_.get((r["name"], r["report_date"]), 0) + 1
    assert {k[1:]: n for k, n in counts.items() if k[0] == "Data_Vertical"} == reports_
    entries = jobs.combined_context(spark, sf0001).count() - 3
    assert {k[1:]: n for k, n in counts.items() if k[0] == "Daily_Context"} == dict.fromkeys(reports_, entries + 2)
    assert counts["Combined_Vertical", None, None] == jobs.reports_to_history(spark, sf0001).count()
    assert counts["Combined_Context", None, None] == entries + 3
    assert sorted(jobs.published_release(spark, sf0001, scratch).collect(), key=str) == sorted(got, key=str)
