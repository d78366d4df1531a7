"""Pages as a stream, shared snapshot folders and the price store. All rows built here are made up."""

import datetime as dt
import os

from test_folder import snapshot_files

from curveworks import jobs
from curveworks.plans import folder, prices
from curveworks.sources.tables import SCHEMAS, read_table
from curveworks.streaming import pages as stream

NIGHT = dt.datetime(2024, 3, 5, 22, 0)


def page(page_id, run_id, metric, minute, price):
    """A captured page with one quote and a legend; without a price, an error page."""
    table = f"<table><tr><th>Month</th><th>Prior Settle</th></tr><tr><td>MAY 2024</td><td>{price}</td></tr><tr><td>Legend</td></tr></table>"
    return (page_id, run_id, metric, "u", NIGHT + dt.timedelta(minutes=minute), table if price else "<p>Error</p>")


def landed(spark, state):
    return {(r["run_id"], r["version"], r["metric_id"], r["prior_settle"])
            for r in stream.landed_runs(spark, state, every_version=True).collect()}


def test_runs_land_when_they_have_ended(spark, scratch):
    batches = [
        [page(1, 1, "WTI", 0, "80"), page(2, 1, "Brent", 5, "70"), page(3, 2, "WTI", 35, "81")],  # exactly 30 minutes: still open
        [page(4, 2, "Brent", 36, "71"), page(5, 3, "WTI", 10, None)],                            # ends run 1
        [page(1, 1, "WTI", 0, "80")],                                                             # a copy
        [page(6, 1, "WTI", 3, "80.5")],                                                           # a late page
        [page(7, 1, "WTI", 4, None), page(8, 1, "Brent", 6, None)],                               # nothing is left of run 1
    ]
    frames = [spark.createDataFrame(b, SCHEMAS["quote_pages"]) for b in batches]
    first = {(1, 1, "WTI", "80"), (1, 1, "Brent", "70")}
    second = first | {(1, 2, "WTI", "80.5"), (1, 2, "Brent", "70")}
    for number, want in enumerate([set(), first, first, second, second]):
        for _ in range(2 if number in (1, 3) else 1):  # some are delivered twice
            stream.take_pages(frames[number], number, scratch)
        assert landed(spark, scratch) == want
    for _ in range(2):
        stream.land_rest(spark, scratch)
        assert landed(spark, scratch) == second | {(2, 1, "WTI", "81"), (2, 1, "Brent", "71")}
    assert {r["run_id"] for r in stream.landed_runs(spark, scratch).collect()} == {2}


def test_page_stream_equals_ingest(spark, sf0001, scratch):
    source, state, checkpoint = (os.path.join(scratch, p) for p in ("source", "state", "checkpoint"))
    pages = read_table(spark, sf0001, "quote_pages", for_parsing=False)
    for part in pages.randomSplit([0.5, 0.5], seed=3):
        part.repartition(2).write.mode("append").parquet(source)
        stream.follow_pages(spark, source, state, checkpoint, files_per_batch=1)
    want = sorted(map(str, jobs.ingest_pages(spark, sf0001).collect()))
    assert sorted(map(str, stream.landed_runs(spark, state).collect())) == want
    assert sorted(map(str, jobs.live_page_ingest(spark, sf0001).collect())) == want


def test_writers_share_a_folder(spark, sf0001, scratch):
    rows = {r["run_id"]: r["count"] for r in jobs.ingest_pages(spark, sf0001).groupBy("run_id").count().collect()}
    taken = {(r["snapshot_date"], r["name"]): r["version"] - 1 for r in jobs.next_version(spark, sf0001).withColumnRenamed(
        "next_version", "version").collect()}
    name = "Combined Output"
    for times in (1, 2):
        got = folder.land_together(spark, sf0001, scratch, name, writers=3).collect()
        assert len(got) == times * len(rows)
        assert all(r["n_rows"] == rows[r["run_id"]] for r in got)
        versions = {}
        for r in got:
            assert r["file_name"] == f"{r['snapshot_date']} ~ {name} ~ v{r['version']}.csv"
            versions.setdefault(r["snapshot_date"], []).append(r["version"])
        for date, found in versions.items():
            start = taken.get((date, name), 0) + 1
            assert sorted(found) == list(range(start, start + len(found)))


def test_price_store_merges_in_any_order(spark, scratch):
    header = "Metric ID,Month,Prior Settle,Updated,Collected Date,Collected Timestamp"
    files = snapshot_files(spark, [
        ("outputs_csv/a", [("WTI", "May-24", "80", "", "3/5/2024", "21:00"), ("WTI", "MAY 2024", "81", "", "2024-03-05", "22:00"),
                           ("WTI", "JUN 2024", "-", "", "2024-03-05", "22:00"), (None, "MAY 2024", "5", "", "2024-03-05", "22:00"),
                           ("Brent", "MAY 2024", "-1", "", "2024-04-05", None)], header),
        ("outputs_csv/b", [("WTI", "MAY 2024", "99", "", "2024-03-05")])])  # has no capture times
    cols = "metric_id string, month string, collected_date string, prior_settle string, collected_timestamp string, page_id long, row_pos int"
    rows = spark.createDataFrame([("WTI", "MAY 2024", "2024-03-05", "82", "22:00", 7, 0), ("WTI", "MAY 2024", "2024-03-05", "70", "20:00", 8, 1)], cols)
    parts = [prices.file_captures(files), prices.page_captures(rows)]
    want = {("WTI", 202405, "2024-03-05", 82.0, "page", 7, 70.0, 99.0), ("Brent", 202405, "2024-04-05", -1.0, "file", 0, -1.0, -1.0)}
    for i, order in enumerate([(0, 1), (1, 0, 1, 0)]):
        for part in order:
            prices.merge_prices(spark, parts[part], f"{scratch}/{i}")
        got = prices.stored_prices(spark, f"{scratch}/{i}").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)

    columns = ["brent", "gasoline_rbob", "nyh_ulsd_heating_oil", "usgc_hsfo_bbl", "usgc_ulsd", "wti"]
    history = spark.createDataFrame(
        [("a", 0, "MAY 2024", 202405, "2024-03-05", 1.0, None, None, None, None, 99.0),
         ("a", 1, "MAY 2024", 202405, "2024-03-05", None, None, None, None, None, 98.0),
         ("a", 2, None, None, "2024-03-05", None, None, None, None, None, 82.0)],
        "report_id string, pos int, month string, month_rank int, collected_date string, " + ", ".join(f"{c} double" for c in columns))
    audit = prices.history_audit(history, parts[0].unionByName(parts[1]))
    assert {tuple(r) for r in audit.collect()} == {
        ("a", 0, "WTI", 99.0, 82.0, "confirmed"), ("a", 0, "Brent", 1.0, None, "no_capture"),
        ("a", 1, "WTI", 98.0, 82.0, "different"), ("a", 2, "WTI", 82.0, None, "no_capture")}
