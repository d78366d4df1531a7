"""Snapshot files: listing, CSV lines and quote fields, on made-up files."""

import datetime as dt
from curveworks.sources import snapshots

HEADER = ("Metric ID,Month,Options,Charts,Last,Change,Prior Settle,Open,High,Low,Volume,Hi / Low Limit,Updated,"
          "Unnamed: 12_level_0,Unnamed: 13_level_0,Collected Timestamp,Collected Date")
SECOND = (",Month,Options,Charts,Last,Change,Prior Settle,Open,High,Low,Volume,Hi / Low Limit,Updated,"
          "Unnamed: 12_level_1,Unnamed: 13_level_1,,")


def line(metric, month, settle, updated="16:05:09 CT 03 Apr 2020", date="4/6/2020"):
    return f'{metric},{month},OPT,,-,-,{settle},-,-,-,"1,234",No Limit,{updated},,,21:14:03.120000,{date}'


def files_df(spark, rows):
    ts = dt.datetime(2020, 4, 6, 22, 0, 0)
    return spark.createDataFrame(
        [(fid, path, ts + dt.timedelta(minutes=fid), len(content), content) for fid, path, content in rows],
        "file_id bigint, path string, modified_at timestamp_ntz, size_bytes bigint, content string")


def test_clean_quotes_by_header_name(spark):
    # Made-up snapshot files: one in the usual layout with CRLF and a blank
    # last line, one with Prior Settle moved after Updated, one lacking the
    # collected date column.
    a = "\r\n".join([HEADER, SECOND, line("WTI", "MAY 2020", "26.08"), line("Brent", "MAY 2020", "N/A"), ""])
    cols = HEADER.split(",")
    moved = cols[:6] + cols[7:13] + [cols[6]] + cols[13:]
    b_line = "WTI,JUN 2020,OPT,,-,-,-,-,-,-,0,16:05:09 CT 03 Apr 2020,29.98,,,21:14:03.120000,2020-04-06"
    b = "\n".join([",".join(moved), SECOND, b_line])
    c = "\n".join([",".join(cols[:-1]), SECOND, "WTI,MAY 2020,OPT,,-,-,1,-,-,-,0,x,,,21:14:03.120000"])
    df = files_df(spark, [(1, "outputs_csv/2020-04-06 ~ X ~ v1.csv", a), (2, "outputs_csv/2020-04-06 ~ X ~ v2.csv", b),
                          (3, "outputs_csv/2020-04-06 ~ X ~ v3.csv", c)])
    q = {(r["file_id"], r["line_no"]): r for r in snapshots.clean_quotes(df).collect()}
    assert set(q) == {(1, 3), (1, 4), (2, 3)}
    assert q[(1, 3)]["prior_settle"] == "26.08" and q[(1, 3)]["collected_date"] == "2020-04-06"
    assert q[(1, 4)]["prior_settle"] is None
    assert q[(2, 3)]["prior_settle"] == "29.98" and q[(2, 3)]["updated"] == "16:05:09 CT 03 Apr 2020"
    pruned = {r["file_id"]: (r["missing"], r["valid"]) for r in snapshots.prune_columns(df).collect()}
    assert pruned[3] == (["collected_date"], False) and pruned[1] == ([], True)


def test_raw_scan_keeps_odd_lines(spark):
    content = "\n".join([HEADER, SECOND, "", "only,three,fields", '"quoted, comma",x'])
    rows = snapshots.raw_snapshot_scan(files_df(spark, [(1, "outputs_csv/a.csv", content)])).collect()
    assert [(r["line_no"], r["cells"]) for r in sorted(rows, key=lambda r: r["line_no"])] == [
        (4, ["only", "three", "fields"]), (5, ["quoted, comma", "x"])]
    assert rows[0]["header"][0] == "Metric ID"
    only_headers = files_df(spark, [(2, "outputs_csv/b.csv", HEADER + "\n" + SECOND + "\n")])
    assert snapshots.raw_snapshot_scan(only_headers).count() == 0


def test_snapshot_rejects_reasons(spark):
    from curveworks.plans import backfill as bf

    # Made-up folder: a header-only file (blank line after the headers), a
    # file lacking the collected date, a file repeating a quote key, a file
    # outside the folder layout and a good one.
    good = "\n".join([HEADER, SECOND, line("WTI", "MAY 2020", "1")])
    cols = HEADER.split(",")
    rows = [
        (1, "outputs_csv/2020-04-06 ~ X ~ v1.csv", HEADER + "\n" + SECOND + "\n\r\n"),
        (2, "outputs_csv/2020-04-06 ~ X ~ v2.csv", "\n".join([",".join(cols[:-1]), SECOND, "WTI,MAY 2020"])),
        (3, "outputs_csv/2020-04-06 ~ X ~ v3.csv", good + "\n" + line("WTI", "MAY 2020", "1")),
        (4, "outputs_csv/Archive/2020-04-06 ~ X ~ v4.csv", good),
        (5, "outputs_csv/2020-04-06 ~ X ~ v5.csv", good),
    ]
    got = {(r["file_id"], r["reason"]): r["detail"] for r in bf.snapshot_rejects(files_df(spark, rows)).collect()}
    assert got == {(1, "no_data"): None, (2, "missing_column"): "collected_date", (3, "duplicate_quote"): "1",
                   (4, "not_in_manifest"): None}
