"""Report gate, tail trim and combined history on made-up report rows."""

import pytest

from curveworks.operators import history, profile
from curveworks.sources import reports
from curveworks.spec import DEFAULT_TEMPLATE

TEMPLATE = list(DEFAULT_TEMPLATE)


def flags_df(spark, cases):
    rows = [(rid, pos, flag) for rid, flags in cases.items() for pos, flag in enumerate(flags)]
    return spark.createDataFrame(rows, "report_id string, pos int, incomplete int")


TRIM_CASES = {
    "a": ([0, 0, 0], 3, 3),
    "b": ([0, 1, 0], 3, 3),
    "c": ([0, 0, 0, 1, 1], 2, 3),
    "d": ([0, 1, 0, 1], 2, 3),
    "e": ([0, 1], 0, 1),
    "f": ([1, 1, 1], 2, 0),
    "g": ([1], 0, 0),
}


@pytest.mark.parametrize("exact", [False, True])
def test_trim_cases(spark, exact):
    df = flags_df(spark, {k: v[0] for k, v in TRIM_CASES.items()})
    kept = history.trim_incomplete_tail(df, exact=exact).collect()
    counts = {k: 0 for k in TRIM_CASES}
    for r in kept:
        counts[r["report_id"]] += 1
    assert counts == {k: v[2 if exact else 1] for k, v in TRIM_CASES.items()}
    # The kept rows are always a prefix of the report.
    for k in TRIM_CASES:
        assert sorted(r["pos"] for r in kept if r["report_id"] == k) == list(range(counts[k]))
    assert history.trim_incomplete_tail(df.limit(0), exact=exact).count() == 0


def report_rows(spark, name, header, rows, sheet="Data_Vertical"):
    data = [(name, sheet, 0, header)] + [(name, sheet, i + 1, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, "report_file string, sheet string, row_pos int, cells array<string>")


def curve_row(i, wti="80.1", ulsd="2.5", gallon="1.2"):
    return [f"2024-03-05 - {i}", f"M{i}", "202404", "70.5", "2.1", "2.2", "50.4", ulsd, wti, "CT", "2024-03-05",
            "2024-03-04", "04:13 PM", gallon]


def test_gate_then_trim(spark):
    good = report_rows(spark, "Desk Prior Settle 2024-03-05.xlsx", TEMPLATE,
                       [curve_row(0), curve_row(1), curve_row(2, wti="-"), curve_row(3, gallon=None)])
    swapped = TEMPLATE[:3] + [TEMPLATE[4], TEMPLATE[3]] + TEMPLATE[5:]
    bad = report_rows(spark, "Desk Prior Settle 2024-03-06.xlsx", swapped, [curve_row(0)])
    no_wti = report_rows(spark, "Desk Prior Settle 2024-03-07.xlsx", [h for h in TEMPLATE if h != "WTI"],
                         [curve_row(0)[:8] + curve_row(0)[9:]])
    combined = report_rows(spark, "Desk Prior Settle (COMBINED).xlsx", TEMPLATE, [curve_row(0)])
    tmp = report_rows(spark, "Desk Prior Settle 2024-03-08.tmp", TEMPLATE, [curve_row(0)])
    rows = good.unionByName(bad).unionByName(no_wti).unionByName(combined).unionByName(tmp)
    rows = rows.unionByName(good)  # repeated copies of sheet rows count once
    scan = reports.daily_report_scan(rows)
    assert {r["report_id"] for r in scan.collect()} == {"Desk Prior Settle 2024-03-05", "Desk Prior Settle 2024-03-06",
                                                        "Desk Prior Settle 2024-03-07"}
    hist = history.combined_history(scan, TEMPLATE).collect()
    assert sorted((r["report_id"], r["pos"]) for r in hist) == [("Desk Prior Settle 2024-03-05", 0)]
    assert hist[0]["wti"] == 80.1 and hist[0]["month_rank"] == 202404
    rejects = {r["report_id"] for r in history.schema_rejects(reports.report_headers(rows), TEMPLATE).collect()}
    assert rejects == {"Desk Prior Settle 2024-03-06", "Desk Prior Settle 2024-03-07"}
    skips = {r["report_file"]: r["reason"] for r in reports.report_scan_skips(rows).collect()}
    assert skips == {"Desk Prior Settle (COMBINED).xlsx": "combined", "Desk Prior Settle 2024-03-08.tmp": "not_xlsx"}
    span = history.date_span(history.combined_history(scan, TEMPLATE)).collect()[0]
    assert (span["first_date"], span["last_date"]) == ("2024-03-05", "2024-03-05")
    empty = history.date_span(history.combined_history(scan.limit(0), TEMPLATE)).collect()
    assert [(r["first_date"], r["last_date"]) for r in empty] == [(None, None)]


def test_column_widths(spark):
    data = report_rows(spark, "r.xlsx", ["Lookup-Key", "Month"], [["2024-03-05 - 10", None], ["x"]])
    ctx = report_rows(spark, "r.xlsx", None, [], sheet="Context").where("cells is not null").unionByName(
        spark.createDataFrame([("r.xlsx", "Context", 0, ["Source", "A long source label"]),
                               ("r.xlsx", "Context", 1, ["Date", None])],
                              "report_file string, sheet string, row_pos int, cells array<string>"))
    got = {(r["sheet"], r["column_pos"]): r["width"] for r in profile.column_widths(data.unionByName(ctx)).collect()}
    assert got == {("Data_Vertical", 0): 16, ("Data_Vertical", 1): 6,
                   ("Context", 0): 7, ("Context", 1): 20}


def test_curve_changes_against_brute_force(spark):
    from curveworks.operators.changes import curve_changes

    # Made-up history rows: (report_id, pos, collected_date, month_rank, wti, brent)
    first, second, third = (f"Desk 2024-03-0{i}" for i in (4, 5, 6))
    rows = [(first, 0, "2024-03-04", 202404, 80.0, 70.0), (first, 1, "2024-03-04", 202405, 81.0, None),
            (second, 0, "2024-03-05", 202404, 80.5, 70.0), (second, 1, "2024-03-05", 202405, None, 71.0),
            (third, 0, "2024-03-06", 202404, 79.0, 69.5), (third, 1, "2024-03-06", None, 90.0, 90.0),
            (third, 2, "2024-03-06", 202405, 82.0, 71.5)]
    cols = ["brent", "gasoline_rbob", "nyh_ulsd_heating_oil", "usgc_hsfo_bbl", "usgc_ulsd", "wti"]
    data = [(r, p, d, m) + tuple({"wti": w, "brent": b}.get(c) for c in cols) for r, p, d, m, w, b in rows]
    history = spark.createDataFrame(
        data, "report_id string, pos int, collected_date string, month_rank int, "
              + ", ".join(f"{c} double" for c in cols))
    got = {(r["instrument"], r["report_id"], r["pos"]): (r["prev_price"], r["change"])
           for r in curve_changes(history).collect()}
    want = {}
    for inst, idx in (("WTI", 4), ("Brent", 5)):
        last = {}
        for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
            if r[idx] is None or r[3] is None:
                continue
            prev = last.get(r[3])
            want[(inst, r[0], r[1])] = (prev, None if prev is None else r[idx] - prev)
            last[r[3]] = r[idx]
    assert got == want


def test_union_history_matches_typed_history(spark, sf001):
    from curveworks import jobs

    stacked = jobs.union_history(spark, sf001)
    typed = jobs.combined_history(spark, sf001)
    assert sorted((r["report_id"], r["pos"]) for r in stacked.collect()) == \
        sorted((r["report_id"], r["pos"]) for r in typed.collect())
    first = stacked.orderBy("report_id", "pos").first()
    assert first["header"] == TEMPLATE


def test_barrel_to_gallon(spark, sf001):
    from curveworks import jobs

    rows = jobs.barrel_to_gallon(spark, sf001).collect()
    assert rows and {r["metric_id"] for r in rows} == {"USGC-HSFO"}
    for r in rows:
        if r["price_per_barrel"] is None:
            assert r["price_per_gallon"] is None
        else:
            assert r["price_per_gallon"] == r["price_per_barrel"] / 42.0
