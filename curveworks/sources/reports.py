"""The stored daily report folder: sheet rows of report workbooks.

Reports are held as a table with one row per sheet row (``report_file``,
``sheet``, ``row_pos``, ``cells``). A report is small (a header and at most
a few hundred curve rows), so the per-report window that attaches each
row's header is bounded whatever the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_SHEET = "Data_Vertical"
COMBINED_SHEET = "Combined_Vertical"
CONTEXT_SHEET = "Context"


def is_report_file(name: Column) -> Column:
    """A daily report workbook: ends in '.xlsx' and is not a combined one."""
    return name.endswith(".xlsx") & ~F.lower(name).contains("combined")


def report_id(name: Column) -> Column:
    """A report's name: its file name up to the first dot."""
    return F.substring_index(name, ".", 1)


def daily_report_scan(rows: DataFrame) -> DataFrame:
    """The data table of every stored daily report.

    One row per data row (sheet row 1 on): ``report_id``, ``pos`` (row - 1),
    ``header`` (the report's row 0) and ``cells`` as stored. Repeated copies
    of a sheet row count once; reports without a header row give nothing.

    Rows are hash-partitioned by ``report_id`` once; the header window, the
    de-duplication and any later per-report window (the tail trim) all
    reuse that partitioning, so the scan costs one exchange.
    """
    data = (rows.where((F.col("sheet") == DATA_SHEET) & is_report_file(F.col("report_file")))
            .select(report_id(F.col("report_file")).alias("report_id"), "report_file", "row_pos", "cells")
            .repartition("report_id"))
    header = F.max(F.when(F.col("row_pos") == 0, F.col("cells"))).over(
        Window.partitionBy("report_id", "report_file"))
    return (
        data.withColumn("header", header)
        .dropDuplicates(["report_id", "report_file", "row_pos"])
        .where((F.col("row_pos") >= 1) & F.col("header").isNotNull())
        .select("report_id", (F.col("row_pos") - 1).cast("int").alias("pos"), "header", "cells")
    )


def report_headers(rows: DataFrame) -> DataFrame:
    """Header row of every daily report that has one, with or without data
    rows: ``report_id``, ``header``."""
    return (
        rows.where((F.col("sheet") == DATA_SHEET) & (F.col("row_pos") == 0) & is_report_file(F.col("report_file")))
        .groupBy("report_file").agg(F.max("cells").alias("header"))
        .select(report_id(F.col("report_file")).alias("report_id"), "header")
    )


def report_scan_skips(rows: DataFrame) -> DataFrame:
    """Files of the report folder the daily report scan leaves out, with the
    first reason that applies: ``not_xlsx``, ``combined`` or ``no_header``."""
    files = rows.groupBy("report_file").agg(
        F.max(((F.col("sheet") == DATA_SHEET) & (F.col("row_pos") == 0)).cast("int")).alias("_has_header"))
    name = F.col("report_file")
    reason = (F.when(~name.endswith(".xlsx"), F.lit("not_xlsx"))
              .when(F.lower(name).contains("combined"), F.lit("combined"))
              .when(F.col("_has_header") == 0, F.lit("no_header")))
    return files.select("report_file", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) for report_scan_skips over the report_rows view.
REPORT_SCAN_SKIPS_SQL = """
SELECT report_file, reason FROM (
  SELECT report_file,
         CASE WHEN NOT ends_with(report_file, '.xlsx') THEN 'not_xlsx'
              WHEN contains(lower(report_file), 'combined') THEN 'combined'
              WHEN max(CASE WHEN sheet = 'Data_Vertical' AND row_pos = 0 THEN 1 ELSE 0 END) = 0 THEN 'no_header'
         END AS reason
  FROM report_rows GROUP BY report_file)
WHERE reason IS NOT NULL
"""


# Reference SQL (DuckDB) for daily_report_scan over the report_rows view.
DAILY_REPORT_SCAN_SQL = """
WITH r AS (SELECT DISTINCT report_file, sheet, row_pos, cells FROM report_rows),
dv AS (SELECT * FROM r WHERE sheet = 'Data_Vertical' AND ends_with(report_file, '.xlsx')
                        AND NOT contains(lower(report_file), 'combined')),
hdr AS (SELECT report_file, cells AS header FROM dv WHERE row_pos = 0)
SELECT split_part(d.report_file, '.', 1) AS report_id, CAST(d.row_pos - 1 AS INTEGER) AS pos, h.header, d.cells
FROM dv d JOIN hdr h ON d.report_file = h.report_file WHERE d.row_pos >= 1
"""
