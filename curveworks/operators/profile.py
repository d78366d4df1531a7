"""Column profile of stored report sheets: the display width each column
needs for its header and its longest cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curveworks.sources.reports import CONTEXT_SHEET

# Width counted for a missing value, which a sheet writer prints as 'nan'.
NULL_WIDTH = 3

# Header names of a headerless context sheet.
CONTEXT_HEADERS = ("Name", "Href")


def column_widths(rows: DataFrame) -> DataFrame:
    """Per (file, sheet, column position): 1 + the larger of the header's
    length and the longest cell's length, in code points.

    Positions run up to the sheet's widest row; a null or missing cell counts
    as 3. Context sheets have the fixed headers 'Name' and 'Href'; other
    sheets take row 0 as their header. One window per sheet (a sheet is a
    few hundred rows) then one aggregation on the same partitioning.
    """
    width = F.max(F.size("cells")).over(Window.partitionBy("report_file", "sheet"))
    sheets = (rows.withColumn("_w", width)
              .dropDuplicates(["report_file", "sheet", "row_pos"]))
    is_context = F.col("sheet") == CONTEXT_SHEET
    is_header_row = ~is_context & (F.col("row_pos") == 0)
    cells = sheets.select(
        "report_file", "sheet", is_header_row.alias("_hdr"),
        F.posexplode(F.transform(F.filter(F.sequence(F.lit(0), F.col("_w")), lambda i: i < F.col("_w")),
                                 lambda i: F.coalesce(F.length(F.get(F.col("cells"), i)), F.lit(NULL_WIDTH))))
        .alias("column_pos", "_len"),
    )
    ctx_header = F.coalesce(F.get(F.array(*[F.lit(len(h)) for h in CONTEXT_HEADERS]), F.col("column_pos")),
                            F.lit(NULL_WIDTH))
    agg = cells.groupBy("report_file", "sheet", "column_pos").agg(
        F.max(F.when(~F.col("_hdr"), F.col("_len"))).alias("_cell"),
        F.max(F.when(F.col("_hdr"), F.col("_len"))).alias("_head"),
    )
    head = F.when(F.col("sheet") == CONTEXT_SHEET, ctx_header).otherwise(F.coalesce("_head", F.lit(NULL_WIDTH)))
    return agg.select("report_file", "sheet", F.col("column_pos").cast("int"),
                      (F.greatest(head, F.coalesce("_cell", head)) + 1).cast("int").alias("width"))


# Reference SQL (DuckDB) for column_widths over the report_rows view.
COLUMN_WIDTHS_SQL = """
WITH r AS (SELECT DISTINCT report_file, sheet, row_pos, cells FROM report_rows),
w AS (SELECT report_file, sheet, max(len(cells)) AS width FROM r GROUP BY report_file, sheet),
x AS (SELECT report_file, sheet, row_pos, i, coalesce(length(cells[i + 1]), 3) AS l
      FROM (SELECT r.*, unnest(range(w.width)) AS i FROM r JOIN w USING (report_file, sheet)))
SELECT report_file, sheet, CAST(i AS INTEGER) AS column_pos,
       CAST(1 + greatest(
         CASE WHEN sheet = 'Context' THEN (CASE i WHEN 0 THEN 4 WHEN 1 THEN 4 ELSE 3 END)
              ELSE coalesce(max(l) FILTER (WHERE row_pos = 0), 3) END,
         coalesce(max(l) FILTER (WHERE sheet = 'Context' OR row_pos <> 0), 0)) AS INTEGER) AS width
FROM x GROUP BY report_file, sheet, i
"""
