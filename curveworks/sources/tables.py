"""The stored tables a deployment keeps, read from one folder.

Every table is one Parquet dataset named after the table. Readers name the
columns they need so Catalyst prunes the scan to them; the HTML and CSV
text columns are only read by the jobs that parse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curveworks.session import spread

# Fixed input schemas, so no job infers a schema or lists footers twice.
SCHEMAS = {
    "instruments": "row_pos bigint, name string, href string",
    "report_templates": "template_id bigint, name string, columns array<string>, valid_from date",
    "quote_pages": "page_id bigint, run_id bigint, metric_id string, url string, "
                   "captured_at timestamp_ntz, html string",
    "snapshot_files": "file_id bigint, path string, modified_at timestamp_ntz, size_bytes bigint, "
                      "content string",
    "report_rows": "report_file string, sheet string, row_pos int, cells array<string>",
}


# Tables whose text columns are parsed, and the key their rows spread on.
PARSED_TABLES = {"snapshot_files": "file_id", "quote_pages": "page_id"}


def read_table(spark: SparkSession, root: str, name: str, for_parsing: bool = True) -> DataFrame:
    """One stored table by name, with its fixed schema. Tables whose text is
    parsed are spread over every core when the scan is narrower than the
    cluster (see :func:`curveworks.session.spread`); jobs that only read
    listing columns pass ``for_parsing=False``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
    if for_parsing and name in PARSED_TABLES:
        df = spread(df, PARSED_TABLES[name])
    return df
