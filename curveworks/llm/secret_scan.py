"""Secrets in every version of every file, found through a ledger of contents.

A version is known by the digest of its content. The ledger keeps which rules
have read which content, and what they found. A scan reads only contents that
some rule has not read yet, with just those rules, and stores what it finds;
the findings are then joined back to every path and version with that content.
A copy, an unchanged file or a revert thus costs no second look, and a changed
rule reads everything once more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table
from curveworks.session import path_exists, scratch_path, ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are the leftmost ones that don't overlap; one
    counts if its ``group`` has ``least`` characters. A new ``version`` has
    all contents read again."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """This rule, start and end of every secret, in characters."""
        for found in re.finditer(self.pattern, text):
            first, end = found.span(self.group)
            if end - first >= self.least:
                yield self.name, *found.span()


#: Values given to names that speak of secrets, access keys, and long hexadecimal runs.
PLAIN_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Further kinds with a form of their own: private keys, signed web tokens, and tokens of code hosts and chat services.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("host_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
)
RULES = PLAIN_RULES + MARKED_RULES

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<rule:string,start:int,end:int>>"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows: a content's digest, the rules that read it, and what they found."""
    rows = spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if path_exists(spark, ledger) else rows


def scan_unseen(contents: DataFrame, rules: tuple[Rule, ...], ledger: str) -> None:
    """Read what ``rules`` haven't read yet of ``contents`` (blob, content), and add it to the ledger.

    Copies of a content shrink to one row in each task before they meet.
    """
    spark = contents.sparkSession
    wanted = F.array(*[F.lit(r.name) for r in rules])
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).where(
        F.col("rule").isin([r.name for r in rules])).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    unseen = (contents.join(seen, "blob", "left")
              .withColumn("rules", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("rules") > 0).dropDuplicates(["blob"]))
    by_name = {r.name: r for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = batch.column("content")
            found = [[dict(zip(("rule", "start", "end"), span, strict=True)) for name in names
                      for span in by_name[name].spans(texts[i].as_py())] for i, names in enumerate(batch.column("rules").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, kind)],
                                             ["blob", "rules", "spans"])

    unseen.select("blob", "content", "rules").mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``versions`` with ``blob``, the digest of the text, and ``secrets``, the
    spans that ``rules`` find in it, by start and then in the rules' order.

    Every row is one version of one file; its other columns (path, commit,
    time) are kept as they are, but for those that bear a new column's name. A
    null text counts as empty. ``ledger`` is a shared folder, made when absent.
    """
    spark = versions.sparkSession
    ship_package(spark)
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(content, 256)
    scan_unseen(versions.select(blob.alias("blob"), content.alias("content")), rules, ledger)
    # Most contents hold no secret, so that only the others are joined. Two runs at once may have read one content twice.
    places = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    found = (read_ledger(spark, ledger).where(F.size("spans") > 0).select("blob", F.explode("spans").alias("s"))
             .where(F.col("s.rule").isin([r.name for r in rules]))
             .select("blob", F.struct("s.start", F.try_element_at(places, F.col("s.rule")).alias("place"), "s.end",
                                      F.substring_index("s.rule", "@", 1).alias("kind")).alias("s"))
             .groupBy("blob").agg(F.array_sort(F.collect_set("s")).alias("secrets"))
             .select("blob", F.transform("secrets", lambda s: F.struct(
                 s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets")))
    rows = versions.drop("blob", "secrets").withColumn("blob", blob).join(found, "blob", "left")
    return rows.withColumn("secrets", F.coalesce("secrets", F.array().cast("array<struct<kind:string,start:int,end:int>>")))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The secrets of every document: how many of each plain kind, a digest of their spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = find_secrets(docs, ledger or scratch_path(spark, "secrets-ledger"))
    plain = [r.kind for r in PLAIN_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in plain]
    return rows.select("doc_id", *counts, F.sha2(joined_spans(of(*plain)), 256).alias("base_sha256"),
                       joined_spans(F.col("secrets")).alias("spans"))
