"""Quality rules with a verdict on whole hosts, in Spark SQL functions only.

Each document is measured and held against base rules. Failures are counted
by host, and each host's failure rate is shrunk towards the corpus by a beta
prior fitted to all hosts, so that a host with few documents isn't judged by
chance. Documents of hosts whose shrunk rate is too high go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table, staged

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Words of a window that counts as repeated when it occurs twice.
WINDOW = 8
#: A document fails with fewer words, or with more than this percentage of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: A host is dropped when its shrunk failure rate exceeds this.
MOST_FAILED = 0.5

BLANK, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more.

    The windows' hashes are sorted with their positions; equal neighbours are
    repeats. The words they cover are then summed by position, overlaps once.
    """
    def covered(starts: Column) -> Column:
        steps = F.zip_with(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))),
                           F.slice(starts, 1, F.greatest(F.size(starts) - 1, F.lit(0))),
                           lambda b, a: F.least(b - a, F.lit(WINDOW)))
        return F.when(F.size(starts) == 0, F.lit(0)).otherwise(
            F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step))

    def repeats(windows: Column) -> Column:
        def among_sorted(found: Column) -> Column:
            same = F.filter(F.transform(found, lambda x, i: F.when(
                (F.get(found, i - 1)["hash"] == x["hash"]) | (F.get(found, i + 1)["hash"] == x["hash"]), x["at"])),
                lambda at: at.isNotNull())
            return bound(F.sort_array(same), covered)

        found = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            bound(F.sort_array(found), among_sorted))

    def joined(step: int):
        """Joins each hash with the one ``step`` places on."""
        return lambda hashes: F.zip_with(
            F.slice(hashes, F.lit(1), F.size(hashes) - step), F.slice(hashes, F.lit(1 + step), F.size(hashes) - step),
            lambda a, b: F.xxhash64(a, b))

    windows = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = bound(windows, joined(step))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bound(windows, repeats)).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of its text and ``base_failed``.

    Words are what white space (space, tab, line feeds, carriage return)
    separates. A null text has none and fails. Columns of ``docs`` that bear a
    new column's name are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(content, BLANK), lambda w: w != "")
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(WORD))
    measures = {
        "n_words": bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))),
        "n_symbols": F.char_length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }
    rows = docs.drop("base_failed", *[m for m in MEASURES if m != text]).withColumns(measures)
    rows = rows.withColumns({m: F.col(f"n_words.{m}") for m in ("word_chars", "n_repeat_words", "n_words")})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def host_verdicts(rows: DataFrame, host: str = "source", most_failed: float = MOST_FAILED) -> DataFrame:
    """Each host's documents, failures, shrunk failure rate and whether it is kept.

    The prior's mean is the corpus's failure rate; its weight comes from how
    far the hosts' rates spread beyond what chance explains (method of
    moments). Hosts that spread no more than by chance, or a single one, are
    all shrunk to the corpus's rate as if that rate stood on a million
    documents more. Rows without a host are one host together.
    """
    hosts = rows.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    n, k = F.col("documents"), F.col("failures")
    total = hosts.agg(F.sum(n).alias("all"), F.sum(k).alias("failed"), F.count("*").alias("hosts"),
                      F.sum(n * n).alias("squares"), F.sum(k * k / n).alias("spread"))
    mean = F.try_divide("failed", "all")
    chance = mean * (1 - mean)
    # The share of a rate's variance that lies between hosts.
    between = F.try_divide(
        F.col("spread") - F.col("all") * mean * mean - (F.col("hosts") - 1) * chance,
        (F.col("all") - F.col("squares") / F.col("all") - (F.col("hosts") - 1)) * chance)
    weight = F.when(between > 1e-6, F.greatest(1 / between - 1, F.lit(0.0))).otherwise(F.lit(1e6))
    prior = total.select(mean.alias("mean"), weight.alias("weight"))
    judged = hosts.join(F.broadcast(prior))  # one row
    rate = (k + F.col("mean") * F.col("weight")) / (n + F.col("weight"))
    return judged.select("host", "documents", "failures", rate.alias("failure_rate"),
                         (rate <= most_failed).alias("host_kept"))


def judged(rows: DataFrame, host: str = "source", most_failed: float = MOST_FAILED) -> DataFrame:
    """Measured ``rows`` with ``failure_rate`` of their host and ``kept``:
    whether both the document and its host pass. ``rows`` are staged first, as
    they are read twice."""
    rows = staged(rows.drop("failure_rate", "kept"), "measured-documents", "zstd")
    verdicts = host_verdicts(rows, host, most_failed).select("host", "failure_rate", "host_kept")
    verdicts = staged(verdicts, "host-verdicts").withColumnRenamed("host", "judged_host")
    joined = rows.join(verdicts, F.col(host).eqNullSafe(F.col("judged_host")))
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("judged_host", "host_kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return judged(measured(docs).drop("text")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "source", "failure_rate")
