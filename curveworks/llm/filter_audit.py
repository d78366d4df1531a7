"""How corpus filters work together, whatever order they are applied in.

A document is settled by the set of filters that it fails, so counts per part
and failed set say all there is to know: a coalition of filters removes what
fails any of them. The difference between two coalitions is what a step
removes. The filters' shares come from the game's potential, as Hart and
Mas-Colell define it: that of a coalition is its removals plus the potentials
of the coalitions with one filter less, divided by its number of filters. A
filter's Shapley value is the whole potential minus that without the filter.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table, staged

#: What separates words, and the same as a set of characters.
BLANK, BLANKS = "[\\x20\\x09-\\x0D]+", " \t\n\x0b\x0c\r"


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions on a text (null counts as empty) by letter.

    A: under 50 words. B: less than 65 of 100 words are distinct. C: more than
    5 of 100 characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANK))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.char_length(text), "D": text.rlike("[#$%&*|]")}


def failed_sets(docs: DataFrame, labels: DataFrame, rules: dict[str, Column], repeated: str,
                part: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents counted by part and failed filters.

    ``rules`` has the filters that look at one document. The filter named
    ``repeated`` fails every row whose text another one with a smaller key has
    too; of rows equal in both one is spared, and a null key counts as the
    largest. ``labels`` (doc_id, quality, toxic) marks rows as ``good`` and
    ``toxic``; of several labels of one document, one that says so is enough.

    Returns ``part`` (null: empty text), ``failed`` (bit i: filter i of
    ``rules`` in order, ``repeated`` last), ``n``, ``good`` and ``toxic``.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    bits = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"), bits.alias("failed"),
                       F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("content"))
    rows = rows.join(marks, "key", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})
    # A text's copies shrink to a row for each part and label before they meet.
    alike = staged(rows.groupBy("content", "part", "failed", "good", "toxic").agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull(), "key")).alias("first")), "alike-documents")
    spared = alike.groupBy("content").agg(F.min(F.struct("first", "part", "failed", "good", "toxic")).alias("one"))
    again = 1 << len(rules)
    # Every row counts as a repetition at first; then each text's first row moves to those that aren't.
    counts = alike.select("part", (F.col("failed") + again).alias("failed"), "good", "toxic", "n").union(
        spared.select("one.part", F.explode(F.array(
            F.struct((F.col("one.failed") + again).alias("failed"), F.lit(-1).alias("n")),
            F.struct(F.col("one.failed").alias("failed"), F.lit(1).alias("n")))).alias("to"), "one.good", "one.toxic")
        .select("part", "to.failed", "good", "toxic", F.col("to.n").cast("long")))
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def removal_games(counts: DataFrame, filters: str) -> DataFrame:
    """Per part: its number of documents ``total``, what each coalition removes
    (``removes``, ``removes_good``, ``removes_toxic``), and its ``potential``
    times k! for k filters, which is a whole number. The arrays are indexed by
    coalition, bit i standing for filter i."""
    size = len(filters)
    every = range(1 << size)

    def removed(column: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(column)).otherwise(0)) for s in every])

    games = counts.groupBy("part").agg(F.sum("n").alias("total"), removed("n").alias("removes"),
                                       removed("good").alias("removes_good"), removed("toxic").alias("removes_toxic"))
    games = games.withColumn("_p0", F.lit(0).cast("long"))
    for many in range(1, size + 1):  # each from those with one filter less
        games = games.withColumns({f"_p{s}": F.expr("({} * removes[{}] + {}) div {}".format(
            math.factorial(size), s, " + ".join(f"_p{s ^ 1 << i}" for i in range(size) if s >> i & 1), many))
            for s in every if s.bit_count() == many})
    return games.select("part", "total", "removes", "removes_good", "removes_toxic",
                        F.array(*[f"_p{s}" for s in every]).alias("potential"))


def ordered_steps(games: DataFrame, filters: str) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps and removes.

    ``redundant`` counts what fails the step's filter but is gone already,
    ``unique_fails`` what fails no other filter, ``good_lost`` and
    ``toxic_lost`` the labelled rows among the removed. ``shapley`` is the
    filter's removals summed over all orders.
    """
    orders = F.array(*[F.lit("".join(x)) for x in itertools.permutations(filters)])
    whole = (1 << len(filters)) - 1
    steps = games.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.array(*[F.lit(i + 1) for i in range(len(filters))])))
    place = [F.instr("filter_order", name) for name in filters]
    before = sum((F.when(p < F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))
    own = sum((F.when(p == F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))
    steps = steps.withColumns({"_before": before, "_own": own}).withColumn("_after", F.col("_before") + F.col("_own"))
    steps = steps.withColumns({name: F.get(column, F.col("_after")) - F.get(column, F.col("_before")) for name, column in {
        "removed": "removes", "good_lost": "removes_good", "toxic_lost": "removes_toxic"}.items()})
    others = F.lit(whole) - F.col("_own")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("removes", F.col("_after"))).alias("kept"), "removed",
        (F.get("removes", F.col("_own")) - F.col("removed")).alias("redundant"),
        (F.get("removes", F.lit(whole)) - F.get("removes", others)).alias("unique_fails"), "good_lost", "toxic_lost",
        (F.get("potential", F.lit(whole)) - F.get("potential", others)).alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters in all their orders, per source of the documents."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    counts = failed_sets(docs, labels, text_rules(F.col("text")), "E", F.col("source"))
    return ordered_steps(removal_games(counts, "ABCDE"), "ABCDE")
