"""Mixing documents to target weights of domains, in Spark SQL functions only.

Documents belong to domains softly. A classifier learned from a table of
labels gives each document a probability per domain. Then every document gets
a rate (how often it is taken) such that the expected token totals of the
domains match the target weights: nonnegative least squares by projected
gradient, with one pass over the documents' few numbers for each step.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table, staged

#: Share of the tokens that each domain is to have.
TARGETS = {"good": 0.92, "poor": 0.06, "toxic": 0.02}
#: Labelled documents that the classifier learns from (about; chosen by hash), and the slots its features are looked up in.
SAMPLE, SLOTS = 6000, 1 << 14
#: A feature counts if it is at least this many times as common (or as rare) in a domain as outside,
#: by this many standard errors. So the many words that differ a little don't drown the few that tell.
TELLING, CLEAR = 2.0, 4.0
#: Steps of the fit at most, and the deviation (share of all tokens) at which it ends.
STEPS, CLOSE = 60, 1e-4


class Model(NamedTuple):
    """What tells the domains apart: the log odds of each domain, and the telling
    features with a weight per domain, in the slots that ``slot`` gives them."""

    priors: list[float]
    features: list[list[str] | None]
    weights: list[list[list[float]] | None]


def features(text: Column) -> Column:
    """A text's distinct features: its words in lower case, and the runs of other characters."""
    small = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.concat(F.split(small, r"[^\p{L}]+"), F.split(small, r"[\p{L}\s]+")))


def slot(feature: Column) -> Column:
    """Where a feature is looked up. Features that share a slot are still told apart."""
    return F.pmod(F.xxhash64(feature), F.lit(SLOTS)).cast("int")


def label_domain() -> Column:
    """The domain of a row of labels (quality 0 or 1, toxic 0 or 1); null if either is missing."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic").isNull() | F.col("quality").isNull(), None).when(
        F.col("quality") == 1, "good").otherwise("poor")


def constant(values: list, kind: str) -> Column:
    """A nested list as a single constant of the type ``kind``."""
    return F.from_json(F.lit(json.dumps(values)), kind, {"mode": "FAILFAST"})


def weight(inside: Column, own: int, outside: Column, rest: int) -> Column:
    """The weight of a feature that ``inside`` of a domain's ``own`` documents and
    ``outside`` of the ``rest`` have; 0 if it doesn't tell.

    The standard errors come from the likelihood ratio, which also holds for
    rare features: a word seen once or twice tells nothing.
    """
    if not own or not rest:
        return F.lit(0.0)
    ratio = (inside + 0.5) / (own + 1) / ((outside + 0.5) / (rest + 1))
    having, lacking = inside + outside, own + rest - inside - outside
    surprise = sum(F.when(seen > 0, seen * F.log(seen * (own + rest) / (among * size))).otherwise(0.0) for seen, among, size in (
        (inside, having, own), (outside, having, rest), (own - inside, lacking, own), (rest - outside, lacking, rest)))
    tells = (F.greatest(ratio, 1 / ratio) >= TELLING) & (2 * surprise > CLEAR ** 2)
    return F.when(tells, F.round(F.log(ratio), 4)).otherwise(0.0)


def learn(docs: DataFrame, labels: DataFrame, domains: list[str], most: int = SAMPLE) -> Model:
    """The model of ``domains``, from the columns ``doc_id`` and ``domain`` of
    ``labels``. A document labelled more than once counts with its last domain
    in alphabetical order."""
    known = labels.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.max("domain").alias("domain"))
    share = most / max(1, known.count())
    # The sample's bound makes it safe to broadcast.
    sample = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003))
    rows = staged(docs.join(sample, "doc_id").select("domain", features(F.col("text")).alias("features")), "labelled-features")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    own = [sizes.get(d, 0) for d in domains]
    counts = rows.select("domain", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)])
    weights = F.array(*[weight(F.col(f"n{i}"), n, F.col("n") - F.col(f"n{i}"), total - n) for i, n in enumerate(own)])
    telling = counts.select("feature", slot(F.col("feature")).alias("slot"), weights.alias("weights")).where(
        F.exists("weights", lambda w: w != 0))
    model = Model([math.log((n + 0.5) / (total - n + 0.5)) for n in own], [None] * SLOTS, [None] * SLOTS)
    for row in telling.collect():
        for part, value in ((model.features, row["feature"]), (model.weights, row["weights"])):
            part[row["slot"]] = [*(part[row["slot"]] or []), value]
    return model


def memberships(text: Column, model: Model) -> Column:
    """The probability of each domain for a text, in the model's order; they add up to 1."""
    known, weights = constant(model.features, "array<array<string>>"), constant(model.weights, "array<array<array<double>>>")

    def weights_of(feature: Column) -> Column:
        place = F.array_position(F.get(known, slot(feature)), feature) - 1
        return F.get(F.get(weights, slot(feature)), place.cast("int"))

    def odds(found: Column) -> Column:
        return F.array(*[F.aggregate(found, F.lit(prior), adder(i)) for i, prior in enumerate(model.priors)])

    def adder(domain: int):
        return lambda total, feature: total + feature[domain]

    def shares(scores: Column) -> Column:
        return once(F.transform(scores, lambda s: F.exp(s - F.array_max(scores))), lambda parts: once(
            F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(parts, lambda p: p / total)))

    telling = F.filter(features(text), lambda feature: F.array_contains(F.get(known, slot(feature)), feature))
    return once(F.transform(telling, weights_of), lambda found: once(odds(found), shares))


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fit_rates(rows: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``rows`` (with ``tokens`` and ``shares``, in the order of ``targets``) with their ``rate``.

    The squared deviations of the domains' expected tokens are weighed by what
    the domains have now, and documents by their tokens. With that scaling a
    step of length 1 always descends, whatever the data. Rates start at 1.
    Targets that the documents can't give are approached as far as possible.
    """
    whole = sum(targets.values())
    total = [F.sum(F.col("tokens") * F.col("shares")[i]).alias(f"d{i}") for i in range(len(targets))]
    rows = staged(rows.withColumn("rate", F.lit(1.0)), "mixing-rates")
    now = [x or 0.0 for x in rows.agg(*total).first()]
    tokens = sum(now)
    wanted = [w / whole * tokens for w in targets.values()]
    scale = [max(x, 1e-9) for x in now]
    rate = F.col("rate")
    for step in range(1, STEPS + 1):
        if max(abs(a - b) for a, b in zip(now, wanted, strict=True)) <= CLOSE * tokens:
            break
        pull = [(a - b) / s for a, b, s in zip(now, wanted, scale, strict=True)]
        rate = F.greatest(F.lit(0.0), rate - sum(F.col("shares")[i] * p for i, p in enumerate(pull)))
        if step % 10 == 0:  # keeps the expression short
            rows, rate = staged(rows.withColumn("rate", rate), "mixing-rates"), F.col("rate")
        now = list(rows.agg(*[F.sum(F.col("tokens") * rate * F.col("shares")[i]) for i in range(len(targets))]).first())
    return rows.withColumn("rate", rate)


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``tokens`` (its words), ``shares``
    (probability of each domain), ``rate``, and ``copies``, a whole number that
    is the rate on average and the same in every run.

    ``labels`` has ``doc_id`` and ``domain``. Without any known label all
    domains are equally likely. A null text has no tokens and the features of
    an empty one.
    """
    targets = targets or TARGETS
    docs = docs.select("doc_id", "text")
    model = learn(docs, labels, list(targets))
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+"))
    tokens = F.when(F.trim(F.coalesce("text", F.lit(""))) == "", 0).otherwise(words).cast("long")
    rows = docs.select("doc_id", tokens.alias("tokens"), memberships(F.col("text"), model).alias("shares"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    return fit_rates(rows, targets).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def stored_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", label_domain().alias("domain"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that the domains have their target weights."""
    rows = mixed(read_table(spark, folder, "documents"), stored_labels(spark, folder))
    return rows.select("doc_id", "tokens", *[F.col("shares")[i].alias(f"{d}_share") for i, d in enumerate(TARGETS)],
                       "rate", "copies")
