"""From raw documents to a mixed, encoded training corpus.

``STAGES`` names the steps in order. Each takes the documents that the one
before it kept and works on all of them; all but the last return rows with
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm import host_rules, languages, mixing, pieces, similar_sets
from curveworks.llm.common import read_table, staged
from curveworks.session import ship_package

#: A document stays if at least this share of its words is in its main language.
MAIN_LANGUAGE = 0.5


def boxed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the documents beside their whole rows in a column
    ``row``, so that what a step adds can't clash with what they hold."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words (null texts too) or without a main language.
    If no document is labelled with a language, none is known and all go."""
    found = languages.predict(spark, languages.fitted(docs), F.col("text"))
    return boxed(docs, "text").withColumn("found", found).where(
        (F.col("found.language") != languages.UNKNOWN) & (F.col("found.score") >= MAIN_LANGUAGE)).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules (null texts do), and those of hosts that
    mostly fail. Documents without a host count as one host."""
    rows = host_rules.measured(boxed(docs, "text", "source"))
    # Of a failed document only its host still counts, and a row holds its text once.
    rows = rows.select(F.when(~F.col("base_failed"), F.col("row")).alias("row"), "source", "base_failed")
    return host_rules.judged(rows).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text one stays. Rows without an id can't
    be told apart and all stay.
    """
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = staged(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(
            docs.where("doc_id IS NULL")), "single-documents")
    others = similar_sets.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the domains ask for.

    Rows that repeat an id are each taken as often as the one that is wanted
    most; rows without an id are taken once.
    """
    copies = mixing.mixed(docs, mixing.stored_labels(spark, sf_dir)).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = boxed(docs, "doc_id").join(copies, "doc_id", "left")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1))))).select("row.*")


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text (null: an empty one) as piece ids, and tell whether they decode to the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "lang", "source", pieces.encode_restorably(spark, model, F.col("text")).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.piece_ids", "coded.restored")


STAGES = [
    ("identify_language", identify_language),
    ("apply_quality_rules", apply_quality_rules),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_domains", mix_domains),
    ("encode_text", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``, each on the stored result of the one before."""
    ship_package(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
