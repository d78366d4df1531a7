"""Token counts through a cache of digests.

Counts are stored under two digests: one of the content, one of the tokenizer
file. A run joins its texts to the cache, encodes each text that the cache
lacks once, and appends the new counts, so that no text is ever encoded twice
with one tokenizer.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table
from curveworks.session import path_exists, scratch_path, ship_package

CACHE_SCHEMA = "content_digest string, tokenizer_digest string, n_tokens bigint"

#: How byte-level vocabularies split a text before merging (the published pattern of these tokenizers).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODERS: dict[str, object] = {}


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else one from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(spec: str):
    """A function from texts to token counts for a tokenizer file's content.

    Plain byte-level files run on tiktoken, which is several times faster and
    gives the same tokens; all others run on the tokenizers library itself.
    """
    data = json.loads(spec)
    model, split = data["model"], data.get("pre_tokenizer") or {}
    added = data.get("added_tokens") or []
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and not data.get("normalizer") and not model.get("dropout")
             and not model.get("ignore_merges")
             and not any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added))
    if plain:
        import tiktoken

        symbols, special = byte_symbols(), {x["content"]: x["id"] for x in added}
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [model["vocab"][m] for m in merged] == sorted(model["vocab"][m] for m in merged):
            coder = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

            def count(text: str) -> int:
                try:
                    return len(coder.encode(text, allowed_special="all"))
                except ValueError:  # a run of white space is too long for the pattern
                    return library(spec)(text)

            return count
    return library(spec)


@functools.cache
def library(spec: str):
    """A function from texts to token counts that runs on the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(spec)
    coder.no_truncation()
    coder.no_padding()
    return lambda text: len(coder.encode(text, add_special_tokens=False).ids)


def counts(spark: SparkSession, spec: str, digest: str):
    """The function that counts a column's tokens; the file travels once per executor."""
    shared = spark.sparkContext.broadcast(spec)

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        if digest not in _ENCODERS:
            _ENCODERS[digest] = encoder(shared.value)
        return texts.map(_ENCODERS[digest]).astype("int64")

    return count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text",
                 normalised=lambda column: column) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of its ``text`` column.

    ``tokenizer`` is the path of a tokenizers file on the machine that starts
    the job, ``cache`` a shared folder that keeps the counts; it is made when
    absent. ``normalised`` maps the text column to what is digested and
    encoded (default: unchanged, so counts are those of the very text). A null
    text counts as empty (0 tokens); repeated rows stay. Columns of ``docs``
    that bear a new column's name are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    version = hashlib.sha256(spec.encode()).hexdigest()
    content = normalised(F.coalesce(F.col(text), F.lit("")))
    digest = F.sha2(content, 256)
    known = spark.createDataFrame([], CACHE_SCHEMA)
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    known = known.where(F.col("tokenizer_digest") == version).select("content_digest")
    # A group of copies sends one row per task, whatever its size.
    misses = (docs.select(digest.alias("content_digest"), content.alias("content"))
              .join(known, "content_digest", "left_anti").dropDuplicates(["content_digest"]))
    count = counts(spark, spec, version)
    misses.select("content_digest", F.lit(version).alias("tokenizer_digest"),
                  count(F.col("content")).alias("n_tokens")).write.mode("append").parquet(cache)
    # Two runs at once may both have stored a text; its count is the same.
    stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_digest") == version)
              .groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens")))
    rows = docs.drop("n_bytes", "n_tokens", "content_digest").withColumns(
        {"n_bytes": F.octet_length(content).cast("long"), "content_digest": digest})
    return rows.join(stored, "content_digest", "left").drop("content_digest")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer, cache or scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
