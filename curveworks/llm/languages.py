"""Language of words and documents by a linear-chain conditional random field.

Each word has features: its affixes, its inner n-grams, and the word itself
(the learned lexicon). Together with learned transitions between the
languages of neighbouring words they give, by the forward-backward algorithm,
the probability of every language at every word, so that text which switches
languages is labelled word by word. A document's language is the one with the
largest expected share of its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import in_chunks, read_table
from curveworks.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
#: Feature weights per language; features share them by hash.
BUCKETS = 1 << 17
#: Labelled documents per language that the model is fitted on (about; chosen by hash).
SAMPLE = 300
#: Characters that are labelled at once, and words whose features stay known.
CHUNK, KNOWN = 1_000_000, 300_000
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """The words of a text: runs of letters and numerals that hold a letter."""
    return [w for w in WORD.findall(text) if not w.isnumeric() or any(map(str.isalpha, w))]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each word as pairs (number of the word, bucket): all n-grams
    of two and three letters, with marks at the word's ends, those of four that
    touch an end, and the word itself."""
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    codes = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - (ends - sizes)[word]
    factor = np.uint64(0x9E3779B97F4A7C15)
    found = []
    gram = codes
    for n in (2, 3, 4):
        gram = gram[:-1] * factor + codes[n - 1 :]
        inside = place[: len(gram)] + n <= sizes[word[: len(gram)]]
        if n == 4:
            inside &= (place[: len(gram)] == 0) | (place[: len(gram)] + n == sizes[word[: len(gram)]])
        found.append((word[: len(gram)][inside], gram[inside] + np.uint64(n)))
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), factor | np.uint64(1)))
    found.append((np.arange(len(words)), np.add.reduceat(codes * powers[place], ends - sizes)))
    hashes = np.concatenate([h for _, h in found])
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate([w for w, _ in found]), (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def forward_backward(emissions: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and expected transition counts.

    ``emissions`` has the words of all texts in a row, ``sizes`` the words of
    each text. All texts take a step at once, the longest ones the longest.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    going = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), "left")  # texts with more than t words
    seen = np.exp(emissions - emissions.max(1, keepdims=True))
    step = np.exp(transitions)
    ahead = np.empty_like(seen)
    for t, n in enumerate(going):
        at = starts[:n] + t
        now = seen[at] if t == 0 else (now[:n] @ step) * seen[at]
        now = now / now.sum(1, keepdims=True)
        ahead[at] = now
    expected = np.zeros_like(step)
    after = np.ones((len(sizes), len(step)))
    for t in range(len(going) - 1, 0, -1):
        at = starts[: going[t]] + t
        right = seen[at] * after[: going[t]]
        left = ahead[at - 1]
        back = right @ step.T
        total = (left * back).sum(1, keepdims=True)
        expected += step * (left.T @ (right / total))
        after[: going[t]] = back / back.sum(1, keepdims=True)
        ahead[at - 1] = left * back / total
    return ahead, expected


@dataclass
class Model:
    """Languages, feature weights and transitions; what it knows of words so far is kept for later texts."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    words: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def emissions(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.words]
        if len(self.words) + len(new) > KNOWN:
            self.words, self.scores = {}, []
            new = list(dict.fromkeys(words))
        if new:
            number, bucket = word_features(new)
            self.scores.append(np.stack([np.bincount(number, self.weights[bucket, k], len(new))
                                         for k in range(len(self.languages))], 1))
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
            self.scores = [np.concatenate(self.scores)]
        if not words:
            return np.zeros((0, len(self.languages)))
        return self.scores[0][np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """Probability of each language at each word of several texts, in a row."""
        words = [w for t in texts for w in t]
        return forward_backward(self.emissions(words), np.array([len(t) for t in texts], np.int64), self.transitions)[0]


def spliced(texts: list[tuple[list[str], int]], chance: np.random.Generator) -> list[tuple[list[str], np.ndarray]]:
    """Sequences of up to 200 words to learn from: every word of every text
    once, cut into runs of 5 to 60 words that are shuffled and strung together,
    half of them after one of the same language."""
    runs = []
    for words, label in texts:
        at = 0
        while at < len(words):
            size = int(chance.integers(5, 60))
            runs.append((words[at : at + size], label))
            at += size
    order = chance.permutation(len(runs))
    order = np.concatenate([order[::2], order[1::2][np.argsort([runs[i][1] for i in order[1::2]], kind="stable")]])
    out, words, labels = [], [], []
    for i in order:
        words, labels = words + runs[i][0], labels + [runs[i][1]] * len(runs[i][0])
        if len(words) >= 140:
            out.append((words, np.array(labels)))
            words, labels = [], []
    return [*out, (words, np.array(labels))] if words else out


def fit(texts: list[tuple[str, str]], epochs: int = 3, seed: int = 0) -> Model:
    """Fit a model to pairs (text, language) by gradient steps on the likelihood of the labels."""
    languages = sorted({language for _, language in texts})
    size = len(languages)
    chance = np.random.default_rng(seed)
    split = [(words_of(text.lower()), languages.index(language)) for text, language in texts]
    params = [np.zeros((BUCKETS, size)), np.zeros((size, size))]
    slopes = [np.zeros_like(p) for p in params]
    for _ in range(epochs):
        sequences = spliced(split, chance)
        order = chance.permutation(len(sequences))
        for first in range(0, len(order), 64):
            batch = [sequences[i] for i in order[first : first + 64]]
            words, inverse = np.unique([w for ws, _ in batch for w in ws], return_inverse=True)
            labels = np.concatenate([x for _, x in batch])
            number, bucket = word_features(words.tolist())
            scores = np.stack([np.bincount(number, params[0][bucket, k], len(words)) for k in range(size)], 1)
            sizes = np.array([len(ws) for ws, _ in batch])
            likely, expected = forward_backward(scores[inverse], sizes, params[1])
            missed = np.eye(size)[labels] - likely
            by_word = np.stack([np.bincount(inverse, missed[:, k], len(words)) for k in range(size)], 1)
            firsts = np.cumsum(sizes) - sizes
            follow = np.setdiff1d(np.arange(len(labels)), firsts)
            seen = np.zeros((size, size))
            np.add.at(seen, (labels[follow - 1], labels[follow]), 1)
            steps = [np.stack([np.bincount(bucket, by_word[number, k], BUCKETS) for k in range(size)], 1), seen - expected]
            for value, slope, step in zip(params, slopes, steps, strict=True):
                slope += step * step
                value += 0.2 * step / np.sqrt(slope + 1e-8)
    return Model(languages, params[0].astype(np.float32), params[1])


def labelled_sample(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                    most: int = SAMPLE) -> list[tuple[str, str]]:
    """About ``most`` labelled texts of each language, chosen by hash of the key."""
    rows = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"),
        (F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000_007)) / 1_000_000_007).alias("place"))
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("language") == name, most / count).otherwise(share)
    return sorted((r["text"], r["language"]) for r in rows.where(F.col("place") < share).collect())


def predict(spark: SparkSession, model: Model | None, text: Column) -> Column:
    """A text's language and its expected share of the words, as a struct
    ``language string, score double``. A text without a letter, a null one, or
    any text under no model (nothing was labelled) is ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    def label(texts: pd.Series) -> pd.DataFrame:
        model, values = shared.value, texts.fillna("").tolist()
        names, scores = [UNKNOWN] * len(values), np.zeros(len(values))
        for first, end in in_chunks(values, CHUNK) if model else ():
            words = [words_of(t.lower()) for t in values[first:end]]
            rows = [i for i, ws in enumerate(words) if ws]
            if rows:
                sizes = np.array([len(words[i]) for i in rows])
                shares = np.add.reduceat(model.label([words[i] for i in rows]), np.cumsum(sizes) - sizes) / sizes[:, None]
                for i, best, score in zip(rows, shares.argmax(1), shares.max(1), strict=True):
                    names[first + i], scores[first + i] = model.languages[best], min(1.0, score)
        return pd.DataFrame({"language": names, "score": scores})

    return F.pandas_udf(label, "language string, score double")(text)


def word_languages(spark: SparkSession, model: Model, text: Column) -> Column:
    """Every word of a text, in order, with its most likely language and that
    language's probability; an empty list for a null text or one without letters."""
    shared = spark.sparkContext.broadcast(model)

    def label(texts: pd.Series) -> pd.Series:
        model, out = shared.value, []
        for text in texts.fillna(""):
            words = words_of(text)
            likely = model.label([[w.lower() for w in words]]) if words else np.zeros((0, 1))
            out.append([{"word": w, "language": model.languages[int(p.argmax())], "probability": float(p.max())}
                        for w, p in zip(words, likely, strict=True)])
        return pd.Series(out, dtype=object)

    return F.pandas_udf(label, "array<struct<word:string,language:string,probability:double>>")(text)


def held_out(key: Column) -> Column:
    """A quarter of the documents that no model learns from, so that it can be tested on them."""
    return F.pmod(F.crc32(F.encode(key.cast("string"), "UTF-8")), F.lit(4)) == 2


def fitted(docs: DataFrame) -> Model | None:
    """A model of the documents that aren't held out; none if none of them is labelled."""
    sample = labelled_sample(docs.where(~held_out(F.col("doc_id"))))
    return fit(sample) if sample else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict(spark, fitted(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
