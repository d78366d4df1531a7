"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a model. One pass over a text gives, at
each position, every piece that ends there (along the output links); each is
tried as the last step of the best segmentation up to that position. In a
unigram model the best score wins. In a merge (BPE) model a step is allowed
only if merging would leave the two neighbouring pieces apart, which singles
out the segmentation that merging gives. Results equal those of the
sentencepiece library, but for segmentations of equal score in unigram models.

The distinct words of many texts go through the automaton together, and are
then segmented side by side, character by character, in arrays.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import in_chunks, read_table
from curveworks.session import ship_package

SPACE = "▁"
#: Units of text whose pieces stay known, pairs of pieces that do, and characters and rows that are encoded at once.
KNOWN, PAIRS, CHUNK, ROWS = 1_000_000, 100_000, 2_000_000, 1000
#: The longest unit that is segmented in arrays, and how many are at once.
SHORT, UNITS = 64, 30_000

_CODERS: dict[int, "PieceCoder"] = {}


class PieceCoder:
    """Encodes and decodes with one model, given as its file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as files

        data = files.ModelProto.FromString(model)
        normal, kinds = data.normalizer_spec, data.trainer_spec
        if normal.name != "identity" or normal.remove_extra_whitespaces or kinds.treat_whitespace_as_suffix or (
                kinds.model_type not in (1, 2) or any(p.type == 4 for p in data.pieces)):
            raise ValueError("only unigram and BPE models without normalisation or user-defined pieces are supported")
        self.merges, self.prefix = kinds.model_type == 2, normal.add_dummy_prefix
        self.texts = [p.piece for p in data.pieces]
        self.scores = [p.score for p in data.pieces]
        self.ids = {p.piece: i for i, p in enumerate(data.pieces) if p.type == 1}
        self.unknown = next(i for i, p in enumerate(data.pieces) if p.type == 2)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(data.pieces) if p.type == 6}
        self.unknown_score = min(p.score for p in data.pieces if p.type == 1) - 10
        self.apart: dict[tuple[int, int], bool] = {}
        self.forget()
        self.lengths, self.weights = np.array([len(p) for p in self.texts]), np.array(self.scores)
        self.gap = next(c for c in map(chr, range(1 << 16)) if not any(c in p for p in self.ids))
        if self.merges:
            self.learn_merges()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if not self.merges or self.whole[i]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        # No piece reaches over these places, so what lies between them is encoded on its own, once.
        whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        line = "" if any("\n" in p for p in self.ids) else "\n"
        self.unit = re.compile(r"[\s\S]+" if whole else f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+|\n")
        values = [bytes([int(p.piece[1:-1], 16)]) if p.type == 6 else " \u2047 ".encode() if p.type == 2
                  else b"" if p.type == 3 else p.piece.replace(SPACE, " ").encode() for p in data.pieces]
        self.values = pa.array(values, pa.large_binary())

    def forget(self) -> None:
        """Start anew with the known units: their numbers, and the pieces of all, with how many each has."""
        self.known: dict[str, int] = {}
        self.flat, self.counts = array("i"), array("i")

    def merged(self, text: str) -> tuple[list[str], list[tuple[str, str]]]:
        """The parts of a short text by merging the best pair until none is left, and the pairs merged, in order."""
        parts, steps = list(text), []
        while True:
            pairs = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.ids]
            if not pairs:
                return parts, steps
            i = min(pairs)[1]
            steps.append((parts[i], parts[i + 1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def learn_merges(self) -> None:
        """For each piece the two that it is merged from, last of all, and for
        each pair of pieces that can merge the score of the result.

        ``whole`` tells which pieces merging can give at all; ``steady`` those
        merged in the order of falling scores from steady pieces.
        """
        count = len(self.texts)
        self.whole, self.steady = np.zeros(count, bool), np.zeros(count, bool)
        self.left, self.right = np.zeros(count, np.int64), np.zeros(count, np.int64)
        self.made = np.full(count, np.inf)  # the score at which a piece is merged; single characters are there at once
        pairs = {}
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            for at in range(1, len(piece)):
                a, b = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if a is not None and b is not None:
                    pairs[a * count + b] = self.scores[i]
            parts, steps = self.merged(piece)
            self.whole[i] = len(parts) == 1
            if not steps:
                self.steady[i] = True
            elif self.whole[i]:
                a, b = (self.ids.get(p, self.unknown) for p in steps[-1])
                self.left[i], self.right[i], self.made[i] = a, b, self.scores[i]
                self.steady[i] = self.steady[a] and self.steady[b] and self.scores[i] <= min(self.made[a], self.made[b])
        self.pairs = np.array(sorted(pairs) + [count * count])
        self.pair_scores = np.array([pairs[p] for p in self.pairs[:-1].tolist()] + [-np.inf])

    def stay_apart(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """``stays_apart`` for many pairs of whole pieces.

        Both pieces are taken apart again, the latest merge first. They would
        have merged across their border if at some time the parts beside it
        formed a piece that was due before the next merge of either part; of
        equal scores the one on the left is due first.
        """
        out = np.ones(len(pieces), bool)
        todo = np.flatnonzero(before != self.unknown)
        hard = ~(self.steady[before[todo]] & self.steady[pieces[todo]])
        for i in todo[hard].tolist():
            out[i] = self.stays_apart(int(before[i]), int(pieces[i]))
        todo = todo[~hard]
        a, b = before[todo], pieces[todo]
        next_a, next_b = np.full(len(todo), -np.inf), np.full(len(todo), -np.inf)
        while len(todo):
            pair = a * len(self.texts) + b
            place = np.searchsorted(self.pairs, pair)
            joins = (self.pairs[place] == pair) & (self.pair_scores[place] > next_a) & (self.pair_scores[place] >= next_b)
            out[todo[joins]] = False
            made_a, made_b = self.made[a], self.made[b]
            going = np.flatnonzero(~joins & (np.minimum(made_a, made_b) < np.inf))
            todo, a, b, next_a, next_b, made_a, made_b = (
                x[going] for x in (todo, a, b, next_a, next_b, made_a, made_b))
            undo = made_a < made_b
            a, next_a = np.where(undo, self.right[a], a), np.where(undo, made_a, next_a)
            b, next_b = np.where(undo, b, self.left[b]), np.where(undo, next_b, made_b)
        return out

    def stays_apart(self, before: int, piece: int) -> bool:
        """Whether merging leaves the piece as it is, beside the one before it (unknown: none)."""
        pair = (before, piece)
        if pair not in self.apart:
            if len(self.apart) >= PAIRS:
                self.apart.clear()
            parts = ([] if before == self.unknown else [self.texts[before]]) + [self.texts[piece]]
            self.apart[pair] = self.merged("".join(parts))[0] == parts
        return self.apart[pair]

    def segment(self, text: str) -> list[int]:
        """The pieces of a text; characters without a piece become byte pieces or the unknown one."""
        size = len(text)
        ends: list[list[int]] = [[] for _ in range(size)]
        for end, found in self.automaton.iter(text):
            ends[end].append(found)
        best, last, start = [0.0] + [-np.inf] * size, [self.unknown] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            single = False
            for piece in ends[end - 1]:
                length = len(self.texts[piece])
                single |= length == 1
                at = end - length
                score = best[at] + self.scores[piece]
                if score > best[end] and (not self.merges or self.stays_apart(last[at], piece)):
                    best[end], last[end], start[end] = score, piece, at
            if not single and best[end - 1] + self.unknown_score > best[end]:
                best[end], last[end], start[end] = best[end - 1] + self.unknown_score, self.unknown, end - 1
        out: list[int] = []
        while size:
            piece = last[size]
            if piece == self.unknown and self.bytes:
                out += [self.bytes[b] for b in reversed(text[start[size] : size].encode())]
            elif piece != self.unknown or out[-1:] != [piece]:  # unknown characters in a row are one piece
                out.append(piece)
            size = start[size]
        return out[::-1]

    def segment_all(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all units, one after the other, and how many each has."""
        text = self.gap.join(u if len(u) <= SHORT else "" for u in units) + self.gap
        sizes = np.array([len(u) if len(u) <= SHORT else 0 for u in units])
        begin = np.cumsum(sizes + 1) - sizes - 1
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        ends, pieces = found[:, 0], found[:, 1]
        # Pieces that end at the same character follow each other; the n-th of each are tried together.
        first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])[: len(ends)])
        nth = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
        width = int(nth.max(initial=0)) + 1
        turn = (ends - np.repeat(begin, sizes + 1)[ends]) * width + nth
        order = np.argsort(turn.astype(np.uint16 if SHORT * width < 1 << 16 else np.int64), kind="stable")
        cuts = np.cumsum(np.bincount(turn, minlength=1))
        ends, pieces = ends[order] + 1, pieces[order]
        starts, scores = ends - self.lengths[pieces], self.weights[pieces]
        best, last, start = np.full(len(text) + 1, -np.inf), np.full(len(text) + 1, self.unknown), np.zeros(len(text) + 1, np.int64)
        best[begin] = 0
        for low, high in zip([0, *cuts[:-1]], cuts, strict=True):
            end, piece, at = ends[low:high], pieces[low:high], starts[low:high]
            score = best[at] + scores[low:high]
            better = np.flatnonzero((score > best[end]) & ((best[end] == -np.inf) | (not self.merges)))
            if self.merges:  # one step at most leaves all pieces apart
                better = better[self.stay_apart(last[at[better]], piece[better])]
            best[end[better]], last[end[better]], start[end[better]] = score[better], piece[better], at[better]
        # Units that are long or have characters without a piece are segmented one by one.
        single = np.bincount(np.repeat(np.arange(len(units)), sizes + 1)[ends[self.lengths[pieces] == 1] - 1], minlength=len(units))
        others = np.flatnonzero((single < sizes) | (sizes == 0))
        unit = np.flatnonzero((single == sizes) & (sizes > 0))
        at, owners, taken = (begin + sizes)[unit], [], []
        for i in others.tolist():
            out = self.segment(units[i])
            owners.append(np.full(len(out), i))
            taken.append(np.array(out, np.int64))
        while len(unit):  # from each unit's end to its start
            owners.append(unit)
            taken.append(last[at])
            at = start[at]
            unit, at = unit[at > begin[unit]], at[at > begin[unit]]
        owners, taken = np.concatenate(owners[len(others) :][::-1] + owners[: len(others)]), np.concatenate(
            taken[len(others) :][::-1] + taken[: len(others)])
        return taken[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(units))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The piece ids of each text."""
        split = [self.unit.findall(SPACE * self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN:
            self.forget()
        known, had = self.known, len(self.known)
        units = np.array([known.setdefault(u, len(known)) for u in chain.from_iterable(split)], np.int64)
        new = list(islice(reversed(known), len(known) - had))[::-1]
        for at in range(0, len(new), UNITS):
            for values, kept in zip(self.segment_all(new[at : at + UNITS]), (self.flat, self.counts), strict=True):
                kept.frombytes(values.astype(np.int32).tobytes())
        flat, counts = np.array(self.flat, np.int32), np.array(self.counts, np.int64)
        sizes = counts[units]
        ends = np.cumsum(np.append(0, sizes))
        places = np.repeat((np.cumsum(counts) - counts)[units] - ends[:-1], sizes) + np.arange(ends[-1])
        texts_end = np.cumsum([0, *map(len, split)])
        return pa.ListArray.from_arrays(pa.array(ends[texts_end], pa.int32()), pa.array(flat[places]))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that form no character become the replacement character."""
        taken = self.values.take(ids.flatten())
        _, offsets, data = taken.buffers()
        places = np.frombuffer(offsets, np.int64)[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        joined = data.to_pybytes() if data else b""
        texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip(places, places[1:], strict=False)]
        return [t[1:] if self.prefix and t[:1] == " " else t for t in texts]


def coder(shared) -> PieceCoder:
    """This process's coder for a broadcast model."""
    if shared.id not in _CODERS:
        _CODERS[shared.id] = PieceCoder(shared.value)
    return _CODERS[shared.id]


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``CHUNK`` characters; few are Python strings at a time."""
    for at in range(0, len(texts), ROWS):
        values = texts.slice(at, ROWS).to_pylist()
        for first, end in in_chunks(values, CHUNK):
            yield values[first:end]


def encode_pieces(spark: SparkSession, model: str, text: Column) -> Column:
    """The piece ids of a text under the model file at ``model`` (on the
    machine that starts the job); an empty list for a null or empty text."""
    with open(model, "rb") as file:
        shared = Shared(spark, file.read())

    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(coder(shared).encode, slices(texts))])

    return F.arrow_udf(encode, "array<int>")(F.coalesce(text, F.lit("")))


def encode_restorably(spark: SparkSession, model: str, text: Column) -> Column:
    """The piece ids of a text as ``encode_pieces`` gives them, and ``restored``:
    whether they decode to the text. One pass over the rows does both."""
    with open(model, "rb") as file:
        shared = Shared(spark, file.read())
    kind = pa.struct([("piece_ids", pa.list_(pa.int32())), ("restored", pa.bool_())])

    def code(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for values in slices(texts):
            ids = coder(shared).encode(values)
            same = [a == b for a, b in zip(coder(shared).decode(ids), values, strict=True)]
            parts.append(pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], fields=list(kind)))
        return pa.concat_arrays(parts)

    return F.arrow_udf(code, "piece_ids array<int>, restored boolean")(F.coalesce(text, F.lit("")))


def decode_pieces(spark: SparkSession, model: str, ids: Column) -> Column:
    """The text of a list of piece ids; empty for a null or empty list."""
    with open(model, "rb") as file:
        shared = Shared(spark, file.read())

    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(coder(shared).decode(lists), pa.string())

    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array().cast("array<int>")))


class Shared:
    """A broadcast value with a number of its own."""

    def __init__(self, spark: SparkSession, value: bytes):
        self.id, self.sent = hash(value), spark.sparkContext.broadcast(value)

    @property
    def value(self) -> bytes:
        return self.sent.value


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The pieces of every document, their number, and whether they give the text back."""
    ship_package(spark)
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", encode_restorably(spark, model, F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.piece_ids", F.size("coded.piece_ids").cast("long").alias("n_pieces"),
                        "coded.restored")
