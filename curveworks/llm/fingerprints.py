"""Document fingerprints from closed syncmers.

A k-mer of the text is an anchor if the smallest of its inner s-mers (by
hash) is the first or the last one. Whether a k-mer is chosen depends on the
k-mer alone, so a passage keeps its anchors wherever it moves, and two texts
can be matched by the anchors they share and the positions of these.

``anchors`` gives every anchor of a text with its position; ``fingerprint``
folds their hashes into a string of fixed length, of which ``likeness``
compares two. All of them read whole texts, code point by code point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from curveworks.llm.common import in_chunks

#: Code points of an anchor and of its inner s-mers.
K, S = 16, 6
#: Slots of a fingerprint; each holds four hexadecimal digits, or dots if no anchor falls into it.
SLOTS = 128
#: Code points that are worked on at once.
CHUNK = 1_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_DIGITS = np.array([b"%04x" % i for i in range(1 << 16)] + [b"...."], "S4")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def find_anchors(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of several texts: index of the text, position in it, hash.

    A text without any (shorter than an anchor, or little longer) is an
    anchor as a whole; an empty text has none.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    text = position = np.zeros(0, np.int64)
    hashes = np.zeros(0, np.uint64)
    if len(codes) >= K:
        small = codes[: len(codes) - S + 1] + np.uint64(1)
        for j in range(1, S):
            small = small * _FACTOR + codes[j : len(codes) - S + 1 + j]
        small = _mixed(small)
        least, width = small, 1
        while width < K - S + 1:
            step = min(width, K - S + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        found = np.flatnonzero((small[: len(least)] == least) | (small[K - S :] == least))
        text = np.searchsorted(ends, found, "right")
        inside = found + K <= ends[text]
        found, text = found[inside], text[inside]
        position = found - (ends - sizes)[text]
        hashes = small[found]
        for j in (*range(S, K - S, S), K - S):
            hashes = _mixed(hashes * _FACTOR + small[found + j])
    rest = np.flatnonzero((np.bincount(text, minlength=len(texts)) == 0) & (sizes > 0))
    whole = np.array([xxhash.xxh3_64_intdigest(texts[i].encode("utf-8", "surrogatepass")) for i in rest], np.uint64)
    return np.append(text, rest), np.append(position, np.zeros(len(rest), np.int64)), np.append(hashes, whole)


def _anchors(texts: pd.Series) -> pd.Series:
    found = []
    values = texts.tolist()
    for first, end in in_chunks(values, CHUNK):
        text, position, hashes = find_anchors(values[first:end])
        order = np.lexsort((position, text))
        cuts = np.searchsorted(text[order], np.arange(1, end - first))
        pairs = zip(np.split(position[order], cuts), np.split(hashes[order].view(np.int64), cuts), strict=True)
        found += [[{"position": int(p), "hash": int(h)} for p, h in zip(*x, strict=True)] for x in pairs]
    return pd.Series(found, dtype=object)


def _fingerprint(texts: pd.Series) -> pd.Series:
    made = []
    values = texts.tolist()
    for first, end in in_chunks(values, CHUNK):
        text, _, hashes = find_anchors(values[first:end])
        least = np.full((end - first) * SLOTS, np.iinfo(np.uint64).max)
        np.minimum.at(least, text * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64), hashes // np.uint64(SLOTS))
        digits = np.where(least == np.iinfo(np.uint64).max, np.uint64(1 << 16), least & np.uint64(0xFFFF))
        made += _DIGITS[digits.astype(np.int64)].view(f"S{4 * SLOTS}").astype(str).tolist()
    return pd.Series(made, dtype=object)


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    known = (a.notna() & b.notna()).to_numpy()
    x, y = (np.array(s[known].tolist(), f"S{4 * SLOTS}").view(np.uint32).reshape(-1, SLOTS) for s in (a, b))
    empty = np.frombuffer(b"....", np.uint32)[0]
    filled = ((x != empty) | (y != empty)).sum(1)
    same = ((x == y) & (x != empty)).sum(1)
    out = np.full(len(a), np.nan)
    out[known] = np.where(filled == 0, 1.0, same / np.maximum(filled, 1))
    return pd.Series(out).astype(object).where(known, None)


def _numbered(texts: list[str]) -> np.ndarray:
    """Rows of text, hash, occurrence of the hash in the text, position, and place in the text's order of anchors."""
    text, position, hashes = find_anchors(texts)
    order = np.lexsort((position, text))
    text, position, hashes = text[order], position[order], hashes[order].view(np.int64)
    place = np.arange(len(text))
    order = np.lexsort((place, hashes, text))
    text, position, hashes = text[order], position[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    occurrence = np.arange(len(text)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return np.stack([text, hashes, occurrence, position, place[order]], 1)


def shared_passages(a: list[str], b: list[str]) -> np.ndarray:
    """Rows (pair, start in its text of ``a``, start in that of ``b``, length), in that order."""
    one, two = _numbered(a), _numbered(b)
    rows = np.concatenate([one, two])
    order = np.lexsort((np.arange(len(rows)), *rows[:, 2::-1].T))  # a match stands right behind its partner
    rows = rows[order]
    first = np.flatnonzero((rows[1:, :3] == rows[:-1, :3]).all(1))
    found = np.stack([rows[first, 0], rows[first, 3], rows[first + 1, 3], rows[first, 4]], 1)
    found = found[np.argsort(found[:, 3])]
    pair, start, other, place = found.T
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(pair) != 0) | (np.diff(place) != 1) | (np.diff(other - start) != 0)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(found))[: len(begin)] - 1
    passages = np.stack([pair[begin], start[begin], other[begin], start[last] + K - start[begin]], 1)
    same = np.array([x == y for x, y in zip(a, b, strict=True)], bool)
    whole = np.array([(i, 0, 0, len(a[i])) for i in np.flatnonzero(same) if a[i]], np.int64).reshape(-1, 4)
    passages = np.concatenate([passages[~same[passages[:, 0]]], whole])
    return passages[np.lexsort((passages[:, 1], passages[:, 0]))]


def _passages(a: pd.Series, b: pd.Series) -> pd.Series:
    found = []
    one, two = a.tolist(), b.tolist()
    for first, end in in_chunks([max(x, key=len) for x in zip(one, two, strict=True)], CHUNK):
        rows = shared_passages(one[first:end], two[first:end])
        cuts = np.searchsorted(rows[:, 0], np.arange(1, end - first))
        found += [[{"start": s, "other_start": o, "length": n} for _, s, o, n in x.tolist()] for x in np.split(rows, cuts)]
    return pd.Series(found, dtype=object)


def passages(a: Column, b: Column) -> Column:
    """The passages that text ``a`` shares with text ``b``, by their start in ``a``.

    Each has its ``start`` in ``a``, its ``other_start`` in ``b`` and its
    ``length``, in code points. It is a run of neighbouring anchors that ``b``
    has at the same distances, so it ends at an edit, and one that moved has
    two different starts. Of anchors that occur repeatedly the first matches the first,
    the second the second. Equal texts share one passage, the whole; an empty
    or null text shares none.
    """
    return F.pandas_udf(_passages, "array<struct<start:int,other_start:int,length:int>>")(
        F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def anchors(text: Column) -> Column:
    """Every anchor of a text in order: its position (from 0, in code points)
    and its hash. A null text counts as empty, and an empty one has none."""
    return F.pandas_udf(_anchors, "array<struct<position:int,hash:bigint>>")(
        F.coalesce(text, F.lit("")))


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: for each slot, digits of the smallest anchor hash
    that falls into it. Equal texts have equal fingerprints; a null text has
    that of the empty one."""
    return F.pandas_udf(_fingerprint, "string")(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Share of the filled slots in which two fingerprints agree, 0 to 1: an
    estimate of the shared part of the two texts' anchors. Two empty texts
    are alike (1); null if either fingerprint is null."""
    return F.pandas_udf(_likeness, "double")(a, b)
