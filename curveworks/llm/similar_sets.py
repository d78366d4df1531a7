"""Exact join of documents whose word shingles are similar, by PartEnum signatures.

Two texts link when the Jaccard similarity of their sets of five-word
shingles is at least 3/4. Sets are compared within bands of nearly equal size.
In a band, similar sets differ in at most k shingles. The shingles' domain is
cut into parts by hash, more than k/3 of them, so in some part the two sets
differ twice at most; that part is cut in five pieces, of which three are then
the same in both. Every three pieces of a part give a signature, so similar
sets share one. As a signature covers about five shingles, sets that merely
have a passage in common hardly ever share one.

Before that, sets that can't have a partner are put aside: a similar set has
at least 3/4 of their shingles, so these must occur in other sets too.

A common signature only tells which sets belong in one family; each task hands
on one row for each set, however many pairs there are. Parity sketches keep
families small: one bit per range of hashes tells whether a set has an odd
number of shingles there, and there are more bits than shingles. Where two sketches differ the sets do, so sketches
that differ too often rule a pair out. Then each family is compared shingle by
shingle within a task, a large one in pairs of blocks, and gives only the
links that join two of its groups.

Signatures and shingles travel packed: one row holds what many documents have
in one range of hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import in_chunks, read_table, staged
from curveworks.llm.components import components
from curveworks.session import ship_package

#: Words of a shingle, and the similarity (as a percentage) from which texts link.
WORDS, SIMILAR = 5, 75
#: Characters and rows that are worked on at once, packed entries that one group holds, and those sorted at once.
CHUNK, ROWS, PACK, SORTED = 1_000_000, 2000, 3_000_000, 300_000
#: Characters of a block of a family, and about how many one task compares at once.
BLOCK = 3_000_000
#: Pairs of sets whose sketches are compared at once.
PAIRS = 500_000
#: Pieces of a part, and how many of them a signature covers.
PIECES, COVERED = 5, 3
#: How often the sets left are searched for shingles that none of the others has.
PASSES = 2

#: Words of 64 bits in the parity sketch of a small set, and what is sent about a set with its signatures.
SKETCH = 8
ABOUT = np.dtype([("id", np.int64), ("size", np.int64)])

_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _mix(h: np.ndarray, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(factor)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS[:] = [np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _POWERS[0][:size], _POWERS[1][:size]


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of several texts: number of the text, and hash, in order.

    A-Z count as a-z; words are what white space (0x09 to 0x0D, 0x20)
    separates. A text with fewer than ``WORDS`` words has one shingle, all of
    them; one without words has none.
    """
    parts = [t.encode("utf-8", "surrogatepass") + b" " for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    codes = np.frombuffer(b"".join(parts), np.uint8)
    codes = codes + np.uint8(32) * ((codes >= 65) & (codes <= 90))
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13))])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, after = edges[::2], edges[1::2]
    up, down = _powers(len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)])])
    words = _mix((sums[after] - sums[first]) * down[first])
    text = np.searchsorted(ends, first, "right")
    many = np.bincount(text, minlength=len(texts))
    start = np.cumsum(many) - many
    full = np.flatnonzero(text[: max(0, len(text) - WORDS + 1)] == text[WORDS - 1 :]) if len(text) >= WORDS else np.zeros(0, np.int64)
    hashes = words[full]
    for j in range(1, WORDS):
        hashes = _mix(hashes * np.uint64(3) + words[full + j])
    owner = text[full]
    short = np.flatnonzero((many > 0) & (many < WORDS))
    if len(short):
        whole = words[start[short]]
        for j in range(1, WORDS - 1):
            more = many[short] > j
            whole[more] = _mix(whole[more] * np.uint64(5) + words[start[short[more]] + j])
        hashes, owner = np.concatenate([hashes, _mix(whole + many[short].astype(np.uint64))]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def in_sampled_half(hashes: np.ndarray) -> np.ndarray:
    """Whether a shingle is in the half of the domain that is searched for shared ones."""
    return (hashes & np.uint64(1)) == 0


def sketch_levels(sizes: np.ndarray) -> np.ndarray:
    """How often a set's sketch is twice as long as the shortest: it has a bit for each shingle at least."""
    return np.log2(np.maximum(sizes // (64 * SKETCH), 1)).astype(np.int64) + (sizes >= 64 * SKETCH)


def slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of several slices, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class Sketches:
    """Sizes and parity sketches of sets. A sketch folds to half its length, so two of different length compare."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.levels = sizes, sketch_levels(sizes)
        lengths = SKETCH << self.levels
        starts = np.cumsum(lengths) - lengths
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        table, members = np.zeros((0, 2 * SKETCH << int(self.levels.max(initial=0))), np.uint64), np.zeros(0, np.int64)
        for level in range(int(self.levels.max(initial=0)), -1, -1):
            half, own = SKETCH << level, np.flatnonzero(self.levels == level)
            table = np.concatenate([table[:, :half] ^ table[:, half:], words[slices(starts[own], lengths[own])].reshape(-1, half)])
            members = np.concatenate([members, own])
            rows = np.zeros(len(sizes), np.int64)
            rows[members] = np.arange(len(members))
            self.tables[level] = rows, table

    def may_be_similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sizes and sketches of the sets at places ``a`` and ``b`` leave room for similarity."""
        room = (100 - SIMILAR) * (self.sizes[a] + self.sizes[b]) // (100 + SIMILAR)
        out = np.abs(self.sizes[a] - self.sizes[b]) <= room
        levels = np.minimum(self.levels[a], self.levels[b])
        for level in np.unique(levels[out]):
            rows, table = self.tables[int(level)]
            every, step = np.flatnonzero(out & (levels == level)), (1 << 16) >> int(level)
            for at in range(0, len(every), step):
                some = every[at : at + step]
                differ = np.bitwise_count(table[rows[a[some]]] ^ table[rows[b[some]]]).sum(1, dtype=np.int64)
                out[some] = differ <= room[some]
        return out


def parity_words(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The words of the sets' parity sketches, one set after the other."""
    lengths = SKETCH << sketch_levels(sizes)
    starts = np.cumsum(lengths) - lengths
    bits = (_mix(hashes, 0xA0761D6478BD642F) % (64 * lengths[owner]).astype(np.uint64)).astype(np.int64)
    words = np.zeros(int(lengths.sum()), np.uint64)
    np.bitwise_xor.at(words, starts[owner] + (bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64))
    return words


def pack(hashes: np.ndarray, owners: np.ndarray, ranges: int,
         about: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """Rows (range, hashes, owners) for entries with a hash and an owner (a
    64-bit number). The low half of a hash picks the range, the high half is
    sent; an accidental match costs a comparison, never a result. ``about`` has
    each entry's place in a table of sets, that table, and the sets' parity
    words; the latter two are sent once per range."""
    target = ((hashes & np.uint64(0xFFFFFFFF)) >> np.uint64(1)) % np.uint64(ranges)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(ranges + 1))
    high = (hashes >> np.uint64(32)).astype(np.uint32)[order]
    columns = [high, owners[order]]
    rows = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
    packed = [[c[cuts[i] : cuts[i + 1]].tobytes() for i in rows] for c in columns]
    names = ["range", "hashes", "owners"]
    if about:
        places, sets, words = about[0][order], about[1], about[2]
        lengths = SKETCH << sketch_levels(sets["size"])
        starts, own = np.cumsum(lengths) - lengths, [np.unique(places[cuts[i] : cuts[i + 1]]) for i in rows]
        packed += [[sets[x].tobytes() for x in own], [words[slices(starts[x], lengths[x])].tobytes() for x in own]]
        names += ["about", "sketches"]
    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)], names)


def unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    """The packed values of all rows, one after the other."""
    parts = []
    for chunk in table.column(column).chunks:
        _, offsets, data = chunk.cast(pa.large_binary()).buffers()
        ends = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(data[ends[0] : ends[-1]], kind))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batches in slices of about ``CHUNK`` characters, with their texts (null: empty)."""
    for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for first, end in in_chunks(texts, CHUNK):
            yield batch.slice(first, end - first), texts[first:end]


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the size of its set, the part of it
    in the searched half, and the set's digest (two numbers; the first names it)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in texts_of(batches):
            owner, hashes = shingle_sets(texts)
            sums = np.zeros((2, len(texts)), np.uint64)
            for row, factor in zip(sums, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB), strict=True):
                np.add.at(row, owner, _mix(hashes, factor))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(owner, minlength=len(texts))),
                 pa.array(np.bincount(owner[in_sampled_half(hashes)], minlength=len(texts))), *map(pa.array, sums.view(np.int64))],
                ["doc_id", "n_shingles", "n_half", "set_id", "set_check"])

    return docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, n_half bigint, set_id bigint, set_check bigint")


def shared_shingles(docs: DataFrame, ranges: int, half: bool) -> DataFrame:
    """For each set (by ``set_id``) how many of its shingles (or of those in the
    searched half) occur in other sets of ``docs`` too."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in texts_of(batches):
            owner, hashes = shingle_sets(texts)
            names = np.zeros(len(texts), np.uint64)
            np.add.at(names, owner, _mix(hashes, 0xBF58476D1CE4E5B9))
            names = names[owner]
            if half:
                kept = in_sampled_half(hashes)
                hashes, names = hashes[kept], names[kept]
            order = np.lexsort((names, hashes))
            hashes, names = hashes[order], names[order]
            new = np.ones(len(hashes), bool)  # equal sets count once
            new[1:] = (hashes[1:] != hashes[:-1]) | (names[1:] != names[:-1])
            yield from pack(hashes[new], names[new], ranges)

    def count(table: pa.Table) -> pa.Table:
        every_hash, every_name = unpack(table, "hashes", np.uint32), unpack(table, "owners", np.uint64)
        slices = len(every_hash) // SORTED + 1
        part = (every_hash.astype(np.uint64) * np.uint64(slices) >> np.uint64(32)).astype(np.uint16)
        found, times = [], []
        for i in range(slices):  # equal hashes are in one slice; sorting slices takes little memory
            hashes, names = every_hash[part == i], every_name[part == i]
            order = np.lexsort((names, hashes))
            hashes, names = hashes[order], names[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (names[1:] != names[:-1])
            hashes, names = hashes[new], names[new]
            same = hashes[1:] == hashes[:-1]
            shared = np.zeros(len(hashes), bool)
            shared[1:] |= same
            shared[:-1] |= same
            for values, out in zip(np.unique(names[shared], return_counts=True), (found, times), strict=True):
                out.append(values)
        sets, place = np.unique(np.concatenate(found), return_inverse=True)
        total = np.bincount(place, np.concatenate(times), len(sets)).astype(np.int64)
        return pa.table({"set_id": sets.view(np.int64), "shared": total})

    packed = docs.mapInArrow(spread, "range int, hashes binary, owners binary")
    counts = packed.groupBy("range").applyInArrow(count, "set_id bigint, shared bigint")
    return counts.groupBy("set_id").agg(F.sum("shared").alias("shared"))


def with_partners(sets: DataFrame, shared: DataFrame, searched: str) -> DataFrame:
    """The sets whose unshared shingles, among the ``searched`` ones, leave room for a similar set."""
    return sets.join(shared, "set_id", "left").where(
        100 * (F.col(searched) - F.coalesce("shared", F.lit(0))) <= (100 - SIMILAR) * F.col("n_shingles")).drop("shared")


def band_edges(most: int) -> np.ndarray:
    """Smallest set size of each band; a similar set is in the same band or the next."""
    edges = [1, 2]
    while edges[-2] <= most:
        edges.append(edges[-1] * 100 // SIMILAR + 1)
    return np.array(edges)


def signatures(owner: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The PartEnum signatures of several sets: number of the set, and signature.

    A part in which two sets are equal gives ten common signatures, one in
    which they differ once four, twice one. There are more parts than the
    k/3 + 1 needed, so similar sets have several in common, and a set can leave
    out signatures of empty pieces, which say nothing, unless they are too many
    to spare. A set signs for its own band and for the next.
    """
    sizes = np.bincount(owner, minlength=count)
    edges = band_edges(int(sizes.max(initial=1)) * 2)
    covers = list(itertools.combinations(range(PIECES), COVERED))
    out = []
    for ahead in (0, 1):
        band = np.searchsorted(edges, sizes, "right") - 1 + ahead
        largest = edges[band + 1] - 1
        # Sets of sizes a, b with a similarity of s differ in at most (a + b)(1 - s)/(1 + s) elements.
        differ = 2 * largest * (100 - SIMILAR) // (100 + SIMILAR)
        parts = np.where((sizes > 0) & (differ > 0), (2 * differ + 4) // 5 + 1, 0)
        begin = np.cumsum(parts) - parts
        signing = parts[owner] > 0
        own, values = owner[signing], hashes[signing]
        piece = (_mix(values, 0xC4CEB9FE1A85EC53) % (PIECES * parts[own]).astype(np.uint64)).astype(np.int64) + PIECES * begin[own]
        sums = np.zeros(PIECES * int(parts.sum()), np.uint64)
        np.add.at(sums, piece, values)
        filled = (np.bincount(piece, minlength=len(sums)) > 0).reshape(-1, PIECES)
        sums = sums.reshape(-1, PIECES)
        holder = np.repeat(np.arange(count), parts)
        part = np.arange(len(holder)) - begin[holder]
        empty = np.stack([~filled[:, c].any(1) for c in covers], 1)
        # Differences cost most common signatures if spread over the parts: six for the first in a part, then three, then one.
        common = (10 * parts - 6 * np.minimum(differ, parts) - 3 * np.clip(differ - parts, 0, parts)
                  - np.clip(differ - 2 * parts, 0, parts))
        wanted = ~empty | (common <= np.bincount(holder, empty.sum(1), count))[holder][:, None]
        place = (band[holder] * 1_000_003 + part).astype(np.uint64) * np.uint64(len(covers))
        for i, cover in enumerate(covers):
            value = place + np.uint64(i)
            for j in cover:
                value = _mix(value) + sums[:, j]
            out.append((holder[wanted[:, i]], _mix(value)[wanted[:, i]]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def joined_groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``count`` nodes' group, given links from ``a`` to ``b``."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def families(sets: DataFrame, ranges: int) -> DataFrame:
    """Pairs (a, b) of rows of ``sets`` (doc_id, text) that join all sets which
    may be similar into families. Each range of signatures gives a row for each
    set at most."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in texts_of(batches):
            owner, hashes = shingle_sets(texts)
            holder, values = signatures(owner, hashes, len(texts))
            ids = batch.column("doc_id").to_numpy()
            about = np.zeros(len(ids), ABOUT)
            about["id"], about["size"] = ids, np.bincount(owner, minlength=len(ids))
            yield from pack(values, ids[holder], ranges, (holder, about, parity_words(owner, hashes, about["size"])))

    def join(table: pa.Table) -> pa.Table:
        about, words = unpack(table, "about", ABOUT), unpack(table, "sketches", np.uint64)
        lengths, order = SKETCH << sketch_levels(about["size"]), np.argsort(about["id"], kind="stable")
        about, words = about[order], words[slices((np.cumsum(lengths) - lengths)[order], lengths[order])]
        sketches = Sketches(about["size"], words)
        hashes, places = unpack(table, "hashes", np.uint32), np.searchsorted(about["id"], unpack(table, "owners", np.int64))
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        size = np.diff(np.append(first, len(hashes)))
        first, size = first[size > 1], size[size > 1]
        within = np.repeat(first, size)
        others = places[slices(first, size)]
        links = np.unique(np.stack([places[within], others], 1), axis=0)
        links = links[links[:, 0] != links[:, 1]]
        links = links[sketches.may_be_similar(links[:, 0], links[:, 1])]
        label = joined_groups(len(about), links[:, 0], links[:, 1])
        # What isn't joined through the first set of a signature is compared with all others that share it.
        first, size = first[size > 2], size[size > 2]
        group, own = np.repeat(np.arange(len(first)), size), places[slices(first, size)]
        own = own[np.lexsort((label[own], group))]
        change = np.flatnonzero((np.diff(label[own]) != 0) | (np.diff(group) != 0)) + 1
        after = np.append(change, len(own))[np.searchsorted(change, np.arange(len(own)), "right")]  # where another label begins
        later = np.repeat(np.cumsum(size), size) - after
        every = np.flatnonzero(later)
        turn = np.cumsum(later[every]) // PAIRS
        for some in np.split(every, np.flatnonzero(np.diff(turn)) + 1):
            more = np.stack([np.repeat(own[some], later[some]), own[slices(after[some], later[some])]], 1)
            more = np.unique(np.sort(more[label[more[:, 0]] != label[more[:, 1]]], 1), axis=0)
            more = more[sketches.may_be_similar(more[:, 0], more[:, 1])]
            if len(more):
                links = np.concatenate([links, more])
                label = joined_groups(len(about), links[:, 0], links[:, 1])
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": about["id"][label[joined]], "b": about["id"][joined]})

    packed = sets.mapInArrow(sign, "range int, hashes binary, owners binary, about binary, sketches binary")
    return packed.groupBy("range").applyInArrow(join, "a bigint, b bigint")


def joining_links(ids: np.ndarray, owner: np.ndarray, hashes: np.ndarray, teams: np.ndarray) -> np.ndarray:
    """Links (a, b) between similar sets of one team, enough to join all that similar sets connect.

    Sets are numbered by team. Those linked to one looked at are looked at next;
    each is compared with all of its team that nothing has reached yet.
    """
    codes = np.unique(hashes, return_inverse=True)[1]
    marked = np.zeros(len(codes) + 1, bool)
    sizes = np.bincount(owner, minlength=len(ids))
    starts = np.cumsum(sizes) - sizes
    found = []
    edges = np.flatnonzero(np.append(True, teams[1:] != teams[:-1]))
    for first, end in zip(edges, np.append(edges[1:], len(teams)), strict=True):
        left, own = np.arange(first, end), codes[starts[first] : starts[end - 1] + sizes[end - 1]]
        begin, reached = starts[first:end] - starts[first], []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            at = reached.pop()
            mine = codes[starts[at] : starts[at] + sizes[at]]
            marked[mine] = True
            both = np.add.reduceat(marked[own], begin, dtype=np.int64)[left - first]
            marked[mine] = False
            near = 100 * both >= SIMILAR * (sizes[at] + sizes[left] - both)
            found.append(np.stack([np.full(near.sum(), ids[at]), ids[left[near]]], 1))
            reached += left[near].tolist()
            left = left[~near]
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def similar_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between similar rows of ``sets`` (doc_id, text, n_shingles)
    within one family of ``members`` (node, component).

    A family is cut into blocks of about ``BLOCK`` characters, and each two of
    them are compared as a team. Small families share a task's turn.
    """
    spark = sets.sparkSession
    sizes = sets.select("doc_id", F.char_length("text").alias("size"))
    members = members.join(sizes, F.col("node") == F.col("doc_id")).select("doc_id", "component", "size")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "component")
    own, other = F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))), F.col("other")
    members = members.withColumn("block", own).withColumn("other", F.explode(
        F.when(F.col("blocks") > 1, F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(F.col("block").cast("int"))))
        .otherwise(F.array(F.lit(0)))))
    members = staged(members.select("doc_id", "size", F.xxhash64(
        "component", F.least(F.col("block"), other), F.greatest(F.col("block"), other)).alias("team")), "family-teams")
    turns = max(2 * spark.sparkContext.defaultParallelism, int(members.agg(F.sum("size")).first()[0] or 0) // BLOCK)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("team").combine_chunks()
        owners, values, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
        for _, texts in texts_of(iter(table.select(["text"]).to_batches())):
            owner, hashes = shingle_sets(texts)
            owners.append(owner + at)
            values.append(hashes)
            at += len(texts)
        links = joining_links(table.column("doc_id").to_numpy(), np.concatenate(owners), np.concatenate(values),
                              table.column("team").to_numpy())
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    texts = members.select("doc_id", "team").join(sets.select("doc_id", "text"), "doc_id")
    return (texts.withColumn("turn", F.pmod(F.col("team"), F.lit(turns))).groupBy("turn")
            .applyInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest key that it reaches by links (itself included).

    Keys are unique integers; a row without a key is left out of the result. A
    null text has an empty set, and an empty set links with nothing. Texts with
    equal sets are compared once, whatever their number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = staged(describe_sets(docs), "shingle-sets")
    entries = sets.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(2 * spark.sparkContext.defaultParallelism, entries // PACK)
    classes = sets.where("n_shingles > 0").groupBy("set_id", "set_check").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("n_half").alias("n_half"))
    classes = staged(classes, "set-classes")
    # Unshared shingles may be a quarter of the set at most. Half of the domain settles that for most sets; for
    # the others all of it counts, and only what they share among themselves, as partners stay or go together.
    half = max(2 * spark.sparkContext.defaultParallelism, entries // (2 * PACK))
    likely = with_partners(classes, shared_shingles(docs, half, half=True), "n_half")
    likely = staged(docs.join(likely.withColumnRenamed("first", "doc_id"), "doc_id"), "likely-texts")
    for _ in range(PASSES):
        likely = staged(with_partners(likely, shared_shingles(likely, ranges, half=False), "n_shingles"), "likely-texts")

    left = likely.agg(F.sum("n_shingles")).first()[0] or 0
    members = components(staged(families(likely, max(2 * spark.sparkContext.defaultParallelism, left // PACK)), "family-links"))
    labels = components(staged(similar_links(members, likely), "links")).withColumnRenamed("node", "first")
    classes = classes.join(labels, "first", "left").select(
        "set_id", "set_check", F.coalesce("component", "first").alias("component_id"))
    return sets.join(classes, ["set_id", "set_check"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
