"""The corpus operators on small made-up rows, against brute force, libraries and round trips."""

import base64
import gzip
import hashlib
import itertools
import json
import os
import random
import re
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curveworks.llm import archives, fingerprints, host_rules, languages, mixing, pieces, shards, similar_sets, token_counts
from curveworks.llm.main_text import extract_main_text, main_text
from curveworks.session import scratch_path

WORDS = [a + b for a in "ka lo mi ru te so".split() for b in "n r l st mp".split()]
ODD = [None, "", " \n\t", "a", "!!! 12", "é 日本 🙂", "x " * 3000, "a b c d e", "a b c d e"]


def prose(seed, size):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(size))


def table(spark, texts, **more):
    """Documents 0, 1, ... with the texts, and more columns of the same value in every row."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns({k: F.lit(v) for k, v in more.items()})


def test_fingerprints_tell_likeness(spark):
    whole = prose(1, 800)
    half = whole[: len(whole) // 2] + prose(2, 400)
    rows = table(spark, [whole, whole, half, prose(3, 800), *ODD]).coalesce(1)
    prints = [r[0] for r in rows.orderBy("doc_id").select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert prints[0] == prints[1] and prints[4] == prints[5] and len({len(p) for p in prints}) == 1
    pairs = spark.createDataFrame([(0, prints[0], prints[1]), (1, prints[0], prints[2]), (2, prints[0], prints[3]),
                                   (3, prints[4], prints[5]), (4, prints[0], None)], "i int, a string, b string")
    same, part, other, empty, unknown = (r[1] for r in sorted(
        pairs.select("i", fingerprints.likeness(F.col("a"), F.col("b"))).collect()))
    assert same == empty == 1 and 0.15 < part < 0.55 and other < 0.15 and unknown is None


def test_anchors_are_found_wherever_a_passage_stands():
    passage = prose(5, 60)
    found = []
    for text in (passage, prose(6, 31) + passage):
        _, position, hashes = fingerprints.find_anchors([text])
        found.append({(int(p) - len(text) + len(passage), int(h)) for p, h in zip(position, hashes, strict=True)})
    assert found[0] <= found[1]


def test_anchors_match_a_plain_loop():
    text, full = prose(7, 60) + " é日🙂 " * 5, 1 << 64

    def mixed(h):
        h = (h ^ h >> 32) * int(fingerprints._MIX) % full
        return h ^ h >> 29

    def small(part):
        value = 1
        for i, c in enumerate(part):
            value = value + ord(c) if i == 0 else (value * int(fingerprints._FACTOR) + ord(c)) % full
        return mixed(value)

    k, s = fingerprints.K, fingerprints.S
    want = []
    for at in range(len(text) - k + 1):
        inner = [small(text[i : i + s]) for i in range(at, at + k - s + 1)]
        if min(inner) in (inner[0], inner[-1]):
            want.append(at)
    assert fingerprints.find_anchors([text])[1].tolist() == want


def test_passages_tell_moved_from_edited_text(spark):
    one, two, new = prose(11, 200), prose(12, 200), prose(13, 50)
    pairs = [(one + two, two + one), (one + new + two, one + new[::-1] + two), (one, one), (one, new), ("a b", "a b"),
             ("a b", "a c"), (None, one), (None, None), ("x " * 3000, "x " * 3000 + "y")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").coalesce(1)
    found = [[tuple(p) for p in r[1]] for r in rows.select(
        "i", fingerprints.passages(F.col("a"), F.col("b"))).orderBy("i").collect()]
    for (a, b), passages in zip(pairs, found, strict=True):
        assert all(a[s : s + n] == b[o : o + n] for s, o, n in passages)
    long = [[(o - s, n) for s, o, n in x if n > 500] for x in found]
    assert [d for d, _ in long[0]] == [len(two), -len(one)] and sum(n for _, n in long[0]) > 0.9 * len(one + two)
    assert [d for d, _ in long[1]] == [0, 0]
    assert found[2] == [(0, 0, len(one))] and found[4] == [(0, 0, 3)] and found[5] == found[6] == found[7] == []
    assert long[8][0][0] == 0 and long[8][0][1] > 5900


def test_packages_of_other_tools(spark, tmp_path):
    # A made-up package: two archives, gzipped and plain indexes with sort keys, headings, digests in base 32.
    def record(url, body):
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        block = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + body
        head = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Target-URI: {url}\r\n"
                f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http;msgtype=response\r\n"
                f"Content-Length: {len(block)}\r\n\r\n")
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        for name, index in (("one.warc.gz", "index.cdx.gz"), ("two.warc.gz", "more.cdxj")):
            records = [record(f"http://{name}/{i}", f"page {i} of {name}".encode()) for i in range(3)]
            lines, at = ['!meta 0 {"format": "cdxj"}'], 0
            for i, r in enumerate(records):
                lines.append(f'gz,warc)/{i} 20250101000000 ' + json.dumps(
                    {"offset": str(at), "length": str(len(r)), "filename": name}))
                at += len(r)
            data = "\n".join(lines).encode()
            package.writestr(f"archive/{name}", b"".join(records))
            package.writestr(f"indexes/{index}", gzip.compress(data) if index.endswith("gz") else data,
                             zipfile.ZIP_STORED if index.endswith("gz") else zipfile.ZIP_DEFLATED)
    rows = archives.read_packages(spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "path string")).collect()
    assert {(r["url"], r["payload"].decode()) for r in rows} == {
        (f"http://{n}/{i}", f"page {i} of {n}") for n in ("one.warc.gz", "two.warc.gz") for i in range(3)}
    assert all(r["payload_digest"] == hashlib.sha1(r["payload"]).hexdigest() and r["key"] is None
               and r["payload_bytes"] == len(r["payload"]) for r in rows)


def test_archives_round_trip(spark):
    long = "<p>" + "é" * 600
    html = [long, long, long, "short", "short", None, ""]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i} a", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    written = archives.write_packages(pages, scratch_path(spark, "packages"), "2025-01-01T00:00:00Z")
    rows = {r["key"]: r for r in archives.read_packages(written).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        0: ("revisit", 2), 1: ("revisit", 2), **{i: ("response", None) for i in range(2, 7)}}
    assert rows[2]["payload"] == long.encode() and rows[0]["payload"] is None and rows[0]["payload_bytes"] == len(long.encode())
    assert archives.read_packages(archives.write_packages(pages.limit(0), scratch_path(spark, "packages"), "")).count() == 0


def test_zip_directories(tmp_path):
    for name, count in (("few.zip", 3), ("zip64.zip", 66_000)):  # more than 65,535 members need the ZIP64 form
        with zipfile.ZipFile(tmp_path / name, "w") as file:
            file.comment = b"PK\5\6 within a comment"
            for i in range(count):
                file.writestr(f"m{i}", f"text {i}")
        with archives.open_input(str(tmp_path / name)) as file:
            members = archives.zip_members(file)
            assert len(members) == count and all(m.stored for m in members)
            assert file.read_at(members[-1].size, members[-1].start) == f"text {count - 1}".encode()


def test_languages_of_held_out_and_mixed_text(spark):
    tongues = {"aa": "kal lom mir tak", "bb": "zuv xiq wej vox"}
    made = {k: [" ".join(random.Random(i).choice(v.split()) + random.Random(i * 99 + j).choice(["", "a", "o"])
                         for j in range(60)) for i in range(30)] for k, v in tongues.items()}
    model = languages.fit([(t, k) for k, ts in made.items() for t in ts[:20]])
    rows = table(spark, [made["aa"][25], made["bb"][25], *ODD]).select("doc_id", languages.predict(
        spark, model, F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r["p"]["language"] for r in rows[:2]] == ["aa", "bb"]
    assert [r["p"]["language"] == "und" for r in rows[2:7]] == [True, True, True, False, True]
    mixed = model.label([made["aa"][26].split()[:30] + made["bb"][26].split()[:30]]).argmax(1)
    assert (mixed == [0] * 30 + [1] * 30).mean() > 0.9
    letterless = table(spark, ["½ ²", "① Ⅷ", "x²", "一"]).select("doc_id", languages.predict(spark, model, F.col("text")).alias("p"))
    assert [r["p"]["language"] == "und" for r in letterless.orderBy("doc_id").collect()] == [True, True, False, False]
    assert table(spark, ["x"]).select(languages.predict(spark, None, F.col("text"))["language"]).first()[0] == "und"


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label, strict=True))}


def test_similar_sets_match_brute_force(spark):
    chance, texts = random.Random(0), [*ODD, "A b C d e", "one two", "One TWO"]
    for seed, size in enumerate((8, 12, 30, 60, 200)):
        words = prose(seed, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(words)
            for _ in range(edits):
                copy[chance.randrange(len(copy))] = chance.choice(WORDS)
            texts.append(" ".join(copy))
    got = similar_sets.similar_documents(table(spark, texts, component_id="clash", n_shingles=1))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == brute_components(texts)
    assert similar_sets.similar_documents(table(spark, texts).limit(0)).count() == 0


def test_host_rules(spark):
    good, bad = prose(1, 60), "few words"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(40)] + [(100 + i, good if i < 4 else bad, "poor") for i in range(40)]
    rows += [(200, None, None), (201, "a b c d e f g h " * 4, "fine"), (202, "x $\nx $\n\n \n", "fine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("kept", F.lit(1))
    got = {r["doc_id"]: r for r in host_rules.judged(host_rules.measured(docs)).collect()}
    assert got[1]["kept"] and not got[0]["kept"] and not got[101]["base_failed"] and not got[101]["kept"]
    assert got[201]["n_repeat_words"] == 32 and got[202]["n_dup_lines"] == 1 and got[202]["n_symbols"] == 2
    assert got[200]["n_words"] == 0 and len(got) == len(rows)
    assert host_rules.judged(host_rules.measured(docs.limit(0))).count() == 0


def test_mixing_meets_targets(spark):
    texts = [prose(i, 50) + (" nasty" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i in range(300)], "doc_id long, domain string")
    rows = mixing.mixed(table(spark, [*texts, None, ""]), labels, {"good": 0.9, "toxic": 0.1}).toPandas()
    share = (rows.tokens * rows.rate * rows.shares.map(lambda s: s[1])).sum() / rows.tokens.sum()
    assert abs(share - 0.1) < 0.01 and (rows.rate >= 0).all() and len(rows) == 402
    even = mixing.mixed(table(spark, texts[:5]), labels.limit(0), {"good": 0.5, "toxic": 0.5}).toPandas()
    assert (even.rate == 1).all()


def test_long_clean_texts_are_not_toxic(spark):
    # made-up texts, toxic by one word
    texts = [prose(i, 50) + (" nasty" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i in range(400)], "doc_id long, domain string")
    clean = " ".join(map("".join, itertools.product("abcdefghijklmnopqr", repeat=4)))
    rows = mixing.mixed(table(spark, [*texts, clean, clean + " nasty"]), labels, {"good": 0.9, "toxic": 0.1}).collect()
    toxic = {r["doc_id"] for r in rows if r["shares"][1] > 0.5}
    assert toxic == {*range(0, 400, 4), 401}


def test_token_counts_use_the_cache(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "end <|endoftext|> here", "it's  two\n\n lines", " " * 1_000_000 + "x"]
    cache = scratch_path(spark, "token-counts")
    want = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
    for _ in range(2):
        got = token_counts.count_tokens(table(spark, texts, n_tokens="clash"), path, cache).orderBy("doc_id").collect()
        assert [r["n_tokens"] for r in got] == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})  # nothing is encoded twice


def test_pieces_match_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, prose(1, 300), "  two   spaces ", "<s> <0x41> \x00", "tabs\t\tand\r\n"]
    rows = table(spark, texts).withColumn("ids", pieces.encode_pieces(spark, path, F.col("text")))
    rows = rows.withColumn("back", pieces.decode_pieces(spark, path, F.col("ids"))).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r["ids"] for r in rows] == [library.encode(t or "") for t in texts]
    assert [r["back"] for r in rows] == [t or "" for t in texts]
    both = table(spark, texts).select("doc_id", pieces.encode_restorably(spark, path, F.col("text")).alias("coded"))
    coded = [r["coded"] for r in both.orderBy("doc_id").collect()]
    assert [c["piece_ids"] for c in coded] == [r["ids"] for r in rows] and all(c["restored"] for c in coded)


def test_encoded_corpus_tells_whether_texts_are_restored(spark):
    rows = corpus_pipeline.encode_text(spark, table(spark, ODD, lang="en", source="web"), "").collect()
    assert len(rows) == len(ODD) and all(r["restored"] for r in rows)


def test_families_grow_with_their_members(spark):
    # One original and copies that are similar to it but not to each other: the copies' edits lie apart.
    original = prose(7, 400).split()
    for size in (30, 60):
        texts = [" ".join(original)]
        for i in range(size):
            copy = list(original)
            for j in range(9):
                copy[(i * 13 + j * 43) % 400] = f"edit{i}x{j}"
            texts.append(" ".join(copy))
        sets = table(spark, texts)
        links = similar_sets.families(sets, 4)
        assert links.count() <= 4 * size  # not with the pairs
        rows = similar_sets.similar_documents(sets).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_components(texts)
        assert {r["component_id"] for r in rows} == {0}


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    chance, texts = random.Random(3), []
    for seed in range(6):
        words = prose(seed, 90).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[chance.randrange(90)] = chance.choice(WORDS)  # each differs little from the one before
    monkeypatch.setattr(similar_sets, "BLOCK", 2000)
    rows = similar_sets.similar_documents(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_components(texts)


def test_sketches_never_rule_out_similar_sets():
    import numpy as np

    chance = np.random.default_rng(1)
    base = chance.integers(0, 1 << 62, 9000).astype(np.uint64)
    for size in (3, 40, 511, 520, 1030, 9000):
        cut = size * 3 // 4 + (size * 3 % 4 > 0)  # three quarters at least
        sets = [base[:size], base[:cut], base[size - cut : size]]
        sizes = np.array([len(x) for x in sets])
        words = similar_sets.parity_words(np.repeat(np.arange(3), sizes), np.concatenate(sets), sizes)
        sketches = similar_sets.Sketches(sizes, words)
        assert sketches.may_be_similar(np.array([0, 0]), np.array([1, 2])).all()


def test_pipeline_stages_keep_rows_whole(spark):
    clash = {"lang": "en", "found": 1, "kept": False, "n_words": "x", "copies": 7, "row": 2, "component_id": 3}
    texts = [prose(i, 60) for i in range(30)] + ["few words", None, "½ ²"]
    docs = table(spark, texts, **clash).withColumn("source", F.lit(None).cast("string"))
    docs = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long")))
    folder = scratch_path(spark, "labels")
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        rows = out.collect()
        assert all(r["found"] == 1 and r["n_words"] == "x" and r["copies"] == 7 for r in rows), name
        ids = sorted(r["doc_id"] for r in rows if r["doc_id"] is not None)
        want = {"identify_language": [0, *range(31)], "apply_quality_rules": [0, *range(30)], "drop_near_duplicates": list(range(33))}
        assert name not in want or ids == want[name], name
        assert sum(r["doc_id"] is None for r in rows) == 2, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


@pytest.mark.parametrize("count", [1, 7, 24])
def test_shards_move_keys_only_into_the_new_one(spark, count):
    keys = spark.range(3000).select("id", shards.shard_of(F.col("id"), count).alias("shard"),
                                    shards.shard_of(F.col("id"), count + 1).alias("grown"))
    rows = shards.number_rows(keys, "shard", "id").toPandas()
    moved = rows[rows.shard != rows.grown]
    assert set(moved.grown) == {count} and abs(len(moved) - 3000 / (count + 1)) < 200
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_main_text(spark):
    # made-up pages
    body = "Some text, with commas, that is long enough to count as a paragraph of its own."
    page = f"""<html><head><title>t</title><script>"</p>"</script></head><body><header>site</header>
      <div class="sidebar"><p>{body}</p></div><ul><li><a href=x>one</a><li><a href=y>two</a></ul>
      <div id=post><h1>Title &amp; more</h1><p>{body}<p>Second  <b>bold</b>,<br>line<form>Name</form>
      <div class="comments"><p>{body}</div></div><footer>end</footer>"""
    want = f"Title & more\n\n{body}\n\nSecond bold, line"
    assert main_text(page) == want
    rows = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "plain words"), (4, "<p>" * 5000 + "x")], "i int, html string")
    assert [r[1] for r in sorted(rows.select("i", extract_main_text(F.col("html"))).collect())] == [want, "", "", "plain words", "x"]


def test_main_text_without_marked_comments_and_with_short_sections():
    # made-up pages
    body = "Some text, with commas, that is long enough to count as a paragraph of its own, and a little more."
    marked = "".join(f'<div class="{c}"><p>{body}</p></div>' for c in ("post-comments", "entry-footer", "article-share"))
    page = f'<article><div class="entry-header"><h1>Title</h1></div><div class="post-content"><p>{body}</p></div>{marked}</article>'
    assert main_text(page) == f"Title\n\n{body}"
    part = '<div class="part"><h2>{}</h2><p>{}</p></div>'
    page = part.format("One", f"{body}</p><p>{body}") + part.format("Two", "Short end.") + '<div class="part"><a href="x">More of this</a></div>'
    assert main_text(f"<body><div>{page}</div></body>") == f"One\n\n{body}\n\n{body}\n\nTwo\n\nShort end."


def test_main_text_within_forms_and_marked_wrappers():
    # made-up pages
    body = "Some text, with commas, that is long enough to count as a paragraph of its own, and a little more."
    inner = f"""<div class="sidebar"><p>{body}</p></div><div><h1>Title</h1><p>{body}</p><p>{body}</p></div>
      <div class="comments"><p>{body * 9}</p></div><select><option>one</select><button>Send</button>"""
    want = f"Title\n\n{body}\n\n{body}"
    for opening, closing in (("<form action=x>", "</form>"), ('<div class="container has-sidebar">', "</div>"),
                             ('<form><div class="container has-sidebar">', "</div></form>")):
        assert main_text(f"<body>{opening}{inner}{closing}</body>") == want
        assert main_text(f"<body><div><p>{body}</p></div>{opening}{inner}{closing}</body>").endswith(want)
    assert main_text(f"<body>{inner}</body>") == want
