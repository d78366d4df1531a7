"""Filter audits, clusters and secret scans against brute force on made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curveworks.llm import centroids, filter_audit, secret_scan
from curveworks.session import scratch_path

BLANK = "[^\x20\x09-\x0D]+"


def failures(text):
    words = re.findall(BLANK, text)
    return {x for x, failed in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text)}.items() if failed}


def simulated(docs, labels):
    """Every order applied filter by filter to every part, as plain loops."""
    texts, failed = {}, {}
    for doc, text, _ in sorted(docs):
        failed[doc] = failures(text or "") | ({"E"} if (text or "") in texts else set())
        texts[text or ""] = doc
    rows, shares = {}, {}
    for part in {p or "" for *_, p in docs}:
        own = [d for d, _, p in docs if (p or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in failed[d]}
                failing = [d for d in own if name in failed[d]]
                redundant = len([d for d in failing if d not in left])
                left -= gone
                rows[part, "".join(order), step] = [
                    len(left), len(gone), redundant, len([d for d in own if failed[d] == {name}]),
                    len([d for d in gone if labels.get(d, (0, 0))[0] == 1]), len([d for d in gone if labels.get(d, (0, 0))[1] == 1])]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_filter_steps_match_every_order_applied(spark):
    chance = random.Random(1)
    texts = [None, "", " ", "a", "a", "A B #"]
    for _ in range(60):
        words = [chance.choice("ka lo MI ru te so na pe".split()) + str(chance.randrange(chance.choice((3, 90)))) for _ in range(chance.choice((20, 70)))]
        texts.append(" ".join(words) + chance.choice(("", " $", "\n|")))
    texts += chance.choices(texts, k=20)
    docs = [(i * 3, t, chance.choice(("x", "y", None, ""))) for i, t in enumerate(texts)]
    labels = {i * 3: (chance.choice((0, 1, None)), chance.choice((0, 1))) for i in range(0, len(texts), 2)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("part", F.lit("clash"))
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    counts = filter_audit.failed_sets(frame, marks, filter_audit.text_rules(F.col("text")), "E", F.col("source"))
    got = filter_audit.ordered_steps(filter_audit.removal_games(counts, "ABCDE"), "ABCDE").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == simulated(docs, labels) and len(got) == 3 * 600
    none = filter_audit.failed_sets(frame.limit(0), marks, filter_audit.text_rules(F.col("text")), "E", F.col("source"))
    assert filter_audit.removal_games(none, "ABCDE").count() == 0


def test_repeated_and_null_keys_spare_one_row_of_each_text(spark):
    frame = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    marks = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failed_sets(frame, marks, {}, "E", F.lit(None)).collect()
    assert {r["failed"]: (r["n"], r["good"], r["toxic"]) for r in counts} == {0: (2, 1, 1), 1: (2, 1, 1)}


def plain_clusters(vectors, chosen, rounds):
    def assign():
        return [min(range(len(chosen)), key=lambda c: (sum((a - b) ** 2 for a, b in zip(v, chosen[c], strict=True)), c)) for v in vectors]
    for _ in range(rounds):
        own = assign()
        for c in range(len(chosen)):
            if mine := [v for v, o in zip(vectors, own, strict=True) if o == c]:
                chosen[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return assign(), chosen


@pytest.mark.parametrize(("count", "spread"), [(1, 5), (8, 1), (8, 40), (30, 200)])
def test_clusters_match_plain_loops(spark, count, spread):
    chance = random.Random(count)
    vectors = [[chance.gauss(chance.choice((-1, 0, 1)) * spread, 1) / 64 for _ in range(4)] for _ in range(300)]
    vectors += vectors[:20] + [[0.0] * 4] * 5
    odd = [[0.0] * 3, None, [0.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    whole = centroids.whole_vectors(frame, 4).cache()
    ints = [[int(np.floor(1024 * x)) for x in v] for v in vectors]
    first = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:count]
    rows, final = centroids.clustered(whole, centroids.first_centroids(whole, count, 3), 6)
    want, chosen = plain_clusters(ints, [ints[i] for i in first], 6)
    got = {r["key"]: (r["cluster"], r["distance"]) for r in rows.collect()}
    assert final.tolist() == chosen
    assert got == {i: (c, sum((a - b) ** 2 for a, b in zip(ints[i], chosen[c], strict=True))) for i, c in enumerate(want)}


def test_clusters_of_few_and_huge_vectors(spark):
    frame = spark.createDataFrame([(None, [1e300, -1e300]), (2, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    whole = centroids.whole_vectors(frame, 2)
    rows, final = centroids.clustered(whole, centroids.first_centroids(whole, 8, 3), 3)
    assert sorted(r["distance"] for r in rows.collect()) == [0, 0, 0] and len(final) == 3
    none = whole.limit(0)
    assert centroids.clustered(none, centroids.first_centroids(none, 8, 3), 3)[0].count() == 0


# Made up for this test; none of these opens anything.
KEY, WORD = "AKIA" + "EXAMPLE0" * 2, "madeUp/secret=12"
TEXTS = [None, "", f"é PASSWORD = '{WORD}' {KEY}", f"token: short {KEY[:17]}", "0123456789abcdef" * 2, "secret=token: abcdefghijklm",
         f"api_key={'0a' * 10}", "Kſecret toKen:abcdefghijklmn", "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + "." + "c" * 12]


def plain_spans(text):
    found = []
    for place, (kind, pattern, group, least) in enumerate((
            ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))):
        for m in re.finditer(pattern, text or "", re.ASCII | (re.IGNORECASE if group else 0)):
            if len(m[group]) >= least:
                found.append((m.start(), place, m.end(), kind))
    return [(k, s, e) for s, _, e, k in sorted(found)]


def test_secrets_are_found_once_and_joined_to_all_versions(spark):
    ledger = scratch_path(spark, "secrets-ledger")
    rows = [(f"f{i}", v, t) for v in range(2) for i, t in enumerate(TEXTS)]  # the second version repeats the first
    versions = spark.createDataFrame(rows, "path string, version int, text string").withColumn("secrets", F.lit("clash"))
    got = secret_scan.find_secrets(versions, ledger, secret_scan.PLAIN_RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r["secrets"]] == plain_spans(r["text"]), r["text"]
    known = spark.read.parquet(ledger).count()
    assert known == len({t or "" for t in TEXTS})
    # A further version is the only content read; then a changed rule reads all, and its old findings no longer count.
    more = versions.union(spark.createDataFrame([("f0", 2, f"new {KEY}", "clash")], versions.schema))
    secret_scan.find_secrets(more, ledger, secret_scan.PLAIN_RULES).count()
    assert spark.read.parquet(ledger).count() == known + 1
    changed = (secret_scan.Rule("access", "AKIA[A-Z0-9]+", 21, version=2), *secret_scan.PLAIN_RULES[2:])
    last = secret_scan.find_secrets(more, ledger, changed).collect()
    assert {s["kind"] for r in last for s in r["secrets"]} == {"hex"}
    read = spark.read.parquet(ledger).select(F.explode("rules").alias("rule")).groupBy("rule").count().collect()
    assert {r["rule"]: r["count"] for r in read} == {"assign@1": known + 1, "access@1": known + 1, "hex@1": known + 1, "access@2": known + 1}
    assert secret_scan.find_secrets(versions.limit(0), scratch_path(spark, "secrets-ledger")).count() == 0


def test_secrets_of_stored_documents(spark):
    folder = scratch_path(spark, "documents")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    for r in secret_scan.document_secrets(spark, folder).collect():
        spans = plain_spans(TEXTS[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == x for x, *_ in spans) for k in ("assign", "access", "hex")]
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest() and r["spans"].startswith(joined)


def test_marked_secrets_come_on_top(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = secret_scan.find_secrets(frame, scratch_path(spark, "secrets-ledger")).orderBy("doc_id").collect()
    assert [s["kind"] for s in rows[-1]["secrets"]] == ["web_token"]
    for r in rows[:-1]:
        assert [tuple(s) for s in r["secrets"]] == plain_spans(r["text"])
