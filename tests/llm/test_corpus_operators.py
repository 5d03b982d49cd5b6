"""The corpus operators on small invented rows, against brute force and round trips.

All texts, keys and pages below are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.llm import (mixing, near_copies, piece_transducer, quality_ranker, quality_rules, secret_scan,
                            sharding, vector_links, warc)

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash beech".split()
DOCS = "doc_id long, text string, source string, shard string, key long"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and very long texts, copies, a repeated row, and columns with clashing names."""
    base = prose(1, 60)
    rows = [(1, None, None), (2, "", "b"), (3, " \n\t", "b"), (4, base, "a"), (5, base, "a"), (6, base.replace(" ", " x ", 1), None),
            (7, prose(2, 30_000), "a"), (8, "one", "c"), (9, prose(3, 50), "b"), (9, prose(3, 50), "b")]
    return spark.createDataFrame([(i, t, s, "x", 0) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def repeated_words(text: str) -> int:
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_ledger(spark, odd_docs, no_docs):
    texts = ["a b c d e f a b c d e g", "a a a a a a a", "a b c d e", "x\nx\n\ny", "**# | A"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in quality_rules.quality_ledger(docs).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["n_repeat_words"] == repeated_words(text), text
        assert rows[i]["word_chars"] == len("".join(text.split()))
    assert rows[3]["n_dup_lines"] == 1 and rows[4]["n_symbols"] == 4
    ledger = quality_rules.quality_ledger(odd_docs)
    assert ledger.count() == 10 and ledger.filter("n_words is null or failure_bits is null").isEmpty()
    assert quality_rules.quality_ledger(no_docs).isEmpty()
    few = quality_rules.ablation(ledger, quality_rules.BASE).filter("rule = 'few_words'").first()
    assert (few["failed"], few["alone"]) == (4, 4)


def test_mixing(spark, odd_docs, no_docs):
    assert mixing.weighted_targets([100, 10], [1, 1], 3) == [80, 30]
    quota = mixing.deal([10, 3, 7], 4, np.random.default_rng(1))
    assert quota.sum(1).tolist() == [10, 3, 7] and quota.sum(0).tolist() == [5, 5, 5, 5]
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 7), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).cache()
    for r in plan.groupBy("source").agg(F.max("mix_target").alias("t"), F.sum(F.col("mix_size") * F.size("mix_shards")).alias("n")).collect():
        assert abs(r["n"] - r["t"]) <= 30
    assert mixing.mixed_rows(plan).count() == plan.select(F.sum(F.size("mix_shards"))).first()[0]
    assert plan.exceptAll(mixing.plan_mix(docs.repartition(5))).isEmpty()
    assert mixing.plan_mix(odd_docs).count() == 10 and mixing.plan_mix(no_docs).isEmpty()


def test_sharding(spark, odd_docs, no_docs):
    assert sharding.largest_differencing([8, 7, 6, 5, 4], 2).count(0) in (2, 3)
    docs = spark.createDataFrame([(i, prose(i % 400, 30)) for i in range(900)], "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean() and len(sizes) == 8
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.shard_by_bytes(odd_docs).count() == 10 and sharding.shard_by_bytes(no_docs).isEmpty()


def test_quality_ranker(spark, odd_docs, no_docs):
    good = [(i, prose(i, 40), 1) for i in range(150)]
    bad = [(i, prose(i, 40).upper().replace(" ", "!! "), 0) for i in range(150, 200)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    rows = quality_ranker.score_quality(docs, docs.select("doc_id", "quality")).join(docs.select("doc_id", "quality"), "doc_id")
    held = rows.filter("held_out").collect()
    assert held and all(r["predicted"] == r["quality"] for r in held)
    no_labels = docs.select("doc_id", "quality").limit(0)
    assert quality_ranker.score_quality(odd_docs, no_labels).filter("score between 0 and 1").count() == 10
    assert quality_ranker.score_quality(no_docs, no_labels).isEmpty()


def test_quality_border_counts_all_labels(spark):
    """Of 24,000 learnt documents as many are turned away as are labelled bad."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "repeat('x', int(id % 150) + 1) || repeat(' y', int(id / 150)) AS text",
                                          "int(id % 150 + pmod(xxhash64(id), 60) > 60) AS quality").cache()
    learnt = quality_ranker.score_quality(docs, docs.select("doc_id", "quality")).filter("not held_out").join(docs, "doc_id")
    bad, turned_away = learnt.selectExpr("sum(1 - quality)", "sum(1 - predicted)").first()
    assert bad > 5000 and abs(turned_away - bad) <= 2


def test_warc_round_trip(spark, tmp_path):
    same = "<p>" + "x" * 1200
    pages = spark.createDataFrame([(1, "u", same), (2, None, same), (3, "a\nb", "short"), (4, "u", "short"), (5, "u", None)],
                                  "page_id long, url string, html string")
    warc.write_warc(pages, f"{tmp_path}/w")
    rows = {int(r["record_id"]): r for r in warc.read_warc(spark, f"{tmp_path}/w").collect()}
    assert {i: r["kind"] for i, r in rows.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert rows[1]["refers_to"] == "2" and rows[1]["payload_bytes"] == len(same) and bytes(rows[2]["payload"]) == same.encode()
    assert rows[5]["payload_digest"] == hashlib.sha1(b"").hexdigest()
    warc.write_warc(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_warc(spark, f"{tmp_path}/none").isEmpty()


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_skips_damage(packed):
    def record(i: int) -> bytes:
        plain = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" % i
        return gzip.compress(plain) if packed else plain
    good = [record(i) for i in range(4)]
    broken = good[1][:-6]  # cut short on purpose
    found = list(warc.salvage(good[0] + broken + good[2] + good[3][:30]))
    assert [f[2]["warc-record-id"][10] for f in found if f[2]] == ["0", "2"]
    gaps = [(f[0], f[1]) for f in found if f[2] is None]
    assert gaps == [(len(good[0]), len(broken)), (len(good[0] + broken + good[2]), 30)]


def test_transducer_matches_the_library(spark, odd_docs, no_docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    coder = piece_transducer.load_transducer()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["", " ", "  two  blanks ", "a,b;c 12,5!!\n\tx", "漢字 \U00013000", "aaaaaaaaaaaaa", prose(5, 200), "l'été “naïve” …\"x"]:
        assert coder.encode(text).tolist() == library.encode(text), text
        assert coder.decode(coder.encode(text).tolist()) == text
    rows = piece_transducer.encode_texts(odd_docs, coder)
    assert rows.count() == 10 and rows.filter("not round_trip").isEmpty() and rows.filter("token_ids is null").count() == 1
    assert piece_transducer.encode_texts(no_docs, coder).isEmpty()


def test_unigram_path_is_cheapest():
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -3.5, "aba": -9.0, "▁": -1.0}
    coder = piece_transducer.PieceTransducer({p: (i, s) for i, (p, s) in enumerate(scores.items())}, [], unknown=99, merges=False)

    def cheapest(text: str) -> float:
        return 0.0 if not text else min(-scores[p] + cheapest(text[len(p):]) for p in scores if text.startswith(p))

    by_id = list(scores.values())
    for text in map("".join, itertools.product("ab", repeat=5)):
        assert -sum(by_id[i] for i in coder.shortest_path(text)) == pytest.approx(cheapest(text))


def test_near_copies(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r["group_id"] for r in near_copies.near_copy_groups(odd_docs).collect()}
    assert rows == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9}
    assert near_copies.near_copy_groups(no_docs).isEmpty()


def test_near_copy_families_match_brute_force(spark):
    """Many texts around the limit of similarity that share most of their buckets."""
    pick, base = random.Random(11), prose(12, 200).split()
    texts = [" ".join("new" + str(pick.random()) if pick.random() < rate else w for w in base)
             for rate in (0.01, 0.02, 0.03) for _ in range(25)]
    known = near_copies.WordHashes()
    sets = [set(near_copies.shingles(t, known).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["group_id"] for r in near_copies.near_copy_groups(docs).collect()}
    assert 1 < len(set(group)) < len(texts) and found == dict(enumerate(group))


def test_bitmap_rules_out_no_similar_pair(spark):
    rng = np.random.default_rng(3)
    pool = near_copies.mix(np.arange(4000, dtype=np.uint64))
    rows, alike = [], []
    for n, changed in itertools.product((1, 5, 90, 1500), (0, 0.05, 0.1, 0.12, 0.3)):
        a = rng.choice(pool, n, replace=False)
        b = np.concatenate([a[int(changed * n):], rng.choice(np.setdiff1d(pool, a), int(changed * n), replace=False)])
        rows.append(tuple((n, near_copies.flips(x).tolist()) for x in (a, b)))
        alike.append(len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)))
    trait = "struct<n: long, flips: array<long>>"
    kept = [r[0] for r in spark.createDataFrame(rows, f"x {trait}, y {trait}").coalesce(1).select(
        near_copies.can_be_alike(F.col("x"), F.col("y"), 0.8)).collect()]
    assert all(k for k, same in zip(kept, alike) if same) and not all(kept)


def test_signature_estimates_similarity():
    a, b = (near_copies.mix(np.arange(i, i + 100, dtype=np.uint64)) for i in (0, 20))
    same = near_copies.signature(a, np.ones(100), 4096) == near_copies.signature(b, np.ones(100), 4096)
    assert same.mean() == pytest.approx(80 / 120, abs=0.04)


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(scale=0.03, size=(20, 16)), base[:5]])
    rows = [(i, v.tolist(), i % 20 % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, rows[0][1], None), (104, [1.0, None], 1)]
    got = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"), pivots=64, block=4).collect()}
    unit = vector_links.unit(vectors)
    near = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows[:65]])[:, None] == np.array([r[2] for r in rows[:65]])[None])
    assert [got[i]["n_links"] for i in range(65)] == (near.sum(1) - 1).tolist()
    assert all(got[i]["component_id"] == np.flatnonzero(near[i]).min() for i in range(40))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(100, 105))


def test_secret_scan(spark, odd_docs, no_docs):
    digits = random.Random(1)
    key = lambda n: "".join(digits.choice("0123456789abcdef") for _ in range(n))  # invented keys
    text = f'Password: "abc-123" token=ab AKIA{"Q7" * 8} é {key(30)}'
    assert [k for _, k, _ in secret_scan.pattern_spans(text)] == [0, 1, 2]
    secrets = [secret_scan.window(f"x {key(24).upper()} y", 2, 26) for _ in range(60)]
    plain = [secret_scan.window(f"x order-{i:04d}-of-{i * 7:06d} y", 2, 24) for i in range(60)]
    findings = spark.createDataFrame([(w, True) for w in secrets] + [(w, False) for w in plain], "window string, secret boolean")
    docs = spark.createDataFrame([(1, f"see {key(24).upper()} there"), (2, "see order-0812-of-004242 there"), (3, text)], "doc_id long, text string")
    rows = {r["doc_id"]: [s["k"] for s in r["spans"]] for r in secret_scan.scan_secrets(docs, findings).collect()}
    assert rows == {1: [3], 2: [], 3: [0, 1, 2]}
    assert secret_scan.scan_secrets(odd_docs).count() == 10 and secret_scan.scan_secrets(no_docs).isEmpty()


def test_archives_of_crawlers(spark, tmp_path):
    """Digests in base32, and many records in one gzip member, one of them cut short on purpose."""
    def record(i: int, body: bytes, digest: str) -> bytes:
        return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
                % (i, digest.encode(), len(body), body))
    base32 = lambda body: base64.b32encode(hashlib.sha1(body).digest()).decode()
    good = [record(i, b"page %d" % i, base32(b"page %d" % i)) for i in range(5)]
    found = list(warc.salvage(gzip.compress(good[0] + good[1]) + gzip.compress(good[2] + good[3][:-9] + good[4]) + record(6, b"x", base32(b"y"))))
    assert [(h or {}).get("warc-record-id", problem is not None) for _, _, h, _, problem in found] == [
        "<urn:page:0>", "<urn:page:1>", "<urn:page:2>", True, "<urn:page:4>", True]
    pages = spark.createDataFrame([(i, "u", "z" * 9000) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    warc.write_warc(pages, f"{tmp_path}/w", bytes_per_file=95_000)
    files = warc.read_warc(spark, f"{tmp_path}/w").groupBy("file").count().collect()
    assert len(files) >= 4 and sum(r["count"] for r in files) == 40
