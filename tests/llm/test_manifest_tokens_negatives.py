"""The Merkle manifest, token files and hard negatives against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchframe.llm import hard_negatives, merkle_manifest, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, place long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and long texts, an id three times, ids far apart and below zero, clashing column names."""
    pick = random.Random(5)
    texts = {-70: None, -1: "", 0: " \n\t ", 1: "<|endoftext|> it's é́ ǅ", 2 ** 40: "a" * 3000, 7: "x\x1cy z w"}
    rows = [(i, t, "de", None, None) for i, t in texts.items()] + [(9, "same", "de", "s", 4)] * 2 + [(9, "other", "de", "s", 5)]
    rows += [(i, " ".join(pick.choice(["Uno", "dos,", "tres"]) for _ in range(i % 50)), pick.choice([None, "", "en"]), "s", i) for i in range(100, 1500)]
    return spark.createDataFrame([(*r, "x", 0) for r in rows], DOCS).repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and, for each node, the digests beside its way up."""
    beside, level = [""] * len(nodes), 0
    while len(nodes) > 1:
        beside = [b + (nodes[(i >> level) ^ 1] if (i >> level) ^ 1 < len(nodes) else "") for i, b in enumerate(beside)]
        nodes, level = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], level + 1
    return nodes[0], beside


def test_manifest_equals_a_tree_built_in_order(spark, odd_docs):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves: dict = {}
    for r in odd_docs.collect():
        leaves.setdefault(r.lang, []).append((r.doc_id, sha("".join(written(r[f]) for f in merkle_manifest.FIELDS)), r.n_chars))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf for _, leaf, _ in sorted(leaves[lang], key=lambda x: x[:2])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    expected = sorted((i, leaf, trees[lang][0], root, sha(own + up), n is None or i % 3 > 0) for lang, up in zip(langs, above)
                      for (i, leaf, n), own in zip(sorted(leaves[lang], key=lambda x: x[:2]), trees[lang][1]))
    copy = odd_docs.withColumn("held", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    got = merkle_manifest.verify_copy(copy, {"n_chars": "held"}).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == expected
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_of_one_row_and_of_none(spark, odd_docs):
    one = merkle_manifest.verify_copy(odd_docs.filter("doc_id = 0"), {}).collect()
    assert [(r.leaf == r.root, r.proof_sha256, r.verified) for r in one] == [(True, sha(""), True)]
    assert merkle_manifest.verify_copy(odd_docs.limit(0), {}).isEmpty()


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(odd_docs, f"{tmp_path}/t", path, end_id=2, block_tokens=1000)
    got = token_files.read_tokens(spark, f"{tmp_path}/t").collect()
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in sorted((r.doc_id, r.text or "") for r in odd_docs.collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, r.n_tokens, r.ids_crc32, r.token_ids) for r in got), key=lambda r: r[:2]) == expected
    token_files.write_tokens(odd_docs.limit(0), f"{tmp_path}/none", path, end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").isEmpty()


def test_any_token_of_a_block_is_found_by_its_place():
    tokens = np.random.default_rng(3).choice(np.array([0, 255, 256, 65_535, 65_536, 2 ** 32 - 1, 77], np.uint32), 5000)
    block = token_files.TokenBlock(b"before" + token_files.pack_block(np.array([4, 9]), np.array([0, 4000, 5000]), tokens), 6)
    places = np.random.default_rng(4).permutation(5000)[:700]
    assert (block.at(places) == tokens[places]).all() and (block.document(1) == tokens[4000:]).all() and (block.document(0) == tokens[:4000]).all()
    split = token_files.TokenBlock(token_files.pack_block(np.arange(3), np.array([0, 77, 1331, 5000]), tokens))
    assert all((split.document(i) == tokens[a:b]).all() for i, (a, b) in enumerate([(0, 77), (77, 1331), (1331, 5000)]))
    empty = token_files.TokenBlock(token_files.pack_block(np.array([1]), np.array([0, 0]), tokens[:0]))
    assert len(empty.document(0)) == 0


def brute_negatives(rows: list) -> list[tuple]:
    found = []
    for anchor in (r for r in rows if r[0] % 10 == 0):
        score = lambda r: sum(int(np.floor(256 * a)) * int(np.floor(256 * b)) for a, b in zip(anchor[1], r[1]))
        ranked = sorted((r for r in rows if len(r[1]) == len(anchor[1])), key=lambda r: (-score(r), r[0]))
        for p in [r for r in ranked if r[2] == anchor[2] and r[0] != anchor[0]][:5]:
            near = [r for r in ranked if r[2] != anchor[2] and 50 * score(p) <= 100 * score(r) <= 95 * score(p)][:3]
            found += [(anchor[0], p[0], i + 1, r[0], score(p), score(r)) for i, r in enumerate(near)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "PAGE", 3)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 6))
    # Clusters, a third of all rows equal, very few rows of one label, and shorter vectors.
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.3, 6)).tolist() if i % 3 else [0.5] * 6, i % 4) for i in range(400)]
    rows += [(1000, [0.1] * 6, 99), (1010, [0.4] * 6, 99)] + [(2000 + i, rng.normal(size=3).tolist(), i % 2) for i in range(30)]
    odd = [(3000, None, 1), (3010, [None] * 6, 1), (3020, [float("nan")] * 6, 1), (3030, [0.5] * 6, None), (3040, [], 1)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], "vec_id long, embedding array<double>, label int, block string, key string")
    got = hard_negatives.mine_hard_negatives(frame.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_far_blocks_are_not_read():
    """The bounds of a block hold for its rows, and a block far from the anchor stays out."""
    rng = np.random.default_rng(1)
    anchor, near, far = np.ones((1, 4)), rng.integers(5, 9, (50, 4)), rng.integers(-9, -5, (50, 4))
    for rows in (near, far):
        least, most = hard_negatives.score_bounds(anchor, rows.min(0, keepdims=True), rows.max(0, keepdims=True))
        assert (least <= anchor @ rows.T).all() and (anchor @ rows.T <= most).all()
    assert hard_negatives.score_bounds(anchor, far.min(0, keepdims=True), far.max(0, keepdims=True))[1] < (anchor @ near.T).min()


def test_curve_visits_neighbouring_cells():
    """On the curve of a small grid, each cell lies beside the one before."""
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    order = sorted(range(len(cells)), key=lambda i: hard_negatives.hilbert_keys(cells)[i].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()
