"""The corpus jobs over whole tables, every column against a plain computation of the same rule."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from matchframe.llm import (mixing, quality_ranker, quality_rules, secret_scan, sharding, vector_links, warc)
from matchframe.llm.frames import read

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return odd, {r.doc_id: r for r in read(spark, odd, "documents").collect()}


def test_quality_measures(spark, documents):
    root, docs = documents
    rows = quality_rules.apply_quality_rules(spark, root).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id].text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed), r.doc_id
        assert not (r.base_failed and r.kept)


def test_mix_of_sources(spark, documents):
    root, docs = documents
    size = {i: len(WORD.findall(d.text or "")) for i, d in docs.items()}
    total = Counter()
    for i, d in docs.items():
        total[d.source] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight, target, open_, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, set(order), sum(total.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        if not (over := {s for s in open_ if share[s] > 3 * total[s]}):
            break
        for s in over:
            target[s], left = 3 * total[s], left - 3 * total[s]
        open_ -= over
    target |= share
    taken = Counter()
    for r in mixing.mix_documents(spark, root).collect():
        source = docs[r.doc_id].source
        assert (r["size"], r.source_size) == (size[r.doc_id], total[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + max(size.values()) for s in order)


def test_shards(spark, documents):
    root, docs = documents
    shards = defaultdict(list)
    for r in sharding.shard_documents(spark, root).collect():
        data = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in shards.values()]
    assert set(shards) == set(range(40)) and max(sizes) <= 1.05 * min(sizes) + 1000
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in read(spark, odd, "pages").collect()}
    stored = {}
    for i in sorted(pages):
        if len(pages[i]) >= 1000:
            stored[pages[i]] = i
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, odd).collect()}
    assert got == {i: (len(x), hashlib.sha1(x).hexdigest(), *(("revisit", stored[x]) if stored.get(x, i) != i else ("response", None))) for i, x in pages.items()}


def test_secrets_by_pattern(spark, documents):
    root, docs = documents
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = 0
    for r in secret_scan.scan_documents(spark, root).collect():
        text = docs[r.doc_id].text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        written = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == x for _, k, _ in spans) for x in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest() and set(written) <= set(r.spans.split(","))
        found += len(spans)
    assert found


def test_held_out_quality(spark, documents):
    root, docs = documents
    labels = {r.doc_id: r.quality for r in read(spark, root, "labels").collect()}
    rows = quality_ranker.rank_documents(spark, root).collect()
    assert len(rows) == len(docs) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean(held) >= 0.9


def test_linked_vectors(spark, odd):
    rows = {r.vec_id: r for r in read(spark, odd, "embeddings").collect()}
    sound = {i: np.array(r.embedding, float) for i, r in rows.items() if r.label is not None and r.embedding and None not in r.embedding
             and np.isfinite(np.array(r.embedding, float)).all() and any(r.embedding)}
    links = {i: {j for j in sound if j != i and rows[j].label == rows[i].label
                 and sound[i] @ sound[j] / np.linalg.norm(sound[i]) / np.linalg.norm(sound[j]) >= 0.98} for i in sound}
    for r in vector_links.link_embeddings(spark, odd).collect():
        reached, todo = {r.vec_id}, [r.vec_id]
        while todo:
            todo += (new := links.get(todo.pop(), set()) - reached)
            reached |= new
        assert (r.n_links, r.component_id, r.kept) == (len(links.get(r.vec_id, ())), min(reached), min(reached) == r.vec_id)
