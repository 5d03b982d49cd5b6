"""Secrets that the patterns don't know. All keys and texts are made up for the tests."""

from __future__ import annotations

import random
import string

import numpy as np

from matchframe.llm import secret_scan

WORDS = "alder birch cedar elm hazel larch maple pine rowan spruce willow harbour window garden letter market".split()


def invented(pick: random.Random, letters: str, n: int) -> str:
    return "".join(pick.choice(letters) for _ in range(n))


def test_key_at_the_end_of_a_long_path(spark):
    pick = random.Random(4)
    key = lambda: invented(pick, string.ascii_uppercase + string.digits, 24)
    findings = [(secret_scan.window(f"x {key()} y", 2, 26), True) for _ in range(400)]
    for i in range(400):
        name = f"{pick.choice(WORDS)}/{pick.choice(WORDS)}-{i}/{pick.choice(WORDS)}"
        findings.append((secret_scan.window(f"x {name} y", 2, 2 + len(name)), False))
    path = "garden/letter-7/market/window/harbour/willow/maple/"
    rows = [(i, f"see {path}{key()} there") for i in range(20)] + [(i, f"see {path}{pick.choice(WORDS)} there") for i in range(20, 40)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(findings, "window string, secret boolean")).filter("size(spans) > 0").collect()
    ids = {r["doc_id"] for r in found}
    assert len(ids & set(range(20))) >= 18 and len(ids & set(range(20, 40))) <= 2, ids


def test_unknown_format_is_found_without_findings(spark):
    pick = random.Random(9)
    prose = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    known = [lambda: "AKIA" + invented(pick, string.ascii_uppercase + string.digits, 16), lambda: invented(pick, "0123456789abcdef", 32),
             lambda: "token=" + invented(pick, string.ascii_letters + string.digits, 20)]
    rows = [(i, f"{prose(9)} {known[i % 3]()} {prose(9)} {pick.randrange(9999)} {prose(3)}") for i in range(300)]
    rows += [(i, f"{prose(9)} zq_{invented(pick, string.ascii_letters + string.digits, 30)} {prose(9)}") for i in range(1000, 1040)]
    rows += [(i, f"{prose(9)} {pick.choice(WORDS)}-{i}-{pick.choice(WORDS)}/{pick.choice(WORDS)} {prose(9)}") for i in range(2000, 2040)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    learnt = {r["doc_id"] for r in found if any(s["k"] == 3 for s in r["spans"])}
    assert len(learnt & set(range(1000, 1040))) >= 36 and len(learnt & set(range(2000, 2040))) <= 4


def test_all_findings_train_the_network(spark, monkeypatch):
    """Findings are dealt into parts, none is left out, and a rare kind is in every part."""
    pick, seen = random.Random(5), spark.sparkContext.accumulator(0)
    key = lambda: invented(pick, string.ascii_uppercase + string.digits, 24)
    findings = [(secret_scan.window(f"x {key()} y", 2, 26), True) for _ in range(300)]
    names = [f"{pick.choice(WORDS)}-{i}-{pick.choice(WORDS)}" for i in range(11_700)]
    findings += [(secret_scan.window(f"x {name} y", 2, 2 + len(name)), False) for name in names]
    trained = secret_scan._trained

    def counted(*settings):
        train = trained(*settings)

        def count(part):
            kinds = part.column("secret").to_pylist()
            assert kinds.count(True) > 100
            seen.add(kinds.count(False))
            return train(part)
        return count

    monkeypatch.setattr(secret_scan, "_trained", counted)
    monkeypatch.setattr(secret_scan, "PART", 4000)
    network = secret_scan.train_network(spark.createDataFrame(findings, "window string, secret boolean"))
    passes = 100_000 // len(findings)
    assert seen.value % passes == 0 and 0.75 * 11_700 < seen.value / passes < 0.85 * 11_700
    new = [f"{pick.choice(WORDS)}-{i}-{pick.choice(WORDS)}" for i in range(200)]
    chance = network.probability([secret_scan.window(f"x {key()} y", 2, 26) for _ in range(200)]
                                 + [secret_scan.window(f"x {name} y", 2, 2 + len(name)) for name in new])
    found = chance >= network.threshold
    assert np.mean(found[:200]) > 0.9 and np.mean(found[200:]) < 0.05
