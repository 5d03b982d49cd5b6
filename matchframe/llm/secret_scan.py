"""Find secrets in texts: fixed patterns, and a small convolutional network.

The patterns report what is surely a secret. Every other string of letters and
digits that is long enough to be one is a candidate, and a convolutional network
over the characters of the candidate and of its surroundings decides. It is
trained on labelled findings, or on what the patterns find and on strings known
to be harmless. All of them count, however many: they are dealt into parts, each part
trains the network by itself, and the mean of the parts is where the next pass starts.
Its scores are calibrated on findings kept apart,
and its threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.llm.frames import read, staged

#: Kind, pattern, and the least length of the match or, for "assign", of its value.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24),
)
KINDS = tuple(kind for kind, _, _ in PATTERNS) + ("learnt",)
#: What follows a digit in a candidate, and what may stand before its first digit.
TAIL, HEAD = re.compile(r"[0-9][A-Za-z0-9+/_=-]*"), re.compile(r"[A-Za-z+/_=-]*$")
LEAST_CANDIDATE = 16
#: Ordinary words, numbers and addresses: never secrets.
WORD = re.compile(r"(?<!\S)[A-Za-z]{3,15}(?=[\s.,;:!?]|$)")
NUMBER = re.compile(r"(?<!\S)[0-9][0-9.,:/-]*(?!\S)")
ADDRESS = re.compile(r"https?://[A-Za-z0-9.-]+|[A-Za-z0-9.]{1,40}@[A-Za-z0-9.-]+")
#: The window that the network sees: characters before, of and after the candidate.
BEFORE, INSIDE, AFTER = 16, 32, 16
WINDOW = BEFORE + INSIDE + AFTER

#: Findings that one task trains on, and the least of the rarer kind among them: rare ones are dealt to several parts.
PART, RARE = 50_000, 1000

FOUND = "key {}, kinds array<int>, starts array<int>, ends array<int>, windows array<string>, harmless array<string>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the patterns find, sorted."""
    found = []
    for kind, (name, pattern, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[2] if name == "assign" else m[0]) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings with a letter and a digit, long enough to be a secret."""
    done = 0
    for m in TAIL.finditer(text):
        start = m.start()
        # Letters before the first digit belong to the string; step back in blocks.
        size = 64
        while (reach := HEAD.search(text, max(done, start - size), start).start()) == start - size > done:
            size *= 4
        start, done = reach, m.end()
        if m.end() - start >= LEAST_CANDIDATE and re.search("[A-Za-z]", text[start:m.end()]):
            yield start, m.end()


def uncovered(text: str, sure: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The candidates, without what the patterns (``sure``, sorted) have found already."""
    for start, end in candidates(text):
        for a, b in [(a, b) for a, b in sure if a < end and start < b] + [(end, end)]:
            part = text[start:a]
            if len(part) >= LEAST_CANDIDATE and re.search("[0-9]", part) and re.search("[A-Za-z]", part):
                yield start, a
            start = max(start, b)


def harmless(text: str, sure: list[tuple[int, int]]) -> list[str]:
    """Windows of a few strings of the text that are no secrets: a word, a number, an
    address, a match too short for its pattern, and names made of words and numbers."""
    free = lambda pattern: (m.span() for m in pattern.finditer(text) if not any(m.start() < b and a < m.end() for a, b in sure))
    words = list(islice(free(WORD), 6))
    spans = words[:1] + [x for p in (NUMBER, ADDRESS, PATTERNS[0][1], PATTERNS[1][1]) for x in islice(free(p), 1)]
    found = [window(text, *x) for x in spans]
    for i in range(0, len(words) - 2, 3):
        (start, end), (a, b), (c, d) = words[i:i + 3]
        name = f"{text[start:end]}{'-_/'[i % 2]}{len(text) % 10_000}{'/-_'[len(text) % 3]}{text[a:b]}-{text[c:d]}{end % 100}"
        found.append(window(text[max(0, start - BEFORE):start] + name + text[end:end + AFTER], min(start, BEFORE), min(start, BEFORE) + len(name)))
    return found


def window(text: str, start: int, end: int) -> str:
    """The characters the network sees, each part filled up with NUL to its width."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))


def windows_over(text: str, start: int, end: int) -> str:
    """Windows that together show the whole candidate, one after the other; neighbours overlap by half."""
    last = max(start, end - INSIDE)
    return "".join(window(text, s, min(end, s + INSIDE)) for s in [*range(start, last, INSIDE // 2), last])


def _codes(windows: list[str]) -> np.ndarray:
    """Characters as 0 (none), 1 to 95 (printable ASCII) or 96 (any other)."""
    raw = np.frombuffer("".join(windows).encode("utf-32-le", "replace"), dtype=np.uint32).reshape(-1, WINDOW)
    return np.where(raw == 0, 0, np.where((raw >= 32) & (raw < 127), raw - 31, 96)).astype(np.int64)


@dataclass
class SecretNetwork:
    """Character vectors, one convolution with rectified units, the largest value of
    each filter over the window, and a logistic output."""

    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    WIDTH = 5

    @classmethod
    def start(cls, rng: np.random.Generator, dims: int = 12, filters: int = 24) -> "SecretNetwork":
        normal = lambda *shape, by: rng.normal(0, by, shape)
        return cls(normal(97, dims, by=0.5), normal(cls.WIDTH * dims, filters, by=0.2), np.zeros(filters),
                   normal(filters, by=0.3), np.zeros(1))

    def _forward(self, codes: np.ndarray):
        seen = self.vectors[codes]
        spans = np.lib.stride_tricks.sliding_window_view(seen, self.WIDTH, axis=1).swapaxes(2, 3).reshape(
            len(codes), WINDOW - self.WIDTH + 1, -1)
        raised = spans @ self.filters + self.filter_bias
        best = raised.argmax(axis=1)
        top = np.maximum(np.take_along_axis(raised, best[:, None], 1)[:, 0], 0)
        return spans, best, top, top @ self.out + self.out_bias[0]

    def probability(self, windows: list[str]) -> np.ndarray:
        """Calibrated chance that each candidate is a secret."""
        parts = [self._forward(_codes(windows[i:i + 512]))[3] for i in range(0, len(windows), 512)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts) * self.scale + self.shift, -50, 50))) if parts else np.empty(0)

    def highest(self, shown: list[str]) -> np.ndarray:
        """The highest chance in any window of each candidate, as :func:`windows_over` gives them."""
        if not shown:
            return np.empty(0)
        first = np.cumsum([0] + [len(w) // WINDOW for w in shown[:-1]])
        return np.maximum.reduceat(self.probability([w[i:i + WINDOW] for w in shown for i in range(0, len(w), WINDOW)]), first)

    def params(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.filter_bias, self.out, self.out_bias]

    def with_params(self, flat: np.ndarray) -> "SecretNetwork":
        """This network with other parameters, given one after the other."""
        parts = np.split(np.asarray(flat, dtype=float), np.cumsum([p.size for p in self.params()])[:-1])
        return SecretNetwork(*[part.reshape(p.shape).copy() for part, p in zip(parts, self.params())])

    def learn(self, windows: list[str], secret: np.ndarray, rng: np.random.Generator, rounds: int = 12, rate: float = 0.01) -> None:
        """Adam on the logistic loss, in batches of 64. Both kinds weigh the same, however many there are of each."""
        codes = _codes(windows)
        weight = np.where(secret, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
        params = self.params()
        mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(rounds):
            order = rng.permutation(len(codes))
            for rows in (order[i:i + 64] for i in range(0, len(order), 64)):
                spans, best, top, raw = self._forward(codes[rows])
                error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - secret[rows]) * weight[rows] / len(rows)
                back = error[:, None] * self.out * (top > 0)
                at_best = np.take_along_axis(spans, best[:, :, None], 1)
                to_vectors = np.zeros_like(self.vectors)
                into = (back[:, :, None] * self.filters.T).reshape(-1, self.WIDTH, self.vectors.shape[1])
                places = best.reshape(-1, 1) + np.arange(self.WIDTH)
                np.add.at(to_vectors, codes[np.repeat(rows, best.shape[1])[:, None], places], into)
                slopes = [to_vectors, np.einsum("nf,nfd->df", back, at_best), back.sum(0), top.T @ error, error.sum(keepdims=True)]
                step += 1
                for p, g, m, v in zip(params, slopes, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def shown(windows: list[str], secret: np.ndarray, rng: np.random.Generator, once: bool = False) -> tuple[list[str], np.ndarray]:
    """The findings, half of them also without surroundings, and all also at the end of a
    longer harmless name, so that a secret is known there too. With ``once`` each finding is shown in one of these ways, chosen anew in each pass."""
    bare = ["\0" * BEFORE + w[BEFORE:-AFTER] + "\0" * AFTER for w in windows]
    plain = [bare[i][BEFORE:-AFTER].strip("\0") for i in np.flatnonzero(~secret)] or [""]

    def behind(i: int) -> str:
        name = plain[rng.integers(len(plain))][:rng.integers(4, INSIDE // 2)] + "/_-"[rng.integers(3)]
        return "\0" * BEFORE + (name + bare[i][BEFORE:-AFTER])[:INSIDE] + "\0" * AFTER

    order = rng.permutation(len(windows))
    whole, alone, last = np.split(order, [2 * len(order) // 5, 3 * len(order) // 5]) if once else (order, order[::2], order)
    return ([windows[i] for i in whole] + [bare[i] for i in alone] + [behind(i) for i in last],
            secret[np.concatenate([whole, alone, last])])


def _findings_of(part: pa.Table, turn: int = 0) -> tuple[list[str], np.ndarray, np.random.Generator]:
    """The findings of a part in a fixed order, and a generator that depends on the part and the pass alone."""
    part = part.sort_by([("window", "ascending"), ("secret", "ascending")])
    return (part.column("window").to_pylist(), np.array(part.column("secret").to_pylist(), dtype=bool),
            np.random.default_rng([part.column("part")[0].as_py(), turn]))


def _trained(network: SecretNetwork, rounds: int, turn: int, once: bool):
    def train(part: pa.Table) -> pa.Table:
        windows, secret, rng = _findings_of(part, turn)
        own = network.with_params(np.concatenate([p.ravel() for p in network.params()]))
        own.learn(*shown(windows, secret, rng, once), rng, rounds)
        flat = np.concatenate([p.ravel() for p in own.params()])
        return pa.table({"place": pa.array(range(len(flat)), pa.int32()), "value": flat})
    return train


def _scored(network: SecretNetwork):
    def score(part: pa.Table) -> pa.Table:
        windows, secret = shown(*_findings_of(part))
        raw = [network._forward(_codes(windows[i:i + 512]))[3] for i in range(0, len(windows), 512)]
        return pa.table({"raw": np.concatenate(raw), "secret": secret})
    return score


def train_network(findings: DataFrame, recall: float = 0.98, seed: int = 7) -> SecretNetwork | None:
    """A network trained on four fifths of the ``findings`` (``window``, ``secret``) and calibrated
    on the rest; None without at least ten different findings of both kinds."""
    order = F.xxhash64("window", F.lit(seed))
    findings = staged(findings.filter("window is not null and secret is not null").distinct().withColumn("order", order), "secret-findings")
    kinds = {r["secret"]: r for r in findings.groupBy("secret").agg(F.count("*").alias("n"), F.min("order").alias("first")).collect()}
    if min((kinds[k]["n"] if k in kinds else 0) for k in (True, False)) < 10:
        return None
    # The first of each kind is kept apart in any case, so that there is one to calibrate on.
    kept = (F.pmod("order", F.lit(5)) == 0) | F.col("order").isin([r["first"] for r in kinds.values()])
    total = sum(r["n"] for r in kinds.values())
    parts = ceil(total / PART)
    copies = F.when(F.col("secret"), min(parts, ceil(RARE * parts / kinds[True]["n"]))).otherwise(
        min(parts, ceil(RARE * parts / kinds[False]["n"])))
    place = F.pmod(F.xxhash64("order"), F.lit(parts))
    dealt = findings.filter(~kept).select("window", "secret", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), place.alias("place")).select(
        "window", "secret", F.pmod(F.col("place") + F.col("copy"), F.lit(parts)).alias("part"))
    network = SecretNetwork.start(np.random.default_rng(seed))
    # Few findings are shown more often: the network needs some hundred steps.
    rounds = max(3, min(12, 100_000 // total), 20_000 // total)
    for turn, own in enumerate([rounds] if parts == 1 else [1] * rounds):
        trained = dealt.groupBy("part").applyInArrow(_trained(network, own, turn, parts > 1), "place int, value double")
        # Decimals add up to the same mean in any order.
        mean = trained.groupBy("place").agg(F.avg(F.col("value").cast("decimal(28,14)")).cast("double").alias("value")).orderBy("place")
        network = network.with_params([r["value"] for r in mean.collect()])
    scores = staged(findings.filter(kept).select("window", "secret", place.alias("part")).groupBy("part").applyInArrow(
        _scored(network), "raw double, secret boolean"), "secret-scores")
    return calibrated(network, scores, recall)


def calibrated(network: SecretNetwork, scores: DataFrame, recall: float) -> SecretNetwork:
    """Fit scale and shift (Platt) to the ``scores`` (``raw``, ``secret``) of findings not learnt from,
    both kinds weighing the same, then take the highest threshold that finds the share ``recall`` of their secrets."""
    n, secrets = scores.agg(F.count("*"), F.count_if("secret")).first()
    model = LogisticRegression(regParam=1e-3, standardization=False, weightCol="weight").fit(scores.select(
        array_to_vector(F.array("raw")).alias("features"), F.col("secret").cast("double").alias("label"),
        F.when(F.col("secret"), 0.5 * n / secrets).otherwise(0.5 * n / (n - secrets)).alias("weight")))
    scale, shift = float(model.coefficients[0]), float(model.intercept)
    lowest = scores.filter("secret").agg(F.percentile("raw", F.lit(1 - recall))).first()[0]
    chance = 1 / (1 + np.exp(-np.clip(lowest * scale + shift, -50, 50)))
    return replace(network, scale=scale, shift=shift, threshold=float(min(0.5, chance)))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            kinds, starts, ends, windows, plain = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                found = pattern_spans(text)
                sure = [(s, e) for s, _, e in found]
                other = [(s, len(PATTERNS), e) for s, e in uncovered(text, sure)]
                found += other
                plain.append(harmless(text, sure))
                kinds.append([k for _, k, _ in found])
                starts.append([s for s, _, _ in found])
                ends.append([e for _, _, e in found])
                windows.append([windows_over(text, *_value(text, s, k, e)) for s, k, e in found])
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(kinds, ints), pa.array(starts, ints), pa.array(
                ends, ints), pa.array(windows, pa.list_(pa.string())), pa.array(plain, pa.list_(pa.string()))],
                ["key", "kinds", "starts", "ends", "windows", "harmless"])


def _value(text: str, start: int, kind: int, end: int) -> tuple[int, int]:
    """Of an assignment, where the value alone stands."""
    m = PATTERNS[0][1].match(text, start) if kind == 0 else None
    return m.span(2) if m else (start, end)


def _judge(network):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, windows = batch.column("kinds").to_pylist(), batch.column("windows").to_pylist()
            open_ = [w for k, own in zip(kinds, windows) for kind, w in zip(k, own) if kind == len(PATTERNS)]
            chance = iter(network.highest(open_) if network and open_ else [0.0] * len(open_))
            least = network.threshold if network else 1.0
            keep = [[kind < len(PATTERNS) or next(chance) >= least for kind in k] for k in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([[dict(s=s, k=k, e=e) for s, k, e, ok in zip(ss, ks, es, oks) if ok] for ss, ks, es, oks in zip(
                    batch.column("starts").to_pylist(), kinds, batch.column("ends").to_pylist(), keep)],
                    pa.list_(pa.struct([("s", pa.int32()), ("k", pa.int32()), ("e", pa.int32())])))], ["key", "spans"])
    return judge


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(s, k, e)``: start, place of the kind in
    ``KINDS``, and end, in code points, sorted.

    ``findings`` (``window`` as :func:`window` makes it, ``secret`` boolean) trains
    the network. Without them it learns from the documents: what the patterns find
    are secrets, ordinary words, numbers, addresses and names not. Null texts count as empty; repeated rows stay.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = staged(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(_search, FOUND.format(kind)),
                   "secret-candidates")
    if findings is None:
        seen = found.select(F.explode(F.arrays_zip("kinds", "windows")).alias("f")).filter(F.col("f.kinds") < len(PATTERNS)).select(
            F.substring("f.windows", 1, WINDOW).alias("window"), F.lit(True).alias("secret")).union(
            found.select(F.explode("harmless"), F.lit(False)))
    else:
        seen = findings.select("window", "secret")
    network = train_network(seen)
    judged = found.mapInArrow(_judge(network), f"key {kind}, spans array<struct<s:int,k:int,e:int>>")
    return judged.select(F.col("key").alias("doc_id"), F.array_sort("spans").alias("spans"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by pattern, and all spans as text."""
    found = scan_secrets(read(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["k"]), x["s"].cast("string"), x["e"].cast("string"))), ",")
    base = F.filter("spans", lambda x: x["k"] < len(PATTERNS))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["k"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
