"""Find near copies among documents: ProbMinHash signatures, bands, verification.

A text's shingles are its windows of five words, weighted by how often the text
has them. Each shingle sends arrivals at a rate equal to its weight to random
places of the signature, and the first to arrive at a place signs it. The chance
that two texts agree at a place is their probability Jaccard similarity, which is
the plain one where no text repeats a shingle. Arrivals later than the last place
to be signed can't matter, so a text is done after a few for each place.

Texts that agree in a whole band of places are candidates, and the plain Jaccard
similarity of their full sets of shingles decides. Before that, a bitmap of each
text rules out pairs: every shingle flips one bit, so two bitmaps differ in no more
bits than the sets differ in shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.llm.frames import read, staged
from matchframe.llm.groups import group_by_buckets, shared_buckets

WINDOW = 5
#: 32 bands of 8 places: two texts with similarity 0.8 share a band with chance 0.997.
BANDS, ROWS = 32, 8
#: 64-bit words of the bitmap in which each shingle flips a bit.
FLIP_WORDS = 8


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """A 64-bit hash for each word, computed when first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: str, known: WordHashes) -> np.ndarray:
    """A hash for each window of five words; a shorter text with a word is one window."""
    words = text.encode("utf-8", "replace").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(WINDOW, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = found * np.uint64(0x9E3779B97F4A7C15) + mix(hashes[k:k + len(found)])
    return mix(found)


def signature(items: np.ndarray, weights: np.ndarray, places: int) -> np.ndarray:
    """The item that signs each place first."""
    signed, when = np.zeros(places, np.uint64), np.full(places, np.inf)
    clock, first = np.zeros(len(items)), 0
    while len(items):
        steps = max(1, 3 * places // len(items))
        arrival = np.arange(first + 1, first + steps + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        draw = mix(items[:, None] ^ mix(arrival)[None])
        waits = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weights[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        place = (mix(draw) % np.uint64(places)).astype(np.int64).ravel()
        flat = times.ravel()
        early = np.flatnonzero(flat < when[place])
        early = early[np.argsort(-flat[early], kind="stable")]  # the earliest is written last and stays
        when[place[early]] = flat[early]
        signed[place[early]] = items[early // steps]
        clock, first = times[:, -1], first + steps
        going = clock < when.max()
        items, weights, clock = items[going], weights[going], clock[going]
    return signed


def bands(text: str | None, known: WordHashes) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of different shingles, a bucket for each band, none without a word, and the bitmap."""
    items, times = np.unique(shingles(text or "", known), return_counts=True)
    if not len(items):
        return 0, items.astype(np.int64), flips(items)
    signed = signature(items, 1 + np.log(times), BANDS * ROWS).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in signed.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return len(items), key.view(np.int64), flips(items)


def flips(items: np.ndarray) -> np.ndarray:
    """The bitmap of a set of shingles."""
    odd = np.bincount((items % np.uint64(64 * FLIP_WORDS)).astype(np.int64), minlength=64 * FLIP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def can_be_alike(x: Column, y: Column, similarity: float) -> Column:
    """Whether two sets, given as struct of size ``n`` and bitmap ``flips``, can be similar.
    Sets of n and m shingles with similarity s differ in (1 - s) / (1 + s) * (n + m)."""
    differing = reduce(add, [F.bit_count(x["flips"][i].bitwiseXOR(y["flips"][i])) for i in range(FLIP_WORDS)])
    return ((F.least(x["n"], y["n"]) >= similarity * F.greatest(x["n"], y["n"]))
            & (differing <= (1 - similarity) / (1 + similarity) * (x["n"] + y["n"]) + 1e-6))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        found = [bands(x.as_py(), known) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copy"), pa.array([n for n, _, _ in found], pa.int64()),
             pa.array([b for _, b, _ in found], pa.list_(pa.int64())), pa.array([f for _, _, f in found], pa.list_(pa.int64()))],
            ["id", "copy", "n", "bands", "flips"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            # 32 of the 64 bits: of n shingles, n in 4 billion match by chance.
            sets = [np.unique(shingles(x.as_py() or "", known).astype(np.uint32)).view(np.int32) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int32()))], ["id", "items"])


def near_copy_groups(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, group_id, kept`` for each document.

    ``group_id`` is the least id among the documents linked to it, directly or
    through others, and that document is kept. Equal texts count as one in the
    search. A text without words, or null, is alone in its group. Rows that repeat
    an id share its fate; other columns are ignored. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(texts.withColumn("copy", F.md5(F.col("text").cast("binary"))).mapInArrow(
        _signatures, "id long, copy string, n long, bands array<long>, flips array<long>"), "signatures")
    classes = staged(signed.filter("n > 0").groupBy("copy").agg(F.min("id").alias("first"), F.first("n").alias("n"),
                                                                F.first("bands").alias("bands"), F.first("flips").alias("flips")),
                     "different-texts")
    shared = shared_buckets(classes.select(F.explode("bands").alias("bucket"), F.col("first").alias("id")))
    wanted = shared.select("id").distinct()
    sets = staged(texts.join(wanted.hint("merge"), "id", "left_semi").mapInArrow(_sets, "id long, items array<int>")
                  .dropDuplicates(["id"]), "shingle-sets")

    def verify(pairs: DataFrame) -> DataFrame:
        sizes = classes.select(F.col("first").alias("id"), "n")
        alike = (pairs.join(sizes.withColumnsRenamed({"id": "a", "n": "n_a"}), "a")
                 .join(sizes.withColumnsRenamed({"id": "b", "n": "n_b"}), "b")
                 .filter(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")).select("a", "b"))
        both = F.size(F.array_intersect("items_a", "items_b"))
        return (alike.join(sets.withColumnsRenamed({"id": "a", "items": "items_a"}), "a")
                .join(sets.withColumnsRenamed({"id": "b", "items": "items_b"}), "b")
                .filter(both >= similarity * (F.size("items_a") + F.size("items_b") - both)))

    traits = classes.select(F.col("first").alias("id"), F.struct("n", "flips").alias("trait"))
    grouped = group_by_buckets(shared, verify, traits, lambda x, y: can_be_alike(x, y, similarity))
    first = classes.select("copy", "first").join(grouped, F.col("first") == F.col("id"), "left").select(
        "copy", F.coalesce("group", "first").alias("group"))
    return signed.select("id", F.when(F.col("n") > 0, F.col("copy")).alias("copy")).join(first, "copy", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("group", "id").alias("group_id"),
        F.coalesce(F.col("group") == F.col("id"), F.lit(True)).alias("kept"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(read(spark, root, "documents"))
