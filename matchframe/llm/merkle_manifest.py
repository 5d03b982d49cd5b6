"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Each row is a leaf. The leaves of a branch (all rows with one value, say a
language) stand in order of their ids, and pairs of digests are hashed into the
next level until one is left; the branches' own digests are joined the same way.

Nothing is sorted to find a leaf's place. Each branch keeps a compressed bitmap of
its ids: 64-bit words, only those with a bit set, each with the number of rows in
the words before it. An id's place is that number and the bits below its own. Places
fall into arrays of 256 slots, and a task turns an array into eight levels at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from matchframe.llm.frames import staged
from matchframe.operators.rows import with_positions
from matchframe.operators.scans import prefix_sum

#: An array holds two to this power slots.
LEVELS = 8
#: A branch's bitmap words are counted in blocks of two to this power.
WORD_BLOCK = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or "-" for a null."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
               for f in fields]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def next_level(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]


def top(nodes: list[str], levels: int) -> str:
    """What an array of slots comes to after so many levels."""
    for _ in range(levels):
        nodes = next_level(nodes)
    return nodes[0]


def proofs(nodes: list[str], levels: int, above: str) -> list[str]:
    """For each slot the steps up to the root: ">" and the digest that follows its own,
    "<" and the one before it, or "=" where it is alone; ``above`` are the steps from the array on."""
    steps = [""] * len(nodes)
    for level in range(levels):
        for i in range(len(steps)):
            at = i >> level
            beside = at ^ 1
            steps[i] += "=" if beside >= len(nodes) else ("<" if at & 1 else ">") + nodes[beside]
        nodes = next_level(nodes)
    return [s + above for s in steps]


def climb(leaf: str, proof: str) -> str:
    """The root that ``leaf`` leads to by the steps of ``proof``."""
    for side, beside in re.findall("([<>=])([0-9a-f]*)", proof):
        leaf = digest(beside + leaf if side == "<" else leaf + beside)
    return leaf


@F.pandas_udf(T.StringType())
def _top(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for nodes, levels in parts:
        yield pd.Series([top(list(n), k) for n, k in zip(nodes, levels)], dtype=object)


def _with_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays with the proofs of their slots, a few at a time: proofs are longer than what they prove."""
    for whole in batches:
        for start in range(0, whole.num_rows, 16):
            batch = whole.slice(start, 16)
            found = [proofs([s["digest"] for s in slots], levels, above) for slots, levels, above in zip(
                *[batch.column(c).to_pylist() for c in ("slots", "levels", "above")])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))], [*batch.schema.names, "proofs"])


@F.pandas_udf(T.StringType())
def folded(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The root that each leaf leads to by its proof."""
    for leaf, proof in parts:
        yield pd.Series([climb(*x) for x in zip(leaf, proof)], dtype=object)


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``branch, id, digest`` and others) with ``place``, from 0 in each branch,
    and ``size``, the leaves of the branch. Rows that repeat an id follow each other by
    digest; only they, and those that share a word of the bitmap with them, are sorted."""
    own = F.col("id").bitwiseAND(63).cast("int")
    bit, from_own = [F.call_function("shiftleft", F.lit(x).cast("long"), own) for x in (1, -1)]
    keyed = leaves.withColumn("word", F.shiftright("id", 6))
    words = staged(keyed.groupBy("branch", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows")), "id-bitmaps")
    sizes = words.groupBy("branch").agg(F.sum("rows").alias("size"))
    directory = prefix_sum(words, ["branch"], "word", "rows", "before", WORD_BLOCK)
    found = keyed.join(directory, ["branch", "word"]).join(sizes, "branch")
    single = F.col("rows") == F.bit_count("bits")
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(from_own)))
    by_id = Window.partitionBy("branch", "word").orderBy("id", "digest")
    columns = [*leaves.columns, "size"]
    return found.filter(single).select(*columns, (F.col("before") + below).alias("place")).unionByName(
        found.filter(~single).select(*columns, (F.col("before") + F.row_number().over(by_id) - 1).alias("place")))


def _arrays(nodes: DataFrame) -> list[DataFrame]:
    """The arrays of each step from ``nodes`` (``branch, place, size, digest, item``) up to
    one digest for each branch. ``item`` says what stands in the slot: for the later
    steps, the array below."""
    steps = []
    while True:
        arrays = staged(nodes.groupBy("branch", F.shiftright("place", LEVELS).alias("part")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("place").bitwiseAND((1 << LEVELS) - 1).alias("slot"), "digest", "item"))).alias("slots"),
            F.first("size").alias("size"))
            # A lone node is its branch's digest; others take as many levels as halving their number takes.
            .withColumn("levels", F.when(F.col("size") < 2, 0).otherwise(F.least(F.length(F.bin(F.col("size") - 1)), F.lit(LEVELS)))), "slots")
        tops = staged(arrays.select("branch", "part", F.shiftrightunsigned(F.col("size") + ((1 << LEVELS) - 1), LEVELS).alias("size"),
                                    _top("slots.digest", "levels").alias("digest")), "slot-digests")
        steps.append(arrays)
        nodes = tops.select("branch", F.col("part").alias("place"), "size", "digest", F.struct("branch", "part").alias("item"))
        if nodes.filter("size > 1").isEmpty():
            return [*steps, nodes]


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``branch`` string, null allowed, ``id`` long, ``digest`` and others) with
    ``subroot``, the digest of the branch, ``root``, that of all, and ``proof``, the steps
    from the leaf to the root. Branches stand in order of their bytes, null first."""
    others = [c for c in leaves.columns if c != "digest"]
    # A mark in front keeps a null apart from every text, and first.
    marked = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("branch")), F.lit("-")).alias("branch"), "id", "digest",
                           F.struct(*others).alias("item"))
    *steps, subroots = _arrays(placed(marked).drop("id"))
    ordered = with_positions(subroots.drop("place", "size"), ["branch"], "place")
    number = ordered.agg(F.count("*").alias("size"))
    *upper, root = _arrays(ordered.join(number).select(F.lit("").alias("branch"), (F.col("place") - 1).alias("place"), "size", "digest", "item"))
    known = root.select("item.*", F.lit("").alias("above"), F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"))

    def opened(arrays: DataFrame, subroot: Column) -> DataFrame:
        """The slots of ``arrays`` with their proofs, from what is known of the arrays."""
        rows = arrays.join(known, ["branch", "part"]).select("slots", "levels", "above", "root", "subroot")
        rows = rows.mapInArrow(_with_proofs, T.StructType([*rows.schema, T.StructField("proofs", T.ArrayType(T.StringType()))]))
        return rows.select("root", "subroot", F.explode(F.arrays_zip("slots", "proofs")).alias("s")).select(
            "s.slots.item.*", F.col("s.slots.digest").alias("digest"), F.col("s.proofs").alias("above"), "root", subroot.alias("subroot"))

    for arrays in reversed(upper):
        known = opened(arrays, F.col("s.slots.digest")).drop("digest")
    for arrays in reversed(steps[1:]):
        known = opened(arrays, F.col("subroot")).drop("digest")
    return opened(steps[0], F.col("subroot")).withColumnRenamed("above", "proof").select(*leaves.columns, "subroot", "root", "proof")


def verify_copy(docs: DataFrame, held: Mapping[str, str], fields: Sequence[str] = FIELDS, branch: str = "lang",
                id_col: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` and check a copy against it, row by row.

    ``held`` names, for the fields that may differ in the copy, the column with the
    copy's value. Returns the id, ``leaf, subroot, root``, ``proof_sha256`` (of the
    digests in the proof), ``folded_root`` (where the copy's leaf leads to) and ``verified``.
    Ids are whole numbers and not null. Null fields are told apart from empty ones; rows that repeat an
    id, equal or not, are leaves of their own. An empty table gives an empty result.
    """
    leaf = leaf_digest([F.col(f) for f in fields])
    copy = leaf_digest([F.col(held.get(f, f)) for f in fields])
    leaves = staged(docs.select(F.col(branch).cast("string").alias("branch"), F.col(id_col).cast("long").alias("id"), leaf.alias("digest"), copy.alias("copy")),
                    "leaves")
    beside = F.regexp_replace("proof", "[<>=]", "")
    return merkle_proofs(leaves).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
        folded("copy", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

