"""Quality rules as a ledger of failure bits.

Every rule is evaluated once on every document. The ledger keeps the measured
values and one bit for each failed rule; a policy is a versioned set of rules,
so applying another policy, or asking what each rule alone rejects, reads the
ledger and never the texts again. All of it is built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.llm.frames import WORD, bind, count_chars, read, words


def _rules(m: Column) -> dict[str, Column]:
    """Each rule by name: true where a document with the measures ``m`` fails it."""
    return {
        "few_words": m["n_words"] < 10,
        "repeated_windows": 100 * m["n_repeat_words"] > 20 * m["n_words"],
        "symbols": 100 * m["n_symbols"] > 10 * m["n_words"],
        "repeated_lines": 100 * m["n_dup_lines"] > 30 * m["n_lines"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"]),
        "capitals": 100 * m["n_capitals"] > 40 * m["word_chars"],
    }


#: The rules in the order of their bits.
RULE_NAMES = ("few_words", "repeated_windows", "symbols", "repeated_lines", "word_length", "capitals")


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules; a document that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULE_NAMES.index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
FULL = Policy("full-1", RULE_NAMES)


def repeated_window_words(tokens: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        """Words under the repeated windows, of which each adds those up to the next."""
        def starts(by_hash: Column) -> Column:
            same = lambda i, x: F.get(by_hash, i)["h"].eqNullSafe(x["h"])
            return F.array_sort(F.transform(F.filter(
                by_hash, lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["i"]))

        runs = bind(bind(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), starts),
                    lambda at: F.transform(at, lambda x, i: F.least(
                        F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width)))))
        return F.aggregate(runs, F.lit(0), lambda a, x: a + x)

    def of(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - width),
                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return F.when(F.size(w) > width, bind(windows, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return bind(tokens, of).cast("long")


def measures(text: Column) -> Column:
    """What the rules look at, as a struct; zeros for a null text."""
    lines = F.coalesce(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), F.array().cast("array<string>"))
    return bind(words(text), lambda w: bind(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"), count_chars(text, WORD).alias("word_chars"),
        count_chars(text, r"[#*$%&|<>]+").alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"), F.size(x).cast("long").alias("n_lines"),
        count_chars(text, r"\p{Lu}+").alias("n_capitals"))))


def failure_bits(m: Column) -> Column:
    """One bit for each rule that a document with the measures ``m`` fails."""
    rules = _rules(m)
    return reduce(Column.bitwiseOR, [F.when(rules[name], F.lit(1 << i)).otherwise(0) for i, name in enumerate(RULE_NAMES)]).cast("long")


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measured values and ``failure_bits``.

    A null text has no words, as an empty one. Repeated rows are measured alike;
    other columns are ignored.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m"))
    return measured.select("doc_id", "m.*", failure_bits(F.col("m")).alias("failure_bits"))


def passes(policy: Policy, bits: Column | None = None) -> Column:
    """Whether ``failure_bits``, by default the ledger's, pass ``policy``."""
    return (F.col("failure_bits") if bits is None else bits).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: ``failed`` documents, and those rejected by it
    ``alone``, which would stay without it. Documents are first counted by their
    bits, so the comparison touches one row for each combination that occurs."""
    spark = ledger.sparkSession
    by_bits = ledger.groupBy("failure_bits").agg(F.count("*").alias("n"))
    rules = spark.createDataFrame([(r, 1 << RULE_NAMES.index(r)) for r in policy.rules], "rule string, bit long")
    hit = F.col("failure_bits").bitwiseAND(F.lit(policy.mask))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (rules.join(by_bits, hit.bitwiseAND(F.col("bit")) != 0, "left").groupBy("rule")
            .agg(count(F.lit(True)).alias("failed"), count(hit == F.col("bit")).alias("alone")))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and verdict under the full policy."""
    return quality_ledger(read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(FULL).alias("kept"), "failure_bits", "n_lines", "n_capitals")
