"""Score documents for quality by pairwise ranking (Bradley and Terry).

The chance that one document is preferred to another is the logistic function
of the difference of their scores, and a score is linear in the document's
measures. So the weights are those of a logistic regression on differences of
measures over pairs of a good and a bad document. The decision is a quantile of
the scores: as large a share is turned away as is bad among the labelled ones.
All labelled documents count for both, however many they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.llm.frames import bind, count_chars, read, staged, words

#: The score at which a document counts as good.
DECISION = 0.3
MEASURES = ("length", "symbols", "capitals", "exclamations", "digits", "variety", "word_length", "repeated_lines")


def text_measures(text: Column) -> list[Column]:
    """What a score may look at, from the whole text alone; 0 where there is no word."""
    share = lambda part, of: F.when(of > 0, part / of).otherwise(0.0)
    letters = F.coalesce(F.length(text), F.lit(0))
    by_words = bind(words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds")))
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    return bind(by_words, lambda w: F.array(
        F.log1p(w["n"]), share(count_chars(text, r"[#*$%&|<>]+"), w["n"]), share(count_chars(text, r"\p{Lu}+"), letters),
        share(count_chars(text, "!+"), w["n"]), share(count_chars(text, "[0-9]+"), letters),
        share(w["kinds"], w["n"]) * F.log1p(w["n"]), F.log1p(share(letters, w["n"])),
        F.coalesce(bind(lines, lambda x: share(F.size(x) - F.size(F.array_distinct(x)), F.size(x))), F.lit(0.0))))


@dataclass(frozen=True)
class Ranker:
    """A linear score, moved and scaled so that ``DECISION`` lies at the chosen quantile."""

    weights: tuple[float, ...]
    offset: float

    def score(self, measures: Column) -> Column:
        raw = sum((F.get(measures, F.lit(i)) * w for i, w in enumerate(self.weights)), F.lit(self.offset))
        return 1 / (1 + F.exp(-raw))


#: So many documents of the other kind, on average, is each labelled document paired with at least.
PARTNERS = 10


def fit_ranker(labelled: DataFrame, penalty: float = 1e-3) -> Ranker:
    """Weights from pairs of a good and a bad document of ``labelled`` (``part``, a hash
    without sign; ``measures``; ``good``), which should be stored. With no document of either kind every
    score is the share of good ones (0.5 if none)."""
    n, n_good = labelled.agg(F.count("*"), F.count_if("good")).first()
    n_bad = n - n_good
    if not n_good or not n_bad:
        share = min(max(n_good / n if n else 0.5, 0.01), 0.99)
        return Ranker((0.0,) * len(MEASURES), log(share / (1 - share)))
    # Documents meet all those of the other kind in their group.
    grouped = labelled.withColumn("group", F.col("part") % max(1, min(n_good, n_bad) // PARTNERS))
    kind = lambda good, name: grouped.filter(F.col("good") == good).select("group", F.col("part").alias(f"{name}_part"), F.col("measures").alias(name))
    first = F.pmod(F.xxhash64("yes_part", "no_part"), F.lit(2)).cast("double")
    apart = F.zip_with("yes", "no", lambda x, y: (x - y) * (2 * F.col("first") - 1))
    pairs = kind(True, "yes").join(kind(False, "no"), "group").withColumn("first", first).select(
        array_to_vector(apart).alias("features"), F.col("first").alias("label"))
    model = LogisticRegression(fitIntercept=False, regParam=penalty).fit(pairs)
    weights = tuple(map(float, model.coefficients))
    # The border lies midway between the labelled scores on either side of the quantile.
    raw = sum((F.get("measures", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))
    sides = labelled.agg(F.percentile_approx(raw, [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 100_000)).first()[0]
    return Ranker(weights, log(DECISION / (1 - DECISION)) - sum(sides) / 2)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are skipped).
    A fifth of the ids, chosen by checksum, is held out and never learnt from; all other
    labelled rows are. Null and empty texts are scored like any other; repeated rows get equal scores.
    """
    measured = staged(docs.select(F.col(id_col).alias("doc_id"), text_measures(F.col(text_col)).alias("measures")),
                      "quality-measures")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    known = labels.select("doc_id", "quality").filter("quality is not null").filter(~held_out)
    labelled = staged(measured.join(known, "doc_id").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**62)).alias("part"), "measures", (F.col("quality") == 1).alias("good")), "labelled-measures")
    ranker = fit_ranker(labelled)
    return measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                           ranker.score(F.col("measures")).alias("score")).withColumn(
        "predicted", (F.col("score") >= DECISION).cast("int"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
