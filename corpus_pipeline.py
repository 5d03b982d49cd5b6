"""From raw documents to token ids: the stages of a training corpus.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on all the
documents the stage before it kept. Its result is written as Parquet and read
again, so a stage that fails can be run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.llm import fuzzy_lines, mixing, near_copies, piece_transducer, quality_rules
from matchframe.llm.frames import bind, read, staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return docs.filter(bind(quality_rules.measures(F.col("text")), lambda m: quality_rules.passes(
        quality_rules.FULL, quality_rules.failure_bits(m))))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines seen before, and documents of which nothing is left."""
    left = fuzzy_lines.without_repeated_lines(docs)
    return left.filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*_measured(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    gone = near_copies.near_copy_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target weight."""
    return mixing.mixed_rows(mixing.plan_mix(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return piece_transducer.encode_texts(docs, piece_transducer.load_transducer())


def _measured(docs: DataFrame) -> list:
    """The columns of ``docs``, with the length of a text that may have changed."""
    return [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
