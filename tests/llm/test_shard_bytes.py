"""Shards stay equal in bytes when a few copies of a very long text hold much of the corpus."""

from __future__ import annotations

from matchframe.llm import sharding


def test_few_copies_of_a_very_long_text(spark):
    rows = [(i, "long " * 20_000) for i in range(36)] + [(i, f"short text {i} " * 20) for i in range(100, 12_100)]
    shards = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8, buckets=256).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == len(rows) and len(sizes) == 8 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in shards.groupby("shard"))
