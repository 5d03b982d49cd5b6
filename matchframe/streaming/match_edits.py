"""Apply match edit and delete posts continuously as they arrive.

The posts are read as a file stream with a declared schema. Each post is
validated by the same rules as a batch edit. A stateful aggregate keyed by
match keeps the valid edit with the highest seq and whether any delete
arrived; both are order-free and unchanged by a replayed post. Posts naming
no stored match are dropped when the rows are read, by the join with the
stored matches, so the stream itself never rescans that large table. Every micro-batch writes the
matches whose state changed into its own folder (replaced if the batch is run
again), and the checkpoint records progress, so a restart neither loses nor
repeats posts. The current rows are the newest written state of each match,
laid over the stored values. After catching up, the written states are folded
into one compacted table, so reads do not grow with the number of batches.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.plans.changes import match_edit_values, parse_match_edit
from matchframe.schemas import CHANGE_POSTS
from matchframe.sources.catalog import Catalog, catalog
from matchframe.sources.tables import job_root, write_table

RESULT_COLUMNS = ("match_id", "home_score", "away_score", "stage", "attendance", "match_date", "is_deleted")


def edit_state(posts: DataFrame) -> DataFrame:
    """Per match id with a valid edit or a delete post: the latest valid edit
    (by seq) and whether a delete post arrived. Works on a stream or a batch.

    Whether the id names a stored match is checked when rows are read
    (:func:`current_rows`), so a micro-batch never scans the matches table."""
    m = posts.filter((F.col("target") == "matches") & F.col("action").isin("UPDATE", "DELETE")
                     & F.col("record_id").isNotNull())
    known = parse_match_edit(m)
    valid_edit = (F.col("action") == "UPDATE") & ~F.col("_bad")
    return known.filter(valid_edit | (F.col("action") == "DELETE")).groupBy(
        F.col("record_id").alias("match_id")).agg(
        F.max_by(F.when(valid_edit, match_edit_values()), F.when(valid_edit, F.col("seq"))).alias("edit"),
        F.max((F.col("action") == "DELETE").cast("int")).alias("deleted"))


def current_rows(state: DataFrame, matches: DataFrame) -> DataFrame:
    """Match rows after the edits: edited values where an edit exists, stored ones otherwise."""
    s = matches.select("match_id", *[F.col(c).alias(f"_s_{c}") for c in RESULT_COLUMNS[1:]])
    j = state.join(s, "match_id")
    has_edit = F.col("edit").isNotNull()
    cols = [F.when(has_edit, F.col(f"edit.{c}")).otherwise(F.col(f"_s_{c}")).alias(c)
            for c in RESULT_COLUMNS[1:-1]]
    deleted = (F.col("_s_is_deleted") | (F.col("deleted") == 1)).alias("is_deleted")
    return j.select("match_id", *cols, deleted)


def run_stream(spark: SparkSession, posts_path: str, out: str) -> None:
    """Process every post available under ``posts_path`` (a folder that receives
    post files, or one file) and stop; progress is kept in ``out``'s checkpoint,
    so running again picks up only new posts."""
    reader = spark.readStream.schema(CHANGE_POSTS)
    folder = posts_path.rstrip("/")
    files = spark.read.schema(CHANGE_POSTS).parquet(folder).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + folder.rsplit("/", 1)[-1]):
        # A single file: follow its folder, restricted to that file name.
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    posts = reader.parquet(folder)
    state = edit_state(posts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{out}/state/batch_id={batch_id}"))

    query = (state.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _state_rows(spark: SparkSession, out: str) -> DataFrame:
    """Written states with their batch id: the newest compacted table, plus the
    micro-batches after it (pruned by the batch_id folder names)."""
    batches = spark.read.parquet(f"{out}/state")
    try:
        compacted = spark.read.parquet(f"{out}/compacted")
    except AnalysisException:
        return batches
    upto = compacted.agg(F.max("upto")).first()[0]
    base = compacted.filter(F.col("upto") == upto).drop("upto")
    return base.unionByName(batches.filter(F.col("batch_id") > upto))


def latest_state(spark: SparkSession, out: str) -> DataFrame:
    """The newest written state of each match."""
    return (_state_rows(spark, out).groupBy("match_id")
            .agg(F.max_by(F.struct("edit", "deleted", "batch_id"), "batch_id").alias("s"))
            .select("match_id", "s.edit", "s.deleted"))


def compact_state(spark: SparkSession, out: str) -> None:
    """Fold every written state into one table (a new folder named by the last
    batch folded), so later reads skip the micro-batches it covers."""
    try:
        folded = spark.read.parquet(f"{out}/compacted").agg(F.max("upto")).first()[0]
    except AnalysisException:
        folded = None
    rows = _state_rows(spark, out)
    newest = rows.groupBy("match_id").agg(F.max_by(F.struct("edit", "deleted", "batch_id"), "batch_id").alias("s"))
    upto = rows.agg(F.max("batch_id")).first()[0]
    # With nothing newer, the folder to write would be the one being read.
    if upto is None or upto == folded:
        return
    write_table(newest.select("match_id", "s.edit", "s.deleted", "s.batch_id"), f"{out}/compacted/upto={upto}")


def stream_match_edits(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Run the continuous edit job over the source's change posts until it has
    caught up, then return the current row of every edited or deleted match."""
    t = catalog(spark, source)
    if t.root is None:
        raise ValueError("the stream reads change posts from a folder")
    posts = t.path("change_posts")
    # Progress belongs to one stream of posts: the default folder is keyed by it.
    root = out or f"{job_root(spark, 'stream_match_edits')}/{hashlib.sha1(posts.encode()).hexdigest()[:16]}"
    run_stream(spark, posts, root)
    compact_state(spark, root)
    return current_rows(latest_state(spark, root), t.matches)


def batch_match_edits(t: Catalog) -> DataFrame:
    """The same result computed as one batch job, for checking the stream."""
    return current_rows(edit_state(t.change_posts), t.matches)
