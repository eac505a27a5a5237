"""The daily slices kept current from the feed and messenger streams.

Each micro-batch first records the rows not seen before (partitioned by
event date and batch id, replaced on replay), then every affected date is
recomputed from all rows recorded so far and its partition of the target
replaced.  A date is affected when the batch has rows on it, or when the
batch changes the most frequent gender, age or os of a user who is active
on it, because slices group users by those attributes.  After both streams
are consumed the target equals the batch ETL over the same rows, whatever
the batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators.frames import distinct_rows
from tidemark.operators.metrics import daily_slices
from tidemark.sources.sinks import exists, overwrite_partitions, recorded, write_table
from tidemark.sources.tables import SCHEMAS

FEED_COLUMNS = [c.split()[0] for c in SCHEMAS["feed_actions"].split(", ")]
MESSAGE_COLUMNS = [c.split()[0] for c in SCHEMAS["message_actions"].split(", ")]
WIDE = ["user_id", "post_id", "action", "receiver_id", "time", "gender", "age", "country", "city", "os", "source",
        "exp_group"]
COUNTS = "user_id BIGINT, dim STRING, num BIGINT, txt STRING, n BIGINT"
ACTIVITY = "user_id BIGINT, event_date DATE"
#: After so many batches their state is merged into one summary.
SUMMED_EVERY = 16


def _widen(df: DataFrame, kind: str, present: list[str]) -> DataFrame:
    types = {"post_id": "bigint", "action": "string", "receiver_id": "bigint"}
    cols = [F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in WIDE]
    return df.select(F.lit(kind).alias("kind"), *cols)


def slice_changes(feed_stream: DataFrame, message_stream: DataFrame) -> DataFrame:
    """One stream of both logs in a common shape, tagged by ``kind``."""
    return _widen(feed_stream, "feed", FEED_COLUMNS).unionByName(_widen(message_stream, "message", MESSAGE_COLUMNS))


def _attr_counts(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Counts of each (user, attribute, value) among the given own rows (feed rows and sent messages)."""
    cols = ["user_id", "gender", "age", "os"]
    rows = feed.select(*cols).unionByName(msgs.select(*cols))
    stacked = rows.select("user_id", F.explode(F.array(
        F.struct(F.lit("gender").alias("dim"), F.col("gender").cast("long").alias("num"), F.lit(None).cast("string").alias("txt")),
        F.struct(F.lit("age").alias("dim"), F.col("age").cast("long").alias("num"), F.lit(None).cast("string").alias("txt")),
        F.struct(F.lit("os").alias("dim"), F.lit(None).cast("long").alias("num"), F.col("os").alias("txt")),
    )).alias("a")).select("user_id", "a.*").where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    return stacked.groupBy("user_id", "dim", "num", "txt").agg(F.count(F.lit(1)).alias("n"))


def _merged(state: DataFrame) -> DataFrame:
    """State rows of several batches as those of one: counts added up, other rows once."""
    keys = [c for c in state.columns if c != "n"]
    return state.groupBy(*keys).agg(F.sum("n").alias("n")) if "n" in state.columns else state.distinct()


def _changes(spark: SparkSession, folder: str, schema: str, start: int) -> DataFrame:
    """What the batches from ``start`` to the next summary have added, by ``batch_id``."""
    return recorded(spark, f"{folder}/changes-{start}", f"{schema}, batch_id BIGINT")


def _summary(spark: SparkSession, folder: str, schema: str, start: int) -> DataFrame:
    """The merged state of all batches before ``start``, written when it is first needed."""
    if start <= 0:
        return spark.createDataFrame([], schema)
    path, earlier = f"{folder}/summary-{start}", start - SUMMED_EVERY
    if not exists(spark, f"{path}/_SUCCESS"):
        write_table(_merged(_summary(spark, folder, schema, earlier).unionByName(_changes(spark, folder, schema, earlier).drop("batch_id"))), path)
    return spark.read.schema(schema).parquet(path)


def _with_batch(spark: SparkSession, folder: str, schema: str, batch_id: int, added: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record what a batch adds to the state in ``folder``; the state before it and after it."""
    start = batch_id - batch_id % SUMMED_EVERY
    overwrite_partitions(added.withColumn("batch_id", F.lit(batch_id)), f"{folder}/changes-{start}", "batch_id")
    since, summary = _changes(spark, folder, schema, start), _summary(spark, folder, schema, start)
    return tuple(summary.unionByName(since.where(upto).drop("batch_id")) for upto in (F.col("batch_id") < batch_id, F.col("batch_id") <= batch_id))


def _modes(counts: DataFrame) -> DataFrame:
    """(user_id, gender, age, os): the most frequent value of each attribute, ties to the smallest."""
    totals = counts.groupBy("user_id", "dim", "num", "txt").agg(F.sum("n").alias("n"))
    best = [F.min(F.when(F.col("dim") == d, F.struct((-F.col("n")).alias("neg"), "num", "txt"))).alias(d)
            for d in ("gender", "age", "os")]
    per_user = totals.groupBy("user_id").agg(*best)
    return per_user.select("user_id", F.col("gender.num").cast("int").alias("gender"),
                           F.col("age.num").cast("int").alias("age"), F.col("os.txt").alias("os"))


def _new_rows(batch: DataFrame, seen: DataFrame, columns: list[str], dates: list, batch_id: int) -> DataFrame:
    """Distinct batch rows not recorded by an earlier batch (duplicates share their date, so only those
    dates of the record are read)."""
    earlier = seen.where(F.col("event_date").isin(*dates) & (F.col("batch_id") < batch_id)).select(*columns)
    cond = None
    for c in columns:
        term = batch[c].eqNullSafe(earlier[c])
        cond = term if cond is None else cond & term
    return batch.join(earlier, cond, "left_anti")


def run_incremental_slices(spark: SparkSession, feed_stream: DataFrame, message_stream: DataFrame, target: str,
                           bronze: str, checkpoint: str) -> None:
    """Run the incremental slices job until the available input of both streams is consumed.

    State kept beside the target, replaced when a batch is replayed: the
    distinct rows first seen in each batch, by date, and two small tables,
    counts of each user's attribute values and the dates each user was active
    on.  A batch reads the record only for the dates it affects.  The small
    tables are merged every ``SUMMED_EVERY`` batches, so a batch reads one
    summary, whose size depends on users and dates, and few changes since.
    """
    feed_path, msg_path = f"{bronze}/feed_actions", f"{bronze}/message_actions"
    feed_schema = SCHEMAS["feed_actions"] + ", event_date DATE, batch_id BIGINT"
    msg_schema = SCHEMAS["message_actions"] + ", event_date DATE, batch_id BIGINT"

    def read(path, schema):
        return recorded(spark, path, schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("event_date", utc_date("time")).persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        touched = sorted(r[0] for r in rows.select("event_date").distinct().collect())
        seen_feed, seen_msgs = read(feed_path, feed_schema), read(msg_path, msg_schema)
        feed_b = distinct_rows(rows.where(F.col("kind") == "feed").select(*FEED_COLUMNS, "event_date"))
        msgs_b = distinct_rows(rows.where(F.col("kind") == "message").select(*MESSAGE_COLUMNS, "event_date"))
        new_feed = _new_rows(feed_b, seen_feed, FEED_COLUMNS, touched, batch_id).withColumn("batch_id", F.lit(batch_id))
        new_msgs = _new_rows(msgs_b, seen_msgs, MESSAGE_COLUMNS, touched, batch_id).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(new_feed, feed_path, "event_date", "batch_id")
        overwrite_partitions(new_msgs, msg_path, "event_date", "batch_id")
        recorded_feed = read(feed_path, feed_schema).where(F.col("batch_id") == batch_id)
        recorded_msgs = read(msg_path, msg_schema).where(F.col("batch_id") == batch_id)
        counts_before, counts = _with_batch(spark, f"{bronze}/attribute_counts", COUNTS, batch_id, _attr_counts(recorded_feed, recorded_msgs))
        active = (recorded_feed.select("user_id", "event_date")
                  .union(recorded_msgs.select("user_id", "event_date"))
                  .union(recorded_msgs.where(F.col("receiver_id").isNotNull())
                         .select(F.col("receiver_id").alias("user_id"), "event_date")).distinct())
        _, activity = _with_batch(spark, f"{bronze}/user_dates", ACTIVITY, batch_id, active)

        users = recorded_feed.select("user_id").union(recorded_msgs.select("user_id")).distinct()
        before, after = (_modes(c.join(users, "user_id", "left_semi")) for c in (counts_before, counts))
        j = after.alias("a").join(before.alias("b"), "user_id", "left")
        same = None
        for c in ("gender", "age", "os"):
            eq = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
            same = eq if same is None else same & eq
        changed = j.where(~same).select("user_id")
        moved = activity.join(changed, "user_id", "left_semi").select("event_date").distinct()
        affected = sorted(set(touched) | {r[0] for r in moved.collect()})

        in_scope = F.col("event_date").isin(*affected) & (F.col("batch_id") <= batch_id)
        feed = read(feed_path, feed_schema).where(in_scope).drop("event_date", "batch_id")
        msgs = read(msg_path, msg_schema).where(in_scope).drop("event_date", "batch_id")
        present = activity.where(F.col("event_date").isin(*affected)).select("user_id").distinct()
        attrs = _modes(counts.join(present, "user_id", "left_semi"))
        overwrite_partitions(daily_slices(feed, msgs, attrs), target, "event_date")
        rows.unpersist()

    query = (slice_changes(feed_stream, message_stream).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
