"""Streaming jobs over status events arriving in ingest order.

* Dedup: redelivered copies share event_id and ingested_at and arrive soon
  after the original; ``dropDuplicatesWithinWatermark`` keeps each event_id
  once with state bounded by a one-day watermark on ingested_at.
* Daily status counts: event-time tumbling day windows with a 90-day
  watermark; finalized days are appended to the sink.  Days still open when
  the input ends stay in the state store and are read from it, so the
  complete answer needs no extra pass over the events.
* First hire: the earliest hire date per application is kept as streaming
  aggregation state; every micro-batch appends the dates it changed, and a
  reader takes the earliest per application.  No batch rewrites the table,
  and a replayed batch does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from talentflow.functions.dates import clean_date, lenient_date
from talentflow.operators.hiring import HIRED
from talentflow.sources.lake import write_append
from talentflow.sources.raw_files import EVENTS_SCHEMA


def read_event_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None,
                      schema: StructType = EVENTS_SCHEMA) -> DataFrame:
    """Stream Parquet files of ``landing``, of events unless another schema is given, in arrival (file time) order."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def start_appending(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                    available_now: bool = True) -> StreamingQuery:
    """Start a query that writes a stream to the Parquet table at ``path``."""
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- dedup ------------------------------------------------------------------

def dedup_events_stream(events: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Each event_id once, event_timestamp cleaned to a DATE."""
    timed = events.withColumn("_arrival", F.col("ingested_at").cast("timestamp"))
    once = timed.withWatermark("_arrival", watermark).dropDuplicatesWithinWatermark(["event_id"])
    others = [F.col(c) for c in events.columns if c != "event_timestamp"]
    return once.select(*others, clean_date(events, "event_timestamp").alias("event_timestamp"))


def start_dedup_events(events: DataFrame, silver_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append deduplicated events to a silver table."""
    return start_appending(dedup_events_stream(events), silver_path, checkpoint, available_now=available_now)


# --- daily status counts ----------------------------------------------------

def daily_status_counts_stream(events: DataFrame, watermark: str = "90 days") -> DataFrame:
    """Rows per (event day, new_status) in event-time day windows."""
    dated = (events.select(lenient_date("event_timestamp").alias("event_date"), "new_status")
             .filter(F.col("event_date").isNotNull())
             .withColumn("event_time", F.col("event_date").cast("timestamp")))
    counts = (dated.withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", "1 day"), "event_date", "new_status")
              .agg(F.count(F.lit(1)).alias("events")))
    return counts.select("event_date", "new_status", "events")


def start_daily_status_counts(events: DataFrame, sink_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append each day's counts once the watermark finalizes the day."""
    return start_appending(daily_status_counts_stream(events), sink_path, checkpoint, available_now=available_now)


def open_daily_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of the days not yet finalized, read from the query's state store.

    The state of a streaming count keeps the running count in its
    aggregation buffer field ``count``.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.event_date").alias("event_date"),
                        F.col("key.new_status").alias("new_status"),
                        F.col("value").getField("count").alias("events"))


def daily_status_counts_result(spark: SparkSession, sink_path: str, checkpoint: str) -> DataFrame:
    """Finalized days from the sink plus still-open days from the state store."""
    final = spark.read.parquet(sink_path).select("event_date", "new_status", "events")
    return final.unionByName(open_daily_counts(spark, checkpoint))


# --- first hire -------------------------------------------------------------

def first_hire_stream(events: DataFrame, hired_status: str = HIRED) -> DataFrame:
    hires = events.filter((F.col("new_status") == hired_status) & F.col("application_id").isNotNull())
    return (hires.select("application_id", lenient_date("event_timestamp").alias("event_date"))
            .groupBy("application_id").agg(F.min("event_date").alias("hire_date")))


def start_first_hire(events: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append every changed first hire date to ``table_path``; :func:`read_first_hires` reads it."""
    writer = (first_hire_stream(events).writeStream.outputMode("update")
              .foreachBatch(lambda batch, _: write_append(batch, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_first_hires(spark: SparkSession, table_path: str) -> DataFrame:
    """The first hire date per application, from all changes appended so far."""
    return spark.read.parquet(table_path).groupBy("application_id").agg(F.min("hire_date").alias("hire_date"))
