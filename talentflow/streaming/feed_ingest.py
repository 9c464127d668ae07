"""Continuous ingest of the raw JSON-lines event feed into bronze.

Feed files land in a folder; a file-source stream picks them up in arrival
order.  Each line is validated and parsed once, exactly as the batch parser
does (:func:`talentflow.sources.feed.parse_feed`), and appended to one table
partitioned by outcome and event date: parsed events in one part, bad lines in
the other.  Spark's file sink, whose commit log together with the checkpoint
makes output exactly-once, neither loses nor repeats a line when the query is
stopped part way and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from talentflow.sources.feed import feed_events, parse_feed, quarantined_lines

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

PARSED_FEED_SCHEMA = T.StructType([
    *FEED_LINES_SCHEMA,
    T.StructField("application_id", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("event_date", T.DateType()),
])


def read_feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet feed files of ``landing`` in arrival (file time) order."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def start_feed_ingest(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Append parsed feed lines to the table at ``table_path``.

    With ``available_now`` the query processes everything that has arrived
    and stops (a scheduled incremental run); otherwise it keeps running.
    """
    writer = (parse_feed(lines).writeStream.format("parquet").outputMode("append")
              .partitionBy("outcome", "event_date")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_bronze_feed(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed events."""
    return feed_events(spark.read.schema(PARSED_FEED_SCHEMA).parquet(table_path))


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed lines that aren't one JSON object."""
    return quarantined_lines(spark.read.schema(PARSED_FEED_SCHEMA).parquet(table_path))
