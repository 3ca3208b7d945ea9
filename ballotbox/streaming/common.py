"""Triggers, parsing the vote topic, and reading back per-batch outputs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ballotbox import schemas
from ballotbox.functions.codec import decode_payload, is_json_object, parse_json
from ballotbox.sources.messages import MESSAGE_ID


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"availableNow"`` processes what is there and stops; any other
    value is a processing-time interval such as ``"5 seconds"``."""
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    """Block until a run-to-completion query ends; return a continuous one running."""
    if trigger in (None, "availableNow"):
        query.awaitTermination()
    return query


def print_batches(rows: DataFrame, trigger: str | None = None, output_mode: str = "append",
                  most_rows: int = 1000) -> StreamingQuery:
    """Print the rows of each micro-batch in full width, ``most_rows`` of them at most."""
    writer = (rows.writeStream.outputMode(output_mode).format("console")
              .option("truncate", False).option("numRows", most_rows))
    return finish(with_trigger(writer, trigger).start(), trigger)


def parse_vote_stream(messages: DataFrame) -> DataFrame:
    """Messages to parsed vote events, dropping copies of one (partition, offset).

    No watermark bounds this step, so no vote is too late for it; its state is one small
    key per message, which the RocksDB state store keeps on disk. (A Kafka source never
    repeats an offset and can do without it.)
    """
    text = decode_payload("value")
    event = parse_json(text, schemas.VOTE_EVENT)
    return (messages.dropDuplicates(MESSAGE_ID)
            .select("partition", "offset", "timestamp",
                    *[event[n].alias(n) for n in schemas.VOTE_EVENT_FIELDS],
                    is_json_object(text).alias("is_object")))


def event_time(events: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Event time from ``voted_time`` with a watermark. Event time is not a grouping
    key of any count, so the watermark evicts no state and drops no late vote."""
    return (events.withColumn("event_time", F.timestamp_seconds("voted_time"))
            .withWatermark("event_time", delay))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every per-batch folder under ``root`` with its ``batch_id`` column; no rows if the
    stream had none to write."""
    schema = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return (spark.read.option("basePath", root).schema(schema)
                .parquet(f"{root.rstrip('/')}/batch_id=*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
