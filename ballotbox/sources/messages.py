"""Message logs (vote topic, tally changelog topic) in batch and as streams.

A log has the columns a Kafka source yields: key, value, topic, partition,
offset, timestamp, timestamp_type. A message is identified by
(partition, offset); copies of a row with the same coordinates are one message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.functions.codec import decode_payload, is_json_object, parse_json

MESSAGE_ID = ["partition", "offset"]


def vote_events(messages: DataFrame, *, fields: list[str] | None = None,
                with_validity: bool = False, distinct: bool = True) -> DataFrame:
    """One row per distinct message with the fields of its vote event.

    A NULL or unparsable value gives NULL in every event field; integer fields
    hold only JSON integers. Only ``fields`` are parsed and kept, next to
    partition and offset; the default is every event field plus the arrival
    ``timestamp``, which a list of fields includes only when it names it.

    Copies of a message are identical rows, so removing them is a ``distinct``
    over the kept columns: a hash aggregation that drops local copies before the
    shuffle and carries only the parsed fields the job uses. Jobs whose result
    ignores repeats (sketches, minimums) pass ``distinct=False`` and skip it.
    """
    names = fields or ["timestamp", *schemas.VOTE_EVENT_FIELDS]
    text = decode_payload("value")
    event = parse_json(text, schemas.VOTE_EVENT)
    cols = [F.col("partition"), F.col("offset")]
    cols += [F.col(n) if n == "timestamp" else event[n].alias(n) for n in names]
    if with_validity:
        cols.append(is_json_object(text).alias("is_object"))
    parsed = messages.select(*cols)
    return parsed.distinct() if distinct else parsed


def tally_rows(messages: DataFrame) -> DataFrame:
    """Each message decoded as a tally row, with its coordinates and arrival time.

    Copies are kept: callers that pick a highest count are not affected by them,
    and callers that need one row per message call ``distinct_tally_rows``.
    """
    text = decode_payload("value")
    row = parse_json(text, schemas.TALLY_ROW)
    cols = [F.col("partition"), F.col("offset"), F.col("timestamp"),
            is_json_object(text).alias("is_object")]
    cols += [row[name].alias(name) for name in schemas.TALLY_FIELDS]
    return messages.select(*cols)


def decoded_tally_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message whose value is a JSON object, decoded as a tally row."""
    return (tally_rows(messages).filter("is_object").drop("is_object")
            .dropDuplicates(MESSAGE_ID))


def counted_tally_rows(messages: DataFrame) -> DataFrame:
    """Tally rows usable for counting: a candidate id and an integer vote count."""
    return (tally_rows(messages)
            .filter(F.col("candidate_id").isNotNull() & F.col("vote_count").isNotNull())
            .drop("is_object"))


def offset_range_filter(ranges: Mapping[int, tuple[int, int]]) -> Column:
    """A predicate keeping, per partition, offsets from ``start`` to ``end`` inclusive."""
    cond = F.lit(False)
    for partition, (start, end) in sorted(ranges.items()):
        cond = cond | ((F.col("partition") == partition)
                       & F.col("offset").between(start, end))
    return cond


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """A message log stored as Parquet (a file or a folder of files)."""
    return spark.read.schema(schemas.MESSAGE).parquet(path)


def read_message_range(spark: SparkSession, path: str,
                       ranges: Mapping[int, tuple[int, int]]) -> DataFrame:
    """The messages of a stored log inside per-partition offset bounds; the bounds
    reach the Parquet scan as pushed filters."""
    return read_message_log(spark, path).filter(offset_range_filter(ranges))


def kafka_message_range(spark: SparkSession, servers: str, topic: str,
                        starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """A bounded batch read of a Kafka topic; ``starting``/``ending`` take Kafka offset JSON."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("endingOffsets", ending)
            .load())


def message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A message log folder read as a stream, oldest files first.

    New Parquet files dropped into ``folder`` become new micro-batches;
    ``file_glob`` restricts the stream to matching file names.
    """
    reader = spark.readStream.schema(schemas.MESSAGE).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting: str = "earliest") -> DataFrame:
    """The vote or tally topic as a stream, from the earliest offset by default."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load())
