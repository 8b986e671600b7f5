"""Archive a topic's raw messages into daily partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlane.functions.json_text import is_json_value
from postlane.functions.times import utc_day
from postlane.functions.wire_format import is_canonical_post
from postlane.schema import MESSAGE_SCHEMA
from postlane.sources.archives import TopicArchive
from postlane.sources.topics import Topic
from postlane.streaming.runner import StreamRun

# Timestamp source for the date partition: processing time ("archiver") or the producer's event time ("message").
CLOCKS: dict[str, Callable[[], Column]] = {
    "archiver": F.current_timestamp,
    "message": lambda: F.col("msg_timestamp"),
}

# JSON options that preserve microsecond timestamp precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def archive_topic(
    topic: Topic,
    archive: TopicArchive,
    run: StreamRun,
    clock: str = "archiver",
    annotate: Callable[[Column], Column] = lambda record: record,
) -> StreamingQuery:
    """Archive each well-formed JSON message as a single line, exactly once and without applying a schema.

    Other messages go to the archive's quarantine with their raw bytes. ``annotate`` can enrich a record
    using the other columns of its message.
    """
    record = F.col("record")
    lines = (
        topic.stream()
        .withColumn("record", _to_json_line(F.col("msg_value")))
        .select(
            F.when(record.isNull(), archive.QUARANTINE)
            .otherwise(archive.RECORD)
            .alias("kind"),
            utc_day(CLOCKS[clock]()).alias("ingest_date"),
            F.coalesce(
                annotate(record),
                F.to_json(
                    F.struct(*MESSAGE_SCHEMA.names), MICROSECOND_TIMESTAMP_OPTIONS
                ),
            ).alias("value"),
        )
    )
    return run.start(archive.writer(lines))


def read_quarantined_messages(archive: TopicArchive) -> DataFrame:
    """Return the messages the archiver could not parse, in their original form, with their ``ingest_date``."""
    return archive.quarantined().select(
        "ingest_date",
        F.inline(
            F.array(F.from_json("value", MESSAGE_SCHEMA, MICROSECOND_TIMESTAMP_OPTIONS))
        ),
    )


def _to_json_line(payload: Column) -> Column:
    """Return the payload as a single-line string, or null if it is not well-formed JSON."""
    text = payload.cast("string")
    # Well-formed JSON has line breaks only between tokens, so replacing them with spaces is safe.
    single_line = F.regexp_replace(text, r"[\r\n]", " ")
    return F.when(is_canonical_post(text), text).when(is_json_value(text), single_line)
