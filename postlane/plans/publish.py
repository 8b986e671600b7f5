"""Jobs that publish posts to a topic from requests, the source database, the archive or a quarantine table.

Each job reads its input once, writes rejected records to a quarantine sink, and fails if publishing fails.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.json_text import is_json_object
from postlane.functions.wire_format import is_canonical_post
from postlane.operators.clean import content_digest, with_tag_columns
from postlane.operators.ordering import sample_with_replacement
from postlane.operators.pick import deduplicate_source_rows
from postlane.operators.refusal import REJECTION_COLUMN, mark_rejected
from postlane.operators.validate import (
    VALID,
    validate_messages,
    validate_requests,
    validate_source_rows,
)
from postlane.schema import MESSAGE_ORDER, POST_SCHEMA
from postlane.sources.archives import Archive, Days
from postlane.sources.sinks import AppendSink, LoadId
from postlane.sources.topics import Topic

# Header that identifies the request a message came from.
REQUEST_HEADER = "request_id"
# Header that links a repaired message to the invalid original, as <partition>:<offset>.
ORIGIN_HEADER = "repair_of"

_REJECTED_REQUEST_COLUMNS = (
    "request_id",
    "received_at",
    "reason",
    "bad_fields",
    "body",
)


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their original body, rejection reason and invalid fields."""
    return (
        validate_requests(requests)
        .where(F.col("reason").isNotNull())
        .select(*_REJECTED_REQUEST_COLUMNS)
    )


def publish_requests(
    requests: DataFrame, topic: Topic, quarantine: AppendSink, load_id: LoadId
) -> None:
    """Publish each valid request as one message with exactly the eleven post fields, timestamped at ``received_at``."""
    flagged = mark_rejected(
        validate_requests(requests),
        F.col("reason").isNotNull(),
        *_REJECTED_REQUEST_COLUMNS
    )
    headers = F.create_map(
        F.lit(REQUEST_HEADER), F.col("request_id").cast("string")
    ).alias("msg_headers")
    messages = flagged.select(
        *_build_message_columns(F.col("received_at"), F.col("message")),
        headers,
        REJECTION_COLUMN
    )
    _publish(messages, topic, quarantine, load_id)


def publish_source(
    source: DataFrame, topic: Topic, quarantine: AppendSink, load_id: LoadId
) -> None:
    """Publish every source row that has no null fields, including duplicates."""
    flagged = mark_rejected(
        validate_source_rows(source),
        F.col("reason").isNotNull(),
        *POST_SCHEMA.names,
        "bad_fields",
        "reason"
    )
    _publish(
        flagged.select(
            *_build_message_columns(F.current_timestamp(), F.col("message")),
            REJECTION_COLUMN
        ),
        topic,
        quarantine,
        load_id,
    )


def publish_source_changes(
    source: DataFrame,
    served: DataFrame,
    topic: Topic,
    quarantine: AppendSink,
    load_id: LoadId,
) -> None:
    """Publish one message per source post that is new or changed relative to the keyed table.

    The source has no change log, so changes are detected by comparing content digests. Consumers then
    process only the changes instead of the full table. Rows with a null index and incomplete rows are quarantined.
    """
    served_digests = served.select(
        F.col("site_index").alias("post_index"), content_digest().alias("stored")
    )
    joined = with_tag_columns(deduplicate_source_rows(source)).join(
        served_digests, "post_index", "left"
    )
    changed = joined.where(~content_digest().eqNullSafe(F.col("stored"))).select(
        *source.columns
    )
    publish_source(
        changed.union(source.where(F.col("post_index").isNull())),
        topic,
        quarantine,
        load_id,
    )


def publish_sample(
    source: DataFrame,
    sample_size: int,
    seed: int,
    topic: Topic,
    quarantine: AppendSink,
    load_id: LoadId,
) -> None:
    """Publish a reproducible random sample of source rows, with replacement, as realistic traffic for a test topic."""
    publish_source(
        sample_with_replacement(source, sample_size, seed).drop("pick_number"),
        topic,
        quarantine,
        load_id,
    )


def republish_archive(
    archive: Archive, days: Days, topic: Topic, quarantine: AppendSink, load_id: LoadId
) -> None:
    """Republish each archived JSON object unchanged, timestamped with its file's modification time.

    This allows a stream consumer to be rebuilt after the original messages have expired.
    """
    quarantine_columns = [
        "ingest_date",
        "file_path",
        "line",
        F.lit("not_object").alias("reason"),
    ]
    line = F.col("line")
    flagged = mark_rejected(
        archive.lines(days),
        ~(is_canonical_post(line) | is_json_object(line)),
        *quarantine_columns
    )
    _publish(
        flagged.select(
            *_build_message_columns(F.col("modified_at"), line), REJECTION_COLUMN
        ),
        topic,
        quarantine,
        load_id,
    )


def republish_repaired(
    messages: DataFrame, topic: Topic, quarantine: AppendSink, load_id: LoadId
) -> None:
    """Repair invalid messages whose only errors are numbers in string fields or digit strings in numeric fields.

    They are republished with the correct types and their original timestamp. Valid messages are skipped, so
    the input can be a full topic or a stream's quarantine table. Unrepairable messages are quarantined permanently.
    """
    value = F.col("msg_value")
    validated = validate_messages(
        messages.where(~is_canonical_post(value)).select(*MESSAGE_ORDER, value)
    )
    invalid = validated.where(F.col("status") != VALID).select(
        *MESSAGE_ORDER, value, value.cast("string").alias("body")
    )
    quarantine_columns = [*MESSAGE_ORDER, value, "reason", "bad_fields"]
    flagged = mark_rejected(
        validate_requests(invalid), F.col("reason").isNotNull(), *quarantine_columns
    )
    headers = F.create_map(
        F.lit(ORIGIN_HEADER), F.concat_ws(":", "msg_partition", "msg_offset")
    ).alias("msg_headers")
    repaired = flagged.select(
        *_build_message_columns(F.col("msg_timestamp"), F.col("message")),
        headers,
        REJECTION_COLUMN
    )
    _publish(repaired, topic, quarantine, load_id)


def _build_message_columns(timestamp: Column, payload: Column) -> tuple[Column, Column]:
    return timestamp.alias("msg_timestamp"), payload.cast("binary").alias("msg_value")


def _publish(
    messages: DataFrame, topic: Topic, quarantine: AppendSink, load_id: LoadId
) -> None:
    with topic.split(messages) as (accepted, rejected):
        quarantine.append(rejected, load_id)
        topic.publish(accepted, load_id)
