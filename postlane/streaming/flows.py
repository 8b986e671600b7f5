"""Pipelines that orchestrate multiple streaming queries."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampType

from postlane.plans.publish import REQUEST_HEADER, publish_requests
from postlane.schema import KEYED_CONTENT_SCHEMA
from postlane.sources.archives import TopicArchive
from postlane.sources.sinks import AppendSink, KeyedSink
from postlane.sources.topics import Topic
from postlane.streaming.append import append_cleaned
from postlane.streaming.archiver import MICROSECOND_TIMESTAMP_OPTIONS, archive_topic
from postlane.streaming.runner import StreamRun, await_all
from postlane.streaming.upsert import upsert_archive

# Archive record fields that identify when and in which request a post was submitted.
_SUBMISSION_SCHEMA = (
    StructType().add("submitted_at", TimestampType()).add("request_id", LongType())
)


def run_archive_and_clean_streams(
    topic: Topic,
    archive: TopicArchive,
    table: AppendSink,
    run: StreamRun,
    clock: str = "archiver",
) -> None:
    """Run the archiving and cleaning queries concurrently until both terminate. If one fails, stop the other."""
    with ExitStack() as stack:
        archive_query = archive_topic(topic, archive, run.stage("archive"), clock)
        stack.callback(archive_query.stop)
        await_all(archive_query, append_cleaned(topic, table, run.stage("append")))


def ingest_requests(
    requests: DataFrame, topic: Topic, quarantine: AppendSink, run: StreamRun
) -> StreamingQuery:
    """Validate and publish a stream of requests."""
    return run.for_each_increment(
        requests,
        lambda batch_df, load_id: publish_requests(
            batch_df, topic, quarantine, load_id
        ),
    )


def run_request_pipeline(
    requests: DataFrame,
    topic: Topic,
    archive: TopicArchive,
    table: KeyedSink,
    request_quarantine: AppendSink,
    missing_key_quarantine: AppendSink,
    checkpoint: str,
) -> None:
    """Run a request stream through the full batch pipeline, keeping each post's latest submission in the table.

    Requests are validated and published, the topic is archived by arrival date, and the archive is
    cleaned and upserted into the table. Each stage resumes from its own checkpoint, so a rerun processes
    only new or unfinished work.
    """
    run = StreamRun(checkpoint)
    schema = StructType([*KEYED_CONTENT_SCHEMA, *_SUBMISSION_SCHEMA])
    await_all(
        ingest_requests(requests, topic, request_quarantine, run.stage("publish"))
    )
    await_all(
        archive_topic(
            topic,
            archive,
            run.stage("archive"),
            clock="message",
            annotate=_with_submission_fields,
        )
    )
    await_all(
        upsert_archive(
            archive,
            table,
            missing_key_quarantine,
            run.stage("load"),
            _SUBMISSION_SCHEMA.names,
            schema,
        )
    )


def _with_submission_fields(record: Column) -> Column:
    """Prepend the submission fields to a JSON object. Readers using the plain post schema ignore them."""
    submission = F.struct(
        F.col("msg_timestamp"), F.col("msg_headers")[REQUEST_HEADER].try_cast("bigint")
    )
    json_prefix = F.replace(
        F.to_json(submission.cast(_SUBMISSION_SCHEMA), MICROSECOND_TIMESTAMP_OPTIONS),
        F.lit("}"),
        F.lit(","),
    )
    return F.regexp_replace(record, r'\A\s*\{(?=\s*")', json_prefix)
