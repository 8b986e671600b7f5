"""CLI jobs that resolve source and sink locations and delegate to the library.

Each job is a method of ``Jobs``. Its parameters become CLI options, and its docstring becomes the help text.
"""

import inspect
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from postlane.plans import (
    audits,
    categories,
    erasure,
    identity,
    load,
    profiles,
    publish,
    reports,
    serving,
    sorting,
    upkeep,
)
from postlane.queries.catalogue import all_queries
from postlane.schema import REQUEST_SCHEMA, SOURCE_POST_SCHEMA
from postlane.sources.archives import (
    Archive,
    CompactedArchive,
    Days,
    TopicArchive,
    open_archive,
)
from postlane.sources.file_streams import parquet_stream
from postlane.sources.locations import (
    open_append_sink,
    open_keyed_sink,
    open_topic,
    read_rows,
)
from postlane.sources.sinks import AppendSink, KeyedSink, LoadId
from postlane.sources.tables import DatePartitionedTable, KeyedTable, Table
from postlane.sources.topics import Topic
from postlane.streaming import append, archiver, dedup, flows, monitors, trends, upsert
from postlane.streaming.runner import StreamRun, await_all

# Read-only reports. Inputs are resolved by parameter name: messages, lines, served, streamed or source.
REPORTS = {
    "archive-completeness": audits.archive_completeness,
    "unarchived-versions": audits.unarchived_versions,
    "delivery-coverage": audits.delivery_coverage,
    "layer-reconciliation": audits.reconcile_layers,
    "offsets": audits.offset_audit,
    "first-by-index": identity.first_by_index,
    "first-by-unique-id": identity.first_by_unique_id,
    "linked-ids": identity.linked_ids,
    "id-conflicts": identity.id_conflicts,
    "shared-images": identity.shared_images,
    "field-quality": profiles.field_quality,
    "schema-drift": profiles.schema_drift,
    "distinct-posts": profiles.distinct_posts,
    "most-repeated-posts": profiles.most_repeated_posts,
    "message-sizes": profiles.message_sizes,
    "media-summary": reports.media_summary,
    "top-tags": reports.top_tags,
    "related-tags": reports.tag_partners,
    "most-followed": reports.most_followed,
    "without-replays": upkeep.without_replays,
    "current-posts": serving.current_posts,
}


class Jobs:
    def __init__(self, spark: SparkSession, increment_size: int | None = None) -> None:
        self._spark = spark
        self._increment_size = increment_size

    def take_requests(
        self,
        requests: str,
        topic: str,
        quarantine: str,
        checkpoint: str,
        interval: str = "",
    ) -> None:
        """Validate submitted posts and publish the valid ones."""
        run = StreamRun(checkpoint, interval)
        await_all(
            flows.ingest_requests(
                self._requests(requests),
                self._topic(topic),
                self._sink(quarantine),
                run,
            )
        )

    def publish_source(
        self, source: str, topic: str, quarantine: str, run_name: str
    ) -> None:
        """Publish the complete rows of the source table."""
        publish.publish_source(
            self._source(source),
            self._topic(topic),
            self._sink(quarantine),
            LoadId(run_name),
        )

    def publish_changes(
        self, source: str, served: str, topic: str, quarantine: str, run_name: str
    ) -> None:
        """Publish source posts that are new or changed relative to the keyed table."""
        targets = self._topic(topic), self._sink(quarantine)
        publish.publish_source_changes(
            self._source(source), self._rows(served), *targets, LoadId(run_name)
        )

    def publish_sample(
        self,
        source: str,
        picks: int,
        topic: str,
        quarantine: str,
        run_name: str,
        seed: int = 100,
    ) -> None:
        """Publish a reproducible random sample of source rows."""
        targets = self._topic(topic), self._sink(quarantine)
        publish.publish_sample(
            self._source(source), picks, seed, *targets, LoadId(run_name)
        )

    def republish(
        self,
        archive: str,
        topic: str,
        quarantine: str,
        run_name: str,
        days: Days = None,
    ) -> None:
        """Replay archived days to a topic."""
        quarantine_sink = self._sink(quarantine)
        publish.republish_archive(
            self._archive(archive),
            days,
            self._topic(topic),
            quarantine_sink,
            LoadId(run_name),
        )

    def republish_repaired(
        self, messages: str, topic: str, quarantine: str, run_name: str
    ) -> None:
        """Repair and republish quarantined messages whose only errors were field type mismatches."""
        publish.republish_repaired(
            self._rows(messages),
            self._topic(topic),
            self._sink(quarantine),
            LoadId(run_name),
        )

    def archive_topic(
        self,
        topic: str,
        archive: str,
        checkpoint: str,
        clock: str = "archiver",
        interval: str = "",
    ) -> None:
        """Archive a topic's messages into one directory per day."""
        target = TopicArchive(self._spark, archive)
        run = StreamRun(checkpoint, interval)
        await_all(archiver.archive_topic(self._topic(topic), target, run, clock))

    def stamp_messages(self, topic: str, table: str, run_name: str) -> None:
        """Store a topic's messages with a random id and the current date."""
        upkeep.store_messages_with_ids(
            self._topic(topic).read(), self._sink(table), LoadId(run_name)
        )

    def compact_archive(self, archive: str, folder: str, days: Days = None) -> None:
        """Compact the archive's small files into a few large files per day."""
        upkeep.compact_archive(
            self._archive(archive), days, CompactedArchive(self._spark, folder)
        )

    def load_day(self, day: date, archive: str, table: str, quarantine: str) -> None:
        """Clean one archived day and upsert it into the keyed table."""
        load.load_day(
            self._archive(archive), day, self._keyed(table), self._daily(quarantine)
        )

    def load_days(
        self, days: Sequence[date], archive: str, table: str, quarantine: str
    ) -> None:
        """Load archived days sequentially. A table registered in the catalog reflects each day as it completes."""
        for day in days:
            self.load_day(day, archive, table, quarantine)

    def backfill(
        self, first_day: date, last_day: date, archive: str, table: str, quarantine: str
    ) -> None:
        """Load a range of archived days, skipping those completed by a previous backfill."""
        load.backfill(
            self._archive(archive),
            first_day,
            last_day,
            self._keyed(table),
            self._daily(quarantine),
        )

    def load_day_tables(
        self,
        archive: str,
        folder: str,
        quarantine: str,
        days: Days = None,
        prefix: str = "posts_",
    ) -> None:
        """Clean each archived day and load it into its own keyed table."""
        load.load_day_tables(
            self._archive(archive), days, folder, self._daily(quarantine), prefix
        )

    def preview_day(
        self, day: date, archive: str, served: str, output: str = ""
    ) -> None:
        """Preview the inserts and updates from loading a day (dry run)."""
        self._deliver(
            load.preview_day_changes(self._archive(archive), day, self._rows(served)),
            output,
        )

    def load_source(self, source: str, table: str, quarantine: str) -> None:
        """Merge the source table into the keyed table."""
        load.load_source(
            self._source(source), self._keyed(table), self._table(quarantine)
        )

    def load_log(self, archive: str, table: str, days: Days = None) -> None:
        """Record whether each archived file can be loaded."""
        load.write_load_log(self._archive(archive), days, self._daily(table))

    def follow_archive(
        self,
        archive: str,
        table: str,
        quarantine: str,
        checkpoint: str,
        interval: str = "",
    ) -> None:
        """Upsert posts into the keyed table as new archive files arrive."""
        run = StreamRun(checkpoint, interval)
        await_all(
            upsert.upsert_archive(
                self._archive(archive), self._keyed(table), self._sink(quarantine), run
            )
        )

    def serve_requests(
        self,
        requests: str,
        topic: str,
        archive: str,
        table: str,
        quarantine: str,
        checkpoint: str,
    ) -> None:
        """Publish new requests to the topic, archive them and load them into the keyed table."""
        stages = (
            self._requests(requests),
            self._topic(topic),
            TopicArchive(self._spark, archive),
            self._keyed(table),
        )
        request_quarantine = self._table(f"{quarantine}/requests")
        record_quarantine = self._table(f"{quarantine}/records")
        flows.run_request_pipeline(
            *stages, request_quarantine, record_quarantine, checkpoint
        )

    def clean_archive(
        self,
        archive: str,
        table: str,
        quarantine: str,
        days: Days = None,
        braces: str = "strip",
    ) -> None:
        """Deduplicate archived posts, remove braces, split tags and write the sorted result."""
        sorting.clean_archive(
            self._archive(archive),
            days,
            self._table(table),
            self._daily(quarantine),
            braces,
        )

    def sort_archive(self, archive: str, table: str, days: Days = None) -> None:
        """Write all archived posts sorted by category."""
        sorting.sort_archive(self._archive(archive), days, self._table(table))

    def sort_videos_first(self, streamed: str, table: str) -> None:
        """Write the append-only table's rows sorted with videos first."""
        sorting.sort_videos_first(self._rows(streamed), self._table(table))

    def stream_clean(
        self, topic: str, table: str, checkpoint: str, interval: str = ""
    ) -> None:
        """Append one cleaned row per message."""
        await_all(
            append.append_cleaned(
                self._topic(topic), self._sink(table), StreamRun(checkpoint, interval)
            )
        )

    def stream_both_layers(
        self,
        topic: str,
        archive: str,
        table: str,
        checkpoint: str,
        clock: str = "archiver",
        interval: str = "",
    ) -> None:
        """Archive a topic and append its cleaned rows concurrently."""
        target = TopicArchive(self._spark, archive)
        run = StreamRun(checkpoint, interval)
        flows.run_archive_and_clean_streams(
            self._topic(topic), target, self._sink(table), run, clock
        )

    def stream_full_clean(
        self,
        topic: str,
        table: str,
        quarantine: str,
        checkpoint: str,
        braces: str = "strip",
        interval: str = "",
    ) -> None:
        """Append each post with braces removed, tags split and videos flagged."""
        sinks = (self._sink(table), self._sink(quarantine))
        run = StreamRun(checkpoint, interval)
        await_all(append.append_fully_cleaned(self._topic(topic), *sinks, run, braces))

    def stream_validate(
        self,
        topic: str,
        table: str,
        quarantine: str,
        checkpoint: str,
        interval: str = "",
    ) -> None:
        """Append a topic's valid posts and quarantine invalid messages."""
        run = StreamRun(checkpoint, interval)
        await_all(
            append.append_validated(
                self._topic(topic), self._sink(table), self._sink(quarantine), run
            )
        )

    def stream_upsert(
        self,
        topic: str,
        table: str,
        quarantine: str,
        checkpoint: str,
        interval: str = "",
    ) -> None:
        """Upsert posts directly from a topic into the keyed table."""
        run = StreamRun(checkpoint, interval)
        await_all(
            upsert.upsert_topic(
                self._topic(topic), self._keyed(table), self._sink(quarantine), run
            )
        )

    def stream_dedup(
        self,
        topic: str,
        table: str,
        quarantine: str,
        checkpoint: str,
        horizon_minutes: int = 0,
        interval: str = "",
    ) -> None:
        """Deduplicate posts across the whole stream or within a time horizon."""
        source_topic = self._topic(topic)
        quarantine_sink = self._sink(quarantine)
        run = StreamRun(checkpoint, interval)
        if horizon_minutes:
            horizon = timedelta(minutes=horizon_minutes)
            await_all(
                dedup.deduplicate_within_horizon(
                    source_topic, self._sink(table), quarantine_sink, run, horizon
                )
            )
        else:
            await_all(
                dedup.deduplicate_stream(
                    source_topic, self._sink(table), quarantine_sink, run
                )
            )

    def stream_changes(
        self, topic: str, served: str, table: str, checkpoint: str, interval: str = ""
    ) -> None:
        """Classify each message as new, changed or unchanged relative to the keyed table."""
        run = StreamRun(checkpoint, interval)
        await_all(
            append.append_change_statuses(
                self._topic(topic), self._rows(served), self._sink(table), run
            )
        )

    def stream_hourly(
        self, topic: str, table: str, checkpoint: str, interval: str = ""
    ) -> None:
        """Maintain running counts by hour and category."""
        counts_sink = self._keyed(table, monitors.HOURLY_KEY)
        await_all(
            monitors.count_hourly(
                self._topic(topic), counts_sink, StreamRun(checkpoint, interval)
            )
        )

    def stream_trending(
        self, topic: str, table: str, checkpoint: str, interval: str = ""
    ) -> None:
        """Maintain the top tags for each 24-hour window."""
        rankings_sink = self._keyed(table, trends.TRENDING_KEY)
        await_all(
            trends.rank_trending_tags(
                self._topic(topic), rankings_sink, StreamRun(checkpoint, interval)
            )
        )

    def stream_late(
        self, topic: str, table: str, checkpoint: str, interval: str = ""
    ) -> None:
        """Append messages that arrive more than an hour late relative to their partition."""
        await_all(
            monitors.flag_late_messages(
                self._topic(topic), self._sink(table), StreamRun(checkpoint, interval)
            )
        )

    def write_history(self, topic: str, table: str) -> None:
        """Write the version history of every post on a topic."""
        self._table(table).replace(
            identity.build_version_history(self._topic(topic).read())
        )

    def rebuild_tag_table(self, served: str, table: str) -> None:
        """Rebuild the tag-to-post lookup table."""
        reports.rebuild_tag_table(
            self._rows(served), KeyedTable(self._spark, table, reports.TAG_TABLE_KEY)
        )

    def export(self, served: str, table: str, run_name: str) -> None:
        """Append the keyed table's rows to a table with a flat schema."""
        upkeep.export_posts(self._rows(served), self._sink(table), LoadId(run_name))

    def repair_replays(self, table: str) -> None:
        """Remove exact duplicate rows caused by replays from a table."""
        upkeep.deduplicate_table(self._table(table))

    def adopt_table(self, parquet: str, table: str, key: Sequence[str] = ()) -> None:
        """Create a table from existing Parquet data. The data is copied only if the table has a key."""
        target = KeyedTable(self._spark, table, key) if key else self._table(table)
        target.create(self._spark.read.parquet(parquet).schema, starting_from=parquet)

    def compact_table(self, table: str, below_mb: int = 0) -> None:
        """Compact a table's small parts, or all of them, and list its unreferenced directories."""
        target = self._table(table)
        target.compact(below_mb << 20 or None)
        print(*target.unused_folders(), sep="\n")

    def purge_removed(
        self, source: str, served: str, streamed: str, archive: str
    ) -> None:
        """Purge posts deleted at the source from both tables and the archive, and list the paths to expire."""
        stores = self._table(served), self._table(streamed), self._compacted(archive)
        print(*erasure.purge_removed_posts(self._source(source), *stores), sep="\n")

    def expire_archive(self, archive: str, cutoff: date) -> None:
        """Drop old archive files not needed to rebuild the keyed table, and list the paths to expire."""
        print(*erasure.expire_archive(self._compacted(archive), cutoff), sep="\n")

    def add_to_catalog(self, table: str, catalog_name: str) -> None:
        """Register a table in the catalog, making it and all subsequent writes visible to other sessions."""
        self._table(table).add_to_catalog(catalog_name)

    def propose_categories(self, served: str, model: str, output: str = "") -> None:
        """Predict a category for each uncategorized post."""
        self._deliver(categories.predict_categories(self._rows(served), model), output)

    def source_row(self, source: str, offset: int, output: str = "") -> None:
        """Fetch the source table row at a given offset, which may be arbitrarily large."""
        self._deliver(serving.get_source_row(self._source(source), offset), output)

    def count_layers(self, archive: str, streamed: str, output: str = "") -> None:
        """Reconcile daily counts between the archive and the stream-clean output, which should match."""
        self._deliver(
            audits.reconcile_daily_counts(
                TopicArchive(self._spark, archive), self._rows(streamed)
            ),
            output,
        )

    def sql(self, statement: str, tables: Sequence[str], output: str = "") -> None:
        """Run an SQL query over stored tables."""
        locations = dict(entry.split("=", 1) for entry in tables)
        serving.register(
            {name: self._rows(location) for name, location in locations.items()}
        )
        self._deliver(serving.run_query(self._spark, statement), output)

    def report(
        self,
        report: str,
        topic: str = "",
        archive: str = "",
        days: Days = None,
        served: str = "",
        streamed: str = "",
        source: str = "",
        output: str = "",
    ) -> None:
        """Run an audit, profile or report on live pipeline data. Only the locations it reads are required."""
        loaders = {
            "messages": lambda: self._topic(_require_option(topic, "--topic")).read(),
            "lines": lambda: self._archive(_require_option(archive, "--archive")).lines(
                days
            ),
            "served": lambda: self._rows(_require_option(served, "--served")),
            "streamed": lambda: self._rows(_require_option(streamed, "--streamed")),
            "source": lambda: self._source(_require_option(source, "--source")),
        }
        required_inputs = [
            name
            for name in inspect.signature(REPORTS[report]).parameters
            if name in loaders
        ]
        self._deliver(
            REPORTS[report](**{name: loaders[name]() for name in required_inputs}),
            output,
        )

    def query(self, name: str, dataset: str, output: str = "") -> None:
        """Run a job, audit or report against a snapshot of the pipeline stages."""
        self._deliver(all_queries()[name](self._spark, dataset), output)

    def _topic(self, location: str) -> Topic:
        return open_topic(self._spark, location, self._increment_size)

    def _archive(self, root: str) -> Archive:
        return open_archive(self._spark, root, self._increment_size)

    def _compacted(self, root: str) -> CompactedArchive:
        archive = self._archive(root)
        if not isinstance(archive, CompactedArchive):
            raise SystemExit(
                f"only a compacted archive can be changed safely; run compact-archive on {root} first"
            )
        return archive

    def _requests(self, path: str) -> DataFrame:
        return parquet_stream(self._spark, path, REQUEST_SCHEMA, self._increment_size)

    def _rows(self, location: str) -> DataFrame:
        return read_rows(self._spark, location)

    def _source(self, location: str) -> DataFrame:
        return (
            self._rows(location)
            .withColumnRenamed("index", "post_index")
            .to(SOURCE_POST_SCHEMA)
        )

    def _sink(self, location: str) -> AppendSink:
        return open_append_sink(self._spark, location)

    def _keyed(self, location: str, key: Sequence[str] = ("site_index",)) -> KeyedSink:
        return open_keyed_sink(self._spark, location, key)

    def _table(self, path: str) -> Table:
        return Table(self._spark, path)

    def _daily(self, path: str) -> DatePartitionedTable:
        return DatePartitionedTable(self._spark, path)

    def _deliver(self, result_df: DataFrame, output: str) -> None:
        if output:
            self._table(output).replace(result_df)
        else:
            result_df.show()


def _require_option(location: str, option: str) -> str:
    if not location:
        raise SystemExit(f"this report needs {option}")
    return location
