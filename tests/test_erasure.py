"""Tests for purging removed posts and expiring old archive files."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postlane.plans import erasure, load
from postlane.queries.dataset import Dataset
from postlane.schema import SERVED_POST_SCHEMA, SOURCE_POST_SCHEMA
from postlane.sources.archives import CompactedArchive
from tests.odd_dataset import write_tables
from tests.samples import (
    DAY,
    archive_file,
    to_multiset,
    column,
    make_df,
    post,
    post_text,
    records,
    served_row,
    source_row,
    streamed_row,
    titles_by_key,
    post_text_with_raw_fields,
)

NEXT_DAY = DAY + timedelta(days=1)
CUTOFF = DAY + timedelta(days=2)
# Synthetic test data: a line that is not valid JSON.
MALFORMED_JSON = '{"category": "cut off'


def read_file_contents(archive) -> dict[str, str]:
    return {
        Path(row["file_path"]).stem: row["file_content"]
        for row in records(archive.files())
    }


@pytest.fixture
def stores(spark, work, tmp_path):
    files = [
        archive_file(
            "lines", f"{post_text(1)}\r\n{post_text(2)}\r\n\n{MALFORMED_JSON}"
        ),
        archive_file(
            "array",
            f"[{post_text(2)}, {post_text_with_raw_fields(follower_count='1.50')}, {{}}]\n",
        ),
        archive_file("gone", post_text(2)),
        archive_file("empty", ""),
        archive_file("spared", f" [ {post_text(1)} ] ", NEXT_DAY),
    ]
    tables = {
        "archive_files": files,
        "served_posts": [served_row(1), served_row(2)],
        "streamed_posts": [
            streamed_row(1),
            streamed_row(1),
            streamed_row(2),
            streamed_row(None),
        ],
    }
    dataset = Dataset(spark, str(write_tables(tmp_path, tables)))
    served = work.served_table(dataset)
    served.upsert(
        make_df(spark, [served_row(2, category="edited")], SERVED_POST_SCHEMA)
    )
    return served, work.streamed_table(dataset), work.compacted_archive(dataset)


def test_purge_deletes_removed_post_from_all_files_and_preserves_others(
    spark, work, stores
):
    served, streamed, archive = stores
    source_df = make_df(spark, [source_row(1), source_row(None)], SOURCE_POST_SCHEMA)
    unaffected_df = archive.files([NEXT_DAY])
    assert erasure.purge_removed_posts(source_df, *stores) == []
    assert titles_by_key(served) == {1: "Loaf 1"} and to_multiset(
        streamed.read(), "site_index"
    ) == {(1,): 2, (None,): 1}
    remaining = read_file_contents(archive)
    assert '"follower_count":1.50' in remaining["array"] and json.loads(
        remaining.pop("array")
    ) == [post(follower_count=1.5), {}]
    assert remaining == {
        "lines": f"{post_text(1)}\r\n\n{MALFORMED_JSON}",
        "empty": "",
        "spared": f" [ {post_text(1)} ] ",
    }
    assert archive.files([NEXT_DAY]).inputFiles() == unaffected_df.inputFiles()

    parquet_files = set(Path(work.folder).rglob("*.parquet"))
    assert not [
        file
        for file in parquet_files
        if "Loaf 2" in str(pq.read_table(file).to_pylist())
    ]
    erasure.purge_removed_posts(source_df, *stores)
    assert set(Path(work.folder).rglob("*.parquet")) == parquet_files


def test_purge_is_noop_when_source_has_only_null_indexes(spark, stores):
    erasure.purge_removed_posts(
        make_df(spark, [source_row(None)], SOURCE_POST_SCHEMA), *stores
    )
    assert set(titles_by_key(stores[0])) == {1, 2} and "gone" in read_file_contents(
        stores[2]
    )


def test_archive_expiration_preserves_backfill_result(spark, work, tmp_path):
    files = [
        archive_file("superseded", post_text(1, title="old")),
        archive_file("damaged", MALFORMED_JSON),
        archive_file("last of two", f"{post_text(2)}\n{post_text(3, title='old')}"),
        archive_file("last of one", post_text(1), NEXT_DAY),
        archive_file("recent", post_text(3), CUTOFF),
        archive_file("recent and blank", " ", CUTOFF),
    ]
    initial_archive = work.compacted_archive(
        Dataset(spark, str(write_tables(tmp_path, {"archive_files": files})))
    )
    archive = CompactedArchive(spark, initial_archive.root)
    table = work.keyed_table("rebuilt")
    unaffected_files = archive.files([NEXT_DAY, CUTOFF]).inputFiles()
    for _ in range(2):
        (expiration_list_path,) = erasure.expire_archive(archive, CUTOFF)
        assert set(read_file_contents(archive)) == {
            "last of two",
            "last of one",
            "recent",
            "recent and blank",
        }
    assert set(column(spark.read.parquet(expiration_list_path), "ingest_date")) == {DAY}
    assert archive.files([NEXT_DAY, CUTOFF]).inputFiles() == unaffected_files
    load.backfill(archive, DAY, CUTOFF, table, work.daily_table("keyless"))
    assert titles_by_key(table) == {1: "Loaf 1", 2: "Loaf 2", 3: "Loaf 3"}
