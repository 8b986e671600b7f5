"""Builders for small test inputs. All posts, IDs and URLs are synthetic."""

import io
import json
import os
import uuid
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlane.schema import MESSAGE_SCHEMA, SERVED_POST_SCHEMA, STREAMED_POST_SCHEMA

START = datetime(2022, 7, 7, tzinfo=timezone.utc)
DAY = START.date()

_file_times = count(1_700_000_000)


def time_at(**elapsed) -> datetime:
    return START + timedelta(**elapsed)


def post(index=1, **changes) -> dict:
    return {
        "category": "bread",
        "index": index,
        "unique_id": f"id-{index}",
        "title": f"Loaf {index}",
        "description": "A plain loaf.",
        "follower_count": "12k",
        "tag_list": "rye,oven",
        "is_image_or_video": "image",
        "image_src": f"https://images.example/{index}.jpg",
        "downloaded": 1,
        "save_location": "/shelf/1",
    } | changes


def post_text(index=1, **changes) -> str:
    return json.dumps(post(index, **changes))


def post_text_with_raw_fields(**raw_fields: str) -> str:
    """Return a post as JSON, inserting the given field values verbatim as raw JSON."""
    serialized_fields = {
        name: json.dumps(value) for name, value in post().items()
    } | raw_fields
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in serialized_fields.items())
        + "}"
    )


def source_row(index=1, **changes) -> dict:
    return post(index, **changes) | {"post_index": index}


def served_row(index=1, **changes) -> dict:
    row = post(index) | {"site_index": index, "tags": ["oven", "rye"]} | changes
    return {name: row[name] for name in SERVED_POST_SCHEMA.names}


def streamed_row(index=1, timestamp=START, **changes) -> dict:
    row = post(index, **changes) | {"site_index": index, "time_stamp": timestamp}
    return {name: row[name] for name in STREAMED_POST_SCHEMA.names}


def message(offset, value, timestamp=START, partition=0) -> dict:
    value = value.encode() if isinstance(value, str) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": timestamp,
        "msg_value": value,
    }


def request(request_id, body, received_at=START) -> dict:
    return {"request_id": request_id, "received_at": received_at, "body": body}


def archive_file(name, content, ingest_date: date = DAY, modified_at=START) -> dict:
    return {
        "file_path": f"batch/{ingest_date}/{name}.json",
        "ingest_date": ingest_date,
        "modified_at": modified_at,
        "file_content": content,
    }


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def add_parquet(folder, rows, schema: StructType = MESSAGE_SCHEMA) -> None:
    """Add one Parquet file to the folder. Increasing mtimes make streams read files in the order they were added."""
    path = Path(folder) / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), staging_path)
    os.utime(staging_path, (0, next(_file_times)))
    staging_path.rename(path)


def add_json_files(root, files) -> None:
    """Write ``archive_file`` rows to disk, with one folder per ingest date."""
    for file in files:
        path = Path(root) / file["file_path"].removeprefix("batch/")
        path.parent.mkdir(parents=True, exist_ok=True)
        content = file["file_content"]
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(path, (0, file["modified_at"].timestamp()))


def records(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def column(df, name) -> list:
    return df.select(name).toArrow().column(0).to_pylist()


def to_multiset(rows, *columns) -> Counter:
    """Convert a DataFrame or list of dictionaries to a multiset of tuples, optionally selecting ``columns``."""
    rows = rows if isinstance(rows, list) else records(rows)
    values = ([row[name] for name in columns or row] for row in rows)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in values
    )


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan, including stage size statistics if it has been executed."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def titles_by_key(table) -> dict:
    """Return a keyed table's titles by key, asserting that the keys are unique."""
    rows = records(table.read())
    titles = {row["site_index"]: row["title"] for row in rows}
    assert len(titles) == len(rows)
    return titles
