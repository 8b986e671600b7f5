"""A small synthetic dataset of edge cases: nulls, ties, duplicates, boundary keys and malformed JSON."""

import json
import random
from datetime import date
from pathlib import Path

from postlane.schema import (
    ARCHIVE_FILE_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SERVED_POST_SCHEMA,
    SOURCE_POST_SCHEMA,
    STREAMED_POST_SCHEMA,
)
from tests.samples import (
    add_parquet,
    archive_file,
    time_at,
    message,
    post_text,
    request,
)

SCHEMAS = {
    "source_posts": SOURCE_POST_SCHEMA,
    "post_requests": REQUEST_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "archive_files": ARCHIVE_FILE_SCHEMA,
    "served_posts": SERVED_POST_SCHEMA,
    "streamed_posts": STREAMED_POST_SCHEMA,
}

_INDEXES = [-(2**63), -5, 0, 7, 2**63 - 1, *range(10, 40)]
_CHOICES = {
    "category": ["bread", "Tea", "", " bread", "🌿", "�"],
    "unique_id": ["a", "A", "a ", "", *map(str, range(30))],
    "title": ["{a{b}}c", "}a{", "", " \t", "line\nbreak"],
    "description": ['"quoted" \\ é', "{a{b}", "null"],
    "follower_count": ["1.1k", "1,100", "-1", "hidden"],
    "tag_list": ["a,b", "b,a,a", " a , B,,", "", "{a,b},🌿,�"],
    "is_image_or_video": ["video", "Video", "short-video"],
    "image_src": ["https://images.example/x", "y"],
    "downloaded": [0, 1],
    "save_location": ["", "/shelf"],
}


def write_tables(folder: Path, tables: dict[str, list]) -> Path:
    """Write each table as two Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        for part in range(2):
            add_parquet(
                folder / f"{name}.parquet", tables.get(name, [])[part::2], schema
            )
    return folder


def edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)

    def random_post():
        fields = {
            name: rng.choice([None, *values]) if rng.random() < 0.3 else values[0]
            for name, values in _CHOICES.items()
        }
        index = rng.choice([7] * 15 + [None, *_INDEXES])
        return fields | {
            "index": index,
            "unique_id": rng.choice([None, *_CHOICES["unique_id"]]),
        }

    def random_json():
        valid_json = json.dumps(random_post(), ensure_ascii=rng.random() < 0.5)
        invalid_fields = [
            {"index": "7"},
            {"index": 7.5},
            {"title": 12},
            {"tag_list": ["a"]},
            {"Index": True},
        ]
        mistyped_json = json.dumps(random_post() | rng.choice(invalid_fields))
        invalid_payloads = [
            valid_json[:40],
            valid_json + " x",
            "",
            " ",
            "null",
            "7",
            "{}",
            "[]",
            json.dumps([random_post(), random_post()]),
            mistyped_json,
        ]
        return valid_json if rng.random() < 0.75 else rng.choice(invalid_payloads)

    def random_timestamp():
        return time_at(
            hours=rng.choice([0, 1, 6, 24, 72]), milliseconds=rng.choice([-1, 0, 0, 1])
        )

    def random_row():
        fields = random_post()
        tags = (
            None
            if fields["tag_list"] is None
            else rng.choice([fields["tag_list"].split(",")] * 9 + [[]])
        )
        index = fields["index"]
        return fields | {
            "post_index": index,
            "site_index": index,
            "tags": tags,
            "time_stamp": random_timestamp(),
        }

    def add_duplicates(rows):
        return [copy for row in rows for copy in [row] * rng.choice([1, 1, 1, 3])]

    def random_file_content():
        return "".join(
            random_json() + rng.choice(["\n", "\r", "\r\n", "\n\n"])
            for _ in range(rng.randrange(4))
        )

    def random_message_value():
        return rng.choice([None, b"\xff", *[random_json()] * 20])

    def random_date():
        return date(2022, 7, rng.choice([4, 7, 15]))

    message_fields = add_duplicates(
        [
            (random_message_value(), random_timestamp(), rng.randrange(3))
            for _ in range(250)
        ]
    )
    message_fields += [
        (mistyped_json, time_at(), 0)
        for mistyped_json in (post_text("07"), post_text(8, title=12), post_text("-9"))
    ]
    return {
        "source_posts": add_duplicates([random_row() for _ in range(60)]),
        "post_requests": [
            request(
                request_id,
                rng.choice([None, *[random_json()] * 20]),
                random_timestamp(),
            )
            for request_id in range(200)
        ],
        "topic_messages": [
            message(8_100 + n + n // 50 * n // 100 * 9_000, *fields)
            for n, fields in enumerate(message_fields)
        ],
        "archive_files": [
            archive_file(n, random_file_content(), random_date(), random_timestamp())
            for n in range(200)
        ],
        "served_posts": [
            random_row() | {"site_index": index} for index in [*_INDEXES[:25], 500]
        ],
        "streamed_posts": add_duplicates([random_row() for _ in range(150)]),
    }
