"""Tests for PII detection and masking, checked against Python regexes. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from postlane.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
    mask_spans,
)
from postlane.operators import skew
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.samples import to_multiset, records


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PII_PATTERNS = [
    (
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
]


def expected_pattern_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(PII_PATTERNS)
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def get_spans(row, discovered):
    return tuple(
        tuple(span.values())
        for span in row["spans"]
        if (span["kind"] == DISCOVERED_KIND) == discovered
    )


def test_builtin_patterns_return_spans_with_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "a.b@mail.example",
        "10.0.0.255",
        "0001.2.3.256",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    fragments += ["0" * 12, "+44", "7", "٧", *" .-_@+()\n", "x", "; ", "🌿", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    texts += ["a@b.c_d@e.f", "7" * 3_000 + " 1.2.3.4", "é 1.2.3.4 a@b.example " * 3_000]
    rows = [*enumerate(texts), (None, texts[-3]), (5, texts[5]), *edge_case_rows()]
    results = records(find_personal_data(make_documents_df(spark, rows)))
    actual = Counter((row["doc_id"], get_spans(row, False)) for row in results)
    assert actual == Counter(
        (doc_id, expected_pattern_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "@",
        "a." * 150_000 + "1",
        "a@" + "b." * 150_000 + "c",
    ]
    results = records(
        find_personal_data(
            make_documents_df(spark, enumerate(texts)), BootstrapConfig(rounds=1)
        )
    )
    assert {
        row["doc_id"]: get_spans(row, False) for row in results if row["spans"]
    } == {4: (("email", 0, 300_003),)}


def test_masking_replaces_overlapping_spans_once_and_preserves_other_data(spark):
    masked_by_text = {
        "🌿 a@b.example or +4111 1111 1117!": "🌿 [email] or [phone]!",
        "10.0.0.1": "[ip]",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(
        spark, [*enumerate(masked_by_text), (None, "10.0.0.1")] * 2
    )
    masked_df = mask_spans(
        docs_df, find_personal_data(docs_df, BootstrapConfig(rounds=1))
    )
    assert to_multiset(masked_df) == to_multiset(
        [row | {"text": masked_by_text[row["text"]]} for row in records(docs_df)]
    )


def test_bootstrapping_from_seeds_discovers_new_patterns_and_values_each_round(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    local_phones = [f"(555) 010-02{i:02d}" for i in range(12)]
    texts = [f"Please call +1 555 010 01{i:02d} today" for i in range(80)]
    texts += [f"🌿 Call: {phone}." for phone in local_phones] + [
        f"my pager {phone}" for phone in local_phones
    ]
    texts += ["new pager PG-77-1234 arrived", "please call tomorrow or in 2 days"]
    texts += [f"see part AB-{i:05d}" for i in range(40)]
    texts += [f"see part 10.0.0.{i}" for i in range(6)]
    texts += ["copied 10.9.9.9"] * 50 + ["copied XY-123456"]

    def count_discovered_values(rounds):
        rows = records(
            find_personal_data(
                make_documents_df(spark, enumerate(texts)),
                BootstrapConfig(rounds=rounds),
            )
        )
        return Counter(
            texts[row["doc_id"]][start:end]
            for row in rows
            for _, start, end in get_spans(row, True)
        )

    assert count_discovered_values(rounds=1) == Counter(local_phones)
    assert count_discovered_values(rounds=2) == Counter(
        [*local_phones, *local_phones, "PG-77-1234"]
    )
