"""Tests for physical plan properties that determine performance at scale but go unnoticed on small inputs."""

import re

import pytest

from postlane.queries import archive, audits, cleaning, loading, reads, reports

JSON_PARSE_PATTERN = "from_json|JsonToStructsEvaluator"


@pytest.fixture
def plan(spark, odd_folder, capsys, many_tasks):
    def explain(query) -> str:
        query(spark, str(odd_folder)).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan_text: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_day_scan_pushes_down_date_filter_and_avoids_shuffle(plan):
    plan_text = plan(archive.archive_day_scan)
    assert re.search(r"PushedFilters: .*EqualTo\(ingest_date,2022-07-15\)", plan_text)
    assert "Exchange" not in get_operator_names(plan_text)


def test_title_listing_prunes_unused_columns(plan):
    assert "ReadSchema: struct<category:string,site_index:bigint,title:string>" in plan(
        reads.serving_title_listing
    )


def test_preview_avoids_global_sort(plan):
    assert (
        get_operator_names(plan(reads.serving_preview))[-1] == "TakeOrderedAndProject"
    )


@pytest.mark.parametrize(
    "query", [cleaning.dedup_by_index, cleaning.dedup_by_unique_id]
)
def test_deduplication_parses_json_once_and_aggregates_before_single_shuffle(
    plan, query
):
    plan_text = plan(query)
    assert (
        len(
            [
                line
                for line in plan_text.splitlines()
                if re.search(JSON_PARSE_PATTERN, line)
            ]
        )
        == 1
    )
    operators = get_operator_names(plan_text)
    assert operators.count("Exchange") == 1 and operators[
        operators.index("Exchange") - 1
    ].endswith("Aggregate")


@pytest.mark.parametrize(
    "query", [reports.top_tags_per_category, reports.top_posts_by_followers]
)
def test_top_n_per_category_uses_partial_window_group_limit(plan, query):
    assert re.search(r"row_number\(\), 10, Partial", plan(query))


@pytest.mark.parametrize(
    "query", [audits.archive_completeness_audit, audits.layer_reconciliation]
)
def test_reconciliation_avoids_joins(plan, query):
    assert not [
        name for name in get_operator_names(plan(query)) if name.endswith("Join")
    ]


@pytest.mark.parametrize(
    "query",
    [
        audits.id_conflict_report,
        audits.source_delivery_coverage,
        loading.batch_clean_day,
        loading.day_upsert_changes,
        reads.two_layer_current_view,
        reports.category_media_summary,
        reports.related_tags,
    ],
)
def test_plan_avoids_forced_broadcasts_cartesian_products_and_python_udfs(plan, query):
    assert not [
        name
        for name in get_operator_names(plan(query))
        if re.search("Broadcast|Cartesian|Python|Pandas|Arrow", name)
    ]
