"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from chartverse.jobs import discover_jobs
from tests.support import executed_plans, plan_operators


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        discover_jobs()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("normalized_charts", 0),
        ("lyric_lines", 0),
        ("pruned_lyric_lines", 0),
        ("pos_tagged_tokens", 0),
        ("reduced_lyrics", 1),
        ("bag_of_words", 1),
        ("lane_batches", 4),
        ("number_one_reigns", 2),
        ("top_artists_by_decade", 3),
    ],
)
def test_job_has_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, name, shuffles
):
    with executed_plans(spark) as plans:
        discover_jobs()[name](spark, sample_dir).write.format("noop").mode(
            "append"
        ).save()
    operators = [operator for plan in plans for operator in plan_operators(plan)]
    assert "Scan" in operators and operators.count("Exchange") == shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", operator)
    ]


@pytest.mark.parametrize(
    "name",
    ["lyric_lines", "pruned_lyric_lines", "clean_lyric_lines", "pos_tagged_tokens"],
)
def test_lyrics_are_preprocessed_once(plan_of, name):
    assert plan_of(name).count("lower(") == 1


def test_pages_are_parsed_once(plan_of):
    assert (
        extract_plan_operators(plan_of("chart_page_rows")).count("ArrowEvalPython") == 1
    )


def test_pending_chart_weeks_prunes_content_columns(plan_of):
    assert not re.search(
        "html|csv_text|song|artist",
        " ".join(re.findall("ReadSchema: .*", plan_of("pending_chart_weeks"))),
    )


def test_number_one_changes_pushes_down_filter_and_limits_groups_before_shuffle(
    plan_of,
):
    plan = plan_of("number_one_changes")
    assert "EqualTo(chart_rank,1)" in plan
    assert extract_plan_operators(plan).index(
        "WindowGroupLimit"
    ) < extract_plan_operators(plan).index("Exchange")


@pytest.mark.parametrize("name", ["token_stream", "pos_tagged_tokens", "nearest_words"])
def test_only_hot_keys_and_block_counts_are_broadcast_at_scale(plan_of, at_scale, name):
    broadcasts = re.findall(r"\) BroadcastExchange\n(.*)", plan_of(name))
    assert all(re.search("_salts|probe_blocks", columns) for columns in broadcasts)
