"""Check the physical plans of core queries for scans, shuffles and Python UDF evaluation."""

import re

import pytest

from spendsift.catalog import all_queries


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(name, mode="formatted"):
        all_queries()[name](spark, tiny_data).explain(mode)
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize("name", ["clean_cells", "normalize_money", "normalize_dates"])
def test_cleaning_only_scans_filters_and_projects(plan_of, name):
    assert set(operators(plan_of(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


@pytest.mark.parametrize(
    "name", ["sign_profile", "source_reconciliation", "day_first_sources"]
)
def test_file_level_reports_use_one_scan_and_one_shuffle(plan_of, name):
    nodes = operators(plan_of(name))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 1)


def test_unused_columns_are_pruned(plan_of):
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan_of("rolling_spend")))
    assert "posted_date" in read_schemas
    assert not re.search("description|memo|category|entry_date|loaded_at", read_schemas)


@pytest.mark.parametrize(
    "name", ["monthly_totals_any_date", "group_slice", "rule_conflicts"]
)
def test_keywords_are_matched_once_and_sign_modes_are_not_broadcast(plan_of, name):
    nodes = operators(plan_of(name))
    assert nodes.count("ArrowEvalPython") == nodes.count("SortMergeJoin") == 1
    assert "BroadcastExchange" not in nodes


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name", ["scan_statements", "load_report", "record_repair_audit", "scan_enriched"]
)
def test_file_contents_are_scanned_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"ReadSchema: .*file_(?:bytes|text)", plan)) == 1
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert not re.search("file_bytes|file_text|body|records#", shuffle_inputs)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert operators(plan_of("top_merchants")).count("WindowGroupLimit") == 2


@pytest.mark.parametrize("name", ["source_reconciliation", "monthly_totals_any_date"])
def test_codegen_methods_stay_under_jit_size_limit(plan_of, settings, name):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))))
        < 8000
    )
