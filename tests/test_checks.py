"""Tests for data quality checks on invalid input."""

import pytest

from lateline.operators.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    WARN,
    Check,
    build_check_report,
    reconcile,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df


def make_categories_df(spark, *values):
    return make_df(spark, "delay_category string", list(zip(values)))


def test_report_counts_failures_for_every_check(spark):
    models = {
        "bad": make_categories_df(spark, "a", "a", "a", "", "A", "A", None, None, None),
        "empty": make_categories_df(spark),
    }
    check_specs = [(NOT_NULL,), (UNIQUE,), (ACCEPTED_VALUES, WARN, ("a", ""))]
    report_df = build_check_report(
        models,
        [
            Check(model, "delay_category", *spec)
            for model in models
            for spec in check_specs
        ],
    )
    failed = [
        ("bad", NOT_NULL, 3, "error"),
        ("bad", UNIQUE, 2, "error"),
        ("bad", ACCEPTED_VALUES, 1, "warn"),
    ]
    passed = [("empty", name, 0, "pass") for name, *_ in check_specs]
    assert_same_rows(
        report_df.select("model", "check_name", "failures", "status"), failed + passed
    )


@pytest.mark.parametrize("definition", [("not_nul",), (NOT_NULL, "fatal")])
def test_rejects_unknown_check_name_or_severity(definition):
    with pytest.raises(ValueError, match="unknown"):
        Check("model", "column", *definition)


def test_reconcile_detects_category_mismatch_when_totals_match(spark):
    reconciliation_df = reconcile(
        make_categories_df(spark, "minor", "minor", "severe"),
        make_categories_df(spark, "minor", None, "severe"),
    )
    expected = [
        ("total", None, 3, 3, True),
        ("category", "minor", 2, 1, False),
        ("category", "severe", 1, 1, True),
        ("category", None, 0, 1, False),
    ]
    assert_same_rows(reconciliation_df, expected)
