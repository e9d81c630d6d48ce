"""Tests for bureau loan features against hand-computed expected values."""

import math

import pytest

from riskloom.plans.bureau_loans import (
    enrich_loans,
    group_loans_by_applicant,
    with_mean_end_gap,
)
from riskloom.plans.bureau_reports import (
    summarise_status_history,
    compute_status_transitions,
)
from riskloom.plans.bureau_rollup import roll_up_loans
from riskloom.runtime import create_small_dataframe
from tests.support import rows

INF = math.inf

LOAN_SCHEMA = """
    sk_id_curr long, sk_id_bureau long, credit_active string, credit_type string, days_credit long,
    days_credit_enddate double, amt_credit_sum double, amt_credit_sum_debt double,
    amt_credit_sum_overdue double, cnt_credit_prolong long
"""
LOANS = [
    (1, 11, "Active", "card", -10, 300, 1000, 500, 50, 1),
    (1, 12, "Closed", "car", -100, 0, 2000, None, None, None),
    (1, 13, "Sold", "card", -100, 100, 1000, 500, 0, 2),
    (1, 14, None, None, -400, math.nan, None, 0, 0, 0),
    (2, 21, "Closed", None, -5, -1, 0, 0, 7, 0),
    (3, 31, "Active", "car", -20, 40, 0, -8, 0, 0),
    (4, 41, "Active", "car", None, 0.9, 1, 1, 0, 0),
    (4, 42, "Active", "car", None, 1.1, 1, 1, 0, 0),
    (4, 43, "Active", "car", -3, 1.8, 1, 1, 0, 0),
    (4, 44, "Active", "car", None, 5.7, 1, 1, 0, 0),
]
BUREAU_BALANCE_ROWS = [
    (11, 0, "C"),
    (11, -1, "0"),
    (11, -2, "0"),
    (11, -3, None),
    (12, -5, "X"),
    (13, -1, None),
]


@pytest.fixture(scope="module")
def loans(spark):
    return create_small_dataframe(spark, LOANS, LOAN_SCHEMA)


@pytest.fixture(scope="module")
def reports(spark):
    return create_small_dataframe(
        spark,
        BUREAU_BALANCE_ROWS,
        "sk_id_bureau long, months_balance long, status string",
    )


def test_status_summary_uses_null_for_absent_statuses_and_omits_all_null_loans(reports):
    assert rows(summarise_status_history(reports)) == [
        (11, 2, None, None, None, None, None, 1, None, 4, -3, 0),
        (12, None, None, None, None, None, None, None, 1, 1, -5, -5),
    ]


def test_computes_day_gaps_between_loans(loans, reports):
    gaps_df = enrich_loans(loans, reports).select(
        "sk_id_bureau", "days_diff", "days_enddate_diff"
    )
    assert rows(gaps_df.where("sk_id_bureau < 40")) == [
        (11, 0, 200),
        (12, 90, None),
        (13, 0, 0),
        (14, 300, None),
        (21, 0, None),
        (31, 0, 0),
    ]
    mean_gaps_df = with_mean_end_gap(group_loans_by_applicant(loans)).rows()
    assert rows(mean_gaps_df.select("sk_id_curr", "avg_enddate_future").distinct()) == [
        (1, 100),
        (2, None),
        (3, 0),
        (4, 0.75),
    ]


def test_enrich_loans_adds_applicant_aggregates(loans, reports):
    aggregates_df = enrich_loans(loans, reports).select(
        "sk_id_curr",
        "bureau_loan_count",
        "bureau_loan_types",
        "average_loan_type",
        "active_loans_percentage_test",
        "credit_enddate_percentage",
        "debt_credit_ratio",
        "overdue_debt_ratio",
        "avg_creditdays_prolonged",
    )
    assert rows(aggregates_df.distinct()) == [
        (1, 4, 2, 2, 0.75, 0.5, 0.25, 0.05, 0.75),
        (2, 1, 0, INF, 0, 0, None, INF, 0),
        (3, 1, 1, 1, 1, 1, -INF, 0, 0),
        (4, 4, 1, 4, 1, 1, 1, 0, 0),
    ]


def test_rollup_matches_mean_of_enriched_loans(loans, reports):
    enriched_pdf = enrich_loans(loans, reports).toPandas().drop(columns="sk_id_bureau")
    expected = enriched_pdf.groupby("sk_id_curr").mean(numeric_only=True)
    actual = (
        roll_up_loans(loans, reports)
        .wide()
        .toPandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    assert list(actual.columns[: len(expected.columns)]) == list(expected.columns)
    assert actual[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )
    assert actual.loc[1, ["status_0", "credit_type_card", "buro_count"]].tolist() == [
        2,
        0.5,
        4,
    ]


def test_transitions_use_latest_report_and_skip_missing_months(spark):
    data = [
        (-5, "0", 1),
        (-5, "1", 2),
        (-4, "2", 1),
        (-4, None, 1),
        (-3, None, 1),
        (-1, "C", 1),
    ]
    reports_df = create_small_dataframe(
        spark, data, "months_balance long, status string, received_at long"
    )
    assert rows(
        compute_status_transitions(reports_df.selectExpr("*", "1L AS sk_id_bureau"))
    ) == [
        ("1", "2", 1, 1.0),
        ("2", "nan", 1, 1.0),
    ]
