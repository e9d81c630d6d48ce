"""Tests for rollup, feature and audit queries against hand-computed results on a small dataset.

Applicant 1 has typical records with missing values and duplicates, 2 has only missing values and
zeros, 3 has no history, and 9 is an orphan key absent from both application tables.
"""

from math import exp
from math import inf as INF
from math import nan as NAN

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.queries.catalog import discover_queries
from tests.support import rows

_ = None

# Table name -> (populated columns, rows). All other columns are NULL.
TABLES = {
    "application_train": (
        "sk_id_curr file_pos target amt_income_total flag_own_car",
        [(1, 0, 1, 100.0, "Y"), (2, 1, 0, 0.0, "Y"), (4, 2, 0, -1.0, _)],
    ),
    "application_test": (
        "sk_id_curr file_pos amt_income_total flag_own_car",
        [(3, 0, NAN, "y")],
    ),
    "bureau": (
        "sk_id_bureau sk_id_curr amt_credit_sum amt_credit_sum_debt",
        [(11, 1, 150.0, 50.0), (12, 1, 50.0, NAN), (13, 1, _, _)]
        + [(21, 2, 0.0, -5.0), (91, 9, 1.0, _)],
    ),
    "bureau_balance": (
        "sk_id_bureau months_balance status",
        [
            (11, -3, "2"),
            (11, -3, "2"),
            (11, -1, "0"),
            (12, -3, "1"),
            (12, -5, "1"),
            (21, 0, "9"),
        ]
        + [(77, 0, "5")],
    ),
    "previous_application": (
        "sk_id_prev sk_id_curr amt_application amt_credit name_contract_status days_decision",
        [
            (101, 1, 10.0, 80.0, "Approved", -9),
            (102, 1, NAN, 0.0, "Approved", -4),
            (103, 1, 40.0, 10.0, "Declined", -7),
            (104, 1, 40.0, _, _, _),
            (201, 2, _, _, "approved", _),
        ],
    ),
    "pos_cash_balance": (
        "sk_id_prev sk_id_curr months_balance cnt_instalment_future name_contract_status sk_dpd",
        [(101, 1, -3, 4.0, "Active", 0)] * 2
        + [
            (102, 1, -12, NAN, _, 9),
            (201, 2, -25, _, "Signed", _),
            (101, _, -1, 1.0, "Demand", 1),
        ],
    ),
    "credit_card_balance": (
        "sk_id_prev sk_id_curr months_balance amt_balance amt_credit_limit name_contract_status",
        [(101, 1, -1, 50.0, 100.0, "Active")] * 2
        + [(102, 1, -2, 20.0, 0.0, "active"), (102, 1, -4, NAN, 40.0, "Active")]
        + [(201, 2, -1, 0.0, 0.0, "nan")],
    ),
    "installments_payments": (
        "sk_id_prev sk_id_curr num_instalment_version num_instalment_number days_instalment "
        "days_entry_payment amt_instalment amt_payment",
        [(101, 1, 1, 1, -60, -54, 10.0, 5.0)] * 2
        + [
            (101, 1, 2, 2, -30, -33, 20.0, 20.0),
            (555, 1, 0, 4, -10, _, 20.0, NAN),
            (102, 2, _, _, _, _, 0.0, 3.0),
            (101, _, 1, 1, -1, -1, 1.0, 1.0),
        ],
    ),
    "model_terms": (
        "term_id model_id block column_name category fill low high weight",
        [
            (1, 1, "intercept", _, _, 1.0, 1.0, 1.0, 99.0),
            (2, 2, "intercept", _, _, 1.0, 1.0, 1.0, -1.0),
            (3, 2, "application_features", "amt_income_total", _, 9.0, 0.0, 2.0, 0.25),
            (4, 2, "application_features", "flag_own_car", "y", 7.0, 0.0, 9.0, 2.0),
            (5, 2, "application_features", "flag_own_car", "y", 7.0, 0.0, 9.0, 2.0),
            (
                6,
                2,
                "application_features",
                "flag_own_car",
                "unheard of",
                7.0,
                0.0,
                9.0,
                5.0,
            ),
            (7, 2, "application_features", "flag_own_car_y", _, 3.0, 0.0, 9.0, -1.0),
            (
                8,
                2,
                "pos_cash_rollup",
                "name_contract_status",
                "Active",
                0.5,
                0.0,
                1.0,
                1.0,
            ),
        ],
    ),
}

EXPECTED = {
    "payments_rollup": [
        (
            1,
            1,
            2,
            -40,
            -47,
            15,
            10,
            555,
            2,
            4,
            -10,
            -33,
            20,
            20,
            101,
            0,
            1,
            -60,
            -54,
            10,
            5,
        ),
        (2, _, _, _, _, 0, 3, 102, _, _, _, _, 0, 3, 102, _, _, _, _, 0, 3),
    ],
    "pos_cash_rollup": [(1, -6, _, 4, 3, _, 2, 3), (2, -25, _, _, _, _, 1, 2)],
    "credit_card_rollup": [
        (1, -2, 40, 60, *[_] * 7, 2, 1),
        (2, -1, 0, 0, *[_] * 7, 1, 2),
    ],
    "pos_recent_rollups": [
        (1, 3, 2, 1, 1, 0, 0, 4),
        (1, 6, 2, 1, 1, 0, 0, 4),
        (1, 12, 3, 2, 2, 3, 9, 4),
        (1, 24, 3, 2, 2, 3, 9, 4),
    ],
    "contract_payment_rollup": [
        (1, 2, 1, 1.5, 2, 15, 15, 0.375),
        (2, 1, 0, 0, 0, 3, _, _),
    ],
    "payment_discipline": [
        (1, 4, 1, 2 / 3, 4, 6, 2 / 3, 0.5),
        (2, 1, 0, _, _, _, 0, INF),
    ],
    "card_utilisation": [(1, 2, 4, 1, 0.5, 0.5, 1 / 3, 0.5), (2, 1, 1, 0, _, _, _, _)],
    "bureau_arrears_profile": [
        (1, 3, 2, 2, 2, 2, -3),
        (2, 1, 1, 0, 0, _, _),
        (9, 1, 0, 0, 0, _, _),
    ],
    "previous_decision_pivot": [(1, 4, 2, 1, _, _, 10, 40, -4, -7), (2, 1, *[_] * 8)],
    "applicant_debt_share": [
        ("test", 3, _, _, _, _, _),
        ("train", 1, 1, 50, 200, 0.25, 0.5),
        ("train", 2, 0, -5, 0, -INF, -INF),
        ("train", 4, 0, _, _, _, _),
    ],
    "key_integrity_audit": [
        ("bureau", "sk_id_curr", 5, 0, 1, 1, 2, 3, _),
        ("bureau_balance", "sk_id_bureau", 7, 0, 1, 1, 2, 3, _),
        ("credit_card_balance", "sk_id_curr", 5, 0, 0, 0, 2, 4, _),
        ("credit_card_balance", "sk_id_prev", 5, 0, 0, 0, 2, 2, 0),
        ("installments_payments", "sk_id_curr", 6, 1, 0, 0, 2, 4, _),
        ("installments_payments", "sk_id_prev", 6, 0, 1, 1, 3, 4, 1),
        ("pos_cash_balance", "sk_id_curr", 5, 1, 0, 0, 2, 3, _),
        ("pos_cash_balance", "sk_id_prev", 5, 0, 0, 0, 2, 3, 0),
        ("previous_application", "sk_id_curr", 5, 0, 0, 0, 2, 4, _),
    ],
    "history_coverage": [
        ("test", 3, _, _, _, _, _, _, 0),
        ("train", 1, 3, 5, 4, 3, 4, 4, 6),
        ("train", 2, 1, 1, 1, 1, 1, 1, 6),
        ("train", 4, _, _, _, _, _, _, 0),
    ],
    "default_rate_by_category": [
        ("flag_own_car", "Y", 2, 0, 1, 0.5),
        ("flag_own_car", "y", 0, 1, 0, _),
    ],
    "saved_model_scores": [
        (3, 2, 3, pytest.approx(1 / (1 + exp(-(-1 + 0.5 + 4 - 3 + 0.5)))))
    ],
}


@pytest.fixture(scope="module")
def run(spark, tiny_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("hand-worked")
    for name, (columns, data) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in data]
        table = pa.Table.from_pylist(
            records, pq.read_schema(f"{tiny_dir}/{name}.parquet")
        )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return lambda query_name: discover_queries()[query_name](spark, str(input_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert rows(run(name)) == EXPECTED[name]


def test_previous_application_rollup_computes_means_shares_and_count(run):
    expected_features = {
        "amt_annuity": (_, _),
        "amt_application": (30, _),
        "amt_credit": (30, _),
        "amt_down_payment": (_, _),
        "rate_interest": (_, _),
        "days_decision": (-20 / 3, _),
        "cnt_payment": (_, _),
        "days_first_due": (_, _),
        "name_contract_status_Approved": (0.5, 0),
        "name_contract_status_Declined": (0.25, 0),
        "name_contract_status_approved": (0, 1),
        "nb_app": (4, 1),
    }
    assert rows(run("previous_application_rollup")) == [
        (applicant_id, feature_index, name, values[applicant_id - 1])
        for applicant_id in (1, 2)
        for feature_index, (name, values) in enumerate(expected_features.items())
    ]


def test_feature_profile_distinguishes_missing_values_from_sentinel(run):
    feature_filter = "feature IN ('amt_income_total', 'debt_credit_ratio')"
    assert rows(
        run("feature_matrix_profile").filter(feature_filter).drop("feature_index")
    ) == [
        ("defaulted", "amt_income_total", 1, 0, 0, 0, 0, 100, 100, 100),
        ("defaulted", "debt_credit_ratio", 1, 0, 0, 0, 0, 0.25, 0.25, 0.25),
        ("repaid", "amt_income_total", 2, 0, 0, 1, 1, -0.5, -1, 0),
        ("repaid", "debt_credit_ratio", 2, 1, 1, 0, 0, _, _, _),
        ("test", "amt_income_total", 1, 1, 0, 0, 0, _, _, _),
        ("test", "debt_credit_ratio", 1, 1, 0, 0, 0, _, _, _),
    ]
