"""Names, keys and required columns of the lender's tables.

Tables may have extra columns: numeric ones are averaged and categorical ones are encoded.
``days_*`` and ``months_balance`` are relative to the application date; negative means earlier.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

APPLICANT_ID_COL = "sk_id_curr"
LOAN_ID_COL = "sk_id_bureau"
CONTRACT_ID_COL = "sk_id_prev"
TARGET_COL = "target"
FILE_POSITION_COL = "file_pos"
MONTH_COL = "months_balance"
RECEIVED_AT_COL = "received_at"
CONTRACT_STATUS_COL = "name_contract_status"

SPLIT_COL = "split"
SPLITS = ("train", "test")

TRAIN = "application_train"
TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
POS_CASH = "pos_cash_balance"
CREDIT_CARD = "credit_card_balance"
PAYMENTS = "installments_payments"

# Raw text files, stored as tables with file_pos and line columns.
BUREAU_CSV = "bureau_csv"
PREDICTION_LINES = "prediction_lines"
LIBSVM_TABLES = ("sparse_train_lines", "sparse_test_lines")

# Stored models, one row per term.
MODEL_TERMS = "model_terms"

REQUIRED_COLUMNS = {
    TRAIN: (APPLICANT_ID_COL, TARGET_COL, "amt_annuity", "amt_income_total"),
    TEST: (APPLICANT_ID_COL, "amt_annuity", "amt_income_total"),
    BUREAU: (
        LOAN_ID_COL,
        APPLICANT_ID_COL,
        "credit_active",
        "credit_type",
        "days_credit",
        "days_credit_enddate",
        "cnt_credit_prolong",
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "amt_credit_sum_overdue",
    ),
    BUREAU_BALANCE: (LOAN_ID_COL, MONTH_COL, "status"),
    PREVIOUS: (CONTRACT_ID_COL, APPLICANT_ID_COL),
    POS_CASH: (CONTRACT_ID_COL, APPLICANT_ID_COL, CONTRACT_STATUS_COL),
    CREDIT_CARD: (CONTRACT_ID_COL, APPLICANT_ID_COL, CONTRACT_STATUS_COL),
    PAYMENTS: (CONTRACT_ID_COL, APPLICANT_ID_COL),
}

INPUT_TABLES = tuple(REQUIRED_COLUMNS)

# These types are never inferred: a CSV sample with only statuses 0 to 5 must not be read as numeric.
FIXED_TYPES = {
    APPLICANT_ID_COL: "bigint",
    LOAN_ID_COL: "bigint",
    CONTRACT_ID_COL: "bigint",
    TARGET_COL: "int",
    FILE_POSITION_COL: "bigint",
    RECEIVED_AT_COL: "timestamp_ntz",
    CONTRACT_STATUS_COL: "string",
    "status": "string",
    "credit_active": "string",
    "credit_type": "string",
}

# Schemas agreed with the upstream producers of recurring file feeds.
RAW_FILE_SCHEMAS = {
    BUREAU_CSV: """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        days_credit bigint, days_credit_enddate double, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_overdue double, cnt_credit_prolong bigint,
        amt_fee double, remark string
    """,
    BUREAU_BALANCE: """
        sk_id_bureau bigint, months_balance bigint, status string, received_at timestamp_ntz
    """,
    CREDIT_CARD: """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
        amt_credit_limit double, amt_drawings double, amt_drawings_atm double,
        amt_min_instalment double, amt_payment_total double, cnt_drawings bigint,
        name_contract_status string, sk_dpd bigint, sk_dpd_def bigint, received_at timestamp_ntz
    """,
    PAYMENTS: """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version bigint,
        num_instalment_number bigint, days_instalment bigint, days_entry_payment bigint,
        amt_instalment double, amt_payment double, received_at timestamp_ntz
    """,
}
