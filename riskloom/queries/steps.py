"""Standalone queries that each apply one type of feature job operation to a full table.

Each answers a simple question about the data and serves as a template for new features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from riskloom.functions import arithmetic, flags
from riskloom.functions.missing import to_category_string, null_to_zero
from riskloom.operators import aggregate
from riskloom.operators.aggregate import SummaryStats, roll_up
from riskloom.operators.combine import (
    join_summaries,
    join_feature_blocks,
    join_by_position,
    union_with_tag,
)
from riskloom.operators.encoding import OneHotEncoder
from riskloom.operators.features import FeatureTable
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.ordering import number_rows
from riskloom.operators.profiling import missing_profile
from riskloom.operators.schema import (
    category_columns,
    numeric_columns,
    replace_nan_with_null,
)
from riskloom.operators.sparse import SparseFormat, explode_nonzero_entries
from riskloom.plans.applications import select_numeric_features, get_application_split
from riskloom.plans.balances import roll_up_balances
from riskloom.plans.bureau_loans import END_DAY_COL, ZERO_FILL_COLUMNS, clean_loans
from riskloom.plans.payments import (
    DAY_DUE_COL,
    AMOUNT_DUE_COL,
    INSTALMENT_COL,
    AMOUNT_PAID_COL,
)
from riskloom.plans.previous import pivot_decisions
from riskloom.queries.inputs import load, load_applications
from riskloom.runtime import scratch_folder
from riskloom.sources.csv_files import read_csv_with_schema, write_described_csv
from riskloom.sources.dataset import load_table
from riskloom.sources.lines import read_lines
from riskloom.sources.predictions import parse_predictions
from riskloom.sources.records import infer_table
from riskloom.sources.sparse_text import write_ordered_lines
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_CSV,
    CONTRACT_ID_COL,
    CONTRACT_STATUS_COL,
    CREDIT_CARD,
    FILE_POSITION_COL,
    LOAN_ID_COL,
    MONTH_COL,
    PAYMENTS,
    POS_CASH,
    PREDICTION_LINES,
    PREVIOUS,
    RECEIVED_AT_COL,
    SPLIT_COL,
    TARGET_COL,
    TEST,
    TRAIN,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replace_nan_with_null(load_table(spark, data_dir, name))


def _load_previous_application_groups(
    spark: SparkSession, data_dir: str, *columns: str
) -> SkewAwareGroups:
    previous = _table(spark, data_dir, PREVIOUS).select(
        CONTRACT_ID_COL, APPLICANT_ID_COL, *columns
    )
    return SkewAwareGroups.of(previous, APPLICANT_ID_COL)


def _load_numeric_loan_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    loans = _table(spark, data_dir, BUREAU)
    return FeatureTable.from_columns(
        loans, [LOAN_ID_COL], numeric_columns(loans, (LOAN_ID_COL, APPLICANT_ID_COL))
    )


# File I/O


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bureau CSV using its header row and inferred types."""
    return infer_table(load_table(spark, data_dir, BUREAU_CSV)).records


def csv_scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the external model's prediction file using positional columns and inferred types."""
    return infer_table(
        load_table(spark, data_dir, PREDICTION_LINES), header=False
    ).records


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each applicant's previous decisions as a CSV report, and read it back."""
    report = pivot_decisions(_table(spark, data_dir, PREVIOUS))
    output_dir = scratch_folder(spark, "csv")
    return read_csv_with_schema(
        spark, output_dir, **write_described_csv(report, output_dir)
    )


def sparse_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bureau loans as sparse text ordered by loan ID, and read the lines back."""
    output_dir = scratch_folder(spark, "loan-lines")
    write_ordered_lines(
        _load_numeric_loan_features(spark, data_dir),
        output_dir,
        key=LOAN_ID_COL,
        order=LOAN_ID_COL,
        label=LOAN_ID_COL,
    )
    return read_lines(spark, output_dir)


# Projections, filters and unions


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the repayment schedule from payments: contract, instalment, due day and amount due."""
    return _table(spark, data_dir, PAYMENTS).select(
        CONTRACT_ID_COL, INSTALMENT_COL, DAY_DUE_COL, AMOUNT_DUE_COL
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop identifying columns (IDs and arrival times) from the monthly POS/cash records."""
    return _table(spark, data_dir, POS_CASH).drop(
        CONTRACT_ID_COL, APPLICANT_ID_COL, RECEIVED_AT_COL
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train labels with submission column names, for evaluating a submission."""
    labels = load_table(spark, data_dir, TRAIN).select(APPLICANT_ID_COL, TARGET_COL)
    return labels.toDF(*map(str.upper, labels.columns))


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric train features, with the ID and label as separate non-feature columns."""
    return (
        select_numeric_features(load_table(spark, data_dir, TRAIN))
        .wide()
        .drop(FILE_POSITION_COL)
    )


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each train applicant's categorical columns, identified by data type."""
    train = load_table(spark, data_dir, TRAIN)
    return train.select(APPLICANT_ID_COL, *category_columns(train))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to bureau loans that end after the application date."""
    loans = load_table(spark, data_dir, BUREAU)
    return loans.filter(flags.ends_in_future(END_DAY_COL)).select(
        LOAN_ID_COL, APPLICANT_ID_COL, END_DAY_COL
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly POS/cash and card records by column name, allowing missing columns."""
    return union_with_tag(
        {name: _table(spark, data_dir, name) for name in (POS_CASH, CREDIT_CARD)},
        "table_name",
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unlabelled test applications from the train/test union."""
    return get_application_split(
        replace_nan_with_null(load_applications(spark, data_dir)), "test"
    )


# Joins


def left_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each previous application's credit to its total paid; NULL without payments."""
    credit_amounts = _table(spark, data_dir, PREVIOUS).select(
        CONTRACT_ID_COL, "amt_credit"
    )
    return join_summaries(credit_amounts, [group_sum(spark, data_dir)], CONTRACT_ID_COL)


def align_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan contract's fraction of past-due months to its payment count."""
    return join_summaries(
        group_mean(spark, data_dir), [group_count(spark, data_dir)], CONTRACT_ID_COL
    )


def join_back_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the card's lifetime drawing count to each monthly card record."""
    cards = load_table(spark, data_dir, CREDIT_CARD).select(
        CONTRACT_ID_COL, MONTH_COL, "cnt_drawings"
    )
    aggregates = {"total_drawings": F.sum(null_to_zero("cnt_drawings"))}
    return SkewAwareGroups.of(cards, CONTRACT_ID_COL).with_totals(aggregates).rows()


def join_back_row_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the days since the applicant's preceding approval to approved rows; NULL otherwise."""
    groups = _load_previous_application_groups(
        spark, data_dir, CONTRACT_STATUS_COL, "days_decision"
    )
    approval_day = when(col(CONTRACT_STATUS_COL) == "Approved", col("days_decision"))
    return groups.with_gap(
        "days_since_approval", approval_day, ties=[CONTRACT_ID_COL]
    ).rows()


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join POS/cash and card rollups to all applicants, suffixing shared columns with _x and _y."""
    applications = load_applications(spark, data_dir)
    applicants = FeatureTable.from_columns(
        applications, [SPLIT_COL, APPLICANT_ID_COL], []
    )
    rollups = map(roll_up_balances, load(spark, data_dir, POS_CASH, CREDIT_CARD))
    blocks = [
        FeatureTable.from_columns(rollup, [APPLICANT_ID_COL]) for rollup in rollups
    ]
    return join_feature_blocks(applicants, blocks, APPLICANT_ID_COL).wide()


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test application's loan amount to both predicted probabilities by row position."""
    test, lines = load(spark, data_dir, TEST, PREDICTION_LINES)
    amounts = (
        replace_nan_with_null(test)
        .orderBy(FILE_POSITION_COL, APPLICANT_ID_COL)
        .select(APPLICANT_ID_COL, "amt_credit")
    )
    return join_by_position(number_rows(amounts), parse_predictions(lines)).drop(
        FILE_POSITION_COL
    )


# Aggregates


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly reports for each bureau loan."""
    return roll_up(
        load_table(spark, data_dir, BUREAU_BALANCE),
        LOAN_ID_COL,
        {"n_reports": count("*")},
    )


def group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's bureau loans by credit type."""
    return aggregate.value_counts(
        load_table(spark, data_dir, BUREAU), APPLICANT_ID_COL, "credit_type"
    )


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's active, closed and sold bureau loans; NULL where there are none."""
    aggregates = aggregate.pivot_counts(
        "credit_active", ("Active", "Closed", "Sold"), "n_"
    )
    return roll_up(load_table(spark, data_dir, BUREAU), APPLICANT_ID_COL, aggregates)


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last recorded month for each card."""
    aggregates = {"first_month": F.min(MONTH_COL), "last_month": F.max(MONTH_COL)}
    return roll_up(
        load_table(spark, data_dir, CREDIT_CARD), CONTRACT_ID_COL, aggregates
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments made on each contract, excluding missed instalments."""
    return roll_up(
        _table(spark, data_dir, PAYMENTS),
        CONTRACT_ID_COL,
        {"n_payments": count(AMOUNT_PAID_COL)},
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount paid on each contract."""
    aggregates = {"total_paid": arithmetic.total(AMOUNT_PAID_COL)}
    return roll_up(_table(spark, data_dir, PAYMENTS), CONTRACT_ID_COL, aggregates)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of past-due months for each POS/cash loan."""
    aggregates = {"late_share": arithmetic.share(col("sk_dpd") > 0)}
    return roll_up(load_table(spark, data_dir, POS_CASH), CONTRACT_ID_COL, aggregates)


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sales channels in each applicant's previous applications."""
    aggregates = {"n_channels": count_distinct("channel_type")}
    return roll_up(load_table(spark, data_dir, PREVIOUS), APPLICANT_ID_COL, aggregates)


def rollup_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every numeric column per card."""
    cards = _table(spark, data_dir, CREDIT_CARD)
    numeric_cols = numeric_columns(cards, (CONTRACT_ID_COL, APPLICANT_ID_COL))
    return roll_up(
        cards, CONTRACT_ID_COL, SummaryStats(means=numeric_cols).aggregates()
    )


def rollup_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and minimum of every numeric column per POS/cash loan."""
    records = _table(spark, data_dir, POS_CASH)
    numeric_cols = numeric_columns(records, (CONTRACT_ID_COL, APPLICANT_ID_COL))
    return roll_up(
        records,
        CONTRACT_ID_COL,
        SummaryStats(maxima=numeric_cols, minima=numeric_cols).aggregates(),
    )


def null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each train column's missing rate by label, to detect informative missingness."""
    return missing_profile(load_table(spark, data_dir, TRAIN), by=[TARGET_COL])


# Window aggregates and ranking


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application with the applicant's previous application count."""
    return (
        _load_previous_application_groups(spark, data_dir)
        .with_totals({"nb_app": count("*")})
        .rows()
    )


def window_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application with the applicant's count of distinct reject reasons."""
    groups = _load_previous_application_groups(spark, data_dir, "code_reject_reason")
    return groups.with_totals({}, distinct={"n_reasons": "code_reject_reason"}).rows()


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application's term with the applicant's mean term."""
    groups = _load_previous_application_groups(spark, data_dir, "cnt_payment")
    return groups.with_totals({"mean_term": avg("cnt_payment")}).rows()


def window_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each applicant's consecutive previous applications."""
    groups = _load_previous_application_groups(spark, data_dir, "days_decision")
    return groups.with_gap("gap_days", "days_decision", ties=[CONTRACT_ID_COL]).rows()


def sort_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each applicant's previous applications by decision date, latest first and NULLs last."""
    groups = _load_previous_application_groups(spark, data_dir, "days_decision")
    ranked = groups.with_gap(
        "gap", -col("days_decision"), ties=[CONTRACT_ID_COL], rank="recency"
    )
    return ranked.rows().drop("gap")


# Column expressions and encoding


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of granted to requested credit for each previous application."""
    granted_ratio = arithmetic.ratio("amt_credit", "amt_application").alias(
        "granted_to_asked"
    )
    return load_table(spark, data_dir, PREVIOUS).select(CONTRACT_ID_COL, granted_ratio)


def negate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's age in days by negating ``days_birth``."""
    age = (-col("days_birth")).alias("age_days")
    return load_applications(spark, data_dir).select(SPLIT_COL, APPLICANT_ID_COL, age)


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau loan's amounts and counts, filling missing values with 0."""
    return clean_loans(load_table(spark, data_dir, BUREAU)).select(
        LOAN_ID_COL, *ZERO_FILL_COLUMNS
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau loan's scheduled term as an integer number of days."""
    term = (col(END_DAY_COL) - col("days_credit")).try_cast("long").alias("term_days")
    return _table(spark, data_dir, BUREAU).select(LOAN_ID_COL, term)


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each previous application's term to a string, treating missing as its own category."""
    term = to_category_string("cnt_payment").alias("term")
    return load_table(spark, data_dir, PREVIOUS).select(CONTRACT_ID_COL, term)


def active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bureau loan is considered open."""
    is_open = flags.open_flag("credit_active").alias("is_open")
    return load_table(spark, data_dir, BUREAU).select(
        LOAN_ID_COL, "credit_active", is_open
    )


def future_end_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bureau loan ends after the application date."""
    ends_in_future = flags.future_end_flag(END_DAY_COL).alias("ends_later")
    return _table(spark, data_dir, BUREAU).select(
        LOAN_ID_COL, END_DAY_COL, ends_in_future
    )


def to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each bureau loan's non-zero numeric features into (index, value) rows."""
    return explode_nonzero_entries(_load_numeric_loan_features(spark, data_dir)).drop(
        "entry"
    )


def format_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bureau loan's numeric features as an unlabelled sparse text line."""
    features = _load_numeric_loan_features(spark, data_dir)
    return features.frame.select(
        LOAN_ID_COL, SparseFormat().line(features).alias("line")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode bureau loans and return all indicators in long format, including zeros."""
    loans = load_table(spark, data_dir, BUREAU)
    return OneHotEncoder.fit(loans).encode(loans, [LOAN_ID_COL], []).long()


def one_hot_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's active one-hot indicators, with indices shared by train and test."""
    applications = load_applications(spark, data_dir)
    encoder = OneHotEncoder.fit(applications.drop(SPLIT_COL))
    indicators = encoder.indicators(applications, [SPLIT_COL, APPLICANT_ID_COL])
    return indicators.withColumnRenamed("place", "feature_index")
