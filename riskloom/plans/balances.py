"""Features from the monthly balances of this lender's POS loans, cash loans and credit cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    struct,
    when,
)

from riskloom.functions.arithmetic import (
    finite_or_null,
    is_infinite,
    mean,
    ratio,
    share,
    total,
)
from riskloom.functions.columns import array_literal, alias_columns
from riskloom.functions.missing import to_category_string
from riskloom.operators.aggregate import (
    ROW_COUNT_COL,
    SummaryStats,
    build_merge_aggregates,
    build_partial_aggregates,
    roll_up,
)
from riskloom.operators.encoding import OrdinalEncoder
from riskloom.operators.schema import numeric_columns, replace_nan_with_null
from riskloom.tables import (
    APPLICANT_ID_COL,
    CONTRACT_ID_COL,
    CONTRACT_STATUS_COL,
    MONTH_COL,
    RECEIVED_AT_COL,
)

# Lookback horizons, in months.
HORIZONS = (3, 6, 12, 24)


def roll_up_balances(
    balances: DataFrame, encoder: OrdinalEncoder | None = None
) -> DataFrame:
    """Compute numeric means, the distinct status count and the maximum status code per applicant."""
    encoder = encoder or OrdinalEncoder.fit(balances, CONTRACT_STATUS_COL)
    mean_aggs = {
        name: mean(name)
        for name in numeric_columns(balances, (CONTRACT_ID_COL, APPLICANT_ID_COL))
    }
    status_aggs = {
        "nunique_status": encoder.count_distinct("_status_code"),
        "nunique_status2": F.max("_status_code"),
    }
    encoded = encoder.encode(replace_nan_with_null(balances), "_status_code")
    return roll_up(encoded, APPLICANT_ID_COL, mean_aggs | status_aggs)


def roll_up_by_horizon(
    balances: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate POS and cash loan balances per applicant and lookback horizon in months.

    Records are pre-aggregated within the shortest horizon that contains them, so only the partial
    aggregates are exploded across the longer horizons.
    """
    summary = SummaryStats(means=["sk_dpd", "cnt_instalment_future"], maxima=["sk_dpd"])
    agg_specs = summary.folds()
    shortest_horizon = coalesce(
        *(when(col(MONTH_COL) >= -h, h) for h in sorted(horizons))
    )
    recent_balances = replace_nan_with_null(
        balances.filter(col(MONTH_COL) >= -max(horizons))
    ).withColumns(
        {
            "shortest": shortest_horizon,
            CONTRACT_STATUS_COL: to_category_string(CONTRACT_STATUS_COL),
        }
    )
    exploded = (
        roll_up(
            recent_balances,
            [APPLICANT_ID_COL, CONTRACT_ID_COL, CONTRACT_STATUS_COL, "shortest"],
            build_partial_aggregates(agg_specs),
        )
        .withColumn("horizon_months", explode(array_literal(horizons, "int")))
        .filter("horizon_months >= shortest")
    )
    distinct_counts = {
        "n_contracts": count_distinct(CONTRACT_ID_COL),
        "n_statuses": count_distinct(CONTRACT_STATUS_COL),
    }
    aggregated = roll_up(
        exploded,
        [APPLICANT_ID_COL, "horizon_months"],
        build_merge_aggregates(agg_specs) | distinct_counts,
    )
    return aggregated.withColumns(summary.finished()).select(
        APPLICANT_ID_COL,
        "horizon_months",
        ROW_COUNT_COL,
        *distinct_counts,
        "mean_sk_dpd",
        "max_sk_dpd",
        "mean_cnt_instalment_future",
    )


def compute_credit_utilisation(cards: DataFrame) -> DataFrame:
    """Compute credit card utilisation (balance / limit) statistics per applicant.

    A balance with a limit of 0 gives infinite utilisation. It counts as over the limit, but is
    excluded from the mean and the maximum.
    """
    utilisation = col("utilisation")
    return roll_up(
        replace_nan_with_null(cards).withColumn(
            "utilisation", ratio("amt_balance", "amt_credit_limit")
        ),
        APPLICANT_ID_COL,
        {
            "n_cards": count_distinct(CONTRACT_ID_COL),
            ROW_COUNT_COL: count("*"),
            "n_infinite": count_if(is_infinite(utilisation)),
            "mean_utilisation": mean(finite_or_null(utilisation)),
            "max_utilisation": F.max(finite_or_null(utilisation)),
            "over_limit_share": share(utilisation > 1),
            "overall_utilisation": ratio(
                total("amt_balance"), total("amt_credit_limit")
            ),
        },
    )


def get_latest_card_state(cards: DataFrame) -> DataFrame:
    """Return the latest record and the distinct status count per card. Supports streaming input.

    Records are ordered by month, then arrival time, so late-arriving data for an older month never
    overwrites a newer month. The remaining fields only act as deterministic tie-breakers.
    """
    state_cols = [
        MONTH_COL,
        RECEIVED_AT_COL,
        "amt_balance",
        "amt_credit_limit",
        "sk_dpd",
    ]
    # Streaming does not support count_distinct. The set's size is bounded by the number of statuses.
    status_count = size(collect_set(to_category_string(CONTRACT_STATUS_COL))).cast(
        "long"
    )
    aggregates = {
        "newest": F.max(struct(*state_cols, APPLICANT_ID_COL)),
        "nunique_status": status_count,
    }
    latest_fields = {
        name: col("newest")[name] for name in (APPLICANT_ID_COL, *state_cols)
    }
    aggregated = roll_up(replace_nan_with_null(cards), CONTRACT_ID_COL, aggregates)
    return aggregated.select(
        CONTRACT_ID_COL, *alias_columns(latest_fields), "nunique_status"
    )
