"""Score applications with a model stored as a table of terms, and evaluate it against labels.

A term identifies a feature by block, column and optional category. It holds the fill value for
missing data, the clipping bounds, and a weight in log-odds per unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
    zip_with,
)

from riskloom.errors import InputError
from riskloom.functions.columns import array_literal
from riskloom.functions.missing import nan_to_null, null_to_zero
from riskloom.operators.aggregate import ROW_COUNT_COL, SUM
from riskloom.operators.combine import join_feature_blocks
from riskloom.operators.encoding import SHARES_COL, OneHotEncoder
from riskloom.operators.features import FEATURES_COL, FeatureTable, get_slot_offsets
from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.operators.schema import category_columns
from riskloom.plans.applications import NON_FEATURE_COLUMNS, encode_applications
from riskloom.plans.balances import roll_up_balances
from riskloom.plans.bureau_rollup import roll_up_loans
from riskloom.plans.payments import roll_up_payments
from riskloom.plans.previous import roll_up_previous
from riskloom.runtime import run_concurrently
from riskloom.sources.predictions import P_DEFAULT_COL
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    TARGET_COL,
    Tables,
)

# Feature block names used by model terms, and the source table of each history block.
INTERCEPT = "intercept"
APPLICATION_BLOCK = "application_features"
HISTORY_BLOCKS = {
    "previous_application_rollup": PREVIOUS,
    "bureau_rollup": BUREAU,
    "pos_cash_rollup": POS_CASH,
    "credit_card_rollup": CREDIT_CARD,
    "payments_rollup": PAYMENTS,
}

_TERMS_SCHEMA = "array<struct<fill:double,low:double,high:double,weight:double>>"

# A feature table and its mapping from (column, category or None) to feature index.
_IndexedBlock = tuple[FeatureTable, dict[tuple[str, str | None], int]]


@dataclass(frozen=True)
class StoredModel:
    """The terms of one model version."""

    model_id: int
    terms: Sequence[Row]

    @classmethod
    def newest(cls, terms_df: DataFrame) -> StoredModel:
        """Load the version with the highest ``model_id`` from a table of terms."""
        model_id = terms_df.agg(F.max("model_id")).first()[0]
        if model_id is None:
            raise InputError("The model store holds no term.")
        terms = terms_df.filter(col("model_id") == model_id).collect()
        return cls(model_id, sorted(terms, key=lambda term: term.term_id))

    def score(self, applications: DataFrame, histories: Tables) -> DataFrame:
        """Return model_id, n_filled and p_default for each application, without refitting.

        A term whose feature is NULL or unknown uses its fill value and counts towards n_filled,
        unless it is the intercept. A category that does not occur in the data has the value 0.
        """
        blocks = [APPLICATION_BLOCK, *HISTORY_BLOCKS]
        builders = (
            partial(self._parts, block, applications, histories) for block in blocks
        )
        tables, indices, width = [], {}, 0
        for block, parts in zip(
            blocks, run_concurrently(applications.sparkSession, builders)
        ):
            for table, local_indices in parts:
                indices |= {
                    (block, *feature): width + i for feature, i in local_indices.items()
                }
                tables.append(table)
                width += table.width
        joined = join_feature_blocks(tables[0], tables[1:], APPLICANT_ID_COL)

        # Terms with no matching feature map to an extra trailing index whose value is always NULL.
        terms = [[] for _ in range(width + 1)]
        term_counts = [0] * (width + 1)
        for term in self.terms:
            index = indices.get((term.block, term.column_name, term.category), width)
            terms[index].append(
                {name: term[name] for name in ("fill", "low", "high", "weight")}
            )
            term_counts[index] += term.block != INTERCEPT
        values = array_append(joined.values(), lit(None).cast("double"))
        contributions = zip_with(
            values, array_literal(terms, _TERMS_SCHEMA), _feature_contribution
        )
        fill_counts = zip_with(values, array_literal(term_counts, "int"), _if_missing)
        log_odds = aggregate(contributions, lit(0.0), lambda acc, x: acc + x)
        return joined.frame.select(
            *joined.carried,
            lit(self.model_id).cast("long").alias("model_id"),
            aggregate(fill_counts, lit(0), lambda acc, x: acc + x).alias("n_filled"),
            nan_to_null(1 / (1 + exp(-log_odds))).alias(P_DEFAULT_COL),
        )

    def _parts(
        self, block: str, applications: DataFrame, histories: Tables
    ) -> list[_IndexedBlock]:
        """Build a block's features, with indicators or shares for the categories its terms use."""
        table_name = HISTORY_BLOCKS.get(block)
        source_df = histories[table_name] if table_name else applications
        category_terms = [
            t for t in self.terms if t.block == block and t.category is not None
        ]
        levels = {
            column: sorted(
                {t.category for t in category_terms if t.column_name == column}
            )
            for column in category_columns(source_df, NON_FEATURE_COLUMNS)
        }
        encoder = OneHotEncoder(
            {column: values for column, values in levels.items() if values}
        )
        if table_name is None:
            return [
                _index_features(
                    encode_applications(source_df, encoder), encoder, after=0
                )
            ]
        if table_name == PREVIOUS:
            return [
                _index_features(roll_up_previous(source_df, encoder), encoder, after=1)
            ]

        if table_name == BUREAU:
            # An applicant's distinct loan type count must include types that have no model term.
            type_encoder = OneHotEncoder.fit(source_df, ["credit_type"])
            loans = roll_up_loans(source_df, histories[BUREAU_BALANCE], type_encoder)
            parts = [_index_features(loans, type_encoder, after=1)]
        else:
            rollup_df = (
                roll_up_payments(source_df)
                if table_name == PAYMENTS
                else roll_up_balances(source_df)
            )
            numeric_features = FeatureTable.from_columns(
                rollup_df.drop(ROW_COUNT_COL), [APPLICANT_ID_COL]
            )
            parts = [_index_features(numeric_features, OneHotEncoder({}), after=0)]
        if encoder.levels:
            rollup_df = encoder.roll_up(
                source_df, APPLICANT_ID_COL, {ROW_COUNT_COL: count("*")}
            )
            shares_df = rollup_df.select(
                APPLICANT_ID_COL,
                col(SHARES_COL).alias(FEATURES_COL),
                *encoder.run_columns,
            )
            parts.append(
                _index_features(
                    FeatureTable(shares_df, encoder.names), encoder, after=0
                )
            )
        return parts


def compute_risk_deciles(scores_df: DataFrame) -> DataFrame:
    """Return predicted and observed defaults per decile, riskiest first, with overall AUC and KS.

    Scores are rounded to nine decimals, and ties share a decile. Applicants are counted per score
    and the running totals are range-partitioned, so only ten rows go to a single partition.
    """
    score = F.round(P_DEFAULT_COL, 9).alias("score")
    counts_df = scores_df.groupBy(lit(0).alias("everyone"), score).agg(
        count("*").alias("n"), count_if(col(TARGET_COL) == 1).alias("bad")
    )
    n, bad = col("n"), col("bad")
    running_totals = {"n_above": (SUM, n), "bad_above": (SUM, bad)}
    ranked_df = with_preceding_aggregates(
        counts_df, "everyone", [desc("score")], running_totals
    )
    n_total, bad_total = (
        total or 0 for total in ranked_df.agg(F.sum(n), F.sum(bad)).first()
    )
    n_above = null_to_zero("n_above")
    bad_above = null_to_zero("bad_above")
    bad_share = try_divide(bad_above + bad, lit(bad_total))
    good_share = try_divide(n_above - bad_above + n - bad, lit(n_total - bad_total))
    decile = call_function("div", 10 * n_above, lit(n_total or 1)) + 1
    deciles_df = ranked_df.groupBy("everyone", decile.cast("int").alias("decile")).agg(
        F.sum(n).alias("n_applicants"),
        F.sum(bad).alias("n_defaults"),
        (F.sum(n * col("score")) / F.sum(n)).alias("mean_score"),
        (F.sum(bad) / F.sum(n)).alias("default_rate"),
        F.max(bad_share).alias("captured_share"),
        F.sum((n - bad) * (bad_above + bad / 2)).alias("auc"),
        F.max(F.abs(bad_share - good_share)).alias("ks"),
    )
    window = Window.partitionBy("everyone")
    n_pairs = float(bad_total * (n_total - bad_total))
    auc = try_divide(F.sum("auc").over(window), lit(n_pairs))
    return deciles_df.withColumns({"auc": auc, "ks": F.max("ks").over(window)}).drop(
        "everyone"
    )


def _index_features(
    table: FeatureTable, encoder: OneHotEncoder, after: int
) -> _IndexedBlock:
    """Index a table in which ``after`` numeric features follow the encoder's indicators."""
    indicator_indices = range(table.width - after - encoder.width, table.width - after)
    categories = (
        (column, level) for column, levels in encoder.levels.items() for level in levels
    )
    slots = zip(table.names, get_slot_offsets(table.names))
    numeric_indices = {
        (name, None): i for name, i in slots if i not in indicator_indices
    }
    return table, numeric_indices | dict(zip(categories, indicator_indices))


def _feature_contribution(value: Column, terms: Column) -> Column:
    def add_term(acc: Column, term: Column) -> Column:
        clipped = least(greatest(coalesce(value, term.fill), term.low), term.high)
        is_valid = ~isnan(greatest(term.fill, term.low, term.high))
        return acc + when(is_valid, term.weight * clipped)

    return aggregate(terms, lit(0.0), add_term)


def _if_missing(value: Column, terms: Column) -> Column:
    return when(value.isNull(), terms).otherwise(0)
