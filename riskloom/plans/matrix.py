"""Build the feature matrix by aggregating each history table and joining it to the applications.

Each history is aggregated to one row per applicant before joining. Train and test are unioned so
they are joined only once, and the aggregates are already partitioned by the join key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.columns import array_literal
from riskloom.operators.aggregate import ROW_COUNT_COL
from riskloom.operators.combine import join_feature_blocks, suffix_duplicate_names
from riskloom.operators.encoding import OneHotEncoder, OrdinalEncoder
from riskloom.operators.features import (
    FeatureTable,
    Slots,
    collect_feature_names,
    build_feature_name_table,
    get_slot_offsets,
)
from riskloom.operators.pruning import MISSING_THRESHOLD, MissingRatePruner
from riskloom.operators.schema import conform_to_schema
from riskloom.plans.applications import encode_applications, union_applications
from riskloom.plans.balances import roll_up_balances
from riskloom.plans.bureau_rollup import roll_up_loans
from riskloom.plans.integrity import validate_primary_keys
from riskloom.plans.payments import payment_summary, roll_up_payments
from riskloom.plans.previous import roll_up_previous
from riskloom.runtime import run_concurrently, stage_partitioned
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    BUREAU_BALANCE,
    CONTRACT_STATUS_COL,
    CREDIT_CARD,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    SPLIT_COL,
    TARGET_COL,
    TEST,
    TRAIN,
    Tables,
)

FeatureBlocks = Mapping[str, Slots]


@dataclass(frozen=True)
class Encoders:
    """Fitted encoders for the tables with categorical columns."""

    application: OneHotEncoder
    previous: OneHotEncoder
    bureau: OneHotEncoder
    pos: OrdinalEncoder
    card: OrdinalEncoder

    @classmethod
    def fit(cls, applications: DataFrame, histories: Tables) -> Encoders:
        """Fit all five encoders concurrently, reading only the categorical columns."""
        fit_tasks = [
            lambda: OneHotEncoder.fit(applications.drop(SPLIT_COL)),
            lambda: OneHotEncoder.fit(histories[PREVIOUS]),
            lambda: OneHotEncoder.fit(histories[BUREAU]),
            lambda: OrdinalEncoder.fit(histories[POS_CASH], CONTRACT_STATUS_COL),
            lambda: OrdinalEncoder.fit(histories[CREDIT_CARD], CONTRACT_STATUS_COL),
        ]
        return cls(*run_concurrently(applications.sparkSession, fit_tasks))


@dataclass(frozen=True)
class MatrixLayout:
    """Fitted state that determines the feature matrix's columns.

    ``blocks`` holds each block's feature names in order, before duplicate names are suffixed.
    """

    application_types: Mapping[str, str]
    encoders: Encoders
    blocks: FeatureBlocks
    pruner: MissingRatePruner

    def apply(self, applications: DataFrame, histories: Tables) -> FeatureTable:
        """Compute the matrix's features for new applications without refitting.

        Categories and statuses not seen during fitting are treated as missing.
        """
        conformed = conform_to_schema(applications, self.application_types)
        joined, _ = join_features(conformed, histories, self.encoders)
        return self.pruner.prune_features(joined)

    @property
    def names(self) -> Slots:
        """The names of the features in the matrix."""
        return [self.pruner.names[slot] for slot in self.pruner.kept]

    @property
    def kept_blocks(self) -> list[str]:
        """The source block of each feature in the matrix."""
        return [block for block, _ in self._kept_origins]

    @property
    def prefixed_names(self) -> list[str]:
        """Human-readable names prefixed by block, e.g. ``card_sk_dpd`` instead of ``sk_dpd_y``."""
        return ["_".join(origin) for origin in self._kept_origins]

    @cached_property
    def _kept_origins(self) -> list[tuple[str, str]]:
        origins = [
            (block, block_slot)
            for block, slots in self.blocks.items()
            for block_slot in slots
        ]
        retained = (origins[slot] for slot in self.pruner.kept)
        return [
            (block, name)
            for block, block_slot in retained
            for name in collect_feature_names([block_slot])
        ]

    def manifest(self, spark: SparkSession) -> DataFrame:
        """List every joined feature with its block, missing rate in train and index after pruning."""
        pruner = self.pruner
        slot = col("slot")
        offsets = get_slot_offsets(self.names)
        blocks = (block for block, slots in self.blocks.items() for _ in slots)
        new_offsets = (
            None if position is None else offsets[position]
            for position in pruner.new_places
        )
        index = array_literal(new_offsets, "int")[slot] + col("place")
        return build_feature_name_table(spark, pruner.names).select(
            col("feature_index").alias("ordinal"),
            "feature",
            array_literal(blocks, "string")[slot].alias("block"),
            array_literal(pruner.null_shares, "double")[slot].alias("train_null_share"),
            index.isNotNull().alias("kept"),
            index.alias("feature_index"),
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Features for all applicants, along with their ``split``, id, label and file position."""

    table: FeatureTable
    layout: MatrixLayout


def join_features(
    applications: DataFrame, histories: Tables, encoders: Encoders
) -> tuple[FeatureTable, FeatureBlocks]:
    """Join all features to the applications and return the unpruned table and its feature blocks.

    An applicant with no rows in a history table gets NULL for all its features, including counts.
    """

    def to_feature_table(rollup: DataFrame) -> FeatureTable:
        return FeatureTable.from_columns(rollup, [APPLICANT_ID_COL])

    application, previous, bureau, pos, card, payments = run_concurrently(
        applications.sparkSession,
        [
            lambda: encode_applications(applications, encoders.application),
            lambda: roll_up_previous(histories[PREVIOUS], encoders.previous),
            lambda: roll_up_loans(
                histories[BUREAU], histories[BUREAU_BALANCE], encoders.bureau
            ),
            lambda: to_feature_table(
                roll_up_balances(histories[POS_CASH], encoders.pos)
            ),
            lambda: to_feature_table(
                roll_up_balances(histories[CREDIT_CARD], encoders.card)
            ),
            lambda: to_feature_table(
                roll_up_payments(histories[PAYMENTS]).drop(ROW_COUNT_COL)
            ),
        ],
    )
    joined = join_feature_blocks(
        application, [previous, bureau, pos, card, payments], APPLICANT_ID_COL
    )

    # Payments are aggregated and joined once, but form three blocks that use the source column names.
    summary = payment_summary(histories[PAYMENTS])
    blocks = {
        "application": application.names,
        "previous": previous.names,
        "bureau": bureau.names,
        "pos": pos.names,
        "card": card.names,
        "payments_mean": summary.means,
        "payments_max": summary.maxima,
        "payments_min": summary.minima,
    }
    return FeatureTable(joined.frame, suffix_duplicate_names(blocks.values())), blocks


def build_matrix(
    tables: Tables, missing_threshold: float = MISSING_THRESHOLD
) -> FeatureMatrix:
    """Fit the encoders, join all features, and prune those with a high missing rate in train.

    Fails fast with ``InputError`` if an application or loan has a NULL or duplicate primary key.
    """
    applications = union_applications(tables[TRAIN], tables[TEST])
    _, encoders = run_concurrently(
        applications.sparkSession,
        [
            lambda: validate_primary_keys(tables),
            lambda: Encoders.fit(applications, tables),
        ],
    )
    joined, blocks = join_features(applications, tables, encoders)
    # The pruner must scan the joined rows first. Stage them so the histories are read only once.
    joined = joined.with_frame(stage_partitioned(joined.frame, SPLIT_COL))
    train = joined.with_frame(joined.frame.filter(col(SPLIT_COL) == "train"))
    pruner = MissingRatePruner.fit_features(train, missing_threshold)
    layout = MatrixLayout(
        dict(tables[TRAIN].drop(TARGET_COL).dtypes), encoders, blocks, pruner
    )
    return FeatureMatrix(pruner.prune_features(joined), layout)
