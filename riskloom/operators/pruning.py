"""Drop columns and features with a high missing rate.

The pruner is fitted on the training rows only and can then be applied to any table, so train and
test always keep the same columns. Infinity does not count as missing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, posexplode_outer

from riskloom.functions.columns import column
from riskloom.operators.features import FEATURES_COL, FeatureTable, Slots
from riskloom.operators.profiling import missing_profile

# Default missing rate at or above which a column or feature is dropped.
MISSING_THRESHOLD = 0.85


@dataclass(frozen=True)
class MissingRatePruner:
    """Keeps columns or features whose training missing rate is strictly below ``threshold``.

    If the training data is empty, every rate is None and nothing is kept.
    """

    names: Slots
    null_shares: Sequence[float | None]
    threshold: float = MISSING_THRESHOLD

    @classmethod
    def fit_columns(
        cls,
        train_df: DataFrame,
        exclude: Collection[str] = (),
        threshold: float = MISSING_THRESHOLD,
    ) -> MissingRatePruner:
        """Compute the missing rate of every column of ``train_df`` not in ``exclude``."""
        names = [name for name in train_df.columns if name not in exclude]
        profile_df = missing_profile(train_df.select(*map(column, names)))
        missing_rates = dict(profile_df.select("column_name", "null_share").collect())
        return cls(names, [missing_rates[name] for name in names], threshold)

    @classmethod
    def fit_features(
        cls, train: FeatureTable, threshold: float = MISSING_THRESHOLD
    ) -> MissingRatePruner:
        """Compute the missing rate per slot. Features in a sparse run are all missing together."""
        slots_df = train.frame.select(
            posexplode_outer(FEATURES_COL).alias("slot", "value")
        )
        missing_rate = avg(col("value").isNull().cast("int"))
        missing_rates = dict(slots_df.groupBy("slot").agg(missing_rate).collect())
        return cls(
            train.names,
            [missing_rates.get(slot) for slot in range(len(train.names))],
            threshold,
        )

    @property
    def kept(self) -> list[int]:
        """The indices of the retained entries in ``names``."""
        return [
            index
            for index, missing_rate in enumerate(self.null_shares)
            if missing_rate is not None and missing_rate < self.threshold
        ]

    @property
    def new_places(self) -> list[int | None]:
        """The index of each name after pruning, or None if it is dropped."""
        index_map = {old: new for new, old in enumerate(self.kept)}
        return [index_map.get(old) for old in range(len(self.names))]

    def prune_columns(self, df: DataFrame) -> DataFrame:
        """Drop the pruned columns from ``df``, keeping any that the pruner was not fitted on."""
        dropped_cols = {
            name for name, index in zip(self.names, self.new_places) if index is None
        }
        return df.select(
            *(column(name) for name in df.columns if name not in dropped_cols)
        )

    def prune_features(self, table: FeatureTable) -> FeatureTable:
        """Drop the pruned features from ``table``, whose features must match the fitted ones."""
        if _get_slot_signature(table.names) != _get_slot_signature(self.names):
            raise ValueError(
                "The features differ from those that the pruner was fitted on."
            )
        return table.keep(self.kept)


def _get_slot_signature(slots: Slots) -> list[str | int]:
    return [slot if isinstance(slot, str) else slot.size for slot in slots]
