"""Scale raw features into model inputs, handling NULLs, infinities and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    greatest,
    least,
    lit,
    log1p,
    signum,
    stddev_pop,
    transform,
    when,
)

from riskloom.functions.arithmetic import finite_or_null
from riskloom.functions.columns import array_literal
from riskloom.operators.features import FEATURES_COL, FeatureTable

# Inputs, including infinities, are clipped to this many standard deviations.
CLIP_LIMIT = 4.0


def _signed_log1p(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


@dataclass(frozen=True)
class Scaler:
    """Standardises features on a signed log scale and imputes missing values with the mean (0).

    Scaling does not use labels, so one scaler is shared across all cross-validation folds.
    """

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, train: FeatureTable) -> Scaler:
        """Compute the mean and standard deviation of each feature's finite values in one pass."""
        value = _signed_log1p(finite_or_null("value"))
        stats_df = (
            train.cells("place").groupBy("place").agg(avg(value), stddev_pop(value))
        )
        stats_by_index = {
            index: (mean, stddev) for index, mean, stddev in stats_df.collect()
        }
        stats = [
            stats_by_index.get(index, (None, None)) for index in range(len(train.names))
        ]
        return cls(
            [mean or 0.0 for mean, _ in stats], [stddev or 1.0 for _, stddev in stats]
        )

    def scale(self, table: FeatureTable) -> DataFrame:
        """Return the rows with ``features`` scaled into an MLlib vector of finite values."""
        means = array_literal(self.means, "double")
        stddevs = array_literal(self.deviations, "double")

        def standardise(value: Column, index: Column) -> Column:
            z_score = (_signed_log1p(value) - means[index]) / stddevs[index]
            return greatest(lit(-CLIP_LIMIT), least(lit(CLIP_LIMIT), z_score))

        # Most values are missing or zero, so skip the logarithm for those cases.
        zero_z_scores = (
            -mean / stddev for mean, stddev in zip(self.means, self.deviations)
        )
        scaled_zeros = array_literal(
            (max(-CLIP_LIMIT, min(CLIP_LIMIT, z)) for z in zero_z_scores), "double"
        )

        def scale_value(value: Column, index: Column) -> Column:
            fast_path = when(value.isNull(), 0.0).when(
                value == 0.0, scaled_zeros[index]
            )
            return fast_path.otherwise(standardise(value, index))

        return table.frame.withColumn(
            FEATURES_COL, array_to_vector(transform(FEATURES_COL, scale_value))
        )
