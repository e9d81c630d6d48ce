"""Salted many-to-one joins that spread the rows of a hot key across multiple tasks.

Spark only splits a skewed join automatically when that adds no shuffle. An aggregation on the join
key would require one, so such a join has to be salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskloom.runtime import broadcast_if_small, stage

ROWS_PER_SALT = 1_000_000


@dataclass(frozen=True)
class SaltingPlan:
    """Hot values of ``key`` and their ``salts`` counts. ``frequent`` is None if no key is hot."""

    key: str
    frequent: DataFrame | None

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
    ) -> SaltingPlan:
        """Count all rows by ``key`` to find the values that need more than one salt."""
        num_salts = ceil(count("*") / rows_per_salt).alias("salts")
        hot_keys = stage(df.groupBy(key).agg(num_salts).filter("salts > 1"))
        return cls(key, None if hot_keys.isEmpty() else broadcast_if_small(hot_keys))

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner-join on the key, salting each row of ``df`` with a hash of all its columns."""
        if self.frequent is None:
            return df.join(lookup, self.key)
        num_salts = coalesce("salts", lit(1))
        row_salt = pmod(xxhash64("*"), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted, replicated_lookup = (
            side.join(self.frequent, self.key, "left")
            .withColumn("salt", salt)
            .drop("salts")
            for side, salt in ((df, row_salt), (lookup, all_salts))
        )
        return salted.join(replicated_lookup, [self.key, "salt"]).drop("salt")
