"""Model score files: each line holds the repayment and default probabilities, comma-separated.

The file has no header or IDs. The n-th non-empty line corresponds to the n-th scored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, split_part, trim

from riskloom.functions.parsing import parse_double
from riskloom.operators.ordering import NumberedRows, number_rows
from riskloom.sources.csv_files import write_csv
from riskloom.tables import APPLICANT_ID_COL, FILE_POSITION_COL

P_REPAY_COL = "p_repay"
P_DEFAULT_COL = "p_default"

_SUM_TOLERANCE = 1e-6


def parse_predictions(lines: DataFrame) -> NumberedRows:
    """Parse each non-empty line into ``file_pos``, both probabilities and ``row_pos``.

    Non-numeric fields become NULL. Their lines still get a row number; otherwise all subsequent
    scores would be matched to the wrong applicants.
    """

    def parse_field(position: int) -> Column:
        return parse_double(trim(split_part("line", lit(","), lit(position))))

    sorted_df = lines.filter(col("line") != "").orderBy(FILE_POSITION_COL)
    return number_rows(
        sorted_df.select(
            FILE_POSITION_COL,
            parse_field(1).alias(P_REPAY_COL),
            parse_field(2).alias(P_DEFAULT_COL),
        )
    )


def is_probability_pair() -> Column:
    """Return whether both probabilities are in [0, 1] and sum to 1. The result is never NULL."""
    p_repay = col(P_REPAY_COL)
    p_default = col(P_DEFAULT_COL)
    sums_to_one = F.abs(p_repay + p_default - 1) <= _SUM_TOLERANCE
    return coalesce(
        p_repay.between(0, 1) & p_default.between(0, 1) & sums_to_one, lit(False)
    )


def write_predictions(scored_df: DataFrame, path: str) -> None:
    """Write a score file from each application's ``p_default``, in source file order."""
    sorted_df = scored_df.orderBy(FILE_POSITION_COL, APPLICANT_ID_COL)
    write_csv(
        sorted_df.select((1 - col(P_DEFAULT_COL)).alias(P_REPAY_COL), P_DEFAULT_COL),
        path,
        header=False,
    )
