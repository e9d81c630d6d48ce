"""Submission job: join an external model's scores back to their applicant IDs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.combine import join_by_position
from riskloom.operators.ordering import ROW_POSITION_COL, NumberedRows, number_rows
from riskloom.operators.schema import require_columns
from riskloom.runtime import run_concurrently
from riskloom.sources.csv_files import write_csv
from riskloom.sources.dataset import read_table
from riskloom.sources.files import Folder
from riskloom.sources.lines import read_lines
from riskloom.sources.predictions import P_DEFAULT_COL, parse_predictions
from riskloom.tables import APPLICANT_ID_COL, FILE_POSITION_COL, TARGET_COL, TEST

log = logging.getLogger(__name__)

# Submission CSV header and file name format (day, month, year, hour and minute of the run).
HEADER = ("SK_ID_CURR", "TARGET")
NAME_FORMAT = "%d_%m_%y_%H_%M.csv"


@dataclass(frozen=True)
class Submission:
    """Submission rows (``row_pos``, applicant ID, score). ``path`` is None if not published."""

    pairs: DataFrame
    n_applicants: int
    n_predictions: int
    path: str | None


def publish_submission(
    spark: SparkSession,
    applications_path: str,
    predictions_path: str,
    output_folder: str,
    run_time: datetime | None = None,
) -> Submission:
    """Join test applications to scores by row position and publish them as CSV in input order.

    Row position is the only join key. If the row counts differ, any row may be misaligned, so
    the mismatch is logged and nothing is published. Existing submissions are never overwritten:
    a second submission for the same minute raises ``FileExistsError``.
    """

    def read_numbered_applicants() -> NumberedRows:
        applications_df = read_table(spark, applications_path, ordered=True)
        require_columns(applications_df, [APPLICANT_ID_COL], TEST)
        return number_rows(
            applications_df.orderBy(FILE_POSITION_COL, APPLICANT_ID_COL).select(
                APPLICANT_ID_COL
            )
        )

    applicants, predictions = run_concurrently(
        spark,
        [
            read_numbered_applicants,
            lambda: parse_predictions(read_lines(spark, predictions_path)),
        ],
    )
    joined_df = join_by_position(applicants, predictions).select(
        ROW_POSITION_COL, APPLICANT_ID_COL, col(P_DEFAULT_COL).alias(TARGET_COL)
    )
    row_counts = applicants.count, predictions.count
    if applicants.count != predictions.count:
        log.error(
            "Nothing published: there are %d applicants but %d predictions.",
            *row_counts,
        )
        return Submission(joined_df, *row_counts, path=None)

    folder = Folder(spark, output_folder)
    temp_name = folder.draft_name()
    file_name = (run_time or datetime.now()).strftime(NAME_FORMAT)
    write_csv(
        joined_df.orderBy(ROW_POSITION_COL).drop(ROW_POSITION_COL).toDF(*HEADER),
        folder.child(temp_name),
    )
    folder.promote(temp_name, file_name)
    return Submission(joined_df, *row_counts, path=folder.child(file_name))
