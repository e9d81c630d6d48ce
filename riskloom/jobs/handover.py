"""Import and validate feature matrices that were exported as sparse text."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exists,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from riskloom.operators.combine import union_with_tag
from riskloom.operators.ordering import ROW_POSITION_COL, sort_and_number_rows
from riskloom.operators.sparse import SparseFormat
from riskloom.runtime import run_concurrently
from riskloom.sources.files import Folder
from riskloom.sources.lines import read_lines
from riskloom.sources.records import REJECT_REASON_COL
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import FILE_POSITION_COL, SPLIT_COL, SPLITS

log = logging.getLogger(__name__)

_NUMBER = "[0-9]{1,9}"
_VALUE = r"-?(?:inf|[0-9]++\.[0-9]{6})"


@dataclass(frozen=True)
class SparseImportResult:
    """Result of a sparse text import. ``lines`` has one row per input line, valid or not."""

    lines: DataFrame
    report: dict[str, dict]

    def matrix(self, split: str) -> DataFrame:
        """Return ``row_pos``, ``label`` and ``entries`` for the accepted lines of a split."""
        accepted = self.lines.filter(
            (col(SPLIT_COL) == split) & (col("outcome") == "accepted")
        )
        return accepted.select(ROW_POSITION_COL, "label", "entries")

    @property
    def quarantined(self) -> DataFrame:
        """Rejected lines from both splits, with their position, raw text and reject reason."""
        rejected = self.lines.filter("outcome = 'quarantined'")
        return rejected.select(SPLIT_COL, ROW_POSITION_COL, "line", REJECT_REASON_COL)


def import_sparse_text(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_folder: str,
    sparse_format: SparseFormat = SparseFormat(),
) -> SparseImportResult:
    """Publish labelled train and unlabelled test lines as Parquet, with a ``report.json`` summary.

    Each line is parsed once and written to the ``lines`` table, partitioned by ``split`` and by
    ``outcome`` (``accepted`` or ``quarantined``).
    """

    def parse_split(split: str, path: str) -> DataFrame:
        numbered_lines = sort_and_number_rows(
            read_lines(spark, path, line_end="\n"), [FILE_POSITION_COL]
        )
        return parse_sparse_lines(
            numbered_lines.drop(FILE_POSITION_COL), split == "train", sparse_format
        )

    split_paths = zip(SPLITS, (train_path, test_path))
    parsed_splits = run_concurrently(
        spark, (partial(parse_split, split, path) for split, path in split_paths)
    )
    is_rejected = col(REJECT_REASON_COL).isNotNull()
    lines = union_with_tag(dict(zip(SPLITS, parsed_splits)), SPLIT_COL).withColumns(
        {
            "line": when(is_rejected, col("line")),
            "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    with VersionedFolder(spark, output_folder).publish() as folder:
        lines.write.partitionBy(SPLIT_COL, "outcome").parquet(f"{folder}/lines")
        stored_lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
        report = {
            split: _summary(stored_lines.filter(col(SPLIT_COL) == split))
            for split in SPLITS
        }
        Folder(spark, folder).write_json("report.json", report)
    log.info("Imported sparse text: %s", report)
    return SparseImportResult(stored_lines, report)


def parse_sparse_lines(
    lines: DataFrame, has_label: bool, sparse_format: SparseFormat
) -> DataFrame:
    """Parse ``line`` into label, entries and reject_reason. Rejected lines get only the reason.

    Trailing spaces and carriage returns are ignored, as is the delimiter on a label-only line.
    The first failed check is reported: ``bad_label``, ``bad_entry`` (a token is not an index and a
    six-decimal value), then ``bad_order`` (the indices are not strictly increasing).
    """
    entry_sep, value_sep = map(
        _escape_regex, (sparse_format.entry_delimiter, sparse_format.value_delimiter)
    )
    trimmed_line = rtrim("line", lit(" \r"))
    tokens = col("_tokens")
    label = lit(None)
    has_bad_label = lit(False)
    if has_label:
        tokens_expr = F.split(
            regexp_replace(trimmed_line, rf"\A({_NUMBER}){entry_sep}\z", "$1"),
            entry_sep,
        )
        label = tokens[0]
        has_bad_label = ~tokens[0].rlike(rf"\A{_NUMBER}\z")
        tokens = F.slice(tokens, 2, size(tokens))
    else:
        tokens_expr = when(trimmed_line == "", array()).otherwise(
            F.split(trimmed_line, entry_sep)
        )

    def parse_entry(token: Column) -> Column:
        index = substring_index(token, sparse_format.value_delimiter, 1)
        value = substr(token, length(index) + len(sparse_format.value_delimiter) + 1)
        entry = struct(
            index.cast("int").alias("feature_index"),
            value.cast("double").alias("value"),
        )
        return when(token.rlike(rf"\A{_NUMBER}{value_sep}{_VALUE}\z"), entry)

    entries = col("_entries")
    indices = col("_entries.feature_index")
    reject_reason = (
        when(has_bad_label, "bad_label")
        .when(exists(entries, lambda entry: entry.isNull()), "bad_entry")
        .when(indices != sort_array(array_distinct(indices)), "bad_order")
    )
    is_accepted = col(REJECT_REASON_COL).isNull()
    return (
        lines.withColumn("_tokens", tokens_expr)
        .withColumn("_entries", transform(tokens, parse_entry))
        .withColumn(REJECT_REASON_COL, reject_reason)
        .select(
            *lines.columns,
            when(is_accepted, label.cast("int")).alias("label"),
            when(is_accepted, entries).alias("entries"),
            REJECT_REASON_COL,
        )
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _summary(lines: DataFrame) -> dict:
    totals = lines.selectExpr(
        f"count_if({REJECT_REASON_COL} IS NULL) AS accepted_lines",
        f"count({REJECT_REASON_COL}) AS rejected_lines",
        "nvl(sum(array_size(entries)), 0) AS entries",
        "max(array_max(entries.feature_index)) AS greatest_index",
    )
    return totals.first().asDict()
