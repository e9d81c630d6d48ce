"""Read and write CSV files with RFC 4180 quoting, preserving whitespace and precision."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    lit,
    min_by,
    octet_length,
    replace,
    trim,
)

from riskloom.errors import InputError
from riskloom.functions.columns import quoted, sql_text
from riskloom.functions.missing import MISSING_TOKENS
from riskloom.operators.schema import category_columns
from riskloom.sources.lines import (
    FILE_SORT_KEY_COL,
    number_in_file_order,
    with_file_sort_key,
)
from riskloom.tables import FILE_POSITION_COL

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Holds the raw text of a record whose field count differs from the header's.
_CORRUPT_RECORD_COL = "_uneven_record"
_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'

# Bit flags for a field's type. A bitwise OR over a column gives all the types it contains.
_WHOLE, _FRACTIONAL, _TRUTH, _TEXT = 1, 2, 4, 8
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"(?i)\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?) *+\z"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    header: bool = True,
    positions: bool = False,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read an arbitrary CSV file or folder of part files.

    Columns are matched by each file's own header, and quoted fields may contain line breaks. Short
    records are padded with NULLs; records with extra fields raise ``InputError``.

    Args:
        types: SQL types by lower-case column name. A value that can't be cast fails the job. Other
            columns are inferred as numeric if their values are all numbers (ignoring padding), all
            True or False, or all missing. Otherwise they are read verbatim as strings.
        header: If false, columns are named ``_c0``, ``_c1`` and so on, up to the longest record.
        positions: Add ``file_pos``, the row's position in file order, unless it already exists.
        missing_tokens: Strings to read as NULL, whether quoted or not.
    """
    scans = _build_scans(spark, path, header)
    raw_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans
    )
    names = raw_df.drop(_CORRUPT_RECORD_COL, FILE_SORT_KEY_COL).columns
    dtypes = {name: (types or {}).get(name.lower()) for name in names}
    untyped_cols = [name for name, dtype in dtypes.items() if dtype is None]
    flag_exprs = (
        f"bit_or({_type_flag_sql(name, missing_tokens)})" for name in untyped_cols
    )
    corrupt_record, *type_flags = raw_df.selectExpr(
        f"first({_CORRUPT_RECORD_COL}, true)", *flag_exprs
    ).first()
    if corrupt_record:
        raise InputError(
            f"A record in {path} has more fields than its header: {corrupt_record[:200]}"
        )
    dtypes |= dict(zip(untyped_cols, map(_resolve_type, type_flags)))

    cast_exprs = _cast_columns_sql(dtypes, missing_tokens)
    if positions and FILE_POSITION_COL not in map(str.lower, dtypes):
        return number_in_file_order(raw_df.selectExpr(*cast_exprs, FILE_SORT_KEY_COL))
    return raw_df.selectExpr(*cast_exprs)


def write_csv(frame: DataFrame, path: str, *, header: bool = True) -> None:
    """Write a new folder of UTF-8 part files, each with an optional header and no index column."""
    frame.write.options(**_CSV_OPTIONS).csv(path, header=header)


def write_described_csv(frame: DataFrame, path: str) -> dict:
    """Write ``frame`` as CSV and return the keyword arguments for ``read_csv_with_schema``."""
    concat_args = ", ".join(["''", *map(quoted, category_columns(frame))])
    has_newline = " OR ".join(
        f"contains(concat_ws({concat_args}), '{eol}')" for eol in (r"\n", r"\r")
    )
    observation = Observation()
    write_csv(
        frame.observe(observation, expr(f"count_if({has_newline}) AS breaks")), path
    )
    return {
        "types": dict(frame.dtypes),
        "multiline": bool(observation.get.get("breaks")),
    }


def read_csv_with_schema(
    spark: SparkSession, path: str, types: Mapping[str, str], multiline: bool
) -> DataFrame:
    """Read CSV files with a known schema, skipping inference. A header mismatch fails the job."""
    schema = ", ".join(f"{quoted(name)} string" for name in types)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        mode="FAILFAST",
    )
    return raw_df.selectExpr(*_cast_columns_sql(types, MISSING_TOKENS))


def _build_scans(spark: SparkSession, path: str, header: bool) -> list[DataFrame]:
    """Build one string-typed scan per group of files with the same header and multiline mode.

    A quoted line break leaves a line with an odd number of quotes. Only files with such a line must
    be read by a single task. This collects just the file list, which the driver already holds.
    """
    line = col("value")
    unquoted_line = replace("value", lit('"'))
    max_fields = lit(0) if header else F.max(expr(_field_count_sql("value")))
    file_stats_df = (
        with_file_sort_key(spark.read.text(path))
        .where(trim(line) != "")
        .groupBy(col(FILE_SORT_KEY_COL)["file"].alias("file"))
        .agg(
            (min_by(line, FILE_SORT_KEY_COL) if header else lit("")).alias("heading"),
            bool_or((octet_length(line) - octet_length(unquoted_line)) % 2 == 1).alias(
                "breaks"
            ),
            max_fields.alias("fields"),
        )
    )
    by_layout = file_stats_df.groupBy("heading", "breaks")
    file_groups = by_layout.agg(collect_list("file"), F.max("fields")).collect()
    if not file_groups:
        raise InputError(f"{path} holds no CSV line.")

    scans = []
    for _, multiline, uris, num_fields in sorted(
        file_groups, key=lambda group: min(group[2])
    ):
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(uris)
        ]
        reader = spark.read.options(**_CSV_OPTIONS, header=header, multiLine=multiline)
        names = (
            reader.csv(paths[0]).columns
            if header
            else [f"_c{i}" for i in range(num_fields)]
        )
        columns_sql = ", ".join(map(quoted, names))
        schema = ", ".join(
            f"{quoted(name)} string" for name in [*names, _CORRUPT_RECORD_COL]
        )
        scan = reader.csv(paths, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COL)
        # Reference every column: the parser only checks the field count if none are pruned.
        has_extra_fields = f"{_field_count_sql(_CORRUPT_RECORD_COL)} > {len(names)}"
        corrupt_record = expr(
            f"IF({has_extra_fields}, coalesce({_CORRUPT_RECORD_COL}, {columns_sql}), NULL)"
        )
        scans.append(
            with_file_sort_key(scan).withColumn(_CORRUPT_RECORD_COL, corrupt_record)
        )
    return scans


def _field_count_sql(record_col: str) -> str:
    return f"regexp_count(regexp_replace({record_col}, {sql_text(_QUOTED_FIELD_PATTERN)}, ''), ',') + 1"


def _is_present_sql(name: str, missing_tokens: Sequence[str]) -> str:
    return f"{quoted(name)} NOT IN ({', '.join(map(sql_text, missing_tokens or ['']))})"


def _type_flag_sql(name: str, missing_tokens: Sequence[str]) -> str:
    col_sql = quoted(name)
    return f"""IF({_is_present_sql(name, missing_tokens)}, CASE
        WHEN {col_sql} RLIKE {sql_text(_INTEGER_PATTERN)} AND TRY_CAST({col_sql} AS bigint) IS NOT NULL
            THEN {_WHOLE}
        WHEN {col_sql} RLIKE {sql_text(_NUMBER_PATTERN)} THEN {_FRACTIONAL}
        WHEN {col_sql} IN ('True', 'False') THEN {_TRUTH}
        ELSE {_TEXT} END, 0)"""


def _resolve_type(kind_bits: int | None) -> str:
    if kind_bits in (_WHOLE, _TRUTH):
        return "bigint"
    return "string" if (kind_bits or 0) & (_TRUTH | _TEXT) else "double"


def _cast_columns_sql(
    dtypes: Mapping[str, str], missing_tokens: Sequence[str]
) -> list[str]:
    return [
        f"{_cast_column_sql(name, dtype, missing_tokens)} AS {quoted(name)}"
        for name, dtype in dtypes.items()
    ]


def _cast_column_sql(name: str, dtype: str, missing_tokens: Sequence[str]) -> str:
    """Build a SQL expression that casts a string column to ``dtype``."""
    col_sql = quoted(name)
    error_prefix = sql_text(f"Column {name} must be {dtype}, but holds: ")
    fallback = f"raise_error({error_prefix} || held)"
    if dtype.endswith("int"):
        fallback = f"CAST(CASE held WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE {fallback} END AS {dtype})"
    # The lambda keeps the projection out of whole-stage code generation, where the casts for a
    # wide table would form a single method too large for the JVM to compile.
    wrapped_fallback = f"transform(array({col_sql}), held -> {fallback})[0]"
    if dtype.endswith("int"):
        # pandas writes an integer column with missing values as 1.0, 2.0 and so on.
        col_sql = f"IF(endswith({col_sql}, '.0'), left({col_sql}, length({col_sql}) - 2), {col_sql})"
    cast_sql = f"coalesce(TRY_CAST({col_sql} AS {dtype}), {wrapped_fallback})"
    return f"IF({_is_present_sql(name, missing_tokens)}, {cast_sql}, NULL)"
