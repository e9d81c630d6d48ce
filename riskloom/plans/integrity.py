"""Primary key and referential integrity checks for the feature job's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    size,
    struct,
    when,
)

from riskloom.errors import InputError
from riskloom.functions.columns import alias_columns
from riskloom.functions.missing import null_to_zero
from riskloom.operators.aggregate import ROW_COUNT_COL, roll_up
from riskloom.operators.combine import join_summaries, union_with_tag
from riskloom.plans.applications import union_applications
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    BUREAU_BALANCE,
    CONTRACT_ID_COL,
    CREDIT_CARD,
    LOAN_ID_COL,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    SPLIT_COL,
    TEST,
    TRAIN,
    Tables,
)

# A duplicate key in these tables would silently duplicate output rows or double-count a loan.
PRIMARY_KEYS = {TRAIN: APPLICANT_ID_COL, TEST: APPLICANT_ID_COL, BUREAU: LOAN_ID_COL}

CONTRACT_HISTORIES = (POS_CASH, CREDIT_CARD, PAYMENTS)
APPLICANT_HISTORIES = (BUREAU, PREVIOUS, *CONTRACT_HISTORIES)

_PARENT = "parent"


def validate_primary_keys(tables: Tables) -> None:
    """Raise ``InputError`` if an application or bureau loan has a NULL or duplicate primary key."""
    ids = {
        name: tables[name].select(col(key).alias("id"))
        for name, key in PRIMARY_KEYS.items()
    }
    counts = union_with_tag(ids, "table").groupBy("table", "id").count()
    if (
        violation := counts.filter("id IS NULL OR count > 1")
        .orderBy("table", "id")
        .first()
    ):
        problem = "is missing" if violation.id is None else f"{violation.id} occurs"
        location = f"{violation['count']} row(s) of {violation.table}"
        raise InputError(
            f"{PRIMARY_KEYS[violation.table]} {problem} in {location}; it must identify one row."
        )


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Report NULL keys, orphans, childless parents and the maximum group size per foreign key.

    For contract ids, ``n_wrong_owner`` counts rows whose applicant differs from the contract's.
    """
    applicants = union_applications(tables[TRAIN], tables[TEST])
    audits = [
        _audit_child_tables(
            applicants,
            {name: tables[name] for name in APPLICANT_HISTORIES},
            APPLICANT_ID_COL,
        ),
        _audit_child_tables(
            tables[BUREAU], {BUREAU_BALANCE: tables[BUREAU_BALANCE]}, LOAN_ID_COL
        ),
        _audit_child_tables(
            tables[PREVIOUS],
            {n: tables[n] for n in CONTRACT_HISTORIES},
            CONTRACT_ID_COL,
            APPLICANT_ID_COL,
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_child_tables(
    parent: DataFrame,
    children: Mapping[str, DataFrame],
    key: str,
    owner_col: str | None = None,
) -> DataFrame:
    """Audit all child tables of a parent table in one pass.

    The tables are unioned and counted per key instead of joined. Every step then benefits from
    partial aggregation before its shuffle, regardless of key skew.
    """
    keys = [key, owner_col] if owner_col else [key]
    sources = [_PARENT, *children]
    tables_by_tag = dict(
        enumerate(table.select(*keys) for table in (parent, *children.values()))
    )
    count_aggs = {
        name: expr(f"count_if(source = {tag})") for tag, name in enumerate(sources)
    }
    counts = (
        union_with_tag(tables_by_tag, "source")
        .groupBy(*keys)
        .agg(*alias_columns(count_aggs))
    )
    if owner_col:
        is_owner_mismatch = col(owner_col).isNotNull() & (col(_PARENT) == 0)
        mismatch_aggs = {
            f"{name}_strangers": _rows(name, is_owner_mismatch) for name in children
        }
        counts = counts.groupBy(key).agg(
            *alias_columns({n: F.sum(n) for n in sources} | mismatch_aggs)
        )

    has_key = col(key).isNotNull()
    has_parent = col(_PARENT) > 0
    is_orphan = has_key & ~has_parent

    def build_audit_struct(child: str) -> Column:
        row_count = col(child)
        wrong_owner_count = (
            _rows(f"{child}_strangers", has_key & has_parent)
            if owner_col
            else lit(None)
        )
        metrics = {
            "child_table": lit(child),
            "key_column": lit(key),
            ROW_COUNT_COL: null_to_zero(F.sum(row_count)),
            "n_null_keys": _rows(child, ~has_key),
            "n_orphan_rows": _rows(child, is_orphan),
            "n_orphan_keys": count_if(is_orphan & (row_count > 0)),
            "n_childless_parents": count_if(has_key & has_parent & (row_count == 0)),
            "max_rows_per_key": null_to_zero(F.max(when(has_key, row_count))),
            "n_wrong_owner": wrong_owner_count.cast("long"),
        }
        return struct(*alias_columns(metrics))

    audit_results = counts.agg(
        array(*map(build_audit_struct, children)).alias("findings")
    )
    return audit_results.select(inline_outer("findings"))


def _rows(count_col: str, condition: Column) -> Column:
    return null_to_zero(F.sum(when(condition, col(count_col))))


def count_history_rows(tables: Tables) -> DataFrame:
    """Count each application's rows per history table (NULL if none) and its non-empty histories."""

    def count_rows_by_key(table: str, key: str, output_col: str) -> DataFrame:
        return roll_up(tables[table], key, {output_col: count("*")})

    loans = join_summaries(
        tables[BUREAU],
        [count_rows_by_key(BUREAU_BALANCE, LOAN_ID_COL, "_months")],
        LOAN_ID_COL,
    )
    counts = [
        roll_up(
            loans,
            APPLICANT_ID_COL,
            {"n_bureau": count("*"), "n_bureau_months": F.sum("_months")},
        ),
        count_rows_by_key(PREVIOUS, APPLICANT_ID_COL, "n_previous"),
        count_rows_by_key(POS_CASH, APPLICANT_ID_COL, "n_pos"),
        count_rows_by_key(CREDIT_CARD, APPLICANT_ID_COL, "n_card"),
        count_rows_by_key(PAYMENTS, APPLICANT_ID_COL, "n_payments"),
    ]
    count_cols = [
        name for df in counts for name in df.columns if name != APPLICANT_ID_COL
    ]
    applications = union_applications(tables[TRAIN], tables[TEST]).select(
        SPLIT_COL, APPLICANT_ID_COL
    )
    history_count = size(array_compact(array(*count_cols))).alias("n_histories")
    return join_summaries(applications, counts, APPLICANT_ID_COL).select(
        SPLIT_COL, APPLICANT_ID_COL, *count_cols, history_count
    )
