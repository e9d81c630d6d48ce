"""Find, report and redact text spans using only Spark SQL functions.

Offsets are zero-based code point positions, and end offsets are exclusive. No operation is
quadratic in the text length or the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    get,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.llm.support.rows import unique_column_name, row_key
from riskloom.runtime import BROADCAST_ROWS, stage

REDACTED = "[REDACTED]"

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,base:boolean>>"
_CONTEXT_CHARACTERS = 48


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (running sum or maximum) in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(exponents, values, scan_step)

    return bind_once(numbers, scan)


def find_matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Return leftmost non-overlapping matches as (start, end, value, before, after) structs.

    ``before`` and ``after`` hold the surrounding context, truncated at adjacent matches. ``needs``
    is a cheap prefilter regex that must match every text that ``pattern`` matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind_once(split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        )

    spans = bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)
    return coalesce(when(text.rlike(needs), spans) if needs else spans, array())


def with_spans(documents: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """Add each document's spans, ordered by start and rank, as the array column ``name``.

    ``spans`` has the columns key (the ``row_key`` of the text), start, rank, end, kind and base.
    Non-base spans contained in another span are dropped. Uses a broadcast join if the total span
    count is small enough, and a shuffle join otherwise.
    """
    window = Window.partitionBy("key").orderBy(
        "start", desc("end"), desc("base"), "rank"
    )
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "rank", "end", "kind", "base")
    join_key = unique_column_name(documents, f"{name}_key")
    grouped_spans = stage(
        spans.withColumn("reached", coalesce(previous_max_end, lit(0)))
        .filter("base OR end > reached")
        .groupBy(col("key").alias(join_key))
        .agg(sort_array(collect_list(span)).alias(name))
    )
    if (grouped_spans.agg(F.sum(size(name))).first()[0] or 0) <= BROADCAST_ROWS:
        grouped_spans = broadcast(grouped_spans)
    return (
        documents.withColumn(join_key, row_key("text"))
        .join(grouped_spans, join_key, "left")
        .withColumn(name, coalesce(name, array().cast(_SPANS_TYPE)))
        .drop(join_key)
    )


def build_span_report(
    documents: DataFrame, spans: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's doc_id, base span counts by kind, base span SHA-256 and all spans."""

    def format_spans(span_array: Column) -> Column:
        items = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("found", lambda span: span.base)
    return with_spans(documents.select("doc_id", "text"), spans, "found").select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def redact(
    documents: DataFrame, spans: DataFrame, replacement: str = REDACTED
) -> DataFrame:
    """Merge overlapping or adjacent spans and replace each merged span with ``replacement``.

    All rows and columns are preserved. Text without spans, including NULL, is unchanged. If an
    ``n_chars`` column exists, it is updated to the new length for redacted rows.
    """
    spans_col_name = unique_column_name(documents, "spans")
    span_array = col(spans_col_name)

    def redact_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            char_slice = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(end > start, array_join(char_slice, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(coalesce(get(max_ends, i - 1), lit(0)), span.start)
            return when(
                (i == 0) | (span.start > max_ends[i - 1]),
                concat(prefix, lit(replacement)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(span_array, build_segment), ""), suffix)

    redacted_text = bind_once(
        split("text", ""),
        lambda chars: bind_once(
            prefix_scan(span_array.end, greatest), lambda ends: redact_text(chars, ends)
        ),
    )
    has_spans = size(span_array) > 0
    result = with_spans(documents, spans, spans_col_name).withColumn(
        "text", when(has_spans, redacted_text).otherwise(col("text"))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(has_spans, length).otherwise(col("n_chars"))
        )
    return result.drop(spans_col_name)
