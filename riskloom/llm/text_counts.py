"""Per-document text statistics, computed row by row with Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
)

from riskloom.functions.columns import alias_columns
from riskloom.llm.support.rows import text_or_empty, with_computed_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Pack each word trigram into a long: hash in the high 32 bits, position in the low 32. Sorting these
# is fast and groups equal trigrams. Only trigrams that share a hash are then compared as strings.
_HASHED_TRIGRAMS = """
    transform(
        if(size(words) >= 3, sequence(0, size(words) - 3), array()),
        at -> shiftleft(xxhash64(words[at], words[at + 1], words[at + 2]), 32) | at)
"""
_REPEAT_CANDIDATES = """
    sort_array(transform(transform(
        filter(windows, (own, at) ->
            shiftright(own ^ get(windows, at - 1), 32) = 0
            OR shiftright(own ^ get(windows, at + 1), 32) = 0),
        own -> int(own & 4294967295)),
        at -> named_struct(
            'phrase', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'start', at)))
"""
_REPEAT_STARTS = """
    sort_array(filter(suspects, (own, at) ->
        own.phrase IN (get(suspects, at - 1).phrase, get(suspects, at + 1).phrase)).start)
"""
_REPEAT_WORDS = """
    aggregate(
        transform(starts, (own, at) -> least(get(starts, at + 1) - own, 3)), 0, (a, b) -> a + b)
"""


def compute_text_counts(documents: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return the ``passthrough`` columns and counts for each row's ``text``, treating NULL as empty.

    n_words and word_chars count words and their code points. n_symbols counts ``#*$%&|<>``.
    n_dup_lines counts non-blank lines that duplicate an earlier line. n_repeat_words counts the
    words covered by trigrams that occur more than once. The rest are named for what they count.
    """
    text = col("text")
    df = documents.select(*passthrough, text_or_empty().alias("text"))
    passthrough_names = df.columns[:-1]
    char_counts = {
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits_and_marks": regexp_count(text, lit("[!-@]")),
    }
    df = with_computed_columns(
        df,
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=split(text, "\n"),
    ).select(*passthrough_names, *alias_columns(char_counts), "words", "lines")
    df = with_computed_columns(df, hashed=expr(_HASHED_TRIGRAMS))
    df = with_computed_columns(df, windows=sort_array("hashed"))
    df = with_computed_columns(df, suspects=expr(_REPEAT_CANDIDATES))
    df = with_computed_columns(
        df,
        starts=expr(_REPEAT_STARTS),
        filled=F.filter("lines", lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {name: col(name) for name in char_counts} | {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_dup_lines": size("filled") - size(array_distinct("filled")),
        "n_repeat_words": expr(_REPEAT_WORDS),
        "n_lines": size("filled"),
        "n_distinct_words": size(array_distinct("words")),
        "n_short_words": size(
            F.filter("words", lambda word: length(word).between(2, 3))
        ),
    }
    return df.select(
        *passthrough_names,
        *alias_columns({name: count.cast("long") for name, count in counts.items()}),
    )
