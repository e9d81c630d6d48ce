"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.runtime import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    key kept spans spans_key found words lines hash row root node group id payload count topic
    n_tokens tokens probability sampled mixing cell chance unwanted strata stratum vector start end
    rank length offset sequence_id ids score lang_pred content first refers_to point _unwanted
""".split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe da gu shi ran tol bek".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 120, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate synthetic sentences that differ for each seed."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))
        words.append(word.title() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    padded_rows = ((*row, "en", "web")[:4] for row in rows)
    return create_small_dataframe(
        spark, [(*row, row[1] and len(row[1]) or None) for row in padded_rows], SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or need escaping."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b `c"])
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = generate_text(99, 120_000)

EDGE_CASE_ROWS = [
    (901, None, "en", "web"),
    (902, "", "en", "web"),
    (903, " \t\r\n\x0b\x0c", None, None),
    (904, LONG_TEXT, "en", "web"),
    (905, generate_text(905), None, "web"),
    (906, generate_text(906), "en", None),
    (907, generate_text(907), "en", "web"),
    (907, generate_text(907), "en", "web"),
    (None, generate_text(908), "en", "web"),
    (-(2**63), "\U0001f600 \u00a0 é\x00", "en", "web"),
]
