"""Secret scanning that links related credential components using only Spark SQL functions.

A credential often consists of an identifier, a secret and an endpoint in close proximity.
High-confidence (base) matches are always reported. A user name, address or random-looking token is
only a weak candidate and is reported when a complementary match occurs in the same scope: anywhere
in a config section, or within a maximum distance in a prose paragraph. The distance check uses an
interval join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    transform,
    zip_with,
)

from riskloom.llm.spans import bind_once, find_matches, redact, prefix_scan
from riskloom.llm.support.rows import row_key, with_computed_columns
from riskloom.runtime import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300


@dataclass(frozen=True)
class CredentialPattern:
    """Regex for a credential component. Matches must also match the ``valid`` regex, if set."""

    kind: str
    role: str
    pattern: str
    needs: str | None = None
    valid: str | None = None
    base: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;]"""
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?::[0-9]{2,5})?+"

# Patterns for all credential components. Matches never span multiple lines.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        needs="[:=]",
        valid=rf"^[A-Za-z_]+{_ASSIGNMENT_OPERATOR}[A-Za-z0-9+/_.=-]{{6}}",
        base=True,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", base=True),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", base=True),
    CredentialPattern("session_id", IDENTIFIER, "ASIA[A-Z0-9]{16,}"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        r"(?i)(?<![a-z])(user(_?name)?|login|uid|(client|app|key|account)_?s?id)"
        rf"{_ASSIGNMENT_OPERATOR}{_VALUE}{{3,}}",
        needs="[:=]",
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        r"(?<=://)[^\s:/@]{1,64}(?=:[^\s/@]{1,128}@)",
        needs="://",
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{1,128}(?=@)",
        needs="://",
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(pass(word|wd|phrase)?|pwd|pin|secret|token|auth){_ASSIGNMENT_OPERATOR}{_VALUE}{{4,}}",
        needs="[:=]",
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9][A-Za-z0-9+/_-]{19,}+={0,2}",
        needs="[0-9]",
        valid="^(?=.*?[a-z])(?=.*?[A-Z])(?=.*?[0-9])",
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        rf"(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]{{1,20}}://(?![^\s/@]{{1,200}}@){_HOST}",
        needs="://",
    ),
    CredentialPattern(
        "url_host", ENDPOINT, rf"(?<=@)(?<=://[^\s/@]{{1,200}}@){_HOST}", needs="://"
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(name)?|server|endpoint){_ASSIGNMENT_OPERATOR}{_HOST}(?!://)",
        needs="[:=]",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in CREDENTIAL_PATTERNS if rule.base)

_SECTION_HEADER = r"\[[^\]\n]{1,80}\][\x20\t\r]*+\n"
# A line break followed by a blank line or a section header such as [default].
_SCOPE_BREAK = rf"\n(?=[\x20\t\r]*+\n|{_SECTION_HEADER})"
# A key-value line with a single-token or quoted value, as in INI, dotenv, YAML and JSON files.
_SETTING = (
    r"""(?md)^[\x20\t]*+(?:(?:export|-)\x20++)?["']?[A-Za-z_][\w.-]*+["']?[\x20\t]*+[:=](?!//)"""
    r"""[\x20\t]*+(?:"[^"\n]*+"|'[^'\n]*+'|\S++)[,;]?[\x20\t\r]*+(?:#.*+)?$"""
)


def find_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Find secret spans in the full text of ``documents`` (doc_id, text), for ``with_spans``.

    A secret is linked to a non-overlapping identifier or endpoint in the same scope. A scope that
    starts with a section header or has at least two key-value lines is a config section and has no
    distance limit. In prose, the two matches must be at most ``reach`` characters apart.

    NULL or empty text yields no spans. Base spans of different kinds are all kept, even if they
    overlap or tie. Duplicate rows and rows with a NULL doc_id each get the spans of their own text.
    Empty input returns an empty result.
    """
    matches_df = stage(_parts(documents).distinct())
    config_linked_df = _find_linked_in_scope(matches_df.filter("in_section"))
    prose_linked_df = _find_linked_within_distance(
        matches_df.filter("NOT in_section"), reach
    )
    span_cols = ["key", "start", "rank", "end", "kind", "base"]
    linked_df = config_linked_df.select(span_cols).union(
        prose_linked_df.select(span_cols).distinct()
    )
    return matches_df.filter("base").select(span_cols).union(linked_df)


def redact_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Redact every span found by ``find_secrets``, preserving all rows and columns."""
    return redact(documents, find_secrets(documents, reach))


def _find_linked_in_scope(matches: DataFrame) -> DataFrame:
    """Return weak matches that have a non-overlapping complementary match in the same scope."""
    complement_bounds_df = matches.groupBy(
        "key", "scope", (~col("is_secret")).alias("is_secret")
    ).agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
    joined_df = matches.filter("NOT base").join(
        complement_bounds_df, ["key", "scope", "is_secret"]
    )
    return joined_df.filter("first_end <= start OR last_start >= end")


def _find_linked_within_distance(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complement within ``reach`` characters. May return duplicates."""
    bin_width = max(reach, 1)

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = (col("start") - margin) / bin_width
        last_bin = (col("end") + margin) / bin_width
        return df.withColumn(
            "bin", explode(sequence(floor(first_bin), floor(last_bin)))
        )

    # Binning turns the interval join into an equi-join that compares only nearby matches.
    candidates_df = explode_bins(matches, reach).select(
        struct("key", "scope", "bin").alias("place"),
        struct("start", "end", "is_secret").alias("partner"),
    )
    gap = greatest(expr("partner.start - end"), expr("start - partner.end"))
    join_condition = (
        (struct("key", "scope", "bin") == col("place"))
        & expr("is_secret != partner.is_secret")
        & gap.between(0, reach)
    )
    return explode_bins(matches.filter("NOT base"), 0).join(
        candidates_df, join_condition, "semi"
    )


def _parts(documents: DataFrame) -> DataFrame:
    """Return one row per pattern match. Each scope is identified by its start offset."""

    def with_start_offsets(bodies: Column) -> Column:
        end_offsets = prefix_scan(
            transform(bodies, lambda body: length(body) + 1), lambda a, b: a + b
        )
        return zip_with(
            bodies,
            end_offsets,
            lambda body, end: struct(
                (end - length(body) - 1).alias("scope"), body.alias("body")
            ),
        )

    def find_pattern_spans(rank: int, rule: CredentialPattern) -> Column:
        candidates = find_matches(col("body"), rule.pattern, rule.needs)
        if rule.valid:
            candidates = F.filter(
                candidates, lambda match: match.value.rlike(rule.valid)
            )
        return transform(
            candidates,
            lambda match: struct(
                (col("scope") + match.start).alias("start"),
                lit(rank).alias("rank"),
                (col("scope") + match.end).alias("end"),
                lit(rule.kind).alias("kind"),
                lit(rule.base).alias("base"),
                lit(rule.role == SECRET).alias("is_secret"),
            ),
        )

    keyed_df = documents.select(row_key("text").alias("key"), "text")
    scopes_df = keyed_df.select(
        "key", inline(bind_once(split("text", _SCOPE_BREAK), with_start_offsets))
    )
    all_matches = concat(
        *(
            find_pattern_spans(rank, rule)
            for rank, rule in enumerate(CREDENTIAL_PATTERNS)
        )
    )
    in_section = col("body").rlike(f"^{_SECTION_HEADER}") | (
        regexp_count("body", lit(_SETTING)) > 1
    )
    classified_df = with_computed_columns(scopes_df, in_section=in_section)
    return classified_df.select("key", "scope", "in_section", inline(all_matches))
