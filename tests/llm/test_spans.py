"""Tests that base secret and PII spans match a regex scan and that additional detections are correct.

All credentials, names, numbers and addresses in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from riskloom.llm import credentials, personal_kinds, queries
from riskloom.llm.credentials import find_secrets, redact_secrets
from riskloom.llm.personal_data import find_personal_data, redact_personal_data
from riskloom.llm.spans import build_span_report
from riskloom.llm.weak_labels import fit_label_model, fit_logistic
from riskloom.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

FAKE_AWS_ACCESS_KEY = "AKIA" + "TEST0" * 4
FAKE_OPAQUE_TOKEN = "madeUp0" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2


def extract_digits(match):
    return re.sub(r"\D", "", match[0])


def is_luhn_valid(number):
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſwd",
    "Secret",
    *"=:\"' \né\U0001f600",
    "abc",
    "x_y.z1",
]
SECRET_FRAGMENTS += ["\n\n", "\n[a]\n", "AKIA", "ABCDEFG1", "0123456789ab", " = "]
PII_FRAGMENTS = [
    *"@.+- ()\n%a\U0001f600٣",
    "0",
    "00",
    "255",
    "256",
    "1.2.",
    "4111",
    "1111",
]
PII_FRAGMENTS += ["b.c", "+1 ", "0000 0000", "x@y.z"]

SCAN_CASES = {
    "secrets": (find_secrets, credentials.BASE_KINDS, SECRET_RULES, SECRET_FRAGMENTS),
    "personal": (
        find_personal_data,
        personal_kinds.BASE_KINDS,
        PII_RULES,
        PII_FRAGMENTS,
    ),
}


def assert_base_spans(report_df, input_rows, rules):
    report_rows = report_df.collect()
    assert len(report_rows) == len(input_rows)
    texts = {row[0]: row[1] or "" for row in input_rows}
    for row in report_rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, texts[row.doc_id])
            if is_valid(match)
        )
        expected_spans = [span for *_, span in spans]
        assert [
            s for s in row.spans.split(",") if s.partition(":")[0] in rules
        ] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        for kind in rules:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def extract_matched_texts(spark, find_spans, texts):
    docs_df = create_documents_df(spark, enumerate(texts))
    report_rows = (
        build_span_report(docs_df, find_spans(docs_df), []).orderBy("doc_id").collect()
    )
    spans = (
        [span.split(":") for span in row.spans.split(",") if span]
        for row in report_rows
    )
    return [
        [text[int(start) : int(end)] for _, start, end in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


@pytest.mark.parametrize("scan", SCAN_CASES)
def test_base_spans_match_regex_scan_on_random_and_edge_case_texts(spark, scan):
    find_spans, kinds, rules, fragments = SCAN_CASES[scan]
    rng = random.Random(0)
    input_rows = [(-n, "".join(rng.choices(fragments, k=40))) for n in range(4000)]
    input_rows += [
        *EDGE_CASE_ROWS,
        (1, "".join(rng.choices(fragments, k=300_000))),
        (2, "a@b.c+d@e.f%g@h.i"),
    ]
    input_rows += [(3, f"{FAKE_HEX_TOKEN} 10.0.0.1")] * 2
    docs_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    report_df = build_span_report(docs_df, find_spans(docs_df), kinds).cache()
    assert_base_spans(report_df, input_rows, rules)
    assert all(report_df.where(f"n_{kind} > 0").count() > 3 for kind in kinds)
    assert (
        build_span_report(docs_df.limit(0), find_spans(docs_df.limit(0)), kinds).count()
        == 0
    )


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.secret_spans, SECRET_RULES), (queries.personal_data_spans, PII_RULES)],
)
def test_queries_report_no_spans_for_clean_documents(spark, regular_dir, query, rules):
    report_df = query(spark, regular_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    assert_base_spans(report_df, queries.load(spark, regular_dir).collect(), rules)
    clean_predicate = " AND ".join(f"n_{kind} = 0" for kind in rules)
    assert report_df.where(f"{clean_predicate} AND spans != ''").isEmpty()


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    size = 300_000
    texts = [
        "1" * size,
        "1 " * size,
        "a" * size + " @",
        "a@b" + ".c" * size,
        "+1" + "(" * size,
    ]
    assert list(map(len, extract_matched_texts(spark, find_personal_data, texts))) == [
        0,
        0,
        0,
        1,
        0,
    ]
    texts += [
        "token" + " " * size + "=",
        "Z9" * size,
        "x://" + "y." * size,
        "\n" * size,
    ]
    assert list(map(len, extract_matched_texts(spark, find_secrets, texts))) == [
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_weak_credential_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"id {FAKE_AWS_ACCESS_KEY} and {FAKE_OPAQUE_TOKEN}": [
            FAKE_AWS_ACCESS_KEY,
            FAKE_OPAQUE_TOKEN,
        ],
        f"just {FAKE_OPAQUE_TOKEN} here": [],
        f"{FAKE_OPAQUE_TOKEN} and pwd=hunter2": [],
        "user=alice at https://db.example": [],
        "host: db.example:5432\nuser: alice\npwd: x!y$z": [
            "host: db.example:5432",
            "user: alice",
            "pwd: x!y$z",
        ],
        "postgres://bob:s3cr!t@db.example/shop": ["bob", "s3cr!t", "db.example"],
        f"https://api.example/v1 token={FAKE_OPAQUE_TOKEN}": [
            "https://api.example",
            f"token={FAKE_OPAQUE_TOKEN}",
        ],
        f"see https://files.example/{FAKE_OPAQUE_TOKEN}": [],
        f"{FAKE_AWS_ACCESS_KEY}{' ' * 300}{FAKE_OPAQUE_TOKEN}": [
            FAKE_AWS_ACCESS_KEY,
            FAKE_OPAQUE_TOKEN,
        ],
        f"{FAKE_AWS_ACCESS_KEY}{' ' * 301}{FAKE_OPAQUE_TOKEN}": [FAKE_AWS_ACCESS_KEY],
        f"\U0001f600\n\n{FAKE_OPAQUE_TOKEN}{' ' * 300}{FAKE_AWS_ACCESS_KEY}": [
            FAKE_OPAQUE_TOKEN,
            FAKE_AWS_ACCESS_KEY,
        ],
        f"{FAKE_AWS_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": [FAKE_AWS_ACCESS_KEY],
        "[one]\nuser=alice\n[two]\npwd=hunter2": [],
    }
    assert extract_matched_texts(spark, find_secrets, list(cases)) == list(
        cases.values()
    )


def test_credentials_in_same_config_section_are_linked_at_any_distance(spark):
    # The credentials are synthetic test data.
    token = "token=" + "x" * 800
    filler = "word " * 200
    config_text = f"aws_access_key_id={FAKE_AWS_ACCESS_KEY}\naws_session_{token}\naws_secret_access_key={FAKE_OPAQUE_TOKEN}"
    expected_matches = [
        f"key_id={FAKE_AWS_ACCESS_KEY}",
        FAKE_AWS_ACCESS_KEY,
        token,
        FAKE_OPAQUE_TOKEN,
    ]
    cases = {
        f"[default]\n{config_text}": expected_matches,
        "export " + config_text.replace("\n", "\r\nexport "): expected_matches,
        f'{{\n "key": "{FAKE_OPAQUE_TOKEN}",\n "note": "{filler}",\n "id": "{FAKE_AWS_ACCESS_KEY}"\n}}': [
            FAKE_OPAQUE_TOKEN,
            FAKE_AWS_ACCESS_KEY,
        ],
        f"intro\n[one]\n{FAKE_OPAQUE_TOKEN} {filler}user=alice": [
            FAKE_OPAQUE_TOKEN,
            "user=alice",
        ],
        f"[one]\nid={FAKE_AWS_ACCESS_KEY}\n{filler}\n[two]\nkey={FAKE_OPAQUE_TOKEN}": [
            FAKE_AWS_ACCESS_KEY
        ],
        f"[one]\nkey={FAKE_OPAQUE_TOKEN}\n{filler}\npwd=hunter2": [],
        f"[one]\nuser={FAKE_OPAQUE_TOKEN}": [],
        f"Note: see {FAKE_AWS_ACCESS_KEY}\nAlso: {filler}{FAKE_OPAQUE_TOKEN}": [
            FAKE_AWS_ACCESS_KEY
        ],
        f"https://a.example\nhttps://b.example\n{filler}{FAKE_OPAQUE_TOKEN}": [],
    }
    assert extract_matched_texts(spark, find_secrets, list(cases)) == list(
        cases.values()
    )
    redacted_text = (
        redact_secrets(create_documents_df(spark, [(1, f"[default]\n{config_text}")]))
        .first()
        .text
    )
    assert redacted_text.endswith("aws_secret_access_key=[REDACTED]")


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f'\U0001f600 token = "{FAKE_HEX_TOKEN}" é {FAKE_AWS_ACCESS_KEY}': '\U0001f600 [REDACTED]" é [REDACTED]',
        f"{FAKE_HEX_TOKEN}{FAKE_AWS_ACCESS_KEY} end": "[REDACTED] end",
        f"{FAKE_HEX_TOKEN} x " * 20_000: "[REDACTED] x " * 20_000,
    }
    docs_df, expected_df = (
        with_conflicting_columns(
            create_documents_df(
                spark, [*EDGE_CASE_ROWS, *((None, text) for text in texts)]
            )
        )
        for texts in (cases, cases.values())
    )
    redacted_df = redact_secrets(docs_df)
    assert (redacted_df.dtypes, rows(redacted_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )
    pii_df = create_documents_df(
        spark, [(1, "Write to jo@mail.example or Maria Lopez.")]
    )
    assert (
        redact_personal_data(pii_df).first().text
        == "Write to [REDACTED] or [REDACTED]."
    )


def test_labeling_functions_add_pii_spans_and_reject_false_positives(spark):
    cases = {
        "Dear John Smith, hello": ["John Smith"],
        "signed by Dr. Quorra Velmont today": ["Quorra Velmont"],
        "the Apache License and Grand Central": [],
        "at Thomas Miller University": [],
        "call 555 010 9999 or (555) 010-1234": ["555 010 9999", "(555) 010-1234"],
        "order 555 010 9999": [],
        "ssn 123-45-6789": ["123-45-6789"],
        "born on 1990-01-31": ["1990-01-31"],
        "published 1990-01-31": [],
        "pay DE89 3704 0044 0532 0130 00 now": ["DE89 3704 0044 0532 0130 00"],
        "part XX00 3704 0044 0532 0130 01": [],
        "jo [at] mail [dot] org": ["jo [at] mail [dot] org"],
        "lives at 12 Elm Tree Street": ["12 Elm Tree Street"],
        "+1 (555) 010-1234": ["+1 (555) 010-1234"],
        "4111111111111112": [],
    }
    assert extract_matched_texts(spark, find_personal_data, list(cases)) == list(
        cases.values()
    )


def test_classifier_learns_cue_not_covered_by_labeling_functions(spark):
    training_texts = [f"{generate_text(n, 10)} tenant: Maria Lopez" for n in range(40)]
    eval_texts = ["the tenant: Quorra Velmont", "the valley: Quorra Velmont"]
    assert extract_matched_texts(spark, find_personal_data, eval_texts) == [[], []]
    assert extract_matched_texts(
        spark, find_personal_data, eval_texts + training_texts
    )[:2] == [["Quorra Velmont"], []]


def test_classifier_learns_cue_among_many_more_frequent_cues(spark, no_broadcasts):
    frequent_cues = [
        f"zu{first}{second}" for first in "abcdefghijklm" for second in "abcdefghijkl"
    ]
    training_texts = [f"the {cue}: Maria Lopez, " * 41 for cue in frequent_cues]
    training_texts += [
        "the tenant: Maria Lopez, " * 40,
        "the valley: Maria Lopez, " * 4,
    ]
    eval_texts = ["the tenant: Quorra Velmont", "the valley: Quorra Velmont"]
    assert extract_matched_texts(
        spark, find_personal_data, eval_texts + training_texts
    )[:2] == [["Quorra Velmont"], []]


def test_vote_and_cue_weights_are_jointly_optimal(spark):
    rng, num_examples = np.random.default_rng(0), 2000
    cue_names = [None, *(f"cue {number}" for number in range(200))]
    cue_indices = np.arange(num_examples) % len(cue_names)
    votes = rng.integers(-1, 2, (num_examples, 3))
    offsets = rng.normal(0, 3, num_examples)
    labels = rng.random(num_examples)
    counts = rng.integers(1, 1000, num_examples)
    columns = (np.array(cue_names)[cue_indices], votes, offsets, labels, counts)
    schema = "cue string, votes array<int>, offset double, label double, count long"
    examples_df = create_small_dataframe(
        spark, zip(*(values.tolist() for values in columns)), schema
    )
    vote_weights, cue_weights_df = fit_logistic(examples_df, 3)
    weights = np.append(
        vote_weights, list(map(dict(cue_weights_df.collect()).get, cue_names[1:]))
    )
    features = np.hstack([votes, np.eye(len(cue_names))[cue_indices, 1:]])
    residuals = 1 / (1 + np.exp(-offsets - features @ weights)) - labels
    np.testing.assert_allclose(
        features.T @ (counts * residuals) + weights, 0, atol=1e-5
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((100_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    observed_votes = votes * (rng.random(votes.shape) < 0.6)
    patterns, counts = np.unique(observed_votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(counts), int), patterns, counts, 1)
    np.testing.assert_allclose(
        [*model.reliabilities, *model.base_rates], [*true_reliabilities, 0.3], atol=0.01
    )
