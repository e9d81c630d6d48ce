"""Tests for the spectrum string kernel and language identification on held-out text."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when

from riskloom.llm import queries
from riskloom.llm.language import Landmarks, SpectrumKernel, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

OTHER_LANGUAGE_SYLLABLES = "zy qu wex ff öh jy xa".split()
LABELLED_ROWS = [(n, generate_text(n), "en", "web") for n in range(20)]
LABELLED_ROWS += [
    (n, generate_text(n, syllables=OTHER_LANGUAGE_SYLLABLES), "xx", "web")
    for n in range(20, 40)
]


def compute_exact_kernel(left, right):
    left_ngrams, right_ngrams = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in (f" {left.lower()} ", f" {right.lower()} ")
    )
    return len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )


def test_hashed_similarities_match_exact_kernel():
    texts = ["", "a", "Abab", "baba é\U0001f600", "the cat sat", "THE mat"]
    kernel = SpectrumKernel(hash_bits=20)
    landmarks = Landmarks(kernel, np.packbits(kernel.presence(pa.array(texts)), axis=1))
    expected = [
        [compute_exact_kernel(left, right) for right in texts] for left in texts
    ]
    np.testing.assert_allclose(
        landmarks.similarities(pa.array(texts)), expected, atol=1e-6
    )


def test_matches_full_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    model = fit_language_model(create_documents_df(spark, LABELLED_ROWS), ridge=0.5)
    train_texts = [row[1] for row in LABELLED_ROWS]
    test_text = (
        f"{generate_text(77, 30)} {generate_text(78, 6, OTHER_LANGUAGE_SYLLABLES)}"
    )
    features = (
        SpectrumKernel().presence(pa.array([*train_texts, test_text])).astype(float)
    )
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    kernel = features @ features.T
    dual_coefs = np.linalg.solve(
        kernel[:-1, :-1] + 0.5 * np.eye(40), np.arange(40) < 20
    )
    prediction = model.predict(create_documents_df(spark, [(0, test_text)])).first()
    assert (prediction.lang_pred, prediction.score) == (
        "en",
        pytest.approx(kernel[-1, :-1] @ dual_coefs, abs=1e-4),
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, regular_dir, tmp_path
):
    documents_df = queries.load(spark, regular_dir)
    predictions_df = queries.language_id(spark, regular_dir).cache()
    held_out_df = predictions_df.filter("held_out").join(documents_df, "doc_id")
    assert held_out_df.agg(avg(expr("int(lang_pred = lang)"))).first()[0] > 0.97
    assert (
        predictions_df.filter("score BETWEEN 0 AND 1").count() == documents_df.count()
    )

    masked_lang = when(col("held_out"), "zz").otherwise(col("lang"))
    relabelled_df = (
        documents_df.join(predictions_df, "doc_id")
        .withColumn("lang", masked_lang)
        .select(documents_df.columns)
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = queries.language_id(spark, str(tmp_path))
    assert rows(rerun_df.drop("score")) == rows(predictions_df.drop("score"))


def test_handles_edge_case_rows(spark):
    numeric_prefix_row = (
        950,
        f"{'12 ' * 100_000}{generate_text(1, syllables=OTHER_LANGUAGE_SYLLABLES)}",
        None,
        None,
    )
    no_letters_row = (951, "12 + 34 = ?", "digits", "web")
    df = with_conflicting_columns(
        create_documents_df(
            spark, [*LABELLED_ROWS, *EDGE_CASE_ROWS, numeric_prefix_row, no_letters_row]
        )
    )
    model = fit_language_model(df)
    assert model.languages == ("en", "xx")
    predictions = model.predict(df).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert len(predictions) == df.count()
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        901,
        902,
        903,
        951,
    }
    assert [lang_by_id[doc_id] for doc_id in (904, 905, 907, None, 950)] == [
        "en"
    ] * 4 + ["xx"]

    empty_model = fit_language_model(df.limit(0))
    assert rows(empty_model.predict(df).select("lang_pred").distinct()) == [("und",)]
    assert model.predict(df.limit(0)).count() == 0


def test_breaks_language_ties_alphabetically(spark):
    df = create_documents_df(spark, [(1, "same", "b", "web"), (2, "same", "a", "web")])
    assert rows(fit_language_model(df).predict(df).drop("score")) == [
        (1, "a"),
        (2, "a"),
    ]
