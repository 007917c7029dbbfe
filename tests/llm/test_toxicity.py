"""Tests for the toxicity classifier. The insulting texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks, fit_kernel_svm
from riskloom.llm.toxicity import (
    ToxicityParams,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    split_sentences,
)
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    generate_labelled_texts,
    generate_text,
    table,
    replace_random_words,
)
from tests.support import data_dir, pairwise_auc, collect_sorted_tuples

LABELLED_SCHEMA = "text string, toxic int"
WORDS = st.lists(st.text("abé", max_size=7), min_size=1, max_size=6)


def kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        weights = Counter()
        for i, j, k in combinations(range(len(word)), 3):
            weights[word[i], word[j], word[k]] += DECAY ** (k - i - 2) * (
                k - i - 2 <= MAX_SKIPPED
            )
        return weights

    def dot(a: str, b: str) -> float:
        return sum(
            weight * extract_features(f" {b} ")[key]
            for key, weight in extract_features(f" {a} ").items()
        )

    return (
        (dot(left, right) / np.sqrt(dot(left, left) * dot(right, right))) ** 3
        if left and right
        else 0.0
    )


@settings(deadline=None, max_examples=30)
@given(WORDS, WORDS)
def test_kernel_matches_brute_force_subsequence_sum(words, landmarks):
    expected = [[kernel(word, landmark) for landmark in landmarks] for word in words]
    assert np.allclose(
        Landmarks(landmarks).kernel(pa.array(words)), expected, atol=1e-5
    )


def test_svm_is_exact_when_all_words_are_landmarks():
    words = ["idiot", "idiom", "moron", "morning", "nice"]
    sentences = [
        ["nice", "idiot"],
        ["moron"],
        ["idiom", "nice"],
        ["morning"],
        ["nice", "nice"],
    ]
    signs = np.array([1, 1, -1, -1, -1])
    svm = fit_kernel_svm(Landmarks(words), pa.array(sentences), signs, np.full(5, 10.0))
    margins = np.array(
        [svm.bias + svm.word_values(pa.array(sentence)).sum() for sentence in sentences]
    )
    gram = np.array(
        [
            [1 + sum(kernel(a, b) for a in left for b in right) for left in sentences]
            for right in sentences
        ]
    )
    assert margins == pytest.approx(
        gram @ (10 * signs * np.maximum(1 - signs * margins, 0)), abs=0.02
    )


def test_split_sentences_returns_normalised_tokens():
    sentences, offsets = split_sentences(
        pa.array(["You I.D.1OT! b a d one", "", "x" * 60, "go on " * 17 + "ON"])
    )
    expected = [
        ["you", "idiot"],
        ["bad", "a", "d", "one"],
        [""],
        ["x" * 48, "x" * 12],
        ["go", "on"] * 16,
    ]
    expected.append(["go", "on", ""])
    assert (sentences.to_pylist(), offsets.tolist()) == (expected, [0, 2, 3, 4, 6])


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(random.Random(1), 800)
    rows += [(None, 0), ("", 0), ("idiot", None), ("moron", 7)] + [("fine", 0)] * 3
    return fit_toxicity(
        table(spark, rows, LABELLED_SCHEMA), ToxicityParams(max_texts=300)
    )


def test_detects_obfuscated_insults_and_keeps_clean_texts(spark, model):
    rng = random.Random(2)
    obfuscated = [
        *(
            "idiot moron",
            "i.d.i.o.t M*O*R*O*N",
            "i d i o t so m o r o n",
            "1d10t m0r0n",
        ),
        *("worthxless pathettic", "idioot morron"),
    ]
    toxic = [
        f"{generate_text(rng, 12)} {insults} {generate_text(rng, 12)}"
        for insults in obfuscated
    ]
    clean = [
        None,
        "",
        " ",
        "q" * 100_000,
        generate_text(rng, 50_000),
        *[generate_text(rng, 40) for _ in range(50)],
    ]
    docs_df = table(spark, [(None, text) for text in toxic + clean + clean[-1:]])
    scores = dict(
        collect_sorted_tuples(score_toxicity(docs_df, model), "text", "score")
    )
    assert [text for text in toxic if scores[text] < 0.7] == []
    assert 0 <= min(scores.values()) <= max(scores[text] for text in clean) < 0.3

    filtered_df = drop_toxic(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(clean) + 1,
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    text = (
        generate_text(random.Random(3), 100_000)
        + " You idiot. You pathetic moron. Worthless."
    )
    assert score_toxicity(table(spark, [(1, text)]), model).first().score > 0.7


def test_scores_match_python_reference_regardless_of_batch_contents(spark, model):
    svm = model.machine

    def reference_score(sentences: list[list[str]]) -> float:
        terms = list(zip(svm.landmarks.words, svm.coefficients, strict=True))
        margins = [
            svm.bias
            + sum(c * kernel(word, landmark) for word in words for landmark, c in terms)
            for words in sentences
        ]
        hits = sum(np.clip(np.add(margins, 0.5), 0, 3) / 1.5)
        n_words = max(sum(map(len, sentences)), 20)
        features = (
            np.clip(max(margins), -1, 1),
            np.log1p(hits),
            np.log1p(100 * hits / n_words),
        )
        return 1 / (1 + np.exp(-model.intercept - np.dot(model.slopes, features)))

    tokens = ["bafigo", "dekale"] * 3 + ["a", "worthless"]
    cases = {
        "\xa0".join(tokens): [tokens],
        "Nice day. You idiom!": [["nice", "day"], ["you", "idiom"]],
    }
    scores, scores_with_long_word = (
        dict(
            collect_sorted_tuples(
                score_toxicity(table(spark, enumerate(texts)).coalesce(1), model),
                "text",
                "score",
            )
        )
        for texts in (cases, [*cases, "x" * 49])
    )
    assert scores == pytest.approx(
        {text: reference_score(sentences) for text, sentences in cases.items()},
        rel=0.01,
    )
    assert scores.items() <= scores_with_long_word.items()


def test_learns_large_vocabulary_of_unrelated_insults(spark):
    rng = random.Random(4)
    insults = [
        "".join(rng.choices("bcdfghjklmpqrstvwxyzaeiou", k=8)) for _ in range(600)
    ]

    def make_labelled_rows(words: list[str]) -> list[tuple[str, int]]:
        toxic = [
            (replace_random_words(rng, generate_text(rng, 12), [word]), 1)
            for word in words
        ]
        return toxic + [(generate_text(rng, 12), 0) for _ in words]

    fitted_model = fit_toxicity(
        table(spark, make_labelled_rows(insults * 13), LABELLED_SCHEMA)
    )
    scored_df = score_toxicity(
        table(spark, make_labelled_rows(insults), LABELLED_SCHEMA), fitted_model
    )
    flag_rates = dict(
        collect_sorted_tuples(
            scored_df.groupBy("toxic").agg(F.avg((F.col("score") >= 0.7).cast("int")))
        )
    )
    assert flag_rates[1] > 0.97 and flag_rates[0] < 0.01


def test_handles_empty_input_and_missing_class(spark, model):
    assert score_toxicity(table(spark, []), model).collect() == []
    for rows, prior in (
        ([], 1 / 2),
        ([("one", 0), ("two", 0)], 1 / 4),
        ([("one", 0), ("two", 0), ("six", 1)], 2 / 5),
    ):
        constant_model = fit_toxicity(table(spark, rows, LABELLED_SCHEMA))
        assert score_toxicity(
            table(spark, [(1, "idiot")]), constant_model
        ).first().score == pytest.approx(prior)


def test_classifies_held_out_documents_accurately(spark):
    folder = data_dir("sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    labels, scores, predicted = np.array(
        collect_sorted_tuples(scored_df, "toxic", "score", "predicted")
    ).T
    assert pairwise_auc(labels, scores) > 0.95
    assert predicted[labels == 1].mean() > 0.85 and predicted[labels == 0].mean() < 0.01


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.001"), name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    models = queries.train_toxicity_model(
        docs_df, labels_df
    ), queries.train_toxicity_model(docs_df.repartition(3), flipped_df)
    assert docs_df.filter(models[0].score() != models[1].score()).isEmpty()
