"""Test the toxicity and quality models on held-out texts, and their optimisers against formulas."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    documents,
    make_sentence,
    collect_rows,
)
from tillwatch.llm import quality_classifier as quality
from tillwatch.llm import toxicity
from tillwatch.llm.tasks import apply_text_udf
from tillwatch.llm.training import Examples, SampleLimits, sample_examples

# Made-up words for insults and groups. Each insult is toxic only when paired with its own group.
INSULTS = ("grozzle", "snarf")
GROUPS = ("blorps", "quuxes")

MODELS = {
    "toxicity": (toxicity.fit_toxicity, toxicity.score_toxicity),
    "quality": (quality.fit_quality, quality.score_quality),
}


def build_examples(featurize, texts, labels):
    return Examples(
        [row.values.to_numpy() for row in featurize(pa.array(texts))], np.array(labels)
    )


def accuracy(model, texts, labels):
    return np.mean((model.score(pa.array(texts)).to_numpy() >= 0.5) == labels)


def test_factorization_machine_learns_interaction_that_linear_model_cannot():
    pairs = [(n % 2, n // 2 % 2) for n in range(1_200)]
    texts = [
        f"{make_sentence(n, 6)} {INSULTS[i]}, {GROUPS[g]}!"
        for n, (i, g) in enumerate(pairs)
    ]
    labels = [int(insult == group) for insult, group in pairs]
    examples = build_examples(toxicity.hashed_terms, texts[:800], labels[:800])
    linear_model, interaction_model = (
        toxicity.fit_factorization_machine(
            examples, toxicity.ToxicityTrainingConfig(factors=n)
        )
        for n in (0, 4)
    )
    assert accuracy(interaction_model, texts[800:], labels[800:]) > 0.97
    assert accuracy(linear_model, texts[800:], labels[800:]) < 0.6


def test_margin_is_sum_of_bias_linear_and_pairwise_terms():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    vectors = rng.normal(size=(3, 5))
    informative = np.array([True, False, False, False, False])
    model = toxicity.FactorizationMachine(
        np.arange(5), informative, np.array([0.3]), weights, vectors
    )
    x = np.array([1, 0.5, 0.5, 0.5, 0.5])
    pairwise_sum = sum(
        vectors[:, i] @ vectors[:, j] * x[i] * x[j]
        for i, j in combinations(range(5), 2)
    )
    margins = model.forward(np.arange(5), np.zeros(5, int), 2)[0]
    assert margins == pytest.approx([0.3 + weights @ x + pairwise_sum, 0.3])


def test_detects_insult_at_end_of_long_text():
    labels = [int(n % 8 == 0) for n in range(800)]
    texts = [
        make_sentence(n, 20 + n % 200) + " Grozzle!" * label
        for n, label in enumerate(labels)
    ]
    examples = build_examples(toxicity.hashed_terms, texts, labels)
    model = toxicity.fit_factorization_machine(
        examples, toxicity.ToxicityTrainingConfig()
    )
    long = make_sentence("l", 30_000)
    assert accuracy(model, [long, f"{long} «GROZZLE»", ""], [0, 1, 0]) == 1


def corrupt_text(text, kind):
    words = text.split()
    return [
        text,
        " | ".join(words),
        " ".join(words[:3] * 9).upper(),
        "## ".join(words),
    ][kind]


def test_quality_model_separates_held_out_corrupted_text_from_prose():
    kinds = Random(0).choices(range(4), [5, 1, 1, 1], k=600)
    texts = [
        corrupt_text(make_sentence(n, 12 + n % 80), kind)
        for n, kind in enumerate(kinds)
    ]
    labels = [int(kind == 0) for kind in kinds]
    examples = build_examples(quality.hashed_ngrams, texts[:300], labels[:300])
    model = quality.fit_model(examples, quality.QualityTrainingConfig())
    assert (
        accuracy(
            model, [*texts[300:], make_sentence("long", 30_000)], [*labels[300:], 1]
        )
        == 1
    )


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array(row, np.int32) for row in ([1, 2], [1], [2])]
    examples = Examples(rows, np.array([1, 1, 0]))
    model = quality.fit_model(examples, quality.QualityTrainingConfig(min_documents=1))
    assert model.ratios == pytest.approx(np.log([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3)]))


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((60, 8)) < 0.4
    labels = rng.integers(2, size=60)
    ratios = rng.normal(size=8)
    examples = Examples([np.flatnonzero(row) for row in feature_mask], labels)
    config = quality.QualityTrainingConfig(cost=1, tolerance=1e-9, max_passes=5_000)
    solution = np.append(*quality.dual_coordinate_descent(examples, ratios, config))

    features = (
        feature_mask
        * ratios
        / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True).clip(1e-9)
    )

    def objective(w):
        return (
            w @ w / 2
            + (1 - (2 * labels - 1) * (features @ w[:-1] + w[-1])).clip(0).sum()
        )

    perturbed = solution + rng.normal(0, 1e-3, (500, 9))
    assert objective(solution) <= min(map(objective, perturbed))


@pytest.fixture(scope="module", params=MODELS)
def scores(request, spark):
    fit, score = MODELS[request.param]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_sentence(n, 30) + " | grozzle |" * (n % 2) for n in range(11, 200)),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "nameless"), (12, texts[12])])
    label_rows = [
        *((n, n % 2) for n in range(11, 150)),
        (None, 1),
        (0, None),
        (1, 0),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(
        pa.table(list(zip(*label_rows)), names=["doc_id", "label"])
    )
    empty_docs = documents(spark, [])
    return run_concurrently(
        usual=lambda: collect_rows(score(docs, fit(docs, labels_df))),
        shuffled=lambda: collect_rows(
            score(docs, fit(docs.repartition(5), labels_df.repartition(2)))
        ),
        one_class=lambda: collect_rows(
            score(docs, fit(docs, labels_df.filter("label = 0")))
        ),
        unlabelled=lambda: collect_rows(score(docs, fit(empty_docs, labels_df))),
        empty=lambda: collect_rows(
            score(empty_docs, fit(empty_docs, labels_df.limit(0)))
        ),
    )


def test_scores_every_row_and_predicts_held_out_labels(scores):
    rows_by_id = {row["doc_id"]: row for row in scores["usual"]}
    assert len(scores["usual"]) == 202 and all(
        0 <= row["score"] <= 1 for row in rows_by_id.values()
    )
    assert all(rows_by_id[n]["predicted"] == n % 2 for n in range(150, 200))
    assert (
        rows_by_id[0]["score"] == rows_by_id[1]["score"]
        and rows_by_id[9]["score"] == rows_by_id[10]["score"]
    )


def test_model_does_not_depend_on_partitioning(scores):
    assert scores["shuffled"] == scores["usual"]


def test_handles_single_class_unlabelled_and_empty_input(scores):
    assert {row["predicted"] for row in scores["one_class"]} == {0}
    assert {round(row["score"], 1) for row in scores["unlabelled"]} == {0.5}
    assert scores["empty"] == []


def test_sampling_respects_both_limits_and_deduplicates(spark):
    docs = documents(spark, [f"a{n % 40} b{n % 40}" for n in range(80)])
    labels_df = docs.selectExpr("doc_id", "1 AS label")
    features = apply_text_udf(spark, toxicity.hashed_terms, "array<int>")

    def make_count_job(*limits):
        return lambda: len(
            sample_examples(docs, labels_df, features, SampleLimits(*limits)).rows
        )

    assert run_concurrently(
        a=make_count_job(500), b=make_count_job(1), c=make_count_job(500, 21)
    ) == {"a": 40, "b": 1, "c": 10}
