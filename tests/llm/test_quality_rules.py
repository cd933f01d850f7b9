"""Test counts against a pure-Python reference, and CRF decoding against exhaustive search."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_sentence,
    collect_rows,
)
from tillwatch.llm.line_crf import UNKNOWN, LineModel, fit_crf
from tillwatch.llm.quality_rules import (
    drop_rejected,
    fit_line_model,
    evaluate_documents,
)

COPYRIGHT_NOTICE = "Copyright 2020 Example Ltd. All rights reserved"


def make_menu_line(seed, n_words=8):
    return " | ".join(make_sentence(seed, n_words).title().split())


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        [
            make_menu_line(n),
            make_menu_line(-n),
            make_sentence(n, 40),
            make_sentence(-n, 3 + n % 30),
            COPYRIGHT_NOTICE,
        ]
        for n in range(150)
    ]
    return fit_line_model(documents(spark, [*map("\n".join, pages), *EDGE_CASE_TEXTS]))


def test_counts_match_python_reference(spark, model):
    repeated_phrase = "one two three four five"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na\r\n<a> $5",
        "go " * 6,
        make_sentence("long", 30_000),
    ]
    texts += [
        f"{repeated_phrase}\n{make_sentence(1, n)} {repeated_phrase}" for n in (39, 40)
    ]
    actual = collect_by_id(evaluate_documents(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        assert expected_counts(text).items() <= actual[doc_id].items()
    assert [actual[n]["kept"] for n in range(len(texts))] == [False] * 13 + [
        True,
        False,
        True,
    ]


def test_labels_boilerplate_lines_and_filters_by_content_ratio(spark, model):
    article = "\n".join(
        [
            make_menu_line("a"),
            "",
            make_sentence("b", 60),
            "Quite so.",
            make_sentence("c", 30),
            COPYRIGHT_NOTICE,
        ]
    )
    link_page = "\n".join(
        [make_menu_line("d", 40), make_sentence("e", 12), make_menu_line("f", 40)]
    )
    actual = collect_by_id(
        evaluate_documents(documents(spark, [article, link_page]), model)
    )
    assert (actual[0]["boilerplate_lines"], actual[0]["kept"]) == ([0, 5], True)
    assert (actual[1]["base_failed"], actual[1]["kept"]) == (False, False)


def test_preserves_valid_rows_including_duplicates_and_null_ids(spark, model):
    valid_rows = [
        (1, make_sentence(1, 30)),
        (1, make_sentence(1, 30)),
        (None, make_sentence(2, 30)),
    ]
    docs = documents(spark, [*valid_rows, (2, None), (3, make_menu_line(3, 30))])
    assert collect_rows(drop_rejected(docs, model)) == collect_rows(
        documents(spark, valid_rows)
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    empty_docs = documents(spark, [])
    untrained_model = fit_line_model(empty_docs)
    assert untrained_model.viterbi([0.0] * 3) == [0, 0, 0]
    assert collect_rows(evaluate_documents(empty_docs, untrained_model)) == []


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=1 + seed % 9)
    transitions = rng.normal(size=(2, 2))

    def score(labels):
        return emissions @ labels + sum(transitions[pair] for pair in pairwise(labels))

    best_labels = max(product([0, 1], repeat=len(emissions)), key=score)
    assert LineModel(np.ones(1), transitions).viterbi(emissions.tolist()) == list(
        best_labels
    )


def test_crf_learns_transitions_from_partial_labels():
    rng = np.random.default_rng(0)
    labels = (
        np.cumsum(rng.random((300, 30)) < 0.06, axis=1) + np.arange(300)[:, None]
    ) % 2
    noisy_features = np.stack(
        [np.ones(labels.shape), labels + rng.normal(0, 0.8, labels.shape)], axis=-1
    )
    partial_labels = np.where(rng.random(labels.shape) < 0.5, labels, UNKNOWN)
    crf = fit_crf(list(np.dstack([noisy_features, partial_labels])[:200]), n_features=2)
    decoded = [
        crf.viterbi((line_features @ crf.weights).tolist())
        for line_features in noisy_features[200:]
    ]
    assert np.mean(decoded == labels[200:]) > 0.87
    assert np.mean((noisy_features[200:, :, 1] > 0.5) == labels[200:]) < 0.77
