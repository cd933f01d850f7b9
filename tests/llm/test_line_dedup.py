"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    brute_force_groups,
    collect_by_id,
    documents,
    replace_random_words,
    make_sentence,
    collect_rows,
)
from tillwatch.llm.line_dedup import dedup_lines, drop_repeated_lines
from tillwatch.llm.line_signatures import (
    LineMatching,
    expand_with_numpy,
    measure_with_numpy,
    sign_in_sql,
    sign_with_numpy,
)
from tillwatch.operators import sieve

SIGNATURE_FUNCTIONS = [sign_in_sql, sign_with_numpy]
FIRST = make_sentence("first", 20)
SECOND = make_sentence("second", 20)


def make_corpus():
    """Generate texts with near and distant line variants, chained edits, repeats and long lines."""
    lines = [
        replace_random_words(make_sentence(n % 6, 40), n % 7, seed=n) for n in range(90)
    ]
    lines += [make_sentence(seed, 3 + seed % 30) for seed in range(100, 140)]
    edited_line = make_sentence("chain", 60)
    for step in range(12):
        lines.append(edited_line := replace_random_words(edited_line, 2, seed=step))
    lines += [
        FIRST,
        f"  {FIRST.upper()}\r",
        "ok",
        "OK",
        "ha " * 500,
        "ha " * 40,
        "",
        " ",
    ] * 2
    Random(1).shuffle(lines)
    long_line = make_sentence("long", 9_000)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    return [
        *texts,
        long_line,
        replace_random_words(long_line, 30, seed=1),
        "again\n" * 20_000,
        *EDGE_CASE_TEXTS,
    ]


def expected_removals(texts):
    positions_by_line = {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate((text or "").split("\n")):
            if line := line.strip(" \t\v\f\r").lower():
                positions_by_line.setdefault(line, []).append((doc_id, line_number))
    shingles = {
        positions[0]: Counter({line[n : n + 8] for n in range(max(len(line) - 7, 1))})
        for line, positions in positions_by_line.items()
    }
    retained_positions = set(brute_force_groups(shingles).values())
    return {
        position for positions in positions_by_line.values() for position in positions
    } - retained_positions


@pytest.fixture(scope="module")
def results(spark):
    docs = documents(spark, make_corpus())
    rows = [
        (3, FIRST),
        (1, f"{FIRST}\n}}"),
        (1, f"{FIRST}\n}}"),
        (None, SECOND),
        (4, None),
    ]
    rows += [(2, f"{SECOND}\n\n{FIRST}\n}}"), (2, ""), (5, "")]
    min_chars_config = LineMatching(min_chars=2)
    extreme_id_rows = [(2**63 - 1, f"{FIRST}\n{SECOND}\n{SECOND}"), (-1, f"{FIRST}!")]
    extreme_id_rows += [(-(2**63), f"ok\n{FIRST}")]
    return run_concurrently(
        sign_in_sql=lambda: collect_by_id(dedup_lines(docs)),
        sign_with_numpy=lambda: collect_by_id(dedup_lines(docs, sign=sign_with_numpy)),
        dropped=lambda: collect_by_id(
            drop_repeated_lines(documents(spark, rows), min_chars_config)
        ),
        extremes=lambda: collect_by_id(dedup_lines(documents(spark, extreme_id_rows))),
        empty=lambda: collect_rows(dedup_lines(documents(spark, []))),
    )


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
def test_keeps_only_first_line_of_each_group(results, sign):
    texts = make_corpus()
    actual = results[sign.__name__]
    removed = expected_removals(texts)
    assert {
        (doc_id, n) for doc_id, row in actual.items() for n in row["removed_lines"]
    } == removed
    for doc_id, text in enumerate(texts):
        lines = enumerate((text or "").split("\n"))
        expected_text = "\n".join(
            line for n, line in lines if (doc_id, n) not in removed
        )
        assert actual[doc_id]["text"] == (None if text is None else expected_text)


def test_drops_emptied_duplicate_and_null_id_rows_and_preserves_columns(spark, results):
    texts = {doc_id: row["text"] for doc_id, row in results["dropped"].items()}
    assert texts == {1: f"{FIRST}\n}}", 2: f"{SECOND}\n\n}}", 4: None, 5: ""}
    [unchanged] = collect_rows(documents(spark, [(4, None)]))
    assert list(results["dropped"][4].items()) == list(unchanged.items())


def test_keeps_first_occurrence_across_full_int64_id_range(results):
    removed = {
        doc_id: row["removed_lines"] for doc_id, row in results["extremes"].items()
    }
    assert removed == {-(2**63): [], -1: [0], 2**63 - 1: [0, 2]}


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
def test_pairs_at_threshold_share_a_band_and_unrelated_lines_do_not(spark, sign):
    lines = []
    for seed in range(1_500):
        n_shingles = 5 * (8 + seed % 150)
        line = make_sentence(seed, 200)[: n_shingles + 7]
        lines += [line, line[n_shingles // 5 :]]
    lines_df = spark.createDataFrame(pa.table({"n": range(len(lines)), "text": lines}))
    bands = {
        n: set(row["bands"])
        for n, row in collect_by_id(sign(lines_df, LineMatching()), "n").items()
    }
    shares_band = [bool(bands[n] & bands[n + 1]) for n in range(len(lines) - 1)]
    assert sum(shares_band[::2]) >= 0.995 * 1_500
    assert not any(shares_band[1::2])


def test_numpy_intersection_and_union_sizes_match_python_sets(spark):
    lines = [
        line for text in EDGE_CASE_TEXTS for line in (text or "").split("\n") if line
    ]
    lines += [
        FIRST,
        FIRST.upper(),
        replace_random_words(FIRST, 2, seed=1),
        "ha " * 500,
        "ha " * 40,
    ]
    sets = [
        {line.lower()[n : n + 8] for n in range(max(len(line) - 7, 1))}
        for line in lines
    ]
    pairs = list(combinations(range(len(lines)), 2))
    rows = [{"a": a, "b": b, "of_a": lines[a], "of_b": lines[b]} for a, b in pairs]
    sizes_df = measure_with_numpy(
        spark.createDataFrame(pa.Table.from_pylist(rows)), LineMatching()
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert sorted(map(tuple, sizes_df.collect())) == expected


def test_numpy_shingle_sets_have_same_overlaps_as_python_sets(spark):
    lines = [
        line for text in EDGE_CASE_TEXTS for line in (text or "").split("\n") if line
    ]
    lines += [
        FIRST,
        FIRST.upper(),
        replace_random_words(FIRST, 2, seed=1),
        "ha " * 500,
        "ok",
        "ok",
    ]
    expected = [
        {line.lower()[n : n + 8] for n in range(max(len(line) - 7, 1))}
        for line in lines
    ]
    lines_df = spark.createDataFrame(
        pa.table({"id": range(len(lines)), "payload": lines})
    )
    rows = collect_by_id(expand_with_numpy(lines_df.coalesce(1), LineMatching()), "id")
    actual = [rows[n]["elements"] for n in range(len(lines))]
    assert list(map(len, actual)) == list(map(len, expected))
    for a, b in combinations(range(len(lines)), 2):
        assert len(set(actual[a]) & set(actual[b])) == len(expected[a] & expected[b])


def test_sql_signatures_use_no_python_udfs(spark, capsys):
    sign_in_sql(
        documents(spark, ["a"]).select("text").repartition(2), LineMatching()
    ).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "setting", [{"bands": 12}, {"threshold": 0}, {"shingle_chars": 0}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        LineMatching(**setting)


def test_shingle_hashing_uses_whole_stage_codegen(spark, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines_df = documents(spark, [FIRST], clashing=False).repartition(2)
    signatures_df = sign_in_sql(lines_df, LineMatching())
    signatures_df.explain()
    hash_steps = [
        step for step in capsys.readouterr().out.split("\n") if "substring(wide" in step
    ]
    assert hash_steps and all("+- *(" in step for step in hash_steps)
    signatures_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) < 8_000 for size in method_sizes)


def test_exact_duplicates_are_hashed_once_and_prefilter_loses_no_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    line, hashed_lines = make_sentence("line", 60), []
    near_duplicate = replace_random_words(line, 1, seed=1)

    def signature_spy(lines_df, config):
        hashed_lines.extend(row["text"] for row in collect_rows(lines_df))
        return sign_in_sql(lines_df, config)

    docs = documents(
        spark,
        [f"{line}\n{FIRST}", f"{FIRST}\nok\n{near_duplicate}", f" {FIRST}", SECOND],
    )
    rows = collect_by_id(dedup_lines(docs, sign=signature_spy))
    assert [rows[n]["removed_lines"] for n in range(4)] == [[], [0, 2], [0], []]
    assert sorted(hashed_lines) == sorted([line, near_duplicate, FIRST, SECOND, "ok"])


def test_short_lines_at_threshold_share_a_band(spark):
    lines = [make_sentence(seed, 12)[:27] for seed in range(6_000)]
    lines = [variant for line in lines for variant in (line[:-2], line[2:])]
    lines_df = spark.createDataFrame(pa.table({"n": range(len(lines)), "text": lines}))
    rows = collect_by_id(sign_in_sql(lines_df, LineMatching()), "n")
    pair_starts = range(0, len(lines), 2)
    assert (
        sum({*rows[n]["bands"]}.isdisjoint(rows[n + 1]["bands"]) for n in pair_starts)
        <= 6
    )
