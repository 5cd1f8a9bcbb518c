"""Tests for similarity-join line deduplication against a brute-force all-pairs reference."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    collect_and_assert_preserved,
    create_edge_case_documents,
    random_sentence,
    split_words,
)
from tests.support.data_sets import sample_folder
from tests.support.rows import assert_same_rows
from transitloom.llm import line_dedup
from transitloom.llm.line_dedup import remove_repeated_lines
from transitloom.llm.queries import deduplicated_lines, read_table


def is_similar(left, right, percent):
    return 100 * len(left & right) >= percent * len(left | right)


def brute_force_dedup(rows, percent=80, min_words=1):
    def parse_lines(doc_id, text):
        lines = [] if text is None else text.split("\n")
        doc_key = (doc_id is None, doc_id or 0)
        return [
            ((doc_key, line_no), set(split_words(line)), line)
            for line_no, line in enumerate(lines)
        ]

    def is_duplicate(line_key, words):
        earlier_word_sets = (
            other
            for other_key, other, _ in all_lines
            if other_key < line_key and len(other) >= min_words
        )
        return len(words) >= min_words and any(
            is_similar(words, other, percent) for other in earlier_word_sets
        )

    all_lines = [line for row in rows for line in parse_lines(*row)]
    expected = []
    for doc_id, text in rows:
        lines = parse_lines(doc_id, text)
        retained_lines = [
            line for line_key, words, line in lines if not is_duplicate(line_key, words)
        ]
        cleaned_text = None if text is None else "\n".join(retained_lines)
        expected.append(
            (doc_id, cleaned_text, len(lines), len(lines) - len(retained_lines))
        )
    return expected


def extract_dedup_results(rows):
    return [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows]


@pytest.mark.parametrize(("percent", "min_words"), [(80, 1), (50, 3), (100, 1)])
def test_dense_random_lines_match_brute_force(spark, percent, min_words):
    rng = random.Random(percent)

    def generate_line():
        if rng.random() < 0.5:
            return " ".join(rng.choices("abcdefghijklmn", k=rng.randrange(12)))
        length = rng.choice([9, 18, 45, 300])
        return replace_random_words(
            random_sentence(length, length),
            rng.randrange(10**6),
            rng.randrange(length // 4),
        )

    rows = [(i, "\n".join(generate_line() for _ in range(6))) for i in range(150)]
    result_rows = remove_repeated_lines(
        create_documents_df(spark, rows), percent, min_words
    ).collect()
    assert_same_rows(
        extract_dedup_results(result_rows), brute_force_dedup(rows, percent, min_words)
    )

    def get_word_set(doc_id, line_no):
        return set(split_words(rows[doc_id][1].split("\n")[line_no]))

    for row in result_rows:
        for line_no, *duplicate_of in row.removed:
            assert duplicate_of < [row.doc_id, line_no]
            assert is_similar(
                get_word_set(row.doc_id, line_no), get_word_set(*duplicate_of), percent
            )


def test_threshold_is_inclusive_and_duplicates_of_removed_lines_are_removed(spark):
    rows = [(1, "a b c d"), (2, "e d c b a"), (3, "b c d e"), (4, "a b c")]
    result_rows = remove_repeated_lines(create_documents_df(spark, rows)).collect()
    assert sorted(row[:2] for row in result_rows) == [
        (1, "a b c d"),
        (2, ""),
        (3, ""),
        (4, "a b c"),
    ]


def test_large_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = line_dedup._SimilarityJoin._verified
    pair_counts = []

    def count_and_verify(join, candidates, words):
        pair_counts.append(candidates.count())
        return original_verify(join, candidates, words)

    monkeypatch.setattr(line_dedup._SimilarityJoin, "_verified", count_and_verify)
    rows = [
        (i, replace_random_words(random_sentence(0, 40), i, 1)) for i in range(2000)
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert [row.doc_id for row in result_df.where("n_removed = 0").collect()] == [0]
    assert sum(pair_counts) < 30 * len(rows)


def test_prefix_tokens_are_shuffled_once(spark, monkeypatch, capsys):
    find_candidates = line_dedup._SimilarityJoin.suspects

    def explain_and_stop(join, lines):
        find_candidates(join, lines).explain()
        raise InterruptedError

    monkeypatch.setattr(line_dedup._SimilarityJoin, "suspects", explain_and_stop)
    spark_no_aqe = spark.newSession()
    spark_no_aqe.conf.set("spark.sql.adaptive.enabled", "false")
    spark_no_aqe.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.raises(InterruptedError):
        remove_repeated_lines(create_documents_df(spark_no_aqe, [(1, "a b")]))
    assert "ReusedExchange" in capsys.readouterr().out


def test_prefixes_use_rare_words_without_inlining_lookup_table(spark, capsys):
    rows = [(i, f"the of and rare{i}") for i in range(20)]
    with line_dedup._cached_word_sets(create_documents_df(spark, rows)) as word_sets:
        prefixes_df = line_dedup._SimilarityJoin(80).prefixes(word_sets)
        prefixes_df.explain()
        assert len({tuple(row.prefix) for row in prefixes_df.collect()}) == len(rows)
    plan = capsys.readouterr().out
    assert "Subquery" in plan and "AS rarity" not in plan
    assert len(plan) < 20_000


def test_exact_duplicates_map_to_first_occurrence_without_sort_aggregate(spark, capsys):
    rows = [(-(2**63), "x\nb\ta"), (-5, "a b"), (7, "a\rb  a")]
    with line_dedup._cached_word_sets(create_documents_df(spark, rows)) as word_sets:
        duplicates_df = line_dedup._find_exact_duplicates(
            line_dedup._summarize_word_sets(word_sets)
        )
        duplicates_df.explain()
        first_occurrence_by_id = {
            row.sort_id: tuple(row.like) for row in duplicates_df.collect()
        }
    assert first_occurrence_by_id == {-5: (-(2**63), 1), 7: (-(2**63), 1)}
    assert "SortAggregate" not in capsys.readouterr().out


def test_prefixes_and_bitmaps_are_computed_without_shuffle(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [
        (1, " ".join(words)),
        (2, "\x0b".join(words[::-1] * 2)),
        (3, "\x0c".join(words[:10])),
    ]
    with line_dedup._cached_word_sets(create_documents_df(spark, rows)) as word_sets:
        lines_df = line_dedup._SimilarityJoin(80).prefixes(word_sets)
        plan = lines_df._jdf.queryExecution().executedPlan().toString()
        long_line, duplicate_line, short_line = sorted(
            lines_df.drop("text_hash").collect()
        )
    assert (
        long_line["size"],
        len(long_line.prefix),
        short_line["size"],
        len(short_line.prefix),
    ) == (100, 21, 10, 3)
    assert long_line[1:] == duplicate_line[1:]
    assert long_line.half_parity is not None and short_line.half_parity is None
    assert "Exchange" not in plan


def test_candidate_search_sorts_only_indexed_tokens_and_returns_both_lines(spark):
    spark_no_aqe = spark.newSession()
    spark_no_aqe.conf.set("spark.sql.adaptive.enabled", "false")
    spark_no_aqe.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "p q r s")]
    join = line_dedup._SimilarityJoin(80)
    with line_dedup._cached_word_sets(
        create_documents_df(spark_no_aqe, rows)
    ) as word_sets:
        lines_df = line_dedup.materialize(join.prefixes(word_sets))
    candidates_df = join.suspects(lines_df.drop("text_hash", "set_hash"))
    assert sorted((row.sort_id, row.position) for row in candidates_df.collect()) == [
        (1, 0),
        (2, 1),
    ]
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert len(re.findall(r"Sort \[token", plan)) == 1
    assert plan.count("Generate posexplode") == 2


def test_id_prefilter_keeps_all_candidates_with_few_false_positives(spark):
    ids_df = spark.range(-5000, 5000).toDF("sort_id")
    candidate_ids_df = ids_df.where("sort_id % 100 = 0")
    retained_ids = {
        row.sort_id
        for row in ids_df.where(
            line_dedup._might_contain_id(candidate_ids_df)
        ).collect()
    }
    assert retained_ids >= set(range(-5000, 5000, 100))
    assert len(retained_ids) < 110


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    assert_same_rows(
        extract_dedup_results(
            collect_and_assert_preserved(remove_repeated_lines(docs))
        ),
        brute_force_dedup(EDGE_CASE_ROWS),
    )
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_texts_with_same_doc_id_are_evaluated_separately(spark):
    base_text = random_sentence(1, 30)
    rows = [
        (1, base_text),
        (2, replace_random_words(base_text, 1, 1)),
        (2, random_sentence(2, 30)),
        (None, replace_random_words(base_text, 2, 1)),
    ]
    result_rows = remove_repeated_lines(
        create_documents_df(spark, rows + rows)
    ).collect()
    assert_same_rows(extract_dedup_results(result_rows), brute_force_dedup(rows + rows))


def test_sample_matches_brute_force(spark):
    sf_dir = str(sample_folder("sf0.001"))
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        extract_dedup_results(deduplicated_lines(spark, sf_dir).collect()),
        brute_force_dedup(rows),
    )
