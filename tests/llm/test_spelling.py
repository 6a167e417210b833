"""Test spelling variant grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import spelling
from tapewatch.llm.queries import DOCUMENTS
from tapewatch.llm.spelling import count_words, group_variants, word_occurrences
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df

COUNTS_SCHEMA = "word string, n bigint"


def test_corpus_variants_match_brute_force(spark, corpus):
    word_counts = Counter(
        word for _, text in corpus.documents for word in brute_force.letter_runs(text)
    )
    filtered_counts = {
        word: n for word, n in word_counts.items() if len(word) >= 7 and n >= 2
    }
    variants_df = group_variants(
        count_words(word_occurrences(DOCUMENTS.load(spark, corpus.path)))
    )
    assert to_multiset(variants_df.collect()) == to_multiset(
        brute_force.find_spelling_variants(filtered_counts)
    )


@pytest.mark.parametrize("candidates_per_entry", [0, 2, 10**9])
def test_dense_vocabulary_matches_brute_force_for_any_bucket_split_threshold(
    spark, candidates_per_entry
):
    rng = random.Random(3)
    words = (
        "".join(rng.choices("abé😀", (9, 9, 1, 1), k=rng.randint(1, 11)))
        for _ in range(1500)
    )
    counts = {word: rng.choice((1, 2, 10, 20, 100, 1000)) for word in words}
    variants_df = group_variants(
        create_df(spark, counts.items(), COUNTS_SCHEMA),
        candidates_per_entry=candidates_per_entry,
    )
    assert to_multiset(variants_df.collect()) == to_multiset(
        brute_force.find_spelling_variants(counts)
    )


def test_handles_ties_thresholds_chains_and_invalid_rows(spark):
    chain = [("x" * length, 10 ** (14 - length)) for length in range(7, 14)]
    long_word = "ab" * 50_000
    rows = [
        *(
            ("colour", 2),
            ("color", 20),
            ("Colour", 12),
            ("Colour", 8),
            ("flavour", 2),
            ("flavor", 19),
        ),
        *(
            (long_word, 30),
            (long_word[:70_001] + long_word[70_002:], 3),
            (None, 5),
            ("", 5),
            ("colr", None),
            ("a", 0),
        ),
    ]
    conflicting_columns = dict.fromkeys(
        ("rank", "form", "root", "bucket", "a.b"), F.lit("made up")
    )
    actual = {
        row.word: row[1:]
        for row in group_variants(
            create_df(spark, rows + chain, COUNTS_SCHEMA).withColumns(
                conflicting_columns
            )
        ).collect()
    }
    assert len(actual) == 14
    assert actual["colour"] == ("Colour", "Colour", 2, 2, 20)
    assert actual["flavour"] == (None, "flavour", 2, 1, None)
    assert actual["x" * 13] == ("x" * 12, "x" * 7, 10, 1, 100)
    assert actual[rows[7][0]] == (long_word, long_word, 3, 1, 30)


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = spelling._verified

    def spy_verified(entries_df):
        chunks_df, grams_df = (
            entries_df.filter(condition).select("bucket")
            for condition in ("is_chunk", "not is_chunk")
        )
        candidate_counts.append(chunks_df.join(grams_df, "bucket").count())
        return original_verified(entries_df)

    monkeypatch.setattr(spelling, "_verified", spy_verified)
    words_df = spark.range(20_000).selectExpr(
        "concat('interoper', left(md5(string(id)), 7)) as word", "1L as n"
    )
    assert group_variants(words_df).count() == words_df.distinct().count()
    assert sum(candidate_counts) < 20 * 20_000
