"""Tests for benchmark decontamination, using a brute-force window lookup as the reference."""

import random

import pytest
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.llm import queries
from tapewatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_fingerprints,
    extract_benchmark_windows,
    winnow,
)
from tapewatch.llm.frames import workspace
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df, generate_text
from tests.support.folders import limits

ITEM_SCHEMA = "item_id string, text string"


def assert_contamination_matches(spark, texts, items, window=10, gram=5):
    result_df = find_contamination(
        create_df(spark, enumerate(texts)),
        create_df(spark, items, ITEM_SCHEMA),
        window,
        gram,
    )
    expected = [
        (
            doc_id,
            n_words,
            brute_force.contiguous_runs(positions),
            len(positions),
            item_ids,
        )
        for doc_id, (n_words, positions, item_ids) in enumerate(
            brute_force.contamination(texts, items, window)
        )
    ]
    assert to_multiset(
        result_df.select(
            "doc_id", "n_words", "hit_spans", "n_hit", "item_ids"
        ).collect()
    ) == to_multiset(expected)
    return [n_hit for *_, n_hit, _ in expected]


def test_benchmark_contamination(spark, corpus):
    documents = corpus.documents
    reference = brute_force.contamination(
        [text for _, text in documents], corpus.rows("benchmark", "item_id", "text"), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(positions),
        )
        for (doc_id, _), (n_words, positions, item_ids) in zip(documents, reference)
    ]
    assert any(row[-1] for row in expected) == bool(documents)
    assert to_multiset(
        queries.benchmark_contamination(spark, corpus.path).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(("gram", "broadcast_rows"), [(1, 1000), (5, 0), (10, 1000)])
def test_handles_hash_ties_and_varying_item_lengths(spark, gram, broadcast_rows):
    rng = random.Random(gram)

    def make_text(n_words):
        return rng.choice(" ,_").join(
            rng.choices(("a", "A", "b", "é", "É"), (6, 6, 6, 1, 1), k=n_words)
        )

    items = [(f"item {n_words}", make_text(n_words)) for n_words in range(5, 25)] + [
        ("x", "É É É"),
        ("y", "z9"),
    ]
    with limits(spark, {settings.MAX_BROADCAST_ROWS: broadcast_rows}):
        assert_contamination_matches(
            spark,
            [make_text(rng.randrange(40)) for _ in range(300)] + ["Z9"],
            items,
            gram=gram,
        )


def test_detects_window_at_end_of_very_long_text(spark):
    rng = random.Random(1)
    item_words = [f"word{i}" for i in range(30)]
    filler = generate_text(rng, 200_000)
    texts = [
        " ".join([filler, *item_words[4:14]]),
        " ".join([filler, *item_words[4:13]]),
    ]
    assert assert_contamination_matches(
        spark, texts, [("q", " ".join(item_words))]
    ) == [10, 0]
    clean_df = drop_contaminated(
        create_df(spark, enumerate(texts)),
        create_df(spark, [("q", " ".join(item_words))], ITEM_SCHEMA),
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_winnowing_density_is_about_two_sevenths(spark):
    docs_df = create_df(spark, [(1, generate_text(random.Random(2), 7000))])
    assert docs_df.select(F.size(winnow(F.split("text", " "), 5, 10))).first()[
        0
    ] == pytest.approx(2000, rel=0.1)


def test_fingerprint_count_stays_bounded_with_short_items(spark):
    rng = random.Random(3)
    docs_df = create_df(
        spark, [(doc_id, generate_text(rng, 500)) for doc_id in range(20)]
    )
    long_item = ("long", generate_text(rng, 30))

    def count_fingerprints(items):
        with workspace(spark) as store:
            return build_fingerprints(
                docs_df,
                extract_benchmark_windows(create_df(spark, items, ITEM_SCHEMA), 10),
                10,
                5,
                store,
            )[0].count()

    short_items = [
        (f"short {length}", " ".join([*["the"] * (length - 1), "end"]))
        for length in range(1, 10)
    ]
    assert (
        count_fingerprints([long_item])
        <= count_fingerprints([long_item, *short_items])
        < 0.31 * 20 * 500
    )
