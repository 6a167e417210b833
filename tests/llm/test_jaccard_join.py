"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import random

import pytest

from tapewatch.llm import candidates, queries
from tapewatch.llm.frames import workspace
from tapewatch.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tapewatch.operators.islands import find_component_roots
from tests.llm import brute_force
from tests.llm.made_up import (
    to_multiset,
    apply_random_edits,
    create_df,
    make_edge_case_documents,
    generate_text,
)


def assert_clusters_match(spark, rows, width=5, threshold=0.8, **options):
    clusters_df = group_near_duplicates(
        create_df(spark, rows), width, threshold, **options
    )
    expected = brute_force.find_near_duplicates(rows, width, threshold)
    assert to_multiset(
        clusters_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_multiset(expected)
    return {component_id for *_, component_id in expected}


def test_near_duplicate_groups(spark, corpus):
    actual = queries.near_duplicate_groups(spark, corpus.path).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force.find_near_duplicates(corpus.documents)
    )


def test_pairs_at_and_just_below_threshold_across_set_sizes(spark):
    texts = []
    for n_extra in range(1, 60):
        for case, (n_left_only, n_right_only) in enumerate(
            [(0, n_extra), (n_extra // 2, n_extra - n_extra // 2), (1, n_extra)]
        ):
            words = [
                f"{n_extra}-{case}-{i}"
                for i in range(4 * n_extra + n_left_only + n_right_only)
            ]
            texts += [
                " ".join(words[: 4 * n_extra + n_left_only]),
                " ".join(words[n_left_only:]),
            ]
    assert len(assert_clusters_match(spark, list(enumerate(texts)), width=1)) == 59 * 4


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary"),
    [(5, 0.8, 5000), (1, 0.7, 40), (2, 0.4, 300), (3, 1, 9)],
)
def test_clusters_chained_edits(spark, width, threshold, vocabulary):
    rng = random.Random(width)
    texts = [generate_text(rng, rng.randrange(1, 160), vocabulary) for _ in range(50)]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    rng.shuffle(texts)
    assert (
        10
        < len(assert_clusters_match(spark, list(enumerate(texts)), width, threshold))
        < 300
    )


def test_large_near_duplicate_group_spanning_many_blocks(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 140)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, rng.randint(1, 6)))
        for doc_id in range(400)
    ]
    assert 20 < len(assert_clusters_match(spark, rows, block_members=20)) < 300


@pytest.mark.parametrize(("n_words", "changes"), [(200, 4), (200, 3), (700, 10)])
def test_candidate_pairs_for_templated_texts_are_pruned_and_unique(
    spark, monkeypatch, n_words, changes
):
    rng = random.Random(6)
    candidate_pairs = []
    original_verified = candidates.verified
    template = generate_text(rng, n_words).split()

    def render_template(doc_id):
        changed_positions = rng.sample(range(n_words), changes)
        return " ".join(
            f"own{doc_id}" if position in changed_positions else word
            for position, word in enumerate(template)
        )

    def spy_verified(pairs_df, *args):
        candidate_pairs.extend(pairs_df.collect())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(candidates, "verified", spy_verified)
    assert_clusters_match(
        spark, [(doc_id, render_template(doc_id)) for doc_id in range(300)]
    )
    assert (
        len(set(map(frozenset, candidate_pairs)))
        == len(candidate_pairs)
        < 0.05 * 300 * 299 / 2
    )


def test_clusters_very_long_texts(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 150_000)
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 2500)),
        (3, long_text[: len(long_text) * 3 // 4]),
    ]
    assert assert_clusters_match(spark, rows) == {1, 3}


def test_deduplication_keeps_one_document_per_cluster(spark):
    rows = make_edge_case_documents()
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, brute_force.find_near_duplicates(rows)
        )
        if doc_id == component_id
    }
    assert to_multiset(
        drop_near_duplicates(create_df(spark, rows)).collect()
    ) == to_multiset(expected)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    with workspace(spark) as store:
        roots = dict(
            find_component_roots(
                create_df(spark, edges, "one bigint, other bigint"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
