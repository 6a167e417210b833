"""Tests comparing lattice likelihoods with exhaustive segmentation and the unigram baseline with token counts."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapewatch.llm import queries
from tapewatch.llm.lattice import PieceModel, Segmenter
from tapewatch.llm.lm_scoring import LanguageModel
from tests.llm import brute_force
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    create_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic vocabulary.
SMALL_MODEL = PieceModel.of(
    {
        b" a": -1.5,
        b"a": -2.25,
        b"ab": -2.5,
        b"b": -3.0,
        b" abab": -3.5,
        b"ba": -4.0,
        b"\xc3\xa9": -6.5,
    }
)


def tokens(text):
    return [*brute_force.words(brute_force.ascii_lower(text)), None]


def segmentations(model, data):
    if not data:
        yield ()
    for piece_id, piece in enumerate(model.pieces):
        if data.startswith(piece):
            yield from (
                (piece_id, *rest) for rest in segmentations(model, data[len(piece) :])
            )


def make_reference_scorer(model):
    """Return a log10 probability scorer that runs the forward algorithm over a text's bytes, ignoring word boundaries."""
    log_probs = dict(zip(model.pieces, model.log_probs))
    max_piece_length = max(map(len, model.pieces))

    @cache
    def score(text):
        data = "".join(f" {word}" for word in tokens(text)[:-1]).encode()
        forward = [0.0]
        for end in range(1, len(data) + 1):
            starts = (
                start
                for start in range(max(0, end - max_piece_length), end)
                if data[start:end] in log_probs
            )
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + log_probs[data[start:end]] for start in starts]
                )
            )
        return (forward[-1] + model.end_log_prob) / math.log(10)

    return score


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(
            (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in rows
        )

    assert sort_rows(actual) == [
        pytest.approx(row, rel=1e-9) for row in sort_rows(expected)
    ]


def test_segmenter_marginalizes_over_all_segmentations():
    words = ["a", "abab", "ababab", "b", "éab😀", "baba"]
    counts = np.arange(1, 7)
    expected_log_probs = []
    expected_counts = np.zeros(len(SMALL_MODEL.pieces))
    for word, count in zip(words, counts):
        path_probs = {
            path: math.exp(SMALL_MODEL.log_probs[list(path)].sum())
            for path in segmentations(SMALL_MODEL, f" {word}".encode())
        }
        expected_log_probs.append(math.log(total := sum(path_probs.values())))
        for path, probability in path_probs.items():
            np.add.at(expected_counts, list(path), count * probability / total)
    assert Segmenter(SMALL_MODEL).log_probs(pa.array(words)) == pytest.approx(
        expected_log_probs
    )
    assert Segmenter(SMALL_MODEL).expected_uses(
        pa.array(words), counts
    ) == pytest.approx(expected_counts)


def test_probabilities_sum_to_one():
    pretrained = PieceModel.load(queries.PIECE_TOKENIZER)
    for model in (
        pretrained,
        pretrained.updated(np.arange(len(pretrained.pieces)) % 7, 1234),
    ):
        assert np.exp(model.log_probs).sum() + math.exp(
            model.end_log_prob
        ) == pytest.approx(1)


def test_baseline_counts_exclude_holdout_documents(spark, corpus):
    def is_holdout(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0

    train_counts = Counter(
        token
        for doc_id, text in corpus.documents
        if not is_holdout(doc_id)
        for token in tokens(text)
    )
    expected = []
    for doc_id, text in corpus.documents:
        counts = [train_counts[token] for token in tokens(text)]
        baseline_score = sum(
            math.log10(
                (count + 0.1) / (train_counts.total() + 0.1 * (len(train_counts) + 1))
            )
            for count in counts
        )
        expected.append(
            (
                doc_id,
                is_holdout(doc_id),
                len(counts),
                sum(map(bool, counts)),
                train_counts.total(),
                baseline_score,
            )
        )
    assert_close(
        queries.document_likelihoods(spark, corpus.path).drop("score").collect(),
        expected,
    )


@pytest.mark.parametrize("frequent_words", [0, 20, 10**6])
def test_scores_match_reference_forward_algorithm(spark, frequent_words):
    rows = [
        *make_edge_case_documents(),
        (900, "ab" * 20_000),
        (901, generate_text(random.Random(1), 12_000)),
    ]
    model = LanguageModel.fit(
        create_df(spark, rows[::2]), SMALL_MODEL, frequent_words=frequent_words
    )
    docs_df = create_df(spark, rows).withColumns(
        dict.fromkeys((*CLASHING_COLUMNS, "token", "count", "score"), F.lit("made up"))
    )
    scored_df = model.score(docs_df)
    reference_score = make_reference_scorer(model.pieces)
    assert scored_df.columns[:-4] == docs_df.columns[:-1]
    assert_close(
        scored_df.select("doc_id", "score").collect(),
        [(doc_id, reference_score(text)) for doc_id, text in rows],
    )


def test_empty_training_set_preserves_vocabulary_scores(spark):
    (row,) = (
        LanguageModel.fit(create_df(spark, []), SMALL_MODEL)
        .score(create_df(spark, [(1, "AB ba")]))
        .collect()
    )
    assert row[2:] == pytest.approx(
        (3, 0, 0, make_reference_scorer(SMALL_MODEL)("ab ba"))
    )


def test_fitting_improves_holdout_scores_and_ranks_text_above_noise(
    spark, sample_corpus
):
    rng = random.Random(4)
    piece_model = PieceModel.load(queries.PIECE_TOKENIZER)
    train_df = create_df(spark, sample_corpus.documents[40:])
    holdout_rows = sample_corpus.documents[:40]
    # Generate noise by shuffling the characters of each holdout document.
    noise_rows = [
        (-1 - doc_id, "".join(rng.sample(text, len(text))))
        for doc_id, text in holdout_rows
    ]
    initial_scores, fitted_scores = (
        dict(
            LanguageModel.fit(train_df, piece_model, steps)
            .score(create_df(spark, holdout_rows + noise_rows))["doc_id", "score"]
            .collect()
        )
        for steps in (0, 1)
    )
    assert (
        sum(
            fitted_scores[doc_id] > initial_scores[doc_id] for doc_id, _ in holdout_rows
        )
        >= 38
    )
    assert (
        sum(
            fitted_scores[doc_id] > fitted_scores[-1 - doc_id]
            for doc_id, _ in holdout_rows
        )
        >= 38
    )
