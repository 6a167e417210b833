"""Score documents by subword lattice likelihood, alongside a word-count baseline.

A text is tokenized into space-prefixed words followed by an end-of-text token. Pieces never cross word
boundaries, so the text's probability over all segmentations is the product of its token probabilities.
The forward algorithm therefore runs once per distinct word, and scoring reduces to a join.

The most frequent words, which would skew that join, are broadcast. Only the rare ones are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.frames import (
    join_results,
    lower_ascii,
    row_key,
    spread,
    text_or_empty,
    extract_words,
    workspace,
)
from tapewatch.llm.lattice import PieceModel, Segmenter
from tapewatch.sources.storage import stored_table

# Limits on the number of broadcast words and on the bytes per word: about 25 MB in total.
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 300_000, 32

# Additive smoothing for the baseline, applied to every token and to one extra out-of-vocabulary token.
SMOOTHING = 0.1

# End-of-text token. It cannot collide with a word because words are never empty.
_END_TOKEN = ""


def _tokens(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    texts = docs.select(text_or_empty().alias("text"), *extra_cols)
    tokens = texts.withColumn(
        "token", F.explode(F.array_append(extract_words(F.col("text")), _END_TOKEN))
    ).drop("text")
    return tokens.withColumn("token", lower_ascii(F.col("token")))


def _frequency_class() -> Column:
    """Bucket ``count`` on a log scale, with eight classes per doubling; null for tokens too long to broadcast."""
    return F.when(
        F.octet_length("token") <= FREQUENT_WORD_BYTES, F.floor(8 * F.log2("count"))
    )


def _lattice_score(model: PieceModel, token: Column) -> Column:
    """Return a token's log10 probability over all its segmentations, or null for a null token."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(model)
        for tokens in batches:
            null_mask = tokens.is_null().to_numpy(zero_copy_only=False)
            log_probs = np.zeros(len(tokens))
            log_probs[~null_mask] = segmenter.log_probs(tokens.drop_null())
            yield pa.array(log_probs, mask=null_mask)

    return F.when(token == _END_TOKEN, model.end_log_prob).otherwise(
        score(token.cast("binary"))
    ) / math.log(10)


def _run_em_step(
    model: PieceModel, token_counts: DataFrame, n_texts: int
) -> PieceModel:
    """Run one expectation-maximization step over all words, collecting only one count per piece to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model)
        piece_counts = np.zeros(len(model.pieces))
        for batch in batches:
            piece_counts += segmenter.expected_uses(
                batch["token"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = spread(
        token_counts.filter(F.col("token") != _END_TOKEN)
    ).mapInArrow(compute_expected_counts, "piece bigint, uses double")
    piece_ids, piece_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return model.updated(
        np.bincount(piece_ids, piece_counts, len(model.pieces)), n_texts
    )


@dataclass(frozen=True)
class LanguageModel:
    """A piece model and a materialized (token, count, score) table of its distinct training tokens.

    The tokens with a frequency class above ``rare_class`` are guaranteed to fit within the broadcast limit.
    """

    pieces: PieceModel
    tokens: DataFrame
    train_tokens: int
    distinct_tokens: int
    rare_class: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        piece_model: PieceModel,
        em_steps: int = 1,
        frequent_words: int = FREQUENT_WORDS,
    ) -> "LanguageModel":
        """Count the tokens in ``docs`` and fit the piece probabilities with ``em_steps`` EM iterations.

        The piece vocabulary is fixed, and with zero steps or no documents its initial scores are retained.
        Duplicate rows are counted each time, and a null text contributes only the end-of-text token.
        ``frequent_words`` does not affect the scores.
        """
        with workspace(docs.sparkSession) as materialize:
            token_counts = materialize(_tokens(docs).groupBy("token").count())
            class_stats = token_counts.groupBy(_frequency_class().alias("number")).agg(
                F.count("*").alias("distinct"),
                F.sum("count").alias("total"),
                F.sum(
                    F.when(F.col("token") == _END_TOKEN, F.col("count")).otherwise(0)
                ).alias("texts"),
            )
            class_stats = class_stats.collect()
            for _ in range(em_steps):
                piece_model = _run_em_step(
                    piece_model, token_counts, sum(row.texts for row in class_stats)
                )
            tokens = stored_table(
                spread(token_counts).withColumn(
                    "score", _lattice_score(piece_model, F.col("token"))
                )
            )
        rare_class, broadcast_budget = -1, frequent_words
        for row in sorted(
            (row for row in class_stats if row.number is not None), reverse=True
        ):
            if (broadcast_budget := broadcast_budget - row.distinct) < 0:
                rare_class = row.number
                break
        return cls(
            piece_model,
            tokens,
            sum(row.total for row in class_stats),
            sum(row.distinct for row in class_stats),
            rare_class,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``, replacing existing columns with those names.

        Tokens are the ASCII-lowercased words plus one end-of-text token; ``n_known`` counts those seen in training.
        ``score`` is the log10 probability of the text over all its segmentations into pieces, and ``base_score``
        is its log10 probability under the smoothed token counts.

        Null, empty and blank texts are scored as just the end-of-text token. Texts and words are never truncated.
        Ids may be null or duplicated, duplicate rows get identical scores, and empty input gives empty output.
        """
        count = F.coalesce("count", F.lit(0))
        score = F.col("score")
        occurrences = F.col("times")
        smoothed_total = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        metrics = {
            "copies": (F.col("token") == _END_TOKEN).cast("long"),
            "n_tokens": F.lit(1),
            "n_known": (count > 0).cast("long"),
            "base_score": F.log10((count + SMOOTHING) / smoothed_total),
            "score": score,
        }
        sum_exprs = [F.sum(name).alias(name) for name in metrics]
        frequent = (
            self.tokens.filter(_frequency_class() > self.rare_class)
            .withColumns(metrics)
            .drop("count")
        )
        with workspace(docs.sparkSession) as materialize:
            tokens = _tokens(docs, row_key().alias("row_key")).join(
                F.broadcast(frequent), "token", "left"
            )
            rare_token = F.when(score.isNull(), F.col("token")).alias("token")
            partial_sums = materialize(
                tokens.groupBy("row_key", rare_token).agg(
                    F.count("*").alias("times"), *sum_exprs
                )
            )

            rare = (
                partial_sums.filter(F.col("token").isNotNull())
                .drop(*metrics)
                .join(self.tokens, "token", "left")
            )
            oov_score = _lattice_score(
                self.pieces, F.when(score.isNull(), F.col("token"))
            )
            rare = rare.withColumn("score", F.coalesce(score, oov_score))
            rare = rare.withColumns(
                {name: occurrences * metric for name, metric in metrics.items()}
            ).select(*partial_sums.columns)
            totals = (
                rare.union(partial_sums.filter(F.col("token").isNull()))
                .groupBy("row_key")
                .agg(*sum_exprs)
            )
            scores = totals.selectExpr(
                "row_key",
                *(f"{name} div copies as {name}" for name in ("n_tokens", "n_known")),
                *(f"{name} / copies as {name}" for name in ("base_score", "score")),
            )
            return join_results(docs, row_key(), stored_table(scores))
