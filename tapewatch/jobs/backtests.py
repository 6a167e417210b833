"""Backtest the spoofing filter and the detector on labelled recordings, without publishing alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.arrays import array_sum
from tapewatch.functions.numbers import safe_divide
from tapewatch.jobs.datasets import replay_features
from tapewatch.jobs.detection import read_scenarios
from tapewatch.operators.cascade import (
    STREAM_THRESHOLDS,
    Thresholds,
    stress_test_suspicious_books,
)
from tapewatch.operators.depth import WINDOW_KEY
from tapewatch.operators.depth_replay import (
    describe_books,
    levels_to_orders,
    replay_windows,
    extract_two_sided_features,
)
from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.forest import SpoofingFilter, score_by_imbalance
from tapewatch.operators.metrics import compute_class_metrics
from tapewatch.operators.stress import (
    ScenarioGrid,
    repartition_by_workload,
    compute_avg_and_max_risk,
)
from tapewatch.sources.replays import extract_replay_events
from tapewatch.sources.storage import (
    Location,
    observed_checkpoint,
    replace_json,
    overwrite_table,
)
from tapewatch.sources.tables import DEPTH_EVENTS, REPLAY_FILES
from tapewatch.sources.wire import REPLAY_FIELDS, WireField

GATE_PERCENTS = (30, 40, 50, 60, 70, 80, 90)
RISK_THRESHOLDS = (0, 10, 20, 30, 40, 50)

_EPISODE_FIELDS = (
    *REPLAY_FIELDS,
    WireField("spoofing_episode_id", "episode_id", "bigint"),
    WireField("spoofing_phase", "phase", "string"),
)


def episode_outcomes(scored_df: DataFrame, is_flagged: Column) -> DataFrame:
    """Return each labelled episode with its first flagged event and whether that preceded the cancel phase."""

    def min_seq_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("seq")))

    episode_events = scored_df.filter(
        (F.col("label") == 1) & F.col("episode_id").isNotNull()
    )
    episodes = episode_events.groupBy("file_id", "episode_id").agg(
        F.min("seq").alias("start_no"),
        F.count("*").alias("events"),
        min_seq_where(F.col("phase") == "cancel").alias("cancel_no"),
        F.max("imbalance").alias("peak_imbalance"),
        F.sort_array(F.collect_list(F.struct("seq", "prob_spoofing")))[
            "prob_spoofing"
        ].alias("probs"),
        min_seq_where(is_flagged).alias("caught_no"),
    )
    caught_no = F.col("caught_no")
    return episodes.withColumn(
        "in_time", F.coalesce(caught_no < F.col("cancel_no"), caught_no.isNotNull())
    )


def backtest_episodes(
    spark: SparkSession,
    replays_path: str,
    model_dir: str,
    output_dir: str,
    suspicion: float = STREAM_THRESHOLDS.suspicion,
) -> DataFrame:
    """Score labelled replays with a saved filter, write ``episode_outcomes`` to ``episodes`` and return that table.

    ``report.json`` counts the episodes caught, caught in time and missed, and gives the false positive rate on
    normal events. An event that leaves a side of the book empty has no probability and is never flagged.
    """
    scorer = SpoofingFilter.load(spark, model_dir).score
    events, _, rejected = extract_replay_events(
        REPLAY_FILES.read(spark, replays_path, spread=True), _EPISODE_FIELDS
    )
    events = events.withColumnRenamed("event_no", "seq")
    join_keys = ["file_id", "seq"]
    scores = scorer(replay_features(events)).select(
        *join_keys, "imbalance", "prob_spoofing"
    )
    is_flagged = Thresholds(suspicion, inclusive=False).is_suspicious()
    is_normal = ~F.col("label").eqNullSafe(1)
    scored_df, normal_metrics = observed_checkpoint(
        events.select(*join_keys, "label", "episode_id", "phase").join(
            scores, join_keys, "left"
        ),
        events=F.count_if(is_normal),
        flagged_share=safe_divide(
            F.count_if(is_normal & is_flagged), F.count_if(is_normal)
        ),
    )
    outcomes = episode_outcomes(scored_df, is_flagged)
    outcomes, episode_counts = observed_checkpoint(
        outcomes, caught=F.count("caught_no"), in_time=F.count_if("in_time")
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(outcomes, f"{output_dir}/episodes"),
        lambda: replace_json(rejected, f"{output_dir}/rejected"),
    )
    report = {
        "episodes": episode_counts.rows,
        "caught": episode_counts.caught,
        "caught_in_time": episode_counts.in_time,
        "missed": episode_counts.rows - episode_counts.caught,
        "normal_events": normal_metrics.events,
        "normal_flagged_share": normal_metrics.flagged_share,
    }
    Location(spark, f"{output_dir}/report.json").write_json(report)
    return stored_df


def threshold_outcomes(
    books: DataFrame, gate_percents: Sequence[int], risk_thresholds: Sequence[int]
) -> DataFrame:
    """Compute the confusion matrix and metrics for each threshold pair, flagging books strictly above both.

    Books are aggregated once, bucketed by how many thresholds their ``prob_spoofing`` and ``avg_risk`` exceed. Each
    bucket has at most two counts, one per label, so the aggregate's size does not grow with the number of books.
    """
    gates, risks = (
        F.lit(sorted(set(values))) for values in (gate_percents, risk_thresholds)
    )
    bucket_counts = books.groupBy(
        F.size(F.filter(gates, lambda gate: F.col("prob_spoofing") > gate / 100)).alias(
            "gates"
        ),
        F.size(F.filter(risks, lambda risk: F.col("avg_risk") > risk)).alias("risks"),
        (F.col("spoofing_events") > 0).alias("spoofing"),
    ).count()
    pairs = bucket_counts.agg(
        F.collect_list(F.struct(*bucket_counts.columns)).alias("cells")
    )
    pairs = pairs.select("*", F.posexplode(gates).alias("gate_no", "gate_percent"))
    pairs = pairs.select("*", F.posexplode(risks).alias("risk_no", "risk_threshold"))

    def count_books(label: bool, prediction: bool) -> Column:
        def matches_outcome(bucket: Column) -> Column:
            is_flagged = (bucket["gates"] > F.col("gate_no")) & (
                bucket["risks"] > F.col("risk_no")
            )
            return (bucket["spoofing"] == label) & (is_flagged == prediction)

        return array_sum(F.filter("cells", matches_outcome)["count"])

    outcomes = {
        "tp": (True, True),
        "fp": (False, True),
        "fn": (True, False),
        "tn": (False, False),
    }
    confusion = pairs.select(
        "gate_percent",
        "risk_threshold",
        *(count_books(*v).alias(k) for k, v in outcomes.items()),
    )
    return confusion.withColumns(
        compute_class_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    )


def tune_thresholds(
    spark: SparkSession,
    archive_path: str,
    output_dir: str,
    gate_percents: Sequence[int] = GATE_PERCENTS,
    risk_thresholds: Sequence[int] = RISK_THRESHOLDS,
    model_dir: str | None = None,
    scenarios_path: str | None = None,
) -> DataFrame:
    """Backtest the live detector on a labelled depth archive, then write and return the ``thresholds`` table.

    A book counts as spoofing if any event in its five-second window has label 1. Without a saved filter, books are
    scored by imbalance. Each book above the lowest gate is stress-tested once, regardless of the number of thresholds.
    """
    if not (gate_percents and risk_thresholds):
        raise ValueError("give at least one threshold of each kind")
    scorer = (
        SpoofingFilter.load(spark, model_dir).score if model_dir else score_by_imbalance
    )
    grid = ScenarioGrid.of(read_scenarios(spark, scenarios_path))
    windows = extract_two_sided_features(
        describe_books(replay_windows(DEPTH_EVENTS.read(spark, archive_path)))
    )
    lowest_gate = Thresholds(min(gate_percents) / 100, inclusive=False)
    is_suspicious = lowest_gate.is_suspicious()
    masked_sides = {
        side: F.when(is_suspicious, F.col(side)) for side in ("bids", "asks")
    }
    scored_df, counts = observed_checkpoint(
        scorer(windows).withColumns(masked_sides), passed=F.count_if(is_suspicious)
    )
    # Repartition, because the replay leaves all of a symbol's books in a single task.
    books = levels_to_orders(
        repartition_by_workload(
            scored_df.filter(is_suspicious), WINDOW_KEY, counts.passed, grid
        )
    )
    risks = compute_avg_and_max_risk(
        stress_test_suspicious_books(books, WINDOW_KEY, grid, lowest_gate), WINDOW_KEY
    )
    outcomes = threshold_outcomes(
        scored_df.join(risks, WINDOW_KEY, "left"), gate_percents, risk_thresholds
    )
    return overwrite_table(outcomes, f"{output_dir}/thresholds")
