"""Label counts, class weights and evaluation metrics for spoofing predictions. Label 1 is spoofing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import percent, safe_divide
from tapewatch.operators.execution import run_concurrently
from tapewatch.operators.ranges import with_preceding_sums
from tapewatch.sources.storage import checkpoint

_MEASURES = ("precision", "recall", "f1")


def count_labels(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``normal``, ``spoofing`` and ``total`` labelled rows, and compute the spoofing percentage.

    Unlabelled rows are counted separately as ``skipped``.
    """
    label = F.col("label")
    counts = df.groupBy(*keys).agg(
        F.count(label).alias("total"),
        F.count_if(label != 1).alias("normal"),
        F.count_if(label == 1).alias("spoofing"),
        F.count_if(label.isNull()).alias("skipped"),
    )
    return counts.withColumn(
        "spoofing_percent", percent(F.col("spoofing"), F.col("total"))
    )


def class_weight(normal_count: int, spoofing_count: int) -> Column:
    """Return the balanced class weight, giving each class half the total weight, or 1 if a class is absent."""
    if not (normal_count and spoofing_count):
        return F.lit(1.0)
    total = normal_count + spoofing_count
    return F.when(F.col("label") == 1, total / (2 * spoofing_count)).otherwise(
        total / (2 * normal_count)
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    counts = count_labels(df).first()
    return df.withColumn("class_weight", class_weight(counts.normal, counts.spoofing))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 where ``prob_spoofing`` exceeds 0.5."""
    return scored_df.withColumn(
        "prediction", (F.col("prob_spoofing") > 0.5).cast("int")
    )


def compute_confusion_counts(scored_df: DataFrame) -> DataFrame:
    """Return the confusion matrix as a single row of ``tn``, ``fp``, ``fn`` and ``tp``."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return with_prediction(scored_df).agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in cells.items()
        )
    )


def compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return ``precision``, ``recall`` and ``f1`` for one class. Undefined metrics are 0."""
    f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
    return dict(
        zip(_MEASURES, (safe_divide(tp, tp + fp), safe_divide(tp, tp + fn), f1))
    )


def build_classification_report(confusion_df: DataFrame) -> DataFrame:
    """Report precision, recall and F1 per class and as macro and weighted averages, along with accuracy."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def metrics_array(class_tp: Column, class_fp: Column, class_fn: Column) -> Column:
        return F.array(*compute_class_metrics(class_tp, class_fp, class_fn).values())

    def build_row(scope: str, metrics: Column, support: Column) -> Column:
        metric_columns = (
            metrics[index].alias(name) for index, name in enumerate(_MEASURES)
        )
        return F.struct(
            F.lit(scope).alias("scope"), *metric_columns, support.alias("support")
        )

    normal = F.col("normal")
    spoofing = F.col("spoofing")
    report_rows = F.array(
        build_row("normal", normal, tn + fp),
        build_row("spoofing", spoofing, tp + fn),
        build_row(
            "macro", F.zip_with(normal, spoofing, lambda a, b: (a + b) / 2), total
        ),
        build_row(
            "weighted",
            F.zip_with(
                normal,
                spoofing,
                lambda a, b: safe_divide(a * (tn + fp) + b * (tp + fn), total),
            ),
            total,
        ),
    )
    metrics_df = confusion_df.withColumns(
        {"normal": metrics_array(tn, fn, fp), "spoofing": metrics_array(tp, fp, fn)}
    )
    return metrics_df.select(
        F.inline(report_rows), safe_divide(tn + tp, total).alias("accuracy")
    )


def compute_roc_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``roc_auc`` of ``prob_spoofing``, counting ties as half. Null if a class is absent.

    Rows are aggregated per distinct score, and a cumulative count of the negatives below each
    score avoids a pairwise comparison.
    """
    score_counts = scored_df.groupBy(*keys, "prob_spoofing").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    cumulative_counts = with_preceding_sums(
        checkpoint(score_counts), keys, ["prob_spoofing"], {"below": F.col("negatives")}
    )
    u_statistic = F.sum(F.col("positives") * (F.col("below") + F.col("negatives") / 2))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("roc_auc"),
    )


def evaluate(scored_df: DataFrame) -> dict:
    """Return all test metrics for labelled, scored rows as a dict. The input should be materialized."""

    def collect_classification_metrics() -> dict:
        confusion_df = checkpoint(compute_confusion_counts(scored_df))
        report = {
            row.scope: row
            for row in build_classification_report(confusion_df).collect()
        }
        return {
            **confusion_df.first().asDict(),
            "accuracy": report["weighted"].accuracy,
            **{
                f"{scope}_{name}": report[scope][name]
                for scope in report
                for name in (*_MEASURES, "support")
            },
        }

    metrics, auc_row = run_concurrently(
        scored_df.sparkSession,
        collect_classification_metrics,
        lambda: compute_roc_auc(scored_df).first(),
    )
    return {**metrics, "roc_auc": auc_row.roc_auc}
