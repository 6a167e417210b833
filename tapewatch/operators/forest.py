"""The spoofing filter: a class-weighted random forest over the five book features.

A *scorer* is any function that adds ``prob_spoofing`` to a DataFrame of features.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log2, sqrt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.books import FEATURES
from tapewatch.operators.metrics import class_weight
from tapewatch.sources.storage import Location, checkpoint

Scorer = Callable[[DataFrame], DataFrame]

_MAX_ROWS_PER_PARTITION = 1_000_000


def score_by_imbalance(features: DataFrame) -> DataFrame:
    """Use ``imbalance`` as the score. This is the untrained baseline that a forest must outperform."""
    return features.withColumn("prob_spoofing", F.col("imbalance"))


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 80
    max_depth: int = 8
    seed: int = 42


def _choose_num_partitions(row_count: int) -> int:
    """Choose a partition count that initially grows sublinearly, as each partition sends statistics for every tree node."""
    return ceil(
        max(2 ** round(log2(sqrt(row_count) / 25)), row_count / _MAX_ROWS_PER_PARTITION)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Class-weighted rows, partitioned and sorted by value so that training is independent of the input layout."""

    rows: DataFrame
    normal: int
    spoofing: int

    @classmethod
    def of(cls, labelled: DataFrame) -> "TrainingSet":
        columns = [*FEATURES, "label"]
        distinct_rows = checkpoint(labelled.groupBy(*columns).count())
        label_counts = dict(distinct_rows.groupBy("label").sum("count").collect())
        normal = label_counts.get(0, 0)
        spoofing = label_counts.get(1, 0)
        if not (normal and spoofing):
            raise ValueError(
                f"training needs both labels, but has {normal} rows of 0 and {spoofing} of 1"
            )
        # Salt frequent rows to spread them across partitions, and only expand the duplicates after the shuffle.
        num_partitions = _choose_num_partitions(normal + spoofing)
        salted = distinct_rows.withColumn(
            "share",
            F.explode(F.sequence(F.lit(1), F.least("count", F.lit(num_partitions)))),
        )
        repartitioned = salted.repartition(
            num_partitions, *columns, "share"
        ).sortWithinPartitions(*columns)
        expanded = repartitioned.withColumn(
            "copy", F.explode(F.sequence("share", "count", F.lit(num_partitions)))
        )
        return cls(
            expanded.select(
                *columns, class_weight(normal, spoofing).alias("class_weight")
            ),
            normal,
            spoofing,
        )


@dataclass(frozen=True)
class SpoofingFilter:
    """A fitted random forest pipeline, including its feature order."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, training_set: TrainingSet, settings: ForestSettings = ForestSettings()
    ) -> "SpoofingFilter":
        forest = RandomForestClassifier(
            featuresCol="_features",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="_prediction",
            weightCol="class_weight",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            # Cache each row's node ID to avoid traversing the trees again at every level.
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
        # Declaring two classes in the label metadata saves the estimator a pass to count them.
        training_rows = training_set.rows.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        # Copying drops the training summary, which references a session that is not serializable once it has observed metrics.
        return cls(Pipeline(stages=[assembler, forest]).fit(training_rows).copy())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SpoofingFilter":
        if not Location(spark, f"{folder}/forest/metadata").exists():
            raise FileNotFoundError(
                f"there is no saved spoofing filter in {folder}; train one first"
            )
        return cls(PipelineModel.read().session(spark).load(f"{folder}/forest"))

    def save(self, folder: str) -> None:
        """Save the model in ``folder``, overwriting any previous model and leaving other files untouched."""
        self.model.write().overwrite().save(f"{folder}/forest")

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``prob_spoofing``, the probability of label 1."""
        probability = vector_to_array(F.col("_probability"))[1]
        return self.model.transform(features).select(
            *features.columns, probability.alias("prob_spoofing")
        )

    def importances(self) -> dict[str, float]:
        """Return the normalized, impurity-based feature importances in feature order."""
        assembler, forest = self.model.stages
        return dict(
            zip(assembler.getInputCols(), forest.featureImportances.toArray().tolist())
        )
