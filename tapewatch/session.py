"""Spark session defaults tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key, as most parsers do.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

DEFAULTS = {
    "spark.app.name": "tapewatch",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Dealer accounts skew trade graph joins; split the skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code across micro-batches and loop iterations instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, so stages over this limit run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Values in ``settings`` override ``DEFAULTS``."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
