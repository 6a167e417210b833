"""The surveillance cascade: a cheap spoofing filter, then a stress test, then trade graph analysis."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.operators.stress import (
    RED_FLAG_RISK,
    ScenarioGrid,
    is_red_flag,
    stress_scores,
)

NORMAL = "NORMAL"
NO_RED_FLAG = "NO_RED_FLAG"
SPOOFING = "SPOOFING"
SPOOFING_AND_WASH = "SPOOFING_AND_WASH_TRADING"
RED_FLAG, CRITICAL = "RED_FLAG", "CRITICAL"

# Columns that the stages produce for each book, in stage order.
FINDING_COLUMNS = (
    "prob_spoofing",
    "avg_risk",
    "max_risk",
    "community_id",
    "ringleader",
)
VERDICT_COLUMNS = (
    "prob_spoofing",
    "avg_risk",
    "max_risk",
    "status",
    "severity",
    "community_id",
    "ringleader",
)

_RISK_COLUMNS = ("prob_spoofing", "avg_risk", "max_risk")


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs for the cascade stages. If ``inclusive`` is set, a probability equal to ``suspicion`` is suspicious."""

    suspicion: float = 0.6
    inclusive: bool = True
    risk: float = RED_FLAG_RISK

    def is_suspicious(self) -> Column:
        probability = F.col("prob_spoofing")
        return (
            probability >= self.suspicion
            if self.inclusive
            else probability > self.suspicion
        )


STREAM_THRESHOLDS = Thresholds(inclusive=False)


def stress_test_suspicious_books(
    scored_books: DataFrame,
    keys: Sequence[str],
    grid: ScenarioGrid,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute stress scores only for books whose ``prob_spoofing`` passes the suspicion threshold."""
    return stress_scores(scored_books.filter(thresholds.is_suspicious()), keys, grid)


def verdicts(
    scored_books: DataFrame,
    keys: Sequence[str],
    risks: DataFrame,
    ringleaders: DataFrame | None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Populate ``VERDICT_COLUMNS`` for each scored book. Columns from stages that a book did not reach are null.

    ``risks`` is the ``compute_avg_and_max_risk`` output for the suspicious books. ``ringleaders`` is a lookup table
    of suspect communities keyed by ``symbol``; without that column, its single community applies to every book.
    If ``ringleaders`` is None, the cascade ends after the stress test.
    """
    joined = scored_books.join(risks, list(keys), "left")
    community_cols = ("community_id", "ringleader")
    if ringleaders is not None and "symbol" in ringleaders.columns:
        joined = joined.join(
            ringleaders.select("symbol", *community_cols), "symbol", "left"
        )
    else:
        community_row = None if ringleaders is None else ringleaders.first()
        joined = joined.withColumns(
            {
                name: F.lit(community_row and community_row[name]).cast("string")
                for name in community_cols
            }
        )

    is_flagged = is_red_flag(thresholds.risk)
    has_community = F.col("community_id").isNotNull()
    status = (
        F.when(~thresholds.is_suspicious(), NORMAL)
        .when(~is_flagged, NO_RED_FLAG)
        .when(~has_community, SPOOFING)
        .otherwise(SPOOFING_AND_WASH)
    )
    return joined.withColumns(
        {
            "status": status,
            "severity": F.when(is_flagged & has_community, CRITICAL).when(
                is_flagged, RED_FLAG
            ),
            **{name: F.when(is_flagged, F.col(name)) for name in community_cols},
        }
    )


def _build_detection_record(
    condition: Column, populated_cols: Sequence[str], **labels: str
) -> Column:
    findings = (
        F.when(F.lit(name in populated_cols), F.col(name)).alias(name)
        for name in FINDING_COLUMNS
    )
    return F.when(
        condition,
        F.struct(
            *(F.lit(value).alias(name) for name, value in labels.items()), *findings
        ),
    )


def _explode_detection_records(
    book_verdicts: DataFrame, passthrough_cols: Sequence[Column | str], *records: Column
) -> DataFrame:
    return book_verdicts.select(
        *passthrough_cols, F.inline(F.array_compact(F.array(*records)))
    )


def alerts(
    book_verdicts: DataFrame, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Return a SPOOFING alert for each red-flagged verdict, plus a RINGLEADER alert for each critical one."""
    severity = F.col("severity")
    return _explode_detection_records(
        book_verdicts,
        passthrough_cols,
        _build_detection_record(
            severity.isNotNull(),
            _RISK_COLUMNS,
            alert_type="SPOOFING",
            severity=RED_FLAG,
        ),
        _build_detection_record(
            severity == CRITICAL,
            ("avg_risk", "community_id", "ringleader"),
            alert_type="RINGLEADER",
            severity=CRITICAL,
        ),
    )


def detections(
    book_verdicts: DataFrame,
    passthrough_cols: Sequence[Column | str],
    flagged_only: bool = False,
) -> DataFrame:
    """Return one detection record for each stage that a verdict reached.

    ``flagged_only`` limits the output to red-flagged books, since records for normal books would overwhelm a stream.
    """
    is_normal = F.col("status") == NORMAL
    is_critical = F.col("severity") == CRITICAL
    if flagged_only:
        early_stage_records = [
            _build_detection_record(
                F.col("severity").isNotNull(), _RISK_COLUMNS, detection_type="SPOOFING"
            )
        ]
    else:
        early_stage_records = [
            _build_detection_record(
                is_normal, ["prob_spoofing"], detection_type="NORMAL"
            ),
            _build_detection_record(
                ~is_normal, _RISK_COLUMNS, detection_type="SPOOFING_ANALYSIS"
            ),
        ]
    return _explode_detection_records(
        book_verdicts,
        passthrough_cols,
        *early_stage_records,
        _build_detection_record(
            is_critical, ["community_id"], detection_type="WASH_TRADING"
        ),
        _build_detection_record(
            is_critical, ["ringleader", "avg_risk"], detection_type="RINGLEADER"
        ),
    )
