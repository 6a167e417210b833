"""Tests for size limits on driver collects and broadcasts, and for preserving the caller's session config."""

import pytest
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.functions.documents import allow_duplicate_json_keys
from tapewatch.operators.execution import prepare_lookup_table
from tapewatch.session import ALLOW_DUPLICATE_KEYS_CONF
from tapewatch.sources import feature_csv
from tapewatch.sources.storage import session_settings


@pytest.mark.parametrize(
    ("value", "is_broadcast"),
    [
        ("id", True),
        ("string(null)", True),
        ("repeat('x', 200)", False),
        ("array(struct(sequence(id, 99)))", False),
    ],
)
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, capsys, value, is_broadcast
):
    conf = {
        settings.MAX_BROADCAST_BYTES.key: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        spark.range(100).join(
            prepare_lookup_table(spark.range(10).withColumn("value", F.expr(value))),
            "id",
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_headerless_files_are_rejected_before_collecting_all_first_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_csv, "MAX_LAYOUTS", 3)
    for i in range(6):
        (tmp_path / f"{i}.csv").write_text(f"{i},1,1,0,0,0\n")
    with pytest.raises(ValueError, match="over 3 different first lines"):
        feature_csv.read_feature_cells(spark, str(tmp_path))


def test_duplicate_keys_conf_is_enabled_with_warning_only_when_unset(spark):
    with session_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        allow_duplicate_json_keys(spark.range(1))
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
        spark.conf.unset(ALLOW_DUPLICATE_KEYS_CONF)
        with pytest.warns(UserWarning, match=ALLOW_DUPLICATE_KEYS_CONF):
            allow_duplicate_json_keys(spark.range(1))
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "true"
