"""Serialization and parsing for the wire format, which encodes each depth event as a JSON object."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.documents import (
    allow_duplicate_json_keys,
    integer_member,
    member,
    quote_array_numbers,
)
from tapewatch.operators.execution import with_columns_evaluated_once
from tapewatch.sources.tables import DEPTH_SIDE_TYPE

DELTA, SNAPSHOT = "depthUpdate", "depthSnapshot"


class WireField(NamedTuple):
    key: str
    column: str
    type: str

    def read(self, document: Column) -> Column:
        """Extract the field's value, or null if it is missing or has the wrong type."""
        extract = integer_member if self.type in ("int", "bigint") else member
        return extract(document, self.key, self.type).alias(self.column)


EVENT_FIELDS = (
    WireField("e", "event_type", "string"),
    WireField("E", "event_ms", "bigint"),
    WireField("b", "bids", DEPTH_SIDE_TYPE),
    WireField("a", "asks", DEPTH_SIDE_TYPE),
)
STREAM_FIELDS = (*EVENT_FIELDS, WireField("is_snapshot", "is_snapshot", "boolean"))
REPLAY_FIELDS = (*EVENT_FIELDS, WireField("label", "label", "int"))
INJECTED_FIELDS = (
    *REPLAY_FIELDS,
    WireField("spoofing_injected", "injected", "boolean"),
    WireField("spoofing_episode_id", "episode_id", "int"),
    WireField("spoofing_side", "side", "string"),
    WireField("spoofing_phase", "phase", "string"),
    WireField("spoofing_multiplier", "multiplier", "double"),
)


def serialize_event(fields: Sequence[WireField] = STREAM_FIELDS) -> Column:
    """Serialize the event columns to a JSON string, including null fields."""
    event = F.struct(*(F.col(field.column).alias(field.key) for field in fields))
    return F.to_json(event, {"ignoreNullFields": "false"})


def parse_events(
    entries: DataFrame, fields: Sequence[WireField] = STREAM_FIELDS
) -> DataFrame:
    """Replace the JSON ``data`` column with the parsed event columns. Keys are case-sensitive."""
    passthrough_columns = [name for name in entries.columns if name != "data"]
    parsed = with_columns_evaluated_once(
        allow_duplicate_json_keys(entries),
        data=F.try_parse_json(quote_array_numbers(F.col("data"))),
    )
    return parsed.select(
        *passthrough_columns, *(field.read(F.col("data")) for field in fields)
    )
