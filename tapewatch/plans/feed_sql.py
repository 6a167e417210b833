"""The feed queries restated in DuckDB SQL, which the tests compare them with."""

from tapewatch.plans.common_sql import strict_json_sql

_MESSAGES_CTE = f"""
documents AS (
    SELECT *, {strict_json_sql("payload")} AS document FROM feed_messages),
envelopes AS (
    SELECT *, coalesce(json_exists(document, '$.stream') AND json_exists(document, '$.data'), false) AS wrapped,
           CASE WHEN wrapped THEN document->'$.data' ELSE document END AS body
    FROM documents),
messages AS (
    SELECT *, coalesce(strlen(payload), 0)::BIGINT AS payload_bytes,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_exists(body, '$.bids') AND json_exists(body, '$.asks') THEN 'snapshot'
                WHEN (body->>'$.e') = 'depthUpdate' THEN 'delta'
                ELSE 'other' END AS kind
    FROM envelopes)"""

_EVENTS_CTE = f"""{_MESSAGES_CTE},
sides AS (
    SELECT *, kind = 'snapshot' AS is_snapshot,
           from_json(body->(CASE WHEN is_snapshot THEN '$.bids' ELSE '$.b' END), '[["VARCHAR"]]') AS bid_entries,
           from_json(body->(CASE WHEN is_snapshot THEN '$.asks' ELSE '$.a' END), '[["VARCHAR"]]') AS ask_entries
    FROM messages WHERE kind IN ('snapshot', 'delta')),
events AS (
    SELECT message_id,
           lower(trim(CASE WHEN wrapped AND json_type(document, '$.stream') = 'VARCHAR'
                           THEN split_part(document->>'$.stream', '@', 1) ELSE channel_symbol END)) AS symbol,
           CASE WHEN is_snapshot THEN 'depthSnapshot' ELSE 'depthUpdate' END AS event_type,
           CASE WHEN is_snapshot THEN epoch_us(received_at) // 1000
                WHEN json_type(body, '$.E') IN ('BIGINT', 'UBIGINT') THEN try_cast(body->>'$.E' AS BIGINT)
           END AS event_ms,
           [entry[1:2] FOR entry IN bid_entries IF len(entry) >= 2] AS bids,
           [entry[1:2] FOR entry IN ask_entries IF len(entry) >= 2] AS asks,
           is_snapshot
    FROM sides)"""

_SYMBOLS_CTE = """
symbols AS (
    SELECT DISTINCT lower(symbol) AS symbol FROM instruments
    WHERE status = 'TRADING' AND regexp_matches(lower(symbol), '(usdt|usdc|fdusd|btc|eth|bnb)$'))"""

MESSAGE_KINDS = f"WITH {_MESSAGES_CTE} SELECT message_id, kind, wrapped, payload_bytes FROM messages"

NORMALIZED_EVENTS = f"WITH {_EVENTS_CTE} SELECT * FROM events"

ARCHIVED_EVENTS = f"""
WITH {_EVENTS_CTE},
numbered AS (
    SELECT events.*, received_at AS logged_at,
           body->(CASE WHEN is_snapshot THEN '$.lastUpdateId' ELSE '$.u' END) AS number,
           CASE WHEN json_type(number) IN ('BIGINT', 'UBIGINT') THEN try_cast(number::VARCHAR AS BIGINT) END AS seq
    FROM events JOIN messages USING (message_id))
SELECT symbol, seq, message_id, logged_at, make_timestamp(epoch_us(logged_at))::DATE AS day,
       event_type, event_ms, bids, asks, is_snapshot
FROM numbered WHERE symbol IS NOT NULL AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, seq ORDER BY logged_at, message_id) = 1"""

SUBSCRIPTION_LIST = f"""
WITH {_SYMBOLS_CTE} SELECT symbol, row_number() OVER (ORDER BY symbol)::INT AS position FROM symbols"""

SUBSCRIBED_EVENTS = f"""
WITH {_EVENTS_CTE}, {_SYMBOLS_CTE}
SELECT message_id, symbol, event_ms, is_snapshot,
       coalesce(len(bids), 0)::INT AS bid_entries, coalesce(len(asks), 0)::INT AS ask_entries
FROM events SEMI JOIN symbols USING (symbol)"""

RUNNING_TOTALS = f"""
WITH {_MESSAGES_CTE},
running AS (
    SELECT row_number() OVER so_far AS messages, message_id, received_at,
           count(*) FILTER (kind IN ('snapshot', 'delta')) OVER so_far AS depth_updates,
           (sum(payload_bytes) OVER so_far)::BIGINT AS input_bytes,
           greatest((epoch_us(received_at) - min(epoch_us(received_at)) OVER ()) / 1e6, 1e-9) AS elapsed,
           count(*) OVER () AS total
    FROM messages WINDOW so_far AS (ORDER BY received_at, message_id))
SELECT messages, message_id, received_at, depth_updates, input_bytes, input_bytes / messages AS avg_message_bytes,
       messages / elapsed AS messages_per_second, input_bytes / elapsed AS bytes_per_second
FROM running WHERE messages % 100 = 0 OR messages = total"""
