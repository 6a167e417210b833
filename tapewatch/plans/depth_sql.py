"""The depth queries in which nothing trades, restated in DuckDB SQL for the tests to compare with."""

from tapewatch.plans.common_sql import number, price

_EVENTS_CTE = """
events AS (
    SELECT DISTINCT *, coalesce(is_snapshot, false) AS resets,
           make_timestamptz(epoch_us(logged_at) // 5000000 * 5000000) AS window_start
    FROM depth_events)"""

_UPDATES_CTE = f"""{_EVENTS_CTE},
entries AS (
    SELECT *, 'BID' AS side, generate_subscripts(bids, 1) - 1 AS pos, unnest(bids) AS entry FROM events
    UNION ALL
    SELECT *, 'ASK', generate_subscripts(asks, 1) - 1, unnest(asks) FROM events),
parsed AS (
    SELECT *, CASE WHEN abs({number("entry[1]")}) < 1e11 THEN {price("entry[1]")} END AS price,
           {number("entry[2]")} AS quantity
    FROM entries),
updates AS (
    SELECT symbol, seq, side, pos::INT AS pos, make_timestamptz(coalesce(event_ms, 0) * 1000) AS ts, price,
           greatest(round_even(quantity * 100, 0), 0)::BIGINT AS volume,
           resets AS is_snapshot, coalesce(label, 0) AS label
    FROM parsed WHERE price > 0 AND abs(quantity) < 1e11)"""

DISTINCT_EVENTS = "SELECT DISTINCT symbol, seq, event_type, event_ms, bids, asks, is_snapshot FROM depth_events"

LEVEL_UPDATES = f"WITH {_UPDATES_CTE} SELECT * FROM updates"

DOWNSAMPLED_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT symbol, seq, window_start, resets AS is_snapshot FROM events
QUALIFY seq = coalesce(max(seq) FILTER (resets) OVER (PARTITION BY symbol, window_start), seq)"""

LADDERS_AS_OF = f"""
WITH {_UPDATES_CTE},
spans AS (
    SELECT *, (SELECT max(e.seq) FROM events e WHERE e.symbol = p.symbol AND e.seq <= p.seq AND resets) AS since
    FROM depth_probes p)
SELECT probe_id, u.side, u.price, volume, u.seq AS set_seq
FROM spans p JOIN updates u ON u.symbol = p.symbol AND u.seq BETWEEN coalesce(since, u.seq) AND p.seq
QUALIFY row_number() OVER (PARTITION BY probe_id, u.side, u.price ORDER BY u.seq DESC, pos DESC) = 1 AND volume > 0"""

PUBLISHED_LEVELS = f"""
WITH {_UPDATES_CTE},
spans AS (SELECT symbol, coalesce(max(seq) FILTER (resets), min(seq)) AS since FROM events GROUP BY symbol)
SELECT symbol, side, price, volume, seq AS set_seq
FROM updates JOIN spans USING (symbol) WHERE seq >= since
QUALIFY row_number() OVER (PARTITION BY symbol, side, price ORDER BY seq DESC, pos DESC) = 1 AND volume > 0"""

LATE_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT symbol, seq, window_start,
       max(seq) OVER (PARTITION BY symbol ORDER BY epoch_us(window_start)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seq
FROM events QUALIFY last_seq > seq"""
