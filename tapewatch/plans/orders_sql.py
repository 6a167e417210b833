"""DuckDB SQL versions of the order log queries that ignore fills, used as a reference in tests."""

from tapewatch.plans.common_sql import price

_AUDIT_CTE = f"""
checked AS (
    SELECT DISTINCT *, {price("price")} AS rounded, coalesce(volume > 0, false) AS has_volume,
           coalesce(CASE action
               WHEN 'CANCEL' THEN order_id IS NOT NULL
               WHEN 'MARKET' THEN side IN ('BID', 'ASK') AND has_volume
               WHEN 'ADD' THEN order_id IS NOT NULL AND side IN ('BID', 'ASK') AND has_volume
                               AND price < 1e11 AND rounded > 0
           END, false) AS well_formed
    FROM order_events),
histories AS (
    SELECT *, order_id IS NOT NULL AND 'ADD' = last_value(CASE WHEN well_formed AND action <> 'MARKET' THEN action END
               IGNORE NULLS) OVER (PARTITION BY symbol, order_id ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was_live
    FROM checked),
audit AS (
    SELECT *, CASE WHEN action = 'ADD' AND was_live THEN 'duplicate_id'
                   WHEN action IN ('ADD', 'MARKET') AND NOT has_volume THEN 'bad_volume'
                   WHEN NOT well_formed THEN 'malformed' END AS reason
    FROM histories)"""

REJECTED_EVENTS = f"WITH {_AUDIT_CTE} SELECT symbol, seq, action, order_id, reason FROM audit WHERE reason IS NOT NULL"

UNCANCELLED_ORDERS = f"""
WITH {_AUDIT_CTE}
SELECT symbol, order_id, side, rounded AS price, volume, seq AS added_seq, ts
FROM audit a
WHERE action = 'ADD' AND reason IS NULL AND NOT EXISTS (
    SELECT 1 FROM order_events c
    WHERE c.action = 'CANCEL' AND c.symbol = a.symbol AND c.order_id = a.order_id AND c.seq > a.seq)"""

CANCEL_RATES = f"""
WITH {_AUDIT_CTE}
SELECT symbol, count(*) FILTER (action = 'ADD' AND reason IS NULL) AS orders_added,
       count(*) FILTER (action = 'CANCEL' AND was_live) AS orders_removed,
       coalesce(orders_removed / nullif(orders_added, 0), 0) AS cancel_rate
FROM audit GROUP BY symbol"""
