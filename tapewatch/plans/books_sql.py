"""The captured-book queries restated in DuckDB SQL, which the tests compare them with."""

from tapewatch.plans.common_sql import price

_BOOKS_CTE = f"""
listed AS (
    SELECT book_id, market_order_volume, generate_subscripts(resting, 1) AS arrival, unnest(resting) AS o
    FROM book_states),
priced AS (
    SELECT book_id, market_order_volume, arrival, o.order_id, o.side, o.volume, {price("o.price")} AS price,
           CASE WHEN o.side = 'BID' THEN -price ELSE price END AS distance
    FROM listed),
queue AS (
    SELECT *, (row_number() OVER priority)::INT AS queue_rank,
           (sum(volume) OVER priority - volume)::BIGINT AS volume_ahead
    FROM priced WINDOW priority AS (PARTITION BY book_id, side ORDER BY distance, arrival)),
levels AS (
    SELECT book_id, side, price, sum(volume)::BIGINT AS volume, count(*)::INT AS order_count,
           row_number() OVER (PARTITION BY book_id, side ORDER BY distance) AS level_no
    FROM priced GROUP BY book_id, side, price, distance),
measures AS (
    SELECT book_id, max(price) FILTER (side = 'BID') AS best_bid, min(price) FILTER (side = 'ASK') AS best_ask,
           coalesce(sum(volume) FILTER (side = 'BID' AND level_no <= 5), 0)::BIGINT AS bid_depth,
           coalesce(sum(volume) FILTER (side = 'ASK' AND level_no <= 5), 0)::BIGINT AS ask_depth,
           coalesce(max(volume) FILTER (side = 'BID'), 0)::DOUBLE AS bid_vol,
           coalesce(max(volume) FILTER (side = 'ASK'), 0)::DOUBLE AS ask_vol
    FROM book_states LEFT JOIN levels USING (book_id) GROUP BY book_id),
books AS (
    SELECT *, (best_ask - best_bid)::DECIMAL(20, 8) AS spread, spread::VARCHAR::DOUBLE AS gap,
           coalesce(abs(bid_depth - ask_depth) / nullif(bid_depth + ask_depth, 0), 0) AS depth_imbalance,
           coalesce(orders_removed / nullif(orders_added, 0), 0) AS cancel_rate,
           (row_number() OVER (PARTITION BY symbol ORDER BY captured_at DESC, book_id DESC))::INT AS recency
    FROM book_states JOIN measures USING (book_id))"""

_STORED_SUMMARY = """
coalesce(best_bid, 0) AS best_bid, coalesce(best_ask, 0) AS best_ask, coalesce(spread, 999999999) AS spread,
len(resting)::INT AS num_orders, cancel_rate"""

QUEUE_PRIORITY = f"WITH {_BOOKS_CTE} SELECT book_id, order_id, side, price, volume, queue_rank, volume_ahead FROM queue"

PRICE_LEVELS = (
    f"WITH {_BOOKS_CTE} SELECT book_id, side, price, volume, order_count FROM levels"
)

TOP_QUOTES = f"""
WITH {_BOOKS_CTE}
SELECT book_id, best_bid, best_ask, spread, len(resting) = 0 AS is_empty, spread IS NOT NULL AS is_two_sided,
       coalesce(spread >= 2, true) AS is_quiet
FROM books"""

TOP_DEPTH = f"WITH {_BOOKS_CTE} SELECT book_id, bid_depth, ask_depth, depth_imbalance FROM books"

FILTER_FEATURES = f"""
WITH {_BOOKS_CTE}
SELECT book_id, coalesce(gap, 10000) AS spread, bid_vol, ask_vol,
       coalesce(abs(bid_vol - ask_vol) / nullif(bid_vol + ask_vol, 0), 0) AS imbalance, cancel_rate
FROM books"""

HEURISTIC_SCORES = f"""
WITH {_BOOKS_CTE}
SELECT book_id, CASE WHEN len(resting) = 0 THEN 0 WHEN spread IS NULL THEN 5000 WHEN spread <= 0 THEN 10000
                     ELSE 10 * gap + 50 * depth_imbalance + 30 * cancel_rate END AS heuristic_score
FROM books"""

SUSPECT_ORDERS = f"""
WITH {_BOOKS_CTE}
SELECT book_id, order_id, price, volume FROM queue JOIN measures USING (book_id)
WHERE side = 'BID' AND price * 100 >= best_bid * 99
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY volume DESC, queue_rank) = 1"""

SWEEP_FILLS = f"""
WITH {_BOOKS_CTE}
SELECT book_id, order_id, side, price, least(volume, greatest(market_order_volume - volume_ahead, 0)) AS filled,
       volume - filled AS remaining
FROM queue"""

CHURN_BETWEEN_CAPTURES = f"""
WITH {_BOOKS_CTE},
linked AS (
    SELECT book_id, symbol, lag(book_id) OVER (PARTITION BY symbol ORDER BY captured_at, book_id) AS previous_book_id
    FROM book_states),
counted AS (
    SELECT *, (SELECT count(*) FROM levels WHERE book_id = l.previous_book_id) AS earlier,
           (SELECT count(*) FROM levels WHERE book_id = l.book_id) AS live,
           (SELECT count(*) FROM levels a JOIN levels b USING (side, price)
            WHERE a.book_id = l.previous_book_id AND b.book_id = l.book_id) AS kept
    FROM linked l)
SELECT book_id, symbol, previous_book_id, (earlier - kept)::INT AS cancelled, (live - kept)::INT AS new_levels,
       kept::INT AS persistent, coalesce(cancelled / nullif(live, 0), 0) AS cancel_rate
FROM counted"""

SNAPSHOT_HISTORY = f"""
WITH {_BOOKS_CTE} SELECT book_id, symbol, captured_at, recency, {_STORED_SUMMARY} FROM books WHERE recency <= 100"""

LATEST_SNAPSHOTS = f"""
WITH {_BOOKS_CTE}
SELECT symbol, book_id, captured_at, {_STORED_SUMMARY},
       coalesce(suspect_order_id, 0) AS suspect_order_id, market_order_volume
FROM books WHERE recency = 1"""
