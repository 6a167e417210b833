"""DuckDB SQL versions of the trade graph queries, used as a reference in tests.

Communities are derived from the graph's transitive closure, which is only practical for small datasets.
"""

_TRADES_CTE = """
complete AS (
    SELECT DISTINCT * FROM trades WHERE buyer IS NOT NULL AND seller IS NOT NULL AND volume IS NOT NULL)"""

_COMMUNITIES_CTE_TEMPLATE = f"""RECURSIVE {_TRADES_CTE},
edges AS (
    SELECT {{scope}} AS scope, buyer, seller, sum(volume)::BIGINT AS volume, count(*) AS trade_count
    FROM complete GROUP BY 1, 2, 3),
reach AS (
    SELECT scope, buyer AS origin, seller AS target FROM edges
    UNION
    SELECT r.scope, origin, seller FROM reach r JOIN edges e ON e.scope = r.scope AND e.buyer = r.target),
members AS (
    SELECT a.scope, a.origin AS account, min(a.target) AS community_id, count(*) AS community_size
    FROM reach a JOIN reach b ON a.scope = b.scope AND a.origin = b.target AND a.target = b.origin
    GROUP BY 1, 2),
internal AS (
    SELECT e.*, b.community_id, b.community_size
    FROM edges e
    JOIN members b ON b.scope = e.scope AND b.account = e.buyer
    JOIN members s ON s.scope = e.scope AND s.account = e.seller AND s.community_id = b.community_id),
communities AS (
    SELECT scope, community_id, community_size, sum(volume)::BIGINT AS community_volume,
           sum(trade_count)::BIGINT AS trade_count,
           row_number() OVER (PARTITION BY scope ORDER BY sum(volume) DESC, community_id) AS community_rank
    FROM internal GROUP BY 1, 2, 3),
shares AS (
    SELECT scope, community_id, account, sum(volume)::DOUBLE / 2 AS shapley_value,
           row_number() OVER (PARTITION BY scope, community_id ORDER BY sum(volume) DESC, account) = 1 AS is_ringleader
    FROM (SELECT *, unnest([buyer, seller]) AS account FROM internal) GROUP BY 1, 2, 3)"""

_GLOBAL_COMMUNITIES_CTE = _COMMUNITIES_CTE_TEMPLATE.format(scope="'all'")
_SYMBOL_COMMUNITIES_CTE = _COMMUNITIES_CTE_TEMPLATE.format(scope="symbol")
_DAILY_COMMUNITIES_CTE = _COMMUNITIES_CTE_TEMPLATE.format(
    scope="make_timestamp(epoch_us(traded_at))::DATE"
)

_COALITIONS_CTE = f"""{_TRADES_CTE},
listed AS (SELECT DISTINCT coalition_id, account FROM coalitions WHERE account IS NOT NULL),
internal AS (
    SELECT b.coalition_id, buyer, seller, volume
    FROM complete JOIN listed b ON b.account = buyer
    JOIN listed s ON s.account = seller AND s.coalition_id = b.coalition_id)"""

TRADE_EDGES = f"""
WITH {_TRADES_CTE}
SELECT buyer, seller, sum(volume)::BIGINT AS volume, count(*) AS trade_count FROM complete GROUP BY ALL"""

COMMUNITY_MEMBERS = f"WITH {_GLOBAL_COMMUNITIES_CTE} SELECT account, community_id, community_size FROM members"

MEMBER_SHARES = f"WITH {_GLOBAL_COMMUNITIES_CTE} SELECT account, community_id, shapley_value, is_ringleader FROM shares"

RANKED_MEMBER_SHARES = f"""
WITH {_GLOBAL_COMMUNITIES_CTE}
SELECT account, community_id, community_rank, community_volume, shapley_value, is_ringleader
FROM shares JOIN communities USING (scope, community_id)"""

SYMBOL_COMMUNITIES = f"WITH {_SYMBOL_COMMUNITIES_CTE} SELECT scope AS symbol, * EXCLUDE (scope) FROM communities"

SYMBOL_RINGLEADERS = f"""
WITH {_SYMBOL_COMMUNITIES_CTE}
SELECT scope AS symbol, community_id, community_size, community_volume, account AS ringleader, shapley_value
FROM shares JOIN communities USING (scope, community_id) WHERE community_rank = 1 AND is_ringleader"""

DAILY_MEMBERS = f"""
WITH {_DAILY_COMMUNITIES_CTE}
SELECT scope AS day, account, community_id, community_size, shapley_value, is_ringleader
FROM shares JOIN communities USING (scope, community_id)"""

ACCOUNT_HISTORY = f"""
WITH {_DAILY_COMMUNITIES_CTE},
streaks AS (
    SELECT account, scope, 1::BIGINT AS days FROM shares
    UNION
    SELECT s.account, s.scope, days + 1 FROM streaks t JOIN shares s ON s.account = t.account AND s.scope = t.scope + 1)
SELECT account, count(*) AS days_in_circle, count(*) FILTER (is_ringleader) AS days_as_ringleader, longest_streak,
       min(scope) AS first_day, max(scope) AS last_day, sum(shapley_value) AS shapley_value
FROM shares JOIN (SELECT account, max(days) AS longest_streak FROM streaks GROUP BY 1) USING (account)
GROUP BY account, longest_streak"""

COALITION_TOTALS = f"""
WITH {_COALITIONS_CTE},
sizes AS (SELECT coalition_id, count(DISTINCT account) AS members FROM coalitions GROUP BY ALL)
SELECT coalition_id, members, coalesce(sum(volume), 0)::BIGINT AS internal_volume, count(volume) AS trade_count
FROM sizes LEFT JOIN internal USING (coalition_id) GROUP BY ALL"""

COALITION_SHARES = f"""
WITH {_COALITIONS_CTE},
ends AS (SELECT coalition_id, volume, unnest([buyer, seller]) AS account FROM internal)
SELECT coalition_id, account, coalesce(sum(volume), 0)::DOUBLE / 2 AS shapley_value,
       row_number() OVER (PARTITION BY coalition_id ORDER BY coalesce(sum(volume), 0) DESC, account) AS member_rank
FROM listed LEFT JOIN ends USING (coalition_id, account) GROUP BY coalition_id, account"""
