"""Reference DuckDB SQL for the link analyses, used by the tests to validate the Spark jobs."""

from tillwatch.insights.sql import SUSPECTS_CTES
from tillwatch.rules.sql import CURRENT_BLACKLIST_CTES

_LINKS_CTES = """
links AS (
    SELECT x.client_id AS a, y.client_id AS b
    FROM bank_clients x JOIN bank_clients y USING (passport_num) WHERE passport_num <> '' AND a <> b
    UNION
    SELECT x.client_id AS a, y.client_id AS b
    FROM bank_clients x JOIN bank_clients y USING (phone) WHERE phone <> '' AND a <> b
)"""

IDENTITY_RINGS = f"""
WITH RECURSIVE {_LINKS_CTES},
reach(a, b) AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
members AS (SELECT a AS client_id, min(b) AS ring_id FROM reach GROUP BY a)
SELECT client_id, ring_id, count(*) OVER ring AS ring_size,
       count(DISTINCT nullif(passport_num, '')) OVER ring AS ring_passports
FROM members JOIN bank_clients USING (client_id)
WINDOW ring AS (PARTITION BY ring_id)
"""

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_LINKS_CTES}, {CURRENT_BLACKLIST_CTES},
reached(client_id, hops, source_client) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM bank_clients WHERE passport_num IN (FROM current_blacklist)
    UNION ALL
    SELECT b, min(hops) + 1, min(source_client)
    FROM reached JOIN links ON a = client_id
    WHERE b NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY b
)
FROM reached
"""

CARD_TERMINAL_RISK_RANK = f"""
WITH RECURSIVE {SUSPECTS_CTES},
edges AS (
    SELECT DISTINCT card_num, terminal FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
),
arcs AS (
    SELECT 'card' AS node_type, card_num AS node_id, 'terminal' AS to_type, terminal AS to_id FROM edges
    UNION ALL
    SELECT 'terminal', terminal, 'card', card_num FROM edges
),
nodes AS (
    SELECT *, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0::DOUBLE) AS base
    FROM (SELECT node_type, node_id, count(*) AS degree,
                 node_type = 'card' AND node_id IN (SELECT card_num FROM suspects) AS is_seed
          FROM arcs GROUP BY node_type, node_id)
),
scores(step, node_type, node_id, is_seed, degree, risk) AS (
    SELECT 0, node_type, node_id, is_seed, degree, base FROM nodes
    UNION ALL
    SELECT step + 1, n.node_type, n.node_id, n.is_seed, n.degree, 0.15 * n.base + 0.85 * sum(risk / s.degree)
    FROM scores s
    JOIN arcs USING (node_type, node_id)
    JOIN nodes n ON n.node_type = to_type AND n.node_id = to_id
    WHERE step < 20
    GROUP BY step, n.node_type, n.node_id, n.is_seed, n.degree, n.base
)
SELECT node_type, node_id, is_seed, risk FROM scores WHERE step = 20
"""
