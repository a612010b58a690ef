"""DuckDB reference SQL used by the tests for heavy hitters, the only estimate with an exact result."""

APPROX_HEAVY_HITTERS = """
WITH keys AS (
    SELECT 'card' AS key_type, card_num AS key_value FROM card_transactions WHERE oper_result = 'REJECT'
    UNION ALL
    SELECT 'terminal', terminal FROM card_transactions WHERE oper_result = 'REJECT'
)
SELECT key_type, key_value, count(*) AS rejects, (sum(count(*)) OVER (PARTITION BY key_type))::BIGINT AS total_rejects
FROM keys
WHERE key_value IS NOT NULL
GROUP BY key_type, key_value
QUALIFY rejects * 200 >= total_rejects
"""
