"""DuckDB reference queries for the audits, used by the tests to verify the Spark results."""

from tillwatch import schemas
from tillwatch.rules.sql import CURRENT_BLACKLIST_CTES, HITS_CTES, HOLDERS_CTES

AUDIT_ORPHANS = """
SELECT relation, missing_key, batch_date, count(*) AS child_rows
FROM (
    SELECT 'account_client' AS relation, client AS missing_key, NULL::DATE AS batch_date
    FROM bank_accounts ANTI JOIN bank_clients ON client = client_id
    UNION ALL
    SELECT 'card_account', account_num, NULL FROM bank_cards ANTI JOIN bank_accounts USING (account_num)
    UNION ALL
    SELECT 'transaction_card', t.card_num, batch_date
    FROM card_transactions t ANTI JOIN bank_cards k ON t.card_num = rtrim(k.card_num, ' ')
    UNION ALL
    SELECT 'transaction_terminal', terminal, t.batch_date
    FROM card_transactions t
    ANTI JOIN terminal_snapshots s ON terminal = terminal_id AND s.batch_date = t.batch_date
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
"""

AUDIT_DUPLICATE_KEYS = """
SELECT *, count(*) AS row_count
FROM (
    SELECT 'client_id' AS check_name, NULL::DATE AS batch_date, client_id AS key_value FROM bank_clients
    UNION ALL SELECT 'client_passport', NULL, passport_num FROM bank_clients
    UNION ALL SELECT 'account_num', NULL, account_num FROM bank_accounts
    UNION ALL SELECT 'card_num', NULL, rtrim(card_num, ' ') FROM bank_cards
    UNION ALL SELECT 'trans_id', NULL, trans_id FROM card_transactions
    UNION ALL SELECT 'terminal_id', batch_date, terminal_id FROM terminal_snapshots
    UNION ALL SELECT 'blacklist_passport', batch_date, passport_num FROM passport_blacklist
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
"""

BATCH_CONTROL_TOTALS = f"""
WITH {HOLDERS_CTES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY batch_date, row_no) AS delivery,
           EXISTS (FROM holders h WHERE h.card_num = t.card_num) AS has_holder,
           EXISTS (FROM terminal_snapshots s
                   WHERE s.terminal_id = t.terminal AND s.batch_date = t.batch_date) AS has_terminal
    FROM card_transactions t
)
SELECT batch_date, count(*) AS total_rows,
       count(trans_id) FILTER (delivery > 1) AS resent_rows,
       count(*) FILTER (oper_result = 'SUCCESS') AS success_rows,
       count(*) FILTER (oper_result = 'REJECT') AS reject_rows,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amt,
       count(*) FILTER (NOT has_holder) AS no_holder_rows,
       count(*) FILTER (NOT has_terminal) AS no_terminal_rows,
       count(*) FILTER (trans_date IS NULL) AS no_time_rows
FROM marked
GROUP BY batch_date
"""

LATE_ARRIVAL_AUDIT = """
SELECT batch_date, (batch_date - trans_date::DATE)::INT AS days_late, count(*) AS row_count,
       count(DISTINCT card_num) AS cards, coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amt_total,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS batch_share
FROM card_transactions
GROUP BY batch_date, days_late
"""

TEXT_COLUMN_AUDIT = " UNION ALL ".join(
    rf"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
       count(*) - count(v) AS null_rows, count(*) FILTER (v = '') AS empty_rows,
       count(*) FILTER (regexp_matches(v, '^[ \t]|[ \t]$')) AS padded_rows,
       count(*) FILTER (length(v) > 128) AS overlong_rows, max(length(v))::INT AS max_length
FROM (SELECT {field.name} AS v FROM {table})
"""
    for table, schema in (schemas.BANK_TABLES | schemas.FEED_TABLES).items()
    for field in schema
    if field.dataType == schemas.TEXT
)

FEED_VOLUME_AUDIT = """
WITH delivered AS (
    SELECT batch_date, 'card_transactions' AS feed, count(*) AS n FROM card_transactions GROUP BY ALL
    UNION ALL SELECT batch_date, 'terminal_snapshots', count(*) FROM terminal_snapshots GROUP BY ALL
    UNION ALL SELECT batch_date, 'passport_blacklist', count(*) FROM passport_blacklist GROUP BY ALL
),
calendar AS (
    SELECT day::DATE AS batch_date,
           unnest(['card_transactions', 'terminal_snapshots', 'passport_blacklist']) AS feed
    FROM (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS day FROM delivered)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count * 1.5 < usual_rows THEN 'low'
               WHEN row_count > usual_rows * 1.5 THEN 'high' ELSE 'normal' END AS status
FROM (
    SELECT batch_date, feed, coalesce(n, 0) AS row_count,
           median(n) OVER (PARTITION BY feed ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
               AS usual_rows
    FROM calendar LEFT JOIN delivered USING (batch_date, feed)
)
"""


def _normalise_text_sql(column: str) -> str:
    return rf"lower(regexp_replace({column}, '\s+', '', 'g'))"


BLACKLIST_NEAR_MATCHES = f"""
WITH {CURRENT_BLACKLIST_CTES}
SELECT client_id, c.passport_num, min(b.passport_num) AS listed_as
FROM bank_clients c JOIN current_blacklist b ON {_normalise_text_sql("c.passport_num")} = {_normalise_text_sql("b.passport_num")}
WHERE {_normalise_text_sql("c.passport_num")} <> '' AND c.passport_num NOT IN (FROM current_blacklist)
GROUP BY ALL
"""

CITY_SPELLING_HOPS = f"""
WITH {HITS_CTES}
SELECT terminal, terminal_city, prev_city, count(*) AS false_hops, count(DISTINCT card_num) AS cards,
       max(batch_date) AS last_batch
FROM hits
WHERE event_type = 'city_hop' AND {_normalise_text_sql("terminal_city")} = {_normalise_text_sql("prev_city")}
GROUP BY ALL
"""
