"""DuckDB reference queries that give the tests the expected final output of each streaming job."""

from tillwatch.rules.sql import FRAUD_REPORT, HOLDERS_CTES, REPORT_COLUMNS, hit_ctes
from tillwatch.warehouse.sql import (
    FEED_FILES_CTES,
    FILE_ROWS_CTES,
    PARTITION_BY_TRANSACTION,
    TRANSACTION_COLUMNS,
)

STREAM_INGEST_ONCE = f"""
WITH {FILE_ROWS_CTES}
SELECT path, batch_date, count(*) AS landed_rows, coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amt_total,
       min(trans_date) AS first_event, max(trans_date) AS last_event
FROM file_rows
GROUP BY ALL
"""

STREAM_BATCH_GATE = f"""
WITH {FEED_FILES_CTES}
SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, batch_date, max(arrived_at) AS ready_at,
       floor(epoch(max(arrived_at) - min(arrived_at)))::BIGINT AS wait_seconds,
       first(feed ORDER BY arrived_at DESC, feed) AS last_feed
FROM feed_files
WHERE filled
GROUP BY ALL
HAVING count(DISTINCT feed) = 3
"""

STREAM_FRAUD_REPORT = FRAUD_REPORT

STREAM_PASSPORT_ALERTS = f"""
WITH {HOLDERS_CTES}
SELECT DISTINCT batch_date, row_no, client_id, passport_num AS passport, trans_id, trans_date, card_num
FROM card_transactions JOIN holders USING (card_num) JOIN passport_blacklist USING (batch_date, passport_num)
"""

_ACCEPTED_CTES = "accepted AS (FROM card_transactions WHERE batch_date - trans_date::DATE BETWEEN 0 AND 3)"
_ACCEPTED_REPORT = f"WITH {_ACCEPTED_CTES}, {hit_ctes('accepted', 'card_num')} SELECT {REPORT_COLUMNS} FROM hits"

STREAM_CITY_HOP = f"{_ACCEPTED_REPORT} WHERE event_type = 'city_hop'"
STREAM_AMOUNT_GUESSING = f"{_ACCEPTED_REPORT} WHERE event_type = 'amount_guessing'"

STREAM_FIRST_DELIVERIES = f"""
SELECT {TRANSACTION_COLUMNS} FROM card_transactions
QUALIFY row_number() OVER ({PARTITION_BY_TRANSACTION} ORDER BY batch_date, row_no) = 1
"""

STREAM_TERMINAL_REJECT_WINDOWS = f"""
WITH {_ACCEPTED_CTES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, trans_date) - to_minutes(unnest([0, 5, 10, 15])) AS window_start
    FROM accepted WHERE terminal IS NOT NULL
)
SELECT terminal, window_start, count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       count(DISTINCT card_num) FILTER (oper_result = 'REJECT') AS rejected_cards
FROM windowed
GROUP BY ALL
HAVING rejects >= 3
"""

STREAM_CARD_SESSIONS = f"""
WITH {_ACCEPTED_CTES},
paused AS (
    SELECT *, epoch(trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)) AS pause
    FROM accepted WHERE card_num IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 1200) OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no
    FROM paused
)
SELECT card_num, min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS transactions,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amt
FROM numbered
GROUP BY card_num, session_no
"""

STREAM_TERMINAL_UPSERT = """
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       min(batch_date) OVER (PARTITION BY terminal_id) AS first_listed, batch_date AS last_listed,
       batch_date = max(batch_date) OVER () AS is_active
FROM terminal_snapshots
WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY terminal_id ORDER BY batch_date DESC, row_no DESC) = 1
"""
