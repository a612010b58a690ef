"""DuckDB reference queries that the tests use to validate the output of the Spark jobs."""

from tillwatch.rules.sql import HITS_CTES, hit_ctes
from tillwatch.warehouse.sql import PARTITION_BY_TRANSACTION

HISTORY_BACKFILL = f"""
WITH {HITS_CTES},
batches AS (
    SELECT DISTINCT batch_date AS day,
           batch_date IN (SELECT batch_date FROM terminal_snapshots)
           AND batch_date IN (SELECT batch_date FROM passport_blacklist) AS complete
    FROM card_transactions
)
SELECT day AS batch_date, if(complete, 'done', 'skipped') AS status,
       (SELECT count(*) FROM card_transactions WHERE complete AND batch_date = day) AS transaction_rows,
       (SELECT count(*) FROM terminal_snapshots WHERE complete AND batch_date = day) AS terminal_rows,
       (SELECT count(*) FROM passport_blacklist WHERE complete AND batch_date = day) AS blacklist_rows,
       (SELECT count(*) FROM hits WHERE complete AND batch_date = day) AS report_rows,
       (SELECT coalesce(sum(amt), 0)::DECIMAL(20, 2) FROM card_transactions
        WHERE complete AND batch_date = day) AS amt_total
FROM batches
"""

REPORT_RESTATEMENT = f"""
WITH batches AS (SELECT DISTINCT batch_date AS day FROM card_transactions),
latest AS (
    FROM card_transactions
    QUALIFY row_number() OVER ({PARTITION_BY_TRANSACTION} ORDER BY batch_date DESC, row_no DESC) = 1
),
on_time AS (
    SELECT * REPLACE (
        coalesce((SELECT min(day) FROM batches WHERE day >= trans_date::DATE), batch_date) AS batch_date)
    FROM latest
),
both_reports AS (
    (WITH {HITS_CTES} SELECT trans_id, event_type, 'old' AS report FROM hits)
    UNION ALL
    (WITH {hit_ctes("on_time")} SELECT trans_id, event_type, 'new' FROM hits)
)
SELECT trans_id, event_type, count(*) FILTER (report = 'old') AS old_hits,
       count(*) FILTER (report = 'new') AS new_hits
FROM both_reports
GROUP BY ALL
HAVING old_hits <> new_hits
"""

WAREHOUSE_RETENTION = f"""
WITH {HITS_CTES},
loaded AS (
    SELECT batch_date FROM card_transactions
    INTERSECT SELECT batch_date FROM terminal_snapshots
    INTERSECT SELECT batch_date FROM passport_blacklist
),
feeds AS (
    SELECT 'transactions' AS table_name, batch_date FROM card_transactions
    UNION ALL SELECT 'terminals', batch_date FROM terminal_snapshots
    UNION ALL SELECT 'blacklist', batch_date FROM passport_blacklist
)
SELECT table_name, batch_date, count(*) FILTER (batch_date = (SELECT max(batch_date) FROM loaded)) AS stored_rows,
       count(*) FILTER (batch_date < (SELECT max(batch_date) FROM loaded)) AS purged_rows
FROM feeds JOIN loaded USING (batch_date) GROUP BY table_name, batch_date
UNION ALL SELECT 'report', batch_date, count(event_type), 0 FROM loaded LEFT JOIN hits USING (batch_date) GROUP BY ALL
UNION ALL SELECT 'clients', NULL, count(*), 0 FROM bank_clients
UNION ALL SELECT 'accounts', NULL, count(*), 0 FROM bank_accounts
UNION ALL SELECT 'cards', NULL, count(*), 0 FROM bank_cards
UNION ALL SELECT 'cardholders', NULL, count(*), 0 FROM holders
"""
