"""Reference DuckDB SQL for each step of the job, used by the tests to verify the Spark queries."""

from tillwatch.rules.report import RUSSIAN_LABELS
from tillwatch.rules.sql import (
    CARDHOLDERS,
    CITY_COUNTS_CTES,
    FRAUD_REPORT,
    HITS_CTES,
    MULTI_CITY_CARDS,
)
from tillwatch.schemas import BANK_TABLES
from tillwatch.warehouse.sql import (
    BATCH_MANIFEST,
    FEED_FILES_CTES,
    FILE_ROWS_CTES,
    LOAD_ACCOUNTS,
    LOAD_CLIENTS,
)

_LINEAGE_COLUMNS = "batch_date, row_no, trans_id, trans_date, card_num"

FN_BATCH_DATE = f"""
WITH {FEED_FILES_CTES} SELECT path, feed, batch_date FROM inbox_files LEFT JOIN feed_files USING (path)
"""
NEXT_BATCH = f"SELECT batch_date, complete FROM ({BATCH_MANIFEST}) WHERE is_next"

SCAN_TRANSACTIONS = f"""
WITH {FILE_ROWS_CTES}
SELECT path, trans_id, f[2] AS trans_date, f[3] AS amt, card_num, oper_type, oper_result, terminal FROM file_rows
"""
PROJECT_BY_POSITION = f"""
WITH {FILE_ROWS_CTES} SELECT * EXCLUDE (path, f) REPLACE (f[2] AS trans_date, f[3] AS amt) FROM file_rows
"""
FN_COERCE_TYPES = f"""
WITH {FILE_ROWS_CTES}
SELECT path, trans_id, trans_date, amt, if(trans_date IS NULL, f[2], NULL) AS bad_date,
       if(amt IS NULL, f[3], NULL) AS bad_amount
FROM file_rows
"""
INGEST_ONCE = f"WITH {FILE_ROWS_CTES} SELECT path, * EXCLUDE (path, f) FROM file_rows"

SURROGATE_KEY = """
SELECT row_number() OVER (PARTITION BY batch_date ORDER BY row_no) AS id, * FROM terminal_snapshots
"""
STAMP_VALIDITY = """
SELECT *, TIMESTAMP '2024-01-04 12:30:00' AS create_dt, '2999-12-31 23:59:59' AS update_dt
FROM terminal_snapshots
"""

BANK_AS_LINES = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, {schema.names[0]} AS row_key,
       concat_ws('|', {", ".join(f"coalesce({name}::VARCHAR, '')" for name in schema.names)}) AS row_text
FROM {table}
""" for table, schema in BANK_TABLES.items())
SINK_CSV = LOAD_SNAPSHOT = BANK_AS_LINES
SCAN_CSV = LOAD_ACCOUNTS
SCAN_CSV_ENCODED = LOAD_CLIENTS

FN_FULL_NAME = "SELECT client_id, last_name || ' ' || first_name || ' ' || patronymic AS fio FROM bank_clients"
FN_TRIM_CARD = "SELECT card_num, rtrim(card_num, ' ') AS matched_as FROM bank_cards"

JOIN_CLIENT_ACCOUNT = """
SELECT client_id, last_name || ' ' || first_name || ' ' || patronymic AS fio, phone, passport_num,
       passport_valid_to, account_num, valid_to, a.create_dt AS acc_create_dt, a.update_dt AS acc_update_dt
FROM bank_accounts a JOIN bank_clients ON client_id = client
"""
JOIN_ACCOUNT_CARD = MATERIALIZE_TABLE = CARDHOLDERS

JOIN_TRANSACTION_CARDHOLDER = (
    f"WITH {HITS_CTES} SELECT {_LINEAGE_COLUMNS}, client_id, account_num FROM owned"
)
SEMI_JOIN_BLACKLIST = f"""
WITH {HITS_CTES}
SELECT {_LINEAGE_COLUMNS}, client_id, passport_num FROM owned SEMI JOIN passport_blacklist USING (batch_date, passport_num)
"""
FILTER_PASSPORT_EXPIRED = f"""
WITH {HITS_CTES} SELECT {_LINEAGE_COLUMNS}, client_id, passport_valid_to FROM owned WHERE passport_valid_to < trans_date
"""
FILTER_PASSPORT_INVALID = f"""
WITH {HITS_CTES}
SELECT {_LINEAGE_COLUMNS}, client_id, passport_num, passport_valid_to FROM hits WHERE event_type = 'passport_invalid'
"""
FILTER_ACCOUNT_EXPIRED = f"""
WITH {HITS_CTES} SELECT {_LINEAGE_COLUMNS}, client_id, account_num, valid_to FROM owned WHERE valid_to < trans_date
"""

JOIN_TRANSACTION_TERMINAL = (
    f"WITH {HITS_CTES} SELECT {_LINEAGE_COLUMNS}, terminal, terminal_city FROM visits"
)
AGG_DISTINCT_CITIES = f"WITH {CITY_COUNTS_CTES} FROM city_counts"
AGG_MULTI_CITY_CARDS = MULTI_CITY_CARDS
JOIN_MULTI_CITY_CARDS = f"""
SELECT batch_date, card_num, * EXCLUDE (batch_date, card_num)
FROM ({JOIN_TRANSACTION_TERMINAL}) JOIN ({AGG_MULTI_CITY_CARDS}) USING (batch_date, card_num)
"""

WINDOW_PREVIOUS_LOCATION = f"""
WITH {HITS_CTES}
SELECT {_LINEAGE_COLUMNS}, terminal_city, prev_city, prev_date FROM moves
WHERE terminal_city IS NOT NULL
QUALIFY step_no = min(step_no) OVER (PARTITION BY batch_date, row_no, terminal_city)
"""
FILTER_CITY_CHANGED = (
    f"FROM ({WINDOW_PREVIOUS_LOCATION}) WHERE terminal_city <> prev_city"
)
FILTER_WITHIN_INTERVAL = (
    f"FROM ({WINDOW_PREVIOUS_LOCATION}) WHERE epoch(trans_date - prev_date) < 3600"
)

WINDOW_RESULT_HISTORY = f"""
WITH {HITS_CTES}
SELECT {_LINEAGE_COLUMNS}, oper_result, results[1] AS result_1, results[2] AS result_2, results[3] AS result_3,
       times[3] AS date_3
FROM attempts
"""
FILTER_RESULT_PATTERN = f"""
FROM ({WINDOW_RESULT_HISTORY})
WHERE oper_result = 'SUCCESS' AND result_1 = 'REJECT' AND result_2 = 'REJECT' AND result_3 = 'REJECT'
"""

FN_EPOCH_SECONDS = f"SELECT {_LINEAGE_COLUMNS}, epoch_us(trans_date) // 1000000 AS epoch_seconds FROM card_transactions"
FN_SHIFT_TIME = f"""
SELECT {_LINEAGE_COLUMNS}, trans_date - INTERVAL 1 HOUR AS city_hop_after,
       trans_date - INTERVAL 20 MINUTE AS guessing_after
FROM card_transactions
"""
FN_RUN_TIMESTAMP = f"SELECT DISTINCT batch_date, report_dt FROM ({FRAUD_REPORT})"

UNION_RULE_HITS = (
    f"WITH {HITS_CTES} SELECT {_LINEAGE_COLUMNS}, client_id, event_type FROM hits"
)
PROJECT_REPORT_ROW = APPEND_REPORT = FRAUD_REPORT
SCAN_REPORT = f"SELECT * REPLACE (MAP {RUSSIAN_LABELS}[event_type] AS event_type) FROM ({FRAUD_REPORT})"
