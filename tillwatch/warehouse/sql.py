"""DuckDB reference queries for the warehouse tables, used in tests to validate the Spark job output."""

from tillwatch.rules.sql import HOLDERS_CTES, LISTINGS_CTES

# Matches any character that cannot be encoded in Windows-1251.
_NON_WINDOWS_1251_PATTERN = (
    r"[^\x00-\x7f" + bytes(range(128, 256)).decode("cp1251", "ignore") + "]"
)


def _build_windows_1251_projection(*columns: str) -> str:
    return ", ".join(
        f"nullif(regexp_replace({name}, '{_NON_WINDOWS_1251_PATTERN}', '?', 'g'), '') AS {name}"
        for name in columns
    )


LOAD_CLIENTS = f"""
SELECT * REPLACE ({_build_windows_1251_projection("client_id", "last_name", "first_name", "patronymic", "passport_num", "phone")})
FROM bank_clients
"""

LOAD_ACCOUNTS = """
SELECT * REPLACE (nullif(account_num, '') AS account_num, nullif(client, '') AS client) FROM bank_accounts
"""

LOAD_CARDS = """
SELECT * REPLACE (nullif(card_num, '') AS card_num, nullif(account_num, '') AS account_num) FROM bank_cards
"""

FEED_FILES_CTES = r"""
feed_files AS (
    SELECT * FROM (
        SELECT *, regexp_extract(path, '([^/]*)_\d{8}\.\w+$', 1) AS feed,
               try_strptime(regexp_extract(path, '(\d{8})\.\w+$', 1), '%d%m%Y')::DATE AS batch_date,
               coalesce(octet_length(content), 0) > 0 AS filled
        FROM inbox_files
        WHERE regexp_matches(
            path, '(^|/)(transactions_\d{8}\.txt|(passport_blacklist|terminals)_\d{8}\.xlsx)$')
    )
    WHERE batch_date IS NOT NULL
)"""

BATCH_MANIFEST = f"""
WITH {FEED_FILES_CTES},
counted AS (
    SELECT batch_date,
           count(*) FILTER (filled AND feed = 'transactions') AS transaction_files,
           count(*) FILTER (filled AND feed = 'passport_blacklist') AS blacklist_files,
           count(*) FILTER (filled AND feed = 'terminals') AS terminal_files
    FROM feed_files GROUP BY batch_date
)
SELECT *, least(transaction_files, blacklist_files, terminal_files) > 0 AS complete,
       concat_ws(',', if(blacklist_files = 0, 'passport_blacklist', NULL),
                 if(terminal_files = 0, 'terminals', NULL),
                 if(transaction_files = 0, 'transactions', NULL)) AS missing_feeds,
       batch_date IS NOT DISTINCT FROM (SELECT min(batch_date) FROM counted WHERE transaction_files > 0)
           AS is_next
FROM counted
"""

FILE_ROWS_CTES = rf"""{FEED_FILES_CTES},
file_lines AS (
    SELECT path, batch_date, unnest(regexp_split_to_array(decode(content), '\r?\n')[2:]) AS line
    FROM feed_files WHERE feed = 'transactions'
),
file_fields AS (
    SELECT path, batch_date,
           [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS f
    FROM file_lines WHERE line <> ''
),
file_rows AS (
    SELECT f[1] AS trans_id,
           CASE WHEN regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
                THEN try_strptime(f[2][:19], '%Y-%m-%d %H:%M:%S') END AS trans_date,
           f[4] AS card_num, f[5] AS oper_type,
           CASE WHEN regexp_full_match(f[3], '-?\d+([.,]\d+)?')
                THEN try_cast(replace(f[3], ',', '.') AS DECIMAL(10, 2)) END AS amt,
           f[6] AS oper_result, f[7] AS terminal, batch_date, path, f
    FROM file_fields
)"""

LOAD_TRANSACTIONS = f"WITH {FILE_ROWS_CTES} SELECT * EXCLUDE (path, f) FROM file_rows"

TERMINAL_SNAPSHOTS_CTES = f"""{LISTINGS_CTES},
lists AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS list_no,
           lead(batch_date) OVER (ORDER BY batch_date) AS next_list
    FROM (SELECT DISTINCT batch_date FROM terminal_snapshots)
)"""

TERMINAL_HISTORY_MERGE = f"""
WITH {TERMINAL_SNAPSHOTS_CTES},
runs AS (
    SELECT *, list_no - row_number() OVER (
        PARTITION BY terminal_id, terminal_type, terminal_city, terminal_address ORDER BY list_no) AS run
    FROM listings JOIN lists USING (batch_date)
)
SELECT terminal_id, (row_number() OVER (PARTITION BY terminal_id ORDER BY min(batch_date)))::INT AS version_no,
       terminal_type, terminal_city, terminal_address, min(batch_date) AS valid_from,
       max(coalesce(next_list - 1, DATE '2999-12-31')) AS valid_to, bool_or(next_list IS NULL) AS is_current
FROM runs
GROUP BY terminal_id, terminal_type, terminal_city, terminal_address, run
"""

TERMINAL_CHANGES = f"""
WITH {TERMINAL_SNAPSHOTS_CTES},
earlier AS (SELECT * REPLACE (next_list AS batch_date) FROM listings JOIN lists USING (batch_date)),
later AS (FROM listings JOIN lists USING (batch_date) WHERE list_no > 1)
SELECT batch_date, terminal_id,
       CASE WHEN o.row_no IS NULL THEN 'added'
            WHEN n.row_no IS NULL THEN 'removed'
            WHEN o.terminal_city IS DISTINCT FROM n.terminal_city THEN 'moved'
            WHEN o.terminal_type IS DISTINCT FROM n.terminal_type
              OR o.terminal_address IS DISTINCT FROM n.terminal_address THEN 'altered' END AS change_type,
       o.terminal_type AS old_type, o.terminal_city AS old_city, o.terminal_address AS old_address,
       n.terminal_type AS new_type, n.terminal_city AS new_city, n.terminal_address AS new_address
FROM earlier o FULL JOIN later n USING (batch_date, terminal_id)
WHERE batch_date IS NOT NULL AND change_type IS NOT NULL
"""

BLACKLIST_REGISTER_MERGE = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY batch_date) AS list_no FROM passport_blacklist),
runs AS (
    SELECT *, list_no - dense_rank() OVER (PARTITION BY passport_num ORDER BY batch_date) AS run FROM numbered
)
SELECT passport_num, min(entry_dt) AS entry_dt, min(batch_date) AS first_listed,
       max(batch_date) AS last_listed, count(DISTINCT batch_date) AS lists, count(DISTINCT run) AS spells,
       max(batch_date) = (SELECT max(batch_date) FROM passport_blacklist) AS is_active
FROM runs
WHERE passport_num IS NOT NULL
GROUP BY passport_num
"""

TRANSACTION_COLUMNS = "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, batch_date, row_no"
PARTITION_BY_TRANSACTION = (
    "PARTITION BY trans_id, if(trans_id IS NULL, (batch_date, row_no), NULL)"
)

TRANSACTIONS_MERGE = f"""
SELECT {TRANSACTION_COLUMNS}, count(*) OVER w AS deliveries, min(batch_date) OVER w AS first_batch,
       count(DISTINCT (trans_date, amt, card_num, oper_type, oper_result, terminal)) OVER w > 1 AS corrected
FROM card_transactions
WINDOW w AS ({PARTITION_BY_TRANSACTION})
QUALIFY row_number() OVER (w ORDER BY batch_date DESC, row_no DESC) = 1
"""

TRANSACTIONS_ENRICHED = f"""
WITH {HOLDERS_CTES}, {LISTINGS_CTES}
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, t.batch_date, t.row_no,
       client_id, account_num, fio, terminal_type, terminal_city,
       EXISTS (FROM passport_blacklist b
               WHERE b.batch_date = t.batch_date AND b.passport_num = h.passport_num) AS passport_listed,
       coalesce(trans_date > passport_valid_to, false) AS passport_expired,
       coalesce(trans_date > valid_to, false) AS account_expired
FROM card_transactions t
LEFT JOIN (FROM holders QUALIFY row_number() OVER (PARTITION BY card_num ORDER BY client_id, account_num) = 1) h
     USING (card_num)
LEFT JOIN listings l ON l.batch_date = t.batch_date AND l.terminal_id = t.terminal
"""

TRANSACTIONS_TERMINAL_ASOF = f"""
WITH {LISTINGS_CTES}
SELECT t.batch_date, t.row_no, trans_id, trans_date, terminal, past.batch_date AS listed_on,
       past.terminal_city AS city_then, past.terminal_address AS address_then,
       own.terminal_city AS city_in_batch
FROM card_transactions t
ASOF LEFT JOIN listings past ON past.terminal_id = t.terminal AND past.batch_date <= t.trans_date::DATE
LEFT JOIN listings own ON own.terminal_id = t.terminal AND own.batch_date = t.batch_date
"""
