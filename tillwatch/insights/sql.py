"""Reference DuckDB SQL for the fraud analytics views, used by the tests to verify the Spark jobs."""

from tillwatch.rules.sql import (
    CURRENT_BLACKLIST_CTES,
    HITS_CTES,
    HOLDERS_CTES,
    LABELS_CTES,
    LISTINGS_CTES,
)
from tillwatch.warehouse.sql import PARTITION_BY_TRANSACTION

SUSPECTS_CTES = f"""{HITS_CTES},
suspects AS (FROM hits WHERE event_type IN ('city_hop', 'amount_guessing'))"""

# Total amount of a group's successful transactions, deduplicated so that each row counts once.
_DISTINCT_SUCCESS_AMT_SQL = """
coalesce(list_sum([x[3] FOR x IN list(DISTINCT (batch_date, row_no, amt)) FILTER (oper_result = 'SUCCESS')]),
         0)::DECIMAL(20, 2) AS success_amt"""

FRAUD_SUMMARY = f"""
WITH {HITS_CTES}
SELECT ['batch_rule', 'batch', 'rule', 'total'][grouping(batch_date, event_type) + 1] AS grain,
       batch_date, event_type, count(*) AS hits, count(DISTINCT (batch_date, row_no)) AS transactions,
       count(DISTINCT client_id) AS client_count, {_DISTINCT_SUCCESS_AMT_SQL}
FROM hits
GROUP BY CUBE (batch_date, event_type)
"""

RULE_OVERLAP = f"""
WITH {HITS_CTES},
broken AS (SELECT batch_date, row_no, list(event_type) AS rules FROM hits GROUP BY ALL)
SELECT coalesce('passport_invalid' IN rules, false) AS passport_invalid,
       coalesce('account_expired' IN rules, false) AS account_expired,
       coalesce('city_hop' IN rules, false) AS city_hop,
       coalesce('amount_guessing' IN rules, false) AS amount_guessing,
       count(*) AS transactions, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amt_total
FROM card_transactions LEFT JOIN broken USING (batch_date, row_no)
GROUP BY ALL
"""

CLIENT_FRAUD_PROFILE = f"""
WITH {HITS_CTES}
SELECT client_id, fio, passport_num AS passport, phone,
       count(*) FILTER (event_type = 'passport_invalid') AS passport_hits,
       count(*) FILTER (event_type = 'account_expired') AS account_hits,
       count(*) FILTER (event_type = 'city_hop') AS city_hop_hits,
       count(*) FILTER (event_type = 'amount_guessing') AS guessing_hits,
       count(DISTINCT card_num) AS cards, min(trans_date) AS first_event, max(trans_date) AS last_event,
       first(event_type ORDER BY trans_date DESC, event_type) FILTER (trans_date IS NOT NULL)
           AS last_event_type
FROM hits
GROUP BY ALL
"""

FRAUD_INCIDENTS = f"""
WITH {HITS_CTES},
paused AS (
    SELECT *, epoch(trans_date - lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date)) AS pause
    FROM hits WHERE trans_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 3600) OVER (PARTITION BY client_id ORDER BY trans_date) AS incident
    FROM paused
)
SELECT client_id, min(trans_date) AS started_at, max(trans_date) AS ended_at, count(*) AS hits,
       count(DISTINCT card_num) AS cards, string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS rules,
       {_DISTINCT_SUCCESS_AMT_SQL}
FROM numbered
GROUP BY client_id, incident
"""

TERMINAL_FRAUD_RANKING = f"""
WITH {SUSPECTS_CTES}, {LISTINGS_CTES},
counted AS (
    SELECT terminal_city, terminal AS terminal_id, count(*) AS transactions,
           count(suspect_card) AS suspect_rows, count(DISTINCT suspect_card) AS suspect_cards
    FROM placed
    LEFT JOIN (SELECT DISTINCT batch_date, row_no, card_num AS suspect_card FROM suspects)
         USING (batch_date, row_no)
    GROUP BY ALL
)
SELECT terminal_city,
       (row_number() OVER (PARTITION BY terminal_city
                           ORDER BY suspect_cards DESC, suspect_rows DESC, terminal_id))::INT AS place,
       terminal_id, transactions, suspect_rows, suspect_cards
FROM counted
WHERE terminal_city IS NOT NULL AND suspect_rows > 0
QUALIFY place <= 10
"""

CITY_HOP_ROUTES = f"""
WITH {HITS_CTES}
SELECT prev_city AS from_city, terminal_city AS to_city, count(*) AS hops, count(DISTINCT card_num) AS cards,
       min(gap) AS min_gap_seconds, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_seconds
FROM (SELECT *, date_diff('second', prev_date, trans_date) AS gap FROM hits WHERE event_type = 'city_hop')
GROUP BY from_city, to_city
"""

COMPROMISE_POINTS = f"""
WITH {SUSPECTS_CTES},
onsets AS (SELECT card_num, min(trans_date)::DATE AS onset FROM suspects GROUP BY card_num)
SELECT terminal, count(DISTINCT card_num) AS cards,
       count(DISTINCT card_num) FILTER (onset - trans_date::DATE BETWEEN 1 AND 7) AS victim_cards,
       victim_cards / cards AS victim_share
FROM card_transactions LEFT JOIN onsets USING (card_num)
WHERE card_num IS NOT NULL AND terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY terminal
HAVING victim_cards >= 2
"""

CARD_STOP_LIST = f"""
WITH {HOLDERS_CTES}, {CURRENT_BLACKLIST_CTES}
FROM (
    SELECT card_num, account_num, client_id, fio, phone,
           coalesce(passport_num IN (FROM current_blacklist), false) AS passport_listed,
           coalesce(passport_valid_to <= DATE '2024-01-04', false) AS passport_expired,
           coalesce(valid_to <= DATE '2024-01-04', false) AS account_expired
    FROM holders
)
WHERE passport_listed OR passport_expired OR account_expired
"""

EXPIRY_WATCHLIST = f"""
WITH {HOLDERS_CTES},
endings AS (
    SELECT account_num, 'passport' AS reason, client_id, fio, phone, passport_valid_to AS expires_on, card_num
    FROM holders
    UNION
    SELECT account_num, 'contract', client_id, fio, phone, valid_to, card_num FROM holders
)
SELECT account_num, reason, client_id, fio, phone, expires_on,
       (expires_on - DATE '2024-01-04')::INT AS days_left, count(*) AS transactions,
       max(trans_date) AS last_used
FROM endings JOIN card_transactions USING (card_num)
WHERE days_left BETWEEN 1 AND 30
GROUP BY ALL
"""

BLACKLIST_LOOKBACK = f"""
WITH {HOLDERS_CTES},
entries AS (
    SELECT passport_num, min(entry_dt) AS entry_dt, min(batch_date) AS first_listed
    FROM passport_blacklist GROUP BY passport_num
)
SELECT passport_num, card_num, entry_dt, first_listed, count(*) AS transactions,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(20, 2) AS success_amt,
       min(trans_date) AS first_event, max(trans_date) AS last_event
FROM entries
JOIN (SELECT DISTINCT passport_num, card_num FROM holders) USING (passport_num)
JOIN card_transactions USING (card_num)
WHERE trans_date::DATE >= entry_dt AND batch_date < first_listed
GROUP BY ALL
"""

CARD_BLOCK_BACKTEST = f"""
WITH {HITS_CTES}, {LABELS_CTES},
policies AS (
    SELECT event_type, unnest(['instant', 'daily']) AS timing
    FROM unnest(['passport_invalid', 'account_expired', 'city_hop', 'amount_guessing', 'any']) r(event_type)
),
blocks AS (
    SELECT p.event_type, timing, card_num,
           min(if(timing = 'instant', trans_date, batch_date + INTERVAL '36 hours 30 minutes')) AS blocked_at
    FROM policies p LEFT JOIN hits h ON p.event_type IN (h.event_type, 'any') AND trans_date IS NOT NULL
    GROUP BY ALL
),
latest AS (
    FROM card_transactions
    QUALIFY row_number() OVER ({PARTITION_BY_TRANSACTION} ORDER BY batch_date DESC, row_no DESC) = 1
)
SELECT event_type, timing, count(DISTINCT b.card_num) AS blocked_cards,
       count(*) FILTER (is_fraud) AS fraud_rows, count(*) FILTER (NOT is_fraud) AS honest_rows,
       count(row_no) FILTER (is_fraud IS NULL) AS unknown_rows,
       coalesce(sum(amt) FILTER (is_fraud), 0)::DECIMAL(20, 2) AS fraud_amt,
       coalesce(sum(amt) FILTER (NOT is_fraud), 0)::DECIMAL(20, 2) AS honest_amt,
       coalesce(sum(amt) FILTER (is_fraud IS NULL), 0)::DECIMAL(20, 2) AS unknown_amt
FROM blocks b
LEFT JOIN latest t ON t.card_num = b.card_num AND oper_result = 'SUCCESS' AND trans_date > blocked_at
LEFT JOIN verdict_labels USING (trans_id)
GROUP BY ALL
"""

REVIEW_BACKLOG = f"""
WITH {HITS_CTES},
openings AS (SELECT trans_id, min(batch_date) + 1 AS opens FROM hits WHERE trans_id IS NOT NULL GROUP BY ALL),
cases AS (
    SELECT opens, (SELECT min(greatest(decided_at::DATE, opens)) FROM fraud_verdicts v
                   WHERE v.trans_id = o.trans_id AND is_fraud IS NOT NULL AND decided_at IS NOT NULL) AS closes
    FROM openings o
),
days AS (
    SELECT unnest(generate_series(min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE AS review_date
    FROM cases
)
SELECT review_date, count(*) FILTER (opens = review_date) AS opened_cases,
       count(*) FILTER (closes = review_date) AS closed_cases,
       count(*) FILTER (closes IS NULL OR closes > review_date) AS backlog,
       avg(closes - opens) FILTER (closes = review_date) AS mean_days_to_close
FROM days JOIN cases ON opens <= review_date
GROUP BY ALL
"""
