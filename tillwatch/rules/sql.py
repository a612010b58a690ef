"""Reference implementations of the rules in DuckDB SQL, used by the tests to validate the Spark jobs.

Names ending in ``_CTES`` are common table expressions reused by other queries.
"""

HOLDERS_CTES = """
holders AS (
    SELECT client_id, last_name || ' ' || first_name || ' ' || patronymic AS fio, phone, passport_num,
           passport_valid_to, a.account_num, valid_to, a.create_dt AS acc_create_dt,
           a.update_dt AS acc_update_dt, rtrim(k.card_num, ' ') AS card_num,
           k.create_dt AS card_create_dt, k.update_dt AS card_update_dt
    FROM bank_cards k
    JOIN bank_accounts a USING (account_num)
    JOIN bank_clients c ON c.client_id = a.client
)"""

LISTINGS_CTES = """
listings AS (
    SELECT * FROM terminal_snapshots
    WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_date, terminal_id ORDER BY row_no DESC) = 1
),
placed AS (
    SELECT t.*, l.terminal_city
    FROM card_transactions t JOIN listings l ON l.batch_date = t.batch_date AND l.terminal_id = t.terminal
)"""

CURRENT_BLACKLIST_CTES = """
current_blacklist AS (
    SELECT passport_num FROM passport_blacklist
    WHERE passport_num IS NOT NULL AND batch_date = (SELECT max(batch_date) FROM passport_blacklist)
)"""

REPORT_COLUMNS = """
    trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
    TIMESTAMP '2024-01-04 12:30:00' AS report_dt, trans_id, batch_date"""


def hit_ctes(
    transactions: str = "card_transactions", sequence: str = "batch_date, card_num"
) -> str:
    """Build the ``hits`` CTE and its dependencies over ``transactions``, partitioning windows by ``sequence``."""
    return f"""{HOLDERS_CTES},
visits AS (
    SELECT t.*, s.terminal_city
    FROM {transactions} t
    JOIN terminal_snapshots s ON s.batch_date = t.batch_date AND s.terminal_id = t.terminal
),
moves AS (
    SELECT *, row_number() OVER route AS step_no, lag(terminal_city) OVER route AS prev_city,
           lag(trans_date) OVER route AS prev_date
    FROM visits
    WHERE card_num IS NOT NULL
    WINDOW route AS (PARTITION BY {sequence} ORDER BY trans_date NULLS FIRST, trans_id NULLS FIRST,
                     terminal_city NULLS FIRST, batch_date, row_no)
),
attempts AS (
    SELECT *, list_reverse(list(oper_result) OVER earlier) AS results,
           list_reverse(list(trans_date) OVER earlier) AS times,
           list_reverse(list(amt) OVER earlier) AS amounts
    FROM {transactions}
    WHERE card_num IS NOT NULL
    WINDOW earlier AS (PARTITION BY {sequence} ORDER BY trans_date NULLS FIRST, trans_id NULLS FIRST,
                       oper_result NULLS FIRST, batch_date, row_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
owned AS (SELECT * FROM {transactions} JOIN holders USING (card_num)),
hits AS (
    SELECT *, 'passport_invalid' AS event_type FROM owned o
    WHERE trans_date > passport_valid_to
       OR EXISTS (FROM passport_blacklist b
                  WHERE b.batch_date = o.batch_date AND b.passport_num = o.passport_num)
    UNION ALL BY NAME
    SELECT *, 'account_expired' AS event_type FROM owned WHERE trans_date > valid_to
    UNION ALL BY NAME
    SELECT *, 'city_hop' AS event_type FROM moves JOIN holders USING (card_num)
    WHERE terminal_city <> prev_city AND epoch(trans_date - prev_date) < 3600
    UNION ALL BY NAME
    SELECT *, 'amount_guessing' AS event_type FROM attempts JOIN holders USING (card_num)
    WHERE oper_result = 'SUCCESS' AND results[1:3] = ['REJECT', 'REJECT', 'REJECT']
      AND epoch(trans_date - times[3]) < 1200
)"""


HITS_CTES = hit_ctes()

CARDHOLDERS = f"WITH {HOLDERS_CTES} SELECT * FROM holders"

FRAUD_REPORT = f"WITH {HITS_CTES} SELECT {REPORT_COLUMNS} FROM hits"
FRAUD_PASSPORT = f"{FRAUD_REPORT} WHERE event_type = 'passport_invalid'"
FRAUD_ACCOUNT = f"{FRAUD_REPORT} WHERE event_type = 'account_expired'"
FRAUD_CITY_HOP = f"{FRAUD_REPORT} WHERE event_type = 'city_hop'"
FRAUD_AMOUNT_GUESSING = f"{FRAUD_REPORT} WHERE event_type = 'amount_guessing'"

CROSS_BATCH_REPORT = (
    f"WITH {hit_ctes(sequence='card_num')} SELECT {REPORT_COLUMNS} FROM hits"
)
FRAUD_CITY_HOP_CROSS_BATCH = f"{CROSS_BATCH_REPORT} WHERE event_type = 'city_hop'"
FRAUD_AMOUNT_GUESSING_CROSS_BATCH = (
    f"{CROSS_BATCH_REPORT} WHERE event_type = 'amount_guessing'"
)

FRAUD_AMOUNT_GUESSING_FALLING = f"""
WITH {HITS_CTES}
SELECT {REPORT_COLUMNS}, amounts[3] AS first_amt, amt AS final_amt
FROM hits
WHERE event_type = 'amount_guessing'
  AND amounts[3] > amounts[2] AND amounts[2] > amounts[1] AND amounts[1] > amt
"""

FRAUD_PASSPORT_FROM_ENTRY = f"""
{FRAUD_PASSPORT}
AND (trans_date > passport_valid_to
     OR EXISTS (FROM passport_blacklist b
                WHERE b.batch_date = hits.batch_date AND b.passport_num = hits.passport_num
                  AND (b.entry_dt IS NULL OR b.entry_dt <= hits.trans_date::DATE)))
"""

FRAUD_CITY_HOP_BY_CLIENT = f"""
WITH {HOLDERS_CTES}, {LISTINGS_CTES}
SELECT client_id, batch_date, row_no, trans_id, trans_date, card_num, terminal_city AS city,
       lag(card_num) OVER w AS prev_card_num, lag(terminal_city) OVER w AS prev_city,
       date_diff('second', lag(trans_date) OVER w, trans_date) AS gap_seconds
FROM placed JOIN (SELECT DISTINCT card_num, client_id FROM holders) USING (card_num)
WINDOW w AS (PARTITION BY batch_date, client_id ORDER BY trans_date NULLS FIRST, trans_id NULLS FIRST, row_no)
QUALIFY card_num <> prev_card_num AND city <> prev_city AND gap_seconds < 3600
"""

CITIES_WITHIN_HOUR = f"""
WITH {LISTINGS_CTES},
usable AS (FROM placed WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND terminal_city IS NOT NULL)
SELECT m.card_num, m.trans_date, count(DISTINCT u.terminal_city) AS city_count, count(*) AS transactions
FROM (SELECT DISTINCT card_num, trans_date FROM usable) m
JOIN usable u ON u.card_num = m.card_num AND u.trans_date <= m.trans_date
             AND u.trans_date > m.trans_date - INTERVAL 1 HOUR
GROUP BY ALL
HAVING city_count > 1
"""

REJECT_STREAKS = """
WITH numbered AS (
    SELECT *, row_number() OVER w AS place, lead(oper_result) OVER w AS next_result,
           lead(trans_date) OVER w AS next_date
    FROM card_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id NULLS FIRST, batch_date, row_no)
),
rejects AS (
    SELECT *, place - row_number() OVER (PARTITION BY card_num ORDER BY place) AS streak
    FROM numbered WHERE oper_result = 'REJECT'
)
SELECT first(batch_date ORDER BY place) AS batch_date, first(row_no ORDER BY place) AS row_no, card_num,
       count(*) AS rejects, min(trans_date) AS first_date, max(trans_date) AS last_date,
       first(amt ORDER BY place) AS first_amt, last(amt ORDER BY place) AS last_amt,
       last(next_result ORDER BY place) AS next_result, last(next_date ORDER BY place) AS next_date
FROM rejects
GROUP BY card_num, streak
HAVING count(*) >= 3
"""

CARD_VELOCITY = """
SELECT batch_date, row_no, card_num, trans_date,
       count(*) OVER (w RANGE BETWEEN 3599999999 PRECEDING AND 1 PRECEDING) AS count_1h,
       count(*) OVER (w RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING) AS count_24h,
       count(*) FILTER (oper_result = 'REJECT')
           OVER (w RANGE BETWEEN 1199999999 PRECEDING AND 1 PRECEDING) AS rejects_20m,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS')
           OVER (w RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING), 0)::DECIMAL(20, 2) AS spent_24h,
       date_diff('second', max(trans_date) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 trans_date) AS seconds_since_last
FROM card_transactions
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW w AS (PARTITION BY card_num ORDER BY epoch_us(trans_date))
"""

CITY_COUNTS_CTES = f"""{HITS_CTES},
city_counts AS (
    SELECT batch_date, card_num, count(DISTINCT terminal_city) AS city_count
    FROM visits WHERE card_num IS NOT NULL GROUP BY ALL
)"""

MULTI_CITY_CARDS = f"""
WITH {CITY_COUNTS_CTES}
SELECT batch_date, card_num, fio, passport_num AS passport, phone, city_count
FROM city_counts JOIN holders USING (card_num)
WHERE city_count > 1
"""

MULTI_CITY_TRAIL = f"""
WITH {CITY_COUNTS_CTES}
SELECT batch_date, card_num, step_no, trans_id, trans_date, terminal_city AS city, prev_city, prev_date
FROM moves JOIN city_counts USING (batch_date, card_num)
WHERE city_count > 1 AND card_num IN (SELECT card_num FROM holders)
"""

CARD_RESULT_HISTORY = f"""
WITH {HITS_CTES}
SELECT batch_date, row_no, card_num, trans_id, trans_date, oper_type, oper_result, results[1] AS result_1,
       results[2] AS result_2, results[3] AS result_3, times[3] AS date_3
FROM attempts
WHERE card_num IN (SELECT card_num FROM holders)
"""

RULE_THRESHOLD_BACKTEST = f"""
WITH {HITS_CTES}
SELECT 'city_hop' AS event_type, span_seconds, 0 AS rejects, count(card_num) AS hits,
       count(DISTINCT card_num) AS cards
FROM (SELECT unnest([900, 1800, 3600, 7200, 14400]) AS span_seconds)
LEFT JOIN (FROM moves JOIN holders USING (card_num) WHERE terminal_city <> prev_city)
       ON epoch(trans_date - prev_date) < span_seconds
GROUP BY ALL
UNION ALL
SELECT 'amount_guessing', span_seconds, rejects, count(card_num), count(DISTINCT card_num)
FROM (SELECT span_seconds, unnest([2, 3, 4, 5]) AS rejects
      FROM (SELECT unnest([300, 600, 1200, 2400, 3600]) AS span_seconds))
LEFT JOIN (FROM attempts JOIN holders USING (card_num)
           WHERE oper_result = 'SUCCESS' AND results[1] = 'REJECT')
       ON results[1:rejects] = repeat(['REJECT'], rejects)
      AND epoch(trans_date - times[rejects]) < span_seconds
GROUP BY ALL
"""

LABELS_CTES = """
verdict_labels AS (
    SELECT trans_id, is_fraud FROM fraud_verdicts
    WHERE is_fraud IS NOT NULL AND trans_id IN (SELECT trans_id FROM card_transactions)
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY decided_at DESC NULLS LAST, verdict_id DESC) = 1
)"""

RULE_PRECISION_RECALL = f"""
WITH {HITS_CTES}, {LABELS_CTES},
names AS (
    SELECT unnest(['passport_invalid', 'account_expired', 'city_hop', 'amount_guessing', 'any']) AS event_type
),
cases AS (
    SELECT n.event_type, l.is_fraud,
           EXISTS (FROM hits h
                   WHERE h.trans_id = l.trans_id AND n.event_type IN (h.event_type, 'any')) AS flagged
    FROM names n LEFT JOIN verdict_labels l ON true
)
SELECT event_type,
       count(*) FILTER (flagged AND is_fraud) AS true_pos,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_pos,
       count(*) FILTER (NOT flagged AND is_fraud) AS false_neg,
       count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM cases
GROUP BY event_type
"""
