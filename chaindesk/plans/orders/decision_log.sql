-- The log lines of each account and day.
-- uses: order_decisions
WITH polls AS (
    SELECT *, polled_at::DATE AS trade_date FROM order_decisions JOIN order_polls USING (poll_id)
    WHERE decision != 'INCOMPLETE'
), entries AS (
    SELECT account_id, trade_date, 0 AS section, min(polled_at) AS polled_at, 0 AS poll_id, 'DAY STARTED.' AS message
    FROM polls
    GROUP BY account_id, trade_date
    UNION ALL
    SELECT account_id, trade_date, 1, polled_at, poll_id,
           if(decision = 'NO_SIGNAL', 'No signal.', 'Active position exists. No new trade placed.')
    FROM polls
    WHERE decision IN ('NO_SIGNAL', 'POSITION_OPEN')
)
SELECT account_id, trade_date,
       (row_number() OVER (PARTITION BY account_id, trade_date ORDER BY section, polled_at, poll_id))::INT AS line_no,
       strftime(polled_at, '%d-%m-%Y %H:%M:%S') || ' | ' || message AS line
FROM entries
