-- Every trade against the cap, the cutoff and earlier trades of its signal.
SELECT entry_id, account_id, recorded_at,
       (row_number() OVER (PARTITION BY account_id, recorded_at::DATE ORDER BY recorded_at, entry_id))::INT AS trade_no,
       trade_no > 16 AS over_cap,
       recorded_at::TIME >= TIME '14:30:00' AS past_cutoff,
       CASE WHEN signal_id IS NOT NULL AND row_number() OVER same_signal > 1
            THEN first_value(entry_id) OVER same_signal END AS repeat_of
FROM journal_entries
WHERE route_key = 3 AND account_id IS NOT NULL AND recorded_at IS NOT NULL
WINDOW same_signal AS (PARTITION BY account_id, signal_id ORDER BY recorded_at, entry_id)
