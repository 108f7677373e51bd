-- The polls that survive each gate, per account and day.
-- uses: poll_gates, order_decisions
SELECT account_id, polled_at::DATE AS trade_date, count(*) AS polls,
       count(*) FILTER (in_time) AS before_cutoff,
       count(*) FILTER (in_time AND any_fresh) AS with_fresh,
       count(g.signal_id) FILTER (in_time) AS with_in_band,
       count(g.security_id) FILTER (in_time) AS mapped,
       count(g.security_id) FILTER (in_time AND prior_trades <= 15) AS under_cap,
       count(*) FILTER (decision = 'ORDER') AS ordered
FROM poll_gates g JOIN order_decisions USING (poll_id)
GROUP BY 1, 2
