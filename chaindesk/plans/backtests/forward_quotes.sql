-- Every signal with all quotes of its contract from its time to the end of its day.
-- uses: testable_signals, complete_quotes
SELECT s.signal_id, s.created_at AS signalled_at, s.last_price AS signal_price,
       q.quote_id, q.created_at, q.last_price, q.top_bid_price, q.top_ask_price
FROM testable_signals s JOIN complete_quotes q USING (underlying, expiry, strike, side)
WHERE q.created_at::DATE = s.created_at::DATE AND q.created_at >= s.created_at
