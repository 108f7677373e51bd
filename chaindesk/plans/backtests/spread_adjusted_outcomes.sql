-- Each signal bought at the next offer and sold at the first bid five points from it.
-- uses: testable_signals, forward_quotes
WITH books AS (
    FROM forward_quotes WHERE top_bid_price > 0 AND top_bid_price <= top_ask_price AND created_at > signalled_at
), entries AS (
    FROM books
    WHERE created_at <= signalled_at + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY created_at, quote_id) = 1
), exits AS (
    SELECT signal_id, b.quote_id, b.top_bid_price - e.top_ask_price AS points
    FROM entries e JOIN books b USING (signal_id)
    WHERE b.created_at > e.created_at AND abs(points) >= 5
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY b.created_at, b.quote_id) = 1
)
SELECT signal_id, e.quote_id AS entry_quote_id, e.top_ask_price AS entry_price,
       (e.top_ask_price - s.last_price)::DECIMAL(19, 8) AS entry_cost, x.quote_id AS exit_quote_id,
       CASE WHEN e.quote_id IS NULL THEN 'NO_ENTRY' WHEN points IS NULL THEN 'OPEN' WHEN points < 0 THEN 'STOPLOSS'
            ELSE 'TARGET' END AS result,
       points::DECIMAL(19, 8) AS points
FROM testable_signals s LEFT JOIN entries e USING (signal_id) LEFT JOIN exits x USING (signal_id)
