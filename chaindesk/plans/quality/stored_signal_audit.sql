-- The first finding on every stored signal.
SELECT signal_id, s.quote_id,
       CASE WHEN q.quote_id IS NULL THEN 'NO_QUOTE'
            WHEN signal_id > min(signal_id) OVER (PARTITION BY s.quote_id) THEN 'DUPLICATE'
            WHEN s.underlying IS DISTINCT FROM q.underlying OR s.expiry IS DISTINCT FROM q.expiry
              OR s.strike IS DISTINCT FROM q.strike OR lower(s.side) IS DISTINCT FROM lower(q.side)
              OR s.created_at IS DISTINCT FROM q.created_at THEN 'KEY_MISMATCH'
            WHEN s.last_price IS DISTINCT FROM round(q.last_price, 6) THEN 'PRICE_MISMATCH'
            ELSE 'OK' END AS finding,
       q.last_price AS quote_price
FROM stored_signals s LEFT JOIN option_quotes q ON q.quote_id = s.quote_id
