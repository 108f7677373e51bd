-- Each contract's last quote of the day against the previous close.
-- uses: complete_quotes
WITH closes AS (
    SELECT underlying, expiry, strike, side, created_at::DATE AS trade_date,
           (last_price - previous_close_price)::DECIMAL(19, 8) AS price_change, oi - previous_oi AS oi_change
    FROM complete_quotes
    QUALIFY row_number() OVER (
        PARTITION BY underlying, expiry, strike, side, trade_date ORDER BY created_at DESC, quote_id DESC
    ) = 1
)
SELECT *,
       CASE WHEN price_change IS NULL OR oi_change IS NULL THEN 'UNKNOWN'
            WHEN price_change > 0 AND oi_change > 0 THEN 'LONG_BUILDUP'
            WHEN price_change < 0 AND oi_change > 0 THEN 'SHORT_BUILDUP'
            WHEN price_change > 0 AND oi_change < 0 THEN 'SHORT_COVERING'
            WHEN price_change < 0 AND oi_change < 0 THEN 'LONG_UNWINDING'
            ELSE 'FLAT' END AS pattern,
       (row_number() OVER (
           PARTITION BY underlying, expiry, trade_date ORDER BY abs(oi_change) DESC NULLS LAST, strike, side
       ))::INT AS mover_rank
FROM closes
