-- The momentum signals of every setting.
-- uses: threshold_grid, quote_pairs, judged_pairs
WITH unblocked AS (
    SELECT q.*, g.*
    FROM quote_pairs q JOIN judged_pairs j USING (quote_id, tick_at), threshold_grid g
    WHERE j.burst OR (
        (q.last_price - prev_last_price) * sign(prev_last_price) * 100 > min_price_pct * abs(prev_last_price)
        AND (oi - prev_oi) * sign(prev_oi) * 100 > min_oi_pct * abs(prev_oi)
        AND volume >= min_volume AND if(q.side = 'ce', delta, abs(delta)) > 0.25
    )
    QUALIFY count(*) OVER (
        PARTITION BY min_price_pct, min_oi_pct, min_volume, q.underlying, q.expiry, q.strike, q.created_at, tick_at
    ) = 1
), fired AS (
    SELECT DISTINCT min_price_pct, min_oi_pct, min_volume, quote_id, underlying, expiry, strike, side, created_at,
           round(last_price, 6) AS last_price
    FROM unblocked
)
SELECT row_number() OVER (ORDER BY quote_id, min_price_pct, min_oi_pct, min_volume) AS signal_id, * FROM fired
