-- The realized and the implied volatility of each underlying and day.
-- uses: complete_quotes
WITH kept AS (
    SELECT *, created_at::DATE AS trade_date
    FROM complete_quotes
    WHERE spot > 0 AND isodow(created_at) <= 5 AND created_at::TIME BETWEEN TIME '09:15:00' AND TIME '15:30:00'
), minutes AS (
    SELECT underlying, trade_date, date_trunc('minute', created_at) AS minute_start,
           last(spot ORDER BY created_at, quote_id)::DOUBLE AS price
    FROM kept
    GROUP BY ALL
), realized AS (
    SELECT underlying, trade_date, count(*) AS return_count,
           100 * sqrt(252 * 375 * avg(ln(m.price / p.price) ** 2)) AS realized_vol
    FROM minutes m JOIN minutes p USING (underlying, trade_date)
    WHERE p.minute_start = m.minute_start - INTERVAL 1 MINUTE
    GROUP BY ALL
), implied AS (
    SELECT underlying, trade_date, avg(iv) AS implied_vol
    FROM kept
    WHERE iv > 0 AND abs(strike - spot) <= 50
    GROUP BY ALL
)
SELECT *, realized_vol / implied_vol AS vol_ratio FROM realized LEFT JOIN implied USING (underlying, trade_date)
