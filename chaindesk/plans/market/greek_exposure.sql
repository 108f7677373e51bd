-- The greeks weighted by open interest, per underlying and minute.
-- uses: complete_quotes
WITH closes AS (
    SELECT *, date_trunc('minute', created_at) AS minute_start
    FROM complete_quotes
    QUALIFY row_number() OVER (
        PARTITION BY underlying, expiry, strike, side, minute_start ORDER BY created_at DESC, quote_id DESC
    ) = 1
)
SELECT underlying, minute_start, count(*) AS contracts,
       coalesce(sum(oi * delta), 0) AS delta_exposure, coalesce(sum(oi * theta), 0) AS theta_exposure,
       coalesce(sum(oi * vega), 0) AS vega_exposure, coalesce(sum(if(side = 'ce', oi, -oi) * gamma), 0) AS net_gamma
FROM closes
WHERE oi > 0
GROUP BY ALL
