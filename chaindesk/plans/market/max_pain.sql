-- The strike with the smallest payout at every tick.
-- uses: tick_quotes
WITH held AS (
    FROM tick_quotes WHERE oi > 0
), payouts AS (
    SELECT underlying, expiry, tick_at, settled,
           sum(oi * greatest(if(side = 'ce', settled - strike, strike - settled), 0))::DECIMAL(38, 2) AS payout
    FROM held
    JOIN (SELECT DISTINCT underlying, expiry, tick_at, strike AS settled FROM held) USING (underlying, expiry, tick_at)
    GROUP BY ALL
)
SELECT underlying, expiry, tick_at, first(settled ORDER BY payout, settled) AS pain_strike, min(payout) AS payout,
       count(*) AS strikes
FROM payouts
GROUP BY 1, 2, 3
