-- The security ids of every quoted contract.
-- uses: complete_quotes
WITH contracts AS (
    SELECT underlying, expiry, strike, side, count(*) AS quotes,
           underlying || ' ' || upper(strftime(expiry, '%d %b')) || ' ' || trunc(strike)::BIGINT
           || if(side = 'pe', ' PUT', ' CALL') AS symbol
    FROM complete_quotes
    GROUP BY ALL
)
SELECT underlying, expiry, strike, side, symbol,
       first(i.security_id ORDER BY recorded_at DESC NULLS LAST, i.security_id) AS security_id,
       count(DISTINCT i.security_id) AS candidates, quotes
FROM contracts
LEFT JOIN (FROM instruments WHERE security_id IS NOT NULL) i ON upper(rtrim(display_name, ' ')) = upper(symbol)
GROUP BY underlying, expiry, strike, side, symbol, quotes
