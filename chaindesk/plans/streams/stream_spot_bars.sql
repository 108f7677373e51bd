-- One-minute bars of each underlying's price.
SELECT underlying, date_trunc('minute', created_at) AS minute_start,
       first(spot ORDER BY created_at, quote_id) AS open_spot, max(spot) AS high_spot, min(spot) AS low_spot,
       last(spot ORDER BY created_at, quote_id) AS close_spot, count(*) AS quotes
FROM option_quotes
WHERE underlying IS NOT NULL AND created_at IS NOT NULL AND spot > 0
GROUP BY ALL
