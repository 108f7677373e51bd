-- Spreads and depth by distance from the spot.
-- uses: complete_quotes
SELECT underlying, side, trunc(strike - (spot - spot % 50 + 50))::BIGINT AS strike_offset, count(*) AS quotes,
       median((top_ask_price - top_bid_price)::DOUBLE) AS median_spread,
       avg(100 * (top_ask_price - top_bid_price)::DOUBLE / ((top_ask_price + top_bid_price) / 2)) AS mean_spread_pct,
       count(*) FILTER (top_ask_quantity >= 75) / count(*) AS deep_share
FROM complete_quotes
WHERE spot > 0 AND top_bid_price > 0 AND top_bid_price <= top_ask_price
GROUP BY ALL
