-- The optional screens on every quote.
SELECT quote_id,
       abs(trunc(strike) - trunc(spot))::BIGINT AS atm_distance,
       trunc(strike - (spot - spot % 50 + 50))::BIGINT AS strike_offset,
       coalesce(last_price > 1, false) AS priced,
       coalesce(volume > 1, false) AS traded,
       coalesce(atm_distance <= 50, false) AS near_money,
       coalesce(strike - (spot - spot % 50 + 50) BETWEEN -150 AND 150, false) AS in_range,
       priced AND traded AND near_money AND in_range AS kept
FROM option_quotes
