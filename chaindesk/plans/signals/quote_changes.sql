-- Every quote's predecessor and percent changes.
-- uses: consecutive_quotes
SELECT quote_id, prev_quote_id, prev_last_price, prev_oi, prev_volume, prev_iv,
       if(prev_last_price != 0, (last_price - prev_last_price)::DOUBLE * 100 / prev_last_price, 0) AS price_pct,
       if(prev_oi != 0, (oi - prev_oi)::DOUBLE * 100 / prev_oi, 0) AS oi_pct,
       if(prev_volume != 0, (volume - prev_volume)::DOUBLE * 100 / prev_volume, 0) AS volume_pct,
       if(prev_iv != 0, (iv - prev_iv)::DOUBLE * 100 / prev_iv, 0) AS iv_pct
FROM consecutive_quotes
