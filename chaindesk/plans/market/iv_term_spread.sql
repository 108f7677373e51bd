-- Each straddle beside the latest one of the next expiry from the last minute.
-- uses: atm_straddle
SELECT underlying, n.expiry, n.tick_at, n.atm_iv AS near_iv, f.expiry AS far_expiry, f.tick_at AS far_tick_at,
       f.atm_iv AS far_iv, f.atm_iv / n.atm_iv AS iv_ratio
FROM atm_straddle n JOIN atm_straddle f USING (underlying)
WHERE f.expiry > n.expiry AND f.tick_at BETWEEN n.tick_at - INTERVAL 60 SECOND AND n.tick_at
QUALIFY row_number() OVER (PARTITION BY underlying, n.expiry, n.tick_at ORDER BY f.expiry, f.tick_at DESC) = 1
