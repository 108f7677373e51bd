-- The stronger side of each strike at its own tick, and the weaker at the first later tick at which it still qualifies.
-- uses: momentum_candidates
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY underlying, expiry, strike, created_at) > 1 AS contested
    FROM momentum_candidates
    WHERE tick_at = created_at
    QUALIFY row_number() OVER (
        PARTITION BY underlying, expiry, strike, created_at ORDER BY strength DESC NULLS LAST, side
    ) = 1
), losers AS (
    SELECT *, false AS contested
    FROM momentum_candidates ANTI JOIN winners USING (quote_id)
    WHERE tick_at > created_at
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY tick_at) = 1
)
SELECT quote_id, underlying, expiry, strike, side, created_at, tick_at AS emitted_at, score, contested
FROM (FROM winners UNION ALL FROM losers)
