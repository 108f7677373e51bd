-- The rules and scores of each pair of quotes. A percent change is kept as an exact fraction of integers, such as
-- p / p_base for the price, with a positive base.
-- uses: support_resistance
WITH fractions AS (
    SELECT *,
           if(prev_last_price != 0, ((last_price - prev_last_price)::DECIMAL(28, 8) * 100000000)::HUGEINT
                                    * 100 * sign(prev_last_price), 0) AS p,
           if(prev_last_price != 0, (abs(prev_last_price)::DECIMAL(28, 8) * 100000000)::HUGEINT, 1) AS p_base,
           if(prev_iv != 0, ((iv - prev_iv)::DECIMAL(28, 8) * 100000000)::HUGEINT * 100 * sign(prev_iv), 0) AS i,
           if(prev_iv != 0, (abs(prev_iv)::DECIMAL(28, 8) * 100000000)::HUGEINT, 1) AS i_base,
           if(prev_oi != 0, (oi::HUGEINT - prev_oi) * 100 * sign(prev_oi), 0) AS o,
           if(prev_oi != 0, abs(prev_oi::HUGEINT), 1) AS o_base,
           if(prev_volume != 0, (volume::HUGEINT - prev_volume) * 100 * sign(prev_volume), 0) AS v,
           if(prev_volume != 0, abs(prev_volume::HUGEINT), 1) AS v_base,
           if(side = 'ce', delta, abs(delta)) AS sensitivity,
           if(side = 'ce', strike >= resistance, strike <= support) AS at_level
    FROM quote_pairs JOIN support_resistance USING (underlying, expiry, tick_at)
), common AS (
    SELECT *, p * o_base * v_base AS p_part, o * p_base * v_base AS o_part, v * p_base * o_base AS v_part,
           p_base * o_base * v_base AS base
    FROM fractions
)
SELECT quote_id, underlying, expiry, strike, side, created_at, tick_at, support, resistance,
       coalesce(10 * p > 8 * p_base AND 2 * o > o_base AND volume >= 500 AND sensitivity > 0.25, false) AS buildup,
       coalesce(10 * p > 12 * p_base AND v > 5 * v_base, false) AS burst,
       coalesce(at_level AND p > 2 * p_base AND o > o_base AND volume >= 1000 AND sensitivity > 0.35
                AND p_part + o_part + v_part > 6 * base, false) AS breakout,
       coalesce(p > 3 * p_base AND 2 * o > 3 * o_base AND i > i_base AND volume >= 1500, false) AS continuation,
       coalesce(at_level AND p > p_base AND 2 * o > o_base, false) AS reversal,
       'BUY_' || upper(side) AS momentum_type,
       'BUY_' || upper(side) || if(p > 4 * p_base, '_STRONG', '') AS breakout_type,
       try_cast((2 * (5000 * abs(p_part) + 3000 * abs(o_part) + 2000 * abs(v_part)) + base) // (2 * base)
                * 0.0001 AS DECIMAL(8, 4)) AS momentum_score,
       try_cast((2 * (2000 * abs(p_part) + 4000 * abs(o_part) + 200 * abs(v_part)) + base) // (2 * base)
                * 0.0001 AS DECIMAL(8, 4)) AS breakout_score,
       (5 * abs(p_part) + 3 * abs(o_part) + 2 * abs(v_part)) / base AS strength,
       round(last_price, 6)::DECIMAL(18, 6) AS last_price,
       try_cast(sign(p) * ((20000 * abs(p) + p_base) // (2 * p_base)) * 0.0001 AS DECIMAL(9, 4)) AS price_pct,
       try_cast(sign(o) * ((20000 * abs(o) + o_base) // (2 * o_base)) * 0.0001 AS DECIMAL(9, 4)) AS oi_pct,
       try_cast(sign(v) * ((20000 * abs(v) + v_base) // (2 * v_base)) * 0.0001 AS DECIMAL(9, 4)) AS volume_pct,
       try_cast(trunc(strike - (spot - spot % 50 + 50)) AS INT) AS strike_offset
FROM common
