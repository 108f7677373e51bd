-- The rules that each quote meets at its own tick.
-- uses: consecutive_quotes AS quote_pairs, judged_pairs
SELECT quote_id, buildup, burst, breakout, continuation, reversal
FROM judged_pairs
WHERE buildup OR burst OR breakout OR continuation OR reversal
