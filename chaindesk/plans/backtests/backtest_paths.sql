-- The quotes from each signal's entry to its first exit, under both path presets.
-- uses: forward_quotes
SELECT preset, signal_id, quote_id, created_at, last_price, entry, status,
       (row_number() OVER (PARTITION BY preset, signal_id ORDER BY created_at DESC, quote_id DESC))::INT AS recency
FROM (
    SELECT *, round(signal_price)::DECIMAL(18, 2) AS entry,
           CASE WHEN last_price - entry <= -stop THEN 'STOPLOSS'
                WHEN last_price - entry >= target THEN 'TARGET'
                ELSE 'ACTIVE' END AS status
    FROM forward_quotes, (VALUES ('wide', 1, 50), ('tight', 2, 2)) presets(preset, stop, target)
    QUALIFY created_at <= min(created_at) FILTER (status != 'ACTIVE') OVER (PARTITION BY preset, signal_id)
)
