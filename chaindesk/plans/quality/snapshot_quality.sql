-- What became of the raw feed, per underlying and day.
-- uses: readable_snapshots, ingest_chain_quotes
WITH kept AS (
    SELECT snapshot_id, count(*) AS quotes, count(*) - count(strike) AS no_strike,
           count(*) - count(last_price) AS no_price
    FROM ingest_chain_quotes
    GROUP BY ALL
), members AS (
    SELECT snapshot_id, len(json_keys(document, '$.data.oc')) AS strikes FROM readable_snapshots
)
SELECT underlying, fetched_at::DATE AS trade_date, count(*) AS snapshots,
       count(*) - count(DISTINCT (expiry, fetched_at)) AS repeats, count(*) - count(strikes) AS rejected,
       coalesce(2 * sum(strikes), 0)::BIGINT AS legs, coalesce(sum(quotes), 0)::BIGINT AS kept_legs,
       coalesce(sum(no_strike), 0)::BIGINT AS null_strikes, coalesce(sum(no_price), 0)::BIGINT AS null_prices,
       max(strlen(payload)) AS max_payload_bytes
FROM chain_snapshots LEFT JOIN members USING (snapshot_id) LEFT JOIN kept USING (snapshot_id)
WHERE underlying IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY 1, 2
