-- One row per position of every readable list.
-- uses: position_arrays
SELECT observation_id, position_no, account_id, observed_at,
       e ->> '$.clientId' AS client_id, e ->> '$.tradingSymbol' AS trading_symbol,
       e ->> '$.securityId' AS security_id, e ->> '$.positionType' AS position_type
FROM (
    SELECT observation_id, account_id, observed_at, unnest(elements) AS e,
           generate_subscripts(elements, 1)::INT AS position_no
    FROM position_arrays
    WHERE succeeded
)
