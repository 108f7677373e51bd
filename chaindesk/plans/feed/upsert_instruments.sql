-- The newest security id of each instrument name.
SELECT upper(rtrim(display_name, ' ')) AS name, security_id, recorded_at,
       min(recorded_at) OVER (PARTITION BY name) AS first_recorded_at
FROM instruments
WHERE display_name IS NOT NULL AND security_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY recorded_at DESC NULLS LAST, security_id) = 1
