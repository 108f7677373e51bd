-- The quotes that pass all screens.
-- uses: screen_quotes
SELECT * FROM option_quotes WHERE quote_id IN (SELECT quote_id FROM screen_quotes WHERE kept)
