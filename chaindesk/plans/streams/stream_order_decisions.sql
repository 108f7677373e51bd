-- The stream ends with the same decisions as the batch job.
-- uses: order_decisions
SELECT * FROM order_decisions
