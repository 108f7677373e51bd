-- The journal events of every answered send.
SELECT send_id, kind, account_id, signal_id, if(kind = 'response', response_payload, request_payload) AS payload,
       sent_at AS recorded_at
FROM order_sends, (VALUES ('request'), ('response'), ('trade')) kinds(kind)
WHERE http_status IS NOT NULL AND (kind != 'trade' OR http_status BETWEEN 200 AND 299)
