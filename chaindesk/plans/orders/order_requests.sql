-- The document of every order.
-- uses: order_decisions
SELECT poll_id,
       '{"clientId":"' || account_id || '","correlationId":"' || signal_id || '","securityId":' || to_json(security_id)
       || ',"quantity":75,"targetPrice":' || target_price || ',"stopLossPrice":' || stop_price
       || ',"trailingJump":0.000000,"transactionType":"BUY","exchangeSegment":"NSE_FNO","productType":"INTRADAY"'
       || ',"orderType":"MARKET"}' AS payload,
       account_id::VARCHAR AS client_id, signal_id::VARCHAR AS correlation_id, security_id, quantity, target_price,
       stop_price AS stop_loss_price, 0::DECIMAL(19, 6) AS trailing_jump
FROM order_decisions JOIN order_polls USING (poll_id)
WHERE decision = 'ORDER'
