-- Staged refunds with their calendar day.
SELECT order_item_refund_id, created_at, order_item_id, order_id, refund_amount_usd,
       CAST(created_at AS DATE) AS refund_date
FROM order_item_refunds
