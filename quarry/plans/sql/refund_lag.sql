-- Refunds per product and lag bucket (days from the item's sale to its refund).
WITH m AS (
  SELECT i.product_id, r.refund_amount_usd,
         date_diff('day', CAST(i.created_at AS DATE), CAST(r.created_at AS DATE)) AS lag
  FROM order_item_refunds r JOIN order_items i ON r.order_item_id = i.order_item_id)
SELECT product_id,
       CASE WHEN lag >= 61 THEN '61+' WHEN lag >= 31 THEN '31-60' WHEN lag >= 15 THEN '15-30'
            WHEN lag >= 8 THEN '8-14' ELSE '0-7' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS refunds, CAST(sum(refund_amount_usd) AS DECIMAL(16,2)) AS refund_amount
FROM m GROUP BY ALL
