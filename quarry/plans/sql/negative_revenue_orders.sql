-- Orders priced below zero.
SELECT order_id, price_usd FROM shop_orders WHERE price_usd < 0
