SELECT * FROM shop_orders ORDER BY order_id, updated_at LIMIT 10000
