SELECT order_id, updated_at FROM shop_orders WHERE customer_id IS NULL
