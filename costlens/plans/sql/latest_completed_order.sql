SELECT customer_id, order_id, order_total, updated_at FROM shop_orders
WHERE order_status = 'completed' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, order_id DESC, order_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1
