SELECT order_id, CAST(timezone('UTC', updated_at) AS DATE) AS update_day, order_status, updated_at FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id, CAST(timezone('UTC', updated_at) AS DATE)
                           ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1
