WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1), cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_item_number ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, order_date DESC NULLS LAST, shipped_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1)
SELECT md5(concat_ws('-', coalesce(CAST(l.order_id AS VARCHAR), ''), coalesce(CAST(l.line_item_number AS VARCHAR), ''))) AS order_item_key,
       l.order_id, l.line_item_number, l.product_id, p.product_name, p.category_id, o.customer_id, o.order_status,
       l.quantity, l.unit_price, l.discount_amount, (l.quantity * l.unit_price)::DECIMAL(38,2) AS line_total,
       (l.quantity * l.unit_price - coalesce(l.discount_amount, 0))::DECIMAL(38,2) AS net_line_total,
       l.order_date, l.shipped_date, l.updated_at
FROM cl l LEFT JOIN co o ON o.order_id = l.order_id LEFT JOIN product_catalog p ON p.product_id = l.product_id
