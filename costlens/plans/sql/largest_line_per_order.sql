WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_item_number ORDER BY updated_at DESC NULLS LAST, quantity DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, order_date DESC NULLS LAST, shipped_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1)
SELECT order_id, line_item_number, product_id, (quantity * unit_price)::DECIMAL(38,2) AS line_value FROM cl
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY quantity * unit_price DESC, line_item_number, line_item_number DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, order_date DESC NULLS LAST, shipped_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
