WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1), cc AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, email DESC NULLS LAST, customer_name DESC NULLS LAST, company_name DESC NULLS LAST, segment DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1)
SELECT o.order_id, o.customer_id, o.order_date, o.order_total, c.customer_name, c.company_name, c.email
FROM co o JOIN cc c ON o.customer_id = c.customer_id WHERE o.order_date >= DATE '2026-12-25'
