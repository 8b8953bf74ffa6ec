WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1)
SELECT customer_id, count(*) AS order_count, sum(order_total)::DECIMAL(38,2) AS total_value,
       round(sum(order_total)::DECIMAL(38,2) / count(*), 6)::DECIMAL(38,6) AS avg_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM co WHERE customer_id IS NOT NULL GROUP BY 1
