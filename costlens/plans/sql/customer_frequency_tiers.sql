WITH current_orders AS (
  SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, updated_at DESC, _loaded_at DESC
),
counts AS (
  SELECT customer_id, count(*) AS n FROM current_orders WHERE order_status = 'completed' GROUP BY customer_id
)
SELECT c.customer_id, coalesce(n, 0) AS total_orders,
       CASE WHEN n >= 50 THEN 'power_user' WHEN n >= 10 THEN 'regular' WHEN n >= 3 THEN 'occasional' ELSE 'new' END
         AS frequency_segment
FROM (SELECT DISTINCT customer_id FROM shop_customers) c LEFT JOIN counts USING (customer_id)
