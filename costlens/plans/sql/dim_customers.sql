WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1), cc AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, email DESC NULLS LAST, customer_name DESC NULLS LAST, company_name DESC NULLS LAST, segment DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1),
g AS (SELECT customer_id, count(*) AS total_orders, sum(order_total) AS ltv, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date, sum(order_total * 100)::HUGEINT AS cents
      FROM co WHERE order_status = 'completed' GROUP BY 1)
SELECT c.customer_id, c.customer_name, c.email, c.segment, coalesce(g.total_orders, 0) AS total_orders,
       coalesce(g.ltv, 0)::DECIMAL(38,2) AS lifetime_value, g.first_order_date, g.last_order_date,
       ((CASE WHEN (g.total_orders * 100) = 0 THEN NULL ELSE (sign((g.cents)::HUGEINT) * sign((g.total_orders * 100)::HUGEINT) * ((2 * abs((g.cents)::HUGEINT) * 100 + abs((g.total_orders * 100)::HUGEINT)) // (2 * abs((g.total_orders * 100)::HUGEINT))))::DOUBLE / 100 END))::DECIMAL(38,2) AS avg_order_value,
       CAST(date_diff('day', g.last_order_date, DATE '2027-01-01') AS INTEGER) AS days_since_last_order,
       CASE WHEN coalesce(g.ltv, 0) >= 10000 THEN 'enterprise' WHEN coalesce(g.ltv, 0) >= 1000 THEN 'growth'
            WHEN coalesce(g.ltv, 0) >= 100 THEN 'standard' ELSE 'starter' END AS customer_tier
FROM cc c LEFT JOIN g USING (customer_id)
