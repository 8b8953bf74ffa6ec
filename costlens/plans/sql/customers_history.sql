WITH versions AS (
  SELECT DISTINCT ON (customer_id, updated_at) * FROM shop_customers
  ORDER BY customer_id, updated_at, _loaded_at DESC
)
SELECT customer_id, email, customer_name, company_name, segment, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
