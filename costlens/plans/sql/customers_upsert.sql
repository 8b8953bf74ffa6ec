WITH cc AS (SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, email DESC NULLS LAST, customer_name DESC NULLS LAST, company_name DESC NULLS LAST, segment DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1) SELECT * FROM cc
