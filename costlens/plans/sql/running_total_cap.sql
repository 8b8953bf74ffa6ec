WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1),
m AS (SELECT order_id, order_date, order_total FROM co WHERE customer_id = 20000000001),
d AS (SELECT order_date, sum(sum(order_total)) OVER (ORDER BY order_date) AS running_total FROM m GROUP BY 1)
SELECT order_id, order_date, order_total, running_total::DECIMAL(38,2) AS running_total
FROM m JOIN d USING (order_date) WHERE running_total <= 10000
