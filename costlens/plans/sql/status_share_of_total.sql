WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1),
g AS (SELECT order_status, sum(order_total)::DECIMAL(38,2) AS revenue FROM co GROUP BY 1)
SELECT order_status, revenue, revenue::DOUBLE / (SELECT sum(revenue) FROM g)::DOUBLE AS share,
       (sum(revenue) OVER (ORDER BY revenue DESC, order_status ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         / (SELECT sum(revenue) FROM g)::DOUBLE AS cumulative_share
FROM g
