WITH co AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_total DESC NULLS LAST, order_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, _loaded_at DESC NULLS LAST) = 1),
j AS (SELECT o.customer_id, o.order_id, o.order_date, o.order_total, s.shipped_date, s.delivery_date,
             r.return_id, r.refund_amount
      FROM co o LEFT JOIN order_shipments s ON s.order_id = o.order_id LEFT JOIN order_returns r ON r.order_id = o.order_id)
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT CASE WHEN shipped_date IS NOT NULL THEN order_id END) AS shipped_orders,
       count(DISTINCT CASE WHEN delivery_date IS NOT NULL THEN order_id END) AS delivered_orders,
       count(DISTINCT CASE WHEN return_id IS NOT NULL THEN order_id END) AS returned_orders,
       sum(order_total)::DECIMAL(38,2) AS gross_revenue, sum(refund_amount)::DECIMAL(38,2) AS total_refunds,
       (sum(order_total) - coalesce(sum(refund_amount), 0))::DECIMAL(38,2) AS net_revenue,
       avg(date_diff('day', order_date, shipped_date)) AS avg_days_to_ship,
       avg(date_diff('day', shipped_date, delivery_date)) AS avg_days_to_deliver
FROM j GROUP BY 1
