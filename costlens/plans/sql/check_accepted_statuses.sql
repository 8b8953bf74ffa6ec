SELECT order_status, count(*) AS occurrences FROM shop_orders WHERE order_status IS NOT NULL
  AND order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned') GROUP BY 1
