SELECT * FROM shop_orders WHERE order_date >= DATE '2026-10-03'
