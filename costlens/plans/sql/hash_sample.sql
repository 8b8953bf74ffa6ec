SELECT * FROM shop_orders WHERE order_date >= DATE '2026-12-02'
  AND ('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8))::BIGINT % 10 = 0
