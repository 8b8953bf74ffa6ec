SELECT * FROM order_lines WHERE updated_at >= TIMESTAMPTZ '2026-12-28 00:00:00+00'
