WITH RECURSIVE above(category_id, counts_for) AS (
  SELECT category_id, category_id FROM product_catalog WHERE category_id IS NOT NULL
  UNION
  SELECT a.category_id, parent_category_id FROM above a JOIN product_categories c ON c.category_id = a.counts_for
  WHERE parent_category_id IS NOT NULL),
lines AS (
  SELECT DISTINCT ON (order_id, line_item_number) * FROM order_lines
  ORDER BY order_id, line_item_number, updated_at DESC NULLS LAST, quantity DESC NULLS LAST),
places AS (SELECT DISTINCT product_id, counts_for FROM product_catalog JOIN above USING (category_id))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, counts_for AS category_id, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * unit_price - coalesce(discount_amount, 0)) AS DECIMAL(38, 2)) AS net_total
FROM lines LEFT JOIN places USING (product_id) GROUP BY ALL
