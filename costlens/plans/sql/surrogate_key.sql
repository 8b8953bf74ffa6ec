SELECT order_id, line_item_number, product_id,
       md5(concat_ws('-', coalesce(CAST(order_id AS VARCHAR), ''), coalesce(CAST(line_item_number AS VARCHAR), ''),
                     coalesce(CAST(product_id AS VARCHAR), ''))) AS surrogate_key
FROM order_lines
