SELECT category_id, category_name,
       array_to_string(list_transform(string_split(trim(category_name, E' \t'), ' '),
                                      lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS display_name,
       parent_category_id, status, coalesce(status = 'A', false) AS is_active, reviewed_date, created_at, updated_at
FROM product_categories WHERE reviewed_date IS NOT NULL
