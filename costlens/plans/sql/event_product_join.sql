WITH e AS (
  SELECT event_id, event_type,
         json_extract_string(CASE WHEN json_valid(event_properties) THEN event_properties END, '$.product_id') AS product_key
  FROM app_events)
SELECT e.event_id, e.event_type, p.product_id, p.product_name, p.base_price
FROM e JOIN product_catalog p ON e.product_key = CAST(p.product_id AS VARCHAR)
WHERE regexp_full_match(e.product_key, '[0-9]+')
