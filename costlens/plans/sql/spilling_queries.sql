WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, bytes_spilled_to_local_storage / 1e9 AS gb_spilled_local,
       bytes_spilled_to_remote_storage / 1e9 AS gb_spilled_remote, warehouse_size
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%'
  AND (bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0)
ORDER BY bytes_spilled_to_local_storage::HUGEINT + bytes_spilled_to_remote_storage DESC, query_id LIMIT 20
