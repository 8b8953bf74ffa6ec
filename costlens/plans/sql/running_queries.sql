WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, query_text, start_time, warehouse_name FROM qh
WHERE user_name = 'DBT_PROD_SVC' AND upper(execution_status) = 'RUNNING'
