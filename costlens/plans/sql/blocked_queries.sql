WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT * FROM qh WHERE upper(execution_status) = 'BLOCKED'
