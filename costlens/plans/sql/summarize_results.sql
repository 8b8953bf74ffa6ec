SELECT run_id, count_if(status = 'pass') AS passed, count_if(status IN ('fail', 'error')) AS failed,
       count_if(status = 'skipped') AS skipped, count_if(status = 'warn') AS warned,
       coalesce(list(concat_ws(': ', check_name, message) ORDER BY concat_ws(': ', check_name, message))
                FILTER (status IN ('fail', 'error')), []) AS failure_messages
FROM (SELECT DISTINCT ON (run_id, check_name) * FROM check_results) GROUP BY run_id
