SELECT DISTINCT ON (query_id) * FROM query_history WHERE query_id IS NOT NULL AND start_time IS NOT NULL
