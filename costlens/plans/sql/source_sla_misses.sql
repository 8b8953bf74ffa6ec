WITH statements AS (
  SELECT DISTINCT ON (query_id) * FROM query_history
  WHERE database_name = 'RAW' AND lower(execution_status) = 'success' AND upper(query_type) IN ('INSERT', 'COPY')
    AND end_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
loads AS (SELECT upper(regexp_extract(query_text, '(?i)into\s+([A-Za-z0-9_.]+)', 1)) AS table_name, end_time FROM statements),
gaps AS (
  SELECT table_name, (epoch_us(lead(end_time, 1, TIMESTAMPTZ '2027-01-01 00:00:00+00') OVER (PARTITION BY table_name ORDER BY end_time))
                      - epoch_us(end_time)) / 3.6e9 AS hours
  FROM loads WHERE table_name <> '')
SELECT table_name, count(*) AS loads, count_if(hours > 12 AND hours <= 24) AS warnings, count_if(hours > 24) AS errors,
       coalesce(sum(hours - 24) FILTER (hours > 24), 0)::DOUBLE AS hours_over, max(hours) AS longest_gap
FROM gaps GROUP BY table_name
