WITH mh AS (SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering)
SELECT CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS week, warehouse_name, round(sum(credits_used), 2)::DECIMAL(38,2) AS credits
FROM mh WHERE start_time >= TIMESTAMPTZ '2026-10-03 00:00:00+00' GROUP BY ALL
