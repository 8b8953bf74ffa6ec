WITH mh AS (SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering)
SELECT CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS hour_of_day, round(sum(credits_used), 2)::DECIMAL(38,2) AS credits
FROM mh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND warehouse_name ILIKE '%dev%' GROUP BY 1
