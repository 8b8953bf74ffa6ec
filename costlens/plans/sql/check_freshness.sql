WITH f AS (SELECT source_system, max(loaded_at) AS max_loaded_at, (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3.6e9 AS age_hours FROM app_events GROUP BY 1)
SELECT source_system, max_loaded_at, age_hours,
       CASE WHEN age_hours > 24 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END AS status FROM f
