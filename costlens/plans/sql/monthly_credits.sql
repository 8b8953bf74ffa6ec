WITH mh AS (SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering),
g AS (SELECT CAST(date_trunc('month', timezone('UTC', start_time)) AS DATE) AS month, sum(credits_used)::DECIMAL(38,9) AS credits
      FROM mh WHERE start_time >= TIMESTAMPTZ '2026-07-05 00:00:00+00' GROUP BY 1),
l AS (SELECT month, credits, lag(credits) OVER (ORDER BY month) AS previous_credits FROM g)
SELECT month, credits, previous_credits,
       (CASE WHEN (previous_credits * 1000000000) = 0 THEN NULL ELSE (sign(((credits - previous_credits) * 1000000000 * 100)::HUGEINT) * sign((previous_credits * 1000000000)::HUGEINT) * ((2 * abs(((credits - previous_credits) * 1000000000 * 100)::HUGEINT) * 10 + abs((previous_credits * 1000000000)::HUGEINT)) // (2 * abs((previous_credits * 1000000000)::HUGEINT))))::DOUBLE / 10 END) AS pct_change
FROM l
