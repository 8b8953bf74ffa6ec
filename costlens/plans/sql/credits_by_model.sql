WITH runs AS (
  SELECT DISTINCT ON (query_id) warehouse_name, start_time AS began, end_time AS ended,
         CASE WHEN starts_with(query_tag, '{') AND json_valid(query_tag) THEN json_extract_string(query_tag, '$.model') END AS model
  FROM query_history WHERE warehouse_name IS NOT NULL AND end_time > start_time),
hours AS (SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering),
used AS (
  SELECT h.warehouse_name, h.start_time, h.credits_used, r.model,
         CASE WHEN r.began IS NOT NULL
              THEN epoch_us(least(r.ended, h.end_time)) - epoch_us(greatest(r.began, h.start_time)) END AS us
  FROM hours h LEFT JOIN runs r
    ON r.warehouse_name = h.warehouse_name AND r.began < h.end_time AND r.ended > h.start_time),
shared AS (
  SELECT *, coalesce(us / sum(us) OVER (PARTITION BY warehouse_name, start_time), 1) AS share,
         CASE WHEN us IS NULL THEN 'idle' WHEN model IS NULL THEN 'other' ELSE 'model' END AS usage
  FROM used)
SELECT warehouse_name, usage, model, sum(credits_used::DOUBLE * share) AS credits FROM shared GROUP BY ALL
