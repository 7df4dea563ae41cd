-- Every whole hour between each series' first and last observation; outages become zero rows.
WITH collapsed AS (
  SELECT * FROM health_hours
  QUALIFY row_number() OVER (PARTITION BY series_id, run_hour ORDER BY current_volume DESC NULLS LAST,
    mismatch_count DESC NULLS LAST, missingcol_count DESC NULLS LAST, null_pct DESC NULLS LAST, dup_pct DESC NULLS LAST) = 1
), spans AS (
  SELECT series_id, min(run_hour) AS first_hour, max(run_hour) AS last_hour FROM collapsed GROUP BY series_id
), hours AS (
  SELECT series_id, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS run_hour FROM spans
)
SELECT h.series_id, h.run_hour,
  CAST(CASE WHEN c.series_id IS NULL THEN 0 ELSE c.current_volume END AS BIGINT) AS current_volume,
  CASE WHEN c.series_id IS NULL THEN 0.0 ELSE c.null_pct END AS null_pct,
  CASE WHEN c.series_id IS NULL THEN 0.0 ELSE c.dup_pct END AS dup_pct,
  CAST(CASE WHEN c.series_id IS NULL THEN 0 ELSE c.mismatch_count END AS BIGINT) AS mismatch_count,
  CAST(CASE WHEN c.series_id IS NULL THEN 0 ELSE c.missingcol_count END AS INTEGER) AS missingcol_count,
  c.incident,
  c.series_id IS NULL AS filled
FROM hours h LEFT JOIN collapsed c ON h.series_id = c.series_id AND h.run_hour = c.run_hour
