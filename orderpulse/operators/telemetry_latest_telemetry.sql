-- uses: clean_orders
-- The newest hour of the monitoring telemetry, its 15 detector features as doubles.
, hours AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(event_timestamp) / 3600000000) * 3600000000 AS BIGINT)) AS run_hour,
    count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(DISTINCT order_id) AS ids
  FROM order_events WHERE event_timestamp IS NOT NULL GROUP BY 1
), mismatch AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(event_timestamp) / 3600000000) * 3600000000 AS BIGINT)) AS run_hour,
    count(*) FILTER (WHERE quality_score < 1.0) AS m
  FROM clean_orders GROUP BY 1
), w AS (
  SELECT h.*, coalesce(mismatch.m, 0) AS mismatch_count,
    lag(n, 1) OVER o AS lag_1h, lag(n, 2) OVER o AS lag_2h, lag(n, 3) OVER o AS lag_3h,
    avg(n) OVER (o ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
    avg(n) OVER (o ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6h,
    stddev_samp(n) OVER (o ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6h,
    floor((epoch_us(h.run_hour) % 86400000000) / 3600000000) AS hour,
    dayofweek(DATE '1970-01-01' + CAST(floor(epoch_us(h.run_hour) / 86400000000) AS INTEGER)) + 1 AS dow
  FROM hours h LEFT JOIN mismatch USING (run_hour)
  WINDOW o AS (ORDER BY h.run_hour)
)
, telemetry AS (
SELECT 'run-' || CAST(CAST(floor(epoch_us(run_hour) / 3600000000) AS BIGINT) AS VARCHAR) AS run_id,
  run_hour AS run_timestamp, CAST(n AS BIGINT) AS current_volume, CAST(n AS BIGINT) AS row_count,
  coalesce(CASE WHEN lag_1h <> 0 THEN 100.0 * (n - lag_1h) / lag_1h END, 0.0) AS pct_change,
  CAST(hour AS DOUBLE) AS hour_of_day, CAST(dow AS DOUBLE) AS day_of_week,
  CAST(CASE WHEN dow IN (1, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  sin(6.283185307179586 * hour / 24.0) AS hour_sin, cos(6.283185307179586 * hour / 24.0) AS hour_cos,
  CAST(lag_1h AS BIGINT) AS lag_1h, CAST(lag_2h AS BIGINT) AS lag_2h, CAST(lag_3h AS BIGINT) AS lag_3h,
  rolling_mean_3h, rolling_mean_6h, rolling_std_6h,
  100.0 * nulls / n AS null_pct, 100.0 * (n - ids) / n AS dup_pct,
  CAST(mismatch_count AS BIGINT) AS mismatch_count, CAST(0 AS INTEGER) AS missingcol_count,
  'completed' AS pipeline_status
FROM w WHERE lag_1h IS NOT NULL AND rolling_mean_3h IS NOT NULL
)
SELECT run_id, run_timestamp,
  CAST(current_volume AS DOUBLE) AS current_volume, pct_change, CAST(lag_1h AS DOUBLE) AS lag_1h,
  CAST(lag_2h AS DOUBLE) AS lag_2h, CAST(lag_3h AS DOUBLE) AS lag_3h, rolling_mean_3h, rolling_mean_6h,
  rolling_std_6h, hour_sin, hour_cos, CAST(is_weekend AS DOUBLE) AS is_weekend, null_pct, dup_pct,
  CAST(mismatch_count AS DOUBLE) AS mismatch_count, CAST(missingcol_count AS DOUBLE) AS missingcol_count
FROM telemetry ORDER BY run_timestamp DESC LIMIT 1
