-- The detector's features per store series: one row per hour, lags and rolling statistics over rows.
WITH collapsed AS (
  SELECT * FROM health_hours
  QUALIFY row_number() OVER (PARTITION BY series_id, run_hour ORDER BY current_volume DESC NULLS LAST,
    mismatch_count DESC NULLS LAST, missingcol_count DESC NULLS LAST, null_pct DESC NULLS LAST, dup_pct DESC NULLS LAST) = 1
), f AS (
  SELECT *,
    lag(current_volume, 1) OVER w AS lag_1h, lag(current_volume, 2) OVER w AS lag_2h, lag(current_volume, 3) OVER w AS lag_3h,
    avg(current_volume) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
    avg(current_volume) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6h,
    stddev_samp(current_volume) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6h,
    row_number() OVER w AS pos,
    floor((epoch_us(run_hour) % 86400000000) / 3600000000) AS hour,
    dayofweek(DATE '1970-01-01' + CAST(floor(epoch_us(run_hour) / 86400000000) AS INTEGER)) AS dow
  FROM collapsed WINDOW w AS (PARTITION BY series_id ORDER BY run_hour)
)
SELECT series_id, run_hour, CAST(current_volume AS DOUBLE) AS current_volume,
  coalesce(CASE WHEN lag_1h <> 0 THEN 100.0 * (current_volume - lag_1h) / lag_1h END, 0.0) AS pct_change,
  CAST(lag_1h AS DOUBLE) AS lag_1h, CAST(lag_2h AS DOUBLE) AS lag_2h, CAST(lag_3h AS DOUBLE) AS lag_3h,
  rolling_mean_3h, rolling_mean_6h, rolling_std_6h,
  sin(6.283185307179586 * hour / 24.0) AS hour_sin, cos(6.283185307179586 * hour / 24.0) AS hour_cos,
  CASE WHEN dow IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
  null_pct, dup_pct, CAST(mismatch_count AS DOUBLE) AS mismatch_count, CAST(missingcol_count AS DOUBLE) AS missingcol_count,
  incident
FROM f WHERE pos > 1
