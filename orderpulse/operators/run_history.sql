-- One row per pipeline run from the distinct rows of the run log.
WITH d AS (SELECT DISTINCT * FROM pipeline_runs),
latest AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY pipeline_id, update_id
    ORDER BY start_time DESC, (end_time IS NOT NULL) DESC, end_time DESC NULLS LAST, status DESC) = 1
),
agg AS (
  SELECT pipeline_id, update_id, min(start_time) AS started_at, max(end_time) AS ended_at, CAST(count(*) AS BIGINT) AS state_rows
  FROM d GROUP BY pipeline_id, update_id
)
SELECT a.pipeline_id, a.update_id, l.run_type, a.started_at, a.ended_at, l.status AS final_status, l.error_message,
  CAST(floor((epoch_us(a.ended_at) - epoch_us(a.started_at)) / 1000000) AS BIGINT) AS duration_seconds, a.state_rows
FROM agg a JOIN latest l USING (pipeline_id, update_id)
