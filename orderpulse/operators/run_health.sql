-- Each pipeline labelled by the final state of its most recent run.
WITH d AS (SELECT DISTINCT * FROM pipeline_runs),
latest AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY pipeline_id, update_id
    ORDER BY start_time DESC, (end_time IS NOT NULL) DESC, end_time DESC NULLS LAST, status DESC) = 1
),
runs AS (
  SELECT a.pipeline_id, a.update_id, a.started_at, a.ended_at, l.status AS final_status, l.error_message
  FROM (SELECT pipeline_id, update_id, min(start_time) AS started_at, max(end_time) AS ended_at FROM d GROUP BY ALL) a
  JOIN latest l USING (pipeline_id, update_id)
)
SELECT pipeline_id, update_id, final_status AS latest_status,
  CASE WHEN final_status = 'COMPLETED' THEN 'HEALTHY (Operational)'
       WHEN final_status IN ('RUNNING', 'INITIALIZING', 'SETTING_UP') THEN 'HEALTHY (Update in progress)'
       WHEN final_status = 'FAILED' THEN 'UNHEALTHY (Last run failed)'
       ELSE 'UNKNOWN' END AS health,
  started_at AS last_started_at, ended_at AS last_ended_at, error_message
FROM runs
QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY started_at DESC, update_id DESC) = 1
