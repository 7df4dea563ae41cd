-- uses: clean_orders
, current_rows AS (
  SELECT 'bronze_orders' AS short_name, count(*) AS n FROM order_events
  UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
  UNION ALL SELECT 'hourly_order_metrics', count(DISTINCT floor(epoch_us(event_timestamp) / 3600000000)) FROM clean_orders
  UNION ALL SELECT 'daily_business_metrics', count(DISTINCT event_date) FROM clean_orders
  UNION ALL SELECT 'category_summary', (SELECT count(*) FROM (SELECT DISTINCT category FROM clean_orders))
  UNION ALL SELECT 'category_daily_metrics', (SELECT count(*) FROM (SELECT DISTINCT event_date, category FROM clean_orders))
  UNION ALL SELECT 'product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_id, category FROM clean_orders))
  UNION ALL SELECT 'product_daily_metrics', (SELECT count(*) FROM (SELECT DISTINCT event_date, product_id, category FROM clean_orders))
  UNION ALL SELECT 'customer_360', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM clean_orders))
), latest AS (
  SELECT table_name,
    CASE WHEN regexp_full_match(operation_metrics['numOutputRows'], '-?[0-9]+') THEN TRY_CAST(operation_metrics['numOutputRows'] AS BIGINT) END AS rows_written,
    CASE WHEN regexp_full_match(operation_metrics['numUpdatedRows'], '-?[0-9]+') THEN TRY_CAST(operation_metrics['numUpdatedRows'] AS BIGINT) END AS rows_updated,
    CASE WHEN regexp_full_match(operation_metrics['numDeletedRows'], '-?[0-9]+') THEN TRY_CAST(operation_metrics['numDeletedRows'] AS BIGINT) END AS rows_deleted
  FROM write_history
  WHERE operation IN ('WRITE', 'MERGE', 'CREATE TABLE AS SELECT', 'REPLACE TABLE AS SELECT', 'STREAMING UPDATE', 'DELETE', 'UPDATE')
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY written_at DESC, version DESC) = 1
), per_table AS (
  SELECT t.layer, list_extract(string_split(t.table_name, '.'), -1) AS short_name, c.n AS current_rows,
    l.table_name IS NOT NULL AS has_write, l.rows_written, l.rows_updated, l.rows_deleted
  FROM table_layers t
  LEFT JOIN current_rows c ON c.short_name = list_extract(string_split(t.table_name, '.'), -1)
  LEFT JOIN latest l ON l.table_name = t.table_name
  WHERE t.layer IN ('bronze', 'silver', 'gold')
), layers AS (
  SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold')) AS v(layer)
)
SELECT layers.layer,
  CAST(coalesce(sum(p.current_rows), 0) AS BIGINT) AS total_current_rows,
  CAST(coalesce(sum(coalesce(p.rows_written, 0)), 0) AS BIGINT) AS recent_rows_written,
  CAST(coalesce(sum(coalesce(p.rows_updated, 0)), 0) AS BIGINT) AS recent_rows_updated,
  CAST(coalesce(sum(coalesce(p.rows_deleted, 0)), 0) AS BIGINT) AS recent_rows_deleted,
  coalesce(list_sort(list(DISTINCT p.short_name) FILTER (WHERE p.has_write)), []) AS tables_updated
FROM layers LEFT JOIN per_table p ON p.layer = layers.layer
GROUP BY layers.layer
