-- Row count of each raw table.
SELECT 'status_pages' AS table_name, count(*) AS row_count FROM status_pages
UNION ALL SELECT 'schedule_staging', count(*) FROM schedule_staging
UNION ALL SELECT 'refdata_pages', count(*) FROM refdata_pages
UNION ALL SELECT 'bird_strike_reports', count(*) FROM bird_strike_reports
UNION ALL SELECT 'fetch_log', count(*) FROM fetch_log
UNION ALL SELECT 'watch_airports', count(*) FROM watch_airports
UNION ALL SELECT 'trip_requests', count(*) FROM trip_requests
