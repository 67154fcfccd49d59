-- Requests per resource and HTTP status with their time span in seconds.
SELECT resource, http_status, count(*) AS requests, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at,
       (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1e6 AS elapsed_seconds
FROM fetch_log GROUP BY resource, http_status
