-- Pages of 100 records per resource, up to the largest offset in the log.
WITH sizes AS (SELECT resource, max(last_offset) AS n FROM fetch_log GROUP BY resource)
SELECT resource, CAST(k + 1 AS INTEGER) AS page, CAST(1 + 100 * k AS INTEGER) AS first_offset,
       CAST(least(100 * k + 100, n) AS INTEGER) AS last_offset
FROM sizes, range(0, CAST(ceil(n / 100.0) AS BIGINT)) t(k)
WHERE n >= 1
