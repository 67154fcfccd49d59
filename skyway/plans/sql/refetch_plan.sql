-- Next paging level from each run's deepest level: halve failed ranges, retry single records.
WITH deepest AS (SELECT run_id, max(level) AS level FROM fetch_log GROUP BY run_id),
failed AS (
  SELECT f.* FROM fetch_log f JOIN deepest d USING (run_id, level)
  WHERE f.http_status <> 200 AND f.level < 11),
parts AS (
  SELECT run_id, resource, level + 1 AS level, first_offset,
         first_offset + (last_offset - first_offset + 1) // 2 - 1 AS last_offset, 'primary' AS url_kind
  FROM failed WHERE last_offset > first_offset
  UNION ALL
  SELECT run_id, resource, level + 1, first_offset + (last_offset - first_offset + 1) // 2, last_offset, 'primary'
  FROM failed WHERE last_offset > first_offset
  UNION ALL
  SELECT run_id, resource, level + 1, first_offset, last_offset,
         CASE WHEN level % 2 = 1 THEN CASE WHEN url_kind = 'primary' THEN 'backup' ELSE 'primary' END
              ELSE url_kind END
  FROM failed WHERE last_offset = first_offset)
SELECT run_id, resource, CAST(level AS INTEGER) AS level, CAST(first_offset AS INTEGER) AS first_offset,
       CAST(last_offset AS INTEGER) AS last_offset, url_kind
FROM parts
