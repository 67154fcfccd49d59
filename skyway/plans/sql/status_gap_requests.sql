-- Slots of the watched airports, over all days of the fetched pages, without a good answer.
WITH codes AS (SELECT DISTINCT regexp_replace(iata, '^\s+|\s+$', '', 'g') AS airport_iata FROM watch_airports),
     days AS (SELECT unnest(generate_series(min(slot_start)::DATE, max(slot_start)::DATE, INTERVAL 1 DAY)) AS day FROM status_pages),
     slots AS (SELECT airport_iata, unnest(['departures', 'arrivals']) AS direction, day + INTERVAL (h) HOUR AS slot_start
               FROM codes, days, (SELECT unnest([2, 6, 10, 14, 18, 22]) AS h))
SELECT airport_iata, s.direction, s.slot_start, count(page_id) AS attempts,
       '{"date":"' || strftime(s.slot_start, '%Y-%m-%dT%H:%M') || '","airport_iata":"' || airport_iata || '"}' AS message
FROM slots s LEFT JOIN status_pages p
  ON p.request_airport = airport_iata AND p.direction = s.direction AND p.slot_start = s.slot_start
GROUP BY airport_iata, s.direction, s.slot_start
HAVING NOT coalesce(bool_or(http_status = 200 AND body IS NOT NULL), false)
