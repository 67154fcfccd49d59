-- Airport x direction x the six slots of 2024-05-31 (the day before the default run date).
WITH codes AS (SELECT DISTINCT regexp_replace(iata, '^\s+|\s+$', '', 'g') AS airport_iata FROM watch_airports),
     dirs AS (SELECT unnest(['departures', 'arrivals']) AS direction),
     slots AS (SELECT TIMESTAMP '2024-05-31 00:00:00' + INTERVAL (h) HOUR AS slot_start
               FROM (SELECT unnest([2, 6, 10, 14, 18, 22]) AS h))
SELECT airport_iata, direction, slot_start,
       '{"date":"' || strftime(slot_start, '%Y-%m-%dT%H:%M') || '","airport_iata":"' || airport_iata || '"}' AS message
FROM codes, dirs, slots
