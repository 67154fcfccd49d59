-- Ordered pairs of different watched airports for day +91 after 2024-06-01.
WITH codes AS (SELECT DISTINCT regexp_replace(iata, '^\s+|\s+$', '', 'g') AS code FROM watch_airports)
SELECT o.code AS origin, d.code AS destination, DATE '2024-08-31' AS request_date,
       '{"date":"2024-08-31","origin":"' || o.code || '","destination":"' || d.code || '"}' AS message
FROM codes o JOIN codes d ON o.code <> d.code
