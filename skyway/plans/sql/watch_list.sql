-- Watched airports with edge white space removed, case kept.
SELECT regexp_replace(iata, '^\s+|\s+$', '', 'g') AS iata, line_no
FROM watch_airports
