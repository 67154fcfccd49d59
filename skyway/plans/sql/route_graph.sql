-- Route graph edges: one per directed airport pair, weighted by the mean scheduled hours, labelled 'A -> B'.
WITH nodes AS (
  SELECT page_id, entity, lang,
         CASE entity
           WHEN 'countries' THEN json_extract(body, '$.CountryResource.Countries.Country')
           WHEN 'cities' THEN json_extract(body, '$.CityResource.Cities.City')
           WHEN 'airports' THEN json_extract(body, '$.AirportResource.Airports.Airport')
           WHEN 'airlines' THEN json_extract(body, '$.AirlineResource.Airlines.Airline')
           WHEN 'aircraft' THEN json_extract(body, '$.AircraftResource.AircraftSummaries.AircraftSummary')
         END AS node
  FROM refdata_pages),
arrays AS (
  SELECT page_id, entity, lang, CASE WHEN json_type(node) = 'ARRAY' THEN node ELSE json_array(node) END AS a
  FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')),
idx AS (SELECT page_id, entity, lang, a, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arrays),
records AS (SELECT page_id, entity, lang, CAST(i AS INTEGER) AS position, json_extract(a, '$[' || i || ']') AS r FROM idx),
airport_rows AS (
  SELECT page_id, position,
         json_extract_string(r, '$.AirportCode') AS airport, json_extract_string(r, '$.CityCode') AS city,
         json_extract_string(r, '$.CountryCode') AS country,
         TRY_CAST(json_extract_string(r, '$.Position.Coordinate.Latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(r, '$.Position.Coordinate.Longitude') AS DOUBLE) AS longitude,
         json_extract_string(r, '$.LocationType') AS raw_type,
         json_extract_string(r, '$.UtcOffset') AS raw_offset,
         json_extract_string(r, '$.TimeZoneId') AS time_zone_id
  FROM records WHERE entity = 'airports'),
typed AS (
  SELECT *, CASE raw_type WHEN 'Rail Station' THEN 'RailwayStation' WHEN 'Bus Station' THEN 'BusStation' ELSE raw_type END AS location_type,
         CASE raw_type WHEN 'Rail Station' THEN 1 WHEN 'Bus Station' THEN 2 ELSE 0 END AS clash_rank,
         CASE WHEN regexp_matches(trim(raw_offset), '^[+-][0-9]{1,2}:[0-9]{2}$') THEN
           (CASE WHEN starts_with(trim(raw_offset), '-') THEN -1 ELSE 1 END) *
           (CAST(split_part(substr(trim(raw_offset), 2), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(raw_offset), ':', 2) AS INTEGER))
         END AS utc_offset_minutes
  FROM airport_rows),
valid AS (
  SELECT * FROM typed
  WHERE airport IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND location_type IN ('Airport', 'RailwayStation', 'BusStation', 'Off-Line Point', 'Harbour', 'Miscellaneous')),
airports AS (
  SELECT airport, city, country, latitude, longitude, location_type,
         CAST(round(CAST(utc_offset_minutes AS DECIMAL(10,2)) / 60) AS INTEGER) AS utc_offset,
         CAST(utc_offset_minutes AS INTEGER) AS utc_offset_minutes, time_zone_id
  FROM (SELECT *, row_number() OVER (PARTITION BY airport ORDER BY clash_rank, page_id, position) AS rn FROM valid)
  WHERE rn = 1),
airlines AS (
  SELECT airline_id, airline_id_icao FROM (
    SELECT json_extract_string(r, '$.AirlineID') AS airline_id, json_extract_string(r, '$.AirlineID_ICAO') AS airline_id_icao,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.AirlineID') ORDER BY page_id, position) AS rn
    FROM records WHERE entity = 'airlines' AND json_extract_string(r, '$.AirlineID') IS NOT NULL) WHERE rn = 1),
staged AS (
  SELECT *, flight__departure__scheduled_time_local__date_time AS dep_time,
         flight__arrival__scheduled_time_local__date_time AS arr_time,
         upper(regexp_replace(flight__departure__airport_code, '^\s+|\s+$', '', 'g')) AS dep,
         upper(regexp_replace(flight__arrival__airport_code, '^\s+|\s+$', '', 'g')) AS arr,
         upper(regexp_replace(coalesce(flight__operating_carrier__airline_id, flight__marketing_carrier__airline_id), '^\s+|\s+$', '', 'g')) AS al
  FROM schedule_staging),
accepted AS (
  SELECT s.* FROM staged s
  WHERE dep_time IS NOT NULL AND arr_time IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL AND al IS NOT NULL
    AND dep IN (SELECT airport FROM airports) AND arr IN (SELECT airport FROM airports)
    AND al IN (SELECT airline_id FROM airlines)),
keyed AS (
  SELECT *, strftime(dep_time, '%Y%m%d%H%M%S') AS departure_date_idx, strftime(arr_time, '%Y%m%d%H%M%S') AS arrival_date_idx,
         regexp_extract(total_journey__duration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?$', ['d', 'h', 'm']) AS parts,
         regexp_matches(total_journey__duration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?$') AS readable
  FROM accepted),
schedules AS (
  SELECT departure_date_idx, dep AS departure_airport_code, arrival_date_idx, arr AS arrival_airport_code, al AS airline_code,
         CASE WHEN readable THEN CAST(round(CAST(coalesce(TRY_CAST(nullif(parts.d, '') AS INTEGER), 0) * 24
                                          + coalesce(TRY_CAST(nullif(parts.h, '') AS INTEGER), 0) AS DECIMAL(18,6))
                                   + CAST(coalesce(TRY_CAST(nullif(parts.m, '') AS INTEGER), 0) AS DECIMAL(18,6)) / 60, 2) AS DECIMAL(9,2)) END AS flight_duration_hours,
         coalesce(contains(flight__details__days_of_operation, '1'), false) AS monday,
         coalesce(contains(flight__details__days_of_operation, '2'), false) AS tuesday,
         coalesce(contains(flight__details__days_of_operation, '3'), false) AS wednesday,
         coalesce(contains(flight__details__days_of_operation, '4'), false) AS thursday,
         coalesce(contains(flight__details__days_of_operation, '5'), false) AS friday,
         coalesce(contains(flight__details__days_of_operation, '6'), false) AS saturday,
         coalesce(contains(flight__details__days_of_operation, '7'), false) AS sunday
  FROM (SELECT *, row_number() OVER (PARTITION BY departure_date_idx, dep, arrival_date_idx, arr, al ORDER BY row_id) AS rn FROM keyed)
  WHERE rn = 1),
routes AS (SELECT departure_airport_code, arrival_airport_code, CAST(avg(flight_duration_hours) AS DOUBLE) AS avg_flight_duration_hours FROM schedules GROUP BY ALL)
SELECT departure_airport_code AS src, arrival_airport_code AS dst, avg_flight_duration_hours AS duration,
       departure_airport_code || ' -> ' || arrival_airport_code AS route
FROM routes
