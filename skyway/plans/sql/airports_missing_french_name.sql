-- Airports of the airports view without a French name, with their English name.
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
keyed AS (
  SELECT page_id, position, entity,
         CASE entity WHEN 'countries' THEN json_extract_string(r, '$.CountryCode')
                     WHEN 'cities' THEN json_extract_string(r, '$.CityCode')
                     WHEN 'airports' THEN json_extract_string(r, '$.AirportCode')
                     WHEN 'airlines' THEN json_extract_string(r, '$.AirlineID')
                     WHEN 'aircraft' THEN json_extract_string(r, '$.AircraftCode') END AS code,
         json_extract(r, '$.Names.Name') AS nm
  FROM records),
name_arrays AS (
  SELECT page_id, position, entity, code,
         CASE WHEN json_type(nm) = 'ARRAY' THEN nm WHEN json_type(nm) = 'OBJECT' THEN json_array(nm) END AS a
  FROM keyed),
name_idx AS (
  SELECT page_id, position, entity, code, a,
         unnest(CASE WHEN a IS NULL OR json_array_length(a) = 0 THEN [NULL::BIGINT]
                     ELSE generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1) END) AS i
  FROM name_arrays),
items AS (
  SELECT page_id, position, entity, code, i,
         json_extract_string(a, '$[' || i || ']."@LanguageCode"') AS lang,
         json_extract_string(a, '$[' || i || ']."$"') AS name
  FROM name_idx)
,
names AS (
  SELECT entity, code, lang, name FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, code, lang ORDER BY page_id, position, i) AS rn
    FROM items WHERE lang IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL)
  WHERE rn = 1),
airport_view AS (
  SELECT a.airport, afr.name AS airport_name_fr, aen.name AS airport_name_en,
         cfr.name AS city_name_fr, cen.name AS city_name_en, kfr.name AS country_name_fr, ken.name AS country_name_en,
         a.latitude, a.longitude, a.location_type, a.utc_offset, a.time_zone_id
  FROM airports a
  LEFT JOIN names afr ON afr.entity = 'airports' AND afr.code = a.airport AND afr.lang = 'FR'
  LEFT JOIN names aen ON aen.entity = 'airports' AND aen.code = a.airport AND aen.lang = 'EN'
  LEFT JOIN names cfr ON cfr.entity = 'cities' AND cfr.code = a.city AND cfr.lang = 'FR'
  LEFT JOIN names cen ON cen.entity = 'cities' AND cen.code = a.city AND cen.lang = 'EN'
  LEFT JOIN names kfr ON kfr.entity = 'countries' AND kfr.code = a.country AND kfr.lang = 'FR'
  LEFT JOIN names ken ON ken.entity = 'countries' AND ken.code = a.country AND ken.lang = 'EN')
SELECT airport, airport_name_en FROM airport_view WHERE airport_name_fr IS NULL
