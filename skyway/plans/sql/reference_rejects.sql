-- Reference records left out of the dimensions, with every reason in check order.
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
airport_rejects AS (
  SELECT 'airports' AS entity, page_id, position, list_filter([
           CASE WHEN airport IS NULL THEN 'null_code' END,
           CASE WHEN city IS NULL THEN 'null_city' END,
           CASE WHEN country IS NULL THEN 'null_country' END,
           CASE WHEN latitude IS NULL THEN 'null_latitude' END,
           CASE WHEN longitude IS NULL THEN 'null_longitude' END,
           CASE WHEN location_type IS NULL
                  OR location_type NOT IN ('Airport', 'RailwayStation', 'BusStation', 'Off-Line Point', 'Harbour', 'Miscellaneous')
                THEN 'bad_location_type' END],
         lambda x: x IS NOT NULL) AS reasons
  FROM typed),
other_rejects AS (
  SELECT entity, page_id, position, ['null_code'] AS reasons FROM records
  WHERE entity <> 'airports' AND CASE entity WHEN 'countries' THEN json_extract_string(r, '$.CountryCode')
                                             WHEN 'cities' THEN json_extract_string(r, '$.CityCode')
                                             WHEN 'airlines' THEN json_extract_string(r, '$.AirlineID')
                                             WHEN 'aircraft' THEN json_extract_string(r, '$.AircraftCode') END IS NULL)
SELECT entity, page_id, position, reasons FROM airport_rejects WHERE len(reasons) > 0
UNION ALL
SELECT entity, page_id, position, reasons FROM other_rejects
