-- Per airport and language: the lowest name, with its record's position and country.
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
  SELECT page_id, entity, CASE WHEN json_type(node) = 'ARRAY' THEN node ELSE json_array(node) END AS a
  FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')),
idx AS (SELECT page_id, entity, a, unnest(generate_series(0, CAST(json_array_length(a) AS BIGINT) - 1)) AS i FROM arrays),
records AS (SELECT page_id, entity, CAST(i AS INTEGER) AS position, json_extract(a, '$[' || i || ']') AS r FROM idx),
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

SELECT airport, lang, label, latitude, longitude, country FROM (
  SELECT it.code AS airport, it.lang, it.name AS label,
         TRY_CAST(json_extract_string(rec.r, '$.Position.Coordinate.Latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(rec.r, '$.Position.Coordinate.Longitude') AS DOUBLE) AS longitude,
         json_extract_string(rec.r, '$.CountryCode') AS country,
         row_number() OVER (PARTITION BY it.code, it.lang ORDER BY it.name, it.page_id, it.position, it.i) AS rn
  FROM items it
  JOIN records rec ON rec.page_id = it.page_id AND rec.entity = it.entity AND rec.position = it.position
  WHERE it.entity = 'airports' AND it.code IS NOT NULL AND it.lang IS NOT NULL AND it.name IS NOT NULL)
WHERE rn = 1
