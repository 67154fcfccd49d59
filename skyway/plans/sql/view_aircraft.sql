-- Aircraft with French and English names and the airline equipment code.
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
,
names AS (
  SELECT entity, code, lang, name FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, code, lang ORDER BY page_id, position, i) AS rn
    FROM items WHERE lang IS NOT NULL AND code IS NOT NULL AND name IS NOT NULL)
  WHERE rn = 1),
aircraft AS (
  SELECT aircraft_code, airline_equip_code FROM (
    SELECT json_extract_string(r, '$.AircraftCode') AS aircraft_code, json_extract_string(r, '$.AirlineEquipCode') AS airline_equip_code,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.AircraftCode') ORDER BY page_id, position) AS rn
    FROM records WHERE entity = 'aircraft' AND json_extract_string(r, '$.AircraftCode') IS NOT NULL) WHERE rn = 1)
SELECT a.aircraft_code, fr.name AS name_fr, en.name AS name_en, a.airline_equip_code
FROM aircraft a
LEFT JOIN names fr ON fr.entity = 'aircraft' AND fr.code = a.aircraft_code AND fr.lang = 'FR'
LEFT JOIN names en ON en.entity = 'aircraft' AND en.code = a.aircraft_code AND en.lang = 'EN'
