-- Cities per country over the cities dimension.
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
records AS (SELECT page_id, entity, lang, CAST(i AS INTEGER) AS position, json_extract(a, '$[' || i || ']') AS r FROM idx), cities AS (
  SELECT city, country FROM (
    SELECT json_extract_string(r, '$.CityCode') AS city, json_extract_string(r, '$.CountryCode') AS country,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.CityCode') ORDER BY page_id, position) AS rn
    FROM records WHERE entity = 'cities' AND json_extract_string(r, '$.CityCode') IS NOT NULL) WHERE rn = 1
)
SELECT country, count(*) AS cities FROM cities GROUP BY country
