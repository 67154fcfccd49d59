"""Reference data: countries, cities, airports, airlines and aircraft.

Pages of the reference-data API hold up to 100 records of one entity under an
envelope path; the last step of the path is one object or an array.  Records
keep their arrival order ``(page_id, position)``, which decides every
"first record wins" rule below.  Dimensions are small and bounded by the
number of real-world codes, so they are joined by broadcast downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.functions.jsontext import as_json_array, unwrap_json_node
from skyway.functions.offsets import utc_offset_hours, utc_offset_minutes

#: Envelope path of the records of each entity in the reference-data API.
RECORD_PATHS = {
    "countries": "$.CountryResource.Countries.Country",
    "cities": "$.CityResource.Cities.City",
    "airports": "$.AirportResource.Airports.Airport",
    "airlines": "$.AirlineResource.Airlines.Airline",
    "aircraft": "$.AircraftResource.AircraftSummaries.AircraftSummary",
}

#: Field of each entity's record that holds its code.
KEY_FIELDS = {
    "countries": "CountryCode",
    "cities": "CityCode",
    "airports": "AirportCode",
    "airlines": "AirlineID",
    "aircraft": "AircraftCode",
}

#: Location types an airport row may have.
LOCATION_TYPES = ("Airport", "RailwayStation", "BusStation", "Off-Line Point", "Harbour", "Miscellaneous")

#: Spellings that are recoded, and the rank of each spelling on a code clash (lower wins).
LOCATION_RECODES = {"Rail Station": "RailwayStation", "Bus Station": "BusStation"}
_CLASH_RANK = {"Rail Station": 1, "Bus Station": 2}

_RECORD_SCHEMA = (
    "CountryCode string, CityCode string, AirportCode string, AirlineID string, "
    "AirlineID_ICAO string, AircraftCode string, AirlineEquipCode string, "
    "Position struct<Coordinate: struct<Latitude: string, Longitude: string>>, "
    "LocationType string, UtcOffset string, TimeZoneId string, "
    "Names struct<Name: string>"
)
_NAME_SCHEMA = "array<struct<`@LanguageCode`: string, `$`: string>>"


def unwrap_reference_records(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entity record: ``page_id, position, entity, lang, record`` and the page's columns in ``keep``.

    The record path is chosen by the page's entity; a page without its path
    gives no row, and a lone object counts as a one-record array.
    """
    node = F.lit(None).cast("array<string>")
    for entity, path in RECORD_PATHS.items():
        node = F.when(F.col("entity") == entity, unwrap_json_node(F.col("body"), path)).otherwise(node)
    return (pages.select("page_id", "entity", "lang", *keep, node.alias("records"))
            .select("page_id", "entity", "lang", *keep, F.posexplode("records").alias("position", "record"))
            .select("page_id", F.col("position").cast("int").alias("position"), "entity", "lang", "record", *keep))


def parse_reference_records(records: DataFrame) -> DataFrame:
    """Typed fields of every record plus ``code`` (its entity's key) and ``names``.

    Numbers are read as text and cast, so a quoted coordinate still counts.
    """
    parsed = records.withColumn("r", F.from_json("record", _RECORD_SCHEMA))
    code = F.lit(None).cast("string")
    for entity, field in KEY_FIELDS.items():
        code = F.when(F.col("entity") == entity, F.col(f"r.{field}")).otherwise(code)
    names_text = F.col("r.Names.Name")
    return parsed.select(
        "page_id", "position", "entity", "lang", "record",
        code.alias("code"),
        F.col("r.CountryCode").alias("country_code"),
        F.col("r.CityCode").alias("city_code"),
        F.col("r.AirlineID_ICAO").alias("airline_id_icao"),
        F.col("r.AirlineEquipCode").alias("airline_equip_code"),
        F.col("r.Position.Coordinate.Latitude").try_cast("double").alias("latitude"),
        F.col("r.Position.Coordinate.Longitude").try_cast("double").alias("longitude"),
        F.col("r.LocationType").alias("location_type_raw"),
        F.col("r.UtcOffset").alias("utc_offset_raw"),
        F.col("r.TimeZoneId").alias("time_zone_id"),
        F.when(names_text.isNotNull() & F.ltrim(names_text).rlike(r"^[\[{]"),
               F.from_json(as_json_array(names_text), _NAME_SCHEMA)).alias("names"),
    )


def _first_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the values of the earliest row in arrival order.

    ``min`` over a struct led by the order columns is a hash aggregate with a
    map-side partial step, so a key's rows are combined before the shuffle.
    """
    first = F.min(F.struct("page_id", "position", *values)).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"first.{v}").alias(v) for v in values])


def dim_countries(parsed: DataFrame) -> DataFrame:
    """Distinct non-NULL country codes of country records, over both languages."""
    return (parsed.filter((F.col("entity") == "countries") & F.col("code").isNotNull())
            .select(F.col("code")).distinct())


def dim_cities(parsed: DataFrame) -> DataFrame:
    """City code and its country; the first record of a code wins."""
    rows = parsed.filter((F.col("entity") == "cities") & F.col("code").isNotNull())
    return (_first_per_key(rows.withColumnRenamed("code", "city").withColumnRenamed("country_code", "country"),
                           ["city"], ["country"]))


def dim_airlines(parsed: DataFrame) -> DataFrame:
    """Airline id and ICAO id; the first record of an id wins."""
    rows = parsed.filter((F.col("entity") == "airlines") & F.col("code").isNotNull())
    return _first_per_key(rows.withColumnRenamed("code", "airline_id"), ["airline_id"], ["airline_id_icao"])


def dim_aircraft(parsed: DataFrame) -> DataFrame:
    """Aircraft code and airline equipment code; the first record of a code wins."""
    rows = parsed.filter((F.col("entity") == "aircraft") & F.col("code").isNotNull())
    return _first_per_key(rows.withColumnRenamed("code", "aircraft_code"), ["aircraft_code"],
                          ["airline_equip_code"])


def airport_candidates(parsed: DataFrame) -> DataFrame:
    """Airport records with their validation reasons and clash rank."""
    raw_type = F.col("location_type_raw")
    location_type = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in LOCATION_RECODES.items() for x in kv]),
                                            raw_type), raw_type)
    rank = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in _CLASH_RANK.items() for x in kv]), raw_type),
                      F.lit(0))
    checks = [
        (F.col("code").isNull(), "null_code"),
        (F.col("city_code").isNull(), "null_city"),
        (F.col("country_code").isNull(), "null_country"),
        (F.col("latitude").isNull(), "null_latitude"),
        (F.col("longitude").isNull(), "null_longitude"),
        (~F.coalesce(location_type.isin(*LOCATION_TYPES), F.lit(False)), "bad_location_type"),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    return (parsed.filter(F.col("entity") == "airports")
            .select("page_id", "position", "record",
                    F.col("code").alias("airport"), F.col("city_code").alias("city"),
                    F.col("country_code").alias("country"), "latitude", "longitude",
                    location_type.alias("location_type"),
                    utc_offset_hours("utc_offset_raw").alias("utc_offset"),
                    utc_offset_minutes("utc_offset_raw").alias("utc_offset_minutes"),
                    "time_zone_id", rank.alias("clash_rank"), reasons.alias("reasons")))


AIRPORT_COLUMNS = ["airport", "city", "country", "latitude", "longitude", "location_type",
                   "utc_offset", "utc_offset_minutes", "time_zone_id"]


def dim_airports(parsed: DataFrame) -> DataFrame:
    """Valid airports, one per code: canonical spelling beats Rail Station beats Bus Station."""
    valid = airport_candidates(parsed).filter(F.size("reasons") == 0)
    best = F.min(F.struct("clash_rank", "page_id", "position", *AIRPORT_COLUMNS[1:])).alias("best")
    return (valid.groupBy("airport").agg(best)
            .select("airport", *[F.col(f"best.{c}").alias(c) for c in AIRPORT_COLUMNS[1:]]))


def reference_rejects(parsed: DataFrame) -> DataFrame:
    """Records failing key or type checks: ``entity, page_id, position, reasons, record``."""
    airports = (airport_candidates(parsed).filter(F.size("reasons") > 0)
                .select(F.lit("airports").alias("entity"), "page_id", "position", "reasons", "record"))
    others = (parsed.filter((F.col("entity") != "airports") & F.col("code").isNull())
              .select("entity", "page_id", "position", F.array(F.lit("null_code")).alias("reasons"), "record"))
    return airports.unionByName(others)


def name_items(parsed: DataFrame) -> DataFrame:
    """Every name object of every record, with its index inside the record."""
    return (parsed.select("page_id", "position", "entity", "code",
                          F.posexplode_outer("names").alias("name_index", "item"))
            .select("page_id", "position", "entity", "code", "name_index",
                    F.col("item.`@LanguageCode`").alias("lang"), F.col("item.`$`").alias("name")))


def dim_names(parsed: DataFrame) -> DataFrame:
    """``(entity, code, lang, name)``; the first name in arrival order wins per key."""
    items = name_items(parsed).filter(F.col("code").isNotNull() & F.col("lang").isNotNull()
                                      & F.col("name").isNotNull())
    first = F.min(F.struct("page_id", "position", "name_index", "name")).alias("first")
    return items.groupBy("entity", "code", "lang").agg(first).select("entity", "code", "lang", "first.name")


def dim_languages(parsed: DataFrame) -> DataFrame:
    """Distinct non-NULL language codes found in any record's names."""
    return (name_items(parsed).filter(F.col("lang").isNotNull())
            .select(F.col("lang").alias("code")).distinct())


def language_coverage(parsed: DataFrame) -> DataFrame:
    """Name items and distinct record codes per entity and language (NULL language included)."""
    return (name_items(parsed).groupBy("entity", "lang")
            .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("code").alias("codes")))


def airport_labels(parsed: DataFrame) -> DataFrame:
    """Per airport and language, the lowest name with that record's position and country."""
    items = (name_items(parsed).filter((F.col("entity") == "airports") & F.col("code").isNotNull()
                                       & F.col("lang").isNotNull() & F.col("name").isNotNull()))
    located = items.join(parsed.filter(F.col("entity") == "airports")
                         .select("page_id", "position", "latitude", "longitude", "country_code"),
                         ["page_id", "position"])
    best = F.min(F.struct("name", "page_id", "position", "name_index", "latitude", "longitude",
                          "country_code")).alias("best")
    return (located.groupBy(F.col("code").alias("airport"), "lang").agg(best)
            .select("airport", "lang", F.col("best.name").alias("label"), F.col("best.latitude").alias("latitude"),
                    F.col("best.longitude").alias("longitude"), F.col("best.country_code").alias("country")))


def names_wide(names: DataFrame, entity: str) -> DataFrame:
    """French and English names of one entity as ``code, name_fr, name_en`` (one pass, no fallback)."""
    rows = names.filter((F.col("entity") == entity) & F.col("lang").isin("FR", "EN"))
    return rows.groupBy("code").agg(
        F.max(F.when(F.col("lang") == "FR", F.col("name"))).alias("name_fr"),
        F.max(F.when(F.col("lang") == "EN", F.col("name"))).alias("name_en"))


def view_countries(countries: DataFrame, names: DataFrame) -> DataFrame:
    return countries.join(names_wide(names, "countries"), "code", "left").select(
        "code", "name_fr", "name_en")


def view_cities(cities: DataFrame, names: DataFrame) -> DataFrame:
    city_names = names_wide(names, "cities").select(F.col("code").alias("city"),
                                                    F.col("name_fr").alias("city_name_fr"),
                                                    F.col("name_en").alias("city_name_en"))
    country_names = names_wide(names, "countries").select(F.col("code").alias("country"),
                                                          F.col("name_fr").alias("country_name_fr"),
                                                          F.col("name_en").alias("country_name_en"))
    return (cities.join(city_names, "city", "left")
            .join(country_names, "country", "left")
            .select("city", "country", "city_name_fr", "city_name_en", "country_name_fr", "country_name_en"))


def view_airports(airports: DataFrame, names: DataFrame) -> DataFrame:
    """Airports with airport, city and country names; the country is the airport's own."""
    airport_names = names_wide(names, "airports").select(F.col("code").alias("airport"),
                                                         F.col("name_fr").alias("airport_name_fr"),
                                                         F.col("name_en").alias("airport_name_en"))
    city_names = names_wide(names, "cities").select(F.col("code").alias("city"),
                                                    F.col("name_fr").alias("city_name_fr"),
                                                    F.col("name_en").alias("city_name_en"))
    country_names = names_wide(names, "countries").select(F.col("code").alias("country"),
                                                          F.col("name_fr").alias("country_name_fr"),
                                                          F.col("name_en").alias("country_name_en"))
    return (airports.join(airport_names, "airport", "left")
            .join(city_names, "city", "left")
            .join(country_names, "country", "left")
            .select("airport", "airport_name_fr", "airport_name_en", "city_name_fr", "city_name_en",
                    "country_name_fr", "country_name_en", "latitude", "longitude", "location_type",
                    "utc_offset", "time_zone_id"))


def view_airlines(airlines: DataFrame, names: DataFrame) -> DataFrame:
    wide = names_wide(names, "airlines").withColumnRenamed("code", "airline_id")
    return airlines.join(wide, "airline_id", "left").select(
        "airline_id", "airline_id_icao", "name_fr", "name_en")


def view_aircraft(aircraft: DataFrame, names: DataFrame) -> DataFrame:
    wide = names_wide(names, "aircraft").withColumnRenamed("code", "aircraft_code")
    return aircraft.join(wide, "aircraft_code", "left").select(
        "aircraft_code", "name_fr", "name_en", "airline_equip_code")


def count_by(df: DataFrame, keys: list[str], where=None, name: str = "rows") -> DataFrame:
    """Row counts per key (NULL is a group), optionally over a filter."""
    rows = df.filter(where) if where is not None else df
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def select_rows(df: DataFrame, columns: list[str] | None = None, where: dict | None = None) -> DataFrame:
    """Read API over a table: equality, NULL / NOT NULL and list filters, then a projection.

    ``where`` maps a column to a value, a list of values, ``"is.null"`` or ``"not.null"``.
    """
    out = df
    for column, wanted in (where or {}).items():
        c = F.col(column)
        if wanted == "is.null":
            out = out.filter(c.isNull())
        elif wanted == "not.null":
            out = out.filter(c.isNotNull())
        elif isinstance(wanted, (list, tuple, set)):
            out = out.filter(c.isin(*wanted))
        else:
            out = out.filter(c == F.lit(wanted))
    return out.select(*columns) if columns else out
