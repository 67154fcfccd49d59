"""What repeated fetches tell about a flight: its latest state, and every state before it.

A flight is fetched many times.  A sighting is one valid flight record of one
page, with the page's ``fetched_at``, ``page_id`` and the record's ``position``
there, which order the sightings of a flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyway.operators.flights import FLIGHT_COLUMNS

#: Sightings that agree here, NULLs being equal, are of one flight.
FLIGHT_KEY = ["operating_airline_id", "operating_flight_nb", "departure_airport_code", "arrival_airport_code",
              "departure_scheduled_datetime"]
STATE_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_KEY]
ORDER = ["fetched_at", "page_id", "position"]


def current_flights(sightings: DataFrame) -> DataFrame:
    """The last sighting of every flight, with all columns as seen then.

    One aggregation with partial maxima, so a flight fetched very often costs no
    more than others.
    """
    last = F.max(F.struct(*ORDER, *STATE_COLUMNS)).alias("last")
    return (sightings.groupBy(*FLIGHT_KEY).agg(last).select(*FLIGHT_KEY, "last.*")
            .select(*FLIGHT_COLUMNS, "fetched_at"))


def flight_versions(sightings: DataFrame) -> DataFrame:
    """Every state of a flight, from its first sighting until another state was seen.

    Adds ``version`` (from 1), ``valid_from``, ``valid_to`` (NULL for the last)
    and ``sightings``.  A state that comes back later is a new version.
    """
    in_order = Window.partitionBy(*FLIGHT_KEY).orderBy(*ORDER)
    state = F.struct(*STATE_COLUMNS)
    changed = (~F.lag(state).over(in_order).eqNullSafe(state)).cast("int")
    numbered = sightings.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    versions = (numbered.groupBy(*FLIGHT_KEY, "version")
                .agg(F.min(F.struct(*ORDER, *STATE_COLUMNS)).alias("first"), F.count(F.lit(1)).alias("sightings"))
                .select(*FLIGHT_KEY, "version", "first.*", "sightings").withColumnRenamed("fetched_at", "valid_from"))
    following = Window.partitionBy(*FLIGHT_KEY).orderBy("version")
    return (versions.withColumn("valid_to", F.lead("valid_from").over(following))
            .select(*FLIGHT_COLUMNS, "version", "valid_from", "valid_to", "sightings"))
