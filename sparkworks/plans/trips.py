"""Jobs over the bike-share tables ``stations`` and ``trips``: joins,
filters, derived columns, orderings, SQL over views and catalog appends."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.numbers import seconds_between, whole_number
from sparkworks.operators import relational as rel
from sparkworks.operators.forecast import weekly_forecast
from sparkworks.operators.ordering import with_position
from sparkworks.operators.timeline import last_before, running_extremes
from sparkworks.session import fresh_name, fresh_path, materialize
from sparkworks.sources import catalog
from sparkworks.sources.tables import read_table


def _stations(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def _trips(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def trips_with_station_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trips row joined to its start station's record; station columns
    that clash with trip columns carry the ``station_`` prefix."""
    trips = _trips(spark, base_dir).select("trip_id", "start_terminal", "start_date", "start_station")
    stations = _stations(spark, base_dir).select("station_id", "name", "landmark", "dockcount")
    joined = rel.inner_join(trips, stations.select(F.col("station_id"), F.col("name").alias("station_name"),
                                                   F.col("landmark").alias("station_landmark"),
                                                   F.col("dockcount").alias("station_dockcount")),
                            [("start_terminal", "station_id")], right_prefix="station_")
    return joined.select("trip_id", "start_terminal", "start_date", "start_station",
                         "station_name", "station_landmark", "station_dockcount")


TRIPS_WITH_STATION_DETAILS_SQL = """
SELECT t.trip_id, t.start_terminal, t.start_date, t.start_station,
       s.name AS station_name, s.landmark AS station_landmark, s.dockcount AS station_dockcount
FROM trips t JOIN stations s ON t.start_terminal = s.station_id
"""


def duplicate_trip_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids on more than one row, with their row counts."""
    return rel.duplicate_keys(_trips(spark, base_dir).select("trip_id"), ["trip_id"], "n")


DUPLICATE_TRIP_IDS_SQL = """
SELECT trip_id, count(*)::BIGINT AS n FROM trips GROUP BY trip_id HAVING count(*) > 1
"""


def station_dock_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (landmark, dockcount) pairs numbered in order of landmark
    (nulls first) then dockcount."""
    combos = _stations(spark, base_dir).select("landmark", "dockcount").distinct()
    return with_position(combos, [F.col("landmark").asc_nulls_first(), F.col("dockcount").asc_nulls_first()]) \
        .select("pos", "landmark", "dockcount")


STATION_DOCK_COMBINATIONS_SQL = """
SELECT row_number() OVER (ORDER BY landmark ASC NULLS FIRST, dockcount ASC NULLS FIRST)::BIGINT AS pos,
       landmark, dockcount
FROM (SELECT DISTINCT landmark, dockcount FROM stations)
"""


def customer_trip_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips rows, as stored, by casual customers."""
    return _trips(spark, base_dir).where(F.col("subscriber_type") == "Customer") \
        .agg(F.count(F.lit(1)).alias("n"))


CUSTOMER_TRIP_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM trips WHERE subscriber_type = 'Customer'
"""


def trips_at_extreme_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips rows with the shortest or the longest duration."""
    trips = _trips(spark, base_dir).select("trip_id", "duration", "start_terminal", "end_terminal")
    return rel.rows_at_extremes(trips, "duration")


TRIPS_AT_EXTREME_DURATIONS_SQL = """
SELECT trip_id, duration, start_terminal, end_terminal FROM trips
WHERE duration = (SELECT min(duration) FROM trips) OR duration = (SELECT max(duration) FROM trips)
"""


def customer_trips_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer trips that start at terminal 2 or 3 or end at terminal 2."""
    t = _trips(spark, base_dir)
    cond = (F.col("subscriber_type") == "Customer") & (
        F.col("start_terminal").isin(2, 3) | (F.col("end_terminal") == 2))
    return t.where(cond).select("trip_id", "start_terminal", "end_terminal", "subscriber_type")


CUSTOMER_TRIPS_FILTERED_SQL = """
SELECT trip_id, start_terminal, end_terminal, subscriber_type FROM trips
WHERE subscriber_type = 'Customer' AND (start_terminal IN (2, 3) OR end_terminal = 2)
"""


def trips_zip_in_range(spark: SparkSession, base_dir: str, above: int = 30000, below: int = 60000) -> DataFrame:
    """Trips whose zip code, read as a whole number, lies strictly between
    ``above`` and ``below``; text that is not a whole number never matches."""
    t = _trips(spark, base_dir).select("trip_id", "zip_code", whole_number("zip_code").alias("zip_num"))
    return t.where((F.col("zip_num") > above) & (F.col("zip_num") < below))


TRIPS_ZIP_IN_RANGE_SQL = r"""
SELECT trip_id, zip_code, zip_num FROM (
  SELECT trip_id, zip_code,
         CASE WHEN regexp_matches(zip_code, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(zip_code) AS BIGINT) END AS zip_num
  FROM trips)
WHERE zip_num > 30000 AND zip_num < 60000
"""


def trip_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes, recorded span in whole seconds (truncated toward zero) and
    their ratio, null for a zero span, for every trips row."""
    span = seconds_between("start_date", "end_date").cast("bigint")
    return (_trips(spark, base_dir).select("trip_id", "duration", span.alias("span_s"))
            .select("trip_id", (F.col("duration") / F.lit(60.0)).alias("minutes"), "span_s",
                    F.when(F.col("span_s") != 0, F.col("duration").cast("double") / F.col("span_s")).alias("ratio")))


TRIP_DERIVED_COLUMNS_SQL = """
SELECT trip_id, duration / 60.0 AS minutes, span_s,
       CASE WHEN span_s <> 0 THEN duration::DOUBLE / span_s END AS ratio
FROM (SELECT trip_id, duration,
             (CASE WHEN end_date >= start_date
                   THEN floor((epoch_us(end_date) - epoch_us(start_date)) / 1000000)
                   ELSE -floor((epoch_us(start_date) - epoch_us(end_date)) / 1000000) END)::BIGINT AS span_s
      FROM trips)
"""


def station_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's latitude and longitude packed into one struct."""
    return _stations(spark, base_dir).select("station_id", rel.pack_struct(["lat", "long"], "loc"))


STATION_COORDINATES_SQL = """
SELECT station_id, {'lat': lat, 'long': long} AS loc FROM stations
"""


def trip_endpoints_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trips row's start and end terminals as a two-element array."""
    return _trips(spark, base_dir).select("trip_id", rel.pack_array(["start_terminal", "end_terminal"], "ends"))


TRIP_ENDPOINTS_ARRAY_SQL = """
SELECT trip_id, [start_terminal, end_terminal] AS ends FROM trips
"""


def stations_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations numbered in order of landmark (nulls first) then id."""
    s = _stations(spark, base_dir).select("station_id", "landmark", "name")
    return with_position(s, [F.col("landmark").asc_nulls_first(), F.col("station_id")]) \
        .select("pos", "station_id", "landmark", "name")


STATIONS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY landmark ASC NULLS FIRST, station_id)::BIGINT AS pos,
       station_id, landmark, name
FROM stations
"""


def trips_per_landmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips (one per trip id) and distinct start stations per city, by SQL
    over named views of trips and stations."""
    return catalog.sql_over_views(spark, """
        SELECT s.landmark, count(*) AS n_trips, count(DISTINCT t.start_terminal) AS n_stations
        FROM (SELECT DISTINCT trip_id, start_terminal FROM {trips}) t
        JOIN {stations} s ON t.start_terminal = s.station_id
        GROUP BY s.landmark
    """, trips=_trips(spark, base_dir), stations=_stations(spark, base_dir))


TRIPS_PER_LANDMARK_SQL = """
SELECT s.landmark, count(*)::BIGINT AS n_trips, count(DISTINCT t.start_terminal)::BIGINT AS n_stations
FROM (SELECT DISTINCT trip_id, start_terminal FROM trips) t
JOIN stations s ON t.start_terminal = s.station_id
GROUP BY s.landmark
"""

# The two stations appended by default: id, name, lat, long, dockcount,
# landmark, installation date.
DEFAULT_NEW_STATIONS = (
    (9000000001, "Test Dock A", 37.0, -122.0, 10, None, "1/1/2024"),
    (9000000002, "Test Dock B", 37.1, -122.1, 12, "Oakridge", "1/2/2024"),
)


def append_station_rows(spark: SparkSession, base_dir: str, rows=DEFAULT_NEW_STATIONS) -> DataFrame:
    """Load stations into a warehouse table, insert literal rows into it
    (typed by the table's schema) and return the table."""
    name = fresh_name("stations")
    catalog.save_table(_stations(spark, base_dir), name, fresh_path(spark, name))
    catalog.append_rows(spark, name, rows)
    return spark.table(name)


APPEND_STATION_ROWS_SQL = """
SELECT * FROM stations
UNION ALL SELECT 9000000001, 'Test Dock A', 37.0, -122.0, 10, NULL, '1/1/2024'
UNION ALL SELECT 9000000002, 'Test Dock B', 37.1, -122.1, 12, 'Oakridge', '1/2/2024'
"""


def station_daily_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per start terminal and the calendar day on which they start;
    repeated rows of a trip count once."""
    starts = _trips(spark, base_dir).select("trip_id", "start_terminal", F.col("start_date").cast("date").alias("day"))
    return starts.distinct().groupBy("start_terminal", "day").agg(F.count(F.lit(1)).alias("n"))


STATION_DAILY_TRIPS_SQL = """
SELECT start_terminal, day, count(*)::BIGINT AS n
FROM (SELECT DISTINCT trip_id, start_terminal, start_date::DATE AS day FROM trips) GROUP BY start_terminal, day
"""


def _single_trips(spark, base_dir) -> DataFrame:
    """Each trip once; repeated rows of a trip are copies."""
    return (_trips(spark, base_dir).select("trip_id", "start_terminal", "start_date", "end_terminal", "end_date")
            .dropDuplicates(["trip_id"]))


def station_bike_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How low and high each terminal's stock of bikes goes from 0 on, when it
    is lowest for the first time, and where it ends."""
    moves = F.array(F.struct(F.col("start_terminal").alias("key"), F.col("start_date").alias("at"), F.lit(-1).alias("change")),
                    F.struct(F.col("end_terminal").alias("key"), F.col("end_date").alias("at"), F.lit(1).alias("change")))
    return running_extremes(_single_trips(spark, base_dir).select(F.inline(moves))).withColumnRenamed("key", "id")


STATION_BIKE_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
e AS (SELECT start_terminal AS id, start_date AS moment, -1 AS change FROM t UNION ALL SELECT end_terminal, end_date, 1 FROM t),
m AS (SELECT id, moment, sum(change) AS change FROM e GROUP BY id, moment),
l AS (SELECT id, moment, sum(change) OVER (PARTITION BY id ORDER BY moment) AS level, change FROM m)
SELECT id, least(min(level), 0)::BIGINT AS low, greatest(max(level), 0)::BIGINT AS high,
       CASE WHEN min(level) < 0 THEN arg_min(moment, (level, moment)) END AS low_at, sum(change)::BIGINT AS net
FROM l GROUP BY id
"""


def trip_last_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each trip, the last other trip that ended at its start terminal
    before it left; of several at once, the one with the smallest id."""
    trips = _single_trips(spark, base_dir)
    tie = -F.col("trip_id")
    arrivals = trips.select(F.col("end_terminal").alias("key"), F.col("end_date").alias("at"), tie.alias("tie"), F.struct("trip_id", "end_date").alias("event"))
    # A departure comes before all arrivals of its moment.
    leaving = F.struct("trip_id", "start_terminal", "start_date", F.lit(False).alias("own"))
    departures = trips.select(F.col("start_terminal").alias("key"), F.col("start_date").alias("at"), F.lit(-(1 << 63)).alias("tie"), leaving.alias("probe"))
    # A trip recorded to end before it began can be its own last arrival; then the one before that counts.
    backwards = (trips.where("start_terminal = end_terminal and end_date < start_date")
                 .select(F.col("end_terminal").alias("key"), F.col("end_date").alias("at"), tie.alias("tie"), leaving.withField("own", F.lit(True)).alias("probe")))
    found = last_before(departures.unionByName(backwards), arrivals)
    probe, own = F.col("probe"), F.col("probe.own")
    both = (found.groupBy(probe["trip_id"].alias("trip_id"), probe["start_terminal"].alias("start_terminal"), probe["start_date"].alias("start_date"))
            .agg(F.max(F.when(~own, F.col("found"))).alias("last"), F.max(F.when(own, F.col("found"))).alias("before_own")))
    arrival = F.when(F.col("last.trip_id") == F.col("trip_id"), F.col("before_own")).otherwise(F.col("last"))
    return both.select("trip_id", "start_terminal", "start_date", arrival["trip_id"].alias("arrival_id"), arrival["end_date"].alias("arrived_at"))


TRIP_LAST_ARRIVAL_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT t.trip_id, t.start_terminal, t.start_date, arg_max(a.trip_id, (a.end_date, -a.trip_id)) AS arrival_id, max(a.end_date) AS arrived_at
FROM t LEFT JOIN t a ON a.end_terminal = t.start_terminal AND a.end_date < t.start_date AND a.trip_id <> t.trip_id
GROUP BY t.trip_id, t.start_terminal, t.start_date
"""


def station_demand_forecast(spark: SparkSession, base_dir: str, from_day: date | None = None) -> DataFrame:
    """Departures of each terminal on each of four weeks, forecast from all
    earlier days, beside the real ones.  By default these are the last weeks."""
    daily = materialize(station_daily_trips(spark, base_dir).where("day is not null"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("start_terminal", "day", F.lit(0.0).alias("forecast"), "n")
    return weekly_forecast(daily, "start_terminal", first, from_day or last - timedelta(27))
