from datetime import datetime, timedelta

import pytest

from sparkworks.plans import graph, trips
from tests.oracle import assert_same

CASES = [
    (trips.trips_with_station_details, trips.TRIPS_WITH_STATION_DETAILS_SQL),
    (trips.duplicate_trip_ids, trips.DUPLICATE_TRIP_IDS_SQL),
    (trips.station_dock_combinations, trips.STATION_DOCK_COMBINATIONS_SQL),
    (trips.customer_trip_count, trips.CUSTOMER_TRIP_COUNT_SQL),
    (trips.trips_at_extreme_durations, trips.TRIPS_AT_EXTREME_DURATIONS_SQL),
    (trips.customer_trips_filtered, trips.CUSTOMER_TRIPS_FILTERED_SQL),
    (trips.trips_zip_in_range, trips.TRIPS_ZIP_IN_RANGE_SQL),
    (trips.trip_derived_columns, trips.TRIP_DERIVED_COLUMNS_SQL),
    (trips.station_coordinates, trips.STATION_COORDINATES_SQL),
    (trips.trip_endpoints_array, trips.TRIP_ENDPOINTS_ARRAY_SQL),
    (trips.stations_sorted, trips.STATIONS_SORTED_SQL),
    (trips.trips_per_landmark, trips.TRIPS_PER_LANDMARK_SQL),
    (trips.append_station_rows, trips.APPEND_STATION_ROWS_SQL),
    (trips.station_daily_trips, trips.STATION_DAILY_TRIPS_SQL),
    (trips.station_bike_balance, trips.STATION_BIKE_BALANCE_SQL),
    (trips.trip_last_arrival, trips.TRIP_LAST_ARRIVAL_SQL),
    (graph.trip_graph_size, graph.TRIP_GRAPH_SIZE_SQL),
    (graph.collapsed_routes, graph.COLLAPSED_ROUTES_SQL),
    (graph.station_in_degrees, graph.STATION_IN_DEGREES_SQL),
    (graph.station_out_degrees, graph.STATION_OUT_DEGREES_SQL),
    (graph.station_degrees, graph.STATION_DEGREES_SQL),
    (graph.top_routes, graph.TOP_ROUTES_SQL),
    (graph.degree_ratio, graph.DEGREE_RATIO_SQL),
    (graph.reciprocal_routes, graph.RECIPROCAL_ROUTES_SQL),
    (graph.trip_triplets, graph.TRIP_TRIPLETS_SQL),
    (graph.save_graph, graph.SAVE_GRAPH_SQL),
    (graph.triangle_count, graph.TRIANGLE_COUNT_SQL),
    (graph.landmark_distances, graph.LANDMARK_DISTANCES_SQL),
    (graph.transition_weights, graph.TRANSITION_WEIGHTS_SQL),
    (graph.shortest_paths, graph.SHORTEST_PATHS_SQL),
    (graph.bfs_levels, graph.BFS_LEVELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_trip_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def test_trips_that_end_before_they_start(spark, scratch):
    """Trips made up for the test, some of which end where they started, but earlier."""
    first = datetime(2024, 1, 1)
    rows = [(i, i * 7 % 3, first + timedelta(hours=i * 5 % 11), i * 7 % 3 if i % 4 else 1, first + timedelta(hours=i * 3 % 8)) for i in range(60)]
    df = spark.createDataFrame(rows, "trip_id long, start_terminal long, start_date timestamp_ntz, end_terminal long, end_date timestamp_ntz")
    df.unionByName(df.limit(9)).coalesce(1).write.parquet(f"{scratch}/trips.parquet")
    for job, sql in ((trips.trip_last_arrival, trips.TRIP_LAST_ARRIVAL_SQL), (trips.station_bike_balance, trips.STATION_BIKE_BALANCE_SQL)):
        assert_same(job(spark, scratch), scratch, sql.replace("FROM trips", f"FROM '{scratch}/trips.parquet/*.parquet'"))
