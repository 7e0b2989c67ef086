"""Exact nearest-neighbour search and spatial clustering.

Candidates are pruned by grid cell bounding boxes before points are compared, so a dense area
adds a few more boxes instead of requiring an all-pairs comparison.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from zonewatt.functions.geo import (
    AXES,
    bounding_box,
    chord_km,
    great_circle_km,
    max_box_distance,
    grid_cell,
    is_valid_coordinate,
    min_box_distance,
    point_box,
    position_km,
)
from zonewatt.functions.times import hour_number
from zonewatt.operators.columns import union_by_name
from zonewatt.operators.components import connected_components
from zonewatt.operators.joins import join_lookup
from zonewatt.operators.weather import (
    get_latest_observations,
    get_measure_names,
    map_points_to_zones,
    get_zone_points,
)
from zonewatt.schemas import POINT_KEY
from zonewatt.session import get_shuffle_partitions
from zonewatt.workspace import materialize

TIE_KM = 1e-9
# Cells with more points than this are subdivided instead of being compared point by point.
MAX_CELL_POINTS = 64
_SLACK_KM = 2 * TIE_KM
# Tile width in search radii. Points in the same tile share one copy of their stations' weather.
_TILE_RADII = 16
# Each tile is salted by hour into this many slices to spread dense tiles across tasks.
_TIME_SLICES = 32
_TASK_ROWS = 250_000
_STATION = ["point_lat", "point_lon"]


def _with_cartesian_position(points_df: DataFrame) -> DataFrame:
    lat, lon = col("lat"), col("lon")
    distinct_df = (
        points_df.select(lat, lon).filter(is_valid_coordinate(lat, lon)).distinct()
    )
    return distinct_df.withColumns(position_km(lat, lon))


def _explode_to_nearby_cells(
    rows: DataFrame, box: Column, radius_km: float, side_km: float
) -> DataFrame:
    """Explode each row to every grid ``cell`` that may be within ``radius_km`` of its box."""
    for axis in AXES:
        min_index = floor((box["low"][axis] - radius_km - _SLACK_KM) / side_km)
        max_index = floor((box["high"][axis] + radius_km + _SLACK_KM) / side_km)
        rows = rows.withColumn(f"cell_{axis}", explode(sequence(min_index, max_index)))
    cell = struct(*(col(f"cell_{axis}").alias(axis) for axis in AXES))
    return rows.withColumn("cell", cell).drop(*(f"cell_{axis}" for axis in AXES))


def find_nearest_observed_points(
    zones: DataFrame, observations: DataFrame, max_km: float = 50.0
) -> DataFrame:
    """Find the nearest observed point within ``max_km`` for each zone that has no observations.

    Ties are broken by lowest latitude, then lowest longitude.
    """
    observed_df = materialize(observations.select(*POINT_KEY).distinct())
    unmatched_df = materialize(
        get_zone_points(zones).join(observed_df, list(POINT_KEY), "anti")
    )
    nearest_df = _find_k_nearest_points(unmatched_df, observed_df, 1, max_km).drop(
        "rank"
    )
    return unmatched_df.join(nearest_df, list(POINT_KEY), "left").drop(*POINT_KEY)


def impute_weather_from_stations(
    zones: DataFrame, observations: DataFrame, n_stations: int = 4, max_km: float = 50.0
) -> DataFrame:
    """Impute each measure per zone and hour from the nearest station with a non-null value.

    ``distance_km`` is the distance to the farthest station that supplied a value.
    """
    latest_df = materialize(get_latest_observations(observations))
    stations_df = materialize(latest_df.select(*POINT_KEY).distinct())
    zones = materialize(get_zone_points(zones))
    links_df = materialize(
        _find_k_nearest_points(zones, stations_df, n_stations, max_km)
    )
    station_weather_df = latest_df.withColumnsRenamed(
        {name: f"point_{name}" for name in POINT_KEY}
    )

    def get_nearest_value(column: str, measure: str) -> Column:
        return min_by(column, when(col(measure).isNotNull(), col("rank")))

    measures = get_measure_names(observations)
    distances = array(*(get_nearest_value("distance_km", name) for name in measures))
    imputed_df = (
        _join_by_tile(station_weather_df, links_df, _TILE_RADII * max_km)
        .groupBy("tile", "slice", *POINT_KEY, col("time").alias("timestamp"))
        .agg(
            *(get_nearest_value(name, name).alias(name) for name in measures),
            array_max(distances).alias("distance_km"),
        )
    )
    return map_points_to_zones(imputed_df.drop("tile", "slice"), zones)


def _join_by_tile(
    station_weather_df: DataFrame, links_df: DataFrame, side_km: float
) -> DataFrame:
    """Join materialized weather to point-station links, partitioned by ``tile`` and ``slice``.

    A row is shuffled once per tile that uses it, and only then replicated to that tile's points.
    All rows for a point and time share a partition, so grouping them needs no further shuffle.
    """
    tiled_links_df = links_df.withColumns(position_km(col("lat"), col("lon"))).select(
        *_STATION,
        xxhash64(grid_cell(side_km)).alias("tile"),
        struct(*POINT_KEY, "distance_km", "rank").alias("link"),
    )
    station_tiles_df = materialize(tiled_links_df.select(*_STATION, "tile").distinct())
    time_slice = zeroifnull(pmod(hour_number(col("time")), lit(_TIME_SLICES)))
    all_slices = explode(sequence(lit(0), lit(_TIME_SLICES - 1)))
    n_partitions = max(
        get_shuffle_partitions(links_df.sparkSession),
        station_weather_df.count() // _TASK_ROWS,
    )
    station_window = Window.partitionBy("tile", "slice", *_STATION)
    return (
        join_lookup(station_weather_df, station_tiles_df, _STATION)
        .withColumn("slice", time_slice)
        .unionByName(
            tiled_links_df.withColumn("slice", all_slices), allowMissingColumns=True
        )
        .repartition(n_partitions, "tile", "slice")
        .withColumn("links", collect_list("link").over(station_window))
        .filter(col("link").isNull())
        .select("tile", "slice", *station_weather_df.columns, inline("links"))
    )


def _find_k_nearest_points(
    origins_df: DataFrame, points_df: DataFrame, k: int, max_km: float
) -> DataFrame:
    """Return the ``k`` nearest points within ``max_km`` of each distinct origin, with a ``rank``."""
    candidates_df = _with_cartesian_position(points_df)
    side_km = 2 * max_km
    search_df = _explode_to_nearby_cells(
        _with_cartesian_position(origins_df), point_box(), max_km, side_km
    )
    while side_km > TIE_KM and _has_oversized_cells(candidates_df, side_km):
        search_df = _refine_search_cells(
            search_df, candidates_df, k, side_km, side_km / 4
        )
        side_km /= 4

    cell_points_df = candidates_df.select(
        grid_cell(side_km).alias("cell"),
        *(col(name).alias(f"point_{name}") for name in POINT_KEY),
    )
    distance = col("distance_km")
    origin_window = Window.partitionBy(*POINT_KEY)
    distance_window = origin_window.orderBy(distance)
    rank_window = origin_window.orderBy("ring", "point_lat", "point_lon")
    return (
        search_df.join(cell_points_df, "cell")
        .withColumn(
            "distance_km",
            great_circle_km(*map(col, (*POINT_KEY, "point_lat", "point_lon"))),
        )
        .filter(distance <= max_km)
        .withColumn(
            "is_farther", distance > lag(distance).over(distance_window) + TIE_KM
        )
        .withColumn("ring", count_if("is_farther").over(distance_window))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select(*POINT_KEY, "point_lat", "point_lon", distance, "rank")
    )


def _has_oversized_cells(points_df: DataFrame, side_km: float) -> bool:
    cell_counts_df = points_df.groupBy(grid_cell(side_km)).count()
    return not cell_counts_df.filter(col("count") > MAX_CELL_POINTS).isEmpty()


def _refine_search_cells(
    search_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    side_km: float,
    subcell_side_km: float,
) -> DataFrame:
    """Narrow each origin's search to the subcells that may contain one of its ``k`` nearest points."""
    subcells_df = candidates_df.groupBy(
        grid_cell(side_km).alias("cell"), grid_cell(subcell_side_km).alias("finer")
    ).agg(bounding_box().alias("box"), count("*").alias("n"))
    box = col("box")
    max_distance = col("reach")
    origin_window = Window.partitionBy(*POINT_KEY)
    candidate_bound = when(col("n_within") >= k, max_distance).otherwise(math.inf)
    kth_distance_bound = F.min(candidate_bound).over(origin_window)
    return (
        search_df.join(subcells_df, "cell")
        .withColumn("reach", max_box_distance(point_box(), box))
        .withColumn("n_within", F.sum("n").over(origin_window.orderBy(max_distance)))
        .withColumn(
            "may_hold",
            min_box_distance(point_box(), box) <= kth_distance_bound + _SLACK_KM,
        )
        .filter("may_hold")
        .select(*POINT_KEY, *AXES, col("finer").alias("cell"))
    )


def cluster_weather_regions(zones: DataFrame, link_km: float = 3.0) -> DataFrame:
    """Cluster zones by single linkage within ``link_km``, naming each region by its lowest zone.

    Grid cells are small enough that all points in a cell are linked, which reduces the problem to
    finding connected components in a graph of cells.
    """
    radius_km = chord_km(link_km)
    side_km = (radius_km - _SLACK_KM) / math.sqrt(3)
    zone_points_df = materialize(get_zone_points(zones))
    points_df = materialize(
        _with_cartesian_position(zone_points_df).withColumn("node", grid_cell(side_km))
    )
    components_df = connected_components(
        _find_linked_cells(points_df, side_km, radius_km)
    )
    members_df = materialize(
        zone_points_df.join(points_df, list(POINT_KEY))
        .join(components_df, "node", "left")
        .select("zone", *POINT_KEY, coalesce("component", "node").alias("component"))
    )
    regions_df = members_df.groupBy("component").agg(
        F.min("zone").alias("region"),
        count("*").alias("n_zones"),
        count_distinct(*POINT_KEY).alias("n_points"),
    )
    labelled_df = members_df.join(materialize(regions_df), "component")
    return labelled_df.select("zone", "region", "n_zones", "n_points")


def _find_linked_cells(
    points_df: DataFrame, side_km: float, radius_km: float
) -> DataFrame:
    """Find the pairs of cells, ``a`` and ``b``, with points within ``radius_km`` of each other.

    Bounding boxes resolve most pairs. Of the rest, small cells are compared point by point and
    dense cells are subdivided until their boxes resolve the pair or they are small enough.
    """
    a, b = col("a"), col("b")
    nodes = (a["node"].alias("node_a"), b["node"].alias("node_b"))
    is_confirmed = max_box_distance(a["box"], b["box"]) <= radius_km
    is_small = a["n"] * b["n"] <= MAX_CELL_POINTS**2

    cells_df = _cell_bounding_boxes(points_df, 4 * side_km, side_km)
    pairs_df = (
        _explode_to_nearby_cells(
            cells_df.select(col("part").alias("a")), a["box"], radius_km, 4 * side_km
        )
        .join(cells_df.toDF("cell", "b"), "cell")
        .filter(a["node"] < b["node"])
    )
    edge_dfs = []
    while True:
        candidates_df = pairs_df.filter(
            min_box_distance(a["box"], b["box"]) <= radius_km
        )
        candidates_df = materialize(candidates_df.select(*nodes, a, b))
        confirmed_df = candidates_df.filter(is_confirmed).select("node_a", "node_b")
        pending_df = candidates_df.join(confirmed_df, ["node_a", "node_b"], "anti")
        edge_dfs += [
            confirmed_df,
            _link_cells_by_point_distance(
                pending_df.filter(is_small), points_df, side_km, radius_km
            ),
        ]
        dense_pairs_df = pending_df.filter(~is_small).select(
            a["cell"].alias("in_a"), b["cell"].alias("in_b")
        )
        if dense_pairs_df.isEmpty():
            return union_by_name(edge_dfs).toDF("a", "b")
        subcells_df = _cell_bounding_boxes(points_df, side_km, side_km / 2)
        pairs_df = dense_pairs_df.join(subcells_df.toDF("in_a", "a"), "in_a")
        pairs_df = pairs_df.join(subcells_df.toDF("in_b", "b"), "in_b")
        side_km /= 2


def _cell_bounding_boxes(
    points_df: DataFrame, parent_side_km: float, side_km: float
) -> DataFrame:
    return (
        points_df.groupBy(
            grid_cell(parent_side_km).alias("parent"),
            grid_cell(side_km).alias("cell"),
            "node",
        )
        .agg(count("*").alias("n"), bounding_box().alias("box"))
        .select("parent", struct("node", "cell", "n", "box").alias("part"))
    )


def _link_cells_by_point_distance(
    pairs_df: DataFrame, points_df: DataFrame, side_km: float, radius_km: float
) -> DataFrame:
    cell_points_df = points_df.select(grid_cell(side_km), point_box())
    is_linked = (col("b.cell") == col("cell_b")) & (
        min_box_distance(col("point_a"), col("point_b")) <= radius_km
    )
    return (
        pairs_df.join(
            cell_points_df.toDF("cell_a", "point_a"), col("a.cell") == col("cell_a")
        )
        .join(cell_points_df.toDF("cell_b", "point_b"), is_linked, "semi")
        .select("node_a", "node_b")
    )
