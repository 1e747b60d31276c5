"""Hotspot detection on a grid of 200 cells per degree, each about 500 metres wide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
)

from beatbook.functions.geo import snap_to_grid
from beatbook.operators.aggregates import count_by, sum_if, sums
from beatbook.operators.components import connected_components
from beatbook.operators.joins import lookup_join
from beatbook.operators.ranking import top_k_per_group
from beatbook.plans.definitions import (
    resolve_as_of_date,
    filter_valid_coordinates,
    filter_weapon_reports,
    with_report_day,
)
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize

# Exceeds the number of cells in a grid row, so cell_y * stride + cell_x is a unique cell ID.
_GRID_ROW_STRIDE = 100_000


def _count_by_cell(reports: DataFrame, *keys: str) -> DataFrame:
    points = count_by(reports, ["lat", "lon", *keys], "reports")
    snapped = points.withColumns(
        {"cell_y": snap_to_grid("lat"), "cell_x": snap_to_grid("lon")}
    )
    return (
        filter_valid_coordinates(snapped)
        .groupBy(*keys, "cell_y", "cell_x")
        .agg(*sums("reports"))
    )


def weapon_hotspot_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` cells per year by weapon incidents in their 3x3 neighbourhood.

    Including the neighbours avoids missing a hotspot that straddles a cell boundary.
    """
    reports = read_reports(spark, data_dir, "mocodes", "date_rptd", "lat", "lon")
    weapon_reports = with_report_day(
        filter_weapon_reports(reports, read_codebook(spark, data_dir))
    )
    offsets = explode(lit([-1, 0, 1]))
    shifted = (
        _count_by_cell(weapon_reports, "year")
        .withColumn("north", offsets)
        .withColumn("east", offsets)
    )
    cells = shifted.groupBy(
        "year",
        (col("cell_y") + col("north")).alias("cell_y"),
        (col("cell_x") + col("east")).alias("cell_x"),
    ).agg(
        sum_if((col("north") == 0) & (col("east") == 0), "reports").alias("incidents"),
        F.sum("reports").alias("nearby_incidents"),
    )
    order_by = [desc("nearby_incidents"), desc("incidents"), "cell_y", "cell_x"]
    top_cells = top_k_per_group(cells.filter("incidents > 0"), ["year"], order_by, k)
    return top_cells.select(
        "year", "rank", "cell_y", "cell_x", "incidents", "nearby_incidents"
    )


def hotspot_zones(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Cluster hot cells that share an edge or corner into zones using connected components.

    A cell is hot if it has at least ``factor`` times the mean report count of non-empty cells.
    Each zone is identified by its minimum ``(cell_y, cell_x)``.
    """
    cells = materialize(_count_by_cell(read_reports(spark, data_dir, "lat", "lon")))
    [(cell_count, report_count)] = cells.agg(count("*"), F.sum("reports")).collect()
    threshold = (
        (factor * report_count + cell_count - 1) // cell_count if cell_count else 0
    )
    cell_id = col("cell_y").cast("long") * _GRID_ROW_STRIDE + col("cell_x")
    hot_cells = cells.filter(col("reports") >= threshold).withColumn("node", cell_id)

    # A self-loop, so an isolated cell forms a zone, plus the four neighbours with higher IDs.
    offsets = explode(
        lit([0, 1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1])
    ).alias("step")
    cell_offsets = hot_cells.select(col("node").alias("origin"), offsets)
    candidate_edges = cell_offsets.select(
        "origin", (col("origin") + col("step")).alias("node")
    )
    components = connected_components(
        candidate_edges.join(hot_cells, "node", "left_semi")
    )
    members = materialize(hot_cells.join(components, "node"))

    min_cell = F.min(struct("cell_y", "cell_x"))
    zones = members.groupBy("component").agg(
        min_cell["cell_y"].alias("zone_y"),
        min_cell["cell_x"].alias("zone_x"),
        count("*").alias("zone_cells"),
        F.sum("reports").alias("zone_reports"),
    )
    return lookup_join(members, zones, ["component"]).drop("component", "node")


def emerging_hotspot_cells(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = 365,
    earlier_days: int = 1095,
    least_reports: int = 5,
    least_z: float = 3.0,
    as_of: str | None = None,
) -> DataFrame:
    """Find cells whose recent report counts have risen well above the citywide trend.

    The expected count assumes a cell's reports split between the recent and earlier periods in
    the citywide proportion. ``z`` is the z-score of the recent count against that expectation.
    The recent period ends on ``as_of``, which defaults to the latest non-outlier report date.
    """
    reports = with_report_day(read_reports(spark, data_dir, "date_rptd", "lat", "lon"))
    age_days = datediff(
        lit(resolve_as_of_date(reports.select("reported_on"), as_of)), "reported_on"
    )
    in_range = reports.filter(age_days.between(0, recent_days + earlier_days - 1))
    flagged = in_range.withColumn("new", age_days < recent_days)
    cells = materialize(
        _count_by_cell(flagged, "new")
        .groupBy("cell_y", "cell_x")
        .agg(sum_if(col("new"), "reports").alias("recent_reports"), *sums("reports"))
    )
    recent_share = cells.agg(F.sum("recent_reports") / F.sum("reports")).scalar()
    expected = col("expected_reports")
    z_score = try_divide(
        col("recent_reports") - expected, sqrt(expected * (1 - recent_share))
    )
    scored = cells.withColumn(
        "expected_reports", col("reports") * recent_share
    ).withColumn("z", z_score)
    return scored.filter(
        (col("recent_reports") >= least_reports) & (col("z") >= least_z)
    )
