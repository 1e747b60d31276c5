"""Weapon incidents per police division and their distance to the division's nearest station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    upper,
    when,
)

from beatbook.functions.text import strip_whitespace
from beatbook.operators.aggregates import count_and_mean, dedup_by_key, smallest_row
from beatbook.operators.joins import lookup_join
from beatbook.operators.ranking import sort_by_measure
from beatbook.operators.rows import require_not_empty
from beatbook.operators.spelling import find_closest_spelling
from beatbook.plans.definitions import (
    WEAPON_KEYWORDS,
    flag_weapons,
    read_stations,
    filter_located,
    filter_weapon_reports,
    with_coordinates,
    with_division_station,
)
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize, resolve_run_folder

# When deduplicating by report number, keep the row that sorts first by these columns.
_DEDUP_ORDER = ("area_name", "lat", "lon")
_COLUMNS = ("dr_no", "mocodes", *_DEDUP_ORDER)


def get_weapon_incidents(
    reports: DataFrame, codebook: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Return weapon reports that have coordinates, deduplicated by report number.

    The weapon filter runs first, so only weapon rows are parsed and shuffled.
    """
    weapon_reports = filter_located(
        filter_weapon_reports(reports.select(*_COLUMNS), codebook, keywords)
    )
    return dedup_by_key(weapon_reports.drop("mocodes"), ["dr_no"], _DEDUP_ORDER)


def compute_division_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute ``incidents`` and ``average_distance_km`` per ``division``, highest count first."""
    with_distance = with_division_station(incidents, stations)
    totals = count_and_mean(
        with_distance,
        ["division"],
        "distance_km",
        count="incidents",
        mean="average_distance_km",
    )
    return sort_by_measure(totals, "incidents", "division")


def _read_incidents(
    spark: SparkSession, data_dir: str, keywords: Sequence[str]
) -> DataFrame:
    reports = read_reports(spark, data_dir, *_COLUMNS)
    return get_weapon_incidents(reports, read_codebook(spark, data_dir), keywords)


def plan_weapon_report(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Build the DataFrame for :func:`weapon_incidents_by_division` without writing it."""
    incidents = _read_incidents(spark, data_dir, keywords)
    return compute_division_distances(incidents, read_stations(spark, data_dir))


def weapon_incidents_by_division(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Write the weapon incident count and mean distance to the nearest station per division.

    Only stations in an incident's own division are considered. Incidents in areas without a station
    are dropped; ``weapon_job_funnel`` counts them and ``unmatched_areas`` lists the areas.
    """
    folder = resolve_run_folder(
        spark, "weapon_incidents_by_division", output_dir, run_id
    )
    result = write_parquet(plan_weapon_report(spark, data_dir, keywords), folder)
    return sort_by_measure(result, "incidents", "division")


def weapon_job_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining and dropped at each stage of the weapon report, in one pass."""
    reports = with_coordinates(read_reports(spark, data_dir, *_COLUMNS))
    is_located = coalesce((col("lat") != 0) & (col("lon") != 0), lit(False))
    is_weapon_incident = is_located & col("weapon")
    # Group weapon incidents by report number, as the report does. Other rows form just two groups.
    groups = (
        flag_weapons(reports, read_codebook(spark, data_dir))
        .groupBy(
            is_located.alias("located"),
            is_weapon_incident.alias("armed"),
            when(is_weapon_incident, col("dr_no")),
        )
        .agg(F.count("*").alias("rows"), smallest_row(["area_name"]).alias("survivor"))
        .select(
            "located", "armed", "rows", upper("survivor.area_name").alias("division")
        )
    )
    has_coordinates = isnotnull("site_lat") & isnotnull("site_lon")
    divisions = (
        read_stations(spark, data_dir)
        .groupBy("division")
        .agg(bool_or(has_coordinates).alias("measurable"))
    )
    stages = {
        "input": F.sum("rows"),
        "located": F.sum(when(col("located"), col("rows"))),
        "weapon": F.sum(when(col("armed"), col("rows"))),
        "distinct": count_if("armed"),
        "matched": count_if(col("armed") & isnotnull("measurable")),
        "measured": count_if(col("armed") & col("measurable")),
    }
    counts = lookup_join(groups, divisions, ["division"], "left").agg(
        array(*(coalesce(count, lit(0)) for count in stages.values())).alias("counts")
    )
    stage_counts = counts.select(
        "counts", posexplode("counts").alias("step", "remaining")
    )
    previous_count = coalesce(get("counts", col("step") - 1), "remaining")
    return stage_counts.select(
        (col("step") + 1).alias("stage_no"),
        get(lit(list(stages)), "step").alias("stage"),
        "remaining",
        (previous_count - col("remaining")).alias("lost"),
    )


def repaired_weapon_incidents(
    spark: SparkSession, data_dir: str, most_edits: int = 2, city_km: float = 50.0
) -> DataFrame:
    """Compute the weapon report with fuzzy division matching and distance outlier handling.

    Each trimmed area name is matched to the closest division name within edit distance
    ``most_edits``; ``respelled`` counts the incidents that needed correcting. Distances over
    ``city_km`` indicate bad coordinates, so they count as ``far_off`` and are not averaged.
    """
    stations = read_stations(spark, data_dir).withColumn(
        "division", strip_whitespace("division")
    )
    incidents = _read_incidents(spark, data_dir, WEAPON_KEYWORDS)
    normalized = incidents.withColumn("spelling", upper(strip_whitespace("area_name")))
    normalized = materialize(require_not_empty(normalized, "spelling"))
    division_names = stations.select(col("division").alias("word"))
    matches = find_closest_spelling(
        normalized.select("spelling").distinct(), "spelling", division_names
    )
    valid_matches = matches.filter(col("edit_distance") <= most_edits)
    repaired = lookup_join(normalized, valid_matches, ["spelling"]).withColumns(
        {"respelled": upper("area_name") != col("word"), "area_name": col("word")}
    )
    distance = col("distance_km")
    by_division = with_division_station(repaired, stations).groupBy("division")
    return by_division.agg(
        F.count("*").alias("incidents"),
        count_if("respelled").alias("respelled"),
        count_if(distance > city_km).alias("far_off"),
        avg(when(distance <= city_km, distance)).alias("average_distance_km"),
    )
