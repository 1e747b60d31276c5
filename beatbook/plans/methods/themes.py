"""Topic modeling of MO codes to find recurring themes.

A report has about three codes, too few for a per-document topic model. The biterm topic model
(Yan, Guo, Lan and Cheng, 2013) is trained on code co-occurrence counts instead. Both the counts and
the model are DataFrames over all codes, and each iteration is a join followed by an aggregation.
Only the likelihood and one total per theme are collected to the driver.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from beatbook.operators.joins import lookup_join, salted_join
from beatbook.operators.ranking import top_k_per_group
from beatbook.operators.rows import with_columns_no_pushdown
from beatbook.operators.sizing import fits_broadcast
from beatbook.plans.methods.code_sets import explode_code_pairs, collect_code_sets
from beatbook.plans.preparation.enrichment import get_code_descriptions
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize, resolve_run_folder, resolve_table_folder

_SMOOTHING = 0.01
# Each EM update factor is raised to this power, which roughly halves the number of iterations.
_OVERRELAXATION_FACTOR = 1.8
_TOLERANCE = 1e-5
_CODES_IN_LABEL = 3


def fit_themes(
    code_sets_df: DataFrame,
    themes: int,
    *,
    tolerance: float = _TOLERANCE,
    seed: int = 0,
) -> DataFrame:
    """Fit the joint ``probability`` of each ``theme`` and each co-occurring ``code``.

    Themes are numbered from 1 in descending order of prevalence. There is no iteration limit:
    fitting stops when the mean log-likelihood per biterm changes by at most ``tolerance``.
    """
    if not tolerance > 0:
        raise ValueError("the tolerance must be above zero")
    # A report's biterm weights sum to its code count, so very large code sets cannot dominate.
    grouped_pairs = (
        explode_code_pairs(code_sets_df)
        .filter("code_a != code_b")
        .groupBy("code_a", "code_b")
    )
    pair_weights_df = grouped_pairs.agg(F.sum(1 / (size("codes") - 1)).alias("weight"))
    symmetrize_expr = "stack(2, code_a, code_b, code_b, code_a) AS (code, partner)"
    biterms_df = materialize(pair_weights_df.selectExpr(symmetrize_expr, "weight"))

    draws = (
        pmod(xxhash64(lit(seed), lit(theme), "code"), 997) for theme in range(themes)
    )
    initial_weights = array(*(F.pow(draw + 1, 4) for draw in draws)).alias("raw")
    codes_df = biterms_df.groupBy("code").agg(
        F.sum("weight").alias("uses"), initial_weights
    )
    model_df = _normalize_model(codes_df.withColumn("likelihood", lit(0.0)))
    use_broadcast = fits_broadcast(model_df)
    totals, _ = _summarize_model(model_df, themes)
    exponent = _OVERRELAXATION_FACTOR
    likelihood = -math.inf
    improvement = math.inf
    while abs(improvement) > tolerance:
        model_df = _normalize_model(
            _run_em_step(biterms_df, model_df, totals, exponent, use_broadcast)
        )
        totals, new_likelihood = _summarize_model(model_df, themes)
        likelihood, improvement = new_likelihood, new_likelihood - likelihood
        # Over-relaxed updates can oscillate indefinitely; standard EM is guaranteed to converge.
        if improvement < 0:
            exponent = 1.0

    sorted_themes = sorted(range(themes), key=lambda theme: -totals[theme])
    probabilities = array(
        *(col("joint")[theme] / sum(totals) for theme in sorted_themes)
    )
    exploded_df = model_df.select(
        "code", posexplode(probabilities).alias("place", "probability")
    )
    return exploded_df.select((col("place") + 1).alias("theme"), "code", "probability")


def _normalize_model(model_df: DataFrame) -> DataFrame:
    """Split each code's ``uses`` across themes in proportion to ``raw`` and write to Parquet."""
    raw_total = aggregate("raw", lit(0.0), lambda acc, value: acc + value)
    scaled_df = with_columns_no_pushdown(model_df, scale=col("uses") / raw_total)
    joint = transform("raw", lambda value: value * col("scale") + _SMOOTHING)
    normalized_df = scaled_df.select("code", "uses", "likelihood", joint.alias("joint"))
    # A checkpoint would keep Spark's size estimate, which every step squares until planning stalls.
    return write_parquet(
        normalized_df, resolve_table_folder(model_df.sparkSession, "theme_step")
    )


def _summarize_model(model_df: DataFrame, themes: int) -> tuple[list[float], float]:
    """Return per-theme totals and the mean log-likelihood per biterm before the latest step."""
    sum_exprs = (f"ifnull(sum(joint[{k}]), 1)" for k in range(themes))
    *totals, likelihood = model_df.selectExpr(
        *sum_exprs, "ifnull(sum(likelihood) / sum(uses), 0)"
    ).first()
    return totals, likelihood


def _run_em_step(
    biterms_df: DataFrame,
    model_df: DataFrame,
    totals: list[float],
    exponent: float,
    use_broadcast: bool,
) -> DataFrame:
    """Run one expectation-maximization step, soft-assigning each biterm to the themes."""
    # Apply the totals on the small model side so that every iteration reuses the generated code.
    code_given_theme = zip_with(
        "joint", lit(totals), lambda joint, total: joint / total
    )
    for join_key, name, values in (
        ("code", "own", "joint"),
        ("partner", "other", code_given_theme),
    ):
        lookup_df = model_df.select("code", "uses", values).toDF(
            join_key, f"{name}_uses", name
        )
        if use_broadcast:
            biterms_df = biterms_df.join(broadcast(lookup_df), join_key)
        else:
            biterms_df = salted_join(
                biterms_df, lookup_df, [join_key], left_rows=f"{name}_uses"
            )
    theme_indices = range(len(totals))
    marginal_expr = " + ".join(f"own[{k}] * other[{k}]" for k in theme_indices)
    ratios_df = biterms_df.selectExpr("*", f"weight / ({marginal_expr}) AS surprise")
    update_exprs = (
        f"max(own[{k}]) * pow(sum(surprise * other[{k}]), {exponent})"
        for k in theme_indices
    )
    raw_weights = expr(f"array({', '.join(update_exprs)})").alias("raw")
    likelihood = expr("sum(weight * ln(weight / surprise))").alias("likelihood")
    return ratios_df.groupBy("code").agg(
        F.sum("weight").alias("uses"), likelihood, raw_weights
    )


def build_theme_labels(model_df: DataFrame) -> DataFrame:
    """Label each theme with the codes that are both frequent in it and specific to it."""
    totals_df = model_df.groupBy("code").agg(F.sum("probability").alias("overall"))
    relevance_order = [desc(col("probability") ** 2 / col("overall")), "code"]
    top_codes_df = top_k_per_group(
        model_df.join(totals_df, "code"), ["theme"], relevance_order, _CODES_IN_LABEL
    )
    ranked_name = struct("rank", coalesce(trim("description"), "code").alias("name"))
    label = array_join(sort_array(collect_list(ranked_name))["name"], "; ")
    return top_codes_df.groupBy("theme").agg(label.alias("theme_label"))


def compute_theme_mixtures(
    code_sets_df: DataFrame, model_df: DataFrame, themes: int
) -> DataFrame:
    """Compute each report's ``mix`` as the mean of its codes' theme distributions.

    Codes that never co-occur with another are ignored. The mix is null if no codes remain.
    """
    probabilities = sort_array(collect_list(struct("theme", "probability")))[
        "probability"
    ]
    code_themes_df = model_df.groupBy("code").agg(
        probabilities.alias("votes"), F.sum("probability").alias("all")
    )
    exploded_df = code_sets_df.select("dr_no", explode("codes").alias("code"))
    grouped_by_report = lookup_join(
        exploded_df, code_themes_df, ["code"], "left"
    ).groupBy("dr_no")
    shares = (avg(col("votes")[theme] / col("all")) for theme in range(themes))
    return grouped_by_report.agg(when(count("all") > 0, array(*shares)).alias("mix"))


def mo_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    themes: int = 16,
    *,
    tolerance: float = _TOLERANCE,
) -> DataFrame:
    """Fit a topic model on the codes and return the theme mixture of each report that has codes.

    ``mix`` holds one share per theme and sums to one. ``theme`` is the dominant theme, returned
    with its share and a label from the codebook. All are null if none of a report's codes ever
    co-occurs with another code. The model is saved with code descriptions in the run directory.
    """
    code_sets_df = materialize(
        collect_code_sets(read_reports(spark, data_dir, "dr_no", "mocodes"))
    )
    descriptions_df = get_code_descriptions(read_codebook(spark, data_dir))
    model_df = write_parquet(
        fit_themes(code_sets_df, themes, tolerance=tolerance).join(
            descriptions_df, "code", "left"
        ),
        resolve_run_folder(spark, "mo_theme_model", output_dir, run_id),
    )
    mixtures_df = compute_theme_mixtures(code_sets_df, model_df, themes).withColumn(
        "theme_share", array_max("mix")
    )
    dominant_theme_df = with_columns_no_pushdown(
        mixtures_df, theme=array_position("mix", col("theme_share")).cast("int")
    )
    labeled_df = dominant_theme_df.join(
        broadcast(build_theme_labels(model_df)), "theme", "left"
    )
    return labeled_df.select("dr_no", "theme", "theme_label", "theme_share", "mix")
