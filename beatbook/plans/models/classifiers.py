"""Classifiers that predict a report's case outcome, weapon use and offense.

Each model is trained on reports through ``last_training_year``, saved, and reloaded to score later
reports. Saved models are never overwritten, so each run needs a unique ID.

Categorical features such as ``area=NORTH`` are stored in ``traits``. Reports with identical
features are aggregated before training, so each combination appears once, weighted by row count.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    length,
    lit,
    log,
    log1p,
    min_by,
    nullif,
    posexplode,
    rint,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from beatbook.functions.dates import minute_of_day
from beatbook.functions.labels import bucketize
from beatbook.functions.numbers import to_integer
from beatbook.functions.text import split_tokens
from beatbook.operators.aggregates import conditional_counts, count_by
from beatbook.operators.cohorts import fingerprint
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import require_not_null
from beatbook.operators.sizing import shuffle_partitions
from beatbook.plans.definitions import flag_weapons, read_cases, with_report_day
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize, resolve_run_folder

LAST_TRAINING_YEAR = 2022

_NUM_FEATURES = 2**14
# Expected importance of an individual feature relative to the interaction term.
_FEATURE_WEIGHT = 5
# Total pseudo-count per offense, distributed according to the overall feature frequencies.
_SMOOTHING = 100
# Age 0 means the victim is not a person (e.g. a shop), so it gets its own bucket.
_AGE_EDGES = (1, 13, 18, 25, 65)
_AGE_BANDS = ("none", "child", "teen", "young", "adult", "senior")


def _build_feature_array(**features: Column) -> Column:
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def _normalize_text(column_name: str) -> Column:
    return upper(trim(column_name))


def _time_of_day_bucket() -> Column:
    return floor(minute_of_day("time_occ") / 180)


def _has_codes() -> Column:
    return length(trim("mocodes")) > 0


def _save_and_reload(model: PipelineModel, model_path: str) -> PipelineModel:
    model.save(model_path)
    return PipelineModel.load(model_path)


def _with_feature_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the individual features plus one interaction term that crosses them all.

    The interaction term lets the model fit a large group of identical reports without biasing the
    coefficients of features shared with other reports.
    """
    weighted_features = flatten(array_repeat("traits", _FEATURE_WEIGHT))
    return df.withColumn(
        "terms", array_append(weighted_features, array_join("traits", "&"))
    )


def fit_probability_model(train_df: DataFrame, label_column: str) -> PipelineModel:
    """Fit a logistic regression for a boolean label. Feature hashing handles unseen terms."""
    # One pseudo-example per class keeps the fit finite when the data is single-class or empty.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "id = 1"
    )
    labeled_df = train_df.select("traits", label_column).union(prior_df)
    counts_df = materialize(conditional_counts(labeled_df, ["traits"], label_column))
    [(row_count,)] = counts_df.agg(F.sum("total")).collect()
    weights = array(col("total") - col("matched"), "matched")
    examples_df = counts_df.select(
        "traits", posexplode(weights).alias("label", "weight")
    )
    # L2 penalty from a standard normal prior: shrinks rare features and weakens with more data.
    reg_param = _FEATURE_WEIGHT**2 / row_count
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(
        _with_feature_terms(examples_df)
    )


def _split_by_year(
    df: DataFrame, label_column: str, last_training_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split into labeled rows through ``last_training_year`` and all later rows."""
    is_training_year = col("year") <= last_training_year
    return require_not_null(df.filter(is_training_year), label_column), df.filter(
        ~is_training_year
    )


def _fit_and_predict(
    df: DataFrame, label_column: str, last_training_year: int, model_path: str
) -> DataFrame:
    train_df, test_df = _split_by_year(df, label_column, last_training_year)
    predictions_df = _save_and_reload(
        fit_probability_model(train_df, label_column), model_path
    ).transform(_with_feature_terms(test_df))
    return predictions_df.select(
        "dr_no", label_column, vector_to_array("probability")[1].alias("probability")
    )


def predict_case_closure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train on earlier cases and predict the closure probability of recent ones."""
    cases_df = read_cases(spark, data_dir, "dr_no", "crm_cd_desc", "mocodes")
    features = _build_feature_array(
        offense=_normalize_text("crm_cd_desc"),
        area=_normalize_text("area_name"),
        coded=_has_codes(),
    )
    model_path = resolve_run_folder(spark, "case_closure_model", output_dir, run_id)
    return _fit_and_predict(
        cases_df.withColumn("traits", features),
        "closed",
        last_training_year,
        model_path,
    )


def predict_weapon_use(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict the probability that a weapon was involved, without using MO codes as features.

    This also scores reports without codes, which have a null ``weapon`` label and are missed by
    the weapon report.
    """
    columns = ("dr_no", "date_rptd", "mocodes", "crm_cd_desc", "area_name", "time_occ")
    reports_df = with_report_day(read_reports(spark, data_dir, *columns))
    features = _build_feature_array(
        offense=_normalize_text("crm_cd_desc"),
        area=_normalize_text("area_name"),
        time=_time_of_day_bucket(),
    )
    features_df = flag_weapons(reports_df, read_codebook(spark, data_dir)).withColumns(
        {"weapon": when(_has_codes(), col("weapon")), "traits": features}
    )
    model_path = resolve_run_folder(spark, "weapon_use_model", output_dir, run_id)
    return _fit_and_predict(features_df, "weapon", last_training_year, model_path)


def fit_offense_model(train_df: DataFrame) -> DataFrame:
    """Count ``rows`` per ``offense`` and ``trait``, the sufficient statistics for naive Bayes."""
    exploded_df = train_df.select("offense", explode("traits").alias("trait"))
    return count_by(exploded_df, ["offense", "trait"])


def with_predicted_offense(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``suggested_offense``: the most likely offense seen with any of a row's ``traits``.

    Falls back to the most common offense if all features are unseen. Ties are broken
    alphabetically. ``model_df`` must be materialized.
    """
    offense_totals_df = materialize(
        model_df.groupBy("offense").agg(F.sum("rows").alias("total"))
    )
    feature_totals_df = model_df.groupBy("trait").agg(F.sum("rows").alias("overall"))
    pseudo_count = (
        _SMOOTHING * col("overall") / offense_totals_df.agg(F.sum("total")).scalar()
    )
    gain = log1p(col("rows") / pseudo_count).alias("gain")
    gains_df = lookup_join(model_df, feature_totals_df, ["trait"]).select(
        "offense", "trait", gain
    )

    keyed_df = df.withColumn("key", fingerprint(["traits"]))
    # Each row fans out to many offenses in the join, so even small partitions justify a task.
    repartitioned_df = (
        keyed_df.select("key", "traits")
        .distinct()
        .repartition(shuffle_partitions(df), "key")
    )
    exploded_df = repartitioned_df.selectExpr(
        "key", "size(traits) AS size", "explode(traits) AS trait"
    )
    grouped_gains = lookup_join(exploded_df, gains_df, ["trait"]).groupBy(
        "key", "size", "offense"
    )
    candidates_df = lookup_join(
        grouped_gains.agg(F.sum("gain").alias("gain")),
        offense_totals_df,
        ["offense"],
        stored=True,
    )
    log_normalizer = col("size") * log(col("total") + _SMOOTHING)
    # Round so that floating-point summation order cannot affect tie-breaking.
    neg_log_posterior = rint(1e9 * (log_normalizer - log("total") - col("gain")))
    best_offense_df = candidates_df.groupBy("key").agg(
        min_by("offense", struct(neg_log_posterior, "offense")).alias("best")
    )
    fallback_offense = offense_totals_df.agg(
        min_by("offense", struct(-col("total"), "offense"))
    ).scalar()
    predictions_df = lookup_join(keyed_df, best_offense_df, ["key"], "left")
    return predictions_df.select(
        *df.columns, coalesce("best", fallback_offense).alias("suggested_offense")
    )


def suggest_offense(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict each recent report's offense from its codes, premises, victim age and time of day.

    The prediction can impute a missing offense or flag a possibly misclassified report. It is null
    only if there is no training data.
    """
    columns = ("mocodes", "crm_cd_desc", "premis_desc", "vict_age", "time_occ")
    reports_df = with_report_day(
        read_reports(spark, data_dir, "dr_no", "date_rptd", *columns)
    )
    age_band = bucketize(to_integer("vict_age"), _AGE_EDGES, _AGE_BANDS)
    context_features = _build_feature_array(
        premises=_normalize_text("premis_desc"),
        age=age_band,
        time=_time_of_day_bucket(),
    )
    features_df = reports_df.filter(_has_codes()).withColumns(
        {
            "offense": nullif(upper("crm_cd_desc"), lit("")),
            "traits": sort_array(
                array_union(split_tokens("mocodes"), context_features)
            ),
        }
    )
    train_df, test_df = _split_by_year(features_df, "offense", last_training_year)
    model_df = fit_offense_model(train_df)
    model_path = resolve_run_folder(spark, "offense_model", output_dir, run_id)
    model_df.write.parquet(model_path, mode="errorifexists")
    saved_model_df = spark.read.schema(model_df.schema).parquet(model_path)
    predictions_df = with_predicted_offense(
        materialize(test_df.select("dr_no", "offense", "traits")), saved_model_df
    )
    return predictions_df.drop("traits")
