"""Evaluate models on held-out years against simple baselines."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from beatbook.plain_sql import with_definitions
from beatbook.plans.methods.code_sets import collect_code_sets
from beatbook.plans.methods.themes import fit_themes, mo_themes
from beatbook.plans.models.classifiers import (
    predict_case_closure,
    predict_weapon_use,
    suggest_offense,
)
from beatbook.plans.models.forecasting import forecast_monthly_reports
from beatbook.sources.tables import read_reports
from tests.building import make_data_dir, format_report_date, make_report, collect_rows
from tests.comparison import run_sql


def run_reference_sql(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(with_definitions(query), data_dir).to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    "job, rows",
    [
        (predict_case_closure, "closed AS truth FROM cases"),
        (
            predict_weapon_use,
            "CASE WHEN len(codes) > 0 THEN weapon END AS truth FROM reports",
        ),
    ],
)
def test_classifier_auc_meets_per_offense_rate_baseline(
    spark, city_dir, tmp_path, job, rows
):
    reference = run_reference_sql(f"SELECT year, crm_cd_desc, {rows}", city_dir).astype(
        {"truth": float}
    )
    train = reference[reference.year <= 2022]
    holdout = reference[reference.year > 2022]
    scored = (
        job(spark, city_dir, str(tmp_path), "a")
        .toDF("dr_no", "truth", "score")
        .toPandas()
    )
    assert len(scored) == len(holdout) and scored.score.between(0, 1).all()
    assert list(tmp_path.glob("*_model_a/metadata"))

    scored = scored.dropna(subset="truth")
    holdout = holdout.dropna(subset="truth")
    positive_rates = train.groupby("crm_cd_desc").truth.mean()
    baseline = holdout.crm_cd_desc.map(positive_rates).fillna(train.truth.mean())
    assert (len(scored), scored.truth.sum()) == (len(holdout), holdout.truth.sum())
    assert scored.score.mean() == pytest.approx(holdout.truth.mean(), abs=0.03)
    min_auc = area_under_curve(holdout.truth, baseline) - 0.005
    assert area_under_curve(scored.truth, scored.score) >= min_auc


def test_offense_suggestions_halve_majority_class_baseline_errors(spark, city_dir):
    scored = suggest_offense(spark, city_dir).toPandas()
    query = "SELECT year, upper(crm_cd_desc) AS name FROM reports WHERE codes <> []"
    reference = run_reference_sql(query, city_dir)
    train_labels = reference.name[reference.year <= 2022]
    assert len(scored) == (reference.year > 2022).sum()
    assert set(scored.suggested_offense) <= set(train_labels) - {None, ""}
    scored = scored.dropna(subset="offense")
    errors = (scored.suggested_offense != scored.offense).sum()
    assert errors <= (scored.offense != train_labels.mode()[0]).sum() / 2


@pytest.mark.parametrize(
    "job, column, values",
    [
        (predict_case_closure, "status_desc", ["UNK", "Arrest Made"]),
        (predict_weapon_use, "mocodes", ["0100", "0900", None]),
        (suggest_offense, "crm_cd_desc", ["AGGRAVATED ASSAULT", "NEVER SEEN", None]),
    ],
)
def test_report_number_and_label_do_not_leak_into_scores(
    spark, tmp_path, job, column, values
):
    """The training set has a single class, and the holdout set has unseen and null values."""
    unseen = {
        "date_rptd": format_report_date(date(2024, 1, 1)),
        "area_name": "New",
        "time_occ": None,
    }
    holdout = [
        make_report(str(n), **unseen, **{column: value})
        for n, value in enumerate(values * 5)
    ]
    data_dir = make_data_dir(
        tmp_path, [make_report()] * 3 + holdout, mo_code_lines=[("0100 Handgun",)]
    )
    scores = [row[2] for row in collect_rows(job(spark, data_dir))]
    assert (
        len(scores) == len(holdout) and len(set(scores)) == 1 and scores[0] is not None
    )


@pytest.mark.parametrize(
    "job, column, yes, no",
    [
        (predict_case_closure, "status_desc", "Arrest Made", "UNK"),
        (predict_weapon_use, "mocodes", "0100", "0900"),
    ],
)
def test_classifier_auc_is_robust_to_duplicate_training_rows(
    spark, tmp_path, job, column, yes, no
):
    rng = random.Random(0)

    def make_case(year: int, offense: int, area: int, label: bool) -> dict:
        fields = {
            "crm_cd_desc": str(offense),
            "area_name": str(area),
            column: yes if label else no,
        }
        return make_report(
            str(offense), date_rptd=format_report_date(date(year, 1, 1)), **fields
        )

    samples = [(year, rng.randrange(20)) for year in [2020] * 10_000 + [2024] * 4000]
    rows = [
        make_case(year, n, rng.randrange(4), rng.random() < 0.2 + n / 50)
        for year, n in samples
    ]
    duplicates = [make_case(2020, 0, 0, True)] * 7000
    data_dir = make_data_dir(
        tmp_path, rows + duplicates, mo_code_lines=[("0100 Handgun",)]
    )
    scored = job(spark, data_dir).toDF("offense", "truth", "score").toPandas()
    # The duplicates give offense 0 the highest positive rate; the rest rank by offense number.
    baseline = scored.offense.astype(int).replace(0, 20)
    min_auc = area_under_curve(scored.truth, baseline) - 0.02
    assert area_under_curve(scored.truth, scored.score) >= min_auc


def test_distinguishes_two_thousand_offense_classes(spark, tmp_path):
    rows = [
        make_report(
            date_rptd=format_report_date(date(year, 1, 1)),
            crm_cd_desc=f"NO {n}",
            mocodes=f"a{n} b{n} c",
        )
        for n in range(2000)
        for year in [2020] * (1 + n % 3) + [2024]
    ]
    scored_df = suggest_offense(spark, make_data_dir(tmp_path, rows))
    assert scored_df.filter("suggested_offense = offense").count() == 2000


def test_forecast_beats_seasonal_naive_baseline(spark, city_dir):
    query = "SELECT area, year, month(reported_on) AS month, count(*) FROM reports GROUP BY ALL"
    counts = {
        row[:3]: row[3]
        for row in run_reference_sql(query, city_dir).itertuples(index=False)
    }
    forecasts = collect_rows(forecast_monthly_reports(spark, city_dir))
    assert len(forecasts) == 12 * len(
        {area for area, year, _ in counts if area and year < 2024}
    )
    model_error = naive_error = 0
    for area, month_start, actual, forecast in forecasts:
        assert (
            actual == counts.get((area, 2024, month_start.month), 0) and forecast >= 0
        )
        model_error += abs(actual - forecast)
        naive_error += abs(actual - counts.get((area, 2023, month_start.month), 0))
    assert model_error <= 0.85 * naive_error


def test_forecast_of_stable_history_ignores_outlier_and_holdout_data(spark, tmp_path):
    days = [
        date(year, month, 1) for year in range(2019, 2024) for month in (1, 7, 7, 7)
    ]
    days += [date(2022, 7, 1)] * 200 + [date(2024, 2, 1)] * 50
    data_dir = make_data_dir(
        tmp_path, [make_report(date_rptd=format_report_date(day)) for day in days]
    )
    forecasts = sorted(collect_rows(forecast_monthly_reports(spark, data_dir)))
    assert [row[2] for row in forecasts] == [0, 50] + [0] * 10
    assert [row[3] for row in forecasts] == pytest.approx(
        [1, 0, 0, 0, 0, 0, 3, 0, 0, 0, 0, 0]
    )


def test_recovers_synthetic_themes(spark, tmp_path):
    rng = random.Random(0)
    theme_codes = {
        name: [f"{name}{i}" for i in range(6)] for name in ("car", "door", "gun")
    }
    reports = [
        make_report(
            f"{name} {i}", mocodes=" ".join(rng.sample(codes, rng.randint(1, 4)))
        )
        for name, codes in theme_codes.items()
        for i in range(100)
    ]
    reports += [
        make_report("mixed", mocodes="car1 gun1"),
        make_report("bare", mocodes=None),
        make_report(None),
    ]
    codebook = [
        (f"{code} About a {name}",)
        for name, codes in theme_codes.items()
        for code in codes
    ]
    data_dir = make_data_dir(tmp_path, reports, mo_code_lines=codebook)

    mixtures = {
        row.dr_no: row for row in mo_themes(spark, data_dir, themes=3).collect()
    }
    assert sorted(mixtures.pop("mixed").mix) == pytest.approx([0, 0.5, 0.5], abs=0.03)
    assert len(mixtures) == 300
    for dr_no, row in mixtures.items():
        assert row.theme_label == "; ".join([f"About a {dr_no.split()[0]}"] * 3)
        assert (
            sum(row.mix) == pytest.approx(1)
            and row.theme_share == row.mix[row.theme - 1] > 0.9
        )


def test_recovers_themes_with_large_vocabulary(spark, tmp_path):
    rng = random.Random(0)
    theme_codes = {
        name: [f"{name}{i}" for i in range(1300)] for name in ("car", "door")
    }
    reports = [
        make_report(
            f"{name} {i}", mocodes=" ".join([codes[i % 1300], *rng.sample(codes, 3)])
        )
        for name, codes in theme_codes.items()
        for i in range(4000)
    ]
    reports += [
        make_report(f"{name} {c}", mocodes=c)
        for name, codes in theme_codes.items()
        for c in codes
    ]
    data_dir = make_data_dir(
        tmp_path, [*reports, make_report("lone code", mocodes="unheard")]
    )
    result_df = mo_themes(spark, data_dir, themes=2).selectExpr(
        "split(dr_no, ' ')[0]", "theme"
    )
    themes = sorted(collect_rows(result_df.distinct()))
    assert themes in ([("car", n), ("door", 3 - n), ("lone", None)] for n in (1, 2))


def test_fit_converges_with_sixteen_themes(spark, city_dir):
    code_sets_df = collect_code_sets(read_reports(spark, city_dir, "dr_no", "mocodes"))
    fitted = fit_themes(code_sets_df, 16).toPandas()
    model = fitted.pivot(index="code", columns="theme", values="probability")
    cooccurrence = np.zeros((len(model), len(model)))
    for (codes,) in code_sets_df.filter("size(codes) > 1").select("codes").collect():
        indices = [model.index.get_loc(code) for code in codes]
        cooccurrence[np.ix_(indices, indices)] += 1 / (len(codes) - 1)
    np.fill_diagonal(cooccurrence, 0)
    code_counts = cooccurrence.sum(axis=1, keepdims=True)
    cooccurrence /= cooccurrence.sum()

    def compute_pair_probs(joint: np.ndarray) -> np.ndarray:
        return joint @ (joint / joint.sum(axis=0)).T

    joint = model.to_numpy()
    # Run one more over-relaxed EM iteration, rescaled to each code's count and then smoothed.
    raw = (
        joint
        * ((cooccurrence / compute_pair_probs(joint)) @ (joint / joint.sum(axis=0)))
        ** 1.8
    )
    next_joint = raw * code_counts / raw.sum(axis=1, keepdims=True) + 0.01
    next_joint /= next_joint.sum()
    before, after = (
        (cooccurrence * np.log(compute_pair_probs(fit))).sum()
        for fit in (joint, next_joint)
    )
    assert after == pytest.approx(before, abs=1e-5)
