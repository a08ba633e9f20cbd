"""Tests for the fitted models: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when

from regionmart.analytics.rents import rental_trends
from regionmart.learning import forecast, pressure, prices, segments
from regionmart.models.rent_series import INDEX, read_monthly_index
from regionmart.models.sightings import read_sightings
from tests.builders import make_sighting
from tests.support import assert_same_rows, frame, query, get_sample_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_sample_dir("sf0.01")


def median_relative_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted / actual - 1).abs().median()


def perturb_column(column: str, condition: str):
    factor = when(expr(condition), 2 + pmod(F.hash(column), lit(5))).otherwise(1)
    return col(column) * factor


def test_price_index_matches_dummy_variable_regression(spark, odd_dir):
    sightings_pdf = query(
        odd_dir,
        """
        SELECT date_id, CAST((region, property_type, bedrooms) AS TEXT) AS stratum, asking_price
        FROM counted_sightings WHERE asking_price > 0
        """,
        using=["counted_sightings"],
    ).df()
    months = pd.get_dummies(sightings_pdf.date_id)
    design = np.hstack(
        [months.iloc[:, 1:], pd.get_dummies(sightings_pdf.stratum)]
    ).astype(float)
    effects = [0, *np.linalg.lstsq(design, np.log(sightings_pdf.asking_price))[0]]
    assert_same_rows(
        prices.mix_adjusted_price_index(spark, odd_dir),
        zip(months.columns, months.sum().tolist(), 100 * np.exp(effects)),
    )


def test_repeat_index_compares_prices_of_the_same_home(spark):
    sightings = [
        make_sighting(1, 1, "2024-01-01", 100),
        make_sighting(2, 1, "2024-02-05", 50),
        make_sighting(3, 2, "2024-02-05", 110, relisted_from=1),
        make_sighting(4, 3, "2024-02-05", 9_000, relisted_from=99),
        make_sighting(5, 4, "2024-02-26", None),
        make_sighting(6, 4, "2024-03-04", 18_000, relisted_from=99),
        make_sighting(7, 5, "2024-03-04", 1),
    ]
    assert_same_rows(
        prices.build_repeat_listing_index(
            frame(spark, "listing_snapshots", sightings * 2)
        ),
        [(202401, 1, 100.0), (202402, 2, 110.0), (202403, 1, 220.0)],
    )


def test_repeat_index_is_unaffected_by_disconnected_months(spark):
    sightings = [
        make_sighting(1, 1, "2024-01-01", 100),
        make_sighting(2, 2, "2024-02-05", 110, relisted_from=1),
        make_sighting(3, 3, "2022-01-03", 70, relisted_from=98),
        make_sighting(4, 4, "2024-01-01", 70, relisted_from=99),
        make_sighting(5, 5, "2023-01-02", 50),
        make_sighting(6, 6, "2023-02-06", 500, relisted_from=5),
    ]
    assert_same_rows(
        prices.build_repeat_listing_index(frame(spark, "listing_snapshots", sightings)),
        [(202301, 1, None), (202302, 1, None), (202401, 1, 100.0), (202402, 1, 110.0)],
    )


def test_repeat_index_has_connected_months_in_smallest_sample(spark):
    index_df = prices.repeat_listing_index(spark, get_sample_dir("sf0.001"))
    assert index_df.where("price_index IS NOT NULL").count() > 2


def test_price_model_beats_regional_median_baseline_without_leakage(spark, data_dir):
    expected = query(
        data_dir,
        """
        WITH firsts AS (
            FROM located_sightings
            QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seen_at, sighting_id) = 1
        ),
        known AS (FROM firsts WHERE seen_at < '2024-07-01' AND asking_price > 0)
        SELECT listing_id, region, if(asking_price > 0, asking_price, NULL) AS actual_price,
               coalesce(regional, (SELECT median(asking_price) FROM known)) AS baseline
        FROM firsts
        LEFT JOIN (SELECT region, median(asking_price) AS regional FROM known GROUP BY ALL)
            USING (region)
        WHERE seen_at >= '2024-07-01' ORDER BY listing_id
        """,
        using=["located_sightings"],
    ).fetchall()
    predictions_df = prices.asking_price_model(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("predicted_price"), [row[:3] for row in expected]
    )

    pdf = predictions_df.orderBy("listing_id").toPandas()
    baseline = median_relative_error(
        pd.Series([row[3] for row in expected]), pdf.actual_price
    )
    assert (
        median_relative_error(pdf.predicted_price, pdf.actual_price) < 0.75 * baseline
    )

    perturbed_df = read_sightings(spark, data_dir).withColumn(
        "asking_price",
        perturb_column("asking_price", "seen_at >= TIMESTAMP_NTZ '2024-07-01'"),
    )
    rerun_df = prices.predict_listing_prices(perturbed_df)
    assert_same_rows(rerun_df.drop("actual_price"), predictions_df.drop("actual_price"))


@pytest.mark.parametrize("known_prices", [[], [400_000], [400_000] * 3, [1, 10**15]])
def test_price_model_handles_missing_features_and_unseen_regions(spark, known_prices):
    train = [
        make_sighting(n, n, "2023-01-02", price) for n, price in enumerate(known_prices)
    ]
    test = [
        make_sighting(8, 8, "2024-07-01", None, region="Unseen"),
        make_sighting(
            9,
            9,
            "2024-07-01",
            -1,
            bedrooms=99,
            floor_area_sqm=0,
            property_type="castle",
        ),
    ]
    rows = prices.predict_listing_prices(
        frame(spark, "listing_snapshots", train + test)
    ).collect()
    assert [0 < row.predicted_price < math.inf for row in rows] == [True, True]


def test_forecasts_beat_last_value_baseline_without_leakage(spark, data_dir):
    expected = query(
        data_dir,
        """
        WITH origins AS (
            SELECT region, max(rental_price_index) FILTER (date_id = 202412) AS last
            FROM monthly_rents WHERE date_id <= 202412
            GROUP BY region HAVING count(*) >= 24 AND last IS NOT NULL
        )
        SELECT region, date_id, date_id % 100, rental_price_index, last
        FROM (SELECT *, unnest(range(202501, 202507)) AS date_id FROM origins)
        LEFT JOIN monthly_rents USING (region, date_id) ORDER BY region, date_id
        """,
        using=["monthly_rents"],
    ).fetchall()
    forecasts_df = forecast.rental_forecast(spark, data_dir)
    assert_same_rows(forecasts_df.drop("forecast_index"), [row[:4] for row in expected])

    pdf = forecasts_df.orderBy("region", "date_id").toPandas()
    baseline = median_relative_error(
        pd.Series([row[4] for row in expected]), pdf.actual_index
    )
    assert median_relative_error(pdf.forecast_index, pdf.actual_index) < 0.8 * baseline

    monthly_df = read_monthly_index(spark, data_dir)
    perturbed_df = monthly_df.withColumn(
        INDEX, perturb_column(INDEX, "date_id > 202412")
    )
    rerun_df = forecast.forecast_rents(perturbed_df)
    assert_same_rows(rerun_df.drop("actual_index"), forecasts_df.drop("actual_index"))


def test_warnings_beat_persistence_baseline_without_leakage(spark, data_dir):
    expected = query(
        data_dir,
        """
        SELECT region, own.date_id, round(later.yoy_change_pct, 6) > 5, own.yoy_change_pct > 5
        FROM rental_trends own
        LEFT JOIN (
            SELECT * REPLACE (date_id - if(date_id % 100 > 6, 6, 94) AS date_id) FROM rental_trends
        ) later USING (region, date_id)
        WHERE own.date_id // 100 = 2024 AND own.yoy_change_pct IS NOT NULL ORDER BY ALL
        """,
        using=["rental_trends"],
    ).fetchall()
    warnings_df = pressure.pressure_early_warning(spark, data_dir)
    assert_same_rows(warnings_df.drop("probability"), [row[:3] for row in expected])

    brier_score = warnings_df.selectExpr(
        "avg(pow(probability - int(outcome), 2))"
    ).first()[0]
    baseline = np.mean(
        [label != current for *_, label, current in expected if label is not None]
    )
    assert brier_score < 0.75 * baseline

    monthly_df = read_monthly_index(spark, data_dir)
    perturbed_df = monthly_df.withColumn(
        INDEX, perturb_column(INDEX, "date_id > 202401")
    )
    assert_same_rows(
        pressure.predict_pressure_warnings(perturbed_df)
        .where("date_id = 202401")
        .drop("outcome"),
        warnings_df.where("date_id = 202401").drop("outcome"),
    )


# Few regions cross the threshold in 2023, so there is little room to improve on the baseline.
@pytest.mark.parametrize(("year", "share"), [(2021, 0.75), (2022, 0.75), (2023, 1)])
def test_warnings_beat_persistence_baseline_in_earlier_years(
    spark, data_dir, year, share
):
    warnings_df = pressure.pressure_early_warning(spark, data_dir, year)
    brier_score, baseline = (
        warnings_df.join(rental_trends(spark, data_dir), ["region", "date_id"])
        .selectExpr(
            "avg(pow(probability - int(outcome), 2))",
            "avg(int(outcome != (yoy_change_pct > 5)))",
        )
        .first()
    )
    assert brier_score < share * baseline


def test_forecasts_and_warnings_stay_in_range_despite_gaps_and_outliers(spark, odd_dir):
    forecasts = forecast.rental_forecast(spark, odd_dir).collect()
    assert forecasts and all(0 < row.forecast_index < math.inf for row in forecasts)
    warnings = pressure.pressure_early_warning(spark, odd_dir).collect()
    assert warnings and all(0 <= row.probability <= 1 for row in warnings)


def test_segments_converge_with_inertia_close_to_best_random_restart(spark, data_dir):
    profiles = query(
        data_dir,
        """
        SELECT region, list(growth ORDER BY year) FROM (
            SELECT region, date_id // 100 AS year, median(yoy_change_pct) AS growth
            FROM rental_trends WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
        )
        GROUP BY region HAVING count(growth) = 5 ORDER BY region
        """,
        using=["rental_trends"],
    ).fetchall()
    points = np.array([profile for _, profile in profiles])

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_restart_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return np.square(compute_centroid_distances(labels).min(axis=1)).sum()

    pdf = segments.region_segments(spark, data_dir).orderBy("region").toPandas()
    assert pdf.region.tolist() == [region for region, _ in profiles]
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert pdf.mean_growth_pct.tolist() == pytest.approx(points.mean(axis=1))

    distances = compute_centroid_distances(pdf.segment.to_numpy())
    assert pdf.distance.tolist() == pytest.approx(distances[pdf.index, pdf.segment])
    assert np.mean(distances.argmin(axis=1) == pdf.segment) >= 0.99
    assert np.square(pdf.distance).sum() < 1.05 * min(
        map(compute_restart_inertia, range(50))
    )
