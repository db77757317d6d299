"""Tests for the ML models: holdout accuracy and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest

from pumpcast.plans.learning import linear, prices, rain, seasons, zones
from pumpcast.statements import load_statement
from pumpcast.tables import PRICES, WEATHER
from tests.support import (
    day,
    collect_dicts,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_table,
)


def test_seasonal_fit_matches_numpy_least_squares(spark, history_dir):
    facts_pdf = pd.DataFrame(
        run_sql(history_dir, load_statement("weather_facts"))
    ).dropna(subset="temp_max")
    expected = {}
    for key, location_pdf in facts_pdf.groupby("location_key"):
        if len(location_pdf) >= 180:
            epoch_days = np.array(
                [(date - day("1970-01-01")).days for date in location_pdf.date]
            )
            angle = epoch_days * 2 * np.pi / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(location_pdf)), np.cos(angle), np.sin(angle)]
            )
            coefficients, (sse,), *_ = np.linalg.lstsq(
                design_matrix, location_pdf.temp_max
            )
            rmse = (sse / len(location_pdf)) ** 0.5
            expected[key] = pytest.approx(
                [len(location_pdf), *coefficients, rmse], abs=1e-8
            )
    fitted = collect_sorted_tuples(seasons.seasonal_temperature_fit(spark, history_dir))
    assert {key: values for key, *values in fitted} == expected


def test_zone_clusters_are_compact_deterministic_and_reusable(
    spark, history_dir, data_dir, warehouse, target
):
    zones_df = zones.climate_zones(spark, history_dir, target=target)
    profiles_pdf = pd.DataFrame(collect_dicts(zones_df))
    features = profiles_pdf[zones.FEATURES]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(profiles_pdf.zone).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == profiles_pdf.zone).mean() >= 0.98
    assert (
        squared_distances[profiles_pdf.index, profiles_pdf.zone].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )

    write_table(data_dir, WEATHER, read_rows(history_dir, WEATHER)[::-1])
    refitted_df = zones.climate_zones(spark, data_dir)
    assert collect_sorted_tuples(
        refitted_df, "location_key", "zone"
    ) == collect_sorted_tuples(zones_df, "location_key", "zone")

    new_profiles_df = spark.createDataFrame(
        profiles_pdf.groupby("zone")[zones.FEATURES].mean()
    )
    assigned = collect_dicts(zones.assign_zones(warehouse, new_profiles_df))
    assert [row["zone"] for row in assigned] == [0, 1, 2, 3, 4]


def test_rain_model_beats_constant_baseline(spark, history_dir, warehouse, target):
    facts = run_sql(history_dir, load_statement("weather_facts"))
    rained = {
        (row["location_key"], row["date"].toordinal()): row["precip_sum"] >= 1
        for row in facts
        if row["precip_sum"] is not None
    }
    labels = {
        (key, ordinal): rained[key, ordinal]
        for key, ordinal in rained
        if (key, ordinal - 1) in rained
    }
    holdout_labels = {
        key: x
        for key, x in labels.items()
        if key[1] >= linear.HOLDOUT_START_DATE.toordinal()
    }
    base_rate = np.mean([labels[key] for key in labels.keys() - holdout_labels.keys()])

    scored_pdf = pd.DataFrame(
        collect_dicts(rain.rain_next_day(spark, history_dir, target=target))
    )
    assert {
        (x.location_key, x.date.toordinal()): x.rained for x in scored_pdf.itertuples()
    } == holdout_labels
    assert scored_pdf.probability.between(0, 1).all()
    predictions = scored_pdf.probability, base_rate
    model_brier, baseline_brier = (
        ((prediction - scored_pdf.rained) ** 2).mean() for prediction in predictions
    )
    assert model_brier <= 0.9 * baseline_brier
    (reported_metrics,) = collect_sorted_tuples(
        warehouse.read(linear.errors_table(rain.MODEL))
    )
    assert reported_metrics == pytest.approx(
        (len(scored_pdf), model_brier, baseline_brier)
    )


def test_price_forecast_beats_naive_baseline(spark, history_dir, warehouse, target):
    forecast_df = prices.price_next_week(spark, history_dir, target=target)
    expected = [
        (
            row["location_key"],
            row["product"],
            row["date_day"],
            row["price"],
            row["previous_price"],
        )
        for row in run_sql(history_dir, load_statement("gold_fct_prices_weekly"))
        if row["product"] in ("gasolina", "etanol")
        and min(row["price"], row["previous_price"] or 0) > 0
        and row["date_day"] >= linear.HOLDOUT_START_DATE
    ]
    assert collect_sorted_tuples(forecast_df.drop("predicted_price")) == sorted(
        expected
    )

    scored_pdf = pd.DataFrame(collect_dicts(forecast_df))
    predictions = scored_pdf.predicted_price, scored_pdf.previous_price
    model_rmse, baseline_rmse = (
        ((prediction - scored_pdf.price) ** 2).mean() ** 0.5
        for prediction in predictions
    )
    assert np.isfinite(scored_pdf.predicted_price).all()
    assert model_rmse < baseline_rmse
    (reported_metrics,) = collect_sorted_tuples(
        warehouse.read(linear.errors_table(prices.MODEL))
    )
    assert reported_metrics == pytest.approx(
        (len(scored_pdf), model_rmse, baseline_rmse)
    )


@pytest.mark.parametrize(
    "job, table, label, guess",
    [
        (rain.rain_next_day, WEATHER, "precip_sum", "probability"),
        (prices.price_next_week, PRICES, "price", "predicted_price"),
    ],
)
def test_predictions_do_not_leak_same_day_or_future_labels(
    spark, small_dir, data_dir, job, table, label, guess
):
    cutoff = day("2024-02-03")
    rows = read_rows(small_dir, table)
    for row in rows:
        if row["date"] and row["date"] >= cutoff and row[label]:
            row[label] *= 3
    write_table(data_dir, table, rows)

    def collect_predictions(input_dir):
        return [
            value
            for (value,) in collect_sorted_tuples(
                job(spark, input_dir).where(f"date <= '{cutoff}'"), guess
            )
        ]

    assert collect_predictions(data_dir) == pytest.approx(
        collect_predictions(small_dir)
    )


def test_models_handle_constant_training_data(spark, data_dir):
    dates = pd.date_range("2023-12-01", "2024-01-10").date
    constant_values = {
        "temp_max": 0.1,
        "temp_min": 0.1,
        "precip_sum": 0.0,
        "product": "etanol",
        "price": 4.0,
    }
    rows = [
        constant_values | {"date": date, "location_key": key}
        for date in dates
        for key in "ab"
    ]
    write_table(data_dir, WEATHER, rows)
    write_table(data_dir, PRICES, rows)
    assert collect_sorted_tuples(zones.climate_zones(spark, data_dir), "zone") == [
        (0,),
        (0,),
    ]
    assert max(
        collect_sorted_tuples(rain.rain_next_day(spark, data_dir), "probability")
    ) < (0.05,)
    assert set(
        collect_sorted_tuples(
            prices.price_next_week(spark, data_dir), "predicted_price"
        )
    ) == {(4.0,)}
