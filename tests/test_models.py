"""Tests for model accuracy on held-out dates and fallback behaviour without training data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lateline.models import (
    delay_risk,
    disruptions,
    route_clusters,
    route_forecast,
    trip_end,
)
from lateline.models.offsets import OffsetModel
from lateline.sources import dataset
from tests.support.awkward import SILVER_ROWS
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import time_at, make_df, make_silver_df, silver_row


@pytest.fixture
def sample(spark, sample_dir):
    return dataset.silver(sample_dir).read(spark)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "model")


def read_dated_rows(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/silver_observations.parquet")
    return pdf[(pdf.trip_id != "") & pdf.ingested_at.notna()]


def training_delay_rate(data_dir):
    pdf = read_dated_rows(data_dir)
    dates = pdf.ingested_at.dt.normalize()
    return pdf.is_delayed[dates <= dates.max() - pd.Timedelta(days=7)].mean()


def test_trip_end_model_beats_first_delay_baseline(sample, path):
    backtest = trip_end.backtest(sample, path)
    pdf = backtest.predictions.toPandas()
    predictions = (pdf.predicted_seconds, pdf.first_delay_seconds)
    model_mae, baseline_mae = (
        np.mean(abs(pdf.last_delay_seconds - prediction)) for prediction in predictions
    )
    assert (backtest.error.model, backtest.error.baseline) == pytest.approx(
        (model_mae, baseline_mae)
    )
    assert model_mae < 0.6 * baseline_mae
    assert pdf.poll_date.nunique() == 7


def test_delay_risk_model_beats_overall_rate_baseline(sample, sample_dir, path):
    backtest = delay_risk.backtest(sample, path)
    pdf = backtest.predictions.toPandas()
    delay_rate = pdf.delayed_count / pdf.observations
    model_brier, baseline_brier = (
        np.average(
            delay_rate * (1 - risk) ** 2 + (1 - delay_rate) * risk**2,
            weights=pdf.observations,
        )
        for risk in (pdf.risk, training_delay_rate(sample_dir))
    )
    assert (backtest.error.model, backtest.error.baseline) == pytest.approx(
        (model_brier, baseline_brier)
    )
    assert model_brier < 0.95 * baseline_brier
    assert pdf.risk.between(0, 1).all()


def test_route_forecast_beats_overall_rate_baseline(sample, sample_dir, path):
    backtest = route_forecast.backtest(sample, path)
    pdf = backtest.predictions.toPandas()
    model_mse, baseline_mse = (
        np.average(
            (pdf.actual_rate_pct.fillna(0) - rate) ** 2, weights=pdf.observations
        )
        for rate in (pdf.forecast_rate_pct, 100 * training_delay_rate(sample_dir))
    )
    assert (backtest.error.model, backtest.error.baseline) == pytest.approx(
        (model_mse, baseline_mse)
    )
    assert model_mse < 0.9 * baseline_mse
    assert set(pdf.groupby("route_id").size()) == {7}
    assert pdf.forecast_rate_pct.between(0, 100).all()


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(delay_risk, "delayed_count"), (route_forecast, "actual_rate_pct")],
)
def test_held_out_outcomes_do_not_leak_into_predictions(spark, path, model, outcome):
    silver_df = make_silver_df(spark, SILVER_ROWS)
    is_held_out = F.col("ingested_at").cast("date") > date(2026, 10, 25)
    flipped_df = silver_df.withColumn("is_delayed", F.col("is_delayed") != is_held_out)
    assert_same_rows(
        *(
            model.backtest(df, path).predictions.drop(outcome)
            for df in (silver_df, flipped_df)
        )
    )


def test_later_polls_do_not_leak_into_trip_prediction(spark, path):
    model = trip_end.train(make_silver_df(spark, SILVER_ROWS), path)
    rows = [
        silver_row(100, time_at(0, days), trip="HOT", route="TRUNK", stop="HUB")
        for days in (0, 1)
    ]
    rows += [
        silver_row(5000, time_at(9), trip="HOT", route="R 1", stop="a", sequence=-1)
    ]
    first_row, second_row = collect_tuples(
        trip_end.predict(
            model, trip_end.build_daily_trip_features(make_silver_df(spark, rows))
        )
    )
    assert first_row[-1] == second_row[-1]


def test_falls_back_to_baseline_without_training_data(spark, path):
    silver_df = make_silver_df(
        spark,
        [
            silver_row(70),
            silver_row(90, sequence=2),
            silver_row(200, time_at(5), sequence=3),
        ],
    )
    assert collect_tuples(trip_end.backtest(silver_df, path).predictions) == [
        ("T1", time_at().date(), 70, 200, 70.0)
    ]
    assert collect_tuples(delay_risk.backtest(silver_df, path).predictions) == [
        ("R1", "S1", 8, 3, 3, 0.5)
    ]


def test_latest_saved_model_scores_seen_and_unseen_journeys(spark, path):
    with pytest.raises(FileNotFoundError):
        OffsetModel.load(spark, path)
    delay_risk.train(make_silver_df(spark, [silver_row(0, route="late")]), path)
    days = [time_at(days=day) for day in range(20)]
    rows = [
        silver_row(delay, day, route=route)
        for day in days
        for route, delay in (("late", 99), ("prompt", 0))
    ]
    delay_risk.train(make_silver_df(spark, rows), path)
    journey_rows = [(route, "S1", 8) for route in ("late", "prompt", "new")]
    journeys_df = make_df(
        spark, "route_id string, stop_id string, hour_of_day int", journey_rows
    )
    risks = dict(
        collect_tuples(
            delay_risk.predict(OffsetModel.load(spark, path), journeys_df).select(
                "route_id", "risk"
            )
        )
    )
    assert risks == pytest.approx({"late": 1, "prompt": 0, "new": 0.5}, abs=0.05)


def test_routes_are_assigned_to_nearest_centroid(spark, sample, sample_dir, lake):
    pdf = read_dated_rows(sample_dir)
    hourly_rates = (
        pdf.groupby(["route_id", pdf.ingested_at.dt.hour]).is_delayed.mean().unstack()
    )
    profiles = (
        hourly_rates.sub(pdf.groupby("route_id").is_delayed.mean(), axis=0)
        .reindex(columns=range(24))
        .fillna(0)
    )
    profiles_table = lake.maintained(spark, route_clusters.CLUSTER_PROFILES)
    assignments = (
        route_clusters.cluster_routes(sample, profiles_table)
        .toPandas()
        .set_index("route_id")
        .loc[profiles.index]
    )

    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert len(centroids) == 4
    assert assignments.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (assignments.distance**2).sum() < 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert np.stack(
        profiles_table.read().orderBy("cluster_id").toPandas().mean_profile
    ) == pytest.approx(centroids)


def test_cluster_count_is_capped_by_distinct_profiles(spark, lake):
    rows = [silver_row(0, route="never"), silver_row(99, route="always")]
    rows += [
        silver_row(99, route="mornings"),
        silver_row(0, time_at(600), route="mornings"),
    ]
    assignments_df = route_clusters.cluster_routes(
        make_silver_df(spark, rows), lake.maintained(spark, "profiles")
    )
    clusters = dict(collect_tuples(assignments_df.select("route_id", "cluster_id")))
    assert clusters["never"] == clusters["always"]
    assert set(clusters.values()) == {0, 1}


def make_morning_trips(route, stops, extra_delay_fn):
    """Yield rows for a trip every ten minutes on five mornings. ``extra_delay_fn(stop, time)`` returns added delay in seconds."""
    rng = random.Random(route)
    for day in range(5):
        for departure in range(0, 180, 10):
            delay = rng.randint(10, 60)
            for sequence, stop in enumerate(stops, start=1):
                time = time_at(departure + 2 * sequence, day)
                delay += rng.randint(0, 10) + extra_delay_fn(stop, time)
                yield silver_row(
                    delay,
                    time,
                    trip=f"{route}{departure}",
                    route=route,
                    stop=stop,
                    sequence=sequence,
                )


def test_detects_blocked_hub_and_ignores_recurring_or_single_route_delays(spark, path):
    def get_extra_delay(stop, time):
        is_blocked = stop == "hub" and time_at(60, days=2) <= time <= time_at(
            100, days=2
        )
        is_always_slow = stop == "bridge"
        is_single_route_incident = stop == "c1" and time_at(
            0, days=4
        ) <= time <= time_at(30, days=4)
        return 900 * is_blocked + 400 * is_always_slow + 900 * is_single_route_incident

    routes = {
        "A": "a1 a2 hub a3 bridge a4",
        "B": "b1 hub b2 bridge b3",
        "C": "c1 c2 c3 c4",
    }
    rows = [
        row
        for route, stops in routes.items()
        for row in make_morning_trips(route, stops.split(), get_extra_delay)
    ]
    rows += [
        silver_row(7200, time_at(9), trip="A0", route="A", stop="hub", sequence=3),
        silver_row(time=None),
    ]
    [disruption] = disruptions.find_disruptions(
        make_silver_df(spark, rows), path
    ).collect()
    assert (
        disruption.origin_stop_id,
        disruption.routes,
        disruption.trips,
        disruption.stops,
    ) == ("hub", 2, 8, 6)
    assert time_at(60, days=2) <= disruption.started_at <= time_at(70, days=2)
    assert time_at(95, days=2) <= disruption.ended_at <= time_at(110, days=2)


def test_independent_vehicle_delays_are_not_flagged_as_disruptions(spark, path):
    rng = random.Random(3)

    def get_extra_delay(stop, time):
        is_blocked = stop == "hub2" and time_at(60, days=3) <= time <= time_at(
            100, days=3
        )
        starts_late = stop.startswith("depot") and rng.random() < 0.1
        return 900 * is_blocked + 900 * starts_late

    busy_corridor = ["hub1", "hub2", "hub3", "hub4"]
    rows = [
        row
        for route in "ABCDEFGHIJKL"
        for row in make_morning_trips(
            route, [f"depot{route}", *busy_corridor], get_extra_delay
        )
    ]
    [disruption] = disruptions.find_disruptions(
        make_silver_df(spark, rows), path
    ).collect()
    assert (disruption.origin_stop_id, disruption.routes) == ("hub2", 12)
    assert (
        time_at(45, days=3)
        <= disruption.started_at
        < disruption.ended_at
        <= time_at(110, days=3)
    )
