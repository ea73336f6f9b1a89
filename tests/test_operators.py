"""Tests for generic operators against brute force, on inputs that trigger multi-step code paths."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revwatch.functions.clock import epoch_micros
from revwatch.functions.measures import Measure, count_measure
from revwatch.operators.components import connected_components
from revwatch.operators.neighbours import nearest_neighbours
from revwatch.operators.percentiles import exact_percentiles
from revwatch.operators.prefix import with_running_total
from revwatch.operators.runs import sessionize
from revwatch.operators.throttle import throttled
from revwatch.operators.tracks import aggregate_trailing_window
from revwatch.sources.workspace import materialize_step
from tests.compare import create_df, collect_sorted_rows

TRACK_SCHEMA = "reading_id long, car_id long, time_us long, speed int"


def random_track(seed: int, span_us: int = 400) -> list[tuple]:
    """Generate dense, sparse and single-reading tracks with times before and after the epoch."""
    rng, rows = random.Random(seed), []
    for car_id, num_readings in ((1, 500), (2, 60), (3, 1)):
        speed = 0
        for time_us in sorted(rng.sample(range(-span_us, span_us), num_readings)):
            speed = rng.choice((0, 1, None)) if rng.random() < 0.1 else speed
            rows.append((len(rows), car_id, time_us, speed))
    return rows


@pytest.mark.parametrize("width", [1, 25, 10_000])
def test_sessionize_is_independent_of_time_bucket_width(spark, width):
    rows, expected = random_track(width), []
    for (car_id, speed), session_rows in itertools.groupby(
        rows, key=lambda row: (row[1], row[3])
    ):
        times = [row[2] for row in session_rows]
        if speed is not None and len(times) >= 3:
            expected.append(
                (car_id, times[0], times[-1], len(times), times[-1] - times[0])
            )
    actual_df = sessionize(
        create_df(spark, rows, TRACK_SCHEMA),
        fields=["speed"],
        continues=lambda prev, curr: prev["speed"] == curr["speed"],
        measures={"size": count_measure()},
        steps={"length": lambda prev, curr: curr["time_us"] - prev["time_us"]},
        keep=F.col("size") >= 3,
        width=width,
    )
    bounds_us = {name: epoch_micros(F.col(name)) for name in ("run_start", "run_end")}
    assert collect_sorted_rows(actual_df.withColumns(bounds_us)) == expected


@pytest.mark.parametrize("only_moving", [False, True])
def test_sessionize_applies_same_filter_to_single_reading_sessions(spark, only_moving):
    rng, expected = random.Random(7), []
    rows = [(time_us, 1, time_us, rng.choice((0, 1, 2))) for time_us in range(300)]
    for speed, session_rows in itertools.groupby(rows, key=lambda row: row[3]):
        times = [row[2] for row in session_rows]
        if speed > 0 or not only_moving:
            expected.append(
                (1, times[0], times[-1], len(times), speed, times[-1] - times[0])
            )
    actual_df = sessionize(
        create_df(spark, rows, TRACK_SCHEMA),
        fields=["speed"],
        continues=lambda prev, curr: prev["speed"] == curr["speed"],
        measures={"size": count_measure(), "speed": Measure(F.max, F.col("speed"))},
        steps={"length": lambda prev, curr: curr["time_us"] - prev["time_us"]},
        keep=F.col("speed") > 0 if only_moving else None,
        width=25,
    )
    bounds_us = {name: epoch_micros(F.col(name)) for name in ("run_start", "run_end")}
    assert collect_sorted_rows(actual_df.withColumns(bounds_us)) == expected


def test_trailing_window_includes_start_and_excludes_current_row(spark):
    rows, expected = random_track(2), []
    for reading_id, car_id, time_us, speed in rows:
        prior_ids = [
            row[0]
            for row in rows
            if row[1] == car_id and time_us - 7 <= row[2] < time_us
        ]
        if speed == 1:
            expected.append(
                (
                    reading_id,
                    car_id,
                    time_us,
                    len(prior_ids) or None,
                    min(prior_ids, default=None),
                )
            )
    measures = {"size": count_measure(), "first": Measure(F.min, F.col("reading_id"))}
    actual_df = aggregate_trailing_window(
        create_df(spark, rows, TRACK_SCHEMA), F.col("speed") == 1, 7, measures
    )
    assert collect_sorted_rows(actual_df) == expected


@pytest.mark.parametrize("wait", [1, 12, 5_000])
def test_throttle_matches_sequential_reference(spark, wait):
    rows = random_track(wait)
    expected = []
    last_emitted_us = {}
    for reading_id, car_id, time_us, _ in rows:
        if time_us >= last_emitted_us.get(car_id, -math.inf) + wait:
            last_emitted_us[car_id] = time_us
        expected.append((reading_id, last_emitted_us[car_id]))
    with throttled(create_df(spark, rows, TRACK_SCHEMA), wait) as events_df:
        assert (
            collect_sorted_rows(events_df.select("reading_id", "passed_us")) == expected
        )


def test_running_total_accumulates_across_blocks(spark):
    numbers = sorted(random.Random(3).sample(range(-500, 500), 200))
    number_col = F.col("number")
    totals_df = with_running_total(
        create_df(spark, [(n,) for n in numbers], "number long"),
        "total",
        Measure(F.sum, number_col),
        order=number_col,
        block=F.floor(number_col / 30),
    )
    assert collect_sorted_rows(totals_df) == list(
        zip(numbers, [None, *itertools.accumulate(numbers)])
    )


def test_percentiles_are_exact_when_values_are_skewed_into_one_bucket(spark):
    rng, pcts = random.Random(4), (1, 50, 99, 100)
    groups = {
        None: [rng.randrange(-(10**9), 10**9) for _ in range(301)],
        "crowded": [10**15 + rng.randrange(10**9) for _ in range(2000)],
        "single": [-5],
        "tied": [0] * 150 + [1] * 50,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    values_df = create_df(spark, rows, "key string, value long")
    assert collect_sorted_rows(
        exact_percentiles(values_df, ["key"], "value", pcts, fan_out=32)
    ) == [
        (key, pct, sorted(group)[math.ceil(pct * len(group) / 100) - 1])
        for key, group in groups.items()
        for pct in pcts
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1400)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -3), (-1, -1)]
    edges_df = create_df(
        spark, [*chain, *star, *cycle, (5000, 5000)], "source long, target long"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        [-3, -2, -1],
        list(range(151)),
        list(range(1000, 1400)),
    ]


def test_materialized_self_joins_do_not_inflate_size_estimate(spark, capsys):
    df = spark.range(10)
    for _ in range(4):
        df = materialize_step(df.join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


@pytest.mark.parametrize(("slack", "cell_size"), [(1.0, 12), (1.1, 200)])
def test_knn_meets_approximation_bound_across_cells(spark, slack, cell_size):
    rng = np.random.default_rng(5)
    uniform = rng.random((500, 6))
    dense = rng.random((200, 6)) / 100
    duplicates = np.ones((300, 6))
    vectors = np.vstack([uniform, dense, duplicates, [[9] * 6]])
    points_df = create_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    knn_pdf = (
        nearest_neighbours(points_df, 5, slack, cell_size)
        .toPandas()
        .sort_values(["id", "place"])
    )

    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    assert knn_pdf.place.tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert (knn_pdf.id != knn_pdf.neighbour).all() and not knn_pdf.duplicated(
        ["id", "neighbour"]
    ).any()
    assert np.allclose(
        knn_pdf.distance, distances[knn_pdf.id, knn_pdf.neighbour], atol=1e-9
    )
    assert (knn_pdf.distance <= slack * np.sort(distances)[knn_pdf.id, 5] + 1e-9).all()


@pytest.mark.parametrize("slack", [1.1, 2.0])
def test_knn_returns_k_neighbours_for_outliers_near_dense_clusters(spark, slack):
    offsets = [-1, *(n / 10_000 for n in range(60)), 1]
    vectors = [[10.0 * cluster + offset] for cluster in range(8) for offset in offsets]
    points_df = create_df(spark, enumerate(vectors), "id long, vector array<double>")
    assert nearest_neighbours(points_df, 5, slack, cell_size=20).count() == 5 * len(
        vectors
    )


def test_knn_defaults_meet_approximation_bound_across_cells(spark):
    vectors = np.random.default_rng(6).dirichlet([0.5] * 17, 3000)
    points_df = create_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    knn_pdf = nearest_neighbours(points_df, 5).toPandas()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert len(knn_pdf) == 5 * len(vectors)
    assert (knn_pdf.distance <= 1.1 * kth_distances[knn_pdf.id] + 1e-9).all()


def test_knn_returns_all_other_points_when_fewer_than_k(spark):
    points_df = create_df(
        spark, [(1, [0.0]), (2, [3.0]), (3, [3.0])], "id long, vector array<double>"
    )
    knn_df = nearest_neighbours(points_df, 5)
    assert collect_sorted_rows(knn_df.where("id = 2")) == [
        (2, 1, 3, 0.0),
        (2, 2, 1, 3.0),
    ]
