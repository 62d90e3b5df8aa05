"""Test fitted models against brute-force solutions, known ground truth and held-out records."""

import itertools
import json
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, run_duckdb, table, to_sorted_tuples
from weirgate.functions.numbers import deterministic_uniform
from weirgate.operators.rule_filter import (
    RuleBook,
    apply_rules_as_of,
    apply_current_rules,
)
from weirgate.operators.rule_learning import induce_rules
from weirgate.operators.rules import CHANGE_SCHEMA, GREATER, NOT_EQUAL
from weirgate.plans.clustering import kmeans
from weirgate.queries import rules, sensors
from weirgate.queries.terms import SENSOR_CTES
from weirgate.sources.tables import read_table


def readings_by_sensor(data_dir):
    rows = run_duckdb(
        data_dir,
        f"WITH {SENSOR_CTES} SELECT name, list(epoch_s), list(temperature) FROM clean GROUP BY name",
    )
    return {
        name: (np.array(times), np.array(temps))
        for name, times, temps in to_sorted_tuples(rows)
    }


def test_forecast_matches_least_squares_fit(spark, data_dir, large_plans):
    expected = []
    for name, (times, temps) in readings_by_sensor(data_dir).items():
        train_mask = times < sensors.FORECAST_FROM
        angle = 2 * np.pi * (times % 86400) / 86400
        if len(set(times[train_mask] % 86400 // 3600)) >= 12:
            features = np.column_stack(
                [np.ones(len(times)), np.sin(angle), np.cos(angle)]
            )
            predicted = (
                features @ np.linalg.lstsq(features[train_mask], temps[train_mask])[0]
            )
            rmse = float(np.sqrt(np.mean((predicted - temps)[train_mask] ** 2)))
            forecasts = zip(
                times[~train_mask].tolist(),
                temps[~train_mask].tolist(),
                predicted[~train_mask].tolist(),
            )
            expected += [(name, *forecast, rmse) for forecast in forecasts]
    assert expected
    assert_same_rows(sensors.sensor_forecast(spark, data_dir), expected)


def test_profile_clusters_are_a_fixed_point(spark, either_dir):
    profiles = {}
    for name, (times, temps) in readings_by_sensor(either_dir).items():
        hours = times % 86400 // 3600
        if len(times) >= 24:
            profiles[name] = [
                temps[hours == h].mean() - temps.mean() if h in hours else 0
                for h in range(24)
            ]
    names, _, labels, distances = map(
        np.array,
        zip(*to_sorted_tuples(sensors.sensor_profile_clusters(spark, either_dir))),
    )
    assert sorted(names) == sorted(profiles)
    assert set(labels) == set(range(min(4, len(profiles))))
    points = np.array([profiles[name] for name in names])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-3
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1), abs=1e-3
    )


def test_kmeans_matches_brute_force_optimum(spark):
    points = np.random.default_rng(3).normal(size=(8, 2))

    def compute_cost(labels):
        return sum(
            ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    min_cost = min(
        compute_cost(np.array(labels))
        for labels in itertools.product(range(3), repeat=8)
    )
    clustered_df = kmeans(
        table(spark, [(point,) for point in points.tolist()], "point array<double>"), 3
    )
    assert sum(row.distance**2 for row in clustered_df.collect()) == pytest.approx(
        min_cost
    )


@pytest.mark.parametrize(("values", "clusters"), [([], 0), ([1.0, 1.0, 5.0], 2)])
def test_kmeans_with_fewer_distinct_points_than_clusters(spark, values, clusters):
    rows = kmeans(
        table(spark, [([value],) for value in values], "point array<double>"), 4
    ).collect()
    assert [row.distance for row in rows] == [0.0] * len(values)
    assert {row.cluster_no for row in rows} == set(range(clusters))


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged"):
        kmeans(
            table(spark, [([0.0],), ([1.0],)], "point array<double>"),
            1,
            starts=1,
            tolerance=-1,
            most_passes=1,
        )


def test_induction_recovers_ground_truth_rules(spark):
    """Use synthetic records where source ``a`` has two rules, ``b`` has none, and some rows are malformed."""
    rng = random.Random(4)
    choices = {"source": "aab", "level": range(10), "zone": "nesw", "noise": [None, 1]}
    records = [
        json.dumps({field: rng.choice(values) for field, values in choices.items()})
        for _ in range(900)
    ]
    messages_df = table(
        spark,
        list(enumerate([*records, None, "{}", '{"source":"b"}'])),
        "seq bigint, value string",
    )
    true_rules = [
        (-2, 0, 1, "a", "level", GREATER, "3"),
        (-1, 0, 2, "a", "zone", NOT_EQUAL, "n"),
    ]
    learned_df = induce_rules(
        apply_rules_as_of(
            messages_df, RuleBook(table(spark, true_rules, CHANGE_SCHEMA))
        )
    )
    steps = to_sorted_tuples(
        learned_df.select(
            "source", "step", "parameter", "operator", "value", "accuracy"
        )
    )
    assert [step[:5] for step in steps] == [
        ("a", 0, None, None, None),
        ("a", 1, "level", GREATER, "3"),
        ("a", 2, "zone", NOT_EQUAL, "n"),
        ("b", 0, None, None, None),
    ]
    assert steps[0][5] < steps[1][5] < steps[2][5] == steps[3][5] == 1.0


def test_induced_rules_match_reported_holdout_accuracy(spark, data_dir, large_plans):
    """Recompute the holdout accuracy by applying the learned rules to the same held-out records."""
    steps = rules.rule_set_induction(spark, data_dir).orderBy("step").collect()
    learned_rules = [
        (0, 0, row.step, row.source, row.parameter, row.operator, row.value)
        for row in steps
        if row.step
    ]
    true_verdicts = dict(
        to_sorted_tuples(
            run_duckdb(
                data_dir, f"SELECT seq, verdict FROM ({rules.RULE_FILTER_ASOF_SQL})"
            )
        )
    )
    holdout_df = read_table(spark, data_dir, "record_messages").filter(
        deterministic_uniform("seq") <= 0.25
    )
    predictions_df = apply_current_rules(
        holdout_df, RuleBook(table(spark, learned_rules, CHANGE_SCHEMA))
    )
    matches_by_source = defaultdict(list)
    for seq, source, verdict in to_sorted_tuples(
        predictions_df.select("seq", "source", "verdict")
    ):
        if true_verdicts[seq] != "error":
            matches_by_source[source].append(
                (verdict == "pass") == (true_verdicts[seq] == "pass")
            )
    final_metrics = {
        row.source: (row.held_out, row.accuracy) for row in steps if row.held_out
    }
    assert learned_rules
    assert final_metrics == {
        source: (len(matches), pytest.approx(np.mean(matches)))
        for source, matches in matches_by_source.items()
    }
