"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb, table, to_sorted_tuples
from weirgate.operators.rule_filter import RuleBook
from weirgate.operators.rule_reports import estimate_pass_rate
from weirgate.operators.rules import CHANGE_SCHEMA
from weirgate.queries import changelog, rules, sensors
from weirgate.queries.terms import CHANGE_CTES, SENSOR_CTES, VERDICT_CTES


def is_within_tolerance(estimate, expected, rel_tol):
    return abs(estimate - expected) <= max(3, rel_tol * expected) and (
        estimate == 0
    ) == (expected == 0)


def is_quantile(value, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def zip_with_expected(result, data_dir, sql):
    return zip(
        to_sorted_tuples(result),
        to_sorted_tuples(run_duckdb(data_dir, sql)),
        strict=True,
    )


def test_active_devices(spark, data_dir, large_plans):
    exact_sql = f"""WITH {VERDICT_CTES}
        SELECT source, arrived_at::DATE, count(*), count(DISTINCT field_text),
               count(DISTINCT field_text) FILTER (verdict = 'drop')
        FROM verdicts LEFT JOIN fields ON doc = value AND field = 'device' WHERE source IS NOT NULL GROUP BY ALL"""
    for actual, expected in zip_with_expected(
        rules.approx_active_devices(spark, data_dir), data_dir, exact_sql
    ):
        assert actual[:3] == expected[:3]
        assert is_within_tolerance(actual[3], expected[3], 0.1) and is_within_tolerance(
            actual[4], expected[4], 0.1
        )


def test_sensor_quantiles(spark, either_dir):
    exact_sql = f"WITH {SENSOR_CTES} SELECT name, count(*), list(temperature ORDER BY temperature) FROM clean GROUP BY name"
    for actual, expected in zip_with_expected(
        sensors.approx_sensor_quantiles(spark, either_dir), either_dir, exact_sql
    ):
        assert actual[:2] == expected[:2]
        assert all(
            is_quantile(value, expected[2], q, 0.01)
            for value, q in zip(actual[2:], (0.05, 0.5, 0.95))
        )


def test_capture_lag(spark, data_dir, large_plans):
    exact_sql = f"""WITH {CHANGE_CTES}
        SELECT db_name, table_name, committed_at::DATE, count(*),
               list_sort(list(floor((epoch_us(captured_at) - epoch_us(committed_at)) / 1000)::BIGINT))
        FROM changes GROUP BY ALL"""
    estimates_df = changelog.approx_capture_lag(spark, data_dir)
    for (*key, median, p99, max_lag), (*expected_key, lags) in zip_with_expected(
        estimates_df, data_dir, exact_sql
    ):
        assert (key, max_lag) == (expected_key, lags[-1])
        assert is_quantile(median, lags, 0.5, 0.002) and is_quantile(
            p99, lags, 0.99, 0.002
        )


def test_dry_run_pass_rate_is_within_tolerance(spark, data_dir, large_plans):
    exact_sql = f"""WITH {VERDICT_CTES} SELECT source, count(*), least(count(*), 2500), avg((verdict = 'pass')::INT)
        FROM current_verdicts WHERE source IS NOT NULL GROUP BY source"""
    for actual, expected in zip_with_expected(
        rules.rule_dry_run_estimate(spark, data_dir), data_dir, exact_sql
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(
            expected[3], abs=0.05 if expected[1] > 2500 else 1e-12
        )


def test_dry_run_samples_large_source_uniformly(spark):
    """Only the first 30% of records pass, so a sample biased toward early or late records skews the estimate."""
    payload = "to_json(struct('a' AS source, id < 6000 AS early))"
    messages_df = spark.range(20_000).selectExpr("id AS seq", f"{payload} AS value")
    rule_df = table(spark, [(0, 0, 1, "a", "early", 0, "true")], CHANGE_SCHEMA)
    [(source, record_count, sample_size, pass_rate)] = estimate_pass_rate(
        messages_df, RuleBook(rule_df)
    ).collect()
    assert (source, record_count, sample_size) == ("a", 20_000, 2500)
    assert pass_rate == pytest.approx(0.3, abs=0.04)
