import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    records,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples
from weirgate.llm.mixing import (
    explicit_weights,
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    temperature_weights,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, **sizes):
    sources = [
        None if name == "none" else name
        for name, size in sizes.items()
        for _ in range(size)
    ]
    return table(
        spark,
        [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(600)
        )
        return next(
            count for count, cdf in enumerate(accumulate(pmf)) if cdf >= probability
        )

    cases = [
        (probability, mean)
        for probability in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for mean in (0.01, 1.0, 7.5, 256.0)
    ]
    cases_df = table(spark, cases, "level double, mean double")
    actual = cases_df.select("*", poisson_quantile(col("level"), col("mean")))
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*case, reference_quantile(*case)) for case in cases
    )


def test_source_proportions_match_weights_and_counts_are_poisson(spark):
    docs = make_corpus(spark, hot=3000, rare=500, none=400, unwanted=100)
    mixed = mix_sources(
        docs, explicit_weights({"hot": 1, "rare": 2, None: 1, "absent": 9}), epochs=2
    )
    rows = records(mixed)
    assert Counter(row["source"] for row in rows) == pytest.approx(
        {"hot": 2000, "rare": 4000, None: 2000}, rel=0.07
    )
    counts = list(
        Counter(row["doc_id"] for row in rows if row["source"] == "rare").values()
    )
    assert np.var(counts) == pytest.approx(8, rel=0.2)
    assert len({(row["doc_id"], row["copy_no"]) for row in rows}) == len(rows)
    assert (
        abs(np.corrcoef([row["doc_id"] for row in rows], range(len(rows)))[0, 1]) < 0.05
    )
    assert (
        sum(
            row["doc_id"] == next_row["doc_id"] for row, next_row in zip(rows, rows[1:])
        )
        < 20
    )
    assert_no_python_udfs(mixed)


def test_mix_depends_on_seed_not_partitioning(spark, large_plans):
    docs = make_corpus(spark, one=150, other=50)
    baseline = to_sorted_tuples(mix_sources(docs, temperature_weights(0.5)))
    assert (
        to_sorted_tuples(mix_sources(docs.repartition(5), temperature_weights(0.5)))
        == baseline
    )
    assert (
        to_sorted_tuples(mix_sources(docs, temperature_weights(0.5), seed=1))
        != baseline
    )


def test_sampling_rate_above_single_draw_limit(spark):
    rows = records(
        mix_sources(
            make_corpus(spark, many=5999, single=1), temperature_weights(0)
        ).filter("source = 'single'")
    )
    assert (
        len(rows)
        == len({row["copy_no"] for row in rows})
        == pytest.approx(3000, rel=0.06)
    )


def test_sampling_rates_use_custom_size_expression(spark):
    docs = table(
        spark,
        [
            (1, "x" * 30, "long"),
            (2, "x" * 10, "short"),
            (3, None, "short"),
            (4, "", "void"),
        ],
        SCHEMA,
    )
    rates = compute_sampling_rates(docs, temperature_weights(0), size=length("text"))
    assert to_sorted_tuples(rates) == [
        ("long", 30, 0.5, 20 / 30),
        ("short", 10, 0.5, 2.0),
    ]


def test_edge_case_rows(spark):
    edge_cases = [
        (None, None, None),
        (1, "", "a"),
        (2, "long " * 100_000, "a"),
        (3, "twice", "a"),
        (3, "twice", "a"),
    ]
    docs = with_conflicting_columns(table(spark, edge_cases, SCHEMA)).withColumn(
        "RATE", lit("replaced")
    )
    rows = records(mix_sources(docs, temperature_weights(1), epochs=12))
    assert {(row["doc_id"], row["text"], row["source"]) for row in rows} == set(
        edge_cases
    )
    assert {round(row["rate"], 9) for row in rows} == {12}
    assert sum(row["doc_id"] == 3 for row in rows) % 2 == 0
    assert_conflicting_columns_preserved(rows)


def test_empty_input_or_weights_return_no_rows(spark):
    assert mix_sources(make_corpus(spark), temperature_weights(0.5)).isEmpty()
    assert mix_sources(make_corpus(spark, some=5), explicit_weights({})).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        explicit_weights({"web": -1})
