"""Learn a small, stable rule set per source that reproduces its historical verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
)

from weirgate.functions.numbers import deterministic_uniform
from weirgate.functions.text import utf16_sort_key
from weirgate.operators.rule_filter import violated_rules, evaluate_rule
from weirgate.operators.rules import CONDITION_COLUMNS, EQUAL, GREATER, LESS, NOT_EQUAL
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import group_sum, with_window_measures, running_sum
from weirgate.plans.workspace import materialize
from weirgate.sources.tables import create_empty_df

_LEARNED_RULE_SCHEMA = (
    "source string, step int, parameter string, operator int, value string, gain bigint"
)


def induce_rules(
    evaluated: DataFrame,
    max_rules: int = 3,
    min_sigmas: float = 1.0,
    holdout_fraction: float = 0.25,
) -> DataFrame:
    """Learn rules for all sources at once by sequential covering, and score them on a holdout set.

    Each step adds the rule with the highest ``gain``: the number of dropped records it rejects minus
    the number of passed records it rejects, among the n records that earlier rules accept. Chance
    alone gives gains of about sqrt(n), so the gain must exceed ``min_sigmas`` times that. The
    result has one row per rule, plus a baseline step 0 with no rule. ``accuracy`` is the fraction
    of ``held_out`` records whose verdict is reproduced by the rules up to that step.
    """
    examples = materialize(
        evaluated.filter("verdict != 'error'")
        .selectExpr("seq", "source", "fields", "verdict = 'pass' AS passed")
        .withColumn("held_out", deterministic_uniform("seq") <= holdout_fraction)
    )
    learned_rules = create_empty_df(evaluated.sparkSession, _LEARNED_RULE_SCHEMA)
    remaining = examples.filter("NOT held_out")
    for step in range(1, max_rules + 1):
        candidates = _find_best_rules(remaining).join(
            remaining.groupBy("source").count(), "source"
        )
        best_rules = materialize(
            candidates.filter(col("gain") > min_sigmas * sqrt("count")).drop("count")
        )
        if best_rules.isEmpty():
            break
        learned_rules = learned_rules.unionByName(
            best_rules.withColumn("step", lit(step))
        )
        rule_by_source = best_rules.select(
            "source", struct(*CONDITION_COLUMNS).alias("rule")
        )
        joined = lookup_join(
            remaining, rule_by_source, ["source"], spread_by=["seq"], how="inner"
        )
        remaining = joined.filter(
            evaluate_rule(col("rule")).isin("held", "skipped")
        ).drop("rule")
    return _score_rules(learned_rules, examples, max_rules)


def _find_best_rules(examples: DataFrame) -> DataFrame:
    """Find the highest-gain rule per source across all fields, operators and observed values.

    Running sums over a field's sorted values give the gain of every threshold in one pass.
    """
    histogram = (
        examples.select(
            "source", "passed", explode("fields").alias("parameter", "value")
        )
        .groupBy("source", "parameter", "value")
        .agg(expr("sum(if(passed, -1, 1)) AS own"))
        .withColumn("sort_key", utf16_sort_key(col("value")))
    )
    cumulative = with_window_measures(
        histogram,
        ["source", "parameter"],
        ["sort_key"],
        up_to=running_sum(col("own")),
        total=group_sum(col("own")),
        nulls=group_sum(expr("if(value IS NULL, own, 0)")),
    )
    gains_sql = f"""stack(4, {EQUAL}, total - own,
                         {NOT_EQUAL}, nulls + own,
                         {LESS}, nulls + own + total - up_to,
                         {GREATER}, up_to) AS (operator, gain)"""
    return (
        cumulative.filter("value IS NOT NULL")
        .selectExpr("source", "parameter", "value", gains_sql)
        .groupBy("source")
        .agg(F.max(struct("gain", *CONDITION_COLUMNS)).alias("best"))
        .select("source", "best.*")
    )


def _score_rules(
    learned_rules: DataFrame, examples: DataFrame, max_rules: int
) -> DataFrame:
    rule_sets = learned_rules.groupBy("source").agg(
        sort_array(collect_list(struct("step", *CONDITION_COLUMNS, "gain"))).alias(
            "rules"
        )
    )
    correct_counts = [
        expr(f"count_if(held_out AND passed = coalesce(rejected_at > {step}, true))")
        for step in range(max_rules + 1)
    ]
    holdout_counts = (
        lookup_join(examples, rule_sets, ["source"], spread_by=["seq"])
        .withColumn("rejected_at", get(violated_rules(col("rules")), 0)["step"])
        .groupBy("source")
        .agg(
            count_if("held_out").alias("held_out"),
            array(*correct_counts).alias("agreeing"),
        )
    )
    return (
        holdout_counts.join(rule_sets, "source", "left")
        .withColumn(
            "step", expr("explode(sequence(0, coalesce(array_size(rules), 0)))")
        )
        .withColumn("rule", expr("get(rules, step - 1)").dropFields("step"))
        .selectExpr(
            "source",
            "step",
            "rule.*",
            "held_out",
            "try_divide(agreeing[step], held_out) AS accuracy",
        )
    )
