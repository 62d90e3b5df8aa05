"""Reports on rule outcomes and impact, for rule authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from weirgate.functions import clock
from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_text, unchecked_field_text
from weirgate.functions.numbers import exact_decimal, deterministic_uniform
from weirgate.operators.records import parse_records_with_source, with_fields
from weirgate.operators.rule_filter import (
    RuleBook,
    evaluate_comparisons,
    apply_rules_as_of,
    apply_current_rules,
    compute_verdict,
    violated_rules,
    evaluate_rule,
    with_verdict,
)
from weirgate.operators.rules import GREATER, IS_UPSERT, LESS, RULE_KEY, rule_versions
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import (
    next_row,
    with_window_measures,
    running_sum,
    top_n_per_group,
)
from weirgate.plans.sizing import repartition_if_needed

_OUTCOMES = ["skipped", "held", "failed", "erred"]


def hit_report(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Count each rule's evaluations by outcome, and the records dropped by that rule alone."""
    checks = transform(
        "rules",
        lambda rule: struct(
            rule["id"].alias("rule_id"), evaluate_rule(rule).alias("outcome")
        ),
    )
    evaluations = (
        rule_book.attach_in_force(parse_records_with_source(messages))
        .select("source", once(checks).alias("checks"))
        .withColumn(
            "objections",
            expr("size(filter(checks, it -> it.outcome IN ('failed', 'erred')))"),
        )
        .select("source", "objections", inline("checks"))
    )
    upserted_rules = rule_book.changes.filter(
        f"{IS_UPSERT} AND source IS NOT NULL"
    ).selectExpr("source", "id AS rule_id")
    return (
        evaluations.unionByName(upserted_rules, allowMissingColumns=True)
        .groupBy("source", "rule_id")
        .agg(
            count("outcome").alias("met"),
            *[
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in _OUTCOMES
            ],
            expr("count_if(outcome = 'failed' AND objections = 1) AS sole_drops"),
        )
    )


def change_impact(
    messages: DataFrame, rule_book: RuleBook, window_s: int = 6 * clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Compute a source's pass rate in the time windows before and after each rule change.

    Each change defines three window boundaries. Records are pre-aggregated before any shuffle by the
    most recent boundary or start of hour, and each window's count is a difference of running totals.
    """
    boundaries = rule_book.changes.filter("source IS NOT NULL").select(
        "source",
        col("seq").alias("change_seq"),
        col("id").alias("rule_id"),
        posexplode(
            array(
                *[
                    col("arrived_at") + clock.seconds_interval(offset_s)
                    for offset_s in (-window_s, 0, window_s)
                ]
            )
        ).alias("mark", "moment"),
    )
    hourly_boundaries = boundaries.groupBy(
        "source",
        clock.window_start(col("moment"), clock.SECONDS_PER_HOUR).alias("hour"),
    ).agg(collect_set("moment").alias("moments"))
    records = (
        apply_rules_as_of(messages, rule_book)
        .filter("source IS NOT NULL")
        .select("seq", "source", "arrived_at", "verdict")
        .withColumn(
            "hour", clock.window_start(col("arrived_at"), clock.SECONDS_PER_HOUR)
        )
    )
    counts = (
        lookup_join(records, hourly_boundaries, ["source", "hour"], spread_by=["seq"])
        .withColumn(
            "moment",
            expr("coalesce(array_max(filter(moments, it -> it <= arrived_at)), hour)"),
        )
        .groupBy("source", "moment")
        .agg(count("*").alias("records"), expr("count_if(verdict = 'pass') AS passed"))
    )
    # Boundary rows have a null record count, so they sort before count rows with the same timestamp.
    running_totals = with_window_measures(
        boundaries.unionByName(counts, allowMissingColumns=True),
        ["source"],
        ["moment", "records", "change_seq"],
        records_until=running_sum(zeroifnull("records")),
        passed_until=running_sum(zeroifnull("passed")),
    )
    window_counts = [
        expr(
            f"sum({metric}_until * (int(mark = {end}) - int(mark = {end - 1}))) AS {metric}_{side}"
        )
        for side, end in (("before", 1), ("after", 2))
        for metric in ("records", "passed")
    ]
    rates = {
        f"rate_{side}": try_divide(f"passed_{side}", f"records_{side}")
        for side in ("before", "after")
    }
    return (
        running_totals.filter("mark IS NOT NULL")
        .groupBy("change_seq", "source", "rule_id")
        .agg(*window_counts)
        .withColumns(rates)
    )


def stale_rule_impact(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Find records whose verdict would differ if moving a rule to another source left no stale copy."""
    changes = with_window_measures(
        rule_book.changes, ["id"], ["seq"], next_of_id=next_row("seq")
    )
    versions = rule_versions(
        changes.withColumn("stale_from", col("next_of_id.seq")), "stale_from"
    )
    stale_rules = expr("filter(rules, rule -> rule.stale_from <= seq)")
    fresh_rules = expr(
        "filter(rules, rule -> rule.stale_from IS NULL OR seq < rule.stale_from)"
    )
    candidates = (
        rule_book.attach_in_force(
            parse_records_with_source(messages), versions=versions
        )
        .withColumn("stale_rule_id", once(get(violated_rules(stale_rules), 0)["id"]))
        .filter("stale_rule_id IS NOT NULL")
        .withColumn("verdict_by_id", once(compute_verdict(fresh_rules)["verdict"]))
    )
    mismatches = with_verdict(candidates).filter("verdict != verdict_by_id")
    return mismatches.select(
        "seq", "source", "verdict", "verdict_by_id", "stale_rule_id"
    )


def estimate_draft_impact(
    messages: DataFrame, rule_book: RuleBook, drafts: DataFrame
) -> DataFrame:
    """Count, per source, the stored records that pass now and those that would start or stop passing.

    ``drafts`` are valid changes that are not live yet. They are applied after all live changes.
    """
    live_changes = rule_book.changes
    draft_keys = drafts.select(struct(*RULE_KEY).alias("replaced"))
    retained_changes = live_changes.join(
        draft_keys, struct(*RULE_KEY) == col("replaced"), "left_anti"
    )
    evaluated = RuleBook(retained_changes.unionByName(drafts)).attach_current(
        apply_current_rules(messages, rule_book), "drafted"
    )
    return (
        evaluated.filter("source IS NOT NULL")
        .withColumn("would_pass", once(size(violated_rules(col("drafted"))) == 0))
        .groupBy("source")
        .agg(
            count("*").alias("records"),
            expr("count_if(verdict = 'pass') AS passing"),
            expr("count_if(verdict != 'pass' AND would_pass) AS gained"),
            expr("count_if(verdict = 'pass' AND NOT would_pass) AS lost"),
        )
    )


def find_numeric_mismatches(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Count how often string and numeric comparison disagree for each version of an ordering rule."""
    field_value, threshold = (
        exact_decimal(col(name), 36, 18) for name in ("field_text", "rule_value")
    )
    numeric_result = when(col("operator") == LESS, field_value < threshold).otherwise(
        field_value > threshold
    )
    return (
        evaluate_comparisons(messages, rule_book, LESS, GREATER)
        .withColumn("as_numbers", once(numeric_result))
        .filter("as_numbers IS NOT NULL")
        .groupBy(
            "change_seq", "source", "rule_id", "parameter", "operator", "rule_value"
        )
        .agg(
            count("*").alias("compared"),
            expr("count_if(as_numbers AND outcome = 'failed') AS wrongly_failed"),
            expr("count_if(NOT as_numbers AND outcome = 'held') AS wrongly_held"),
        )
    )


def delay_exposure(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Find records that arrived between the commit and the arrival of a change to their rules.

    A change is assigned only to buckets in which some record arrived after its commit. This keeps
    the candidates per record few, without assuming that ``seq`` order matches timestamp order.
    """
    latest_arrivals = messages.groupBy(
        rule_book.stretch(col("seq")).alias("stretch")
    ).agg(F.max("arrived_at").alias("latest_arrival"))
    candidates = (
        rule_book.changes.withColumn(
            "stretch", explode(sequence(lit(0), rule_book.stretch(col("seq"))))
        )
        .join(latest_arrivals, "stretch")
        .filter("committed_at <= latest_arrival")
        .select("source", "stretch", "seq", "committed_at")
    )
    pending_sql = "filter(candidates, change -> change.seq > seq AND change.committed_at <= arrived_at)"
    max_bytes = rule_book.extent.bytes * rule_book.extent.stretches
    affected_records = (
        rule_book.attach_by_stretch(
            parse_records_with_source(messages), candidates, "candidates", max_bytes
        )
        .withColumn("pending", once(expr(pending_sql)))
        .filter("size(pending) > 0")
    )
    return with_verdict(rule_book.attach_in_force(affected_records)).selectExpr(
        "seq",
        "source",
        "verdict",
        "bigint(size(pending)) AS pending_changes",
        "array_min(pending.seq) AS first_change_seq",
        "array_min(pending.committed_at) AS oldest_commit",
    )


def estimate_active_devices(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Estimate the distinct devices per source and day, and how many of them had a record dropped."""
    # Hash first because the HLL sketch ignores empty strings. Its standard error is 1.6%.
    approx_distinct_sql = "hll_sketch_estimate(hll_sketch_agg(if(device IS NOT NULL AND {}, xxhash64(device), NULL), 12))"
    return (
        apply_rules_as_of(messages, rule_book)
        .filter("source IS NOT NULL")
        .selectExpr(
            "source", "date(arrived_at) AS day", "fields['device'] AS device", "verdict"
        )
        .groupBy("source", "day")
        .agg(
            count("*").alias("records"),
            expr(approx_distinct_sql.format("true")).alias("devices"),
            expr(approx_distinct_sql.format("verdict = 'drop'")).alias(
                "dropped_devices"
            ),
        )
    )


def estimate_pass_rate(
    messages: DataFrame, rule_book: RuleBook, sample_size: int = 2500
) -> DataFrame:
    """Estimate each source's pass rate under the current rules from a uniform sample.

    The sample is the records with the lowest ``seq`` hashes. A first pass extracts only the source to
    count records. The counts give a hash threshold, so little more than the sample is fully parsed.
    """
    messages = repartition_if_needed(messages.select("seq", "value"))
    sources = messages.select(
        once(field_text("value", "source")).alias("source")
    ).dropna()
    counts = sources.groupBy("source").agg(count("*").alias("records"))
    with_source = messages.withColumn(
        "source", once(unchecked_field_text("value", "source"))
    )
    # Oversample by about ten standard deviations of the number of selected records.
    is_candidate = (
        deterministic_uniform("seq") * col("records")
        <= sample_size + 10 * sample_size**0.5 + 50
    )
    candidates = lookup_join(
        with_source, counts, ["source"], spread_by=["seq"], how="inner"
    ).filter(is_candidate)
    evaluated = with_verdict(
        rule_book.attach_current(with_fields(candidates).filter("source IS NOT NULL"))
    )
    sample = top_n_per_group(
        evaluated, ["source"], [deterministic_uniform("seq"), "seq"], sample_size
    )
    aggregates = [
        count("*").alias("sampled"),
        expr("avg(double(verdict = 'pass')) AS pass_share"),
    ]
    return sample.groupBy("source", "records").agg(*aggregates)
