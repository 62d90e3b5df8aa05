"""Reconstruct the rule table from its change data capture (CDC) feed.

A rule compares the field ``parameter`` of a ``source``'s records to ``value`` using ``operator``.
Rules are keyed by source and id, so an update that changes a rule's source leaves the old
source's copy active.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from weirgate.functions.text import utf16_sort_key
from weirgate.operators.changelog import DELETE, TableName, change_type, row_image
from weirgate.operators.errors import filter_valid, fail_on_error
from weirgate.plans.combining import latest_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import (
    next_row,
    previous_row,
    with_window_measures,
    running_sum,
)
from weirgate.plans.ranges import expand_range
from weirgate.plans.workspace import materialize

# Values of ``operator``.
EQUAL, NOT_EQUAL, LESS, GREATER = 0, 1, 2, 3

RULE_TABLE = TableName("app", "rules")
RULE_KEY = ("source", "id")
CONDITION_COLUMNS = ["parameter", "operator", "value"]
CHANGE_COLUMNS = ["seq", "change_type", "id", "source", *CONDITION_COLUMNS]
CHANGE_SCHEMA = "seq bigint, change_type int, id int, source string, parameter string, operator int, value string"

IS_UPSERT = f"change_type != {DELETE}"


def decode_changes(
    envelopes: DataFrame,
    table: TableName = RULE_TABLE,
    skip_snapshot: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode the CDC envelopes for ``table`` into typed inserts, updates and deletes (batch or streaming).

    ``error`` is set for changes missing their row image, id or operator. It is also set for messages
    the source marks as ``unreadable``, since they may have been changes to this table.
    """
    is_target_table = (col("source.db") == table.db) & (
        col("source.table") == table.table
    )
    should_decode = (
        is_target_table
        & change_type().isNotNull()
        & ~(lit(skip_snapshot) & (col("op") == "r"))
    )
    read_error = (
        col("unreadable")
        if "unreadable" in envelopes.columns
        else lit(None).cast("string")
    )
    validation_error_sql = """CASE WHEN image IS NULL THEN 'no_image'
                      WHEN image.id IS NULL THEN 'no_id'
                      WHEN image.operator IS NULL THEN 'no_operator' END"""
    decoded = (
        envelopes.filter(should_decode | read_error.isNotNull())
        .withColumns({"change_type": change_type(), "image": row_image()})
        .withColumn("error", coalesce(read_error, expr(validation_error_sql)))
        .select("seq", "change_type", "image.*", "committed_at", "arrived_at", "error")
    )
    return fail_on_error(decoded, "seq") if strict else decoded


def valid_changes(envelopes: DataFrame, table: TableName = RULE_TABLE) -> DataFrame:
    """Return the decoded changes that have no error. These are the input to the other rule operators."""
    return filter_valid(decode_changes(envelopes, table))


def current_rules(changes: DataFrame, key: Sequence[str] = RULE_KEY) -> DataFrame:
    """Return the rules active after all changes. With the key ``["id"]``, a rule keeps only its latest source."""
    latest_changes = latest_by_key(key, ["seq"])(changes.select(*CHANGE_COLUMNS))
    return latest_changes.filter(IS_UPSERT).selectExpr(
        *RULE_KEY, *CONDITION_COLUMNS, "seq AS changed_seq"
    )


def rule_versions(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the SCD Type 2 rule history, with versions active for ``valid_from <= seq < valid_to``.

    A null ``valid_to`` means the version is still active.
    """
    with_next = with_window_measures(
        changes.select(*CHANGE_COLUMNS, *extra_cols),
        RULE_KEY,
        ["seq"],
        version=running_sum(expr(f"int({IS_UPSERT})")),
        next=next_row("seq", "change_type"),
    )
    return with_next.filter(IS_UPSERT).selectExpr(
        *RULE_KEY,
        "version",
        *CONDITION_COLUMNS,
        "seq AS valid_from",
        "next.seq AS valid_to",
        f"CASE WHEN next.change_type = {DELETE} THEN 'delete' WHEN next IS NOT NULL THEN 'upsert' END AS ended_by",
        *extra_cols,
    )


def audit_changes(changes: DataFrame) -> DataFrame:
    """Build an audit log of what each change upserted or deleted, with the source's resulting rule count.

    Deletes for a source that already has no rules are omitted.
    """
    with_prior = with_window_measures(
        changes.select(*CHANGE_COLUMNS),
        RULE_KEY,
        ["seq"],
        prior=previous_row("change_type", *CONDITION_COLUMNS),
    )
    audit_rows = with_prior.withColumn(
        "existed", expr(f"coalesce(prior.{IS_UPSERT}, false)")
    ).selectExpr(
        "seq",
        f"if({IS_UPSERT}, 'upsert', 'delete') AS action",
        *RULE_KEY,
        *[
            f"CASE WHEN {IS_UPSERT} THEN {name} WHEN existed THEN prior.{name} END AS {name}"
            for name in CONDITION_COLUMNS
        ],
        "existed",
    )
    count_delta = expr("int(action = 'upsert') - int(existed)")
    with_counts = with_window_measures(
        audit_rows, ["source"], ["seq"], live_rules=running_sum(count_delta)
    )
    return with_counts.filter("existed OR live_rules > 0")


def lint(rules: DataFrame) -> DataFrame:
    """Find invalid rules and duplicate or conflicting pairs among the current rules.

    The joins produce only the reported pairs, never the Cartesian product of a field's rules.
    """
    finding_sql = f"""CASE WHEN source IS NULL OR parameter IS NULL THEN 'never_applies'
                    WHEN operator NOT BETWEEN {EQUAL} AND {GREATER} THEN 'unknown_operator'
                    WHEN value IS NULL THEN 'null_value' END"""
    rules = materialize(
        rules.select(*RULE_KEY, *CONDITION_COLUMNS, expr(finding_sql).alias("finding"))
    )
    invalid_rules = rules.filter("finding IS NOT NULL").withColumn(
        "other_id", col("id")
    )
    valid_rules = rules.filter("finding IS NULL").drop("finding")
    columns = [
        "source",
        "least(id, other_id) AS id",
        "greatest(id, other_id) AS other_id",
        "parameter",
        "finding",
    ]
    findings = [
        df.selectExpr(*columns)
        for df in (
            invalid_rules,
            _find_same_value_pairs(valid_rules),
            _find_conflicting_bounds(valid_rules),
        )
    ]
    return reduce(DataFrame.unionByName, findings)


def _find_same_value_pairs(rules: DataFrame) -> DataFrame:
    """Find duplicate inequalities, and ``EQUAL``/``NOT_EQUAL`` conflicts on the same value."""
    inequalities = rules.filter(f"operator != {EQUAL}").withColumnRenamed(
        "id", "other_id"
    )
    probe_rules = rules.withColumns(
        {
            "finding": expr(f"if(operator = {EQUAL}, 'conflict', 'duplicate')"),
            "operator": expr(f"if(operator = {EQUAL}, {NOT_EQUAL}, operator)"),
        }
    )
    pairs = lookup_join(
        probe_rules,
        inequalities,
        ["source", *CONDITION_COLUMNS],
        spread_by=["id"],
        how="inner",
    )
    return pairs.filter("finding = 'conflict' OR id < other_id")


def _find_conflicting_bounds(rules: DataFrame) -> DataFrame:
    """Find pairs where an upper bound is at or below a lower bound. An equality counts as both bounds.

    With a field's rules sorted by value and ties ordered less, equal, greater, a lower bound conflicts
    with exactly the upper bounds that precede it. Equalities on the same value are only duplicates.
    """
    field_key = ["source", "parameter"]
    bounds = rules.filter(f"operator != {NOT_EQUAL}").withColumns(
        {
            "sort_key": utf16_sort_key(col("value")),
            "tie": expr(f"array_position(array({LESS}, {EQUAL}, {GREATER}), operator)"),
            "is_upper": expr(f"int(operator != {GREATER})"),
        }
    )
    numbered = with_window_measures(
        bounds,
        field_key,
        ["sort_key", "tie", "id"],
        uppers=running_sum(col("is_upper")),
    )
    upper_bounds = numbered.filter("is_upper = 1").selectExpr(
        *field_key,
        "uppers AS upper_no",
        "id AS other_id",
        "struct(operator, value) AS other",
    )
    lower_bounds = expand_range(
        numbered.filter(f"operator != {LESS}"),
        "upper_no",
        lit(1),
        expr("uppers - is_upper"),
    )
    pairs = lookup_join(
        lower_bounds,
        upper_bounds,
        [*field_key, "upper_no"],
        spread_by=["id"],
        how="inner",
    )
    return pairs.withColumn(
        "finding", expr("if(other = struct(operator, value), 'duplicate', 'conflict')")
    )
