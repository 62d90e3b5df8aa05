"""Evaluate filter rules against records.

Records are not shuffled to join them to their rules. Rules are grouped into one list per source and
``seq`` bucket (the ``stretch`` column), the lists are broadcast, and each record is evaluated
against its matching list.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    map_keys,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from weirgate.functions.binding import let, once
from weirgate.functions.json_fields import render_fields
from weirgate.functions.text import utf16_sort_key
from weirgate.operators.errors import fail_on_error
from weirgate.operators.records import parse_records, parse_records_with_source
from weirgate.operators.rules import (
    CONDITION_COLUMNS,
    EQUAL,
    GREATER,
    LESS,
    NOT_EQUAL,
    RULE_KEY,
    current_rules,
    rule_versions,
)
from weirgate.plans.joins import salted_join
from weirgate.plans.sizing import broadcast_limit, row_bytes

# With this many buckets per average version lifetime, each list is 25% larger than the set of
# active rules, and the lists total five times the size of the change feed.
_BUCKETS_PER_VERSION = 4
_MAX_BUCKETS = 1024

CacheFn = Callable[[str, Callable[[], DataFrame]], DataFrame]


class RuleBook:
    """Joins rules from a feed of valid changes to parsed records.

    Feed statistics are computed once and give an upper bound on the size of the rule lists. Lists
    within the broadcast limit are broadcast; larger ones use a salted join. To reuse lists across
    batches, pass a cache function as ``keep``. It receives a cache key and a function that builds
    the lists, and may return a stored copy instead of rebuilding them.
    """

    def __init__(self, changes: DataFrame, keep: CacheFn = lambda _, build: build()):
        self.changes, self._keep = changes, keep

    @cached_property
    def extent(self) -> Row:
        """Feed statistics: ``first`` and ``last`` seq, total ``bytes``, bucket count (``stretches``)
        and an upper bound on the size of the rules active at any one time (``bytes_at_once``).
        """
        rule_stats = (
            self.changes.withColumn("bytes", row_bytes(self.changes.schema))
            .groupBy(*RULE_KEY)
            .agg(
                F.min("seq").alias("first"),
                F.max("seq").alias("last"),
                count("*").alias("changes"),
                F.sum("bytes").alias("bytes"),
                F.max("bytes").alias("widest"),
            )
        )
        return rule_stats.selectExpr(
            "min(first) AS first",
            "max(last) AS last",
            f"least(coalesce(ceil({_BUCKETS_PER_VERSION} * avg(changes)), 1), {_MAX_BUCKETS}) AS stretches",
            "coalesce(sum(bytes), 0) AS bytes",
            "coalesce(sum(widest), 0) AS bytes_at_once",
        ).first()

    def stretch(self, seq: Column) -> Column:
        """Return the equal-width bucket index of ``seq``, clamped to the feed's seq range."""
        first = float(self.extent.first or 0)
        last = float(self.extent.last or 0)
        fraction = (
            greatest(least(seq.cast("double"), lit(last)), lit(first)) - first
        ) / (last - first or 1.0)
        return floor(fraction * (self.extent.stretches - 1))

    def attach_current(
        self, records: DataFrame, output_col: str = "rules"
    ) -> DataFrame:
        """Add the current rules for each record's source as an array sorted by id."""
        rules = current_rules(self.changes).select("source", "id", *CONDITION_COLUMNS)
        rule_lists = self._keep("current", lambda: _lists(rules, ["source"]))
        return _join_rule_lists(
            records, rule_lists, ["source"], output_col, self.extent.bytes_at_once
        )

    def attach_in_force(
        self, records: DataFrame, versions: DataFrame | None = None
    ) -> DataFrame:
        """Add ``rules``, the rules active for each record's source as of its ``seq``, sorted by id.

        Pass ``versions`` to override the feed's rule versions with a subset or with extra columns.
        """
        if versions is None:
            rule_lists = self._keep(
                "in_force", lambda: self._lists_by_stretch(rule_versions(self.changes))
            )
        else:
            rule_lists = self._lists_by_stretch(versions)
        # A bucket holds the versions that start in it, plus at most one earlier version per rule.
        max_bytes = (
            self.extent.bytes + self.extent.stretches * self.extent.bytes_at_once
        )
        active_rules_sql = "filter(rules, rule -> rule.valid_from <= seq AND coalesce(seq < rule.valid_to, true))"
        return self._attach_stretch(records, rule_lists, "rules", max_bytes).withColumn(
            "rules", expr(active_rules_sql)
        )

    def attach_by_stretch(
        self, records: DataFrame, entries: DataFrame, output_col: str, max_bytes: int
    ) -> DataFrame:
        """Add the ``entries`` for each record's source and bucket. ``max_bytes`` bounds the size of all entries."""
        return self._attach_stretch(
            records, _lists(entries, ["source", "stretch"]), output_col, max_bytes
        )

    def _lists_by_stretch(self, versions: DataFrame) -> DataFrame:
        end_seq = coalesce("valid_to", lit(self.extent.last))
        overlapping_buckets = sequence(
            self.stretch(col("valid_from")), self.stretch(end_seq)
        )
        entries = versions.drop("version", "ended_by").withColumn(
            "stretch", explode(overlapping_buckets)
        )
        return _lists(entries, ["source", "stretch"])

    def _attach_stretch(
        self, records: DataFrame, rule_lists: DataFrame, output_col: str, max_bytes: int
    ) -> DataFrame:
        bucketed = records.withColumn("stretch", self.stretch(col("seq")))
        return _join_rule_lists(
            bucketed, rule_lists, ["source", "stretch"], output_col, max_bytes
        ).drop("stretch")


def _lists(entries: DataFrame, group_keys: list[str]) -> DataFrame:
    entry = struct(*[column for column in entries.columns if column not in group_keys])
    return entries.groupBy(*group_keys).agg(
        sort_array(collect_list(entry)).alias("entries")
    )


def _join_rule_lists(
    records: DataFrame,
    rule_lists: DataFrame,
    join_keys: list[str],
    output_col: str,
    max_bytes: int,
) -> DataFrame:
    rule_lists = rule_lists.withColumnRenamed("entries", output_col)
    if max_bytes <= broadcast_limit(records.sparkSession):
        joined = records.join(broadcast(rule_lists), join_keys, "left")
    else:
        joined = salted_join(records, rule_lists, join_keys, spread_by=["seq"])
    return joined.withColumn(output_col, coalesce(output_col, array()))


def evaluate_condition(text: Column, operator: Column, value: Column) -> Column:
    """Return true if a field's text satisfies the condition, otherwise false or null.

    Strings compare by UTF-16 code unit, so ``100`` is less than ``30``. Any non-null string is unequal
    to a null value. A null text or an unknown operator never matches.
    """
    # For ASCII values (the common case), Spark's native ordering is equivalent, so skip the encoding.
    is_ascii = octet_length(value) == length(value)
    return (
        when(operator == EQUAL, text == value)
        .when(operator == NOT_EQUAL, coalesce(text != value, text.isNotNull()))
        .when(
            operator == LESS,
            when(is_ascii, text < value).otherwise(
                utf16_sort_key(text) < utf16_sort_key(value)
            ),
        )
        .when(
            operator == GREATER,
            when(is_ascii, text > value).otherwise(
                utf16_sort_key(text) > utf16_sort_key(value)
            ),
        )
    )


def evaluate_rule(rule: Column) -> Column:
    """Evaluate a rule against the record's ``fields``.

    The outcome is ``skipped`` if the field is missing, ``erred`` for a null field or an ordering
    comparison with a null value, and otherwise ``held`` or ``failed``.
    """
    text = col("fields")[rule["parameter"]]
    is_undefined = text.isNull() | (
        rule["value"].isNull() & rule["operator"].isin(LESS, GREATER)
    )
    return (
        when(evaluate_condition(text, rule["operator"], rule["value"]), "held")
        .when(
            array_contains(map_keys("fields"), rule["parameter"]),
            when(is_undefined, "erred").otherwise("failed"),
        )
        .otherwise("skipped")
    )


def violated_rules(rules: Column) -> Column:
    """Return the rules whose outcome for the record is ``failed`` or ``erred``."""
    return F.filter(rules, lambda rule: evaluate_rule(rule).isin("failed", "erred"))


def compute_verdict(rules: Column) -> Column:
    """Return a struct of the record's ``verdict``, its ``reason`` and the first ``rule_id`` that caused it."""

    def build_verdict(
        verdict: str, reason: str | None = None, rule_id: Column | None = None
    ) -> Column:
        return struct(
            lit(verdict).alias("verdict"),
            lit(reason).cast("string").alias("reason"),
            lit(rule_id).cast("int").alias("rule_id"),
        )

    def resolve_verdict(violations: Column) -> Column:
        errored_rules = F.filter(
            violations, lambda rule: evaluate_rule(rule) == "erred"
        )
        return (
            when(col("fields").isNull(), build_verdict("error", "not_object"))
            .when(col("source").isNull(), build_verdict("error", "no_source"))
            .when(size(violations) == 0, build_verdict("pass"))
            .when(
                size(errored_rules) > 0,
                build_verdict("error", "rule_error", errored_rules[0]["id"]),
            )
            .otherwise(build_verdict("drop", "rule_failed", violations[0]["id"]))
        )

    return let(violated_rules(rules), resolve_verdict)


def with_verdict(records: DataFrame) -> DataFrame:
    """Add ``verdict``, ``reason`` and ``rule_id`` to parsed records that have a ``rules`` column."""
    evaluated = records.withColumn("_judgement", once(compute_verdict(col("rules"))))
    return evaluated.select(*records.columns, "_judgement.*")


def apply_rules_as_of(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Parse each message and apply the rules active as of its ``seq``, including changes at that ``seq``."""
    return with_verdict(rule_book.attach_in_force(parse_records(messages)))


def apply_current_rules(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Parse each message and apply the current rules, regardless of when it arrived."""
    return with_verdict(rule_book.attach_current(parse_records(messages)))


def with_error(evaluated: DataFrame, strict: bool = False) -> DataFrame:
    """Add an ``error`` column with the reason for each ``error`` verdict. In strict mode, any error fails the job."""
    flagged = evaluated.withColumn("error", expr("if(verdict = 'error', reason, NULL)"))
    return fail_on_error(flagged, "seq", "value") if strict else flagged


def applicable_rules() -> Column:
    """Return the ``rules`` whose field is present in the record."""
    return expr("filter(rules, rule -> map_contains_key(fields, rule.parameter))")


def build_tagged_feed(evaluated: DataFrame) -> DataFrame:
    """Emit an ``in`` line per parsed record, an ``out`` line if it passed, and the raw message for each ``error``."""
    tags_sql = """array_compact(array(
        if(fields IS NULL, NULL, 'in'), CASE verdict WHEN 'pass' THEN 'out' WHEN 'error' THEN 'error' END))"""
    rendered = evaluated.withColumn("rendered", render_fields(col("fields")))
    return rendered.withColumn("tag", explode(expr(tags_sql))).selectExpr(
        "seq",
        "tag",
        "if(tag = 'error', value, rendered) AS line",
        "if(tag = 'error', reason, NULL) AS reason",
    )


def lookup_rules(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return the current rule ids for each record's source, and the subset that applies to the record."""
    records = rule_book.attach_current(parse_records_with_source(messages)).withColumn(
        "applying", applicable_rules()
    )
    return records.selectExpr(
        "seq",
        "source",
        "bigint(size(rules)) AS rule_count",
        "array_join(CAST(rules.id AS array<string>), ',') AS rule_ids",
        "array_join(CAST(applying.id AS array<string>), ',') AS applying_ids",
    )


def explain_verdicts(messages: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return one row per record and tested rule, in id order up to and including the first failure."""
    tested_rules = F.filter(
        applicable_rules(),
        lambda rule: col("rule_id").isNull() | (rule["id"] <= col("rule_id")),
    )
    evaluated = apply_rules_as_of(messages, rule_book).filter("verdict != 'error'")
    steps = evaluated.select(
        "seq",
        "source",
        "fields",
        "rule_id",
        posexplode(tested_rules).alias("index", "rule"),
    )
    return steps.selectExpr(
        "seq",
        "index + 1 AS step",
        "source",
        "rule.id AS rule_id",
        "rule.parameter",
        "rule.operator",
        "rule.value AS rule_value",
        "fields[rule.parameter] AS field_text",
        "NOT rule.id <=> rule_id AS passed",
    )


def evaluate_comparisons(
    messages: DataFrame, rule_book: RuleBook, *operators: int
) -> DataFrame:
    """Return the ``outcome`` for each record and each applicable active rule that uses one of ``operators``."""
    versions = rule_versions(rule_book.changes).filter(col("operator").isin(*operators))
    records = rule_book.attach_in_force(
        parse_records_with_source(messages), versions=versions
    )
    return records.withColumn("rule", explode(applicable_rules())).select(
        "seq",
        "source",
        col("rule.id").alias("rule_id"),
        col("rule.valid_from").alias("change_seq"),
        "rule.parameter",
        "rule.operator",
        col("rule.value").alias("rule_value"),
        expr("fields[rule.parameter] AS field_text"),
        evaluate_rule(col("rule")).alias("outcome"),
    )
