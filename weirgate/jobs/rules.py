"""Jobs that store rules and apply them to stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from weirgate.functions.binding import once
from weirgate.operators.changelog import TableName, with_json_line
from weirgate.operators.errors import filter_valid, filter_rejected
from weirgate.operators.rule_filter import (
    RuleBook,
    applicable_rules,
    apply_rules_as_of,
    apply_current_rules,
    compute_verdict,
    with_error,
)
from weirgate.operators.rules import (
    CHANGE_COLUMNS,
    CHANGE_SCHEMA,
    RULE_KEY,
    RULE_TABLE,
    decode_changes,
)
from weirgate.plans.combining import latest_by_key
from weirgate.plans.workspace import materialize
from weirgate.sinks.files import write_lines, write_table, write_with_quarantine
from weirgate.sinks.merge_table import MergeTable


def export_changes(
    envelopes_df: DataFrame,
    output_path: str,
    table: TableName = RULE_TABLE,
    skip_snapshot: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write the decoded changes as JSON to ``lines`` and the invalid ones to ``quarantine``."""
    decoded_df = decode_changes(envelopes_df, table, skip_snapshot, strict)
    exported_df = with_json_line(filter_valid(decoded_df).select(*CHANGE_COLUMNS))
    write_table(filter_rejected(decoded_df), f"{output_path}/quarantine")
    write_lines(exported_df, f"{output_path}/lines")
    return exported_df


def rule_store(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of each rule's latest change. Merge valid changes into it and read it with ``current_rules``.

    Deletes are kept as tombstones, so an older change that arrives late cannot restore a deleted rule.
    """
    return MergeTable(spark, path, CHANGE_SCHEMA, latest_by_key(RULE_KEY, ["seq"]))


def filter_by_current_rules(
    messages_df: DataFrame, rule_book: RuleBook, output_path: str, strict: bool = False
) -> DataFrame:
    """Write and return the records that pass the current rules, quarantining records with errors."""
    filtered_df = with_error(
        apply_current_rules(messages_df, rule_book), strict
    ).filter("verdict != 'drop'")
    rules_applied = size(applicable_rules()).cast("bigint").alias("rules_applied")
    return write_with_quarantine(
        filtered_df.select("seq", "source", rules_applied, "value", "error"),
        output_path,
    )


class PublishedRecords:
    """A persisted table of records that passed the rules. A backfill reconciles it with the current rules."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "seq bigint, source string, value string, removed boolean, revision bigint"
        )
        self._table = MergeTable(
            spark, path, schema, latest_by_key(["seq"], ["revision"])
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT removed").select("seq", "source", "value")

    def publish(self, messages_df: DataFrame, rule_book: RuleBook) -> None:
        """Upsert the records that passed the rules in effect when they arrived."""
        self._merge(
            apply_rules_as_of(messages_df, rule_book)
            .filter("verdict = 'pass'")
            .withColumn("removed", lit(False))
        )

    def backfill(self, messages_df: DataFrame, rule_book: RuleBook) -> DataFrame:
        """Insert and delete records to reconcile the table with the current rules, and return the actions taken.

        Actions are computed by diffing against the table itself, so the backfill is idempotent.
        """
        old_verdicts_df = apply_rules_as_of(messages_df, rule_book).withColumnRenamed(
            "verdict", "old_verdict"
        )
        evaluated_df = rule_book.attach_current(
            old_verdicts_df, "rules_now"
        ).withColumn("new_verdict", once(compute_verdict(col("rules_now"))["verdict"]))
        existing_df = self._table.read(
            columns=["seq", "removed", "revision"]
        ).selectExpr("seq", "NOT removed AS held")
        actions_df = materialize(
            evaluated_df.join(existing_df, "seq", "left")
            .filter("(new_verdict = 'pass') != coalesce(held, false)")
            .withColumn("action", expr("if(held, 'delete', 'insert')"))
            .select("seq", "source", "action", "old_verdict", "new_verdict", "value")
        )
        self._merge(actions_df.withColumn("removed", col("action") == "delete"))
        return actions_df

    def _merge(self, df: DataFrame) -> None:
        revision = self._table.log.next_batch()
        self._table.merge(
            df.withColumn("revision", lit(revision)), revision, combined=True
        )
