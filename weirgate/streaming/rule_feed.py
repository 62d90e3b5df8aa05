"""The rule change stream that runs alongside a job's record stream.

The rule stream is drained after each record batch is determined, so every change that arrived
before a record is visible when that record is evaluated. A change is *late* if it arrives after
records it applies to. The feed tracks the job's progress, so late changes can be listed and the
affected records re-evaluated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirgate.operators.changelog import TableName
from weirgate.operators.errors import filter_valid, filter_rejected
from weirgate.operators.rule_filter import RuleBook, apply_rules_as_of
from weirgate.operators.rules import CHANGE_COLUMNS, CHANGE_SCHEMA, decode_changes
from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import max_before, with_window_measures
from weirgate.plans.workspace import materialize
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.runs import StreamRun

_POLL_INTERVAL = "50 milliseconds"


def _get_rule_changes_table(run: StreamRun) -> MergeTable:
    schema = f"{CHANGE_SCHEMA}, error string, version bigint"
    return run.side_run("rules").table("changes", schema, lambda df: df)


def _progress(run: StreamRun) -> MergeTable:
    """Return the table of the highest seq evaluated, keyed by the rule log's next ``version`` at the time."""
    max_by_version = aggregate_by_key(["version"], judged_up_to="max(judged_up_to)")
    return run.table("judged", "version bigint, judged_up_to bigint", max_by_version)


def read_invalid_rule_changes(run: StreamRun) -> DataFrame:
    """Return the job's quarantined rule changes, with the reason in ``error``."""
    return filter_rejected(_get_rule_changes_table(run).read())


def read_late_rule_changes(run: StreamRun) -> DataFrame:
    """Return changes whose ``seq`` is at or below ``judged_up_to``, the highest seq evaluated before they arrived."""
    changes_df = filter_valid(_get_rule_changes_table(run).read())
    versions_df = changes_df.select("version").unionByName(
        _progress(run).read(), allowMissingColumns=True
    )
    progress_df = with_window_measures(
        _progress(run).combine(versions_df),
        [],
        ["version"],
        reached=max_before(col("judged_up_to")),
    )
    progress_df = progress_df.selectExpr(
        "version", "greatest(reached, judged_up_to) AS judged_up_to"
    )
    joined_df = lookup_join(changes_df, progress_df, ["version"], spread_by=["seq"])
    return joined_df.filter("seq <= judged_up_to").select(
        *CHANGE_COLUMNS, "judged_up_to"
    )


def load_full_rule_book(run: StreamRun) -> RuleBook:
    """Build a rule book from all valid changes the job has stored, including late ones."""
    return RuleBook(
        filter_valid(_get_rule_changes_table(run).read()).select(*CHANGE_COLUMNS)
    )


def get_max_evaluated_seq(run: StreamRun) -> int | None:
    """Return the highest ``seq`` the job has evaluated, if any."""
    return _progress(run).read().select(F.max("judged_up_to")).first()[0]


def reevaluate_messages(run: StreamRun, messages: DataFrame) -> DataFrame:
    """Apply the full rule book to stored ``messages`` that a late change for their source may affect."""
    ranges_df = materialize(
        aggregate_by_key(["source"], first="min(seq)", last="max(judged_up_to)")(
            read_late_rule_changes(run)
        )
    )
    min_seq, max_seq = ranges_df.select(F.min("first"), F.max("last")).first()
    evaluated_df = apply_rules_as_of(
        messages.filter(col("seq").between(lit(min_seq), lit(max_seq))),
        load_full_rule_book(run),
    )
    affected_df = lookup_join(
        evaluated_df, ranges_df, ["source"], spread_by=["seq"], how="inner"
    ).filter("seq BETWEEN first AND last")
    return affected_df.drop("first", "last")


def compute_corrected_verdicts(run: StreamRun, messages: DataFrame) -> DataFrame:
    """Return the corrected verdicts for the messages selected by :func:`reevaluate_messages`."""
    return reevaluate_messages(run, messages).select(
        "seq", "source", "verdict", "reason", "rule_id"
    )


class RuleFeed:
    """Maintains a job's rule changelog and caches the derived rule lists until the next change."""

    def __init__(
        self, envelopes: DataFrame, run: StreamRun, table: TableName, strict: bool
    ):
        self._changes = decode_changes(envelopes, table, strict=strict)
        self._run = run
        self._strict = strict
        self._log = _get_rule_changes_table(run)
        self._stream = None
        self._book = None
        self._version = None

    def start(
        self, records: DataFrame, batch_handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start both streams. The returned query stops the rule stream when it terminates."""

        def store_changes(changes_df: DataFrame, version: int) -> None:
            self._log.merge(changes_df.withColumn("version", lit(version)), version)

        self._run.claim()
        self._stream = self._run.side_run("rules", _POLL_INTERVAL).start(
            self._changes, store_changes
        )
        try:
            return _RuleEvaluationQuery(
                self._run.start(records, batch_handler), self._stream, self.newest_book
            )
        except Exception:
            self._stream.stop()
            raise

    def newest_book(self) -> RuleBook:
        """Return a rule book of all changes received so far. In strict mode, raise if any was late."""
        self._stream.processAllAvailable()
        version = self._log.log.next_batch()
        if version != self._version:
            if self._strict and (
                late_change := read_late_rule_changes(self._run).first()
            ):
                raise ValueError(
                    f"bad input: rule change {late_change.seq} came after record {late_change.judged_up_to}"
                )
            changes_df = filter_valid(self._log.read(before=version)).select(
                *CHANGE_COLUMNS
            )
            self._book, self._version = (
                RuleBook(changes_df, _RuleListCache(self._run, version)),
                version,
            )
        return self._book

    def book_as_of(self, batch_df: DataFrame, batch_id: int) -> RuleBook:
        """Return :meth:`newest_book` for as-of evaluation and record the batch's highest ``seq``."""
        rule_book = self.newest_book()
        progress_df = batch_df.select(
            lit(self._version).alias("version"), F.max("seq").alias("judged_up_to")
        )
        _progress(self._run).merge(progress_df, batch_id, combined=True)
        return rule_book


class _RuleListCache:
    """Caches the rule lists for one changelog version, persisting each on its second use."""

    def __init__(self, run: StreamRun, version: int):
        self._run = run.side_run("rules")
        self._version = version
        self._lists = {}

    def __call__(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._lists:
            self._lists[name] = None
            return compute()
        if self._lists[name] is None:
            self._lists[name] = self._run.log(name).append(compute(), self._version)
        return self._lists[name]


class _RuleEvaluationQuery(StreamingQuery):
    """Wraps the record query so that the rule stream is stopped when it terminates."""

    def __init__(
        self,
        records: StreamingQuery,
        rules: StreamingQuery,
        drain: Callable[[], object],
    ):
        super().__init__(records._jsq)
        self._rules, self._drain = rules, drain

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            terminated = super().awaitTermination(timeout)
            if not self.isActive and (self._rules.isActive or self._rules.exception()):
                self._drain()
            return terminated
        finally:
            if not self.isActive:
                self._rules.stop()

    def stop(self) -> None:
        super().stop()
        self._rules.stop()
