"""Filter a record stream using rules that change at runtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions import clock
from weirgate.operators.changelog import TableName
from weirgate.operators.rule_filter import (
    apply_rules_as_of,
    apply_current_rules,
    build_tagged_feed,
    with_error,
)
from weirgate.operators.rules import RULE_TABLE
from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.pruning import build_range_filter
from weirgate.plans.workspace import materialize
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.rule_feed import (
    RuleFeed,
    get_max_evaluated_seq,
    reevaluate_messages,
    load_full_rule_book,
)
from weirgate.streaming.runs import StreamRun

GRACE_PERIOD_S = 600

_WINDOW_KEYS = ["source", "window_start"]
_VERDICT_COUNTS = {
    "passed": "pass",
    "dropped": "drop",
    "errors": "error",
    "late": "late",
}


def start_rule_filter(
    messages: DataFrame,
    envelopes: DataFrame,
    run: StreamRun,
    table: TableName = RULE_TABLE,
    strict: bool = False,
) -> StreamingQuery:
    """Evaluate each record against the rules in effect at its ``seq``, a sequence shared by both inputs.

    Writes ``feeds`` in a single pass, partitioned by tag: ``in`` for all records, ``out`` for those
    that pass, and ``error`` for invalid messages with their reason. In strict mode, invalid input on
    either stream fails the job instead, as does a change that arrives after records it applies to.
    """
    rule_feed = RuleFeed(envelopes, run, table, strict)
    feeds_log = run.log("feeds", partition_by=["tag"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        evaluated_df = apply_rules_as_of(
            batch_df, rule_feed.book_as_of(batch_df, batch_id)
        )
        feeds_log.append(build_tagged_feed(with_error(evaluated_df, strict)), batch_id)

    return rule_feed.start(messages.select("seq", "value"), process_batch)


def read_filter_feeds(run: StreamRun) -> DataFrame:
    return run.log("feeds").read("seq bigint, tag string, line string, reason string")


def compute_feed_corrections(run: StreamRun, messages: DataFrame) -> DataFrame:
    """Return feed corrections for late rule changes, with ``action`` set to ``add`` or ``retract``.

    Only the ``seq`` range affected by those changes is read from the stored ``messages`` and the
    feeds. Messages the job has not processed yet are skipped.
    """
    expected_df = materialize(
        build_tagged_feed(reevaluate_messages(run, messages.select("seq", "value")))
    )
    affected_df = materialize(expected_df.filter("tag = 'in'").select("seq"))
    written_df = materialize(
        lookup_join(
            read_filter_feeds(run).filter(build_range_filter(affected_df)),
            affected_df,
            ["seq"],
            how="semi",
        )
    )
    additions_df = (
        expected_df.join(written_df, "seq", "semi")
        .exceptAll(written_df)
        .withColumn("action", lit("add"))
    )
    return additions_df.unionByName(
        written_df.exceptAll(expected_df).withColumn("action", lit("retract"))
    )


def compute_corrected_feeds(run: StreamRun, messages: DataFrame) -> DataFrame:
    """Return the feeds as if every rule change had arrived on time."""
    corrections_df = materialize(compute_feed_corrections(run, messages))
    retractions_df = corrections_df.filter("action = 'retract'").select(
        "seq", "tag", "action"
    )
    unchanged_df = lookup_join(
        read_filter_feeds(run), retractions_df, ["seq", "tag"]
    ).filter("action IS NULL")
    return unchanged_df.unionByName(corrections_df.filter("action = 'add'")).drop(
        "action"
    )


def start_unordered_filter(
    messages: DataFrame,
    envelopes: DataFrame,
    run: StreamRun,
    table: TableName = RULE_TABLE,
    strict: bool = False,
) -> StreamingQuery:
    """Evaluate each batch against the latest available rules, for inputs with no shared sequence.

    ``records`` is partitioned by verdict. Each row stores the last rule change visible to its batch
    in ``rules_seq``, so its verdict can be reproduced.
    """
    rule_feed = RuleFeed(envelopes, run, table, strict)
    records_log = run.log("records", partition_by=["verdict"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rule_book = rule_feed.newest_book()
        evaluated_df = with_error(apply_current_rules(batch_df, rule_book), strict)
        rules_seq = lit(rule_book.extent.last).cast("bigint").alias("rules_seq")
        records_log.append(
            evaluated_df.select(
                *batch_df.columns, "source", "verdict", "reason", "rule_id", rules_seq
            ),
            batch_id,
        )

    return rule_feed.start(
        messages.select("seq", "partition_no", "msg_offset", "value"), process_batch
    )


def read_evaluated_records(run: StreamRun) -> DataFrame:
    return run.log("records").read(
        """seq bigint, partition_no int, msg_offset bigint, source string, verdict string, reason string,
        rule_id int, rules_seq bigint, value string"""
    )


def get_verdict_windows_table(run: StreamRun) -> MergeTable:
    schema = "source string, window_start timestamp_ntz, " + ", ".join(
        f"{name} bigint" for name in _VERDICT_COUNTS
    )
    sum_exprs = {name: f"sum({name})" for name in _VERDICT_COUNTS}
    return run.table("windows", schema, aggregate_by_key(_WINDOW_KEYS, **sum_exprs))


def _assign_windows(messages: DataFrame, grace_s: int) -> DataFrame:
    window_start = clock.window_start(
        coalesce("sent_at", "arrived_at"), clock.SECONDS_PER_HOUR
    )
    is_late = col("arrived_at") >= window_start + clock.seconds_interval(
        clock.SECONDS_PER_HOUR + grace_s
    )
    return messages.select(
        "seq", "value", window_start.alias("window_start"), is_late.alias("is_late")
    )


def _to_verdict_counts(evaluated_df: DataFrame) -> DataFrame:
    indicator_exprs = [
        f"bigint(if(is_late, 'late', verdict) = '{verdict}') AS {name}"
        for name, verdict in _VERDICT_COUNTS.items()
    ]
    return evaluated_df.selectExpr(*_WINDOW_KEYS, *indicator_exprs)


def start_verdict_windows(
    messages: DataFrame,
    envelopes: DataFrame,
    run: StreamRun,
    table: TableName = RULE_TABLE,
    grace_s: int = GRACE_PERIOD_S,
    strict: bool = False,
) -> StreamingQuery:
    """Count verdicts by source and hourly event-time window into :func:`get_verdict_windows_table`.

    A message that arrives ``grace_s`` or more after its window ends counts as late. This depends only
    on the message, whereas a watermark would depend on batch boundaries and drop it. In strict
    mode, an invalid or late rule change fails the job. Invalid messages are counted in either mode.
    """
    rule_feed = RuleFeed(envelopes, run, table, strict)
    windows_table = get_verdict_windows_table(run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_table.merge(
            _to_verdict_counts(
                apply_rules_as_of(batch_df, rule_feed.book_as_of(batch_df, batch_id))
            ),
            batch_id,
        )

    return rule_feed.start(_assign_windows(messages, grace_s), process_batch)


def compute_window_corrections(
    run: StreamRun, messages: DataFrame, grace_s: int = GRACE_PERIOD_S
) -> DataFrame:
    """Return the non-zero count deltas that correct :func:`get_verdict_windows_table` for late rule changes.

    Windows containing an affected record are recounted from the stored ``messages``, up to the
    highest ``seq`` the job has evaluated. A rule change only moves messages between verdicts, so
    this raises ``ValueError`` if a window's total or late count differs.
    """
    windows_table = get_verdict_windows_table(run)
    windowed_df = _assign_windows(messages, grace_s)
    affected_df = materialize(
        reevaluate_messages(run, windowed_df)
        .filter("NOT is_late")
        .select(*_WINDOW_KEYS)
        .distinct()
    )
    min_start, max_start = affected_df.select(
        F.min("window_start"), F.max("window_start")
    ).first()
    in_window_range = col("window_start").between(
        lit(min_start and str(min_start)), lit(max_start and str(max_start))
    )

    processed_df = windowed_df.filter(
        in_window_range & (col("seq") <= lit(get_max_evaluated_seq(run)))
    )
    recounted_df = windows_table.combine(
        _to_verdict_counts(apply_rules_as_of(processed_df, load_full_rule_book(run)))
    )
    negated_df = (
        windows_table.read()
        .filter(in_window_range)
        .withColumns({name: -col(name) for name in _VERDICT_COUNTS})
    )
    deltas_df = materialize(
        windows_table.combine(
            lookup_join(
                recounted_df.unionByName(negated_df),
                affected_df,
                _WINDOW_KEYS,
                how="semi",
            )
        )
    )
    if mismatch := deltas_df.filter(
        "passed + dropped + errors != 0 OR late != 0"
    ).first():
        raise ValueError(
            f"the stored messages of {mismatch.source} at {mismatch.window_start} are not those that were counted"
        )
    return deltas_df.filter("passed != 0 OR dropped != 0")


def compute_corrected_windows(
    run: StreamRun, messages: DataFrame, grace_s: int = GRACE_PERIOD_S
) -> DataFrame:
    """Return the window counts as if every rule change had arrived on time."""
    windows_table = get_verdict_windows_table(run)
    return windows_table.combine(
        windows_table.read().unionByName(
            compute_window_corrections(run, messages, grace_s)
        )
    )
