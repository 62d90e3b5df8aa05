"""Queries over ``rule_changes``, and over ``record_messages`` evaluated against those rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirgate.functions.json_fields import render_fields
from weirgate.jobs import rules as jobs
from weirgate.operators import rule_filter, rule_learning, rule_reports, rules
from weirgate.operators.changelog import TableName
from weirgate.operators.rule_filter import RuleBook
from weirgate.plans.workspace import scratch_path
from weirgate.queries.terms import (
    RULE_CTES,
    VERDICT_CTES,
    condition_sql,
    utf16_sort_key,
    verdict_ctes,
)
from weirgate.sources.tables import read_table
from weirgate.streaming import rules as streams
from weirgate.streaming.replay import (
    ReplayFeed,
    compute_split_points,
    build_ordered_feed,
    replay_feeds,
)

_RENDERED = """
rendered AS (
    SELECT seq, concat('{', string_agg(field || '=' || coalesce(field_text, 'null'), ', ' ORDER BY field), '}') AS line
    FROM messages LEFT JOIN fields ON doc = value WHERE is_record GROUP BY seq)"""


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_changes")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.valid_changes(_read_envelopes(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_messages")


def _read_messages_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleBook]:
    return _read_messages(spark, data_dir), RuleBook(_changes(spark, data_dir))


def _synchronized_feeds(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[ReplayFeed, ReplayFeed]:
    messages = _read_messages(spark, data_dir)
    envelopes = _read_envelopes(spark, data_dir)
    order_col = col("seq")
    split_points = compute_split_points(messages, order_col)
    record_feed = build_ordered_feed(
        messages.select("seq", "value", *columns), order_col, split_points
    )
    return record_feed, build_ordered_feed(envelopes, order_col, split_points)


def rule_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming filter with live rule updates and return its in, out and error feeds.

    Operators edit rules in a database table. Edits take effect without a restart and are never
    applied retroactively. Every record emits an ``in`` line and, if it passes, an ``out`` line.
    A message that cannot be evaluated emits an ``error`` line with its raw payload.
    """
    return streams.read_filter_feeds(
        replay_feeds(streams.start_rule_filter, *_synchronized_feeds(spark, data_dir))
    ).drop("reason")


RULE_FILTER_JOB_SQL = f"""WITH {VERDICT_CTES}, {_RENDERED}
SELECT seq, 'in' AS tag, line FROM rendered
UNION ALL SELECT seq, 'out', line FROM rendered JOIN verdicts USING (seq) WHERE verdict = 'pass'
UNION ALL SELECT seq, 'error', value FROM verdicts WHERE verdict = 'error'"""


def rule_filter_unordered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate records against the latest available rules, without synchronizing the feeds.

    Use this for feeds with no shared ordering, such as two topics. Which rules apply to a record
    then depends on timing, so ``rules_seq`` identifies the last change reflected in its verdict.
    """
    feeds = [
        build_ordered_feed(read(spark, data_dir), col("seq"))
        for read in (_read_messages, _read_envelopes)
    ]
    return streams.read_evaluated_records(
        replay_feeds(streams.start_unordered_filter, *feeds)
    )


def verdict_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed, dropped, errored and late records per source in hourly windows.

    A sudden shift between the counts indicates a bad rule or a broken producer. Messages are
    windowed by send time, and count as ``late`` if they arrive ten minutes or more after the
    window ends.
    """
    feeds = _synchronized_feeds(spark, data_dir, "sent_at", "arrived_at")
    return streams.get_verdict_windows_table(
        replay_feeds(streams.start_verdict_windows, *feeds)
    ).read()


VERDICT_WINDOWS_STREAM_SQL = f"""WITH {VERDICT_CTES}
SELECT source, window_start, count(*) FILTER (kind = 'pass') AS passed, count(*) FILTER (kind = 'drop') AS dropped,
       count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'late') AS late
FROM (SELECT source, date_trunc('hour', coalesce(sent_at, arrived_at)) AS window_start,
             if(arrived_at >= window_start + INTERVAL 70 MINUTE, 'late', verdict) AS kind FROM verdicts)
GROUP BY ALL"""


def rule_change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid rule changes into typed inserts, updates and deletes, each with its exported line.

    Envelopes for other tables and ops are skipped, and changes without a rule, id or operator are
    quarantined. ``change_type`` is 0 for an insert or a snapshot row, 1 for an update and 2 for a delete.
    """
    return jobs.export_changes(
        _read_envelopes(spark, data_dir), scratch_path(spark, "rule-changes")
    )


RULE_CHANGE_DECODE_SQL = f"""WITH {RULE_CTES}
SELECT *, to_json(edit)::VARCHAR AS line FROM (SELECT * EXCLUDE (committed_at, arrived_at) FROM rule_edits) AS edit"""


def rule_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current rules table by loading the snapshot rows, then merging incremental changes.

    Returns one row per source and id whose latest change, at ``changed_seq``, was not a delete.
    """
    envelopes = _read_envelopes(spark, data_dir)
    store = jobs.rule_store(spark, scratch_path(spark, "rules"))
    store.merge(rules.valid_changes(envelopes.filter("op = 'r'")))
    store.merge(rules.valid_changes(envelopes.filter("op != 'r'")))
    return rules.current_rules(store.read())


RULE_STATE_SQL = f"""WITH {RULE_CTES}
SELECT source, id, parameter, operator, value, seq AS changed_seq FROM versions WHERE valid_to IS NULL"""


def rule_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of rule changes, with the source's active rule count after each change.

    A delete shows the rule that was actually removed, which may differ from the one in its envelope.
    ``existed`` indicates whether the rule existed before the change.
    """
    return rules.audit_changes(_changes(spark, data_dir))


RULE_CHANGE_AUDIT_SQL = f"""WITH {RULE_CTES}
SELECT e.seq, if(e.change_type = 2, 'delete', 'upsert') AS action, e.source, e.id,
       if(e.change_type = 2, ended.parameter, e.parameter) AS parameter,
       if(e.change_type = 2, ended.operator, e.operator) AS operator,
       if(e.change_type = 2, ended.value, e.value) AS value, ended.id IS NOT NULL AS existed,
       (SELECT count(*) FROM versions v WHERE v.source IS NOT DISTINCT FROM e.source
           AND v.valid_from <= e.seq AND coalesce(e.seq < v.valid_to, true)) AS live_rules
FROM rule_edits e LEFT JOIN versions ended ON ended.valid_to = e.seq
WHERE e.change_type <> 2 OR EXISTS (
    FROM versions v WHERE v.source IS NOT DISTINCT FROM e.source
        AND v.valid_from < e.seq AND coalesce(e.seq <= v.valid_to, true))"""


def rule_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every rule with the ``seq`` range in which it was active.

    Use this to audit past verdicts. ``valid_to`` is exclusive, and is null
    for current rules.
    """
    return rules.rule_versions(_changes(spark, data_dir))


RULE_VERSION_HISTORY_SQL = f"""WITH {RULE_CTES}
SELECT source, id, row_number() OVER (PARTITION BY source, id ORDER BY seq) AS version, parameter, operator, value,
       valid_from, valid_to, CASE WHEN next_type = 2 THEN 'delete' WHEN next_type < 2 THEN 'upsert' END AS ended_by
FROM versions"""


def rule_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current rules that are invalid, duplicated or conflicting.

    Rules are combined with AND, so two conflicting rules silently drop every record with that
    field. A finding about a single rule has ``other_id`` equal to ``id``.
    """
    return rules.lint(rules.current_rules(_changes(spark, data_dir)))


RULE_LINT_SQL = f"""WITH {RULE_CTES},
checked AS (
    SELECT *, CASE WHEN source IS NULL OR parameter IS NULL THEN 'never_applies'
                   WHEN operator NOT IN (0, 1, 2, 3) THEN 'unknown_operator'
                   WHEN value IS NULL THEN 'null_value' END AS flaw
    FROM versions WHERE valid_to IS NULL)
SELECT source, id, id AS other_id, parameter, flaw AS finding FROM checked WHERE flaw IS NOT NULL
UNION
SELECT source, least(a.id, b.id), greatest(a.id, b.id), parameter,
       CASE WHEN a.operator = b.operator AND a.value = b.value THEN 'duplicate'
            WHEN a.operator = 0 AND NOT {condition_sql("a.value", "b.operator", "b.value")} THEN 'conflict'
            WHEN a.operator = 2 AND b.operator = 3 AND {utf16_sort_key("a.value")} <= {utf16_sort_key("b.value")}
            THEN 'conflict' END AS finding
FROM checked a JOIN checked b USING (source, parameter)
WHERE a.flaw IS NULL AND b.flaw IS NULL AND a.id <> b.id AND finding IS NOT NULL"""


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current rules for each record's source, and the subset that applies to the record.

    A rule applies if the record has its field. Ids are comma-separated, in ascending order.
    """
    return rule_filter.lookup_rules(*_read_messages_and_rules(spark, data_dir))


RULE_LOOKUP_SQL = f"""WITH {VERDICT_CTES}
SELECT seq, source, count(id) AS rule_count, coalesce(string_agg(id, ',' ORDER BY id), '') AS rule_ids,
       coalesce(string_agg(id, ',' ORDER BY id) FILTER (outcome <> 'skipped'), '') AS applying_ids
FROM messages LEFT JOIN current_checks USING (seq, source) WHERE source IS NOT NULL GROUP BY ALL"""


def rule_filter_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records that satisfy every current rule for their source.

    Use this to filter an archive by the latest rules. Messages that cannot be evaluated are quarantined.
    """
    return jobs.filter_by_current_rules(
        *_read_messages_and_rules(spark, data_dir), scratch_path(spark, "filtered")
    )


RULE_FILTER_CURRENT_SQL = f"""WITH {VERDICT_CTES}
SELECT seq, source, count(*) FILTER (outcome = 'held') AS rules_applied, value
FROM current_verdicts LEFT JOIN current_checks USING (seq, source) WHERE verdict = 'pass' GROUP BY ALL"""


def rule_filter_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each message against the rules that were active when it arrived.

    This reproduces the streaming filter's verdicts from stored data. ``reason`` explains a drop or an
    error, and ``rule_id`` is the lowest id among the rules that caused it.
    """
    evaluated = rule_filter.apply_rules_as_of(
        *_read_messages_and_rules(spark, data_dir)
    )
    return evaluated.select("seq", "source", "verdict", "reason", "rule_id")


RULE_FILTER_ASOF_SQL = (
    f"WITH {VERDICT_CTES} SELECT seq, source, verdict, reason, rule_id FROM verdicts"
)


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the records that passed on arrival as ``{k=v, k=v}`` lines.

    This rebuilds the streaming filter's ``out`` feed from stored data.
    """
    passed = rule_filter.apply_rules_as_of(
        *_read_messages_and_rules(spark, data_dir)
    ).filter("verdict = 'pass'")
    return passed.select("seq", render_fields(col("fields")).alias("line"))


RENDER_RECORDS_SQL = f"""WITH {VERDICT_CTES}, {_RENDERED}
SELECT seq, line FROM rendered JOIN verdicts USING (seq) WHERE verdict = 'pass'"""


def rule_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every equal, not-equal, less-than and greater-than comparison of a field with an active rule.

    Unlike :func:`rule_verdicts`, this does not short-circuit, so it reports every failed comparison
    for a record.
    """
    operators = (rules.EQUAL, rules.NOT_EQUAL, rules.LESS, rules.GREATER)
    return rule_filter.evaluate_comparisons(
        *_read_messages_and_rules(spark, data_dir), *operators
    )


RULE_COMPARISONS_SQL = f"""WITH {VERDICT_CTES}
SELECT seq, source, id AS rule_id, valid_from AS change_seq, parameter, operator, rule_value, field_text, outcome
FROM checks WHERE outcome <> 'skipped' AND operator IN (0, 1, 2, 3)"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the rules evaluated for each record, up to and including the first failure.

    For a dropped record, the last step is the rule that failed. Messages with the verdict
    ``error`` and records with no applicable rules have no steps.
    """
    return rule_filter.explain_verdicts(*_read_messages_and_rules(spark, data_dir))


RULE_VERDICTS_SQL = f"""WITH {VERDICT_CTES}
SELECT seq, (row_number() OVER own)::INT AS step, source, id AS rule_id, parameter, operator, rule_value, field_text,
       outcome = 'held' AS passed
FROM checks WHERE outcome <> 'skipped' AND seq NOT IN (SELECT seq FROM verdicts WHERE verdict = 'error')
WINDOW own AS (PARTITION BY seq ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (outcome = 'failed') OVER own = 0"""


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's evaluations by outcome, and the records dropped by that rule alone.

    Counts are aggregated across rule versions. A rule that never fails is redundant, and ``sole_drops``
    is the number of additional records that would pass if the rule were removed.
    """
    return rule_reports.hit_report(*_read_messages_and_rules(spark, data_dir))


RULE_HIT_REPORT_SQL = f"""WITH {VERDICT_CTES},
sole AS (SELECT seq FROM checks JOIN verdicts USING (seq) WHERE verdict = 'drop' AND outcome = 'failed'
         GROUP BY seq HAVING count(*) = 1)
SELECT source, id AS rule_id, count(outcome) AS met, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'held') AS held, count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'erred') AS erred,
       count(*) FILTER (outcome = 'failed' AND seq IN (FROM sole)) AS sole_drops
FROM (SELECT DISTINCT source, id FROM versions WHERE source IS NOT NULL) LEFT JOIN checks USING (source, id)
GROUP BY source, id"""


def rule_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes that reconcile the published records with the current rules.

    The table starts with the records that passed on arrival. After a bad rule is fixed, the backfill
    restores incorrectly dropped records and deletes those that should not have passed.
    """
    messages, rule_book = _read_messages_and_rules(spark, data_dir)
    published = jobs.PublishedRecords(spark, scratch_path(spark, "published"))
    published.publish(messages, rule_book)
    return published.backfill(messages, rule_book)


RULE_BACKFILL_SQL = f"""WITH {VERDICT_CTES}
SELECT seq, a.source, if(b.verdict = 'pass', 'insert', 'delete') AS action, a.verdict AS old_verdict,
       b.verdict AS new_verdict, a.value
FROM verdicts a JOIN current_verdicts b USING (seq) WHERE (a.verdict = 'pass') <> (b.verdict = 'pass')"""


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a source's pass rate in the six hours before and after each rule change.

    A large difference between the two rates suggests a bad edit. Each record is evaluated against the
    rules that were active when it arrived.
    """
    return rule_reports.change_impact(*_read_messages_and_rules(spark, data_dir))


RULE_CHANGE_IMPACT_SQL = f"""WITH {VERDICT_CTES}
SELECT e.seq AS change_seq, e.source, e.id AS rule_id,
       count(*) FILTER (v.arrived_at < e.arrived_at) AS records_before,
       count(*) FILTER (v.arrived_at < e.arrived_at AND verdict = 'pass') AS passed_before,
       count(*) FILTER (v.arrived_at >= e.arrived_at) AS records_after,
       count(*) FILTER (v.arrived_at >= e.arrived_at AND verdict = 'pass') AS passed_after,
       passed_before / nullif(records_before, 0) AS rate_before, passed_after / nullif(records_after, 0) AS rate_after
FROM rule_edits e LEFT JOIN verdicts v ON v.source = e.source
    AND v.arrived_at >= e.arrived_at - INTERVAL 6 HOUR AND v.arrived_at < e.arrived_at + INTERVAL 6 HOUR
WHERE e.source IS NOT NULL GROUP BY e.seq, e.source, e.id"""


def stale_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records rejected by stale copies of rules that were moved to another source.

    ``verdict_by_id`` is what the verdict would be without the stale copies, and
    ``stale_rule_id`` identifies the copy to delete.
    """
    return rule_reports.stale_rule_impact(*_read_messages_and_rules(spark, data_dir))


STALE_RULE_IMPACT_SQL = f"""WITH {VERDICT_CTES},
{verdict_ctes("by_id_", "v.valid_from <= m.seq AND coalesce(m.seq < v.valid_to_by_id, true)")},
stale AS (SELECT seq, min(id) AS stale_rule_id FROM checks ANTI JOIN by_id_checks USING (seq, id)
          WHERE outcome IN ('failed', 'erred') GROUP BY seq)
SELECT seq, a.source, a.verdict, b.verdict AS verdict_by_id, stale_rule_id
FROM verdicts a JOIN by_id_verdicts b USING (seq) LEFT JOIN stale USING (seq) WHERE a.verdict <> b.verdict"""


def rule_draft_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each source would gain and lose if the edits in ``app.rules_draft`` went live.

    This lets a rule author preview an edit on stored records before any live record is dropped.
    """
    drafts = rules.valid_changes(
        _read_envelopes(spark, data_dir), TableName("app", "rules_draft")
    )
    return rule_reports.estimate_draft_impact(
        *_read_messages_and_rules(spark, data_dir), drafts
    )


RULE_DRAFT_TRIAL_SQL = f"""WITH {VERDICT_CTES},
edits AS (
    SELECT seq, op, source."table" AS origin, unnest(if(op = 'd', before, after)) FROM rule_changes
    WHERE source.db = 'app' AND origin IN ('rules', 'rules_draft') AND op IN ('c', 'r', 'u', 'd')),
trial AS (
    WITH versions AS (
        SELECT *, seq AS valid_from FROM edits WHERE id IS NOT NULL AND operator IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY origin DESC, seq DESC) = 1 AND op <> 'd'),
    {verdict_ctes("draft_", "true")}
    SELECT seq, verdict = 'pass' AS would_pass FROM draft_verdicts)
SELECT source, count(*) AS records, count(*) FILTER (verdict = 'pass') AS passing,
       count(*) FILTER (verdict <> 'pass' AND would_pass) AS gained,
       count(*) FILTER (verdict = 'pass' AND NOT would_pass) AS lost
FROM current_verdicts JOIN trial USING (seq) WHERE source IS NOT NULL GROUP BY source"""


def rule_numeric_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between lexicographic and numeric comparison for less-than and greater-than rules.

    As a string, ``100`` is less than ``30``, which a rule author rarely intends. Each rule version is
    reported with the number of records that it incorrectly failed and incorrectly passed.
    """
    return rule_reports.find_numeric_mismatches(
        *_read_messages_and_rules(spark, data_dir)
    )


RULE_NUMERIC_MISMATCH_SQL = rf"""WITH {VERDICT_CTES},
pairs AS (
    SELECT *, sign(field_text::DECIMAL(37,18) - rule_value::DECIMAL(37,18)) = if(operator = 2, -1, 1) AS as_numbers
    FROM checks WHERE operator IN (2, 3)
        AND regexp_full_match(field_text || ' ' || rule_value || ' ', '(-?\d{{1,18}}(\.\d{{1,18}})? ){{2}}'))
SELECT valid_from AS change_seq, source, id AS rule_id, parameter, operator, rule_value, count(*) AS compared,
       count(*) FILTER (outcome = 'failed' AND as_numbers) AS wrongly_failed,
       count(*) FILTER (outcome = 'held' AND NOT as_numbers) AS wrongly_held
FROM pairs GROUP BY ALL"""


def rule_delay_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records evaluated after a change to their rules was committed but before it arrived.

    These are the records to reprocess after the change feed has lagged.
    """
    return rule_reports.delay_exposure(*_read_messages_and_rules(spark, data_dir))


RULE_DELAY_EXPOSURE_SQL = f"""WITH {VERDICT_CTES}
SELECT v.seq, v.source, verdict, count(*) AS pending_changes, min(e.seq) AS first_change_seq,
       min(e.committed_at) AS oldest_commit
FROM verdicts v JOIN rule_edits e ON e.source = v.source AND e.committed_at <= v.arrived_at AND e.seq > v.seq
GROUP BY ALL"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per source and day, and how many had records dropped by the rules.

    This shows whether drops come from a few faulty devices or affect the whole fleet. ``records`` is
    exact, and the other two counts come from sketches with a standard error of 1.6%.
    """
    return rule_reports.estimate_active_devices(
        *_read_messages_and_rules(spark, data_dir)
    )


def rule_dry_run_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's pass rate under the current rules from a sample of 2500 records.

    Use this as a check before a backfill. Sampling depends only on ``seq``, so the result is
    deterministic. Sources with fewer records are evaluated in full.
    """
    return rule_reports.estimate_pass_rate(*_read_messages_and_rules(spark, data_dir))


def rule_set_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to three static rules per source that approximate its past verdicts, with held-out accuracy.

    A few stable rules may work just as well as a frequently edited rule set. Step 0 has
    no rule and gives the baseline accuracy.
    """
    return rule_learning.induce_rules(
        rule_filter.apply_rules_as_of(*_read_messages_and_rules(spark, data_dir))
    )
