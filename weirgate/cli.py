"""The command line: ``python -m weirgate <job> ...``."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirgate import folders
from weirgate.jobs import changelog as changelog_jobs
from weirgate.jobs import words as word_jobs
from weirgate.jobs.records import collect_dead_letters
from weirgate.jobs.rules import PublishedRecords
from weirgate.jobs.snapshot import take_snapshot
from weirgate.operators.changelog import TableName, invert_changes
from weirgate.operators.offsets import filter_from_offsets
from weirgate.operators.rule_filter import RuleBook
from weirgate.operators.rules import RULE_TABLE, valid_changes
from weirgate.queries.catalog import all_queries
from weirgate.session import build_session
from weirgate.sinks.files import write_table
from weirgate.sources import jdbc, kafka
from weirgate.sources.tables import read_path, stream_path
from weirgate.sources.text import stream_socket_lines, stream_lines
from weirgate.streaming import (
    capture,
    envelopes,
    messages,
    people,
    rule_feed,
    rules,
    sensors,
    sql,
    views,
    words,
)
from weirgate.streaming.runs import StreamRun

Options = argparse.Namespace

_KAFKA_DECODERS = {
    "record_messages": kafka.as_record_messages,
    "rule_changes": kafka.as_rule_changes,
    "person_messages": kafka.as_person_messages,
    "db_changes": kafka.as_db_changes,
    "change_messages": kafka.as_change_messages,
}
# Jobs that need nothing but one stream, with the raw table whose rows it holds.
_STREAMING_JOBS = {
    "record-landing": (messages.start_record_landing, "record_messages"),
    "whole-transactions": (envelopes.start_transaction_release, "change_messages"),
    "latest-people": (people.start_upserts, "person_messages"),
    "name-counts": (people.start_retract_counts, "person_messages"),
    "sensor-states": (sensors.start_sensor_states, "sensor_lines"),
    "sensor-windows": (sensors.start_hourly_windows, "sensor_lines"),
    "sensor-sessions": (sensors.start_sessions, "sensor_lines"),
    "sensor-alerts": (sensors.start_jump_alerts, "sensor_lines"),
    "word-windows": (words.start_window_counts, "text_lines"),
    "frequent-words": (words.start_frequent_words, "text_lines"),
}
_LANDING_SOURCE_HELP = "landing folder of Parquet files, or kafka://SERVERS/TOPIC"
_TEXT_SOURCE_HELP = "landing folder of text files, or socket://HOST:PORT"
_KEY_VALUE_ARG_KWARGS = {
    "action": "append",
    "type": lambda text: text.split("=", 1),
    "default": [],
    "metavar": "NAME=VALUE",
}


def kafka_options(
    options: Options, source: str, starts: Mapping[int, int] | None = None
) -> dict[str, str]:
    """The reader's options for an address ``kafka://SERVERS/TOPIC``."""
    address = urlsplit(source)
    topic = address.path.lstrip("/")
    settings = kafka.build_topic_options(
        address.netloc, topic, options.group, options.messages_per_batch
    )
    if starts:
        if not options.partitions:
            raise ValueError(
                "starting a topic from commits needs its number of --partitions"
            )
        settings |= kafka.build_starting_offsets(topic, starts, options.partitions)
    return settings | dict(options.kafka_option)


def _stream(
    spark: SparkSession,
    options: Options,
    source: str,
    table: str,
    starts: Mapping[int, int] | None = None,
) -> DataFrame:
    if urlsplit(source).scheme != "kafka":
        return stream_path(spark, source, table, options.files_per_batch)
    if table not in _KAFKA_DECODERS:
        raise ValueError(f"{table} is read from a landing folder and not from a topic")
    return _KAFKA_DECODERS[table](
        kafka.stream_topic(spark, kafka_options(options, source, starts))
    )


def _get_group_start_offsets(spark: SparkSession, options: Options) -> dict[int, int]:
    """Where the consumer group stood when the job first ran. Later commits do not move a job that has begun."""
    if not options.commits:
        return {}
    return messages.get_or_init_start_offsets(
        _run(spark, options),
        _read_committed_offsets(spark, options),
        options.topic,
        options.group,
    )


def _read_committed_offsets(spark: SparkSession, options: Options) -> DataFrame:
    return read_path(spark, options.commits, "group_offsets")


def _read_record_and_rule_streams(
    spark: SparkSession, options: Options, ordered: bool
) -> tuple[DataFrame, DataFrame]:
    if ordered and "kafka" in (
        urlsplit(options.records).scheme,
        urlsplit(options.rules).scheme,
    ):
        raise ValueError("topics share no arrival clock; use rule-filter --unordered")
    records = _stream(spark, options, options.records, "record_messages")
    return records, _stream(spark, options, options.rules, "rule_changes")


def _load_cdc_inputs(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, StreamRun, DataFrame]:
    changes = _stream(spark, options, options.changes, "db_changes")
    return (
        changes,
        _run(spark, options),
        read_path(spark, options.snapshot, "db_snapshot"),
    )


def _read_line_stream(spark: SparkSession, options: Options) -> DataFrame:
    address = urlsplit(options.source)
    if address.scheme == "socket":
        return stream_socket_lines(spark, address.hostname, address.port)
    return stream_lines(spark, options.source, options.files_per_batch)


def _run(spark: SparkSession, options: Options) -> StreamRun:
    interval = None if options.once else options.interval
    return StreamRun(
        spark, options.output, options.checkpoint, interval, options.parallelism
    )


def rule_filter(spark: SparkSession, options: Options) -> StreamingQuery:
    """Filter JSON records by rules that a change feed alters meanwhile."""
    start = (
        rules.start_unordered_filter if options.unordered else rules.start_rule_filter
    )
    streams = _read_record_and_rule_streams(
        spark, options, ordered=not options.unordered
    )
    return start(*streams, _run(spark, options), options.table, options.strict)


def amend_feeds(spark: SparkSession, options: Options) -> None:
    """Write the rule changes that reached a rule filter late, and the lines that its feeds gain and lose by them."""
    run = StreamRun(spark, options.filtered, "")
    records = read_path(spark, options.records, "record_messages")
    write_table(rule_feed.read_late_rule_changes(run), f"{options.output}/late_changes")
    write_table(
        rules.compute_feed_corrections(run, records), f"{options.output}/amendments"
    )


def verdict_windows(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep hourly counts of the rule filter's verdicts."""
    streams = _read_record_and_rule_streams(spark, options, ordered=True)
    return rules.start_verdict_windows(
        *streams, _run(spark, options), options.table, strict=options.strict
    )


def amend_windows(spark: SparkSession, options: Options) -> None:
    """Write the rule changes that reached the hourly counts late, and what each count gains or loses by them."""
    run = StreamRun(spark, options.counted, "")
    records = read_path(spark, options.records, "record_messages")
    write_table(
        rules.compute_window_corrections(run, records), f"{options.output}/amendments"
    )
    write_table(rule_feed.read_late_rule_changes(run), f"{options.output}/late_changes")


def backfill_rules(spark: SparkSession, options: Options) -> None:
    """Bring a stored table of passing records in line with the current rules."""
    book = RuleBook(
        valid_changes(read_path(spark, options.rules, "rule_changes"), options.table)
    )
    records = read_path(spark, options.records, "record_messages")
    actions = PublishedRecords(spark, options.output).backfill(records, book)
    actions.groupBy("action").count().show()


def dead_letters(spark: SparkSession, options: Options) -> None:
    """Add the unreadable records, person messages and sensor lines to one stored table."""
    feeds = {
        "record_messages": options.records,
        "person_messages": options.people,
        "sensor_lines": options.sensors,
    }
    collect_dead_letters(
        *[read_path(spark, path, table) for table, path in feeds.items()],
        options.output,
    )


def snapshot_server(spark: SparkSession, options: Options) -> None:
    """Write all tables of a server, or the listed ones, as one snapshot."""
    login = dict(options.option)
    source = options.source
    if source.startswith("jdbc:"):
        keys = {
            TableName(*name): key
            for name, key in jdbc.list_tables(spark, source, login).items()
        }
        keys |= dict(options.key)
        tables = {
            name: jdbc.read_partitioned_table(
                spark,
                source,
                name.db,
                name.table,
                keys[name],
                options.connections,
                login,
            )
            for name in options.tables or keys
        }
    else:
        files = [
            name
            for name in folders.children(spark, source)
            if name.endswith(".parquet")
        ]
        names = options.tables or [
            TableName(options.database, name.removesuffix(".parquet")) for name in files
        ]
        tables = {
            name: spark.read.options(**login).parquet(f"{source}/{name.table}.parquet")
            for name in names
        }
        keys = dict(options.key)
    take_snapshot(tables, keys, options.file, options.position, options.output)


def decode_envelopes(spark: SparkSession, options: Options) -> StreamingQuery:
    """Turn a topic of raw change envelopes into a change log."""
    stream = _stream(spark, options, options.source, "change_messages")
    return envelopes.start_decoding(
        stream, _run(spark, options), options.tables, options.strict
    )


def capture_database(spark: SparkSession, options: Options) -> StreamingQuery:
    """Write a snapshot and then every later change as tagged lines."""
    return capture.start_capture(
        *_load_cdc_inputs(spark, options), options.tables, options.tag
    )


def replicate(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep a replica of captured tables current."""
    return capture.start_replica(*_load_cdc_inputs(spark, options), options.tables)


def order_costs(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep the number and cost of the captured work orders of each device and status."""
    return views.start_cost_totals(
        *_load_cdc_inputs(spark, options), TableName.parse(options.orders)
    )


def wide_orders(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep the captured work orders joined to their devices."""
    return views.start_wide_orders(
        *_load_cdc_inputs(spark, options),
        *map(TableName.parse, (options.orders, options.devices)),
    )


def merge_replica(spark: SparkSession, options: Options) -> None:
    """Merge stored changes into a replica, which starts from the snapshot if it is new."""
    replica = changelog_jobs.Replica(spark, options.output)
    replica.load(read_path(spark, options.snapshot, "db_snapshot"))
    replica.merge(read_path(spark, options.changes, "db_changes"))


def archive_log(spark: SparkSession, options: Options) -> None:
    """Add new and late changes to an archive by log file."""
    changelog_jobs.LogArchive(spark, options.output).add(
        read_path(spark, options.changes, "db_changes")
    )


def replay_log(spark: SparkSession, options: Options) -> None:
    """List a stored change log from a position onward."""
    changes = read_path(spark, options.changes, "db_changes")
    changelog_jobs.replay_log(changes, options.file, options.position, options.output)


def undo_log(spark: SparkSession, options: Options) -> None:
    """Write the inverse changes that roll the database back to the start of a log file."""
    write_table(
        invert_changes(read_path(spark, options.changes, "db_changes"), options.file),
        options.output,
    )


def follow_log(spark: SparkSession, options: Options) -> StreamingQuery:
    """List a growing change log from a position onward."""
    changes = _stream(spark, options, options.changes, "db_changes")
    return capture.start_log_follower(
        changes, _run(spark, options), options.file, options.position
    )


def restore(spark: SparkSession, options: Options) -> None:
    """Write all captured tables as they stood at a moment."""
    snapshot = read_path(spark, options.snapshot, "db_snapshot")
    changes = read_path(spark, options.changes, "db_changes")
    changelog_jobs.restore_tables(snapshot, changes, options.moment, options.output)


def word_count(spark: SparkSession, options: Options) -> None:
    """Count the words of text files."""
    word_jobs.count_words_in_files(
        spark, options.source, options.output, options.parallelism
    )


def merge_word_counts(spark: SparkSession, options: Options) -> None:
    """Add the days that a stored table of word totals lacks."""
    word_jobs.merge_days(
        word_jobs.word_totals(spark, options.output),
        read_path(spark, options.source, "text_lines"),
    )


def live_word_count(spark: SparkSession, options: Options) -> StreamingQuery:
    """Emit a word's new total at every occurrence."""
    return words.start_live_count(
        _read_line_stream(spark, options), _run(spark, options)
    )


def stream_word_count(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep a total for each word and write those that each batch changed."""
    return words.start_totals(_read_line_stream(spark, options), _run(spark, options))


def people_sql(spark: SparkSession, options: Options) -> StreamingQuery:
    """Feed raw, retract and append outputs from a row-by-row query over person messages."""
    starts = _get_group_start_offsets(spark, options)
    stream = filter_from_offsets(
        _stream(spark, options, options.source, "person_messages", starts),
        options.topic,
        starts,
    )
    return sql.start_people_sql(
        stream, _run(spark, options), options.topic, options.statement, options.strict
    )


def adhoc_sql(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep the result of any query over person messages as additions and retractions."""
    stream = _stream(spark, options, options.source, "person_messages")
    return sql.start_adhoc_sql(
        stream, _run(spark, options), options.statement, options.recompute
    )


def read_topic(spark: SparkSession, options: Options) -> StreamingQuery:
    """Read a topic as text from where a consumer group left off."""
    stream = _stream(
        spark,
        options,
        options.source,
        "person_messages",
        _get_group_start_offsets(spark, options),
    )
    run = _run(spark, options)
    return messages.start_topic_reader(
        stream,
        run,
        _read_committed_offsets(spark, options),
        options.topic,
        options.group,
    )


def sensor_count(spark: SparkSession, options: Options) -> StreamingQuery:
    """Emit a running count of sensor readings for each lane."""
    lines = (
        _stream(spark, options, options.source, "sensor_lines")
        if options.stamped
        else _read_line_stream(spark, options)
    )
    return sensors.start_lane_counts(
        lines, _run(spark, options), options.lanes, options.strict
    )


def follow(spark: SparkSession, options: Options) -> StreamingQuery:
    """Keep one of several tables or feeds from a single stream."""
    start, table = _STREAMING_JOBS[options.name]
    return start(_stream(spark, options, options.source, table), _run(spark, options))


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a folder of raw tables."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=80)


def _primary_key(text: str) -> tuple[TableName, list[str]]:
    table, columns = text.split("=", 1)
    return TableName.parse(table), [column for column in columns.split(",") if column]


def _build_streaming_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--output", required=True, help="folder for the job's outputs")
    shared.add_argument(
        "--checkpoint", required=True, help="folder from which the job resumes"
    )
    shared.add_argument(
        "--interval", default="500 milliseconds", help="time between batches"
    )
    shared.add_argument(
        "--once", action="store_true", help="work off what has arrived, then end"
    )
    shared.add_argument("--parallelism", type=int, help="number of shuffle partitions")
    shared.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="most files that one batch takes",
    )
    shared.add_argument(
        "--messages-per-batch",
        type=int,
        default=kafka.MESSAGES_PER_BATCH,
        help="likewise for a topic",
    )
    shared.add_argument(
        "--kafka-option",
        **_KEY_VALUE_ARG_KWARGS,
        help="further option of Spark's Kafka source",
    )
    shared.add_argument("--group", default="weirgate", help="consumer group")
    return shared


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirgate")
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Callable, streaming: bool = False, **required: str
    ) -> argparse.ArgumentParser:
        parents = [_build_streaming_parser()] if streaming else []
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            parents=parents,
            help=job.__doc__,
            description=job.__doc__,
        )
        for name, purpose in required.items():
            command.add_argument(f"--{name}", required=True, help=purpose)
        command.set_defaults(job=job)
        return command

    strict = {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    }
    tables = {
        "nargs": "+",
        "type": TableName.parse,
        "default": (),
        "help": "db.table names; all by default",
    }
    watched = {
        "type": TableName.parse,
        "default": RULE_TABLE,
        "help": "the db.table of the rules",
    }
    position = {"type": int, "default": 0, "help": "first position in that file"}
    partitions = {
        "type": int,
        "help": "number of partitions of a Kafka topic that starts from commits",
    }
    snapshot = "Parquet rows of the snapshot"
    log = "stored change log or its archive"
    new_folder = "folder to create"
    rows = "Parquet rows"
    kept = "table to create or continue"
    commits = "Parquet rows of committed offsets"

    command = add(
        rule_filter,
        streaming=True,
        records=_LANDING_SOURCE_HELP,
        rules=_LANDING_SOURCE_HELP,
    )
    command.add_argument("--table", **watched)
    command.add_argument(
        "--unordered",
        action="store_true",
        help="the inputs share no clock; use the newest rules",
    )
    command.add_argument("--strict", **strict)
    add(
        amend_feeds,
        filtered="output folder of rule-filter",
        records=rows,
        output=new_folder,
    )
    command = add(
        verdict_windows,
        streaming=True,
        records=_LANDING_SOURCE_HELP,
        rules=_LANDING_SOURCE_HELP,
    )
    command.add_argument("--table", **watched)
    command.add_argument(
        "--strict", action="store_true", help="fail on an invalid or late rule change"
    )
    add(
        amend_windows,
        counted="output folder of verdict-windows",
        records=rows,
        output=new_folder,
    )
    add(backfill_rules, records=rows, rules=rows, output=kept).add_argument(
        "--table", **watched
    )
    add(dead_letters, records=rows, people=rows, sensors=rows, output=kept)

    command = add(
        snapshot_server,
        source="JDBC URL, or folder of TABLE.parquet",
        output=new_folder,
    )
    command.add_argument(
        "--option",
        **_KEY_VALUE_ARG_KWARGS,
        help="option of the source, such as user or password",
    )
    command.add_argument(
        "--database", default="default", help="the database that a folder stands for"
    )
    command.add_argument("--tables", **tables)
    command.add_argument(
        "--key",
        action="append",
        type=_primary_key,
        default=[],
        help="db.table=COLUMN,COLUMN",
    )
    command.add_argument(
        "--file",
        required=True,
        help="the server's log file, noted before this job starts",
    )
    command.add_argument(
        "--position", type=int, required=True, help="the position in that file"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=8,
        help="number of key ranges read side by side",
    )
    command = add(
        capture_database,
        streaming=True,
        snapshot=snapshot,
        changes=_LANDING_SOURCE_HELP,
    )
    command.add_argument("--tables", **tables)
    command.add_argument("--tag", default="mysql")
    add(
        replicate, streaming=True, snapshot=snapshot, changes=_LANDING_SOURCE_HELP
    ).add_argument("--tables", **tables)
    command = add(
        replay_log, changes=log, file="log file to start in", output=new_folder
    )
    command.add_argument("--position", **position)
    command = add(
        follow_log,
        streaming=True,
        changes=_LANDING_SOURCE_HELP,
        file="log file to start in",
    )
    command.add_argument("--position", **position)
    add(undo_log, changes=log, file="first log file to undo", output=new_folder)
    add(archive_log, changes=log, output=kept)
    add(merge_replica, snapshot=snapshot, changes=log, output=kept)
    add(
        order_costs,
        streaming=True,
        snapshot=snapshot,
        changes=_LANDING_SOURCE_HELP,
        orders="db.table",
    )
    add(
        wide_orders,
        streaming=True,
        snapshot=snapshot,
        changes=_LANDING_SOURCE_HELP,
        orders="db.table",
        devices="db.table",
    )
    command = add(decode_envelopes, streaming=True, source=_LANDING_SOURCE_HELP)
    command.add_argument("--tables", **tables)
    command.add_argument("--strict", **strict)
    command = add(restore, snapshot=snapshot, changes=log, output=new_folder)
    command.add_argument(
        "--moment",
        type=datetime.fromisoformat,
        required=True,
        help="UTC, as 2024-03-08T00:00",
    )

    command = add(word_count, source="text file or folder", output=new_folder)
    command.add_argument(
        "--parallelism", type=int, help="number of tasks that split lines"
    )
    add(merge_word_counts, source="Parquet rows of whole days of lines", output=kept)
    add(live_word_count, streaming=True, source=_TEXT_SOURCE_HELP)
    add(stream_word_count, streaming=True, source=_TEXT_SOURCE_HELP)

    command = add(
        people_sql, streaming=True, source=_LANDING_SOURCE_HELP, topic="topic to read"
    )
    command.add_argument(
        "--statement", default=sql.SELECT_PEOPLE, help="query over the table people"
    )
    command.add_argument("--strict", **strict)
    command.add_argument(
        "--commits", help=f"{commits}, to start where the group left off"
    )
    command.add_argument("--partitions", **partitions)
    command = add(
        adhoc_sql,
        streaming=True,
        source=_LANDING_SOURCE_HELP,
        statement="query over the table people",
    )
    command.add_argument(
        "--recompute",
        action="store_true",
        help="allow a query that needs all people in every batch",
    )
    command = add(
        read_topic,
        streaming=True,
        source=_LANDING_SOURCE_HELP,
        topic="topic to read",
        commits=commits,
    )
    command.add_argument("--partitions", **partitions)

    command = add(sensor_count, streaming=True, source=_TEXT_SOURCE_HELP)
    command.add_argument(
        "--stamped",
        action="store_true",
        help="the source holds Parquet files with a seq",
    )
    command.add_argument("--lanes", type=int, default=8)
    command.add_argument("--strict", **strict)

    add(follow, streaming=True, source=_LANDING_SOURCE_HELP).add_argument(
        "name", choices=_STREAMING_JOBS
    )

    command = add(query, data="folder that holds the raw tables")
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    command.add_argument(
        "--output", help="folder to create; without it the first rows are shown"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = build_parser().parse_args(arguments)
    started = options.job(
        spark or build_session(f"weirgate {options.job.__name__}"), options
    )
    if started:
        started.awaitTermination()
