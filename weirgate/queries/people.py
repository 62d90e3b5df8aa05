"""Queries over ``person_messages`` and ``group_offsets``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirgate.operators import offsets, people
from weirgate.queries.terms import PEOPLE_CTES
from weirgate.sources.tables import read_table
from weirgate.streaming import messages as topic_streams
from weirgate.streaming import people as streams
from weirgate.streaming import sql
from weirgate.streaming.replay import ReplayFeed, replay_feeds, build_unordered_feed

TOPIC = "people"
CONSUMER_GROUP = "test"

_POSITIONS = """
positions AS (
    SELECT * FROM group_offsets
    QUALIFY commit_no = max(commit_no) OVER (PARTITION BY group_id, topic, partition_no))"""


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_messages")


def _message_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return build_unordered_feed(
        spark, data_dir, "person_messages", split_by=col("msg_offset")
    )


def parse_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and parse each into a typed person record.

    For invalid messages, ``error`` is ``null_value``, ``too_few_fields`` or ``bad_id``.
    """
    distinct_messages = (
        _read_messages(spark, data_dir).select(*people.MESSAGE_ID, "value").distinct()
    )
    return people.parse_people(distinct_messages).drop("value")


PARSE_PEOPLE_SQL = f"WITH {PEOPLE_CTES} SELECT topic, partition_no, msg_offset, name, alias, id, error FROM parsed_people"


def people_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query over the topic and union its raw, retract and append outputs.

    All three outputs come from a single read. The query is a simple projection, so its retract output
    contains only additions.
    """
    run = replay_feeds(
        sql.start_people_sql, _message_feed(spark, data_dir), topic=TOPIC
    )
    message_schema = "partition_no int, msg_offset bigint"
    person_schema = "name string, alias string"
    retract, raw, append = (
        run.log(sink).read(schema).select(lit(sink).alias("sink"), "*")
        for sink, schema in {
            "retract": f"{message_schema}, is_add boolean, {person_schema}, id int",
            "raw": f"{message_schema}, {person_schema}, id int",
            "append": f"{message_schema}, {person_schema}, id bigint",
        }.items()
    )
    return retract.unionByName(raw.union(append), allowMissingColumns=True)


PEOPLE_SQL_JOB_SQL = f"""WITH {PEOPLE_CTES}
SELECT sink, partition_no, msg_offset, if(sink = 'retract', true, NULL) AS is_add, name, alias, id::BIGINT AS id
FROM (SELECT *, unnest(['raw', 'retract', 'append']) AS sink FROM people WHERE topic = '{TOPIC}')"""


NAME_SUMMARY = """
SELECT name, count(*) AS messages, min(id) AS lowest_id, max(id) AS highest_id FROM people GROUP BY name"""


def adhoc_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch additions and retractions of a streaming aggregation by name.

    Applying each batch's retractions and then its additions gives the statement's result so far. The
    underlying job accepts any query over ``people``.
    """
    run = replay_feeds(
        sql.start_adhoc_sql, _message_feed(spark, data_dir), statement=NAME_SUMMARY
    )
    return run.log("changes").read(
        "batch bigint, is_add boolean, name string, messages bigint, lowest_id int, highest_id int"
    )


def topic_read_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's messages as text, starting from the consumer group's committed offsets.

    The latest commit is used even if it rewinds the offset. A partition without a valid commit is read
    from the earliest offset.
    """
    commits = read_table(spark, data_dir, "group_offsets")
    feed = _message_feed(spark, data_dir)
    run = replay_feeds(
        topic_streams.start_topic_reader,
        feed,
        commits=commits,
        topic=TOPIC,
        group=CONSUMER_GROUP,
    )
    return topic_streams.read_text_messages(run)


TOPIC_READ_FROM_OFFSETS_SQL = f"""WITH {PEOPLE_CTES}, {_POSITIONS}
SELECT partition_no, msg_offset, key_text, value_text, sent_at
FROM person_texts LEFT JOIN (FROM positions WHERE group_id = '{CONSUMER_GROUP}') USING (topic, partition_no)
WHERE topic = '{TOPIC}' AND coalesce(msg_offset >= next_offset, true)"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag as the number of unread messages.

    Check this before restarting a group. Messages are counted directly because offsets may have gaps.
    """
    return offsets.consumer_lag(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "group_offsets")
    )


CONSUMER_GROUP_LAG_SQL = f"""WITH {_POSITIONS}
SELECT group_id, topic, partition_no, next_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending,
       min(sent_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending
FROM (SELECT DISTINCT group_id, topic FROM group_offsets) JOIN person_messages USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_no) GROUP BY ALL"""


def people_alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name and alias history for each ID.

    A version is a run of consecutive messages, ordered by ``sent_at``, with the same name and alias.
    Reverting to an earlier alias starts a new version.
    """
    return people.alias_history(_read_messages(spark, data_dir))


PEOPLE_ALIAS_HISTORY_SQL = f"""WITH {PEOPLE_CTES},
marked AS (
    SELECT *, [name, alias] IS DISTINCT FROM lag([name, alias]) OVER own AS starts, row_number() OVER own AS place
    FROM people WINDOW own AS (PARTITION BY id ORDER BY sent_at, topic, partition_no, msg_offset)),
runs AS (
    SELECT id, version, name, alias, min(sent_at) AS valid_from, count(*) AS messages
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY place) AS version FROM marked) GROUP BY ALL)
SELECT * EXCLUDE (messages), lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, messages FROM runs"""


def people_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest name and alias for each ID from the stream.

    Messages are ordered by ``sent_at``, so a late message does not overwrite a newer one. Invalid
    messages are quarantined.
    """
    return streams.get_latest_people_table(
        replay_feeds(streams.start_upserts, _message_feed(spark, data_dir))
    ).read()


PEOPLE_UPSERT_STREAM_SQL = f"""WITH {PEOPLE_CTES}
SELECT id, name, alias, sent_at, topic, partition_no, msg_offset, min(sent_at) OVER (PARTITION BY id) AS first_sent_at
FROM people
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, topic DESC, partition_no DESC, msg_offset DESC) = 1"""


def people_retract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per name as a retract stream, updated for every message.

    A consumer that inserts the additions and deletes the retractions always holds the current counts.
    """
    return streams.read_count_changes(
        replay_feeds(streams.start_retract_counts, _message_feed(spark, data_dir))
    )


PEOPLE_RETRACT_COUNTS_SQL = f"""WITH {PEOPLE_CTES},
counts AS (SELECT name, row_number() OVER (PARTITION BY name) AS cnt FROM people)
SELECT true AS is_add, name, cnt FROM counts UNION ALL SELECT false, name, cnt - 1 FROM counts WHERE cnt > 1"""


def people_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs into connected components linked by shared aliases.

    Linked IDs are likely to belong to one person. Each group is identified by its lowest ID, and an
    unlinked ID forms its own group.
    """
    return people.find_identity_groups(_read_messages(spark, data_dir))


PEOPLE_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {PEOPLE_CTES},
aliases AS (SELECT DISTINCT id, alias FROM people WHERE alias <> ''),
reach(id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT reach.id, b.id FROM reach JOIN aliases a ON a.id = reach.other JOIN aliases b USING (alias))
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""
