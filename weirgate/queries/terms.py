"""Shared DuckDB common table expressions (CTEs) for the queries' SQL equivalents."""

# Tokens of the JSON grammar.
_SPACE = r"[ \t\n\r]"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_LITERAL = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"


def _container_pattern(depth: int) -> str:
    inner = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:[^\[\]{{}}"]|{_STRING}{inner})*[\]}}]'


_MEMBER = (
    f"({_STRING}){_SPACE}*:{_SPACE}*({_STRING}|{_LITERAL}|{_container_pattern(4)})"
)


def json_ctes(documents_query: str) -> str:
    """Build the ``objects(doc)`` and ``fields(doc, field, json_type, field_text)`` CTEs from a query of JSON strings."""
    return rf"""
objects AS (
    SELECT DISTINCT doc
    FROM (SELECT doc, regexp_replace(doc, '{_STRING}', '0', 'g') AS outline FROM ({documents_query}) AS documents(doc))
    WHERE json_valid(doc) AND NOT regexp_matches(outline, ',\s*[\]}}]')
      AND regexp_full_match(outline, '{_SPACE}*\{{(?:{_SPACE}|{_LITERAL}|[\[\]{{}},:])*')),
members AS (
    SELECT doc, generate_subscripts(names, 1) AS place, unnest(names) ->> '$' AS field, unnest(tokens) AS token
    FROM (SELECT doc, regexp_extract_all(doc, '{_MEMBER}', 1) AS names,
                 regexp_extract_all(doc, '{_MEMBER}', 2) AS tokens FROM objects)),
fields AS (
    SELECT doc, field,
           CASE token[1] WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' WHEN 'n' THEN 'null'
                WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
           CASE token[1] WHEN '"' THEN token ->> '$' WHEN 'n' THEN NULL
                ELSE regexp_replace(token, '({_STRING})|{_SPACE}', '\1', 'g') END AS field_text
    FROM members QUALIFY place = max(place) OVER (PARTITION BY doc, field))"""


def utf8_text(data: str) -> str:
    """Build SQL that decodes UTF-8 bytes, replacing each malformed sequence (matched in hex) with U+FFFD."""
    sequence_pattern = (
        "(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){0,2}|F[0-4](?:[89AB].){0,3}|.."
    )
    hex_sequences = f"regexp_extract_all(hex({data}), '{sequence_pattern}')"
    decoded = f"list_transform({hex_sequences}, lambda piece: coalesce(try(decode(unhex(piece))), chr(65533)))"
    return f"coalesce(try(decode({data})), array_to_string({decoded}, ''))"


def utf16_sort_key(text: str) -> str:
    """Build a SQL sort key for UTF-16 code unit order, where U+E000 to U+FFFF sort after surrogate pairs."""
    return rf"regexp_replace({text}, '([\x{{E000}}-\x{{FFFF}}])', chr(1114111) || '\1', 'g')"


def condition_sql(text: str, operator: str, value: str) -> str:
    return f"""CASE {operator} WHEN 0 THEN {text} IS NOT DISTINCT FROM {value}
        WHEN 1 THEN {text} IS DISTINCT FROM {value}
        WHEN 2 THEN {utf16_sort_key(text)} < {utf16_sort_key(value)} WHEN 3 THEN {utf16_sort_key(text)} > {utf16_sort_key(value)}
        ELSE false END"""


def verdict_ctes(prefix: str, join_condition: str) -> str:
    """Build the ``<prefix>checks`` and ``<prefix>verdicts`` CTEs, joining messages ``m`` to active rule versions ``v``."""
    return f"""
{prefix}checks AS (
    SELECT m.seq, m.source, v.id, v.valid_from, v.parameter, v.operator, v.value AS rule_value, f.field_text,
           CASE WHEN f.field IS NULL THEN 'skipped'
                WHEN f.field_text IS NULL OR (v.operator IN (2, 3) AND v.value IS NULL) THEN 'erred'
                WHEN {condition_sql("f.field_text", "v.operator", "v.value")} THEN 'held' ELSE 'failed' END AS outcome
    FROM messages m JOIN versions v ON v.source = m.source AND {join_condition}
    LEFT JOIN fields f ON f.doc = m.value AND f.field = v.parameter),
{prefix}verdicts AS (
    SELECT m.*, coalesce(erred, failed) AS rule_id,
           CASE WHEN NOT is_record THEN 'not_object' WHEN m.source IS NULL THEN 'no_source'
                WHEN erred IS NOT NULL THEN 'rule_error' WHEN failed IS NOT NULL THEN 'rule_failed' END AS reason,
           CASE WHEN reason IS NULL THEN 'pass' WHEN reason = 'rule_failed' THEN 'drop' ELSE 'error' END AS verdict
    FROM messages m LEFT JOIN (
        SELECT seq, min(id) FILTER (outcome = 'erred') AS erred, min(id) FILTER (outcome = 'failed') AS failed
        FROM {prefix}checks GROUP BY seq) USING (seq))"""


WORD_CTES = """
words AS (
    SELECT seq, file_name, arrived_at, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS word
    FROM (SELECT *, string_split(rtrim(value, ' '), ' ') AS pieces FROM text_lines)
    WHERE value = '' OR rtrim(value, ' ') <> '')"""

PEOPLE_CTES = f"""
person_texts AS (
    SELECT DISTINCT topic, partition_no, msg_offset, sent_at,
           {utf8_text("msg_key")} AS key_text, {utf8_text("value")} AS value_text
    FROM person_messages),
parsed_people AS (
    SELECT *, CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN try_cast(parts[3] AS INT) END AS id,
           if(id IS NULL, NULL, parts[1]) AS name, if(id IS NULL, NULL, parts[2]) AS alias,
           CASE WHEN value_text IS NULL THEN 'null_value' WHEN len(parts) < 3 THEN 'too_few_fields'
                WHEN id IS NULL THEN 'bad_id' END AS error
    FROM (SELECT *, string_split(rtrim(value_text, ','), ',') AS parts FROM person_texts)),
people AS (SELECT * FROM parsed_people WHERE error IS NULL)"""

SENSOR_CTES = r"""
sensor_parts AS (
    SELECT *, string_split(rtrim(value, ','), ',') AS parts,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN try_cast(parts[2] AS BIGINT) END AS moment,
           regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS degrees
    FROM sensor_lines),
parsed_sensors AS (
    SELECT seq, value, arrived_at,
           CASE WHEN len(parts) < 3 THEN 'too_few_fields' WHEN moment IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(degrees, '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)')
                THEN 'bad_temperature' END AS error,
           if(error IS NULL, parts[1], NULL) AS name, if(error IS NULL, moment, NULL) AS epoch_s,
           if(error IS NULL, try_cast(rtrim(degrees, 'fFdD') AS DOUBLE), NULL) AS temperature
    FROM sensor_parts),
readings AS (SELECT * FROM parsed_sensors WHERE error IS NULL),
plausible AS (SELECT * FROM readings WHERE isfinite(temperature) AND epoch_s BETWEEN 0 AND 4102444799),
clean AS (SELECT * FROM plausible QUALIFY seq = min(seq) OVER (PARTITION BY name, epoch_s))"""

RECORD_CTES = f"""{json_ctes("SELECT value FROM record_messages")},
messages AS (
    SELECT m.*, o.doc IS NOT NULL AS is_record, f.field_text AS source
    FROM record_messages m LEFT JOIN objects o ON o.doc = m.value
    LEFT JOIN fields f ON f.doc = m.value AND f.field = 'source'),
record_fields AS (SELECT m.seq, m.source, m.arrived_at, f.* FROM messages m JOIN fields f ON f.doc = m.value)"""

RULE_CTES = """
rule_edits AS (
    SELECT seq, change_type, unnest(rule), committed_at, arrived_at
    FROM (SELECT *, CASE op WHEN 'u' THEN 1 WHEN 'd' THEN 2 ELSE 0 END AS change_type,
                 if(op = 'd', before, after) AS rule
          FROM rule_changes WHERE source.db = 'app' AND source."table" = 'rules' AND op IN ('c', 'r', 'u', 'd'))
    WHERE rule.id IS NOT NULL AND rule.operator IS NOT NULL),
versions AS (
    SELECT *, seq AS valid_from, lead(seq) OVER own AS valid_to, lead(change_type) OVER own AS next_type,
           lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to_by_id
    FROM rule_edits WINDOW own AS (PARTITION BY source, id ORDER BY seq) QUALIFY change_type <> 2)"""

VERDICT_CTES = f"""{RECORD_CTES}, {RULE_CTES},
{verdict_ctes("", "v.valid_from <= m.seq AND coalesce(m.seq < v.valid_to, true)")},
{verdict_ctes("current_", "v.valid_to IS NULL")}"""

CHANGE_CTES = """
changes AS (SELECT DISTINCT *, split_part(log_file, '.', 2)::BIGINT AS file_no, [file_no, log_pos, log_row] AS place
            FROM db_changes),
row_changes AS (
    SELECT *, if(op = 'd', NULL, after) AS state FROM changes
    WHERE row_key IS NOT NULL AND (op = 'd' OR (op IN ('c', 'r', 'u') AND after IS NOT NULL)))"""

TIMELINE_CTES = f"""{CHANGE_CTES},
snapshot AS (SELECT DISTINCT * FROM db_snapshot),
cuts AS (SELECT db_name, table_name, min([split_part(log_file, '.', 2)::BIGINT, log_pos]) AS cut
         FROM snapshot GROUP BY ALL),
timeline AS (
    SELECT db_name, table_name, row_key, 'r' AS op, image, log_file, log_pos, NULL::TIMESTAMP AS committed_at,
           []::BIGINT[] AS place
    FROM snapshot
    UNION ALL
    SELECT db_name, table_name, row_key, op, state, log_file, log_pos, committed_at, place
    FROM row_changes LEFT JOIN cuts USING (db_name, table_name) WHERE cut IS NULL OR [file_no, log_pos] > cut),
last_entries AS (
    SELECT *, count(committed_at) OVER own AS changes_applied FROM timeline
    WINDOW own AS (PARTITION BY db_name, table_name, row_key) QUALIFY place = max(place) OVER own),
current_rows AS (SELECT * FROM last_entries WHERE op <> 'd')"""


def field_text_sql(document: str, field_name: str) -> str:
    """Build a subquery that selects a field's text from the ``fields`` CTE of :func:`json_ctes`."""
    return f"(SELECT field_text FROM fields WHERE doc = {document} AND field = '{field_name}')"


def fleet_rows_sql(table: str) -> str:
    return f"(SELECT * FROM current_rows WHERE db_name = 'fleet' AND table_name = '{table}')"


CURRENT_FIELD_CTES = f"{TIMELINE_CTES}, {json_ctes('SELECT image FROM current_rows')}"


def _with_fields(table: str, document: str, output_col: str) -> str:
    """Build a query that adds ``output_col`` to ``table``, mapping each field of ``document`` to its type and text."""
    return f"""
    WITH {json_ctes(f"SELECT {document} FROM {table}")},
    maps AS (
        SELECT doc, map_from_entries(coalesce(
            list((field, {{'type': json_type, 'text': field_text}})) FILTER (field IS NOT NULL), [])) AS {output_col}
        FROM objects LEFT JOIN fields USING (doc) GROUP BY doc)
    SELECT * EXCLUDE (doc) FROM {table} LEFT JOIN maps ON doc = {document}"""


def _object_field_sql(fields: str, field_name: str) -> str:
    return f"if({fields}['{field_name}'].type = 'object', {fields}['{field_name}'].text, NULL)"


def _body_sql(fields: str, document: str) -> str:
    is_wrapped = (
        f"map_contains({fields}, 'schema') AND map_contains({fields}, 'payload')"
    )
    return f"if({is_wrapped}, {_object_field_sql(fields, 'payload')}, {document})"


def _unsigned_int_sql(fields: str, field_name: str) -> str:
    return f"if(regexp_full_match({fields}['{field_name}'].text, '[0-9]{{1,18}}'), {fields}['{field_name}'].text, NULL)::BIGINT"


ENVELOPES = rf"""
delivered AS (SELECT DISTINCT * FROM change_messages),
with_value AS MATERIALIZED ({_with_fields("delivered", "value", "outer_value")}),
with_body AS MATERIALIZED ({_with_fields("with_value", _body_sql("outer_value", "value"), "body")}),
with_origin AS MATERIALIZED ({_with_fields("with_body", _object_field_sql("body", "source"), "origin")}),
with_txn AS MATERIALIZED ({_with_fields("with_origin", _object_field_sql("body", "transaction"), "txn")}),
with_key AS MATERIALIZED ({_with_fields("with_txn", "msg_key", "outer_key")}),
with_parts AS MATERIALIZED ({_with_fields("with_key", _body_sql("outer_key", "msg_key"), "parts")}),
envelopes AS (
    SELECT partition_no, msg_offset, msg_key, value, arrived_at, body['op'].text AS op,
           CASE WHEN value IS NULL THEN 'tombstone' WHEN body IS NULL THEN 'not_object'
                WHEN NOT map_contains(body, 'op') THEN 'notice'
                WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd', 't') THEN 'bad_op'
                WHEN (origin['db'].text IS NOT NULL AND origin['table'].text IS NOT NULL
                      AND regexp_matches(origin['file'].text, '\.[0-9]{{1,18}}$') AND {_unsigned_int_sql("origin", "pos")} >= 0
                      AND {_unsigned_int_sql("origin", "row")} < 2147483648) IS NOT TRUE THEN 'bad_source'
                WHEN op <> 't' AND body[if(op = 'd', 'before', 'after')].type IS DISTINCT FROM 'object' THEN 'bad_image'
                WHEN msg_key IS NOT NULL AND list_bool_and([part.type <> 'null' FOR part IN map_values(parts)])
                     IS NOT TRUE THEN 'bad_key'
                ELSE 'change' END AS kind,
           if(kind = 'change', {{
               'db_name': origin['db'].text, 'table_name': origin['table'].text,
               'row_key': if(cardinality(parts) = 1, map_values(parts)[1].text,
                             regexp_replace({_body_sql("outer_key", "msg_key")}, '({_STRING})|{_SPACE}', '\1', 'g')),
               'op': op, 'before': body['before'].text, 'after': body['after'].text, 'log_file': origin['file'].text,
               'log_pos': {_unsigned_int_sql("origin", "pos")}, 'log_row': try_cast({_unsigned_int_sql("origin", "row")} AS INT),
               'txn_id': {_unsigned_int_sql("txn", "id")},
               'committed_at': epoch_ms(if({_unsigned_int_sql("origin", "ts_ms")} <= 4102444799999,
                                           {_unsigned_int_sql("origin", "ts_ms")}, NULL))}}, NULL) AS change,
           if(kind = 'notice' AND body['status'].text = 'END', {_unsigned_int_sql("body", "id")}, NULL) AS ended,
           {_unsigned_int_sql("body", "event_count")} AS event_count
    FROM with_parts)"""
