"""Decode raw Debezium JSON change envelopes without knowing their table or key schemas.

The *body* of a message key or value is the JSON object it contains. If that object has both ``schema``
and ``payload`` fields, it is a wrapper and the body is the payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    greatest,
    map_contains_key,
    map_values,
    size,
    struct,
    when,
)

from weirgate.functions.binding import once
from weirgate.functions.clock import from_epoch_micros
from weirgate.functions.json_fields import field_texts, typed_fields, minify_json
from weirgate.functions.numbers import cast_if_matches
from weirgate.operators.errors import fail_on_error
from weirgate.sources.tables import SCHEMAS, get_column_names

MESSAGE_ID = ["partition_no", "msg_offset"]

_UNSIGNED_INT_PATTERN = "[0-9]{1,18}"
_MAX_EPOCH_MILLIS = 4_102_444_799_999


def _parse_unsigned_int(text: Column, data_type: str = "bigint") -> Column:
    return cast_if_matches(text, _UNSIGNED_INT_PATTERN, data_type)


def commit_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 2099."""
    return when(millis.between(0, _MAX_EPOCH_MILLIS), from_epoch_micros(millis * 1000))


def body_text(field: str) -> Column:
    return col("body")[field]["field_text"]


def _object_field_text(fields_col: str, field: str) -> Column:
    """Return a field's text if it is a JSON object, otherwise null, even for a string that contains JSON."""
    return when(
        col(fields_col)[field]["json_type"] == "object",
        col(fields_col)[field]["field_text"],
    )


def with_body(
    messages: DataFrame, input_col: str = "value", output_col: str = "body"
) -> DataFrame:
    """Add the body's typed fields as ``output_col`` (null if there is no body) and its JSON as ``<output_col>_json``."""
    json_col = f"{output_col}_json"
    is_wrapped = map_contains_key(output_col, "schema") & map_contains_key(
        output_col, "payload"
    )
    parsed = messages.withColumn(output_col, once(typed_fields(input_col)))
    unwrapped = parsed.withColumn(
        json_col,
        when(is_wrapped, _object_field_text(output_col, "payload")).otherwise(
            col(input_col)
        ),
    )
    return unwrapped.withColumn(
        output_col,
        once(when(is_wrapped, typed_fields(json_col)).otherwise(col(output_col))),
    )


def _with_nested_fields(messages: DataFrame, field: str) -> DataFrame:
    return messages.withColumn(field, _object_field_text("body", field)).withColumn(
        field, once(field_texts(field))
    )


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add each message's ``kind`` and, for a ``change``, the ``db_changes`` columns. Supports streaming input.

    A ``tombstone`` or ``notice`` is not a change; a notice that ends a transaction has an ``end_marker``.
    Any other kind describes why the message is malformed and is copied to ``error``, which fails the job
    in strict mode. ``row_key`` is the field's text for a single-field key, or the JSON for a composite key.
    """
    parsed = with_body(
        _with_nested_fields(
            _with_nested_fields(with_body(messages), "source"), "transaction"
        ),
        "msg_key",
        "key",
    )
    source = col("source")
    key_fields = map_values("key")
    op = body_text("op")
    change_cols = {
        "db_name": source["db"],
        "table_name": source["table"],
        "row_key": when(size(key_fields) == 1, key_fields[0]["field_text"]).otherwise(
            minify_json(col("key_json"))
        ),
        "op": op,
        "before": body_text("before"),
        "after": body_text("after"),
        "log_file": when(
            source["file"].rlike(rf"\.{_UNSIGNED_INT_PATTERN}\z"), source["file"]
        ),
        "log_pos": _parse_unsigned_int(source["pos"]),
        "log_row": _parse_unsigned_int(source["row"], "int"),
        "txn_id": _parse_unsigned_int(col("transaction")["id"]),
        "committed_at": commit_time(_parse_unsigned_int(source["ts_ms"])),
        "captured_at": col("arrived_at"),
    }
    source_null_checks = [
        change_cols[name].isNull()
        for name in ("db_name", "table_name", "log_file", "log_pos", "log_row")
    ]
    has_valid_key = (
        col("key").isNotNull()
        & (size(key_fields) > 0)
        & ~array_contains(key_fields["json_type"], "null")
    )
    kind = (
        when(col("value").isNull(), "tombstone")
        .when(col("body").isNull(), "not_object")
        .when(~map_contains_key("body", "op"), "notice")
        .when(op.isNull() | ~op.isin("c", "r", "u", "d", "t"), "bad_op")
        .when(greatest(*source_null_checks), "bad_source")
        .when((op == "d") & _object_field_text("body", "before").isNull(), "bad_image")
        .when(
            op.isin("c", "r", "u") & _object_field_text("body", "after").isNull(),
            "bad_image",
        )
        .when(col("msg_key").isNotNull() & ~has_valid_key, "bad_key")
        .otherwise("change")
    )
    txn_id = _parse_unsigned_int(body_text("id"))
    event_count = _parse_unsigned_int(body_text("event_count"))
    is_txn_end = (
        (col("kind") == "notice")
        & (body_text("status") == "END")
        & txn_id.isNotNull()
        & event_count.isNotNull()
    )
    decoded = parsed.withColumn("kind", once(kind)).select(
        *messages.columns,
        "kind",
        *[
            when(col("kind") == "change", value).alias(name)
            for name, value in change_cols.items()
        ],
        when(
            is_txn_end, struct(txn_id.alias("txn_id"), event_count.alias("event_count"))
        ).alias("end_marker"),
        expr("if(kind IN ('change', 'tombstone', 'notice'), NULL, kind) AS error"),
    )
    return fail_on_error(decoded, *MESSAGE_ID) if strict else decoded


def to_change_log(decoded: DataFrame) -> DataFrame:
    """Return decoded change events in the ``db_changes`` schema read by the capture and replica jobs."""
    return decoded.filter("kind = 'change'").select(
        *get_column_names(SCHEMAS["db_changes"])
    )
