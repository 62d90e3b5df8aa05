"""Parsing, per-source profiling and enrichment of schemaless JSON records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_texts, typed_fields
from weirgate.functions.numbers import exact_decimal
from weirgate.operators.changelog import LOG_ORDER
from weirgate.operators.errors import fail_on_error
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import (
    group_sum,
    last_non_null,
    with_window_measures,
    running_sum,
)
from weirgate.plans.sizing import repartition_if_needed
from weirgate.plans.workspace import materialize

# The JSON types of non-null values, in the order in which reports list them.
_VALUE_TYPES = ["array", "boolean", "number", "object", "string"]


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``source`` and ``fields``, a map of field name to text that is null unless ``value`` is a JSON object."""
    parsed = messages.withColumn("fields", once(field_texts("value")))
    return parsed.withColumn("source", col("fields")["source"])


def parse_records(messages: DataFrame) -> DataFrame:
    """Apply :func:`with_fields`, repartitioning if needed so that even a single small file uses all cores."""
    return with_fields(repartition_if_needed(messages))


def parse_records_with_source(messages: DataFrame) -> DataFrame:
    """Parse messages and keep the records with a non-null ``source``."""
    return parse_records(messages).filter("source IS NOT NULL")


def unpack_fields(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Explode records into one row per field. A malformed message yields one row with ``error`` and ``value``."""
    parsed = repartition_if_needed(messages).select(
        "seq", "value", once(typed_fields("value")).alias("fields")
    )
    flagged = parsed.selectExpr(
        "seq",
        "fields",
        "CASE WHEN value IS NULL THEN 'null_value' WHEN fields IS NULL THEN 'not_object' END AS error",
        "if(fields IS NULL, value, NULL) AS value",
    )
    validated = fail_on_error(flagged, "seq", "value") if strict else flagged
    return (
        validated.select("*", explode_outer("fields").alias("field", "content"))
        .filter("field IS NOT NULL OR error IS NOT NULL")
        .select("seq", "field", "content.*", "error", "value")
    )


def _explode_source_fields(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode records that have a source into one row per field, including the ``source`` field itself."""
    parsed = repartition_if_needed(messages).select(
        *passthrough_cols, once(typed_fields("value")).alias("fields")
    )
    return (
        parsed.withColumn("source", expr("fields['source'].field_text"))
        .filter("source IS NOT NULL")
        .select(
            "source", *passthrough_cols, explode("fields").alias("field", "content")
        )
        .select("source", *passthrough_cols, "field", "content.*")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each source's fields: occurrence counts by type, and the distinct count and range of text values."""
    type_groups = {
        "nulls": ["null"],
        "strings": ["string"],
        "numbers": ["number"],
        "booleans": ["boolean"],
        "nested": ["array", "object"],
    }
    value_counts = (
        _explode_source_fields(messages)
        .groupBy("source", "field", "field_text")
        .agg(
            *[
                count_if(col("json_type").isin(types)).alias(group)
                for group, types in type_groups.items()
            ]
        )
    )
    profile = materialize(
        value_counts.groupBy("source", "field").agg(
            expr(f"sum({' + '.join(type_groups)}) AS present"),
            *[F.sum(group).alias(group) for group in type_groups],
            count("field_text").alias("distinct_texts"),
            F.min("field_text").alias("min_text"),
            F.max("field_text").alias("max_text"),
        )
    )
    record_counts = profile.filter("field = 'source'").selectExpr(
        "source", "present AS records"
    )
    joined = lookup_join(profile, record_counts, ["source"], spread_by=["field"])
    return joined.select("source", "field", "records", *profile.columns[2:])


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return fields that were added, were removed or changed type since their source's previous day with records."""
    type_bits = create_map(
        *[lit(item) for i, name in enumerate(_VALUE_TYPES) for item in (name, 1 << i)]
    )
    daily_masks = materialize(
        _explode_source_fields(
            messages.selectExpr("value", "date(arrived_at) AS day"), "day"
        )
        .filter("json_type != 'null'")
        .groupBy("source", "day", "field")
        .agg(bit_or(type_bits[col("json_type")]).alias("bits"))
    )
    day_window = Window.partitionBy("source").orderBy("day")
    days = daily_masks.filter("field = 'source'").select(
        "source",
        "day",
        lag("day").over(day_window).alias("prev_day"),
        lead("day").over(day_window).alias("next_day"),
    )
    type_names = [
        when(col("bits").bitwiseAND(1 << i) != 0, name)
        for i, name in enumerate(_VALUE_TYPES)
    ]
    daily_types = lookup_join(
        daily_masks, days, ["source", "day"], spread_by=["field"]
    ).withColumn("types", concat_ws(",", *type_names))

    # Emit each day's types twice: as ``new`` for its own comparison and as ``old`` for the next day's.
    stack_expr = "stack(2, day, prev_day, NULL, types, next_day, day, types, NULL) AS (day, prev_day, old, new)"
    return (
        daily_types.selectExpr("source", "field", stack_expr)
        .filter("day IS NOT NULL AND prev_day IS NOT NULL")
        .groupBy("source", "day", "field", "prev_day")
        .agg(F.max("old").alias("old_types"), F.max("new").alias("new_types"))
        .filter("NOT old_types <=> new_types")
        .selectExpr(
            "source",
            "day",
            "field",
            "prev_day",
            """CASE WHEN old_types IS NULL THEN 'appeared'
                    WHEN new_types IS NULL THEN 'vanished' ELSE 'retyped' END AS drift""",
            "old_types",
            "new_types",
        )
    )


def suggest_bounds(
    messages: DataFrame, min_samples: int = 30, iqr_multiplier: int = 3
) -> DataFrame:
    """Suggest outlier bounds ``iqr_multiplier`` interquartile ranges beyond each numeric field's exact quartiles.

    Quartiles come from the cumulative counts of a histogram, so duplicate values are shuffled only once.
    """
    field_key = ["source", "field"]
    histogram = materialize(
        _explode_source_fields(messages)
        .filter("field != 'source'")
        .select(
            *field_key, once(exact_decimal(col("field_text"), 27, 9)).alias("number")
        )
        .filter("number IS NOT NULL")
        .groupBy(*field_key, "number")
        .agg(count("*").alias("times"))
    )
    bounds = (
        with_window_measures(
            histogram,
            field_key,
            ["number"],
            place=running_sum(col("times")),
            total=group_sum(col("times")),
        )
        .filter(col("total") >= min_samples)
        .groupBy(*field_key)
        .agg(
            expr("min(number) FILTER (WHERE 4 * place >= total) AS q1"),
            expr("min(number) FILTER (WHERE 4 * place >= 3 * total) AS q3"),
        )
        .selectExpr(
            *field_key,
            f"q1 - {iqr_multiplier:d} * (q3 - q1) AS low",
            f"q3 + {iqr_multiplier:d} * (q3 - q1) AS high",
        )
    )
    return (
        lookup_join(histogram, bounds, field_key, spread_by=["number"], how="inner")
        .groupBy(*field_key)
        .agg(
            F.sum("times").alias("value_count"),
            expr("double(max(low)) AS lower_bound"),
            expr("double(max(high)) AS upper_bound"),
            expr("sum(if(number BETWEEN low AND high, 0, times)) AS outside"),
        )
    )


def enrich_as_of(
    messages: DataFrame,
    timeline: DataFrame,
    key_field: str,
    lookup_fields: Sequence[str],
) -> DataFrame:
    """Enrich each record with ``lookup_fields`` from the row it references, as of the record's arrival time.

    ``timeline`` must cover a single captured table. Records and row versions are unioned and
    ordered per key, then the latest version is forward-filled. No record is ever matched
    with more than one version.
    """
    image = col("image")
    state = struct(
        (col("op") != "d").alias("found"),
        *[image[name].alias(name) for name in lookup_fields],
    )
    entries = timeline.select(
        "row_key", "op", "image", "committed_at", *LOG_ORDER
    ).distinct()
    versions = entries.withColumn("image", once(field_texts("image"))).select(
        col("row_key").alias("key"),
        col("committed_at").alias("moment"),
        lit(False).alias("is_record"),
        *LOG_ORDER,
        state.alias("state"),
    )
    records = (
        parse_records(messages.select("seq", "value", "arrived_at"))
        .filter("fields IS NOT NULL")
        .select(
            col("fields")[key_field].alias("key"),
            col("arrived_at").alias("moment"),
            lit(True).alias("is_record"),
            "seq",
        )
    )
    events = versions.unionByName(records, allowMissingColumns=True)
    filled = with_window_measures(
        events,
        ["key"],
        ["moment", "is_record", *LOG_ORDER, "seq"],
        row=last_non_null(col("state")),
    )
    return filled.filter("is_record").select(
        "seq",
        col("key").alias(key_field),
        expr("coalesce(row.found, false) AS found"),
        *[col("row")[name].alias(name) for name in lookup_fields],
    )
