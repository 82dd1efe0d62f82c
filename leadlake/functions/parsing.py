"""Parse typed values and JSON records from strings. Invalid input yields null instead of raising or being coerced."""

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.entities import DATE, FLAG, INTEGER, REAL, TEXT, TIME, to_ddl
from leadlake.functions.columns import ColumnLike, column
from leadlake.functions.times import as_utc

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Accepted formats for feed values. Exports of nullable integer columns write 12 as 12.0.
_TYPE_PATTERNS = {
    INTEGER: r"-?\d+(\.0)?",
    REAL: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
    DATE: r"(?!0000)\d{4}-\d\d-\d\d",
}
# Timestamp formats in CSV exports: a date, a date and time, or a date and time with a UTC offset.
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MINUTES = r"[ T]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d{1,9})?"
_TIMESTAMP_NTZ_PATTERN = rf"\A{_TYPE_PATTERNS[DATE]}(?:{_MINUTES}(?:{_SECONDS})?)?\z"
_TIMESTAMP_TZ_PATTERN = (
    rf"\A{_TYPE_PATTERNS[DATE]}{_MINUTES}{_SECONDS}{_UTC_OFFSET_PATTERN}\z"
)
_TRUE = ("true", "True", "TRUE", "1", "1.0")
_FALSE = ("false", "False", "FALSE", "0", "0.0")

# A cheap pre-check for JSON numbers with a fraction or exponent, and the exact pattern that skips string literals.
_FLOAT_VALUE_PATTERN = r'"\s*+:\s*+-?\d++[.eE]'
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that it cannot collide with input data.
_END_SENTINEL = uuid.uuid4().hex
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_value(text: ColumnLike, data_type: str) -> Column:
    """Strictly parse a string as the given type. As integers, '12.0' yields 12, while '12.5' and ' 12' yield null."""
    text = column(text)
    if data_type == TEXT:
        return text
    if data_type == FLAG:
        return F.when(text.isin(*_TRUE), True).when(text.isin(*_FALSE), False)
    value = (
        F.substring_index(text, ".", 1) if data_type == INTEGER else text
    ).try_cast(data_type)
    matches_format = text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    return F.when(
        (
            matches_format & (F.abs(value) < float("inf"))
            if data_type == REAL
            else matches_format
        ),
        value,
    )


def parse_csv_value(text: ColumnLike, data_type: str) -> Column:
    """Parse like `parse_value`, but also accept ISO timestamps and bare dates. Convert offset timestamps to UTC."""
    if data_type not in (TIME, DATE):
        return parse_value(text, data_type)
    text = column(text)
    value = text.try_cast(data_type)
    converted = as_utc(text.try_cast("timestamp_ltz")) if data_type == TIME else value
    return F.when(text.rlike(_TIMESTAMP_NTZ_PATTERN), value).when(
        text.rlike(_TIMESTAMP_TZ_PATTERN), converted
    )


def json_line(fields: Iterable[str]) -> Column:
    """Serialize the fields as a JSON object with microsecond timestamps. Null fields are omitted."""
    return F.to_json(
        F.struct(*map(column, fields)),
        {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": "true"},
    )


def json_fields(line: ColumnLike) -> Column:
    """Parse a line's top-level fields into a string map. Return null unless the line is exactly one JSON object.

    This works around two behaviors of Spark's parser. First, it reads floats as doubles, which would turn the ID
    5000000780.0 into 5.00000078E9, so floats are quoted before parsing and nested values are restored from the
    original line. Second, it ignores trailing content after the first value, so the line is wrapped in an array
    whose next element must be a known sentinel.
    """
    line = column(line)
    has_float = line.rlike(_FLOAT_VALUE_PATTERN)
    quoted_line = F.when(
        has_float, F.regexp_replace(line, _NEXT_FLOAT_PATTERN, '$1"$2"')
    ).otherwise(line)
    wrapped_line = F.concat(
        F.lit("["), quoted_line, F.lit(f',{{"{_END_SENTINEL}":""}}]')
    )

    def is_nested(value: Column) -> Column:
        return value.startswith("{") | value.startswith("[")

    def restore_nested(fields: Column) -> Column:
        values = F.map_values(fields)
        originals = F.map_values(F.from_json(line, "map<string,string>"))
        restored = F.zip_with(
            values,
            originals,
            lambda value, orig: F.when(is_nested(value), orig).otherwise(value),
        )
        needs_restore = F.exists(values, is_nested) & has_float
        return _map_with_last_value_per_key(
            F.map_keys(fields), F.when(needs_restore, restored).otherwise(values)
        )

    def extract_single_object(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1)[_END_SENTINEL].isNotNull(),
            restore_nested(parsed[0]),
        )

    return _bind_once(
        F.from_json(wrapped_line, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        extract_single_object,
    )


def parse_json_struct(line: ColumnLike, schema: Mapping[str, str]) -> Column:
    """Fast path: parse integer fields as integers and the rest as strings. Exact only if `is_canonical_json` holds."""
    return F.from_json(
        column(line),
        to_ddl(
            {
                name: dtype if dtype == INTEGER else TEXT
                for name, dtype in schema.items()
            }
        ),
    )


def is_canonical_json(
    line: ColumnLike, record: Column, schema: Mapping[str, str]
) -> Column:
    """Return whether a line equals its `parse_json_struct` result as compact, ordered JSON without escapes or nulls.

    If so, parsing was lossless and the line can skip the much more expensive `json_fields`.
    """

    def serialize_field(name: str) -> Column:
        quote = "" if schema[name] == INTEGER else '"'
        return F.concat(
            F.lit(f'"{name}":{quote}'), record[name].cast(TEXT), F.lit(quote)
        )

    return column(line) == F.concat(
        F.lit("{"), F.concat_ws(",", *map(serialize_field, schema)), F.lit("}")
    )


def extract_unknown_fields(
    line: ColumnLike, fields: ColumnLike, known_keys: Iterable[str]
) -> Column:
    """Return the `name` and `json` text of each unknown, non-null `json_fields` entry, or null if there are none.

    The map cannot distinguish the string "1" from the number 1, so these records are reparsed with all strings tagged.
    """
    unknown = F.filter(
        F.map_entries(fields),
        lambda field: ~field["key"].isin(*known_keys) & field["value"].isNotNull(),
    )
    tagged_fields = F.map_entries(
        F.from_json(
            F.regexp_replace(line, _JSON_STRING_PATTERN, '"s$1"'), "map<string,string>"
        )
    )

    def serialize_field(field: Column, tagged: Column) -> Column:
        tagged_name = F.concat(F.lit("s"), field["key"])
        tagged_entry = F.try_element_at(
            F.filter(tagged, lambda entry: entry["key"] == tagged_name), F.lit(-1)
        )
        quoted = F.btrim(F.to_json(F.array(field["value"])), F.lit("[]"))
        json_text = F.when(tagged_entry["value"].startswith("s"), quoted).otherwise(
            field["value"]
        )
        return F.struct(field["key"].alias("name"), json_text.alias("json"))

    def serialize_entries(entries: Column) -> Column:
        result = _bind_once(
            tagged_fields,
            lambda tagged: F.transform(entries, lambda x: serialize_field(x, tagged)),
        )
        return F.when(F.size(entries) > 0, result)

    return _bind_once(unknown, serialize_entries)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _map_with_last_value_per_key(keys: Column, values: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    def build_map(entries: Column) -> Column:
        all_distinct = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.map_from_entries(
            F.when(all_distinct, entries).otherwise(
                F.filter(entries, is_last_occurrence)
            )
        )

    return _bind_once(F.arrays_zip(keys.alias("key"), values.alias("value")), build_map)
