"""Line-protocol text for time-series points, as Spark column expressions.

A line is ``measurement[,key=value...] field=value[,field=value...] [timestamp]``.
Outside double-quoted strings a backslash before a comma, equals sign, space or
backslash makes that character literal; any other backslash is itself literal.

Rendering and parsing are both built-in expressions (regular expressions,
higher-order array functions and maps), so reading or writing billions of lines
stays in the JVM and in whole-stage codegen where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One character of a measurement: an escape pair, a lone backslash, or any
# character other than comma, space and backslash. Atomic so an escape pair is
# never re-read as a literal backslash followed by a separator.
_MEAS_CHAR = r"(?>\\[,= \\]|\\|[^,\\ ])"
# One character of a tag key, tag value or field key: as above, '=' excluded too.
_KEY_CHAR = r"(?>\\[,= \\]|\\|[^,=\\ ])"
_NAME = _KEY_CHAR + "++"
_FLOAT = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+[iu]"
# Longer spellings first, so "true" is never read as "t" followed by junk.
_BOOL = r"(?:true|True|TRUE|t|T|false|False|FALSE|f|F)"
_STRING = r'"(?:[^"\\]|\\.)*+"'
_VALUE = f"(?:{_INT}|{_FLOAT}|{_BOOL}|{_STRING})"
_FIELD = f"{_NAME}={_VALUE}"

LINE_PATTERN = (
    rf"^({_MEAS_CHAR}++)((?:,{_NAME}={_NAME})*) ({_FIELD}(?:,{_FIELD})*)(?: ([+-]?[0-9]+))?[ \t]*\z"
)
TAG_PATTERN = rf",({_NAME})=({_NAME})"
FIELD_PATTERN = rf"({_NAME})=({_VALUE})"
SKIP_PATTERN = r"^\s*(?:#|\z)"

PRECISION_DIVISORS = {"ms": None, "s": None, "us": 1_000, "ns": 1_000_000}


def _unescape(s: Column) -> Column:
    return F.regexp_replace(s, r"\\([,= \\])", "$1")


def is_skipped_line(line: Column) -> Column:
    """Blank, white-space-only and comment lines."""
    return line.rlike(SKIP_PATTERN)


def _numeric_value(v: Column) -> Column:
    """Field value text to DOUBLE; NULL for booleans and strings."""
    is_int = v.rlike(f"^{_INT}\\z")
    is_float = v.rlike(f"^{_FLOAT}\\z")
    return F.when(is_int, F.regexp_replace(v, r"[iu]\z", "").try_cast("double")).when(
        is_float, v.try_cast("double")
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used.

    A column that is added to a frame doesn't promise that: a later filter is
    moved below it and then holds a copy of it for every use.
    """
    return F.transform(F.array(value), use)[0]


def _last_wins_map(entries: Column) -> Column:
    """Map from key-value structs where a repeated key keeps its last value."""
    distinct = F.size(F.array_distinct(entries["k"])) == F.size(entries)
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["k"] == e["k"]))
    return F.map_from_entries(F.when((F.size(entries) < 2) | distinct, entries).otherwise(last))


def to_epoch_ms(ts: Column, precision: str) -> Column:
    """File timestamps at ``precision`` (s, ms, us or ns) to epoch ms, rounding down."""
    if precision == "ms":
        return ts
    if precision == "s":
        return F.try_multiply(ts, F.lit(1000))
    div = PRECISION_DIVISORS.get(precision)
    if div is None:
        raise ValueError(f"unknown timestamp precision {precision!r}; expected s, ms, us or ns")
    return F.floor(ts.cast("decimal(20,0)") / F.lit(div)).cast("bigint")


# Separator for the four captured parts. The rare lines that hold it themselves are matched once for each part.
_SEP = "\u0001"


def parsed_line(line: Column, precision: str = "ms") -> Column:
    """A line as a struct of measurement, tags, fields and ts_ms; NULL if it is invalid.

    Numeric fields (floats and i/u integers) become DOUBLE; boolean and string
    fields are left out. The line pattern runs once per line: one
    ``regexp_replace`` joins the four captured parts with a separator and one
    split takes them apart.
    """
    if precision not in PRECISION_DIVISORS:
        raise ValueError(f"unknown timestamp precision {precision!r}; expected s, ms, us or ns")

    def split(text: Column) -> Column:
        joined = F.regexp_replace(text, LINE_PATTERN, f"$1{_SEP}$2{_SEP}$3{_SEP}$4")
        one_by_one = F.when(text.rlike(LINE_PATTERN), F.array(*[F.regexp_extract(text, LINE_PATTERN, i) for i in range(1, 5)]))
        return F.when(text.contains(_SEP), one_by_one).otherwise(F.split(joined, _SEP, -1))

    def pairs(text: Column, pattern: str, value: Callable[[Column], Column]) -> Column:
        keys, values = (F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2))
        return F.zip_with(keys, values, lambda k, v: F.struct(_unescape(k).alias("k"), value(v).alias("v")))

    def point(parts: Column, ts_ms: Column) -> Column:
        return F.struct(
            _unescape(parts[0]).alias("measurement"),
            _bound(pairs(parts[1], TAG_PATTERN, _unescape), _last_wins_map).alias("tags"),
            _bound(F.filter(pairs(parts[2], FIELD_PATTERN, _numeric_value), lambda e: e["v"].isNotNull()), _last_wins_map).alias("fields"),
            ts_ms.alias("ts_ms"),
        )

    def read(parts: Column) -> Column:
        ts_ms = to_epoch_ms(F.when(parts[3] != "", parts[3].try_cast("bigint")), precision).cast("bigint")
        return _bound(ts_ms, lambda ts: F.when((parts[3] == "") | ts.isNotNull(), point(parts, ts)))

    return _bound(_bound(line, split), lambda parts: F.when(F.size(parts) == 4, read(parts)))


def parse_lines(df: DataFrame, line_col: str = "line", precision: str = "ms") -> DataFrame:
    """Add ok, measurement, tags, fields and ts_ms parsed from ``line_col`` (see ``parsed_line``).

    Invalid lines get ok=false and NULL parts.
    """
    parsed = df.withColumn("_point", parsed_line(F.col(line_col), precision))
    return parsed.select(*df.columns, F.col("_point").isNotNull().alias("ok"), "_point.*")


def _escape(s: Column, specials: str) -> Column:
    return F.regexp_replace(s, f"([{specials}])", r"\\$1")


def render_line(measurement: Column, tags: Column, fields: Column, ts_ms: Column) -> Column:
    """Render a point at millisecond precision; NULL when no field is left.

    Tags with empty values and fields that are NULL, NaN or infinite are
    dropped; keys are sorted; field values use Spark's shortest round-trip
    DOUBLE spelling, which always holds a '.' or an exponent.
    """
    tag_entries = F.array_sort(F.filter(F.map_entries(tags), lambda e: (e["value"].isNotNull()) & (e["value"] != "")))
    field_entries = F.array_sort(
        F.filter(
            F.map_entries(fields),
            lambda e: e["value"].isNotNull() & ~F.isnan(e["value"]) & (F.abs(e["value"]) != F.lit(float("inf"))),
        )
    )
    tag_text = F.array_join(
        F.transform(
            tag_entries,
            lambda e: F.concat(F.lit(","), _escape(e["key"], r",= \\"), F.lit("="), _escape(e["value"], r",= \\")),
        ),
        "",
    )
    field_text = F.array_join(
        F.transform(
            field_entries,
            lambda e: F.concat(_escape(e["key"], r",= \\"), F.lit("="), e["value"].cast("string")),
        ),
        ",",
    )
    line = F.concat(
        _escape(measurement, r", \\"), tag_text, F.lit(" "), field_text, F.lit(" "), ts_ms.cast("string")
    )
    return F.when(F.size(field_entries) > 0, line)


def has_field(fields: Column) -> Column:
    """True when a point keeps at least one field (non-NULL and finite), i.e.
    when ``render_line`` gives a line. Cheap enough to filter on before
    rendering."""
    return F.exists(
        F.map_values(fields),
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
    )


def point_key(tags: Column) -> Column:
    """Tags as a key-sorted entry array, usable for grouping and equality."""
    return F.array_sort(F.map_entries(tags))
