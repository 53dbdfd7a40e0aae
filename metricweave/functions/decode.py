"""Column expressions that read comma-separated metric payloads.

The wire format is ``ts_ms,id,value[,value...]`` in UTF-8, written and read by
Java services, so the rules are those of the Java standard library:

* bytes are decoded as UTF-8 with invalid sequences replaced by U+FFFD;
* the text is split at every comma and trailing empty tokens are dropped, so a
  payload needs at least ``2 + n_values`` tokens;
* the timestamp is a signed 64-bit integer: optional sign, ASCII digits, no
  blanks (``Long.parseLong``);
* the id is kept exactly, empty allowed;
* each value is a 32-bit float: blanks trimmed, decimal or exponent notation with
  an optional f/F/d/D suffix, or NaN / Infinity with an optional sign
  (``Float.parseFloat``), rounded once to 32 bits.

Every expression here is a built-in Spark expression, so decoding stays inside
whole-stage codegen and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal integer, ASCII digits only; \z so a trailing newline is refused.
LONG_PATTERN = r"^[+-]?[0-9]+\z"
# Java float literal without hex forms: NaN, Infinity, or digits with optional
# fraction, exponent and type suffix.
FLOAT_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
# Microseconds of a TIMESTAMP are 64-bit; a day is left for rounding down.
MAX_TS_MS = (2**63 - 1) // 1000 - 86_400_000
# Java's String.trim() removes every code point at or below U+0020.
BLANKS = "".join(chr(c) for c in range(0x21))


def utf8_text(binary: Column) -> Column:
    """Bytes to text, replacing malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def java_long(token: Column) -> Column:
    """Parse like ``Long.parseLong``; NULL when the token is not accepted."""
    return F.when(token.rlike(LONG_PATTERN), token.try_cast("bigint"))


def java_float(token: Column) -> Column:
    """Parse like ``Float.parseFloat``; NULL when the token is not accepted."""
    trimmed = F.btrim(token, F.lit(BLANKS))
    return F.when(trimmed.rlike(FLOAT_PATTERN), trimmed.try_cast("float"))


def payload_tokens(payload: Column) -> Column:
    """All comma-separated tokens of a payload, empty ones included."""
    return F.split(utf8_text(payload), ",", -1)


def decode_tokens(tokens: Column, value_columns: tuple[str, ...]) -> Column:
    """Decode an already split payload (see ``payload_tokens``) into a struct.

    The struct holds ``id``, ``ts_ms``, one FLOAT per value column and a
    ``reason`` that is NULL when the payload decodes and otherwise names the
    first rule it broke. A NULL token array stands for a NULL payload.
    """
    n_tokens = F.size(tokens)
    ts_ms = java_long(F.get(tokens, 0))
    values = [java_float(F.get(tokens, 2 + i)) for i in range(len(value_columns))]
    bad_value = F.lit(False)
    for v in values:
        bad_value = bad_value | v.isNull()
    reason = (
        F.when(tokens.isNull(), F.lit("null payload"))
        .when(n_tokens < 2 + len(value_columns), F.lit("too few tokens"))
        .when(ts_ms.isNull(), F.lit("bad timestamp"))
        .when(bad_value, F.lit("bad value"))
    )
    fields = [F.get(tokens, 1).alias("id"), ts_ms.alias("ts_ms")]
    fields += [v.alias(name) for v, name in zip(values, value_columns)]
    fields.append(reason.alias("reason"))
    return F.struct(*fields)


def decode_payload(payload: Column, value_columns: tuple[str, ...]) -> Column:
    """Decode a payload column in one expression (see ``decode_tokens``)."""
    return decode_tokens(payload_tokens(payload), value_columns)


def payload_id_bytes(payload: Column) -> Column:
    """Raw bytes between the first and second comma (or to the end).

    ISO-8859-1 maps each byte to one character and back, so splitting there is
    byte-exact; a comma byte never occurs inside a multi-byte UTF-8 sequence.
    NULL when the payload holds no comma.
    """
    latin = F.decode(payload, "ISO-8859-1")
    parts = F.split(latin, ",", 3)
    return F.when(F.size(parts) >= 2, F.encode(F.get(parts, 1), "ISO-8859-1"))


def is_finite(value: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``width_ms`` (UTC-aligned)."""
    return ms - F.pmod(ms, F.lit(width_ms))


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP, NULL for times that one can't hold."""
    return F.when(ms.between(-MAX_TS_MS, MAX_TS_MS), F.timestamp_millis(ms))


def truncate_ts(ts_ms: Column, width_ms: int) -> Column:
    """UTC-aligned bucket start of an epoch-ms column as a TIMESTAMP.

    Works on epoch numbers, so the session time zone plays no part. NULL for
    times that a TIMESTAMP can't hold, which senders with a broken clock produce.
    """
    return F.when(ts_ms.between(-MAX_TS_MS, MAX_TS_MS), F.timestamp_millis(floor_ms(ts_ms, width_ms)))
