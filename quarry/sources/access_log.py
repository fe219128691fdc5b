"""Raw access-log lines: positional fields, and strict parsing into typed records.

Two readings of a line exist on purpose. The positional one (``log_fields``) splits on
runs of spaces and tabs the way shell tools do and never rejects a line, so reports over
it count blank and malformed lines. The strict one (``parse_records``) accepts only the
Common Log Format and quarantines everything else with its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import nth_field

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# ip ident user [dd/Mon/yyyy:HH:mm:ss ±hhmm] "METHOD URL PROTOCOL" status bytes[ rest]
# with single spaces between parts; (?s) lets the optional rest hold any character.
RECORD_PATTERN = (
    r"(?s)^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3} \S+ \S+ "
    r"\[[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] "
    r"\"[^\s\"]+ \S+ [^\s\"]+\" [0-9]{3} (?:[0-9]+|-)(?: .*)?\z"
)

# Four numbers up to 255, with or without leading zeros, for text that has the shape of an address.
_ADDRESS = r"^(?:(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])(?:\.|$)){4}"

RECORD_COLUMNS = ("ip", "ts", "method", "url", "protocol", "status", "bytes")


def log_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """ip = field 1, method = field 6 without its first character, url = field 7.

    Fields are maximal runs of characters other than space and tab; a missing field is
    the empty string. Nothing is trimmed, decoded or case-folded.
    """
    return lines.select(
        nth_field(column, 1).alias("ip"),
        F.substring(nth_field(column, 6), 2, 1 << 30).alias("method"),
        nth_field(column, 7).alias("url"),
    )


def _parts(pieces: str) -> dict[str, Column]:
    # A line that matches RECORD_PATTERN splits on single spaces into exactly these
    # parts. Every access is null-safe, because these expressions are also planned for
    # lines that do not match.

    def part(i: int) -> Column:
        return F.try_element_at(F.col(pieces), F.lit(i + 1))

    def number(c: Column) -> Column:
        return c.try_cast("int")

    stamp = part(3)  # [dd/Mon/yyyy:HH:mm:ss
    zone = part(4)   # ±hhmm]
    return {
        "octets_ok": part(0).rlike(_ADDRESS),
        "ip": part(0),
        "day": number(F.substring(stamp, 2, 2)),
        "month": F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(stamp, 5, 3)).cast("int"),
        "year": number(F.substring(stamp, 9, 4)),
        "hour": number(F.substring(stamp, 14, 2)),
        "minute": number(F.substring(stamp, 17, 2)),
        "second": number(F.substring(stamp, 20, 2)),
        "zone_sign": F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
        "zone_hours": number(F.substring(zone, 2, 2)),
        "zone_minutes": number(F.substring(zone, 4, 2)),
        "method": F.substring(part(5), 2, 1 << 30),
        "url": part(6),
        "protocol": F.regexp_replace(part(7), '"$', ""),
        "status": number(part(8)),
        "bytes_text": part(9),
    }


def parse_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line with ``outcome`` ('record' or 'quarantine'), ``reason`` for rejected
    lines, and the typed fields ip, ts, method, url, protocol, status, bytes of valid ones.

    ``ts`` is the written time moved to UTC by its offset, as a zone-less timestamp, so
    the result does not depend on the session time zone. ``bytes`` is null for '-'. A
    line is quarantined when it does not follow the format, when an octet exceeds 255,
    when its date or time does not exist, or when its byte count does not fit 64 bits.
    """
    line = F.col(column)
    # A column of its own, so that a line is split once and not for every field.
    shaped = (lines.withColumn("_shaped", F.coalesce(line.rlike(RECORD_PATTERN), F.lit(False)))
              .withColumn("_pieces", F.split(line, " ", 11)))
    p = _parts("_pieces")
    local = F.try_make_timestamp_ntz(p["year"], p["month"], p["day"], p["hour"], p["minute"], p["second"])
    clock_ok = (p["hour"] <= 23) & (p["minute"] <= 59) & (p["second"] <= 59)
    zone_ok = (p["zone_hours"] <= 23) & (p["zone_minutes"] <= 59)
    offset_minutes = p["zone_sign"] * (p["zone_hours"] * 60 + p["zone_minutes"])
    size = F.when(p["bytes_text"] != "-", p["bytes_text"].try_cast("bigint"))
    reason = (F.when(~F.col("_shaped"), F.lit("format"))
              .when(~p["octets_ok"], F.lit("ip"))
              .when(local.isNull() | ~clock_ok | ~zone_ok, F.lit("time"))
              .when((p["bytes_text"] != "-") & size.isNull(), F.lit("bytes")))
    valid = F.col("_reason").isNull()
    shaped = shaped.withColumn("_reason", reason)

    def when_valid(c: Column) -> Column:
        return F.when(valid, c)

    return shaped.select(
        line.alias("line"),
        F.when(valid, F.lit("record")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.col("_reason").alias("reason"),
        when_valid(p["ip"]).alias("ip"),
        when_valid(F.timestamp_add("MINUTE", -offset_minutes, local)).alias("ts"),
        when_valid(p["method"]).alias("method"),
        when_valid(p["url"]).alias("url"),
        when_valid(p["protocol"]).alias("protocol"),
        when_valid(p["status"]).alias("status"),
        when_valid(size).alias("bytes"),
        when_valid(F.make_date(p["year"], p["month"], p["day"])).alias("local_date"),
    )


def keep_outcome(parsed: DataFrame, outcome: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``columns`` of the ``parse_records`` rows with ``outcome``.

    Rows are kept by a generator (a one-element array for matching rows, none for the
    rest) rather than a filter: the optimizer copies a filter's test below the
    projection that parses the line, which would run the validation twice per line; a
    generator stays where it is.
    """
    wanted = F.when(F.col("outcome") == outcome, F.array(F.struct(*[F.col(c) for c in columns])))
    return parsed.select(F.inline(wanted))


def access_log_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """The typed records of the valid lines; repeated lines give repeated rows."""
    return keep_outcome(parse_records(lines, column), "record", RECORD_COLUMNS)


def quarantined_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The lines that are not valid records, with their text and the reason."""
    return keep_outcome(parse_records(lines, column), "quarantine", ["line", "reason"])
