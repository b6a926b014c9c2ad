"""UTC date and time expressions that are independent of the session time zone."""

_MICROS_PER_SECOND = 1_000_000


def time_bucket_sql(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    bucket_micros = bucket_seconds * _MICROS_PER_SECOND
    return f"(({micros} - pmod({micros}, {bucket_micros})) DIV {bucket_micros})"


def utc_date_sql(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket_sql(timestamp, 86_400)}))"


def utc_hour_sql(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({time_bucket_sql(timestamp, 3_600)} * 3600)"


def seconds_between_sql(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {_MICROS_PER_SECOND}D)"
