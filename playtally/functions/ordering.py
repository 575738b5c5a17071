"""Total orderings of events for deterministic row selection."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    struct,
    unix_micros,
)


def highest_progress_first() -> list[Column]:
    """Return the deduplication sort order: highest progress first, then tiebreaker columns."""
    tiebreakers = [
        asc_nulls_last(name) for name in ("event_key", "ip_address", "country")
    ]
    return [desc_nulls_last("watched_percent"), *tiebreakers]


def recency_key(timestamp_col: str, *tiebreakers: str) -> Column:
    """Build a struct sort key that is smallest for the latest row.

    Null timestamps rank as oldest. Ties are resolved by ``tiebreakers``, ascending with nulls last.
    The struct keeps those columns by name, so their values can be read from its minimum.
    """
    fields = [
        isnull(timestamp_col).alias("undated"),
        (-unix_micros(timestamp_col)).alias("age"),
    ]
    for name in tiebreakers:
        fields += [isnull(name).alias(f"no_{name}"), col(name)]
    return struct(*fields)
