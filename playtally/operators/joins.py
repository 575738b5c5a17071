"""Join helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    There is no broadcast hint, because every table here grows with traffic or with the number
    of videos. Spark broadcasts a side whose measured size is under its threshold and shuffles
    otherwise, in which case adaptive query execution (AQE) splits skewed partitions.

    Skew handling needs both sides to come directly from a shuffle. Null-safe keys ensure this: a
    side that was just aggregated by the plain keys is still shuffled for the join, and a downstream
    aggregation does not inherit a partitioning that puts a hot key in one task. A second lookup on
    the same keys would inherit it, so combine the two tables first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_media(
    rows: DataFrame, media: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join ``columns`` from ``media`` on ``media_id``; an inner join drops unmatched rows."""
    return lookup(rows, media.select("media_id", *columns), ["media_id"], how)
