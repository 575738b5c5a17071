"""Engagement definitions: plays, watch time and session timeout."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, rint, when

# A load counts as a play when more than this fraction of the video was watched.
PLAY_THRESHOLD = 0.01

# Maximum inactivity gap within a session, inclusive.
SESSION_GAP = timedelta(minutes=30)


def is_play(progress_col: str = "watched_percent") -> Column:
    """Return whether a row is a play. Null progress yields null, which filters treat as false."""
    return col(progress_col) > PLAY_THRESHOLD


def any_play() -> Column:
    """Return an aggregate that is true if the group contains a play. Never null."""
    return coalesce(bool_or(is_play()), lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    first, *rest = columns
    condition = col(first).isNotNull()
    for name in rest:
        condition &= col(name).isNotNull()
    return condition


def is_viewer_play() -> Column:
    """Return whether a row is a play with a non-null ``visitor_id``."""
    return is_play() & all_not_null("visitor_id")


def cap_progress(progress: Column) -> Column:
    """Cap progress at 1.0, preserving nulls."""
    return when(progress > 1, 1.0).otherwise(progress)


def watched_millis(progress: Column, duration: Column) -> Column:
    """Return a play's watch time in milliseconds, rounded half up.

    The result is an integer-valued double. These values sum exactly, so totals do not depend on
    task completion order.
    """
    return rint(F.round(progress * duration, 3) * 1000)
