"""Column expressions for normalizing video metadata."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

# Default for videos with no configured channel.
UNKNOWN_CHANNEL = "Unknown"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def channel_or_unknown(channel: Column | str) -> Column:
    """Return the channel, or ``UNKNOWN_CHANNEL`` if it is null."""
    return coalesce(channel, lit(UNKNOWN_CHANNEL))


def playable_url(url: Column | str) -> Column:
    """Replace an asset URL's trailing ``.bin`` with ``.mp4`` so that video players accept it."""
    return regexp_replace(null_to_empty(url), r"\.bin\z", ".mp4")
