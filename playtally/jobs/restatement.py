"""Restate stored watch times when video durations change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.functions.engagement import is_viewer_play
from playtally.jobs.media import refresh_media
from playtally.operators.joins import lookup
from playtally.operators.reuse import materialize
from playtally.plans.marts import visitor_daily
from playtally.schemas import DATE, DOUBLE, LONG, STRING, build_struct
from playtally.sources import files
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import create_empty_df, save

_KEY_FIELDS = {"event_date": DATE, "media_id": STRING, "visitor_id": STRING}
_VISITOR_DAY_SCHEMA = build_struct(
    **_KEY_FIELDS,
    unique_plays=LONG,
    unique_loads=LONG,
    play_rate=DOUBLE,
    watch_time=DOUBLE,
)
_CORRECTION_SCHEMA = build_struct(
    **_KEY_FIELDS, watch_time_before=DOUBLE, watch_time_after=DOUBLE
)


class VisitorEngagement:
    """A materialized daily visitor mart that tracks the video durations used to compute it.

    Each build or restatement is a numbered step. A step saves its durations first and writes its
    completion marker last, so an interrupted step resumes with the same durations before the next
    one starts.
    """

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._table = lake.keyed_by_day(
            "visitor_daily", _VISITOR_DAY_SCHEMA, *_KEY_FIELDS
        )
        self._steps = lake.derived_path("visitor_daily_steps")

    def read(self) -> DataFrame:
        """Read the mart."""
        return self._table.read()

    def corrections(self) -> DataFrame:
        """Read the corrections from all completed restatements."""
        folders = [
            f"{self._steps}/{step}/corrections" for step in self._marked("restated")
        ]
        if not folders:
            return create_empty_df(self._spark, _CORRECTION_SCHEMA)
        return self._spark.read.schema(_CORRECTION_SCHEMA).parquet(*folders)

    def build(self, events: DataFrame, media: DataFrame) -> None:
        """Rebuild the mart for all dates."""
        step = max([0, *self._marked("begun"), *self._marked("built")]) + 1
        self._table.replace(visitor_daily(events, self._fix_durations(step, media)))
        files.touch(self._spark, f"{self._steps}/built/{step}")

    def restate(self, events: DataFrame, media: DataFrame) -> None:
        """Recompute watch times for videos whose duration in ``media`` has changed."""
        last_step = max(
            [*self._marked("built"), *self._marked("restated")], default=None
        )
        if last_step is None:
            raise FileNotFoundError(f"The table at {self._table.path} was never built.")
        if last_step + 1 in self._marked("begun"):
            last_step += 1
            self._finish(last_step, events)
        if not _find_changed_videos(self._durations(last_step), media).isEmpty():
            self._fix_durations(last_step + 1, media)
            files.touch(self._spark, f"{self._steps}/begun/{last_step + 1}")
            self._finish(last_step + 1, events)

    def _finish(self, step: int, events: DataFrame) -> None:
        corrections = compute_watch_time_corrections(
            events, self._durations(step - 1), self._durations(step)
        )
        self._table.merge(
            save(corrections, f"{self._steps}/{step}/corrections"), _apply_corrections
        )
        files.touch(self._spark, f"{self._steps}/restated/{step}")

    def _fix_durations(self, step: int, media: DataFrame) -> DataFrame:
        return save(
            media.select("media_id", "duration"), f"{self._steps}/{step}/durations"
        )

    def _durations(self, step: int) -> DataFrame:
        schema = build_struct(media_id=STRING, duration=DOUBLE)
        return self._spark.read.schema(schema).parquet(
            f"{self._steps}/{step}/durations"
        )

    def _marked(self, state: str) -> list[int]:
        return [
            int(step)
            for step in files.list_child_names(self._spark, f"{self._steps}/{state}")
        ]


def compute_watch_time_corrections(
    events: DataFrame, old_durations: DataFrame, new_durations: DataFrame
) -> DataFrame:
    """Return each viewer's old and new daily watch time for videos whose duration changed."""
    changed_videos = materialize(_find_changed_videos(old_durations, new_durations))
    plays = lookup(
        events.filter(is_viewer_play()), changed_videos, ["media_id"], "left_semi"
    )
    plays = materialize(plays.select(*_KEY_FIELDS, "event_key", "watched_percent"))
    before, after = (
        visitor_daily(plays, durations).select(
            *_KEY_FIELDS, col("watch_time").alias(output_col)
        )
        for durations, output_col in (
            (old_durations, "watch_time_before"),
            (new_durations, "watch_time_after"),
        )
    )
    return before.join(after, list(_KEY_FIELDS))


def _find_changed_videos(
    old_durations: DataFrame, new_durations: DataFrame
) -> DataFrame:
    before = old_durations.select("media_id", col("duration").alias("before"))
    joined = before.join(
        new_durations.select("media_id", "duration"), "media_id", "full"
    )
    return joined.filter(~col("before").eqNullSafe(col("duration"))).select("media_id")


def _apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    matched = lookup(stored, corrections, list(_KEY_FIELDS))
    return matched.withColumn("watch_time", col("watch_time_after"))


def build_visitor_engagement(lake: Lake) -> None:
    """Build and save the daily visitor mart from the full curated table."""
    VisitorEngagement(lake).build(lake.read_events(), lake.read_media())


def restate_watch_time(lake: Lake) -> DataFrame:
    """Restate the stored visitor mart for changed durations; return all corrections to date."""
    engagement = VisitorEngagement(lake)
    engagement.restate(lake.read_events(), lake.read_media())
    return engagement.corrections()


def watch_time_restatement(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Refresh the snapshot's video records and return the resulting watch time corrections."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    engagement = VisitorEngagement(lake)
    engagement.build(snapshot.events, snapshot.media)
    lake.raw_media.upsert(snapshot.media)
    refresh_media(
        lake, snapshot.path("media_documents"), snapshot.path("tracked_media")
    )
    engagement.restate(snapshot.events, lake.raw_media.read())
    return engagement.corrections()
