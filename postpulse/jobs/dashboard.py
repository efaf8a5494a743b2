"""Refresh the dashboard tables and publish them atomically."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from postpulse.operators.dashboard import PANELS, Panel
from postpulse.operators.recent import WINDOW_POSTS, drop_invalid_time
from postpulse.operators.series import expand_empty_intervals, with_empty_intervals
from postpulse.sources.slots import VersionSlots, Version
from postpulse.sources.stores import ExportedStore, PostStore
from postpulse.sources.tables import replace_table

# A refresh's directory is reused four refreshes later, so readers must finish before then.
_N_SLOTS = 4


def _slots(output: str) -> VersionSlots:
    return VersionSlots(output, _N_SLOTS, "feed")


@contextmanager
def new_refresh(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a directory for a refresh's tables, including the feed, and commit it if the block succeeds."""
    slots = _slots(output)
    versions = slots.versions(spark)
    version = Version(
        versions[0].number + 1 if versions else 0, "refresh", slots.free_slot(versions)
    )
    yield slots.folder(version.slot)
    slots.mark(spark, version)


def get_latest_refresh_path(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest committed refresh (one table per panel), or None if there is none."""
    versions = _slots(output).versions(spark)
    return _slots(output).folder(versions[0].slot) if versions else None


def refresh_dashboard(
    spark: SparkSession,
    store: PostStore | ExportedStore,
    output: str,
    n: int | None = WINDOW_POSTS,
    layout: Mapping[str, Panel] = PANELS,
) -> dict[str, DataFrame]:
    """Publish and return the panel tables for the latest `n` posts (all posts if None) under `output`."""
    posts = store.read_newest(spark, n)
    if n is not None:
        return publish_window(posts, output, layout)
    with new_refresh(spark, output) as refresh_path:
        return write_panels(posts, refresh_path, layout)


def publish_window(
    window_posts: DataFrame, output: str, layout: Mapping[str, Panel] = PANELS
) -> dict[str, DataFrame]:
    """Publish the panel tables for a window of posts, saved first as the "window" table to keep panels consistent."""
    with new_refresh(window_posts.sparkSession, output) as refresh_path:
        # The window has a fixed row count, so coalesce it to one partition to avoid shuffles in the panels.
        return write_panels(
            replace_table(window_posts, f"{refresh_path}/window").coalesce(1),
            refresh_path,
            layout,
        )


def write_panels(
    posts: DataFrame, refresh_path: str, layout: Mapping[str, Panel] = PANELS
) -> dict[str, DataFrame]:
    """Write each panel to a table of the same name under `refresh_path`. The jobs are small and run concurrently.

    Time series store their empty buckets as intervals, so an outlier timestamp adds only one row.
    """
    spark = posts.sparkSession
    valid_posts = drop_invalid_time(posts)

    @inheritable_thread_target(spark)
    def write_panel(name: str) -> DataFrame:
        panel = layout[name]
        path = f"{refresh_path}/{name}"
        table = panel.compute(valid_posts)
        if panel.width is None:
            return replace_table(table, path)
        return expand_empty_intervals(
            replace_table(with_empty_intervals(table, panel.width), path), panel.width
        )

    with ThreadPoolExecutor(len(layout)) as pool:
        return dict(zip(layout, pool.map(write_panel, layout)))


def read_panels(
    spark: SparkSession,
    output: str,
    layout: Mapping[str, Panel] = PANELS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> dict[str, DataFrame]:
    """Read the panel tables of the latest committed refresh under `output`, all computed from the same window.

    The tables are empty before the first refresh. Time series include every bucket, optionally limited
    to a chart's time range by `start` and `end`.
    """
    refresh_path = get_latest_refresh_path(spark, output)

    def read_panel(name: str, panel: Panel) -> DataFrame:
        schema = (
            f"{panel.schema}, empty_from TIMESTAMP" if panel.width else panel.schema
        )
        table = spark.read.schema(schema).parquet(
            *([f"{refresh_path}/{name}"] if refresh_path else [])
        )
        return (
            expand_empty_intervals(table, panel.width, start, end)
            if panel.width
            else table
        )

    return {name: read_panel(name, panel) for name, panel in layout.items()}
