"""Dashboard panel tables, all computed from the same window of posts."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators import metrics, series
from postpulse.operators.recent import drop_invalid_time, latest_posts

_METRIC_KEY_TYPES = {"topic": "STRING", "sentiment": "STRING", "datetime": "TIMESTAMP"}


class Panel(NamedTuple):
    """A panel definition: its transformation, output schema and optional metric column (`figure`).

    Gap-filled time series set `width` to their bucket width. Their `compute` returns only non-empty buckets.
    """

    compute: Callable[[DataFrame], DataFrame]
    schema: str
    figure: str | None
    width: int | None = None


def _compute_total(window: DataFrame) -> DataFrame:
    return metrics.count_posts(window).filter(F.col("n_posts") > 0)


def _ensure_time_column(window: DataFrame) -> DataFrame:
    """Add a null `timestamp` column if it is missing, so that the time series are empty."""
    return (
        window
        if "timestamp" in window.columns
        else window.withColumn("timestamp", F.lit(None).cast("double"))
    )


PANELS = {
    "total": Panel(_compute_total, "n_posts BIGINT", "n_posts"),
    "kpi": Panel(
        metrics.label_tiles, "sentiment STRING, pct DOUBLE, shown DOUBLE", "pct"
    ),
    "sentiment": Panel(
        metrics.sentiment_share,
        "sentiment STRING, n_posts BIGINT, pct DOUBLE, position INT",
        "n_posts",
    ),
    "topic": Panel(metrics.topic_counts, "topic STRING, n_posts BIGINT", "n_posts"),
    "topic_sentiment": Panel(
        metrics.topic_sentiment_counts,
        "topic STRING, sentiment STRING, n_posts BIGINT",
        "n_posts",
    ),
    "topic_share": Panel(
        metrics.topic_sentiment_share,
        "topic STRING, sentiment STRING, n_posts BIGINT, pct DOUBLE",
        "pct",
    ),
    "matrix": Panel(
        metrics.heatmap_cells,
        "topic STRING, sentiment STRING, n_posts BIGINT",
        "n_posts",
    ),
    "volume": Panel(
        lambda window: series.volume_counts(_ensure_time_column(window)),
        "datetime TIMESTAMP, n_posts BIGINT",
        "n_posts",
        series.VOLUME_WIDTH,
    ),
    "positive_share": Panel(
        lambda window: series.with_positive_share(
            series.positive_counts(_ensure_time_column(window))
        ),
        "datetime TIMESTAMP, n_posts BIGINT, n_positive BIGINT, pos_pct DOUBLE",
        "pos_pct",
        series.SHARE_WIDTH,
    ),
    "feed": Panel(
        latest_posts,
        "position INT, datetime TIMESTAMP, topic STRING, sentiment STRING, text STRING",
        None,
    ),
}


# Panels without gap filling, for stores where outlier timestamps would stretch the two time series over decades.
SPARSE_PANELS = {name: panel._replace(width=None) for name, panel in PANELS.items()}


def build_panels(
    posts: DataFrame, panels: Mapping[str, Panel] = PANELS
) -> dict[str, DataFrame]:
    """Build the dashboard tables, keyed by panel name, from the posts with a valid timestamp.

    If there are no such posts, every table is empty. If the `timestamp` column is missing, all posts
    are included and only the two time series are empty.
    """
    window = drop_invalid_time(posts)
    return {
        name: (
            series.fill_gaps(panel.compute(window), panel.width)
            if panel.width
            else panel.compute(window)
        )
        for name, panel in panels.items()
    }


def combine_panel_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the panel metrics in long format: `panel`, nullable `topic`, `sentiment` and `datetime`, and `value`."""

    def to_long_format(name: str, metric: str) -> DataFrame:
        columns = tables[name].columns
        keys = (
            key if key in columns else f"CAST(NULL AS {dtype}) AS {key}"
            for key, dtype in _METRIC_KEY_TYPES.items()
        )
        return tables[name].selectExpr(
            f"'{name}' AS panel", *keys, f"CAST({metric} AS DOUBLE) AS value"
        )

    return reduce(
        DataFrame.union,
        (
            to_long_format(name, panel.figure)
            for name, panel in PANELS.items()
            if panel.figure
        ),
    )


def combine_panel_metrics_and_feed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union `combine_panel_metrics` with the "feed" panel's rows, which have `position`, `text` and a null `value`."""
    combined = combine_panel_metrics(tables).unionByName(
        tables["feed"].withColumn("panel", F.lit("feed")), allowMissingColumns=True
    )
    return combined.select("panel", *_METRIC_KEY_TYPES, "position", "text", "value")
