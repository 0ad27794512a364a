"""App-usage rollups: app events to events, events to devices.

The label grain counts an app event once per distinct label of its app (once
when the app has no label).  Expanding app events by labels is where memory
runs out on a single machine; here labels are first reduced to per-app
weights (how many labels, how many of them games), so the rollups join one
small row per app instead of materialising the many-to-many expansion.

Shapes of the shuffles:

* ``app_pairs``: rows are dealt by event_id before repeats are removed.  Stored
  tables pack so many rows into one input task that removing repeats there would
  need gigabytes; and what follows per event needs no further shuffle.  The one
  very hot app is spread over events, so no key is hot.
* ``device_apps``: dealt by device_id in the same way, so that labels of a
  device are counted where its apps are.
* joining pairs to app weights on app_id: a shuffle join would sort all rows of
  the hot app in one task, and move every pair away from its event.  So the
  weights of up to two million apps are broadcast, whatever Spark takes their size
  to be; adaptive skew handling splits the hot partition beyond that.
* rolling events up to devices: partial aggregation in every task first, so
  a device with thousands of events arrives pre-summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.operators.joins import sized_broadcast

ROWS_PER_TASK = 500_000  # app events that a task gets when they are dealt anew
USAGE_MEASURES = ["app_rows", "installed_rows", "active_rows", "game_rows"]


def tasks_for(app_events: DataFrame) -> int:
    """Tasks to deal the rows to, so that a task's memory does not grow with the table."""
    return max(app_events.sparkSession.sparkContext.defaultParallelism, app_events.count() // ROWS_PER_TASK)


def app_pairs(app_events: DataFrame) -> DataFrame:
    """Distinct (event_id, app_id) pairs; a pair is installed / active if any copy is."""
    return app_events.repartition(tasks_for(app_events), "event_id").groupBy("event_id", "app_id").agg(
        F.max((F.col("is_installed") == 1).cast("int")).alias("is_installed"),
        F.max((F.col("is_active") == 1).cast("int")).alias("is_active"))


def event_apps(app_events: DataFrame) -> DataFrame:
    """Distinct (event_id, app_id) pairs."""
    return app_events.select("event_id", "app_id").repartition(tasks_for(app_events), "event_id").distinct()


def device_apps(app_events: DataFrame, events: DataFrame) -> DataFrame:
    """Per device and app: ``n``, the events that list the app; ``events`` holds distinct (event_id, device_id)."""
    return event_apps(app_events).join(events, "event_id").select("device_id", "app_id") \
        .repartition(tasks_for(app_events), "device_id").groupBy("device_id", "app_id") \
        .agg(F.count(F.lit(1)).alias("n"))


def with_labels(apps: DataFrame, app_labels: DataFrame) -> DataFrame:
    """``apps`` with a row for each distinct label of its app; apps without a label are left out.

    The labels of an app travel as one row, so that even those of millions of apps can be broadcast.
    """
    lists = distinct_app_labels(app_labels).groupBy("app_id").agg(F.collect_list(F.struct("label_id")).alias("_labels"))
    return apps.join(sized_broadcast(lists), "app_id").select(*apps.columns, F.inline("_labels"))


def distinct_app_labels(app_labels: DataFrame) -> DataFrame:
    """Distinct (app_id, label_id) pairs: exact repeats count once."""
    return app_labels.select("app_id", "label_id").distinct()


def app_label_categories(app_labels: DataFrame, label_categories: DataFrame) -> DataFrame:
    """Each distinct app label with its category text and game flag (null when unknown)."""
    cats = sized_broadcast(label_categories.select("label_id", "category", "game"))
    return distinct_app_labels(app_labels).join(cats, "label_id", "left") \
        .select("app_id", "label_id", "category", "game")


def app_label_weights(app_labels: DataFrame, label_categories: DataFrame | None = None) -> DataFrame:
    """Per app: ``label_rows`` (distinct labels) and ``game_rows`` (game labels among them)."""
    labels = distinct_app_labels(app_labels)
    if label_categories is not None:
        games = sized_broadcast(label_categories.select("label_id", "game"))
        labels = labels.join(games, "label_id", "left")
        game = F.count_if(F.col("game") == 1)
    else:
        game = F.lit(0).cast("bigint")
    return labels.groupBy("app_id").agg(F.count(F.lit(1)).alias("label_rows"), game.alias("game_rows"))


def weighted_pairs(app_events: DataFrame, app_labels: DataFrame,
                   label_categories: DataFrame | None = None) -> DataFrame:
    """App pairs with their label-grain weight (``rows``) and game rows."""
    weights = app_label_weights(app_labels, label_categories)
    return (app_pairs(app_events)
            .join(sized_broadcast(weights), "app_id", "left")
            .select("event_id", "app_id", "is_installed", "is_active",
                    F.coalesce("label_rows", F.lit(1)).alias("rows"),
                    F.coalesce("game_rows", F.lit(0)).alias("game_rows")))


def event_usage(app_events: DataFrame, app_labels: DataFrame,
                label_categories: DataFrame | None = None) -> DataFrame:
    """Per event of app_events: distinct apps and label-grain installed / active / game rows."""
    p = weighted_pairs(app_events, app_labels, label_categories)
    return p.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("apps"),
        F.sum("rows").alias("app_rows"),
        F.sum(F.when(F.col("is_installed") == 1, F.col("rows")).otherwise(0)).alias("installed_rows"),
        F.sum(F.when(F.col("is_active") == 1, F.col("rows")).otherwise(0)).alias("active_rows"),
        F.sum("game_rows").alias("game_rows"))


def event_devices(device_events: DataFrame) -> DataFrame:
    """Distinct (event_id, device_id); re-sent copies of an event collapse."""
    return device_events.select("event_id", "device_id").distinct()


def events_per_device(device_events: DataFrame) -> DataFrame:
    """Distinct events per device that reports any."""
    return event_devices(device_events).groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))


def event_app_rows(device_events: DataFrame, usage: DataFrame, measures=("app_rows",)) -> DataFrame:
    """Each distinct event of device_events with its usage measures (0 when it lists no apps)."""
    ev = event_devices(device_events)
    cols = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return ev.join(usage.select("event_id", *measures), "event_id", "left") \
        .select("event_id", "device_id", *cols)


def device_usage(device_events: DataFrame, usage: DataFrame, measures=tuple(USAGE_MEASURES)) -> DataFrame:
    """Per device of device_events: distinct events and summed usage measures.

    Usage rows of events that device_events does not list count nowhere.
    """
    per_event = event_app_rows(device_events, usage, measures)
    return per_event.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures])
