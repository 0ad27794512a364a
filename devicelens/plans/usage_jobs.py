"""Jobs over events and app usage: counts per event, per label and per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicelens.operators import usage as U
from devicelens.operators.devices import listed_devices
from devicelens.operators.joins import append_feature_block, sized_broadcast
from devicelens.sources.tables import Tables


def events_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events of every device that reports any, listed or not."""
    return U.events_per_device(Tables(spark, root).device_events())


def device_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Event count of every train and test device, 0 when it reports none."""
    t = Tables(spark, root)
    devices = listed_devices(t.train_devices(), t.test_devices())
    counts = U.events_per_device(t.device_events()).withColumnRenamed("events", "event_count")
    return append_feature_block(devices, counts, "device_id", fill={"event_count": 0}) \
        .select("device_id", "is_train", F.col("event_count").cast("bigint"))


def apps_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Distinct apps and label-grain app rows of every event listed in app_events."""
    t = Tables(spark, root)
    return U.event_usage(t.app_events(), t.app_labels()).select("event_id", "apps", "app_rows")


def flagged_apps_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Label-grain installed, active and game rows per event, true counts with 0s."""
    t = Tables(spark, root)
    return U.event_usage(t.app_events(), t.app_labels(), t.label_categories()) \
        .select("event_id", "installed_rows", "active_rows", "game_rows")


def event_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event of device_events with its label-grain app rows (0 without apps)."""
    t = Tables(spark, root)
    usage = U.event_usage(t.app_events(), t.app_labels())
    return U.event_app_rows(t.device_events(), usage)


def apps_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Label-grain app rows summed over each device's distinct events."""
    t = Tables(spark, root)
    usage = U.event_usage(t.app_events(), t.app_labels())
    return U.device_usage(t.device_events(), usage, measures=("app_rows",)).select("device_id", "app_rows")


def app_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Two-level rollup to every listed device: events and label-grain usage rows."""
    t = Tables(spark, root)
    usage = U.event_usage(t.app_events(), t.app_labels(), t.label_categories())
    per_device = U.device_usage(t.device_events(), usage)
    devices = listed_devices(t.train_devices(), t.test_devices()).select("device_id")
    cols = ["events", *U.USAGE_MEASURES]
    out = append_feature_block(devices, per_device, "device_id", fill={c: 0 for c in cols})
    return out.select("device_id", *[F.col(c).cast("bigint") for c in cols])


def app_label_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct app label with its category text and game flag."""
    t = Tables(spark, root)
    return U.app_label_categories(t.app_labels(), t.label_categories())


def app_event_labels(spark: SparkSession, root: str) -> DataFrame:
    """App pairs expanded to one row per distinct label of the app (null label when none)."""
    t = Tables(spark, root)
    pairs = U.app_pairs(t.app_events())
    labels = U.distinct_app_labels(t.app_labels())
    return pairs.join(labels, "app_id", "left") \
        .select("event_id", "app_id", "label_id", "is_installed", "is_active")


def event_label_bag(spark: SparkSession, root: str) -> DataFrame:
    """Per event and label: distinct apps of the event carrying the label."""
    t = Tables(spark, root)
    return U.with_labels(U.event_apps(t.app_events()), t.app_labels()).groupBy("event_id", "label_id") \
        .agg(F.count(F.lit(1)).alias("n"))


def apps_per_label(spark: SparkSession, root: str) -> DataFrame:
    """Per label: distinct app-event pairs and distinct apps that carry it.

    Pairs are counted per app first, so only one row per app meets the labels.
    """
    t = Tables(spark, root)
    per_app = t.app_events().select("event_id", "app_id").distinct() \
        .groupBy("app_id").agg(F.count(F.lit(1)).alias("pairs"))
    labels = U.distinct_app_labels(t.app_labels())
    return per_app.join(labels, "app_id", "inner").groupBy("label_id").agg(
        F.sum("pairs").cast("bigint").alias("app_event_rows"),
        F.count(F.lit(1)).alias("apps"))


def device_label_bag(spark: SparkSession, root: str) -> DataFrame:
    """Per listed device and label: distinct app pairs of its events whose app has the label."""
    t = Tables(spark, root)
    devices = listed_devices(t.train_devices(), t.test_devices()).select("device_id")
    events = U.event_devices(t.device_events()).join(devices, "device_id", "left_semi")
    return U.with_labels(U.device_apps(t.app_events(), events), t.app_labels()).groupBy("device_id", "label_id") \
        .agg(F.sum("n").cast("bigint").alias("n"))


def app_event_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every stored app-event row with its event's row count and, on active rows, active count.

    Computed as an aggregate joined back on event_id rather than a window, so
    the heaviest event is pre-counted in every task instead of gathered.
    """
    ae = Tables(spark, root).app_events()
    counts = ae.groupBy("event_id").agg(F.count(F.lit(1)).alias("event_rows"),
                                        F.count_if(F.col("is_active") == 1).alias("_active"))
    return ae.join(counts, "event_id", "inner").select(
        "event_id", "app_id", "is_active", "event_rows",
        F.when(F.col("is_active") == 1, F.col("_active")).alias("active_rows"))


def events_with_device_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event with its device's event total and label-grain app-row total."""
    t = Tables(spark, root)
    de = t.device_events()
    usage = U.event_usage(t.app_events(), t.app_labels())
    totals = U.device_usage(de, usage, measures=("app_rows",)) \
        .select("device_id", F.col("events").alias("device_events"),
                F.col("app_rows").alias("device_app_rows"))
    events = de.select("event_id", "device_id", "event_time").distinct()
    return events.join(totals, "device_id", "left") \
        .select("event_id", "device_id", "event_time", "device_events", "device_app_rows")


def top_events_by_app_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` events listing the most distinct apps, with their device."""
    t = Tables(spark, root)
    apps = t.app_events().select("event_id", "app_id").distinct() \
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("apps"))
    top = apps.orderBy(F.desc("apps"), F.asc("event_id")).limit(n)
    with_device = top.join(U.event_devices(t.device_events()), "event_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("apps"), F.asc("event_id"))).cast("int")
    return with_device.select(rank.alias("rank"), "event_id", "device_id", F.col("apps").cast("bigint"))


def denormalized_devices(spark: SparkSession, root: str) -> DataFrame:
    """Train devices flattened through events, brand rows, app events, labels and categories.

    Every join keeps all right-hand rows (no dedup), so the output is the
    full multiset; keys are dropped.  The hot device and hot app skew two of
    the joins; adaptive skew handling splits those partitions.
    """
    t = Tables(spark, root)
    cats = sized_broadcast(t.label_categories().select("label_id", "category", "game"))
    out = (t.train_devices()
           .join(t.device_events(), "device_id", "left")
           .join(t.phone_brands(), "device_id", "left")
           .join(t.app_events(), "event_id", "left")
           .join(t.app_labels(), "app_id", "left")
           .join(cats, "label_id", "left"))
    return out.select("gender", "age", "grp", "event_time", "longitude", "latitude",
                      "phone_brand", "device_model", "is_installed", "is_active", "category", "game")
