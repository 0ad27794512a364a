"""Structured Streaming jobs over device events and app events.

Each job reads a folder where new Parquet files land (in delivery order),
keeps its progress and operator state in a checkpoint folder, and appends the
rows that a batch changed to a result folder, whose current table
:func:`devicelens.streaming.folders.read_results` returns.  Jobs run with ``availableNow`` by default: process what has
landed, then stop; running again resumes from the checkpoint.  Pass another
trigger to keep them running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devicelens.operators import usage as U
from devicelens.operators.joins import sized_broadcast
from devicelens.sources.tables import DECLARED_TYPES
from devicelens.streaming.folders import BATCH, append_results, append_rows, newest_results, read_folder


def table_schema(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in DECLARED_TYPES[name])


# State grows with the ids seen, so it lies on the executors' disks, with a bounded part in memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir`` with the table's declared schema."""
    return (spark.readStream.schema(table_schema(name)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_query(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "update", sink=None,
                path: str | None = None) -> StreamingQuery:
    """Start a query into a sink function, or into the Parquet folder ``path``.

    The query takes the session's settings when it starts; those of the state are put back afterwards.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    try:
        for key, value in STATE_CONF.items():
            conf.set(key, value)
        return w.foreachBatch(sink).start() if sink is not None else w.format("parquet").start(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def device_event_counts(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep distinct events per device current.

    Re-sent copies are dropped by streaming deduplication on event_id, with
    no watermark, so a copy arriving any number of batches later still counts
    once; the grouped count emits the devices that changed.
    """
    events = read_stream(spark, landing_dir, "device_events").select("event_id", "device_id")
    counts = events.dropDuplicates(["event_id"]).groupBy("device_id").agg(F.count(F.lit(1)).alias("events"))
    return start_query(counts, checkpoint, trigger, sink=lambda rows, batch: append_results(rows, table_path, batch))


def event_dedup(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append each event once to a clean table, however late or often it is re-sent.

    The file sink commits each batch exactly once with the checkpoint, and the
    dedup state remembers every event id, so a restart never writes an event twice.
    """
    events = read_stream(spark, landing_dir, "device_events")
    return start_query(events.dropDuplicates(["event_id"]), checkpoint, trigger, mode="append", path=table_path)


def event_app_counts(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Per event: distinct apps, and those with any active / installed row.

    The state of an event is one row with the sets of its apps, so repeats (and
    repeats with the other flag) add nothing, however late they arrive.
    """
    apps = lambda flag: F.size(F.collect_set(F.when(flag, F.col("app_id")))).cast("bigint")
    counts = read_stream(spark, landing_dir, "app_events").groupBy("event_id").agg(
        apps(F.lit(True)).alias("apps"), apps(F.col("is_active") == 1).alias("active_apps"),
        apps(F.col("is_installed") == 1).alias("installed_apps"))
    return start_query(counts, checkpoint, trigger, sink=lambda rows, batch: append_results(rows, table_path, batch))


HOURLY_FACTS = "hour timestamp, grp string, event_id bigint, device_id string, batch bigint"


def hourly_audience(spark: SparkSession, landing_dir: str, train_devices: DataFrame, table_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Distinct events and active devices per UTC hour and demographic class, late events included.

    A batch appends its events to those that the checkpoint folder keeps, and counts the hours it names anew. So a
    late event corrects its hour, and a re-sent one or a batch that is run again changes nothing. A table of known
    events costs one pass over them; state that is asked for every single event took longer than all else.
    Devices without a known class count under a null class; rows without event id or time are left out.
    """
    classes = train_devices.groupBy("device_id").agg(F.min("grp").alias("grp"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("hour")
    events = (read_stream(spark, landing_dir, "device_events").where("event_id is not null and event_time is not null")
              .join(classes, "device_id", "left").select(hour, "grp", "event_id", "device_id"))
    facts = f"{checkpoint}/events"

    def sink(rows: DataFrame, batch: int) -> None:
        append_results(rows, facts, batch)
        known = read_folder(spark, facts, HOURLY_FACTS)
        touched = known.where(F.col(BATCH) == batch).select("hour").distinct()
        counts = known.join(F.broadcast(touched), "hour", "left_semi").groupBy("hour", "grp").agg(
            F.count_distinct("event_id").alias("events"), F.count_distinct("device_id").alias("devices"))
        append_results(counts, table_path, batch)

    return start_query(events, checkpoint, trigger, mode="append", sink=sink)


class DeviceUsageState:
    """Incremental device-level app usage from event and app-event increments.

    Four folders below ``state_dir`` hold the state: the devices of events, the
    apps of events, the counts of each event, and the results.  An increment
    appends its facts and counts the apps of the events that it names.  Stored apps
    are read again only for events that had some before.  The devices it touches are
    then summed from the counts of their events.  So the result equals a full rebuild
    whatever the order in which event and app rows arrive, and a replay after a stop
    between two writes mends the rest.
    """

    EVENTS = "event_id bigint, device_id string, batch bigint"
    PAIRS = "event_id bigint, app_id bigint, is_active int, batch bigint"
    COUNTS = "event_id bigint, app_rows bigint, active_rows bigint, batch bigint"
    RESULTS = "device_id string, events bigint, app_rows bigint, active_rows bigint, batch bigint"

    def __init__(self, spark: SparkSession, state_dir: str, app_labels: DataFrame):
        self.spark, self.dir = spark, state_dir
        # Broadcast, so that pairs stay with their events and those of a hot app are not gathered.
        self.weights = sized_broadcast(U.app_label_weights(app_labels).select("app_id", "label_rows"))

    def _stored(self, name: str, schema: str) -> DataFrame:
        return read_folder(self.spark, f"{self.dir}/{name}", schema)

    def apply(self, events: DataFrame, app_events: DataFrame, batch: int) -> None:
        """Take in an increment; the numbers of later increments are higher, a replay keeps its number."""
        number, current = F.lit(batch).cast("bigint").alias(BATCH), F.col(BATCH) == batch
        active = F.coalesce((F.col("is_active") == 1).cast("int"), F.lit(0)).alias("is_active")
        append_rows(events.select("event_id", "device_id", number).dropna(), f"{self.dir}/events")
        append_rows(app_events.select("event_id", "app_id", active, number), f"{self.dir}/pairs")
        pairs = self._stored("pairs", self.PAIRS)
        append_results(self._event_counts(pairs.where(current)), f"{self.dir}/counts", batch)
        late = self._stored("counts", self.COUNTS).groupBy("event_id").agg(
            F.bool_or(current).alias("now"), F.bool_or(~current).alias("before")).where("now and before").select("event_id").persist()
        if not late.isEmpty():
            append_results(self._event_counts(pairs.join(sized_broadcast(late), "event_id", "left_semi")),
                           f"{self.dir}/counts", batch)
        late.unpersist()
        append_results(self._touched_devices(current), f"{self.dir}/devices", batch)

    def _event_counts(self, pairs: DataFrame) -> DataFrame:
        """Label-grain app rows and active rows of each event, every app of an event counted once."""
        return pairs.repartition(U.tasks_for(pairs), "event_id").groupBy("event_id", "app_id") \
            .agg(F.max("is_active").alias("is_active")).join(self.weights, "app_id", "left") \
            .select("event_id", F.coalesce("label_rows", F.lit(1)).alias("rows"), "is_active") \
            .groupBy("event_id").agg(F.sum("rows").alias("app_rows"), F.sum(F.col("rows") * F.col("is_active")).alias("active_rows"))

    def _touched_devices(self, current: Column) -> DataFrame:
        """Usage of the devices with a new event, or with new counts of an old one."""
        touched = F.bool_or(current).alias("touched")
        events = self._stored("events", self.EVENTS).repartition("event_id").groupBy("event_id", "device_id").agg(touched)
        # The apps of an event only become more, so its largest counts are the newest.
        counts = self._stored("counts", self.COUNTS).groupBy("event_id").agg(
            F.max("app_rows").alias("app_rows"), F.max("active_rows").alias("active_rows"), touched.alias("counted"))
        return events.join(counts, "event_id", "left").groupBy("device_id").agg(
            F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("app_rows"), F.lit(0)).alias("app_rows"),
            F.coalesce(F.sum("active_rows"), F.lit(0)).alias("active_rows"),
            F.bool_or(F.col("touched") | F.coalesce("counted", F.lit(False))).alias("touched")).where("touched").drop("touched")

    def result(self) -> DataFrame:
        """device_id, events, app_rows and active_rows of every device that reported an event."""
        return newest_results(self._stored("devices", self.RESULTS), ["device_id"])


def app_usage(spark: SparkSession, events_dir: str, app_events_dir: str, app_labels: DataFrame,
              state_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Device app usage kept current while events and app events stream in, in any interleaving.

    Both streams are unioned into one, so each micro-batch holds whatever
    arrived of either; :class:`DeviceUsageState` joins the early and late
    halves through its stored state.
    """
    ev = read_stream(spark, events_dir, "device_events").select(
        F.lit("event").alias("kind"), "event_id", "device_id",
        F.lit(None).cast("bigint").alias("app_id"), F.lit(None).cast("int").alias("is_active"))
    ae = read_stream(spark, app_events_dir, "app_events").select(
        F.lit("app").alias("kind"), "event_id", F.lit(None).cast("string").alias("device_id"), "app_id", "is_active")
    state = DeviceUsageState(spark, state_dir, app_labels)

    def sink(rows: DataFrame, batch: int) -> None:
        state.apply(rows.where(F.col("kind") == "event"), rows.where(F.col("kind") == "app"), batch)

    return start_query(ev.unionByName(ae), checkpoint, trigger, mode="append", sink=sink)
