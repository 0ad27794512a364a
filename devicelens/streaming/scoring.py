"""Class probabilities of devices, kept current while their brand rows and events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devicelens.operators.dedup import keep_first
from devicelens.sources.tables import ORDER_COL
from devicelens.streaming.folders import BATCH, append_results, append_rows, newest_results, read_folder
from devicelens.streaming.jobs import read_stream, start_query


class DeviceScores:
    """Scores of the listed devices by a fitted model, from all rows that have arrived.

    ``model.transform`` gets phone_brand, device_model and event_count and adds
    ``probs``.  The first brand row of a device counts, and each of its events
    once.  A device without rows is scored as one of unknown brand without events.
    """

    BRANDS = "device_id string, phone_brand string, device_model string, batch bigint"
    EVENTS = "event_id bigint, device_id string"
    SCORES = "device_id string, probs array<double>, batch bigint"

    def __init__(self, spark: SparkSession, state_dir: str, devices: DataFrame, model):
        self.spark, self.dir = spark, state_dir
        self.devices, self.model = devices.select("device_id").distinct(), model

    def _stored(self, name: str, schema: str) -> DataFrame:
        return read_folder(self.spark, f"{self.dir}/{name}", schema)

    def apply(self, brands: DataFrame, events: DataFrame, batch: int) -> None:
        """Take in new rows and score the devices they name anew; a replay, under its old number, changes nothing.

        Brand rows carry their delivery order in ``_ord``.
        """
        brands, events = (df.join(self.devices, "device_id", "left_semi") for df in (brands, events))
        first = keep_first(brands, "device_id").select("device_id", "phone_brand", "device_model")
        append_results(first, f"{self.dir}/brands", batch)
        append_rows(events.select("event_id", "device_id").dropna().distinct(), f"{self.dir}/events")
        touched = brands.select("device_id").unionByName(events.select("device_id")).distinct()
        everyone = self._stored("scores", self.SCORES).where(F.col(BATCH) != batch).isEmpty()
        append_results(self._score(self.devices if everyone else touched), f"{self.dir}/scores", batch)

    def _score(self, devices: DataFrame) -> DataFrame:
        brands = keep_first(self._stored("brands", self.BRANDS).join(devices, "device_id", "left_semi"), "device_id",
                            order_col=BATCH)
        counts = self._stored("events", self.EVENTS).join(devices, "device_id", "left_semi").distinct() \
            .groupBy("device_id").agg(F.count(F.lit(1)).alias("event_count"))
        rows = devices.join(brands, "device_id", "left").join(counts, "device_id", "left").fillna(0, subset=["event_count"])
        return self.model.transform(rows).select("device_id", F.col("probs").cast("array<double>").alias("probs"))

    def result(self) -> DataFrame:
        """device_id and probs of every device."""
        return newest_results(self._stored("scores", self.SCORES), ["device_id"])


def device_scoring(spark: SparkSession, brands_dir: str, events_dir: str, scores: DeviceScores, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the scores current while brand rows and events stream in, in any interleaving."""
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    brands = read_stream(spark, brands_dir, "phone_brands").select(
        F.lit("brand").alias("kind"), "device_id", "phone_brand", "device_model", place.alias(ORDER_COL))
    events = read_stream(spark, events_dir, "device_events").select(F.lit("event").alias("kind"), "device_id", "event_id")

    def sink(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        scores.apply(rows.where(F.col("kind") == "brand"), rows.where(F.col("kind") == "event"), batch)
        rows.unpersist()

    return start_query(brands.unionByName(events, allowMissingColumns=True), checkpoint, trigger, mode="append", sink=sink)
