"""Data-quality jobs over the eight tables, run before any model is trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.operators import profile as P
from devicelens.operators.joins import sized_broadcast
from devicelens.sources.tables import NATURAL_KEYS, TABLE_NAMES, Tables

LARGE_TABLES = ["phone_brands", "device_events", "app_events", "app_labels"]


def column_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.column_distinct_counts(Tables(spark, root).all())


def approx_column_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_column_distinct_counts(Tables(spark, root).all(LARGE_TABLES))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.table_profile(Tables(spark, root).all())


def key_uniqueness_report(spark: SparkSession, root: str) -> DataFrame:
    return P.key_uniqueness_report(Tables(spark, root).all(), NATURAL_KEYS)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphans along the join graph, and overlaps between the device lists."""
    t = Tables(spark, root)
    train, test, template = t.train_devices(), t.test_devices(), t.submission_template()
    listed = train.select("device_id").unionByName(test.select("device_id"))
    de, pb, ae, al, lc = t.device_events(), t.phone_brands(), t.app_events(), t.app_labels(), t.label_categories()
    checks = [
        P.orphan_check("device_events.device_id", de.select("device_id"), listed, "device_id"),
        P.orphan_check("phone_brands.device_id", pb.select("device_id"), listed, "device_id"),
        P.orphan_check("devices.phone_brands", listed.distinct(), pb, "device_id"),
        P.orphan_check("app_events.event_id", ae.select("event_id"), de, "event_id"),
        P.orphan_check("app_events.app_id", ae.select("app_id"), al, "app_id"),
        P.orphan_check("app_labels.label_id", al.select("label_id"), lc, "label_id"),
    ]
    overlap = train.select("device_id").join(test.select("device_id").distinct(), "device_id", "left_semi")
    checks.append(train.agg(F.count(F.lit(1)).alias("checked_rows")).select(
        F.lit("train_devices.test_devices").alias("relation"), "checked_rows",
        overlap.agg(F.count(F.lit(1))).scalar().alias("orphan_rows")))
    t_only = template.select("device_id").join(test.select("device_id").distinct(), "device_id", "left_anti")
    s_only = test.select("device_id").join(template.select("device_id").distinct(), "device_id", "left_anti")
    checks.append(template.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("submission_template.test_devices").alias("relation"),
        (F.col("n") + test.agg(F.count(F.lit(1))).scalar()).alias("checked_rows"),
        (t_only.agg(F.count(F.lit(1))).scalar() + s_only.agg(F.count(F.lit(1))).scalar()).alias("orphan_rows")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("relation", F.col("checked_rows").cast("bigint"), F.col("orphan_rows").cast("bigint"))


def join_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before and after each left join of the device flattening chain.

    The chain train_devices -> device_events -> phone_brands -> app_events ->
    app_labels -> label_categories is never built.  Each step's output size is
    computed bottom-up from per-key match counts: a left row with k matches
    becomes max(k, 1) rows, so totals are sums of products of those factors,
    aggregated per app, per event and per device before the next join.
    """
    t = Tables(spark, root)
    one = F.lit(1).cast("bigint")
    per_label = sized_broadcast(t.label_categories().groupBy("label_id").agg(F.count(one).alias("kc")))
    per_app = (t.app_labels().join(per_label, "label_id", "left")
               .groupBy("app_id").agg(F.count(one).alias("kl"),
                                      F.sum(F.greatest(F.coalesce("kc", F.lit(0)), one)).alias("s5")))
    per_event = (t.app_events().select("event_id", "app_id").join(per_app, "app_id", "left")
                 .groupBy("event_id").agg(F.count(one).alias("ka"),
                                          F.sum(F.greatest(F.coalesce("kl", F.lit(0)), one)).alias("s4"),
                                          F.sum(F.coalesce("s5", one)).alias("s5")))
    per_device = (t.device_events().select("device_id", "event_id").join(per_event, "event_id", "left")
                  .groupBy("device_id").agg(F.count(one).alias("ke"),
                                            F.sum(F.coalesce("ka", one)).alias("u3"),
                                            F.sum(F.coalesce("s4", one)).alias("u4"),
                                            F.sum(F.coalesce("s5", one)).alias("u5")))
    brands = t.phone_brands().groupBy("device_id").agg(F.count(one).alias("kb"))
    d = (t.train_devices().select("device_id")
         .join(per_device, "device_id", "left").join(brands, "device_id", "left"))
    m = F.greatest(F.coalesce("kb", F.lit(0)), one)
    totals = d.agg(F.count(one).alias("r0"),
                   F.sum(F.coalesce("ke", one)).alias("r1"),
                   F.sum(F.coalesce("ke", one) * m).alias("r2"),
                   F.sum(F.coalesce("u3", one) * m).alias("r3"),
                   F.sum(F.coalesce("u4", one) * m).alias("r4"),
                   F.sum(F.coalesce("u5", one) * m).alias("r5"))
    steps = ["device_events", "phone_brands", "app_events", "app_labels", "label_categories"]
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("joined_table"),
                     F.col(f"r{i}").alias("rows_before"), F.col(f"r{i + 1}").alias("rows_after"))
            for i, name in enumerate(steps)]
    return totals.select(F.explode(F.array(*rows)).alias("s")).select(
        F.col("s.step").cast("int").alias("step"), "s.joined_table",
        F.col("s.rows_before").cast("bigint").alias("rows_before"),
        F.col("s.rows_after").cast("bigint").alias("rows_after"))


__all__ = ["column_distinct_counts", "approx_column_distinct_counts", "table_profile",
           "key_uniqueness_report", "referential_integrity_report", "join_fanout_audit", "TABLE_NAMES"]
