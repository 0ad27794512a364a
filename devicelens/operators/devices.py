"""Device-grain inputs: listed devices and their first brand row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.operators.dedup import keep_first


def listed_devices(train: DataFrame, test: DataFrame, with_grp: bool = False) -> DataFrame:
    """Train and test device ids with an ``is_train`` flag (and ``grp`` for train)."""
    tr = train.select("device_id", F.lit(True).alias("is_train"),
                      *([F.col("grp")] if with_grp else []))
    te = test.select("device_id", F.lit(False).alias("is_train"),
                     *([F.lit(None).cast("string").alias("grp")] if with_grp else []))
    return tr.unionByName(te)


def first_brand_rows(phone_brands: DataFrame) -> DataFrame:
    """The first delivered (phone_brand, device_model) row of every device.

    Later rows, whether they conflict or repeat exactly, are dropped; values
    pass through untrimmed.  ``phone_brands`` must carry ``_ord``.
    """
    return keep_first(phone_brands, "device_id", ["phone_brand", "device_model"])


def device_brands(devices: DataFrame, phone_brands: DataFrame) -> DataFrame:
    """Left-join each device onto its first brand row (nulls when it has none)."""
    return devices.join(first_brand_rows(phone_brands), "device_id", "left")
