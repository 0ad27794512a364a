"""Jobs over devices and their phone brands: dedup, lookups, encodings, class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.functions.text import class_column_name
from devicelens.ml.encoding import BrandModelEncoder, FrequencyEncoder, OneHotBrandModel
from devicelens.ml.folds import class_labels, class_table, stratified_folds
from devicelens.operators import usage as U
from devicelens.operators.devices import first_brand_rows, listed_devices
from devicelens.operators.joins import append_feature_block
from devicelens.sources.tables import Tables


def dedup_brands_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One phone_brands row per device: the first delivered one."""
    return first_brand_rows(Tables(spark, root).phone_brands(ordered=True))


def device_brand_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every train and test device with the brand and model of its first brand row."""
    t = Tables(spark, root)
    devices = listed_devices(t.train_devices(), t.test_devices())
    brands = first_brand_rows(t.phone_brands(ordered=True))
    return append_feature_block(devices, brands, "device_id") \
        .select("device_id", "is_train", "phone_brand", "device_model")


def test_device_profile(spark: SparkSession, root: str) -> DataFrame:
    """Test devices grown one block at a time: brand row, then event count."""
    t = Tables(spark, root)
    base = t.test_devices().select("device_id")
    brands = first_brand_rows(t.phone_brands(ordered=True))
    events = U.events_per_device(t.device_events()).withColumnRenamed("events", "event_count")
    out = append_feature_block(base, brands, "device_id")
    out = append_feature_block(out, events, "device_id", fill={"event_count": 0})
    return out.select("device_id", "phone_brand", "device_model", F.col("event_count").cast("bigint"))


def _train_brands(t: Tables) -> DataFrame:
    """Train devices with the brand and model of their first brand row."""
    return t.train_devices(ordered=True).join(first_brand_rows(t.phone_brands(ordered=True)),
                                              "device_id", "left")


def _all_brands(t: Tables) -> DataFrame:
    devices = listed_devices(t.train_devices(), t.test_devices())
    return devices.join(first_brand_rows(t.phone_brands(ordered=True)), "device_id", "left")


def brand_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The brand and brand+model vocabularies fitted on train devices."""
    enc = BrandModelEncoder().fit(_train_brands(Tables(spark, root)))
    brand = enc.brands.table.select(F.lit("brand").alias("vocabulary"), "value", "code")
    model = enc.models.table.select(F.lit("model").alias("vocabulary"), "value", "code")
    return brand.unionByName(model)


def brand_model_codes(spark: SparkSession, root: str) -> DataFrame:
    """Brand and brand+model codes of every listed device, fitted on train devices."""
    t = Tables(spark, root)
    enc = BrandModelEncoder().fit(_train_brands(t))
    return enc.transform(_all_brands(t)).select("device_id", "brand_code", "model_code")


def brand_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator positions of brand and model levels per listed device."""
    t = Tables(spark, root)
    enc = OneHotBrandModel().fit(_train_brands(t))
    out = enc.active_indices(_all_brands(t))
    return out.select("device_id", F.lit(enc.width).cast("int").alias("width"), "active")


def brand_frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each listed device's brand replaced by its train-device frequency."""
    t = Tables(spark, root)
    enc = FrequencyEncoder("phone_brand", "brand_frequency").fit(_train_brands(t))
    return enc.transform(_all_brands(t)).select("device_id", "brand_frequency")


def brand_group_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Train devices per (first-row phone brand, class); the null brand is its own value."""
    return _train_brands(Tables(spark, root)).groupBy("phone_brand", "grp") \
        .agg(F.count(F.lit(1)).alias("devices"))


def class_prior(spark: SparkSession, root: str) -> DataFrame:
    """Class code, device count and share of every train class."""
    return class_table(Tables(spark, root).train_devices())


def class_prior_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean -ln share(class) over train devices: the loss of predicting the prior."""
    classes = class_table(Tables(spark, root).train_devices())
    return classes.agg(F.sum("devices").alias("devices"),
                       (-F.sum(F.col("devices") * F.ln("share")) / F.sum("devices")).alias("log_loss"))


def stratified_fold_table(spark: SparkSession, root: str) -> DataFrame:
    """Two unshuffled folds of the train devices, balanced within each class."""
    train = Tables(spark, root).train_devices(ordered=True)
    return stratified_folds(train).select("device_id", "grp", "fold")


def _clip(p):
    return F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))


def brand_frequency_cv_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Two-fold log loss of add-one brand class frequencies counted on the other fold."""
    t = Tables(spark, root)
    devices = stratified_folds(_train_brands(t)).select("device_id", "grp", "fold", "phone_brand")
    k = F.lit(len(class_labels(t.train_devices())))
    counts = devices.groupBy("fold", "phone_brand", "grp").agg(F.count(F.lit(1)).alias("n_bc"))
    totals = devices.groupBy("fold", "phone_brand").agg(F.count(F.lit(1)).alias("n_b"))
    other = (1 - F.col("fold")).alias("fold")
    scored = (devices
              .join(counts.select(other, "phone_brand", "grp", "n_bc"), ["fold", "phone_brand", "grp"], "left")
              .join(totals.select(other, "phone_brand", "n_b"), ["fold", "phone_brand"], "left"))
    p = (F.coalesce("n_bc", F.lit(0)) + 1) / (F.coalesce("n_b", F.lit(0)) + k)
    return scored.groupBy("fold").agg(F.count(F.lit(1)).alias("devices"),
                                      F.avg(-F.ln(_clip(p))).alias("log_loss"))


def device_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per listed device: brand / model codes, events and app rows.

    Codes come from vocabularies over the first brand rows of all devices;
    event_count and app_rows stay null for devices without events.
    """
    t = Tables(spark, root)
    first = first_brand_rows(t.phone_brands(ordered=True))
    enc = BrandModelEncoder(combine=False).fit(first)
    devices = listed_devices(t.train_devices(), t.test_devices(), with_grp=True)
    coded = enc.transform(devices.join(first, "device_id", "left"))
    usage = U.event_usage(t.app_events(), t.app_labels())
    per_device = U.device_usage(t.device_events(), usage, measures=("app_rows",)) \
        .withColumnRenamed("events", "event_count")
    out = append_feature_block(coded, per_device, "device_id")
    return out.select("device_id", "is_train", "grp", "brand_code", "model_code",
                      F.col("event_count").cast("bigint"), F.col("app_rows").cast("bigint"))


def _template_classes(template: DataFrame, classes: list[str]) -> list[str]:
    """Template class columns, checked by name against the fitted classes."""
    cols = [c for c in template.columns if c != "device_id"]
    unknown = [c for c in classes if class_column_name(c) not in cols]
    if unknown:
        raise ValueError(f"classes {unknown} have no column in the template {cols}")
    return cols


def prior_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train class shares for every template device, matched to the template by name."""
    t = Tables(spark, root)
    template = t.submission_template()
    shares = {class_column_name(r["grp"]): r["share"] for r in class_table(t.train_devices()).collect()}
    cols = _template_classes(template, [])
    missing = set(shares) - set(cols)
    if missing:
        raise ValueError(f"classes {sorted(missing)} have no column in the template")
    return template.select("device_id", *[F.lit(float(shares.get(c, 0.0))).alias(c) for c in cols])


def brand_frequency_scores(spark: SparkSession, root: str) -> DataFrame:
    """Add-one smoothed class frequencies of each template device's brand."""
    t = Tables(spark, root)
    template = t.submission_template()
    train = _train_brands(t)
    cols = [c for c in template.columns if c != "device_id"]
    k = len(cols)
    labels = class_labels(train)
    _template_classes(template, labels)
    by_col = {class_column_name(g): g for g in labels}
    counts = train.where(F.col("phone_brand").isNotNull()).groupBy("phone_brand") \
        .pivot("grp", labels).agg(F.count(F.lit(1)))
    counts = counts.withColumn("_n_b", sum(F.coalesce(F.col(f"`{g}`"), F.lit(0)) for g in labels))
    brands = first_brand_rows(t.phone_brands(ordered=True))
    scored = template.select("device_id").join(brands, "device_id", "left").join(counts, "phone_brand", "left")
    out = []
    for c in cols:
        n_bc = F.coalesce(F.col(f"`{by_col[c]}`"), F.lit(0)) if c in by_col else F.lit(0)
        out.append(((n_bc + 1) / (F.coalesce(F.col("_n_b"), F.lit(0)) + k)).cast("double").alias(c))
    return scored.select("device_id", *out)
