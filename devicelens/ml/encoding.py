"""Categorical encoders learnt in ``fit`` and applied unchanged in ``transform``.

Vocabularies are fitted once (on training rows only) and shared by train and
test, so a value gets the same code everywhere; null and unseen values code
-1.  A vocabulary is a small (value, code) table: it is checkpointed to the
shared folder when fitted and joined by broadcast when its measured size
allows, by shuffle otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelens.functions.text import concat_key
from devicelens.operators.joins import BROADCAST_MAX_ROWS
from devicelens.operators.ranking import dense_codes
from devicelens.session import ensure_checkpoint_dir

MISSING = -1


@dataclass
class Vocabulary:
    """Sorted distinct values numbered from 0 (binary string order)."""

    table: DataFrame  # columns: value, code
    size: int

    @classmethod
    def fit(cls, df: DataFrame, col: str) -> "Vocabulary":
        ensure_checkpoint_dir(df.sparkSession)
        table = dense_codes(df.select(F.col(col).alias("value")), "value", "code").checkpoint()
        return cls(table, table.count())

    def lookup(self, col: str, out_col: str) -> DataFrame:
        t = self.table.select(F.col("value").alias(col), F.col("code").alias(out_col))
        return F.broadcast(t) if self.size <= BROADCAST_MAX_ROWS else t

    def encode(self, df: DataFrame, col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the code of ``col``, -1 when null or unseen."""
        cols = df.columns
        out = df.join(self.lookup(col, out_col), col, "left")
        return out.select(*cols, F.coalesce(F.col(out_col), F.lit(MISSING)).cast("int").alias(out_col))

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "Vocabulary":
        table = spark.read.parquet(path)
        return cls(table, table.count())


class BrandModelEncoder:
    """Brand code and brand+model code from a device's phone_brand and device_model.

    The model key is phone_brand followed by device_model with ``sep`` between
    them (empty by default, so 'ab'+'c' and 'a'+'bc' share a key); it is null
    when either part is null.  With ``combine=False`` the model code is that of
    device_model alone.
    """

    def __init__(self, brand_col="phone_brand", model_col="device_model",
                 brand_out="brand_code", model_out="model_code", sep: str = "", combine: bool = True):
        self.brand_col, self.model_col = brand_col, model_col
        self.brand_out, self.model_out = brand_out, model_out
        self.sep, self.combine = sep, combine
        self.brands: Vocabulary | None = None
        self.models: Vocabulary | None = None

    def _model_key(self) -> F.Column:
        if self.combine:
            return concat_key(self.brand_col, self.model_col, self.sep)
        return F.col(self.model_col)

    def fit(self, df: DataFrame) -> "BrandModelEncoder":
        self.brands = Vocabulary.fit(df, self.brand_col)
        self.models = Vocabulary.fit(df.select(self._model_key().alias("_model_key")), "_model_key")
        return self

    def transform(self, df: DataFrame, drop_inputs: bool = False) -> DataFrame:
        out = self.brands.encode(df, self.brand_col, self.brand_out)
        out = self.models.encode(out.withColumn("_model_key", self._model_key()), "_model_key", self.model_out)
        out = out.drop("_model_key")
        return out.drop(self.brand_col, self.model_col) if drop_inputs else out

    def save(self, path: str) -> None:
        self.brands.save(f"{path}/brands")
        self.models.save(f"{path}/models")

    @classmethod
    def load(cls, spark, path: str, **kwargs) -> "BrandModelEncoder":
        enc = cls(**kwargs)
        enc.brands = Vocabulary.load(spark, f"{path}/brands")
        enc.models = Vocabulary.load(spark, f"{path}/models")
        return enc


class OneHotBrandModel:
    """Indicators of phone_brand (B levels) then device_model (M levels), all kept.

    Levels are sorted; null or unseen values set no indicator.  ``transform``
    adds a sparse vector of width B + M; ``active_indices`` gives the list of
    set positions.
    """

    def __init__(self, brand_col="phone_brand", model_col="device_model", out_col="features"):
        self.brand_col, self.model_col, self.out_col = brand_col, model_col, out_col
        self.brands: Vocabulary | None = None
        self.models: Vocabulary | None = None

    def fit(self, df: DataFrame) -> "OneHotBrandModel":
        self.brands = Vocabulary.fit(df, self.brand_col)
        self.models = Vocabulary.fit(df, self.model_col) if self.model_col else None
        return self

    @property
    def width(self) -> int:
        return self.brands.size + (self.models.size if self.models else 0)

    def _codes(self, df: DataFrame) -> DataFrame:
        out = self.brands.encode(df, self.brand_col, "_b")
        if self.models is None:
            return out.withColumn("_m", F.lit(MISSING))
        return self.models.encode(out, self.model_col, "_m")

    def active_indices(self, df: DataFrame, out_col: str = "active") -> DataFrame:
        b = self.brands.size
        out = self._codes(df)
        idx = F.array_compact(F.array(F.when(F.col("_b") >= 0, F.col("_b")),
                                      F.when(F.col("_m") >= 0, F.col("_m") + F.lit(b))))
        return out.withColumn(out_col, idx.cast("array<int>")).drop("_b", "_m")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse indicator vector ``out_col``.

        Missing codes move to an extra last level that ``dropLast`` removes,
        so they set no indicator.
        """
        out = self._codes(df)
        nb = self.brands.size
        nm = self.models.size if self.models else 0
        out = out.withColumn("_b", F.when(F.col("_b") < 0, F.lit(nb)).otherwise(F.col("_b")).alias(
            "_b", metadata={"ml_attr": {"type": "nominal", "num_vals": nb + 1}}))
        out = out.withColumn("_m", F.when(F.col("_m") < 0, F.lit(nm)).otherwise(F.col("_m")).alias(
            "_m", metadata={"ml_attr": {"type": "nominal", "num_vals": nm + 1}}))
        inputs = ["_b", "_m"] if self.models else ["_b"]
        vecs = [f"{c}v" for c in inputs]
        enc = OneHotEncoder(inputCols=inputs, outputCols=vecs, dropLast=True)
        out = enc.fit(out.limit(0)).transform(out)
        out = VectorAssembler(inputCols=vecs, outputCol=self.out_col).transform(out)
        return out.drop("_b", "_m", "_bv", "_mv")


class FrequencyEncoder:
    """Replace a value by how often it occurs among the fitting rows; 0 when unseen or null."""

    def __init__(self, col: str, out_col: str):
        self.col, self.out_col = col, out_col
        self.counts: DataFrame | None = None

    def fit(self, df: DataFrame) -> "FrequencyEncoder":
        ensure_checkpoint_dir(df.sparkSession)
        self.counts = df.where(F.col(self.col).isNotNull()).groupBy(self.col) \
            .agg(F.count(F.lit(1)).alias(self.out_col)).checkpoint()
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        cols = df.columns
        out = df.join(self.counts, self.col, "left")
        return out.select(*cols, F.coalesce(F.col(self.out_col), F.lit(0)).cast("bigint").alias(self.out_col))
