"""Reading the device, event and app tables with their declared types.

Every table is read lazily; Catalyst prunes the columns a job does not use and
pushes its filters into the Parquet scan.  Order-sensitive operators (keep the
first brand row, stratified folds, head) need the delivery order of the rows,
which a DataFrame does not carry, so readers can attach it as an explicit
``_ord`` column captured at the scan, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of the eight tables: device ids stay text, age is a
# tinyint, event / app / label ids are bigints, flags are ints.
DECLARED_TYPES: dict[str, list[tuple[str, str]]] = {
    "train_devices": [("device_id", "string"), ("gender", "string"), ("age", "tinyint"), ("grp", "string")],
    "test_devices": [("device_id", "string")],
    "submission_template": [("device_id", "string")],  # plus one double per class
    "phone_brands": [("device_id", "string"), ("phone_brand", "string"), ("device_model", "string")],
    "device_events": [("event_id", "bigint"), ("device_id", "string"), ("event_time", "timestamp"),
                      ("longitude", "double"), ("latitude", "double")],
    "app_events": [("event_id", "bigint"), ("app_id", "bigint"), ("is_installed", "int"), ("is_active", "int")],
    "app_labels": [("app_id", "bigint"), ("label_id", "bigint")],
    "label_categories": [("label_id", "bigint"), ("category", "string"), ("game", "int")],
}

TABLE_NAMES = list(DECLARED_TYPES)

# Natural key of each table, used by the uniqueness and integrity reports.
NATURAL_KEYS: dict[str, list[str]] = {
    "train_devices": ["device_id"],
    "test_devices": ["device_id"],
    "submission_template": ["device_id"],
    "phone_brands": ["device_id"],
    "device_events": ["event_id"],
    "app_events": ["event_id", "app_id"],
    "app_labels": ["app_id", "label_id"],
    "label_categories": ["label_id"],
}

ORDER_COL = "_ord"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def file_order_column() -> Column:
    """Delivery order of a Parquet row: (file path, row index in the file).

    Files compare by path (name order), rows by their position in the file,
    so ordering by this struct is the order in which the rows were delivered,
    however Spark splits the files into tasks.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def with_file_order(df: DataFrame, name: str = ORDER_COL) -> DataFrame:
    """Attach the delivery-order column to a DataFrame straight off a Parquet scan."""
    return df.select("*", file_order_column().alias(name))


def is_file_order(df: DataFrame, name: str = ORDER_COL) -> bool:
    """Whether a column holds the delivery order taken at a scan."""
    kind = df.schema[name].dataType
    return isinstance(kind, StructType) and kind.names == ["file", "row"]


def write_in_file_order(df: DataFrame, write: Callable[[DataFrame], None], name: str = ORDER_COL) -> None:
    """Give ``write`` the rows in delivery order, without its column ``name``; ``df`` must come unshuffled off a scan.

    A scan yields the rows of a file in order, so only blocks of rows are sorted, by the place of their first row.
    A block travels compressed, column by column: far fewer bytes than its rows would take one by one.
    """
    rows = df.drop(name)

    def pack(batches):
        for batch in batches:
            ends = pc.run_end_encode(batch.column("file")).run_ends.to_pylist() if batch.num_rows else []
            for start, end in zip([0, *ends], ends):
                block = pa.BufferOutputStream()
                values = pa.RecordBatch.from_struct_array(batch.column("values").slice(start, end - start))
                with pa.ipc.new_stream(block, values.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(values)
                yield pa.RecordBatch.from_pydict({"file": batch.column("file")[start:start + 1], "row": batch.column("row")[start:start + 1],
                                                  "block": pa.array([block.getvalue().to_pybytes()], pa.binary())})

    def unpack(batches):
        for batch in batches:
            for block in batch.column("block"):
                yield from pa.ipc.open_stream(block.as_buffer())

    placed = df.select(f"{name}.file", f"{name}.row", F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("values"))
    # Kept while they are sorted, since a sort reads its input twice.
    blocks = placed.mapInArrow(pack, "file string, row bigint, block binary").persist()
    try:
        write(blocks.orderBy("file", "row").select("block").mapInArrow(unpack, rows.schema))
    finally:
        blocks.unpersist()


def cast_declared(df: DataFrame, name: str) -> DataFrame:
    """Cast the declared columns by name; other columns pass through unchanged."""
    declared = dict(DECLARED_TYPES.get(name, []))
    cols = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target and field.dataType.simpleString() != target:
            cols.append(F.col(field.name).cast(target).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read one table with its declared types, optionally with ``_ord``."""
    df = spark.read.parquet(table_path(root, name))
    if ordered:
        df = with_file_order(df)
    return cast_declared(df, name)


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str, ordered: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, ordered=ordered)

    def __getattr__(self, name: str):
        if name in DECLARED_TYPES:
            return lambda ordered=False: self.read(name, ordered=ordered)
        raise AttributeError(name)

    def all(self, names: Iterable[str] = TABLE_NAMES, ordered: bool = False) -> dict[str, DataFrame]:
        return {n: self.read(n, ordered=ordered) for n in names}
