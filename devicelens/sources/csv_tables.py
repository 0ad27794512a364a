"""Reading headed CSV deliveries without changing a value.

Columns with a declared type get it by name; the type of any other column follows from all of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.sources.tables import ORDER_COL

# Quotes are doubled inside quoted values. Values may hold line breaks, so a file is read by one task.
# A null is a NUL character or an empty field; a quoted empty field is empty text. In a table of one column only the
# NUL character will do, as readers skip blank lines.
FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "\u0000",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Device ids are text though they look like numbers.
DECLARED_CSV_TYPES = {"device_id": "string", "age": "tinyint"}

# Numbers and timestamps have no leading zeros, plus signs or outer spaces that a typed column would lose.
WHOLE = r"^(0|-?[1-9][0-9]*)$"
NUMBER = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|NaN|-?Infinity)$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, with the delivery order (file name, then place in the file) as ``_ord``."""
    df = spark.read.options(**FORMAT, multiLine=True).csv(path)
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.monotonically_increasing_id().alias("row")).alias(ORDER_COL))


def infer_types(text: DataFrame, columns: list[str]) -> dict[str, str]:
    """bigint, double, timestamp or string for each text column, from all its non-null values in one pass.

    A column without values is a string, and so is one with whole numbers too large for a bigint.
    """
    if not columns:
        return {}
    checks = []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        whole = c.rlike(WHOLE) & c.try_cast("bigint").isNotNull()
        kinds = {"bigint": whole, "double": whole | c.rlike(NUMBER),
                 "timestamp": c.rlike(TIMESTAMP) & c.try_cast("timestamp").isNotNull()}
        checks += [F.bool_and(F.when(c.isNotNull(), fits)).alias(f"{kind}{i}") for kind, fits in kinds.items()]
    held = text.agg(*checks).first()
    return {name: next((t for t in ("bigint", "double", "timestamp") if held[f"{t}{i}"]), "string")
            for i, name in enumerate(columns)}


def read_csv_typed(spark: SparkSession, path: str, declared: dict[str, str] = DECLARED_CSV_TYPES) -> DataFrame:
    """A CSV table with declared and inferred types and its delivery order as ``_ord``."""
    text = read_csv_text(spark, path)
    names = [c for c in text.columns if c != ORDER_COL]
    types = infer_types(text, [c for c in names if c not in declared]) | declared
    return text.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in names], ORDER_COL)
