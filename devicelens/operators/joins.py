"""Join helpers: size-checked broadcast and feature-block appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast explicitly.  Larger
# ones are joined by shuffle; adaptive execution may still pick a broadcast at
# run time from the measured size, and splits skewed partitions otherwise.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count runs as its own small job, so the bound is measured, not assumed.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def append_feature_block(base: DataFrame, block: DataFrame, key: str | Sequence[str],
                         fill: dict | None = None) -> DataFrame:
    """Left-join one feature block onto ``base`` by key.

    Only the block's new columns are added; a block that would repeat or
    rename an existing column is rejected instead of producing ``_x``/``_y``
    copies.  ``fill`` gives values for rows the block does not cover.
    """
    keys = [key] if isinstance(key, str) else list(key)
    clash = (set(block.columns) - set(keys)) & set(base.columns)
    if clash:
        raise ValueError(f"feature block repeats columns {sorted(clash)}")
    missing = [k for k in keys if k not in block.columns or k not in base.columns]
    if missing:
        raise ValueError(f"join key {missing} missing on one side")
    out = base.join(block, keys, "left")
    if fill:
        out = out.fillna(fill)
    return out


def append_feature_blocks(base: DataFrame, blocks: Sequence[DataFrame], key: str | Sequence[str],
                          fill: dict | None = None) -> DataFrame:
    """Fold :func:`append_feature_block` over several blocks."""
    for block in blocks:
        base = append_feature_block(base, block, key)
    return base.fillna(fill) if fill else base
