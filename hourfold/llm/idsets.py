"""Keeping the rows of a wide table whose ids are in a given set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import stored

# A bitmap covers 32,768 neighbouring ids in 4 KB.  Up to this many are broadcast (64 MB).
BROADCAST_BITMAPS = 16_384


def rows_with_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``id_col`` is among ``ids`` (``id``); all columns stay as they are.

    Dense ids fit into bitmaps of one bit each, so the wide rows need no
    shuffle.  Ids too many or too scattered for that are joined as they are.
    """
    maps = stored(
        ids.where("id IS NOT NULL").groupBy(F.bitmap_bucket_number("id").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("_bits")),
        "bitmaps",
    )
    if maps.count() > BROADCAST_BITMAPS:
        wanted = ids.select(F.col("id").alias("_id")).distinct()
        return df.join(wanted, df[id_col] == wanted["_id"], "left_semi")
    place = F.bitmap_bit_position(df[id_col])
    byte = F.conv(F.hex(F.substring(maps["_bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return df.join(F.broadcast(maps), (F.bitmap_bucket_number(df[id_col]) == maps["_bucket"]) & is_set, "left_semi")
