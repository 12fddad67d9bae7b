"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a
table of shards: the key jumps forward through the shard numbers, and where it
lands before the count ends is its shard.  With one more shard, only the keys
whose next jump lands on the new shard move, and they move there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.running import running_total


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a long ``key``.

    From shard b the key jumps to floor((b + 1) / u), u being the key's next
    random number in (0, 1].  Jumps only go forward, so ``shards`` steps are
    enough for every key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        landed = F.floor((state["next"] + 1) / u)
        beyond = F.least(landed, F.lit(shards)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("shard"), beyond.alias("next"))
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), zero.alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["shard"]).cast("int")


def shard_documents(
    documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place each row in a shard and in a slot of it.

    Returns id, size (UTF-8 bytes of the text plus 8), text_crc32, law
    (``key``), shard, slot (0, 1, ... within the shard) and grown_shard (the
    shard if there were one more).

    A null text counts no bytes.  Rows with a null id are spread by their
    text.  Repeated rows share a shard and take slots of their own.  Other
    columns play no part.  An empty table gives an empty result.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size, crc = F.octet_length(data) + 8, F.crc32(data)
    key = F.when(F.col(id_col).isNull(), F.xxhash64(data)).otherwise(F.xxhash64(F.col(id_col)))
    placed = documents.select(
        F.col(id_col).alias("doc_id"),
        size.cast("long").alias("size"),
        crc.alias("text_crc32"),
        key.alias("_key"),
    ).withColumns(
        {
            "law": F.lit("key"),
            "shard": jump_shard(F.col("_key"), shards),
            "grown_shard": jump_shard(F.col("_key"), shards + 1),
        }
    )
    slots = running_total(placed, ["shard"], ["_key", "doc_id", "text_crc32", "size"], None, "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
