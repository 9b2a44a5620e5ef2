"""Exact duplicate removal: a Bloom filter of repeated hashes decides which rows have to shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.skew import join_groups

#: Bits of one stored bitmap, as Spark's bitmap functions cut them.
BITMAP_BITS = 32768
#: Largest filter: 2**30 bits are 128 MB in each executor. Beyond it more rows shuffle, and results stay the same.
MAX_FILTER_BITS = 1 << 30
WHITE_SPACE = " \t\n\x0b\f\r"


def mark_copies(documents: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """For each row of (doc_id, text), the row that stays of all texts equal but for ASCII white space.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without white space), one row per input
    row. The row with the most code points stays, then the smallest doc_id (null last), then one of the repeated rows.
    Null texts count as empty, and all empty texts are one group. Other columns are ignored.

    The first pass counts two filter bits for each hash and keeps those hit more than once. In the second pass a row
    whose bits are not both kept is unique for certain and passes without a shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
        F.length(text).alias("length"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
    ).checkpoint()
    total = rows.count()
    bits = BITMAP_BITS
    while bits < 16 * total and bits < max_filter_bits:
        bits *= 2
    repeated = _repeated_bits(rows, bits)

    probed = rows
    for place in range(2):
        bitmap = F.broadcast(repeated.select(F.col("bucket").alias("_bucket"), F.col("bitmap").alias(f"_bitmap{place}")))
        bit = _filter_bit(place, bits)
        probed = probed.join(bitmap, F.floor(bit / BITMAP_BITS) == F.col("_bucket"), "left").drop("_bucket")
        probed = probed.withColumn(f"_hit{place}", _is_set(F.col(f"_bitmap{place}"), bit % BITMAP_BITS)).drop(f"_bitmap{place}")
    maybe = F.coalesce(F.col("_hit0") & F.col("_hit1"), F.lit(False))

    unique = probed.filter(~maybe).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    suspects = probed.filter(maybe).select(*rows.columns)
    first = F.min(F.struct((-F.col("length")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row_no"))
    groups = suspects.groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
    members = join_groups(suspects, groups, "digest", "group_size", total, F.col("row_no").cast("string").cast("binary")).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    return unique.unionByName(members)


def _filter_bit(place: int, bits: int) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(place)), F.lit(bits))


def _repeated_bits(rows: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the filter bits that more than one row sets; at most bits / 8 bytes in all."""
    hits = rows.select(F.explode(F.array(_filter_bit(0, bits), _filter_bit(1, bits))).alias("bit"))
    repeated = hits.groupBy("bit").count().filter("count > 1")
    bucket = F.floor(F.col("bit") / BITMAP_BITS).alias("bucket")
    return repeated.groupBy(bucket).agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bitmap"))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1
