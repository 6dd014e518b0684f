"""Identifiers: canonical store app ids and distributed surrogate-id numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releasewatch.functions.dates import strip_ws
from releasewatch.session import staged

# 2**64 written as 18 * 10**18 + 446744073709551616, used to carry the high
# 64 bits of a 128-bit value into base 10**18 limbs without overflow.
TWO64_HIGH = 18
TWO64_LOW = 446744073709551616
LIMB = 10 ** 18


def decimal_digits(app_id: Column) -> Column:
    """Decimal text without leading zeros when the trimmed id is all ASCII digits."""
    t = strip_ws(app_id)
    return F.when(t.rlike(r"^[0-9]+$"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


def hex128_to_decimal(app_id: Column) -> Column:
    """1 to 32 hex digits (either case) read as one unsigned number, as decimal text.

    The value is split into two 64-bit halves; ``conv`` turns each into an
    exact unsigned integer, and the halves are recombined in base 10**18 limbs
    so values up to 2**128 - 1 (39 digits) lose no precision.
    """
    t = F.lower(strip_ws(app_id))
    ok = t.rlike(r"^[0-9a-f]{1,32}$")
    padded = F.lpad(t, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    low_part = (hi * F.lit(TWO64_LOW) + lo).cast("decimal(38,0)")
    rest = (low_part % F.lit(LIMB)).cast("decimal(38,0)")
    carry = ((low_part - rest) / F.lit(LIMB)).cast("decimal(38,0)")
    top = (hi * F.lit(TWO64_HIGH) + carry).cast("decimal(38,0)")
    text = F.when(top > 0, F.concat(top.cast("string"), F.lpad(rest.cast("string"), 18, "0"))) \
        .otherwise(rest.cast("string"))
    return F.when(ok, text)


def canonical_app_id(store_name: Column, app_id: Column) -> Column:
    """Canonical decimal text of a store id: base 16 for Epic, base 10 otherwise."""
    return F.when(store_name == "epic", hex128_to_decimal(app_id)).otherwise(decimal_digits(app_id))


def number_rows(df: DataFrame, order_cols: list, id_col: str,
                start: int | DataFrame = 0, ordered: bool = True,
                group_cols: tuple = ()) -> DataFrame:
    """Add ``id_col`` = start + 1-based position of the row in ``order_cols`` order.

    Done without a single-partition window: rows are range-partitioned on the
    order, numbered within each partition, and each partition's offset is the
    running total of the partition sizes (a table with one row per partition).
    ``start`` is a number or a one-row frame with a column ``start``, e.g. the
    maximum id already in use.  The order columns should identify rows uniquely.
    With ``ordered=False`` the ids are dense and distinct but follow the
    existing partitioning instead of the global order, which saves the
    sampling pass of the range partitioner.  With ``group_cols`` numbering
    restarts in every group (``start`` must then be a number); a large group
    is still spread over many partitions.  The rows are stored once below the
    shared folder, so every use of the result sees the same ids.
    """
    groups = list(group_cols)
    ranged = df.repartitionByRange(*groups, *order_cols) if ordered else df
    # Counts and rows must agree on the partitions, so both read one stored copy.
    ranged = staged(ranged.withColumn("_part", F.spark_partition_id()), "numbered-rows")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order_cols)))
    sizes = local.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    if groups:
        running = Window.partitionBy(*groups).orderBy("_part") \
            .rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("_part", *groups, (F.coalesce(F.sum("_n").over(running), F.lit(0))
                                                  + F.lit(int(start))).alias("_base"))
        joined = local.join(offsets, ["_part", *groups])
    else:
        if isinstance(start, DataFrame):
            first = start.select(F.lit(-1).alias("_part"),
                                 F.coalesce(F.col("start"), F.lit(0)).cast("long").alias("_n"))
        else:
            first = df.sparkSession.range(1).select(F.lit(-1).alias("_part"),
                                                    F.lit(int(start)).cast("long").alias("_n"))
        sizes = sizes.unionByName(first)
        running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_base"))
        # One row per partition: a size bound that does not grow with the data.
        joined = local.join(F.broadcast(offsets), "_part")
    return (joined.withColumn(id_col, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_base"))
