"""Receipts as baskets of products, and the pairs of products inside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Products of a basket that are paired within one row.
BLOCK = 256


def baskets(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """``receipt_id`` and its distinct ``products``, sorted; receipts without a product are left out.

    Lines and receipts may be delivered repeatedly.
    """
    sold = lines.where(F.col("product_id").isNotNull()).select("transaction_id", "product_id")
    paid = receipts.where(F.col("receipt_id").isNotNull()).select("transaction_id", "receipt_id")
    return sold.join(paid, "transaction_id").groupBy("receipt_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )


def _pairs(left: Column, right: Column) -> Column:
    """All (a, b) with ``a`` from ``left``, ``b`` from ``right`` and a < b."""
    of = lambda a: F.transform(
        F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
    )
    return F.flatten(F.transform(left, of))


def product_pairs(found: DataFrame) -> DataFrame:
    """``product_a`` < ``product_b`` of every basket that holds both.

    Pairs are made inside each basket, without joining lines to lines.  The
    products of a large basket are cut into blocks, and its pairs of blocks are
    dealt to all tasks.
    """
    columns = ["product_a", "product_b"]
    small = found.where(F.size("products") <= BLOCK).select(F.inline(_pairs(F.col("products"), F.col("products"))))
    blocks = F.transform(
        F.sequence(F.lit(1), F.size("products"), F.lit(BLOCK)), lambda at: F.slice("products", at, BLOCK)
    )
    large = (
        found.where(F.size("products") > BLOCK)
        .select("products", F.posexplode(blocks).alias("i", "left"))
        .select("left", F.explode(F.slice(blocks, F.col("i") + 1, F.size("products"))).alias("right"))
        .repartition(F.xxhash64("left", "right"))
        .select(F.inline(_pairs(F.col("left"), F.col("right"))))
    )
    return small.toDF(*columns).unionByName(large.toDF(*columns))


def pair_lift(found: DataFrame) -> DataFrame:
    """How many baskets hold each pair and each of its products, and the lift over chance."""
    total = found.count()
    single = found.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"receipts_{side}"))
    pairs = product_pairs(found).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    number = lambda c: F.col(c).cast("double")
    lift = number("receipts") * F.lit(float(total)) / (number("receipts_a") * number("receipts_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift")
    )
