"""Seeded, exact-size random splits that do not depend on partitioning.

Every row gets a 64-bit hash of the seed and its key columns; the test part is
the ``ceil(fraction * n)`` rows with the smallest hashes.  The largest of them is
found by radix selection: a histogram of the leading bits tells which bucket it
lies in, and only the rows of that bucket are looked at more closely.  One
comparison then labels every row, without a sort, a shuffle or a join.

Copies share their hash.  Where the cut falls among copies, a second hash, of the
row's place in the input, tells which of them to take, so their number is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.series import test_count_of

# Bits told apart in each round.  Every task sends one count per bucket, so more bits mean more shuffled rows.
ROUND_BITS = 12
# Rows whose hashes the driver may compare one by one.
FEW_ROWS = 1 << 16
HASH, PLACE = "_split_hash", "_split_place"


def seeded_hash(seed: int, cols: Sequence[str]) -> Column:
    """64-bit hash of the seed and the key columns; a pseudo-random, rerun-stable order."""
    return F.xxhash64(F.lit(f"split-seed:{seed}"), *[F.col(c) for c in cols])


def last_of_smallest(rows: DataFrame, wanted: Callable[[int], int]) -> tuple[int, int | None] | None:
    """Hash of the last of the smallest rows, and its place if only some copies of it belong to them.

    ``wanted`` gives their number from the number of all rows; None when it is 0.
    All rows are read twice, however many there are and wherever the cut falls:
    when the bucket of the cut takes further rounds, its hashes are kept.
    """
    missing, kept = None, None
    shifts = [max(s, 0) for s in range(64 - ROUND_BITS, -ROUND_BITS, -ROUND_BITS)]
    for key, shift in [(k, s) for k in (HASH, PLACE) for s in shifts]:
        leading = F.shiftright(key, shift)
        counts = sorted(tuple(r) for r in rows.groupBy(leading.alias("_bucket")).count().collect())
        if missing is None:
            missing = wanted(sum(n for _, n in counts))
            if not missing:
                return None
        for bucket, n in counts:
            if missing <= n:
                break
            missing -= n
        rows = rows.where(leading == bucket)
        if n <= FEW_ROWS:
            break
        if kept is None:
            kept = rows = rows.persist(StorageLevel.DISK_ONLY)
    smallest = sorted(tuple(r) for r in rows.collect())
    if kept is not None:
        kept.unpersist()
    h, place = smallest[missing - 1]
    some = key == PLACE or (h, place) != max(r for r in smallest if r[0] == h)
    return h, place if some else None


def seeded_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int = 42,
    test_fraction: float = 0.2,
) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_fraction * n)`` rows are 'test', the rest 'train'.

    The choice depends only on the seed and the key values, not on row
    order or partitioning.  Rows with equal keys are interchangeable; the
    number of them that goes to test is exact.
    """
    hashed = df.withColumn(HASH, seeded_hash(seed, list(key_cols)))
    placed = hashed.withColumn(PLACE, F.xxhash64(F.monotonically_increasing_id()))
    cut = last_of_smallest(placed.select(HASH, PLACE), lambda n: test_count_of(n, test_fraction))
    if cut is None:
        return df.withColumn("split", F.lit("train"))
    h, place = cut
    test = F.col(HASH) <= h
    if place is not None:
        hashed, test = placed, (F.col(HASH) < h) | ((F.col(HASH) == h) & (F.col(PLACE) <= place))
    return hashed.withColumn("split", F.when(test, "test").otherwise("train")).select(*df.columns, "split")
