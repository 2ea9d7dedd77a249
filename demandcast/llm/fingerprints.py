"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Words are dealt to
a fixed number of bins by hash, and each bin keeps one sample, drawn with gamma
variables that depend on the word alone.  Two texts keep the same sample of a
bin with a probability equal to the generalised Jaccard similarity of its
weighted words (sum of smaller weights over sum of larger ones), so the share
of equal samples estimates that similarity.  Every word is drawn once for the
whole signature instead of once per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import let, read_documents, words_of

BIN_BITS = 7
SAMPLE_BITS = 25
RANK_BITS = 30
ROWS_PER_RANGE = 4000
MAX_RANGES = 4096


def _uniform(word: Column, stream: int) -> Column:
    """A number in (0, 1) that only ``word`` and ``stream`` decide."""
    return (F.shiftrightunsigned(F.xxhash64(word, F.lit(stream)), 11) + 0.5) * F.lit(2.0**-53)


def _draw(word: Column, weight: Column) -> Column:
    """One weighted sample as a number: bin, then its rank in the bin, then what was drawn.

    With r and c from Gamma(2, 1) and b uniform, the weight is rounded down to a
    step t = floor(ln(weight) / r + b), and the word with the least
    c / exp(r (t - b + 1)) wins.  The logarithm of that value lies within
    (-64, 64), which the rank stores in fixed steps.
    """
    draws = F.struct(
        (-F.log(_uniform(word, 1) * _uniform(word, 2))).alias("r"),
        F.log(-F.log(_uniform(word, 3) * _uniform(word, 4))).alias("log_c"),
        _uniform(word, 5).alias("b"),
    )

    def packed(d: Column) -> Column:
        def ranked(t: Column) -> Column:
            log_a = d["log_c"] - d["r"] * (t - d["b"] + 1)
            rank = F.greatest(F.lit(0.0), F.least(F.lit(127.999), log_a + 64)) * F.lit(2.0 ** (RANK_BITS - 7))
            drawn = F.xxhash64(word, t.cast("long")).bitwiseAND(2**SAMPLE_BITS - 1)
            own_bin = F.shiftrightunsigned(word, 64 - BIN_BITS)
            return (
                F.shiftleft(own_bin, RANK_BITS + SAMPLE_BITS)
                + F.shiftleft(rank.cast("long"), SAMPLE_BITS)
                + drawn
            )

        return let(F.floor(F.log(weight) / d["r"] + d["b"]), ranked)

    return let(draws, packed)


def signature(text: Column) -> Column:
    """Samples of a text's non-empty bins as numbers (bin, then sample), in order of bins.

    NULL, empty and blank texts have none.
    """

    def weighted(h: Column) -> Column:
        starts = F.filter(
            F.transform(h, lambda x, i: F.when((i > 0) & (x == F.get(h, i - 1)), None).otherwise(i)),
            lambda i: i.isNotNull(),
        )
        return let(
            starts,
            lambda s: F.transform(
                s, lambda p, i: _draw(F.get(h, p), F.coalesce(F.get(s, i + 1), F.size(h)) - p)
            ),
        )

    def least(drawn: Column) -> Column:
        def bin_of(x: Column) -> Column:
            return F.shiftright(x, RANK_BITS + SAMPLE_BITS)

        winners = F.filter(drawn, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(drawn, i - 1))))
        return F.transform(
            winners, lambda x: F.shiftleft(bin_of(x), SAMPLE_BITS) + x.bitwiseAND(2**SAMPLE_BITS - 1)
        )

    hashed = F.sort_array(F.transform(words_of(text), lambda w: F.xxhash64(w)))
    return let(F.sort_array(let(hashed, weighted)), least)


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures; 1 if both are empty."""

    def bins(x: Column) -> Column:
        return F.transform(x, lambda s: F.shiftright(s, SAMPLE_BITS))

    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(sig: Column) -> Column:
    """A signature as a string of eight hexadecimal digits per sample."""
    return F.array_join(F.transform(sig, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def with_following(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row that follows by descending ``key``.

    The last row is followed by the first, so a single row follows itself.  Rows
    are cut into ranges of the key of about equal size.  The first row of each
    range is also sent to the range before it, whose last row needs it.
    """
    spark = rows.sparkSession
    n = rows.count()
    ranges = max(1, min(MAX_RANGES, n // ROWS_PER_RANGE))
    cuts = [i / ranges for i in range(1, ranges)]
    edges = (rows.agg(F.percentile_approx(key, cuts, 20 * ranges)).first()[0] or []) if cuts else []
    own = (
        F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.col(key))) if edges else F.lit(0)
    )
    rows = rows.withColumn("__range", own)
    heads = sorted(tuple(r) for r in rows.groupBy("__range").agg(F.max(key)).collect() if r[1] is not None)
    above = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    kind = dict(rows.dtypes)[key]
    guests = F.broadcast(spark.createDataFrame(above, f"__head {kind}, __above int"))
    sent = (
        rows.join(guests, F.col(key) == F.col("__head"), "left")
        .withColumn("__to", F.when(F.col("__above").isNull(), F.array("__range")).otherwise(F.array("__range", "__above")))
        .select(*(c for c in rows.columns if c != "__range"), F.posexplode("__to").alias("__guest", "__in"))
    )
    order = Window.partitionBy("__in").orderBy("__guest", F.col(key).desc())
    return (
        sent.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
        .where("__guest = 0")
        .drop("__guest", "__in")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edited copy ends in the beginning of the following document instead of
    its own last third, which shows how the likeness falls with an edit.
    """
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = docs.withColumn("signature", signature(F.col("text")))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = with_following(signed, "doc_id", ["text", "signature"]).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "signature",
        "next_signature",
        F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"),
    )
    both = edited.select(
        "doc_id", "n_chars", "signature", "next_signature",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        signature(F.col("edited")).alias("edited_signature"),
    )
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )
