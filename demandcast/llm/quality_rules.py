"""Quality rules whose limits adapt to each language and source.

Two base rules reject texts that are too short or mostly repetition.  All other
limits come from the corpus itself: every language and source gets a quantile
sketch of each measure, and a document fails where it lies far outside the
middle half of its own group.  Sketches merge, so a source with few documents
falls back to the merged sketch of its language, and a rare language to that
of the corpus, without another pass over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.frames import WHITE_SPACE, let, read_documents, words_of, written

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 200
SKETCH_K = 800
SPREADS = 3.0

# Distance beyond the quartiles that is always allowed, so that a group whose
# middle half is a single value does not reject every other value.
MARGINS = {
    "symbol_share": 0.05,
    "duplicate_line_share": 0.4,
    "repeat_share": 0.4,
    "mean_word_length": 1.0,
}


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the same text.

    Most texts repeat no window, which the number of distinct window hashes
    tells.  For the others each window becomes one number: hash bits above, its
    position below.  After sorting, equal windows are neighbours, and the
    positions of repeated ones give the covered words.  At least 40 hash bits
    remain below 16 million words.
    """

    def windows(w: Column) -> Column:
        hashed = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashed, F.lit(1), F.size(w) - 2)

    def positions(keys: Column, room: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).between(0, room - 1), F.lit(False))

        repeated = F.filter(
            keys,
            lambda k, j: same(k, F.get(keys, j + 1)) | same(k, F.when(j > 0, F.get(keys, j - 1))),
        )
        return F.sort_array(F.transform(repeated, lambda k: k.bitwiseAND(room - 1)))

    def total(at: Column) -> Column:
        return F.aggregate(
            at,
            F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
            lambda s, p: F.struct(
                (s["words"] + p + 3 - F.greatest(p, s["end"])).alias("words"),
                (p + 3).alias("end"),
            ),
            lambda s: s["words"],
        )

    def covered(hashed: Column) -> Column:
        room = F.pow(F.lit(2.0), F.length(F.bin(F.size(hashed).cast("long")))).cast("long")
        return let(
            room,
            lambda r: let(
                F.sort_array(F.transform(hashed, lambda h, i: h.bitwiseAND(-r) + i)),
                lambda keys: let(positions(keys, r), total),
            ),
        )

    none = F.lit(0).cast("long")
    return F.when(F.size(words) < 4, none).otherwise(
        let(
            windows(words),
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)),
        )
    )


def measures(text: Column) -> Column:
    """Counts of one text as a struct; NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    counted = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            _repeat_words(w).alias("repeated"),
        ),
    )
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("later")
        ),
    )
    return let(
        F.struct(
            counted.alias("w"),
            of_lines.alias("l"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("symbols"),
        ),
        lambda m: F.struct(
            m["w"]["n"].alias("n_words"),
            m["w"]["chars"].alias("word_chars"),
            m["symbols"].alias("n_symbols"),
            m["l"]["later"].alias("n_dup_lines"),
            m["w"]["repeated"].alias("n_repeat_words"),
            m["l"]["n"].alias("n_lines"),
        ),
    )


def _shares(q: Column) -> dict[str, Column]:
    def over(a: str, b: str) -> Column:
        return q[a] / F.greatest(q[b], F.lit(1))

    return {
        "symbol_share": over("n_symbols", "word_chars"),
        "duplicate_line_share": over("n_dup_lines", "n_lines"),
        "repeat_share": over("n_repeat_words", "n_words"),
        "mean_word_length": over("word_chars", "n_words"),
    }


def _base_failed(q: Column) -> Column:
    return (q["n_words"] < MIN_WORDS) | (
        100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"]
    )


def group_limits(measured: DataFrame, into: str = "quality") -> DataFrame:
    """Accepted range of each measure per language and source.

    One row per (lang, source), NULL being a value of its own, with a struct
    ``limits`` of ``<measure>_low`` and ``<measure>_high``.  Only documents that
    pass the base rules shape the limits.
    """
    shares = _shares(F.col(into))
    names = list(shares)
    sound = measured.where(~_base_failed(F.col(into)))
    sources = sound.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(shares[m], SKETCH_K).alias(m) for m in names),
    )
    sources = written(sources, "quality-sketches")

    def merged(*keys: str, tag: str) -> DataFrame:
        return sources.groupBy(*(F.col(k).alias(f"{tag}_{k}") for k in keys)).agg(
            F.sum("n").alias(f"{tag}_n"),
            *(F.kll_merge_agg_double(m).alias(f"{tag}_{m}") for m in names),
        )

    languages, corpus = merged("lang", tag="by_lang"), merged(tag="all")
    known = (
        measured.select("lang", "source").distinct()
        .join(sources.withColumnsRenamed({"lang": "own_lang", "source": "own_source"}),
              F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
        .join(languages, F.col("lang").eqNullSafe(F.col("by_lang_lang")), "left")
        .join(F.broadcast(corpus), F.lit(True), "left")
    )

    def limits(m: str) -> list[Column]:
        sketch = (
            F.when(F.col("n") >= MIN_GROUP, F.col(m))
            .when(F.col("by_lang_n") >= MIN_GROUP, F.col(f"by_lang_{m}"))
            .otherwise(F.col(f"all_{m}"))
        )
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = SPREADS * (high - low) + MARGINS[m]
        return [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]

    return known.select(
        "lang", "source", F.struct(*(x for m in names for x in limits(m))).alias("limits")
    )


def apply_quality_rules(docs: DataFrame, into: str = "quality") -> DataFrame:
    """``docs`` with a struct column of measures and the verdict ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; every other column passes
    through, except that a column named ``into`` is replaced.  NULL and empty
    texts have no words and fail the base rule.  An empty table gives an empty
    table.  Repeated rows are judged alike.  The measures are written once to
    shared storage, since the limits need all of them before the first verdict.
    """
    measured = written(docs.withColumn(into, measures(F.col("text"))), "quality-measures")
    return judge(measured, into)


def judge(measured: DataFrame, into: str = "quality") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the measures in column ``into``."""
    limits = written(group_limits(measured, into), "quality-limits").select(
        F.col("lang").alias("__limit_lang"), F.col("source").alias("__limit_source"), F.col("limits").alias("__limits")
    )
    joined = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("__limit_lang")) & F.col("source").eqNullSafe(F.col("__limit_source")),
        "left",
    )
    q, lim = F.col(into), F.col("__limits")
    inside = reduce(
        lambda a, b: a & b,
        (
            F.coalesce(share.between(lim[f"{m}_low"], lim[f"{m}_high"]), F.lit(True))
            for m, share in _shares(q).items()
        ),
    )
    failed = _base_failed(q)
    return joined.withColumn(
        into, q.withField("base_failed", failed).withField("kept", ~failed & inside)
    ).select(*measured.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, one row each."""
    docs = read_documents(spark, data_dir)
    measured = written(
        docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("quality")), "quality-measures"
    )
    judged = judge(measured).select("doc_id", "quality.*")
    return judged.select(*[c for c in judged.columns if c != "n_lines"], "n_lines")
