"""Phrases whose words stand together far more often than chance would have it.

A phrase counts only if it is frequent, and then so are all words and shorter
phrases inside it.  So words are counted first, and only frequent ones get a
number.  Texts are kept as numbers with a vocabulary for each chunk of text; the
vocabularies are joined with the numbered words, not the texts.  Each chunk then
counts its word pairs and triples in a quotient filter, and filters of all chunks
are merged range by range.  The ranges grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import discard, read_documents, written
from demandcast.llm.quotient_filters import MAX_BITS, Filter, counted, merged, packed, permuted, restored, unpacked
from demandcast.llm.text_hashes import text_steps
from demandcast.llm.word_codes import coded_words

MIN_COUNT = 10
TOP = 2000
PART_PERCENT = 50
CHUNK_WORDS = 500_000
RANGE_ENTRIES = 1_000_000

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_ending = np.zeros(256, bool)  # ends a piece of text
_ending[[*b".,;:!?\n\x0b\x0c\r"]] = True
_parting = _ending.copy()
_parting[[*b" \t"]] = True


def _step_codes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Word codes from 1 on, with a 0 between pieces, and the words."""
    codes, words, starts = coded_words(_lower[data], borders, _parting)
    ends = _ending[data]
    piece = np.cumsum(ends)[starts] + np.searchsorted(borders, starts, "right")
    return np.insert(codes + 1, np.flatnonzero(np.diff(piece)) + 1, 0), words


def _chunk(lang: str, steps: list[tuple[np.ndarray, pa.Array]]) -> pa.RecordBatch:
    """The steps as one row with a common vocabulary."""
    own = pa.concat_arrays([words for _, words in steps]).dictionary_encode()
    common, at, parts = own.indices.to_numpy() + 1, 0, []
    for codes, words in steps:
        parts += [np.r_[0, common[at : at + len(words)]][codes], [0]]
        at += len(words)
    codes = np.concatenate(parts).astype("<i4")
    counts = np.bincount(codes, minlength=len(own.dictionary) + 1)[1:]
    return pa.record_batch(
        [pa.array([lang]), pa.array([codes.tobytes()], pa.binary()),
         pa.array([own.dictionary.cast(pa.large_string()).to_pylist()], pa.list_(pa.string())),
         pa.array([counts], pa.list_(pa.int64()))],
        names=["lang", "codes", "words", "counts"],
    )


def text_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` as chunks of about half a million words: ``lang``, ``codes`` and the vocabulary with its ``counts``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        total = 0
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(langs.indices.to_numpy() == code)
                for _, data, borders in text_steps(batch.column(1).take(pa.array(rows))):
                    held.setdefault(lang, []).append(_step_codes(data, borders))
                    total += len(held[lang][-1][0])
                    if total > CHUNK_WORDS:
                        yield from (_chunk(x, steps) for x, steps in held.items())
                        held, total = {}, 0
        yield from (_chunk(x, steps) for x, steps in held.items())

    return docs.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(
        encode, "lang string, codes binary, words array<string>, counts array<long>"
    )


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with an ``id`` from 1 on without gaps."""
    words = written(words.withColumn("id", F.monotonically_increasing_id()), "phrase-words")
    part = F.shiftright("id", 33)
    sizes = sorted(tuple(r) for r in words.groupBy(part).count().collect())  # one row for each written part
    firsts, at = [], 1
    for number, size in sizes:
        firsts.append((number, at))
        at += size
    first = F.broadcast(words.sparkSession.createDataFrame(firsts, "__part long, __first long"))
    dense = words.join(first, part == F.col("__part")).withColumn("id", F.col("id") - F.shiftleft("__part", 33) + F.col("__first"))
    numbered = written(dense.drop("__part", "__first"), "phrase-ids")
    discard(words)
    return numbered


def phrase_counts(chunks: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """``x``, ``y``, ``z`` (word ids; ``x`` is 0 in pairs) and count ``a`` of all phrases with ``min_count``.

    ``chunks`` has ``codes`` and the ids of its vocabulary in ``of`` (code, id).
    """
    bits, total = words.agg(F.max("id"), F.sum("f")).first()
    bits = int(bits or 1).bit_length()
    if bits > MAX_BITS:
        raise ValueError(f"more than 2**{MAX_BITS} frequent words")
    ranges = min(1 << bits, 1 + 2 * int(total or 0) // RANGE_ENTRIES)
    borders = np.array([-(-(i << bits) // ranges) for i in range(ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, of in zip(*batch.columns):
                codes, of = np.frombuffer(codes.as_py(), "<i4"), of.values
                ids = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
                ids[of.field(0).to_numpy()] = of.field(1).to_numpy()
                ids = ids[codes]
                pair = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
                for size in (2, 3):  # apart, as each takes much memory
                    last = pair + 1 if size == 2 else pair[:-1][np.diff(pair) == 1] + 2
                    first = ids[last - 2] if size == 3 else np.zeros(len(last), np.uint64)
                    yield in_ranges(counted(*permuted(first, ids[last - 1], ids[last], bits), bits))

    def in_ranges(found: Filter) -> pa.RecordBatch:
        cuts = [*np.searchsorted(found.quotient, borders), len(found.quotient)]
        rows = [(i, *packed(Filter(*(x[a:b] for x in found)))) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.record_batch(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            names=["range", "n", "steps", "rest", "count"],
        )

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpacked(*row.values()) for row in table.drop(["range"]).to_pylist()]
        found = merged(parts, bits)
        often = found.count >= min_count
        ids = restored(found.quotient[often], found.rest[often], bits)
        return pa.table({k: v.astype(np.int64) for k, v in zip("xyza", (*ids, found.count[often]))})

    filters = chunks.select("codes", "of").mapInArrow(
        count, "range int, n long, steps binary, rest binary, count binary"
    )
    return filters.groupBy("range").applyInArrow(merge, "x long, y long, z long, a long")


def _score(a: str, left: str, right: str) -> Column:
    exact = lambda c: f"cast({c} AS decimal(15,0))"
    return F.expr(f"(1000000 * ({exact(a)} * {exact(a)})) div ({exact(left)} * {exact(right)})")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, part_percent: int = PART_PERCENT
) -> DataFrame:
    """The ``top`` phrases of two and three words in each language.

    Columns: ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its two parts, all words ``n`` of the language, and ``score``,
    which is ``a * a / (l * r)`` in millionths for the weakest cut in two.
    Phrases do not cross punctuation or line ends, and A-Z counts as a-z.  A pair
    goes when a frequent triple around it makes up ``part_percent`` of its count.
    NULL as language counts as ``und``; NULL and empty texts have no words, and
    repeated rows count each time.  An empty table gives an empty table.
    """
    chunks = written(text_chunks(docs).withColumn("chunk", F.monotonically_increasing_id()), "phrase-chunks")
    vocabulary = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "of")).select(
        "chunk", "lang", (F.col("code") + 1).alias("code"), F.col("of.words").alias("word"), F.col("of.counts").alias("f")
    )
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = vocabulary.groupBy("lang", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
    words = _numbered(frequent)
    own = vocabulary.drop("f").join(words.drop("f"), ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.struct("code", "id")).alias("of")
    )
    grams = written(phrase_counts(chunks.select("chunk", "codes").join(own, "chunk"), words, min_count), "phrase-counts")

    pairs, triples = grams.where("x = 0").drop("x"), grams.where("x > 0")
    around = (
        triples.select("a", F.expr("stack(2, x, y, y, z) AS (y, z)"))
        .groupBy("y", "z").agg(F.max("a").alias("longer"))
    )
    word = lambda at: words.select(F.col("id").alias(at), F.col("word").alias(f"word_{at}"), F.col("f").alias(f"f_{at}"))
    last_word = words.select(F.col("id").alias("z"), F.col("word").alias("word_z"), F.col("f").alias("f_z"), "lang")
    two = (
        pairs.join(around, ["y", "z"], "left")
        .where(f"longer IS NULL OR 100 * longer < {part_percent} * a")
        .join(word("y"), "y").join(last_word, "z")
        .select("lang", F.concat_ws(" ", "word_y", "word_z").alias("phrase"), "a",
                F.col("f_y").alias("l"), F.col("f_z").alias("r"), _score("a", "f_y", "f_z").alias("score"))
    )
    three = (
        triples.join(pairs.select(F.col("y").alias("x"), F.col("z").alias("y"), F.col("a").alias("f_xy")), ["x", "y"])
        .join(pairs.select("y", "z", F.col("a").alias("f_yz")), ["y", "z"])
        .join(word("x"), "x").join(word("y"), "y").join(last_word, "z")
        .withColumn("early", _score("a", "f_x", "f_yz")).withColumn("late", _score("a", "f_xy", "f_z"))
        .select("lang", F.concat_ws(" ", "word_x", "word_y", "word_z").alias("phrase"), "a",
                F.when(F.col("early") <= F.col("late"), F.col("f_x")).otherwise(F.col("f_xy")).alias("l"),
                F.when(F.col("early") <= F.col("late"), F.col("f_yz")).otherwise(F.col("f_z")).alias("r"),
                F.least("early", "late").alias("score"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    found = written(
        ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"),
        "phrases",
    )
    discard(chunks, words, grams)
    return found


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_documents(spark, data_dir))
