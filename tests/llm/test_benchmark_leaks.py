"""Benchmark windows found in documents, against a plain search for every window."""

import hashlib
import random
import re

from demandcast.llm.benchmark_leaks import documents_with_leaks, mark_leaks

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        windows = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else ()
        for window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


def made_up_tables():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["Ab", "c", "é1", "d", "E"]) for _ in range(n))
    items = [(i, some(rng.randint(3, 8))) for i in range(12)]
    items += [(3, "one more text, same id"), (None, "an item without an id"), (77, None), (78, "..."), (79, "Solo!")]
    docs = [(i, some(rng.randint(0, 40)).replace(" ", rng.choice([" ", ", ", "\n", "  "]))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "?!"), (102, "?!"), (None, "so AN item--without an\tID. and solo")]
    docs += [(103, "x " * 5000 + items[0][1] + " x" * 5000)]
    return docs, items


def check(marked, docs, items, size):
    got = sorted((tuple(r) for r in marked.select("doc_id", "text", "n_words", "hits", "items").collect()), key=repr)
    for (doc_id, text, n_words, hits, found), expected in zip(got, sorted(docs, key=repr), strict=True):
        n, hit, ids = plain_search(text, items, size)
        assert (doc_id, text) == expected and n_words == n and found == ids
        assert {w for run in hits for w in range(run["first"], run["end"])} == hit
        for run in hits:  # the place in the original text holds the same words
            assert plain_words(text[run["start"] : run["stop"]]) == plain_words(text)[run["first"] : run["end"]]


def test_every_occurrence_is_found(spark):
    docs, items = made_up_tables()
    documents = spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check(mark_leaks(documents, benchmark, size=4), docs, items, 4)
    # Small blocks: several automata find the same.
    check(mark_leaks(documents, benchmark, size=4, block_bytes=400), docs, items, 4)


def test_empty_tables(spark):
    docs, items = made_up_tables()
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert mark_leaks(documents.limit(0), benchmark).count() == 0
    assert mark_leaks(documents, benchmark.limit(0)).where("size(hits) > 0 OR size(items) > 0").count() == 0


def test_report_of_whole_tables(spark, small_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = documents_with_leaks(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for row in rows:
        n, hit, ids = plain_search(texts[row["doc_id"]], items, 10)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert tuple(row)[1:] == (n, len(hit), len(ids), digest, bool(hit))
