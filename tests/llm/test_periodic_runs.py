"""Periodic runs against a search with every period, on made-up word sequences."""

import random

from demandcast.llm.periodic_runs import collapse_runs, run_report


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((*place, period) for place, period in found.items())


def shortened(words):
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rng):
    words = []
    while len(words) < rng.randint(0, 300):
        part = [rng.choice("ab") for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.4:  # a period that is periodic itself
            part = part[:2] * rng.randint(3, 20) + part
        words += (part * 9)[: rng.randint(1, 8) * len(part) + rng.randint(0, len(part))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_and_shortened_texts(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(300)]
    texts += [None, "", " \n", "é ü " * 13, "x " * 30_000, "no repetition here", "a b " * 30]
    docs = spark.createDataFrame([(i % 290, t, "as given") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = sorted((r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        if len(words) == 30_000:
            expected.append((i % 290, "x", [(0, 30_000, 1)]))
        else:
            expected.append((i % 290, shortened(words), plain_runs(words)))
    assert got == sorted(expected)


def test_report_names_the_run_that_repeats_most(spark):
    text = " ".join(["a", "b"] * 13 + ["c"] * 24 + ["d"] + ["e"] * 24)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 26, 24, 1, 24000)
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0
