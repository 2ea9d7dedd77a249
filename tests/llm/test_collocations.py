"""Phrases and their scores against plain counting, and filters against what went in."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandcast.llm.collocations import collocations
from demandcast.llm.quotient_filters import counted, merged, packed, permuted, restored, unpacked

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(docs, min_count, top):
    total, times = Counter(), defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                times[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in times.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(8)
    words = ["New", "york", "the", "of", "é", "\U0001f600", "ﬀ", "x-1"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n"]) for _ in range(n))
    docs = [(rng.choice(["en", "de", None]), text(rng.randint(0, 120))) for _ in range(60)]
    docs += [("en", None), ("en", ""), ("und", "the of the of"), ("fr", "?!"), docs[0], ("en", "new york " * 4000)]
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, a int")
    for min_count, top in ((3, 15), (1, 10_000)):
        got = sorted(tuple(r) for r in collocations(table, min_count, top).collect())
        assert got == plain_phrases(docs, min_count, top)
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 17, 21, 22, 32])
def test_filters_are_exact(bits):
    rng = np.random.default_rng(bits)
    parts, expected = [], Counter()
    for _ in range(3):
        ids = rng.integers(0, 1 << bits, (3, 500)).astype(np.uint64)[:, rng.integers(0, 300, 2000)]
        expected.update(zip(*ids.tolist()))
        parts.append(unpacked(*packed(counted(*permuted(*ids, bits), bits))))
    found = merged(parts, bits)
    ids = restored(found.quotient, found.rest, bits)
    assert dict(zip(zip(*(x.tolist() for x in ids)), found.count.tolist(), strict=True)) == expected
    assert (np.diff(found.quotient.astype(float)) >= 0).all()
