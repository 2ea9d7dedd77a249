"""Finds passwords and keys in texts, and blanks them out.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Values next to words like "login" or "passphrase" are mostly harmless
prose, and an assigned credential can go on after a character that its pattern
does not know, so each such value is priced as a whole by how many guesses it would take: a dynamic
program splits it into words, dates, repeats, keyboard walks and random
characters at the least total cost.  Only values that stay costly are reported.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.bpe_stream import tokenizer_text
from demandcast.llm.frames import read_documents

KINDS = ["assign", "access", "hex", "guess"]
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Words that announce a credential, whatever the value looks like.  The value is
# only looked at, since it can be the next such word, as in "login: password: ...".
CONTEXT = re.compile(
    r"""(?:password|passwd|secret|token|api[_-]?key|(?<![A-Za-z])(?:pass(?:phrase|code)?|pwd|login|credentials?|private[_-]?key|auth))"""
    r"""["']?(?:\x20*|\s{0,3})(?:=>|[:=]|\bis\b)(?:\x20*|\s{0,3})["'`]?(?=([^\s"'`<>]{6,}))""",
    re.IGNORECASE | re.ASCII,
)
CONTEXT_HINTS = ("pass", "pwd", "login", "credential", "secret", "token", "api", "private", "auth")

# 99 of 100 random values of eight letters and digits cost more, 9 of 10 words of English prose less.
MIN_GUESS_BITS = 27.0
COMMON_PASSWORDS = ["password", "qwerty", "letmein", "welcome", "admin", "dragon", "monkey", "iloveyou"]
KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]
SHIFTED_DIGITS = str.maketrans("!@#$%^&*()", "1234567890")
YEAR, MONTH, DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12]\d|3[01])"
# With a mark between the parts, which is the same twice, or with two digits for day and month.
DATES = [
    re.compile(f"(?=({order}))")
    for order in (
        YEAR, rf"{YEAR}([-/._]){MONTH}(?:\2{DAY}(?!\d))?", rf"{DAY}([-/._]){MONTH}\2{YEAR}", rf"{MONTH}([-/._]){DAY}\2{YEAR}",
        rf"{YEAR}(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])", rf"(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2]){YEAR}",
        rf"(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01]){YEAR}",
    )
]
DATE_BITS = math.log2(366 * 130)
YEAR_BITS = math.log2(130)
LONGEST_BLOCK = 16
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
LONGEST_WORD = 20
SEGMENT_BITS = 1.0

SPAN = "array<struct<kind:string,start:int,end:int,guess_bits:double>>"


KEY_PLACES = {c: (row, i) for row, keys in enumerate(KEY_ROWS) for i, c in enumerate(keys)}
# To the same key, its neighbours in the row, and those above and below it.
KEY_STEPS = {(0, 0), (0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}


class GuessCost:
    """Least number of guesses for a value, in bits, given words in order of frequency."""

    def __init__(self, words: list[str]):
        self.rank = {w: i + 2 for i, w in reversed(list(enumerate(COMMON_PASSWORDS + words)))}

    @staticmethod
    def _random_bits(c: str) -> float:
        return math.log2(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33)

    def _runs(self, value: str) -> list[tuple[int, int, float]]:
        """(start, end, bits) of dates and keyboard walks."""
        found = {
            (m.start(1), m.end(1), DATE_BITS if len(m[1]) > 4 else YEAR_BITS)
            for date in DATES for m in date.finditer(value)
        }
        keys = [KEY_PLACES.get(c) for c in value.lower().translate(SHIFTED_DIGITS)]
        at = 0
        while at < len(value) - 2:
            end, turns, way = at + 1, 0, None
            while end < len(value) and keys[end - 1] and keys[end]:
                (r, a), (s, b) = keys[end - 1], keys[end]
                step = (s - r, b - a)
                if step not in KEY_STEPS:
                    break
                turns += step != way
                way, end = step, end + 1
            if end - at >= 3:
                # A first key, a length, and a direction at each turn; shifted keys are typed as such.
                shifted = sum(c in "!@#$%^&*()" or c.isupper() for c in value[at:end])
                bits = math.log2(len(KEY_PLACES)) + math.log2(end - at) + turns * math.log2(len(KEY_STEPS))
                found.add((at, end, bits + min(shifted, end - at - shifted)))
            at = max(at + 1, end - 1)
        return sorted(found)

    @staticmethod
    def _repeats(value: str) -> dict[int, list[tuple[int, int]]]:
        """By its end, (first end, times) of each block of characters that follows itself once or more."""
        found: dict[int, list[tuple[int, int]]] = {}
        for size in range(1, min(LONGEST_BLOCK, len(value) // 2) + 1):
            same = 0  # characters up to here that equal the one a block before
            for end in range(size, len(value)):
                same = same + 1 if value[end] == value[end - size] else 0
                if same and same % size == 0:
                    found.setdefault(end + 1, []).append((end + 1 - same, same // size + 1))
        return found

    def bits(self, value: str) -> float:
        plain = value.lower()
        swapped = plain.translate(LOOKALIKES)
        repeats = self._repeats(plain)
        runs: dict[int, list[tuple[int, float]]] = {}
        for start, end, bits in self._runs(value):
            runs.setdefault(end, []).append((start, bits))
        best = [0.0]
        for end in range(1, len(value) + 1):
            cost = best[end - 1] + self._random_bits(value[end - 1])
            for start, bits in runs.get(end, ()):
                cost = min(cost, best[start] + bits + SEGMENT_BITS)
            for first_end, times in repeats.get(end, ()):
                # The first block is paid for; the others only say how often it comes.
                cost = min(cost, best[first_end] + math.log2(times) + SEGMENT_BITS)
            for start in range(max(0, end - LONGEST_WORD), end - 2):
                rank = self.rank.get(plain[start:end]) or 2 * self.rank.get(swapped[start:end], 0)
                if rank:
                    as_typed = value[start:end]
                    case = 0 if as_typed.islower() else 1 if as_typed.istitle() or as_typed.isupper() else end - start
                    cost = min(cost, best[start] + math.log2(rank) + case + SEGMENT_BITS)
            best.append(cost)
        return best[-1]


@lru_cache(maxsize=2)
def cost_from(definition: str) -> GuessCost:
    """Word ranks from a tokenizer file, whose vocabulary is in order of frequency."""
    model = json.loads(definition)["model"]
    end = model["end_of_word_suffix"]
    whole = sorted((i, t.removesuffix(end)) for t, i in model["vocab"].items() if t.endswith(end))
    return GuessCost([w for _, w in whole if len(w) >= 3 and w.isalpha()])


def spans_of(text: str, cost: GuessCost) -> list[tuple[str, int, int, float | None]]:
    """Secrets of a text as (kind, start, end, guess bits) in code points, in order of start."""
    lower = text.lower()
    found: list[tuple[str, int, int, float | None]] = []
    if any(w in lower for w in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span(), None) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    if any(w in lower for w in CONTEXT_HINTS):
        known, at, covered = sorted(x[1:3] for x in found), 0, 0
        for m in CONTEXT.finditer(text):
            start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:)!?|"))
            while at < len(known) and known[at][0] <= start:
                covered, at = max(covered, known[at][1]), at + 1
            if end > covered:
                bits = cost.bits(text[start:end])
                if bits >= MIN_GUESS_BITS:
                    found.append(("guess", start, end, bits))
                    covered = end
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column, spark: SparkSession, definition: str) -> Column:
    """Array of the secrets in ``text``: kind, start, end (exclusive, in code points), guess bits.

    NULL and empty texts have none.
    """
    shipped = spark.sparkContext.broadcast(definition)

    @F.pandas_udf(SPAN)
    def find(texts: pd.Series) -> pd.Series:
        cost = cost_from(shipped.value)
        names = ("kind", "start", "end", "guess_bits")
        return pd.Series([[dict(zip(names, s)) for s in spans_of(t or "", cost)] for t in texts], dtype=object)

    return find(text)


def redact_secrets(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    Overlapping secrets become one mark.  NULL and empty texts, and all other
    columns, stay as they are.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        cost = cost_from(shipped.value)

        def clean(text: str | None) -> str | None:
            out, at = [], 0
            for _, start, end, _ in spans_of(text or "", cost):
                if start >= at:
                    out += [text[at:start], "[secret]"]
                at = max(at, end)
            return "".join([*out, text[at:]]) if out else text

        return pd.Series([clean(t) for t in texts], dtype=object)

    return docs.withColumn("text", redact("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, where they are, and a digest of the pattern matches."""
    docs = read_documents(spark, data_dir)
    found = docs.select("doc_id", secret_spans(F.col("text"), spark, tokenizer_text()).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(matched).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
