"""Streaming byte-pair encoding and decoding with constant memory.

The encoder is a transducer over the characters of a word.  For every prefix it
keeps only the last token of that prefix's encoding: the one vocabulary entry
ending there that cannot merge across its border with the token before it.  A
token is emitted as soon as enough characters have been read after it, so a
word of any length needs a window of fixed size.  How many are enough follows
from the merge list (see :func:`sufficient_lookahead`).

The decoder turns ids into bytes and bytes into text piece by piece, keeping an
unfinished character until its remaining bytes arrive.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.frames import read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 700_000
IDS_PER_STEP = 65_536

# Latin text, in which the letters, digits and spaces below are all there are.
# Texts with other characters are split by the tokenizer file's own rules.
PLAIN_TEXT = re.compile("[\\t\\n\\r -~¡-ȹ‐-‧‰-⁞€]*")
PLAIN_WORD = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ʯ]+|[0-9²³¹¼-¾]"
    "|[^\\sa-zªµºß-öø-ʯ0-9²³¹¼-¾]+"
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: dict[tuple[str, str], int], parts: dict[str, tuple[str, str]]) -> int:
    """Characters after a token beyond which no text can change it.

    Whether a pair merges depends on its right neighbour only where that side
    merges earlier, which in turn depends on a still earlier pair further right.
    The longest chain of overlapping pairs with falling ranks bounds the reach.
    """
    reach: dict[str, int] = {}
    longest = 1
    for (left, right), _ in sorted(merges.items(), key=lambda m: m[1]):
        edge, beyond = right, 0
        while edge:
            beyond = max(beyond, reach.get(edge, 0))
            edge = parts[edge][1] if edge in parts else ""
        chain = len(left) + len(right) + beyond
        reach[left] = max(reach.get(left, 0), chain)
        longest = max(longest, chain)
    return longest


class StreamingEncoder:
    """Encodes words, and texts made of words, with the merges of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.merges = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.parts = {a + b: (a, b) for a, b in self.merges}
        self.longest = max(map(len, self.vocab))
        self.lookahead = sufficient_lookahead(self.merges, self.parts)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.size = 1 + max([*self.vocab.values(), *self.special.values()])
        self.bytes_as = byte_alphabet()
        self.words = _Words(self)
        self._splitter = None
        self._definition = definition
        self._apart: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """Symbols at one edge of ``token`` as it is built, each with the rank that absorbs it."""
        steps, symbol, until = [], token, len(self.merges)
        while symbol:
            steps.append((symbol, until))
            pair = self.parts.get(symbol)
            until, symbol = (self.merges[pair], pair[side]) if pair else (0, "")
        return steps[::-1]

    def apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay apart while their characters merge."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > CACHED_WORDS:
                self._apart.clear()
            known = self._apart[left, right] = self._stay_apart(self._edge(left, 1), self._edge(right, 0))
        return known

    def _stay_apart(self, a: list[tuple[str, int]], b: list[tuple[str, int]]) -> bool:
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.merges.get((x, y))
            if rank is not None and rank < x_until and rank <= y_until:
                return False
            if i + 1 == len(a) and j + 1 == len(b):
                return True
            if j + 1 == len(b) or (i + 1 < len(a) and x_until <= y_until):
                i += 1
            else:
                j += 1

    def tokens(self, marks: str) -> Iterator[str]:
        """Tokens of one word given as one character per byte; the last carries the word-end mark."""
        vocab, apart, longest = self.vocab, self.apart, self.longest
        keep = self.lookahead + longest
        base, before = 0, ""  # where the window begins, and the token emitted last
        last: list[str] = []  # last token of each prefix that ends in the window
        begins: list[int] = []  # and where it begins

        def traced(at: int) -> list[tuple[int, str]]:
            found = []
            while at > base:
                found.append((at, last[at - base - 1]))
                at = begins[at - base - 1]
            return found[::-1]

        size, start = len(marks), 0
        for n in range(1, size + 1):
            # Only one start fits.  Mostly the last token grows or a new one begins.
            token = marks[start:n] if n < size else marks[start:n] + self.end
            previous = last[start - base - 1] if start > base else before
            if token not in vocab or (previous and not apart(previous, token)):
                for start in range(n - 1, max(base, n - longest) - 1, -1):
                    token = marks[start:n] if n < size else marks[start:n] + self.end
                    if token in vocab:
                        previous = last[start - base - 1] if start > base else before
                        if not previous or apart(previous, token):
                            break
            last.append(token)
            begins.append(start)
            if n - base >= 2 * keep:
                settled = [x for x in traced(n) if x[0] <= n - keep]
                yield from (t for _, t in settled)
                end, before = settled[-1]
                del last[: end - base], begins[: end - base]
                base = end
        yield from (t for _, t in traced(len(marks)))

    def word_ids(self, word: str) -> list[int]:
        marks = "".join(map(self.bytes_as.__getitem__, word.encode("utf-8")))
        return [self.vocab[t] for t in self.tokens(marks)]

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if PLAIN_TEXT.fullmatch(text):
            return PLAIN_WORD.findall(text.lower())
        if self._splitter is None:
            from tokenizers import Tokenizer

            self._splitter = Tokenizer.from_str(self._definition)
            self._bytes_of = {c: b for b, c in enumerate(self.bytes_as)}
        normal = self._splitter.normalizer.normalize_str(text)
        spelled = self._splitter.pre_tokenizer.pre_tokenize_str(normal)
        return [bytes(self._bytes_of[c] for c in w).decode("utf-8") for w, _ in spelled]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        if "<|" not in text:
            return b"".join(map(known.__getitem__, self.split(text)))
        out = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += map(known.__getitem__, self.split(part))
        return b"".join(out)


class _Words(dict):
    """Ids of the words met lately."""

    def __init__(self, encoder: StreamingEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.word_ids(word), "<u4").tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class StreamingDecoder:
    """Turns ids into text step by step.

    Tokens are written as the vocabulary spells them with a space between, as a
    tokenizer file without a decoder asks.  ``plain=True`` restores the bytes
    behind the spelling instead and puts a space where a word ends.
    """

    def __init__(self, encoder: StreamingEncoder, plain: bool = False):
        names = {i: t for t, i in [*encoder.vocab.items(), *encoder.special.items()]}
        code = {c: b for b, c in enumerate(encoder.bytes_as)}

        def raw(token: str) -> bytes:
            if not plain or token in encoder.special:
                return token.encode("utf-8")
            stem = token.removesuffix(encoder.end)
            return bytes(code[c] for c in stem) + b" " * (stem != token)

        self.spelled = [raw(names[i]) if i in names else b"" for i in range(encoder.size)]
        self.between = b"" if plain else b" "

    def pieces(self, ids: np.ndarray) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), IDS_PER_STEP):
            step = self.between.join(map(self.spelled.__getitem__, ids[at : at + IDS_PER_STEP].tolist()))
            yield state.decode((self.between if at else b"") + step)
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> StreamingEncoder:
    """One encoder per Python worker and tokenizer file."""
    return StreamingEncoder(definition)


@lru_cache(maxsize=2)
def decoder_of(definition: str) -> StreamingDecoder:
    return StreamingDecoder(encoder_of(definition))


def tokenizer_text(path: str | None = None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of each text (``ids``, little-endian unsigned 32-bit) and the text decoded from them.

    Returns ``doc_id``, ``ids`` and ``decoded``.  NULL counts as an empty text,
    which has no ids.  Repeated rows give repeated results.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = encoder_of(shipped.value), decoder_of(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                texts = ["".join(decoder.pieces(np.frombuffer(x, "<u4"))) for x in ids]
                yield pa.record_batch(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        convert, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary, decoded string"
    )


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the decoded text."""
    return round_trip(read_documents(spark, data_dir), tokenizer_text()).selectExpr(
        "doc_id",
        "cast(octet_length(ids) / 4 as long) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(cast(decoded AS binary), 256) AS decoded_sha256",
    )
