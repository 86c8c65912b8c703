"""Byte-level BPE: whole texts to token ids and back.

A text is cut at special tokens, then into words by the byte-level pattern; each word's
bytes start as a doubly linked list of symbols, and a priority queue of merge ranks says
which neighbours merge next. Entries whose neighbours have changed since are stale and are
skipped. Decoding concatenates the vocabulary's strings.

Token ids are stored as binary, little-endian unsigned 32-bit integers: four bytes a token.

Defined results: a null or empty text has no tokens, and decodes to the empty text.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.llm.stored import small_batches

WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: The same for texts without other characters, several times as fast.
ASCII_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9 \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)

#: Words whose tokens a task keeps. Later words are encoded each time they occur.
CACHED_WORDS = 300_000
#: Longer words are rarely seen twice and would fill the memory kept for the cache.
CACHED_LENGTH = 64


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary with its ranked merges, from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary = dict(model["model"]["vocab"])
        specials = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        alphabet = byte_alphabet()
        byte_of = {c: b for b, c in enumerate(alphabet)}
        self.byte_ids = [vocabulary[c] for c in alphabet]
        self.strings = [b""] * (1 + max(*vocabulary.values(), *specials.values()))
        for token, i in vocabulary.items():
            self.strings[i] = bytes(byte_of[c] for c in token)
        for token, i in specials.items():
            self.strings[i] = token.encode()
        self.merges = []
        self.rank = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right = vocabulary[a], vocabulary[b]
            self.merges.append((left, right, vocabulary[a + b]))
            self.rank.setdefault((left, right), rank)
        self.special_ids = {t: array("I", [i]).tobytes() for t, i in specials.items()}
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")")
            if specials
            else None
        )
        self.cache: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equal ranks."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank, merges = self.rank, self.merges
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        ranks = map(rank.get, zip(symbols, symbols[1:]))
        queue = [(r, i) for i, r in enumerate(ranks) if r is not None]
        heapq.heapify(queue)
        while queue:
            r, left = heapq.heappop(queue)
            a, b, merged = merges[r]
            right = after[left]
            if symbols[left] != a or right == n or symbols[right] != b:
                continue
            symbols[left] = merged
            symbols[right] = -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (r := rank.get((merged, symbols[following]))) is not None:
                    heapq.heappush(queue, (r, left))
            previous = before[left]
            if previous >= 0 and (r := rank.get((symbols[previous], merged))) is not None:
                heapq.heappush(queue, (r, previous))
        return [s for s in symbols if s >= 0]

    def word_ids(self, word: str) -> bytes:
        byte_ids = self.byte_ids
        ids = array("I", self.merge([byte_ids[b] for b in word.encode()])).tobytes()
        if len(word) <= CACHED_LENGTH and len(self.cache) < CACHED_WORDS:
            self.cache[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's token ids, packed."""
        if not text:
            return b""
        if self.special_pattern is None:
            return self._encode_plain(text)
        return b"".join(
            self.special_ids[piece] if k % 2 else self._encode_plain(piece)
            for k, piece in enumerate(self.special_pattern.split(text))
        )

    def _encode_plain(self, text: str) -> bytes:
        known, encode = self.cache.get, self.word_ids
        words = (ASCII_PATTERN if text.isascii() else WORD_PATTERN).findall(text)
        return b"".join([known(w) or encode(w) for w in words])

    def decode(self, ids: bytes | None) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        strings = self.strings
        tokens = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join([strings[i] for i in tokens]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _vocabulary(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BpeCodec:
    """Column expressions that encode and decode with one tokenizer file.

    The driver reads the file and broadcasts its text (a few MB, whatever the data's size),
    so executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        small_batches(spark)
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _vocabulary(shared.value)
            for texts in batches:
                yield pa.array([bpe.encode(t.as_py()) for t in texts], pa.binary())
            # Idle workers would keep what they hold while others run.
            bpe.cache.clear()
            pa.default_memory_pool().release_unused()

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            bpe = _vocabulary(shared.value)
            return pa.array([bpe.decode(i.as_py()) for i in ids], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed ids of the whole text) and ``n_tokens``.

    Columns of these names are replaced; all others stay.
    """
    codec = BpeCodec(docs.sparkSession, path)
    encoded = docs.withColumn("token_ids", codec.encode("text"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``."""
    return encoded.withColumn("decoded", BpeCodec(encoded.sparkSession, path).decode("token_ids"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary.

    Returns doc_id, n_tokens, ids_sha256 (of the packed ids) and decoded_sha256 (of the
    decoded text), to compare two copies of a tokenised corpus without moving it.
    """
    path = tokenizer_file("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
