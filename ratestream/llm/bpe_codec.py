"""Encoding texts as byte-pair tokens and decoding them, in pieces cut where no token can reach across.

A merge of two tokens gives a token of the vocabulary, so two neighbouring bytes
that stand in no token are always a border between tokens. Texts are cut at such
borders, the pieces are encoded independently, most of them from memory, and the
results are put together. Of these borders, those before white space and those
between a letter or digit and a sign are used: there, the vocabulary's split pattern
splits a piece as it splits the text, since it looks ahead across white space only.
So a word is the same piece whatever sign follows it. An apostrophe stays with the
word before it, as it may begin a shortened word.

Odd input: a null text counts as empty and has no tokens; strings of special
tokens inside a text become those tokens, as the tokenizer's default is. Extra
columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratestream.llm.arrays import SPACE, slices, utf8
from ratestream.llm.tables import documents

VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 400_000
REMEMBERED_BYTES = 48
NO_TEXT = 0xFF  # a byte that UTF-8 never uses

# Signs in ASCII but for the apostrophe, and the bytes of letters, digits and all characters beyond ASCII.
SIGN = np.zeros(256, bool)
SIGN[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# White space beyond ASCII, in UTF-8: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The file of a vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each token id stands for."""
    to_byte = {ord(c): b for b, c in enumerate(byte_symbols())}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(map(to_byte.__getitem__, map(ord, token)))
    return tokens


class Encoder(dict):
    """Encoder of one vocabulary; as a mapping, it holds the ids of pieces seen before."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = token_bytes(self.tokenizer)
        self.size = len(tokens)
        joined = np.zeros((256, 256), bool)
        for token in tokens:
            pair = np.frombuffer(token, np.uint8)
            joined[pair[:-1], pair[1:]] = True
        self.border = ~joined & (~SPACE[:, None] & SPACE[None, :] | LETTER[:, None] & SIGN[None, :])

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        data, offsets = utf8(column)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.border[data[:-1], data[1:]]
        text = data.tobytes()
        for wide in WIDE_SPACE.finditer(text):
            cut[wide.end()] = False
        cut[offsets] = True
        at = np.flatnonzero(cut)
        first = np.searchsorted(at, offsets).tolist()
        pieces = np.insert(data, at[1:-1], NO_TEXT).tobytes().split(bytes([NO_TEXT]))
        if len(pieces) != max(1, len(at) - 1):
            raise ValueError("a text is not valid UTF-8")
        ids = list(map(self.__getitem__, pieces))
        return [b"".join(ids[i:j]) for i, j in zip(first, first[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> list[bytes]:
    """The bytes of each token of a vocabulary file, loaded once in each Python worker."""
    return token_bytes(Tokenizer.from_file(path))


def text_of(ids: bytes, tokens: list[bytes]) -> str:
    """The text of the ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the ids are little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            ids = encoder(path).encode(part.column("text"))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": np.array([len(x) // 4 for x in ids], np.int64), "ids": pa.array(ids, pa.binary())})
        encoder(path).clear()  # the worker lives on, and later steps need its memory

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """The encoded rows with the ``text`` of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "ids", 4 << 20)):
            yield part.append_column("text", pa.array([text_of(x, decoder(path)) for x in part.column("ids").to_pylist()], pa.string()))

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    path = vocabulary_path(VOCABULARY)
    rows = decode(encode(documents(spark, folder), path), path)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
