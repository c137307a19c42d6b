"""Token counts of every prefix of a text, so budgets and truncation need no second encoding.

Byte-pair encoding has two useful properties: all but the last token of an encoded
word are the encoding of what they spell, and tokens follow each other in an
encoding exactly if every two neighbours do when encoded alone. So the last token
of each prefix of a word follows from those of shorter prefixes: it is the one
token ending there that may follow the last token before it. One pass over a word
gives the count of all its prefixes; a text's are those of its words plus the sum
of the words before.

Counts are for the text as the vocabulary normalises it (composed characters,
single blanks, lower case), one for each of its characters. Inside the string of a
special token the token counts as a whole.

Odd input: a null text counts as empty, has no prefixes and 0 tokens. Extra
columns are ignored.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ratestream.llm.arrays import slices
from ratestream.llm.bpe_codec import byte_symbols, vocabulary_path
from ratestream.llm.tables import documents

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
REMEMBERED = 400_000

# Unicode white space, and the control characters that Python takes for white space but Unicode does not.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROLS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Token counts of the prefixes of single words, written in the vocabulary's symbols."""

    def __init__(self, model: dict):
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        end = model["end_of_word_suffix"]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=end)
        self.known = {token.removesuffix(end) for token in model["vocab"]}
        self.longest = max(map(len, self.known))
        self.follows: dict[tuple[str, str], tuple[bool, bool]] = {}

    def may_follow(self, before: str, token: str) -> tuple[bool, bool]:
        """Whether a token may stand after another one, inside a word and at its end."""
        if len(self.follows) >= REMEMBERED:
            self.follows.clear()
        found = (model.tokenize(before + token) for model in (self.inner, self.last))
        self.follows[before, token] = answer = tuple([t.value for t in tokens][:-1] == [before] * bool(before) for tokens in found)
        return answer

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, when the word ends there."""
        tokens, counts, whole = [""], [0], []
        known, follows = self.known, self.follows
        for at in range(1, len(word) + 1):
            inner = last = 0
            for start in range(max(0, at - self.longest), at):
                piece = word[start:at]
                if piece in known:
                    pair = tokens[start], piece
                    inside, ending = follows.get(pair) or self.may_follow(*pair)
                    if inside:
                        inner, token = counts[start] + 1, piece
                    if ending:
                        last = counts[start] + 1
                    if inner and last:
                        break
            tokens.append(token)
            counts.append(inner)
            whole.append(last)
        return whole


class PrefixCounter(dict):
    """Counts of one vocabulary; as a mapping, it holds the prefix counts of strings between blanks seen before.

    Each entry has one count more than the string has characters, for the blank after it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.encoder = WordEncoder(spec["model"])
        self.symbols = byte_symbols()
        self.special = {t["content"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Strings between blanks hold no white space.
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", ""))
        self.by_word: dict[str, list[int]] = {}

    def normalize(self, text: str) -> str:
        """The vocabulary's normal form, up to the kind and number of blanks."""
        if unicodedata.is_normalized("NFC", text) and "\u03a3" not in text:  # the capital whose lower case depends on its place
            return text.lower()
        return self.normalizer.normalize_str(text)

    def word_counts(self, word: str) -> list[int]:
        if word not in self.by_word:
            counts = self.encoder.prefix_counts("".join([self.symbols[b] for b in word.encode()]))
            if not word.isascii():
                counts = [counts[end - 1] for end in accumulate(len(c.encode()) for c in word)]
            if word[0] == "'":  # a shortened contraction is a quote and a word
                for size in range(2, len(word)):
                    if len(parts := self.words.findall(word[:size])) > 1:
                        counts[size - 1] = sum(self.word_counts(p)[-1] for p in parts)
            if len(self.by_word) >= REMEMBERED:
                self.by_word.clear()
            self.by_word[word] = counts
        return self.by_word[word]

    def __missing__(self, piece: str) -> bytes:
        counts, before = [], 0
        for word in self.words.findall(piece):
            counts += [before + n for n in self.word_counts(word)]
            before = counts[-1]
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = found = array("i", [*counts, before]).tobytes()
        return found

    def count(self, text: str | None) -> np.ndarray:
        """The token count of every prefix of a text."""
        tables = []
        for part in self.specials.split(text or "") if "<|" in (text or "") else [text or ""]:
            if part in self.special:
                tables.append(np.ones(len(part), np.int32).tobytes())
            elif part:
                part = self.normalize(part)
                pieces = [p for p in BLANKS.split(part) if p] if CONTROLS.search(part) else part.split()
                if BLANKS.match(part):
                    tables.append(bytes(4))
                tables += map(self.__getitem__, pieces)
                if not BLANKS.match(part[-1]):
                    tables[-1] = tables[-1][:-4]
        counts = np.frombuffer(b"".join(tables), np.int32)
        sizes = np.fromiter(map(len, tables), np.int64, len(tables)) // 4
        totals = np.cumsum(counts[np.cumsum(sizes) - 1]) if tables else sizes
        return counts + np.repeat(np.append(0, totals[:-1])[: len(sizes)], sizes).astype(np.int32)


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, loaded once in each Python worker."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, prefix_tokens): tokens of the text's first character, first two, and so on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            texts = part.column("text").to_pylist()
            counts = [prefix_counter(path).count(text) for text in texts]
            ends = np.append(0, np.cumsum([len(c) for c in counts])).astype(np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_bytes": np.array([len((t or "").encode()) for t in texts], np.int64),
                "prefix_tokens": pa.ListArray.from_arrays(ends, np.concatenate(counts)),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return F.coalesce(F.array_max(F.transform(prefix_tokens, lambda n, at: F.when(n <= budget, at + 1).otherwise(0))), F.lit(0))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed the context of ``LIMIT``."""
    counts = prefix_token_counts(documents(spark, folder), vocabulary_path(VOCABULARY))
    counts = counts.select("doc_id", "n_bytes", total_tokens(F.col("prefix_tokens")).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
