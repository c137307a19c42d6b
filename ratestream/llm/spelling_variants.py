"""Grouping rare spellings with the frequent word they differ from by one letter.

The vocabulary is a finite-state acceptor, one edit is a finite-state transducer, and
the words one edit apart are what the composition acceptor, edit, acceptor accepts.
Two such words agree in their first or in their last half, so every word goes to the
partitions of both halves, and within a partition the composition starts at the state
that the common half leads to. A partition with very many words is split by the halves
of what is left of them, again and again if need be, so none has to fit on one machine
for lack of a finer key, and no pair is lost.

Each partition's acceptor is minimal: words that end alike share their last states. The
composed machine is walked, never built: before the edit both words are in the same
state, and after it only letters that both states accept are followed.

A word's form is its near word with the largest count, if that is ``RATIO`` times its
own. Forms lead to more frequent words only, so following them ends at the root.

Odd input: null texts have no words; rows are counted as they come, so repeated rows
count twice and ids don't matter; a table without frequent words gives no rows. Very long
words are handled like others, without recursion. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratestream.llm.arrays import slices
from ratestream.llm.tables import shuffle_partitions, stored

MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
COUNTED = 200_000  # distinct words that a task counts before it passes them on
PARTITION_WORDS = 5_000

# Unaccented and accented Latin letters, as texts are searched after A to Z became a to z.
LETTERS = "[a-zÀ-ÿ]"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def lower(text: str) -> str:
    """The text with A to Z in lower case; other letters stay as they are."""
    return text.encode().translate(LOWER).decode()


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words of at least ``min_length`` letters that occur ``min_count`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(f"{LETTERS}{{{min_length},}}")
        counts = Counter()
        rows = lambda: pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for part in (p for batch in batches for p in slices(batch)):
            counts.update(word.findall(lower("\n".join(filter(None, part.column("text").to_pylist())))))
            if len(counts) >= COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def halves(rows: DataFrame) -> DataFrame:
    """Rows (key, rest, size, ...) once for each half of ``rest``, which moves to the key.

    ``size`` is the length of the shorter word of a pair; a row stands for that word or
    for one a letter longer. Whatever pair of rests is one edit apart agrees in one half.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    tail = F.col("size") - half
    length = F.char_length("rest")
    sides = F.array(
        F.struct(F.lit("<").alias("side"), F.substring("rest", F.lit(1), half).alias("part"), F.substring("rest", half + 1, length).alias("left"), tail.alias("size")),
        F.struct(F.lit(">").alias("side"), F.substring("rest", length - tail + 1, tail).alias("part"), F.substring("rest", F.lit(1), length - tail).alias("left"), half.alias("size")),
    )
    halved = rows.withColumn("half", F.explode(sides))
    key = F.concat("key", F.col("half.side"), F.col("size").cast("string"), F.lit(":"), "half.part")
    return halved.select(key.alias("key"), F.col("half.left").alias("rest"), F.col("half.size").alias("size"), "word", "n")


def partitions(words: DataFrame) -> DataFrame:
    """Rows (key, rest, size, word, n) in partitions of at most ``PARTITION_WORDS`` words that hold every pair one edit apart.

    Partitions of one word are left out. One that no half can split further is as small as the alphabet.
    """
    length = F.char_length("word")
    rows = words.select(F.lit("").alias("key"), F.col("word").alias("rest"), F.explode(F.array(length, length - 1)).alias("size"), "word", "n")
    ready = []
    while True:
        rows = stored(halves(rows), "word-halves")
        sizes = rows.groupBy("key").agg(F.count("*").alias("words"), F.max("size").alias("most")).where("words > 1")
        rows = rows.join(sizes, "key")
        large = (F.col("words") > PARTITION_WORDS) & (F.col("most") > 1)
        ready.append(rows.where(~large).drop("words", "most"))
        rows = rows.where(large).drop("words", "most")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, ready)


class Acceptor:
    """The minimal deterministic acceptor of a sorted list of distinct strings.

    ``arcs[state]`` maps letters to states, ``final[state]`` tells whether a string may end there.
    """

    def __init__(self, strings: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}

        def state(node: list) -> int:
            key = node[0], tuple(node[1].items())
            if key not in known:
                known[key] = len(self.arcs)
                self.arcs.append(node[1])
                self.final.append(node[0])
            return known[key]

        path, before = [[False, {}]], ""
        for string in [*strings, None]:
            common = 0
            if string is not None:
                while common < min(len(string), len(before)) and string[common] == before[common]:
                    common += 1
            while len(path) > common + 1:
                node = path.pop()
                path[-1][1][before[len(path) - 1]] = state(node)
            if string is not None:
                path += [[False, {}] for _ in string[common:]]
                path[-1][0] = True
                before = string
        self.start = state(path[0])

    def common(self, a: int, b: int) -> list[str]:
        """Strings that lead from both states to an end."""
        found, ahead = [], [(a, b, "")]
        while ahead:
            a, b, string = ahead.pop()
            if self.final[a] and self.final[b]:
                found.append(string)
            ahead += [(self.arcs[a][c], self.arcs[b][c], string + c) for c in self.arcs[a].keys() & self.arcs[b].keys()]
        return found

    def one_edit_apart(self) -> set[tuple[str, str]]:
        """All pairs of accepted strings that one replaced, inserted or deleted letter tells apart, each once."""
        pairs, ahead, seen = set(), [(self.start, "")], {}

        def both(a: int, b: int) -> list[str]:
            if (a, b) not in seen:
                seen[a, b] = self.common(a, b)
            return seen[a, b]

        while ahead:
            state, string = ahead.pop()
            arcs = sorted(self.arcs[state].items())
            for i, (c, to) in enumerate(arcs):
                ahead.append((to, string + c))
                pairs.update((string + rest, string + c + rest) for rest in both(state, to))
                for d, other in arcs[i + 1 :]:
                    pairs.update((string + c + rest, string + d + rest) for rest in both(to, other))
        return pairs


def _near(block: pa.Table) -> pa.Table:
    partitions: dict[str, dict[str, tuple]] = {}
    for key, rest, word, n in zip(*(block.column(c).to_pylist() for c in ("key", "rest", "word", "n"))):
        partitions.setdefault(key, {})[rest] = word, n
    rows = []
    for words in partitions.values():
        for a, b in Acceptor(sorted(words)).one_edit_apart():
            rows += [(words[a][0], *words[b]), (words[b][0], *words[a])]
    word, near, n = zip(*rows) if rows else ((), (), ())
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(n, pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of the words (word, n) that are one edit apart, in both directions."""
    block = F.pmod(F.xxhash64("key"), F.lit(4 * shuffle_partitions(words.sparkSession)))
    return partitions(words).groupBy(block.alias("block")).applyInArrow(_near, "word string, near string, near_n long").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words that have a form; each round follows twice as many forms as the one before."""
    found = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(found.join(ahead, "root", "left"), "roots")
        found = followed.select("word", F.coalesce("next", "root").alias("root"))
        if followed.where("next is not null").isEmpty():
            return found


def is_form(n: Column, near_n: Column) -> Column:
    return near_n >= RATIO * n


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each frequent word with its count, its number of near words, the form it is a variant of with its count, and the root."""
    words = stored(word_counts(docs), "word-counts")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    near = near.withColumn("form_n", F.when(is_form(F.col("n"), F.col("form_n")), F.col("form_n")))
    forms = stored(near.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"), "forms")
    return forms.join(roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
