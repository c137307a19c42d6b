"""Periodic runs, spelling variants and sequence packing against plain brute-force versions on small texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratestream.llm import sequence_packing, spelling_variants
from ratestream.llm.bpe_codec import vocabulary_path
from ratestream.llm.periodic_runs import periodic_runs, run_report
from ratestream.llm.sequence_packing import best_fit_decreasing, least_sequences, packed, token_pieces

DOCS = "doc_id long, text string, word string, n int, key string"


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "x") for i, t in enumerate(texts)], DOCS)


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                size = at - start + period
                smaller = any(all(words[i] == words[i + p] for i in range(start, start + size - p)) for p in range(1, period))
                if size >= max(6, 4 * period) and not smaller:
                    found.append((start, size, period))
                start = at + 1
    return sorted(found)


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "é é é é é é x", "a b " * 6, "to be or " * 2000 + "not"]
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 50))]
        tail = words[-rng.randint(1, 6) :] * rng.randint(0, 6)
        texts.append(rng.choice([" ", "\n", "  "]).join(words + tail))
    for row in periodic_runs(docs(spark, texts)).collect():
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 6000, 3)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_longest_run_and_handles_texts_without_any(spark):
    report = {r.doc_id: r for r in run_report(docs(spark, ["x x x x x x a b a b a b a b", "a b", None])).collect()}
    assert report[0][1:6] == (2, 6, 8, 2, 4000)
    assert report[1][1:6] == (0, None, None, None, None) and report[2].runs_sha256 == report[1].runs_sha256
    assert run_report(docs(spark, [])).count() == 0


def plain_variants(texts):
    words = {w: n for w, n in Counter(w for t in texts for w in (t or "").split()).items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) if v else None for w, v in around.items()}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(around[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("partition_words", [5000, 3])
def test_variants_equal_brute_force_whatever_the_partition_size(spark, monkeypatch, partition_words):
    monkeypatch.setattr(spelling_variants, "PARTITION_WORDS", partition_words)
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(150)} | {"z" * 2000, "z" * 2001}
    texts = [" ".join([w] * rng.choice([4, 5, 6, 30, 160, 900])) for w in sorted(words)] + [None, "", "abcdef" * 3]
    got = [tuple(r) for r in spelling_variants.spelling_variants(docs(spark, texts)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts)


def test_only_plain_capitals_are_lowered_and_an_empty_table_gives_no_words(spark):
    text = "\u00c9COLES-\u00e9cole2\u00e9coles \u00c9col\u00e9s " * 5
    counts = spelling_variants.word_counts(docs(spark, [text]), 5).collect()
    assert {tuple(r) for r in counts} == {(w, 5) for w in ("\u00c9coles", "\u00e9cole", "\u00e9coles", "\u00c9col\u00e9s")}
    assert spelling_variants.spelling_variants(docs(spark, [])).count() == 0


def fewest(lengths, capacity):
    best = [len(lengths)]

    def place(at, free):
        if len(free) >= best[0]:
            return
        if at == len(lengths):
            best[0] = len(free)
            return
        for i, room in enumerate(free):
            if room >= lengths[at]:
                place(at + 1, [*free[:i], room - lengths[at], *free[i + 1 :]])
        place(at + 1, [*free, capacity - lengths[at]])

    place(0, [])
    return best[0]


def test_no_packing_stays_below_the_bound():
    rng = random.Random(11)
    for _ in range(300):
        capacity = rng.choice([7, 10, 12])
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 8))), reverse=True)
        bound = least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert bound <= fewest(lengths, capacity) <= len(best_fit_decreasing(lengths, capacity)[2])


@pytest.mark.parametrize("block", [200_000, 20])
def test_packed_sequences_hold_every_token_once_without_holes(spark, monkeypatch, block):
    monkeypatch.setattr(sequence_packing, "BLOCK", block)
    path, rng = vocabulary_path("word_bpe_49k.json"), random.Random(3)
    texts = [None, "", "<|endoftext|> It's  THE Σéé 1 2", "word " * 9000, *(" ".join(rng.choices(["rate", "Überweisung", "42", "--"], k=rng.randint(1, 900))) for _ in range(150))]
    rows = packed(token_pieces(docs(spark, texts), path)).collect()
    tokenizer, ids, places = Tokenizer.from_file(path), {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids.get(row.doc_id, b"")) // 4 and len(row.ids) == 4 * row.length
        ids[row.doc_id] = ids.get(row.doc_id, b"") + row.ids
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, text in enumerate(texts):
        assert np.frombuffer(ids[doc], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for spans in places.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 4096
    bound = least_sequences(np.bincount([r.length for r in rows], minlength=4097), 4096)
    assert len(places) <= bound + (block < 1000)


def test_packing_nothing_gives_nothing(spark):
    assert packed(token_pieces(docs(spark, []), vocabulary_path("word_bpe_49k.json"))).count() == 0
