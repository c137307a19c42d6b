"""Exact removal operators against brute force, on made-up texts with odd rows."""

import hashlib
import random
import re

from ratestream.llm.near_duplicates import near_duplicates
from ratestream.llm.repeated_lines import remove_repeated_lines
from ratestream.llm.repeated_passages import remove_repeated_passages
from ratestream.llm.repeated_strings import remove_repeated_strings
from ratestream.llm.sorted_runs import decode, front_code, merge

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, block int"  # the last two clash with names used inside


def texts():
    """Made up for the tests: copies, shared passages, repeats inside a text, long runs of one letter, nulls."""
    rng = random.Random(5)
    words = [f"{rng.choice('abcdé')}{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage, text = say(70), say(120)
    few = text.replace(" ", "\n", 3)
    return [
        None, "", "  \n ", "one", "a b c d e", "A b c d E", text, text, few, text + " more", say(300) + " " + passage + " " + say(30),
        passage + "\t" + say(90), say(10) + passage + passage, "x" * 500, "x" * 300, say(40) + "x" * 150, "é" * 120, "é" * 90 + "é" * 30,
        " ".join(["same"] * 130), say(50), "a\nb\nc\nd\ne", "z\nb\nc\nd\ny", "a\nb\nq\nc\nd", "\n\n\n\n", "b\nc\nd\nb\nc\nd", say(2000), "\r\n\x0b\x1c",
    ]


def rows(spark, values):
    return spark.createDataFrame([(3 * i, t, "k", 1) for i, t in enumerate(values)], SCHEMA)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_strings(spark):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(data[at : at + 100])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[3 * i] = len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_strings(rows(spark, texts())).collect()}
    assert got == want
    assert remove_repeated_strings(rows(spark, [])).count() == 0


def test_passages(spark):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        words = WORDS.findall((text or "").encode())
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[3 * i] = len(words), len(gone), sha(b" ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(rows(spark, texts())).collect()}
    assert got == want
    assert remove_repeated_passages(rows(spark, [])).count() == 0


def test_lines(spark):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        lines = [] if text is None else text.split("\n")
        gone = set()
        for at, size in ((at, size) for size in (1, 2, 3) for at in range(len(lines) - size + 1)):
            run = tuple(lines[at : at + size])
            if size == 3 or len(WORDS.findall("\n".join(run).encode())) >= 50:
                if run in seen:
                    gone |= set(range(at, at + size))
                seen.add(run)
        want[3 * i] = len(lines), len(gone), None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_lines(rows(spark, texts())).collect()}
    assert got == want
    assert remove_repeated_lines(rows(spark, [])).count() == 0


def test_near_duplicates(spark):
    sets = []
    for text in texts():
        words = WORDS.findall((text or "").encode().lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = {3 * i: (len(s), 3 * g, g == i) for i, (s, g) in enumerate(zip(sets, group))}
    assert {r[0]: tuple(r[1:]) for r in near_duplicates(rows(spark, texts())).collect()} == want
    assert near_duplicates(rows(spark, [])).count() == 0


def test_near_duplicates_of_a_shared_template(spark):
    """Made-up pages that are similar enough only to the bare template, which has the greatest id."""
    template = " ".join(f"t{i}" for i in range(204))
    pages = [template + "".join(f" p{page}x{i}" for i in range(62)) for page in range(300)]
    assert {r.component_id for r in near_duplicates(rows(spark, [*pages, template])).collect()} == {0}


def test_merging_sorted_runs():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40))) for _ in range(7)]
    places = [iter(run) for run in runs]
    merged = list(merge(decode(*front_code(run)) for run in runs))
    strings = [next(places[source]) for source, _ in merged]
    assert strings == sorted(s for run in runs for s in run)
    for before, after, (_, shared) in zip(strings, strings[1:], merged[1:]):
        assert before[:shared] == after[:shared] and (before[shared : shared + 1] != after[shared : shared + 1] or before == after)
