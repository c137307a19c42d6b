"""Tokens against the tokenizers library, vectors against brute force, and the filters on held-out rows."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratestream.llm import bpe_codec, resampling, token_counts, training_order
from ratestream.llm.leaked_questions import leaked_questions
from ratestream.llm.repeated_lines import REPEATED_LINES_SQL, documents_without_repeated_lines
from ratestream.llm.resampling import resample
from ratestream.llm import vector_neighbours
from ratestream.llm.vector_neighbours import linked_vectors

# Made up for the tests: contractions, special tokens, wide blanks, letters that change length or form in lower case.
TEXTS = [None, "", " ", "  a  b\n\n c", "it's we're  'll<|endoftext|> x", " x　 y é é", "!'s ''re don't!!", "ÀÉ İstanbul ΣΑΣ", "x" * 3000, "\x1c a\x1f", "日本語 🎉🎉 12,5 "]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_codec_agrees_with_the_library(spark):
    path = bpe_codec.vocabulary_path(bpe_codec.VOCABULARY)
    library = Tokenizer.from_file(path)
    for row in bpe_codec.decode(bpe_codec.encode(docs(spark), path), path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == library.decode(ids, skip_special_tokens=False) == (TEXTS[row.doc_id] or "")


@pytest.mark.parametrize("encoder", [bpe_codec.Encoder, training_order.PartEncoder])
def test_signs_beside_letters_agree_with_the_library(encoder):
    """Made-up texts of letters, signs, blanks and parts of shortened words in random order."""
    parts = ["a", "the", "S", "\u00e9", "\u00d7", "\u4e2d", "\U0001f389", "7", "'", "'s", "'ll", ",", ".", "$$", "|", "<|endoftext|>", "<|", " ", "  ", "\n", "\u3000", "\u00a0", "\x1f"]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    codes = encoder(bpe_codec.vocabulary_path(bpe_codec.VOCABULARY))
    for text, ids in zip(texts, codes.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == codes.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_encoded_once_whatever_sign_follows():
    codes = training_order.PartEncoder(bpe_codec.vocabulary_path(bpe_codec.VOCABULARY))
    codes.encode(pa.array([" word word, word. word! word", " word; word"]))
    assert set(codes) == {b" word", b",", b".", b"!", b";"}


def test_prefix_counts_agree_with_the_library(spark):
    path = bpe_codec.vocabulary_path(token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for row in token_counts.prefix_token_counts(docs(spark), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.prefix_tokens or [0])[-1] == size(text)
        if "<|" not in text and len(text) < 99:
            normal = library.normalizer.normalize_str(text)
            assert row.prefix_tokens == [size(normal[: i + 1]) for i in range(len(normal))] or "\n\n" in text or "  " in text


def test_training_order_places_every_token_once(spark, scratch):
    assert all(sorted(training_order.permuted(np.arange(n), n, 7)) == list(range(n)) for n in (1, 2, 3, 64, 1000))
    path = bpe_codec.vocabulary_path(bpe_codec.VOCABULARY)
    table = docs(spark, [*TEXTS, *(f"text {i} " * 400 for i in range(40))]).repartition(3)
    total = training_order.write_training_order(table, path, f"{scratch}/order")
    rows = training_order.read_training_order(spark, f"{scratch}/order").collect()
    assert sorted(r.slot for r in rows) == list(range(total)) and {len(r.tokens) for r in rows} == {2 * training_order.LENGTH}
    tokens = sum(r.n_tokens for r in bpe_codec.encode(table, path).collect())
    assert sum(r.n_tokens for r in rows) == tokens + table.count()
    assert training_order.read_training_order(spark, f"{scratch}/order", total - 2).count() == 2


def test_texts_can_be_rebuilt_from_the_training_order(spark, scratch):
    path = bpe_codec.vocabulary_path(bpe_codec.VOCABULARY)
    texts = [None, "", "a", "It's \u00c9t\u00e9, 42  times!\n", "\u00d7\u4e2d ", *(f"line {i}, " * i * 37 for i in range(60))]
    total = training_order.write_training_order(docs(spark, texts).repartition(3), path, f"{scratch}/order", key=5)
    rows = {r.slot: r.tokens[: 2 * r.n_tokens] for r in training_order.read_training_order(spark, f"{scratch}/order").collect()}
    slots = training_order.permuted(np.arange(total), total, 5)
    tokens = np.frombuffer(b"".join(rows[s] for s in slots), "<u2")
    library = Tokenizer.from_file(path)
    ends = np.flatnonzero(tokens == library.token_to_id(training_order.END))
    rebuilt = [library.decode(part[part != tokens[ends[0]]].tolist()) for part in np.split(tokens, ends + 1)[:-1]]
    assert sorted(rebuilt) == sorted(t or "" for t in texts)


def test_an_empty_table_has_no_training_order(spark, scratch):
    path = bpe_codec.vocabulary_path(bpe_codec.VOCABULARY)
    assert training_order.write_training_order(docs(spark, []), path, f"{scratch}/order") == 0


def test_linked_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = [(base[i % 30] + rng.standard_normal(16) * (0.03 if i < 100 else 0.3)).tolist() for i in range(160)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(2 * i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 2 * 162 and label is not None}
    group = {i: i for i, _, _ in rows}
    for i in group:
        links = [j for j in sound if i in sound and i != j and (i - j) % 4 == 0 and sound[i] @ sound[j] >= 0.98]
        assert got[i][0] == len(links)
        for j in links:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert {i: g for i, (_, g) in got.items()} == group


def test_links_between_tight_groups(spark):
    """Two groups of 40 near copies, with all links across at a cosine of about 0.988."""
    rng = np.random.default_rng(4)
    ends = np.eye(16)[0], np.eye(16)[0] * 0.988 + np.eye(16)[1] * (1 - 0.988**2) ** 0.5
    rows = [(i, (ends[i % 2] + rng.standard_normal(16) * 1e-4).tolist(), 1) for i in range(80)]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(79, 0)}


def test_vectors_of_different_lengths_are_not_linked(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.01], 1), (2, [1.0, 0.0, 0.0], 1), (3, [1.0], 1), (4, [], 1), (5, [1.0, 0.01, 0.0], 1)]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 0, 3), (4, 0, 4), (5, 1, 2)}


def test_rare_links_in_a_large_label(spark):
    """Made-up vectors spread in all directions, of which 100 have one close neighbour each."""
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((20_000, 64))
    vectors[-100:] = vectors[:100] + rng.standard_normal((100, 64)) * 0.17
    table = pa.table({"vec_id": np.arange(20_000), "embedding": vectors.tolist(), "label": np.ones(20_000, int)})
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.flatnonzero((unit[:100] * unit[-100:]).sum(axis=1) >= 0.98)
    assert len(linked) > 50
    got = linked_vectors(spark.createDataFrame(table)).where("n_links > 0").collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(i + side, 1, i) for i in linked.tolist() for side in (0, 19_900)}


def test_guests_of_a_cell_are_copied_for_the_points_at_home_only(spark, monkeypatch):
    """Made-up vectors spread in all directions, which are guests in nearly every cell."""
    monkeypatch.setattr(vector_neighbours, "BLOCK", 16)
    vectors = np.random.default_rng(7).standard_normal((640, 32)).astype("float32")
    table = pa.table({"vec_id": np.arange(640), "embedding": pa.array(vectors.tolist(), pa.list_(pa.float32())), "label": np.ones(640, int)})
    cells = vector_neighbours._in_cells(vector_neighbours.points(spark.createDataFrame(table))[0]).cache()
    left, right = vector_neighbours._sides(cells)
    assert cells.count() > 10 * 640
    assert left.count() < 6 * cells.count() and right.count() < 6 * cells.count()
    assert dict(left.dtypes)["vector"] == "array<float>"


def test_leaks_keep_their_slots_consistent(spark):
    question = "If 12 trains leave the old station every day and 12 trains come back with Anna then how many km do they go in 30 days"
    other = question.replace("12", "45").replace("Anna", "Boris").replace("30", "7")
    table = docs(spark, [None, "", f"Well. {question}? Yes.", other, question.replace("12", "45", 1), "How many trains leave every day"])
    items = spark.createDataFrame([(0, question), (1, None), (2, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_questions(table, items).collect()} == {(2, 0), (3, 0)}


def test_resampling_keeps_clean_documents(spark, data_dir):
    table, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    fitted, held_out = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    kept = resample(table, fitted).select("doc_id")
    share = lambda rows: rows.join(kept, "doc_id", "left_semi").count() / rows.count()
    assert share(held_out.where("quality = 1 and toxic = 0")) > 0.98
    assert share(held_out.where("toxic = 1")) < 0.35
    assert share(held_out.where("quality = 0 and toxic = 0")) < 0.15
    assert resample(table.limit(0), fitted).count() == 0


def test_resampling_reads_each_text_three_times(spark, monkeypatch):
    """Once for the models, once for the weights to draw by, and once for the documents that stay."""
    read, features = spark.sparkContext.accumulator(0), resampling.features

    def counted(column):
        read.add(len(column))
        return features(column)

    monkeypatch.setattr(resampling, "features", counted)
    # Made up for the test: good texts, and bad ones that repeat a phrase of their own.
    table = docs(spark, [f"a calm river runs past house {i}" if i % 3 else f"buy cheap pills now {i}" for i in range(300)])
    labels = table.selectExpr("doc_id", "int(doc_id % 3 > 0) as quality", "0 as toxic")
    kept = resample(table, labels).select("doc_id", "log_weight").collect()
    assert 150 < len(kept) < 300
    assert read.value == 3 * 300


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lines_agree_with_sql(spark, data_dir, folder):
    db = duckdb.connect()
    db.execute(f"create view documents as select * from '{os.path.join(data_dir, folder)}/documents.parquet'")
    got = documents_without_repeated_lines(spark, f"{data_dir}/{folder}").collect()
    key = lambda row: (row[0] is None, row[0] or 0, str(row))
    assert sorted(map(tuple, got), key=key) == sorted(db.execute(REPEATED_LINES_SQL).fetchall(), key=key)
