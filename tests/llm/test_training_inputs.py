"""Hard negatives, piece encoding and middle-last documents against plain row-by-row versions."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conveyor.llm import fill_middle, hard_negatives, word_pieces
from conveyor.llm.token_counts import default_model
from conveyor.llm.tokens import PieceCache, TextEncoder

ODD_TEXTS = [None, "", " ", "  ", "a", "a ", " a", "a  b", "a\n", "\n", "\n\na", "x\r\ny", "a▁b▁", "▁", "é ́ 漢字 😀 \n é",
             "\x00 nul", "<s> </s> <unk> hi", "text with <M> inside\nand more", "<S", "P>\n<", "word " * 30_000, "line\n" * 30_000,
             "no space " + "漢" * 20_000, "same\ntext", "same\ntext"]
SCHEMA = "doc_id long, text string, n int, form string, ids string"
SMALL = "vec_id long, embedding array<float>, label int, rank int, block string"


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    some = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text").collect()
    return [tuple(r) for r in some] + [(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(3).cache()


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


# --- piece encoding -----------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, docs, rows, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in rows}
    encoded = word_pieces.encode_documents(docs, model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in word_pieces.decode_documents(encoded, model).collect()} == {
        i: library.decode(ids) for i, ids in want.items()}
    got = {r.doc_id: tuple(r)[1:] for r in word_pieces.round_trip(docs, model).collect()}
    assert got == {i: (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids))) for i, ids in want.items()}
    assert word_pieces.round_trip(docs.limit(0), model).count() == 0


def test_texts_are_cut_into_words(model):
    pieces = word_pieces.WordPieces(model)
    asked = []
    pieces.words = PieceCache(lambda words: asked.extend(words) or pieces._segment(words))
    pieces.encode(pa.array(["to be or not to be", "or  not"]))
    assert pieces.cuts and sorted(asked) == sorted(set(asked)) == [b"", b"  not", b" be", b" not", b" or", b" to"]


def test_cache_forgets_unused_pieces_only():
    asked = []
    cache = PieceCache(lambda pieces: asked.extend(pieces) or [p.upper() for p in pieces], limit=8)
    for i in range(50):
        assert cache.look_up(["often", f"once{i}"]) == ["OFTEN", f"ONCE{i}"]
        assert len(cache.newer) + len(cache.older) <= 8
    assert asked.count("often") == 1


# --- middle-last documents ----------------------------------------------------------------------------

def reorder(doc_id, text, percent=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    before, middle, after = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    parts = ("spm", f"<S>{after}<P>{before}<M>{middle}") if h[3] % 100 < spm else ("psm", f"<P>{before}<S>{after}<M>{middle}")
    return len(lines), parts[0], len(before), len(middle), parts[1]


@pytest.mark.parametrize("percent, spm", [(100, 50), (60, 10)])
def test_middle_last_documents(spark, docs, rows, percent, spm):
    made = fill_middle.fill_in_middle(docs, percent=percent, spm_percent=spm)
    both = made.withColumn("text", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in both} == {i: reorder(i, t, percent, spm) for i, t in rows}
    assert {r.doc_id: r.text for r in both} == {i: t or "" for i, t in rows}
    assert {r.form for r in both} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_rank_index_gives_every_offset():
    draw = np.random.default_rng(5)
    for sizes in ([], [3], draw.integers(0, 9, 1000), draw.integers(1, 200_000, 3000), np.repeat([1, 5000], 4000)):
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
        index = fill_middle.fit(offsets)
        assert (index.at(np.arange(len(offsets))) == offsets).all() and index.misses.dtype == np.int8
    assert len(fill_middle.fit(np.arange(0, 7_000_000, 7)).first) == 1


# --- hard negatives -----------------------------------------------------------------------------------

def mine(rows, positives=5, negatives=3):
    """The same by scoring every pair."""
    known = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for i, (label, v) in known.items():
        if i % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, (other, w) in known.items() if j != i)
        for minus, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:negatives]
            found |= {(i, j, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block", [100, 65_536])
def test_hard_negatives(spark, data_dir, block):
    table = spark.read.parquet(str(data_dir / "odd" / "embeddings.parquet"))
    rows = {r.vec_id: (r.vec_id, r.embedding, r.label) for r in table.dropDuplicates(["vec_id"]).collect()}
    # Made-up rows: ties, a gap, a vector without direction, a shorter one, a label of its own, a large component.
    v = [0.25] * 64
    odd = [(1000, v, 1), (1001, v, 1), (1002, v, 2), (1003, v, 2), (1004, [0.5] * 32, 2), (1050, [0.0] * 64, 1), (1100, v, 77),
           (1005, [None] * 64, 1), (1006, [float("nan")] * 64, 1), (1007, [float("inf")] * 64, 2), (1008, None, 1), (1009, v, None),
           (1150, [0.2] * 63 + [2.0 ** 33], 1), (1010, [0.22] * 64, 2), (1011, [0.2] * 64, 3)]
    every = [*rows.values(), *odd]
    docs = spark.createDataFrame([(*r, 1, "x") for r in [*every, every[0]]], SMALL)
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 50 == 0, block=block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert set(found) == mine(every) and len(found) == len(set(found)) > 50
    assert hard_negatives.hard_negatives(docs.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_hold_and_leave_out_pairs():
    draw = np.random.default_rng(3)
    middles = draw.normal(0, 60, (8, 64)).repeat(40, axis=0)
    table = pa.table({"vec_id": np.arange(320), "label": np.zeros(320, np.int64), "vector": pa.array(
        (middles + draw.normal(0, 8, middles.shape)).astype(np.int64).tolist(), pa.list_(pa.int64()))})
    v = hard_negatives.vectors_of(table, 64)
    exact = v.rows @ v.rows.T
    bar, top = np.full(320, 150_000), np.full(320, 240_000)
    left = hard_negatives.within(v, v, np.ones((320, 320), bool), bar, top)
    assert left[(exact >= 150_000) & (exact <= 240_000)].all() and left.mean() < 0.5


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_joined_pieces_have_the_ids_of_whole_texts(name):
    parts = ["a", "Be", "é", "é", "İ", "|", "'s", "7", "word.", "The", "wait!?", "<|endoftext|>", "</w>", "Ġ", "日本",
             "​", "\x85", " ", "  ", "\n", "\t"]
    choice = random.Random(5)
    texts = ["".join(choice.choice(parts) + choice.choice(["", " "]) for _ in range(choice.randrange(30))) for _ in range(2000)]
    texts += [None, "", " ", "\n", "x" * 50_000, "plain words " * 5_000]
    encoder = TextEncoder(default_model(name))
    ids, starts = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
