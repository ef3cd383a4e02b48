"""Corpus operators against plain row-by-row versions, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conveyor.llm import (exact_duplicates, line_duplicates, mixing, near_duplicates, packing, personal_data,
                          quality_rules, sharding, token_counts, token_files)
from conveyor.llm.common import range_hashes
from conveyor.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A  a\tb", " lead", "trail ", "x\n\ny \n z", "same text here", "same text here",
             "same  text\nhere", "é ́ 漢字 😀 ", "a\x1cb\xa0c", "<|endoftext|> <s> hi", "the " * 3000, "\x00 nul"]
SCHEMA = "doc_id long, text string, source string, bucket int, size string, node string, block string"


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """Real documents and made-up odd ones, with further columns named like the operators' own."""
    some = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("doc_id", "text", "source").collect()
    made = [(10_000 + i, t, [None, "s1", "s2"][i % 3]) for i, t in enumerate(ODD_TEXTS)]
    return [tuple(r) for r in some] + made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_quality_measures(docs, rows, empty):
    def plain(text):
        text = text or ""
        found = WORD.findall(text)
        seen = defaultdict(list)
        for i in range(len(found) - 7):
            seen[tuple(found[i:i + 8])].append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        n = len(found)
        return (n, len("".join(found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                n < 20 or 100 * len(repeated) > 30 * n)

    result = quality_rules.apply_quality_rules(docs)
    got = by_id(result, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: plain(t) for i, t, _ in rows}
    assert not result.filter("base_failed and kept").count()
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_exact_duplicates(docs, rows, empty):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in rows}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    expected = {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                for i, t in texts.items()}
    columns = ["keep_id", "group_size", "kept", "text_sha256"]
    assert by_id(exact_duplicates.exact_duplicates(docs), *columns) == expected
    # With names of three bits, most chunks share theirs with others.
    assert by_id(exact_duplicates.exact_duplicates(docs, name_bits=3), *columns) == expected
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_chunk_cuts_depend_on_the_bytes_around_them():
    data = np.random.default_rng(1).integers(0, 256, 60_000, dtype=np.uint8)
    whole = exact_duplicates.chunk_ends(data)
    later = exact_duplicates.chunk_ends(data[10_000:]) + 10_000
    assert len(whole) > 10 and set(whole[whole > 10_016]) == set(later[later > 10_016])


def plain_components(texts, words, percent):
    def shingles(text):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(1, len(found))))}

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_near_duplicates(docs, rows, empty):
    expected = plain_components({i: t for i, t, _ in rows}, 3, 85)
    assert by_id(near_duplicates.near_duplicates(docs, near_duplicates.Likeness(3, 85)),
                 "n_shingles", "component_id", "kept") == expected
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_of_a_group_cut_into_blocks(spark):
    # A made-up group of copies with growing numbers of changed words, so that some are linked through others only.
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(150)]
    texts = {}
    for i in range(160):
        copy = list(base)
        for _ in range(draw.randrange(14)):
            copy[draw.randrange(150)] = f"v{draw.randrange(5)}"
        texts[i * 7 % 160] = " ".join(copy)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(frame, near_duplicates.Likeness(3, 85), block=20), "n_shingles", "component_id", "kept")
    assert got == plain_components(texts, 3, 85)


def test_similarity_sketches_estimate_similarity():
    codes = near_duplicates.mix64(np.arange(1, 1501, dtype=np.uint64))
    sets = [codes[:1000], codes[200:1000], codes[500:1500], codes[:1], codes[:0]]
    sketch = near_duplicates.similarity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    agree = lambda a, b: (sketch[a] == sketch[b]).mean()
    assert abs(agree(0, 1) - 0.8) < 0.1 and abs(agree(0, 2) - 1 / 3) < 0.12
    assert (sketch[:4] < np.iinfo(np.uint64).max).all()


def test_connected_components(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    root = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in range(len(root)):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == root and len(got) == len(root)


def test_token_counts(docs, rows, empty):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = {i: (len((t or "").encode()), len(plain.encode(t or "")), len(plain.encode(t or "")) > 4096) for i, t, _ in rows}
    assert by_id(token_counts.count_tokens(docs, model), "n_bytes", "n_tokens", "over_limit") == expected
    assert token_counts.count_tokens(empty, model).count() == 0


def test_token_files_round_trip(docs, rows, empty, tmp_path):
    name, start, expected = "byte_bpe_50k.json", 0, {}
    ordered = sorted(rows, key=lambda r: r[0])
    for (i, _, _), ids in zip(ordered, library_ids(name, [t for _, t, _ in ordered])):
        expected[i] = (start, len(ids) + 1, checksum([*ids, 0]))
        start += len(ids) + 1
    index = token_files.write_token_files(docs, tokenizer(name), str(tmp_path / "files"), length=64)
    assert by_id(token_files.read_checksums(index), "start", "n_tokens", "ids_crc32") == expected
    masks = 0
    for path in (tmp_path / "files").iterdir():
        for batch in pa.ipc.open_stream(pa.memory_map(str(path))):
            assert batch.schema.field("ids").type.list_size == batch.schema.field("mask").type.list_size == 64
            masks += batch.column("mask").flatten().to_numpy(zero_copy_only=False).sum()
    assert masks == start
    nothing = token_files.write_token_files(empty, tokenizer(name), str(tmp_path / "none"))
    assert token_files.read_checksums(nothing).count() == 0


def test_packing(docs, rows, empty):
    name = "word_bpe_49k.json"
    got = packing.pack(docs, tokenizer(name)).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for (i, _, _), ids in zip(rows, library_ids(name, [t for _, t, _ in rows])):
        ids = [*ids, 0]
        own = sorted(pieces.pop(i), key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (k, a, len(ids[a:a + 2048]), checksum(ids[a:a + 2048])) for k, a in enumerate(range(0, len(ids), 2048))]
    assert not pieces
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048 and sum(n * n for _, n in held) <= 2048 ** 2 and len(held) <= 1024
    total = sum(r["length"] for r in got)
    assert len(places) <= 1.02 * total / 2048 + 1
    assert packing.pack(empty, tokenizer(name)).count() == 0


def test_best_fit_obeys_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    capacity = packing.Capacity(tokens=100, documents=3, attention=4000)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert 1 <= len(own) <= 3 and own.sum() <= 100 and (own ** 2).sum() <= 4000
        assert sorted(offset[sequence == s]) == sorted(np.cumsum(own[np.argsort(offset[sequence == s])]) - own[np.argsort(offset[sequence == s])])


def test_mix_reaches_its_targets(docs, rows, empty):
    got = mixing.mix(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert {r["doc_id"]: r["size"] for r in got} == {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    assert all(r["source_size"] == sizes[r["source"]] for r in got)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert mixing.mix(empty).count() == 0


def test_source_targets_stop_at_three_readings():
    targets = mixing.source_targets({"b": 100, "a": 10, None: 90})
    assert targets == {"a": 30.0, "b": pytest.approx(68.0), None: pytest.approx(102.0)}


def test_route_prefers_documents_read_less():
    # The quota of "a" can be met from either pattern; reading the shared one leaves "b" to repeat its own.
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 5}, {"a": 10, "b": 15})
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 5}
    assert mixing.route({("a",): 4, ("a", "b"): 4}, {"a": 12, "b": 12}) == {("a",): 12, ("a", "b"): 12}


def test_shards(docs, rows, empty, tmp_path):
    got = sharding.write_shards(docs, 7, str(tmp_path / "a"), bucket_bytes=20_000).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got if r["text"]) == sorted((i, t) for i, t, _ in rows if t)
    counts, slots = Counter(r["shard"] for r in got), defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.write_shards(docs.repartition(2), 7, str(tmp_path / "b"), bucket_bytes=20_000)
    assert by_id(again, "shard", "slot") == {r["doc_id"]: (r["shard"], r["slot"]) for r in got}
    assert sharding.write_shards(empty, 7, str(tmp_path / "c")).count() == 0


def test_sharding_shuffles_the_texts_once(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sharding.in_random_order(docs.select("doc_id", "text"), 3, 17)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fisher_yates_is_even():
    rng = np.random.default_rng(4)
    seen = Counter(tuple(sharding.fisher_yates(3, rng).tolist()) for _ in range(6000))
    assert len(seen) == 6 and all(800 < n < 1200 for n in seen.values())


def plain_identifiers(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted((m.start(), personal_data.KINDS.index(kind), m.end()) for kind, m in found)


def test_plain_identifiers_match_their_patterns(docs, rows, empty):
    draw = random.Random(6)
    alphabet = ["a", "b_", "@", ".", "..", "-", " ", "+1", "4111 1111 1111 1111", "10.0.0.255", "1", "999", "(", ")", "é", "x@y.z"]
    texts = {20_000 + i: "".join(draw.choices(alphabet, k=draw.randrange(1, 14))) for i in range(4000)}
    texts |= {i: t or "" for i, t, _ in rows}
    for text in texts.values():
        base, _ = personal_data.find_identifiers(text)
        assert [(a, personal_data.KINDS.index(k), b) for a, b, k in base] == plain_identifiers(text), text
    got = by_id(personal_data.find_personal_data(docs), "base_sha256")
    listed = {i: ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in plain_identifiers(texts[i])) for i, _, _ in rows}
    assert got == {i: (hashlib.sha256(x.encode()).hexdigest(),) for i, x in listed.items()}
    assert personal_data.find_personal_data(empty).count() == 0


@pytest.mark.parametrize("text, kind, source", [
    # Identifiers made up for the test.
    ("é write to jo.doe [at] mail [dot] example [dot] com now", "email", "jo.doe [at] mail [dot] example [dot] com"),
    ("write jo.doe at example dot com, please", "email", "jo.doe at example dot com"),
    ("write jo.doe at example.com, please", "email", "jo.doe at example.com"),
    ("host 10.0.0.seven is up", "ip", "10.0.0.seven"),
    ("host 10 dot 0 dot 0 dot 7 is up", "ip", "10 dot 0 dot 0 dot 7"),
    ("card four one one one 1111 1111 one one one one ok", "card", "four one one one 1111 1111 one one one one"),
    ("mail jо@exаmple.com today", "email", "jо@exаmple.com"),
    ("call +1 five five five 010 0123 4", "phone", "+1 five five five 010 0123 4"),
    ("jo​hn@exam​ple.com", "email", "jo​hn@exam​ple.com"),
    ("ask jane [dot] doe@example.com", "email", "jane [dot] doe@example.com"),
    ("host 10.0.0.1７ is up", "ip", "10.0.0.1７"),
    ("ask jo dot doe at example.com", "email", "jo dot doe at example.com"),
])
def test_disguised_identifiers_map_to_the_source(text, kind, source):
    _, every = personal_data.find_identifiers(text)
    assert (kind, source) in [(k, text[a:b]) for a, b, k in every]


def test_plain_prose_has_no_disguised_identifiers():
    assert personal_data.find_identifiers("Meet me at noon. One two three dot dot. We were at home at 5 [at best].")[1] == []
    assert personal_data.find_identifiers("The \u017feven f\u0130ve men.")[1] == []
    for text in ("Visit us at www.example.com today", "They stayed at home.Then they left", "We met 7 at home.then 8"):
        assert personal_data.find_identifiers(text)[1] == []


def test_repeated_passages_stay_in_one_document(spark, docs, empty):
    draw = random.Random(8)
    sentence = lambda: " ".join(f"w{draw.randrange(9000)}" for _ in range(12)) + "."
    passage = [sentence() for _ in range(6)]
    texts, own = {}, {}
    for i in range(30):
        before, after = [sentence() for _ in range(3)], [sentence(), "A common line."]
        own[i] = " ".join(before) + "\n" + " ".join(after)
        texts[i] = " ".join(before) + "\n" + (" ".join(passage) + " " if i % 3 else "") + " ".join(after)
    frame = spark.createDataFrame([*texts.items(), (99, None), (98, "")], "doc_id long, text string")
    got = by_id(line_duplicates.drop_repeated_lines(frame), "text", "removed_words")
    assert got.pop(99) == (None, 0) and got.pop(98) == ("", 0)
    assert got == {i: (own[i], 72) if i % 3 and i > 1 else (texts[i], 0) for i in texts}
    assert line_duplicates.drop_repeated_lines(empty).count() == 0
    assert line_duplicates.drop_repeated_lines(docs).count() == docs.count()


def test_aligned_blocks_are_common_runs():
    draw = random.Random(9)
    for _ in range(300):
        a, b = ([draw.randrange(12) for _ in range(draw.randrange(15))] for _ in range(2))
        last = 0
        for start, end in line_duplicates.aligned_blocks(a, b):
            at = next(i for i in range(last, len(a)) if a[i:i + end - start] == b[start:end])
            last = at + end - start
    assert line_duplicates.aligned_blocks([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 3), (4, 5)]


def test_blocks_of_lines_that_first_occur_apart_are_found(spark):
    short = [f"{x} two three four five six." for x in "abcd"]
    rest = "Nothing else is shared here."
    texts = [*(f"{x} own{i}." for i, x in enumerate(short)), " ".join(["Start.", *short]), " ".join([*short, rest])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(line_duplicates.drop_repeated_lines(frame), "text", "removed_words")
    assert got == {**{i: (t, 0) for i, t in enumerate(texts)}, 5: (rest, 24)}


def test_no_copy_of_a_shared_block_is_left():
    repeated = lambda a, b, least: line_duplicates.repeated_in(a, [x % 5 + 1 for x in a], b, [x % 5 + 1 for x in b], least)
    passage = [14, 24, 34]
    assert repeated([1, *passage, 2, *passage, 3], [5, *passage, 6, *passage, 7, *passage, 8], 15) == [1, 2, 3, 5, 6, 7, 9, 10, 11]
    draw = random.Random(10)
    for _ in range(500):
        a, b = ([draw.randrange(9) for _ in range(draw.randrange(25))] for _ in range(2))
        cut = repeated(a, b, 8)
        held = {tuple(a[i:j]) for i in range(len(a)) for j in range(i + 1, len(a) + 1)}
        common = lambda x: [range(i, j) for i in range(len(x)) for j in range(i + 1, len(x) + 1)
                            if tuple(x[i:j]) in held and sum(n % 5 + 1 for n in x[i:j]) >= 8]
        assert not common([x for i, x in enumerate(b) if i not in cut])
        assert bool(cut) == bool(common(b))


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.dtypes == docs.dtypes and 0 < out.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0


def test_different_long_words_stay_apart(spark):
    # Made-up words that differ in every letter, by a pattern that makes sums of powers equal.
    pattern = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join("ab"[x ^ turn] for x in pattern) for turn in (0, 1))
    rest = " ".join(f"word{i}" for i in range(40))
    texts = spark.createDataFrame([(1, f"{one} {rest}."), (2, f"{other} {rest}.")], "doc_id long, text string")
    same = near_duplicates.near_duplicates(texts, near_duplicates.Likeness(words=1, percent=96))
    assert [r.kept for r in same.collect()] == [True, True]
    assert [r.removed_words for r in line_duplicates.drop_repeated_lines(texts).collect()] == [0, 0]


def test_range_hashes_tell_ranges_apart():
    draw = np.random.default_rng(4)
    data = draw.integers(97, 99, 5000).astype(np.uint8)
    starts = draw.integers(0, 4000, 20_000)
    ends = starts + np.where(draw.random(20_000) < 0.1, draw.integers(0, 900, 20_000), draw.integers(0, 20, 20_000))
    known = {}
    for code, a, b in zip(range_hashes(data, starts, ends).tolist(), starts, ends):
        assert known.setdefault(code, bytes(data[a:b])) == bytes(data[a:b])
    assert len(known) == len(set(known.values()))


def test_stop_words_are_asked_for_in_known_languages_only(spark):
    # Made-up texts without a stop word, and one whose stop words have capitals.
    words = " ".join(f"sana{i}" for i in range(30))
    rows = [(1, words, "fi"), (2, words, "en"), (3, words, None), (4, words + " THE OF", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert by_id(quality_rules.apply_quality_rules(docs), "kept") == {1: (True,), 2: (False,), 3: (True,), 4: (True,)}
    assert by_id(quality_rules.apply_quality_rules(docs.drop("lang")), "kept")[1] == (False,)
