"""Corpus operators on small tables made up for the tests."""

import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercata.llm import chat_views, components, exact_copies, mixing, near_duplicates, packing, piece_dropout, quality_rules, repeated_lines
from mercata.llm.hashing import mix

WORDS = [a + b for a, b in itertools.product("bdfglmnprst", ["an", "el", "ix", "or", "um", "yth"])]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


def table(spark, texts, source="a"):
    rows = [(k, t, "en", source if isinstance(source, str) else source[k], None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \t\n", "one", "one", "ONE", "x" * 70_000, "Ünï \U0001F600 ▁mark", "a  b   c ", "<|im_end|>"]


def jaccard_components(texts, n, threshold):
    """Smallest reachable index by comparing every pair of word-run sets."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= threshold * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("most_frequent", [1000, 30])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, most_frequent):
    monkeypatch.setattr(near_duplicates, "MOST_FREQUENT", most_frequent)
    texts = list(ODD)
    for seed in range(12):
        base = prose(seed, 150 + seed)
        texts.append(" ".join(base))
        for edits in (1, 3, 6, 9):
            copy = list(base)
            for k in random.Random(100 * seed + edits).sample(range(len(copy)), edits):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    docs = table(spark, texts).withColumn("digest", F.lit("another column"))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    roots, sizes = jaccard_components(texts, 4, 80)
    assert [got[k].component_id for k in range(len(texts))] == roots
    assert [got[k].n_shingles for k in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    base = prose(1, 200)
    texts = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(30)] + [" ".join(prose(2, 200))]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert got == {k: 0 for k in range(30)} | {30: 30}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits_from, block", [((3,), 256), ((4, 9), 2), ((8, 64), 256)])
def test_line_links_match_all_pairs(spark, monkeypatch, edits_from, block):
    monkeypatch.setattr(repeated_lines, "BLOCK_LINES", block)
    rng = random.Random(len(edits_from))
    lines = ["", "a", "ab", "b", "A ", "0123456789", "1 2 3", "1 2 4", "1 2 2 3"]
    for seed, length in enumerate([3, 5, 8, 9, 10, 30, 64, 70]):
        line = prose(seed, length)
        for _ in range(6):
            words = list(line)
            for _ in range(rng.randint(0, 3)):
                k = rng.randrange(len(words))
                words[k : k + 1] = rng.choice([[], ["z"], [words[k], "q"], [words[k] + "s"]])
            lines.append(" ".join(words))
    texts = ["\n".join(lines[k : k + 3]) for k in range(0, len(lines), 3)] + [None, "", "\n\n"]
    classes = repeated_lines.line_classes(table(spark, texts), edits_from).collect()
    first = {}
    for doc, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line.strip().lower(), (doc, k))
    want = {place: 0 for place in first.values()}
    for a, b in itertools.combinations(first, 2):
        one, two = a.split(" "), b.split(" ")
        if distance(one, two) <= sum(min(len(one), len(two)) >= least for least in edits_from):
            want[first[a]] += 1
            want[first[b]] += 1
    root = {place: place for place in first.values()}
    for a, b in itertools.combinations(first, 2):
        one, two = a.split(" "), b.split(" ")
        if distance(one, two) <= sum(min(len(one), len(two)) >= least for least in edits_from):
            low, high = sorted((root[first[a]], root[first[b]]))
            root = {place: low if r == high else r for place, r in root.items()}
    assert {tuple(r.place): r.links for r in classes} == want and max(want.values()) > 2
    assert {tuple(r.place): tuple(r["class"]) for r in classes} == root


def test_links_of_a_large_group_of_lines_grow_with_its_size(spark, monkeypatch):
    links = []
    monkeypatch.setattr(repeated_lines, "components", lambda x: links.append(x.where("a != b").distinct().count()) or components.components(x))
    line = prose(1, 12)
    texts = [" ".join([*line[: k % 3], f"new{k}", *line[k % 3 + 1 :]]) for k in range(300)]
    classes = repeated_lines.line_classes(table(spark, texts)).collect()
    assert {(r.place.doc_id, r["class"].doc_id, r.links) for r in classes} == {(k, k % 3, 99) for k in range(300)}
    assert links[0] <= 2 * len(texts)


def test_near_lines_that_repeat_a_word_are_counted_once(spark):
    texts = [" ".join([f"{name}{k}", *[f"word{k}"] * 99]) for k in range(20) for name in ("one", "two")]
    assert [r.links for r in repeated_lines.line_classes(table(spark, texts)).collect()] == [1] * 40


def test_texts_of_lines_that_meet_no_other_stay(spark):
    lines = table(spark, ["a line"] * 2000).select(F.struct("doc_id", F.lit(0).alias("line_no")).alias("place"), "text")
    found = {r.place.doc_id for r in repeated_lines._likely_places(lines, lines.where("place.doc_id % 20 = 0")).collect()}
    assert {k for k in range(0, 2000, 20)} <= found and len(found) < 600


def test_labels_of_components_are_not_broadcast(spark, monkeypatch):
    plans = []
    write = components.write_table
    monkeypatch.setattr(components, "write_table", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or write(df, name))
    links = spark.createDataFrame([(k, k + 1) for k in range(5)] + [(9, 8)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {(k, 0) for k in range(6)} | {(8, 8), (9, 8)}
    assert len(plans) > 2 and not any("BroadcastHashJoin" in plan for plan in plans)


@pytest.mark.parametrize("most_frequent", [1000, 1])
def test_every_document_with_a_repeated_line_is_named(spark, tmp_path, monkeypatch, most_frequent):
    monkeypatch.setattr(repeated_lines, "MOST_FREQUENT", most_frequent)
    passage = " ".join(prose(1, 60))
    texts = [f"{' '.join(prose(2, 20))}\n{passage}", passage, None, f"{passage}s\n\n{passage.upper()}", " ".join(prose(3, 20))]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = repeated_lines.repeated_lines(spark, str(tmp_path)).collect()
    got = {(r.doc_id, r.line_no): (r.class_doc_id, r.class_line_no, r.copies, r.links, r.kept) for r in rows}
    assert len(rows) == len(got) and got == {
        (0, 0): (0, 0, 1, 0, True), (0, 1): (0, 1, 3, 1, True), (1, 0): (0, 1, 3, 1, False),
        (3, 0): (0, 1, 1, 1, False), (3, 2): (0, 1, 3, 1, False), (4, 0): (4, 0, 1, 0, True),
    }


def test_repeated_lines_go_but_copies_stay_whole(spark):
    own = ["\n".join(" ".join(prose(10 * k + j, 12)) for j in range(4)) for k in range(3)]
    notice = "all rights reserved by the people who wrote this"
    texts = [f"{own[0]}\n{notice}", f"{own[1]}\n{notice}!", own[0], f"{own[2]}\nagain and again\nagain and again", None, ""]
    docs = table(spark, texts).withColumn("links", F.lit(1))
    out = repeated_lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {0: texts[0], 1: own[1], 2: own[0], 3: f"{own[2]}\nagain and again", 4: None, 5: ""}


def test_only_copies_of_one_document_keep_repeated_lines(spark):
    a, b, c = ([" ".join(prose(10 * k + j, 12)) for j in range(6)] for k in range(3))
    new = " ".join(prose(99, 12))
    texts = ["\n".join(x) for x in (a, [*b, a[0]], [*a[:3], *b[:3]], [a[1], new], [*b, a[0]], [*a, "the end"], c, c[::-1])]
    out = repeated_lines.drop_repeated_lines(table(spark, texts))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == dict(enumerate([texts[0], "\n".join(b), "", new, "\n".join(b), texts[5], texts[6], ""]))
    kept = {r.doc_id for r in near_duplicates.near_duplicates(out).where("kept and n_shingles > 0").collect()}
    assert kept == {0, 1, 3, 6}


def test_mix_meets_targets(spark):
    texts = [" ".join(prose(k, 1 + k % 40)) for k in range(400)] + ["", None]
    names = ["big" if k < 300 else "small" if k < 390 else None for k in range(402)]
    docs = table(spark, texts, names).select("doc_id", "source", mixing.word_count().alias("size"))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.lit(1))
    total = sources.agg(F.sum("source_size")).first()[0]
    targets = {r.source: r for r in mixing.fill_targets(sources, 1.2 * total, 2).collect()}
    small = sum(targets[s].source_size for s in ("small", None))
    assert targets["small"].target == 2 * targets["small"].source_size
    assert targets["big"].target == pytest.approx(1.2 * total - 2 * small)
    taken = mixing.take_words(docs, mixing.fill_targets(sources, 1.2 * total, 2), seed=3).collect()
    assert len(taken) == 402 and all(r.taken <= 2 * r.size for r in taken)
    for source, r in targets.items():
        assert abs(sum(t.taken for t in taken if t.source == source) - r.target) <= 1
    again = mixing.take_words(docs.repartition(5), mixing.fill_targets(sources, 1.2 * total, 2), seed=3).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in taken)


def test_mixed_documents_keep_their_columns(spark):
    docs = table(spark, [" ".join(prose(k, 20)) for k in range(40)], ["a"] * 30 + ["b"] * 10).withColumn("weight", F.lit("x"))
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert set(counts) == set(range(40)) and set(counts.values()) <= {1, 2}


@pytest.mark.parametrize("share", [0.3, 1.2, 1.7])
def test_mixed_documents_hold_the_target_words(spark, share):
    docs = table(spark, [" ".join(prose(k, 20)) for k in range(600)], ["a"] * 400 + ["b"] * 200)
    out = mixing.mix_documents(docs, share=share, exponent=1.0)
    got = {r.source: 20 * r["count"] for r in out.groupBy("source").count().collect()}
    assert got == {"a": pytest.approx(share * 8000, abs=20), "b": pytest.approx(share * 4000, abs=20)}


def test_pieces_without_dropout_are_those_of_the_library():
    import sentencepiece

    path = piece_dropout.default_model()
    texts = [t for t in ODD if t is not None and "▁" not in t] + [" ".join(prose(k, 50)) for k in range(5)] + ["日本語 aaaaaaaaa\n\tb", " "]
    model = piece_dropout.PieceModel(path)
    ids, bounds = model.encode(pa.array(texts), np.zeros(len(texts), np.uint64), 0.0)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)


def slow_dropout(model, word, key, dropout):
    """One merge at a time on the word after a space, skipping merges by the same keyed hash."""
    text = " " + word
    parts = [(k, k + 1, int(model.characters[ord(c)])) for k, c in enumerate(text)]
    while True:
        best = None
        for k, (one, two) in enumerate(zip(parts, parts[1:])):
            rank, made = model._lookup(np.array([one[2]]), np.array([two[2]]))
            end = np.uint64(two[1] if two[1] < len(text) else 0)
            spot = (np.uint64(one[0]) << np.uint64(42)) + (np.uint64(two[0]) << np.uint64(21)) + end
            drawn = mix(np.array([spot]) * np.uint64(0x9E3779B97F4A7C15) ^ key)[0]
            if rank[0] < np.iinfo(np.int32).max and drawn >= np.uint64(int(dropout * 2**64)) and (best is None or rank[0] < best[0]):
                best = rank[0], k, int(made[0])
        if best is None:
            return [p[2] for p in parts]
        _, k, made = best
        parts[k : k + 2] = [(parts[k][0], parts[k + 1][1], made)]


def test_dropout_matches_one_merge_at_a_time():
    model = piece_dropout.PieceModel(piece_dropout.default_model())
    words = ["international", "understanding", "the", "tokenization", "electroencephalogram"]
    keys = mix(np.arange(1, 6, dtype=np.uint64))
    ids, bounds = model.encode_words(pa.array(words), keys, 0.3)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [slow_dropout(model, w, k, 0.3) for w, k in zip(words, keys)]


def test_reused_encodings_are_those_of_each_occurrence(monkeypatch):
    monkeypatch.setattr(piece_dropout, "WORDS_AT_ONCE", 16)
    model = piece_dropout.PieceModel(piece_dropout.default_model())
    words = ["international", "the", "aaaaaaa", "the", "understanding"] * 20
    keys = mix(np.arange(1, 4, dtype=np.uint64))
    ids, bounds = model.encode(pa.array([" ".join(words)] * 3), keys, 0.1)
    for text, key in enumerate(keys):
        own = mix(key + mix(np.arange(len(words), dtype=np.uint64)))
        want = [slow_dropout(model, w, k, 0.1) for w, k in zip(words, own)]
        assert ids[bounds[text] : bounds[text + 1]].tolist() == list(itertools.chain(*want))


def test_memory_for_encoding_does_not_grow_with_the_batch(spark):
    class Table:
        """Stands for a DataFrame and hands out the task's function."""

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    text = " ".join(prose(1, 20_000))
    batch = pa.record_batch({"doc_id": range(30), "text": [text] * 30})
    run = piece_dropout.encode_pieces(Table())
    piece_dropout._load(piece_dropout.default_model())
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in run(iter([batch]))) == 30
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_any_merge_may_be_skipped_under_any_seed(spark):
    docs = table(spark, ["tokenization"] * 300)
    coded = [[tuple(r.ids) for r in piece_dropout.encode_pieces(docs, seed=s).orderBy("doc_id").collect()] for s in (1, 2)]
    assert coded[0] != coded[1] and all(len(set(x)) > 20 for x in coded)
    # A document that the mix repeats is cut differently each time.
    again = piece_dropout.encode_pieces(spark.createDataFrame([(7, "tokenization " * 9)] * 5, "doc_id long, text string").coalesce(1))
    assert len({tuple(r.ids) for r in again.collect()}) == 5


def test_dropout_varies_pieces_and_decodes(spark):
    texts = ODD + [" ".join(["international understanding"] * 40)]
    docs = table(spark, texts)
    coded = piece_dropout.encode_pieces(docs, dropout=0.3).cache()
    assert {r.doc_id: r.text for r in piece_dropout.decode_pieces(coded).collect()} == {k: t or "" for k, t in enumerate(texts)}
    checked = piece_dropout.encode_pieces(docs, dropout=0.3, check=True)
    assert [r.restored for r in checked.collect()] == [True] * len(texts)
    same = piece_dropout.encode_pieces(docs.repartition(3), dropout=0.3)
    assert coded.exceptAll(same).count() == 0
    plain = piece_dropout.encode_pieces(docs, dropout=0.0).where("doc_id = 10").first().ids
    assert len(coded.where("doc_id = 10").first().ids) > len(plain)


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(5)
    lengths = np.array([rng.randint(1, 64) for _ in range(300)])
    room, rows = [], []
    for piece in sorted(range(300), key=lambda k: -lengths[k]):
        fits = [r for r in room if r >= lengths[piece]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - lengths[piece])
        rows += [] if fits else [piece]
    packed = packing.best_fit(lengths, 64)
    assert sorted(itertools.chain(*packed)) == list(range(300))
    assert sorted(64 - sum(lengths[r]) for r in packed) == sorted(room) and len(packed) == len(rows)


def test_packed_rows_give_the_documents_back(spark):
    texts = ODD + [" ".join(prose(k, 30 * k)) for k in range(12)]
    rows = packing.pack_documents(table(spark, texts), row_length=128).collect()
    coder = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    parts = {}
    for row in rows:
        ids, places = np.frombuffer(row.ids, np.uint16), np.frombuffer(row.position_ids, np.uint16)
        assert len(ids) == 128 and row.cumulative_lengths[-1] == row.n_tokens
        for segment, a, b in zip(row.segments, row.cumulative_lengths, row.cumulative_lengths[1:]):
            assert places[a:b].tolist() == list(range(segment.length))
            parts.setdefault(segment.doc_id, {})[segment.start] = ids[a:b]
    texts_back = {doc: coder.decode(np.concatenate([p[k] for k in sorted(p)]).tolist()) for doc, p in parts.items()}
    assert texts_back == {k: t for k, t in enumerate(texts) if t}


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(exact_copies.sha256(text), 1, 1)])
def test_copies_are_told_apart_by_their_bytes(spark, tmp_path, digest):
    texts = ODD + [f"text {k % 20}" for k in range(60)]
    path = str(tmp_path / "docs.parquet")
    table(spark, texts).repartition(3).write.parquet(path)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(spark, path, digest).collect()}
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault((t or "").lower() if (t or "").isascii() else t, []).append(k)
    assert got == {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}


def test_digest_state_lives_on(spark, tmp_path):
    path, checkpoint, output = (str(tmp_path / n) for n in ("docs", "checkpoint", "digests"))
    table(spark, ["a", "b"]).write.parquet(path)
    exact_copies.watch_digests(spark, path, checkpoint, output).collect()
    table(spark, ["c", "b", "a", "A"]).write.mode("append").parquet(path)
    got = exact_copies.watch_digests(spark, path, checkpoint, output, files_per_batch=1)
    assert sorted((r.n, r.keep_id) for r in got.collect()) == [(1, 0), (2, 1), (3, 3)]


def test_text_measures_and_adaptive_limits(spark):
    plain = [" ".join(prose(k, 60)) for k in range(150)]
    # Source b writes tables: bars are normal there and odd in a.
    tables = [" | ".join(a + b for a, b in zip(prose(1000 + k, 60), prose(2000 + k, 60))) for k in range(150)]
    texts = plain + tables + [" ".join(w + "%%%" for w in prose(5, 60)), " ".join(prose(6, 20) * 3), "one two", None, tables[0]]
    names = ["a"] * 150 + ["b"] * 150 + ["a"] * 5
    docs = table(spark, texts, names).withColumn("kept", F.lit("x"))
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert all(got[k].kept for k in range(300))
    assert not any(got[k].kept for k in range(300, 305))
    assert [got[k].base_failed for k in range(300, 305)] == [False, True, True, True, False]
    assert (got[300].n_symbols, got[301].n_repeat_words, got[303].n_words) == (180, 60, 0)


def test_every_speaker_is_the_assistant_once(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ana", "Hi"), (1, 2, "bo", "Hello <|im_end|>"), (1, 2, "bo", "Hello <|im_end|>"),
        (1, 3, None, None), (1, 70, "ana", "Bye"), (2, None, "cy", "Alone"), (3, 0, "system", "Nobody"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("part", F.lit(9))
    got = {(r.conv_id, r.speaker, r.part): r for r in chat_views.speaker_views(df).collect()}
    assert set(got) == {(1, s, p) for s in ("ana", "bo", "unknown") for p in (0, 1)} | {(2, "cy", -1)}
    view = got[1, "bo", 0]
    assert view.rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ana\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello <|im_end |><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    assert [view.rendered[m.start : m.end] for m in view.mask] == ["Hello <|im_end |><|im_end|>"]
    assert got[1, "bo", 1].mask == []


def test_empty_tables(spark, tmp_path):
    docs = table(spark, [])
    path = str(tmp_path / "none.parquet")
    docs.write.parquet(path)
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for out in (
        near_duplicates.near_duplicates(docs), repeated_lines.line_classes(docs), repeated_lines.drop_repeated_lines(docs),
        mixing.mix_documents(docs), piece_dropout.encode_pieces(docs), packing.pack_documents(docs),
        exact_copies.exact_copies(spark, path), quality_rules.judge_quality(docs), chat_views.speaker_views(turns),
    ):
        assert out.count() == 0
