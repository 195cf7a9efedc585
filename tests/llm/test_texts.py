"""Operators on texts, over small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import language, packing, pieces
from rivulet.llm.components import connected_components
from rivulet.llm.shingle_join import runs_needed, similar_texts, without_copies
from rivulet.llm.storage import Workspace
from rivulet.llm.toxicity import ExampleIndex, toxicity

DOCS = "doc_id long, text string, lang string, source string, node long"  # the last name clashes on purpose


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", None, 1) for i, t in enumerate(texts)], DOCS)


def prose(seed, n=60):
    numbers = random.Random(seed)
    return " ".join("".join(numbers.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def shingles(text):
    words = (text or "").lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (200, 200), (None, 3)]
    out = connected_components(spark.createDataFrame(edges, "src long, dst long"), Workspace(spark, "test"))
    found = {r.node: r.component for r in out.collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200}
    empty = spark.createDataFrame([], "src long, dst long")
    assert connected_components(empty, Workspace(spark, "test")).count() == 0


def test_similar_texts_match_brute_force(spark):
    base = [prose(i) for i in range(8)]
    texts = [*base, base[0], base[1] + " more", base[2].upper(), "one two", "one two", "", None, None, " \n ", prose(99, 9000)]
    numbers = random.Random(5)
    for _ in range(300):  # a family of near copies larger than a bucket
        words = base[3].split()
        words[numbers.randrange(60)] = "changed" + str(numbers.randrange(9))
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    links = [
        {j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)
    ]
    out = {r.doc_id: r for r in similar_texts(frame(spark, texts)).collect()}
    assert [out[i].n_links for i in range(len(texts))] == [len(x) for x in links]
    for i, near in enumerate(links):
        reach, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        assert out[i].class_id == min(reach)
    kept = without_copies(spark, frame(spark, texts), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "node"]
    assert kept.count() == len({r.class_id for r in out.values()})
    assert similar_texts(frame(spark, [])).count() == 0


def test_large_groups_that_share_half_of_their_words(spark):
    numbers = random.Random(4)
    common, texts = [f"c{i}" for i in range(60)], []
    for i in range(5000):
        texts.append(" ".join(common + ["".join(numbers.choices("abcdefgh", k=6)) for _ in range(56)]))
        if i % 50 == 0:  # the same with another last word
            texts.append(texts[-1] + "x")
    out = similar_texts(frame(spark, texts)).groupBy("n_links").count().collect()
    assert {r.n_links: r["count"] for r in out} == {0: 4900, 1: 200}


def test_runs_reach_the_recall_at_any_depth():
    assert [runs_needed(depth, 0.99) for depth in (1, 2, 3)] == [5, 8, 10]


def test_index_finds_the_exact_nearest_examples():
    numbers = random.Random(3)
    terms = [f"t{i}" for i in range(30)]
    draw = lambda: {t: numbers.randint(1, 4) for t in numbers.sample(terms, numbers.randint(1, 6))}
    vectors = [draw() for _ in range(400)]
    index = ExampleIndex(vectors, list(range(400)), [0] * 400, 400)
    dense = np.zeros((400, 30))
    for row, name in enumerate(index.names):
        ids, weights = index.weigh(vectors[name])
        dense[row, ids] = weights
    for _ in range(50):
        query = draw()
        ids, weights = index.weigh(query)
        _, scores = index.nearest(query, 7)
        assert np.allclose(scores, np.sort(dense[:, ids] @ weights)[::-1][:7])


def test_toxicity_learns_marked_words(spark):
    # Made-up insults stand for toxic language.
    texts = [prose(i) + (" zorkhead" if i % 4 == 0 else "") for i in range(200)] + ["", None, "zorkhead you zorkhead"]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 160)] + [(5, None)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity(frame(spark, texts), labels).collect()}
    assert len(out) == 203
    assert all((out[i].score >= 0.5) == (i % 4 == 0) for i in range(200))
    assert out[200].score == out[201].score < 0.5 < out[202].score
    assert out[202].evidence[0].label == 1
    nothing = toxicity(frame(spark, texts[:3]), labels.where("false")).collect()
    assert [r.score for r in nothing] == [0.5] * 3
    assert toxicity(frame(spark, []), labels).count() == 0


def test_language_by_profiles(spark):
    english, german = "the cat and the other thing that they have there", "der hund und die andere sache die sie dort haben"
    examples = spark.createDataFrame([(english, "en"), (german, "de"), (None, "de")], "text string, lang string")
    profiles = language.language_profiles(examples)
    docs = frame(spark, ["that other cat", "die andere und der", "", None, "12 !?", "the " * 50_000])
    found = [r.lang_pred for r in language.with_language(docs, profiles).orderBy("doc_id").collect()]
    assert found == ["en", "de", "und", "und", "und", "en"]
    assert language.with_language(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_corpora_in_one_or_no_known_language_stay(spark, tmp_path):
    texts = [prose(i) for i in range(20)] + ["12 !?", None]
    for name, lang in (("one", F.lit("en")), ("none", F.lit(None).cast("string"))):
        docs = frame(spark, texts).withColumn("lang", lang)
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        left = language.with_known_language(spark, docs, str(tmp_path / name))
        assert sorted(r.doc_id for r in left.collect()) == list(range(20))


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = [prose(i, 1 + i * i) for i in range(40)] + ["", None, "a  b \n c ", " x", "<|endoftext|> é 😀", "a b"] * 2
    out = packing.packed(frame(spark, texts)).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for row in out:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for n, row in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (n, at) and (n == 0 or row.length == 1024)
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : at].tobytes())
        assert at == len(ids)
    for rows in by_sequence.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 1024
    assert len(by_sequence) <= 1.05 * sum(r.length for r in out) / 1024 + 1
    assert packing.packed(frame(spark, [])).count() == 0


def test_packing_rounds_merge_what_cells_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "CELL", 50)
    sizes = np.random.default_rng(1).integers(1, 1025, 2000)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(sizes)], "item long, length long")
    out = packing.pack(rows).toPandas()
    assert sorted(out["item"]) == list(range(2000))
    ends = (out["offset"] + out["length"]).groupby(out["sequence_id"]).max()
    assert (ends == out.groupby("sequence_id")["length"].sum()).all() and ends.max() <= 1024
    assert len(ends) < 1.1 * sizes.sum() / 1024


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_come_back_and_chunks_change_nothing(spark, vocabulary):
    texts = ["hello  world", "", None, "日本語 ▁ 😀\n", prose(1, 400), "x" * 3000, " "]
    whole = pieces.encode_texts(frame(spark, texts), vocabulary)
    cut = pieces.encode_texts(frame(spark, texts), vocabulary, chunk=500)
    ids = lambda out: {
        i: b"".join(r.ids for r in sorted(rows, key=lambda r: r.chunk))
        for i in range(len(texts))
        for rows in [[r for r in out if r.doc_id == i]]
    }
    first, second = ids(whole.collect()), ids(cut.collect())
    coder = pieces.PieceCoder(vocabulary)
    score = lambda x: sum(coder.pieces[coder.spelled[i]][1] for i in np.frombuffer(x, "<u4") if i in coder.spelled)
    for i, text in enumerate(texts):
        for found in (first[i], second[i]):
            assert coder.unmarked(coder.decode(found))[1:] == (text or "")
        assert score(first[i]) == score(second[i])
        assert first[i] == second[i]
    assert pieces.decode_texts(cut, vocabulary).where("decoded <> text").count() == 0


def test_piece_ids_are_those_of_the_library(vocabulary):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coder = pieces.PieceCoder(vocabulary)
    texts = ["the international thing", "  two   spaces ", "日本語のテキスト 😀\n\tnaïve Übergröße", "donaudampfschifffahrt" * 6, "x" * 3001]
    for text in [*texts, " " * 77, prose(2, 300), prose(3, 300).replace(" ", "")]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == model.encode(text)


def test_chunks_of_long_texts_have_the_ids_of_the_library(spark, vocabulary):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["x" * 3001, " " * 200, "donaudampfschifffahrt" * 20, "日本語のテキスト 😀\n\tnaïve " * 20, prose(3, 300).replace(" ", "")]
    out = pieces.encode_texts(frame(spark, texts), vocabulary, chunk=50).orderBy("doc_id", "chunk").collect()
    assert all(r.restored for r in out) and max(r.chunk for r in out) == 60
    for i, text in enumerate(texts):
        assert np.frombuffer(b"".join(r.ids for r in out if r.doc_id == i), "<u4").tolist() == model.encode(text)


def test_long_texts_with_null_or_repeated_ids_stay_apart(spark, vocabulary):
    texts = [prose(seed, 300) for seed in range(4)]
    rows = [(i, t, "en", None, 1) for i, t in zip([None, None, 7, 7], texts, strict=True)]
    coder, found = pieces.PieceCoder(vocabulary), {}
    for r in pieces.encode_texts(spark.createDataFrame(rows, DOCS), vocabulary, chunk=500).orderBy("chunk").collect():
        found.setdefault((r.doc_id, r.row), []).append(r.ids)
    expected = [(i, coder.encode(t)) for i, t, *_ in rows]
    assert sorted(((i, b"".join(x)) for (i, _), x in found.items()), key=str) == sorted(expected, key=str)
