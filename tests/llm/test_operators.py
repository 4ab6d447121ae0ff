"""Training-data operators against brute force, round trips and held-out accuracy.

All texts, vectors and pages are made up for the tests.
"""

import base64
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelens.llm import sentence_pieces, token_store, warc
from ridelens.llm.language_model import score_texts
from ridelens.llm.line_windows import remove_repeated_lines
from ridelens.llm.order_minhash import as_text, likeness, order_minhash
from ridelens.llm.ordinal_quality import fit_quality_model, grade_columns
from ridelens.llm.packing import hilbert_keys, pack_documents
from ridelens.llm.sentence_pieces import decode_pieces, encode_pieces
from ridelens.llm.similarity_join import similar_documents
from ridelens.llm.token_store import read_token_store, write_token_store
from ridelens.llm.vector_search import top_products
from ridelens.llm.warc import read_records, write_archives

DOCS = "doc_id bigint, text string, gone string, id bigint, tokens string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    pick = random.Random(1)
    words = ["".join(pick.choices("aeionrst", k=pick.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(60)]
    near = texts[0].split() + pick.choices(words, k=150)
    return texts + [
        " ".join(near), " ".join([*near[:-2], "other", "end"]), texts[3], texts[3], None, "", "  \n ", "one",
        "É<|endoftext|>'s x.y, 12 3\tß.", "a  b\0 ▁ c", " ".join(words * 60),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows included: null and empty texts, copies, one very long text, and columns with names used inside."""
    return spark.createDataFrame([(i, t, "g", -i, "t") for i, t in enumerate(_texts())], DOCS).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _encoded(text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [end]


def test_token_store_gives_back_ids_by_key(spark, docs, empty, tmp_path):
    manifest = write_token_store(docs, str(tmp_path / "store"), TOKENIZER, end_id=2)
    keys = docs.select("doc_id").union(spark.createDataFrame([(10**6,), (None,)], "doc_id bigint"))
    found = {r.doc_id: r for r in read_token_store(manifest, keys).collect()}
    start = 0
    for i, text in enumerate(_texts()):
        ids = _encoded(text, 2)
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert len(found) == len(_texts())
    nothing = write_token_store(empty, str(tmp_path / "empty"), TOKENIZER, end_id=2)
    assert read_token_store(nothing, docs).count() == 0


def test_packed_pieces_hold_every_id_once_without_padding(docs, empty):
    pieces = pack_documents(docs, TOKENIZER, end_id=1, length=64).collect()
    for i, text in enumerate(_texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(_encoded(text, 1), "<u4").tobytes()
        assert [p.start for p in own] == list(itertools.accumulate([0] + [p.length for p in own[:-1]]))
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        own = list(own)
        assert [p.offset for p in own] == list(itertools.accumulate([0] + [p.length for p in own[:-1]]))
        assert sum(p.length for p in own).bit_count() == 1
    assert pack_documents(empty, TOKENIZER).count() == 0


def test_hilbert_keys_visit_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    path = points[np.argsort(hilbert_keys(points, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_similar_documents_equal_brute_force(docs, empty):
    sets = []
    for text in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root)
    assert similar_documents(empty).count() == 0


def test_later_passages_go_and_the_rest_stays(spark, empty):
    passage = "\n".join(f"this is line {i} of a passage that many share" for i in range(5))
    rows = [(2, f"own start\n{passage}\nown end"), (1, f"first\n{passage}"), (3, "a\nb\nc"), (4, "a\nb\nc"), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "g", -i, "t") for i, t in rows], DOCS)
    found = remove_repeated_lines(docs, report="removed")
    assert found.columns == [*docs.columns, "removed"]
    assert {r.doc_id: (r.text, r.removed, r.id) for r in found.collect()} == {
        i: ("own start\nown end" if i == 2 else t, 5 if i == 2 else 0, -i) for i, t in rows}
    assert remove_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("end", [" ", "? ", "! ", "\n"])
def test_fifty_repeated_words_are_found_in_running_text(spark, end):
    """Made-up passages in two long sentences, each set into other texts at another place."""
    pick = random.Random(3)

    def text(n):
        return " ".join("".join(pick.choices("ABCDÄЖ" if n % 2 else "abcdäж", k=6)) for _ in range(n))

    passages = [text(25) + end + text(25) for _ in range(20)]
    rows = [(i, f"{text(pick.randint(1, 30))} {p} {text(pick.randint(1, 30))}") for i, p in enumerate(passages * 2)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, whole in rows:
        if i < 20:
            assert found[i] == whole
        else:
            before, after = whole.split(passages[i - 20])
            assert found[i].startswith(before) and found[i].endswith(after) and len(found[i]) < len(whole) - 60


def test_repeated_runs_of_short_lines_go(spark):
    menu = "".join(f"item {i}\n\n" for i in range(12))
    docs = spark.createDataFrame([(1, menu), (2, f"top\n{menu}end"), (3, "item 1\nitem 2\nitem 3\nitem 4\n")], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {1: menu, 2: "top\n\nend", 3: "item 1\nitem 2\nitem 3\nitem 4\n"}


def test_archives_give_back_pages(spark, tmp_path):
    rows = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\n" * 9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in read_records(write_archives(pages, str(tmp_path / "a"))).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        holder = max(j for j, _, h in rows if (h or "") == (html or ""))
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (found[i].payload_bytes, found[i].refers_to) == (len(data), None if i == holder else holder)
        assert found[i].payload == (data if i == holder else None)
    assert read_records(write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_stored_bytes_set_the_number_of_reading_tasks(spark, docs, tmp_path, monkeypatch):
    index = write_archives(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html")),
                           str(tmp_path / "archives"))
    manifest = write_token_store(docs, str(tmp_path / "store"), TOKENIZER, end_id=2)
    for module, read in ((warc, lambda: read_records(index)), (token_store, lambda: read_token_store(manifest, docs))):
        assert read().rdd.getNumPartitions() == 1
        monkeypatch.setattr(module, "TASK_BYTES", 4000)
        assert read().rdd.getNumPartitions() > 3 and read().count() == len(_texts())


def test_top_products_equal_brute_force(spark):
    random_ = np.random.default_rng(0)
    vectors = {i: random_.normal(size=8).round(1).tolist() for i in range(1500)}
    odd = {1500: None, 1501: [1.0, None], 1502: [float("nan")] * 8, 1503: [1.0], 1504: []}
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(1024 * np.float32(v).astype(float)) for i, v in (vectors | {1503: [1.0] + [0.0] * 7, 1504: [0.0] * 8}).items()}
    found = sorted(tuple(r) for r in top_products(df, df.where("vec_id % 100 = 0"), k=3).collect())
    expected = []
    for q in range(0, 1500, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:3]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == expected


def _best(rows, k):
    """Every hundredth vector's best others in whole numbers of any size, held within 64 bits; each query counts once."""
    whole = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows]
    found = []
    for q, a in sorted({(i, tuple(v)) for i, v in whole if i % 100 == 0}):
        scores = [(-min(max(sum(x * y for x, y in zip(a, b)), -2**63), 2**63 - 1), i) for i, b in whole if i != q]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_top_products_of_repeated_rows_and_huge_numbers(spark):
    """Made-up vectors; queries come twice, as the same or another vector, and scores pass 2**53 and 2**63."""
    random_ = np.random.default_rng(4)
    rows = [(i, random_.normal(size=8).tolist()) for i in range(900)]
    repeated = rows + [rows[100], rows[100], rows[7], (200, rows[5][1])]
    mixed = [(i, [x * 10.0 ** (i % 11) for x in v]) for i, v in rows] + [(900, [-1e30] * 8), (901, [1e38] + [0.0] * 7)]
    for case in (repeated, mixed):
        df = spark.createDataFrame(case, "vec_id bigint, embedding array<float>").repartition(3)
        assert sorted(tuple(r) for r in top_products(df, df.where("vec_id % 100 = 0"), k=5).collect()) == _best(case, 5)


def test_fingerprints_follow_order_and_edits(docs):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:190] + ["new"]), " ".join(words[100:] + words[:100]), " ".join(words[::-1]), "", None]
    df = docs.sparkSession.createDataFrame([(texts[0], t) for t in texts + texts[:1]], "a string, b string")
    a, b = order_minhash(F.col("a")), order_minhash(F.col("b"))
    near = [r[0] for r in df.select(likeness(a, b)).collect()]
    assert near[0] == near[6] == 1 and near[0] > near[1] > near[2] > near[3] and near[4] == near[5] == 0
    same = docs.select("text", as_text(order_minhash(F.col("text"))).alias("f")).collect()
    assert len({r.f for r in same if r.text == _texts()[3]}) == 1


def _plain_fingerprint(words):
    """The 64 bins worked out one after the other, with the hash that Spark uses."""
    def hashed(*values):
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest(v, seed)
        return seed

    seen, bins = {}, {}
    for i in range(max(len(words) - 2, 1) if words else 0):
        kmer = hashed(*[w.encode() for w in words[i:i + 3]]) >> 28
        seen[kmer] = seen.get(kmer, -1) + 1
        element = hashed(kmer.to_bytes(8, "little"), seen[kmer].to_bytes(4, "little")) >> 28
        bins.setdefault(element >> 30, []).append((element, i))
    marks = []
    for number, elements in sorted(bins.items()):
        in_text = sorted(sorted(elements)[:2], key=lambda e: e[1])
        marks.append(number << 18 | hashed(*[e.to_bytes(8, "little") for e, _ in in_text]) >> 46)
    return marks


def test_fingerprints_equal_plain_ones(spark, docs, empty):
    texts = [*_texts(), "a b " * 300, "大きな書店で 買う book"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, marks in rows.select("text", order_minhash(F.col("text"))).collect():
        assert marks == _plain_fingerprint(re.findall("[\u3040-\u30ff\u4e00-\u9fff]|[^\\s\u3040-\u30ff\u4e00-\u9fff]+", text or "", re.A))
    assert empty.select(order_minhash(F.col("text"))).count() == 0


def test_fingerprints_of_texts_without_spaces_bear_a_changed_character(spark):
    text = "".join(chr(0x4E00 + x) for x in np.random.default_rng(3).integers(0, 3000, 2000))
    a, b = order_minhash(F.col("a")), order_minhash(F.col("b"))
    assert spark.createDataFrame([(text, text[:900] + "一" + text[901:])], "a string, b string").select(likeness(a, b)).first()[0] > 0.9


def test_pieces_equal_the_library_and_decode(docs, empty):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in decode_pieces(encode_pieces(docs, PIECES), PIECES).collect():
        text = _texts()[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text)
        assert r.text == text.replace("▁", " ")
    assert encode_pieces(empty, PIECES).count() == 0


def test_piece_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CACHED_PAIRS", 50)
    segmenter = sentence_pieces.Segmenter(sentence_pieces.Pieces(PIECES))
    fresh = [sentence_pieces.Segmenter(segmenter.pieces).segment(w) for w in ("▁" + "reiteration", "▁" + "reiterates")]
    assert [segmenter.segment(w) for w in ("▁reiteration", "▁reiterates")] == fresh
    for word in (_texts()[0] + " " + _texts()[1]).split():
        segmenter.segment("▁" + word)
        assert 0 < len(segmenter.beside) <= 50


def test_quality_model_tells_held_out_grades(spark, empty):
    pick = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = pick.choices(words, k=pick.randint(5, 60))
        rows.append((i, " ".join(text + ["vile"]) if i % 3 == 0 else " ".join(text).upper() if i % 3 == 1 else " ".join(text)))
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id bigint, text string")
    ratings = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = fit_quality_model(docs, ratings)
    found = {r.doc_id: r.g for r in docs.select("doc_id", grade_columns(docs, model).alias("g")).collect()}
    right = [round(found[i].expected_grade) == i % 3 for i in range(400, 600)]
    assert sum(right) >= 0.9 * len(right) and len(found) == 602
    with pytest.raises(ValueError):
        fit_quality_model(docs, ratings.limit(0))


def test_language_model_learns_order(spark, empty):
    """Made-up languages: words of one never follow words of the other."""
    pick = random.Random(3)
    speech = [[f"{c}{i}{c}" for i in range(30)] for c in "ab"]
    rows = [(i, " ".join(pick.choices(speech[i % 2], k=40))) for i in range(400)] + [(400, None), (401, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    assert len(found) == 402 and found[400].n_tokens == 1 and found[401].n_tokens == 2
    assert found[0].train_tokens == sum(len((t or "").split()) + 1 for i, t in rows if i % 10)
    held_out = [found[i] for i in range(0, 400, 10)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_learns_from_all_places_and_lengths(spark):
    """Made-up languages, stored one after the other, and texts of over 20,000 words."""
    pick = random.Random(4)

    def text(c, n):
        start = pick.randrange(30)
        return " ".join(f"{c}{(start + i) % 30}{c}" for i in range(n))

    late = [(i, text("a", 30)) for i in range(2500)] + [(i, text("b", 30)) for i in range(2500, 2800)]
    for rows, first in ((late, 2500), ([(i, text("a", 21000)) for i in range(11)], 0)):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
        found = score_texts(docs, F.col("doc_id") % 10 == 0).where(f"held_out AND doc_id >= {first}")
        score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
        assert score > 0.5 * base, (first, score / base)


def test_language_model_counts_and_probabilities(spark):
    """Base scores and known tokens by plain counting, and probabilities that add up to 1 over all next units."""
    from ridelens.llm import language_model as lm

    texts = [(i, t) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame([*texts, texts[3], (None, "one ONE"), (4, "another text")], "doc_id bigint, text string")
    found = score_texts(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == 1).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), ""]) for i, t in map(tuple, docs.collect())]
    counts = {}
    for word in itertools.chain(*(words for i, words in rows if (i or 0) % 5 != 1)):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    expected = [(i, len(words), sum(w in counts for w in words),
                 round(sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words), 4))
                for i, words in rows]
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.train_tokens == total and r.score < 0 for r in found)

    frequency = np.random.default_rng(1).dirichlet(np.ones(lm.UNITS))
    trainer = lm.Trainer(lm.LogBilinear.start(frequency), frequency, rate=0.1)
    trainer.learn(np.random.default_rng(2).integers(0, 300, 50_000).astype(np.uint16))
    sequences = [np.array([7, 9, unit, 0], np.uint16) for unit in range(lm.UNITS)]
    next_ones = trainer.model.log10(np.concatenate(sequences)).reshape(-1, 4)[:, 2]
    assert np.isclose((10 ** next_ones).sum(), 1, atol=1e-3)


def test_language_model_without_texts(spark, empty):
    assert score_texts(empty, F.lit(False)).count() == 0
