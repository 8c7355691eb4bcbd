"""What the corpus queries return for a small made-up folder of tables, against plain versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from marketlens.llm import queries

# Credentials below are made up for the tests.
TEXTS = [None, "", "one two", "the secret: 'abcdefghijkl' and AKIA" + "Q" * 14, "token = short, 0123456789abcdef0123, Pass_Word",
         "é password=" + "x" * 12 + " deadbeefdeadbeef", "a " * 3000, "<|endoftext|> within a text", "same words here again now", "same words here again now"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(7 * i + 1, t, [None, "en", "fr"][i % 3], "s", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    pages = [(1, "u", "p" * 200), (2, "u", "p" * 200), (3, None, None), (4, "u", "é")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = [(20 * i, [float(i % 7), 1.0, float(i)]) for i in range(60)] + [(7, None)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    items = [(1, "one two three"), (2, "same words"), (3, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids_of(name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {7 * i + 1: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def crc32(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize(("query", "window"), [(queries.packed_pieces, 2048), (queries.whole_document_windows, 4096)])
def test_pieces_and_their_places(spark, folder, query, window):
    expected, seen, filled = ids_of("word_bpe_49k.json", 1), dict.fromkeys(range(1, 7 * len(TEXTS), 7), 0), {}
    for r in query(spark, folder).orderBy("doc_id", "start").collect():
        assert r.start == seen[r.doc_id] and r.ids_crc32 == crc32(expected[r.doc_id][r.start:r.start + r.length])
        seen[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(ids) for i, ids in expected.items()}
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= window


def test_stored_tokens(spark, folder):
    start, rows = 0, []
    for doc_id, ids in ids_of("byte_bpe_50k.json", 0).items():
        rows.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, queries.stored_tokens(spark, folder).collect())) == rows


def test_secret_spans(spark, folder):
    assigned = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = {"assign": lambda t: [m for m in assigned.finditer(t) if len(m[2]) >= 12],
             "access": lambda t: [m for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18],
             "hex": lambda t: [m for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]}
    got = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        spans = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, find) in enumerate(kinds.items()) for m in find(text or "")]
        base = ",".join(s for _, _, s in sorted(spans))
        row = got[7 * i + 1]
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and set(filter(None, base.split(","))) <= set(row.spans.split(","))
        assert [row.n_assign, row.n_access, row.n_hex] == [base.count(kind) for kind in kinds]


def test_languages_of_held_out_documents(spark, folder):
    got = {r.doc_id: r for r in queries.predicted_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in got.items()} == {7 * i + 1: zlib.crc32(str(7 * i + 1).encode()) % 5 == 0 for i in range(len(TEXTS))}
    assert all(got[i].lang_pred == "und" for i in (1, 8)) and {r.lang_pred for r in got.values()} <= {"und", "en", "fr"}


def test_archived_pages(spark, folder):
    digest = {n: hashlib.sha256(p.encode()).hexdigest() for n, p in ((1, "p" * 200), (2, "p" * 200), (3, ""), (4, "é"))}
    assert sorted(map(tuple, queries.archived_pages(spark, folder).collect())) == [
        (1, 200, digest[1], "response", None), (2, 200, digest[2], "revisit", 1), (3, 0, digest[3], "response", None), (4, 2, digest[4], "response", None)]


def test_near_duplicates_and_vectors(spark, folder):
    groups = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert groups[1] == (0, 1, True) and groups[57] == (1, 57, True) and groups[64] == (1, 57, False)
    found = {}
    for r in sorted(queries.similar_vectors(spark, folder).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = {20 * i: np.array([float(i % 7), 1.0, float(i)]) for i in range(60)}
    for q, v in vectors.items():
        assert found[q] == sorted(((i, float(v @ w)) for i, w in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))[:20]


def test_texts_come_back_from_pieces_and_pseudonyms(spark, folder):
    got = {r.doc_id: r for r in queries.encoded_pieces(spark, folder).collect()}
    assert all(got[7 * i + 1].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(TEXTS))
    same = {r.doc_id: r.text for r in queries.pseudonymised_documents(spark, folder).collect()}
    assert same == {7 * i + 1: t for i, t in enumerate(TEXTS)}  # no personal data


def test_documents_for_items(spark, folder):
    got = [(r.item_id, r["rank"], r.doc_id) for r in queries.documents_for_items(spark, folder).orderBy("item_id", "rank").collect()]
    assert got == [(1, 1, 15), (2, 1, 57), (2, 2, 64)]
