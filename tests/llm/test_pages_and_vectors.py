"""The web archive, nearest neighbours and the corpus pipeline, on made-up rows."""

import hashlib

import numpy as np

import corpus_pipeline
from marketlens.llm import neighbours, warc
from pyspark.sql import functions as F


def test_archive_round_trip(spark, scratch):
    page = "<p>é" + "x" * 200
    rows = [(5, "http://a", page), (2, None, page), (9, "http://b\r\nX: y", page), (3, "u", "short"), (4, "u", "short"), (7, "u", None), (8, "u", "")]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/archive")
    read = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert len(read) == len(rows)
    for page_id, _, html in rows:
        r, payload = read[page_id], (html or "").encode()
        assert bytes(r.payload) == payload and r.payload_digest == hashlib.sha256(payload).hexdigest() and r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id in (5, 9) else ("response", None))
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert int(head.rsplit(b"Content-Length: ", 1)[1]) == len(rest) - 4


def test_neighbours_near_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 12)).astype("f4")
    x[100:160] = x[100]  # a group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0])]
    got = {}
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    for r in sorted(neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    wide, hits = x.astype("f8"), 0
    for q in range(0, 600, 20):
        score = wide @ wide[q]
        best = [int(i) for i in np.lexsort((np.arange(600), -score)) if i != q][:10]
        hits += len(set(best) & set(got[q]))
    assert len(got) == 30 and hits >= 0.9 * 300
    assert neighbours.nearest_neighbours(df.where("vec_id between 900 and 903"), F.lit(True)).count() == 0


def test_equal_scores_go_to_smaller_ids(spark):
    rows = [(1000, [1.0, 0.0])] + [(i, [2.0, float(i)]) for i in range(1, 41)]  # all different, all with score 2
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(neighbours.nearest_neighbours(df, F.col("vec_id") == 1000).collect())
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(i, i, 2.0) for i in range(1, 21)]


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 30)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 50)
    x = np.random.default_rng(5).normal(size=(4500, 48))
    x /= np.linalg.norm(x, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()}
    best = {(q, int(i)) for q in range(0, 4500, 20) for i in np.argsort(-(x @ x[q]))[1:21]}
    assert len(got & best) / len(best) >= 0.9


def test_graph_finds_most_neighbours_among_many_lists():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 16))
    length = float(np.linalg.norm(x, axis=1).max())
    graph = neighbours.build_graph(x, 60, length)
    found, _ = neighbours.nearest_lists(graph, x[:200], neighbours.WIDTH, True)
    points = np.column_stack([x[:200], np.sqrt(np.maximum(length ** 2 - (x[:200] ** 2).sum(axis=1), 0))])
    exact = ((points[:, None] - graph["centroids"]) ** 2).sum(axis=2).argmin(axis=1)
    assert (found[:, 0] == exact).mean() > 0.95


def test_pipeline_drops_copies_of_similarity_above_four_fifths(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:30], "new", *words[31:]]))]  # 51 of 61 shingles are shared
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_pipeline_keeps_clean_documents(spark, scratch):
    words = {"en": ["the", "river", "house", "with", "thing"], "fr": ["une", "maison", "avec", "chose", "rivière"]}
    rng = np.random.default_rng(7)
    rows = [(i, " ".join(rng.choice(words[lang], 60)), lang, "s", 0) for i in range(60) for lang in [("en", "fr")[i % 2]]]
    rows += [(100, rows[0][1], "en", "s", 0), (101, "1234", "en", "s", 4), (102, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()} == set(range(60))


def test_stages_keep_extra_columns(spark):
    names = ["score", "found", "lang_pred", "spans", "pattern_spans", "masked", "kept", "component_id", "n_shingles"]
    schema = "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(f"{n} string" for n in names)
    rows = [(i, f"the river number {i} ran with the house", "en" if i % 2 else None, 9, *names) for i in range(40)] + [(99, None, None, None, *names)]
    docs = spark.createDataFrame(rows, schema)
    for table, kept in ((docs, 40), (docs.withColumn("lang", F.lit(None).cast("string")), 40), (docs.where("false"), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
            assert table.columns == docs.columns
        assert {tuple(r)[4:] for r in table.collect()} == ({tuple(names)} if kept else set()) and table.count() == kept
        assert corpus_pipeline.packed(spark, table, "").select("doc_id").distinct().count() == kept
