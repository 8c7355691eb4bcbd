"""Spelling variants, ranked search and whole-document packing against plain versions of the same results."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import grouped_packing, ranked_search, spelling

TEXT_SCHEMA = "doc_id bigint, text string, score string, word string"


def texts(spark, rows):
    """Documents with columns of their own that operators use as names, too."""
    return spark.createDataFrame([(i, t, "s", "w") for i, t in rows], TEXT_SCHEMA).repartition(3)


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    best = {}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    for word, n in counts.items():
        top = min(near[word], key=lambda v: (-counts[v], v), default=None)
        best[word] = top if top and counts[top] >= 2 * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while best[root]:
            root = best[root]
        rows[word] = (best[word], root, n, len(near[word]), counts.get(best[word]))
    return rows


@pytest.mark.parametrize("per_index", [20_000, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, per_index):
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", per_index)
    rng = np.random.default_rng(4)
    words = sorted({"".join(rng.choice(list("abéß"), rng.integers(2, 10))) for _ in range(300)})
    counts = {w: int(n) for w, n in zip(words, rng.integers(3, 60, len(words)))}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    rows = spelling.spelling_variants(table).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == plain_variants(counts)
    assert len(rows) == len(counts)


def test_words_are_runs_of_latin_letters(spark):
    text = "Straße STRASSE×x Été-hälfte, ÉTÉSœuvre 'quoted' a1bcdef\U0001F600ghijk " + "long" * 5000
    rows = [(1, text), (2, text), (3, text.replace("quoted", "Quoted")), (4, None), (5, ""), (6, "rare words")]
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r["word"]: r["n"] for r in spelling.word_counts(texts(spark, rows)).collect()}
    assert got == {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3} and len(got) > 5


def test_variants_of_no_words(spark):
    assert spelling.spelling_variants(spelling.word_counts(texts(spark, []))).collect() == []


def plain_search(docs, queries, top=10):
    term = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")

    def split(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]

    held = {i: Counter(split(t)) for i, t in docs if split(t)}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    found = set()
    for item, text in queries:
        scores = []
        for i, counts in held.items():
            m = 25 + 75 * sizes[i] * len(held) // sum(sizes.values())
            score = 0
            for t in split(text):
                df = sum(t in c for c in held.values())
                if counts[t]:
                    score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
            if score:
                scores.append((-score, i))
        found |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])}
    return found


@pytest.mark.parametrize("segment", [16 << 20, 300])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 200)
    rng = np.random.default_rng(5)
    lexicon = np.array([f"{c}{i}" for i in range(12) for c in ("The", "été", "x_y", "Zug")])
    chance = 1 / np.arange(1, len(lexicon) + 1)
    docs = [(i, " ".join(rng.choice(lexicon, rng.integers(1, 60), p=chance / chance.sum()))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(15)] + [(300, None), (301, ""), (302, "?!"), (303, "Zug1 " * 30_000)]
    queries = [(i, " ".join(rng.choice(lexicon, 8))) for i in range(12)] + [(50, None), (51, "unheard of"), (52, docs[7][1])]
    got = ranked_search.search(texts(spark, docs), spark.createDataFrame(queries, "item_id bigint, text string")).collect()
    assert {tuple(r) for r in got} == plain_search(docs, queries)
    assert len(got) == len({(r["item_id"], r["rank"]) for r in got})


def test_search_without_documents_or_queries(spark):
    none, some = texts(spark, []), texts(spark, [(1, "a word")])
    item = spark.createDataFrame([(1, "word"), (None, "word")], "item_id bigint, text string")
    assert ranked_search.search(none, item).collect() == []
    assert ranked_search.search(some, item.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in ranked_search.search(some, item).collect()] == [(1, 1, 1)]


def test_whole_documents_fill_few_windows(spark):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(6)
    rows = [(i, " ".join(["word"] * int(n))) for i, n in enumerate(np.minimum(rng.lognormal(3, 1.2, 300), 900).astype(int))]
    rows += [(1000, None), (1001, ""), (1002, "a <|endoftext|> b"), (1003, "many words " * 700), (5, "a repeated row"), (5, "a repeated row")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = grouped_packing.pack_whole(texts(spark, rows), window=256).collect()

    wanted = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            wanted[doc_id, piece, start, tuple(ids[start:start + 256])] += 1
    assert Counter((p["doc_id"], p["piece"], p["start"], tuple(np.frombuffer(p["ids"], "<u4").tolist())) for p in pieces) == wanted
    windows = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == windows.get(p["sequence_id"], 0)
        windows[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(windows.values()) <= 256
    assert len(windows) <= -(-sum(windows.values()) // 256) + 1
    assert grouped_packing.pack_whole(texts(spark, [])).collect() == []


def test_plan_places_every_length_whatever_the_counts():
    rng = np.random.default_rng(7)
    for lengths in (range(1, 60), range(30, 100), [100], [1], [51], [50, 51], range(13, 15)):
        for scale in (1, 1000, 10**9):
            counts = {n: int(c) for n, c in zip(lengths, rng.integers(1, 5, len(lengths)) * scale)}
            plan = grouped_packing.WindowPlan(counts, 100)
            assert plan.placed == counts
            for windows, room, pieces in plan.runs:
                assert windows > 0 and room >= 0 and sum(n for n, _, _ in pieces) == 100 - room
            for length, places in plan.places().items():
                assert places[0, 0] == 0 and (np.diff(places[:, 0]) > 0).all()


def test_grouping_saves_windows_where_best_fit_alone_wastes_them():
    counts = {n: 500 for n in (*range(241, 259), *range(150, 170), *range(335, 350))}
    used = [sum(run[0] for run in grouped_packing.WindowPlan(counts, 1000, groups).runs) for groups in (40, 1)]
    assert used[0] <= used[1]
