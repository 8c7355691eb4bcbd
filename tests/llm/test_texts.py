"""Text operators against brute force, round trips and the tokenizer libraries, on made-up rows."""

import os
import random
import re

import numpy as np
import pytest

from marketlens.llm import fingerprints, languages, near_duplicates, packing, pieces, pseudonyms, secrets, token_store

LONG = " ".join(f"w{i * i % 977}" for i in range(6000))
SCHEMA = "doc_id bigint, text string, ids string, spans string, start string, component string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null, empty, blank, odd, very long and repeated texts and clashing column names."""
    random.seed(4)
    words = [f"{a}{b}" for a in ("tan", "Or", "é", "qu", "str") for b in ("ie", "on", "aß", "um", "it", "el")]
    base = [" ".join(random.choices(words, k=n)) for n in (3, 5, 40, 90, 200)]
    near = [base[3] + " extra", base[3] + " Extra", "zz " + base[4]]
    texts = [None, "", "  \n", " two  spaces ", "日本語 text\twith\nbreaks 12,5's", "<|endoftext|>", LONG, *base, *near, base[2], base[2]]
    return spark.createDataFrame([(3 * i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def shingles(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", text.translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts, percent=85):
    """Each text's smallest reachable id, by comparing all pairs."""
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_equal_brute_force(docs):
    assert set(map(tuple, near_duplicates.near_duplicates(docs).collect())) == groups(texts_of(docs))


def test_group_of_edited_copies_equals_brute_force(spark):
    random.seed(9)
    original = [f"word{i}" for i in range(120)]
    texts = {}
    for i in range(60):  # one to five changed words: some copies are linked, some only through others, some not
        copy = list(original)
        for k in random.sample(range(120), 1 + i % 5):
            copy[k] = f"new{random.randrange(10 ** 6)}"
        texts[i] = " ".join(copy)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert set(map(tuple, found.collect())) == groups(texts)


def test_less_similar_copies_equal_brute_force(spark):
    texts = {}
    for i in range(0, 80, 2):
        words = [f"word{i}x{k}" for k in range(120)]
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join("new" if k % 24 == 12 else w for k, w in enumerate(words))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), similarity=0.6)
    assert set(map(tuple, found.collect())) == groups(texts, 60)
    assert near_duplicates.least_matches(0.85) == 40


@pytest.fixture(scope="module")
def encoded(docs):
    from tokenizers import Tokenizer

    def encode(name, end):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return {i: tokenizer.encode(t, add_special_tokens=False).ids + [end] for i, t in texts_of(docs).items()}
    return encode


def test_packing_covers_every_token_once(docs, encoded):
    expected, rows = encoded("word_bpe_49k.json", 1), packing.pack(docs, window=256).collect()
    found, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert found == expected
    assert all(n <= 256 and n & (n - 1) == 0 for n in windows.values())


def test_packer_cuts_windows_when_too_many_are_open(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 5)
    packer = packing.WindowPacker(64, 0)
    for i in range(200):
        packer.add(i, np.full(33 + i % 9, i, dtype="<u4").tobytes())
    packer.finish()
    assert sum(row[2] for row in packer.full) == sum(33 + i % 9 for i in range(200))


def test_token_store_returns_what_was_written(spark, docs, encoded, scratch):
    expected, start = encoded("byte_bpe_50k.json", 0), 0
    token_store.write_tokens(docs, f"{scratch}/tokens", segment_tokens=500)
    for r in sorted(token_store.read_tokens(spark, f"{scratch}/tokens").collect()):
        assert (r.start, r.n_tokens) == (start, len(expected[r.doc_id]))
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id]
        start += r.n_tokens


def test_any_token_is_read_without_decoding_others():
    ids = np.random.default_rng(1).integers(0, 200_000, 3000)
    ids[::3] %= 256
    levels = token_store.encode_levels(ids)
    assert [token_store.token_at(*levels, i) for i in range(len(ids))] == ids.tolist()
    assert token_store.decode_levels(*levels[:2]).tolist() == ids.tolist()


def test_pieces_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = texts_of(docs)
    for r in pieces.decode(pieces.encode(docs)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id])
        assert r.text == texts[r.doc_id]


def test_fingerprints_estimate_likeness(docs):
    marks = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    texts = texts_of(docs)
    assert len({marks[i] for i in marks if not texts[i].strip()}) == 1
    for a in texts:
        for b in texts:
            x, y = shingles(texts[a]), shingles(texts[b])
            if texts[a] == texts[b]:
                assert marks[a] == marks[b] and fingerprints.similarity(marks[a], marks[b]) == 1.0
            elif min(len(x), len(y)) > 80:
                assert abs(fingerprints.similarity(marks[a], marks[b]) - len(x & y) / len(x | y)) < 0.25
    half = " ".join(LONG.split()[:3000])
    small, whole = (fingerprints.encode(fingerprints.shingle_sets([t.encode()], fingerprints.WordHasher())[0]) for t in (half, LONG))
    assert fingerprints.containment(small, whole) == 1.0 and fingerprints.merge(small, whole) == whole


# Credentials and personal data below are made up for the tests.
def test_secrets_by_pattern_and_entropy(spark):
    key = "q7Zp2LmX9vKd4RtB8sWn3HyC"
    texts = [None, "", "no secret here", f"é Password: '{key}' and", f"see {key} there", "deadbeef" * 2, "AKIA" + "Z9" * 8,
             "token=short", "an_ordinary_name_with_many_parts", "internationalisationalisation"]
    found = {r.doc_id: r.found for r in secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
             .withColumn("found", secrets.as_text("spans")).collect()}
    assert found[3] == f"assign:2:{13 + len(key)}" and found[4] == f"entropy:4:{4 + len(key)}"
    assert found[5] == "hex:0:16" and found[6] == "access:0:20"
    assert not any(found[i] for i in (0, 1, 2, 7, 8, 9))
    masked = secrets.mask(spark.createDataFrame([(1, f"see {key} there", 34), (2, None, None)], "doc_id int, text string, n_chars bigint"))
    assert sorted(map(tuple, masked.collect())) == [(1, "see [SECRET] there", 18), (2, None, None)]


def test_secrets_joined_to_others_are_masked(spark):
    key, random_key = "AKIA" + "Z9QX" * 4, "q7Zp2LmX9vKd4RtB8sWn3HyCq5Jf6GgT1uVbNe0a"
    texts = [f"{key}{mark}{random_key}." for mark in "/+=_-"] + [f"{'0123456789ABCDEF' * 2}/{random_key}.", f"the_ordinary_name_of_a_key={key}."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    masked = [r.text for r in sorted(secrets.mask(rows).collect())]
    assert not any(random_key[i:i + 4] in t for t in masked for i in range(len(random_key) - 3))
    assert masked[6] == "the_ordinary_name_of_a_[SECRET]." or masked[6] == "the_ordinary_name_of_a_key=[SECRET]."


def test_random_keys_in_pieces_are_secrets(spark):
    texts = ["key-8f3kZ9qLm2Xc-7hT4vB1nQ0sR", "sk_a8F3kZ9qLm2X_7hT4vB1nQ0sR", "report_of_the_year_2024-part-12"]
    rows = secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [len(r.spans) for r in sorted(rows.select("doc_id", "spans").collect())] == [1, 1, 0]


def test_pseudonyms_keep_format_and_links(spark):
    texts = [None, "", "nothing", "card 4111111111111111, mail ann.lee@mail.example.com", "again 4111 1111 1111 1111 / ann.lee@mail.example.com",
             "no card 4111111111111112", "on 2020-02-29 from 10.0.0.1", "call +1 (212) 555-0100"]
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymise(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()}
    assert [new[i] for i in (0, 1, 2, 5)] == [None, "", "nothing", "no card 4111111111111112"]
    card, mail = re.fullmatch(r"card (4\d{15}), mail (\w+\.\w+@\w+\.\w+\.com)", new[3]).groups()
    assert card != "4111111111111111" and mail != "ann.lee@mail.example.com" and new[4].endswith(mail)
    digits = [int(c) for c in reversed(card)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"on (19|20)\d\d-\d\d-\d\d from \d+\.\d+\.\d+\.\d+", new[6]) and new[6] != texts[6]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", new[7]) and new[7] != texts[7]


def pseudonyms_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in sorted(pseudonyms.pseudonymise(rows, "key").collect())]


def test_card_numbers_beside_other_numbers(spark):
    alone, spaced, *new = pseudonyms_of(spark, [
        "4111111111111111", "4111 1111 1111 1111", "4111 1111 1111 1111 12/27", "4111111111111111 123", "no 12 4111111111111111",
        "12 34 4111 1111 1111 1111 5", "1234 4111 1111 1111 1111 4111111111111111", "4111 1111 1111 1112 12", "1 " * 3000, "7" * 9000])
    assert new == [f"{spaced} 12/27", f"{alone} 123", f"no 12 {alone}", f"12 34 {spaced} 5", f"1234 {spaced} {alone}",
                   "4111 1111 1111 1112 12", new[6], "7" * 9000]
    assert alone != "4111111111111111" and spaced != "4111 1111 1111 1111"


def test_spacing_does_not_change_pseudonyms(spark):
    new = pseudonyms_of(spark, ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111",
                                "+1 (212) 555-0100", "+1 212 555 0100", "+12125550100", "(212) 555-0100"])
    digits = [re.sub("[^0-9]", "", t) for t in new]
    assert len(set(digits[:3])) == 1 and len(set(digits[3:6])) == 1 and digits[3] == "1" + digits[6]
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", new[1]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[3])


def test_dates_with_the_day_first(spark):
    new = pseudonyms_of(spark, ["25/12/1999", "12/25/1999", "1999-12-25", "25.12.1999", "31/31/1999"])
    day, month, year = re.fullmatch(r"(\d\d)/(\d\d)/((?:19|20)\d\d)", new[0]).groups()
    assert int(day) > 12 >= int(month) and new[0] != "25/12/1999"
    assert new[1:] == [f"{month}/{day}/{year}", f"{year}-{month}-{day}", f"{day}.{month}.{year}", "31/31/1999"]


def test_social_security_numbers_stay_valid_and_distinct(spark):
    old = sorted({f"{a:03d}-{g:02d}-{s:04d}" for a in (1, 665, 667, 899, 123) for g in (1, 50, 99) for s in range(1, 9999, 50)})
    new = pseudonyms_of(spark, old)
    assert len(set(new)) == len(old) and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new)


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F
    rows = spark.range(2000).select(F.array((F.col("id") / 50).cast("int"), (F.col("id") % 50).cast("int")).alias("v"))
    assert rows.select(pseudonyms.permute(F.col("v"), F.array(F.lit(40), F.lit(50)), "k").alias("p")).distinct().count() == 2000


def test_languages_are_learned(spark):
    random.seed(6)
    sounds = {"aa": ["kala", "tuuli", "meri", "saari"], "bb": ["strom", "wicht", "dorf", "schnee"]}
    rows = [(i, " ".join(random.choices(sounds[lang], k=12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    model = languages.fit(spark.createDataFrame(rows[:150] + [(900, None, "aa"), (901, "x", None)], "doc_id int, text string, lang string"))
    asked = spark.createDataFrame(rows[150:] + [(900, None, None), (901, "12 !", None), (902, "", None)], "doc_id int, text string, lang string")
    for r in languages.predict(asked, model).collect():
        assert r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1
    nothing = languages.fit(asked.where("false"))
    assert {r.lang_pred for r in languages.predict(asked, nothing).collect()} == {"und"}


def test_empty_tables(spark, docs, scratch):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(none).count() == 0
    assert pieces.decode(pieces.encode(none)).count() == 0
    token_store.write_tokens(none, f"{scratch}/tokens")
    assert token_store.read_tokens(spark, f"{scratch}/tokens").count() == 0


def test_short_signatures_agree_wherever_full_ones_do(spark):
    values = [0, 127, 128, 255, -1, -(2 ** 63), 2 ** 63 - 1]
    pairs = spark.createDataFrame([(values, values[:-1] + [5])], "x array<bigint>, y array<bigint>")
    short = pairs.select(near_duplicates.short_signature("x").alias("x"), near_duplicates.short_signature("y").alias("y"))
    assert [t for _, t in short.dtypes] == ["array<tinyint>"] * 2
    x, y = short.first()
    assert x[:-1] == y[:-1] and x[-1] != y[-1]
