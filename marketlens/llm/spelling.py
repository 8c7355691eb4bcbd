"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

An error lies in one half of a word, so the other half matches exactly. Each
word is looked up twice in a full-text (FM) index of the vocabulary: once from
its start, once from its end. A search matches the exact half, then extends over
the other one and allows a single error there. What matches so far is an
interval of ranks among all sorted suffixes, so words are never compared with
each other. Whole words are wanted, so each direction starts at a delimiter and
needs the index of one reading direction only.

The vocabulary is spread over many indexes by the halves that must match, so
each has a bounded size and holds all that its searches can find.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workers import text_slices
from marketlens.session import scratch_path

MIN_LENGTH, MIN_COUNT = 5, 3
WORDS_PER_INDEX = 20_000
QUERIES_AT_ONCE = 20_000
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on

# Letters of Latin-1 text; A-Z become lower case and everything else a space.
LETTER_BYTES = bytes(b if b >= 0xC0 or b < 128 and chr(b).isalpha() else 32 for b in range(256)).lower()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def held() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for rows in text_slices(batches):
        for text in rows.column("text").to_pylist():
            # Characters beyond Latin-1 become question marks, which end a word like all others that are no letters.
            words = (text or "").encode("latin-1", "replace").translate(LETTER_BYTES).split()
            counts.update([w for w in words if len(w) >= MIN_LENGTH])
            if len(counts) >= HELD_WORDS:
                yield held()
                counts.clear()
    yield held()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in whole texts: word, n.

    Reads ``text``; other columns are ignored, repeated rows count each. Words
    are the longest runs of Latin letters (A-Z and U+00C0 to U+00FF), in which
    only A-Z become lower case, with at least five letters and three
    occurrences. Null and empty texts have none.
    """
    return (docs.select("text").mapInArrow(_counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


class SuffixIndex:
    """An FM-index of distinct words, read from their ends.

    The text is all words with a delimiter around each. ``steps`` holds the
    character before every sorted suffix, with that suffix's rank, in order:
    the place of (c, rank) in it is where c's extension of that rank lies.
    """

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes + 1)  # places of the delimiters behind the words
        points = np.frombuffer("".join(["\0", *[w + "\0" for w in words]]).encode("utf-32-le"), dtype=np.uint32)
        self.symbols, text = np.unique(points, return_inverse=True)
        n = self.n = len(text)
        # Sort suffixes by twice as many characters each time; every delimiter has its own rank.
        rank = text + len(words)
        rank[np.concatenate(([0], ends))] = np.arange(len(words) + 1)
        width = 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[:max(0, n - width)] = rank[width:] + 1
            keys = rank * (n + len(self.symbols) + 1) + after
            order = np.argsort(keys, kind="stable")
            new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
            rank = np.empty(n, dtype=np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                break
            width *= 2
        self.before = text[order - 1]
        self.steps = np.sort(self.before * n + np.arange(n))
        self.word_at = np.searchsorted(ends, order)  # the word that a suffix begins in
        self.start = (0, len(words) + 1)

    def code(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of all words, as numbers from 1 (or -1 where the index has no such one), and where each word ends."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.symbols, points), len(self.symbols) - 1)
        return np.where(self.symbols[at] == points, at, -1), np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of what matches with one more character in front."""
        known = symbol >= 0
        return (np.searchsorted(self.steps, symbol * self.n + low) * known, np.searchsorted(self.steps, symbol * self.n + high) * known)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All extensions by one character: (which interval, character, low, high)."""
        both, place = np.unique(low * (self.n + 1) + high, return_inverse=True)  # many searches share an interval
        lows, highs = both // (self.n + 1), both % (self.n + 1)
        sizes = highs - lows
        rows = np.repeat(lows - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(np.arange(len(both)), sizes) * len(self.symbols) + self.before[rows])
        owner, symbol = pairs // len(self.symbols), pairs % len(self.symbols)
        owner, symbol = owner[symbol > 0], symbol[symbol > 0]
        new_low, new_high = self.step(symbol, lows[owner], highs[owner])
        first, last = np.searchsorted(owner, place), np.searchsorted(owner, place, side="right")
        counts = last - first
        picks = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(np.arange(len(place)), counts), symbol[picks], new_low[picks], new_high[picks]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``words``, indexed word) with exactly one error before the last ``exact`` characters."""
        text, ends = self.code(words)
        starts = np.concatenate(([0], ends[:-1]))
        who = np.arange(len(words))
        low, high = np.full(len(words), self.start[0]), np.full(len(words), self.start[1])
        done = np.zeros(len(words), dtype=np.int64)  # characters matched, from the end
        while True:
            going = np.flatnonzero((done < exact) & (low < high))
            if not len(going):
                break
            low[going], high[going] = self.step(text[ends[going] - 1 - done[going]], low[going], high[going])
            done[going] += 1
        erred = []
        alive = low < high
        who, done, low, high = who[alive], done[alive], low[alive], high[alive]
        while len(who):
            inside = ends[who] - done > starts[who]  # characters of the word are left
            wanted = np.where(inside, text[np.maximum(ends[who] - 1 - done, 0)], -1)
            erred.append((who[inside], done[inside] + 1, low[inside], high[inside]))  # the other word lacks this character
            of, symbol, new_low, new_high = self.children(low, high)
            erred.append((who[of], done[of], new_low, new_high))  # it has one more
            same = symbol == wanted[of]
            other = inside[of] & ~same
            erred.append((who[of][other], done[of][other] + 1, new_low[other], new_high[other]))
            who, done, low, high = who[of][same], done[of][same] + 1, new_low[same], new_high[same]
        who, done, low, high = map(np.concatenate, zip(*erred)) if erred else (np.zeros(0, dtype=np.int64),) * 4
        found = []
        while len(who):
            inside = ends[who] - done > starts[who]
            whole = ~inside
            # A word is matched whole where a delimiter stands before it; words are distinct, so one at most.
            at, end = np.searchsorted(self.steps, low[whole]), np.searchsorted(self.steps, high[whole])
            hit = at < end
            found.append((who[whole][hit], self.word_at[self.steps[at[hit]]]))
            who, done, low, high = who[inside], done[inside], low[inside], high[inside]
            low, high = self.step(text[ends[who] - 1 - done], low, high)
            alive = low < high
            who, done, low, high = who[alive], done[alive] + 1, low[alive], high[alive]
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        who, word = map(np.concatenate, zip(*found))
        pairs = np.unique(who * max(1, len(self.word_at)) + word)
        return pairs // max(1, len(self.word_at)), pairs % max(1, len(self.word_at))


def _nearest(key: tuple, rows: pa.Table) -> pa.Table:
    """Searches all of one index's queries: word, n, how many are near, and the most frequent of them."""
    from_start = key[1].as_py()
    indexed = dict(zip(*[rows.filter(pa.compute.invert(rows["asks"]))[c].to_pylist() for c in ("word", "n")]))
    asking = rows.filter(rows["asks"])
    words, counts = asking["word"].to_pylist(), asking["n"].to_pylist()
    known = sorted(indexed)  # by code points, so that a smaller position breaks ties
    sizes = np.fromiter((indexed[w] for w in known), dtype=np.int64, count=len(known))
    near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), -1)
    if known:
        index = SuffixIndex([w[::-1] for w in known] if from_start else known)
        for first in range(0, len(words), QUERIES_AT_ONCE):
            part = words[first:first + QUERIES_AT_ONCE]
            halves = np.fromiter((len(w) // 2 for w in part), dtype=np.int64, count=len(part))
            if from_start:
                who, other = index.near([w[::-1] for w in part], halves)
            else:
                who, other = index.near(part, np.fromiter(map(len, part), dtype=np.int64, count=len(part)) - halves)
                # Words that share the first half as well are found from the start.
                new = np.fromiter((not known[o].startswith(part[w][:len(part[w]) // 2]) for w, o in zip(who.tolist(), other.tolist())),
                                  dtype=bool, count=len(who))
                who, other = who[new], other[new]
            near[first:first + len(part)] = np.bincount(who, minlength=len(part))
            order = np.lexsort((other, -sizes[other], who))
            who, at = np.unique(who[order], return_index=True)
            best[first + who] = other[order][at]
    return pa.table({"word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64()), "n_near": near,
                     "best_n": pa.array([int(sizes[b]) if b >= 0 else None for b in best.tolist()], pa.int64()),
                     "best": pa.array([known[b] if b >= 0 else None for b in best.tolist()], pa.string())})


def _halves(length: Column) -> tuple[Column, Column]:
    half = F.floor(length / 2).cast("int")
    return half, length - half


def near_words(words: DataFrame) -> DataFrame:
    """Each word with the number of near words and the most frequent one: word, n, n_near, best_n, best.

    ``words`` holds distinct words of two letters or more and their counts
    ``n``. Of equally frequent near words the smallest in code-point order is
    taken. Words without any have n_near 0 and null.
    """
    indexes = max(1, words.count() // WORDS_PER_INDEX)
    length = F.char_length("word")
    front, back = _halves(length)
    # A word is indexed under the halves of words that are one character shorter, as long, or longer.
    around = [_halves(length + d) for d in (-1, 0, 1)]
    posts = F.array_distinct(F.array(*[F.struct(F.lit(side).alias("from_start"), F.lit(asks).alias("asks"), half.alias("half"))
                                       for asks, cuts in ((True, [(front, back)]), (False, around)) for a, b in cuts
                                       for side, half in ((True, F.substring("word", F.lit(1), a)), (False, F.right("word", b)))]))
    posted = words.select("word", "n", F.inline(posts)).select(
        F.pmod(F.xxhash64("half"), F.lit(indexes)).alias("index"), "from_start", "asks", "word", "n")
    found = posted.groupBy("index", "from_start").applyInArrow(
        _nearest, "word string, n bigint, n_near bigint, best_n bigint, best string")
    best = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), "best")))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n", "n_near", (-F.col("b.n")).alias("best_n"), F.col("b.best").alias("best")))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of every word and the root of its chain of forms.

    ``words`` holds distinct ``word`` and its count ``n``, as from
    ``word_counts``. A word's form is its most frequent near word, if that
    occurs at least ``ratio`` times as often; else it has none. Its root is what following
    forms leads to, or the word itself. Counts grow by ``ratio`` from form to
    form, so chains are short; each pass over them halves their length.

    Returns word, form, root, n, n_near (near words) and form_n. An empty
    table gives no rows.
    """
    spark = words.sparkSession

    def saved(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    words = saved(words.select("word", "n"), "words")
    usual = F.col("best_n") >= ratio * F.col("n")
    forms = saved(near_words(words).select("word", "n", "n_near", F.when(usual, F.col("best")).alias("form"),
                                           F.when(usual, F.col("best_n")).alias("form_n")), "forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (forms.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
