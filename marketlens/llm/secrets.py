"""Finds credentials in whole texts, with column expressions only.

Three patterns find assigned passwords and tokens, access keys and hexadecimal
keys. Random strings that no pattern knows are found by their entropy: a
window slides over every candidate of one character class, and counts of the
entering and the leaving character update the window's Shannon entropy.
Candidates on the allow-list are ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spans import find, free_names, let, replace_spans

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"  # matches the runs AKIA[A-Z0-9]+ of 18 characters or more
HEX_KEY = r"[0-9a-f]{16,}"  # matches the runs [0-9a-f]+ of 16 characters or more
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Character class of a candidate and the entropy, in bits a character, above which a window is random.
CLASSES = ((r"(?<![0-9A-F])[0-9A-F]{20,}(?![0-9A-F])", 3.0), (r"[A-Za-z0-9+/_=-]{20,}", 3.7))
# Words, numbers, identifiers of known form and names joined by single marks are no secrets.
ALLOWED = (r"[A-Za-z]+", r"[0-9]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Za-z]+(?:[/_=+-]+(?:[A-Za-z]{1,12}|[0-9]{1,12}))*+")
# Long candidates are examined in pieces that overlap by one window less a character.
PIECE = 100


def _random_windows(value: Column, least: float) -> Column:
    """Start of the first and end of the last window of a short string with an entropy of at least ``least``."""
    share = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def count(char: Column, before: Column) -> Column:
        return F.length(before) - F.length(F.replace(before, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        inside = F.substring(value, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW)))
        leaving = F.when(i > WINDOW, F.substring(value, i - WINDOW, F.lit(1)))
        entering = F.substring(value, i, F.lit(1))
        out = count(leaving, inside)
        within = count(entering, inside) - F.when(leaving == entering, 1).otherwise(0)
        total = (state["total"] + F.coalesce(F.get(share, out - 1) - F.get(share, out), F.lit(0.0))
                 + F.get(share, within + 1) - F.get(share, within))
        high = (i >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= least)
        return F.struct(total.alias("total"), F.when(high & state["first"].isNull(), i - WINDOW).otherwise(state["first"]).alias("first"),
                        F.when(high, i).otherwise(state["last"]).alias("last"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step)


def _random_part(value: Column, least: float) -> Column:
    """First and last position of windows of ``value`` with an entropy of at least ``least``."""
    def ends(pieces: Column) -> Column:
        def search(order: Column, side: str) -> Column:
            """The first result of the pieces in this order; later ones are not examined."""
            return F.aggregate(order, F.lit(None).cast("int"), lambda found, i: F.when(found.isNotNull(), found).otherwise(
                PIECE * i + _random_windows(F.get(pieces, i), least)[side]))

        order = F.sequence(F.lit(0), F.size(pieces) - 1)
        return F.when(F.size(pieces) == 1, let(_random_windows(F.get(pieces, F.lit(0)), least), lambda r: F.struct(
            r["first"].alias("first"), r["last"].alias("last")))).otherwise(
                F.struct(search(order, "first").alias("first"), search(F.reverse(order), "last").alias("last")))

    return let(F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1)), ends)


def _random_strings(text: Column, pattern: str, least: float, known: str) -> Column:
    """The random parts of candidates, as spans."""
    candidates = find(text, pattern, "entropy", lambda v: ~v.rlike(known))
    parts = F.transform(candidates, lambda s: F.struct(s.alias("s"), _random_part(s["value"], least).alias("r")))
    return F.transform(F.filter(parts, lambda p: p["r"]["first"].isNotNull()), lambda p: F.struct(
        (p["s"]["start"] + p["r"]["first"]).alias("start"), (p["s"]["start"] + p["r"]["last"]).alias("end"),
        p["s"]["kind"].alias("kind"), p["s"]["value"].alias("value")))


def _without(text: Column, spans: Column) -> Column:
    """The text with zero characters in the place of spans, ordered by start, and of the marks that touch them."""
    rest = replace_spans(text, spans, lambda length, apart: F.repeat(F.lit("\0"), length))
    return F.when(F.size(spans) > 0, F.regexp_replace(rest, r"(?<=\x00[/_=+-]{0,8})[/_=+-]|[/_=+-](?=[/_=+-]{0,8}\x00)", "\0")).otherwise(text)


def _ordered(spans: Column) -> Column:
    """Spans by start, then kind as listed, as (start, rank, end, kind)."""
    rank = F.array(*map(F.lit, KINDS))
    return F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))


def scan(docs: DataFrame, allowed: Sequence[str] = ALLOWED, pattern_spans: str = "pattern_spans", spans: str = "spans") -> DataFrame:
    """Adds the secrets found in ``text`` as columns ``pattern_spans`` and ``spans``.

    Both are arrays of (start, rank, end, kind), ordered by start and kind,
    with positions in code points and exclusive ends; ``pattern_spans`` has
    what the three patterns find, ``spans`` also strings that only their
    entropy gives away. Matches of different kinds may overlap; entropy spans
    overlap no others, as only the text that those leave is searched for them.

    A null or empty text has none. Texts of any length are searched whole, in
    time that grows with their length. Repeated rows are searched each, an
    empty table gives no rows. All other columns of ``docs`` are kept; earlier
    columns of the two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(find(text, ASSIGNED, "assign", lambda v: F.length(v) >= 12, group=2), find(text, ACCESS_KEY, "access"),
                    find(text, HEX_KEY, "hex"))
    known = "^(" + "|".join(f"(?:{p})" for p in allowed) + ")$"
    (capitals, least_capitals), (mixed, least_mixed) = CLASSES

    def random_strings(left: Column) -> Column:
        return let(_random_strings(left, capitals, least_capitals, known), lambda found: let(
            _without(left, found), lambda rest: F.concat(found, _random_strings(rest, mixed, least_mixed, known))))

    docs = docs.withColumn(pattern_spans, _ordered(base))
    return docs.withColumn(spans, F.array_sort(F.concat(
        F.col(pattern_spans), _ordered(let(_without(text, F.col(pattern_spans)), random_strings)))))


def as_text(spans: str) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replaces every secret in ``text`` by ``mark`` and sets ``n_chars`` to the new length.

    Overlapping secrets get one mark. Texts without secrets, and their
    n_chars, stay as they are, and so do all other columns.
    """
    pattern_spans, spans, masked = free_names(docs, "pattern_spans", "spans", "masked")
    clean = replace_spans(F.col("text"), F.col(spans), lambda length, apart: F.when(apart, mark).otherwise(""))
    found = scan(docs, pattern_spans=pattern_spans, spans=spans).withColumn(masked, F.when(F.size(spans) > 0, clean))
    new = {"text": F.coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col(masked).isNotNull(), F.length(masked).cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumns(new).select(*docs.columns)
