"""Finding and rewriting pattern matches with column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Array items that are put together at once; a growing array is copied for every addition.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str,
         finish: Callable[[Column, Column], Column] = lambda state, out: out) -> Column:
    """Walks an array with a state and collects a value of type ``kind`` for every item.

    ``step(state, item)`` gives the next state and the item's value. Values are
    collected in blocks, so the time grows with the array and not with its square.
    """
    none = F.array().cast(f"array<{kind}>")

    def inner(acc: Column, item: Column) -> Column:
        state, value = step(acc["state"], item)
        return let(F.struct(state.alias("state"), value.alias("value")), lambda r: F.struct(
            r["state"].alias("state"), F.concat(acc["out"], F.array(r["value"])).alias("out")))

    def outer(acc: Column, block: Column) -> Column:
        return let(F.aggregate(block, F.struct(acc["state"].alias("state"), none.alias("out")), inner), lambda r: F.struct(
            r["state"].alias("state"), F.concat(acc["out"], F.array(r["out"])).alias("out")))

    def blocks(all_items: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        return F.transform(first, lambda at: F.slice(all_items, at, F.lit(BLOCK)))

    return F.aggregate(let(items, blocks), F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out")),
                       outer, lambda s: finish(s["state"], F.flatten(s["out"])))


def wide(text: Column) -> Column:
    """The text with four bytes for each character, from which ``part`` takes any part at once."""
    return F.encode(text, "UTF-32")


def part(wide_text: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of a text made wide."""
    found = F.substring(wide_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))
    # The letter in front keeps a leading byte order mark, which decoding would take away.
    return F.substring(F.decode(F.concat(F.lit(b"\0\0\0x"), found), "UTF-32"), F.lit(2), (end - start).cast("int"))


def replace_spans(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """The text with the spans, ordered by start, replaced by ``new(length, apart)``.

    Of a span that begins within another one, ``length`` counts only what lies
    beyond that, and ``apart`` is false.
    """
    def cut(chars: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            end = F.greatest(at, s["end"].cast("int"))
            before = F.when(s["start"] >= at, part(chars, at, s["start"].cast("int"))).otherwise("")
            return end, F.concat(before, new(end - F.greatest(at, s["start"].cast("int")), s["start"] >= at))
        return scan(spans, F.lit(0), step, "string", lambda at, out: F.concat(F.array_join(out, ""), part(chars, at, F.length(text))))
    return F.when(F.size(spans) > 0, let(wide(text), cut)).otherwise(text)


def find(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None,
         group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, kind, value), in code points.

    ``keep`` gets ``group`` of each match and drops the match where it is
    false; a dropped match still uses up its text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    span_type = "struct<start:bigint,end:bigint,kind:string,value:string>"

    def step(at: Column, match: Column) -> tuple[Column, Column]:
        start = at + F.length(match["between"])
        end = start + F.length(match["found"])
        return end, F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"))

    matches = F.arrays_zip(found.alias("found"), between.alias("between"), values.alias("value"))
    spans = F.filter(scan(matches, F.lit(0).cast("bigint"), step, span_type), lambda s: s["value"].isNotNull())
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{span_type}>"))


def rewrite(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """The text with every match of ``pattern`` replaced by ``new(match)``."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """Names for working columns that none of the table's columns has."""
    taken = {c.lower() for c in docs.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names
