"""Replaces personal data in texts by keyed pseudonyms of the same format.

Only column expressions are used. Numbers that pass their kind's validation
(card numbers with a right check digit, addresses with octets up to 255, dates
of the calendar) are permuted within the set of valid values by a Feistel
network: in every round the odd or even positions are shifted by a keyed hash
of the others. A permutation gives different values different pseudonyms and
equal values equal ones, so mentions stay linked across documents. Whoever has
the key can invert it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spans import let, rewrite

ROUNDS = 8

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
CARD = r"(?<![\dA-Za-z])\d(?:[ -]?\d){12,18}(?![\dA-Za-z])"
# Numbers side by side, of any length, and the ways in which card numbers are written among them.
NUMBERS = r"(?<![\dA-Za-z])(?=\d(?:[ -]?\d){12})\d++(?![A-Za-z])(?:[ -]\d++(?![A-Za-z]))*+"
CARD_FORMS = (r"^(?:\d{13,19}|(?!19|20)\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5})$")
PHONE = r"(?<![\dA-Za-z])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"  # no code begins with another
SOCIAL_SECURITY = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
# With slashes, a date is read day first where it cannot be month first.
DATES = ((r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])", ["yyyy-MM-dd"]), (r"(?<![\d.])\d\d\.\d\d\.(?:19|20)\d\d(?!\.?\d)", ["dd.MM.yyyy"]),
         (r"(?<![\d/])\d\d/\d\d/(?:19|20)\d\d(?![\d/])", ["MM/dd/yyyy", "dd/MM/yyyy"]))
# Days from 1900-01-01 to 2099-12-31, and two factors whose product is just above.
FIRST_DAY, DAYS, DAY_FACTORS = "1900-01-01", 73049, (274, 267)


def permute(values: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of arrays in which position i ranges over 0 to sizes[i] - 1."""
    def turn(state: Column, turn_no: Column) -> Column:
        others = F.array_join(F.transform(state, lambda v, i: F.when(i % 2 != turn_no % 2, v).otherwise(-1)), ",")
        digest = F.sha2(F.concat(F.lit(f"{key}:"), turn_no, F.lit(":"), others), 256)

        def shifted(v: Column, i: Column) -> Column:
            shift = F.conv(F.substring(digest, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            return F.when(i % 2 == turn_no % 2, (v + shift) % F.get(sizes, i)).otherwise(v)
        return F.transform(state, shifted)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values, turn)


def _characters(text: Column, key: str) -> Column:
    """Permutes digits among digits and letters among letters of their case; all else stays."""
    codes = F.transform(F.split(text, ""), F.ascii)

    def base(c: Column) -> Column:
        return (F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c))

    def size(c: Column) -> Column:
        return F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1)
    values = permute(F.transform(codes, lambda c: c - base(c)), F.transform(codes, size), key)
    return F.array_join(F.zip_with(values, codes, lambda v, c: F.char(v + base(c))), "")


def _written_like(digits: Column, text: Column) -> Column:
    """The digits with the marks that stand between those of ``text``."""
    def step(state: Column, c: Column) -> Column:
        number = c.between("0", "9")
        return F.struct(F.concat(state["text"], F.when(number, F.left(state["rest"], F.lit(1))).otherwise(c)).alias("text"),
                        F.when(number, F.substring(state["rest"], 2, 99)).otherwise(state["rest"]).alias("rest"))
    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("text"), digits.alias("rest")), step, lambda s: s["text"])


def _email(found: Column, key: str) -> Column:
    end = F.regexp_extract(found, r"\.[A-Za-z]+$", 0)
    return F.concat(_characters(F.left(found, F.length(found) - F.length(end)), key), end)


def _phone(found: Column, key: str) -> Column:
    """Keeps the country code and permutes the other digits, however they are spaced."""
    country = F.regexp_extract(found, COUNTRY, 0)
    number = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, _written_like(_characters(F.regexp_replace(number, "[^0-9]", ""), key), number))


def _social(found: Column, key: str) -> Column:
    """Another valid number: areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.get(F.split(found, "-"), F.lit(i)).cast("int") for i in range(3))
    numbers = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def written(n: Column) -> Column:
        return F.format_string("%03d-%02d-%04d", n[0] + F.when(n[0] >= 665, 2).otherwise(1), n[1] + 1, n[2] + 1)
    return let(permute(numbers, F.array(*map(F.lit, (898, 99, 9999))), key), written)


def _address(found: Column, key: str) -> Column:
    return F.array_join(permute(F.split(found, r"\.").cast("array<int>"), F.array_repeat(F.lit(256), 4), key), ".")


def _card(found: Column, key: str) -> Column:
    """Keeps the issuer's first digit, permutes the others, however they are spaced, and renews the check digit."""
    number = F.regexp_replace(found, "[^0-9]", "")
    body = F.concat(F.left(number, F.lit(1)), _characters(F.substring(number, F.lit(2), F.length(number) - 2), key))
    digits = F.reverse(F.split(body, "").cast("array<int>"))
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    check = (10 - F.aggregate(weighted, F.lit(0), lambda a, d: a + d) % 10) % 10
    return F.when(_valid_card(found), _written_like(F.concat(body, check), found)).otherwise(found)


def _valid_card(found: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(found, "[^0-9]", ""))


def _cards(numbers: Column, key: str) -> Column:
    """Replaces the card numbers among numbers that stand side by side.

    Valid numbers in a usual form are taken first, so that a card number is
    found whatever stands next to it; then what is left is tried as a whole.
    """
    words = F.regexp_extract_all(numbers, F.lit(r"[ -]?\d+"), F.lit(0))

    def step(state: Column, i: Column) -> Column:
        tried = F.transform(F.array(*map(F.lit, (1, 5, 4, 3))), lambda n: F.struct(
            n.alias("n"), F.substring(F.array_join(F.slice(state["words"], i, n), ""), F.when(i == 1, 1).otherwise(2), F.lit(99)).alias("card")))
        card = F.get(F.filter(tried, lambda c: c["card"].rlike(CARD_FORMS) & _valid_card(c["card"])), F.lit(0))
        return F.when(i < state["next"], state).otherwise(F.transform(F.array(card), lambda c: F.struct(
            state["words"].alias("words"), (i + F.coalesce(c["n"], F.lit(1))).alias("next"),
            F.when(c.isNull(), F.concat(state["text"], F.get(state["words"], i - 1)))
            .otherwise(F.concat(state["text"], F.when(i == 1, "").otherwise(F.left(F.get(state["words"], i - 1), F.lit(1))),
                                F.lit("<"), c["card"], F.lit(">"))).alias("text")))[0])

    start = F.struct(words.alias("words"), F.lit(1).alias("next"), F.lit("").alias("text"))
    marked = F.aggregate(F.sequence(F.lit(1), F.size(words)), start, step, lambda s: s["text"])
    return F.array_join(F.transform(F.regexp_extract_all(marked, F.lit("<[^>]+>|[^<]+"), F.lit(0)), lambda part: F.when(
        part.startswith("<"), _card(F.substring(part, F.lit(2), F.length(part) - 2), key)).otherwise(rewrite(part, CARD, lambda m: _card(m, key)))), "")


def _date(found: Column, key: str, form: str) -> Column:
    day = F.datediff(F.try_to_date(found, form), F.lit(FIRST_DAY).cast("date"))
    sizes = F.array(*map(F.lit, DAY_FACTORS))

    def late(n: Column) -> Column:
        return F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), n)) > 12

    def walk(state: Column, again: Column) -> Column:
        n = state["n"]
        pair = permute(F.array((n / DAY_FACTORS[1]).cast("int"), (n % DAY_FACTORS[1]).cast("int")), sizes, key)
        new = F.transform(F.array(pair), lambda p: p[0] * DAY_FACTORS[1] + p[1])[0]
        return F.struct(F.when((again == 1) | (n >= DAYS) | (late(n) != state["late"]), new).otherwise(n).alias("n"), state["late"].alias("late"))
    # The product has 109 values beyond the last day; those are permuted again. So are days up to the 12th
    # that stand for later ones, and the reverse: a pseudonym is then read in the same order as its date.
    new = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.struct(day.alias("n"), late(day).alias("late")), walk,
                      lambda s: F.when((s["n"] < DAYS) & (late(s["n"]) == s["late"]), s["n"]))
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new), form)


def _date_rule(key: str, forms: list[str]):
    return lambda found: F.coalesce(*[_date(found, key, form) for form in forms], found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal data in ``text`` by pseudonyms under ``key``.

    Covers email addresses, IPv4 addresses, card numbers, phone numbers, US
    social security numbers and dates from 1900 to 2099. Candidates that fail
    validation stay as they are, as do null texts and texts without personal
    data. Texts of any length are read whole and repeated rows each; an empty
    table gives no rows. All columns of ``docs`` are kept.
    """
    rules = [(EMAIL, lambda m: _email(m, f"{key}:email")), (ADDRESS, lambda m: _address(m, f"{key}:address")),
             (NUMBERS, lambda m: _cards(m, f"{key}:card")), (SOCIAL_SECURITY, lambda m: _social(m, f"{key}:social")),
             (PHONE, lambda m: _phone(m, f"{key}:phone"))]
    rules += [(pattern, _date_rule(f"{key}:date", forms)) for pattern, forms in DATES]
    for pattern, new in rules:
        docs = docs.withColumn("text", rewrite(F.col("text"), pattern, new))
    return docs
