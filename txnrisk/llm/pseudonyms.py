"""Format-preserving pseudonyms for personal data in texts.

Every value found is read as a short list of numbers, each below a limit of
its own (digits, octets, letters), and a keyed Feistel network permutes such
lists. So a value keeps its format, two values never share a pseudonym, and
equal values get the same one in every document. All of it is column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rounds of the Feistel network; even, so that both halves end in their places.
ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}[-/.]\d{1,2}[-/.]\d{1,2}|\d{1,2}[-/.]\d{1,2}[-/.]\d{4})(?:(?=[Tt]\d)|(?![\w/-]|\.\d))"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}"
         r"|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-])")
SECRET = (r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
          r"|(?<=(?:token|secret|key|password)\s?[=:]\s?[\"']?)[0-9A-Za-z]{16,64}(?!\w)")
#: For trials only: whoever knows the key can undo the pseudonyms.
TRIAL_KEY = "trial"

VALUES = "|".join([EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE, SECRET])
#: Found in every text that holds a value, and quicker to look for.
HINT = r"[0-9@]|AKIA|(?:token|secret|key|password)\s?[=:]"

#: Dates in these 49 spans of 1,461 days (1901 to 2096) trade places; others stay.
FIRST_DAY, SPANS, SPAN_DAYS = "1901-01-01", 49, 1461


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted(values: Column, limits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of lists whose items lie between 0 and ``limits`` (exclusive)."""

    def turn(state: Column, step: Column) -> Column:
        code = F.sha2(F.concat_ws(",", F.lit(key), F.lit(kind), step.cast("string"),
                                  F.transform(state["b"], lambda x: x.cast("string"))), 256)

        def add(hashed: Column) -> Column:
            drawn = F.transform(state["a"], lambda _, i: F.conv(
                F.substring(hashed, (i * 3 % 60 + 1).cast("int"), F.lit(4)), 16, 10).cast("int"))
            moved = F.zip_with(F.zip_with(state["a"], drawn, lambda v, d: v + d), state["m"], lambda v, m: v % m)
            return F.struct(state["b"].alias("a"), moved.alias("b"), state["n"].alias("m"), state["m"].alias("n"))

        return let(code, add)

    half = F.floor(F.size(values) / 2).cast("int")
    start = F.struct(F.slice(values, F.lit(1), half).alias("a"),
                     F.slice(values, half + 1, F.size(values)).alias("b"),
                     F.slice(limits, F.lit(1), half).alias("m"),
                     F.slice(limits, half + 1, F.size(values)).alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def digits_of(value: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(value, "[^0-9]", ""), ""), lambda d: d.cast("int"))


def with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    gaps = F.split(value, "[0-9]", -1)
    return F.array_join(F.zip_with(gaps, F.transform(digits, lambda d: d.cast("string")),
                                   lambda g, d: F.concat(g, F.coalesce(d, F.lit("")))), "")


def luhn_sum(digits: Column, odd: int) -> Column:
    """Sum of the digits, those at every other place from the right doubled (from the last one if ``odd`` is 0)."""
    weighed = F.transform(F.reverse(digits), lambda d, i: F.when(
        i % 2 == odd, (d * 2 / 10).cast("int") + d * 2 % 10).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda a, x: a + x)


def card_pseudonym(value: Column, key: str) -> Column:
    """A card number that is valid too and keeps its first digit; invalid numbers stay."""

    def change(digits: Column) -> Column:
        body = F.slice(digits, F.lit(1), F.size(digits) - 1)
        limits = F.transform(body, lambda _, i: F.when(i == 0, 1).otherwise(10))
        inner = permuted(F.transform(body, lambda d, i: F.when(i == 0, 0).otherwise(d)), limits, key, "card")
        full = let(inner, lambda x: F.concat(F.slice(digits, F.lit(1), F.lit(1)), F.slice(x, F.lit(2), F.size(x))))
        return F.when(luhn_sum(digits, 1) % 10 == 0, with_digits(value, let(
            full, lambda x: F.concat(x, F.array((10 - luhn_sum(x, 0) % 10) % 10))))).otherwise(value)

    return let(digits_of(value), change)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another number in place of the last ten digits; 0 and 1 never start a group that did not have them."""

    def change(digits: Column) -> Column:
        fixed = F.greatest(F.size(digits) - 10, F.lit(0))
        own = F.slice(digits, fixed + 1, F.lit(10))
        low = F.transform(own, lambda d, i: F.when(i.isin(0, 3) & (d > 1), 2).otherwise(0))
        limits = F.transform(own, lambda d, i: F.when(i.isin(0, 3), F.when(d > 1, 8).otherwise(2)).otherwise(10))
        moved = permuted(F.zip_with(own, low, lambda d, x: d - x), limits, key, "phone")
        return with_digits(value, F.concat(F.slice(digits, F.lit(1), fixed),
                                           F.zip_with(moved, low, lambda d, x: d + x)))

    return let(digits_of(value), change)


def number_parts(value: Column) -> Column:
    return F.transform(F.split(value, "[-/.]"), lambda x: x.cast("int"))


def address_pseudonym(value: Column, key: str) -> Column:
    moved = permuted(number_parts(value), F.array(*[F.lit(256)] * 4), key, "address")
    return F.array_join(F.transform(moved, lambda x: x.cast("string")), ".")


def social_pseudonym(value: Column, key: str) -> Column:
    """A social security number of the ranges in use; numbers outside them (000, 666, 9xx, 00, 0000) stay."""

    def change(n: Column) -> Column:
        used = (n[0] > 0) & (n[0] != 666) & (n[0] < 900) & (n[1] > 0) & (n[2] > 0)
        index = F.array(n[0] - F.when(n[0] > 666, 2).otherwise(1), n[1] - 1, n[2] - 1)
        moved = permuted(index, F.array(F.lit(898), F.lit(99), F.lit(9999)), key, "social")
        return F.when(used, let(moved, lambda x: F.format_string(
            "%03d-%02d-%04d", x[0] + F.when(x[0] > 664, 2).otherwise(1), x[1] + 1, x[2] + 1))).otherwise(value)

    return let(number_parts(value), change)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date between 1901 and 2096 in the same notation; other values stay.

    With the year last, the month comes first after a slash, unless it would
    exceed 12, and second after a point or hyphen.
    """

    def change(n: Column) -> Column:
        year_first = value.rlike(r"^\d{4}")
        month_first = ~year_first & F.contains(value, F.lit("/")) & (n[0] <= 12)
        day = F.try_to_date(F.when(year_first, F.format_string("%04d-%02d-%02d", n[0], n[1], n[2]))
                            .when(month_first, F.format_string("%04d-%02d-%02d", n[2], n[0], n[1]))
                            .otherwise(F.format_string("%04d-%02d-%02d", n[2], n[1], n[0])), "yyyy-MM-dd")

        def moved(number: Column) -> Column:
            place = permuted(F.array((number / SPAN_DAYS).cast("int"), number % SPAN_DAYS),
                             F.array(F.lit(SPANS), F.lit(SPAN_DAYS)), key, "date")
            new = let(place, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), p[0] * SPAN_DAYS + p[1]))
            sign = F.regexp_extract(value, "([-/.])", 1)
            written = let(new, lambda d: F.when(year_first, F.date_format(d, "yyyy-MM-dd"))
                          .when(month_first, F.date_format(d, "MM-dd-yyyy")).otherwise(F.date_format(d, "dd-MM-yyyy")))
            return F.when(number.between(0, SPANS * SPAN_DAYS - 1), F.replace(written, F.lit("-"), sign))

        return F.coalesce(let(F.date_diff(day, F.lit(FIRST_DAY).cast("date")), moved), value)

    return let(number_parts(value), change)


def word_pseudonym(value: Column, key: str, kind: str) -> Column:
    """Letters for letters and digits for digits; other signs, case and the letters AKIA at the start stay.

    Values that differ in case only get pseudonyms that differ in case only.
    """
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def change(codes: Column) -> Column:
        limits = F.transform(codes, lambda c, i: F.when(value.startswith("AKIA") & (i < 4), 1)
                             .when(c.between(48, 57), 10).when(c.between(97, 122), F.when(hexadecimal, 6).otherwise(26))
                             .otherwise(1))
        low = F.zip_with(codes, limits, lambda c, m: F.when(m == 1, c).when(m == 10, 48).otherwise(97))
        moved = let(low, lambda x: F.zip_with(permuted(F.zip_with(codes, x, lambda c, b: c - b), limits, key, kind),
                                              x, lambda d, b: F.char(d + b)))
        return F.array_join(F.zip_with(F.split(value, ""), moved, lambda old, new: F.when(
            old.rlike("[A-Z]"), F.upper(new)).otherwise(new)), "")

    return let(F.transform(F.split(F.lower(value), ""), lambda c: F.ascii(c)), change)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by its kind."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (F.when(F.contains(value, F.lit("@")), F.concat(word_pseudonym(name, key, "name"), F.lit("@"), domain))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), address_pseudonym(value, key))
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), social_pseudonym(value, key))
            .when(value.rlike(r"^\d{1,4}([-/.]\d{1,2}){2}$|^\d{1,2}[-/.]\d{1,2}[-/.]\d{4}$"), date_pseudonym(value, key))
            .when(value.rlike(r"^\d{4}(\d{9,15}|[ -][\d -]+)$"), card_pseudonym(value, key))
            .when(value.rlike(r"^[\d+() .-]+$"), phone_pseudonym(value, key))
            .otherwise(word_pseudonym(value, key, "secret")))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars``, if there, counted anew.

    Finds e-mail and IPv4 addresses, dates, social security, payment card and
    phone numbers, and access keys. Numbers that fail their check (Luhn sum,
    ranges, calendar) stay. Null and empty texts stay, and so do all other
    columns and rows. Whoever holds ``key`` can undo the permutation.
    """
    found = F.regexp_extract_all("text", F.lit(VALUES), 0)
    between = F.split("text", VALUES, -1)
    new = F.array_join(F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)),
                                  lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    has = F.col("text").rlike(HINT) & F.col("text").rlike(VALUES)
    out = docs.withColumn("text", F.when(has, new).otherwise(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else out


def document_pseudonyms(spark: SparkSession, folder: str, key: str = TRIAL_KEY) -> DataFrame:
    """Every document with its personal data replaced; pass a secret ``key`` in production."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), key)
