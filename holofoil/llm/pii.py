"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values that pass validation are permuted within their own format by a keyed
Feistel network: a card number becomes another valid card number, a date another
date.  Equal values get equal pseudonyms in every document, so they stay linked.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# Longest half of a value, in digits of each radix, whose sums fit a long.
_HALF = {10: 18, 16: 15, 32: 12, 36: 11}
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days end on 2099-12-31

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ISO_DATE = r"\d{4}-\d{1,2}-\d{1,2}"
DAY_DATE = r"\d{1,2}[/.]\d{1,2}[/.]\d{4}"
# What may follow a date directly: a time of day, or the mark of universal time.
TIME = r"[Tt]\d{2}|[Zz]\b"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}|\d{3}[.-]\d{3}[.-]\d{4}"
CARD = r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"
SECRET = r"(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})"
# Cloud access key ids: a fixed prefix and 16 characters of base 32, whose digits are those of _BASE32.
ACCESS_KEY = r"A[KS]IA[A-Z2-7]{16}"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX = r"[0-9a-f]{8,}|[0-9A-F]{8,}"
PASSWORD = rf"(?<=password=|passwd=|secret=|token=)(?:{HEX})"
VALUE = (rf"(?<![\w.+-]){ISO_DATE}(?={TIME})"
         rf"|(?<![\w.+-])(?:{EMAIL}|{ISO_DATE}|{DAY_DATE}|{SOCIAL}|{ADDRESS}|{CARD}|{SECRET}|{ACCESS_KEY}|{PASSWORD})(?![\w]|[.-]\d)"
         rf"|(?<![\w.])(?:{PHONE})(?![\w]|[.-]\d)")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def feistel(left: Column, right: Column, sizes: tuple, key: str, kind: str) -> Column:
    """A keyed one-to-one map of pairs below ``sizes``, as struct(left, right)."""
    def mixed(other: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), step.cast("string"), other.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    low, high = (s if isinstance(s, Column) else F.lit(s).cast("long") for s in sizes)

    def turn(state: Column, step: Column) -> Column:
        return F.when(step % 2 == 0, F.struct(F.pmod(state["l"] + mixed(state["r"], step, low), low).alias("l"), state["r"].alias("r"))
                      ).otherwise(F.struct(state["l"].alias("l"), F.pmod(state["r"] + mixed(state["l"], step, high), high).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted(text: Column, radix: int, key: str, kind: str) -> Column:
    """Another string of digits of ``radix``, as long as ``text``; long ones are permuted stretch by stretch."""
    half = _HALF[radix]
    powers = F.array(*[F.lit(radix**i) for i in range(half + 1)])

    def stretch(number: Column) -> Column:
        part = F.substr(text, number * (2 * half) + 1, F.lit(2 * half))
        size = F.length(part)
        first = (size / 2).cast("int")
        sizes = (F.get(powers, first), F.get(powers, size - first))
        ends = [F.conv(F.concat(F.lit("0"), s), radix, 10) for s in (F.substr(part, F.lit(1), first), F.substr(part, first + 1, size))]
        return let(feistel(*ends, sizes, key, kind), lambda found: F.concat(*[
            F.when(n > 0, F.lpad(F.lower(F.conv(found[side].cast("string"), 10, radix)), n, "0")).otherwise("")
            for side, n in (("l", first), ("r", size - first))]))

    count = F.ceil(F.length(text) / (2 * half)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), stretch), "")


def refilled(form: Column, digits: Column, keep: str) -> Column:
    """``form`` with the characters that match ``keep`` replaced by those of ``digits``, in order."""
    def place(new: Column) -> Column:
        def char(old: Column, at: Column) -> Column:
            before = F.length(F.regexp_replace(F.substr(form, F.lit(1), at + 1), f"(?!{keep})[\\s\\S]", ""))
            return F.when(old.rlike(keep), F.substr(new, before, F.lit(1))).otherwise(old)
        return F.array_join(F.transform(F.split(form, ""), char), "")

    return let(digits, place)


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: str) -> Column:
    def checked(body: Column) -> Column:
        digit = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: _valid_card(F.concat(body, d.cast("string"))))
        return F.concat(body, F.get(digit, F.lit(0)).cast("string"))

    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), permuted(F.substr(digits, F.lit(2), F.length(digits) - 2), 10, key, "card"))
    return F.when(_valid_card(digits), refilled(value, let(body, checked), "[0-9]"))


def _date(value: Column, key: str) -> Column:
    """The new date in the form of the old one; day first where both orders are valid."""
    first = F.lit(FIRST_DAY).cast("date")

    def moved(known: Column) -> Column:
        number = F.datediff(known["day"], first)
        new = let(feistel(F.floor(number / DAYS[1]), number % DAYS[1], DAYS, key, "date"),
                  lambda n: F.date_add(first, (n["l"] * DAYS[1] + n["r"]).cast("int")))
        return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), F.call_function("date_format", new, known["form"]))

    forms = F.array(*[F.lit(f) for f in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy",
                                         "yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "d.M.yyyy")])
    read = F.transform(forms, lambda f: F.struct(F.try_to_timestamp(value, f).cast("date").alias("day"), f.alias("form")))
    return let(F.get(F.filter(read, lambda r: r["day"].isNotNull()), F.lit(0)), moved)


def _address(value: Column, key: str) -> Column:
    def moved(part: Column) -> Column:
        new = let(feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "address"),
                  lambda n: F.concat_ws(".", *[F.floor(x).cast("string") for x in (n["l"] / 256, n["l"] % 256, n["r"] / 256, n["r"] % 256)]))
        return F.when(F.forall(part, lambda p: p < 256), new)

    return let(F.transform(F.split(value, r"\."), lambda p: p.cast("int")), moved)


def _email(value: Column, key: str) -> Column:
    name = F.lower(F.substring_index(value, "@", 1))
    new = permuted(F.regexp_replace(name, "[^0-9a-z]", ""), 36, key, "email")
    return F.concat(refilled(name, new, "[0-9a-z]"), F.lit("@"), F.substring_index(value, "@", -1))


def _digits(value: Column, key: str, kind: str, last: int) -> Column:
    """Permute the last digits only: those before them are a country code."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    kept = F.greatest(F.length(digits) - last, F.lit(0))
    new = F.concat(F.substr(digits, F.lit(1), kept), permuted(F.substr(digits, kept + 1, F.length(digits)), 10, key, kind))
    return refilled(value, new, "[0-9]")


def _access_key(value: Column, key: str) -> Column:
    digits = "0123456789abcdefghijklmnopqrstuv"
    new = permuted(F.translate(F.substr(value, F.lit(5)), _BASE32, digits), 32, key, "access key")
    return F.concat(F.substring(value, 1, 4), F.translate(new, digits, _BASE32))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it fails validation."""
    secret = let(permuted(F.lower(value), 16, key, "secret"), lambda new: F.when(value == F.lower(value), new).otherwise(F.upper(new)))
    new = (F.when(value.contains("@"), _email(value, key))
           .when(_is(value, f"{ISO_DATE}|{DAY_DATE}"), _date(value, key))
           .when(_is(value, SOCIAL), _digits(value, key, "social", 9))
           .when(_is(value, ADDRESS), _address(value, key))
           .when(_is(value, CARD), _card(value, key))
           .when(_is(value, ACCESS_KEY), _access_key(value, key))
           .when(_is(value, HEX), secret)
           .otherwise(_digits(value, key, "phone", 10)))
    return F.coalesce(new, value)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """Replace personal values in whole texts; the other columns stay as they are.

    Covers e-mail names, IP addresses, phone and social security numbers, card
    numbers with a valid check digit, hexadecimal secrets and passwords, cloud
    access key ids, and valid dates from 1900 to 2099.  Other numbers stay.  A null text stays null.
    ``count_column`` names a new column for the number of values replaced.
    """
    text = F.col(text_column)
    found = docs.withColumn("__found", F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)))
    found = found.withColumn("__new", F.transform("__found", lambda v: pseudonym(v, key)))
    between = F.split(text, VALUE, -1)
    joined = F.array_join(F.zip_with(between, "__new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("__found", "__new"), lambda p: p["__found"] != p["__new"]))
    out = found.withColumn("__text", F.when(F.size("__new") > 0, joined).otherwise(text))
    if count_column:
        out = out.withColumn(count_column, F.when(text.isNull(), 0).otherwise(changed))
    return out.withColumn(text_column, F.col("__text")).drop("__found", "__new", "__text")
