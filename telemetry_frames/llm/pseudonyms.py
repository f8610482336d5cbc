"""Pseudonyms for personal numbers and dates in texts that keep their format.

Card numbers, phone numbers, social security numbers, network addresses and dates are found by
pattern and validated. A keyed Feistel network permutes the values of each
format among themselves: equal values get equal pseudonyms in every document, different ones
different pseudonyms, and a card number stays valid. Mail
addresses and access keys, which are no numbers, get letters from a keyed digest of the same length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d){6,8}(?!\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\d/-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    # Numbers without a country code: three, three and four digits, or a leading zero. Ten digits in a row without one may be anything.
    "national": r"(?<![\w+.,/:-])(?:(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}"
                r"|(?:\(0[1-9]\d{1,4}\) ?|\(0[1-9]\) ?\d|0[1-9]\d{1,4}[ /-])\d(?:[ -]?\d){5,8}|0[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3})(?!\w|[.-]\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
}
#: How card numbers are grouped, longest first. Other numbers, such as an expiry date, may stand right beside them.
CARD_GROUPS = [r"\d{13,19}", *("[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in ((4, 4, 4, 4, 3), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4)))]
#: Dates are permuted within the 73,000 days from this one on; others stay as they are.
FIRST_DAY = "1900-01-01"


def permute(value: Column, left: Column | int, right: Column | int, key: Column, rounds: int = 8) -> Column:
    """Keyed permutation of the whole numbers from 0 to ``left`` * ``right`` - 1, as a Feistel network over two digits."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))
    start = F.struct(F.call_function("div", value, right).alias("a"), F.pmod(value, right).cast("long").alias("b"))

    def turn(state: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, i.cast("string"), state["b"].cast("string")).cast("binary"), 256)
        mixed = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        modulus = F.when(i % 2 == 0, left).otherwise(right)
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(mixed, modulus), modulus).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(2 * (rounds // 2) - 1)), start, turn, lambda state: state["a"] * right + state["b"])


def _woven(parts: Column, between: Column) -> Column:
    """``parts`` joined by the elements of ``between``, which is one shorter."""
    return F.array_join(F.flatten(F.zip_with(parts, between, lambda p, b: F.array(p, F.coalesce(b, F.lit(""))))), "")


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""
    return _woven(F.split(text, r"\d", -1), F.filter(F.split(digits, ""), lambda d: d != ""))


def _permuted_digits(digits: Column, key: Column) -> Column:
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda k: F.rpad(F.lit("1"), (k + 1).cast("int"), F.lit("0")).cast("long")
    return F.lpad(permute(digits.cast("long"), power(half), power(n - half), key).cast("string"), n, F.lit("0"))


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string, the last digit counted once."""
    n = F.length(digits)
    single = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    term = lambda i: F.when((n - i) % 2 == 0, single(i)).otherwise(single(i) * 2 - F.when(single(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + term(i))


def _cards(text: Column) -> Column:
    """Valid card numbers in ``text``: whole runs of digits, and parts of longer runs that are grouped like a card."""
    parts = [F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?<![^\d]-)(?<!^-)(?=({groups})(?!\d|-(?!\d)))"), F.lit(1)) for groups in CARD_GROUPS]
    every = F.concat(F.regexp_extract_all(text, F.lit(PATTERNS["card"]), F.lit(0)), *parts)
    valid = F.array_distinct(F.filter(every, lambda x: _luhn(F.regexp_replace(x, r"\D", "")) % 10 == 0))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), valid).otherwise(F.array().cast("array<string>"))


def pseudonym(found: Column, key: str) -> Column:
    """What stands in for one match of ``PATTERNS``; a match that is no valid value stays as it is."""
    digits, secret = F.regexp_replace(found, r"\D", ""), lambda kind: F.lit(f"{key}/{kind}")
    is_a = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    letters = lambda text, kind: F.translate(F.substring(F.repeat(F.sha2(F.concat(secret(kind), text).cast("binary"), 256), 4), F.lit(1), F.length(text)),
                                             "0123456789", "ghijklmnop")
    user = F.substring_index(found, "@", 1)
    middle = F.substring(digits, F.lit(2), F.length(digits) - 2)
    body = F.concat(F.substring(digits, 1, 1), _permuted_digits(middle, secret("card")))
    card = F.concat(body, F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    local = F.substring(digits, F.length(digits) - 8, F.lit(9))
    phone = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 9), _permuted_digits(local, secret("phone")))
    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    moved = permute(number, 65536, 65536, secret("address"))
    address = F.array_join(F.transform(F.array(*[F.lit(256**i) for i in (3, 2, 1, 0)]), lambda x: F.pmod(F.floor(moved / x), F.lit(256)).cast("string")), ".")
    iso = found.contains("-")
    read = lambda form: F.try_to_timestamp(found, F.lit(form))
    # A date that can be read both ways has its day first.
    day = F.datediff(F.coalesce(*[read(form) for form in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")]).cast("date"), F.lit(FIRST_DAY).cast("date"))
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day.cast("long"), 200, 365, secret("date")).cast("int"))
    date = F.when(iso, F.date_format(other, "yyyy-MM-dd")).when(read("dd/MM/yyyy").isNull(), F.date_format(other, "MM/dd/yyyy")).otherwise(F.date_format(other, "dd/MM/yyyy"))
    return (F.when(is_a("mail"), F.concat(letters(user, "mail"), F.substring(found, F.length(user) + 1, F.length(found))))
            .when(is_a("key"), F.concat(F.lit("AKIA"), F.upper(letters(F.substring(found, 5, 16), "key"))))
            .when(is_a("phone"), _with_digits(found, phone))
            .when(is_a("date"), F.when(day.between(0, 72_999), date).otherwise(found))
            .when(is_a("social"), _with_digits(found, _permuted_digits(digits, secret("social"))))
            .when(is_a("address"), F.when(F.forall(octets, lambda x: x < 256), address).otherwise(found))
            .when(is_a("national"), _with_digits(found, phone))
            .when(is_a("card"), F.when(_luhn(digits) % 10 == 0, _with_digits(found, card)).otherwise(found))
            .otherwise(found))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal values of ``text_col`` replaced, and how many were.

    Null texts stay null with a count of 0. All other columns pass through; one named ``count_col`` is replaced.
    """
    others = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "card")
    text, cards, anywhere = F.col("text"), F.col("cards"), F.col("anywhere")
    # A check digit is beyond a pattern, so each text's valid card numbers are searched as they are written.
    found = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")).withColumn("cards", _cards(text)).withColumn(
        "anywhere", F.when(F.size(cards) > 0, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(rf")(?!\d)|{others}"))).otherwise(others))
    found = found.withColumn("found", F.coalesce(F.regexp_extract_all(text, anywhere, F.lit(0)), F.array().cast("array<string>")))
    found = found.withColumn("instead", F.transform("found", lambda x: pseudonym(x, key)))
    changed = F.size(F.filter(F.zip_with("found", "instead", lambda a, b: a != b), lambda x: x))
    replaced = F.when(F.size("found") == 0, text).otherwise(_woven(F.split(text, anywhere, -1), F.col("instead")))
    columns = [replaced.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != count_col]
    return found.select(*columns, changed.alias(count_col))
