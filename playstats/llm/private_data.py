"""Pseudonyms for personal data, in the format of what they replace.

Card numbers, social security numbers, telephone numbers, IPv4 addresses and
dates are first validated, then permuted by a keyed Feistel network over
exactly the valid values of their format: a card number becomes another number
with a right check digit, a date another date between 1900 and 2099. Different
values get different pseudonyms, and equal ones the same everywhere, so people
stay linked across documents. E-mail addresses and labelled credentials have no
such range of values; a keyed hash takes their place.

All expressions are Spark SQL and work within one row: nothing is shuffled, and
no list of values is kept. Patterns never go back over more than a bounded
number of characters, so very long texts and words take time in proportion to
their length.

Defined results: a null text stays null, a text without personal data stays as
it is, numbers that fail their check stay, repeated rows get equal texts, an
empty table stays empty, and other columns are never read.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
KEY_VARIABLE = "PSEUDONYM_KEY"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _permuted(key: str, kind: str, left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """Map the pair (left, right), below (n_left, n_right), one to one onto such pairs.

    Each round adds a keyed hash of one half to the other, in turn.
    """
    def shift(number: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), n_left, n_right, number, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def mix(pair: Column, number: Column) -> Column:
        a, b = pair["left"], pair["right"]
        is_left = number % 2 == 0
        return F.struct(
            F.when(is_left, (a + shift(number, b)) % n_left).otherwise(a).alias("left"),
            F.when(is_left, b).otherwise((b + shift(number, a)) % n_right).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mix)


def _permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another digit string of the same length (2 to 30)."""
    n_left = F.floor(F.length(digits) / 2).cast("int")
    n_right = F.length(digits) - n_left
    pair = _permuted(
        key, kind, F.left(digits, n_left), F.right(digits, n_right),
        F.pow(F.lit(10), n_left).cast("long"), F.pow(F.lit(10), n_right).cast("long"),
    )
    return _let(pair, lambda p: F.concat(
        F.lpad(p["left"].cast("string"), n_left, F.lit("0")), F.lpad(p["right"].cast("string"), n_right, F.lit("0"))
    ))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _in_layout(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits``, one by one."""
    def character(place: Column) -> Column:
        old = F.substring(layout, place, F.lit(1))
        return F.when(old.rlike(r"\d"), F.substring(digits, F.length(_digits(F.left(layout, place))), F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(layout)), character), "")


def _has_check_digit(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _card(key: str, found: Column) -> Column:
    """Another number with a right check digit; null unless ``found`` has one."""
    def checked(body: Column) -> Column:
        numbers = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: F.concat(body, digit.cast("string")))
        return F.filter(numbers, _has_check_digit)[0]

    body = _let(_digits(found), lambda d: _permuted_digits(key, "card", F.left(d, F.length(d) - 1)))
    return F.when(_has_check_digit(_digits(found)), _let(_let(body, checked), lambda new: _in_layout(found, new)))


def _social_security(key: str, found: Column) -> Column:
    """Areas are 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999, as the pattern demands."""
    area, group, serial = (F.split_part(found, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3))
    pair = _permuted(
        key, "social security", area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1,
        F.lit(898), F.lit(99 * 9999),
    )
    return _let(pair, lambda p: F.format_string(
        "%03d-%02d-%04d",
        p["left"] + F.when(p["left"] >= 665, 2).otherwise(1),
        F.floor(p["right"] / 9999) + 1,
        p["right"] % 9999 + 1,
    ))


def _phone(key: str, found: Column) -> Column:
    """The country code stays if it stands apart; null unless 7 to 15 digits follow."""
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    number = F.right(found, F.length(found) - F.length(country))
    return F.when(
        F.length(_digits(number)).between(7, 15),
        F.concat(country, _let(_permuted_digits(key, "phone", _digits(number)), lambda new: _in_layout(number, new))),
    )


def _trunk_phone(key: str, found: Column) -> Column:
    """The leading 0 stays, as it stands for the country code, so both ways to write a number stay linked."""
    trunk = F.regexp_extract(found, r"^\(?0", 0)
    return F.concat(trunk, _phone(key, F.right(found, F.length(found) - F.length(trunk))))


def _ipv4(key: str, found: Column) -> Column:
    octets = [F.split_part(found, F.lit("."), F.lit(part)).cast("int") for part in (1, 2, 3, 4)]
    pair = _permuted(
        key, "ipv4", octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(1 << 16), F.lit(1 << 16)
    )
    return _let(pair, lambda p: F.concat_ws(
        ".", *[part for half in ("left", "right") for part in (F.shiftright(p[half], 8), p[half] % 256)]
    ))


def _date(pattern: str) -> Callable[[str, Column], Column]:
    def pseudonym(key: str, found: Column) -> Column:
        """Another date of 1900 to 2099, whose 73,049 days are 17 x 4,297; null for other or impossible dates."""
        first = F.lit("1900-01-01").cast("date")
        day = F.datediff(F.try_to_date(found, pattern), first)
        pair = _permuted(key, "date", F.floor(day / 4297), day % 4297, F.lit(17), F.lit(4297))
        new = _let(pair, lambda p: F.date_add(first, (p["left"] * 4297 + p["right"]).cast("int")))
        return F.when(day.between(0, 17 * 4297 - 1), F.date_format(new, pattern))

    return pseudonym


def _day_or_month_first(key: str, found: Column) -> Column:
    """The month comes first only where the day can't."""
    return F.coalesce(*[_date(pattern)(key, found) for pattern in ("dd/MM/yyyy", "MM/dd/yyyy")])


def _email(key: str, found: Column) -> Column:
    """An address that cannot exist, the same for any use of capitals."""
    digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit("email"), F.lower(found)), 256)
    return F.concat(F.lit("user-"), F.left(digest, F.lit(16)), F.lit("@example.invalid"))


def _credential(key: str, found: Column) -> Column:
    """The label stays; the value becomes hexadecimal digits of the same length."""
    value = F.regexp_extract(found, r"^[^=:]*+[=:]\s*+[\"']?+(.*)$", 1)
    digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit("credential"), value), 512)
    return F.concat(F.left(found, F.length(found) - F.length(value)), F.rpad(F.lit(""), F.length(value), digest))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: the pattern of candidates, and their pseudonym (null: not valid, so it stays)."""

    name: str
    pattern: str
    pseudonym: Callable[[str, Column], Column]


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IS = r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
_NO_GROUP = r"(?<!(?<!\d)\d{1,3}[ .,-])"  # not the later groups of a large number, as in 1 912 345 678

# A candidate never starts inside a word or number. Where two kinds fit, the earlier one is taken.
KINDS = (
    Kind(
        "email",
        r"(?<![._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _email,
    ),
    Kind(
        "credential",
        rf"(?i:token|secret|api[_ -]?key|access[_ -]?key){_IS}"
        r"(?=[\w+/.-]{0,200}\d|[\w+/.-]{200})(?:[\w+/-]|\.(?=[\w+/-])){16,}+",
        _credential,
    ),
    # People choose passwords, so short ones count. One of letters only must be in quotes: "password: required" is none.
    Kind(
        "credential",
        rf"(?i:password|passwd){_IS}(?:(?<=[\"'])|(?=[^\s\"'<>]{{0,200}}[\d@#$%^&]|[^\s\"'<>]{{200}}))"
        r"(?:[^\s\"'<>.,;:)]|[.,;:)]++(?=[^\s\"'<>])){4,}+",
        _credential,
    ),
    Kind("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)", _ipv4),
    Kind("date", r"\d{4}-\d\d-\d\d(?![\d-])", _date("yyyy-MM-dd")),
    Kind("date", r"\d\d\.\d\d\.\d{4}(?![\d.]\d|\d)", _date("dd.MM.yyyy")),
    Kind("date", r"\d\d/\d\d/\d{4}(?![\d/])", _day_or_month_first),
    Kind(
        "social security",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
        _social_security,
    ),
    Kind("phone", r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)", _phone),
    Kind("phone", r"\+\d{1,15}+(?:[ .-]?\(?\d{1,9}+(?!\d)\)?){0,5}(?!\d)", _phone),
    Kind(
        "card",
        r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5})(?![\p{L}\p{N}])",
        _card,
    ),
    # National layouts: North American, then Spanish, then those with a leading 0 (British, French, German).
    Kind("phone", r"[2-9]\d\d [2-9]\d\d \d{4}(?! ?\d)", _phone),
    Kind(
        "phone",
        rf"{_NO_GROUP}(?:[6-9]\d\d[ -]\d{{3}}[ -](?!000)\d{{3}}|[6-9]\d\d(?:[ -]\d\d){{3}}|[89]\d[ -]\d{{3}}(?:[ -]\d\d){{2}})(?![ -]?\d)",
        _phone,
    ),
    Kind(
        "phone",
        rf"{_NO_GROUP}(?=\(?(?:\d[ ./()-]{{0,3}}){{9,12}}+(?!\d))(?:0[1-9]\d{{0,4}}(?: ?/ ?|[ .-])|\(0[1-9]\d{{0,4}}\) ?)"
        r"\d{2,9}+(?:[ .-]\d{2,9}+){0,4}+",
        _trunk_phone,
    ),
)

_CANDIDATE = r"(?<![\p{L}\p{N}])(?:" + "|".join(kind.pattern for kind in KINDS) + ")"


def rewritten(text: Column, key: str) -> Column:
    """A struct of the ``text`` with pseudonyms and the list of ``pseudonyms`` (kind, value) in text order."""
    def replacement(found: Column) -> Column:
        return F.coalesce(*[
            F.when(
                found.rlike(f"^(?:{kind.pattern})$"),
                F.struct(F.lit(kind.name).alias("kind"), kind.pseudonym(key, found).alias("value")),
            )
            for kind in KINDS
        ])

    def result(found: Column, new: Column) -> Column:
        values = F.zip_with(found, new, lambda old, new: F.coalesce(new["value"], old))
        pieces = F.zip_with(F.split(text, _CANDIDATE), values, lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))
        return F.struct(
            F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text).alias("text"),
            F.filter(new, lambda n: n["value"].isNotNull()).alias("pseudonyms"),
        )

    candidates = F.coalesce(F.regexp_extract_all(text, F.lit(_CANDIDATE), F.lit(0)), F.array().cast("array<string>"))
    return _let(candidates, lambda found: _let(F.transform(found, replacement), lambda new: result(found, new)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    Whoever has the key can link pseudonyms to guessed values, so keep it
    secret. It is part of the query plan: hide it from logs with
    ``spark.sql.redaction.string.regex``.
    """
    return docs.withColumn("text", rewritten(docs["text"], key)["text"])


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and the list of them.

    The key is taken from the environment variable ``PSEUDONYM_KEY``. Without
    it a new random one is used, so pseudonyms agree within one result only.
    """
    key = os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", rewritten(docs["text"], key).alias("new")).select(
        "doc_id", "new.text", F.size("new.pseudonyms").cast("long").alias("n_private"), "new.pseudonyms"
    )
