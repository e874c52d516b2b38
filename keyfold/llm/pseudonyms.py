"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, IP addresses, dates and e-mail addresses are
permuted by a keyed Feistel network within their own format: digits stay digits,
letters stay letters, a card number keeps a valid check digit and a date stays a
date.  The permutation depends on the key and the value alone, so equal values
get equal pseudonyms in every document and different values different ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.matches import located, replaced

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NO_WORD_BEFORE, _NO_WORD_AFTER = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
EMAIL = r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9])?@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,24}"
IPV4 = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![0-9-])"
PHONE = r"(?<![0-9])\+?\d{0,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?![0-9])"
#: Digit groups of any number; possessive, as a long run would exhaust the stack of a matcher that can go back.
GROUPS = (rf"{_NO_WORD_BEFORE}\d++{_NO_WORD_AFTER}(?:[ -]\d++{_NO_WORD_AFTER})*+"
          rf"(?:[.-]\d{{1,4}}{_NO_WORD_AFTER}){{0,3}}")
#: Digit groups that may hold a card number, with others next to it; see ``parts``.
RUN = rf"(?=\d(?:[ -]?\d){{12}}){GROUPS}"
#: All formats; where two fit at one place, the first listed wins.
ANY = "|".join((EMAIL, IPV4, DATE, RUN, PHONE))
ROUNDS = 6
_FIRST_DAY, _DAYS = "1900-01-01", 73_049


def _shift(half: Column, stream: Column) -> Column:
    """Rotate each letter within its alphabet and each digit within 0-9 by the stream's amounts."""
    def one(char: Column, i: Column) -> Column:
        by = F.conv(F.substring(stream, 4 * (i % 16) + 1, F.lit(4)), 16, 10).cast("int")
        point = F.ascii(char)

        def turned(first: str, size: int) -> Column:
            return F.chr(F.lit(ord(first)) + (point - ord(first) + by) % size)

        return (F.when(char.rlike("^[0-9]$"), turned("0", 10)).when(char.rlike("^[a-z]$"), turned("a", 26))
                .when(char.rlike("^[A-Z]$"), turned("A", 26)).otherwise(char))

    return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), one), "")


def permuted(value: Column, key: Column) -> Column:
    """Keyed permutation of a string that keeps the class of every character.

    Each round rotates one half by amounts drawn from the other half, and the
    halves take turns; the rounds can be undone in reverse order.
    """
    cut = F.ceil(F.length(value) / 2).cast("int")
    pair = F.struct(F.substring(value, F.lit(1), cut).alias("a"),
                    F.substring(value, cut + 1, F.length(value)).alias("b"))

    def turn(state: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", key, i.cast("string"), state["b"]), 256)
        return F.struct(state["b"].alias("a"), _shift(state["a"], stream).alias("b"))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, turn)
    return F.concat(done["a"], done["b"])


def _in_shape(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")

    def put(state: Column, char: Column) -> Column:
        is_digit = char.rlike("^[0-9]$")
        return F.struct((state["n"] + is_digit.cast("int")).alias("n"),
                        F.concat(state["out"], F.when(is_digit, F.substring(digits, state["n"] + 1, F.lit(1)))
                                 .otherwise(char)).alias("out"))

    return F.aggregate(chars, F.struct(F.lit(0).alias("n"), F.lit("").alias("out")), put)["out"]


def check_sum(digits: Column, doubled_from_last: int) -> Column:
    """Luhn sum; doubles every second digit, starting ``doubled_from_last`` places before the last."""
    places = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                         lambda c, i: F.when(i % 2 == doubled_from_last,
                                             c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
                         .otherwise(c.cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & (check_sum(digits, 1) % 10 == 0)


def parts(hit: Column) -> Column:
    """A match cut into values and what stands between them, in order.

    Only a run of digit groups has several.  At each group the longest card number with
    a valid check digit is taken, else another format that fits, else the group alone.
    """
    def step(state: Column, _: Column) -> Column:
        rest = state["rest"]
        cards = F.array(*(F.regexp_extract(rest, rf"^\d(?:[ -]?\d){{{n - 1}}}{_NO_WORD_AFTER}", 0)
                          for n in range(19, 12, -1)))
        others = F.array(*(F.regexp_extract(rest, f"^(?:{p})", 0) for p in (PHONE, r"\d+|\D")))
        dated = F.array(F.regexp_extract(rest, f"^(?:{IPV4}|{DATE})", 0))
        part = F.get(F.filter(F.concat(dated, F.filter(cards, is_card), others), lambda x: x != ""), F.lit(0))
        return F.when(rest == "", state).otherwise(F.struct(
            F.substring(rest, F.length(part) + 1, F.length(rest)).alias("rest"),
            F.concat(state["out"], F.array(part)).alias("out")))

    start = F.struct(hit.alias("rest"), F.array().cast("array<string>").alias("out"))
    cut = F.aggregate(F.sequence(F.lit(1), 2 * F.size(F.split(hit, "[^0-9]"))), start, step)["out"]
    return F.when(hit.rlike(f"^(?:{GROUPS})$"), cut).otherwise(F.array(hit))


def _card(value: Column, key: Column) -> Column:
    digits = _digits(value)
    body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return _in_shape(value, F.concat(body, ((10 - check_sum(body, 0) % 10) % 10).cast("string")))


def _number(value: Column, size: int, key: Column) -> Column:
    """Keyed permutation of the numbers below ``size``.

    The Feistel network covers the next even power of two; a result beyond the
    range is permuted again, here up to 64 times, and then left to the last step,
    which keeps the value itself.
    """
    half = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half) - 1

    def network(x: Column) -> Column:
        pair = F.struct(F.shiftright(x, half).alias("a"), x.bitwiseAND(mask).alias("b"))

        def turn(state: Column, i: Column) -> Column:
            stream = F.sha2(F.concat_ws("|", key, i.cast("string"), state["b"].cast("string")), 256)
            draw = F.conv(F.substring(stream, 1, 8), 16, 10).cast("long").bitwiseAND(mask)
            return F.struct(state["b"].alias("a"), state["a"].bitwiseXOR(draw).alias("b"))

        done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, turn)
        return F.shiftleft(done["a"], half) + done["b"]

    first = network(value)
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), first,
                       lambda x, _: F.when(x < size, x).otherwise(network(x)))


def _date(value: Column, key: Column) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    new = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), _number(day, _DAYS, key).cast("int")), "yyyy-MM-dd")
    return F.when(day.isNull(), value).otherwise(new)


def _address(value: Column, key: Column) -> Column:
    octets = F.split(value, r"\.")
    number = reduce(lambda a, i: a * 256 + F.get(octets, F.lit(i)).cast("long"), range(4), F.lit(0).cast("long"))
    new = _number(number, 1 << 32, key)
    return F.concat_ws(".", *(F.shiftright(new, 24 - 8 * i).bitwiseAND(255).cast("string") for i in range(4)))


def _email(value: Column, key: Column) -> Column:
    return F.concat(permuted(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))


def kind(value: Column) -> Column:
    """``email``, ``ip``, ``date``, ``card`` or ``phone``; null for a number that fails its check."""
    return (F.when(value.contains("@"), "email").when(value.rlike(f"^{IPV4}$"), "ip")
            .when(value.rlike(f"^{DATE}$"), F.when(F.try_to_date(value, "yyyy-MM-dd").isNotNull(), "date"))
            .when(value.rlike(f"^{PHONE}$"), "phone").when(is_card(value), "card"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one matched value; a number that fails its check stays as it is."""
    of = kind(value)
    return (F.when(of == "email", _email(value, key)).when(of == "ip", _address(value, key))
            .when(of == "date", _date(value, key)).when(of == "card", _card(value, key))
            .when(of == "phone", _in_shape(value, permuted(_digits(value), key))).otherwise(value))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``kinds``, the kinds replaced in order of place.

    A null text stays null and has no kinds.  Repeated rows stay repeated; other
    columns are ignored.  Keep ``key`` secret: it undoes the pseudonyms.  Plans and event
    logs don't show it, as it is read from a table of one row.
    """
    text, secret = F.col("text"), F.col("secret")
    secrets = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS t(secret)", {"key": key})
    # Every format has a digit or an at sign.
    searched = text.rlike("[0-9@]")
    values = F.when(searched, F.flatten(F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), parts)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       secrets.scalar().alias("secret")).select(
        "doc_id", F.when(searched, replaced(
            text, ANY, lambda hit: F.array_join(F.transform(parts(hit), lambda x: pseudonym(x, secret)), ""))).otherwise(text).alias("text"),
        F.array_compact(F.transform(F.coalesce(values, F.array().cast("array<string>")), kind)).alias("kinds"))
