"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are found by pattern and validated (card check digits,
calendar dates, address ranges).  A keyed Feistel network then permutes them
among the values of their own format: a card number becomes another valid card
number, a date another date.  Equal values get equal pseudonyms, so links
between documents stay, and different ones never meet.  Mail addresses and
secrets are no numbers; keyed digests in their own format stand in for them.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm.tables import let
from statforge.session import read_table

# Name of the session setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.statforge.pseudonym.key"

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|(?<![\p{L}\p{N}])(?i:token|secret(?:[_-]?key)?|api[_-]?key|password|passwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{12,}+(?:\.[A-Za-z0-9+/_-]++)*+"
ADDRESS = r"\b(?:\d{1,3}\.){3}\d{1,3}\b(?!\.\d)"
DATE = r"\b\d{4}-\d{2}-\d{2}(?=\b|T\d)|\b\d{2}([./])\d{2}\1\d{4}\b"
SOCIAL = r"\b\d{3}-\d{2}-\d{4}\b"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}\b|\(\d{3}\) ?\d{3}-\d{4}\b|\b\d{3}-\d{3}-\d{4}\b"
# A run of digit groups, which may hold other numbers beside a card; it ends where a date, social or phone number starts.
CARD = r"(?<!\d)\d(?:\d|[ -](?!\d{4}-\d{2}-\d{2}(?!\d)|\d{3}-\d{2,3}-\d{4}(?!\d))\d){12,}+"
PERSONAL = "|".join([MAIL, SECRET, ADDRESS, DATE, SOCIAL, PHONE, CARD])
# A text without any of these characters holds nothing that the patterns find.
HINT = "[0-9@=:]"

# The 400 years from 1800-01-01 have 146,097 days, which is 189 times 773.
FIRST_DAY, DAY_HALVES = "1800-01-01", (189, 773)
ROUNDS = 6


def _keyed(key: str, *parts: Column) -> Column:
    """Keyed digest of some values, in hexadecimal."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def permuted(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``left * right - 1``.

    Each round adds a keyed hash of one half to the other, modulo the other's
    range.  Every round can be undone, so no two values get the same result.
    """
    def hashed(half: Column, i: Column, side: str) -> Column:
        digest = _keyed(key, F.lit(kind), F.lit(side), i.cast("string"), half.cast("string"), left.cast("string"), right.cast("string"))
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def step(state: Column, i: Column) -> Column:
        first = F.pmod(state["a"] + hashed(state["b"], i, "a"), left)
        return let(first, lambda a: F.struct(a.alias("a"), F.pmod(state["b"] + hashed(a, i, "b"), right).alias("b")))

    start = F.struct(F.call_function("div", value, right).alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * right + s["b"])


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("bigint")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute up to 18 digits among the digit strings of the same length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    other = permuted(digits.cast("bigint"), _power_of_ten(half), _power_of_ten(n - half), key, kind)
    return F.lpad(other.cast("string"), n, F.lit("0"))


def card_sum(digits: Column) -> Column:
    """Luhn sum: from the right, every second digit is doubled, and its digits added."""
    from_right = F.reverse(digits)
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(i: Column) -> Column:
        d = F.substring(from_right, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, d: total + d)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    def char(i: Column) -> Column:
        c = F.substring(form, i, F.lit(1))
        place = F.length(_digits(F.substring(form, F.lit(1), i)))
        return F.when(c.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), char), "")


def _is_card(digits: Column) -> Column:
    return F.when(F.length(digits).between(13, 19), card_sum(digits) % 10 == 0).otherwise(F.lit(False))


def card_pieces(run: Column) -> Column:
    """A run of digit groups cut into cards, other groups and what separates them.

    A run that is no card as a whole may hold cards made of whole groups.  Where
    such overlap, 16 digits go before other lengths, then the first and longest.
    """
    def cut(parts: Column) -> Column:
        n = F.size(parts)

        def ends(i: Column) -> Column:
            return F.transform(F.sequence(i, F.least(n, i + 36), F.lit(2)), lambda j: F.struct(i.alias("i"), j.alias("j"), _digits(F.array_join(F.slice(parts, i, j - i + 1), "")).alias("digits")))

        def ranked(c: Column) -> Column:
            return F.struct((F.length(c["digits"]) != 16).alias("rare"), c["i"].alias("i"), (-c["j"]).alias("end"))

        cards = F.array_sort(F.transform(F.filter(F.flatten(F.transform(F.sequence(F.lit(1), n, F.lit(2)), ends)), lambda c: _is_card(c["digits"])), ranked))
        none = F.filter(cards, lambda c: F.lit(False))
        apart = F.aggregate(cards, none, lambda kept, c: F.when(F.exists(kept, lambda k: (k["i"] <= -c["end"]) & (c["i"] <= -k["end"])), kept).otherwise(F.concat(kept, F.array(c))))

        def piece(kept: Column) -> Column:
            def at(place: Column) -> Column:
                card = F.filter(kept, lambda k: place.between(k["i"], -k["end"]))
                return F.when(F.size(card) == 0, parts[place - 1]).when(card[0]["i"] == place, F.array_join(F.slice(parts, place, -card[0]["end"] - place + 1), "")).otherwise("")

            return F.filter(F.transform(F.sequence(F.lit(1), n), at), lambda p: p != "")

        return let(apart, piece)

    return F.when(_is_card(_digits(run)), F.array(run)).otherwise(let(F.regexp_extract_all(run, F.lit(r"\d+|\D"), F.lit(0)), cut))


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = let(body, lambda b: F.concat(b, F.pmod(-card_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_is_card(digits), let(check, lambda c: _refilled(found, c))).otherwise(found)


def _date(found: Column, key: str) -> Column:
    year_last = found.rlike(r"^\d{2}\D")
    split = F.substring(found, 3, 1)
    # The day comes first, or the month where only that makes a date.
    month_first = year_last & F.concat_ws("-", F.substring(found, 7, 4), F.substring(found, 4, 2), F.substring(found, 1, 2)).try_cast("date").isNull()
    day, month = F.when(month_first, F.substring(found, 4, 2)).otherwise(F.substring(found, 1, 2)), F.when(month_first, F.substring(found, 1, 2)).otherwise(F.substring(found, 4, 2))
    iso = F.when(year_last, F.concat_ws("-", F.substring(found, 7, 4), month, day)).otherwise(found)
    first = F.lit(FIRST_DAY).cast("date")
    number = F.datediff(iso.try_cast("date"), first)
    a, b = (F.lit(x).cast("bigint") for x in DAY_HALVES)

    def shown(n: Column) -> Column:
        other = F.date_add(first, n.cast("int")).cast("string")
        day, month, year = F.substring(other, 9, 2), F.substring(other, 6, 2), F.substring(other, 1, 4)
        return F.when(month_first, F.concat(month, split, day, split, year)).when(year_last, F.concat(day, split, month, split, year)).otherwise(other)

    known = number.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1)
    return F.when(known, let(permuted(number.cast("bigint"), a, b, key, "date"), shown)).otherwise(found)


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("bigint"))
    value = F.aggregate(octets, F.lit(0).cast("bigint"), lambda total, o: total * 256 + o)
    half = F.lit(65536).cast("bigint")

    def shown(n: Column) -> Column:
        return F.concat_ws(".", *[F.pmod(F.shiftright(n, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)])

    return F.when(F.forall(octets, lambda o: o < 256), let(permuted(value, half, half, key, "address"), shown)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0)
    rest = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, _refilled(rest, permuted_digits(_digits(rest), key, "phone")))


def _mail(found: Column, key: str) -> Column:
    name, host = (F.lower(F.substring_index(found, "@", i)) for i in (1, -1))
    return F.concat(F.substring(_keyed(key, F.lit("mail"), name, host), 1, 12), F.lit("@"), F.substring(_keyed(key, F.lit("host"), host), 1, 8), F.lit(".invalid"))


def _secret(found: Column, key: str) -> Column:
    value = F.regexp_extract(found, r"[A-Za-z0-9+/_.-]+$", 0)
    digest = _keyed(key, F.lit("secret"), value)
    both = F.concat(digest, F.reverse(digest))
    other = F.substring(F.repeat(both, F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))
    kept = F.substring(found, F.lit(1), F.length(found) - F.length(value))
    return F.when(found.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 1, 16)))).otherwise(F.concat(kept, other))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; a match that is no valid value stays."""
    return (
        F.when(found == "", found)
        .when(found.rlike(r"^[^@\s]+@[^@\s]+$"), _mail(found, key))
        .when(found.rlike(r"^\p{L}"), _secret(found, key))
        .when(found.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), _address(found, key))
        .when(found.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})$"), _date(found, key))
        .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), _refilled(found, permuted_digits(_digits(found), key, "social")))
        .when(found.rlike(r"^[+(]|^\d{3}-\d{3}-\d{4}$"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def hide_personal_data(docs: DataFrame, key: str, text: str = "text", into: str = "n_hidden") -> DataFrame:
    """Replace personal data in the column ``text`` and count the replaced values in ``into``.

    The rest of each text stays as it is, character by character.  A null text
    stays null, with a count of 0; repeated rows get the same result; an empty
    table gives an empty table.  A column that is called as ``into`` is replaced.
    """
    source = F.col(text)
    matches = F.regexp_extract_all(source, F.lit(PERSONAL), F.lit(0))
    pieces = F.transform(matches, lambda m: F.when(m.rlike(r"^\d[\d -]{12,}$") & ~m.rlike(r"^(\d{3}-){2}\d{4}$"), card_pieces(m)).otherwise(F.array(m)))

    def joined(pair: Column) -> Column:
        pieces = F.zip_with(pair["between"], pair["new"], lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        changed = F.size(F.filter(F.zip_with(pair["found"], pair["new"], lambda a, b: a != b), lambda x: x))
        return F.struct(F.array_join(pieces, "").alias("text"), changed.alias("n"))

    def between(pieces: Column) -> Column:
        """What stands before each piece and after the last: nothing between pieces of one match."""
        return F.flatten(F.zip_with(F.split(source, PERSONAL), pieces, lambda b, p: F.concat(F.array(b), F.array_repeat(F.lit(""), F.coalesce(F.size(p), F.lit(1)) - 1))))

    parts = let(pieces, lambda p: let(F.flatten(p), lambda f: F.struct(f.alias("found"), F.transform(f, lambda m: pseudonym(m, key)).alias("new"), between(p).alias("between"))))
    done = F.when(source.rlike(HINT), let(parts, joined)).otherwise(F.struct(source.alias("text"), F.lit(0).alias("n")))
    out = docs.withColumn("__hidden", done)
    columns = [F.col("__hidden.text").alias(text) if c == text else docs[c] for c in docs.columns if c != into]
    return out.select(*columns, F.coalesce(F.col("__hidden.n"), F.lit(0)).alias(into))


def session_key(spark: SparkSession) -> str:
    """The secret key from the session's settings; without one, a fixed key, with a warning that anyone can undo it."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: readers of this library can undo the pseudonyms", stacklevel=2)
    return key or "no key set"


def hidden_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced: doc_id, n_hidden, text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return hide_personal_data(docs, session_key(spark)).select("doc_id", "n_hidden", "text")
