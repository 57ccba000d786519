"""Replace personal data by format-preserving pseudonyms.

Card, phone and social security numbers, IP addresses and dates are validated, read as a pair
of numbers and permuted by a keyed Feistel network within all valid values of their format.
The result is again a valid number or date of the same look, and equal values have equal
pseudonyms in every document, so records stay linked; a date does so in all its notations.
Bank accounts (IBAN), mail addresses and labelled credentials are permuted character by
character, letters to letters and digits to digits, by the same kind of network.
Whoever holds the key can reverse all of it.

All of it is built-in column functions; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import put_back, set_aside

_ROUNDS = 8
_DAYS = (17, 4297)  # 17 * 4297 days from 1900 to 2099
_NOT_INSIDE = r"(?<![\p{L}\p{N}_.+\-])"
_NOT_ON = r"(?![\p{L}\p{N}_\-])"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

#: Notations of dates, as patterns and as Spark reads and writes them.
DATES = {
    r"(?:19|20)\d\d-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d/\d\d/(?:19|20)\d\d": "MM/dd/yyyy",
    r"\d\d\.\d\d\.(?:19|20)\d\d": "dd.MM.yyyy",
    rf"\d{{1,2}} {_MONTH} (?:19|20)\d\d": "d MMMM yyyy",
    rf"{_MONTH} \d{{1,2}}, (?:19|20)\d\d": "MMMM d, yyyy",
}

#: What is looked for, in this order.
PATTERNS = {
    "email": rf"{_NOT_INSIDE}[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+\-]*+@(?:[\p{{L}}\p{{N}}\-]++\.)+\p{{L}}{{2,}}",
    "credential": r"(?i:\b(?:token|secret|password|api[_\-]?key)\b['\"]?\s{0,3}[=:]\s{0,3}['\"]?)[A-Za-z0-9+/_\-]{16,}",
    "iban": rf"{_NOT_INSIDE}[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_NOT_ON}",
    "ip": rf"{_NOT_INSIDE}\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?![\w\-]|\.\d)",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?=:)(?::[0-9A-Fa-f]{1,4}){0,5}:)[0-9A-Fa-f]{1,4}(?![\w:])",
    "date": rf"{_NOT_INSIDE}(?:{'|'.join(DATES)})(?:(?=T\d\d:)|{_NOT_ON})",
    "ssn": rf"{_NOT_INSIDE}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_NOT_ON}",
    "phone": rf"{_NOT_INSIDE}(?:(?:\+1[ .\-]?\(?|\()\d{{3}}\)?[ .\-]?\d{{3}}|[2-9]\d\d[ .\-][2-9]\d\d)[ .\-]\d{{4}}{_NOT_ON}",
    "abroad": rf"{_NOT_INSIDE}\+(?=(?:[ .\-()]{{0,2}}\d){{8,15}}(?![ .\-]?\d))[2-9]\d{{0,14}}(?:[ .\-]?\(?\d++\)?)*+{_NOT_ON}",
}
#: Card numbers may stand next to other numbers, so a whole row of numbers is taken, up to other personal data.
_NUMBER = r"\d++(?:-\d++)*+(?![\w\-])"
_OTHER = "|".join(PATTERNS.values())
PATTERNS["card"] = rf"{_NOT_INSIDE}(?=\d(?:[ \-]?\d){{12}}){_NUMBER}(?: (?!{_OTHER}){_NUMBER})*+"
#: All kinds in one pattern.  Most of them may not begin inside a word: that is tested once for
#: all of these, as it fails at most characters of a text.  No other kind can begin as they do.
_BARE = [p.removeprefix(_NOT_INSIDE) for p in PATTERNS.values() if p.startswith(_NOT_INSIDE)]
_ANY = "|".join([f"{_NOT_INSIDE}(?:{'|'.join(_BARE)})", *(p for p in PATTERNS.values() if not p.startswith(_NOT_INSIDE))])

#: How the digits of card numbers are usually grouped, in the order in which they are tried.
_CARD_GROUPS = [
    r"\d{13,19}",
    r"\d{4}(?:[ \-]\d{4}){3}",
    r"\d{4}(?:[ \-]\d{4}){3}[ \-]\d{3}",
    r"\d{4}[ \-]\d{6}[ \-]\d{5}",
    r"\d{4}[ \-]\d{6}[ \-]\d{4}",
    r"\d{4}(?:[ \-]\d{3}){3}",
]
_ANY_GROUPS = r"\d(?:[ \-]?\d){12,18}"


def pseudonymise(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text_column`` replaced, and n_replaced (long).

    Everything else in the text stays as it is, to the character.  Look-alikes that fail
    validation, such as a long number without a right check digit, are left alone.  Null
    texts stay null, with 0 replaced.  A column n_replaced is replaced."""
    documents, names = set_aside(documents.drop("n_replaced"), [text_column])
    found = F.regexp_extract_all(text_column, F.lit(_ANY), F.lit(0))
    prepared = documents.select("*", found.alias("_found"))
    prepared = prepared.withColumn("_new", F.transform("_found", lambda m: _pseudonym(m, key)))
    between = F.split(text_column, _ANY, -1)
    joined = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get("_new", i)["text"], F.lit("")))), "")
    changed = F.aggregate("_new", F.lit(0), lambda total, new: total + new["n"])
    text = F.when(F.size("_found") > 0, joined).otherwise(F.col(text_column)).alias(text_column)
    count = F.coalesce(F.greatest(changed, F.lit(0)), F.lit(0)).cast("long").alias("n_replaced")
    return put_back(prepared.select(*(text if c == text_column else F.col(c) for c in documents.columns), count), names)


def _let(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _luhn_valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _pseudonym(match: Column, key: str) -> Column:
    """The new text of a match, and n, how many values in it were replaced."""
    is_a = lambda kind: F.regexp_like(match, F.lit(f"^(?:{PATTERNS[kind]})$"))
    single = lambda new: _let(F.coalesce(new, match), lambda t: F.struct(t.alias("text"), (t != match).cast("int").alias("n")))
    new = (
        F.when(is_a("email"), _permute_text(match, F.regexp_extract(match, r"^(.*)\.[^.]*$", 1), key))
        .when(is_a("credential"), _permute_text(match, F.regexp_extract(match, r"([A-Za-z0-9+/_\-]*)$", 1), key))
        .when(is_a("ip"), _ip(match, key))
        .when(is_a("date"), _date(match, key))
        .when(is_a("phone"), _let(_digits(match), lambda d: _fill(match, _phone(d, key))))
        .when(is_a("abroad"), _let(_digits(match), lambda d: _fill(match, _phone_abroad(match, d, key))))
        .when(is_a("ssn"), _let(_digits(match), lambda d: _fill(match, _social_security(d, key))))
        .when(is_a("iban"), _let(F.replace(match, F.lit(" "), F.lit("")), lambda b: _fill(match, _iban(b, key), "A-Z0-9")))
        .when(is_a("ipv6"), _permute_text(F.lower(match), F.lower(match), key, ["0123456789abcdef"]))
    )
    other = F.regexp_like(match, F.lit(f"^(?:{_OTHER})$"))
    return F.when(other, single(new)).otherwise(_cards(match, key))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _cards(match: Column, key: str) -> Column:
    """A row of numbers with the card numbers in it replaced, and how many.

    From left to right, a card number is whole numbers of the row in a usual grouping whose
    check digit is right.  At the start of the row and after a card number, any grouping will
    do, the longest one."""
    numbers = F.regexp_extract_all(match, F.lit(r"\d+[ \-]?"), F.lit(0))
    none = F.array().cast("array<struct<at: int, n: int>>")

    def replaced(numbers: Column) -> Column:
        def card_at(i: Column, free: Column) -> Column:
            def valid(rest: Column) -> Column:
                usual = [F.regexp_extract(rest, rf"^({groups})(?!\d)", 1) for groups in _CARD_GROUPS]
                any_groups = F.when(i == free, F.regexp_extract(rest, rf"^({_ANY_GROUPS})(?!\d)", 1))
                return F.get(F.filter(F.array(*usual, any_groups), lambda c: (c != "") & _luhn_valid(_digits(c))), F.lit(0))

            return _let(F.array_join(F.slice(numbers, i + 1, F.lit(19)), ""), valid)

        def step(s: Column, i: Column) -> Column:
            taken = lambda n: F.struct((i + n).alias("free"), F.concat(s["cards"], F.array(F.struct(i.alias("at"), n.alias("n")))).alias("cards"))
            found = lambda card: F.when(card.isNull(), s).otherwise(taken(F.regexp_count(card, F.lit(r"\d+"))))
            return F.when(i < s["free"], s).otherwise(_let(card_at(i, s["free"]), found))

        start = F.struct(F.lit(0).alias("free"), none.alias("cards"))
        return _let(F.aggregate(F.sequence(F.lit(0), F.size(numbers) - 1), start, step), lambda s: put(numbers, s["cards"], s["free"]))

    def put(numbers: Column, cards: Column, end: Column) -> Column:
        text = lambda at, n: F.array_join(F.slice(numbers, at + 1, n), "")
        before = lambda k: F.when(k > 0, F.get(cards, k - 1)["at"] + F.get(cards, k - 1)["n"]).otherwise(0)
        new = lambda old: F.struct(old.alias("old"), _let(_digits(old), lambda d: _fill(old, _card(d, key))).alias("new"))
        parts = F.transform(cards, lambda c, k: F.struct(text(before(k), c["at"] - before(k)).alias("gap"), _let(text(c["at"], c["n"]), new).alias("card")))
        whole = lambda p: F.concat(F.array_join(F.transform(p, lambda x: F.concat(x["gap"], x["card"]["new"])), ""), text(end, F.size(numbers)))
        n = lambda p: F.size(F.filter(p, lambda x: x["card"]["old"] != x["card"]["new"]))
        return _let(parts, lambda p: F.struct(whole(p).alias("text"), n(p).alias("n")))

    return _let(numbers, replaced)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("/", F.lit(key), *(p.cast("string") for p in parts)), 256)


def permute_pair(x: Column, y: Column, n_x: Column | int, n_y: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of all pairs of x below ``n_x`` and y below ``n_y``, as a struct."""
    long = lambda c: (c if isinstance(c, Column) else F.lit(c)).cast("long")
    state = F.struct(long(x).alias("x"), long(y).alias("y"), long(n_x).alias("n_x"), long(n_y).alias("n_y"))

    def turn(s: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_digest(key, F.lit(kind), i, s["y"]), 1, 14), 16, 10).cast("long")
        return F.struct(s["y"].alias("x"), F.pmod(s["x"] + noise, s["n_x"]).alias("y"), s["n_y"].alias("n_x"), s["n_x"].alias("n_y"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), state, turn)


def _part(text: Column, start: int | Column, length: int | Column) -> Column:
    column = lambda c: c if isinstance(c, Column) else F.lit(c)
    return F.substr(text, column(start), column(length))


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _fill(match: Column, digits: Column, kind: str = "0-9") -> Column:
    """The match with its digits, or characters of another ``kind``, replaced in order and
    separators kept."""
    place = lambda i: F.length(F.regexp_replace(F.substr(match, F.lit(1), i), f"[^{kind}]", ""))
    char = lambda i: F.substr(match, i, F.lit(1))
    put = lambda new: F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(match)), lambda i: F.when(char(i).rlike(f"[{kind}]"), F.substr(new, place(i), F.lit(1))).otherwise(char(i))), ""
    )
    return _let(digits, lambda new: F.when(new.isNotNull(), put(new)))


def _ip(match: Column, key: str) -> Column:
    octets = F.split(match, r"\.")
    o = lambda i: F.get(octets, F.lit(i)).cast("int")
    valid = (o(0) < 256) & (o(1) < 256) & (o(2) < 256) & (o(3) < 256)
    new = permute_pair(o(0) * 256 + o(1), o(2) * 256 + o(3), 65536, 65536, key, "ip")
    high, low = (lambda c: F.floor(c / 256).cast("string")), (lambda c: (c % 256).cast("string"))
    return F.when(valid, _let(new, lambda s: F.concat_ws(".", high(s["x"]), low(s["x"]), high(s["y"]), low(s["y"]))))


def _date(match: Column, key: str) -> Column:
    """The date in the notation it had.  With slashes, the month comes first if it can."""
    def moved(pattern: str, notation: str) -> Column:
        start = F.lit("1900-01-01").cast("date")
        day = F.date_diff(F.try_to_date(match, notation), start)
        new = permute_pair(F.floor(day / _DAYS[1]), day % _DAYS[1], *_DAYS, key, "date")
        written = _let(new, lambda s: F.date_format(F.date_add(start, (s["x"] * _DAYS[1] + s["y"]).cast("int")), notation))
        return F.when(F.regexp_like(match, F.lit(f"^{pattern}$")) & day.isNotNull(), written)

    return F.coalesce(*(moved(*d) for d in DATES.items()), moved(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"))


def _halves(digits: Column, key: str, kind: str) -> Column:
    """Digits permuted among all numbers of their length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    size = lambda width: F.pow(F.lit(10), width).cast("long")
    new = permute_pair(_part(digits, 1, left).cast("long"), _part(digits, left + 1, right).cast("long"), size(left), size(right), key, kind)
    return _let(new, lambda s: F.concat(_padded(s["x"], left), _padded(s["y"], right)))


def _phone_abroad(match: Column, digits: Column, key: str) -> Column:
    """The country code stays: what stands before the first separator, or else two digits."""
    first = F.length(F.regexp_extract(match, r"^\+(\d+)", 1))
    country = F.when(first <= 3, first).otherwise(2)
    return F.concat(F.left(digits, country), _halves(_part(digits, country + 1, F.length(digits)), key, "abroad"))


def _social_security(digits: Column, key: str) -> Column:
    """Area numbers 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    number = lambda start, length: _part(digits, start, length).cast("long")
    area = number(1, 3) - F.when(number(1, 3) > 666, 2).otherwise(1)
    new = permute_pair(area * 99 + number(4, 2) - 1, number(6, 4) - 1, 898 * 99, 9999, key, "ssn")
    issued = lambda a: a + F.when(a >= 665, 2).otherwise(1)
    return _let(new, lambda s: F.concat(_padded(issued(F.floor(s["x"] / 99)), 3), _padded(s["x"] % 99 + 1, 2), _padded(s["y"] + 1, 4)))


def _iban(account: Column, key: str) -> Column:
    """The country stays and the check digits fit the new account; null if they were wrong."""
    def remainder(text: Column) -> Column:
        value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
        step = lambda r, c: F.when(value(c) > 9, r * 100 + value(c)).otherwise(r * 10 + value(c)) % 97
        return F.aggregate(F.split(text, ""), F.lit(0), step)

    country, own = F.left(account, F.lit(2)), F.substr(account, F.lit(5))
    checked = lambda new: F.concat(country, _padded(98 - remainder(F.concat(new, country, F.lit("00"))), 2), new)
    right = remainder(F.concat(own, F.left(account, F.lit(4)))) == 1
    return F.when(right, _let(_permute_text(own, own, key), checked))


def _phone(digits: Column, key: str) -> Column:
    """Ten digits, after a country code 1 if there are eleven.  Area and exchange codes from
    200 up stay there, so assigned numbers stay plausible; made-up ones below stay below."""
    own = F.right(digits, F.lit(10))
    area, exchange = (_part(own, start, 3).cast("long") for start in (1, 4))
    lowest = lambda code: F.when(code < 200, 0).otherwise(200)
    codes = lambda code: F.when(code < 200, 200).otherwise(800)
    rest = (exchange - lowest(exchange)) * 10_000 + _part(own, 7, 4).cast("long")
    new = permute_pair(area - lowest(area), rest, codes(area), codes(exchange) * 10_000, key, "phone")
    country = F.when(F.length(digits) > 10, F.lit("1")).otherwise(F.lit(""))
    number = lambda s: F.concat(country, _padded(s["x"] + lowest(area), 3), _padded(s["y"] + lowest(exchange) * 10_000, 7))
    return _let(new, number)


def _card(digits: Column, key: str) -> Column:
    """The first digit stays, the last is the check digit of the permuted rest."""
    n = F.length(digits)
    left = F.floor((n - 2) / 2).cast("int")
    right = n - 2 - left
    size = lambda width: F.pow(F.lit(10), width).cast("long")
    new = permute_pair(_part(digits, F.lit(2), left).cast("long"), _part(digits, left + 2, right).cast("long"), size(left), size(right), key, "card")
    body = _let(new, lambda s: F.concat(_part(digits, 1, 1), _padded(s["x"], left), _padded(s["y"], right)))
    checked = lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), _luhn_valid)
    return _let(body, lambda b: F.get(checked(b), F.lit(0)))


#: Characters that are exchanged for one another.
_ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"]
_ALPHABETS += ["àáâãäåæçèéêëìíîïñòóôõöøùúûüýß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"]


def _permute_text(match: Column, part: Column, key: str, alphabets: list[str] = _ALPHABETS) -> Column:
    """The match with ``part`` permuted within the alphabets of its characters."""

    def shifted(text: Column, noise: Column) -> Column:
        def one(i: Column) -> Column:
            char = F.substr(text, i, F.lit(1))
            amount = F.conv(F.substr(noise, 1 + (i * 5) % 60, F.lit(4)), 16, 10).cast("long")
            new = char
            for alphabet in alphabets:
                at = F.instr(F.lit(alphabet), char)
                moved = F.substr(F.lit(alphabet), (F.pmod(at - 1 + amount, F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))
                new = F.when(at > 0, moved).otherwise(new)
            return new

        return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")).otherwise(text)

    def turn(s: Column, i: Column) -> Column:
        return F.struct(s["y"].alias("x"), _let(_digest(key, F.lit("text"), i, s["y"]), lambda noise: shifted(s["x"], noise)).alias("y"))

    half = F.floor(F.length(part) / 2).cast("int")
    state = F.struct(F.substr(part, F.lit(1), half).alias("x"), F.substr(part, half + 1, F.length(part)).alias("y"))
    new = _let(F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), state, turn), lambda s: F.concat(s["x"], s["y"]))
    start = F.when(F.endswith(match, part), F.length(match) - F.length(part)).otherwise(0)
    return F.concat(F.substr(match, F.lit(1), start), new, F.substr(match, start + F.length(part) + 1, F.length(match)))
