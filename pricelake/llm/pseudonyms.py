"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values are found by pattern and validated (check digits, ranges, calendar). A
keyed Feistel network then permutes each value within its own format: a card
number becomes another number with a right check digit, a date another date of
its century. Equal values get equal pseudonyms in all documents, whatever the
separators, and no two values share one. Whoever has the key can undo it. Only where
digits beside a card number could be read as a part of it may the way back be
ambiguous.

A value is a list of symbols, each with the size of its alphabet. The network
halves the list and adds to each half, symbol by symbol, a keyed hash of the
other. Everything is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: A value starts and ends where no letter, digit or joining character goes on.
START, END = r"(?<![\w.%+@-])", r"(?![\w@-]|\.\d)"
#: Characters of an IBAN, which each country fixes.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: How card numbers are written: in one piece, in fours, or as 4-6-5 and 4-6-4.
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
NATIONAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
#: Within most other countries, a zero and the area code come first.
AREA_PHONE = r"(?:0[1-9]\d{1,3}[ /-]|\(0[1-9]\d{1,3}\) ?)\d{3,4}[ -]?\d{3,4}"


def _iban_pattern(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    return f"(?:{countries.replace(' ', '|')})\\d{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")


IBAN = "|".join(_iban_pattern(*item) for item in IBAN_LENGTHS.items())
PATTERNS = {
    "email": r"(?<!\p{L})[\p{L}0-9_%+-][\w\p{L}.%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    # Tokens of code hosts, chat services and model providers, which tell their kind by a prefix.
    "service_token": r"gh[oprsu]_[0-9A-Za-z]{36,}|glpat-[0-9A-Za-z]{20,}|xox[abprs]-[0-9A-Za-z-]{10,}|sk-[0-9A-Za-z]{20,}",
    "access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    "password": r"(?i:password|passwd|pwd|secret|token|api_key) ?[=:] ?[\"']?(?=[^\s\"']*\d)[\w+/.~!-]{6,128}",
    "iban": f"(?:{IBAN}|(?=[a-z]{{2}}\\d\\d)(?:{IBAN.replace('A-Z', 'a-z').lower()}))",
    "date": r"(?:19|20)\d\d([-/])\d\d\1\d\d|\d\d?\.\d\d?\.(?:19|20)\d\d|\d\d?/\d\d?/(?:19|20)\d\d",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    # With a plus sign, 8 to 15 digits in any grouping, up to where another number starts.
    "phone": rf"(?:\+\d{{1,3}}[ .-]?)?{NATIONAL_PHONE}|\+1\d{{10}}"
    rf"|\+[1-9](?:(?! (?:{CARD}|{NATIONAL_PHONE}))(?:[ ./-]|(?: ?\(|\) ?))?\d){{7,14}}|{AREA_PHONE}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    # Global, local and multicast addresses, in full or with one run of zeros left out.
    "ipv6": r"(?=[23fF][0-9A-Fa-f]{3}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){0,5}:)[0-9A-Fa-f]{1,4}",
}
ANY = START + "(?:" + "|".join(p.replace(r"([-/])", r"(?<dash>[-/])").replace(r"\1", r"\k<dash>") for p in PATTERNS.values()) + ")" + END
#: Where a card number may start, with the longest one as a group: any 13 to 19 digits that
#: follow no others, or an ordinary card number among other digits, with three more at most.
CARD_START = (
    rf"(?:{START}|(?<=\d-))(?=((?<!\d[ -])(?!\d{{1,12}}[ -]{CARD})\d(?:[ -]?\d){{12,18}}{END}"
    rf"|(?=[2-6]){CARD}(?:[ -]\d{{3}}{END}|(?![\w@]|\.\d))))"
)
#: So many places are joined at a time, which keeps long tables of numbers fast.
PLACES = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permuted(symbols: Column, sizes: Column, kind: str, key: str, undo: bool = False) -> Column:
    """The keyed permutation of a list of symbols, or its inverse.

    Symbol i is a whole number from 0 below ``sizes[i]`` and stays one.
    """
    return _let(F.struct(symbols.alias("symbols"), sizes.alias("sizes")), lambda x: _network(x["symbols"], x["sizes"], kind, key, undo))


def _network(symbols: Column, sizes: Column, kind: str, key: str, undo: bool) -> Column:
    half = F.floor(F.size(symbols) / 2).cast("int")
    rest = F.size(symbols) - half
    sign = -1 if undo else 1

    def shifted(part: Column, part_sizes: Column, other: Column, turn: Column) -> Column:
        text = F.concat_ws(",", F.lit(key), F.lit(kind), turn, F.size(symbols), F.array_join(other, ","))
        return _let(
            F.sha2(F.concat(F.lit(key), F.sha2(text, 512)), 512),
            lambda digest: F.zip_with(
                F.transform(
                    part,
                    lambda x, i: x + sign * F.conv(F.substring(digest, F.pmod(4 * i, F.lit(128)) + 1, F.lit(4)), 16, 10).cast("int"),
                ),
                part_sizes,
                lambda x, size: F.pmod(x, size),
            ),
        )

    def step(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        return F.when(
            turn % 2 == 0,
            F.struct(shifted(left, F.slice(sizes, F.lit(1), half), right, turn).alias("left"), right.alias("right")),
        ).otherwise(
            F.struct(left.alias("left"), shifted(right, F.slice(sizes, half + 1, rest), left, turn).alias("right"))
        )

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if undo else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    start = F.struct(F.slice(symbols, F.lit(1), half).alias("left"), F.slice(symbols, half + 1, rest).alias("right"))
    return F.aggregate(turns, start, step, lambda state: F.concat(state["left"], state["right"]))


#: Classes of characters that a pseudonym keeps: first character and how many follow each other.
CLASSES = {"[0-9]": ("0", 10), "[a-z]": ("a", 26), "[A-Z]": ("A", 26)}


def _by_class(char: Column, use: Callable[[str, int], Column], otherwise: Column) -> Column:
    result = F
    for pattern, (first, size) in CLASSES.items():
        result = result.when(char.rlike(pattern), use(first, size))
    return result.otherwise(otherwise)


def permuted_text(text: Column, kind: str, key: str, undo: bool) -> Column:
    """Letters and digits permuted, each within its class; the rest stays."""
    chars = F.split(text, "")
    symbols = F.transform(chars, lambda c: _by_class(c, lambda first, _: F.ascii(c) - ord(first), F.lit(0)))
    sizes = F.transform(chars, lambda c: _by_class(c, lambda _, size: F.lit(size), F.lit(1)))
    back = F.zip_with(
        chars, permuted(symbols, sizes, kind, key, undo), lambda c, x: _by_class(c, lambda first, _: F.char(x + ord(first)), c)
    )
    return F.array_join(back, "")


def _plain(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _in_format(value: Column, plain: Column) -> Column:
    """``plain`` with the separators of ``value``."""

    def char(c: Column, i: Column) -> Column:
        place = F.length(_plain(F.substring(value, F.lit(1), i + 1)))
        return F.when(c.rlike("[0-9A-Za-z]"), F.substring(plain, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), char), "")


def _luhn(number: Column) -> Column:
    return F.call_function("luhn_check", _plain(number))


def _card(value: Column, key: str, undo: bool) -> Column:
    """Keeps the first digit and sets the check digit anew."""
    digits = _plain(value)
    body = F.concat(
        F.substring(digits, 1, 1), permuted_text(F.substring(digits, F.lit(2), F.length(digits) - 2), "card", key, undo)
    )
    check = lambda b: F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: _luhn(F.concat(b, d.cast("string"))))[0]
    return _let(body, lambda b: _in_format(value, F.concat(b, check(b).cast("string"))))


def _cards(text: Column, key: str, undo: bool) -> Column:
    """A struct of the ``text`` with other card numbers in it and how many it has.

    At each place where a card number may start, an ordinary one is tried before
    a longer one. The first with a right check digit counts, and the search goes
    on after it.
    """

    def valid(longest: Column) -> Column:
        ordinary = F.regexp_extract(longest, "^" + CARD, 0)
        return F.when(_luhn(ordinary), ordinary).when(_luhn(longest), longest).otherwise("")

    def step(state: Column, place: Column) -> Column:
        piece, card, skip = place["piece"], place["card"], state["skip"]
        fresh = (skip == 0) & (card != "")
        covered = F.when(fresh, F.length(card)).otherwise(skip)
        return F.struct(
            F.concat(
                state["text"],
                F.when(fresh, _card(card, key, undo)).otherwise(""),
                F.substring(piece, covered + 1, F.length(piece)),
            ).alias("text"),
            F.greatest(covered - F.length(piece), F.lit(0)).alias("skip"),
            (state["n"] + fresh.cast("int")).alias("n"),
        )

    def state(text: Column, skip: Column, n: Column) -> Column:
        return F.struct(text.alias("text"), skip.alias("skip"), n.alias("n"))

    def joined(places: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(places, first, F.lit(PLACES)), state(F.lit(""), done["skip"], done["n"]), step)
            return _let(own, lambda x: state(F.concat(done["text"], x["text"]), x["skip"], x["n"]))

        firsts = F.sequence(F.lit(1), F.size(places), F.lit(PLACES))
        return F.aggregate(firsts, state(F.lit(""), F.lit(0), F.lit(0)), block)

    # The line break gives the text before the first place a piece of its own.
    led = F.concat(F.lit("\n"), text)
    cards = F.concat(F.array(F.lit("")), F.transform(F.regexp_extract_all(led, F.lit(CARD_START), F.lit(1)), valid))
    places = F.zip_with(F.split(led, CARD_START, -1), cards, lambda piece, card: F.struct(piece.alias("piece"), card.alias("card")))
    found = _let(places, lambda p: _let(joined(p), lambda x: F.struct(F.substring(x["text"], F.lit(2), F.length(x["text"])).alias("text"), x["n"].alias("n"))))
    return F.when(text.rlike(CARD_START), found).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))


#: Country codes of phone numbers.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _phone(value: Column, key: str, undo: bool) -> Column:
    """Keeps the country code and where numbers can't start with any digit.

    North American area and exchange codes keep starting with 2-9 or with 0-1,
    other national numbers with 1-9 or with 0. A zero before an area code stays.
    """
    digits = _plain(value)
    local = value.rlike(f"^{AREA_PHONE}$") & ~value.rlike(f"^{NATIONAL_PHONE}$")
    american = ~local & (~value.startswith("+") | digits.rlike(r"^1\d{10}$"))
    code = F.when(local, "0").when(american, F.substring(digits, F.lit(1), F.length(digits) - 10)).otherwise(F.regexp_extract(digits, COUNTRY_CODE, 0))
    national = F.transform(F.split(F.substring(digits, F.length(code) + 1, F.length(digits)), ""), lambda c: c.cast("int"))
    least = F.when(american, 2).otherwise(1)
    leads = lambda i: (i == 0) | (american & (i == 3))
    low = lambda x, i: F.when(leads(i) & (x >= least), least).otherwise(0)
    sizes = F.transform(national, lambda x, i: F.when(~leads(i), 10).when(x >= least, 10 - least).otherwise(least))
    symbols = F.transform(national, lambda x, i: x - low(x, i))
    lows = F.transform(national, low)
    number = F.array_join(F.zip_with(permuted(symbols, sizes, "phone", key, undo), lows, lambda x, y: x + y), "")
    return _in_format(value, F.concat(code, number))


def _ip(value: Column, key: str, undo: bool) -> Column:
    """Keeps the first number in 1-223, where ordinary addresses are."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    sizes = F.array(F.lit(223), F.lit(256), F.lit(256), F.lit(256))
    symbols = F.transform(parts, lambda x, i: F.when(i == 0, x - 1).otherwise(x))
    back = F.transform(permuted(symbols, sizes, "ip", key, undo), lambda x, i: F.when(i == 0, x + 1).otherwise(x))
    valid = parts[0].between(1, 223) & F.forall(parts, lambda x: x <= 255)
    return F.when(valid, F.array_join(back, ".")).otherwise(value)


def _ipv6(value: Column, key: str, undo: bool) -> Column:
    """Keeps the first digit, the groups and their lengths; the result is in lower case.

    An address written in another way, with more or fewer zeros, gets another pseudonym.
    """
    text = F.lower(value)
    chars = F.split(text, "")
    # A group of several digits keeps starting with zero or with another digit.
    leads = lambda i: F.substring(F.concat(F.lit(":"), text), i + 1, F.lit(3)).rlike("^:[0-9a-f]{2}")
    least = lambda c, i: (leads(i) & (c != "0")).cast("int")
    sizes = F.transform(chars, lambda c, i: F.when((i == 0) | (c == ":") | (leads(i) & (c == "0")), 1).otherwise(16 - least(c, i)))
    digit = lambda c: F.instr(F.lit("0123456789abcdef"), c) - 1
    symbols = F.zip_with(F.transform(chars, lambda c, i: digit(c) - least(c, i)), sizes, lambda x, size: F.when(size == 1, 0).otherwise(x))
    new = F.zip_with(permuted(symbols, sizes, "ipv6", key, undo), F.transform(chars, least), lambda x, low: x + low)
    places = F.zip_with(F.zip_with(chars, sizes, lambda c, size: F.when(size == 1, c)), new, lambda c, x: F.coalesce(c, F.lower(F.hex(x))))
    return F.array_join(places, "")


def _ssn(value: Column, key: str, undo: bool) -> Column:
    """Stays an assignable number: area 001-899 but 666, group and serial not zero."""
    parts = F.transform(F.split(value, "-"), lambda x: x.cast("int"))
    area, group, serial = parts[0], parts[1], parts[2]
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    new = permuted(symbols, F.array(F.lit(898), F.lit(99), F.lit(9999)), "ssn", key, undo)
    text = _let(
        new, lambda x: F.format_string("%03d-%02d-%04d", x[0] + 1 + (x[0] >= 665).cast("int"), x[1] + 1, x[2] + 1)
    )
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), text).otherwise(value)


def _iban(value: Column, key: str, undo: bool) -> Column:
    """Keeps the country and the case, and sets the two check digits anew."""
    plain = F.upper(_plain(value))
    country = F.substring(plain, 1, 2)

    def remainder(account: Column, check: Column) -> Column:
        chars = F.split(F.concat(account, country, check), "")
        add = lambda sum_, c: F.when(c.rlike("[0-9]"), sum_ * 10 + F.ascii(c) - 48).otherwise(sum_ * 100 + F.ascii(c) - 55)
        return F.aggregate(chars, F.lit(0), lambda sum_, c: add(sum_, c) % 97)

    account = F.substring(plain, F.lit(5), F.length(plain))
    changed = _let(
        permuted_text(account, "iban", key, undo),
        lambda new: _in_format(value, F.concat(country, F.lpad((98 - remainder(new, F.lit("00"))).cast("string"), 2, "0"), new)),
    )
    in_case = _let(changed, lambda new: F.when(value == F.lower(value), F.lower(new)).otherwise(new))
    return F.when(remainder(account, F.substring(plain, 3, 2)) == 1, in_case).otherwise(value)


#: By century: its first day and two numbers whose product is its length in days.
CENTURIES = {"1900-01-01": (92, 397), "2000-01-01": (75, 487)}


def _date(value: Column, key: str, undo: bool) -> Column:
    """Stays in its century; days that the calendar lacks are left alone.

    Days and months of one digit get a zero before them, as if they had been written so.
    """
    formats = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"^\d\d?\.": "dd.MM.yyyy", r"^\d\d?/": "MM/dd/yyyy"}

    def day_after(start: Column, b: int, layout: str) -> Callable[[Column], Column]:
        return lambda x: F.date_format(F.date_add(start, x[0] * b + x[1]), layout)

    result = F
    for pattern, layout in formats.items():
        day = F.try_to_timestamp(value, F.lit(layout.replace("dd", "d").replace("MM", "M"))).cast("date")
        changed = F
        for first, (a, b) in CENTURIES.items():
            start = F.lit(first).cast("date")
            number = F.datediff(day, start)
            symbols = F.array(F.floor(number / b).cast("int"), (number % b).cast("int"))
            new = permuted(symbols, F.array(F.lit(a), F.lit(b)), "date" + first, key, undo)
            changed = changed.when(number.between(0, a * b - 1), _let(new, day_after(start, b, layout)))
        result = result.when(value.rlike(pattern), changed.otherwise(value))
    return result.otherwise(value)


def _after(separator: str, kind: str) -> Callable[[Column, str, bool], Column]:
    """Permutes what follows the first separator."""

    def change(value: Column, key: str, undo: bool) -> Column:
        head = F.regexp_extract(value, f"^[^{separator}]*[{separator}]", 0)
        return F.concat(head, permuted_text(F.substring(value, F.length(head) + 1, F.length(value)), kind, key, undo))

    return change


def _email(value: Column, key: str, undo: bool) -> Column:
    """Keeps the domain, and letters that are not among A-Z."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return F.concat_ws("@", permuted_text(name, "email", key, undo), domain)


def _access_key(value: Column, key: str, undo: bool) -> Column:
    return F.concat(F.left(value, F.lit(4)), permuted_text(F.substring(value, F.lit(5), F.length(value)), "access_key", key, undo))


CHANGES = {
    "email": _email,
    "access_key": _access_key,
    "service_token": _after("_-", "service_token"),
    "password": _after("=:", "password"),
    "iban": _iban,
    "date": _date,
    "ssn": _ssn,
    "phone": _phone,
    "ip": _ip,
    "ipv6": _ipv6,
}


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of a value, in its format; the value itself if it isn't valid."""
    result = F
    for kind, pattern in PATTERNS.items():
        result = result.when(value.rlike(f"^(?:{pattern})$"), CHANGES[kind](value, key, undo))
    return result.otherwise(value)


def pseudonymised(text: Column, key: str, undo: bool = False) -> Column:
    """A struct of the ``text`` with pseudonyms in it and how many it has.

    A text that is null, empty or without personal values stays as it is.
    """
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    pairs = F.transform(found, lambda value: F.struct(value.alias("old"), pseudonym(value, key, undo).alias("new")))

    def replaced(pairs: Column) -> Column:
        changes = F.filter(pairs, lambda pair: pair["old"] != pair["new"])
        return _let(F.transform(F.split(text, ANY, -1), lambda gap: _cards(gap, key, undo)), lambda gaps: F.struct(
            F.array_join(F.zip_with(gaps, pairs, lambda gap, pair: F.concat(gap["text"], F.coalesce(pair["new"], F.lit("")))), "").alias("text"),
            (F.size(changes) + F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap["n"])).cast("long").alias("values"),
        ))

    same = F.struct(text.alias("text"), F.lit(0).cast("long").alias("values"))
    return F.when(text.rlike("[0-9@=:]"), _let(pairs, replaced)).otherwise(same)
