"""Replace personal numbers and dates by pseudonyms of the same format.

A value is checked first (check digits, ranges, real calendar days).  Its free
digits then go through a keyed Feistel permutation of exactly the numbers that
the format allows, and what depends on them, such as a check digit, is computed
anew.  One key turns equal values into equal pseudonyms in every document, so
records stay linked; different values never meet.  A phone number is the same with
any grouping, and in North America with or without the country code.  Month-first dates are permuted
among themselves, so that no pseudonym can be read as another date's.

Patterns take in as much as they can.  If that fails its check, shorter values at
the same place are tried, and the search goes on after the first group.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What to look for, by kind, in order of preference.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|[./-][0-9])",
    "ssn": r"(?<![0-9+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
    "phone": r"\+[0-9]{1,3}(?:[\x20.-]\(?[1-9]\)?(?=[\x20.-]))?(?:[\x20.-]?\(?[0-9]{2,4}\)?){2,5}(?![0-9])",
    "card": r"(?<![A-Za-z0-9-])[0-9](?:[\x20-]?[0-9]){12,18}(?![A-Za-z0-9]|-[0-9])",
    "local": r"(?<![A-Za-z0-9.+/-])(?:(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
             r"|(?:\(0[1-9][0-9]{0,3}\)|0[1-9][0-9]{0,3})[\x20/-]{1,3}[0-9]{2,8}(?:[\x20-][0-9]{2,4}){0,3})(?![A-Za-z0-9]|[.-][0-9])",
}
_named = {kind: f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()}
_numbers = "(?=[0-9+(]|[A-Z]{2}[0-9])(?:" + "|".join(p for kind, p in _named.items() if kind != "email") + ")"
NUMBERS, ANY = re.compile(_numbers), re.compile(f"{_named['email']}|{_numbers}")
EACH = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
FIRST_GROUP = re.compile(r"[^A-Za-z0-9]*[A-Za-z0-9]+")

#: Sizes of the groups in which cards print their numbers, and the length of the shortest IBAN.
CARD_GROUPS = [(4, 4, 4, 4, 3), (4, 4, 4, 4), (4, 6, 5), (4, 6, 4), *[(n,) for n in range(13, 20)]]
SHORTEST_IBAN = 15

#: Country calling codes of two digits; 1 and 7 have one digit, all others three.
TWO_DIGIT_CODES = {"20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51", "52", "53", "54",
                   "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90", "91", "92", "93", "94", "95", "98"}

#: Dates are moved within these years.
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: Days that cannot be taken for a month.
LATE_DAYS = [d for d in range(FIRST_DAY, LAST_DAY + 1) if date.fromordinal(d).day > 12]


def permuted(value: int, size: int, key: bytes, purpose: str) -> int:
    """A keyed permutation of the numbers below ``size``.

    The rounds permute a rectangle a little larger than ``size``; a value that lands
    outside goes round again until it is inside.
    """
    if size < 2:
        return value
    rows = isqrt(size - 1) + 1
    columns = -(-size // rows)
    while True:
        high, low = divmod(value, columns)
        for turn in range(ROUNDS):
            known = low if turn % 2 == 0 else high
            noise = int.from_bytes(blake2b(f"{purpose}|{size}|{turn}|{known}".encode(), key=key, digest_size=16).digest(), "big")
            if turn % 2 == 0:
                high = (high + noise) % rows
            else:
                low = (low + noise) % columns
        value = high * columns + low
        if value < size:
            return value


def refilled(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c in "0123456789" else c for c in shape)


def only_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn_digit(payload: str) -> str:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(x - 9 if x > 9 else x for x in doubled) % 10)


def card(text: str, key: bytes) -> str | None:
    digits = only_digits(text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    free = len(digits) - 2
    payload = digits[0] + str(permuted(int(digits[1:-1]), 10 ** free, key, "card")).zfill(free)
    return refilled(text, payload + luhn_digit(payload))


def north_american(digits: str, key: bytes) -> str | None:
    """Ten digits with area and exchange codes that may be dialled."""
    if not re.fullmatch("[2-9][0-9]{2}[2-9][0-9]{6}", digits):
        return None
    area, rest = int(digits[:3]) - 200, int(digits[3:]) - 2_000_000
    area, rest = divmod(permuted(area * 8_000_000 + rest, 800 * 8_000_000, key, "local"), 8_000_000)
    return f"{area + 200}{rest + 2_000_000}"


def phone(text: str, key: bytes) -> str | None:
    """Numbers after a +: what follows the country code is permuted, however it is grouped."""
    digits = only_digits(text)
    size = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3
    country, number = digits[:size], digits[size:]
    if country == "1":
        fresh = north_american(number, key)
        return fresh and refilled(text, country + fresh)
    if not 7 <= len(number) <= 14:
        return None
    return refilled(text, country + str(permuted(int(number), 10 ** len(number), key, f"+{country}")).zfill(len(number)))


def local(text: str, key: bytes) -> str | None:
    """Phone numbers without a country code: ten digits in North America, elsewhere 9 to 12 with a leading 0."""
    digits = only_digits(text)
    if digits[0] == "0":
        if not 9 <= len(digits) <= 12:
            return None
        least = 10 ** (len(digits) - 2)
        return refilled(text, f"0{least + permuted(int(digits) - least, 9 * least, key, 'local')}")
    fresh = north_american(digits[-10:], key)
    return fresh and refilled(text, digits[:-10] + fresh)


def ssn(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    valid = [a for a in range(1, 900) if a != 666]
    if area not in valid or not group or not serial:
        return None
    place = (valid.index(area) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permuted(place, len(valid) * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return f"{valid[area]:03}-{group + 1:02}-{serial + 1:04}"


def ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def day(text: str, key: bytes) -> str | None:
    pattern = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    a, b, c = map(int, re.split(r"[./-]", text))
    if text[2] == "/" and b > 12:
        return month_first(a, b, c, key)
    try:
        place = (date(a, b, c) if text[4] == "-" else date(c, b, a)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= place <= LAST_DAY:
        return None
    return date.fromordinal(FIRST_DAY + permuted(place - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")).strftime(pattern)


def month_first(month: int, late_day: int, year: int, key: bytes) -> str | None:
    try:
        place = date(year, month, late_day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= place <= LAST_DAY:
        return None
    fresh = LATE_DAYS[permuted(bisect_left(LATE_DAYS, place), len(LATE_DAYS), key, "month first")]
    return date.fromordinal(fresh).strftime("%m/%d/%Y")


def iban(text: str, key: bytes) -> str | None:
    value = text.replace(" ", "")
    rest = lambda body, check: int("".join(str(int(c, 36)) for c in body + value[:2] + check)) % 97
    if rest(value[4:], value[2:4]) != 1:
        return None
    digits = only_digits(value[4:])
    body = refilled(value[4:], str(permuted(int(digits or 0), 10 ** len(digits), key, "iban")).zfill(len(digits)) if digits else "")
    fresh = iter(value[:2] + f"{98 - rest(body, '00'):02}" + body)
    return "".join(" " if c == " " else next(fresh) for c in text)


def email(text: str, key: bytes) -> str | None:
    """Letters stay letters and digits digits in the part before the @; the domain stays."""
    name, at, domain = text.partition("@")
    sets = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"]
    own = [next((s for s in sets if c in s), c) for c in name]
    place, size = 0, 1
    for c, choices in zip(name, own):
        place, size = place * len(choices) + choices.index(c), size * len(choices)
    place, out = permuted(place, size, key, "email"), []
    for choices in reversed(own):
        place, which = divmod(place, len(choices))
        out.append(choices[which])
    return "".join(reversed(out)) + at + domain


MAKERS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": email, "iban": iban, "ip": ip, "date": day, "ssn": ssn, "phone": phone, "card": card, "local": local}


def possible_ends(kind: str, text: str, inside: bool) -> list[int]:
    """Where a value at the start of ``text`` may end, in order of preference.

    Odd groupings of a card number count only as a whole, not ``inside`` digits that
    failed their check: some stretch of a long row of numbers nearly always passes.
    """
    if kind == "card":
        sizes = tuple(map(len, re.split(r"[\x20-]", text)))
        return [sum(g) + len(g) - 1 for g in CARD_GROUPS if sizes[:len(g)] == g] + [len(text)] * (not inside)
    if kind in ("iban", "phone"):
        shorter = [i for i in range(len(text) - 1, 0, -1) if text[i] == " "]
        return [len(text)] + [i for i in shorter if kind == "phone" or i - text.count(" ", 0, i) >= SHORTEST_IBAN]
    return [len(text)]


def pseudonym_at(found: re.Match, inside: bool, key: bytes) -> tuple[str, int] | None:
    """The pseudonym for the value that starts where ``found`` does, and the value's end."""
    kinds = list(PATTERNS)
    for kind in kinds[kinds.index(found.lastgroup):]:
        match = found if kind == found.lastgroup else EACH[kind].match(found.string, found.start())
        for end in possible_ends(kind, match[0], inside) if match else ():
            fresh = MAKERS[kind](match[0][:end], key)
            if fresh is not None:
                return fresh, found.start() + end
    return None


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many."""
    pattern = ANY if "@" in text else NUMBERS
    parts, done, at, failed, count = [], 0, 0, 0, 0
    while found := pattern.search(text, at):
        fresh = pseudonym_at(found, found.start() < failed, key)
        if fresh is None:
            at, failed = FIRST_GROUP.match(text, found.start()).end(), max(failed, found.end())
        else:
            parts += [text[done:found.start()], fresh[0]]
            done = at = fresh[1]
            count += 1
    return "".join(parts) + text[done:], count


def pseudonymise(documents: DataFrame, key: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``documents`` with ``text`` pseudonymised and ``n_replaced``.

    Values that fail their check are no personal data and stay.  A null text stays null.
    Whoever holds the key can link pseudonyms to values, so it belongs with the cluster's secrets.
    """
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([(None, 0) if t is None else pseudonymised(t, key) for t in batch], columns=["text", "n_replaced"])

    swap = F.pandas_udf(scan, "text string, n_replaced bigint")
    return documents.select(*keep, swap("text").alias("_new")).select(*keep, "_new.text", "_new.n_replaced")
