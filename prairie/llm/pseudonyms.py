"""Personal data replaced by pseudonyms of the same format.

Card, social security and phone numbers, dates, network addresses, e-mail addresses and
access keys are recognised and, where they have a checksum or a range, validated; what fails
stays as it is. A keyed Feistel network then permutes each value within its format: digits
become digits, letters letters, a valid card number or date another valid one. Equal values get equal pseudonyms in all documents,
and whoever holds the key can turn them back.

Defined cases: a date such as 03/04/1999 is read with the day first, and with the month first
only if that is the one way to read it; values of over ``PART`` letters and digits are permuted
in parts of that size, so time grows with their length; a null text stays null; a text without personal data stays as it is; repeated
rows are changed alike; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import date, datetime, timedelta
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, N_DAYS = date(1900, 1, 1), 73_049
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
PART = 32
PERSONAL = re.compile(
    r"(?<![\w.+-])(?P<email>[\w.+-]++@[\w-]++(?:\.[\w-]++)+)"
    r"|(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?<![\w/.-])(?P<date>(?:19|20)\d\d-\d\d-\d\d|(?:\d\d/\d\d/|\d\d\.\d\d\.)(?:19|20)\d\d)(?![\w/-])"
    r"|(?<![\w-])(?P<social>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<![\w])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"
    r"|(?<!\w)(?P<key>(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]{16,}+)(?!\w)"
)
KINDS = tuple(PERSONAL.groupindex)
WRITTEN_DATES = ("%Y-%m-%d", "%d/%m/%Y", "%d.%m.%Y", "%m/%d/%Y", "%m.%d.%Y")


def permute(value: int, halves: tuple[int, int], key: bytes, back: bool = False) -> int:
    """A keyed one-to-one mapping of 0 .. halves[0] * halves[1] - 1 onto itself."""
    parts = list(divmod(value, halves[1]))
    for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
        side = i % 2
        digest = blake2b(b"%d,%d,%d,%d" % (i, *halves, parts[1 - side]), key=key, digest_size=16).digest()
        add = int.from_bytes(digest, "big")
        parts[side] = (parts[side] + (-add if back else add)) % halves[side]
    return parts[0] * halves[1] + parts[1]


def permute_within(value: int, size: int, key: bytes, back: bool = False) -> int:
    """The same for 0 .. size - 1, walking on until the value lies inside."""
    half = int(size**0.5) + 1
    value = permute(value, (half, half), key, back)
    while value >= size:
        value = permute(value, (half, half), key, back)
    return value


def permute_characters(text: str, key: bytes, back: bool = False) -> str:
    """Digits, small and capital letters change within their own kind; the rest stays."""
    return "".join(_permute_part(text[i : i + PART], key, back) for i in range(0, len(text), PART))


def _permute_part(text: str, key: bytes, back: bool) -> str:
    places = [(i, a) for i, c in enumerate(text) for a in ALPHABETS if c in a]
    sizes = [len(a) for _, a in places]
    middle = len(sizes) // 2
    value = 0
    for i, alphabet in places:
        value = value * len(alphabet) + alphabet.index(text[i])
    value = permute(value, (prod(sizes[:middle]), prod(sizes[middle:])), key, back)
    out = list(text)
    for i, alphabet in reversed(places):
        value, index = divmod(value, len(alphabet))
        out[i] = alphabet[index]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _with_digits(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def _card(text: str, key: bytes, back: bool) -> str:
    digits = re.sub(r"\D", "", text)
    if not digits.isascii() or check_digit(digits[:-1]) != digits[-1]:
        return text
    body = permute_characters(digits[:-1], key, back)
    return _with_digits(text, body + check_digit(body))


def _is_social(text: str) -> bool:
    area, group, serial = text.split("-")
    return text.isascii() and area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _social(text: str, key: bytes, back: bool) -> str:
    if not _is_social(text):
        return text
    text = permute_characters(text, key, back)
    while not _is_social(text):
        text = permute_characters(text, key, back)
    return text


def _read_date(text: str) -> tuple[str, int] | None:
    """The first way in which a date can be read, and its day."""
    for written in WRITTEN_DATES:
        with suppress(ValueError):
            return written, (datetime.strptime(text, written).date() - FIRST_DAY).days
    return None


def _date(text: str, key: bytes, back: bool) -> str:
    found = _read_date(text)
    if not found or not text.isascii():
        return text
    written, day = found
    while True:  # walk on to a date that is read the same way
        day = permute_within(day, N_DAYS, key, back)
        new = (FIRST_DAY + timedelta(day)).strftime(written)
        if _read_date(new) == (written, day):
            return new


def _address(text: str, key: bytes, back: bool) -> str:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return text
    value = permute(int.from_bytes(bytes(parts), "big"), (1 << 16, 1 << 16), key, back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _phone(text: str, key: bytes, back: bool) -> str:
    """A number after its country code, which ends at the first separator or before the last ten digits."""
    digits = re.sub(r"\D", "", text)
    if not digits.isascii() or not 8 <= len(digits) <= 15:
        return text
    code = re.match(r"\+(\d{1,3})\D", text)
    kept = len(code[1]) if code else max(len(digits) - 10, 0)
    return _with_digits(text, digits[:kept] + permute_characters(digits[kept:], key, back))


def _email(text: str, key: bytes, back: bool) -> str:
    name, dot, ending = text.rpartition(".")
    return permute_characters(name, key, back) + dot + ending


METHODS: dict[str, Callable[[str, bytes, bool], str]] = {
    "email": _email, "address": _address, "date": _date, "social": _social, "card": _card, "phone": _phone,
    "key": permute_characters,
}


def pseudonymise_text(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms (or, with ``back``, the values behind them), and their numbers by kind."""
    counts = dict.fromkeys(KINDS, 0)
    secret = blake2b(key, digest_size=32).digest() if len(key) > 64 else key

    def replace(match: re.Match) -> str:
        new = METHODS[match.lastgroup](match[0], secret, back)
        counts[match.lastgroup] += new != match[0]
        return new

    return PERSONAL.sub(replace, text), counts


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the new ``text`` and the number of replaced values of each kind."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pseudonymise_text(text, key) if text and re.search(r"[\d@]", text) else (text, dict.fromkeys(KINDS, 0))
                for text in batch.column("text").to_pylist()
            ]
            counts = [pa.array([n[kind] for _, n in found], pa.int64()) for kind in KINDS]
            columns = [batch.column("doc_id"), pa.array([text for text, _ in found], pa.string()), *counts]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", *(f"n_{kind}" for kind in KINDS)])

    schema = "doc_id long, text string, " + ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
