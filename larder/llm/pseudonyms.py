"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

Every value found is validated, turned into a number within the range of all values
of its format, and moved within that range by a keyed Feistel permutation. So the
pseudonym looks and validates like the original, equal values get equal pseudonyms
in every document, and whoever holds the key can reverse them.
"""

from __future__ import annotations

import datetime
import functools
import hashlib
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.texts import whole_text

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

MONTHS = ("January|February|March|April|May|June|July|August|September|October|November|December"
          "|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec")
# Ways to write a date. One that reads in several ways belongs to the first.
DATE_FORMS = ("%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%B %-d, %Y", "%b %d, %Y",
              "%b %-d, %Y", "%d %B %Y", "%-d %B %Y", "%d %b %Y", "%-d %b %Y")
SECRET_NAME = (r"(?ai:\w{0,40}?(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private|auth)[_ -]?key)"
               r"[\w-]{0,20}[\"']?\s{0,3})")
# The named group of each pattern is the value; what stands before it names the value and stays.
# A kind with several patterns numbers their groups.
PATTERNS = [
    r"(?P<email>\w[\w.%+'-]{0,63}+)(?=@[\w-]+\.\w)",
    # Unquoted words after a colon may be prose; secrets have digits.
    SECRET_NAME + r"(?:[:=]=?>?\s{0,3}(?:\"(?P<secret_1>[^\"\n]+)\"|'(?P<secret_2>[^'\n]+)')|=\s{0,3}(?P<secret_3>[^\s\"'&,;]+)"
                  r"|:\s{0,3}(?P<secret_4>(?=[^\s\"'&,;\d]*\d)[^\s\"'&,;]{6,}))",
    r"(?ai:authorization[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?:bearer|basic|token)\s+)(?P<secret_5>[^\s\"',;]+)",
    r"(?:AKIA|ASIA|gh[pousr]_|github_pat_|sk-|xox[abprs]-|AIza|eyJ)(?P<secret_6>[\w.-]{16,}+)",
    r"(?P<secret_7>(?ai:[0-9a-f]{32,64}))(?!\w)",
    r"(?i:account|acct|card|customer|passport|patient|member)(?i:\s(?:number|no\.?|id))?[:#]?\s#?(?P<number>\d(?:[ -]?\d){5,18})(?![\w-])",
    r"(?<![\w:.])(?P<network>(?ai:[0-9a-f]{0,4}:){2,7}(?ai:[0-9a-f]{0,4}))(?![\w:])",
    r"(?<![\d.])(?P<address>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)",
    r"(?<![\d/-])(?P<date_1>\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-])",
    rf"(?P<date_2>(?:{MONTHS}) \d\d?, \d{{4}}|\d\d? (?:{MONTHS}) \d{{4}})(?!\w)",
    r"(?<![\w+])(?P<phone_1>(?:\+\d{1,3}[ -]?)?\(\d{3}\) ?\d{3}[ -]\d{4})(?!\d)",
    r"(?<![\w+])(?P<phone_2>\+\d{1,3}(?:[ -]?\d{2,4}){2,5})(?!\d)",
    r"(?<![\w-])(?P<phone_3>\d{3}-\d{3}-\d{4})(?![\w-])",
    r"(?<![\w-])(?P<social>\d{3}-\d\d-\d{4})(?![\w-])",
    r"(?<![\w-])(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
]
# Plain words are passed over in runs, unless the next word can make them the name of a value or a month.
PLAIN_WORDS = r"(?:[^\W\d_]++[,.;]?+\s++(?![:=#\d]|(?i:number|no|id|key)\b))++"
# Any other word is passed over whole, so values begin where words do and long words take linear time.
FINDER = re.compile("|".join([PLAIN_WORDS, *PATTERNS, r"\w++"]))
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")


@functools.cache
def _alphabet(char: str) -> str:
    """The letters that may stand for a letter outside ASCII: its neighbours of the same case."""
    first = ord(char) // 64 * 64
    return "".join(c for c in map(chr, range(first, first + 64)) if unicodedata.category(c) == unicodedata.category(char))


def _is_hex(text: str) -> bool:
    return all(c in string.hexdigits for c in text)


def _date_form(text: str) -> tuple[str, int] | None:
    """The first form that writes a date just like ``text``, and its day number."""
    for form in DATE_FORMS:
        try:
            day = datetime.datetime.strptime(text, form.replace("%-", "%"))
        except ValueError:
            continue
        if day.strftime(form) == text and 0 <= day.toordinal() - FIRST_DAY < DAYS:
            return form, day.toordinal() - FIRST_DAY
    return None


def _is_network(text: str) -> bool:
    """An IPv6 address that no clock time or name in program code looks like."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return any(c.isdigit() for c in text) and any(len(group) > 2 for group in text.split(":"))


def _is_social(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _is_phone(text: str) -> bool:
    """Up to 15 digits, not all alike; country codes do not begin with 0."""
    digits = [c for c in text if c.isdigit()]
    return 7 <= len(digits) <= 15 and len(set(digits)) > 1 and not text.startswith("+0")


def _is_card(text: str) -> bool:
    """A number with a valid check digit in a range that card issuers use."""
    digits = [int(c) for c in text if c.isdigit()]
    return 2 <= digits[0] <= 6 and (len(digits) > 13 or digits[0] == 4) and _check_digit(digits[:-1]) == digits[-1]


VALID = {"network": _is_network, "social": _is_social, "phone": _is_phone, "card": _is_card}


class Pseudonymizer:
    """Replaces values by keyed pseudonyms of the same format, and back."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def _permute(self, value: int, size: int, kind: str, back: bool) -> int:
        """A keyed permutation of ``range(size)``: Feistel rounds, repeated until back in range."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, n_bytes = (1 << half) - 1, half // 8 + 1
        while True:
            left, right = value >> half, value & mask
            for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
                seen = left if back else right
                digest = hashlib.blake2b(f"{kind} {size} {turn} ".encode() + seen.to_bytes(n_bytes, "big"),
                                         key=self.key, digest_size=min(64, n_bytes)).digest()
                noise = int.from_bytes(digest, "big") & mask
                left, right = (right ^ noise, left) if back else (right, left ^ noise)
            value = left << half | right
            if value < size:
                return value

    def _characters(self, text: str, kind: str, back: bool, alphabets=ALPHABETS) -> str:
        """Permute letters and digits within their own alphabets; other characters stay."""
        places = [(i, a) for i, c in enumerate(text)
                  for a in (alphabets if c.isascii() else (_alphabet(c),) if c.isalpha() else ()) if c in a]
        value, size = 0, 1
        for i, alphabet in places:
            value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
        value, out = self._permute(value, size, kind, back), list(text)
        for i, alphabet in reversed(places):
            value, digit = divmod(value, len(alphabet))
            out[i] = alphabet[digit]
        return "".join(out)

    def _date(self, text: str, back: bool) -> str | None:
        """Permute the days that are written in the form of ``text``."""
        if not (read := _date_form(text)):
            return None
        form, day = read
        while True:
            day = self._permute(day, DAYS, "date" + form, back)
            new = datetime.date.fromordinal(day + FIRST_DAY).strftime(form)
            if _date_form(new) == read[:1] + (day,):
                return new

    def _card(self, text: str, back: bool) -> str:
        """Permute all digits but the last, then set the check digit anew."""
        body = self._characters(text[:-1], "card", back)
        return body + str(_check_digit([int(c) for c in body if c.isdigit()]))

    def _secret(self, text: str, back: bool) -> str:
        """Permute a secret; hex strings stay hex strings, and others do not become any."""
        is_hex = _is_hex(text)
        while True:
            text = self._characters(text, "secret", back, HEX_ALPHABETS if is_hex else ALPHABETS)
            if _is_hex(text) == is_hex:
                return text

    def replace(self, kind: str, text: str, back: bool = False) -> str | None:
        """The pseudonym of one value, or None where it is not valid for its kind."""
        if kind == "date":
            return self._date(text, back)
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255 or any(str(p) != s for p, s in zip(parts, text.split("."))):
                return None
            return ".".join(map(str, self._permute(int.from_bytes(parts, "big"), 1 << 32, kind, back).to_bytes(4, "big")))
        if kind == "secret":
            return self._secret(text, back)
        valid = VALID.get(kind, lambda _: True)
        if not valid(text):
            return None
        while True:  # until the pseudonym is valid too, which the way back does alike
            if kind == "card":
                text = self._card(text, back)
            elif kind == "phone" and text.startswith("+"):
                code = re.match(r"\+\d{1,3}(?=[ (-])|\+\d", text).group()
                text = code + self._characters(text[len(code):], kind, back)
            else:
                text = self._characters(text, kind, back, HEX_ALPHABETS if kind == "network" else ALPHABETS)
            if valid(text):
                return text

    def rewrite(self, text: str, back: bool = False) -> tuple[str, list[str]]:
        """The text with every valid value replaced, and the kinds replaced in order."""
        parts, kinds, end = [], [], 0
        for match in FINDER.finditer(text):
            if group := match.lastgroup:
                kind = group.partition("_")[0]
                if (new := self.replace(kind, match[group], back)) is not None:
                    parts += text[end:match.start(group)], new
                    kinds.append(kind)
                    end = match.end(group)
        return "".join(parts) + text[end:], kinds


def _check_digit(digits: list[int]) -> int:
    """The digit that makes a card number pass its checksum."""
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id, text, n_replaced, kinds`` for every row, with the values in ``text`` replaced.

    NULL text counts as empty. Each row is rewritten by itself, so repeated rows
    and rows without a ``doc_id`` come out alike. Other columns are ignored.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_replaced long, kinds array<string>"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonymizer(key)
        for batch in batches:
            done = [names.rewrite(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()),
                 pa.array([len(k) for _, k in done], pa.int64()),
                 pa.array([sorted(set(k)) for _, k in done], pa.list_(pa.string()))],
                names=["doc_id", "text", "n_replaced", "kinds"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(rewrite, schema)
