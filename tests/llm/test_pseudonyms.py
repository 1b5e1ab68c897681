"""Pseudonyms keep their format and can be reversed. All personal data here is made up."""

from __future__ import annotations

import re

import pytest

from larder.llm.pseudonyms import Pseudonymizer, _check_digit, pseudonymize

TEXT = ("Call +1 (555) 123-4567 or mail joe.b7@mail3.example.com from 10.0.200.17 on 2024-02-29, 31/12/1999 or 02/28/2001. "
        "Card 4539 1488 0343 6467, account 1234567890123, 078-05-1120, password=s3cretPW, "
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff". Version 999.1.2.3 of 2024-13-45 has 12 parts.')


def test_values_are_replaced_within_their_format_and_come_back():
    names = Pseudonymizer(b"key")
    new, kinds = names.rewrite(TEXT)
    assert len(kinds) == 11
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", t)))
    assert len(re.sub(r"\d+(\.\d+){3}", "", new)) == len(re.sub(r"\d+(\.\d+){3}", "", TEXT))
    assert shape(new.split(" from ")[0]) == shape(TEXT.split(" from ")[0])
    for secret in ("123-4567", "joe.b7", "10.0.200.17", "2024-02-29", "4539 1488", "078-05-1120", "s3cretPW", "24be6443"):
        assert secret not in new
    assert new.endswith("Version 999.1.2.3 of 2024-13-45 has 12 parts.")
    assert names.rewrite(new, back=True)[0] == TEXT
    assert Pseudonymizer(b"other").rewrite(TEXT)[0] != new


def test_secrets_in_capitals_are_replaced_and_come_back():
    names = Pseudonymizer(b"key")
    digits = "24BE64439E3E49CF46B2D7C90F3602A3D0B907FF"  # made up for this test, as are the others
    text = f'TOKEN = "{digits}" PASSWORD=S3CRET, {digits} {digits[:20].lower()}{digits[20:]}'
    new, kinds = names.rewrite(text)
    assert kinds == ["secret"] * 4 and "S3CRET" not in new and digits[20:] not in new
    assert re.fullmatch(r'TOKEN = "([0-9A-F]{40})" PASSWORD=[A-Z]\d[A-Z]{4}, \1 [0-9a-f]{20}[0-9A-F]{20}', new)
    assert names.rewrite(new, back=True)[0] == text
    for secret in [f"{a}{b}" for a in "AFGafz09" for b in "AFGafz09"]:
        assert names.replace("secret", names.replace("secret", secret), back=True) == secret


# All made up for this test. The part in brackets must go, the rest must stay.
PERSONAL = [
    "password: [hunter2secret]", "my Password is password='[correct horse]' now", 'token="[abcDEF123]"', "api_key=[Zx81kk]",
    "API key: [a8f3kk21]", "DB_PASSWORD=[x]&next", '{"client_secret": "[q w e r t y]"}', "Authorization: Bearer [ab12.cd34-ef]",
    "ghp_[16C7e42F292c6912E7710c838347Ae178B4a]", "AKIA[QZ3GH7JK2LMN4PQR]", "from [2001:db8:85a3::8a2e:370:7334] port",
    "[fe80::1c2d]", "born [1984/03/05].", "born March [5, 1984]", "born on [17] Oct [1984]", "[jörg@]example.org", "[o'neil.x@]mail.example.org",
    "at [10.0.200.17].", "account number [1234567890123]", "patient id: [00412345]", "card [1234 5678 9012 3456]",
    "pay 12 [4539148803436467] now", "[078-05-1120]", "call [(555) 123-4567]",
]
OTHER = [
    "ISBN 9780306406157", "at 1700000000000 ms", "000-00-0000", "666-12-3456", "912-12-3456", "+0000000000", "order 4539148803436468",
    "the secret: use butter", "at 12:30:45", "std::vector a::b", "March 35, 1984", "1984/13/05", "a token of thanks, no key found",
    "version 999.1.2.3", "1.2.3.4.5", "see @home", "",
]


@pytest.mark.parametrize("marked", PERSONAL)
def test_personal_values_are_found_in_context(marked):
    names, text = Pseudonymizer(b"key"), re.sub(r"[\[\]]", "", marked)
    new, kinds = names.rewrite(text)
    assert len(kinds) == 1 and new != text and len(new.split()) == len(text.split())
    first, last = marked.index("["), len(marked) - marked.rindex("]") - 1
    if "@" not in text and "born" not in text:
        assert (new[:first], new[len(new) - last:]) == (text[:first], text[len(text) - last:])
    assert names.rewrite(new, back=True)[0] == text


@pytest.mark.parametrize("text", OTHER)
def test_other_numbers_and_words_stay(text):
    assert Pseudonymizer(b"key").rewrite(text) == (text, [])


def test_no_letter_of_a_name_outside_ascii_is_kept():
    new, _ = Pseudonymizer(b"key").rewrite("jörg.жук@example.org")
    assert new.endswith("@example.org") and not new.startswith("jö") and "жук" not in new


def test_very_long_words_take_linear_time():
    for text in ("x" * 10**6, "a." * 500_000, "1 " * 500_000, "a:" * 500_000, "token" * 200_000, "f" * 10**6, "1-" * 500_000):
        assert Pseudonymizer(b"key").rewrite(text) == (text, [])


def test_many_values_come_back_and_none_collide():
    names = Pseudonymizer(b"key")
    cards = [f"4539{n:011d}" for n in range(2000)]
    for kind, values in {"card": [c + str(_check_digit([int(d) for d in c])) for c in cards],
                         "number": [f"{n:016d}" for n in range(2000)],
                         "date": [f"{y}-{m:02d}-11" for y in range(1950, 2050) for m in range(1, 13)],
                         "phone": [f"+1 (555) 123-{n:04d}" for n in range(2000)]}.items():
        new = [names.replace(kind, v) for v in values]
        assert len(set(new)) == len(values)
        assert [names.replace(kind, v, back=True) for v in new] == values


def test_equal_values_stay_linked_across_documents(spark, odd_docs, no_docs, repeated_docs):
    docs = spark.createDataFrame([(1, "to ann@x.example.org"), (2, "cc ann@x.example.org"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonymize(docs, b"key").collect()}
    assert rows[1].text[3:] == rows[2].text[3:] != "ann@x.example.org"
    assert (rows[3].text, rows[3].n_replaced, rows[1].kinds) == ("", 0, ["email"])
    assert [pseudonymize(d, b"key").count() for d in (odd_docs, no_docs, repeated_docs)] == [odd_docs.count(), 0, 5]
