"""Personal numbers next to other numbers and words, and in national formats.  All of them are made up."""

from __future__ import annotations

import pytest

from clickpulse.llm import pseudonyms

KEY = b"k"


@pytest.mark.parametrize("value, around", [
    ("4111 1111 1111 1111", "{} 12/26"),
    ("4111111111111111", "{} 12/26"),
    ("4111 1111 1111 1111", "no 12 {}, paid"),
    ("AT61 1904 3002 3457 3201", "{} BIC"),
    ("AT61 1904 3002 3457 3201", "{} PLEASE"),
    ("07/25/1984", "born {}."),
    ("25/07/1984", "born {}."),
    ("(252) 555-8630", "call {} now"),
    ("252-555-8630", "call {} now"),
    ("1-252-555-8630", "call {} now"),
    ("030 12345678", "call {} now"),
    ("020 7946 0958", "call {} now"),
    ("01 23 45 67 89", "call {} now"),
])
def test_values_are_found(value, around):
    fresh, count = pseudonyms.pseudonymised(around.format(value), KEY)
    before, after = around.split("{}")
    alone = pseudonyms.pseudonymised(value, KEY)[0]
    assert count == 1 and alone != value and fresh == before + alone + after
    assert pseudonyms.pseudonymised(alone, KEY)[1] == 1


def test_other_numbers_stay():
    text = "13/32/1984 02/30/1984 1 2 3 4 5 6 7 8 9 10 11 12 13 and 123 456 7890, 05 12 2024"
    assert pseudonyms.pseudonymised(text, KEY) == (text, 0)


@pytest.mark.parametrize("forms", [
    ("+44 20 7946 0958", "+442079460958", "+44 (20) 7946-0958"),
    ("252-555-8630", "+1 252-555-8630", "1-252-555-8630", "+12525558630", "(252) 555-8630"),
    ("+353 1 496 0000", "+35314960000"),
    ("+33 1 23 45 67 89", "+33123456789"),
    ("+7 495 123 45 67", "+74951234567"),
])
def test_one_phone_number_in_several_forms_stays_linked(forms):
    fresh = [pseudonyms.pseudonymised(form, KEY) for form in forms]
    assert all(count == 1 for _, count in fresh)
    assert len({pseudonyms.only_digits(text)[-10 if forms[0][0] != "+" else 0:] for text, _ in fresh}) == 1
    assert all([c for c in text if not c.isdigit()] == [c for c in form if not c.isdigit()] and text != form for (text, _), form in zip(fresh, forms))
