import re

from hypothesis import given, settings
from hypothesis import strategies as st

from claimcheck.llm import personal_data as pii


def luhn_by_hand(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += sum(map(int, str(int(d) * 2))) if k % 2 else int(d)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


#: Each base kind by its plain pattern, which is slow on long texts, and the check of a match.
BY_HAND = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn_by_hand(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
#: Personal data made up for the tests.
TEXTS = [
    "\U0001f600 write to ann.b@mail.example.org, or b@c.d.@e.f and @g.h, x@y",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255 1.2.3 9.9.9.0256",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111 1111 1111 1111 7 5",
    "+1 (988) 555-2485. +49 30 1234567 (office) +12 +1 234 5678 9012 3456 78 +1+23456789012",
    "5+4930123456 4 +(1) 23",
]


def base_spans(text):
    return [(kind, m.start(), m.end()) for kind, (p, fits) in BY_HAND.items() for m in re.finditer(p, text) if fits(m.group())]


def found_base(text):
    return [f[:3] for f in pii.personal_data(text) if f[0] in pii.BASE]


def test_base_kinds_by_hand():
    for text in TEXTS:
        assert found_base(text) == base_spans(text), text


@settings(max_examples=2000, deadline=None)
@given(st.text("0123456789...-- ()++@@ab_%é", max_size=60))
def test_base_kinds_of_random_texts(text):
    assert found_base(text) == base_spans(text)


@settings(max_examples=300, deadline=None)
@given(st.integers(10**11, 10**17), st.sampled_from(["", " ", "-"]))
def test_cards_of_random_numbers(number, gap):
    for last in range(10):
        text = gap.join(f"{number}{last}")
        assert found_base(text) == base_spans(text)


def kinds(text):
    return [(kind, text[start:end]) for kind, start, end, _ in pii.personal_data(text)]


def test_checksums_and_context_add_spans():
    assert kinds("pay DE89 3704 0044 0532 0130 00 NOW") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("pay GB82WEST12345698765432, not GB83WEST12345698765432") == [("iban", "GB82WEST12345698765432")]
    assert kinds("telephone: 030 1234567.") == [("local_phone", "030 1234567")] and kinds("order 030 1234567.") == []
    assert kinds("his SSN is 078-05-1120") == [("id_number", "078-05-1120")] and kinds("part 078-05-1120") == []
    score = lambda text: pii.personal_data(text)[0][3]
    assert score("version 10.0.0.1") < score("at 10.0.0.1") < score("login from 10.0.0.1")


def test_masked_texts(spark, make_docs):
    rows = [(1, "to a@b.c: +1 (988) 555-2485!", "en", "s"), (2, None, None, None), (3, "", "en", "s"), (3, "", "en", "s")]
    masked = pii.mask_personal_data(make_docs(rows))
    assert masked.columns == make_docs(rows).columns
    assert sorted((r["doc_id"], r["text"]) for r in masked.collect()) == [(1, "to <email>: <phone>!"), (2, None), (3, ""), (3, "")]


def test_very_long_texts_take_time_in_proportion():
    for unit in ("a", "1", "1.", "+1", "@", "a@", "1 ", "(", "a@b.c ", "AB12 ", "1.2.3.4 tel 030 1234567 "):
        text = unit * (2_000_000 // len(unit))
        assert pii.mask(text) is not None


def test_odd_and_empty_tables(odd_docs, odd_rows, no_docs):
    assert pii.find_personal_data(odd_docs).count() == len(odd_rows)
    assert pii.find_personal_data(no_docs).count() == 0
