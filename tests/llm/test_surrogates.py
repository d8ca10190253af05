"""Tests that PII surrogates preserve format, gender, script, coreference and uniqueness.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re

import pytest

from reviewlens.llm.personal_data import GIVEN_NAMES
from reviewlens.llm.queries import mask_documents
from reviewlens.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpora import (
    make_documents_df,
    has_python_step,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

# Maps each input to a regex for its masked output. The capture group is the part that must change.
SURROGATE_PATTERNS = {
    "to Jo.Doe7@mail.example.com.": r"to ([A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7})\.com\.",
    "иван@пример.example": r"([а-я]{4}@[а-я]{6})\.example",
    "+1 (202) 555-0143": r"\+1 (\([2-9]\d\d\) \d{3}-\d{4})",
    "202.555.0143": r"(\d{3}\.\d{3}\.\d{4})",
    "+44 20 7946 0958": r"\+44 (\d\d \d{4} \d{4})",
    "4111 1111 1111 1111": r"4(\d{3} \d{4} \d{4} \d{4})",
    "4111111111111111": r"4(\d{15})",
    "DE00 1234 5678 9012 3456 78": r"DE(\d\d(?: \d{4}){4} \d\d)",
    "000-12-3456": r"(\d{3}-\d\d-\d{4})",
    "at 192.0.2.17, then": r"at ([12]\d\d\.\d\.\d\.[1-9]\d), then",
    "2001:db8::ff00:42": r"([0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:\d\d)",
    'token = "0a1b2c3d4e5f"': r'token = "((?:\d[a-f]){6})"',
    "db_password=Hunter-22.": r"db_password=([A-Z][a-z]{5}-\d\d)\.",
    "AKIA" + "X7" * 8: r"AKIA((?:[A-Z]\d){8})",
    "o'doe@corp.example": r"([a-z]'[a-z]{3}@[a-z]{4})\.example",
    "Phone: 2025550143": r"Phone: (\d{10})",
    "07700 900123": r"0(\d{4} \d{6})",
    "(020) 7946 0958": r"\(0(\d\d\) \d{4} \d{4})",
    "+44 (0)20 7946 0958": r"\+44 \(0\)(\d\d \d{4} \d{4})",
    "00353 20 912 3456": r"00353 (\d\d \d{3} \d{4})",
    "SSN: 000123456": r"SSN: (\d{9})",
    "Passport no. X1234567": r"Passport no\. ([A-Z]\d{7})",
    "3000 000000 0004": r"3(\d{3} \d{6} \d{4})",
    "FR00 1234 5678 9012 3456 7M89 012": r"FR\d\d(?: \d{4}){4} (\d[A-Z]\d\d \d{3})",
    "at 221 Old Mill Road.": r"at ([1-9]\d\d [A-Z][a-z]+(?: Mill)?) Road\.",
    "Musterstraße 12": r"([A-Z][a-z]+)straße [1-9]\d",
    "sql://admin:pass22@db.example/x": r"sql://[a-z]{5}:([a-z]{4}\d\d)@[a-z]{2}\.[a-z]{7}/x",
    "xoxb-" + "7" * 9 + "-" + "x" * 12: r"xoxb-(\d{9}-[a-z]{12})",
    "eyJ" + ".".join(["x" * 9] * 3): r"eyJ((?:[a-z]{9}\.){2}[a-z]{9})",
}
TEXT_WITHOUT_PII = (
    "Version 1.2.3.4.5 of 2021-03-07 cost 1,204.50 at 10:30. Order 4111111111111112."
)
TEXT_WITHOUT_PII += " Ask the Dr. The secret: nothing."
TEXT_WITH_NAMES = (
    "Anna Keller met Mr. Keller and John O'Brien. Later Keller thanked Anna."
)
TEXT_WITH_FOREIGN_NAMES = "Ольга Петрова, Иван Петров, Ελένη Νικολάου, Dr. Zork Blum"
TEXT_WITH_UNLISTED_NAMES = "Mrs. Zorka van Blum met Mr. Zorko F. Blum. Then Zorka left."


@pytest.fixture(scope="module")
def masked(spark):
    texts = [
        *SURROGATE_PATTERNS,
        TEXT_WITHOUT_PII,
        TEXT_WITH_NAMES,
        TEXT_WITH_FOREIGN_NAMES,
        TEXT_WITH_UNLISTED_NAMES,
        "Frau Keller",
        "jo.doe7@mail.example.com",
    ]
    texts.append(f"{generate_text(0, 100_000)} 202-555-0143")
    rows = edge_case_rows() + [(None, text) for text in texts] * 2
    masked_df = replace_personal_data(make_documents_df(spark, rows), "a secret")
    masked_rows = masked_df.collect()
    assert not has_python_step(masked_df) and [row.doc_id for row in masked_rows] == [
        row[0] for row in rows
    ]
    pairs = {(text, row.text) for (_, text), row in zip(rows, masked_rows)}
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def digits(text):
    return re.sub(r"\D", "", text)


def is_valid_card_number(number):
    products = [int(digit) * (1 + i % 2) for i, digit in enumerate(number[::-1])]
    return (
        number[0] in "23456"
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


@pytest.mark.parametrize("text", SURROGATE_PATTERNS)
def test_masking_changes_value_and_preserves_format(masked, text):
    assert (
        re.fullmatch(SURROGATE_PATTERNS[text], masked[text])[1]
        != re.fullmatch(SURROGATE_PATTERNS[text], text)[1]
    )


def test_text_without_pii_is_unchanged(masked):
    assert all(
        masked[text] == text
        for text in [TEXT_WITHOUT_PII, *(text for _, text in edge_case_rows())]
    )


def test_surrogates_have_valid_check_digits(masked):
    assert is_valid_card_number(masked["4111111111111111"])
    iban = masked["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_entity_gets_same_surrogate_across_formats(masked):
    masked_long_text = masked[
        max(filter(None, masked), key=lambda text: len(text) * text.endswith("0143"))
    ]
    assert (
        digits(masked["+1 (202) 555-0143"])[1:]
        == digits(masked["202.555.0143"])
        == digits(masked_long_text)
    )
    assert digits(masked["4111 1111 1111 1111"]) == masked["4111111111111111"]
    assert (
        masked["jo.doe7@mail.example.com"]
        in masked["to Jo.Doe7@mail.example.com."].lower()
    )


def test_name_surrogates_preserve_gender_and_coreference(masked):
    pattern = r"(\w+) (\w+) met Mr\. \2 and (\w+) (\w+)\. Later \2 thanked \1\."
    anna, keller, john, brien = re.fullmatch(pattern, masked[TEXT_WITH_NAMES]).groups()
    assert (
        anna in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )
    assert len({anna, keller, john, brien} - {"Anna", "Keller", "John"}) == 4
    assert masked["Frau Keller"] == f"Frau {keller}"


def test_unlisted_name_uses_gender_from_title_for_all_mentions(masked):
    pattern = r"Mrs\. (\w+) van (?!Blum)(\w+) met Mr\. (\w+) F\. \2\. Then \1 left\."
    zorka, _, zorko = re.fullmatch(pattern, masked[TEXT_WITH_UNLISTED_NAMES]).groups()
    assert (
        zorka in GIVEN_NAMES["Latin", "female"]
        and zorko in GIVEN_NAMES["Latin", "male"]
    )


def test_name_surrogates_preserve_script(masked):
    pattern = r"(\w+) ([А-Я][а-я]+)а, (\w+) \2, (\w+) [Α-Ω]\w+ου, Dr\. (?!Zork)\w+ (?!Blum)\w+"
    olga, _, ivan, eleni = re.fullmatch(
        pattern, masked[TEXT_WITH_FOREIGN_NAMES]
    ).groups()
    assert (
        olga in GIVEN_NAMES["Cyrillic", "female"]
        and ivan in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert eleni in GIVEN_NAMES["Greek", "female"]


def test_surrogates_avoid_collisions_in_small_value_spaces(spark):
    addresses = {".".join(f"{number:04}") for number in range(6000)}
    rows = [("ipv4", address) for address in addresses]
    rows += [("given_name", name) for names in GIVEN_NAMES.values() for name in names]
    entities_df = spark.createDataFrame(rows, "kind string, value string")
    actual = assign_surrogates(entities_df, "a secret").collect()
    assert (
        len(actual) == len({row.surrogate for row in actual} - addresses) == len(rows)
    )
    assert all(row.surrogate != row.value for row in actual)


def test_surrogates_are_deterministic_per_secret(spark):
    entities_df = spark.createDataFrame(
        [("email", "a.b@example.com")], "kind string, value string"
    )
    first_row, same_secret_row, other_secret_row = (
        assign_surrogates(entities_df, secret).first() for secret in "aab"
    )
    assert first_row == same_secret_row != other_secret_row


def test_masks_only_pii_in_sample_documents(spark, sample_folder, low_limits):
    pii_pattern = re.compile(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-f]{16,}|AKIA\w{16}"
    )
    masked_by_id = {
        row.doc_id: row for row in mask_documents(spark, sample_folder).collect()
    }
    for doc_id, text in read_sample_rows(sample_folder):
        row = masked_by_id[doc_id]
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert row.n_mentions == len(values) and not any(
            value in row.text for value in values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(text)


def test_handles_empty_input(spark):
    assert (
        replace_personal_data(make_documents_df(spark, []), "a secret").collect() == []
    )
