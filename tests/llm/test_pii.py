"""All PII in these tests is synthetic."""

import ipaddress
import re
from collections import Counter
from datetime import date, datetime

import pytest

from starprofile.llm import pii
from tests.llm.brute_force import passes_luhn
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_test_df,
    assign_doc_ids,
    generate_text,
)

SECRET_KEY = "a key made up for the test"
VALID_PII_BY_KIND = {
    "email": [
        "Ann.Lee42@mail.example.com",
        "ann.lee42@mail.example.com",
        "zoë+x@example.org",
    ],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    "ipv4": ["192.0.2.55", "203.0.113.255"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "ssn": ["219-09-9999", "667-01-0001"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "1-202-555-0143",
        "+44 20 7946 0958",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "666-12-3456",
    "ab4111111111111111cd",
    "version 2.0, +3.14159265, 12345, a@b",
]
SHORT_IP_ADDRESSES = [f"{i // 100}.{i // 10 % 10}.{i % 10}.7" for i in range(300)]
VALID_PII_VALUES = [value for values in VALID_PII_BY_KIND.values() for value in values]
MIXED_TEXT = (
    f"{generate_text(0, 20_000)} ({' '.join(VALID_PII_VALUES)}). At 2024-02-29T10:00."
)
TEXTS = [
    *VALID_PII_VALUES,
    *INVALID_PII,
    *SHORT_IP_ADDRESSES,
    *EDGE_CASE_TEXTS,
    MIXED_TEXT,
]
ROWS = [*assign_doc_ids(TEXTS), (0, TEXTS[0]), (None, TEXTS[0])]


@pytest.fixture(scope="module")
def rewritten(spark):
    docs_df = create_test_df(spark, ROWS)
    result_df = pii.pseudonymize(docs_df, SECRET_KEY)
    assert result_df.columns == [*docs_df.columns, "pii_kinds"]
    assert_no_python_udfs(result_df)
    return result_df.collect()


@pytest.fixture(scope="module")
def pseudonym(rewritten):
    return {TEXTS[row.doc_id or 0]: row.text for row in rewritten}


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def normalize_text(text):
    return re.sub(r"\W", "", text).lower()


def test_replaces_valid_pii_and_preserves_format(rewritten, pseudonym):
    kinds_by_text = {TEXTS[row.doc_id or 0]: row.pii_kinds for row in rewritten}
    for kind, values in VALID_PII_BY_KIND.items():
        for value in values:
            assert kinds_by_text[value] == [kind]
            assert pseudonym[value] != value and shape(pseudonym[value]) == shape(value)


def test_pseudonyms_pass_validation(pseudonym):
    assert all(passes_luhn(pseudonym[card]) for card in VALID_PII_BY_KIND["card"])
    assert all(
        ipaddress.ip_address(pseudonym[address])
        for address in VALID_PII_BY_KIND["ipv4"]
    )
    iban = normalize_text(pseudonym[VALID_PII_BY_KIND["iban"][0]])
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", pseudonym["202-555-0143"])


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonym):
    for kind in ("email", "card", "iban", "phone"):
        first, second = (
            normalize_text(pseudonym[value]) for value in VALID_PII_BY_KIND[kind][:2]
        )
        assert first.endswith(second)
    expected_date = date.fromisoformat(pseudonym["2024-02-29"])
    assert (
        datetime.strptime(pseudonym["29.02.2024"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonym["02/29/2024"], "%m/%d/%Y").date() == expected_date
    )
    joined_pseudonyms = " ".join(map(pseudonym.get, VALID_PII_VALUES))
    assert (
        pseudonym[MIXED_TEXT]
        == f"{generate_text(0, 20_000)} ({joined_pseudonyms}). At {expected_date}T10:00."
    )


def test_distinct_values_do_not_collide(pseudonym):
    assert len({pseudonym[address] for address in SHORT_IP_ADDRESSES}) == len(
        SHORT_IP_ADDRESSES
    )


def test_text_without_valid_pii_is_unchanged(pseudonym):
    assert all(pseudonym[text] == text for text in INVALID_PII + EDGE_CASE_TEXTS)


def test_depseudonymize_restores_text_only_with_correct_key(spark, rewritten):
    pseudonymized_df = create_test_df(spark, [row[:2] for row in rewritten])
    assert Counter(
        row[:2] for row in pii.depseudonymize(pseudonymized_df, SECRET_KEY).collect()
    ) == Counter(ROWS)
    assert not {
        row.text for row in pii.depseudonymize(pseudonymized_df, "another").collect()
    } & set(VALID_PII_VALUES)


def test_empty_table(spark):
    assert pii.pseudonymize(create_test_df(spark, []), SECRET_KEY).collect() == []
