"""Pseudonymization is format-preserving, deterministic and reversible. All PII is synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadquay.llm.feistel import FeistelCipher
from loadquay.llm.plans import PSEUDONYM_SECRET_CONFIG_KEY, pseudonymize_documents
from loadquay.llm.pseudonyms import pseudonymize, depseudonymize, rewrite_text
from tests import support
from tests.llm.support import make_documents, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows, read_table_rows

KEY = b"made up for the test"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, inverse=True)
VALUES = {
    "Zoé.Quill+7@mail.example.org": "email",
    "Жук.Σοφια@example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "202 555 0143": "phone",
    "(202) 555 0143": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "mistyped_card",
    "219-09-9999": "ssn",
    "192.0.2.44": "ipv4",
    "2024-02-29": "date",
    "2024/02/29": "date",
    "12/31/1999": "date",
    "31/12/1999": "date",
    "01.02.2003": "date",
}


def pseudonym(text):
    return rewrite_text(text, FORWARD)[0]


def format_mask(text):
    return re.sub(
        r"\d", "9", re.sub("[A-ZΑ-ΩЁА-Я]", "A", re.sub("[a-zà-þα-ωа-яё]", "a", text))
    )


@pytest.mark.parametrize("bound", [2, 3, 10, 257, 1_000])
def test_cipher_permutes_range_without_fixed_points(bound):
    ciphertexts = [FORWARD.permute(value, bound, "t") for value in range(bound)]
    assert sorted(ciphertexts) == list(range(bound))
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert [
        BACKWARD.permute(ciphertext, bound, "t") for ciphertext in ciphertexts
    ] == list(range(bound))


def test_permutation_depends_on_key_and_tweak():
    cases = [(FORWARD, "a"), (FORWARD, "b"), (FeistelCipher(b"other"), "a")]
    assert len({cipher.permute(5, 10**12, tweak) for cipher, tweak in cases}) == 3


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_preserves_format_and_round_trips(value):
    text, spans = rewrite_text(f"é {value}.", FORWARD)
    assert spans == [(VALUES[value], 2, 2 + len(value))]
    assert value not in text and format_mask(text) == format_mask(f"é {value}.")
    assert rewrite_text(text, BACKWARD) == (f"é {value}.", spans)


def test_pseudonyms_pass_independent_validation():
    digits = [int(digit) for digit in pseudonym("4111111111111111")]
    assert (sum(digits[1::2]) + sum(2 * d % 10 + d // 5 for d in digits[::2])) % 10 == 0
    iban = pseudonym("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(pseudonym("255.0.10.199"))


@settings(deadline=None, database=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonyms_are_consistent_across_formats(day):
    formats = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y")
    (pseudonymized,) = {
        datetime.strptime(pseudonym(day.strftime(fmt)), fmt).date() for fmt in formats
    }
    assert pseudonymized != day


@settings(deadline=None, database=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_variable_width_dates_preserve_length_and_round_trip(day):
    y, m, d = day.year, day.month, day.day
    numeric_dates = [f"{m}/{d}/{y}", f"{d}/{m}/{y}", f"{d}.{m}.{y}", f"{day:%d/%m/%Y}"]
    month_name_dates = {
        f"{day:%B} {d}, {y}": "%B %d, %Y",
        f"{d} {day:%B} {y}": "%d %B %Y",
    }
    for value in (*numeric_dates, *month_name_dates):
        pseudonymized = pseudonym(value)
        assert pseudonymized != value and len(pseudonymized) == len(value)
        assert rewrite_text(pseudonymized, BACKWARD) == (
            value,
            [("date", 0, len(value))],
        )
    assert all(
        datetime.strptime(pseudonym(value), fmt)
        for value, fmt in month_name_dates.items()
    )


@pytest.mark.parametrize(
    ("value", "rest"),
    [
        ("1984-03-05", "T10:00:00Z"),
        ("BE68 5390 0754 7034", " BIC"),
        ("ES91 2100 0418 4502 0005 1332", " 2500 EUR"),
    ],
)
def test_trailing_text_does_not_prevent_detection(value, rest):
    assert pseudonym(value + rest) == pseudonym(value) + rest != value + rest


def test_north_american_phone_numbers_remain_valid():
    pseudonyms = {pseudonym(f"202-555-{line:04}") for line in range(100, 200)}
    assert len(pseudonyms) == 100
    assert all(
        re.fullmatch(r"[2-9]\d\d-[2-9]\d\d-\d{4}", phone) for phone in pseudonyms
    )


def test_card_phone_and_email_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+1 (202) 555-0143")[-8:] == pseudonym("202-555-0143")[-8:]
    assert pseudonym("ANN@EXAMPLE.COM").lower() == pseudonym("ann@example.com")


def test_invalid_values_are_unchanged():
    text = (
        "2023-02-29 13/13/2020 256.1.1.1 01.2.3.4 1.2.3.4.5 666-12-3456 DE00370400440532013000 "
        "1700000000001 3.14159265358979323 version 2.0 in 1999 for 1,250 a4111111111111111 @home "
        "February 30, 2020 in May 1999 sizes 100 150 2000"
    )
    assert rewrite_text(text, FORWARD) == (text, [])


def test_replaces_only_selected_pii_kinds(spark):
    assert rewrite_text("192.0.2.4 2024-01-01", FORWARD, ["date"])[1] == [
        ("date", 10, 20)
    ]
    with pytest.raises(ValueError, match="unknown kinds"):
        pseudonymize(make_documents(spark, []), KEY, ["name"])


def test_documents_with_edge_case_rows_round_trip(spark):
    pii_rows = [
        (1, " and ".join(VALUES)),
        (2, f"{generate_text(2, 50_000)} 192.0.2.44"),
        (3, "192.0.2.44"),
    ]
    rows = pii_rows + edge_case_rows()
    pseudonymized_df = pseudonymize(
        make_documents(spark, rows, clashing=["pii_spans", "spans"]), KEY
    )
    assert pseudonymized_df.columns == ["doc_id", "text", "pii_spans", "spans"]
    expected = [(doc_id, text and pseudonym(text)) for doc_id, text in rows]
    assert expected[3:] == rows[3:] and expected[1][1].endswith(expected[2][1])
    assert_rows(pseudonymized_df.select("doc_id", "text"), expected)
    assert_rows(
        pseudonymized_df.selectExpr("sum(size(pii_spans))"), [(len(VALUES) + 2,)]
    )
    assert_rows(depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"), rows)


def test_empty_input(spark):
    assert_rows(pseudonymize(make_documents(spark, []), KEY), [])


def test_pseudonymizes_sample_documents_with_key_from_session_config(spark, data_dir):
    original_texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    with support.settings(spark, {PSEUDONYM_SECRET_CONFIG_KEY: KEY.decode()}):
        actual = collect_rows(pseudonymize_documents(spark, data_dir))
    pii_pattern = re.compile(
        r"\S+@\w+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}"
    )
    assert len(actual) == len(original_texts)
    for doc_id, text, n_replaced, _ in actual:
        values = pii_pattern.findall(original_texts[doc_id])
        assert n_replaced == len(values) and not any(value in text for value in values)
        assert rewrite_text(text, BACKWARD)[0] == original_texts[doc_id]
