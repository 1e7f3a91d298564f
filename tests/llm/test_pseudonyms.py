import ipaddress
import re
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text
from trackmill.llm import pseudonyms, queries, stages
from trackmill.llm.kernels.feistel import Feistel
from trackmill.workspace import session_settings

# The key and all numbers, addresses and credentials below are synthetic test data.
KEY = b"a key for the tests"
PII_VALUES = {
    "card": ["4111111111111111", "5500 0000 0000 0004", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (202) 555-0147",
        "202-555-0147",
        "(136) 555-0100",
        "+44 20 7946 0958",
        "+12025550147",
    ],
    "ipv4": ["192.0.2.17", "203.0.113.255"],
    "ipv6": [
        "2001:db8:85a3::8a2e:370:7334",
        "FE80:0000:0000:0000:0202:B3FF:FE1E:8329",
        "fdab:cdef::abcd",
    ],
    "mac": ["00:1A:2B:3C:4D:5E", "aa-bb-cc-dd-ee-ff"],
    "email": ["jo.doe7@mail.example.com", "JO@EXAMPLE.ORG"],
    "access_key": ["AKIA" + "EXAMPLE234567ABC", "ghp_" + "aB3" * 12],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "29/02/1984", "03/04/2020"],
}
NON_PII_TEXT = (
    "4111111111111112, 999.1.1.1, 1.2.3.4.5, 000-12-3456, 2021-02-29, GB83 WEST 1234 5698 7654 32, version 2.0, "
    "in 1984, 3.4111111111111111, 100 200 3000, @name, token = next_token, 12+34567890, "
    "rows[1::2], std::add, 2020:12:31, 12:30:45, 12-15-22-33-41-49, 00:1a:2b:3c:4d:5e:6f, 30. Februar 1984, May 1984"
)


def run_pseudonymize(spark, texts: list[str], key: bytes = KEY, **options) -> list:
    result_df = pseudonyms.pseudonymize(
        documents(spark, enumerate(texts)), key, **options
    )
    return sorted(result_df.select("doc_id", "text", "pseudonyms").collect())


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def fails_luhn(text: str) -> bool:
    if not re.fullmatch(r"\d{16}", text):
        return False
    return (
        sum(map(int, "".join(str(2 * int(digit)) for digit in text[::2]) + text[1::2]))
        % 10
        != 0
    )


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_is_an_invertible_permutation(size):
    values = range(0, size, 3)
    permuted = [
        Feistel(KEY).permute(value, size, "t", values.__contains__) for value in values
    ]
    assert sorted(permuted) == list(values)
    inverse_cipher = Feistel(KEY, inverse=True)
    assert [
        inverse_cipher.permute(value, size, "t", values.__contains__)
        for value in permuted
    ] == list(values)


def test_pseudonyms_are_valid_and_preserve_format(spark):
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    rows = run_pseudonymize(spark, [f"é 👩\nsee {value}, please" for _, value in cases])
    second_pass = run_pseudonymize(spark, [row.text for row in rows])
    for (kind, value), row, second_row in zip(cases, rows, second_pass, strict=True):
        assert (
            list(map(tuple, row.pseudonyms))
            == list(map(tuple, second_row.pseudonyms))
            == [(kind, 8, 8 + len(value))]
        )
        assert value not in row.text
        assert shape(row.text) == shape(f"é 👩\nsee {value}, please")


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (202) 555-0147",
        "202.555.0147",
        "Jo@Ex.com",
        "jo@ex.com",
    ]
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29 February 1984": "%d %B %Y",
        "February 29, 1984": "%B %d, %Y",
    }
    card, dashed, phone, dotted, mixed, lower, *dates = (
        row.text for row in run_pseudonymize(spark, [*texts, *date_formats])
    )
    assert card == dashed.replace("-", "")
    assert re.sub(r"\D", "", phone) == "1" + dotted.replace(".", "")
    assert mixed.lower() == lower
    assert len(set(map(datetime.strptime, dates, date_formats.values()))) == 1
    assert (
        run_pseudonymize(spark, texts[:1], b"another key for the tests")[0].text != card
    )


def test_card_detection_uses_luhn_check_regardless_of_prefix(spark):
    numbers = [
        f"{first}23456789012345{last}" for first in range(10) for last in range(10)
    ]
    for number, row in zip(numbers, run_pseudonymize(spark, numbers), strict=True):
        assert (row.text == number) == fails_luhn(number) == fails_luhn(row.text)
        assert row.text[0] == number[0]


def test_long_phone_number_is_not_detected_as_card(spark):
    phones = [
        f"+{country}1380013800{last}" for country in (49, 86) for last in range(10)
    ]
    assert [
        [span.kind for span in row.pseudonyms]
        for row in run_pseudonymize(spark, phones)
    ] == [["phone"]] * len(phones)


def test_iban_length_is_determined_by_country_code(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "AT611904300234573201",
    ]
    suffixes = ["", " EUR", " 2024", " BIC ABCDEFGH"]
    rows = iter(
        run_pseudonymize(
            spark, [iban + suffix for iban in ibans for suffix in suffixes]
        )
    )
    for iban in ibans:
        texts = [next(rows).text for _ in suffixes]
        assert texts[0] != iban
        assert texts == [texts[0] + suffix for suffix in suffixes]


def test_ipv6_pseudonym_is_consistent_across_notations(spark):
    address = ipaddress.IPv6Address("2001:db8:85a3::8a2e:370:7334")
    rows = run_pseudonymize(
        spark, [address.compressed, address.exploded, address.exploded.upper()]
    )
    (pseudonym,) = {ipaddress.IPv6Address(row.text) for row in rows}
    assert pseudonym != address


def test_non_ascii_emails_are_pseudonymized_and_restored(spark):
    emails = ["иванов@example.org", "ann@müller.example", "Νικος@example.org"]
    pseudonymized_df = pseudonyms.pseudonymize(documents(spark, enumerate(emails)), KEY)
    cyrillic, accented, greek = (
        row.text for row in pseudonymized_df.orderBy("doc_id").collect()
    )
    assert re.fullmatch(r"(?!иванов)[а-я]{6}@[a-z]{7}\.org", cyrillic)
    assert re.fullmatch(r"(?!ann)[a-z]{3}@[a-z][à-þ][a-z]{4}\.example", accented)
    assert re.fullmatch(r"(?!Νικος)[Α-Ω][α-ω]{4}@[a-z]{7}\.org", greek)
    assert_same_rows(
        pseudonyms.depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"),
        enumerate(emails),
    )


def test_date_pseudonyms_preserve_language_and_format(spark):
    def format_variants(day: datetime) -> list[str]:
        german = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
        french = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
        spanish = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
        suffix = {1: "st", 2: "nd", 3: "rd"}.get(day.day, "th")
        return [
            f"{day:%Y-%m-%d}",
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%d-%b-%Y}",
            f"{day:%b} {day.day}, {day.year}",
            f"{day:%B} {day.day}{suffix}, {day.year}",
            f"{day.day}{suffix} of {day:%B %Y}",
            f"{day.day}. {german[day.month - 1]} {day.year}",
            f"{day.day}{'er' * (day.day == 1)} {french[day.month - 1]} {day.year}",
            f"{day.day} de {spanish[day.month - 1]} de {day.year}",
        ]

    days = [
        datetime(1985, month, month % 9 + 1) for month in range(1, 13) if month != 5
    ]
    rows = iter(
        run_pseudonymize(spark, [text for day in days for text in format_variants(day)])
    )
    for day in days:
        texts = [next(rows).text for _ in format_variants(day)]
        assert (
            texts
            == format_variants(datetime.fromisoformat(texts[0]))
            != format_variants(day)
        )


def test_non_pii_and_unselected_kinds_are_unchanged(spark):
    assert run_pseudonymize(spark, [NON_PII_TEXT])[0][1:] == (NON_PII_TEXT, [])
    assert (
        run_pseudonymize(spark, ["1984-02-29"], kinds=["card"])[0].text == "1984-02-29"
    )


def test_edge_case_documents_round_trip(spark):
    combined_text = " ; ".join(
        [
            *sum(PII_VALUES.values(), []),
            "password=a32fee55ad",
            'TOKEN = "Zx9_made-up"',
            NON_PII_TEXT,
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 100_000) + " " + combined_text),
        *[(None, combined_text)] * 2,
    ]
    pseudonymized_df = pseudonyms.pseudonymize(documents(spark, rows), KEY)
    pii_count = sum(map(len, PII_VALUES.values())) + 2
    assert_same_rows(
        pseudonymized_df.selectExpr("size(pseudonyms)"),
        zip([0, 0, pii_count, pii_count, pii_count]),
    )
    assert_same_rows(
        pseudonyms.depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"), rows
    )


def test_empty_input_returns_no_rows_and_short_key_is_rejected(spark):
    assert run_pseudonymize(spark, []) == []
    with pytest.raises(ValueError, match="at least 16 bytes"):
        run_pseudonymize(spark, [], b"short")


def test_query_replaces_all_pii_and_preserves_other_text(spark, medium_data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\+1 \(\d+\) [\d-]+|\d+(?:\.\d+){3}|AKIA\w+|(?i:[0-9a-f]{18,})"
    )
    originals = dict(
        queries.read_corpus_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    with session_settings(spark, {stages.PSEUDONYM_KEY_CONF: KEY.decode()}):
        rows = queries.pseudonymized_documents(spark, medium_data).collect()
    assert len(rows) == len(originals)
    for row in rows:
        candidates = pii_pattern.findall(originals[row.doc_id])
        pii_values = [value for value in candidates if not fails_luhn(value)]
        assert all(value in row.text for value in filter(fails_luhn, candidates))
        assert row.n_replaced == len(pii_values)
        assert not any(value in row.text for value in pii_values)
        assert pii_values or row.text == originals[row.doc_id]
