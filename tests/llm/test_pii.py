"""All personal data and credentials in these tests are synthetic."""

import ipaddress
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from slopewise.llm import jobs, pii
from slopewise.llm.feistel import FeistelCipher
from tests.llm.support import documents, prose
from tests.support import make_dataframe, load, get_query_plan

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "219-09-9999": "ssn",
    "2001:db8:85a3:0:0:8a2e:370:7334": "ipv6",
    "fe80::1ff:fe23:4567:890a": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "00:00:5E:00:53:AF": "mac",
    "192.0.2.17": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
    "Jörg.Doe+7@mail.example.com": "email",
    'token = "0123456789abcdef0123456789abcdef01234567': "secret",
    "DB_PASSWORD=madeUp4Testing": "secret",
    "password: 'made#up.for!tests": "secret",
}
NON_PII_TEXT = (
    "4111111111111112, 666-12-3456, 300.1.2.3, 1.2.3.4.5, 2023-02-30, 1492-10-12, version 2.0,"
    " 0.4111111111111111, GB00 WEST 1234 5698 7654 32, 12345, @handle, the secret: something,"
    ' dead::beef, 2001:1:2:3:4::5:6:7:8, 12:30:45, 01:02:03:04:05:06:07:08, token="${FROM_HOST}"'
)


def pseudonymize_texts(spark, texts, key="test key", **options) -> list:
    return sorted(pii.pseudonymize(documents(spark, texts), key, **options).collect())


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    terms = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(number))))
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    pseudonym_by_value = {}
    for (value, pii_type), row in zip(
        PII_SAMPLES.items(),
        pseudonymize_texts(spark, [f"See {v}'" for v in PII_SAMPLES]),
    ):
        ((detected_type, pseudonym_by_value[value]),) = row.findings
        assert (detected_type, row.text) == (
            pii_type,
            f"See {pseudonym_by_value[value]}'",
        ) and pseudonym_by_value[value] != value
    return pseudonym_by_value


def test_pseudonyms_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if PII_SAMPLES[value] != "ipv4" and "February" not in value:
            assert re.sub(r"\w", "x", pseudonym) == re.sub(r"\w", "x", value)
        assert PII_SAMPLES[value] != "card" or passes_luhn(pseudonym)
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.IPv4Address(pseudonyms["192.0.2.17"])
    assert ipaddress.IPv6Address(pseudonyms["fe80::1ff:fe23:4567:890a"]).is_link_local
    assert pseudonyms["DB_PASSWORD=madeUp4Testing"].startswith("DB_PASSWORD=")


def test_detects_pii_adjacent_to_words_and_numbers(spark, pseudonyms):
    cases = [
        *(
            (f"{{}}{suffix}", "BE68 5390 0754 7034")
            for suffix in (" EUR", " BIC GKCCBEBB", " 2024")
        ),
        ("paid in 2024 {} 1225", "4111 1111 1111 1111"),
        ("MAC:{}.", "00:00:5e:00:53:af"),
        ("http://[{}]:8080/", "fe80::1ff:fe23:4567:890a"),
        *(("See {}!", value) for value in PII_SAMPLES if not re.search("[\"']", value)),
    ]
    result_rows = pseudonymize_texts(
        spark, [template.format(value) for template, value in cases]
    )
    assert [row.text for row in result_rows] == [
        template.format(pseudonyms[value]) for template, value in cases
    ]


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (202) 555-0143"]) == "1" + digits(
        pseudonyms["202-555-0143"]
    )
    assert pseudonyms["00:00:5e:00:53:af"].upper() == pseudonyms["00:00:5E:00:53:AF"]
    pseudonym_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert pseudonyms["29.02.1984"] == f"{pseudonym_date:%d.%m.%Y}"
    assert (
        pseudonyms["February 29, 1984"]
        == f"{pseudonym_date:%B} {pseudonym_date.day}, {pseudonym_date.year}"
    )


def test_pseudonymization_is_reversible_and_key_dependent(spark, pseudonyms):
    original, pseudonymized = (
        f"{NON_PII_TEXT}; {' and '.join(values)}"
        for values in (PII_SAMPLES, pseudonyms.values())
    )
    assert pseudonymize_texts(spark, [original])[0].text == pseudonymized
    assert pseudonymize_texts(spark, [pseudonymized], inverse=True)[0].text == original
    (other_key_row,) = pseudonymize_texts(spark, [original], key="another key")
    assert not {finding.pseudonym for finding in other_key_row.findings} & set(
        pseudonyms.values()
    )


def test_feistel_cipher_is_a_permutation(spark):
    inputs = [
        list(digit_tuple)
        for digit_tuple in product(range(7), range(1), range(3), range(10))
    ]
    input_df = make_dataframe(
        spark, [[digit_list] for digit_list in inputs], "digits ARRAY<INT>"
    )
    permuted_df = input_df.select(
        FeistelCipher("key", "test").permute(F.col("digits"), F.lit([7, 1, 3, 10]))
    )
    outputs = [row[0] for row in permuted_df.collect()]
    assert sorted(outputs) == inputs and outputs != inputs


def test_job_replaces_all_emails_and_preserves_text_without_pii(spark, corpus):
    result_df = jobs.pii_pseudonyms(spark, corpus)
    original_texts = {
        row["doc_id"]: row["text"] for row in load(corpus, "documents").to_pylist()
    }
    for row in result_df.collect():
        emails = re.findall(r"[\w.]+@[\w.]+\w", original_texts[row.doc_id] or "")
        assert not [email for email in emails if email in row.text]
        assert (row.text == original_texts[row.doc_id]) == (row.n_findings == 0)
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_edge_case_rows_and_column_collisions(spark, pseudonyms):
    long_text = f"{prose(1, 50_000)} {'7' * 50_000} {'a.' * 50_000} 192.0.2.17"
    rows = [(None, 1, 2), ("", None, 2), (long_text, 1, 2), (long_text, 1, 2)]
    result_df = pii.pseudonymize(
        make_dataframe(spark, rows, "text STRING, findings INT, _record INT"),
        "test key",
    )
    expected_text = long_text.replace("192.0.2.17", pseudonyms["192.0.2.17"])
    expected = [(None, 0, 2), ("", 0, 2), (expected_text, 1, 2), (expected_text, 1, 2)]
    assert [
        (row.text, len(row.findings), row["_record"]) for row in result_df.collect()
    ] == expected
    assert pseudonymize_texts(spark, []) == []
