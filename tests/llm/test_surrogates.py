"""Test that PII surrogates preserve type, format, gender, script, uniqueness and coreference.

All names, addresses and numbers in this file are synthetic test data.
"""

import ipaddress
import re

import pytest
from pyspark.sql.functions import asc_nulls_last

from beatbook.llm.personal_data import GIVEN_NAMES, find_mentions
from beatbook.llm.surrogates import assign_surrogates, pseudonymize
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.building import documents, make_document_rows, make_edge_case_rows

TEXTS = [
    "Write to jo.34@mail.example.com or JO.34@MAIL.EXAMPLE.COM, not to éa@example.org.",
    "Call +1 (017) 555-0113, 017-555-0113 or 017.555.0114; abroad +49 30 5550113.",
    "Cards 4111 1111 1111 1111 and 4111111111111111 and 4111111111111112; number 000-12-3456.",
    "From 192.0.2.17 to 198.51.100.4.",
    "Maria Quibble met John Quibble. Later Ms. Quibble left, and Maria slept.",
    "Ольга Квиблова и Иван Квиблов",
    "Η Ελένη Κουίμπλου",
    "Version 1.2.3.4.5 of 2024-01-02 costs 1234567 at 999.1.1.1. Ask Maria. The End @ home",
    "John F. Quibble, Hans von Snarf and Dr. O'Grumble met. QUIBBLE WON, said the PRESS.",
    "请写信给jo.34@mail.example.com或者致电017-555-0113谢谢。用户@例子.测试",
    "From 2001:db8::8a2e:7334, 2001:DB8::8A2E:7334 and 2001:db8:1:2:3:4:5:6; face::add at 10:20:30",
    "Pay DE36 0000 0000 0000 0000 00, that is DE36000000000000000000, or GB00TEST00000012345678.",
    "From 12 Old Quibble Street to 7 Snarf Rd. and 12 Old Quibble Street: 3 Long Roads, 1 Lane",
]
PLANTED_EMAIL = "jo.34@mail.example.com"


def mask_text(text: str) -> str:
    return re.sub(r"\d", "0", text)


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(sum(divmod(d * (1 + index % 2), 10)) for index, d in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return documents(
        spark,
        tmp_path_factory.mktemp("people"),
        make_document_rows(TEXTS) + make_edge_case_rows(PLANTED_EMAIL),
    )


@pytest.fixture(scope="module")
def rewritten(docs) -> list:
    return pseudonymize(docs, "a key").orderBy(asc_nulls_last("doc_id")).collect()


def replacements(row) -> list[str]:
    return [span.replacement for span in row.replacements]


def test_only_detected_spans_are_replaced(rewritten):
    for text, row in zip(TEXTS, rewritten):
        for span in reversed(row.replacements):
            assert text[span.start : span.end] != span.replacement
            text = text[: span.start] + span.replacement + text[span.end :]
        assert (row.text, row.n_chars, row.spans) == (text, len(text), "spans")
    counts = [len(row.replacements) for row in rewritten[: len(TEXTS)]]
    assert counts == [3, 4, 4, 2, 6, 4, 2, 0, 6, 3, 3, 3, 3]


def test_surrogates_are_consistent_per_entity_and_preserve_mention_format(rewritten):
    lowercase, uppercase, other_email = replacements(rewritten[0])
    assert re.fullmatch(r"[a-z]{2}\.\d\d@[a-z]{4}\.[a-z]{7}\.example", lowercase)
    assert uppercase == lowercase.upper() and other_email != lowercase

    for row, text in zip(rewritten[1:4], TEXTS[1:4]):
        assert mask_text(row.text) == mask_text(text)
    phones = [re.sub(r"\D", "", phone) for phone in replacements(rewritten[1])]
    assert phones[0] == f"1{phones[1]}" != f"1{phones[2]}" and phones[3].startswith(
        "49"
    )
    cards = replacements(rewritten[2])[:3]
    assert cards[0].replace(" ", "") == cards[1] != cards[2]
    assert list(map(passes_luhn, cards)) == [True, True, False]
    assert all(
        int(octet) < 256 for ip in replacements(rewritten[3]) for octet in ip.split(".")
    )


def test_name_surrogates_preserve_gender_script_and_shared_surnames(rewritten):
    female_name, family_name, male_name, *later_mentions = replacements(rewritten[4])
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert later_mentions == [family_name, family_name, female_name] and re.fullmatch(
        "[A-Z][a-z]{6}", family_name
    )
    female_name, female_surname, male_name, male_surname = replacements(rewritten[5])
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]{4}ов", male_surname)
        and female_surname == f"{male_surname}а"
    )
    female_name, surname = replacements(rewritten[6])
    assert female_name in GIVEN_NAMES["greek", "female"] and re.fullmatch(
        "[Α-Ω][α-ω]{6}ου", surname
    )


def test_detects_surnames_after_initials_or_particles_and_in_uppercase(rewritten):
    _, quibble, john, *_ = replacements(rewritten[4])
    hans, snarf, grumble = replacements(rewritten[8])[2:5]
    assert rewritten[8].text == (
        f"{john} F. {quibble}, {hans} von {snarf} and Dr. O'{grumble} met. "
        f"{quibble.upper()} WON, said the PRESS."
    )


def test_detects_multiword_names_in_full(spark, tmp_path):
    cases = {
        "Dr. John Paul Quibble left. Then it rained.": "John Paul Quibble",
        "Juan Carlos Quíbblez Snárfez": "Juan Carlos Quíbblez Snárfez",
        "Ms. Anna-Maria Quibble-Snarf-Grumble von Zorp": "Anna Maria Quibble Snarf Grumble Zorp",
        "Prof. A. B. C. van der Snarf": "Snarf",
        "Mr. John Quibble Dr. Snarf and Herr Prof. Dr. Grumble": "John Quibble Snarf Grumble",
        "John Paul Quibble Room4": "John Paul Quibble",
        "Dr. " + "Quibble " * 5000 + "Snarf": "Quibble " * 5000 + "Snarf",
    }
    mentions = [[] for _ in cases]
    for row in (
        find_mentions(documents(spark, tmp_path, make_document_rows(cases)))
        .sort("start")
        .collect()
    ):
        mentions[row.doc.doc_id].append(row.mention)
    assert mentions == [words.split() for words in cases.values()]


def test_replaces_pii_in_unsegmented_script_and_preserves_surrounding_text(rewritten):
    email = replacements(rewritten[0])[0]
    phone = replacements(rewritten[1])[1]
    sentence, _, address = rewritten[9].text.partition("。")
    assert sentence == f"请写信给{email}或者致电{phone}谢谢"
    assert re.fullmatch(r"[\u4e00-\u9fff]{2}@[\u4e00-\u9fff]{2}\.example", address)


def test_ipv6_and_iban_surrogates_are_well_formed(rewritten):
    compressed, uppercase, full = replacements(rewritten[10])
    assert (
        uppercase == compressed.upper() and "::" in compressed and full.count(":") == 7
    )
    assert {
        ipaddress.ip_address(address).version for address in (compressed, full)
    } == {6}

    spaced_iban, compact_iban, gb_iban = replacements(rewritten[11])
    assert (
        mask_text(spaced_iban) == "DE00 0000 0000 0000 0000 00"
        and spaced_iban.replace(" ", "") == compact_iban
    )
    assert re.fullmatch(r"GB\d\d[A-Z]{4}\d{14}", gb_iban)
    for iban in (compact_iban, gb_iban):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_street_address_surrogates_preserve_format_and_street_suffix(rewritten):
    address, other_address, repeated_address = replacements(rewritten[12])
    assert address == repeated_address and re.fullmatch(
        r"[1-9]\d [A-Z][a-z]{2} [A-Z][a-z]{6} Street", address
    )
    assert re.fullmatch("[1-9] [A-Z][a-z]{4} Rd", other_address)
    assert not re.search("Quibble|Snarf", rewritten[12].text)


def test_edge_case_rows_use_corpus_wide_surrogate(rewritten):
    expected = [row[:2] for row in make_edge_case_rows(replacements(rewritten[0])[0])]
    assert_same_rows([row[:2] for row in rewritten[len(TEXTS) :]], expected)


def test_surrogates_are_unique_despite_collisions_and_deterministic_per_key(spark):
    """The input uses 60 of the 100 possible values in this format, so most candidate surrogates collide."""
    numbers = [f"5{number:02}" for number in range(60)]
    entities_df = spark.createDataFrame(
        [("phone", n) for n in numbers], "kind string, entity string"
    )
    surrogate_map = dict(
        collect_rows(
            assign_surrogates(entities_df, "one").select("entity", "surrogate")
        )
    )
    assert (
        sorted(surrogate_map) == numbers
        and len({*numbers, *surrogate_map.values()}) == 120
    )

    single_entity_df = spark.createDataFrame(
        [("phone", "0175550113")], entities_df.schema
    )
    surrogates = [
        assign_surrogates(single_entity_df, key).first().surrogate
        for key in ("one", "one", "two")
    ]
    assert surrogates[0] == surrogates[1] != surrogates[2]
