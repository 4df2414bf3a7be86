"""Test PII detection and surrogate generation. All names and numbers are fictitious."""

import ipaddress
import random
import re
import unicodedata
from collections import Counter
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pricetide.llm.pii.detect import Detector, iban_remainder, luhn_remainder
from pricetide.llm.pii.names import COMMON_NAMES
from pricetide.llm.pii.permutation import KeyedPermutation
from pricetide.llm.pii.replace import replace_personal_data
from pricetide.llm.pii.surrogates import SurrogateGenerator
from tests.llm.corpus import (
    to_row_multiset,
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_extra_columns,
)

KEY = b"made up for the test"
DETECTOR = Detector(COMMON_NAMES)

EXAMPLES = [
    ("email", "pat.doe+7@mail3.example.com"),
    ("email", "王小明@例子.中国"),
    ("phone", "+1 (017) 555-0142"),
    ("phone", "202-555-0199"),
    ("phone", "+49 30 5550 1234"),
    ("phone", "020 7946 0958"),
    ("phone", "01 99 00 12 34"),
    ("ipv4", "203.0.113.77"),
    ("ipv6", "2001:db8::8a2e:7334"),
    ("card", "4111 1111 1111 1111"),
    ("card", "0759539412582376"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "078-05-1120"),
    ("person", "Mary K. O'Leary"),
    ("person", "Peter van der Quill"),
    ("person", "Carlos García López"),
    ("person", "Mary\xa0Quill"),
    ("person", "Ольга Петрова"),
    ("person", "Νίκος Παπαδόπουλος"),
]


def make_surrogates(entities, key=KEY):
    return SurrogateGenerator(key, COMMON_NAMES).replacements(entities)


def detect_entities(text):
    return [(kind, text[start:end]) for start, end, kind in DETECTOR.entities(text)]


def get_unicode_scripts(text):
    return {unicodedata.name(char).split()[0] for char in text if char.isalpha()}


@pytest.mark.parametrize(("kind", "value"), EXAMPLES)
def test_entity_is_detected_and_surrogate_preserves_format(kind, value):
    assert detect_entities(f"see ({value}).") == [(kind, value)]
    prefilter_pattern = (
        DETECTOR.person_hint if kind == "person" else DETECTOR.identifier_hint
    )
    assert pc.match_substring_regex(pa.scalar(value), prefilter_pattern).as_py()

    (surrogate,) = make_surrogates([(kind, value)])
    assert surrogate != value and detect_entities(surrogate) == [(kind, surrogate)]
    assert get_unicode_scripts(surrogate) == get_unicode_scripts(value)
    if kind != "person":
        formats = {
            re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", text))
            for text in (value, surrogate)
        }
        assert len(formats) == 1
    assert make_surrogates([(kind, value)], b"another key") != [surrogate]


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0. and 1.2.3.4.5 or 999.1.1.1 on 2021-03-04 at 12:30:45",
        'token = "04dbebab1234567890123456aa9ac699e1188f962", order 1234567890123',
        "DE00 3704 0044 0532 0130 00, lib@1.2.3, Apache License, Mary had a lamb",
        "Totals 120 250 300 4000, 250 300 4000 120 and 01 02 03 04 05 06",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert detect_entities(text) == []


@pytest.mark.parametrize(
    ("before", "kind", "value", "after"),
    [
        ("pay ", "iban", "BE68 5390 0754 7034", " EUR 100"),
        ("ref AB12 ", "card", "4111 1111 1111 1111", ""),
        ("ssh root@", "ipv4", "203.0.113.77", ""),
        ("卡号", "card", "4111111111111111", "已过期"),
        ("请联系", "email", "pat@example.com", "谢谢"),
        ("host_", "ipv4", "203.0.113.77", "_log"),
        ("call ", "phone", "202-555-0199", "x12"),
        ("call ", "phone", "202 555 0199", "."),
    ],
)
def test_detects_exact_identifier_span_in_surrounding_text(before, kind, value, after):
    assert detect_entities(before + value + after) == [(kind, value)]


def test_national_and_international_phone_formats_get_consistent_surrogates():
    national, international = make_surrogates(
        detect_entities("01 99 00 12 34 or +33 1 99 00 12 34")
    )
    assert international == "+33 " + national.removeprefix("0")


def test_infers_gender_of_unknown_given_name_from_title():
    text = "Mrs. Zelda Fitz met Herr Dr. Boris Quill and г-жа Зоя Петрова. Zelda left."
    generator = SurrogateGenerator(KEY, COMMON_NAMES)
    surrogates = generator.replacements(detect_entities(text), DETECTOR.genders(text))
    mrs_name, herr_name, cyrillic_name, repeated_name = (
        name.split()[0] for name in surrogates
    )
    assert {mrs_name, cyrillic_name} <= set(sum(COMMON_NAMES.female, ()))
    assert herr_name in sum(COMMON_NAMES.male, ())
    assert repeated_name == mrs_name and get_unicode_scripts(cyrillic_name) == {
        "CYRILLIC"
    }


def test_surrogates_have_valid_checksums_and_preserve_prefixes():
    surrogates = dict(zip((value for _, value in EXAMPLES), make_surrogates(EXAMPLES)))
    assert (
        luhn_remainder(card := surrogates["4111 1111 1111 1111"]) == 0
        and card[0] == "4"
    )
    assert (
        iban_remainder(iban := surrogates["DE89 3704 0044 0532 0130 00"]) == 1
        and "DE" in iban
    )
    assert surrogates["+49 30 5550 1234"].startswith("+49 ")
    assert ipaddress.ip_address(surrogates["203.0.113.77"])


def test_name_surrogates_preserve_gender():
    for pool in COMMON_NAMES.given:
        assert sorted(
            make_surrogates([("person", name)])[0] for name in pool
        ) == sorted(pool)
    female_surname, male_surname = make_surrogates(
        [("person", "Петрова"), ("person", "Petrov")]
    )
    assert female_surname.endswith("ова") and male_surname.endswith("ov")


def test_mentions_of_same_entity_get_consistent_surrogates():
    text = "Dr. Jane Quill (jane.quill@x.org, +1 202 555 0199). QUILL and Jane: (202) 555-0199"
    full_name, email, phone, surname, given_name, local_phone = make_surrogates(
        detect_entities(text)
    )
    assert full_name == f"{given_name} {surname.title()}" and surname.isupper()
    assert email.startswith(f"{given_name}.{surname}@".lower())
    assert re.sub(r"\D", "", phone) == "1" + re.sub(r"\D", "", local_phone)


@pytest.mark.parametrize(
    "entities",
    [
        [("person", name) for name in COMMON_NAMES.given[0]],
        [("person", name) for name in COMMON_NAMES.given[0][::2]],
        [
            ("ipv4", f"1.{a}.{b}.{c}")
            for a in range(10)
            for b in range(10)
            for c in range(10)
        ],
        [
            ("email", f"{letter}{digit}@x.org")
            for letter in "aeiou"
            for digit in range(10)
        ],
    ],
)
def test_no_surrogate_collisions_in_dense_value_spaces(entities):
    surrogates = set(make_surrogates(entities))
    assert len(surrogates) == len(entities)
    assert not surrogates & {value for _, value in entities}


@pytest.mark.parametrize("size", [1, 2, 9, 10, 1000])
def test_keyed_permutation_forms_single_cycle(size):
    permutation = KeyedPermutation(KEY, "test", size)
    cycle = [0, *permutation.followers(0)]
    assert sorted(cycle) == list(range(size))
    assert [
        successor
        for number in cycle
        for successor in islice(permutation.followers(number), 1)
    ][:-1] == cycle[1:]


def test_replacement_changes_only_entities_and_is_consistent_across_documents(spark):
    rng = random.Random(3)
    pii_rows = [
        (
            doc_id,
            f"{generate_prose(rng, size)} \U0001f642 {value} {generate_prose(rng, 5).lower()}",
        )
        for doc_id, (_, value) in enumerate(EXAMPLES)
        for size in (0, 5000)
    ]
    docs_df = with_extra_columns(
        documents(spark, make_edge_case_rows() + pii_rows), ["outcome", "entities"]
    )
    result = replace_personal_data(
        docs_df.withColumn("before", docs_df.text), KEY
    ).toArrow()
    has_no_entities = pc.equal(pc.list_value_length(result["entities"]), 0)
    assert to_row_multiset(result.filter(has_no_entities), "doc_id", "text") == Counter(
        make_edge_case_rows()
    )
    assert result.num_rows == len(
        make_edge_case_rows() + pii_rows
    ) and extra_columns_preserved(result, ["outcome"])
    for row in result.filter(pc.invert(has_no_entities)).to_pylist():
        ((kind, start, end, old_start, old_end),) = map(dict.values, row["entities"])
        assert (kind, row["before"][old_start:old_end]) == EXAMPLES[row["doc_id"]]
        assert [surrogate := row["text"][start:end]] == make_surrogates(
            [EXAMPLES[row["doc_id"]]]
        )
        assert (
            row["text"]
            == row["before"][:old_start] + surrogate + row["before"][old_end:]
        )


def test_empty_input_returns_no_rows(spark):
    assert not replace_personal_data(documents(spark, []), KEY).collect()
