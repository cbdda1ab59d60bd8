"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re

from roadpulse.llm import entities, pii, queries
from tests.llm.corpus import (
    frame,
    kept_clashes,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
)

KEY = b"made up for the test"
MENTIONS = [
    ("email", "Jo.Doe42@mail.example.com"),
    ("phone", "+1 (415) 555-0134"),
    ("phone", "+49 30 5550 1234"),
    ("phone", "+٤٩ ٣٠ ٥٥٥٠ ١٢٣٥"),
    ("card", "4111 1111 1111 1111"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8::8a2e:7334"),
    ("national_id", "900-12-3456"),
    ("secret", "AKIA" + "MADEUP23" * 2),
]


def detect_pii(text):
    mentions = entities.find_mentions(text, list(entities.ENTITY_TYPES), names=True)
    return [(entity_type, text[start:end]) for start, end, entity_type, _ in mentions]


def shape(text):
    return re.sub(
        "[٠-٩]",
        "٩",
        re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text))),
    )


def is_non_card_number(value):
    """Return True for a 16-digit string with an invalid card prefix or Luhn checksum."""
    if not (value.isdigit() and len(value) == 16):
        return False
    doubled = value[::2].translate(str.maketrans("0123456789", "0246813579"))
    return value[0] not in "23456" or sum(map(int, doubled + value[1::2])) % 10 > 0


def surrogates_in(row):
    return [row.text[span.start : span.end] for span in row.replaced]


def test_ignores_text_that_only_resembles_pii():
    text = "Apache License 2.0, 1.2.3.4.5, 300.1.1.1, 4111111111111112, 2025-03-07 12:30:45, a@b"
    assert detect_pii(f"{text}, secret: ingredients, Anna said") == []


def test_detects_adjacent_mentions_separately():
    for mentions in (MENTIONS, MENTIONS[::-1]):
        assert detect_pii(" ".join(text for _, text in mentions)) == mentions


def test_surrogates_preserve_type_and_format_and_depend_on_key(spark):
    docs = frame(
        spark, [(n, f"🙂 see {text}, then") for n, (_, text) in enumerate(MENTIONS)]
    )
    rows = sorted(pii.replace_personal_data(docs, KEY).collect())
    for row, (entity_type, mention) in zip(rows, MENTIONS, strict=True):
        (surrogate,) = surrogates_in(row)
        assert row.text == f"🙂 see {surrogate}, then" and surrogate != mention
        assert shape(surrogate) == shape(mention) and detect_pii(surrogate) == [
            (entity_type, surrogate)
        ]
    other_key_rows = pii.replace_personal_data(docs, b"another").collect()
    assert not {row.text for row in rows} & {row.text for row in other_key_rows}


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "Anna Weber met John Weber. Ms. WEBER left, and Anna called Dr. Okafor.",
        "Ольга Смирнова и Иван Петров",
        "4111111111111111 or a.b@example.org, password=0123abcd4567",
        '4111-1111-1111-1111 or A.B@EXAMPLE.ORG, token = "0123abcd4567"',
    ]
    rows = sorted(
        pii.replace_personal_data(frame(spark, enumerate(texts)), KEY).collect()
    )
    latin, cyrillic, plain, formatted = map(surrogates_in, rows)
    anna, weber, john, weber_again, weber_upper, anna_again, okafor = latin
    assert (anna_again, weber_again, weber_upper) == (anna, weber, weber.upper())
    assert len({anna, weber, john, okafor, "Anna", "Weber", "John", "Okafor"}) == 8
    name_classes = [
        (script, gender)
        for script in ("latin", "cyrillic")
        for gender in ("female", "male")
    ]
    for name, name_class in zip([anna, john, *cyrillic[::2]], name_classes):
        assert name in entities.GIVEN_NAMES[name_class].split()
    assert re.fullmatch("[А-Я][а-я]{4}ова [А-Я][а-я]{3}ов", " ".join(cyrillic[1::2]))
    assert [formatted[0].replace("-", ""), formatted[1].lower(), formatted[2]] == plain


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    values = [
        f"{a}.{b}.{c}.{d}"
        for a in "123"
        for b in "123456789"
        for c in "123456"
        for d in "123456"
    ]
    mentions = frame(
        spark, [("ipv4", value) for value in values * 2], "kind string, value string"
    )
    mapping_rows = pii.assign_surrogates(mentions, KEY).collect()
    assert sorted(row.value for row in mapping_rows) == values
    assert len({row.surrogate for row in mapping_rows} - set(values)) == len(values)
    assert any(
        row.surrogate != entities.generate_surrogate(KEY, "ipv4", row.value, 0)
        for row in mapping_rows
    )


def test_handles_edge_case_rows(spark):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1)),
        (3, "a" * 100_000 + "@" + "1." * 50_000),
    ]
    pii_rows = [
        (None, "a@example.org"),
        *[(4, generate_text(2, 200_000) + " a@example.org")] * 2,
    ]
    docs = with_conflicting_columns(
        frame(spark, clean_rows + pii_rows), "replaced", "serial"
    )
    rows = pii.replace_personal_data(docs, KEY).collect()
    assert sorted_tuples(row[:2] for row in rows if not row.replaced) == sorted_tuples(
        clean_rows
    )
    surrogates = [text for row in rows for text in surrogates_in(row)]
    assert (
        len(surrogates) == 3
        and len(set(surrogates)) == 1
        and all(map(kept_clashes, rows))
    )


def test_replaces_only_pii_in_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{3}-\d{4}|\d{16}|\d+(?:\.\d+){3}|AKIA\w+|[0-9a-f]{18,}"
    )
    rows = queries.personal_data_replaced(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.replaced for row in rows)
    for row in rows:
        pii_values = [
            value
            for value in pii_pattern.findall(texts[row.doc_id])
            if not is_non_card_number(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == texts[row.doc_id]
