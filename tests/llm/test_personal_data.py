"""Test PII spans against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from creditloom.llm import queries
from creditloom.llm.personal_data import find_personal_data, redact_personal_data
from creditloom.sources.tables import table_path
from tests.helpers import physical_plan
from tests.llm.corpora import documents, with_edge_case_rows

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@.-+ ()_%1é😀\n",
    *(
        "a",
        "b.c",
        "25",
        "255.",
        "256",
        "007",
        "1.2.3.4",
        "+44 20",
        "7946-0958",
        "x@y.z",
        CARD,
    ),
]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_summary(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    counts = Counter(kind for kind, *_ in spans)
    return (
        doc_id,
        *(counts[kind] for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def detect_spans_by_text(spark, texts):
    spans_by_id = dict(
        find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    )
    return {
        text: [
            (span.kind, text[span.start : span.end], span.score)
            for span in spans_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    }


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)]
    )
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    spans_df = queries.personal_data_spans(spark, str(tmp_path))
    expected = [reference_summary(*row) for row in rows]
    assert all(
        sum(summary[kind_index] for summary in expected) > 50
        for kind_index in (1, 2, 3, 4)
    )
    assert Counter(row[:6] for row in spans_df.collect()) == Counter(expected)
    assert not re.search("Exchange|Python|Arrow", physical_plan(spans_df))


def test_checksums_validate_spans_and_context_adjusts_scores(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    expected = {
        f"my Visa is {CARD}": [("card", CARD, 1.0)],
        f"see {CARD}": [("card", CARD, 0.7)],
        f"{CARD} is the order": [("card", CARD, 0.5)],
        f"card{' ' * 50}{CARD}": [("card", CARD, 0.7)],
        "card 4111 1111 1111 1112": [],
        f"pay {iban}.": [("iban", iban, 0.7)],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE88370400440532013000": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "SSN: 666-45-6789": [],
        "item 123-45-6789": [],
        "call (555) 555-0123": [("local_phone", "(555) 555-0123", 0.6)],
        "call +1 (555) 555-0123": [("phone", "+1 (555) 555-0123", 1.0)],
        "call about part 555-555-0123": [],
        "recall 555-555-0123": [],
    }
    assert detect_spans_by_text(spark, list(expected)) == expected


def test_detects_numbers_adjacent_to_other_digits_and_words(spark):
    unspaced_card = CARD.replace(" ", "")
    phone = "+1 (555) 555-0123"
    iban = "BE68 5390 0754 7034"
    expected = {
        f"{unspaced_card} 12/27": [("unbroken_card", unspaced_card, 0.6)],
        f"{unspaced_card} {unspaced_card}": [("unbroken_card", unspaced_card, 0.6)] * 2,
        f"{phone} {unspaced_card}": [
            ("unbroken_card", unspaced_card, 0.6),
            ("grouped_phone", phone, 0.6),
        ],
        f"card {CARD} 12/27": [("grouped_card", CARD, 0.6)],
        f"figures {CARD} 2027": [],
        f"invoice 2027 {unspaced_card}": [],
        "card 4111111111111112 2027": [],
        f"{iban} BIC ABCDBEBB": [("iban", iban, 0.7)],
        f"{iban} 2027": [("iban", iban, 0.7)],
    }
    assert detect_spans_by_text(spark, list(expected)) == expected


def test_ipv6_detection_requires_valid_group_count(spark):
    compressed = "2001:db8::8a2e:370:7334"
    expanded = "2001:db8:0:0:0:8a2e:370:7334"
    expected = {
        f"[{compressed}]:443": [("ipv6", compressed, 0.7)],
        f"host {expanded}.": [("ipv6", expanded, 1.0)],
        f"{expanded}:1": [],
        "2001:db8::1::2": [],
        "10/Oct/2000:13:55:36": [],
    }
    assert detect_spans_by_text(spark, list(expected)) == expected


def test_repetitive_text_and_many_spans_do_not_overflow_or_hang(spark):
    repetitive_texts = [fragment * 200_000 for fragment in ("a", "1", "1 ", "+1")]
    long_email = "a@b" + ".c" * 100_000
    many_emails = "é a@b.c" * 20_000
    spans_by_text = detect_spans_by_text(
        spark, [*repetitive_texts, long_email, many_emails]
    )
    assert [len(spans) for spans in spans_by_text.values()] == [0, 0, 0, 0, 1, 20_000]
    assert set(spans_by_text[many_emails]) == {("email", "a@b.c", 0.8)}


@pytest.mark.parametrize("count", [0, None])
def test_redaction_replaces_only_detected_spans(spark, count):
    redactions = {
        f"😀 a@b.c\ufeff or {CARD}": "😀 [EMAIL]\ufeff or [CARD]",
        "root@10.0.0.1 ü 10.0.0.2!": "[EMAIL] ü [IP]!",
        "+1 555.123.45.67 ok": "[PHONE] ok",
        "+44 20 7946 0958@b.c ok": "[PHONE] ok",
    }
    df = documents(spark, with_edge_case_rows(list(redactions))[:count])
    expected = [
        row.asDict() | {"text": redactions.get(row.text, row.text)}
        for row in df.collect()
    ]
    assert [row.asDict() for row in redact_personal_data(df).collect()] == expected
    assert find_personal_data(df).count() == len(expected)
