"""Test that validated PII spans match the reference regexes and that the model detects PII the regexes miss.

All names, addresses, numbers and keys here are synthetic test data.
"""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleet_alarms.llm.pii import (
    estimate_reliabilities,
    find_pii,
    fit_pii_model,
    redact_pii,
)
from fleet_alarms.llm.pii_labelers import LABELERS, find_candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    prose,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+-_ (0é٣",
    "a",
    "b.c",
    "1.",
    "255.",
    "256",
    "+1",
    "0000",
    "4111",
    " 1111",
]

REDACTIONS = {
    "😀 write to jo.b@mail.example.org.": "😀 write to [EMAIL].",
    "from 192.0.2.255, not 192.0.2.256": "from [IP], not 192.0.2.256",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "+1 (202) 555-0143 but +1 555": "[PHONE] but +1 555",
    "+1 (202) 555-0143 4012888888881881": "+1 [PHONE] [CARD]",
    "root@10.0.0.1 logged in": "[EMAIL] logged in",
    "please call (202) 555-0143 today": "please call [PHONE] today",
    "mail jo [at] example [dot] org": "mail [EMAIL]",
    "the SSN is 078-05-1120": "the SSN is [NATIONAL_ID]",
    'token = "9f2c4e6a8b0d1f3e5a7c9b1d3f5e7a9c"': 'token = "[SECRET]"',
    "Dear Maria Garcia, welcome": "Dear [NAME], welcome",
    "we met John Smith there": "we met [NAME] there",
    "who lives at 12 Maple Grove Road now": "who lives at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "commit 9f2c4e6a8b0d1f3e5a7c9b1d3f5e7a9c was reverted",
    "the New York Times and Golden Gate",
    "order 123-456-7890 has left",
    "in 1984 Big Brother watched at 12:30:45",
    "version 1.2.3 costs 1,299.00",
]


def passes(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(digits))
    )
    return {
        "email": True,
        "ip": kind == "ip" and all(int(octet) <= 255 for octet in text.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_validated_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    expected = [
        (kind, *match.span()) for kind, match in matches if passes(kind, match[0])
    ]
    assert [span[:3] for span in find_candidates(text) if span.valid] == expected


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "+1 ", "a1-", "ab:", "a[at]", "Aa "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_candidates(unit * 100_000))
    assert time.process_time() - start_time < 10


def test_redacts_pii_and_preserves_other_text(spark):
    unchanged_texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, prose(1)]
    docs_df = make_documents_from_texts(
        spark, [*REDACTIONS, *unchanged_texts]
    ).withColumn("spans", F.lit(1))
    redacted_df = redact_pii(docs_df, fit_pii_model(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *REDACTIONS.values(),
        *unchanged_texts,
    ]


def test_spans_in_long_text_use_code_point_offsets_and_are_ordered_by_kind(spark):
    docs_df = make_documents_from_texts(
        spark, ["😀 call 202-555-0143, 10.0.0.1 " + "x " * 400_000 + "a@b.org", None]
    )
    detections = collect_by_id(find_pii(docs_df, fit_pii_model(docs_df.limit(0))))
    expected = [
        ("email", 800_030, 800_037, True),
        ("ip", 21, 29, True),
        ("phone", 7, 19, False),
    ]
    assert [span[:4] for span in detections[0].spans] == expected
    assert detections[1].spans == []


def test_labeler_accuracies_are_estimated_without_ground_truth():
    rng = np.random.default_rng(0)
    voting_mask = np.array([name != "check_digits" for name in LABELERS])
    accuracies = np.linspace(0.6, 0.95, len(LABELERS))
    true_labels = rng.choice([1, -1], (20_000, 1), p=[0.35, 0.65])
    votes = np.where(
        rng.random((len(true_labels), len(LABELERS))) < accuracies,
        true_labels,
        -true_labels,
    )
    votes *= (rng.random(votes.shape) < 0.7) & voting_mask
    estimated_accuracies, priors = estimate_reliabilities(
        np.zeros(len(votes), int), votes, np.ones(len(votes))
    )
    assert estimated_accuracies[voting_mask] == pytest.approx(
        accuracies[voting_mask], abs=0.02
    )
    assert priors[0] == pytest.approx(0.35, abs=0.02)
