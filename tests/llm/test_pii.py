"""Tests for PII detection. All addresses, numbers and credentials here are synthetic."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portalyard.llm import pii, queries
from portalyard.llm.pii.boosting import fit_trees
from portalyard.llm.pii.candidates import find_rule_based_spans, generate_candidates
from portalyard.llm.pii.examples import generate_synthetic_examples
from tests.llm import brute_force

FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "-",
    " ",
    "+",
    "1",
    "25",
    "0256",
    "1.2.",
    "(",
    ")",
    "4111 1111 ",
    "00000",
    "é",
    "٣",
]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_are_leftmost_valid_matches(text):
    assert sorted(
        find_rule_based_spans(text), key=lambda span: span.start
    ) == brute_force.standard_personal_data(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 ann@example.org, 10.0.0.1.", "😀 [EMAIL], [IP]."),
        (
            "Write to ann.lee [at] example [dot] org today",
            "Write to [SPELLED_EMAIL] today",
        ),
        ("Call me on (415) 555-0142.", "Call me on [LOCAL_PHONE]."),
        ("phone: 4155550142", "phone: [LOCAL_PHONE]"),
        ("4111111111111111 5500005555555559", "[CARD_LIKE] [CARD_LIKE]"),
        ("my card number 4111 1111 1111 1112", "my card number [CARD_LIKE]"),
        ("SSN 123-45-6789", "SSN [NATIONAL_ID]"),
        ("pay to DE89 3704 0044 0532 0130 00 soon", "pay to [IBAN] soon"),
        ("seen at 2001:db8:85a3::8a2e:370:7334 today", "seen at [IPV6] today"),
        ('token = "0123456789abcdef0123456789abcdef01234567"', 'token = "[SECRET]"'),
        ('password = "hunter"', 'password = "[SECRET]"'),
        ("password: Tr0ub4dor!x", "password: [SECRET]"),
        ("secret='" + "aB3+" * 80 + "'", "secret='[SECRET]'"),
        (
            "Jane Doe, 12 Mill Lane, Leeds, born 3 May 1980",
            "[NAME], [ADDRESS], born [BIRTH_DATE]",
        ),
        ("commit 0123456789abcdef0123456789abcdef01234567", None),
        ("order 4155550142 of 2024-03-01 at 12:30:45", None),
        ("it was 1234567890123456 in all, version 2.0", None),
    ],
)
def test_redacts_based_on_format_and_context(detector, text, redacted):
    assert pii.redact(text, detector.find(pa.array([text]))[0]) == (redacted or text)


def test_held_out_precision_recall_and_calibration(detector):
    texts, gold_spans = zip(*generate_synthetic_examples(3000, seed=99))
    predictions = [bool(spans) for spans in detector.find(pa.array(texts))]
    true_positives = sum(
        predicted and bool(spans) for predicted, spans in zip(predictions, gold_spans)
    )
    assert (
        true_positives / sum(predictions) > 0.97
        and true_positives / sum(map(bool, gold_spans)) > 0.95
    )
    features, labels = zip(
        *(
            (row, span in spans)
            for text, spans in zip(texts, gold_spans)
            for span, row in generate_candidates(text)
        )
    )
    assert np.mean((detector.probabilities(np.array(features)) - labels) ** 2) < 0.02


# Handwritten examples, independent of the detector's training templates. PII spans are delimited by « and ».
UNSEEN_FORMS = """\
Please forward this to Mrs. «Okonkwo-Bright» before noon.
Hello, my name is «Siobhan O'Malley» and I rent the flat upstairs.
Patient: «Rüdiger van Hoogen»; DOB: «7/14/1962»
Sehr geehrter Herr «Wachtelberg», vielen Dank.
Kind regards, «Tom McAllister»
The claimant, «Priya Ramanathan» (born «23rd of March 1991»), appealed.
«Luc Perrault», «48 avenue des Tilleuls, 69003 Lyon»
Elle est née le «1er février 1975» à Nantes.
Fecha de nacimiento: «9 de agosto de 2001»
Sie wurde geboren am «30.11.1954» und wohnt in der «Lindenallee 7b, 04109 Leipzig».
Ship it to «1600 Old Cedar Mill Road» by Friday.
She lives at «221B Alder Street».
Vive en «Avenida del Olmo 14».
DB_PASSWORD=«s3cr3t-Sauce»
mysql --user root --password=«Winter2031?» --host db
{"api_key": "«zq81-KK20-mm77»", "debug": true}
Das Passwort: «blau#Wal99»
The wifi passphrase is «purple_otter_42».
Authorization: Bearer «9f8Kq2LmZx71TTabVc03PpRs55»
Reach the night desk, tel. «020 7946 0958», at any hour.
Mobile: «0171 5550199»
Fax «(212) 555-0188» or write.
Drop a line to «m.ortiz(at)example(dot)net».
Her social security no. is «219-09-9999».
IBAN: «GB82 WEST 1234 5698 7654 32»
Amex «3782.822463.10005» expires soon.
The client at «2001:db8:0:1:1:1:1:1» logged in twice.
Dr «Hélène Marchand» will see you now.
The United Nations met in New York on 14 March 2019.
The key is patience, and the secret is practice.
See Chapter 12, Table 3 and Figure 4b for details.
Apollo 11 landed on July 20, 1969.
Release Notes for version 3.14.2 were updated 2023-10-05.
Password: required for all guests.
We sold 250 Blue Widgets in the Second Quarter.
The Royal Shakespeare Company opens with Twelfth Night.
Invoice 20240117 is due on 01/02/2024.
Wall Street closed higher on Monday.
"""


def test_recall_and_precision_on_unseen_formats(detector):
    n_gold = n_recalled = n_pred = n_correct = 0
    for line in UNSEEN_FORMS.splitlines():
        matches = enumerate(re.finditer("«.*?»", line))
        gold = [
            set(range(match.start() - 2 * n, match.end() - 2 * n - 2))
            for n, match in matches
        ]
        predicted = [
            set(range(*span[1:]))
            for span in detector.find(pa.array([re.sub("[«»]", "", line)]))[0]
        ]
        n_gold = n_gold + len(gold)
        n_recalled = n_recalled + sum(g <= set().union(*predicted) for g in gold)
        n_pred = n_pred + len(predicted)
        n_correct = n_correct + sum(any(p & g for g in gold) for p in predicted)
    assert n_recalled >= 0.9 * n_gold and n_correct >= 0.9 * n_pred


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.95


def test_detection_runs_in_linear_time_on_long_repetitive_input(detector):
    start_time = time.thread_time()
    detector.find(
        pa.array(
            [
                unit * 60_000 + " 1@"
                for unit in ("a", "1", "1 ", "a.", "1.", "+1", "a:", "a-", "a@")
            ]
        )
    )
    assert time.thread_time() - start_time < 20


def test_personal_data_report_matches_brute_force(spark, corpus):
    texts = dict(corpus.documents)
    rows = queries.personal_data(spark, corpus.folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.standard_personal_data(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in pii.RULE_BASED_KINDS
        )
        assert row.base_sha256 == brute_force.sha256(",".join(serialized)) and set(
            serialized
        ) <= set(row.spans.split(","))
