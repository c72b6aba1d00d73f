"""PII tests against reference regexes and held-out texts. All addresses, numbers and credentials are synthetic."""

import re
import time
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from residua.llm import pii, queries
from residua.llm.boosting import fit_forest
from residua.llm.pii import fit_pii_model, redact, with_pii_spans
from residua.llm.pii_candidates import find_candidate_spans, find_certain_spans
from residua.llm.pii_examples import example_text, generate_example_texts
from tests.llm import personal_samples, secret_samples
from tests.llm.support import collect_multiset, read_table_rows, with_clashing_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_example_texts(spark))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (_aé01",
                "a@b.c",
                "1.2.3",
                "255",
                "256",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
def test_certain_spans_match_reference_regexes(parts):
    assert find_certain_spans("".join(parts)) == reference_spans("".join(parts))


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "a.",
        "+",
        "a@",
        "a=",
        "a dot ",
        "A:",
        "+1(",
        "0.",
        "://a:",
        "&a=",
        "-----BEGIN A-----",
        "-",
        ".",
    ],
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + " 1.2.3.4 @ ="
    start_time = time.process_time()
    assert find_certain_spans(text)[-1].kind == "ip"
    find_candidate_spans(text)
    assert time.process_time() - start_time < 10


def test_held_out_precision_and_recall(model):
    texts, gold_spans = zip(*map(example_text, range(10**6, 10**6 + 500)))
    n_expected = n_covered = n_predicted = n_correct = 0
    for expected, detected in zip(gold_spans, model.find(list(texts))):
        predicted = [span for span, is_certain in detected.items() if not is_certain]
        n_expected = n_expected + len(expected)
        n_predicted = n_predicted + len(predicted)
        n_covered += sum(
            any(span.start <= gold.start and gold.end <= span.end for span in detected)
            for gold in expected
        )
        n_correct += sum(
            any(span.start < gold.end and gold.start < span.end for gold in expected)
            for span in predicted
        )
    assert n_covered / n_expected > 0.95 and n_correct / n_predicted > 0.95


def test_hand_written_sentences(spark, model):
    expected = {
        "😀 Write to jo@example.org or jo [at] example [dot] org today.": "😀 Write to [EMAIL] or [EMAIL] today.",
        "Ring us on (212) 555-0142, or mobile: 2125550143.": "Ring us on [PHONE], or mobile: [PHONE].",
        "From 192.0.2.17 4111111111111111 was charged.": "From [IP] [CARD] was charged.",
        "Log in with password=9f3c1b7e55aa02d4c8 please": "Log in with password=[SECRET] please",
        "Their SSN is 219-09-9999 now": "Their SSN is [NATIONAL_ID] now",
        "Pay to DE89 3704 0044 0532 0130 00 by Friday": "Pay to [BANK_ACCOUNT] by Friday",
    }
    non_pii_texts = [
        "Your order 2125550143 left on 2021-03-14 at 12:30:45.",
        "Fixed in commit 3f786850e387550fdab836ed7e6dc881de23001b, version 10.4.1182.",
        "Note: everything in the years 1990-2005 is under the Apache License, Version 2.0.",
    ]
    expected |= dict(zip(non_pii_texts, non_pii_texts))
    docs = spark.createDataFrame(
        zip(expected, expected), "original string, text string"
    )
    assert dict(redact(docs, model).collect()) == expected


@pytest.mark.parametrize(
    "prefix",
    "gho_ ghp_ ghs_ ghu_ sk- sk_ xoxa- xoxb- xoxp- eyJ AKIA ASIA QWZX mv/QWZX".split(),
)
def test_key_without_digits_is_candidate_with_known_prefix_or_four_uppercase_letters(
    prefix,
):
    # These keys are synthetic test data.
    key = (prefix + "qhZtrkWbnxYdmfLpvsGc")[:20]
    assert find_candidate_spans(f"😀 é {key} here") == [("secret", 4, 24)]
    assert (
        find_candidate_spans(f"😀 é {key[:-1]} is a state-of-the-art-looking word")
        == []
    )


def test_keys_without_digits_are_detected_and_redacted_in_prose(spark, model):
    # These keys are synthetic test data.
    bodies = (
        "qhZtrkWbnxYdmfLpvsGcjwKeuaRziToyBhNx",
        "VbnQWZXkrtMdyLPsohGcaJweUfiKxzTmqHEl",
    )
    keys = [key for body in bodies for key in ("sk-" + body[:32], "ghp_" + body)]
    templates = ("We pasted {} into the chat.", "Authorization: Bearer {}", "{}")
    rows = [
        (template, key, template.format(key)) for template in templates for key in keys
    ]
    docs = spark.createDataFrame(rows, "sentence string, key string, text string")
    for row in redact(with_pii_spans(docs, model), model).collect():
        start = row.sentence.index("{}")
        assert row.spans == [("secret", start, start + len(row.key), False)]
        assert row.text == row.sentence.format("[SECRET]")


def redact_texts(model, texts):
    return [
        pii._redact_text(text, list(spans))
        for text, spans in zip(texts, model.find(texts))
    ]


@pytest.mark.parametrize("name", secret_samples.KEY_FORMATS)
def test_keys_in_unseen_formats_are_fully_redacted(model, name):
    rng = Random(0)
    templates = secret_samples.SENTENCES * 50
    redacted = redact_texts(
        model,
        [template.format(secret_samples.key(name, rng)) for template in templates],
    )
    assert (
        np.mean(
            [
                text == template.format("[SECRET]")
                for text, template in zip(redacted, templates)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("kind", personal_samples.SENTENCES)
def test_each_pii_kind_is_fully_redacted_in_english_sentences(model, kind):
    rng = Random(0)
    templates = personal_samples.SENTENCES[kind] * 100
    redacted = redact_texts(
        model,
        [template.format(personal_samples.value(kind, rng)) for template in templates],
    )
    assert (
        np.mean(
            [
                text == template.format(f"[{kind.upper()}]")
                for text, template in zip(redacted, templates)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("form", personal_samples.NON_PII_TEMPLATES)
def test_hard_negatives_in_english_sentences_are_not_redacted(model, form):
    rng = Random(0)
    texts = [personal_samples.fill_template(form, rng) for _ in range(50)]
    assert (
        np.mean(
            [
                redacted == original
                for redacted, original in zip(redact_texts(model, texts), texts)
            ]
        )
        >= 0.95
    )


def test_pem_private_keys_and_jwts_are_fully_redacted(model):
    rng = Random(0)
    labels = (
        "PRIVATE KEY",
        "RSA PRIVATE KEY",
        "ENCRYPTED PRIVATE KEY",
        "PGP PRIVATE KEY BLOCK",
    )
    secrets = [secret_samples.generate_pem_block(label, rng) for label in labels * 5]
    secrets += [
        secrets[0].replace("\n", "\\n"),
        secrets[1].replace("\n", "\nProc-Type: 4,ENCRYPTED\n\n", 1),
    ]
    secrets += [
        "\n".join(secrets[2].split("\n")[:3]),
        *(secret_samples.generate_jwt(rng) for _ in range(50)),
    ]
    for template in (
        *secret_samples.SENTENCES,
        '"private_key": "{}",',
        "after commit {} failed",
    ):
        assert set(
            redact_texts(model, [template.format(secret) for secret in secrets])
        ) == {template.format("[SECRET]")}


@pytest.mark.parametrize(
    "password", ["hunter2", "Tr0ub4dor$3", "xK9vLq27RmWz", "Summer2019!"]
)
def test_passwords_in_urls_config_and_prose_are_redacted(model, password):
    templates = [
        "Open postgres://admin:{}@localhost/db now",
        "REDIS=redis://:{}@cache:6379",
        "My password is {}.",
    ]
    templates += [
        "dbPassword = '{}'",
        "https://example.org/login?user=jo&password={}&next=home",
    ]
    assert redact_texts(model, [t.format(password) for t in templates]) == [
        t.format("[SECRET]") for t in templates
    ]


def test_non_pii_is_not_redacted_even_after_context_keywords(model):
    texts = [
        "The key: understanding how the parts fit together. Her secret: patience, mostly.",
        "primary key = customer_id",
        "Call 1990-2005 the golden years.",
        "The password is required, and the token: expired.",
        "token = self.next_token() and api_key = os.environ['API_KEY']",
        "password: ${DB_PASSWORD} in postgres://admin:${DB_PASSWORD}@localhost/db",
        "An sk-learn-compatible-estimator calls AbstractSingletonProxyFactoryBean.getObjectType twice.",
        "Raise MAX_CONCURRENT_HTTP2_STREAMS, then read https://example.org/blog/2019/how-we-scaled-our-database",
        "Install numpy-1.26.4-cp312-cp312-manylinux_2_17_x86_64.whl first.",
        secret_samples.generate_pem_block("CERTIFICATE", Random(0)),
    ]
    assert redact_texts(model, texts) == texts


def test_calibrated_thresholds_match_grid_search(spark):
    rng = np.random.default_rng(0)
    features = rng.random((900, 1), np.float32)
    labels = (
        rng.random(900) < np.where(np.arange(900) % 3, 1.3 * features[:, 0], 0.2)
    ).astype(int)
    forest = fit_forest(features, labels, n_trees=8, depth=2)
    kinds = np.array(["ip", "card", "secret"] * 300)
    rows = zip(kinds.tolist(), features.tolist(), labels.tolist())
    thresholds = pii._calibrate(
        spark.createDataFrame(rows, "kind string, features array<float>, label int"),
        forest,
        0.85,
    )

    def count_errors(kind, threshold):
        y_pred = forest.probabilities(features[kinds == kind]) >= threshold
        y_true = labels[kinds == kind]
        return (
            (y_pred != y_true).sum()
            if y_true[y_pred].sum() >= 0.85 * y_pred.sum()
            else np.inf
        )

    assert thresholds["ip"] == thresholds["email"] == np.inf and thresholds["card"] < 1
    for kind in ("ip", "card", "secret"):
        assert count_errors(kind, thresholds[kind]) == min(
            count_errors(kind, step / 100) for step in range(101)
        )


def test_edge_case_rows_and_empty_tables(spark, odd_docs, model):
    docs = with_clashing_columns(odd_docs)
    assert collect_multiset(redact(docs, model)) == collect_multiset(docs)
    assert [row.spans for row in with_pii_spans(docs, model).collect()] == [
        []
    ] * docs.count()
    assert redact(docs.limit(0), model).isEmpty()
    untrained = fit_pii_model(generate_example_texts(spark, 0))
    assert untrained.find(["a@b.c, call 212-555-0142"]) == [{("email", 0, 5): True}]


def test_sample_output_includes_all_certain_spans_and_credentials(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    for row in queries.personal_data(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        base_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
        injected = re.finditer(
            r'(?P<secret>(?<=password=)\w+|(?<=token = ")\w+|AKIA\w{16})|(?P<card>\b4\d{15}\b)',
            text,
        )
        extra_spans = [
            f"{match.lastgroup}:{match.start()}:{match.end()}" for match in injected
        ]
        assert set(row.spans.split(",")) - {""} == {*base_spans, *extra_spans}
    assert not texts
