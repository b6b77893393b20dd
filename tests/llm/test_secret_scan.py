"""Test the base rules on handwritten cases and learned formats on held-out keys.

All credentials are synthetic.
"""

import base64
import math
import string

import pytest

from ledgermill.llm.automata import BYTE_TO_CODE, Automaton
from ledgermill.llm.credential_examples import generate_synthetic_credentials
from ledgermill.llm.secret_scan import (
    SecretFormats,
    find_secrets,
    learn_formats,
    label_credentials_by_rules,
)
from tests.llm.corpus import TextGenerator, frame
from tests.support import collect_sorted_rows

CREDENTIALS_SCHEMA = "format string, secret string"
# Prefix, alphabet and length of each synthetic key format.
FORMATS = {
    "service": ("demo_", string.ascii_letters + string.digits, 30),
    "licence": ("LIC-", string.ascii_uppercase + string.digits, 16),
    "digest": ("", "0123456789ABCDEF", 40),
}


def generate_fake_key(generator, format_name):
    prefix, alphabet, length = FORMATS[format_name]
    return prefix + "".join(generator.choices(alphabet, k=length))


def collect_spans_by_row(df):
    rows = collect_sorted_rows(df, "doc_id", "text", "secrets")
    return [
        [(s["kind"], text[s["start"] : s["stop"]]) for s in spans]
        for _, text, spans in rows
    ]


def test_state_merging_recovers_source_automaton():
    generator = TextGenerator(1)
    examples = [
        "K-" + "7" * (1 + int(generator.expovariate(math.log(2)))) for _ in range(3000)
    ]
    automaton = Automaton.infer(examples)

    def probability(text):
        return math.exp(automaton.log_likelihood(text.encode().translate(BYTE_TO_CODE)))

    assert len(automaton.successors) == 4
    assert [probability("K-7"), probability("K-777")] == pytest.approx(
        [1 / 2, 1 / 8], abs=0.02
    )
    assert max(probability("K-"), probability("J-7"), probability("K7")) < 1e-3


def test_learned_formats_detect_held_out_keys_without_false_positives(spark):
    generator = TextGenerator(2)
    labelled_rows = [
        (name, generate_fake_key(generator, name))
        for name in FORMATS
        for _ in range(300)
    ]
    labelled_rows += [
        (None, "x"),
        ("service", None),
        ("service", "not a key"),
        ("rare", "a" * 20),
    ]
    keys = [generate_fake_key(generator, name) for name in FORMATS for _ in range(40)]
    non_secrets = (
        "internationalization AbstractSingletonProxyFactory 2026-03-05_release-notes"
    )
    non_secrets += (
        " /usr/local/share/dict/words MAX_CONNECTIONS_PER_HOST ================"
    )
    rows = [
        (n, f"😀 {generator.prose(30)} {('', 'X=')[n % 2]}{key}, {non_secrets}")
        for n, key in enumerate(keys)
    ]
    documents = frame(spark, rows)
    formats = learn_formats(frame(spark, labelled_rows, CREDENTIALS_SCHEMA), documents)
    assert formats.automata.keys() == FORMATS.keys()
    actual = collect_spans_by_row(find_secrets(documents, formats))
    assert all(spans in ([], [("format", key)]) for spans, key in zip(actual, keys))
    assert sum(map(len, actual)) >= 0.95 * len(keys)


def test_format_learned_from_rule_labels_detects_unlabelled_key(spark):
    generator = TextGenerator(3)
    keys = [generate_fake_key(generator, "service") for _ in range(100)]
    rows = [
        (n, f"{generator.prose(20)} {'token: ' * bool(n)}{key}")
        for n, key in enumerate(keys)
    ]
    documents = frame(spark, rows)
    formats = learn_formats(label_credentials_by_rules(documents), documents)
    expected = [[("assign" if n else "format", key)] for n, key in enumerate(keys)]
    assert collect_spans_by_row(find_secrets(documents, formats)) == expected


def test_detects_published_formats_without_labels_and_ignores_base64_files(spark):
    generator = TextGenerator(4)
    keys = [key for _, key in generate_synthetic_credentials(per_format=10, seed=1)]
    encoded_files = [
        base64.b64encode(generator.randbytes(30 * size)).decode()
        for size in range(1, 91)
    ]
    rows = [
        (n, f"{generator.prose(20)} ({key}) {encoded_files[n]}")
        for n, key in enumerate(keys)
    ]
    documents = frame(spark, rows)
    formats = learn_formats(
        frame(spark, [], CREDENTIALS_SCHEMA),
        documents,
        known=generate_synthetic_credentials(),
    )
    assert collect_spans_by_row(find_secrets(documents, formats)) == [
        [("format", key)] for key in keys
    ]


def test_unprefixed_format_is_not_misclassified_as_encoded_file(spark):
    generator = TextGenerator(5)
    keys = [
        "".join(generator.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(600)
    ]
    documents = frame(
        spark, [(n, f"{generator.prose(400)} {key}") for n, key in enumerate(keys[:60])]
    )
    labelled = frame(spark, [("plain", key) for key in keys[60:]], CREDENTIALS_SCHEMA)
    formats = learn_formats(labelled, documents)
    text_baseline_formats = SecretFormats(formats.automata, formats.ordinary[:2])
    actual = collect_spans_by_row(find_secrets(documents, formats))
    assert any(actual) and actual == collect_spans_by_row(
        find_secrets(documents, text_baseline_formats)
    )


@pytest.mark.parametrize("length", [12, 15])
def test_format_learned_from_short_keys_detects_unlabelled_keys(spark, length):
    generator = TextGenerator(6)
    # Synthetic test keys.
    keys = [generate_fake_key(generator, "service")[:length] for _ in range(220)]
    rows = [
        (n, f"{generator.prose(20)} {'token: ' * (n >= 20)}{key}")
        for n, key in enumerate(keys)
    ]
    documents = frame(spark, rows)
    formats = learn_formats(label_credentials_by_rules(documents), documents)
    actual = collect_spans_by_row(find_secrets(documents, formats))
    assert (
        sum(spans == [("format", key)] for spans, key in zip(actual, keys[:20])) == 20
    )


def test_dotted_keys_are_learned_and_matched_in_full(spark):
    generator = TextGenerator(7)

    def make_jwt_segment(size):
        return base64.urlsafe_b64encode(generator.randbytes(size)).decode().rstrip("=")

    # Synthetic test JWTs.
    keys = [
        f"eyJhbGciOiJIUzI1NiJ9.eyJ{make_jwt_segment(30)}.{make_jwt_segment(32)}"
        for _ in range(220)
    ]
    templates = ["é {}", "{}.", "...{}.Next", "see.{}", "app.X={}.y=1"] * 4 + [
        "token: {}."
    ] * 200
    rows = [
        (n, f"{generator.prose(20)} {templates[n].format(key)}")
        for n, key in enumerate(keys)
    ]
    documents = frame(spark, rows)
    formats = learn_formats(label_credentials_by_rules(documents), documents)
    actual = collect_spans_by_row(find_secrets(documents, formats))
    assert (
        sum(spans == [("format", key)] for spans, key in zip(actual, keys[:20])) == 20
    )


def test_adjacent_dots_do_not_prevent_or_extend_match(spark):
    generator = TextGenerator(8)
    # Synthetic test keys.
    keys = [key for _, key in generate_synthetic_credentials(per_format=2, seed=1)]
    rows = [
        (n, f"{generator.prose(90)} a.{key}.txt é a={key}.b=c")
        for n, key in enumerate(keys)
    ]
    documents = frame(spark, rows)
    dotted_rows = [
        ("dotted", f"v1.{generate_fake_key(generator, 'digest')}") for _ in range(100)
    ]
    labelled = frame(spark, dotted_rows, CREDENTIALS_SCHEMA)
    formats = learn_formats(labelled, documents, known=generate_synthetic_credentials())
    assert collect_spans_by_row(find_secrets(documents, formats)) == [
        [("format", key)] * 2 for key in keys
    ]


def test_learns_rare_format_despite_class_imbalance(spark):
    generator = TextGenerator(9)
    # Synthetic test keys.
    format_names = ["digest"] * 30_000 + ["service"] * 60
    labelled = frame(
        spark,
        [(name, generate_fake_key(generator, name)) for name in format_names],
        CREDENTIALS_SCHEMA,
    )
    keys = [generate_fake_key(generator, "service") for _ in range(20)]
    documents = frame(
        spark, [(n, f"{generator.prose(90)} {key}") for n, key in enumerate(keys)]
    )
    formats = learn_formats(labelled, documents)
    actual = collect_spans_by_row(find_secrets(documents, formats))
    assert sum(spans == [("format", key)] for spans, key in zip(actual, keys)) == 20
    assert formats.automata.keys() == {"digest", "service"}


def test_base_rules_handle_edge_cases(spark):
    hex_key = "0123456789abcdef"
    access_key = "AKIA" + "X" * 14
    cases = [
        (None, []),
        ("", []),
        (f'é😀 API_Key\' = "{hex_key}"', [("assign", hex_key), ("hex", hex_key)]),
        ("passwd:twelve.chars token=eleven-char", [("assign", "twelve.chars")]),
        ("token=secret :hidden-by-a-short-match", []),
        ("ſecret=not-an-ascii-s token\t=tabs-do-not-count", []),
        (f"{access_key} {access_key[:-1]}", [("access", access_key)]),
        (f"{hex_key[1:]} x{hex_key}x", [("hex", hex_key)]),
        ("z " * 500_000 + "a" * 100_000, [("hex", "a" * 100_000)]),
    ]
    rows = [(n, text, 0) for n, (text, _) in enumerate(cases)] + [
        (None, hex_key, None)
    ] * 2
    documents = frame(spark, rows, "doc_id bigint, text string, secrets int")
    expected = [[("hex", hex_key)]] * 2 + [spans for _, spans in cases]
    formats = learn_formats(label_credentials_by_rules(documents), documents)
    assert collect_spans_by_row(find_secrets(documents, formats)) == expected


def test_empty_input_returns_no_rows(spark):
    documents = frame(spark, [])
    formats = learn_formats(label_credentials_by_rules(documents), documents)
    assert collect_sorted_rows(find_secrets(documents, formats)) == []
