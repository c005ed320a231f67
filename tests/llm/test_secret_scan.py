"""Tests for secret detection and redaction. All credentials here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

from spendscape.llm import queries
from spendscape.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    edge_case_rows,
    sha256,
    make_texts_df,
    with_passthrough_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = [
    (
        "assign",
        f"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_secrets_by_regex(text, with_names=False):
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, ranks, texts):
    rows = collect_by_id(find_secrets(make_texts_df(spark, texts), ranks))
    return [
        [tuple(span.values()) for span in rows[n]["secrets"]] for n in range(len(texts))
    ]


def test_pattern_detection_matches_regex_reference(spark, ranks):
    rng = random.Random(0)
    parts = [
        "Token",
        "toKen",
        "ſecret",
        "API_KEY",
        "apikey",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
    ]
    parts += ["\n", "short", "AKIA", "ABCDEFGH", "0123456789ab", "token=", "secret = '"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1_500)]
    texts += ["AKIA" + "Q" * 15, "AKIA" + "Q" * 16, "f" * 23, "token=" + "f" * 24]
    findings = [
        [s for s in spans if s[0] != "random"]
        for spans in collect_secret_spans(spark, ranks, texts)
    ]
    assert findings == [find_secrets_by_regex(text) for text in texts]
    assert findings[-4:] == [
        [],
        [("access", 0, 20)],
        [],
        [("assign", 6, 30), ("hex", 6, 30)],
    ]


def test_detects_random_strings_by_low_token_efficiency(spark, ranks):
    rng = random.Random(1)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randint(16, 48))) for _ in range(300)
    ]
    findings = collect_secret_spans(
        spark, ranks, [f"süße {key.decode()} bitte" for key in keys]
    )
    assert (
        sum(
            spans == [("random", 5, 5 + len(key))] for spans, key in zip(findings, keys)
        )
        >= 297
    )


def test_detects_single_case_random_keys_but_not_identifiers(spark, ranks):
    # These keys are fake test data.
    keys = [
        "qzxkvjwpfhgtbnmcdrlsyuea",
        "QZXKV-JWPFH-GTBNM-CDRLS-YUEAX",
        "qzxkvjwpfhgtbnmcdrls42",
    ]
    keys += ["qzxk-vjwp-fhgt-bnmc-drls", "QZX-KVJ-WPF-HGT-BNM-CDR-LSY"]
    assert collect_secret_spans(spark, ranks, keys) == [
        [("random", 0, len(key))] for key in keys
    ]
    identifiers = ["DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT", "src/lib/x86_64/kubectl/v1"]
    identifiers += ["HAVE_BROKEN_PIPE_BUF", "UNPACK_SEQUENCE_TWO_TUPLE"]
    assert not any(collect_secret_spans(spark, ranks, identifiers))


def test_classifies_random_uppercase_keys_by_chars_per_token(spark, ranks, tokenizer):
    rng = random.Random(3)
    keys = ["".join(rng.choices(string.ascii_uppercase, k=32)) for _ in range(50)]
    expected = [len(key) < 2 * len(tokenizer.encode_ordinary(key)) for key in keys]
    assert (
        list(map(bool, collect_secret_spans(spark, ranks, keys))) == expected
        and sum(expected) >= 49
    )


def test_reports_very_long_string_as_single_span(spark, ranks):
    assert collect_secret_spans(spark, ranks, ["qZ" * 600_000]) == [
        [("random", 0, 1_200_000)]
    ]


def test_digests_and_identifiers_are_not_flagged_as_random(spark, ranks):
    non_secrets = [
        sha256("a").upper(),
        "0x" + hashlib.sha1(b"a").hexdigest(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"a").digest()).decode(),
        f"orders/{uuid.UUID(int=random.Random(2).getrandbits(128))}/lines",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestEventTarget",
        "MAX_RETRY_COUNT_PER_HOST_V2 src/lib/x86_64/py3/io/v1/zmq",
        "Donaudampfschifffahrtsgesellschaft 2024-01-02-03-04-05-06-07",
    ]
    assert not any(
        span[0] == "random"
        for spans in collect_secret_spans(spark, ranks, non_secrets)
        for span in spans
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, ranks):
    line = f'é token = "{"ab12" * 10}" and kJ8fQz2XvB7nR4tYw9LmP3sD.\n'
    docs = make_texts_df(spark, [line * 5_000, "nothing here", None])
    redacted = [
        row.text for row in redact_secrets(docs, ranks).orderBy("doc_id").collect()
    ]
    assert redacted == [
        'é token = "[SECRET]" and [SECRET].\n' * 5_000,
        "nothing here",
        None,
    ]
    assert collect_secret_spans(spark, ranks, redacted) == [[], [], []]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, ranks):
    docs = with_passthrough_columns(odd_docs, "secrets")
    for row in collect_and_check_passthrough(find_secrets(docs, ranks)):
        assert [
            tuple(span.values()) for span in row["secrets"]
        ] == find_secrets_by_regex(row["text"])
    redacted = collect_and_check_passthrough(redact_secrets(docs, ranks))
    expected = [
        "[SECRET]" if find_secrets_by_regex(row[1]) else row[1]
        for row in edge_case_rows()
    ]
    assert [(row["text"], row["secrets"]) for row in redacted] == [
        (t, "secrets") for t in expected
    ]
    assert (
        find_secrets(no_docs, ranks).collect()
        == redact_secrets(no_docs, ranks).collect()
        == []
    )


def test_query_matches_regex_reference(spark, corpus_dir, corpus):
    result = collect_by_id(queries.secret_findings(spark, corpus_dir))
    assert result.keys() == corpus.keys() and any(
        row["n_assign"] for row in result.values()
    )
    for doc_id, row in result.items():
        spans = find_secrets_by_regex(corpus[doc_id]["text"], with_names=True)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in SECRET_PATTERNS]
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert tuple(row.values()) == (doc_id, *counts, sha256(spans_str), spans_str, 0)


def test_query_includes_key_name_in_assignment_span(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("passwd=hunter2", (1, 0, 0), "assign:0:14"),
        ("password = 'short'", (0, 0, 0), ""),
        ('é😀 {"Api_Key" : "abc.def"}', (1, 0, 0), "assign:5:24"),
        ("token=" + "f" * 24, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("my_secret: AKIA" + "Q" * 16, (1, 1, 0), "assign:3:31,access:11:31"),
        ("f" * 23 + "apikey=abcxyz", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("token: kJ8fQz2XvB7nR4tYw9LmP3sD", (1, 0, 0), "assign:0:31"),
        (None, (0, 0, 0), ""),
    ]
    docs = make_texts_df(spark, [text for text, *_ in cases])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_id(queries.secret_findings(spark, str(tmp_path)))
    assert [tuple(row.values()) for _, row in sorted(result.items())] == [
        (n, *counts, sha256(spans_str), spans_str, 0)
        for n, (_, counts, spans_str) in enumerate(cases)
    ]
