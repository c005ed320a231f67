"""Detect credentials by regex and random strings by their low token efficiency.

A BPE vocabulary encodes words and identifiers as tokens of three or more characters. It has no
merges for a random string, which splits into tokens of one or two characters.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from spendscape.llm.frames import block_udf, quoted_col, sanitize_text
from spendscape.llm.spans import replace_spans_in_text
from spendscape.llm.vocabulary import SPLIT_PATTERN

# Maps each kind to (regex, minimum secret length). The first capture group is the secret.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
RANDOM_KIND = "random"

# Allowlist of strings that have low token efficiency but are not secrets.
_KNOWN_DIGEST = re.compile(r"""(?ix)
    (0x)? ([0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}  # MD5, SHA-1, SHA-2
           | [0-9a-f]{96} | [0-9a-f]{128})
    | (md5|sha1|sha256|sha384|sha512) - [a-z0-9+/]+ =*                # subresource integrity
    """)
_UUID = re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_NUMBER = re.compile(r"[0-9a-f]*")
_NAME_PART = re.compile(r"([A-Z]+|[A-Z]?[a-z]+([A-Z][a-z]{2,})*)\d*")

# Identifiers can also contain abbreviations and jargon, which tokenize like random letters.
_WORD_CHARS_PER_TOKEN = 3
_ABBREVIATION_CHARS = 3
_MAX_UNKNOWN_SHARE = 2 / 3

# Tokenize long strings in slices, because a very large piece overflows the tokenizer's stack.
_SLICE_CHARS = 1_000

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class RandomnessConfig:
    """Thresholds for detecting random strings by token efficiency.

    Attributes:
        min_length: Minimum length of a base64 or URL-safe character sequence to test.
        max_chars_per_token: Sequences with fewer characters per token are flagged as random.
    """

    min_length: int = 20
    max_chars_per_token: float = 2.0


def find_secrets(
    docs: DataFrame,
    ranks: dict[bytes, int],
    config: RandomnessConfig = RandomnessConfig(),
    text_col: str = "text",
    with_names: bool = False,
) -> DataFrame:
    """Add or overwrite a ``secrets`` column holding an array of ``(kind, start, end)`` findings.

    The kinds are ``assign`` (a value assigned to a password, token or key), ``access`` (a cloud
    access key ID), ``hex`` (a long hex string) and ``random`` (any other random string). Digests,
    UUIDs, paths and identifiers are excluded from ``random``. Offsets are in code points with an
    exclusive end. Findings are sorted by start, then by kind in the order above. If ``with_names``
    is set, an assignment's span runs from its name to the end of its value.

    Null or empty text has no findings. Each row is scanned independently and in full, regardless
    of length, duplicates or other columns. Empty input produces empty output.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    scan_udf = _scanner_udf(
        docs,
        ranks,
        config,
        lambda scanner, texts: scanner.scan_block(texts, with_names),
        return_type,
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text(text_col)))


def redact_secrets(
    docs: DataFrame,
    ranks: dict[bytes, int],
    config: RandomnessConfig = RandomnessConfig(),
    text_col: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each ``find_secrets`` finding with ``placeholder``, leaving the rest unchanged."""
    redact_udf = _scanner_udf(
        docs,
        ranks,
        config,
        lambda scanner, texts: scanner.redact_block(texts, placeholder),
        "string",
    )
    return docs.withColumn(
        text_col, coalesce(redact_udf(sanitize_text(text_col)), quoted_col(text_col))
    )


def _scanner_udf(
    docs: DataFrame,
    ranks: dict[bytes, int],
    config: RandomnessConfig,
    func: Callable,
    return_type: str,
) -> Callable[..., Column]:
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
    return block_udf(func, return_type, setup=lambda: _Scanner(ranks_bc.value, config))


class _Scanner:
    def __init__(self, ranks: dict[bytes, int], config: RandomnessConfig) -> None:
        self._limit = config.max_chars_per_token
        self._min_length = config.min_length
        self._runs = rf"([A-Za-z0-9+/_-]{{{config.min_length},}}={{0,2}})"
        self._tokenizer = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def scan_block(self, texts: pa.Array, with_names: bool = False) -> pa.Array:
        findings: list[list] = [[] for _ in range(len(texts))]
        seen_spans = set()
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_length:
                    findings[row].append((kind, *match.span(0 if with_names else 1)))
                    seen_spans.add((row, match.span(1)))
        for row, match in _iter_matches(texts, self._runs):
            if (row, match.span(1)) not in seen_spans and self._is_random(match[1]):
                findings[row].append((RANDOM_KIND, *match.span(1)))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in findings],
            _FINDINGS_TYPE,
        )

    def redact_block(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return redacted texts, with null for unchanged rows to avoid sending them to the JVM."""
        rows = zip(texts, self.scan_block(texts).to_pylist())
        redacted = [
            replace_spans_in_text(t.as_py(), spans, placeholder) if spans else None
            for t, spans in rows
        ]
        return pa.array(redacted, texts.type)

    def _is_random(self, candidate: str) -> bool:
        if _KNOWN_DIGEST.fullmatch(candidate) or self._is_name(candidate):
            return False
        return len(candidate) < self._limit * self._count_tokens(candidate)

    def _is_name(self, candidate: str) -> bool:
        """Return whether ``candidate`` looks like a path or identifier made of word-like parts."""
        parts = re.split(r"[/_+=-]", _UUID.sub("", candidate))
        parts = [part for part in parts if not _NUMBER.fullmatch(part)]
        if not all(map(_NAME_PART.fullmatch, parts)):
            return False
        terms = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(parts))
        unknown_lengths = [len(term) for term in terms if not self._is_word(term)]
        if sum(unknown_lengths) >= self._min_length:
            return False
        suspicious_chars = sum(
            length for length in unknown_lengths if length > _ABBREVIATION_CHARS
        )
        return suspicious_chars <= _MAX_UNKNOWN_SHARE * sum(map(len, terms))

    def _is_word(self, term: str) -> bool:
        """Return whether ``term`` tokenizes as efficiently as a word.

        The term is lowercased and prefixed with a space, as in prose, because vocabularies
        contain few uppercase words.
        """
        return len(term) >= _WORD_CHARS_PER_TOKEN * self._count_tokens(
            f" {term.lower()}"
        )

    def _count_tokens(self, text: str) -> int:
        slices = (
            text[start : start + _SLICE_CHARS]
            for start in range(0, len(text), _SLICE_CHARS)
        )
        return sum(map(len, map(self._tokenizer.encode_ordinary, slices)))


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row index, match)`` pairs, prefiltering the texts with Arrow's regex engine."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match
