"""Detect and mask personally identifiable information (PII).

A regex matches candidate spans, a checksum or other validator confirms them, and nearby context
words raise or lower the confidence score. The base kinds (email, IP address, card, international
phone) are always reported. The extended kinds are ambiguous and must meet a minimum score.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from buyerlens.llm import checksums
from buyerlens.llm.batches import map_texts, lengths_to_offsets

MIN_SCORE = 0.5

# Context window sizes in characters, and the score boost and penalty for context words.
_BEFORE, _AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.25

# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)


class Recogniser(NamedTuple):
    """Detection rule for one kind of PII: regex, validator, base score and context words."""

    kind: str
    pattern: str
    validator: Callable[[str], bool]
    score: float
    context: str


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone téléphone teléfono"
)

# The lookbehinds only skip start positions inside a run that already failed, keeping the search linear.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.85,
        "contact email mail write",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.6,
        "address client host ip server",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        checksums.is_card_number,
        0.65,
        "card carte credit debit karte mastercard tarjeta visa",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recogniser.kind for recogniser in BASE_RECOGNISERS)

EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        checksums.is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recogniser(
        "routing",
        r"\b[0-9]{9}\b",
        checksums.is_routing_number,
        0.25,
        "aba bank routing transit",
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        checksums.is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)(?:[ .-]?[0-9]){5,10}\b",
        checksums.is_phone_number,
        0.25,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        checksums.is_ipv6,
        0.6,
        "address client host ip ipv server",
    ),
    Recogniser(
        "access_key",
        r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
        bool,
        0.8,
        "access aws key",
    ),
    Recogniser(
        "secret",
        r"""[=:](?:[ \t\r]*+\n\s*+| {0,3})["']?\K[A-Za-z0-9+/_-]{16,}+""",
        checksums.mixes_letters_and_digits,
        0.25,
        "apikey key passwd password secret token",
    ),
)

# Spans never cross lines, and any line containing a span also matches this pattern.
_PREFILTER_PATTERN = r"[0-9@:]|AKIA|ASIA"

# Matches the trailing separator of a field label whose value is on a later line.
_OPEN_FIELD_PATTERN = re.compile(r"[=:]\s*+\Z")


class Span(NamedTuple):
    """A PII match covering code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"


def find_pii_spans(text: Column | str = "text", min_score: float = MIN_SCORE) -> Column:
    """Return the PII spans in the full text as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start offset, then by recogniser order. Matches of the same kind are
    leftmost and non-overlapping, and substrings of a match that fails validation are not retried.
    Base kinds may overlap each other, but extended kinds are dropped if they overlap a previously
    found span. Null or empty text has no spans, and other columns do not affect the result. Context
    words apply across line breaks, but other lines never lower the score of an extended kind.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            SpanFinder(min_score).find_all(texts), pa.list_(pa.struct(_SPAN_FIELDS))
        )

    return map_texts(find_batch_spans, _SPANS_TYPE, text)


def mask_pii(text: Column | str = "text", min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with a tag such as ``<EMAIL>``, merging overlapping spans into one tag."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_doc = SpanFinder(min_score).find_all(texts)
        return pa.array(map(_mask_spans, texts.to_pylist(), spans_by_doc), pa.string())

    return map_texts(mask_batch, "string", text)


class SpanFinder:
    """Finds PII spans by running the recognisers on lines that pass the prefilter."""

    def __init__(self, min_score: float = MIN_SCORE) -> None:
        self._min_score = min_score
        recognisers = BASE_RECOGNISERS + EXTENDED_RECOGNISERS
        self._patterns = [
            (recogniser, regex.compile(recogniser.pattern))
            for recogniser in recognisers
        ]

    def find_all(self, texts: pa.Array) -> list[list[Span]]:
        doc_lines = pc.split_pattern(texts, "\n")
        lines = doc_lines.flatten()
        doc_indices = doc_lines.value_parent_indices().to_numpy()
        line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        line_starts = (
            line_starts[:-1] - line_starts[doc_lines.offsets.to_numpy()[doc_indices]]
        )
        candidates = pc.indices_nonzero(
            pc.match_substring_regex(lines, _PREFILTER_PATTERN)
        ).to_numpy()
        docs = texts.to_pylist()
        spans_by_doc = [[] for _ in range(len(texts))]
        for line_idx, line in zip(candidates, lines.take(candidates).to_pylist()):
            spans = self._in_line(
                docs[doc_indices[line_idx]], line, int(line_starts[line_idx])
            )
            spans_by_doc[doc_indices[line_idx]] += sorted(
                spans, key=lambda span: span.start
            )
        return spans_by_doc

    def _in_line(self, text: str, line: str, offset: int) -> Iterator[Span]:
        if field_match := _OPEN_FIELD_PATTERN.search(
            text, max(offset - _BEFORE, 0), offset
        ):
            line = field_match.group() + line
            offset = field_match.start()
        covered = bytearray(len(line))
        for recogniser, pattern in self._patterns:
            for match in pattern.finditer(line):
                if not recogniser.validator(match.group()):
                    continue
                start, end = match.span()
                score = _score_match(recogniser, text, offset + start, offset + end)
                if recogniser.kind not in BASE_KINDS:
                    # Negative context such as "order" in the next form field must not suppress this match.
                    score = max(score, _score_match(recogniser, line, start, end))
                    if score < self._min_score or any(covered[start:end]):
                        continue
                covered[start:end] = b"\1" * (end - start)
                yield Span(recogniser.kind, offset + start, offset + end, score)


def _score_match(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - _BEFORE, 0) : start]} {text[end : end + _AFTER]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    boost = _SUPPORT * (not words.isdisjoint(recogniser.context.split()))
    penalty = _DOUBT * (not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS))
    return round(min(recogniser.score + boost - penalty, 1.0), 2)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
