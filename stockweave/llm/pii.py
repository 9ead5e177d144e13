"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator checks them, and nearby context words raise or lower
their scores. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from stockweave.llm.corpus import bind_once

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_CONTEXT_CHARS = 48
_BONUS, _PENALTY = 0.3, 0.2
# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build isbn sku order invoice serial tracking dummy".split()
)


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII.

    ``hint`` is a prefilter regex applied to whole batches. It must match any text that contains
    this kind of PII.
    """

    kind: str
    hint: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str


def passes_luhn(number: str) -> bool:
    """Validate the Luhn check digit of a payment card number."""
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the length and check digits of an international bank account number (IBAN)."""
    iban = iban.replace(" ", "")
    if not 15 <= len(iban) <= 34:
        return False
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def passes_mod_11(cpf: str) -> bool:
    """Validate the two check digits of a Brazilian taxpayer number (CPF)."""
    digits = _extract_digits(cpf)
    weighted_sums = [
        sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n])) for n in (9, 10)
    ]
    return (
        len(set(digits)) > 1
        and [10 * total % 11 % 10 for total in weighted_sums] == digits[9:]
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_extract_digits(text)) <= max_digits


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: _make_digit_count_validator(min_digits, max_digits)(
        text
    ) and passes_luhn(text)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(text)) >> 125 == 1
    except ValueError:
        return False


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans that start at a token boundary or right after the previous match."""
    email_pattern = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    adjacent_regex = re.compile(email_pattern)
    boundary_regex = re.compile(rf"(?<![A-Za-z0-9._%+-]){email_pattern}")
    end = 0
    while match := adjacent_regex.match(text, end) or boundary_regex.search(text, end):
        yield match.span()
        end = match.end()


def _find_iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans.

    An uppercase word may follow a space-separated IBAN, so each group is tried as the last one.
    """
    for match in re.finditer(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b", text):
        group_ends = [
            match.start() + group.end() for group in re.finditer(r"\S+", match[0])
        ]
        valid_ends = [
            end for end in group_ends if passes_mod_97(text[match.start() : end])
        ]
        yield match.start(), max(valid_ends, default=match.end())


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex carte karte tarjeta cartão"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax téléphone telefon teléfono telefone"
)
_IP_CONTEXT_WORDS = "ip ipv4 ipv6 address host server client login"

# The first four have base scores that meet the default threshold even after the context penalty.
RECOGNIZERS = (
    Recognizer(
        "email", "@", _find_email_spans, bool, 0.9, "email mail contact courriel correo"
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"(?:[0-9][ -]?){16}",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _make_card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _find_iban_spans,
        passes_mod_97,
        0.8,
        "iban bank account konto",
    ),
    Recognizer(
        "short_card",
        r"(?:[0-9][ -]?){13}",
        _make_regex_finder(r"(?<![0-9+])(?<![0-9][ -])[34](?:[ -]?[0-9])++"),
        _make_card_validator(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        _make_regex_finder(
            r"(?<![\w(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        _make_digit_count_validator(10, 10),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "cpf",
        r"\.[0-9]{3}-[0-9]{2}",
        _make_regex_finder(r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b"),
        passes_mod_11,
        0.6,
        "cpf contribuinte",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS[:4])


def find_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start``, ``end`` and ``score`` of each detected span.

    Offsets are in code points and the end is exclusive. Spans are sorted by kind, in the order of
    ``RECOGNIZERS``, then by start. Spans of the same kind never overlap; those of different kinds
    may. Each row is scanned independently and in full, and a null or empty text has no spans. Spans
    scoring at least ``threshold`` are included. An existing ``pii`` column is overwritten.
    """

    @arrow_udf(_SPANS_TYPE)
    def pii_spans(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
        candidate_texts = texts.take(candidate_rows)
        for recognizer in RECOGNIZERS:
            prefiltered_rows = candidate_rows.filter(
                pc.match_substring_regex(candidate_texts, recognizer.hint)
            )
            for row in prefiltered_rows.to_pylist():
                spans[row] += _recognize_spans(
                    texts[row].as_py(), recognizer, threshold
                )
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("pii", pii_spans(col("text").cast("string")))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``<EMAIL>``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["text"], gap, lit("<"), upper(span["kind"]), lit(">"))
        return struct(
            when(span["start"] >= acc["end"], redacted)
            .otherwise(acc["text"])
            .alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def to_sort_key(span: Column) -> Column:
        offsets = (span[name].cast("int").alias(name) for name in ("start", "end"))
        return struct(*offsets, span["kind"].alias("kind"))

    initial_acc = struct(lit("").alias("text"), lit(0).alias("end"))
    return bind_once(
        aggregate(sort_array(transform(spans, to_sort_key)), initial_acc, redact_span),
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _recognize_spans(
    text: str, recognizer: Recognizer, threshold: float
) -> Iterator[tuple]:
    for start, end in recognizer.propose(text):
        if not recognizer.confirm(text[start:end]):
            continue
        context = (
            text[max(0, start - _CONTEXT_CHARS) : start],
            text[end : end + _CONTEXT_CHARS],
        )
        context_words = set(re.findall(r"\w+", " ".join(context).lower()))
        score = recognizer.score + _BONUS * bool(
            context_words.intersection(recognizer.context.split())
        )
        score = round(
            min(score, 1) - _PENALTY * bool(context_words & _NEGATIVE_CONTEXT_WORDS), 2
        )
        if score >= threshold:
            yield recognizer.kind, start, end, score
