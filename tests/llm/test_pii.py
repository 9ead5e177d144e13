"""Tests for PII detection. All numbers and addresses are synthetic or published examples."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from stockweave.llm.pii import (
    find_pii,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
    redact,
)
from stockweave.llm.queries import pii_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_extra_columns


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_luhn_valid(number):
    doubled = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(extract_digits(number)[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(doc_id, text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *" .-+@()\n1a_é\U0001f600",
        "4111111111111111",
        "1.2",
        "0255.",
        "256",
        "x@y.z",
        "555 ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(3_000)
    ] + EDGE_CASE_TEXTS
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_sorted_rows(pii_spans(spark, str(tmp_path)))
    assert [row[:6] for row in result] == [
        brute_force(*row) for row in enumerate(texts)
    ]
    assert all(any(row[column] for row in result) for column in range(1, 5))


def test_checksums_detect_single_digit_errors():
    assert passes_luhn("4111 1111 1111 1111") and not passes_luhn("4111 1111 1111 1112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97(
        "GB82WEST12345698765433"
    )
    assert passes_mod_11("111.444.777-35") and not passes_mod_11("111.444.777-36")


def test_resolves_ambiguous_spans_by_context_and_redacts_all_pii(spark):
    cases = {
        "é amex card 378282246310005.": "é amex card <SHORT_CARD>.",
        "got 378282246310005": "got 378282246310005",
        "call 202-555-0143": "call <LOCAL_PHONE>",
        "call about order 202-555-0143": "call about order 202-555-0143",
        "call +1 (202) 555-0143 or a@b.example": "call <PHONE> or <EMAIL>",
        "version 10.0.0.1": "version <IP>",
        "pay GB82 WEST 1234 5698 7654 32 NOW": "pay <IBAN> NOW",
        "SSN 078-05-1120, 111.444.777-35": "SSN <SSN>, <CPF>",
        "from 2001:db8::1 at 1230:45:00": "from <IPV6> at 1230:45:00",
    }
    result = find_pii(make_documents(spark, enumerate(cases)))
    assert (
        dict(
            collect_sorted_rows(result.select("text", redact(col("text"), col("pii"))))
        )
        == cases
    )


def test_handles_edge_cases_long_tokens_and_column_name_collisions(spark):
    long_text = f"{'a' * 300_000} {'7' * 300_000} 1.{'0' * 9_000}.3.4 a@b.c"
    rows = [(None, "a@b.c"), (1, None), (2, ""), (3, long_text), (3, long_text)]
    docs = with_extra_columns(make_documents(spark, rows), "pii", "kind")
    result = find_pii(docs)
    assert result.columns == docs.columns
    expected_kinds = [("email",), (), (), ("email", "ip"), ("email", "ip")]
    assert [
        row[1] for row in collect_sorted_rows(result, "doc_id", "pii.kind")
    ] == expected_kinds
    assert find_pii(docs.limit(0)).count() == 0
