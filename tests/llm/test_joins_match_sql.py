"""Check both similarity joins against all-pairs reference SQL on the sample corpus."""

import pytest

from stockweave.llm.queries import line_dedup, ngram_jaccard_join
from stockweave.llm.sql import LINE_DEDUP_SQL, SIMILARITY_CLASSES_SQL
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql", "scale"),
    [
        (line_dedup, LINE_DEDUP_SQL, "sf0.001"),
        (ngram_jaccard_join, SIMILARITY_CLASSES_SQL, "sf0.01"),
    ],
    ids=["lines", "shingles"],
)
def test_similarity_join_matches_sql(spark, sample, query, sql, scale):
    documents_cte = f"WITH documents AS (FROM '{sample(scale)}/documents.parquet')"
    assert_matches_sql(
        query(spark, sample(scale)), sample(scale), f"{documents_cte} FROM ({sql})"
    )
