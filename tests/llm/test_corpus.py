import pytest
from pyspark.sql.functions import xxhash64

from stockweave.llm.corpus import sample_by_hash
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(("total", "most"), [(0, 5), (3, 5), (150, 1), (200_000, 300)])
def test_hash_cutoff_does_not_change_sampled_rows(spark, total, most):
    df = spark.range(total, numPartitions=7).toDF("doc_id")
    assert collect_sorted_rows(sample_by_hash(df, most)) == collect_sorted_rows(
        df.orderBy(xxhash64("doc_id")).limit(most)
    )
