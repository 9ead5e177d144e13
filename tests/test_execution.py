"""Tests for the physical execution plans of jobs rather than their results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stockweave import jobs
from stockweave.sources import history
from tests.tables import rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_largest_table_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(jobs.epc_reads(session, sample("sf0.001")))
    [scan] = [line for line in plan.splitlines() if "erp_tag_reads" in line]
    pushed_filters = [
        "EqualTo(company,1)",
        "In(transaction_code, [3500,501])",
        "StringStartsWith(lot,22)",
    ]
    assert (
        all(condition in scan for condition in pushed_filters) and "read_at" not in scan
    )


@pytest.mark.parametrize(
    "job",
    ["allocate_quantities", "sku_abc_classes", "tag_queue_aging", "sku_affinity"],
)
def test_plans_avoid_cross_joins_python_udfs_and_global_or_per_sku_windows(
    spark, sample, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(get_executed_plan(getattr(jobs, job)(spark, sample("sf0.001"))))
    plan_text = "\n".join(plans)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    # The window partitioned by item is allowed because its rank limit is applied before the shuffle.
    assert set(re.findall(r"windowspecdefinition\((\w+)", plan_text)) <= {
        "_slice",
        "item",
    }
