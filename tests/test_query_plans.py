"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from rollbook import analytics, reports
from rollbook.operators.skew import join_aggregates
from tests.support import get_physical_plan, settings


def test_term_and_status_filters_are_pushed_down(spark, small):
    plan = get_physical_plan(reports.capacity_status(spark, small))
    assert "EqualTo(term_id," in plan
    assert "EqualTo(status,enrolled)" in plan
    assert "ReadSchema: struct<offering_id:bigint,status:string>" in plan


def test_top_courses_applies_window_group_limit_before_shuffle(spark, small):
    plan = get_physical_plan(analytics.top_courses_per_term(spark, small))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_aggregates_splits_skewed_partitions(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS k", "id"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_aggregates(skewed_df, skewed_df.groupBy("k").count(), "k", how)
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
