"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from crawlframe import queries as Q
from conftest import rows_of

NAMES = ["discover_links", "host_slots", "politeness_violations", "attempt_outcomes",
         "crawl_health_report", "robots_filter", "link_graph", "frontier_batch"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_for_any_partition_count(spark, sf001, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of(getattr(Q, name)(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
