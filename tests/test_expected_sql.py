"""Queries compared with DuckDB SQL that states their result over the same tables."""

from __future__ import annotations

import os

import pytest

from crawlframe import queries as Q
from crawlframe.operators import archive, fetch, frontier, hosts, metrics, robots
from conftest import duck_rows, rows_of

CASES = {
    "pages_fetched": metrics.PAGES_FETCHED_SQL,
    "fetch_errors": metrics.FETCH_ERRORS_SQL,
    "robots_blocked": metrics.ROBOTS_BLOCKED_SQL,
    "pages_parsed": metrics.PAGES_PARSED_SQL,
    "links_found": metrics.LINKS_FOUND_SQL,
    "storage_errors": metrics.STORAGE_ERRORS_SQL,
    "fetch_latency": metrics.FETCH_LATENCY_SQL,
    "parse_latency": metrics.PARSE_LATENCY_SQL,
    "storage_latency": metrics.STORAGE_LATENCY_SQL,
    "queue_backlog": metrics.QUEUE_BACKLOG_SQL,
    "classify_responses": fetch.CLASSIFY_RESPONSES_SQL,
    "attempt_outcomes": fetch.ATTEMPT_OUTCOMES_SQL,
    "attempt_success_by_try": fetch.ATTEMPT_SUCCESS_BY_TRY_SQL,
    "parse_manifest": fetch.PARSE_MANIFEST_SQL,
    "storage_keys": hosts.STORAGE_KEYS_SQL,
    "seed_frontier": frontier.SEED_FRONTIER_SQL,
    "seed_crawl": frontier.SEED_CRAWL_SQL,
    "frontier_admit": frontier.FRONTIER_ADMIT_SQL,
    "duplicate_pushes": frontier.DUPLICATE_PUSHES_SQL,
    "archive_pages": archive.ARCHIVE_PAGES_SQL,
    "load_pages": archive.LOAD_PAGES_SQL,
    "missing_archive_pages": archive.MISSING_ARCHIVE_PAGES_SQL,
    "storage_key_collisions": archive.STORAGE_KEY_COLLISIONS_SQL,
    "page_changes": archive.PAGE_CHANGES_SQL,
    "robots_rules": robots.ROBOTS_RULES_SQL,
    "robots_groups": robots.ROBOTS_GROUPS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    df = getattr(Q, name)(spark, base)
    cols, expected = duck_rows(base, CASES[name])
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (sorted(got - expected)[:5], sorted(expected - got)[:5])
