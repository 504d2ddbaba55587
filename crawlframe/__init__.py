"""crawlframe: a web crawl's data work as Spark DataFrame and Structured Streaming jobs.

A crawl is kept as tables: the frontier push log, fetch attempts, the page archive, the
parse hand-off manifest, robots.txt responses, service logs and queue events. The jobs in
this package derive from them what a crawler computes: links and text of stored pages,
resolved and scoped URLs, the deduplicated frontier, robots verdicts, polite fetch times,
retry outcomes and dead letters, the reachable set of a seed list, and crawl health reports.
"""

USER_AGENT = "crawlframe/1.0"

__all__ = ["USER_AGENT"]
