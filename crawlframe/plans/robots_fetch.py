"""Requests robots.txt from hosts, and follows redirects from answer to answer.

All hosts take a step at a time: the open lookups are asked, those with a final answer leave,
and redirected ones go on with their next URL. Each round is thus one job over a shrinking table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe import USER_AGENT
from crawlframe.functions.urls import resolve, url_host, url_scheme
from crawlframe.session import work_dir

MOST_REQUESTS = 10
_ANSWER = "url string, status_code int, location string, body string"

#: Adds status_code, location and body to a table with ``url``; NULL where there is no response.
Ask = Callable[[DataFrame], DataFrame]


def robots_lookups(targets: DataFrame) -> DataFrame:
    """(host, scheme, url): the robots.txt URL of every host of an http or https target.

    The scheme is that of the host's first such target by enqueued_at, then url.
    """
    web = (targets.select("enqueued_at", "url", url_host(F.col("url")).alias("host"), url_scheme(F.col("url")).alias("scheme"))
           .where(F.col("scheme").isin("http", "https") & (F.col("host") != "")))
    first = web.groupBy("host").agg(F.min(F.struct("enqueued_at", "url", "scheme")).alias("first"))
    return first.select("host", F.col("first.scheme").alias("scheme"),
                        F.concat("first.scheme", F.lit("://"), "host", F.lit("/robots.txt")).alias("url"))


def recorded(responses: DataFrame) -> Ask:
    """Answers from a table of recorded responses (url, status_code, location, body)."""
    return lambda open_: open_.join(responses.select("url", "status_code", "location", "body"), "url", "left")


def requested(timeout_s: float = 5.0, user_agent: str = USER_AGENT, fetch: Callable[[str], tuple] | None = None) -> Ask:
    """Answers from the web. ``fetch`` turns a URL into (status, location, body) without following redirects."""
    def ask(open_: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            get = fetch or single_request(timeout_s, user_agent)
            for batch in batches:
                yield pd.DataFrame([(url, *get(url)) for url in batch["url"]], columns=["url", "status_code", "location", "body"])

        urls = open_.select("url").distinct().repartition("url")
        return open_.join(urls.mapInPandas(run, _ANSWER).checkpoint(), "url", "left")
    return ask


def single_request(timeout_s: float, user_agent: str) -> Callable[[str], tuple]:
    """A GET of one http or https URL: its status, the location it redirects to, and its text."""
    import urllib.error
    import urllib.request

    opener = urllib.request.OpenerDirector()
    for handler in (urllib.request.HTTPHandler, urllib.request.HTTPSHandler, urllib.request.UnknownHandler):
        opener.add_handler(handler())

    def get(url: str) -> tuple:
        try:
            with opener.open(urllib.request.Request(url, headers={"User-Agent": user_agent}), timeout=timeout_s) as answer:
                return answer.status, answer.headers.get("Location"), answer.read().decode("utf-8", "replace")
        except Exception:  # whatever keeps a response from arriving: there is none
            return 0, None, None
    return get


def fetch_robots(lookups: DataFrame, ask: Ask, most: int = MOST_REQUESTS) -> DataFrame:
    """One row per host of ``lookups``: (host, scheme, status_code, body, final_url, requests).

    A lookup ends with the first answer that is no redirect. It has no response (status 0) if a
    request gets none, if a redirect leads to no http or https URL, or after ``most`` requests.
    """
    work_dir(lookups.sparkSession)
    open_, ended = lookups, []
    for n in range(1, most + 1):
        answered = ask(open_.select("host", "scheme", "url"))
        redirect = F.coalesce(F.col("status_code").isin(301, 302, 303, 307, 308) & (F.col("location") != ""), F.lit(False))
        after = answered.select("*", redirect.alias("redirected")).withColumn(
            "next", resolve(F.when(F.col("redirected"), F.col("url")), F.when(F.col("redirected"), F.col("location")))).checkpoint()
        goes_on = F.col("redirected") & F.coalesce(url_scheme(F.col("next")).isin("http", "https"), F.lit(False)) & F.lit(n < most)
        got = ~F.col("redirected") & (F.coalesce("status_code", F.lit(0)) != 0)
        ended.append(after.where(~goes_on).select(
            "host", "scheme", F.when(got, F.col("status_code")).otherwise(0).alias("status_code"), F.when(got, F.col("body")).alias("body"),
            F.col("url").alias("final_url"), F.lit(n).alias("requests")))
        open_ = after.where(goes_on).select("host", "scheme", F.col("next").alias("url"))
        if open_.isEmpty():
            break
    return reduce(DataFrame.unionByName, ended)


def run_fetch_robots(targets: DataFrame, robots_dir: str, round_no: int, ask: Ask | None = None) -> DataFrame:
    """Requests robots.txt of all target hosts, and appends the responses to the robots table under
    ``round=<n>``, in the form that the robots filter reads. A rerun replaces its round."""
    found = fetch_robots(robots_lookups(targets), ask or requested())
    path = f"{robots_dir}/round={round_no}"
    found.select("host", "scheme", "status_code", "body", F.current_timestamp().alias("fetched_at")).write.mode("overwrite").parquet(path)
    return targets.sparkSession.read.parquet(path)
