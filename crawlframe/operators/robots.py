"""robots.txt: rule tables, the group for our agent, verdicts and per-host delays.

Responses are parsed with column expressions: one row per line, a window per host to
number groups (a robots file is bounded in size, so each window is small). Each host's
rules become one array; targets are matched against their host's array inside the
row, so the matching never emits (target, rule) pairs as rows and a hot host is one
equi-join key that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe import USER_AGENT
from crawlframe.functions.urls import url_host, url_path, url_scheme

MIN_DELAY_MS = 1000
# Unicode white space trimmed from keys and values.
_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TRIM = "^" + _WS_CLASS + "+|" + _WS_CLASS + "+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def latest_responses(robots_files: DataFrame) -> DataFrame:
    """The latest robots.txt response per host: host, scheme, status_code, body."""
    return (robots_files.groupBy("host")
            .agg(F.max(F.struct("fetched_at", "status_code", "body", "scheme")).alias("r"))
            .select("host", "r.scheme", "r.status_code", "r.body", "r.fetched_at"))


def robots_rules(robots_files: DataFrame) -> DataFrame:
    """Rule table of each host's latest response; only a 200 with a body gives rules.

    Lines split on LF (a trailing CR removed, a leading BOM dropped); '#' starts a
    comment; the key before the first ':' is case-insensitive; key and value trimmed.
    Consecutive user-agent lines open a group whose allow, disallow and crawl-delay
    lines apply to each of its agents; blank and unknown lines do not end a group.
    """
    ok = latest_responses(robots_files).where(
        (F.col("status_code") == 200) & F.col("body").isNotNull() & (F.col("body") != ""))
    body = F.regexp_replace("body", "^﻿", "")
    lines = ok.select("host", F.posexplode(F.split(body, "\n")).alias("line_no", "line"))
    content = F.regexp_replace(F.regexp_replace("line", r"\r\z", ""), "(?s)#.*", "")
    colon = F.instr(content, ":")
    key = F.lower(F.regexp_replace(F.substr(content, F.lit(1), colon - 1), _TRIM, ""))
    value = F.regexp_replace(F.substr(content, colon + 1, F.length(content)), _TRIM, "")
    parsed = (lines.select("host", "line_no", F.when(colon > 0, key).alias("key"),
                           F.when(colon > 0, value).alias("value"))
              .where(F.col("key").isin("user-agent", "allow", "disallow", "crawl-delay")))
    w = Window.partitionBy("host").orderBy("line_no")
    is_agent = F.col("key") == "user-agent"
    prev_agent = F.lag(is_agent, 1).over(w)
    starts = (is_agent & (prev_agent.isNull() | ~prev_agent)).cast("int")
    grouped = parsed.withColumn("grp", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Each group's agents travel to its rule lines through a window over (host, grp);
    # every window here is partitioned by host, so the rows are shuffled once.
    agent = F.when(is_agent & (F.col("value") != ""), F.lower("value"))
    with_agents = grouped.withColumn(
        "agents", F.array_sort(F.collect_set(agent).over(Window.partitionBy("host", "grp"))))
    rules = with_agents.where(~is_agent & (F.col("grp") > 0) & (F.size("agents") > 0)
                              & ((F.col("key") == "crawl-delay") | (F.col("value") != "")))
    numbered = rules.withColumn("rule_no", (F.row_number().over(w) - 1).cast("int"))
    return numbered.select("host", F.explode("agents").alias("agent"), "rule_no",
                           F.col("key").alias("directive"), "value")


def _agent_score(user_agent: str) -> F.Column:
    """How well a rule row's agent names ``user_agent``: its length for a case-insensitive
    prefix, 0 for '*', NULL otherwise."""
    ua = user_agent.lower()
    return (F.when((F.col("agent") != "*") & (F.col("agent") != "")
                   & F.lit(ua).startswith(F.col("agent")), F.length("agent"))
            .when(F.col("agent") == "*", F.lit(0)))


def chosen_rules(rules: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """The rule rows of each host's group for ``user_agent``, picked with a window over the
    host's rows (bounded by its robots file) rather than a join back to the groups."""
    score = _agent_score(user_agent)
    best = F.max(F.when(score.isNotNull(), F.struct(score.alias("s"), F.col("agent")))).over(
        Window.partitionBy("host"))
    return (rules.withColumn("_best", best)
            .where(score.isNotNull() & (F.col("agent") == F.col("_best.agent"))).drop("_best"))


def robots_groups(rules: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """Each host's group for ``user_agent``: the longest agent that is a case-insensitive
    prefix of it, else '*', else none; with the number of allow and disallow rules."""
    agents = rules.select("host", "agent").distinct()
    score = _agent_score(user_agent)
    chosen = (agents.where(score.isNotNull())
              .groupBy("host").agg(F.max(F.struct(score.alias("s"), F.col("agent"))).alias("c"))
              .select("host", F.col("c.agent").alias("agent")))
    counts = (rules.where(F.col("directive").isin("allow", "disallow"))
              .groupBy("host", "agent").agg(F.count(F.lit(1)).alias("n")))
    return (chosen.join(counts, ["host", "agent"], "left")
            .select("host", "agent", F.coalesce("n", F.lit(0)).cast("int").alias("n_rules")))


def _rule_regex(value: F.Column) -> F.Column:
    """Java regex of a rule with '*' or a final '$'; NULL for a plain prefix rule.

    Literal pieces are escaped character by character. Each piece after a '*' is taken
    at its earliest occurrence inside an atomic group, which is exact for patterns whose
    only wildcard is '*' and keeps matching linear in the path per piece (no runaway
    backtracking on hostile rules). A final '$' anchors the last piece at the end.
    """
    anchored = value.endswith("$")
    body = F.when(anchored, F.substr(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    pieces = F.transform(F.split(body, r"\*", -1),
                         lambda x: F.regexp_replace(x, r"([\\.^$|?*+()\[\]{}])", "\\\\$1"))
    n = F.size(pieces)
    middle = F.array_join(F.transform(F.slice(pieces, 2, F.greatest(n - 2, F.lit(0))),
                                      lambda x: F.concat(F.lit("(?>.*?"), x, F.lit(")"))), "")
    last = F.element_at(pieces, -1)
    tail = (F.when(n == 1, F.lit(""))
            .when(anchored, F.concat(F.lit(".*"), last))
            .otherwise(F.concat(F.lit("(?>.*?"), last, F.lit(")"))))
    pattern = F.concat(F.lit("(?s)^"), F.element_at(pieces, 1), F.when(n > 2, middle).otherwise(F.lit("")),
                       tail, F.when(anchored, F.lit(r"\z")).otherwise(F.lit("")))
    return F.when((F.instr(value, "*") > 0) | anchored, pattern)


def host_rule_sets(rules: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """(host, rules): each host's allow and disallow rules for its chosen group, as one
    array of struct(len, is_allow, value, regex)."""
    mine = chosen_rules(rules, user_agent).where(F.col("directive").isin("allow", "disallow"))
    return mine.groupBy("host").agg(F.collect_list(F.struct(
        F.length("value").alias("len"), (F.col("directive") == "allow").alias("is_allow"),
        F.col("value"), _rule_regex(F.col("value")).alias("regex"))).alias("rules"))


def robots_path(url: F.Column) -> F.Column:
    """Path tested against rules: percent-decoded ('+' kept), no query, '/' when empty."""
    raw = url_path(url)
    decoded = F.try_url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when(raw == "", F.lit("/")).otherwise(F.coalesce(decoded, raw))


def apply_robots(targets: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``rule`` to rows with ``url`` and ``host``.

    The matching rule with the longest value wins, allow on equal length; no group or
    no match allows.
    """
    joined = targets.join(rule_sets, "host", "left").withColumn("_path", robots_path(F.col("url")))
    matched = F.filter("rules", lambda r: F.when(
        r["regex"].isNull(), F.col("_path").startswith(r["value"])).otherwise(
        F.regexp_like(F.col("_path"), r["regex"])))
    best = F.array_max(F.transform(matched, lambda r: F.struct(
        r["len"].alias("len"), r["is_allow"].alias("is_allow"), r["value"].alias("value"))))
    return (joined.withColumn("_best", best)
            .withColumn("allowed", F.col("_best").isNull() | F.col("_best.is_allow"))
            .withColumn("rule", F.col("_best.value"))
            .drop("_best", "_path", "rules"))


def target_hosts(targets: DataFrame) -> DataFrame:
    """Distinct target URLs with a valid, non-empty host."""
    return (targets.select("url").distinct()
            .select("url", url_host(F.col("url")).alias("host"))
            .where(F.col("host").isNotNull() & (F.col("host") != "")))


def rule_sets_of(robots_files: DataFrame) -> DataFrame:
    return host_rule_sets(robots_rules(robots_files))


def robots_filter(targets: DataFrame, robots_files: DataFrame) -> DataFrame:
    """Allowed or blocked verdict of every distinct target with a valid host."""
    return apply_robots(target_hosts(targets), rule_sets_of(robots_files)).select(
        "url", "host", "allowed", "rule")


def delays_of(robots_files: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """(host, delay_ms) for hosts whose group sets a numeric crawl-delay."""
    delay = (chosen_rules(robots_rules(robots_files), user_agent)
             .where(F.col("directive") == "crawl-delay")
             .groupBy("host").agg(F.min(F.struct("rule_no", "value")).alias("d"))
             .select("host", F.col("d.value").alias("value")))
    secs = F.when(F.col("value").rlike(_DECIMAL), F.col("value").cast("double"))
    ms = F.when(secs.isNotNull(), F.least(F.round(secs * 1000), F.lit(float(2**63 - 1))))
    return delay.select("host", ms.cast("long").alias("robots_ms"))


def with_delays(hosts: DataFrame, robots_files: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """Add ``delay_ms`` = max(crawl-delay, 1 s) to rows with ``host``; 1 s by default."""
    return (hosts.join(delays_of(robots_files, user_agent), "host", "left")
            .withColumn("delay_ms", F.greatest(F.coalesce("robots_ms", F.lit(MIN_DELAY_MS)),
                                               F.lit(MIN_DELAY_MS)).cast("long"))
            .drop("robots_ms"))


def host_delays(targets: DataFrame, robots_files: DataFrame) -> DataFrame:
    """Fetch delay of every valid, non-empty target host."""
    hosts = target_hosts(targets).select("host").distinct()
    return with_delays(hosts, robots_files).select("host", "delay_ms")


def robots_targets(targets: DataFrame, robots_files: DataFrame) -> DataFrame:
    """robots.txt URLs still to fetch: hosts of valid targets never looked up.

    The scheme is that of the host's first target by enqueued_at, then url.
    """
    firsts = (targets.select("url", "enqueued_at", url_host(F.col("url")).alias("host"))
              .where(F.col("host").isNotNull() & (F.col("host") != ""))
              .groupBy("host").agg(F.min(F.struct("enqueued_at", "url")).alias("f")))
    known = robots_files.select("host")
    return (firsts.join(known, "host", "left_anti")
            .select("host", url_scheme(F.col("f.url")).alias("scheme"))
            .select("host", "scheme",
                    F.concat("scheme", F.lit("://"), "host", F.lit("/robots.txt")).alias("robots_url")))


# --- expected-result SQL (DuckDB, tables as views) ---------------------------

_RULES_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY fetched_at DESC, status_code DESC,
                 body DESC NULLS LAST, scheme DESC) AS rn FROM robots_files) WHERE rn = 1),
ok AS (SELECT host, string_split(regexp_replace(body, '^\ufeff', ''), chr(10)) AS lines
       FROM latest WHERE status_code = 200 AND body IS NOT NULL AND body <> ''),
raw AS (SELECT host, i AS line_no,
          regexp_replace(regexp_replace(lines[i], '\r$', ''), '#.*$', '') AS content
        FROM ok, range(1, len(lines) + 1) AS r(i)),
kv AS (SELECT host, line_no,
         lower(regexp_replace(substr(content, 1, strpos(content, ':') - 1), '""" + _TRIM + """', '', 'g')) AS key,
         regexp_replace(substr(content, strpos(content, ':') + 1), '""" + _TRIM + """', '', 'g') AS value
       FROM raw WHERE strpos(content, ':') > 0),
kept AS (SELECT * FROM kv WHERE key IN ('user-agent', 'allow', 'disallow', 'crawl-delay')),
marked AS (SELECT *, CASE WHEN key = 'user-agent' AND coalesce(NOT lag(key = 'user-agent')
             OVER (PARTITION BY host ORDER BY line_no), true) THEN 1 ELSE 0 END AS starts FROM kept),
grouped AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS grp
            FROM marked),
agents AS (SELECT DISTINCT host, grp, lower(value) AS agent FROM grouped
           WHERE key = 'user-agent' AND value <> ''),
rules AS (SELECT g.* FROM grouped g WHERE key <> 'user-agent' AND grp > 0
            AND (key = 'crawl-delay' OR value <> '')
            AND EXISTS (SELECT 1 FROM agents a WHERE a.host = g.host AND a.grp = g.grp)),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY host ORDER BY line_no) - 1 AS INT) AS rule_no
             FROM rules),
robots_rules AS (SELECT n.host, a.agent, n.rule_no, n.key AS directive, n.value
                 FROM numbered n JOIN agents a ON a.host = n.host AND a.grp = n.grp)"""

ROBOTS_RULES_SQL = "WITH " + _RULES_CTE + """
SELECT * FROM robots_rules"""

ROBOTS_GROUPS_SQL = "WITH " + _RULES_CTE + """,
scored AS (SELECT DISTINCT host, agent,
             CASE WHEN agent <> '*' AND agent <> '' AND starts_with('""" + USER_AGENT.lower() + """', agent)
                  THEN length(agent) WHEN agent = '*' THEN 0 END AS s FROM robots_rules),
chosen AS (SELECT host, arg_max(agent, s) AS agent FROM scored WHERE s IS NOT NULL GROUP BY host)
SELECT c.host, c.agent, CAST((SELECT count(*) FROM robots_rules r WHERE r.host = c.host AND r.agent = c.agent
                              AND r.directive IN ('allow', 'disallow')) AS INT) AS n_rules
FROM chosen c"""


def robots_refresh(robots_files: DataFrame, targets: DataFrame, max_age_days: int = 7,
                   as_of=None) -> DataFrame:
    """robots.txt URLs to fetch again for hosts still being crawled.

    A host's latest response is due when it failed (any status but 200) or is older
    than ``max_age_days`` before ``as_of`` (default: the newest response in the table,
    so reruns agree). reason is 'failed' or 'stale'.
    """
    latest = latest_responses(robots_files)
    if as_of is None:
        as_of = robots_files.agg(F.max("fetched_at")).first()[0]
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(max_age_days))
    crawled = target_hosts(targets).select("host").distinct()
    reason = (F.when(F.col("status_code") != 200, F.lit("failed"))
              .when(F.col("fetched_at") < limit, F.lit("stale")))
    return (latest.join(crawled, "host", "left_semi")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("host", F.lower("scheme").alias("scheme"),
                    F.concat(F.lower("scheme"), F.lit("://"), "host", F.lit("/robots.txt")).alias("robots_url"),
                    "fetched_at", "status_code", "reason"))
