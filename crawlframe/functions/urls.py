"""URL functions: hosts, validity, storage keys and RFC 3986 reference resolution.

Hosts, validity and storage keys are column expressions, evaluated inside whole-stage
code generation. Resolution of a link against its page has a column-expression fast
path for plain links (absolute or root-relative, ASCII, no dot segments); every other
link goes through ``resolve_reference``, a per-row helper applied in Arrow batches.

The URL model is a strict generic parser's: any scheme is accepted, rootless forms such
as ``mailto:x`` are opaque, the scheme is lower-cased, host case, port, user info, query
and empty path segments are kept, and a path holding characters not allowed in a path
is percent-encoded as UTF-8 with upper-case hex.
"""

from __future__ import annotations

import functools
import re
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Column expressions
# ---------------------------------------------------------------------------

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
_HEX2 = r"%[0-9A-Fa-f]{2}"
# The end of the text. '$' would also match before a last line break.
_END = r"(?![\s\S])"
_WIDE = "\u0080-\U0010ffff"
# Host characters other than ':': letters, digits, marks and sub-delimiters, '[', ']',
# any non-ASCII character, and escapes of non-ASCII bytes or '%25'.
_HOST_CHAR = r"(?:[A-Za-z0-9\-._~!$&'()*+,;=\[\]" + _WIDE + r"]|%(?:25|[89A-Fa-f][0-9A-Fa-f]))"
# Repeated groups below are possessive (*+, ++): Java matches those iteratively, so
# URLs of any length cannot exhaust the stack. Where a greedy match would have had to
# back off (user info up to the last '@', an IPv6 literal up to the last ']', the
# port after the last ':'), the pattern repeats whole segments instead.
_HOST_CHAR_NO_BRACKET = (r"(?:[A-Za-z0-9\-._~!$&'()*+,;=\[:" + _WIDE + r"]"
                         r"|%(?:25|[89A-Fa-f][0-9A-Fa-f]))")
_HOST = (r"(?:\[(?:" + _HOST_CHAR_NO_BRACKET + r"*+\])++(?::[0-9]*+)?+"
         r"|(?!\[)(?:(?:" + _HOST_CHAR + r"*+:)++[0-9]*+|" + _HOST_CHAR + r"*+))")
_USERINFO_SEGMENT = r"(?:[A-Za-z0-9\-._:~!$&'()*+,;=]|" + _HEX2 + r")*+@"
_AUTHORITY = r"(?:" + _USERINFO_SEGMENT + r")*+" + _HOST + r"(?:(?=[/?#])|" + _END + r")"
_PATH_RE = r"(?:[^%?#]|" + _HEX2 + r")*+"
_QUERY_RE = r"(?:\?[^#]*+)?+"
_FRAG_RE = r"(?:#(?:[^%]|" + _HEX2 + r")*+)?+"
# A URL reference that parses: no control character; after a scheme either an opaque
# rest, an authority, or a path not starting with '//'; without a scheme no ':' in the
# first path segment, and an authority after '//' unless it is '///'; well-formed
# escapes everywhere but in the query and the opaque part.
_VALID = (r"^(?=[^\x00-\x1f\x7f]*+" + _END + r")(?:"
          + _SCHEME + r":(?:(?!/)[^#]*|//" + _AUTHORITY + _PATH_RE + _QUERY_RE
          + r"|(?!//)" + _PATH_RE + _QUERY_RE + r")"
          + r"|(?![^/?#]*:)(?://(?!/)" + _AUTHORITY + _PATH_RE + _QUERY_RE
          + r"|(?!//(?!/))" + _PATH_RE + _QUERY_RE + r"))" + _FRAG_RE + _END)
_HAS_AUTH = r"^(?:" + _SCHEME + r"://|//(?!/))"
_HOSTPORT = r"^(?:" + _SCHEME + r":)?//(?:[^/?#]*@)?([^/?#]*)"
_OPAQUE = r"^" + _SCHEME + r":(?!/)"
# scheme (1) and path (2) of a hierarchical URL.
_SPLIT = r"^(?:(" + _SCHEME + r"):)?(?://[^/?#]*)?([^?#]*)"
_CTL = r"[\x00-\x1f\x7f]"


def _after(s: Column, n: Column) -> Column:
    """``s`` without its first ``n`` characters."""
    return F.substr(s, n + 1, F.greatest(F.length(s) - n, F.lit(0)))


def url_valid(url: Column) -> Column:
    """True when ``url`` parses as a URL reference: no control character, a valid
    host and port, well-formed percent escapes outside the query, valid user info,
    and no ':' in the first segment of a scheme-less relative path."""
    return url.isNotNull() & url.rlike(_VALID)


def url_host(url: Column) -> Column:
    """Host of ``url`` with port and letter case kept and user info removed; '' when
    the URL has no authority; NULL when it does not parse."""
    return F.when(url.rlike(_VALID),
                  F.when(url.rlike(_HAS_AUTH), F.regexp_extract(url, _HOSTPORT, 1))
                  .otherwise(F.lit("")))


def url_scheme(url: Column) -> Column:
    """Lower-cased scheme of ``url``, '' when it has none."""
    return F.lower(F.regexp_extract(url, r"^(" + _SCHEME + r"):", 1))


def url_path(url: Column) -> Column:
    """Path of ``url`` as written: no scheme, authority, query or fragment."""
    return F.when(url.rlike(_OPAQUE), F.lit("")).otherwise(F.regexp_extract(url, _SPLIT, 2))


def storage_key(url: Column) -> Column:
    """Archive object key of ``url``.

    One leading 'http://' is removed, then one leading 'https://' (case-sensitive).
    A key ending in '/' gets 'index.html'; a key without any '.' gets '/index.html'.
    """
    k1 = F.when(url.startswith("http://"), _after(url, F.lit(7))).otherwise(url)
    k2 = F.when(k1.startswith("https://"), _after(k1, F.lit(8))).otherwise(k1)
    return (F.when(k2.endswith("/"), F.concat(k2, F.lit("index.html")))
            .when(F.instr(k2, ".") == 0, F.concat(k2, F.lit("/index.html")))
            .otherwise(k2))


# Plain links: ASCII path characters that stay as written, or valid escapes.
_PLAIN_PATH = r"(?:[A-Za-z0-9\-._~!$&'()*+,;=:@/]|%[0-9A-Fa-f]{2})*+"
_PLAIN_FRAG = r"(?:#(?:[^%]|%[0-9A-Fa-f]{2})*+)?+"
_PLAIN_QUERY = r"(?:\?[^#]*+)?+"
_DOT_SEGMENT = r"(?:^|/)\.\.?(?:[/?#]|" + _END + r")"
_PLAIN_AUTHORITY = r"[A-Za-z0-9.\-]+(?::[0-9]*)?"
_PLAIN_ABSOLUTE = (r"^[A-Za-z][A-Za-z0-9+.\-]*://" + _PLAIN_AUTHORITY
                   + r"(?:/(?!/)" + _PLAIN_PATH + r")?" + _PLAIN_QUERY + _PLAIN_FRAG + _END)
_PLAIN_ROOTED = r"^/(?!/)" + _PLAIN_PATH + _PLAIN_QUERY + _PLAIN_FRAG + _END
_PLAIN_BASE = r"^[A-Za-z][A-Za-z0-9+.\-]*://" + _PLAIN_AUTHORITY + r"(?:[/?#]|" + _END + r")"


def base_facts(src: Column) -> dict[str, Column]:
    """Facts about a page URL that every link on the page reuses.

    ``ok``: it parses; ``host``: its host (NULL when it does not parse); ``root``:
    lower-cased scheme and authority when the URL is plain enough for the fast path.
    Compute them once per page and pass them to ``resolve_fast`` and ``resolve``.
    """
    ok = url_valid(src)
    root = F.when(ok & src.rlike(_PLAIN_BASE),
                  F.concat(F.lower(F.regexp_extract(src, r"^([^:]*):", 1)),
                           F.regexp_extract(src, r"^[^:]*(://[^/?#]*)", 1)))
    return {"ok": ok, "host": url_host(src), "root": root}


def resolve_fast(src: Column, href: Column, facts: dict[str, Column] | None = None) -> dict[str, Column]:
    """Resolution of plain links as column expressions.

    Returns ``url`` (NULL where the fast path does not apply) and ``host`` of that URL.
    Applies to absolute links with a plain host and path, and to root-relative links
    on a page whose URL has a plain scheme and host. Such links need no escaping and
    no dot-segment removal, so resolving them is string work, and their result is a
    valid URL whose host can be read off directly.
    """
    facts = facts or base_facts(src)
    ok_text = facts["ok"] & ~href.rlike(_CTL) & ~href.rlike(_DOT_SEGMENT)
    absolute = ok_text & href.rlike(_PLAIN_ABSOLUTE)
    rooted = ok_text & facts["root"].isNotNull() & href.rlike(_PLAIN_ROOTED)
    abs_out = F.concat(F.lower(F.regexp_extract(href, r"^([^:]*):", 1)),
                       F.regexp_extract(href, r"^[^:]*(:[^#]*)", 1))
    rooted_out = F.concat(facts["root"], F.regexp_extract(href, r"^([^#]*)", 1))
    url = F.when(absolute, abs_out).when(rooted, rooted_out)
    host = (F.when(absolute, F.regexp_extract(href, r"^[^:]*://([^/?#]*)", 1))
            .when(rooted, facts["host"]))
    return {"url": url, "host": host}


# ---------------------------------------------------------------------------
# Per-row resolution (RFC 3986 section 5.2) for the links the fast path leaves
# ---------------------------------------------------------------------------

# The same grammar as in ``url_valid``; both regular expression dialects read it alike.
_VALID_RE = re.compile(_VALID)
# Scheme, authority, path and query of a valid reference (RFC 3986 appendix B).
_PARTS_RE = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?")
# What a path may hold as written besides letters, digits and "-._~"; '%' starts a valid escape.
_PATH_SAFE = "!$&'()*+,;=:@/%"


def split_url(url: str) -> tuple[str | None, str | None, str, str | None] | None:
    """Scheme, authority, path and query of ``url``; None when it does not parse."""
    return _PARTS_RE.match(url).groups() if _VALID_RE.match(url) else None


#: Every link of a page shares the page's parts.
_split_page = functools.lru_cache(maxsize=4096)(split_url)


def _without_dots(path: str) -> str:
    """``path`` without its '.' and '..' segments (RFC 3986 section 5.2.4)."""
    segments = path.split("/")
    root = 1 if path.startswith("/") else 0
    kept: list[str] = []
    for segment in segments:
        if segment == "..":
            del kept[max(root, len(kept) - 1):]
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/".join(kept)


def resolve_reference(base_url: str, href: str) -> str | None:
    """``href`` resolved against ``base_url`` (RFC 3986 section 5.2), without its fragment.

    None when either string does not parse. Characters not allowed in a path are escaped
    there; all else stays as written. A rootless form such as ``mailto:x`` has no path to change.
    """
    link, page = split_url(href), _split_page(base_url)
    if link is None or page is None:
        return None
    scheme, authority, path, query = link
    if scheme and authority is None and not path.startswith("/"):
        return scheme.lower() + href[len(scheme):].partition("#")[0]
    if scheme is None:
        scheme = page[0]
        if authority is None:
            authority = page[1]
            if not path:
                path, query = page[2], page[3] if query is None else query
            elif not path.startswith("/"):
                folder = page[2].rpartition("/")
                path = (folder[0] + folder[1] or ("/" if authority else "")) + path
    path = quote(_without_dots(path), safe=_PATH_SAFE)
    return "".join((f"{scheme.lower()}:" if scheme else "", "" if authority is None else f"//{authority}",
                    path, "" if query is None else f"?{query}"))


def _resolve_batch(src: pd.Series, href: pd.Series) -> pd.Series:
    """Arrow-batched ``resolve_reference``; NULL inputs give NULL without work."""
    out = [None if s is None or h is None else resolve_reference(s, h)
           for s, h in zip(src.tolist(), href.tolist())]
    return pd.Series(out, dtype=object)


# Declared nondeterministic only so the optimizer never copies the call into a filter
# pushed below it (which would run the helper twice per row); results are repeatable.
resolve_udf = F.pandas_udf(_resolve_batch, T.StringType()).asNondeterministic()


def resolve(src: Column, href: Column, facts: dict[str, Column] | None = None) -> Column:
    """Absolute URL of ``href`` on page ``src``, fragment removed; NULL if unparsable.

    Plain links resolve as column expressions; the per-row helper sees only the rest
    (it receives NULL for plain rows, so it does no work for them).
    """
    return resolve_with_host(src, href, facts)["url"]


def resolve_with_host(src: Column, href: Column, facts: dict[str, Column] | None = None) -> dict[str, Column]:
    """``resolve`` and the host of its result (NULL when the result does not parse).

    The host of a fast-path result is read off directly; only results of the per-row
    helper are checked with the full URL grammar.
    """
    fast = resolve_fast(src, href, facts)
    slow = resolve_udf(F.when(fast["url"].isNull(), src), F.when(fast["url"].isNull(), href))
    url = F.coalesce(fast["url"], slow)
    host = F.when(fast["url"].isNotNull(), fast["host"]).otherwise(url_host(slow))
    return {"url": url, "host": host}
