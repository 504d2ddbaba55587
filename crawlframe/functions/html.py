"""HTML tokenizing for link and text extraction.

A page is read as UTF-8 (invalid sequences become U+FFFD) and tokenized the way an
HTML5 tokenizer without tree building does it:

* tags start at '<' followed by a letter; '</' followed by a letter is an end tag,
  '</>' is dropped, other '</', '<!' and '<?' forms are comments up to the next '>';
* after a start tag of a raw-text element (script, style, title, textarea, noscript,
  iframe, xmp, noembed, noframes, plaintext) everything up to its end tag is one text
  token, and script content follows the script escape states;
* attribute values may be double-quoted, single-quoted or unquoted; character
  references are decoded in attributes (attribute rules) and in ordinary text,
  title and textarea, but not in the other raw-text elements;
* a tag that reaches the end of input unclosed ends tokenizing.

Links are the first ``href`` of every ``<a>`` start tag that is not self-closing.
Text is every text token with Unicode white space trimmed, each followed by one space.
"""

from __future__ import annotations

import re
from html.entities import html5 as _ENTITIES

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What may follow the name 'a' of an anchor tag (end of input included).
_A_NAME_END = frozenset(["", " ", "\n", "\r", "\t", "\f", "/", ">"])
_RAW_TAGS = frozenset(["iframe", "noembed", "noframes", "noscript", "plaintext", "script",
                       "style", "textarea", "title", "xmp"])
# Raw-text elements whose content still has character references decoded.
_ESCAPABLE_RAW = frozenset(["textarea", "title"])
_TAG_OPEN = re.compile(r"<[A-Za-z/!?]")
_TAG_NAME = re.compile(r"[^ \n\r\t\f/>]*")
_ATTR_KEY = re.compile(r"[^ \n\r\t\f/>=]*")
_UNQUOTED = re.compile(r"[^ \n\r\t\f>]*")
_SKIP_WS = re.compile(r"[ \n\r\t\f]*")
_COMMENT_END = re.compile(r"--!?>")
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The end of a tag whose attributes are not needed, by the same steps as ``_read_tag``:
# name, then (key, optional '/', or '=' and a quoted or unquoted value)* up to '>'.
# Possessive quantifiers keep it deterministic; an unclosed quote makes it fail, and the
# caller then falls back to ``_read_tag``.
_TAG_END = re.compile(r"[^ \n\r\t\f/>]*+[ \n\r\t\f]*+"
                      r"(?:(?!>)(?>=?[^ \n\r\t\f/>=]*)[ \n\r\t\f]*+"
                      r"(?>/|=[ \n\r\t\f]*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])[^ \n\r\t\f>]*+)|(?![=/]))"
                      r"[ \n\r\t\f]*+)*+>")
_NAME_ONLY = re.compile(r"[^ \n\r\t\f/>]*")
_RAW_END = {tag: re.compile(r"</" + tag + r"[ \n\r\t\f/>]", re.I | re.A) for tag in _RAW_TAGS}

# Unicode white space as trimmed from text tokens: the Latin-1 spaces (tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space) and the
# other White_Space code points.
_SPACE = ("\t\n\v\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
          + "\u2028\u2029\u202f\u205f\u3000")

# A character reference: hexadecimal, decimal or named.
_REFERENCE = re.compile(r"&(?:#[xX]([0-9A-Fa-f]+);?|#([0-9]+);?|([A-Za-z][A-Za-z0-9]*;?))")
# Names that also count without ';', the longest first.
_OPEN_NAME = re.compile("|".join(sorted((n for n in _ENTITIES if n[-1] != ";"), key=len, reverse=True)))


def _numbered(digits: str, base: int) -> str:
    """The character of a numeric reference; 0x80 to 0x9F mean bytes of Windows-1252."""
    digits = digits.lstrip("0")
    code = int(digits, base) if 0 < len(digits) < 8 else 0
    if 0x80 <= code < 0xA0:
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return "\ufffd" if code == 0 or 0xD800 <= code < 0xE000 or code > 0x10FFFF else chr(code)


def unescape(s: str, attribute: bool = False) -> str:
    """Decode the character references of ``s`` by the HTML standard.

    In text, the start of an unknown name counts if it is a name that needs no ';'. In an
    ``attribute``, such a name stays as written before '=' or another name character.
    """
    def decoded(m: re.Match) -> str:
        hexadecimal, decimal, name = m.groups()
        if name is None:
            return _numbered(hexadecimal, 16) if hexadecimal else _numbered(decimal, 10)
        if name in _ENTITIES and not (attribute and name[-1] != ";" and s.startswith("=", m.end())):
            return _ENTITIES[name]
        start = None if attribute else _OPEN_NAME.match(name)
        return _ENTITIES[start.group()] + name[start.end():] if start else m.group()

    return _REFERENCE.sub(decoded, s) if "&" in s else s


def _newlines(s: str) -> str:
    if "\r" not in s:
        return s
    return s.replace("\r\n", "\n").replace("\r", "\n")


def _read_tag(s: str, p: int):
    """Read a tag whose name starts at ``p``: (lower-cased name, attributes, end), where
    ``end`` is the index after '>', or None when the input ends first."""
    n = len(s)
    m = _TAG_NAME.match(s, p)
    name = m.group().translate(_ASCII_LOWER)
    p = _SKIP_WS.match(s, m.end()).end()
    attrs = []
    while True:
        if p >= n:
            return None
        if s[p] == ">":
            return name, attrs, p + 1
        q = p + 1 if s[p] == "=" else p
        q = _ATTR_KEY.match(s, q).end()
        key = s[p:q]
        p = _SKIP_WS.match(s, q).end()
        if p >= n:
            return None
        value = ""
        c = s[p]
        if c == "/":
            p += 1
        elif c == "=":
            p = _SKIP_WS.match(s, p + 1).end()
            if p >= n:
                return None
            quote = s[p]
            if quote == '"' or quote == "'":
                e = s.find(quote, p + 1)
                if e < 0:
                    return None
                value = s[p + 1:e]
                p = e + 1
            elif quote != ">":
                e = _UNQUOTED.match(s, p).end()
                value = s[p:e]
                p = e
                if p >= n:
                    return None
        if key:
            attrs.append((key, value))
        p = _SKIP_WS.match(s, p).end()


def _skip_tag(s: str, p: int):
    """(lower-cased name, end) of the tag whose name starts at ``p``; None at end of input."""
    m = _TAG_END.match(s, p)
    if m is None:
        tag = _read_tag(s, p)
        return None if tag is None else (tag[0], tag[2])
    return _NAME_ONLY.match(s, p).group().translate(_ASCII_LOWER), m.end()


def _raw_end_tag(s: str, q: int, tag: str):
    """After '</' at ``q``: True if ``tag`` and a delimiter follow, False if not, None at
    the end of input."""
    n = len(s)
    for i, ch in enumerate(tag):
        if q + i >= n:
            return None
        if s[q + i].translate(_ASCII_LOWER) != ch:
            return False
    if q + len(tag) >= n:
        return None
    return s[q + len(tag)] in " \n\r\t\f/>"


def _script_end(s: str, i: int) -> int:
    """End of script content starting at ``i``, following the script escape states."""
    n = len(s)
    DATA, ESC, ESC_DASH, ESC_DASH_DASH, DBL, DBL_DASH, DBL_DASH_DASH = range(7)
    state = DATA
    p = i
    while True:
        if state == DATA:
            k = s.find("<", p)
            if k < 0 or k + 1 >= n:
                return n
            c = s[k + 1]
            if c == "/":
                hit = _raw_end_tag(s, k + 2, "script")
                if hit is None:
                    return n
                if hit:
                    return k
                p = k + 2
            elif c == "!":
                if s.startswith("--", k + 2):
                    state, p = ESC_DASH_DASH, k + 4
                elif k + 3 >= n and s[k + 2:] in ("", "-"):
                    return n
                else:
                    p = k + 2
            else:
                p = k + 1
            continue
        if p >= n:
            return n
        c = s[p]
        if state in (ESC, ESC_DASH, ESC_DASH_DASH):
            if c == "-":
                state = ESC_DASH if state == ESC else ESC_DASH_DASH
                p += 1
            elif c == "<":
                if p + 1 >= n:
                    return n
                d = s[p + 1]
                if d == "/":
                    hit = _raw_end_tag(s, p + 2, "script")
                    if hit is None:
                        return n
                    if hit:
                        return p
                    state, p = ESC, p + 2
                elif d.isascii() and d.isalpha():
                    hit = _raw_end_tag(s, p + 1, "script")
                    if hit is None:
                        return n
                    state, p = (DBL, p + 8) if hit else (ESC, p + 1)
                else:
                    state, p = DATA, p + 1
            elif c == ">" and state == ESC_DASH_DASH:
                state, p = DATA, p + 1
            else:
                state, p = ESC, p + 1
            continue
        # double-escaped states
        if c == "-":
            state = DBL_DASH if state == DBL else DBL_DASH_DASH
            p += 1
        elif c == "<":
            if p + 1 < n and s[p + 1] == "/":
                hit = _raw_end_tag(s, p + 2, "script")
                if hit is None:
                    return n
                state, p = (ESC, p + 9) if hit else (DBL, p + 2)
            else:
                state, p = DBL, p + 1
        elif c == ">" and state == DBL_DASH_DASH:
            state, p = DATA, p + 1
        else:
            state, p = DBL, p + 1


def tokenize(html: str, want_links: bool = True, want_text: bool = True):
    """Links and text of one page: (list of href values, text string)."""
    links: list[str] = []
    parts: list[str] = []
    n = len(html)
    i = 0
    raw_tag = None

    def emit(data: str, raw: str | None) -> None:
        if not want_text:
            return
        data = _newlines(data)
        if raw is not None:
            if "\x00" in data:
                data = data.replace("\x00", "\ufffd")
            if raw in _ESCAPABLE_RAW:
                data = unescape(data)
        else:
            data = unescape(data)
        parts.append(data.strip(_SPACE))
        parts.append(" ")

    while True:
        if raw_tag is not None:
            if raw_tag == "plaintext":
                end = n
            elif raw_tag == "script":
                end = _script_end(html, i)
            else:
                m = _RAW_END[raw_tag].search(html, i)
                end = m.start() if m else n
            if end > i:
                emit(html[i:end], raw_tag)
            i = end
            raw_tag = None
            if i >= n:
                break
        m = _TAG_OPEN.search(html, i)
        if m is None:
            if i < n:
                emit(html[i:], None)
            break
        j = m.start()
        if j > i:
            emit(html[i:j], None)
        c = html[j + 1]
        if c.isalpha():
            if want_links and c in "aA" and html[j + 2:j + 3] in _A_NAME_END:
                tag = _read_tag(html, j + 1)
                if tag is None:
                    break
                name, attrs, end = tag
                if html[end - 2] != "/":
                    for key, value in attrs:
                        if key.translate(_ASCII_LOWER) == "href":
                            links.append(unescape(_newlines(value), attribute=True))
            else:
                tag = _skip_tag(html, j + 1)
                if tag is None:
                    break
                name, end = tag
            if name in _RAW_TAGS:
                raw_tag = name
            i = end
        elif c == "/":
            if j + 2 >= n:
                emit(html[j:], None)
                break
            d = html[j + 2]
            if d == ">":
                i = j + 3
            elif d.isascii() and d.isalpha():
                tag = _read_tag(html, j + 2)
                if tag is None:
                    break
                i = tag[2]
            else:
                e = html.find(">", j + 2)
                if e < 0:
                    break
                i = e + 1
        elif c == "!":
            if html.startswith("--", j + 2):
                k = j + 4
                if html.startswith(">", k):
                    i = k + 1
                elif html.startswith("->", k):
                    i = k + 2
                else:
                    e = _COMMENT_END.search(html, k)
                    if e is None:
                        break
                    i = e.end()
            else:
                e = html.find(">", j + 2)
                if e < 0:
                    break
                i = e + 1
        else:  # '<?'
            e = html.find(">", j + 1)
            if e < 0:
                break
            i = e + 1
    return links, "".join(parts)


def decode_body(body: bytes | None) -> str | None:
    """Page bytes as text: UTF-8, invalid sequences replaced by U+FFFD."""
    if body is None:
        return None
    return bytes(body).decode("utf-8", "replace")


def page_links(body: bytes | None) -> list[str] | None:
    text = decode_body(body)
    return None if text is None else tokenize(text, want_links=True, want_text=False)[0]


def page_text(body: bytes | None) -> str | None:
    text = decode_body(body)
    return None if text is None else tokenize(text, want_links=False, want_text=True)[1]


# Pages reach these a hundred at a time, pickled. An Arrow batch would hold thousands of bodies at once.
_links_udf = F.udf(page_links, T.ArrayType(T.StringType()), useArrow=False)
_text_udf = F.udf(page_text, T.StringType(), useArrow=False)


def html_links(body: Column) -> Column:
    """Array of ``<a href>`` values of a page body (binary), in document order."""
    return _links_udf(body)


def html_text(body: Column) -> Column:
    """Text of a page body (binary): trimmed text tokens, each followed by one space."""
    return _text_udf(body)
