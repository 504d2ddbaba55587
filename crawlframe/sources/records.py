"""The crawler's queue records as JSON lines: import with a quarantine, and export.

Three record kinds travel through the queues:

* target (frontier): ``{"ID": url, "URL": url, "Depth": n}``
* manifest (parser_queue): ``{"url": u, "s3_key": k, "depth": n, "saved_at": s}``
* dead letter (dlq): ``{"target": {target}, "error": e, "time": rfc3339}``

Import checks each payload (a JSON object whose known keys, matched without regard to
case, have the right types, and whose ``time`` is RFC 3339 when set) with a small
per-row helper that also lower-cases the keys; the typed fields are then read with
``from_json`` and an explicit schema per record kind. Payloads that fail go to a
quarantine with their raw text. Export writes compact JSON with the crawler's escaping.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("url", T.StringType()),
                              T.StructField("depth", T.LongType())])
MANIFEST_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("s3_key", T.StringType()),
                                T.StructField("depth", T.LongType()), T.StructField("saved_at", T.StringType())])
DEAD_LETTER_SCHEMA = T.StructType([T.StructField("target", TARGET_SCHEMA), T.StructField("error", T.StringType()),
                                   T.StructField("time", T.StringType())])
KIND_OF_QUEUE = {"frontier": "target", "parser_queue": "manifest", "dlq": "dead_letter"}

_STR, _INT, _OBJ = "string", "int", "object"
_FIELDS = {
    "target": {"id": _STR, "url": _STR, "depth": _INT},
    "manifest": {"url": _STR, "s3_key": _STR, "depth": _INT, "saved_at": _STR},
    "dead_letter": {"target": _OBJ, "error": _STR, "time": _STR},
}
_RFC3339 = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(?:Z|[+-]([0-9]{2}):([0-9]{2}))")


def _is_rfc3339(text: str) -> bool:
    """True for a date and time that exist, with an offset of less than a day."""
    parts = _RFC3339.fullmatch(text)
    if not parts or int(parts[2] or 0) > 23 or int(parts[3] or 0) > 59:
        return False
    try:
        dt.datetime.fromisoformat(parts[1])
    except ValueError:
        return False
    return True


def _no_constants(name: str):
    raise ValueError(name)


def _typed(value, kind: str) -> bool:
    if value is None:
        return True
    if kind == _STR:
        return isinstance(value, str)
    if kind == _INT:
        return isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31
    return isinstance(value, dict)


def _normalize(obj: dict, fields: dict[str, str]):
    """Known keys lower-cased and type-checked; None when a type is wrong."""
    out = {}
    for key, value in obj.items():
        low = key.lower()
        if low in fields:
            if not _typed(value, fields[low]):
                return None
            out[low] = value
    return out


def normalize_payload(queue_name: str | None, payload: str | None) -> str | None:
    """Canonical JSON (lower-case known keys) of a valid payload, else None."""
    kind = KIND_OF_QUEUE.get(queue_name or "")
    if kind is None or payload is None:
        return None
    try:
        obj = json.loads(payload, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = _normalize(obj, _FIELDS[kind])
    if out is None:
        return None
    if kind == "dead_letter":
        if out.get("target") is not None:
            target = _normalize(out["target"], _FIELDS["target"])
            if target is None:
                return None
            out["target"] = target
        time = out.get("time")
        if time and not _is_rfc3339(time):
            return None
    return json.dumps(out)  # ASCII: a lone surrogate in a payload stays an escape


@F.pandas_udf(T.StringType())
def _normalize_udf(queue_name: pd.Series, payload: pd.Series) -> pd.Series:
    return pd.Series([normalize_payload(q, p) for q, p in zip(queue_name.tolist(), payload.tolist())],
                     dtype=object)


def _event_time(s: F.Column) -> F.Column:
    return F.when(s != "", F.try_to_timestamp(s))


def crawl_records_json(messages: DataFrame) -> DataFrame:
    """One typed row per queue message; invalid payloads keep only their raw text."""
    norm = messages.select("message_id", "queue_name", "payload",
                           _normalize_udf(F.col("queue_name"), F.col("payload")).alias("_n"))
    tgt = F.from_json("_n", TARGET_SCHEMA)
    man = F.from_json("_n", MANIFEST_SCHEMA)
    dlq = F.from_json("_n", DEAD_LETTER_SCHEMA)
    q = F.col("queue_name")
    url = (F.when(q == "frontier", tgt["url"]).when(q == "parser_queue", man["url"])
           .when(q == "dlq", dlq["target"]["url"]))
    depth = (F.when(q == "frontier", tgt["depth"]).when(q == "parser_queue", man["depth"])
             .when(q == "dlq", dlq["target"]["depth"]))
    event_time = (F.when(q == "parser_queue", _event_time(man["saved_at"]))
                  .when(q == "dlq", _event_time(dlq["time"])))
    valid = F.col("_n").isNotNull()
    return norm.select(
        "message_id", "queue_name", valid.alias("valid"),
        F.when(valid, url).alias("url"),
        F.when(valid, depth).cast("int").alias("depth"),
        F.when(valid & (q == "parser_queue"), man["s3_key"]).alias("storage_key"),
        F.when(valid & (q == "dlq"), dlq["error"]).alias("error"),
        F.when(valid, event_time).alias("event_time"),
        F.when(~valid, F.col("payload")).alias("raw"))


def run_import_records(messages: DataFrame, out_dir: str) -> None:
    """Split queue messages into ``targets``, ``manifest``, ``dead_letters`` and
    ``quarantine`` tables under ``out_dir`` (overwritten)."""
    rec = crawl_records_json(messages)
    ok = rec.where("valid")
    (ok.where(F.col("queue_name") == "frontier").select("message_id", "url", "depth")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "targets")))
    (ok.where(F.col("queue_name") == "parser_queue")
     .select("message_id", "url", "storage_key", "depth", F.col("event_time").alias("saved_at"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "manifest")))
    (ok.where(F.col("queue_name") == "dlq")
     .select("message_id", F.struct("url", "depth").alias("target"), "error",
             F.col("event_time").alias("time"))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "dead_letters")))
    (rec.where("NOT valid").select("message_id", "queue_name", "raw")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))


def _crawler_escapes(line: F.Column) -> F.Column:
    """Turn Spark's JSON text into the crawler's, which differs only within strings: hex digits
    of escapes in lower case, and '<', '>', '&', U+2028 and U+2029 escaped too."""
    for n in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20)):  # Spark writes these in capitals
        line = F.regexp_replace(line, r"(?<!\\)((?:\\\\)*+)\\u" + f"{n:04X}", "$1\\\\u" + f"{n:04x}")
    for ch in "<>&\u2028\u2029":
        line = F.regexp_replace(line, ch, f"\\\\u{ord(ch):04x}")
    return line


def _rfc3339_seconds(ts: F.Column, session_tz: str) -> F.Column:
    """UTC 'YYYY-MM-DDTHH:MM:SSZ' of ``ts`` whatever the session time zone; '' for NULL."""
    utc_wall = F.to_utc_timestamp(ts, session_tz)
    return F.coalesce(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def target_lines(targets: DataFrame) -> DataFrame:
    """JSON lines of frontier targets; ``ID`` repeats the URL."""
    rec = F.struct(F.col("url").alias("ID"), F.col("url").alias("URL"), F.col("depth").alias("Depth"))
    return targets.select(F.lit("target").alias("kind"), _crawler_escapes(F.to_json(rec)).alias("line"))


def manifest_lines(manifest: DataFrame) -> DataFrame:
    """JSON lines of parse hand-off rows; a missing ``saved_at`` is written as ''."""
    rec = F.struct(F.col("url"), F.col("storage_key").alias("s3_key"), F.col("depth"),
                   _rfc3339_seconds(F.col("saved_at"), _session_tz(manifest)).alias("saved_at"))
    return manifest.select(F.lit("manifest").alias("kind"), _crawler_escapes(F.to_json(rec)).alias("line"))


def dead_letter_lines(letters: DataFrame) -> DataFrame:
    """JSON lines of dead letters: target, error and RFC 3339 time."""
    target = F.struct(F.col("target.url").alias("ID"), F.col("target.url").alias("URL"),
                      F.col("target.depth").alias("Depth"))
    rec = F.struct(target.alias("target"), F.col("error"),
                   _rfc3339_seconds(F.col("time"), _session_tz(letters)).alias("time"))
    return letters.select(F.lit("dead_letter").alias("kind"), _crawler_escapes(F.to_json(rec)).alias("line"))


def export_crawl_records(targets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Frontier and manifest rows as JSON lines, repeated rows kept."""
    return target_lines(targets).unionByName(manifest_lines(manifest))


def write_json_lines(lines: DataFrame, out_dir: str) -> None:
    """Write (kind, line) rows as text files, one folder per kind."""
    lines.write.mode("overwrite").partitionBy("kind").text(out_dir)
