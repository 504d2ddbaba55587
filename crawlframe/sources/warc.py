"""The page archive as WARC records, and as ``.warc.gz`` files that replay tools read."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits of base 32 as Spark writes numbers, and as RFC 4648 does.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_digest(body: Column) -> Column:
    """'sha1:' and the SHA-1 of ``body`` in Base32: every 5 hex digits are 4 digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(body), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), _DIGITS, _BASE32))


def _one_line(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def warc_records(archive: DataFrame) -> DataFrame:
    """One WARC/1.1 'resource' record per archive write: (storage_key, url, saved_at, digest, record)."""
    zone = archive.sparkSession.conf.get("spark.sql.session.timeZone")
    date = F.date_format(F.to_utc_timestamp("saved_at", zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    content_type = F.when(F.col("content_type") != "", F.col("content_type")).otherwise("application/octet-stream")
    fields = [("WARC-Type", F.lit("resource")), ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
              ("WARC-Target-URI", _one_line(F.col("url"))), ("WARC-Date", date), ("Content-Type", _one_line(content_type)),
              ("Content-Length", F.length("body").cast("string")), ("WARC-Block-Digest", F.col("digest"))]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    head = F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"))
    return archive.withColumn("digest", sha1_digest(F.col("body"))).select(
        "storage_key", "url", "saved_at", "digest",
        F.concat(F.encode(head, "UTF-8"), F.col("body"), F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))


def write_warc(records: DataFrame, out_dir: str) -> DataFrame:
    """Write records as ``.warc.gz`` files, one per task, each record a gzip member: (file, records).

    A file gets its name when it is whole, and a repeated task writes the same name again.
    ``out_dir`` is a path or URI that all executors reach.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        store.create_dir(folder, recursive=True)
        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():05d}.warc.gz"
        begun, n = f"{name}.{task.taskAttemptId()}", 0
        with store.open_output_stream(begun, compression=None) as out:
            for batch in batches:
                for record in batch.column(0):
                    out.write(gzip.compress(record.as_py(), mtime=0))
                    n += 1
        store.move(begun, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "records": pa.array([n], pa.int64())})

    written = records.select("record").mapInArrow(write, "file string, records long").collect()
    return records.sparkSession.createDataFrame(written, "file string, records long")
