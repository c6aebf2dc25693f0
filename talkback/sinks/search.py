"""Upserting documents into a search index by id, in bulk.

Each document carries its own id (derived from its topic position), so
writing the same rows again replaces rather than duplicates them.  An HTTP
index receives newline-delimited bulk requests from every partition in
parallel; nothing passes through the driver.  A folder index keeps the
latest document per id in a keyed table (see :mod:`talkback.sinks.keyed`).
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.sinks.keyed import KeyedTable

#: Index mapping of result documents: the whole-second time and numeric shares.
RESULT_MAPPING = {
    "mappings": {
        "properties": {
            "created_at": {"type": "date", "format": "yyyy-MM-dd'T'HH:mm:ss"},
            "comment": {"type": "text", "fielddata": True},
            "positive_percentage": {"type": "double"},
            "negative_percentage": {"type": "double"},
            "positive_comments": {"type": "long"},
            "negative_comments": {"type": "long"},
            "prediction": {"type": "double"},
        }
    }
}


class HttpBulkTransport:
    """Sends one bulk body to ``<url>/_bulk``; picklable, so tasks can use it."""

    def __init__(self, url: str, timeout: float = 60.0):
        self.url = url.rstrip("/")
        self.timeout = timeout

    def __call__(self, body: str) -> None:
        req = urllib.request.Request(f"{self.url}/_bulk", data=body.encode("utf-8"), headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        if reply.get("errors"):
            raise RuntimeError("bulk request had failed items")


def create_index(url: str, index: str, mapping: dict = RESULT_MAPPING, timeout: float = 60.0) -> bool:
    """Create ``index`` with ``mapping`` if it is absent; True when created.

    An index that already exists is left as it is, so a rerun is harmless.
    """
    req = urllib.request.Request(
        f"{url.rstrip('/')}/{index}", data=json.dumps(mapping).encode("utf-8"), method="PUT", headers={"Content-Type": "application/json"}
    )
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return bool(json.loads(resp.read().decode("utf-8")).get("acknowledged"))
    except urllib.error.HTTPError as err:
        if err.code == 400:
            return False
        raise


@dataclass(frozen=True)
class SearchIndex:
    """A search index: ``create`` makes it with a mapping if it is absent, ``send`` takes bulk bodies."""

    name: str
    create: Callable[[str, dict], bool]
    send: Callable[[str], None]

    def upsert(self, documents: DataFrame) -> None:
        """Write ``(doc_id, document)`` rows, replacing documents with the same id."""
        bulk_upsert(documents, self.name, self.send)


def http_index(url: str, name: str) -> SearchIndex:
    """The index ``name`` of the HTTP search service at ``url``."""
    return SearchIndex(name, lambda index, mapping: create_index(url, index, mapping), HttpBulkTransport(url))


def bulk_bodies(rows: Iterable, index: str, batch_size: int) -> Iterable[str]:
    """Newline-delimited bulk bodies of at most ``batch_size`` index actions."""
    lines: list[str] = []
    for r in rows:
        lines.append(json.dumps({"index": {"_index": index, "_id": r["doc_id"]}}))
        lines.append(r["document"])
        if len(lines) >= 2 * batch_size:
            yield "\n".join(lines) + "\n"
            lines = []
    if lines:
        yield "\n".join(lines) + "\n"


def bulk_upsert(documents: DataFrame, index: str, transport: Callable[[str], None], batch_size: int = 500) -> None:
    """Send ``(doc_id, document)`` rows to the index from every partition."""

    def send(rows):
        for body in bulk_bodies(rows, index, batch_size):
            transport(body)

    documents.select("doc_id", "document").foreachPartition(send)


def folder_index(path: str) -> KeyedTable:
    """A folder index: of each ``doc_id`` the document of the last merge that had one."""
    newest = lambda rows: rows.groupBy("doc_id").agg(F.max(F.struct("merge", "document")).alias("_last")).select("doc_id", "_last.merge", "_last.document")
    return KeyedTable(path, ("doc_id",), newest)


def folder_index_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The current documents of a folder index, or None when it is empty."""
    rows = folder_index(path).read(spark)
    return rows and rows.select("doc_id", "document")


def folder_index_upsert(spark: SparkSession, documents: DataFrame, path: str) -> list[str]:
    """Merge documents into a folder index by ``doc_id``; returns the buckets touched.

    New documents replace stored ones with the same id.
    """
    index = folder_index(path)
    return index.merge(documents.select("doc_id", "document", F.lit(index.merges(spark)).cast("bigint").alias("merge")))
