"""Upserts of JSON documents into a CouchDB-compatible document store.

Documents arrive as rows ``collection, doc_id, document`` (a JSON object as
text). Rows are repartitioned by collection and written from the executors,
one connection per partition and bulk requests of ``batch_size`` documents:

1. ``PUT /<collection>`` creates the collection; 201/202 (created) and 412
   (already exists) are success.
2. ``POST /<collection>/_all_docs`` with the batch's ids returns the current
   revision of each id, live or deleted.
3. ``POST /<collection>/_bulk_docs`` writes every document with ``_id`` and,
   when one exists, the current ``_rev``, so the write continues the stored
   revision instead of conflicting.

Because the id is the document's natural key (its date), replaying a batch
upserts the same documents again and leaves one document per id. Any other
status, or a per-document error in the bulk reply, raises and fails the job.
Bodies are sent as UTF-8 JSON.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoreError(RuntimeError):
    """The store answered with an error; the write is not complete."""


class HttpTransport:
    """Plain HTTP transport on the standard library."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def request(self, method: str, url: str, body: bytes | None = None) -> tuple[int, bytes]:
        req = urllib.request.Request(url, data=body, method=method)
        if body is not None:
            req.add_header("Content-Type", "application/json; charset=utf-8")
        req.add_header("Accept", "application/json")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()


class DocumentStoreClient:
    """The three store calls a publish needs, over a transport."""

    def __init__(self, endpoint: str, transport):
        self.endpoint = endpoint.rstrip("/")
        self.transport = transport

    def _url(self, collection: str, path: str = "") -> str:
        return f"{self.endpoint}/{quote(collection, safe='')}{path}"

    def ensure_collection(self, collection: str) -> None:
        status, body = self.transport.request("PUT", self._url(collection))
        if status not in (201, 202, 412):
            raise StoreError(f"creating collection {collection}: HTTP {status} {body[:200]!r}")

    def current_state(self, collection: str, ids: list[str]) -> dict[str, tuple[str, bool]]:
        """Current ``(rev, deleted)`` of each id the store knows, live or deleted."""
        payload = json.dumps({"keys": ids}).encode("utf-8")
        status, body = self.transport.request("POST", self._url(collection, "/_all_docs"), payload)
        if status == 404:  # no such collection
            return {}
        if status != 200:
            raise StoreError(f"reading revisions of {collection}: HTTP {status} {body[:200]!r}")
        state = {}
        for row in json.loads(body.decode("utf-8")).get("rows", []):
            value = row.get("value") or {}
            if "rev" in value:
                state[row["key"]] = (value["rev"], bool(value.get("deleted")))
        return state

    def current_revisions(self, collection: str, ids: list[str]) -> dict[str, str]:
        return {k: rev for k, (rev, _) in self.current_state(collection, ids).items()}

    def collections(self) -> list[str]:
        status, body = self.transport.request("GET", f"{self.endpoint}/_all_dbs")
        if status != 200:
            raise StoreError(f"listing collections: HTTP {status} {body[:200]!r}")
        return [name for name in json.loads(body.decode("utf-8")) if not name.startswith("_")]

    def pages(self, collection: str, page_size: int) -> Iterator[list[dict]]:
        """All live documents in the order of their ids; each page starts after the last id of the one before."""
        start = ""
        while True:
            query = f"/_all_docs?include_docs=true&limit={page_size + 1}{start}"
            status, body = self.transport.request("GET", self._url(collection, query))
            if status != 200:
                raise StoreError(f"reading {collection}: HTTP {status} {body[:200]!r}")
            rows = json.loads(body.decode("utf-8"))["rows"]
            yield [row["doc"] for row in rows[:page_size] if not row["id"].startswith("_design/")]
            if len(rows) <= page_size:
                return
            start = f"&startkey={quote(json.dumps(rows[page_size]['id']), safe='')}"

    def bulk_upsert(self, collection: str, docs: list[dict]) -> list[dict]:
        payload = json.dumps({"docs": docs}, ensure_ascii=False).encode("utf-8")
        status, body = self.transport.request("POST", self._url(collection, "/_bulk_docs"), payload)
        if status not in (201, 202):
            raise StoreError(f"writing to {collection}: HTTP {status} {body[:200]!r}")
        results = json.loads(body.decode("utf-8"))
        failed = [r for r in results if r.get("error")]
        if failed:
            raise StoreError(f"writing to {collection}: {len(failed)} documents failed, first {failed[0]}")
        return results


def _flush(client: DocumentStoreClient, collection: str, batch: list[tuple[str, str]], created: set) -> None:
    if collection not in created:
        client.ensure_collection(collection)
        created.add(collection)
    revs = client.current_revisions(collection, [doc_id for doc_id, _ in batch])
    docs = []
    for doc_id, text in batch:
        doc = {"_id": doc_id, **json.loads(text)}
        if doc_id in revs:
            doc["_rev"] = revs[doc_id]
        docs.append(doc)
    client.bulk_upsert(collection, docs)


def publish_partition(
    rows: Iterable, endpoint: str, transport_factory: Callable[[], object], batch_size: int = 500
) -> None:
    """Upsert one partition's documents; ids within a partition are distinct per collection."""
    client = DocumentStoreClient(endpoint, transport_factory())
    pending: dict[str, list[tuple[str, str]]] = {}
    created: set = set()
    for row in rows:
        batch = pending.setdefault(row["collection"], [])
        batch.append((row["doc_id"], row["document"]))
        if len(batch) >= batch_size:
            _flush(client, row["collection"], batch, created)
            pending[row["collection"]] = []
    for collection, batch in pending.items():
        if batch:
            _flush(client, collection, batch, created)


def publish_documents(
    docs: DataFrame,
    endpoint: str,
    transport_factory: Callable[[], object] = HttpTransport,
    batch_size: int = 500,
) -> None:
    """Upsert ``collection, doc_id, document`` rows into the store at ``endpoint``.

    Partitioning by collection keeps each collection's creation and revisions
    in one task, so concurrent tasks never race on the same document.
    """
    rows = docs.select("collection", "doc_id", "document").repartition(F.col("collection"))
    rows.foreachPartition(lambda part: publish_partition(part, endpoint, transport_factory, batch_size))


def read_documents(
    spark: SparkSession,
    endpoint: str,
    transport_factory: Callable[[], object] = HttpTransport,
    page_size: int = 500,
) -> DataFrame:
    """``collection, doc_id, rev, body, deleted`` of every live document, read page by page in a task for each collection."""

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = DocumentStoreClient(endpoint, transport_factory())
        for collection in (name for batch in batches for name in batch["collection"]):
            for page in client.pages(collection, page_size):
                rows = [
                    (collection, doc.pop("_id"), doc.pop("_rev"), json.dumps(doc, ensure_ascii=False), False) for doc in page
                ]
                yield pd.DataFrame(rows, columns=["collection", "doc_id", "rev", "body", "deleted"])

    names = [(name,) for name in DocumentStoreClient(endpoint, transport_factory()).collections()]
    collections = spark.createDataFrame(names, "collection string").repartition("collection")
    return collections.mapInPandas(read, "collection string, doc_id string, rev string, body string, deleted boolean")


def delete_documents(
    docs: DataFrame, endpoint: str, transport_factory: Callable[[], object] = HttpTransport, batch_size: int = 500
) -> None:
    """Delete the documents named by ``collection, doc_id``; those already gone are skipped."""
    actions = docs.select("collection", "doc_id", F.lit("delete").alias("action")).repartition(F.col("collection"))
    actions.foreachPartition(lambda part: _apply_migration(part, endpoint, transport_factory, batch_size))


def _apply_migration(rows: Iterable, endpoint: str, transport_factory: Callable[[], object], batch_size: int) -> None:
    client = DocumentStoreClient(endpoint, transport_factory())
    pending: dict[str, list[dict]] = {}

    def flush(collection: str, docs: list[dict]) -> None:
        state = client.current_state(collection, [d["_id"] for d in docs])
        ready = []
        for d in docs:
            rev, deleted = state.get(d["_id"], (None, True))
            if d.get("_deleted"):
                if deleted:
                    continue
                d["_rev"] = rev
            elif rev is not None:
                d["_rev"] = rev
            ready.append(d)
        if ready:
            client.bulk_upsert(collection, ready)

    for row in rows:
        if row["action"] == "delete":
            doc = {"_id": row["doc_id"], "_deleted": True}
        else:
            doc = {"_id": row["doc_id"], **json.loads(row["body"])}
        batch = pending.setdefault(row["collection"], [])
        batch.append(doc)
        if len(batch) >= batch_size:
            flush(row["collection"], batch)
            pending[row["collection"]] = []
    for collection, batch in pending.items():
        if batch:
            flush(collection, batch)


def migrate_to_dated_ids(
    survivors: DataFrame,
    store_documents: DataFrame,
    endpoint: str,
    transport_factory: Callable[[], object] = HttpTransport,
    batch_size: int = 500,
) -> None:
    """Write each survivor under ``_id`` = its date and delete the other live copies.

    ``survivors`` has ``collection, date, doc_id, rev, body`` (one per
    collection and date); ``store_documents`` is the store's inventory. Copies
    of a (collection, date) whose id is not the date are deleted at their
    current revision (read from the store, so a replay skips copies already
    gone); the date-keyed document is upserted with the survivor's body.
    """
    from presswire.operators.store import body_date

    live = store_documents.where(~F.col("deleted")).select(
        "collection", "doc_id", "rev", body_date(F.col("body")).alias("date")
    )
    deletes = (
        live.join(survivors.select("collection", "date"), ["collection", "date"], "left_semi")
        .where(F.col("doc_id") != F.col("date"))
        .select("collection", "doc_id", "rev", F.lit(None).cast("string").alias("body"), F.lit("delete").alias("action"))
    )
    writes = survivors.select(
        "collection", F.col("date").alias("doc_id"), F.lit(None).cast("string").alias("rev"), "body", F.lit("write").alias("action")
    )
    actions = writes.unionByName(deletes).repartition(F.col("collection"))
    actions.foreachPartition(lambda part: _apply_migration(part, endpoint, transport_factory, batch_size))
