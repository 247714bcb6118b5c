"""Document-store upserts through a file-backed fake store, JSON lines, versioned tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fake_store import FileStoreTransport
from presswire.plans import run
from presswire.sinks import docstore, versioned


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "collection string, doc_id string, document string")


def factory(root, fail_with=None):
    return lambda: FileStoreTransport(root, fail_with)


def test_existing_collection_is_success():
    calls = []

    class Recording:
        def request(self, method, url, body=None):
            calls.append((method, url))
            if method == "PUT":
                return 412, b"{}"
            if url.endswith("_all_docs"):
                return 200, b'{"rows": []}'
            return 201, b'[{"id": "d", "ok": true, "rev": "1-a"}]'

    client = docstore.DocumentStoreClient("http://store.invalid/", Recording())
    docstore.publish_partition(
        [{"collection": "events_010", "doc_id": "d", "document": "{}"}], "http://store.invalid", lambda: Recording()
    )
    client.ensure_collection("events_010")
    assert calls[0] == ("PUT", "http://store.invalid/events_010")


def test_versioned_table_replaces_atomically(spark, scratch_dir):
    root = f"{scratch_dir}/archive"
    assert versioned.read_current(spark, root) is None
    v1 = versioned.replace_table(spark.range(3), root)
    current = versioned.read_current(spark, root)
    v2 = versioned.replace_table(current.where("id > 0"), root)
    assert (v1, v2) == (1, 2)
    assert sorted(r.id for r in versioned.read_current(spark, root).collect()) == [1, 2]
    # An uncommitted folder (a crashed writer) is never read.
    spark.range(100).write.parquet(versioned.version_path(root, 3))
    assert versioned.current_version(spark, root) == 2


def test_missing_domain_file_fails(spark, scratch_dir):
    from presswire.sources.domains import read_domain_file

    with pytest.raises(Exception):
        read_domain_file(spark, f"{scratch_dir}/no-such-file.csv").collect()
