"""Repair of the document store and withdrawal of an outlet, through a file-backed fake store."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fake_store import FileStoreTransport
from presswire.sources import tables

STORE = "http://store.invalid"


def factory(root, fail_with=None):
    return lambda: FileStoreTransport(root, fail_with)


def content(doc: dict) -> dict:
    return {key: value for key, value in doc.items() if key not in ("_id", "_rev")}


def test_extended_domain_file_maps_the_recovered_outlets(spark, small_folder, scratch_dir):
    from presswire.plans import run, tone
    from presswire.sources.domains import load_domain_countries, read_domain_file

    lines = [r["line"] for r in tables.domain_lines(spark, small_folder).orderBy("line_no").collect()]
    with open(f"{scratch_dir}/domains.csv", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")
    run.main(["extend-domains", "--table", f"{small_folder}/event_records.parquet", "--domains", f"{scratch_dir}/domains.csv",
              "--countries", f"{small_folder}/country_codes.parquet", "--output", f"{scratch_dir}/extended"])
    found = {r["domain"]: r["alpha2"] for r in tone.extend_domain_file(spark, small_folder).collect()}
    extended = read_domain_file(spark, f"{scratch_dir}/extended")
    assert found and [r["line"] for r in extended.orderBy("line_no").collect()][: len(lines)] == lines
    before = {r["domain"]: r["alpha2"] for r in tone.load_domain_countries(spark, small_folder).collect()}
    assert {r["domain"]: r["alpha2"] for r in load_domain_countries(extended).collect()} == before | found
