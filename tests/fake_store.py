"""A file-backed stand-in for a CouchDB-style document store, for sink tests.

It answers the calls the sink makes (create and list collections, read
revisions and pages of documents, bulk write) by reading and writing JSON files under a folder, so
Python workers in other processes share its state. Nothing listens on a port.
"""

from __future__ import annotations

import fcntl
import hashlib
import json
import os
from urllib.parse import parse_qs, unquote, urlparse


class FileStoreTransport:
    def __init__(self, root: str, fail_with: int | None = None):
        self.root = root
        self.fail_with = fail_with

    def _coll_dir(self, collection: str) -> str:
        return os.path.join(self.root, collection)

    def request(self, method: str, url: str, body: bytes | None = None):
        if self.fail_with:
            return self.fail_with, b'{"error":"internal"}'
        path = [unquote(p) for p in urlparse(url).path.split("/") if p]
        collection = path[-1] if len(path) == 1 or not path[-1].startswith("_") else path[-2]
        lock_path = os.path.join(self.root, ".lock")
        os.makedirs(self.root, exist_ok=True)
        with open(lock_path, "a") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            if method == "PUT":
                if os.path.isdir(self._coll_dir(collection)):
                    return 412, b'{"error":"file_exists"}'
                os.makedirs(self._coll_dir(collection))
                self._log("create", collection)
                return 201, b'{"ok":true}'
            if path[-1] == "_all_dbs":
                names = sorted(n for n in os.listdir(self.root) if os.path.isdir(self._coll_dir(n)))
                return 200, json.dumps(["_users", *names]).encode("utf-8")
            if not os.path.isdir(self._coll_dir(collection)):
                return 404, b'{"error":"not_found"}'
            if method == "GET":
                options = parse_qs(urlparse(url).query)
                start = json.loads(options.get("startkey", ['""'])[0])
                docs = sorted((d for (c, _), d in self.documents().items() if c == collection), key=lambda d: d["_id"])
                rows = [{"id": d["_id"], "doc": d} for d in docs if d["_id"] >= start][: int(options["limit"][0])]
                return 200, json.dumps({"rows": rows}).encode("utf-8")
            payload = json.loads(body.decode("utf-8"))
            if path[-1] == "_all_docs":
                rows = []
                for key in payload["keys"]:
                    doc = self._read(collection, key)
                    if doc:
                        value = {"rev": doc["_rev"], **({"deleted": True} if doc.get("_deleted") else {})}
                        rows.append({"key": key, "id": key, "value": value})
                    else:
                        rows.append({"key": key, "error": "not_found"})
                return 200, json.dumps({"rows": rows}).encode("utf-8")
            if path[-1] == "_bulk_docs":
                results = []
                for doc in payload["docs"]:
                    current = self._read(collection, doc["_id"])
                    if current and not current.get("_deleted") and doc.get("_rev") != current["_rev"]:
                        results.append({"id": doc["_id"], "error": "conflict"})
                        continue
                    generation = int(current["_rev"].split("-")[0]) + 1 if current else 1
                    body_text = json.dumps({k: v for k, v in doc.items() if k != "_rev"}, sort_keys=True)
                    doc["_rev"] = f"{generation}-{hashlib.md5(body_text.encode()).hexdigest()}"
                    self._write(collection, doc)
                    results.append({"id": doc["_id"], "ok": True, "rev": doc["_rev"]})
                return 201, json.dumps(results).encode("utf-8")
        return 400, b'{"error":"bad_request"}'

    def _doc_path(self, collection: str, doc_id: str) -> str:
        return os.path.join(self._coll_dir(collection), hashlib.sha1(doc_id.encode()).hexdigest() + ".json")

    def _read(self, collection: str, doc_id: str):
        p = self._doc_path(collection, doc_id)
        if not os.path.exists(p):
            return None
        with open(p, encoding="utf-8") as fh:
            return json.load(fh)

    def _write(self, collection: str, doc: dict) -> None:
        with open(self._doc_path(collection, doc["_id"]), "w", encoding="utf-8") as fh:
            json.dump(doc, fh, ensure_ascii=False)

    def _log(self, what: str, collection: str) -> None:
        with open(os.path.join(self.root, "calls.log"), "a", encoding="utf-8") as fh:
            fh.write(f"{what} {collection}\n")

    def documents(self) -> dict:
        found = {}
        for collection in sorted(os.listdir(self.root)):
            d = self._coll_dir(collection)
            if not os.path.isdir(d):
                continue
            for name in os.listdir(d):
                with open(os.path.join(d, name), encoding="utf-8") as fh:
                    doc = json.load(fh)
                if not doc.get("_deleted"):
                    found[(collection, doc["_id"])] = doc
        return found
