"""URL filtering against a sorted array of rule digests.

A rule is ``host/path``: it fits its host and every subdomain when the URL's
path starts with the rule's path, and the longest fitting rule decides.  The
rules are stored once, as 64-bit xxhash keys in ascending order beside their full
strings.  Every executor gets the file through Spark and memory-maps it, so its
Python workers share the pages however long the list is.  A URL is cut into the
(host suffix, path prefix) pairs that a rule could name; their digests are looked
up by one binary search per batch, and a hit counts only when the stored string
is the same, so colliding digests never decide.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


def write_index(rules: Iterable[tuple[str, str]], path: str, key=digest) -> None:
    """Store (rule, verdict) pairs: sorted digests, string offsets and strings in one file.

    A rule given twice keeps its last verdict.  The header holds the path
    lengths that occur, which are the only prefixes worth looking up.
    """
    entries = sorted((key(rule), rule, verdict) for rule, verdict in dict(rules).items())
    lengths = sorted({len(rule) - rule.index("/") for _, rule, _ in entries})
    blobs = [f"{verdict} {rule}".encode() for _, rule, verdict in entries]
    header = json.dumps({"count": len(entries), "path_lengths": lengths}).encode()
    with open(path, "wb") as out:
        out.write(np.array([len(header)], dtype=np.int64).tobytes())
        out.write(header + b" " * (-len(header) % 8))
        out.write(np.array([e[0] for e in entries], dtype=np.uint64).tobytes())
        out.write(np.cumsum([0, *map(len, blobs)], dtype=np.int64).tobytes())
        out.write(b"".join(blobs))


class RuleIndex:
    """A memory-mapped rule file."""

    def __init__(self, path: str, key=digest):
        raw = np.memmap(path, dtype=np.uint8, mode="r")
        size = int(raw[:8].view(np.int64)[0])
        header = json.loads(raw[8 : 8 + size].tobytes())
        at, count = 8 + size + -size % 8, header["count"]
        self.path_lengths = header["path_lengths"]
        self._digests = raw[at : at + 8 * count].view(np.uint64)
        self._offsets = raw[at + 8 * count : at + 16 * count + 8].view(np.int64)
        self._strings = raw[at + 16 * count + 8 :]
        self._key = key

    def _entry(self, k: int) -> tuple[str, str]:
        verdict, rule = self._strings[self._offsets[k] : self._offsets[k + 1]].tobytes().decode().split(" ", 1)
        return rule, verdict

    def candidates(self, host: str, path: str) -> Iterator[str]:
        labels = host.split(".")
        for k in range(len(labels)):
            for length in self.path_lengths:
                if length <= len(path):
                    yield ".".join(labels[k:]) + "/" + path[1:length]

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The longest fitting (rule, verdict) of every URL; of equally long ones that with the longer host."""
        owner, asked = [], []
        for k, (host, path) in enumerate(zip(hosts, paths)):
            if host and path.startswith("/"):
                for text in self.candidates(host, path):
                    owner.append(k)
                    asked.append(text)
        found: list[tuple[str, str] | None] = [None] * len(hosts)
        if not asked or not len(self._digests):
            return found
        keys = np.array([self._key(t) for t in asked], dtype=np.uint64)
        left = np.searchsorted(self._digests, keys, side="left")
        right = np.searchsorted(self._digests, keys, side="right")
        rank = lambda rule: (len(rule), rule.index("/"))
        for hit in np.flatnonzero(right > left):
            for k in range(left[hit], right[hit]):
                rule, verdict = self._entry(k)
                best = found[owner[hit]]
                if rule == asked[hit] and (best is None or rank(rule) > rank(best[0])):
                    found[owner[hit]] = (rule, verdict)
        return found


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty for a NULL URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), pattern, k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    URLs that no rule fits get ``default`` and a NULL rule; so do NULL and
    malformed URLs.  Existing columns of those names are replaced, other columns
    and repeated rows are kept as they are.
    """
    spark = pages.sparkSession
    folder = tempfile.mkdtemp(prefix="url-rules-")
    name = os.path.basename(folder) + ".idx"
    write_index(rules, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            hits = index.judge(columns["host"].to_pylist(), columns["path"].to_pylist())
            columns["rule"] = pa.array([h and h[0] for h in hits], pa.string())
            columns["verdict"] = pa.array([h[1] if h else default for h in hits], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    split = with_host_and_path(pages.drop("host", "path", "rule", "verdict"), url)
    added = [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    return split.mapInArrow(judged, T.StructType([*split.schema.fields, *added]))
