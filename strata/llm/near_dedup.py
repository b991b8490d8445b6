"""Near-duplicate documents by bottom-k sketches.

One hash function orders each document's word shingles; its smallest values are its sketch.
Documents meet in inverted lists of neighbouring retained values: two sets that share three
quarters of their union have such neighbours in common, while a shared notice or line seldom
makes any.  In each list, union sketches estimate the similarity and tie likely copies into
families; the Jaccard similarity of the full sets then decides inside each family.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graph import group_edges, in_block_pairs, local_roots, tied_roots, whole_groups
from strata.llm.text import map_texts
from strata.llm.words import hash_words, mixed
from strata.operators.components import components
from strata.session import stored

SHINGLE_WORDS = 5
#: Links need 100 x intersection >= PERCENT x union.
PERCENT = 75
SKETCH = 32
#: Estimates at least this high are verified.  One in thirty million pairs at 0.75 stays below.
LIKELY = 0.3
LIST_BLOCK, FAMILY_BLOCK = 1024, 128
#: Lists up to this many rows are compared pair by pair, many lists at once.
SHORT_LIST = 32
LIST_KEYS = ["value", "low", "high"]
#: Ids of family members that are sent to all executors at most (about 64 MB); with more, texts
#: are shuffled to them instead.
SENT_IDS = 1 << 21

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, ignoring the case of A to Z.

    Fewer words than a shingle has count as one shingle; a text without words has none."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    space = np.concatenate([[True], _SPACE[raw], [True]])
    start = np.flatnonzero(space[:-2] & ~space[1:-1])
    if not len(start):
        return np.zeros(0, np.uint64)
    length = np.flatnonzero(~space[1:-1] & space[2:]) + 1 - start
    word = hash_words(raw[~space[1:-1]], length)
    size = min(SHINGLE_WORDS, len(word))
    total = np.full(len(word) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total + word[k : len(word) - size + 1 + k])
    return np.unique(total)


def _sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = [shingle_set(text) for text in batch.column("text").to_pylist()]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
         pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                   for s in sets], pa.binary()),
         pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary()),
         pa.array([s[:SKETCH].view(np.int64)[1:] ^ mixed(s[:SKETCH][:-1]).view(np.int64)
                   if len(s) else np.zeros(0, np.int64) for s in sets], pa.list_(pa.int64()))],
        ["doc_id", "n_shingles", "digest", "sketch", "neighbours"])


def _matches(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """How many values each two rows have in common; a row holds each value once."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number] > 1
    owner, number = owner[often], np.unique(number[often], return_inverse=True)[1]
    common = np.zeros((rows, rows), np.float32)
    for low in range(0, int(number.max(initial=-1)) + 1, 8192):
        part = (number >= low) & (number < low + 8192)
        present = np.zeros((rows, 8192), np.float32)
        present[owner[part], number[part] - low] = 1
        common += present @ present.T
    return common.astype(np.int64)


def _sets(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = table.column(column).to_pylist()
    length = np.array([len(r) // 8 for r in raw])
    return np.frombuffer(b"".join(raw), np.uint64), np.repeat(np.arange(len(raw)), length), length


def _roots(table: pa.Table, root: np.ndarray) -> pa.Table:
    ids, moved = table.column("id").to_numpy(), np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": ids[moved], "b": ids[root[moved]]})


def _last_values(values: np.ndarray, length: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Up to where each sketch holds all values of its set; sketches are complete below that."""
    return np.where(n_shingles <= SKETCH, np.uint64(2**64 - 1), values[np.cumsum(length) - 1])


def _likely_in_list(table: pa.Table) -> np.ndarray:
    """Which rows of one list have union sketches that estimate a high similarity."""
    values, owner, length = _sets(table, "sketch")
    last = _last_values(values, length, table.column("n_shingles").to_numpy())
    # Both sketches are complete up to the smaller of their last values.
    order = np.argsort(last, kind="stable")
    at = np.searchsorted(last[order], values)  # first row whose last value is not below it
    below = np.zeros((len(last), len(last) + 1), np.int64)
    np.add.at(below, (owner, at), 1)
    within = np.empty((len(last), len(last)), np.int64)
    within[:, order] = np.cumsum(below, axis=1)[:, :-1]  # own values up to the other's last
    common = _matches(values, owner, len(last))
    return common >= LIKELY * (within + within.T - common)


def _likely_pairs(table: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same for pairs of rows: whether rows ``a`` and ``b`` are likely copies."""
    values, owner, length = _sets(table, "sketch")
    last = _last_values(values, length, table.column("n_shingles").to_numpy())
    none = np.uint64(2**64 - 1)
    sketch = np.full((len(length), SKETCH), none)
    sketch[owner, np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    likely = np.zeros(len(a), bool)
    for k in range(0, len(a), 1 << 14):
        i, j = a[k : k + (1 << 14)], b[k : k + (1 << 14)]
        both = np.sort(np.concatenate([sketch[i], sketch[j]], axis=1), axis=1)
        common = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] < none)).sum(axis=1)
        within = ((both <= np.minimum(last[i], last[j])[:, None]) & (both < none)).sum(axis=1)
        likely[k : k + (1 << 14)] = common >= LIKELY * (within - common)
    return likely


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the likely copies of each list, from batches sorted by list."""
    for table in whole_groups(batches, LIST_KEYS):
        edges = group_edges(table, LIST_KEYS)
        start, size = edges[:-1], np.diff(edges)
        after = np.repeat(edges[1:], size) - np.arange(table.num_rows) - 1  # later rows of the list
        after[np.repeat(size > SHORT_LIST, size)] = 0
        a = np.repeat(np.arange(table.num_rows), after)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
        likely = _likely_pairs(table, a, b)
        root = tied_roots(a[likely], b[likely], table.num_rows)
        for k in np.flatnonzero(size > SHORT_LIST):
            root[start[k] : edges[k + 1]] = start[k] + local_roots(
                _likely_in_list(table.slice(start[k], size[k])))
        yield from _roots(table, root).to_batches()


def _true_links(table: pa.Table) -> pa.Table:
    """Tie documents of one family whose full sets are similar enough."""
    values, owner, length = _sets(table, "shingles")
    common = _matches(values, owner, len(length))
    return _roots(table, local_roots(100 * common >= PERCENT * (length[:, None] + length - common)))


def group_documents(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text).

    Returns per document ``doc_id``, ``n_shingles`` (size of its shingle set), ``component_id``
    (smallest doc_id reachable over links, itself included) and ``kept`` (whether it is that one).
    Null texts and texts without words link with nothing.  Equal sets are compared once.  Rows that
    repeat a doc_id with its text are one document and come back as often as they came."""
    sketches = stored(map_texts(docs.select("doc_id", "text"), _sketch_batch,
                                "doc_id long, n_shingles long, digest binary, sketch binary, "
                                "neighbours array<long>"), "sketches")
    copies = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = stored(sketches.join(copies, "digest").select("doc_id", "id").distinct(), "copies")
    distinct = sketches.join(first.where("doc_id = id"), "doc_id")
    # Most values stand in one document only; sketches follow the others.
    listed = distinct.select("id", F.explode("neighbours").alias("value"))
    likely = (in_block_pairs(listed, ["value"], "id", LIST_BLOCK)
              .join(distinct.select("id", "n_shingles", "sketch"), "id")
              .repartition(*LIST_KEYS).sortWithinPartitions(*LIST_KEYS)
              .mapInArrow(_likely_links, "a long, b long"))
    families = components(likely)
    if families.count() <= SENT_IDS:
        families = F.broadcast(families)

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text).tobytes() for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("component"), pa.array(sets, pa.binary())],
            ["id", "component", "shingles"])

    members = map_texts(docs.select(F.col("doc_id").alias("id"), "text").join(families, "id"), shingles,
                        "id long, component long, shingles binary")
    links = (in_block_pairs(stored(members, "families"), ["component"], "id", FAMILY_BLOCK)
             .groupBy("component", "low", "high").applyInArrow(_true_links, "a long, b long"))
    groups = components(links)
    component = F.coalesce("component", "id", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(first, "doc_id", "left")
            .join(groups, "id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def run_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents."""
    return group_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
