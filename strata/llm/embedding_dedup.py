"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed in inverted lists by their nearest coarse centroid, with the rest of
each vector coded per subspace.  Two partners of different lists lie on both sides of a border,
and the nearer one visits the other's list, so a vector visits only lists whose border is close.
Distances to the coded vectors come from lookup tables; where one is within the search radius
plus the coding error, the exact cosine decides.

How far apart partners can be across a border is taken from the directions in which the vectors
of a list differ: ``PROBE_REACH`` standard deviations, and never more than the search radius.  With an
infinite reach the search is exact, at several times the work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from strata.llm.graph import in_block_pairs, tied_roots
from strata.llm.text import bounded_sample
from strata.operators.components import components
from strata.session import stored

SIMILARITY = 0.98
#: Standard deviations across a border up to which partners are looked for.
PROBE_REACH = 4.0
#: Vectors the centroids and codes are fitted on, at most.
TRAINING_VECTORS = 20_000
#: Vectors of the most frequent label per inverted list aimed at, and lists at most; larger
#: lists are compared in blocks.
LIST_ROWS, MAX_LISTS = 1000, 2048
SUBSPACES, CODES = 8, 64
BLOCK_ROWS = 2048
_ROUNDING = 1e-6


@dataclass(frozen=True)
class Quantiser:
    coarse: np.ndarray  # lists x dimensions
    codes: list[np.ndarray]  # per subspace: codes x its dimensions
    parts: list[np.ndarray]  # per subspace: its dimensions
    apart: np.ndarray  # lists x lists: distance of their centroids
    share: np.ndarray  # lists x lists: part of the squared differences that crosses their border


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _centres(x: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; with fewer rows than ``k``, the rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(steps):
        own = _nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def fit_quantiser(x: np.ndarray, lists: int) -> Quantiser:
    coarse = _centres(x, lists)
    rest = x - coarse[_nearest(x, coarse)]
    parts = [p for p in np.array_split(np.arange(x.shape[1]), SUBSPACES) if len(p)]

    def between(products: np.ndarray) -> np.ndarray:
        own = np.diag(products)
        return np.maximum(own[:, None] + own - 2 * products, 0)

    square, spread = between(coarse @ coarse.T), rest.T @ rest
    across = between(coarse @ spread @ coarse.T)
    total = square * np.trace(spread)
    share = np.divide(across, total, out=np.ones_like(total), where=total > 0)
    return Quantiser(coarse, [_centres(rest[:, p], CODES) for p in parts], parts, np.sqrt(square), share)


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of ``sizes`` items each, from all items in a row."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _file_batch(batch: pa.RecordBatch, q: Quantiser, radius: float, reach: float) -> pa.RecordBatch:
    """One row per vector and list: its own list, and the lists it visits."""
    column, dimensions = batch.column("vector"), q.coarse.shape[1]
    for size in set(column.value_lengths().to_pylist()) - {dimensions}:
        raise ValueError(f"vectors have {size} dimensions, not {dimensions}")
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    x = _unit(vectors)
    square = 1 - 2 * x @ q.coarse.T + np.square(q.coarse).sum(axis=1)
    own = square.argmin(axis=1)
    at = np.arange(len(x))
    # Twice the distance from x to the border between its own list and another, times that of
    # the centroids.  Of two partners one is at most half their distance away from the border.
    beyond = square - square[at, own][:, None]
    width = np.fmin(radius, reach * radius * np.sqrt(q.share[own]))
    visits = beyond <= width * q.apart[own] + _ROUNDING
    visits[at, own] = False
    visited = _packed(np.nonzero(visits)[1].astype(np.int32), visits.sum(axis=1))
    visits[at, own] = True
    row, into = np.nonzero(visits)
    rest = x - q.coarse[own]
    code = np.stack([_nearest(rest[:, p], c) for p, c in zip(q.parts, q.codes)], axis=1).astype(np.uint8)
    coded = np.concatenate([c[code[:, m]] for m, c in enumerate(q.codes)], axis=1)
    error = np.linalg.norm(rest[:, np.concatenate(q.parts)] - coded, axis=1)
    raw = _packed(vectors.ravel(), np.full(len(x), dimensions))
    codes = _packed(code.ravel(), np.full(len(x), code.shape[1]))
    taken = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [*(batch.column(name).take(taken) for name in ("id", "label", "copies")),
         pa.array(into, pa.int32()), pa.array(own[row], pa.int32()),
         *(values.take(taken) for values in (visited, raw, codes)), pa.array(error[row])],
        ["id", "label", "copies", "list", "home", "visited", "vector", "code", "error"])


def _link_group(table: pa.Table, q: Quantiser, similarity: float, kind: str) -> pa.Table:
    """Links of one pair of blocks: counts per vector, and the vector it is connected to."""
    ids, blocks, home, copies, error = (table.column(name).to_numpy() for name in
                                        ("id", "own", "home", "copies", "error"))
    here = table.column("list")[0].as_py()
    at = np.flatnonzero(home == here)
    x = _unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), kind).reshape(len(ids), -1))
    code = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)[at]
    rest = x - q.coarse[here]
    square = np.zeros((len(at), len(ids)), np.float32)
    for m, (part, codes) in enumerate(zip(q.parts, q.codes)):
        lookup = (np.square(codes).sum(axis=1)[:, None] - 2 * codes @ rest[:, part].T
                  + np.square(rest[:, part]).sum(axis=1))
        square += lookup.astype(np.float32)[code[:, m]]
    reach = np.sqrt(2 - 2 * similarity) + error[at]
    near = square <= (reach**2 + 10 * _ROUNDING).astype(np.float32)[:, None]
    if table.column("low")[0].as_py() != table.column("high")[0].as_py():
        near &= blocks[at][:, None] != blocks
    near[np.arange(len(at)), at] = False
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    a, b = np.nonzero(near[np.ix_(rows, columns)] & (x[at[rows]] @ x[columns].T >= similarity))
    a, b = at[rows[a]], columns[b]
    # Partners at home here meet in both orders.  Where each of two partners visits the other's
    # list, the list with the smaller number counts them.
    guest = home[b] != here
    visited = table.column("visited").to_pylist()
    pair = np.concatenate([np.frombuffer(visited[i], np.int32) + i * len(q.coarse) for i in at]
                          or [np.zeros(0, np.int64)])
    both = np.isin(a * len(q.coarse) + home[b], pair)
    counted = ~guest | ~both | (here < home[b])
    a, b, guest = a[counted], b[counted], guest[counted]
    count = np.zeros(len(ids), np.int64)
    np.add.at(count, a, copies[b])
    np.add.at(count, b[guest], copies[a[guest]])
    root = tied_roots(a, b, len(ids))
    found = np.flatnonzero(count)
    return pa.table({"id": ids[found], "root": ids[root[found]], "links": count[found]})


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY,
                 probe_reach: float = PROBE_REACH) -> DataFrame:
    """Links of ``vectors`` (vec_id, embedding, label) of equal label and near direction.

    Returns per vector ``vec_id``, ``n_links`` (other vectors with a cosine of at least
    ``similarity``), ``component_id`` (smallest vec_id reachable by links) and ``kept`` (whether
    it is that one).  Null labels, and vectors that are null, empty, zero or hold null or
    non-finite numbers, link with nothing.  Equal vectors are compared once.  ``probe_reach`` tells
    how far across borders of lists partners are looked for; ``float("inf")`` finds all."""
    square = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    usable = F.col("label").isNotNull() & (square > 0) & (square < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("label").cast("string").alias("label"), "embedding",
                          F.when(usable, F.md5(F.to_json(F.struct("embedding")).cast("binary")))
                          .alias("digest"))
    distinct = stored(rows.where("digest is not null").groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")),
        "vectors")
    sample = np.array([row.vector for row in bounded_sample(
        distinct.select("id", "vector"), "id", TRAINING_VECTORS).collect()], float)
    if not len(sample):
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    lists = int(np.clip(largest // LIST_ROWS, 1, MAX_LISTS))
    shared = vectors.sparkSession.sparkContext.broadcast(fit_quantiser(sample, lists))
    radius = float(np.sqrt(2 - 2 * similarity))
    kind = "f4" if distinct.schema["vector"].dataType.elementType == FloatType() else "f8"

    def file(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield _file_batch(batch.slice(start, 1000), shared.value, radius, probe_reach)

    filed = distinct.mapInArrow(file, "id long, label string, copies long, list int, home int, "
                                      "visited binary, vector binary, code binary, error double")
    links = stored(
        in_block_pairs(filed, ["label", "list"], "id", BLOCK_ROWS)
        .groupBy("label", "list", "low", "high")
        .applyInArrow(lambda table: _link_group(table, shared.value, similarity, kind),
                      "id long, root long, links long"), "links")
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.select("label", "digest", "id", "copies").join(counts, "id", "left")
              .join(found, "id", "left"))
    component = F.coalesce("component", "id", "vec_id")
    return (rows.drop("embedding").join(groups, ["label", "digest"], "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
                    .alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def run_embedding_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all embeddings."""
    return link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
