"""Ranked lexical search over bit-sliced Bloom signatures.

Each document's signature has some bits set for every term it holds, and more for terms that it holds
2, 4, 8... times.  Signatures of documents of like size lie together as one bitmap per bit, so the bitmaps
of a term's bits tell at once which of them may hold it, and how often at most.  Sums of term weights over
these give every document an upper bound for its score.  The bounds find twenty good documents per
query; whatever may score as high as the last of these is then scored exactly from its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.text import map_texts
from strata.llm.words import hash_words, mixed
from strata.session import stored

MOST_RESULTS = 20
#: Bits of a signature for each entry, and how many of them an entry sets.
BITS, SET_BITS = 16, 4
#: Text bytes whose documents are indexed together.
SLICE_BYTES = 4 << 20
#: Distinct terms of the queries that are answered in one pass.
QUERY_TERMS = 1 << 14

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_TERM_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_PLAIN = bytes(b if b in _TERM_BYTES else 32 for b in _LOWER)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters outside ASCII, with A to Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def _hashes(terms: list[bytes]) -> np.ndarray:
    if not terms:
        return np.zeros(0, np.uint64)
    return hash_words(np.frombuffer(b"".join(terms), np.uint8), np.array([*map(len, terms)]))


def _places(entry: np.ndarray, width: int) -> np.ndarray:
    """The bits of a signature that each entry sets."""
    return np.stack([mixed(entry + np.uint64(k)) % np.uint64(width) for k in range(SET_BITS)]).astype(np.int64)


def _entries(term: np.ndarray, level: int) -> np.ndarray:
    """Signature entries of terms that occur 2 ** ``level`` times or more."""
    return mixed(term ^ np.uint64(level << 1 | 1))


def _index_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    by_size: dict[int, list[tuple]] = {}
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
        terms = terms_of(text)
        if not terms:
            continue
        term, uses = np.unique(_hashes(terms), return_counts=True)
        entries = [_entries(term[uses >= 1 << level], level) for level in range(int(uses.max()).bit_length())]
        entry = np.concatenate(entries)
        by_size.setdefault(max(4, len(entry).bit_length()), []).append((doc_id, len(terms), entry))
    rows = []
    for size, docs in sorted(by_size.items()):
        width = BITS << size >> 1
        signature = np.zeros((width, len(docs)), bool)
        for k, (_, _, entry) in enumerate(docs):
            signature[_places(entry, width), k] = True
        rows.append(([d for d, _, _ in docs], [n for _, n, _ in docs], width, np.packbits(signature, axis=1).tobytes()))
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()))],
        ["doc_ids", "lengths", "width", "slices"])


def index_documents(docs: DataFrame) -> DataFrame:
    """Signatures of all documents that hold a term: one row per group of documents of like size."""
    return map_texts(docs.select("doc_id", "text"), _index_batch,
                     "doc_ids array<long>, lengths array<long>, width long, slices binary", limit=SLICE_BYTES)


@dataclass
class Queries:
    """Queries answered in one pass: for each its terms, by their place in ``vocabulary``, with repeats."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    terms: list[np.ndarray] = field(default_factory=list)
    repeats: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    #: Documents and terms of the corpus.
    documents: int = 0
    occurrences: int = 0

    def add(self, text: str | None) -> None:
        places = [self.vocabulary.setdefault(term, len(self.vocabulary)) for term in terms_of(text)]
        terms, repeats = np.unique(np.array(places, np.int64), return_counts=True)
        self.terms.append(terms)
        self.repeats.append(repeats)

    def impact(self, uses: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Share of a term's weight that a document earns which holds it ``uses`` times."""
        norm = 75 + 25 * length * self.documents // self.occurrences
        return 1_000_000_000 * uses // (1000 * uses + 12 * norm)

    def score(self, query: int, impact: np.ndarray) -> np.ndarray:
        """Scores by one query, for the impacts of all terms (on the first axis)."""
        terms = self.terms[query]
        return (self.weights[terms] * self.repeats[query]) @ impact[terms]


def weigh(docs: DataFrame, index: DataFrame, queries: Queries) -> None:
    """Set the weights of the queries' terms by the number of documents that hold them."""
    vocabulary = queries.vocabulary

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = [vocabulary[term] for text in batch.column("text").to_pylist() for term in vocabulary.keys() & set(terms_of(text))]
        terms, n = np.unique(np.array(held, np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])

    size = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    queries.documents, queries.occurrences = size[0] or 0, size[1] or 0
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, n in map_texts(docs.select("text"), run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[term] = n
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * df + 1)))
                                for df in frequency.tolist()], np.int64)


def _bounds(row: dict, term: np.ndarray, queries: Queries) -> np.ndarray:
    """Upper bounds for the scores of one row's documents, by query."""
    length = np.array(row["lengths"], np.int64)
    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
    impact = np.zeros((len(term), len(length)), np.int64)
    held, level, before = np.arange(len(term)), 0, None
    while len(held):
        bits = np.bitwise_and.reduce(slices[_places(_entries(term[held], level), row["width"])], axis=0)
        if before is not None:
            bits &= before
        some = bits.any(axis=1)
        held, before = held[some], bits[some]
        at, doc = np.nonzero(np.unpackbits(before, axis=1, count=len(length)))
        level += 1
        impact[held[at], doc] = queries.impact(np.minimum((1 << level) - 1, length[doc]), length[doc])
    return np.stack([queries.score(k, impact) for k in range(len(queries.terms))])


def likely_best(index: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The ``most`` documents with the highest bounds for each query, from each task: ``query, doc_id, bound``."""
    term = _hashes(list(queries.vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound, doc = np.zeros((len(queries.terms), 0), np.int64), np.zeros((len(queries.terms), 0), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = _bounds(row, term, queries)
            bound = np.concatenate([bound, found], axis=1)
            doc = np.concatenate([doc, np.broadcast_to(np.array(row["doc_ids"]), found.shape)], axis=1)
            best = np.argsort(-bound, axis=1, kind="stable")[:, :most]
            bound, doc = np.take_along_axis(bound, best, 1), np.take_along_axis(doc, best, 1)
        query, at = np.nonzero(bound)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (query, doc[query, at], bound[query, at]))], ["query", "doc_id", "bound"])

    return index.mapInArrow(run, "query long, doc_id long, bound long")


def not_excluded(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """All documents whose bound reaches the query's value in ``least``: ``query, doc_id``."""
    term = _hashes(list(queries.vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            query, at = np.nonzero(_bounds(row, term, queries) >= least[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.array(row["doc_ids"])[at])], ["query", "doc_id"])

    return index.mapInArrow(run, "query long, doc_id long")


def exact_scores(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """Scores above 0 of the given pairs from whole texts: ``query, doc_id, score``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows: list[tuple[int, int, int]] = []
        for doc_id, text, asked in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "queries"))):
            terms = terms_of(text)
            places = [place for place in map(queries.vocabulary.get, terms) if place is not None]
            uses = np.bincount(np.array(places, np.int64), minlength=len(queries.vocabulary))
            impact = queries.impact(uses, np.int64(len(terms)))
            rows += [(query, doc_id, int(queries.score(query, impact))) for query in asked]
        columns = list(zip(*(row for row in rows if row[2] > 0))) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    asked = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    return map_texts(docs.select("doc_id", "text").join(asked, "doc_id"), run, "query long, doc_id long, score long")


def _ranked(scores: DataFrame, value: str, most: int) -> DataFrame:
    rank = F.expr(f"row_number() over (partition by query order by {value} desc, doc_id)")
    return scores.withColumn("rank", rank).where(F.col("rank") <= most)


def answer(docs: DataFrame, index: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The highest-scoring documents of each query: ``query, rank, doc_id, score``."""
    weigh(docs, index, queries)
    if not queries.occurrences:
        return docs.sparkSession.createDataFrame([], "query long, rank int, doc_id long, score long")
    first = _ranked(likely_best(index, queries, most), "bound", most).select("query", "doc_id")
    least = np.ones(len(queries.terms), np.int64)
    for query, n, score in (exact_scores(docs, first, queries).groupBy("query")
                            .agg(F.count("*"), F.min("score")).collect()):
        if n >= most:
            least[query] = score
    return _ranked(exact_scores(docs, not_excluded(index, queries, least), queries), "score", most)


def search(docs: DataFrame, items: DataFrame, most: int = MOST_RESULTS) -> DataFrame:
    """The ``most`` documents that match each item's text best: ``item_id, rank, doc_id, score``.

    Scores weigh rare terms higher and repeated terms and long documents less, in whole numbers.  Equal
    scores are ranked by doc_id; documents without a common term with the item are no results.  Null
    texts hold no terms.  Equal rows of ``items`` are answered once; each row of ``docs`` is a document.
    Items come to the driver a few thousand terms at a time, each time for one pass over the index."""
    spark = docs.sparkSession
    index = stored(index_documents(docs), "signatures")
    schema = StructType([items.schema["item_id"], StructField("query", LongType())])
    results = spark.createDataFrame([], schema).select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in
                                                                    (("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    queries, ids = Queries(), []

    def answered(results: DataFrame) -> DataFrame:
        names = spark.createDataFrame([(item, k) for k, item in enumerate(ids)], schema)
        found = stored(answer(docs, index, queries, most), "results")
        return results.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))

    for row in items.select("item_id", "text").distinct().toLocalIterator():
        queries.add(row.text)
        ids.append(row.item_id)
        if len(queries.vocabulary) >= QUERY_TERMS:
            results, queries, ids = answered(results), Queries(), []
    return answered(results) if ids else results


def run_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
