"""Removing text that already stood earlier in the corpus, byte for byte.

All suffixes that begin a string of REPEAT bytes are sorted by it, and in every run of equals
only the earliest is kept.  Prefix polynomial hashes give the hash of any string in constant
time, so suffixes compare by one number instead of their bytes; equals are then verified
byte by byte.

Suffixes meet by their content.  The k-gram with the smallest hash in a string names it, and
neighbouring suffixes mostly share that name, so a few names stand for all positions of a
text.  Only text under names that occur more than once is moved and sorted.  Under very frequent
names no text is moved: two hashes of each string find its first occurrence, so that a passage
which most documents share does not bring them all together in one place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import SLICE_BYTES, map_texts
from strata.session import stored

#: A string of this many bytes counts as repeated.
REPEAT = 100
GRAM = 24
#: Strings under names met more often than this are compared by 128 bits of hashes, one by one.
FREQUENT = 2000
#: Pieces of text that one sorting step takes, about.
GROUP_PIECES = 20_000
#: Text bytes that are hashed at once: each takes up to about a hundred bytes of memory meanwhile.
HASHED_BYTES = SLICE_BYTES // 4

_BYTE, _OTHER_BYTE = np.random.default_rng(20240301).integers(0, 2**64, (2, 256), np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _prefix_hashes(raw: np.ndarray, byte: np.ndarray = _BYTE) -> np.ndarray:
    """Hashes of all prefixes: sums of byte values times powers of an odd base, modulo 2^64."""
    if len(_powers[0]) < len(raw) + 1:
        size = max(1 << 20, len(raw) + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[k] = np.cumprod(np.concatenate([_powers[k][:1], np.full(size, base, np.uint64)]))
    return np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(byte[raw] * _powers[0][: len(raw)], dtype=np.uint64)])


def _string_hashes(prefix: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the string of ``length`` bytes at every position, or at those given."""
    if at is None:
        return _mixed((prefix[length:] - prefix[:-length]) * _powers[1][: len(prefix) - length])
    return _mixed((prefix[at + length] - prefix[at]) * _powers[1][at])


def _names(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string: the smallest k-gram hash in it, and where that k-gram first stands."""
    span, width = 1, REPEAT - GRAM + 1
    mask = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(grams) - width + 1], least[width - span :])
    at = (least & mask).astype(np.int64)
    return grams[at], at


class Runs:
    """Runs of neighbouring strings of equal name in several texts put end to end."""

    def __init__(self, texts: list[bytes]):
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        self.end = np.cumsum(length)
        self.begin = self.end - length
        self.raw = np.frombuffer(b"".join(texts), np.uint8)
        self.first = self.last = self.text = self.count = np.zeros(0, np.int64)
        self.name = np.zeros(0, np.uint64)
        if len(self.raw) < REPEAT:
            return
        name, at = _names(_string_hashes(_prefix_hashes(self.raw), GRAM))
        text = np.repeat(np.arange(len(texts)), length)[: len(name)]
        inside = self.end[text] - np.arange(len(name)) >= REPEAT
        fresh = np.concatenate([[True], name[1:] != name[:-1]])
        fresh[1:] |= ~inside[:-1]
        self.first = np.flatnonzero(fresh & inside)
        stop = np.flatnonzero(np.concatenate([fresh[1:] | ~inside[1:], [True]]) & inside)
        self.last, self.text, self.name = stop, text[self.first], name[self.first]
        places = np.cumsum(np.concatenate([[True], at[1:] != at[:-1]]))
        self.count = places[self.last] - places[self.first] + 1


def _raw_texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(text or "").encode("utf-8", "replace") for text in batch.column("text").to_pylist()]


def _name_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    runs = Runs(_raw_texts(batch))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(runs.text)), pa.array(runs.name.view(np.int64)),
         pa.array(runs.count)], ["doc_id", "name", "n"])


def _listed(runs: Runs, lists: pa.Array) -> np.ndarray:
    """Which runs bear a name on their text's list."""
    names = [np.asarray(x or [], np.int64).view(np.uint64) for x in lists.to_pylist()]
    size = np.fromiter(map(len, names), np.int64, len(names))
    salt = np.arange(len(names), dtype=np.uint64) * np.uint64(_BASE)  # tells the texts apart
    known = np.concatenate([np.zeros(0, np.uint64), *names]) + np.repeat(salt, size)
    return np.isin(runs.name + salt[runs.text], known)


def _piece_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Text under shared names that are not frequent, once for equal pieces: the earliest."""
    batch = batch.take(pc.sort_indices(batch.column("doc_id")))
    runs, docs = Runs(_raw_texts(batch)), batch.column("doc_id").to_numpy()
    moved = _listed(runs, batch.column("names")) & ~_listed(runs, batch.column("frequent"))
    found: dict[tuple[int, bytes], tuple[int, int]] = {}
    raw = runs.raw.tobytes()
    for run in np.flatnonzero(moved).tolist():
        text, first = runs.text[run], int(runs.first[run])
        found.setdefault((int(runs.name[run]), raw[first : int(runs.last[run]) + REPEAT]),
                         (int(docs[text]), first - int(runs.begin[text])))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array([name for name, _ in found], np.uint64).view(np.int64)),
         pa.array([piece for _, piece in found], pa.binary()),
         pa.array([doc for doc, _ in found.values()], pa.int64()),
         pa.array([at for _, at in found.values()], pa.int64())], ["name", "piece", "doc_id", "at"])


def _string_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Both hashes of every string under a frequent name, once for equal strings: the earliest."""
    batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("frequent")), 0), 0))
    batch = batch.take(pc.sort_indices(batch.column("doc_id")))
    runs, docs = Runs(_raw_texts(batch)), batch.column("doc_id").to_numpy()
    often = _listed(runs, batch.column("frequent"))
    first, count = runs.first[often], (runs.last - runs.first + 1)[often]
    place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    text = np.repeat(runs.text[often], count)
    a, b = (_string_hashes(_prefix_hashes(runs.raw, byte), REPEAT, place) for byte in (_BYTE, _OTHER_BYTE))
    order = np.lexsort((b, a))  # stable: equals stay in corpus order
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    kept = order[new]
    return pa.RecordBatch.from_arrays(
        [pa.array(a[kept].view(np.int64)), pa.array(b[kept].view(np.int64)),
         pa.array(docs[text[kept]], pa.int64()), pa.array(place[kept] - runs.begin[text[kept]], pa.int64())],
        ["hash", "other_hash", "doc_id", "at"])


def _differ(raw: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the strings at ``a`` and ``b`` differ, eight bytes at a time."""
    word = sum(raw[k : len(raw) - 7 + k].astype(np.uint64) << np.uint64(8 * k) for k in range(8))
    wrong = np.zeros(len(a), bool)
    for k in [*range(0, REPEAT - 8, 8), REPEAT - 8]:
        wrong |= word[a + k] != word[b + k]
    return wrong


def earliest(pieces: list[bytes]) -> np.ndarray:
    """Sort all suffixes of ``pieces`` with REPEAT bytes; mark the earliest of each run of equals.

    ``pieces`` come in corpus order and share no suffix.  Returns one boolean per suffix."""
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    count = length - REPEAT + 1
    begin = np.cumsum(length) - length
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = np.repeat(begin, count) + offset
    raw = np.frombuffer(b"".join(pieces), np.uint8)
    key = _string_hashes(_prefix_hashes(raw), REPEAT, place)
    order = np.argsort(key, kind="stable")  # a merge sort: equals stay in corpus order
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    first = np.zeros(len(place), bool)
    first[order[new]] = True
    for i in order[_differ(raw, place[order], place[leader])].tolist():
        # Equal hashes of different strings: look for an earlier equal among all of that hash.
        same = np.flatnonzero(key == key[i])
        text = raw[place[i] : place[i] + REPEAT]
        equal = [j for j in same.tolist() if np.array_equal(raw[place[j] : place[j] + REPEAT], text)]
        first[i] = i == min(equal)
    return first


def _sort_group(table: pa.Table) -> pa.Table:
    """First occurrences within the pieces of one group, as ranges of positions per document."""
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
    pieces = table.column("piece").to_pylist()
    doc, at = table.column("doc_id").to_numpy(), table.column("at").to_numpy()
    count = np.fromiter(map(len, pieces), np.int64, len(pieces)) - REPEAT + 1
    first = earliest(pieces)
    owner = np.repeat(np.arange(len(pieces)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    edge = np.concatenate([[True], owner[1:] != owner[:-1]])
    start = np.flatnonzero(first & (edge | ~np.concatenate([[False], first[:-1]])))
    stop = np.flatnonzero(first & np.concatenate([edge[1:] | ~first[1:], [True]]))
    own = owner[start]
    return pa.table({"doc_id": doc[own], "first": at[own] + offset[start], "last": at[own] + offset[stop]})


def _removed(length: int, repeated: np.ndarray) -> np.ndarray:
    """Edges of the maximal byte ranges covered by strings that begin where ``repeated`` is set."""
    change = np.zeros(length + 1, np.int64)
    at = np.flatnonzero(repeated)
    change[at] += 1
    change[at + REPEAT] -= 1
    covered = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]])
    return np.flatnonzero(np.diff(covered.astype(np.int8))).reshape(-1, 2)


def repeated_spans(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Byte ranges to remove from each text: its shared strings without the first occurrences."""
    texts = _raw_texts(batch)
    runs = Runs(texts)
    change = np.zeros(len(runs.raw) + 1, np.int64)
    shared = _listed(runs, batch.column("names"))
    np.add.at(change, runs.first[shared], 1)
    np.add.at(change, runs.last[shared] + 1, -1)
    for begin, ranges in zip(runs.begin.tolist(), batch.column("firsts").to_pylist()):
        for r in ranges or ():
            change[begin + r["first"]] -= 1
            change[begin + r["last"] + 1] += 1
    repeated = np.cumsum(change)[:-1] > 0
    return [_removed(b - a, repeated[a:b]) for a, b in zip(runs.begin.tolist(), runs.end.tolist())]


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``names`` and ``firsts`` that ``repeated_spans`` needs."""
    spark = docs.sparkSession
    names = stored(map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _name_batch,
                             "doc_id long, name long, n long", limit=HASHED_BYTES), "names")
    shared = names.groupBy("name").agg(F.sum("n").alias("total")).where("total > 1")
    lists = stored(names.join(shared, "name").groupBy("doc_id").agg(
        F.collect_set("name").alias("names"),
        F.collect_set(F.when(F.col("total") > FREQUENT, F.col("name"))).alias("frequent")), "shared_names")
    texts = docs.join(lists, "doc_id", "left")
    # All uses read the same columns of the same join, so Spark moves the texts once.
    listed = texts.select("doc_id", "text", "names", "frequent")
    pieces = map_texts(listed, _piece_batch, "name long, piece binary, doc_id long, at long")
    strings = map_texts(listed, _string_batch, "hash long, other_hash long, doc_id long, at long")
    earliest_strings = strings.groupBy("hash", "other_hash").agg(
        F.min(F.struct("doc_id", "at")).alias("least")).select(
        "least.doc_id", F.col("least.at").alias("first"), F.col("least.at").alias("last"))
    total = lists.agg(F.sum(F.size("names"))).first()[0] or 0
    groups = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // GROUP_PIECES)
    firsts = (pieces.groupBy(F.pmod(F.xxhash64("name"), F.lit(groups)).alias("part"))
              .applyInArrow(_sort_group, "doc_id long, first long, last long")
              .union(earliest_strings)
              .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("firsts")))
    return texts.drop("frequent").join(firsts, "doc_id", "left")


def _kept_bytes(batch: pa.RecordBatch) -> tuple[list[pa.Array], list[bytes]]:
    """``doc_id``, ``n_bytes``, ``n_removed`` and ``n_spans`` of each text, and its remaining bytes."""
    texts, spans = _raw_texts(batch), repeated_spans(batch)
    kept = [b"".join(text[a:b] for a, b in zip([0, *s[:, 1]], [*s[:, 0], len(text)]))
            for text, s in zip(texts, spans)]
    return [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
            pa.array(map(len, spans), pa.int64())], kept


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text after removing strings that stood earlier in the corpus.

    A byte goes if a string of REPEAT bytes around it also begins earlier: in a document with
    a smaller doc_id, or further up in the same one.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes).  A null text counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, kept = _kept_bytes(batch)
        return pa.RecordBatch.from_arrays([*counts, pa.array(kept, pa.binary())],
                                          ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_texts(with_repeats(docs.select("doc_id", "text")), run,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", limit=HASHED_BYTES)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text`` and ``n_chars`` set to its new length.

    Characters that lose some of their bytes go whole.  Documents of which nothing is left are
    dropped; texts that were null or empty before stay."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Cut and decode in one step, so that a task needs one Python worker; None for unchanged texts."""
        counts, kept = _kept_bytes(batch)
        left = [None if removed == 0 else raw.decode("utf-8", "ignore")
                for removed, raw in zip(counts[2].to_pylist(), kept)]
        return pa.RecordBatch.from_arrays([*counts[:3], pa.array(left, pa.string())],
                                          ["doc_id", "n_bytes", "n_removed", "_left"])

    left = map_texts(with_repeats(docs.select("doc_id", "text")), run,
                     "doc_id long, n_bytes long, n_removed long, _left string", limit=HASHED_BYTES)
    columns = {"text": F.coalesce("_left", "text")}
    if "n_chars" in docs.columns:
        length = F.length("_left").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, F.col("n_chars"))
    return (docs.join(left.where("n_removed < n_bytes or n_bytes = 0").select("doc_id", "_left"), "doc_id")
            .withColumns(columns).select(docs.columns))


def run_repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeats from all documents; the remaining bytes are given by their SHA-256."""
    return (remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
