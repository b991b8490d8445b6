"""Collocations by prefix-free parsing.

Texts are cut where their words say so: after each word whose hash meets a condition.  Equal passages
so give equal chunks, wherever they stand.  Each distinct chunk is kept once with its frequency and
followed by the next two words, so every phrase of up to three words lies whole in the chunk that its
first word belongs to, and is counted there, once, times the chunk's frequency.

Phrases are counted by length.  A phrase is at most as frequent as its parts, so those with a part
known to be rare are not counted; a bitmap of the frequent parts tells most of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_texts
from strata.llm.words import hash_words, mixed
from strata.session import stored

MOST_WORDS = 3
LEAST_COUNT = 10
#: Phrases go that stand in a longer one at least this often, in percent.
PERCENT_INSIDE = 50
MOST_PHRASES = 2000
#: One word in so many ends a chunk.
CHUNK_WORDS = 32
#: Bits of the map of frequent parts: 16 for each part, at most 32 MB.  A fuller map lets more rare
#: phrases be counted, which are dropped afterwards.
BITS_A_PART, MOST_BITS = 16, 1 << 28

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_SPACE, _BREAK = 32, 10


def plain_words(text: str | None) -> bytes:
    """The text with one space between words and one line break between pieces."""
    raw = (text or "").encode("utf-8", "replace").translate(_PLAIN)
    return re.sub(rb" ?\n[ \n]*", b"\n", re.sub(rb"  +", b" ", raw)).strip(b" \n")


def _words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of plain text, and their hashes."""
    letters = np.frombuffer(raw, np.uint8)
    space = (letters == _SPACE) | (letters == _BREAK)
    cuts = np.flatnonzero(space)
    start, end = np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(raw)]])
    return start, end, hash_words(letters[~space], end - start)


def _chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    langs, chunks, after = [], [], []
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        raw = plain_words(text)
        if not raw:
            continue
        start, end, word = _words(raw)
        stop = np.union1d(np.flatnonzero(word % np.uint64(CHUNK_WORDS) == 0) + 1, [len(word)])
        last = np.minimum(stop + MOST_WORDS - 1, len(word))
        first = np.concatenate([[0], stop[:-1]])
        chunks += [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[last - 1].tolist())]
        after += (last - stop).tolist()
        langs += [lang] * len(stop)
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.string()),
                                       pa.array(after, pa.int32())], ["lang", "chunk", "after"])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks per language with their frequency ``n``; their last ``after`` words belong to
    the next chunk."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (map_texts(rows, _chunk_batch, "lang string, chunk string, after int")
            .groupBy("lang", "chunk", "after").agg(F.count("*").alias("n")))


def _phrase_hashes(word: np.ndarray, lang: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, with their language."""
    total = lang[: len(word) - size + 1].copy()
    for k in range(size):
        total = mixed(total + word[k : len(word) - size + 1 + k])
    return total


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    coded = pc.dictionary_encode(langs)
    known = np.array([crc32(lang.encode()) for lang in coded.dictionary.to_pylist()], np.uint64)
    return known[coded.indices.to_numpy(zero_copy_only=False)]


def _count_batch(batch: pa.RecordBatch, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Phrases of ``size`` words in a batch of chunks, with the sum of the chunks' frequencies."""
    lines = [chunk.encode() for chunk in batch.column("chunk").to_pylist()]
    raw = b"\n".join(lines)
    start, end, word = _words(raw)
    ends = np.cumsum([len(line) + 1 for line in lines])
    chunk = np.searchsorted(ends, start, side="right")
    stop = np.searchsorted(start, ends) - batch.column("after").to_numpy()
    n = len(word) - size + 1
    inside = np.arange(max(n, 0)) < stop[chunk[: max(n, 0)]]
    letters = np.frombuffer(raw, np.uint8)
    for k in range(1, size):
        inside &= letters[start[k : k + n] - 1] == _SPACE
    if frequent is not None and n > 0:
        part = _phrase_hashes(word, _lang_hashes(batch.column("lang"))[chunk], size - 1) % np.uint64(8 * len(frequent))
        known = (frequent[part >> np.uint64(3)] >> (part & np.uint64(7)).astype(np.uint8)) & 1 > 0
        inside &= known[:-1] & known[1:]
    at = np.flatnonzero(inside)
    length = np.concatenate([[0], np.cumsum(end - start)])
    plain = letters[(letters != _SPACE) & (letters != _BREAK)]
    words = pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(length.astype(np.int64)), pa.py_buffer(plain.tobytes()))
    phrase = pc.binary_join_element_wise(*(words.take(pa.array(at + k)) for k in range(size)), pa.scalar(" ", pa.large_string()))
    owner = pa.array(chunk[at])
    found = pa.table({"lang": batch.column("lang").take(owner), "phrase": phrase.cast(pa.string()),
                      "n": batch.column("n").take(owner)}).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
    return found.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "f"]).combine_chunks()


def count_phrases(chunks: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs per language: ``lang, phrase, f``.

    With a bitmap of the frequent phrases of one word less, most phrases with a rare part are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _count_batch(batch, size, frequent).to_batches()

    return (chunks.mapInArrow(run, "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def phrase_bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """Bits set at the hashes of the given phrases of ``size`` words, for :func:`count_phrases`."""
    bits = 1 << max(10, min(MOST_BITS, BITS_A_PART * phrases.count()).bit_length() - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word = _words("\n".join(batch.column("phrase").to_pylist()).encode())[2]
                found = _phrase_hashes(word, np.repeat(_lang_hashes(batch.column("lang")), size), size)[::size]
                yield pa.RecordBatch.from_arrays([pa.array((found % np.uint64(bits)).astype(np.int64))], ["bit"])

    rows = (phrases.mapInArrow(run, "bit long").groupBy((F.col("bit") / 8).cast("int").alias("byte"))
            .agg(F.expr("bit_or(shiftleft(1, int(bit % 8)))").alias("bits")).toArrow())
    bitmap = np.zeros(bits // 8, np.uint8)
    bitmap[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The phrases of two and three words that hold together best, up to ``most`` per language.

    Words are runs without space or tab in pieces between punctuation marks or line breaks, with A to Z
    lower-cased.  Texts without a language belong to ``und``; null texts have no words.  Returns ``lang``,
    ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts that explain it best,
    the language's words ``n`` and ``score``, the floor of 1,000,000 a a / (l r).  Equal scores are ranked
    by count, then by the bytes of the phrase."""
    chunks = stored(chunk_dictionary(docs), "chunks")
    words = stored(count_phrases(chunks, 1), "words")
    known = [words.where(F.col("f") >= least)]
    for size in range(2, MOST_WORDS + 1):
        bitmap = phrase_bitmap(known[-1], size - 1)
        known.append(stored(count_phrases(chunks, size, bitmap).where(F.col("f") >= least), "phrases"))
    candidates = known[1].union(known[2]).withColumn("words", F.split("phrase", " "))
    counts = known[0].union(known[1])
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "words")
    part = {"l": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
            "r": F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ")}
    for name, text in part.items():
        cuts = cuts.withColumn("part", text).join(counts.select("lang", F.col("phrase").alias("part"), F.col("f").alias(name)),
                                                  ["lang", "part"]).drop("part")
    exact = F.expr("(1000000 * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    longer = (known[2].withColumn("words", F.split("phrase", " "))
              .select("lang", F.explode(F.array(F.array_join(F.slice("words", 1, 2), " "),
                                                F.array_join(F.slice("words", 2, 2), " "))).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    whole = (scored.join(longer, ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("longer") < PERCENT_INSIDE * F.col("a"), F.lit(True))))
    best = whole.withColumn("rank", F.expr(
        "row_number() over (partition by lang order by score desc, a desc, phrase)")).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
