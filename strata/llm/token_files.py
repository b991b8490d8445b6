"""Token ids of a corpus as Parquet list columns, for training jobs that read selectively.

Files hold documents in ascending order of id.  Small row groups, page indexes and a
token count beside the ids let a reader fetch a range of documents, or only their
lengths, without touching the other ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import KEPT, map_texts
from strata.llm.words import WordCache
from strata.session import new_run_dir

#: Token id that ends every document.
END_ID = 0
#: Ids repeat, so a dictionary packs them into as many bits as a file's vocabulary needs;
#: version 2 pages fall back to delta encoding where a dictionary would not pay.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


#: Common letters, signs that are neither letters, digits nor white space, and white space: characters
#: of which Unicode's classes leave no doubt.
_LETTERS = "A-Za-zÀ-ÖØ-öø-\u024f\u0400-\u0481\u048a-\u052f"
_SIGNS = r"!-/:-@\[-`{-~¡«°»¿\u2010-\u2027\u2030-\u205e€"
_COMMON = re.compile(rf"[{_LETTERS}0-9{_SIGNS} \t\n\r]*")
#: How a byte-level pre-tokenizer cuts texts of such characters.
_PART = re.compile(rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{_SIGNS}]+| ?[0-9]+|\s+(?!\S)|\s+")
_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
_WORD = re.compile(r" \S(?:[^ ]*\S)?")


class _Written(dict):
    """How byte-level pieces write a character, by its number, as ``str.translate`` needs it."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return self[code]


def _part_encoder(definition: str) -> Callable[[list[str]], list[bytes]] | None:
    """Function from parts, as ``_PART`` cuts them, to their ids; None if the tokenizer cuts otherwise.

    The library only merges each part's bytes, which takes half the time of also cutting the text."""
    from tokenizers import Tokenizer, pre_tokenizers

    spec = json.loads(definition)
    cut = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
        return None
    tokenizer = Tokenizer.from_str(definition)
    written = _Written(tokenizer.pre_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    size = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, number in tokenizer.get_vocab().items():
        size[number] = len(piece)

    def encode(parts: list[str]) -> list[bytes]:
        shown = [part if part.isascii() else part.translate(written) for part in parts]
        text = "\v".join(shown)
        for space in " \t\n\r":
            text = text.replace(space, written[ord(space)])
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(part) for part in shown])
        at = 4 * np.searchsorted(np.cumsum(size[ids]), ends) + 4
        raw, at = ids.tobytes(), at.tolist()
        return [raw[a:b] for a, b in zip([0, *at], at)]

    return encode


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """Function from texts to their ids as little-endian 32-bit bytes."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    encode_parts = _part_encoder(definition)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    starts = np.zeros(tokenizer.get_vocab_size(), bool)
    for piece, number in tokenizer.get_vocab().items():
        starts[number] = piece.startswith("Ġ")  # how byte-level pieces write a space

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_new(parts: list[str]) -> list[bytes]:
        """Encode many parts at once: those of common characters, and words with the space before them,
        each of which begins at the token that holds its space."""
        common = [p for p in parts if _PART.fullmatch(p)] if encode_parts else []
        others = set(parts).difference(common)
        words = [p for p in others if _WORD.fullmatch(p)]
        found = {p: whole(p) for p in others.difference(words)}
        for k in range(0, len(common), 2000):
            some = common[k : k + 2000]
            found.update(zip(some, encode_parts(some), strict=True))
        for k in range(0, len(words), 2000):
            some = words[k : k + 2000]
            ids = np.frombuffer(whole("".join(some)), "<u4")
            at = [*np.flatnonzero(starts[ids]).tolist(), len(ids)]
            found.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, at[:-1], at[1:], strict=True))
        return [found[p] for p in parts]

    cache = WordCache(encode_new, limit=48 << 20)

    def cut(text: str) -> list[str]:
        return _PART.findall(text) if encode_parts and _COMMON.fullmatch(text) else _BEFORE_SINGLE_SPACE.split(text)

    def encode_texts(texts: list[str]) -> list[bytes]:
        """Texts that hold an added token, which also splits words, are encoded whole."""
        special = [any(token in text for token in added) for text in texts]
        others = iter(cache.join([cut(t) for t, s in zip(texts, special) if not s]))
        return [whole(t) if s else next(others) for t, s in zip(texts, special)]

    return encode_texts


KEPT.append(_encoder)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Arrow lists of 32-bit integers from little-endian bytes."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document's whole text and the end id.

    Null and empty texts have the end id alone.  ``tokenizer_file`` is a byte-level BPE
    of the tokenizers library, read on the driver and sent to the executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        encoded = [ids + end for ids in _encoder(definition.value)(texts)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()),
             pa.array([len(ids) // 4 for ids in encoded], pa.int32()), id_lists(encoded)],
            ["doc_id", "n_tokens", "ids"])

    return map_texts(docs.select("doc_id", "text"), run,
                     "doc_id long, n_tokens int, ids array<int>", keeps=_encoder)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` to ``path`` in ascending order of doc_id."""
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    encode(ordered, tokenizer_file, end_id).write.options(**PARQUET_OPTIONS).parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``.

    Reads no ids.  A file's documents are summed in one window; the files' totals in another."""
    rows = spark.read.parquet(path).select("doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
             .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file").select("doc_id", (F.col("offset") + F.col("inside")).alias("start"),
                                        F.col("n_tokens").cast("long").alias("n_tokens")))


def read_tokens(spark: SparkSession, path: str, first: int | None = None,
                last: int | None = None) -> DataFrame:
    """Token ids of the documents from ``first`` to ``last``; page indexes skip the others."""
    rows = spark.read.parquet(path)
    rows = rows if first is None else rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id`` and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            values, at = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(values, "<i4").tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(crc, pa.int64())],
                                             ["doc_id", "ids_crc32"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids_crc32 long")


def run_token_files(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents' token ids, read the files back and describe each document."""
    path = new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path,
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_offsets(spark, path).join(checksums(read_tokens(spark, path)), "doc_id")
