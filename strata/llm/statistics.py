"""Counts that describe how a text is written, for rules and classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.text import map_texts

#: Words are runs of characters other than the six ASCII white-space characters.
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_other")

def _byte_classes() -> np.ndarray:
    """One column per class of bytes: white space, symbols, upper, lower, digits, other ASCII,
    and continuation bytes of UTF-8 (which start no character)."""
    code = np.arange(256)
    member = [np.isin(code, list(WHITE_SPACE)), np.isin(code, list(SYMBOLS)),
              (code >= 65) & (code <= 90), (code >= 97) & (code <= 122),
              (code >= 48) & (code <= 57)]
    ascii_rest = (code < 128) & ~np.any(member, axis=0)
    return np.stack([*member, ascii_rest, (code & 0xC0) == 0x80], axis=1).astype(np.int64)


_CLASSES = _byte_classes()


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    n = len(words)
    if n <= size:
        return 0
    last_seen = dict(zip(words, range(n)))
    word = np.fromiter(map(last_seen.__getitem__, words), np.int64, n)
    key = word[: n - size + 1]
    for k in range(1, size):
        if k > 1 and n > 2_000_000:  # keep the combined key inside 64 bits
            key = np.unique(key, return_inverse=True)[1]
        key = key * n + word[k : n - size + 1 + k]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(size):
        covered[k : n - size + 1 + k] |= repeated
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; all zero for a null or empty text."""
    if not text:
        return (0,) * len(COUNTS)
    raw = text.encode("utf-8", "replace")
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES
    space, symbols, upper, lower, digits, other, continued = kinds.tolist()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(words), len(raw) - continued - space, symbols, len(lines) - len(set(lines)),
            repeated_window_words(words), len(lines), len(set(words)), upper, lower, digits, other)


def document_counts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and COUNTS of the whole ``text``, one row per document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [text_counts(text) for text in batch.column("text").to_pylist()]
        columns = np.array(rows, np.int64).reshape(len(rows), len(COUNTS)).T
        return pa.RecordBatch.from_arrays([*map(batch.column, keep), *map(pa.array, columns)],
                                          [*keep, *COUNTS])

    schema = StructType([*(docs.schema[name] for name in keep),
                         *(StructField(name, LongType()) for name in COUNTS)])
    return map_texts(docs.select(*keep, "text"), run, schema)
