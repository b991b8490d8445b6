"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import bounded_sample, fold, map_texts

#: Labelled documents the n-gram counts are taken from, at most.
TRAINING_DOCUMENTS = 10_000
#: Hash buckets; the broadcast model holds one row per bucket and one column per language.
BUCKETS = 1 << 15
#: Prediction for texts without any letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all character 3-grams of lower-cased texts, and each text's range.

    Texts are followed by two separators, so every character starts one n-gram."""
    lowered = [text.lower() for text in texts]
    code = np.frombuffer("".join(t + "\0\0" for t in lowered).encode("utf-32-le", "surrogatepass"),
                         np.uint32)
    mixed = code[:-2] * np.uint32(0x9E3779B1)
    mixed ^= code[1:-1] * np.uint32(0x85EBCA77)
    mixed += code[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    length = np.fromiter(map(len, lowered), np.int64, len(lowered))
    end = np.cumsum(length + 2) - 2
    return mixed >> np.uint32(32 - (BUCKETS.bit_length() - 1)), end - length, end


def _count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    languages, texts = batch.column("_lang").to_pylist(), batch.column("text").to_pylist()
    parts: dict[str, np.ndarray] = {}
    for language in set(languages):
        own = [t for t, name in zip(texts, languages) if name == language]
        bucket, start, end = ngram_buckets(own)
        inside = np.concatenate([bucket[a:b] for a, b in zip(start, end)])
        parts[language] = np.bincount(inside, minlength=BUCKETS)
    used = {name: np.flatnonzero(count) for name, count in parts.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array([name for name, at in used.items() for _ in range(len(at))], pa.string()),
         pa.array(np.concatenate([np.zeros(0, np.int64), *used.values()]), pa.int64()),
         pa.array(np.concatenate([np.zeros(0, np.int64), *(parts[n][at] for n, at in used.items())]),
                  pa.int64())], ["lang", "bucket", "n"])


def train(labelled: DataFrame, size: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count n-grams per language over at most ``size`` documents (doc_id, text, lang).

    Rows with a null text or language are left out; with no rows left, every
    text is predicted as undetermined."""
    usable = labelled.where("text is not null and lang is not null")
    sample = bounded_sample(usable.select("doc_id", F.col("lang").alias("_lang")), "doc_id", size)
    chosen = usable.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = (map_texts(chosen, _count_ngrams, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    documents = dict(sample.groupBy("_lang").count().collect())
    languages = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, len(languages)), 0.5)
    matrix[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    prior = np.array([documents[name] for name in languages], float)
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32),
                         np.log(prior / prior.sum()))


def predict_batch(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
    names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not known or not model.languages:
        return names, score
    bucket, start, end = ngram_buckets([texts[i] for i in known])
    for i, a, b in zip(known, start, end):
        total = model.log_prior + model.log_probability[bucket[a:b]].sum(axis=0, dtype=float)
        best = int(total.argmax())
        names[i] = model.languages[best]
        score[i] = 1 / np.exp(total - total[best]).sum()
    return names, score


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document's whole text.

    Texts that are null or hold no letter get ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = predict_batch(batch.column("text").to_pylist(), shared.value)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()),
             pa.array(score)], ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", "text"), run,
                     "doc_id long, lang_pred string, score double")


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of all documents from those outside fold 0."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(docs.where(fold() != 0))
    return identify(docs, model).select("doc_id", (fold() == 0).alias("held_out"),
                                        "lang_pred", "score")
