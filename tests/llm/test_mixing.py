"""Mixing to targets of languages and sources at the same time."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm import mixing


def test_sources_and_languages_meet_their_targets(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 3 == 1, "cold"))
    mixed = mixing.mix(docs, docs, dict.fromkeys(["en", "fr", "de", "es"], 0.25), column="source",
                       column_weights={"hot": 0.1, "cold": 0.5, None: 0.4}).join(docs, "doc_id")
    tokens = F.col("rate") * F.col("n_tokens")
    rows = mixed.groupBy("source").agg(F.sum(tokens), *(F.sum(tokens * F.col("shares")[k]) for k in range(4)))
    found = {r[0]: np.array(r[1:]) for r in rows.collect()}
    total = sum(found.values())
    assert np.allclose([found[s][0] / total[0] for s in ("hot", "cold", None)], [0.1, 0.5, 0.4], atol=1e-2)
    assert np.allclose(total[1:] / total[0], 0.25, atol=1e-2)
