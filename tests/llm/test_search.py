"""Search results against scores of all documents."""

import math
import re
from collections import Counter

import pytest

from strata.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, most=20):
    held = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    held = [(i, tf, sum(tf.values())) for i, tf in held if tf]
    n, total = len(held), sum(size for _, _, size in held)
    df = Counter(term for _, tf, _ in held for term in tf)
    rows = []
    for item in {(r.item_id, r.text) for r in items.collect()}:
        scores = []
        for doc_id, tf, size in held:
            m = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for t in terms(item[1]) if t in tf)
            if score:
                scores.append((-score, doc_id))
        rows += [(item[0], rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=repr)


def found(docs, items, most=20):
    return sorted(map(tuple, search.search(docs, items, most).collect()), key=repr)


@pytest.fixture(scope="module")
def items(spark):
    texts = [None, "", "?!", "two words", "River STONE under light2 light2", "one word repeated", "über 日本 \U0001f389 x", "unseen"]
    return spark.createDataFrame([*enumerate(texts), (3, "two words"), (None, "quiet hills")], "item_id long, text string")


@pytest.mark.parametrize("most", [1, 3, 20])
def test_results_equal_all_scores(docs, items, most):
    assert found(docs, items, most) == expected(docs, items, most)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_results_of_stored_items(spark, data_dir, name):
    docs, items = (spark.read.parquet(f"{data_dir}/{name}/{table}.parquet") for table in ("documents", "benchmark"))
    assert found(docs, items) == expected(docs, items)


def test_queries_in_several_passes_and_full_signatures(docs, items, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 4)
    monkeypatch.setattr(search, "BITS", 2)
    assert found(docs, items) == expected(docs, items)


def test_repeated_and_missing_documents(docs, items, nothing):
    twice = docs.union(docs.where("doc_id = 7"))
    assert found(twice, items) == expected(twice, items)
    assert found(nothing, items) == [] and found(docs, items.limit(0)) == []
