"""Collocations against counts over all pieces of all texts."""

import re
from collections import Counter

import pytest

from strata.llm import phrases


def expected(df, least, most):
    counts, total = {}, Counter()
    for r in df.collect():
        lang = r.lang or "und"
        f = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        long = {p: a for p, a in f.items() if a >= least and p.count(" ") == 2}
        inside = {}
        for p, a in long.items():
            for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]):
                inside[part] = max(inside.get(part, 0), a)
        for p, a in f.items():
            words = p.split(" ")
            if a < least or len(words) < 2 or 100 * inside.get(p, -1) >= 50 * a:
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for x, y, k in cuts)
            found.append((-score, -a, p.encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("least, most", [(2, 50), (10, 2000)])
def test_phrases_equal_plain_counts(docs, least, most):
    assert sorted(map(tuple, phrases.collocations(docs, least, most).collect())) == expected(docs, least, most)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_phrases_of_stored_documents(spark, data_dir, name):
    df = spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
    found = sorted(map(tuple, phrases.collocations(df).collect()))
    assert found and found == expected(df, 10, 2000)


def test_a_full_bitmap_changes_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BITS", 1024)
    assert sorted(map(tuple, phrases.collocations(docs, 2).collect())) == expected(docs, 2, 2000)


def test_pieces_and_white_space(spark):
    text = "New  York\tcity. New York; new\rYork \n\n  .new york" + " " * 100_000 + "city"
    df = spark.createDataFrame([(text, None)] * 3, "text string, lang string")
    assert phrases.plain_words(text) == b"new york city\nnew york\nnew\nyork\nnew york city"
    assert sorted(map(tuple, phrases.collocations(df, 2).collect())) == expected(df, 2, 2000)


def test_no_documents(nothing):
    assert phrases.collocations(nothing).count() == 0
