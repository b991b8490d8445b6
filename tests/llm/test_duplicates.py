"""Near-duplicates and repeated text against brute force over all pairs and positions."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import embedding_dedup, near_dedup, repeated_text
from strata.operators.components import components


def smallest_reachable(ids, pairs):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check_groups(df):
    sets = {r.doc_id: shingles(r.text) for r in df.collect()}
    links = [(a, b) for a in sets for b in sets if a < b
             and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    rows = near_dedup.group_documents(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert len(rows) == len(sets)
    return links


def test_groups_equal_brute_force(docs):
    assert (7, 8) in check_groups(docs)


def test_groups_of_stored_documents(spark, data_dir):
    assert check_groups(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))


def test_groups_of_nothing(nothing):
    assert near_dedup.group_documents(nothing).count() == 0


def test_long_words_with_swapped_halves_differ(spark):
    a, b = "a" * 500 + "b" * 524, "c" * 1024
    check_groups(spark.createDataFrame([(1, a + b), (2, b + a), (3, a + b)], "doc_id long, text string"))


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 4)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 3)
    monkeypatch.setattr(near_dedup, "SENT_IDS", 0)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k:]) for k in range(0, 60, 3)]
    check_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_a_low_estimate_does_not_lose_a_link(spark):
    # The sketches of these two have 15 of 32 values in common, their sets 90 of 120.
    words = [f"w849x{i}" for i in range(124)]
    texts = [" ".join(words[:94]), " ".join(words)]
    assert check_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def removed(texts):
    """Per text: bytes, removed bytes, spans and the digest of the rest."""
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            string = raw[i:i + 100]
            if string in seen:
                gone[i:i + 100] = True
            seen.add(string)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        rest = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        out.append((len(raw), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
    return out


def check_repeats(df):
    rows = df.orderBy("doc_id").collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
             for r in repeated_text.remove_repeats(df).collect()}
    assert found == dict(zip([r.doc_id for r in rows], removed([r.text for r in rows])))


def test_lists_cut_by_batches_give_the_same_links(monkeypatch):
    texts = [" ".join(f"w{i // 6}x{k + (k % 40 < i % 6)}" for k in range(60 + i % 3)) for i in range(90)]
    rows = near_dedup._sketch_batch(pa.RecordBatch.from_pydict({"doc_id": range(90), "text": texts}))
    table = pa.table({"id": rows.column("doc_id"), "n_shingles": rows.column("n_shingles"),
                      "sketch": rows.column("sketch"), "value": [i // 18 for i in range(90)],
                      "low": [0] * 90, "high": [0] * 90})

    def links(batch_rows: int, short: int) -> list[dict]:
        monkeypatch.setattr(near_dedup, "SHORT_LIST", short)
        found = near_dedup._likely_links(iter(table.to_batches(batch_rows)))
        return [row for batch in found for row in batch.to_pylist()]

    assert links(90, 32)
    assert links(7, 32) == links(90, 32) == links(90, 1) == links(25, 1)


def test_repeats_equal_brute_force(docs):
    check_repeats(docs)


def test_repeats_around_a_frequent_line(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "FREQUENT", 3)
    line = "This line stands in every one of these texts, between words found nowhere else."
    texts = [f"{hashlib.md5(bytes([i])).hexdigest()} {line} {'ab'[i % 2] * 40} {i // 4}" for i in range(24)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_a_passage_in_most_texts_does_not_bring_them_together():
    passage = " ".join(hashlib.md5(bytes([i])).hexdigest() for i in range(9))
    texts = [f"{hashlib.sha512(bytes([i])).hexdigest()} {passage} {i} and on" for i in range(50)]
    names = repeated_text._name_batch(pa.RecordBatch.from_pydict({"doc_id": range(50), "text": texts}))
    times = names.column("name").value_counts().to_pylist()
    shared = [row["values"] for row in times if row["counts"] > 1]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(50), "text": texts, "names": [shared] * 50,
                                        "frequent": [shared] * 50})
    assert shared and repeated_text._piece_batch(batch).num_rows == 0
    strings = repeated_text._string_batch(batch).to_pylist()
    inside = [r for r in strings if 129 <= r["at"] <= 129 + len(passage) - 100]
    assert len(inside) == len(passage) - 99 and {r["doc_id"] for r in inside} == {0}


def test_cutting_takes_one_python_step_after_another(docs):
    """Steps that follow each other within a task would each hold a worker's memory at the same time."""
    def steps(df):
        return df._jdf.queryExecution().executedPlan().toString().count("MapInArrow")

    assert steps(repeated_text.cut_repeats(docs)) == steps(repeated_text.remove_repeats(docs))


def test_repeats_of_nothing(nothing):
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_equal_hashes_of_different_strings_are_told_apart(monkeypatch):
    pieces = [bytes([65 + i]) * 100 for i in range(3)] + [b"A" * 100]
    monkeypatch.setattr(repeated_text, "_string_hashes",
                        lambda prefix, length, at=None: np.zeros(len(at), np.uint64))
    first = repeated_text.earliest(pieces)
    assert first.tolist() == [True, True, True, False]


def test_cutting_keeps_columns_and_whole_characters(docs):
    out = repeated_text.cut_repeats(docs)
    assert out.columns == docs.columns
    kept = {r.doc_id: r for r in out.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert 6 not in kept and kept[1].text is None and kept[5].text == before[5]
    assert kept[12].n_chars == len(kept[12].text)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LIST_ROWS", 20)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 240)] + rng.normal(size=(240, 16)) * rng.choice([.02, .12, .2], (240, 1)))
    x = [list(map(float, v)) for v in x.astype(np.float32)]
    x[5] = x[6]
    rows = [(i, v, i % 2) for i, v in enumerate(x)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, x[0], None),
             (304, [None, *x[0][1:]], 0), (305, [float("inf"), *x[0][1:]], 0), (306, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(240) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(240, dtype=bool)
    expected = smallest_reachable([r[0] for r in rows], np.argwhere(linked).tolist())
    found = embedding_dedup.link_vectors(df).collect()
    assert len(found) == len(rows) and linked.any()
    for r in found:
        links = int(linked[r.vec_id].sum()) if r.vec_id < 240 else 0
        assert (r.n_links, r.component_id, r.kept) == (links, expected[r.vec_id], expected[r.vec_id] == r.vec_id)
    assert embedding_dedup.link_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("reach", [float("inf"), embedding_dedup.PROBE_REACH])
def test_vector_links_across_borders_of_lists(spark, monkeypatch, reach):
    """Evenly spread vectors, of which many partners lie in different lists."""
    monkeypatch.setattr(embedding_dedup, "LIST_ROWS", 50)
    x = np.random.default_rng(8).normal(size=(900, 4))
    df = spark.createDataFrame([(i, list(map(float, v)), 7) for i, v in enumerate(x)],
                               "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in embedding_dedup.link_vectors(df, probe_reach=reach).collect()}
    assert found == dict(enumerate(links.tolist())) and links.sum() > 1000


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(50, 51), (60, 60)]
    edges = spark.createDataFrame(chain, "a long, b long")
    found = {r.id: r.component for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}
