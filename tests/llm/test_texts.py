"""Encoders, classifiers and rules: library results, exact round trips and held-out accuracy."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (language_id, licenses, mixing, near_dedup, outliers, pieces, quality_classifier,
                        statistics, token_files)


@pytest.fixture(scope="module")
def stored_docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_the_library_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    marked = "One text.<|endoftext|>Another  <|endoftext|> and its end"
    docs = docs.union(spark.createDataFrame([(20, marked, "en", "a", len(marked), "x", 0.5)], docs.schema))
    assert 50256 in library.encode(marked).ids
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    offsets = {r.doc_id: r.start for r in token_files.read_offsets(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.checksums(token_files.read_tokens(spark, path)).collect()}
    start = 0
    for r in docs.orderBy("doc_id").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert found[r.doc_id].ids == ids and offsets[r.doc_id] == start
        assert sums[r.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert {r.doc_id for r in token_files.read_tokens(spark, path, 3, 5).collect()} == {3, 4, 5}


def test_texts_are_cut_like_the_library_does():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    common = [c for c in map(chr, range(0x3000)) if token_files._COMMON.fullmatch(c)]
    assert len(common) > 700
    texts = ["I'll say it's 'so' don''t 've'ven DON'T x'", " a  b\n\n c \t\r\n12 a1b2,,\n", "  ", "\n", "'", "",
             "“Élan” — ça coûte 5€… «Привет, мир»\tŁódź", *(f"a{c}b 1{c}2 {c}{c} .{c}. \n{c}\n" for c in common)]
    for text in texts:
        cuts = library.pre_tokenizer.pre_tokenize_str(text)
        assert token_files._PART.findall(text) == [text[a:b] for _, (a, b) in cuts]
    odd = [*texts, "日本 \U0001f389  über x² ½ ª ", " \u2003a\u00a0b ", "क्षि ok\x0b\x0c ", "a\u2028b e\u0301 c"]
    encoded = token_files._encoder(library.to_str())(odd)
    assert encoded == [np.array(library.encode(text).ids, "<u4").tobytes() for text in odd]


def test_a_word_is_encoded_once_whatever_sign_follows(monkeypatch):
    from tokenizers import Tokenizer

    asked = []
    join = token_files.WordCache.join
    monkeypatch.setattr(token_files.WordCache, "join", lambda self, split: asked.extend(split) or join(self, split))
    encode = token_files._encoder.__wrapped__(Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).to_str())
    encode(["see river, river. river; (river) river!\nriver"])
    assert {part for parts in asked for part in parts if "river" in part} == {" river", "river"}


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = pieces.encode(docs, tokenizer("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.round_trip and r.ids == library.encode(texts[r.doc_id])


def test_no_pair_of_pieces_is_checked_twice():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        transducer = pieces.PieceTransducer(file.read())
    allowed, checked = transducer.allowed, []
    transducer.allowed = lambda left, right: checked.append((left, right)) or allowed(left, right)
    assert transducer.shortest_path("▁auüein") == ["▁au", "ü", "e", "in"]
    assert len(checked) == len(set(checked))


def test_language_of_held_out_documents(stored_docs, docs, nothing):
    model = language_id.train(stored_docs.where("doc_id % 2 = 0"))
    held = language_id.identify(stored_docs.where("doc_id % 2 = 1"), model).join(stored_docs, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert {odd[i] for i in (1, 2, 3, 4)} == {"und"} and len(odd) == docs.count()
    empty = language_id.train(nothing)
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir, stored_docs, docs):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    trees = quality_classifier.train(stored_docs, labels.where("doc_id % 2 = 0"))
    held = quality_classifier.score_documents(stored_docs, trees).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = ((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int")
    assert held.select(F.avg(right)).first()[0] > 0.97
    assert quality_classifier.score_documents(docs, trees).where("score between 0 and 1").count() == docs.count()
    constant = quality_classifier.train(docs, labels.limit(0))
    assert quality_classifier.keep_good(docs, constant).columns == docs.columns


def test_trees_split_where_labels_change():
    x = np.arange(200.0)[:, None]
    score = quality_classifier.fit_trees(x, (x[:, 0] >= 120).astype(float)).score(x)
    assert score[:110].max() < 0.1 and score[130:].min() > 0.9


def test_counts_by_hand():
    counts = dict(zip(statistics.COUNTS, statistics.text_counts("a b c a b c\nx # y\nx # y\né z")))
    assert counts["n_words"] == 13 and counts["word_chars"] == 15 and counts["n_symbols"] == 2
    assert counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 12
    assert statistics.text_counts(None) == statistics.text_counts("") == (0,) * len(statistics.COUNTS)


def test_rules_reject_junk_and_keep_prose(spark, data_dir, stored_docs, docs, nothing):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = outliers.judge(stored_docs).join(labels, "doc_id").where("not base_failed")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.2
    odd = {r.doc_id: r for r in outliers.judge(docs).collect()}
    assert len(odd) == docs.count() and not odd[1].kept and odd[1].base_failed and odd[9].kept
    assert outliers.judge(nothing).count() == 0


def test_license_statements(spark):
    # Made-up paragraphs around common licence notices.
    cases = {"Released under the MIT License.": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
             "Licensed under the Apache License, Version 2.0.": "apache", "All rights reserved.": "reserved",
             "This work is licensed under the GNU General Public Licence, version 2.": "gpl",
             "Her driving license was renewed last week.": None}
    text = "Opening words.\n" + "\n".join(cases) + "\nClosing words."
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = licenses.scan(df)
    found = {r.statement: r.family for r in rows.collect()}
    assert found == {line: family for line, family in cases.items() if family}
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_license_statements_in_other_words(spark):
    # Made-up statements, and the MIT grant as it stands in licence files.
    grant = ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software '
             'and associated documentation files (the "Software"), to deal in the Software without '
             'restriction, including without limitation the rights to use, copy, modify, merge, publish, '
             'distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom '
             'the Software is furnished to do so, subject to the following conditions:')
    cases = {grant: "mit", "Released under the GPL v3": "gpl", "Distributed under CC BY-SA 4.0": "cc-by-sa",
             "Dedicated to the public domain": "public-domain", "All code is available under GPLv2 or later.": "gpl",
             "Our photos are published under Creative Commons Attribution-ShareAlike.": "cc-by-sa",
             "You may use this library under the MIT terms.": "mit",
             "These maps are distributed under CC-BY.": "cc-by",
             "Er fuhr mit dem Rad durch die Stadt.": None, "The Apache people rode over the hills.": None}
    df = spark.createDataFrame([(1, "\n".join(cases))], "doc_id long, text string")
    found = {r.statement: r.family for r in licenses.scan(df).collect()}
    assert found == {line: family for line, family in cases.items() if family}


def test_other_licenses_are_unknown(spark):
    # Made-up statements, and notices of licences outside the families.
    isc = ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.")
    cases = {isc: "unknown", "Distributed under the Boost Software License, Version 1.0.": "unknown",
             "Made available under the Eclipse Public License 2.0": "unknown", "Alle Rechte vorbehalten": "reserved",
             "© 2020 Tous droits réservés": "reserved", "Todos los derechos reservados.": "reserved",
             "This is a public-domain work": "public-domain", "Die Rechte der Kinder sind ihm wichtig.": None}
    df = spark.createDataFrame([(1, "\n".join(cases))], "doc_id long, text string")
    assert {r.statement: r.family for r in licenses.scan(df).collect()} == {s: f for s, f in cases.items() if f}


def test_texts_of_number_signs_have_no_language(stored_docs):
    model = language_id.train(stored_docs.limit(50))
    assert language_id.predict_batch(["² ½ ① Ⅷ", "_1", "é"], model)[0][:2] == ["und", "und"]


def test_repeated_rows_come_back_as_often(spark, data_dir, docs):
    twice = docs.union(docs.where("doc_id in (5, 7)"))
    counts = {5: 2, 7: 2, 8: 1}
    for df in (near_dedup.group_documents(twice), mixing.mix(twice, twice, column="source")):
        found = dict(df.groupBy("doc_id").count().collect())
        assert {i: found[i] for i in counts} == counts


def test_mixing_meets_the_targets(stored_docs, docs, nothing):
    weights = {"en": 0.25, "fr": 0.25, "de": 0.25, "es": 0.25}
    mixed = mixing.mix(stored_docs, stored_docs, weights)
    sums = mixed.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("shares")[k]) for k in range(4)),
                     F.sum("n_tokens")).first()
    assert np.allclose(np.array(sums[:4]) / sums[4], 0.25, atol=1e-3)
    assert mixing.mix(docs, docs, least=1.0).where("copies >= 1").count() == docs.count()
    assert mixing.mix(docs, nothing).where("rate = 1").count() == docs.count()
    assert mixing.mix(nothing, docs).count() == 0


def test_stages_return_the_columns_of_documents(spark, data_dir, docs):
    folder, rows = f"{data_dir}/sf0.001", docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, rows, folder).columns[0] == "doc_id"
