"""Quality rules in groups too small for an estimate of their own."""

import hashlib

from strata.llm import outliers
from tests.llm.conftest import prose


def test_junk_alone_in_its_source_is_rejected(spark):
    # Made-up junk: long words of capitals and signs that pass the fixed rules.
    junk = " ".join("#" + hashlib.md5(bytes([i])).hexdigest().upper()[:20] for i in range(90))
    rows = [(i, prose(i, 150), "en", "large") for i in range(40)]
    rows += [(50, junk, "en", "small"), (51, junk, "fr", None), (52, prose(60, 150), "en", "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in outliers.judge(df).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == {50, 51}
