"""Page texts against texts that the tests put into pages themselves."""

import pytest
from pyspark.sql import functions as F

from strata.llm import main_text
from strata.llm.main_text import extract_text, node_importance, page_tree
from tests.llm.conftest import prose

SCHEMA = "page_id long, url string, html string, host string, blocks long, text int"


def text_of(html):
    return "\n".join(text for _, _, important, text in page_tree(html)[0] if important)


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x", 1, 2) for i, (url, html) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("no markup &amp; more", "no markup & more"), ("<p>one<p>two <b>bold</b>\n three", "one\ntwo bold three"),
    ("<ul><li>a<li>b<ul><li>c</ul></ul>", "a\nb\nc"), ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
    ("<p>a<br>b</p><!-- <p>c</p> --><script>'<p>d</p>'</script><p>e &#228; &copy;", "a b\ne ä ©"),
    ("<nav>menu</nav><p>x</p><footer>f</footer><div class='ad box'>buy</div><form>name<input></form>", "x"),
    ("<div>site</div><article><header><h1>T</h1></header><p>x</p><aside>see</aside></article><p>after", "T\nx"),
    ("<div class='page has-sidebar'><h1>T</h1><p>x</p></div>", "T\nx"),
    ("<form id='aspnet'><main><p>x</p><div id='comments'><article><p>nice</p></article></div></main></form>", "x"),
    ("<head><title>t</title><body><p>x</p>", "x"), ("<p>kept</p><div cla", "kept"), ("</div></p></li>x < y > z", "x < y > z")])
def test_text_of_one_page(html, text):
    assert text_of(html) == text


def test_deep_and_long_pages():
    assert text_of("<div>" * 20_000 + "x") == "x"
    assert text_of("<p>" + "word " * 300_000) == ("word " * 300_000).strip()


@pytest.mark.parametrize("sent", [0, 100])
def test_repeated_blocks_of_a_site_go(spark, monkeypatch, sent):
    monkeypatch.setattr(main_text, "SENT_NODES", sent)
    # A made-up site: nothing names its bar as furniture, but all pages show the same one.
    rows = [(f"http://A.example/{i}", f"<div class=x1><p>Call us any time</p></div><div class=x2><p>{prose(i, 40)}</p>"
             f"<p>{prose(i + 100, 30)}</p></div>") for i in range(40)]
    other = ("http://b.example/1", "<div class=x1><p>Call us any time</p></div>")
    copies = [(f"https://c.example:80/{i}", f"<div><p>{prose(7, 50)}</p></div><nav>{i}</nav>") for i in range(60)]
    df = pages(spark, [*rows, other, *copies, (None, "<p>alone</p>"), ("no url", None), rows[0]])
    found = extract_text(df).orderBy("page_id").collect()
    assert [r.text for r in found[:40]] == [prose(i, 40) + "\n" + prose(i + 100, 30) for i in range(40)]
    assert found[40].text == "Call us any time" and {r.text for r in found[41:101]} == {prose(7, 50)}
    assert [r.text for r in found[101:]] == ["alone", "", found[0].text]
    assert all(r.n_chars == len(r.text) for r in found) and found[0].url == rows[0][0]


def test_importance_by_hand(spark):
    # Two of four pages share a text: the entropies are 1/2 for it and 0 for the two others.
    tree = "host string, blocks array<struct<node long, branch long, important boolean, text string>>, " \
           "branches array<struct<branch long, style long>>"
    rows = [("h", [(1, 0, True, text), (2, 0, True, str(i))], [(0, 5)]) for i, text in enumerate("aabc")]
    found = {r.node: r.importance for r in node_importance(spark.createDataFrame(rows, tree)).collect()}
    content = 1 - (0.5 + 0 + 0) / 3
    assert found[1] == pytest.approx((4 * 0.9 * content + 5) / 9) and found[2] == pytest.approx((4 * 0.9 + 5) / 9)


def test_stored_pages_hold_their_articles(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    found = extract_text(stored)
    article = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(article, "<[^>]*>", " "), "&quot;", '"'), "&amp;", "&")
    want = stored.select("page_id", F.trim(F.regexp_replace(plain, r"\s+", " ")).alias("want"))
    wrong = found.join(want, "page_id").where(F.regexp_replace("text", r"\s+", " ") != F.col("want"))
    assert wrong.count() == 0 and found.count() == stored.count()


def test_no_pages(spark):
    assert extract_text(pages(spark, []).limit(0)).count() == 0
