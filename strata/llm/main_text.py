"""Main text of web pages, by one style tree per site.

The pages of one host are laid over one another: elements with the same path of tags, classes and
ids become one node.  A node matters as far as the pages differ there.  Its importance joins two
entropies: of the texts that pages hold in it, and of the child elements that its parent branch
shows (Yi, Liu and Li 2003).  Page furniture, as named by tag, class or role, has no importance.
Blocks of unimportant nodes are removed from each page; the others make up its text.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_texts
from strata.session import stored

#: Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is not text of the page.
HIDDEN = set("""audio button canvas datalist head iframe math noscript object script select style svg
    template textarea title video""".split())
#: Elements and names that stand for page furniture.
FURNITURE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
FURNITURE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar""".split())
READERS = {"comment", "comments", "disqus", "replies", "respond"}
#: An opened element closes these, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: Weight of the texts against the branches that show one more kind of children.
CONTENT_WEIGHT = 0.9
#: Nodes count as important as long as fewer pages than this show otherwise.
DOUBT = 5
LEAST_IMPORTANCE = 0.3
#: Unimportant nodes that are sent to all executors at most (about 32 MB); with more, each page's own
#: are brought to it by a shuffle.
SENT_NODES = 1 << 20


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class _Element:
    """A block element of one page."""

    def __init__(self, tag: str, names: list[str], words: set[str], parent: _Element | None):
        self.tag, self.parent = tag, parent
        self.name = " ".join([tag, *names])
        self.node = _hash(parent.node if parent else 0, self.name)
        self.readers = bool(words & READERS)
        self.fixed = tag in FURNITURE_TAGS and not (tag == "header" and parent and parent.in_article())
        self.named = tag not in ("html", "body") and (tag == "form" or bool(words & FURNITURE_NAMES))
        self.article = tag in ("article", "main") and not self.readers
        self.holds: set[str] = set()
        self.children: list[str] = []

    def in_article(self) -> bool:
        element: _Element | None = self
        while element and not element.article:
            element = element.parent
        return element is not None

    def furniture(self) -> bool:
        """Whether the element itself is furniture: not if it holds the article."""
        if self.readers:
            return True
        if self.article or "article" in self.holds:
            return False
        return self.fixed or (self.named and not {"h1", "p"} <= self.holds)


class _Page(HTMLParser):
    """Blocks of text of one page, each with the element it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.elements: list[_Element] = []
        self.blocks: list[tuple[_Element, str]] = []
        self.pieces: list[str] = []
        self.hidden, self.depth = "", 0
        self._start("html", [])
        cut = html.rfind("<")  # markup that breaks off at the end
        self.feed(html[:cut] if cut > html.rfind(">") and re.match(r"<[a-zA-Z/!?]", html[cut:]) else html)
        self.close()
        self._flush()
        self._leave(0)

    def _flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.pieces = []

    def _leave(self, size: int) -> None:
        while len(self.open) > size:
            element = self.open.pop()
            if self.open:
                self.open[-1].holds |= element.holds | {"article" if element.article else element.tag}

    def _start(self, tag: str, attributes: list) -> None:
        found = {key: (value or "").lower() for key, value in attributes if key in ("class", "id", "role")}
        names = [re.sub(r"\d\d+", "", name) for value in found.values() for name in value.split()]
        element = _Element(tag, names, set(re.findall("[a-z]+", " ".join(names))), self.open[-1] if self.open else None)
        if self.open and self.open[-1].children[-1:] != [element.name]:
            self.open[-1].children.append(element.name)
        self.open.append(element)
        self.elements.append(element)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
            if tag != "body":
                return
            self.hidden = ""  # a head that nothing closed
        if tag in HIDDEN:
            self.hidden, self.depth = tag, 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCKS and tag != "html":
            self._flush()
            if self.open[-1].tag == "p":
                self._leave(len(self.open) - 1)
            closed, within = CLOSES.get(tag, ((), ()))
            if closed:
                self._close(closed, within)
            if tag != "hr":
                self._start(tag, attributes)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attributes)

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self._flush()
                return self._leave(k)
            if self.open[k].tag in within:
                return None

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = ""
        elif tag in BLOCKS and tag not in ("html", "body"):
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)


def page_tree(html: str | None) -> tuple[list[tuple], list[tuple]]:
    """Blocks of a page in page order, each as (node, branch, important, text), and the branches of its
    tree with a hash of the kinds of children each shows.

    ``important`` is False for furniture, and outside the article if the page marks one."""
    if not html:
        return [], []
    page = _Page(html)
    dropped: dict[int, bool] = {}
    inside: dict[int, bool] = {}
    for element in page.elements:  # parents come first
        above = element.parent
        dropped[id(element)] = element.furniture() or (above is not None and dropped[id(above)])
        inside[id(element)] = element.article or (above is not None and inside[id(above)])
    marked = any(inside[id(e)] and not dropped[id(e)] for e, _ in page.blocks)
    blocks = [(e.node, e.parent.node if e.parent else 0, not dropped[id(e)] and (inside[id(e)] or not marked), text)
              for e, text in page.blocks]
    return blocks, sorted({(e.node, _hash(e.children)) for e in page.elements if e.children})


_TREE = ("page binary, host string, blocks array<struct<node long, branch long, important boolean, text string>>, "
         "branches array<struct<branch long, style long>>")


def _parse_batch(keep: list[str]):
    block = pa.struct([("node", pa.int64()), ("branch", pa.int64()), ("important", pa.bool_()), ("text", pa.string())])
    branch = pa.struct([("branch", pa.int64()), ("style", pa.int64())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        pages = batch.column("_html").to_pylist()
        trees = [page_tree(html) for html in pages]

        def listed(k: int, kind: pa.StructType) -> pa.Array:
            rows = [row for tree in trees for row in tree[k]]
            ends = [0]
            for tree in trees:
                ends.append(ends[-1] + len(tree[k]))
            columns = list(zip(*rows)) or [()] * kind.num_fields
            values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

        digests = [blake2b((html or "").encode("utf-8", "replace"), digest_size=16).digest() for html in pages]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in keep), pa.array(digests, pa.binary()), batch.column("_host"),
             listed(0, block), listed(1, branch)], [*keep, "page", "host", "blocks", "branches"])

    return run


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def node_importance(trees: DataFrame) -> DataFrame:
    """Importance from 0 to 1 of each node of each host's style tree, as ``host, node, importance``.

    Pages of a host with the same important text are one page, so copies do not make an article look
    like furniture.  A text on k of m pages has the entropy log k / log m; a node's content counts
    as much as its texts fall short of 1 on average."""
    article = F.xxhash64(F.transform(F.filter("blocks", lambda b: b.important), lambda b: b.text))
    texts = F.array_distinct(F.flatten(F.transform("blocks", lambda b: F.array(
        F.struct(b.node.alias("node"), b.branch.alias("branch"), F.lit(True).alias("every"), F.lit(0).cast("long").alias("value")),
        F.struct(b.node.alias("node"), b.branch.alias("branch"), F.lit(False).alias("every"), F.xxhash64(b.text).alias("value"))))))
    pages = (trees.where(F.size("blocks") > 0).groupBy("host", article.alias("article"))
             .agg(F.min(F.struct(texts.alias("texts"), "branches")).alias("tree")))
    found = pages.select("host", F.explode("tree.texts").alias("t")).groupBy("host", "t").agg(F.count("*").alias("n"))
    content = (found.groupBy("host", "t.node", "t.branch")
               .agg(F.max(F.when(F.col("t.every"), F.col("n"))).alias("pages"),
                    F.avg(F.when(~F.col("t.every"), F.log("n"))).alias("shared"))
               .withColumn("content", F.when(F.col("pages") > 1, 1 - F.col("shared") / F.log("pages")).otherwise(1.0)))
    n = F.col("n")
    shown = (pages.select("host", F.explode("tree.branches").alias("b")).groupBy("host", "b").agg(F.count("*").alias("n"))
             .groupBy("host", "b.branch")
             .agg(F.count("*").alias("styles"), F.sum("n").alias("uses"), F.sum(n * F.log(n)).alias("same"))
             .withColumn("presentation", F.when(F.col("uses") > 1, 1 - F.col("same") / (F.col("uses") * F.log("uses")))
                         .otherwise(1.0)))
    weight = F.pow(F.lit(CONTENT_WEIGHT), F.coalesce("styles", F.lit(0)))
    known = (1 - weight) * F.coalesce("presentation", F.lit(0.0)) + weight * F.col("content")
    return (content.join(shown, ["host", "branch"], "left")
            .select("host", "node", ((F.col("pages") * known + DOUBT) / (F.col("pages") + DOUBT)).alias("importance")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Columns of ``pages`` other than html, ``text`` and ``n_chars``, one row per row of ``pages``.

    The text has one line per block, without white space at its ends or runs of it inside.  Null and
    empty html give an empty text; pages without a host in their url share one tree."""
    keep = [name for name in pages.columns if name not in ("html", "text", "n_chars", "page", "host", "blocks", "branches")]
    rows = pages.select(*keep, F.col("html").alias("_html"), _host("url").alias("_host"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema), _TREE])
    trees = stored(map_texts(rows, _parse_batch(keep), schema, "_html"), "page_trees")
    low = stored(node_importance(trees).where(F.col("importance") < LEAST_IMPORTANCE).select("host", "node"), "low_nodes")
    if low.count() <= SENT_NODES:
        keys, removed = ["host"], F.broadcast(low.groupBy("host").agg(F.collect_set("node").alias("removed")))
    else:
        keys = ["host", "page"]
        removed = (trees.select(*keys, F.explode(F.array_distinct("blocks.node")).alias("node"))
                   .join(low, ["host", "node"]).groupBy(*keys).agg(F.collect_set("node").alias("removed")))
    kept = F.filter("blocks", lambda b: b.important & ~F.coalesce(F.array_contains("removed", b.node), F.lit(False)))
    return (trees.join(removed, keys, "left")
            .withColumn("text", F.array_join(F.transform(kept, lambda b: b.text), "\n"))
            .select(*keep, "text", F.char_length("text").cast("long").alias("n_chars")))


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages)
