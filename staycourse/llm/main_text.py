"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree by aggregating on a hash of each node's path, so no
task has to hold all pages of a host. A node is important if it varies across pages, either in its
content (the text blocks under it) or in its presentation (its children). Both are measured as
entropy, with the node's page count as the log base. Low-importance subtrees are treated as the
site template and removed from each page.

Entropy cannot detect adverts and reader comments that differ on every page, or any boilerplate on
hosts with few pages. Subtrees that the markup identifies as boilerplate are therefore removed too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycourse.cluster import materialize
from staycourse.llm.arrays import chunk_slices
from staycourse.llm.dom import PARAGRAPH_TAGS, Block, Element, Page, fingerprint
from staycourse.llm.tasks import prepare_text_tasks, unique_column_name
from staycourse.llm.urls import extract_host
from staycourse.operators.frames import skew_join

_OCCURRENCE_SCHEMA = (
    "site bigint, lineage array<bigint>, is_style boolean, feature bigint, chars bigint, "
    "pages bigint"
)
_MERGE_BATCH_BYTES = 2**23
_DIGITS = dict.fromkeys(range(ord("0"), ord("9") + 1))
# Blocks up to this length are compared without digits, to ignore dates, counters and years.
_SHORT_BLOCK_CHARS = 80


@dataclass(frozen=True)
class StyleRule:
    """Thresholds for classifying a subtree as part of the site template."""

    # Subtrees below this importance (from 0 to 1) are removed.
    least_importance: float = 0.25
    presentation_weight: float = 0.25
    # Minimum number and fraction of a host's pages on which a template node must occur.
    least_pages: int = 3
    least_share: float = 0.01


def build_style_tree(pages: DataFrame, rule: StyleRule = StyleRule()) -> DataFrame:
    """Return ``site``, ``node``, ``pages`` and ``importance`` for each node of each host's tree.

    ``site`` is a hash of the host. Pages without a host are excluded.
    """
    prepare_text_tasks(pages.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_OCCURRENCE_SCHEMA))

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["html"], _MERGE_BATCH_BYTES):
                yield pa.record_batch(_count_node_features(batch[chunk]), schema)

    pages_with_host = pages.select(extract_host("url").alias("host"), "html").where(
        "host != ''"
    )
    features = (
        pages_with_host.withColumn("site", F.xxhash64("host"))
        .mapInArrow(count_occurrences, _OCCURRENCE_SCHEMA)
        .groupBy("site", "lineage", "is_style", "feature")
        .agg(F.expr("sum(pages) AS n"), F.expr("sum(chars) AS chars"))
    )
    nodes = features.groupBy("site", "lineage").agg(
        F.expr("sum(if(is_style, n, 0)) AS pages"),
        F.expr("sum(if(is_style, n * ln(n), 0)) AS style_repeats"),
        F.expr("sum(chars) AS chars"),
        F.expr("sum(chars * ln(n)) AS text_repeats"),
    )
    # A block on n of a node's m pages has entropy log n / log m, and is weighted by 1 - entropy.
    novel_chars = f"if(pages < {max(2, rule.least_pages)}, chars, chars - text_repeats / ln(pages))"
    presentation = "if(pages < 2, 1, 1 - style_repeats / (pages * ln(pages)))"
    ancestors = nodes.selectExpr("*", "posexplode(lineage) AS (height, node)")
    subtrees = ancestors.groupBy("site", "node").agg(
        F.expr("max(if(height = 0, pages, 0)) AS pages"),
        F.expr(f"max(if(height = 0, {presentation}, 0)) AS presentation"),
        F.expr(f"coalesce(try_divide(sum({novel_chars}), sum(chars)), 1) AS content"),
    )
    weight = rule.presentation_weight
    importance = weight * F.col("presentation") + (1 - weight) * F.col("content")
    return subtrees.withColumn("importance", importance)


def extract_main_text(pages: DataFrame, rule: StyleRule = StyleRule()) -> DataFrame:
    """Add or replace ``text`` with each page's main content blocks, separated by blank lines.

    Reads ``url`` and the full ``html``. Null and boilerplate-only pages produce an empty string.
    Pages without a host, or whose host has only copies of one page, are cleaned using their markup
    alone. No rows are dropped.
    """
    tree = materialize(
        build_style_tree(pages, rule).where(F.col("pages") >= rule.least_pages)
    )
    site_sizes = materialize(tree.groupBy("site").agg(F.expr("max(pages) AS size")))
    low_importance_nodes = tree.where(F.col("importance") < rule.least_importance)
    # The share threshold caps a host's template at its average nodes per page / least_share.
    site_templates = materialize(
        skew_join(low_importance_nodes, site_sizes, ["site"], "size")
        .where(F.col("pages") >= rule.least_share * F.col("size"))
        .groupBy("site", "size")
        .agg(F.expr("collect_list(node) AS nodes"))
    )
    num_template_nodes = site_templates.selectExpr("sum(size(nodes))").first()[0] or 0

    def extract_texts(
        hosts: pa.Array, html_docs: pa.Array, templates: pa.Array
    ) -> pa.Array:
        texts = (
            _extract_page_text(
                Page(html.as_py(), host.as_py()), frozenset(nodes.as_py() or ())
            )
            for host, html, nodes in zip(hosts, html_docs, templates)
        )
        return pa.array(texts, pa.string(), size=len(hosts))

    temp_col = unique_column_name(pages, "main_text")
    rows = pages.select(F.struct("*").alias("row"), extract_host("url").alias("host"))
    rows = rows.withColumn("site", F.when(F.col("host") != "", F.xxhash64("host")))
    main_text = F.arrow_udf(extract_texts, "string")("host", "row.html", "nodes")
    return (
        skew_join(rows, site_templates, ["site"], "size", num_template_nodes)
        .select("row.*", main_text.alias(temp_col))
        .withColumn("text", F.col(temp_col))
        .drop(temp_col)
    )


def _count_node_features(pages: pa.RecordBatch) -> list[list]:
    """Count the pages on which each node has each style and text block, in columnar form."""
    locations = {}
    page_counts = Counter()
    chars = Counter()
    for host, html, site in zip(
        *(pages[name].to_pylist() for name in ("host", "html", "site"))
    ):
        page, seen = Page(html, host), set()
        styles = defaultdict(dict)
        for element in page.elements:
            styles[element.key].update(element.children)
            if element.key not in locations:
                locations[element.key] = site, [
                    ancestor.key for ancestor in element.lineage()
                ]
        seen.update(
            (key, True, fingerprint(",".join(style))) for key, style in styles.items()
        )
        for block in page.blocks:
            text = (
                block.text
                if len(block.text) > _SHORT_BLOCK_CHARS
                else _strip_digits(block.text)
            )
            feature_key = block.element.key, False, fingerprint(text)
            seen.add(feature_key)
            chars[feature_key] += len(block.text)
        page_counts.update(seen)
    rows = (
        (*locations[key[0]], *key[1:], chars[key], count)
        for key, count in page_counts.items()
    )
    return list(map(list, zip(*rows)))


def _strip_digits(text: str) -> str:
    """Remove digits unless too little text would remain, as mostly numeric text is real data."""
    stripped = text.translate(_DIGITS)
    return stripped if len(stripped) > max(12, len(text) / 2) else text


def _extract_page_text(page: Page, template: frozenset[int]) -> str:
    blocks = _filter_boilerplate_blocks(page)
    root = page.elements[0]
    content = [block for block in blocks if block.element.key not in template]
    if not content:
        # If a host has only copies of one page, its template and content are indistinguishable.
        fallback = (
            block
            for block in blocks
            if root.key in template or _in_article(block.element)
        )
        return "\n\n".join(block.text for block in fallback)

    # The article is the container with the most non-template text, unless that is just a counter
    # in the template. Its paragraphs and ancestors are kept even when they are template nodes.
    article = _find_densest_container(content)
    article_path = set()
    removed = set()
    if any(
        block.element.tag == "p" or len(block.text) > _SHORT_BLOCK_CHARS
        for block in content
    ):
        article_path = set(article.lineage())
    for element in page.elements:
        is_article_text = (
            element.parent is article
            and article is not root
            and element.tag in PARAGRAPH_TAGS
        )
        if (
            element.parent in removed
            or element.key in template
            and not (is_article_text or element in article_path)
        ):
            removed.add(element)
    return "\n\n".join(block.text for block in blocks if block.element not in removed)


def _filter_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the candidate main text blocks, based only on the page's markup."""
    # Ancestors of the declared main content are wrappers, even if marked as boilerplate.
    wrappers = set()
    for element in page.elements:
        if element.tag == "main" or element.tag == "h1" and _in_article(element):
            lineage = element.lineage()
            if not any(
                ancestor.tag in ("aside", "footer", "nav") for ancestor in lineage
            ):
                wrappers.update(lineage)
                if element.tag == "h1":
                    break
    boilerplate, main_elements = set(), set()
    for element in page.elements:
        if (
            element.parent in boilerplate
            or element.furniture
            and element not in wrappers
        ):
            boilerplate.add(element)
        if element.parent in main_elements or element.tag in ("article", "main"):
            main_elements.add(element)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if wrappers or blocks and _find_densest_container(blocks) in main_elements:
        return [block for block in blocks if block.element in main_elements]
    return [block for block in blocks if 2 * block.linked_chars <= len(block.text)]


def _in_article(element: Element) -> bool:
    return any(ancestor.tag == "article" for ancestor in element.lineage())


def _find_densest_container(blocks: list[Block]) -> Element:
    """Return the container with the most non-link text, including its direct child paragraphs."""
    chars = Counter()
    for block in blocks:
        element = block.element
        container = element.parent if element.tag in PARAGRAPH_TAGS else element
        chars[container] += len(block.text) - block.linked_chars
    return max(chars, key=chars.get)
