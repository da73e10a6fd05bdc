"""Extract the main text of web pages by removing each site's template.

A host's template is the content shared by many of its pages (Gibson et al., "The Volume and
Evolution of Web Page Templates", 2005). Ads and comments vary between pages, and no template can be
detected for a host with few pages, so content marked up as boilerplate is removed as well.
"""

from collections.abc import Collection
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    xxhash64,
)

from postlens.functions.urls import url_domain
from postlens.llm.batches import map_in_blocks
from postlens.llm.markup import Block, Outline, Region, outline
from postlens.scale.scratch import materialize
from postlens.scale.skew import can_broadcast, lookup_join

# Outside an article, a block with at least this link density is treated as navigation.
_MENU_LINK_SHARE = 0.8


def site_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.6,
    sufficient_pages: int = 100,
) -> DataFrame:
    """Return (host, subtree) with the hash of each template subtree in (page_id, url, html).

    A template subtree occurs on at least `min_pages` of the host's pages and at least `min_share`
    of them. Pages are deduplicated by main text, so an article served under many URLs is not
    mistaken for a template. Pages without a host are ignored.

    A host may have several layouts or editions. Outside a declared article, a subtree therefore
    also qualifies if it occurs on `min_share` of the pages that have its element path, or on
    `sufficient_pages` pages. Near-duplicates of an article would quickly reach that threshold, so
    for this rule pages are deduplicated by their longest block.
    """

    def hash_page(host: str, html: str) -> dict:
        page = outline(html)
        texts = [block.text for block in _select_main_blocks(page)]
        return {
            "host": host,
            "content": xxhash.xxh3_64_intdigest("\n\n".join(texts)) >> 1,
            "longest": xxhash.xxh3_64_intdigest(max(texts, key=len, default="")) >> 1,
            "subtrees": _subtree_digests(page),
            "outer": _subtrees_outside_article(page),
        }

    def hash_pages(batch: pa.RecordBatch) -> list[dict]:
        return list(
            map(hash_page, batch["host"].to_pylist(), batch["html"].to_pylist())
        )

    def find_frequent_subtrees(
        subtrees: DataFrame, page_keys: DataFrame, threshold: Column
    ) -> DataFrame:
        recurring = (
            subtrees.groupBy(*subtrees.columns)
            .count()
            .filter(col("count") >= min_pages)
        )
        thresholds = materialize(
            page_keys.groupBy(*page_keys.columns).agg(threshold.alias("needed"))
        )
        joined = lookup_join(
            materialize(recurring), thresholds, page_keys.columns, spread=["subtree"]
        )
        return joined.filter("count >= needed").select("host", "subtree")

    schema = (
        "host STRING, content BIGINT, longest BIGINT, subtrees ARRAY<BIGINT>, "
        "outer ARRAY<STRUCT<path: BIGINT, subtree: BIGINT>>"
    )
    pages_with_host = _with_host(pages).filter("host != ''")
    hashed = materialize(map_in_blocks(pages_with_host, hash_pages, schema, by="html"))
    unique_by_content = hashed.groupBy("host", "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    unique_by_longest = hashed.groupBy("host", "longest").agg(
        F.min("outer").alias("outer")
    )
    share_threshold = count("*") * min_share
    host_templates = find_frequent_subtrees(
        unique_by_content.select("host", explode("subtrees").alias("subtree")),
        unique_by_content.select("host"),
        share_threshold,
    )
    layout_templates = find_frequent_subtrees(
        unique_by_longest.select("host", inline("outer")),
        unique_by_longest.select(
            "host", explode(array_distinct("outer.path")).alias("path")
        ),
        least(share_threshold, lit(sufficient_pages)),
    )
    return host_templates.union(layout_templates).distinct()


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for each row of (page_id, url, html), given its `site_templates`.

    `text` is the article's blocks in document order, separated by blank lines. Character
    references are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty html and boilerplate-only pages produce empty text. No template is applied to a
    page whose url is null or has no host. Null and duplicate ids are passed through.
    """
    pages = _with_host(pages)
    templates = materialize(templates.select("host", "subtree"))
    broadcast_templates = None
    if can_broadcast(templates):
        rows = templates.groupBy("host").agg(collect_list("subtree")).collect()
        templates_by_host = {host: set(subtrees) for host, subtrees in rows}
        broadcast_templates = pages.sparkSession.sparkContext.broadcast(
            templates_by_host
        )
    else:
        pages = _with_template_subtrees(pages, templates)

    def extract_batch(batch: pa.RecordBatch) -> dict:
        if broadcast_templates is None:
            page_templates = (
                set(template or ()) for template in batch["template"].to_pylist()
            )
        else:
            page_templates = (
                broadcast_templates.value.get(host, ())
                for host in batch["host"].to_pylist()
            )
        main_blocks = map(
            _select_main_blocks, map(outline, batch["html"].to_pylist()), page_templates
        )
        texts = ["\n\n".join(block.text for block in blocks) for blocks in main_blocks]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return map_in_blocks(
        pages, extract_batch, "page_id BIGINT, url STRING, text STRING", by="html"
    )


def _with_template_subtrees(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add `template`: only the template subtrees on each page, regardless of its host's size."""

    def hash_subtrees(batch: pa.RecordBatch) -> dict:
        subtrees = [
            _subtree_digests(outline(page)) for page in batch["html"].to_pylist()
        ]
        return {"host": batch["host"], "page": batch["page"], "subtrees": subtrees}

    pages = pages.withColumn("page", xxhash64("page_id", "url", "html"))
    schema = "host STRING, page BIGINT, subtrees ARRAY<BIGINT>"
    hashed = materialize(map_in_blocks(pages, hash_subtrees, schema, by="html"))
    subtrees = hashed.select("host", "page", explode("subtrees").alias("subtree"))
    matched = lookup_join(subtrees, templates, ["host", "subtree"], spread=["page"])
    by_page = matched.groupBy("host", "page").agg(
        collect_set("subtree").alias("template")
    )
    return pages.join(by_page, ["host", "page"], "left")


def _subtree_digests(page: Outline) -> list[int]:
    return sorted({subtree.digest for subtree in page.subtrees})


def _subtrees_outside_article(page: Outline) -> list[tuple[int, int]]:
    """Return (path, digest) for each subtree that contains no block of a declared article."""
    prefix_sums = [
        0,
        *accumulate(int(block.region == Region.ARTICLE) for block in page.blocks),
    ]
    outside = (
        sub
        for sub in page.subtrees
        if prefix_sums[sub.places.start] == prefix_sums[sub.places.stop]
    )
    return sorted({(sub.path, sub.digest) for sub in outside})


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        col("page_id").cast("long"),
        url,
        coalesce(url_domain(url), lit("")).alias("host"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
    )


def _select_main_blocks(page: Outline, template: Collection[int] = ()) -> list[Block]:
    """Return the non-template, non-boilerplate blocks from the page's most specific region."""
    excluded = {
        index for sub in page.subtrees if sub.digest in template for index in sub.places
    }
    candidates = [
        block for index, block in enumerate(page.blocks) if index not in excluded
    ]
    candidates = [block for block in candidates if not block.is_furniture]
    region = max((block.region for block in candidates), default=Region.PAGE)
    if region < Region.ARTICLE:
        candidates = [
            block for block in candidates if block.link_share < _MENU_LINK_SHARE
        ]
    return [
        block
        for block in candidates
        if block.region == region or (block.is_title and block.region == Region.MAIN)
    ]
