"""Main text extraction with site style trees (based on Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree. A subtree whose layout and text barely vary across
pages belongs to the site's template and is pruned from every page.

The tree cannot detect boilerplate that differs on each page, such as reader comments and rotating
ads, or the template of a host with few pages. Blocks labelled as boilerplate by their markup are
therefore removed too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    ln,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from daybook.frames import unique_column_name
from daybook.llm.batches import map_batches, text_slices, to_structs
from daybook.llm.dom import Block, Page, digest
from daybook.llm.text import extract_host, coerce_to_text, expand_struct
from daybook.operators.joins import join_lookup
from daybook.workspace import materialize, materialize_reduced

# Decay factor applied to the importance of a node's children, once per distinct style of the node.
_ATTENUATION = 0.9

_NODE_KEY = ["host", "node"]

_OBSERVATION_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "page": pa.int64(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "is_style": pa.bool_(),
        "value": pa.int64(),
    }
)
_BLOCKS_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "texts": pa.list_(pa.string()),
        "nodes": pa.list_(pa.int64()),
        "all_nodes": pa.list_(pa.int64()),
    }
)


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, *, trust_labels: bool = True
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, removing its ``url`` host's template.

    A subtree is pruned if nothing in it reaches the importance ``threshold``, even if only a small
    fraction of the host's pages contain it. ``n_template_blocks`` counts the pruned blocks, and
    ``n_labelled_blocks`` the additional blocks removed based on markup. Plain text in ``article``
    and ``main`` elements is never template, and a page that would lose all its text is treated as
    a duplicate and keeps it. If ``trust_labels`` is false, only the style tree is used.

    Character references are decoded, whitespace is collapsed, and any number of blocks are joined
    by single spaces. Null or empty HTML yields an empty string. Pages without a host have no
    template. Duplicate pages are preserved but count once in the tree. Existing output columns
    are overwritten.
    """
    base_names = "host", "layout", "blocks", "template"
    host_col, layout_col, blocks_col, template_col = (
        unique_column_name(name, pages) for name in base_names
    )
    observations = materialize(_extract_observations(pages), "style-observations")
    templates = materialize_reduced(
        find_templates(_merge(observations), threshold), "templates"
    )
    text_nodes = (
        observations.where(~col("is_style")).select(*_NODE_KEY, "layout").distinct()
    )
    # Grouping by layout bounds each list to one page's nodes, however large the host's template is.
    layout_templates = (
        join_lookup(text_nodes, templates, _NODE_KEY, "left_semi", spread_by="layout")
        .groupBy("host", "layout")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    layout_templates = materialize_reduced(layout_templates, "layout-templates").toDF(
        host_col, layout_col, template_col
    )

    def parse_html(html: pa.Array) -> pa.Array:
        return pa.array(
            [_read(Page(source.as_py()), trust_labels) for source in html], _BLOCKS_TYPE
        )

    def prune(parsed: pa.Array, template_nodes: pa.Array) -> pa.Array:
        texts, template_counts, labelled_counts = zip(
            *(
                _prune(page.as_py(), set(nodes.as_py() or ()))
                for page, nodes in zip(parsed, template_nodes)
            )
        )
        return to_structs(
            text=texts,
            n_template_blocks=template_counts,
            n_labelled_blocks=labelled_counts,
        )

    parsed = arrow_udf(parse_html, from_arrow_type(_BLOCKS_TYPE))(
        coerce_to_text("html")
    )
    parsed_pages = pages.withColumns(
        {host_col: extract_host(coerce_to_text("url")), blocks_col: parsed}
    )
    # Pages without a host never match, so give them a well-distributed join key to avoid skew.
    join_key = when(col(host_col) == "", xxhash64(blocks_col)).otherwise(
        col(blocks_col)["layout"]
    )
    keyed_pages = parsed_pages.withColumn(layout_col, join_key).drop("html")
    roots = observations.where("parent IS NULL AND is_style").select("host", "layout")
    joined = join_lookup(
        keyed_pages,
        layout_templates,
        [host_col, layout_col],
        "left",
        "url",
        roots.toDF(host_col, layout_col),
    )
    return_type = "text string, n_template_blocks long, n_labelled_blocks long"
    pruned = arrow_udf(prune, return_type)(blocks_col, template_col)
    return expand_struct(joined, pruned).drop(
        host_col, layout_col, blocks_col, template_col
    )


def merge_styles(pages: DataFrame) -> DataFrame:
    """Build each host's style tree from all its pages, with one row per ``host`` and ``node``.

    ``presentation`` is the entropy of the node's ``styles`` (its sequences of children) over its
    ``pages``, from 0 for one style to 1 for a different style on each page. ``content`` is the mean
    of exp(-entropy) of the node's texts over pages, so a text shared by k pages contributes 1/k.
    """
    return _merge(_extract_observations(pages))


def find_templates(trees: DataFrame, threshold: float) -> DataFrame:
    """Return the ``host`` and ``node`` of each node whose whole subtree scores below ``threshold``.

    A node's importance combines its presentation score with the mean importance of its own text
    and its children, each weighted by page count.
    """
    n_pages = col("pages")
    content = col("content")
    value = col("value")
    children = trees.where("parent IS NOT NULL").selectExpr(
        *_NODE_KEY, "parent AS ancestor", "pages AS weight"
    )
    child_totals = children.groupBy("host", col("ancestor").alias("node")).agg(
        F.sum("weight").alias("child_pages")
    )
    n_text_pages = when(content.isNotNull(), n_pages).otherwise(0)
    decay = F.pow(lit(_ATTENUATION), "styles")
    page_weight = decay / greatest(zeroifnull("child_pages") + n_text_pages, lit(1))
    local_score = (1 - decay) * col(
        "presentation"
    ) + page_weight * n_pages * zeroifnull(content)
    nodes = trees.join(child_totals, _NODE_KEY, "left").select(
        *_NODE_KEY, "content", local_score.alias("value"), page_weight.alias("per_page")
    )
    nodes = materialize_reduced(nodes, "style-weights")
    jumps = _build_ancestor_jumps(
        _compose_jumps(children, nodes.select(*_NODE_KEY, "node", "per_page"))
    )

    importance = _aggregate_subtrees(
        nodes.select(*_NODE_KEY, "value"), jumps, value * col("weight"), F.sum
    )
    scores = importance.union(nodes.select(*_NODE_KEY, "content"))
    # Round so that floating-point summation order cannot affect a tie with the threshold.
    important_nodes = scores.where(F.round(value, 12) >= threshold)
    return nodes.select(_NODE_KEY).join(
        _aggregate_subtrees(important_nodes, jumps, value, F.max),
        _NODE_KEY,
        "left_anti",
    )


def _build_ancestor_jumps(parent_edges: DataFrame) -> list[DataFrame]:
    """Map each node to its ``ancestor`` 1, 2, 4, ... levels up and its importance ``weight`` there.

    Pointer jumping keeps the number of steps logarithmic in the maximum tree depth.
    """
    jumps = []
    jump = materialize_reduced(parent_edges, "style-jumps")
    while not jump.isEmpty():
        jumps.append(jump)
        jump = materialize_reduced(_compose_jumps(jump, jump), "style-jumps")
    return jumps


def _compose_jumps(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two consecutive ancestor jumps into one, multiplying their weights."""
    next_jump = second.toDF("host", "ancestor", "further", "factor")
    joined = join_lookup(
        first, next_jump, ["host", "ancestor"], "inner", spread_by="node"
    )
    return joined.selectExpr(
        *_NODE_KEY, "further AS ancestor", "weight * factor AS weight"
    )


def _aggregate_subtrees(
    values: DataFrame,
    jumps: list[DataFrame],
    contribution: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each node's ``value`` with one ``contribution`` from each of its descendants."""
    for jump in jumps:
        propagated = values.join(jump, _NODE_KEY).select(
            "host", "ancestor", contribution
        )
        aggregated = (
            values.union(propagated)
            .groupBy(_NODE_KEY)
            .agg(agg_func("value").alias("value"))
        )
        values = materialize_reduced(aggregated, "style-values")
    return values


def _extract_observations(pages: DataFrame) -> DataFrame:
    host_pages = pages.select(
        extract_host(coerce_to_text("url")).alias("host"),
        coerce_to_text("html").alias("html"),
    )
    return map_batches(
        host_pages.where("host != ''"),
        _extract_batch_observations,
        from_arrow_schema(_OBSERVATION_SCHEMA).toDDL(),
    )


def _merge(observations: DataFrame) -> DataFrame:
    value_counts = observations.groupBy(
        "host", "node", "parent", "is_style", "value"
    ).agg(count_distinct("page").alias("pages"))
    n_style_pages = when(col("is_style"), col("pages"))
    total_pages = F.sum(n_style_pages)
    entropy = ln(total_pages) - F.sum(n_style_pages * ln(n_style_pages)) / total_pages
    nodes = value_counts.groupBy("host", "node", "parent").agg(
        total_pages.alias("pages"),
        count(n_style_pages).alias("styles"),
        when(total_pages > 1, entropy / ln(total_pages))
        .otherwise(1.0)
        .alias("presentation"),
        avg(when(~col("is_style"), 1 / col("pages"))).alias("content"),
    )
    return materialize_reduced(nodes, "style-nodes")


def _extract_batch_observations(batch: pa.RecordBatch) -> Iterator[dict]:
    """Emit one row for each style and each distinct text in every node of a page."""
    for row_slice in text_slices(batch["html"]):
        rows = []
        for host, html in zip(
            batch["host"][row_slice].to_pylist(), batch["html"][row_slice].to_pylist()
        ):
            page = Page(html)
            text_hashes = sorted(
                {(block.node, digest(block.text)) for block in page.blocks}
            )
            # Pages that differ only in scripts or attributes get the same key.
            page_key = host, _layout_hash(page), digest(str(text_hashes))
            for node_id, node in page.nodes.items():
                rows.append(
                    (
                        *page_key,
                        node_id,
                        node.parent,
                        True,
                        digest(" ".join(node.style)),
                    )
                )
            rows += [
                (*page_key, text_node, page.nodes[text_node].parent, False, text_hash)
                for text_node, text_hash in text_hashes
            ]
        yield {
            f.name: pa.array(column, f.type)
            for f, column in zip(_OBSERVATION_SCHEMA, zip(*rows))
        }


def _layout_hash(page: Page) -> int:
    """Return a hash shared by all pages that have text in the same nodes."""
    return digest(str(sorted({block.node for block in page.blocks})))


def _read(page: Page, trust_labels: bool) -> dict:
    """Return the ``texts`` and ``nodes`` of non-boilerplate blocks, and the nodes of all blocks.

    Nodes that must never be treated as template are represented by None.
    """

    def get_node_ids(blocks: list[Block]) -> list[int | None]:
        return [
            None if trust_labels and page.nodes[b.node].is_content else b.node
            for b in blocks
        ]

    candidate_blocks = [
        block for block in page.blocks if not (trust_labels and block.is_furniture)
    ]
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    candidate_blocks = candidate_blocks or [
        block for block in page.blocks if page.nodes[block.node].is_content
    ]
    return {
        "layout": _layout_hash(page),
        "texts": [block.text for block in candidate_blocks],
        "nodes": get_node_ids(candidate_blocks),
        "all_nodes": get_node_ids(page.blocks),
    }


def _prune(page: dict, template_nodes: set[int]) -> tuple[str, int, int]:
    if template_nodes.issuperset(page["nodes"]):
        template_nodes -= set(page["nodes"])
    main_texts = [
        text
        for text, node in zip(page["texts"], page["nodes"])
        if node not in template_nodes
    ]
    n_template_blocks = sum(node in template_nodes for node in page["all_nodes"])
    return (
        " ".join(main_texts),
        n_template_blocks,
        len(page["all_nodes"]) - len(main_texts) - n_template_blocks,
    )
