"""Extract the main text of web pages using wrapper induction.

The first pass parses each page into an outline and merges each host's outlines into one wrapper. Page counts per
text and wrapper node separate the constant template from the variable slots. The second pass aligns each page with
its host's template and keeps the slots that contain the article. Template induction shuffles only outlines and
hashes, and large hosts are split into partitions that are processed in parallel.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.outlines import (
    extract_article_text,
    parse_outline,
    page_fingerprint,
    build_page_wrapper,
)
from tickloom.llm.tasks import map_texts, prepare_workers, iter_text_slices, to_utf8
from tickloom.llm.urls import url_host
from tickloom.llm.wrappers import Template, Wrapper
from tickloom.operators.lookups import lookup_join, unique_column_name
from tickloom.session import cut_lineage, materialize_result

PAGES_PER_PARTITION = 20_000
_COMBINE_BATCH_BYTES = 8 << 20
_WRAPPERS_PER_BATCH = 256
_PAGES_PER_CONSTANT = 4
_MIN_PAGES_FOR_FREQUENT_TEXT = 6
_FREQUENT_TEXT_RATIO = 0.9
_OUTLINE_SCHEMA = (
    "host string, witness long, shape long, wrapper string, paths array<long>, "
    "texts array<long>, blocks array<array<long>>"
)


def induce_templates(
    pages: DataFrame, part_pages: int = PAGES_PER_PARTITION
) -> DataFrame:
    """Learn a JSON ``template`` for each ``host`` in ``url`` from the ``html`` of all its pages.

    Pages with the same shape are combined before the shuffle. Shapes are aligned in a fixed order, first within
    partitions of about ``part_pages`` pages and then across them, so the result is independent of input order and
    partitioning. A template includes every node shared by distinct pages, with no size limit. Pages without a host
    get no template.
    """
    prepare_workers(pages.sparkSession)
    pages_with_host = pages.select(
        url_host("url").alias("host"), to_utf8("html").alias("html")
    ).filter("host != ''")
    outlines = cut_lineage(
        pages_with_host.mapInArrow(_parse_outlines, _OUTLINE_SCHEMA).distinct()
    )
    wrappers = cut_lineage(_build_host_wrappers(outlines, part_pages))
    template_texts = _find_template_texts(_align_leaves(outlines, wrappers))
    return wrappers.join(template_texts, "host", "left").mapInArrow(
        _build_templates, "host string, template string"
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Extract the article from ``html`` into ``text`` and add its length as ``n_chars``.

    Templates are learnt from ``pages`` unless provided. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined with newlines in page order. Elements marked up as navigation, adverts, forms
    or comments are removed along with the template, since they can also vary between pages. A page with no host, or
    no other distinct page on its host, is extracted using only its own outline. Null or empty ``html`` produces
    empty text. All rows are returned, including duplicates.
    """
    templates = (
        materialize_result(lambda: induce_templates(pages))
        if templates is None
        else templates
    )
    host_col = unique_column_name(pages, "page_host")
    template_col = unique_column_name(pages, "host_template")
    template_lookup = templates.select(
        F.col("host").alias(host_col), F.col("template").alias(template_col)
    )
    joined = lookup_join(
        pages.withColumn(host_col, url_host("url")),
        template_lookup,
        [host_col],
        spread=["url"],
    )
    extracted = joined.withColumn(
        "text",
        map_texts(
            pages.sparkSession, _extract_articles, "string", "html", template_col
        ),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop(
        host_col, template_col
    )


def _build_host_wrappers(outlines: DataFrame, part_pages: int) -> DataFrame:
    part_counts = outlines.groupBy("host").agg(
        F.ceil(F.count("*") / part_pages).alias("parts")
    )
    with_part_counts = lookup_join(
        outlines,
        cut_lineage(part_counts.filter("parts > 1")),
        ["host"],
        spread=["witness"],
    )
    with_unshared = with_part_counts.join(
        cut_lineage(_find_unshared_paths(outlines)), ["host", "witness"], "left"
    )
    part_id = F.pmod("witness", F.coalesce("parts", F.lit(1))).alias("part")

    schema = "host string, part long, shape long, wrapper string"
    shapes = with_unshared.select(
        "host", part_id, "shape", "wrapper", "unshared"
    ).mapInArrow(_combine_wrappers_by_shape, schema)
    by_part = shapes.repartition("host", "part").sortWithinPartitions(
        "host", "part", "shape"
    )
    by_host = (
        by_part.mapInArrow(_merge_shapes, schema)
        .repartition("host")
        .sortWithinPartitions("host", "part")
    )
    return by_host.mapInArrow(_merge_partial_wrappers, "host string, wrapper string")


def _find_unshared_paths(outlines: DataFrame) -> DataFrame:
    """Find paths that occur on only one page of a host and so cannot contribute to its template."""
    page_paths = outlines.select("host", "witness", F.explode("paths").alias("path"))
    path_stats = page_paths.groupBy("host", "path").agg(
        F.min("witness").alias("witness"), F.max("witness").alias("other")
    )
    return (
        path_stats.filter("witness = other")
        .groupBy("host", "witness")
        .agg(F.collect_list("path").alias("unshared"))
    )


def _align_leaves(outlines: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each page's text leaves with their position (``place``) in the host wrapper."""
    joined = lookup_join(
        outlines,
        wrappers.withColumnRenamed("wrapper", "host_wrapper"),
        ["host"],
        spread=["witness"],
    )
    positions = map_texts(
        outlines.sparkSession,
        _find_leaf_positions,
        "array<long>",
        "wrapper",
        "host_wrapper",
    )
    aligned = cut_lineage(
        joined.select("host", "witness", positions.alias("places"), "texts", "blocks")
    )
    leaves = F.inline(F.arrays_zip("places", "texts", "blocks")).alias(
        "place", "text", "blocks"
    )
    return aligned.select("host", "witness", leaves).dropna(subset="place")


def _find_template_texts(leaves: DataFrame) -> DataFrame:
    """Find each host's template ``texts`` using exact distinct page counts, so duplicate pages count once.

    A text is constant if all pages have it at that position, or if its frequency or the mean frequency there is high
    enough. The threshold grows with the number of variants at the position, so articles crawled a few times are not
    mistaken for template. An individual block is template if nearly all pages have it at that position, regardless
    of its order among the other blocks there.
    """
    position_keys = ["host", "place"]
    page_count = F.count_distinct("witness").alias("pages")
    counts = cut_lineage(leaves.groupBy(*position_keys, "text").agg(page_count))
    totals = cut_lineage(
        counts.groupBy(*position_keys).agg(
            F.count("*").alias("variants"), F.sum("pages").alias("total")
        )
    )

    variants = F.col("variants")
    total = F.col("total")
    frequency = F.greatest("pages", total / variants)
    is_frequent = (frequency >= _PAGES_PER_CONSTANT) & (
        frequency * _PAGES_PER_CONSTANT >= variants
    )
    constants = lookup_join(counts, totals, position_keys, spread=["text"]).filter(
        ((variants == 1) & (total > 1)) | is_frequent
    )

    block_counts = (
        leaves.withColumn("block", F.explode("blocks"))
        .groupBy(*position_keys, "block")
        .agg(page_count)
    )
    candidates = cut_lineage(
        block_counts.filter(F.col("pages") >= _MIN_PAGES_FOR_FREQUENT_TEXT)
    )
    frequent_blocks = lookup_join(
        candidates, totals, position_keys, spread=["block"]
    ).filter(F.col("pages") / total >= _FREQUENT_TEXT_RATIO)

    agg_exprs = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("text", "block")
    )
    by_position = (
        constants.unionByName(frequent_blocks, allowMissingColumns=True)
        .groupBy(*position_keys)
        .agg(*agg_exprs)
    )
    return by_position.groupBy("host").agg(
        F.collect_list(F.struct("place", "texts", "blocks")).alias("texts")
    )


def _parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_outline_rows() -> Iterator[dict]:
        for row in _iter_rows(batches, "html"):
            page = parse_outline(row["html"].decode(errors="replace"))
            if leaves := [node for node in page.walk() if node.blocks]:
                shape, wrapper = build_page_wrapper(page)
                yield {
                    "host": row["host"],
                    "witness": page_fingerprint(page),
                    "shape": shape,
                    "wrapper": wrapper.to_json(),
                    "paths": sorted(set(wrapper.paths())),
                    "texts": [leaf.value() for leaf in leaves],
                    "blocks": [leaf.block_values() for leaf in leaves],
                }

    return _to_record_batches(iter_outline_rows())


def _combine_wrappers_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["wrapper"], _COMBINE_BATCH_BYTES):
            wrappers_by_key: dict[tuple, Wrapper] = {}
            for row in batch[row_slice].to_pylist():
                wrapper = Wrapper.from_json(row["wrapper"])
                if row["unshared"]:
                    wrapper.drop(set(row["unshared"]))
                combined = wrappers_by_key.setdefault(
                    (row["host"], row["part"], row["shape"]), wrapper
                )
                if combined is not wrapper:
                    combined.add_alike(wrapper)
            yield from _to_record_batches(
                _make_partial_row(*key, wrapper)
                for key, wrapper in wrappers_by_key.items()
            )


def _merge_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def combine(rows: Iterator[dict]) -> Wrapper:
        wrapper = Wrapper.from_json(next(rows)["wrapper"])
        for row in rows:
            wrapper.add_alike(Wrapper.from_json(row["wrapper"]))
        return wrapper

    return _to_record_batches(
        _make_partial_row(
            host,
            part,
            0,
            _merged(combine(group) for _, group in groupby(rows, itemgetter("shape"))),
        )
        for (host, part), rows in groupby(
            _iter_rows(batches), itemgetter("host", "part")
        )
    )


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        {
            "host": host,
            "wrapper": _merged(
                Wrapper.from_json(row["wrapper"]) for row in rows
            ).to_json(),
        }
        for host, rows in groupby(_iter_rows(batches), itemgetter("host"))
    )


def _build_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_template(row: dict) -> Template:
        texts_by_position = {
            entry["place"]: (entry["texts"], entry["blocks"])
            for entry in row["texts"] or ()
        }
        return Wrapper.from_json(row["wrapper"]).template(texts_by_position)

    return _to_record_batches(
        {"host": row["host"], "template": to_template(row).to_json()}
        for row in _iter_rows(batches)
    )


def _merged(wrappers: Iterator[Wrapper]) -> Wrapper:
    merged = Wrapper("body", pages=0)
    for wrapper in wrappers:
        merged.merge(wrapper)
    return merged


def _make_partial_row(host: str, part: int, shape: int, wrapper: Wrapper) -> dict:
    return {"host": host, "part": part, "shape": shape, "wrapper": wrapper.to_json()}


def _iter_rows(
    batches: Iterator[pa.RecordBatch], text_col: str = "wrapper"
) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for rows in iter_text_slices(batch[text_col])
        for row in batch[rows].to_pylist()
    )


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


_load_template = lru_cache(maxsize=256)(Template.from_json)
_load_host_wrapper = lru_cache(maxsize=256)(Wrapper.from_json)


def _find_leaf_positions(pages: list[bytes], wrappers: pa.Array) -> pa.Array:
    positions = (
        _load_host_wrapper(wrapper.as_py()).leaf_places(
            Wrapper.from_json(page.decode())
        )
        for page, wrapper in zip(pages, wrappers)
    )
    return pa.array(positions, pa.list_(pa.int64()))


def _extract_articles(pages: list[bytes], templates: pa.Array) -> pa.Array:
    texts = (
        extract_article_text(
            parse_outline(html.decode(errors="replace")),
            template and _load_template(template),
        )
        for html, template in zip(pages, templates.to_pylist())
    )
    return pa.array(texts, pa.string())
