"""Extract the main text of web pages using per-host wrapper induction.

The first pass reduces all pages of a host to one wrapper: within each task, then by tree
aggregation over salted groups, so only wrappers are shuffled and a hot host is spread over many
tasks. The second pass aligns each page with its host's wrapper. The wrapper identifies which slots
hold template boilerplate and which hold the main content, even on a page whose article is short.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.llm import wrappers
from pinproof.llm.articles import extract_article_text
from pinproof.llm.html_tokens import Term, parse, walk
from pinproof.llm.tables import shuffle_partitions
from pinproof.llm.url_filter import url_host
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import store

BROADCAST_BYTES = 32_000_000

_WRAPPER_SCHEMA = "host STRING, shape BIGINT, wrapper STRING"
_CONTENTS_SCHEMA = "pages BIGINT, keys ARRAY<STRING>"
_GROUPS_PER_HOST = (4096, 64, 1)
_ROWS_PER_BATCH = 500
# Larger wrappers are sent once to each task that processes their host, not joined to every page.
_INLINE_BYTES = 64_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from its pages, serialised for ``wrappers.from_json``."""
    merged = infer_partial_wrappers(pages)
    for num_groups in _GROUPS_PER_HOST:
        merged = (
            merged.withColumn("group", F.col("shape") % num_groups)
            .repartition("host", "group")
            .sortWithinPartitions("host", "group", "shape")
            .mapInArrow(
                partial(_merge_wrappers, whole_hosts=num_groups == 1), _WRAPPER_SCHEMA
            )
        )
    return merged.drop("shape")


def infer_partial_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` per ``host`` and ``shape`` in each task, pruning single-page terms.

    Such terms, like headings with unique ids, would accumulate as a host's wrappers are merged.
    """
    host_pages = _with_host(pages).select("host", "html")
    schema = f"{_WRAPPER_SCHEMA}, {_CONTENTS_SCHEMA}"
    row_id = F.monotonically_increasing_id()
    partials = host_pages.mapInArrow(_build_page_wrappers, schema).withColumn(
        "row", row_id
    )
    partials = store(partials).table
    rare_keys = (
        partials.select("host", "row", "pages", F.explode("keys").alias("key"))
        .groupBy("host", "key")
        .agg(F.sum("pages").alias("pages"), F.min("row").alias("row"))
        .filter("pages = 1")
        .groupBy("row")
        .agg(F.collect_list("key").alias("rare"))
    )
    return (
        partials.drop("pages", "keys")
        .join(rare_keys, "row", "left")
        .mapInArrow(_prune_page_specific_terms, _WRAPPER_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each input row.

    Wrappers are inferred from ``pages`` unless ``host_wrappers`` from an earlier crawl is given. A
    page without a host, or a subtree missing from the wrapper, serves as its own wrapper. Null or
    empty HTML yields empty text, and long or malformed HTML is parsed in full. Duplicate rows and
    null ids are preserved, empty input yields no rows, and other input columns are ignored.
    Aligning two irregular block sequences takes time proportional to the product of their lengths.
    """
    wrapper_table = store(
        infer_wrappers(pages) if host_wrappers is None else host_wrappers
    ).table
    wrapper_bytes = F.octet_length("wrapper")
    total_bytes, max_bytes = wrapper_table.agg(
        F.sum(F.octet_length("host") + wrapper_bytes), F.max(wrapper_bytes)
    ).first()
    lookup = wrapper_table.withColumns(
        {
            "wrapper": F.when(wrapper_bytes <= _INLINE_BYTES, F.col("wrapper")),
            "length": wrapper_bytes,
        }
    )
    lookup = F.broadcast(lookup) if (total_bytes or 0) <= BROADCAST_BYTES else lookup

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(maxsize=256)(wrappers.from_json)
        pairs = (
            (page.as_py(), wrapper.as_py())
            for page, wrapper in zip(htmls, wrapper_jsons)
        )
        texts = [
            extract_article_text(page, load_wrapper(wrapper) if wrapper else None)
            for page, wrapper in pairs
        ]
        return pa.array(texts, pa.string())

    joined = join_lookup(_with_host(pages), lookup, ["host"])
    is_large = F.coalesce("length", F.lit(0)) > _INLINE_BYTES
    extracted = joined.filter(~is_large).select(
        "page_id", "url", main_text("html", "wrapper").alias("text")
    )
    if (max_bytes or 0) <= _INLINE_BYTES:
        return extracted
    return extracted.union(
        _extract_by_host(
            joined.filter(is_large), wrapper_table.filter(wrapper_bytes > _INLINE_BYTES)
        )
    )


def _with_host(pages: DataFrame) -> DataFrame:
    html = F.make_valid_utf8(F.coalesce("html", F.lit("")))
    return pages.select(
        "page_id", "url", url_host(F.col("url")).alias("host"), html.alias("html")
    )


def _extract_by_host(host_pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Extract text with each host's pages salted across tasks and its wrapper replicated per salt.

    Within each host and salt, the wrapper row is sorted ahead of the pages that use it.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrapper = None
        for batch in batches:
            texts = []
            for html, wrapper_json in zip(batch["html"], batch["wrapper"]):
                if wrapper_json.is_valid:
                    wrapper = wrappers.from_json(wrapper_json.as_py())
                else:
                    texts.append(extract_article_text(html.as_py(), wrapper))
            pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
            yield pages.append_column("text", pa.array(texts, pa.string()))

    salt = F.pmod(
        F.xxhash64("page_id", "url"), F.lit(shuffle_partitions(host_pages.sparkSession))
    )
    salted_pages = host_pages.select(
        "page_id", "url", "host", "html", salt.alias("share")
    )
    replicated_wrappers = (
        salted_pages.select("host", "share").distinct().join(host_wrappers, "host")
    )
    return (
        salted_pages.unionByName(replicated_wrappers, allowMissingColumns=True)
        .repartition("host", "share")
        .sortWithinPartitions("host", "share", F.isnull("wrapper"))
        .mapInArrow(
            extract_partition,
            f"{salted_pages.select('page_id', 'url').schema.toDDL()}, text STRING",
        )
    )


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one wrapper per host and shape in each batch.

    Pages with the same shape can be merged in any order, so partitioning does not affect the result.
    """
    for batch in batches:
        merged: dict[tuple[str, str], Term] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            if host:
                page_wrapper, _ = wrappers.induce_page_wrapper(parse(html.as_py()))
                key = (host, wrappers.format_wrapper(page_wrapper))
                merged[key] = (
                    wrappers.generalise(merged[key], page_wrapper)
                    if key in merged
                    else page_wrapper
                )
        for chunk in batched(merged.items(), _ROWS_PER_BATCH):
            [output_batch] = _to_record_batches(
                (host, zlib.crc32(shape.encode()), wrapper)
                for (host, shape), wrapper in chunk
            )
            keys = [list({term.key for term in walk(wrapper)}) for _, wrapper in chunk]
            page_counts = [wrapper.pages for _, wrapper in chunk]
            yield output_batch.append_column(
                "pages", pa.array(page_counts)
            ).append_column("keys", pa.array(keys))


def _prune_page_specific_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def prune_row(row: dict) -> tuple[str, int, Term]:
        wrapper = wrappers.without(
            wrappers.from_json(row["wrapper"]), set(row["rare"] or ())
        )
        return row["host"], row["shape"], wrapper

    yield from _to_record_batches(
        prune_row(row) for batch in batches for row in batch.to_pylist()
    )


def _merge_wrappers(
    batches: Iterator[pa.RecordBatch], whole_hosts: bool
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers into one per host and group. Rows must be sorted by host, group and shape."""

    def merge_same_shape(rows: Iterable[dict]) -> Term:
        return reduce(
            wrappers.generalise, (wrappers.from_json(row["wrapper"]) for row in rows)
        )

    def merge_group(rows: Iterable[dict]) -> Term:
        shape_wrappers = (
            merge_same_shape(shape_rows)
            for _, shape_rows in groupby(rows, itemgetter("shape"))
        )
        wrapper = reduce(wrappers.generalise, shape_wrappers)
        return wrappers.pruned(wrapper) if whole_hosts else wrapper

    rows = (row for batch in batches for row in batch.to_pylist())
    yield from _to_record_batches(
        (host, group, merge_group(group_rows))
        for (host, group), group_rows in groupby(rows, itemgetter("host", "group"))
    )


def _to_record_batches(
    rows: Iterable[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        hosts, shapes, terms = zip(*chunk)
        wrapper_jsons = list(map(wrappers.to_json, terms))
        yield pa.record_batch(
            {"host": hosts, "shape": shapes, "wrapper": wrapper_jsons}
        )
