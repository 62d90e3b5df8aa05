"""Main content extraction from web pages, using wrappers (page templates) inferred per host."""

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from weirgate.llm.article import extract_article_text, load_page_wrapper
from weirgate.llm.corpus import pack_columns, unpack_columns, text_or_empty
from weirgate.llm.html_tokens import tokenize
from weirgate.llm.wrappers import Term, absorb, reset_page_state, build_page_wrapper
from weirgate.plans.joins import lookup_join_stored
from weirgate.plans.workspace import materialize

MAX_TERMS = 1000
"""Number of terms a wrapper may grow by before the task flushes it, untruncated, and starts a new one."""

_SCHEMA = "host string, wrapper string"
_MAX_TERMS_IN_MEMORY = 200_000
_WRAPPER_CACHE_SIZE = 16
_NUM_SALTS = 256


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host, or null if it has none."""
    host = regexp_extract(
        url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def _rows(batches: Iterable[Iterable[pa.Array]]) -> Iterator[tuple]:
    for columns in batches:
        yield from (tuple(value.as_py() for value in row) for row in zip(*columns))


def _to_record_batches(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    serialized = (
        (host, json.dumps(wrapper.dump(), separators=(",", ":")))
        for host, wrapper in wrappers
    )
    for rows in batched(serialized, 256):
        yield pa.record_batch(list(map(list, zip(*rows))), ["host", "wrapper"])


def _align_pages(
    pages: Iterable[tuple[str, str]], max_terms: int
) -> Iterator[tuple[str, Term]]:
    """Yield one wrapper per host in a partition, or several if a growth or memory limit forces an early flush."""
    wrappers, sizes, limits, n_terms = {}, {}, {}, 0
    for host, html in pages:
        page_wrapper = build_page_wrapper(tokenize(html))
        wrappers[host] = (
            absorb(wrappers[host], page_wrapper) if host in wrappers else page_wrapper
        )
        n_terms -= sizes.pop(host, 0)
        size = reset_page_state(wrappers[host])
        if size > limits.setdefault(host, size + max_terms):
            del limits[host]
            yield host, wrappers.pop(host)
        else:
            sizes[host] = size
            n_terms += size
        if n_terms > _MAX_TERMS_IN_MEMORY:
            yield from wrappers.items()
            wrappers, sizes, limits, n_terms = {}, {}, {}, 0
    yield from wrappers.items()


def _merge_host_wrappers(
    sorted_wrappers: Iterable[tuple[str, str]],
) -> Iterator[tuple[str, Term]]:
    """Tree-reduce each host's partial wrappers, to avoid traversing a large wrapper again for every merge."""
    for host, rows in groupby(sorted_wrappers, itemgetter(0)):
        stack = []
        for count, (_, wrapper_json) in enumerate(rows, 1):
            wrapper = Term.load(json.loads(wrapper_json))
            while count % 2 == 0:
                wrapper = absorb(stack.pop(), wrapper)
                count = count // 2
            stack.append(wrapper)
        yield host, reduce(absorb, stack)


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return a materialized table of each ``host`` and the ``wrapper`` for all its pages, as :meth:`Term.dump` JSON.

    Pages are aligned map-side and only wrappers are shuffled, first by salted host and then by host,
    so each task processes only a small fraction of the largest host's pages. ``max_terms`` only
    controls how many partial wrappers are shuffled. The merged wrapper retains all their terms.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _align_pages(_rows(batch.columns for batch in batches), max_terms)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _merge_host_wrappers(_rows(batch.columns for batch in batches))
        )

    host_pages = pages.select(
        extract_host(col("url")).alias("host"), make_valid_utf8("html").alias("html")
    )
    wrappers = host_pages.filter("host IS NOT NULL AND html != ''").mapInArrow(
        align_partition, _SCHEMA
    )
    for keys in (["host", pmod(F.hash("wrapper"), _NUM_SALTS)], ["host"]):
        wrappers = (
            wrappers.repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(merge_partition, _SCHEMA)
        )
    return materialize(wrappers)


def _extract_article_texts(pages: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    parse_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(json.loads)
    for html, wrapper_json in pages:
        tokens = tokenize(html)
        yield extract_article_text(
            tokens,
            wrapper_json and load_page_wrapper(tokens, parse_wrapper(wrapper_json)),
        )


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article from ``html``, stripped of menus, ads, notices, comments and markup.

    Blocks appear in document order, separated by a blank line, with whitespace collapsed to single
    spaces. ``wrappers`` can be reused from an earlier crawl. For a null ``url`` or an unknown host,
    extraction falls back to the page's own structure. Null or empty HTML, or a page with no article,
    yields an empty string. Malformed markup is repaired, and duplicate rows are preserved.
    """

    @arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts in batched(_extract_article_texts(_rows(batches)), 256):
            yield pa.array(texts, pa.string())

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    rows = pack_columns(
        pages, host=extract_host(col("url")), page=xxhash64("url", "html")
    )
    rows = lookup_join_stored(rows, wrappers, ["host"], spread_by=["page"])
    return unpack_columns(
        rows, text=extract_text(make_valid_utf8(text_or_empty("row.html")), "wrapper")
    )
