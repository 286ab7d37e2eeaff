"""Extract the main text of web pages by comparing each with its neighbours on the same site.

Pages with similar URLs usually share a template. Each host's pages are sorted by path, each page's
lines are aligned with its neighbours' by longest common subsequence, and the shared lines are
removed. This detects templates that cannot be identified from markup alone. Menus and ads that
vary between pages are handled by ``page_layout``.
"""

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, regexp_extract, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.llm.alignment import longest_common_subsequence
from buyerlens.llm.batches import (
    bounded_slices,
    byte_view,
    limit_arrow_batches,
    text_or_empty,
)
from buyerlens.llm.page_layout import Page
from buyerlens.llm.ranges import KeyRanges, sample_for_range_bounds

# Captures the host (group 1) and the path and query (group 2). Skips scheme, user, "www." and port.
_URL_PATTERN = r"(?i)^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)[^/?#]*+([^#]*)"

# Minimum fraction of a page's neighbours that must contain a line for it to count as template.
_MAJORITY_THRESHOLD = 0.75

_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_PAGES_PER_BATCH = 256


class _PageRecord(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    own: bool
    page: Page


def extract_main_text(pages: DataFrame, window_radius: int = 3) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    The text has one line per block, with whitespace collapsed and character references decoded.
    Each page is compared with up to ``window_radius`` same-host pages on either side, and a large
    host is spread across many tasks. Pages with no URL or neighbours use markup heuristics only.
    Null or empty HTML gives empty text, and long HTML is not truncated. Identical URLs are ordered
    by ID. Duplicate rows are preserved and do not mark each other's content as template. Other
    columns are ignored. Empty input gives empty output.
    """
    limit_arrow_batches(pages.sparkSession)
    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    # Range bounds use the full key, so paths with a long common prefix still span many tasks.
    sort_key = struct(
        lower(host).alias("host"),
        path.alias("path"),
        zeroifnull("page_id").alias("id"),
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        sort_key.alias("key"),
        text_or_empty("html").alias("html"),
    )
    return (
        KeyRanges(sample_for_range_bounds(keyed_pages))
        .partition_with_overlap(keyed_pages, window_radius)
        .sortWithinPartitions("key", "html")
        .select("page_id", "url", "key.host", "key.path", "own", "html")
        .mapInArrow(
            lambda batches: _extract_batches(batches, window_radius),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )


def find_template_lines(page: Page, neighbours: Iterable[Page]) -> set[int]:
    """Return the indices of the page's template lines, found by comparing it with its neighbours.

    Articles can quote each other, so a line must appear in most neighbours. Lines inside article
    markup must also appear in at least two, and plain prose there is always kept. Other versions
    of the same page are excluded from the vote.
    """
    other_pages = [other for other in neighbours if not _is_same_article(page, other)]
    votes = Counter(
        idx for other in other_pages for idx in _find_shared_lines(page, other)
    )
    return {
        idx
        for idx, count in votes.items()
        if count >= _MAJORITY_THRESHOLD * len(other_pages)
        and (not page.in_article(idx) or (count > 1 and not page.is_plain_prose(idx)))
    }


def _find_shared_lines(page: Page, other: Page) -> list[int]:
    """Return the indices of the page's lines in its longest common subsequence with ``other``.

    Lines unique to one page cannot be in a common subsequence, so they are filtered out first.
    """
    common_texts = set(page.texts).intersection(other.texts) - {""}
    if not common_texts:
        return []
    codes = {text: code for code, text in enumerate(common_texts)}
    line_indices = [idx for idx, text in enumerate(page.texts) if text in codes]
    other_codes = [codes[text] for text in other.texts if text in codes]
    lcs_positions = longest_common_subsequence(
        [codes[page.texts[idx]] for idx in line_indices], other_codes
    )
    return [line_indices[position] for position in lcs_positions]


def _is_same_article(page: Page, other: Page) -> bool:
    """Return whether ``other`` has all the page's lines, or its title, headlines and longest line."""
    if max(page.texts, key=len, default="") not in other.texts:
        return False
    titles = page.title, page.headlines()
    titles_match = any(titles) and titles == (other.title, other.headlines())
    return titles_match or set(page.texts) <= {"", *other.texts}


def _extract_batches(
    batches: Iterable[pa.RecordBatch], window_radius: int
) -> Iterator[pa.RecordBatch]:
    for rows in batched(
        _iter_main_texts(_parse_pages(batches), window_radius), _PAGES_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*rows)), schema=_RESULT_SCHEMA)


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[_PageRecord]:
    for batch in batches:
        for chunk in bounded_slices(byte_view(batch["html"])[1]):
            for *fields, markup in zip(
                *(column.to_pylist() for column in batch[chunk].columns)
            ):
                yield _PageRecord(*fields, Page(markup))


def _iter_main_texts(
    records: Iterable[_PageRecord], window_radius: int
) -> Iterator[tuple]:
    """Yield (page_id, url, text) for sorted pages, keeping only a sliding window in memory."""
    window = deque([None] * (2 * window_radius), maxlen=2 * window_radius + 1)
    for next_record in chain(records, [None] * window_radius):
        window.append(next_record)
        record = window[window_radius]
        if record and record.own:
            candidates = [other for other in window if other and other is not record]
            template_lines = find_template_lines(
                record.page, _select_neighbour_pages(record, candidates)
            )
            yield record.page_id, record.url, record.page.main_text(template_lines)


def _select_neighbour_pages(
    record: _PageRecord, candidates: list[_PageRecord]
) -> list[Page]:
    """Return the same-host pages in the deepest shared directory that has at least two of them.

    Falls back to all same-host candidates if there is no such directory.
    """
    same_host = [
        other for other in candidates if other.host and other.host == record.host
    ]
    depths = [commonprefix([record.path, other.path]).count("/") for other in same_host]
    min_depth = min(sorted(depths)[-2:], default=0)
    return [other.page for other, depth in zip(same_host, depths) if depth >= min_depth]
