"""Extract the main text of web pages by diffing each against the pages with the closest URLs.

Pages with similar paths share a template, so a page's lines are aligned with its neighbours' by longest
common subsequence and the shared lines are removed. The more a line looks like prose, the more neighbours
must share it, so a sentence quoted by two articles is kept. Markup alone is only used to remove what
differencing can't detect: adverts and comments that differ on every page and are marked as such.

Pages are range-partitioned by host and path into equal-sized partitions, so even a host with a third of all
pages causes no skew. Pages near a boundary are replicated to the adjacent partition as overlap rows. Each page
is thus parsed once and shuffled once, and the result doesn't depend on the partition boundaries.
"""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from reqsieve.functions.text import null_to_empty
from reqsieve.llm.frames import sanitize_text
from reqsieve.llm.html_lines import (
    CHROME,
    HEADLINE,
    PROSE,
    UNMARKED,
    extract_page_lines,
)
from reqsieve.llm.urls import extract_host, extract_path
from reqsieve.operators.batches import slice_batches
from reqsieve.operators.frames import get_shuffle_partitions

PARSED_SCHEMA = pa.schema(
    {
        "run": pa.int32(),
        "is_guest": pa.bool_(),
        "address": pa.string(),
        "host": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.list_(pa.string()),
        "marks": pa.binary(),
    }
)
EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "nearest_page_id": pa.int64(),
        "n_shared_lines": pa.int64(),
        "n_marked_lines": pa.int64(),
    }
)


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    lengths = np.zeros(len(b) + 1, np.int32)
    for symbol in a:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == symbol)), out=lengths[1:]
        )
    return lengths


def _lcs_indices(a: np.ndarray, b: np.ndarray, offset: int = 0) -> Iterable[int]:
    """Return the indices in ``a`` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    if np.array_equal(a, b):
        return range(offset, offset + len(a))
    if len(a) <= 1 or len(b) == 0:
        return [offset] if len(a) == 1 and a[0] in b else []
    mid = len(a) // 2
    split = np.argmax(
        _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
    )
    return [
        *_lcs_indices(a[:mid], b[:split], offset),
        *_lcs_indices(a[mid:], b[split:], offset + mid),
    ]


def align_lines(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices of the ``lines`` in a longest common subsequence with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    line_numbers = [line_no for line_no, line in enumerate(lines) if line in codes]
    a, b = (
        np.array([codes[line] for line in side if line in codes])
        for side in (lines, other_lines)
    )
    return {line_numbers[index] for index in _lcs_indices(a, b)}


def _select_independent_alignments(
    page: dict, alignments: list[set[int]]
) -> list[set[int]]:
    """Return the alignments with the neighbours least likely to be versions of the same article.

    A shared headline and a shared longest line each count as one signal. A neighbour that has both signals,
    or contains all of the page's content, is always treated as a version of the same article.
    """
    content = [line_no for line_no, mark in enumerate(page["marks"]) if mark != CHROME]
    longest = max(
        content, key=lambda line_no: len(page["lines"][line_no]), default=None
    )
    headline = {
        line_no for line_no in content if page["marks"][line_no] == HEADLINE
    } or {None}
    signal_counts = [
        2 if shared.issuperset(content) else (headline <= shared) + (longest in shared)
        for shared in alignments
    ]
    return [
        shared
        for shared, n_signals in zip(alignments, signal_counts)
        if n_signals == min(1, *signal_counts)
    ]


@dataclass(frozen=True)
class DifferencingSettings:
    """Settings for diffing a page against same-host neighbours up to ``reach`` rows away in ``address`` order.

    A line is removed if the nearest ``witnesses`` neighbours share it (or all, if there are fewer). A line marked as
    boilerplate needs only one neighbour. A line marked as prose needs all of them, and at least ``prose_witnesses``.
    """

    reach: int = 6
    witnesses: int = 2
    prose_witnesses: int = 3

    def template_lines(self, page: dict, neighbours: list[dict]) -> set[int]:
        """Return the indices of the page's template lines, given its neighbours ordered nearest first."""
        alignments = [
            align_lines(page["lines"], other["lines"])
            for other in neighbours
            if other["lines"]
        ]
        independent = _select_independent_alignments(page, alignments)
        shared_by_nearest = (
            set.intersection(*independent[: self.witnesses]) if independent else set()
        )
        shared_by_all = (
            shared_by_nearest.intersection(*independent)
            if len(independent) >= self.prose_witnesses
            else set()
        )
        shared = {
            CHROME: set().union(*alignments),
            UNMARKED: shared_by_nearest,
            PROSE: shared_by_all,
            HEADLINE: shared_by_all,
        }
        return {
            line_no
            for line_no, mark in enumerate(page["marks"])
            if line_no in shared[mark]
        }

    def extract(self, window: Sequence[dict | None]) -> dict:
        """Return the extraction result for the middle page of a window sorted by ``address``."""
        page = window[self.reach]
        nearby_pages = (
            window[self.reach + direction * distance]
            for distance in range(1, self.reach + 1)
            for direction in (-1, 1)
        )
        neighbours = [
            other
            for other in nearby_pages
            if other and page["host"] and other["host"] == page["host"]
        ]
        neighbours.sort(
            key=lambda other: -len(commonprefix([page["address"], other["address"]]))
        )
        shared = self.template_lines(page, neighbours)
        content_lines = [
            line
            for i, line in enumerate(page["lines"])
            if i not in shared and page["marks"][i] != CHROME
        ]
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": "\n".join(content_lines),
            "nearest_page_id": neighbours[0]["page_id"] if neighbours else None,
            "n_shared_lines": len(shared),
            "n_marked_lines": len(page["lines"]) - len(shared) - len(content_lines),
        }

    def extract_run(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the extraction results for a sorted partition, skipping overlap rows (``is_guest``)."""
        window = deque([None] * (2 * self.reach + 1), 2 * self.reach + 1)
        for pages in chain(
            (batch.to_pylist() for batch in slice_batches(batches)),
            [[None] * self.reach],
        ):
            extracted = []
            for page in pages:
                window.append(page)
                if window[self.reach] and not window[self.reach]["is_guest"]:
                    extracted.append(self.extract(window))
            yield pa.RecordBatch.from_pylist(extracted, EXTRACTED_SCHEMA)


def _collect_partition_boundaries(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    head, tail = [], []
    for batch in batches:
        head = (head + batch["address"][:overlap].to_pylist())[:overlap]
        tail = (tail + batch["address"][-overlap:].to_pylist())[-overlap:]
    if head:
        yield pa.record_batch({"head": [head], "tail": [tail]})


@dataclass(frozen=True)
class _Cuts:
    """Partition boundaries: the first address after each boundary, and the address range of its overlap rows."""

    addresses: list[str]
    guests_from: list[str]
    guests_to: list[str]

    @classmethod
    def of(cls, pages: DataFrame, overlap: int) -> "_Cuts":
        """Compute boundaries by sorting only the addresses; the driver collects just the ends of each partition."""
        partitioned = pages.select("address").repartitionByRange(
            get_shuffle_partitions(pages.sparkSession), "address"
        )
        sorted_addresses = partitioned.sortWithinPartitions("address")
        schema = "head array<string>, tail array<string>"
        ends = sorted(
            sorted_addresses.mapInArrow(
                lambda batches: _collect_partition_boundaries(batches, overlap), schema
            ).collect()
        )
        boundary_indices = range(1, len(ends))
        before = [
            [
                address
                for partition in ends[max(i - overlap, 0) : i]
                for address in partition.tail
            ]
            for i in boundary_indices
        ]
        after = [
            [
                address
                for partition in ends[i : i + overlap]
                for address in partition.head
            ]
            for i in boundary_indices
        ]
        return cls(
            [a[0] for a in after],
            [b[-overlap:][0] for b in before],
            [a[:overlap][-1] for a in after],
        )

    def parse_and_route(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Parse each page and emit it for its own partition and for each partition that needs it as an overlap row."""
        for batch in slice_batches(batches):
            routed = []
            for page in batch.to_pylist():
                lines, address = extract_page_lines(page.pop("html")), page["address"]
                page |= {
                    "lines": [line.text for line in lines],
                    "marks": bytes(line.mark for line in lines),
                }
                partitions = range(
                    bisect_left(self.guests_to, address),
                    bisect_right(self.guests_from, address) + 1,
                )
                primary_partition = bisect_right(self.addresses, address)
                routed += [
                    page
                    | {"run": partition, "is_guest": partition != primary_partition}
                    for partition in partitions
                ]
            yield pa.RecordBatch.from_pylist(routed, PARSED_SCHEMA)


def extract_main_text(
    pages: DataFrame, settings: DifferencingSettings = DifferencingSettings()
) -> DataFrame:
    """Extract the main ``text`` from each row of ``page_id``, ``url`` and ``html``, one block per line.

    Also returns ``nearest_page_id`` and the number of lines removed by differencing and then by markup.
    Other columns are neither read nor returned. Null html gives an empty text. A page with no host, no
    neighbours, or only duplicates of itself as neighbours is filtered by markup alone, so duplicate rows
    keep their text. Ties between equally near neighbours go to the one closer in ``address`` order, and
    then to the earlier one. Pages are aligned without truncation, which takes linear time unless two pages
    have their shared lines in different orders; then it is quadratic in the number of those lines.
    """
    host = extract_host(sanitize_text("url"))
    path = extract_path(sanitize_text("url"))
    page_id = col("page_id").cast("long").alias("page_id")
    address = concat_ws(
        " ", null_to_empty(host), null_to_empty(path), col("page_id").cast("string")
    ).alias("address")
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    keyed_pages = pages.select(
        address, host.alias("host"), page_id, url, sanitize_text("html").alias("html")
    )
    boundaries = _Cuts.of(keyed_pages, settings.reach)
    return (
        keyed_pages.mapInArrow(
            boundaries.parse_and_route, from_arrow_schema(PARSED_SCHEMA)
        )
        .repartitionById(len(boundaries.addresses) + 1, "run")
        .sortWithinPartitions("address", "url", "lines", "marks")
        .mapInArrow(settings.extract_run, from_arrow_schema(EXTRACTED_SCHEMA))
    )
