"""Extract the main text of web pages using line-block text density.

Once the markup is stripped, an article is a run of long lines, while the rest of the page consists
of short or empty ones. Line lengths are summed over a sliding window. A text region is a run of
lines where that sum is non-zero, and regions whose peak reaches a threshold are preferred. The
highest-scoring region is kept, along with any that the markup identifies as part of the same article.
A form or a boilerplate-like name only lowers a region's score, so that region can still be selected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import limit_arrow_batch_size
from skyledger.llm.documents import text_or_empty
from skyledger.llm.html_lines import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    Element,
    Line,
    extract_lines,
)

# A non-paragraph line with a lower ratio of non-link text than this is treated as a menu entry.
_MIN_NON_LINK_RATIO = 0.25

# Score multiplier for each hint that applies: starting at the headline, or being inside an article.
_HINT_WEIGHT = 4

_ROOT_TAGS = ("html", "body")


class _TextRegion(NamedTuple):
    """A run of ``lines`` with a non-zero sliding-window sum, and the ``peak`` value of that sum."""

    peak: int
    lines: list[Line]

    @property
    def opening(self) -> Element:
        return self.lines[0].element

    @property
    def headline(self) -> int | None:
        tags = [line.element.block.tag for line in self.lines]
        return tags.index("h1") if "h1" in tags else None

    @property
    def is_title(self) -> bool:
        """Whether one of the last two lines is a headline, making this the next region's title."""
        return any(line.element.block.tag == "h1" for line in self.lines[-2:])


def _is_content_line(line: Line) -> bool:
    return line.chars >= (
        1 if line.element.block.tag == "p" else _MIN_NON_LINK_RATIO * len(line.text)
    )


def _build_layout_rows(
    lines: list[Line], boxes: set[Element | None], window: int
) -> list[Line | None]:
    """Mask link lines and lines outside ``boxes``, and separate containers by ``window`` empty rows."""
    rows, container = [], None
    for line in lines:
        if line.element.layout is not container:
            rows += [None] * window
            container = line.element.layout
        rows.append(
            line if line.element.box in boxes and _is_content_line(line) else None
        )
    return rows


def _find_text_regions(rows: list[Line | None], window: int) -> Iterator[_TextRegion]:
    lengths = [row.chars if row else 0 for row in rows]
    window_sums = [sum(lengths[start : start + window]) for start in range(len(rows))]
    for has_text, run in groupby(
        zip(window_sums, rows, strict=True), lambda pair: pair[0] > 0
    ):
        if has_text:
            run_sums, lines = zip(*run, strict=True)
            yield _TextRegion(max(run_sums), [line for line in lines if line])


def _find_boxed_regions(
    lines: list[Line], window: int, min_peak_chars: int
) -> Iterator[_TextRegion]:
    """Yield article candidates inside boilerplate boxes: multi-line regions that reach the threshold."""
    for box, run in groupby(lines, lambda line: line.element.box):
        if box and box.weight:
            regions = _find_text_regions(
                _build_layout_rows(list(run), {box}, window), window
            )
            yield from (
                region
                for region in regions
                if region.peak >= min_peak_chars and len(region.lines) > 1
            )


def _select_main_region(regions: list[_TextRegion], min_peak_chars: int) -> _TextRegion:
    """Return the region with the most weighted text, preferring those that reach the threshold."""

    def score(index: int) -> tuple[bool, int]:
        region = regions[index]
        follows_title = (
            index > 0 and regions[index - 1].is_title and not region.opening.box
        )
        num_hints = (region.headline is not None or follows_title) + (
            region.opening.article is not None
        )
        weight = region.opening.weight * _HINT_WEIGHT**num_hints
        chars = sum(line.chars for line in region.lines)
        return weight * region.peak >= min_peak_chars, weight * chars

    return regions[max(range(len(regions)), key=score)]


def _find_article_container(
    regions: list[_TextRegion], main_element: Element
) -> Element:
    """Return the main element's container, or the enclosing container if that holds the headline."""
    outer = (main_element.layout.parent or main_element).layout
    has_headline = any(
        region.opening.layout is outer and region.headline is not None
        for region in regions
    )
    return (
        outer if has_headline and outer.tag not in _ROOT_TAGS else main_element.layout
    )


def _is_article_continuation(
    main_element: Element, container: Element, region: _TextRegion, surges: bool
) -> bool:
    """Return whether a region is part of the same article, e.g. after an image or in a later section."""
    element = region.opening
    if main_element.article or element.article:
        return main_element.article is element.article
    main, other = main_element.layout, element.layout
    if other is main or other is container:
        return True
    is_similar_sibling = (main.parent, main.tag, main.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )
    is_inside = (
        container.tag not in _ROOT_TAGS
        and other.parent is not None
        and other.parent.layout is container
    )
    is_section = is_inside and element.block.tag in ("h2", "h3")
    return (is_section and surges) or (
        is_similar_sibling and (main.tag == "section" or main.classes != "")
    )


def _trim_outlier_boxes(lines: list[Line]) -> list[Line]:
    """Trim leading and trailing one-line boxes, such as notices, styled differently from the body."""
    styles = [(line.element.block.tag, line.element.block.classes) for line in lines]
    chars_by_style = Counter()
    for style, line in zip(styles, lines, strict=True):
        chars_by_style[style] += line.chars
    main_style = max(chars_by_style, key=chars_by_style.get)
    body_indices = [
        i
        for i, style in enumerate(styles)
        if style == main_style or style[0] not in LAYOUT_TAGS
    ]
    return lines[body_indices[0] : body_indices[-1] + 1]


def _restore_article_links(selected: list[Line], page_lines: list[Line]) -> list[Line]:
    """Add back the link-heavy ``page_lines`` that belong to the article."""
    numbers = {line.number for line in selected}
    containers = {line.element.layout for line in selected}
    first = selected[0].number
    last = selected[-1].number
    article = selected[-1].element.article

    def is_in_article(line: Line) -> bool:
        tag = line.element.block.tag
        shares_container = line.element.layout in containers
        is_prose = tag in HEADING_TAGS or tag == "p"
        is_in_range = first < line.number < last
        if is_prose and (is_in_range or (article and line.element.article is article)):
            return True
        return shares_container and (
            is_in_range or (tag in HEADING_TAGS and line.number == first - 1)
        )

    return [
        line
        for line in page_lines
        if line.number in numbers
        or (not _is_content_line(line) and is_in_article(line))
    ]


def extract_main_text(source: str, window: int = 3, min_peak_chars: int = 60) -> str:
    """Return the main text of one page, with blocks separated by blank lines."""
    page_lines, boxes = extract_lines(source), {None}
    regions = list(
        _find_text_regions(_build_layout_rows(page_lines, boxes, window), window)
    )
    candidates = [*regions, *_find_boxed_regions(page_lines, window, min_peak_chars)]
    if not candidates:
        return ""
    candidates.sort(key=lambda region: region.lines[0].number)
    if box := _select_main_region(candidates, min_peak_chars).opening.box:
        while box:
            boxes.add(box)
            box = box.parent.box
        regions = list(
            _find_text_regions(_build_layout_rows(page_lines, boxes, window), window)
        )
    main_region = _select_main_region(regions, min_peak_chars)
    main_element = main_region.opening
    threshold = min(min_peak_chars, main_region.peak)
    container = _find_article_container(regions, main_element)
    article_indices = [
        index
        for index, region in enumerate(regions)
        if _is_article_continuation(
            main_element, container, region, surges=region.peak >= threshold
        )
    ]
    first, last = article_indices[0], article_indices[-1]
    if first and regions[first].headline is None and regions[first - 1].is_title:
        first -= 1
    lines = [line for region in regions[first : last + 1] for line in region.lines]
    if not regions[first].opening.article:
        # Treat lines above the headline as boilerplate, unless they make up at least half the text.
        preamble = lines[: regions[first].headline or 0]
        drop_preamble = 2 * sum(line.chars for line in preamble) < sum(
            line.chars for line in lines
        )
        lines = _trim_outlier_boxes(lines[len(preamble) * drop_preamble :])
    lines = _restore_article_links(
        lines, [line for line in page_lines if line.element.box in boxes]
    )
    return "\n\n".join(line.text for line in lines)


def extract_text(
    pages: DataFrame, window: int = 3, min_peak_chars: int = 60
) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length in code points as ``n_chars``.

    Null or empty HTML, and pages with only menus and one-line boxes, produce an empty text. Pages
    are parsed in full, regardless of length or malformed markup. If regions tie on score, the first
    is selected. Rows are processed independently, so duplicate rows, null ids and empty tables pass
    through. Other columns are preserved, but existing ``text`` and ``n_chars`` columns are
    overwritten. No shuffle is required.
    """
    limit_arrow_batch_size(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(source, window, min_peak_chars)
            for source in sources.to_pylist()
        ]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn("text", extract(text_or_empty("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
