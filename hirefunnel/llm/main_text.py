"""Main-text extraction using the line-block distribution.

After stripping markup, text density is computed as the sum of text lengths over a sliding window of lines. The
density rises sharply where an article begins and drops to zero where it ends. The text in between is extracted.

Source line breaks are meaningless in minified pages, so lines are derived from block elements. Blank lines are
inserted wherever the page area changes, mimicking the gaps that markup leaves in a hand-formatted page.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hirefunnel.llm.batches import as_list, replace_column
from hirefunnel.llm.page_lines import Line, extract_page_lines

# Weight multipliers for a region that contains a headline and for one that directly follows a headline.
_WITH_HEADLINE, _AFTER_HEADLINE = 8, 3


@dataclass(frozen=True)
class _TextRegion:
    """A run of lines with nonzero text density, and its maximum window sum."""

    lines: list[Line]
    peak: int

    @property
    def area(self) -> int:
        return self.lines[0].area

    @property
    def article(self) -> int:
        return self.lines[0].article

    @property
    def has_headline(self) -> bool:
        return any(line.is_headline for line in self.lines)

    @property
    def is_titled(self) -> bool:
        """Whether the region has both a headline and a body."""
        return self.has_headline and len(self.lines) > 1


def extract_main_text(
    pages: DataFrame, window_size: int = 3, min_density: int = 80
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``; see :func:`main_text`.

    Pages are never truncated. Null, empty and boilerplate-only pages produce an empty string. Rows are processed
    independently without a shuffle, so nulls and duplicate rows pass through. Other columns are ignored.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [
                main_text(html, window_size, min_density)
                for html in as_list(html_batch)
            ]
        }

    html = coalesce(col("html").cast("string"), lit("")).alias("html")
    return replace_column(
        pages.select("page_id", "url", html), "html", extract_batch, "text string"
    )


def main_text(html: str, window_size: int = 3, min_density: int = 80) -> str:
    """Return the article's blocks in page order, joined by spaces, with entities decoded and whitespace collapsed.

    A region is dense if ``window_size`` of its lines reach ``min_density`` characters, or if it is the densest on
    the page. The article is the dense region with the highest weight, boosted for a headline; ties go to the first.
    Text without a headline that follows a declared article is treated as comments, regardless of length. Other
    regions in the same area (e.g. after an ad or a link list) are included, as are dense regions between them.
    """
    regions = list(_find_text_regions(extract_page_lines(html), window_size))
    if not regions:
        return ""
    threshold = min(min_density, max(region.peak for region in regions))
    area = _select_article_region(regions, threshold).area
    indices = [index for index, region in enumerate(regions) if region.area == area]
    selected = [
        region
        for region in regions[indices[0] : indices[-1] + 1]
        if region.area == area or region.peak >= threshold
    ]
    lines = [line for region in selected for line in region.lines]
    if indices[0] and not any(region.has_headline for region in selected):
        lines[:0] = [line for line in regions[indices[0] - 1].lines if line.is_headline]
    return " ".join(line.text for line in lines)


def _find_text_regions(lines: list[Line], window_size: int) -> Iterator[_TextRegion]:
    padding = [Line("", 0, -1)] * window_size
    padded_lines = [
        line
        for _, area_lines in groupby(lines, lambda line: line.area)
        for line in (*area_lines, *padding)
    ]
    prefix_sums = [0, *accumulate(line.weight for line in padded_lines)]
    window_sums = [
        right - left for left, right in zip(prefix_sums, prefix_sums[window_size:])
    ]
    start = None
    for index, window_sum in enumerate(window_sums):
        if start is None and padded_lines[index].weight:
            start = index
        elif start is not None and not window_sum:
            yield _TextRegion(padded_lines[start:index], max(window_sums[start:index]))
            start = None


def _select_article_region(regions: list[_TextRegion], threshold: int) -> _TextRegion:
    article_index = _find_declared_article_index(regions, threshold)

    def score_region(index: int) -> tuple[bool, bool, int]:
        region = regions[index]
        follows_headline = index > 0 and regions[index - 1].lines[-1].is_headline
        boost = (
            _WITH_HEADLINE
            if region.is_titled
            else _AFTER_HEADLINE if follows_headline else 1
        )
        is_trailing = index > article_index and boost == 1 and not region.article
        weight = sum(line.weight for line in region.lines)
        return (
            not is_trailing,
            region.peak >= threshold or region.is_titled,
            boost * weight,
        )

    return regions[max(range(len(regions)), key=score_region)]


def _find_declared_article_index(regions: list[_TextRegion], threshold: int) -> int:
    """Find the first ``article`` region that is titled, or dense in the only article; ``len(regions)`` if none."""
    has_single_article = (
        len({region.article for region in regions if region.article}) == 1
    )
    for index, region in enumerate(regions):
        if region.article and (
            region.is_titled or (has_single_article and region.peak >= threshold)
        ):
            return index
    return len(regions)
