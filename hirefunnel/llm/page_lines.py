"""Parse HTML into plain-text lines, one per text block, regardless of line wrapping in the source."""

from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

from hirefunnel.llm.furniture import (
    is_comments_heading,
    is_boilerplate_heading,
    is_heading_anchor,
    is_furniture,
    is_layout_wrapper,
)
from hirefunnel.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    parse_attributes,
    collapse_space,
    iter_tags,
)

# Container tags divide a page into areas. _IMPLIED_END_TAGS maps a start tag to the open elements it implicitly closes.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_HEADINGS = _SUBHEADINGS | {"h1"}


@dataclass(slots=True)
class Line:
    """A block of text extracted from a page.

    ``weight`` is the text length, or 0 for a link-heavy line. Lines with the same ``area`` are in the same container
    or in equivalent ones. ``article`` identifies the enclosing ``<article>`` element, and is 0 if there is none.
    """

    text: str
    weight: int
    area: int
    block: str = ""
    article: int = 0

    @property
    def is_headline(self) -> bool:
        return self.block == "h1"


@dataclass(slots=True)
class _Element:
    """An open HTML element. ``comments_from`` is the line index of the heading that starts its reader comments."""

    name: str = ""
    given: dict[str, str] = field(default_factory=dict)
    block: str = ""
    area: int = 0
    article: int = 0
    first_line: int = 0
    first_landmark: int = 0
    is_furniture: bool = False
    comments_from: int | None = None


@dataclass(slots=True)
class _BoilerplateRange:
    """A half-open range of boilerplate lines. ``may_wrap`` is set if the range might enclose the article itself."""

    first: int
    end: int
    may_wrap: bool = False


def extract_page_lines(html: str) -> list[Line]:
    """Return the text lines in page order, excluding scripts, styles and elements marked up as boilerplate."""
    parser = _PageLineParser()
    for text, tag, raw_attrs in iter_tags(html):
        if text:
            parser.add_text(text)
        if tag.startswith("/"):
            parser.end(tag[1:])
        elif tag and not tag.startswith("#"):
            parser.start(tag, raw_attrs)
    return parser.finish()


class _PageLineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.stack, self.open = [_Element()], Counter()
        self.pieces: list[str] = []
        self.in_link, self.link_length = False, 0
        self.areas: dict[tuple, int] = {}
        # Index of the first line of each ``main`` or ``article`` element.
        self.landmarks: list[int] = []
        self.last_headline = self.last_prose = self.last_links = self.last_in_main = -1
        self.furniture: list[_BoilerplateRange] = []
        self.lone_lines: list[tuple[Line, int, bool]] = []

    def add_text(self, text: str) -> None:
        self.pieces.append(text)
        if self.in_link:
            self.link_length += len(collapse_space(text))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self.stack[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(self.stack[-1].block)
        if (
            tag in VOID_TAGS
            or raw_attrs == "/"
            or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            return
        parent = self.stack[-1]
        attrs = self._telling_attributes(tag, raw_attrs)
        if tag == "a":
            self.in_link = "href" in attrs
        elif (
            tag in _HEADINGS
            and parent.comments_from is not None
            and tag <= self.lines[parent.comments_from].block
        ):
            self._end_comments(parent)

        is_reply = (
            tag == "article"
            and parent.article > 0
            and self.last_prose >= self.landmarks[parent.article - 1]
        )
        is_boilerplate = is_reply or is_furniture(
            tag, attrs, parent.article > 0 or self.open["main"] > 0
        )
        if is_boilerplate:
            self._end_line()
        block = tag if tag in BLOCK_TAGS else parent.block
        first_line = len(self.lines)
        element = _Element(
            tag,
            attrs,
            block,
            parent.area,
            parent.article,
            first_line,
            len(self.landmarks),
            is_boilerplate,
        )
        if tag in _CONTAINER_TAGS and not parent.article:
            class_key = attrs.get("class") or (
                "" if tag == "section" else len(self.areas)
            )
            element.area = self.areas.setdefault(
                (parent.area, tag, class_key), len(self.areas) + 1
            )
            if tag in ("article", "main"):
                self.landmarks.append(first_line)
                element.article = len(self.landmarks) if tag == "article" else 0
        self.stack.append(element)
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self.open[tag]:
            while self._close_innermost(tag) != tag:
                pass

    def finish(self) -> list[Line]:
        """Return the lines without boilerplate. A possible wrapper is kept if it holds most of the remaining text."""
        self._end_line()
        while len(self.stack) > 1:
            self._close_innermost("")
        self._end_comments(self.stack[0])
        self._adopt_lone_lines()
        content_mask = self._outside(
            [span for span in self.furniture if not span.may_wrap]
        )
        prefix_sums = [
            0,
            *accumulate(
                line.weight * keep for line, keep in zip(self.lines, content_mask)
            ),
        ]
        dropped = [
            span
            for span in self.furniture
            if 2 * (prefix_sums[span.end] - prefix_sums[span.first]) <= prefix_sums[-1]
        ]
        return [line for line, keep in zip(self.lines, self._outside(dropped)) if keep]

    def _outside(self, spans: list[_BoilerplateRange]) -> list[bool]:
        depth_deltas = [0] * (len(self.lines) + 1)
        for span in spans:
            depth_deltas[span.first] += 1
            depth_deltas[span.end] -= 1
        return [not depth for depth in accumulate(depth_deltas)]

    def _telling_attributes(self, tag: str, raw_attrs: str) -> dict[str, str]:
        """Parse attributes, ignoring heading ids (which only repeat the text) and syntax-highlighting classes."""
        if not raw_attrs:
            return {}
        attrs = parse_attributes(raw_attrs)
        if tag in _HEADINGS:
            attrs.pop("id", None)
        elif tag == "span" and (self.open["pre"] or self.open["code"]):
            attrs.pop("class", None)
        return attrs

    def _close_innermost(self, end_tag: str) -> str:
        element, parent = self.stack[-1], self.stack[-2]
        if element.is_furniture:
            self._end_line()
            self.furniture.append(self._as_furniture(element, end_tag))
        self._end_comments(element)
        lines = self.lines[element.first_line : element.first_line + 2]
        if element.name in _SUBHEADINGS and lines:
            self._read_heading(element.first_line, parent)
        elif (
            element.name in ("div", "td")
            and len(lines) == 1
            and parent.name not in ("", "html", "body")
        ):
            self.lone_lines.append(
                (lines[0], parent.area, element.name == "div" and bool(element.given))
            )
        elif element.name == "a":
            self.in_link = False
        self.stack.pop()
        self.open[element.name] -= 1
        return element.name

    def _as_furniture(self, element: _Element, end_tag: str) -> _BoilerplateRange:
        first_line = element.first_line
        has_landmark = len(self.landmarks) > element.first_landmark
        if (
            has_landmark
            and element.name in ("header", "nav")
            and end_tag != element.name
        ):
            # The closing tag is missing, so end the range where the content starts.
            return _BoilerplateRange(first_line, self.landmarks[element.first_landmark])
        contains_main = self.last_in_main >= first_line and not self.open["main"]
        # Some frameworks wrap the whole page, including its menus, in a single form.
        is_page_form = element.name == "form" and (
            has_landmark or (first_line == 0 and self.last_links >= 0)
        )
        has_content = contains_main or self.last_headline >= first_line or is_page_form
        may_wrap = element.name in _CONTAINER_TAGS and (
            has_content or is_layout_wrapper(element.given)
        )
        return _BoilerplateRange(first_line, len(self.lines), may_wrap)

    def _read_heading(self, line_index: int, section: _Element) -> None:
        """Classify a section by its opening heading. Mid-section, only a comments heading affects the lines after it."""
        text = self.lines[line_index].text
        opens_section = (
            section.name in ("div", "section") and section.first_line == line_index
        )
        if not is_boilerplate_heading(text):
            if opens_section and section.name == "section" and section.is_furniture:
                section.is_furniture = not is_heading_anchor(section.given, text)
        elif opens_section:
            section.is_furniture = True
        elif (
            is_comments_heading(text)
            and section.comments_from is None
            and self.last_prose >= section.first_line
        ):
            section.comments_from = line_index
        else:
            self.furniture.append(_BoilerplateRange(line_index, line_index + 1))

    def _end_comments(self, element: _Element) -> None:
        if element.comments_from is not None:
            self.furniture.append(
                _BoilerplateRange(element.comments_from, len(self.lines))
            )
            element.comments_from = None

    def _adopt_lone_lines(self) -> None:
        """Merge single-line containers into the parent area, except divs with attributes alongside real paragraphs."""
        single_line_ids = {id(line) for line, *_ in self.lone_lines}
        paragraph_areas = {
            line.area
            for line in self.lines
            if line.block == "p" and id(line) not in single_line_ids
        }
        for line, parent_area, is_div_with_attrs in self.lone_lines:
            if not is_div_with_attrs or paragraph_areas.isdisjoint(
                (line.area, parent_area)
            ):
                line.area = parent_area

    def _end_line(self) -> None:
        if self.pieces and (text := collapse_space("".join(self.pieces))):
            element = self.stack[-1]
            line_index = len(self.lines)
            is_link_heavy = (
                2 * self.link_length > len(text) and element.block not in _HEADINGS
            )
            weight = (
                0
                if is_link_heavy and not (element.article and element.block == "p")
                else len(text)
            )
            self.lines.append(
                Line(text, weight, element.area, element.block, element.article)
            )
            if element.block == "h1" and not is_boilerplate_heading(text):
                self.last_headline = line_index
            elif weight and element.block not in _HEADINGS:
                self.last_prose = line_index
            elif not weight:
                self.last_links = line_index
            if self.open["main"]:
                self.last_in_main = line_index
        self.pieces, self.link_length = [], 0
