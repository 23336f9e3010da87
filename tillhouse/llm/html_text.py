"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

Parser events are grouped into lines, one per text block. Each line's text-to-tag ratio is weighted by the
tags, classes and ids of its ancestors, then smoothed over neighbouring lines. Clustering finds the threshold
above which a line counts as content. The article is the region with the title, or else with the most content,
plus any adjacent content that continues it. Short lines in the article are kept unless they are mostly markup.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillhouse.llm.texts import apply_block_udf, sanitize_text, with_struct_fields

SMOOTHING_SIGMA = 1.0
# Cap on characters per tag. Lines above it are clearly text, and higher ratios would only inflate the threshold.
FULL_RATIO = 60
# Ratio multipliers for lines inside definite and suspected boilerplate.
_CERTAIN, _SUSPECT = 0.0, 0.05

# HTML tags grouped by their role in text extraction.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption hgroup".split()
)
_FURNITURE = frozenset("nav menu aside footer dialog".split())
_LAYOUT = frozenset(
    "html body main article section div header form fieldset address details summary center".split()
)
_PAGE = ("", "html", "body")
_BLOCKS = _PROSE | _FURNITURE | _LAYOUT | {"hr"}
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNSEEN = frozenset(
    "title script style noscript template svg iframe object canvas select textarea button".split()
)
# Maps a start tag to the open elements it implicitly closes, provided no other block lies in between.
_ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_ENDED_BY["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that indicate boilerplate.
_FURNITURE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search alert dialog alertdialog".split()
)
_FURNITURE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer copyright
    sidebar aside widget related recommended share sharing social notice cookie cookies consent gdpr popup modal
    banner ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup login
    comment comments reply replies respond disqus""".split()
)
# Words ignored in a class or id, and modifiers that cancel a keyword match, as in "has-comments".
_NEUTRAL_WORDS = frozenset(
    "top bottom left right side site page area section box bar list wrapper container posts articles stories".split()
)
_MODIFIERS = frozenset("has with without no is show tag category topic".split())
_COMMENTS_HEADING = re.compile(
    r"(\d+ |no |one |reader |user )?(comments|replies)( ?\(\d+\))?|(\d+|one) (comment|reply|responses?)\b.*"
    r"|(leave|add|post) a (comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element and the range of lines it spans.

    ``block`` and ``box`` are the nearest block element and layout container, and ``article`` is the outermost
    enclosing article. Each may be the element itself.
    """

    tag: str
    style: str = ""
    parent: _Element | None = None
    block: _Element | None = None
    box: _Element | None = None
    article: _Element | None = None
    unseen: bool = False
    first_line: int = 0
    end_line: int = 0
    weight: float = 1.0
    holds_main: bool = False
    holds_title: bool = False
    in_main: bool = False
    in_link: bool = False
    sequel_of: _Element | None = None


@dataclass(slots=True)
class _Line:
    text: str
    unlinked_chars: int
    tags: int
    inline_tags: int
    block: _Element


def _boilerplate_weight(tag: str, names: list[str]) -> float:
    """Return an element's weight based on its class and id names.

    A name made up entirely of boilerplate keywords is definite boilerplate. A partial match is only suspected,
    since the name may describe the content.
    """
    weight = 1.0
    for name in names:
        words = (
            {word.lower().rstrip(string.digits) for word in _NAME_WORD.findall(name)}
            - _NEUTRAL_WORDS
            - {""}
        )
        if words and words <= _FURNITURE_WORDS:
            return _CERTAIN
        if (
            tag not in ("article", "section")
            and words & _FURNITURE_WORDS
            and not words & _MODIFIERS
        ):
            weight = _SUSPECT
    return weight


class _LineParser(HTMLParser):
    """Parse HTML into lines, tolerating unclosed tags and duplicate end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.weighted: list[_Element] = []
        self.articles: list[_Element] = []
        self._current = _Element("")
        self._current.block = self._current.box = self._current
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._unlinked_chars = self._tags = self._inline_tags = 0
        self._after_break = False

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            unlinked_chars = min(self._unlinked_chars, len(text))
            self.lines.append(
                _Line(
                    text,
                    unlinked_chars,
                    self._tags,
                    self._inline_tags,
                    self._current.block,
                )
            )
            self._tags = 0
        self._parts, self._unlinked_chars, self._inline_tags = [], 0, 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while (element := self._current).parent:
            if element.block is element:
                self._end_line()
            element.end_line, self._current = len(self.lines), element.parent
            self._current.holds_main |= element.holds_main
            self._current.holds_title |= element.holds_title
            self._open[element.tag] -= 1
            if element.tag == tag:
                break

    def _classify(self, element: _Element, attributes: dict[str, str]) -> None:
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        if (
            element.tag in ("html", "body", "main")
            or element.tag in _HEADINGS
            and not is_hidden
        ):
            return
        names = f"{element.style} {attributes.get('id', '')}"
        weight = _boilerplate_weight(element.tag, names.split())
        is_page_level = not (self._open["article"] or self._open["main"])
        is_boilerplate = (
            element.tag in _FURNITURE or is_page_level and element.tag == "header"
        )
        if is_boilerplate or attributes.get("role") in _FURNITURE_ROLES:
            weight = _CERTAIN
        elif element.tag == "form" or is_page_level and "header" in names.lower():
            weight = min(weight, _SUSPECT)
        if is_hidden or element.tag in _UNSEEN:
            element.unseen = True
        elif element.block is not element:
            element.unseen |= weight == _CERTAIN and not (
                element.tag == "a" or self._open["pre"] or self._open["code"]
            )
        elif weight < 1:
            element.weight = weight
            self.weighted.append(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS and not self._current.unseen or tag == "p":
            if self._current.block.tag == "p":
                self._close("p")
            self._end_line()
        while self._current.block.tag in _ENDED_BY.get(tag, ()):
            self._close(self._current.block.tag)
        self._tags += 1
        self._inline_tags += tag not in _BLOCKS and tag != "br"
        if tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID:
            return
        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(
            tag,
            attributes.get("class", ""),
            parent,
            unseen=parent.unseen,
            first_line=len(self.lines),
        )
        element.block = (
            element if tag in _BLOCKS and not parent.unseen else parent.block
        )
        # A table cell acts as a layout container for its nested blocks, but not for its own text.
        element.box = (
            element if tag in _LAYOUT else parent if parent.tag == "td" else parent.box
        )
        element.article = parent.article or (element if tag == "article" else None)
        element.holds_main, element.holds_title = tag == "main", tag == "h1"
        # Anchors are often left unclosed, so don't propagate link state into <main> or <article>.
        element.in_link = (
            "href" in attributes
            if tag == "a"
            else parent.in_link and tag not in ("main", "article")
        )
        if element.article is element:
            self.articles.append(element)
        element.in_main = parent.in_main or tag == "main"
        self._classify(element, attributes)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            if not data.isspace():
                self._after_break = False
                self._unlinked_chars += 0 if self._current.in_link else len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._close("")
        self._end_line()
        self._current.end_line = len(self.lines)


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values in the upper 2-means cluster, with the lower centroid fixed at zero."""
    sorted_desc = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(sorted_desc) ** 2 / np.arange(1, len(values) + 1)
    return values >= sorted_desc[np.argmax(explained_sum_squares)]


def _weights(page: _LineParser) -> np.ndarray:
    """Compute the boilerplate weight of each line.

    Ancestors of ``<main>`` are not penalised, and neither is suspected boilerplate that contains the title.
    """
    weights = np.ones(len(page.lines))
    for element in page.weighted:
        if not (
            element.holds_main or element.holds_title and element.weight == _SUSPECT
        ):
            weights[element.first_line : element.end_line] *= element.weight
    for idx, line in enumerate(page.lines):
        if (
            line.block.tag in _HEADINGS
            and line.block.tag != "h1"
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            weights[idx : line.block.box.end_line] = _CERTAIN
    return weights


def classify_content_lines(ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a mask of the content lines.

    Weights are reapplied after smoothing, which would otherwise boost ads embedded in the text.
    """
    scores = (ratios > 0) * weights * smoothed(weights * np.minimum(ratios, FULL_RATIO))
    return upper_cluster(np.sqrt(scores)) & (scores > 0)


def _mark_article_continuations(page: _LineParser) -> None:
    """Mark each ``<article>`` that continues the previous one.

    A continuation has the same parent and class, no title, and no link-heavy line that would suggest a teaser.
    """
    for previous, article in pairwise(page.articles):
        is_candidate = (article.parent, article.style) == (
            previous.parent,
            previous.style,
        ) and not article.holds_title
        if is_candidate and not any(
            map(_is_mostly_links, page.lines[article.first_line : article.end_line])
        ):
            article.sequel_of = previous.sequel_of or previous


def _get_region_key(line: _Line) -> tuple:
    """Return the key that groups a line by article, or else by sibling containers with the same tag and class."""
    block, container = line.block, line.block.box
    if block.article:
        return (block.article.sequel_of or block.article,)
    # Top-level containers without a class are unrelated, so each gets its own region.
    if (
        container.tag in _PAGE
        or container.tag == "td"
        or (container.parent.tag in _PAGE and not container.style)
    ):
        return (container,)
    return container.parent, container.tag, container.style, block is container


def _select_best_region(
    lines: list[_Line], content_indices: np.ndarray, title_indices: list[int]
) -> tuple:
    """Return the region with the most content, or the first on a tie. A titled region takes priority over size.

    A title outside an ``<article>`` applies to the text that follows it, unless that is as short as a tagline.
    """
    prose_indices = [
        idx for idx in content_indices if lines[idx].block.tag not in _HEADINGS
    ]
    sizes = Counter(
        dict.fromkeys((_get_region_key(lines[idx]) for idx in content_indices), 0)
    )
    for idx in prose_indices:
        sizes[_get_region_key(lines[idx])] += lines[idx].unlinked_chars
    titled_regions = {
        _get_region_key(lines[idx]) for idx in title_indices if lines[idx].block.article
    }
    titled_regions |= {
        region
        for idx in title_indices
        if sizes[region := _get_region_key(lines[idx])] > 2 * FULL_RATIO
    }
    next_lines = (
        lines[prose_indices[pos]]
        for pos in np.searchsorted(prose_indices, title_indices)
        if pos < len(prose_indices)
    )
    regions_after_title = {
        _get_region_key(line)
        for line in next_lines
        if line.block.article or sizes[_get_region_key(line)] > 2 * FULL_RATIO
    }
    return max(
        sizes,
        key=lambda region: (
            region in titled_regions,
            region in regions_after_title,
            sizes[region],
        ),
    )


def _parts(
    lines: list[_Line], start: int, stop: int
) -> Iterator[tuple[_Element, range]]:
    """Split the lines from ``start`` to ``stop`` by the outermost elements fully contained in that range."""

    def is_in_range(element: _Element | None) -> bool:
        return (
            element is not None
            and start <= element.first_line
            and element.end_line <= stop
        )

    idx = start
    while idx < stop:
        element = lines[idx].block
        while is_in_range(element.parent):
            element = element.parent
        end = max(idx + 1, element.end_line if is_in_range(element) else 0)
        yield element, range(idx, end)
        idx = end


def _is_mostly_links(line: _Line) -> bool:
    return 2 * line.unlinked_chars < len(line.text)


def _find_adjacent_lines(
    lines: list[_Line],
    segments: Iterable[tuple[_Element, range]],
    eligible: np.ndarray,
    content_indices: set[int],
    in_article: bool,
) -> list[int]:
    """Return the line indices of segments that contain content, and of any short segments leading up to them.

    Unless ``in_article`` is set, the scan stops at a menu or a top-level element without a class.
    """
    selected, pending = [], []
    for element, span in segments:
        indices = [
            idx for idx in span if eligible[idx] and not lines[idx].block.article
        ]
        is_link_heavy = 2 * sum(lines[i].unlinked_chars for i in indices) < sum(
            len(lines[i].text) for i in indices
        )
        is_classless_top_level = (
            not element.style
            and element.tag not in _HEADINGS
            and (element.parent or element).tag in _PAGE
        )
        if (
            indices
            and not in_article
            and (is_classless_top_level or is_link_heavy and len(indices) > 1)
        ):
            break
        if not is_link_heavy:
            pending += [
                i
                for i in indices
                if not _is_mostly_links(lines[i])
                or lines[i].block.tag in ("p", *_HEADINGS)
            ]
            if any(
                i in content_indices and lines[i].block.tag not in _HEADINGS
                for i in indices
            ):
                selected += pending
                pending = []
    return selected


def _find_enclosing_element(
    element: _Element, eligible: np.ndarray, start: int, stop: int
) -> _Element:
    """Return the enclosing ``<main>``, or else the nearest element that covers the range plus other eligible lines."""
    prefix_sums = np.concatenate([[0], np.cumsum(eligible)])
    while element.parent and element.tag != "main":
        has_extra_lines = (
            prefix_sums[element.end_line] - prefix_sums[element.first_line]
            > prefix_sums[stop] - prefix_sums[start]
        )
        if (
            has_extra_lines
            and element.first_line <= start
            and stop <= element.end_line
            and not element.in_main
        ):
            break
        element = element.parent
    return element


def _select_article_lines(
    lines: list[_Line], weights: np.ndarray, is_content: np.ndarray, ratios: np.ndarray
) -> list[_Line]:
    """Return the best region's content lines, plus the lines between them, its other prose, title and continuations."""
    title_indices = [
        idx for idx in np.flatnonzero(weights) if lines[idx].block.tag == "h1"
    ]
    content_indices = np.union1d(
        np.flatnonzero(is_content), [i for i in title_indices if lines[i].block.article]
    ).astype(int)
    best_region = _select_best_region(lines, content_indices, title_indices)
    core_indices = [
        idx for idx in content_indices if _get_region_key(lines[idx]) == best_region
    ]
    eligible = weights >= weights[core_indices].max()
    containers = {
        lines[idx].block.article or lines[idx].block.box for idx in core_indices
    }
    if len(containers) > 1 and best_region[-1] is True:
        # These containers act as paragraphs, so use their shared parent instead.
        containers = {best_region[0]}
    is_whole_page = any(container.tag in _PAGE for container in containers)

    def is_article_line(idx: int) -> bool:
        line = lines[idx]
        within_core = core_indices[0] <= idx <= core_indices[-1]
        if is_whole_page and not within_core:
            return (
                idx in between_menus
                and line.block.tag in _PROSE
                and line.block.tag != "td"
            )
        if line.block.tag == "p" or line.block.tag in _HEADINGS:
            return True
        if _is_mostly_links(line):
            # Treat trailing links as references if they are inside an <article> or follow a trailing heading.
            is_reference = idx > core_indices[0] and (
                line.block.article or idx > trailing_heading
            )
            return line.block.tag in _PROSE and bool(within_core or is_reference)
        return line.block.tag in _PROSE or is_content[idx] or not line.inline_tags

    first = min(container.first_line for container in containers)
    end = max(container.end_line for container in containers)
    last_prose = max(
        (idx for idx in core_indices if lines[idx].block.tag not in _HEADINGS),
        default=core_indices[-1],
    )
    trailing_heading = next(
        (i for i in range(last_prose, end) if lines[i].block.tag in _HEADINGS), end
    )
    menu_indices = [
        i
        for i in range(first, end)
        if _is_mostly_links(lines[i]) and lines[i].block.tag not in ("p", *_HEADINGS)
    ]
    after_menu = max(
        (idx + 1 for idx in menu_indices if idx < core_indices[0]), default=0
    )
    between_menus = range(
        after_menu, next((idx for idx in menu_indices if idx > core_indices[-1]), end)
    )
    selected = [
        idx for idx in range(first, end) if eligible[idx] and is_article_line(idx)
    ]
    has_title = not set(title_indices).isdisjoint(selected)
    preceding_title = (
        [] if has_title else [idx for idx in title_indices if idx < first][-1:]
    )
    if not is_whole_page and not lines[core_indices[0]].block.article:
        first_container = min(containers, key=lambda container: container.first_line)
        parent = _find_enclosing_element(
            first_container, eligible, min([*preceding_title, first]), end
        )
        # Smoothing boosts short lines next to the article, so also check raw ratios where it may have ended.
        raw_ratios = weights * np.minimum(ratios, FULL_RATIO)
        dense_indices = np.intersect1d(
            content_indices, np.flatnonzero(upper_cluster(np.sqrt(raw_ratios)))
        )
        start = (
            first
            if has_title
            else max([parent.first_line, *(idx + 1 for idx in preceding_title)])
        )
        segments_before = reversed(list(_parts(lines, start, first)))
        segments_after = _parts(lines, end, parent.end_line)
        for segments, in_article in (
            (segments_before, parent.in_main or bool(preceding_title)),
            (segments_after, parent.in_main),
        ):
            selected += _find_adjacent_lines(
                lines,
                segments,
                eligible,
                set(content_indices if in_article else dense_indices),
                in_article,
            )
    return [lines[idx] for idx in sorted(preceding_title + selected)]


def extract_main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, separated by blank lines."""
    page = _LineParser()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    _mark_article_continuations(page)
    ratios = np.array([line.unlinked_chars / max(line.tags, 1) for line in page.lines])
    weights = _weights(page)
    if not (is_content := classify_content_lines(ratios, weights)).any():
        return ""
    return "\n\n".join(
        line.text
        for line in _select_article_lines(page.lines, weights, is_content, ratios)
    )


def _extract_batch(pages: pa.Array) -> dict:
    return {
        "text": pa.array(
            [extract_main_text(html) for html in pages.to_pylist()], pa.string()
        )
    }


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text extracted from each page's full ``html``, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space. Null or empty
    HTML, or a page without an article, yields an empty string. Malformed markup is parsed on a best-effort basis.
    Ties between article candidates go to the first. Existing columns with the same names are overwritten.
    Rows are processed independently and are not deduplicated. Empty input returns an empty DataFrame.
    """
    extracted_df = with_struct_fields(
        pages, apply_block_udf(_extract_batch, "text string", sanitize_text("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
