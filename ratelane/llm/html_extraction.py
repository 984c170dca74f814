"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio and menus a low one. Per-line ratios are Gaussian-smoothed, which raises the
score of a short line among long ones and lowers that of a long line among links, and then thresholded into two
clusters. The regions that contain most of the high-density cluster are content and are kept in full, including short
headings and paragraphs. Link text and boilerplate (see ``html_furniture``) do not count towards the ratios.
"""

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from ratelane.llm.batches import map_rows
from ratelane.llm.expressions import utf8
from ratelane.llm.html_furniture import find_boilerplate
from ratelane.llm.html_lines import CONTAINERS, HEADINGS, Element, Line, read_lines

SMOOTHING_DEVIATION, SMOOTHING_RADIUS = 1.0, 3
# A region needs at least this fraction of the best region's dense text to count as content.
MIN_REGION_SHARE = 0.5
# The content root indicated by the markup is trusted if it has at least this fraction of the best region's dense text.
MIN_CONTENT_ROOT_SHARE = 0.3
# Maximum number of lines between a headline and the content it belongs to.
BYLINES = 2
# Separator between the headline and the site name in a page title.
TITLE_SEPARATOR = re.compile(r" [-–—|·:»]+ ")


def with_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's main text: one block per line in document order, with whitespace collapsed to single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments are removed, and
    character references are decoded. A null or empty page, or one without content, yields an empty string. Long pages
    are not truncated, malformed markup is tolerated, and invalid UTF-8 is read as U+FFFD. All rows and columns are
    preserved, except that an existing ``text_col`` column is replaced. Empty input gives empty output.
    """
    text = map_rows(
        lambda data: extract_main_text(data.decode(errors="replace")),
        "string",
        utf8(html_col),
    )
    return pages.withColumn(text_col, text)


def extract_main_text(html: str) -> str:
    """Extract the main text of a single page."""
    title, lines, elements = read_lines(html)
    boilerplate = find_boilerplate(elements, lines)
    region_of = _assign_regions(elements)
    eligible = [
        line.block not in boilerplate and not _is_navigation(line) for line in lines
    ]
    if not any(eligible):
        return ""
    non_link_chars = (
        np.array([max(1, len(line.text) - line.link_chars) for line in lines])
        * eligible
    )
    ratios = gaussian_smooth(non_link_chars / [max(1, line.n_tags) for line in lines])
    # Ratios span orders of magnitude; on a linear scale, one very long paragraph would form its own cluster.
    log_ratios = np.log1p(ratios) * eligible

    dense_chars = Counter()
    for i in np.flatnonzero(log_ratios >= cluster_threshold(log_ratios)):
        dense_chars[region_of[lines[i].block]] += non_link_chars[i]
    headline_idx = _find_headline(title, lines, eligible)
    regions = {i: region_of[line.block] for i, line in enumerate(lines) if eligible[i]}
    # Down-weight text in link-heavy regions such as sidebars and footers.
    line_counts = Counter(
        region_of[line.block] for line in lines if line.block not in boilerplate
    )
    for region, n_eligible in Counter(regions.values()).items():
        if region in dense_chars:
            dense_chars[region] *= n_eligible / line_counts[region]
    title_region = (
        None if headline_idx is None else region_of[lines[headline_idx].block]
    )
    content = _select_content_regions(
        dense_chars,
        elements,
        title_region if title_region in regions.values() else None,
    )
    content_idx = [i for i, region in regions.items() if region in content]
    if (
        headline_idx is not None
        and content_idx[0] - BYLINES <= headline_idx + 1 <= content_idx[0]
    ):
        content_idx.insert(0, headline_idx)
    return "\n".join(lines[i].text for i in content_idx)


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the values."""
    kernel = np.exp(
        -0.5
        * (np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1) / SMOOTHING_DEVIATION)
        ** 2
    )
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[SMOOTHING_RADIUS:-SMOOTHING_RADIUS]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-cluster k-means boundary. The lower centroid is fixed at 0, so a page may be all content."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _is_navigation(line: Line) -> bool:
    is_prose = line.block.tag == "p" or line.block.tag in HEADINGS
    return not is_prose and line.is_mostly_links


def _assign_regions(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its enclosing article, falling back to the nearest multi-line container."""
    root, *descendants = elements
    region_of = {root: root}
    for element in descendants:
        parent_region = region_of[element.parent]
        is_region = element.tag == "article" or (
            element.tag in CONTAINERS and element.n_lines > 1
        )
        region_of[element] = (
            element if is_region and parent_region.tag != "article" else parent_region
        )
    return region_of


def _find_headline(title: str, lines: list[Line], eligible: list[bool]) -> int | None:
    """Return the headline index: the first heading matching most of the title, else an h1, else a title prefix."""
    headings = [(i, line) for i, line in enumerate(lines) if line.block.tag in HEADINGS]
    matches = [
        i
        for i, line in headings
        if 2 * len(line.text) > len(title) and line.text in title
    ]
    h1_lines = [i for i, line in headings if line.block.tag == "h1"]
    title_prefixes = title, TITLE_SEPARATOR.split(title)[0]
    prefix_matches = [i for i, line in enumerate(lines) if line.text in title_prefixes]
    return next(
        (i for i in matches + h1_lines + prefix_matches if eligible[i]),
        matches[0] if matches else None,
    )


def _select_content_regions(
    dense_chars: Counter, elements: list[Element], title_region: Element | None
) -> set[Element]:
    """Select the regions with the most dense text, plus sibling sections with the same tag and classes.

    Only regions under the content root are considered.
    """
    totals = Counter(dense_chars)
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    root = _find_content_root(totals, max(dense_chars.values()), elements, title_region)
    subtree = {root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)

    candidates = [region for region in dense_chars if region in subtree]
    min_chars = MIN_REGION_SHARE * max(
        (dense_chars[region] for region in candidates), default=0
    )
    selected = {region for region in candidates if dense_chars[region] >= min_chars}
    # Generic containers without a class count as sections only if the content root is not the whole page.
    sections = [
        region
        for region in selected - {root}
        if root.parent or region.classes or region.tag == "section"
    ]
    sibling_keys = {(region.parent, region.tag, region.classes) for region in sections}
    siblings = {
        element
        for element in elements
        if (element.parent, element.tag, element.classes) in sibling_keys
    }
    return selected | siblings | ({root} if root.parent else set())


def _find_content_root(
    totals: Counter, best: int, elements: list[Element], title_region: Element | None
) -> Element:
    """Return the headline's region, else the declared content with the most dense text, else <main>, else the page."""
    declared = [node for node in elements if node.declared_content]
    declared.sort(
        key=lambda node: (node.tag == "main", node.tag != "article", -totals[node])
    )
    for node in (
        [title_region, *declared] if title_region and title_region.parent else declared
    ):
        is_trusted = totals[node] >= MIN_CONTENT_ROOT_SHARE * best or (
            node is title_region and node.declared_content
        )
        if is_trusted and not (node.holds_headline and node.n_lines == 1):
            return node
    return elements[0]
