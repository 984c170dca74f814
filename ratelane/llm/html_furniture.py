"""Detect page boilerplate from explicit markup and structural heuristics."""

import re
from collections import defaultdict
from collections.abc import Iterator

from ratelane.llm.html_lines import HEADINGS, Element, Line

# A page-level wrapper may be named after the boilerplate it lays out, as in "layout sidebar-left".
LAYOUT_CLASS = re.compile("side|rail|nav|menu|header|footer", re.IGNORECASE)
# Maximum lines in a user comment, lines in a notice alongside its button, and characters in a byline.
POST_LINES = 6
NOTICE_LINES = 2
SIGNATURE_CHARS = 80
SENTENCE_ENDS = tuple(".!?…。")
BOX_TAGS = ("article", "div", "section")


def find_boilerplate(elements: list[Element], lines: list[Line]) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    If that would remove all declared content, the layout wrappers around the largest content element are kept.
    Comment threads and notices detected only by their structure are removed only if some running text remains.
    """
    declared = {
        element
        for element in elements
        if _is_declared_boilerplate(element, elements[0].n_chars)
    }
    excluded = _expand_to_descendants(declared, elements)
    content = [node for node in elements if node.declared_content]
    if content and excluded.issuperset(content):
        ancestors = _ancestors(max(content, key=lambda element: element.n_chars))
        declared -= {
            node
            for node in ancestors
            if node.tag == "div" and LAYOUT_CLASS.search(node.classes)
        }
        excluded = _expand_to_descendants(declared, elements)

    inferred = {
        *_find_comments_and_teasers(elements, lines, excluded),
        *filter(_is_notice, elements),
    }
    combined = (
        _expand_to_descendants(declared | inferred, elements) if inferred else excluded
    )
    has_remaining_text = any(
        line.block not in combined and line.is_running_text for line in lines
    )
    return combined if has_remaining_text else excluded


def _is_declared_boilerplate(element: Element, page_chars: int) -> bool:
    wraps_content = element.holds_main or (
        element.holds_headline and 2 * element.n_chars > page_chars
    )
    return element.declared_furniture and not (
        wraps_content and element.tag != "header"
    )


def _expand_to_descendants(
    roots: set[Element], elements: list[Element]
) -> set[Element]:
    """Return ``roots`` and their descendants, except for the headings in an article's own header."""
    expanded, header_elements = set(), set()
    for element in elements[1:]:
        parent = element.parent
        if parent in header_elements:
            header_elements.add(element)
            if element.block.tag not in HEADINGS:
                expanded.add(element)
        elif parent in expanded:
            expanded.add(element)
        elif element in roots:
            expanded.add(element)
            if parent.tag in ("article", "main") and (
                element.tag == "header" or element.holds_headline
            ):
                header_elements.add(element)
    return expanded


def _ancestors(element: Element) -> Iterator[Element]:
    while element := element.parent:
        yield element


def _is_notice(element: Element) -> bool:
    is_content = (
        element.holds_headline or element.declared_content or element.in_content
    )
    return (
        element.tag in BOX_TAGS
        and element.holds_control
        and element.n_lines <= NOTICE_LINES
        and not is_content
    )


def _find_comments_and_teasers(
    elements: list[Element], lines: list[Line], declared: set[Element]
) -> Iterator[Element]:
    """Find groups of two or more siblings with the same tag and classes, a byline each, and no running text after."""
    sibling_groups = defaultdict(list)
    for element in elements:
        if (
            element.n_lines
            and element.tag in (*BOX_TAGS, "li")
            and element not in declared
        ):
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    for (parent, _, _), siblings in sibling_groups.items():
        if len(siblings) > 1 and all(
            _has_byline(sibling, lines) for sibling in siblings
        ):
            following = map(
                lines.__getitem__,
                range(siblings[-1].line_numbers.stop, parent.block.line_numbers.stop),
            )
            if not any(
                line.is_running_text and parent in (line.block, line.block.parent)
                for line in following
            ):
                yield from (
                    [parent]
                    if _adds_only_subheading(parent, siblings, lines)
                    else siblings
                )


def _adds_only_subheading(
    parent: Element, children: list[Element], lines: list[Line]
) -> bool:
    """Return whether ``parent`` contains only the given children and a subheading."""
    adds_one_line = parent is parent.block and parent.n_lines == 1 + sum(
        child.n_lines for child in children
    )
    return (
        adds_one_line
        and parent.tag in BOX_TAGS
        and lines[parent.first_line].block.tag in HEADINGS - {"h1"}
    )


def _has_byline(element: Element, lines: list[Line]) -> bool:
    """Return whether a small container starts or ends with a link, or with a short label outside any paragraph."""

    def is_byline(line: Line) -> bool:
        is_label = len(line.text) <= SIGNATURE_CHARS and not line.text.endswith(
            SENTENCE_ENDS
        )
        return line.is_mostly_links or (is_label and line.block.tag in BOX_TAGS)

    first = lines[element.line_numbers[0]]
    last = lines[element.line_numbers[-1]]
    if element.n_lines == 1:
        return element.tag in BOX_TAGS and first.opens_with_link
    return (
        element.n_lines <= POST_LINES
        and not element.holds_headline
        and (is_byline(first) or is_byline(last))
    )
