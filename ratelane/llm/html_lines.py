"""Event-based HTML parser that splits a page into lines, one per text block, with markup statistics for each."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Containers group other blocks; text blocks hold or lay out text. Both mark line boundaries.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
BLOCKS = CONTAINERS | TEXT_BLOCKS
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
CLOSED_BY = {
    "p": BLOCKS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate markers: tag names, ARIA roles, and keywords in the class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar trending widget".split()
)
# Main content markers: tag names, or a full class name or id such as "post" or "entry-content".
CONTENT_TAGS = ("article", "main")
CONTENT_NAME = re.compile(
    r"(?<!\S)(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?(?!\S)",
    re.IGNORECASE,
)
CONTROLS = frozenset("button input select textarea".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the content, not the element's role.
MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|with|without|no|tag|category)[-_]\S*"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A matching heading marks the rest of its container as user comments. "Replies" and "Responses" require a count,
# since they can also be ordinary section headings.
COMMENTS_HEADING = re.compile(
    r"[\d\W]*(?:reader'?s?'? |user )?comments?[\d\W]*|(?=.*\d)[\d\W]*(?:replies|responses)[\d\W]*",
    re.IGNORECASE,
)
# A line is treated as a link if its fraction of link characters exceeds this threshold.
MAX_LINK_DENSITY = 0.6
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with statistics aggregated over its subtree."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    declared_furniture: bool = False
    declared_content: bool = False
    in_content: bool = False
    unseen: bool = False
    in_link: bool = False
    block: "Element | None" = None
    first_line: int = 0
    n_lines: int = 0
    n_chars: int = 0
    holds_main: bool = False
    holds_headline: bool = False
    holds_control: bool = False
    comments_began: bool = False

    @property
    def line_numbers(self) -> range:
        """Indices of the lines in this block."""
        return range(self.first_line, self.first_line + self.n_lines)


@dataclass(frozen=True, slots=True)
class Line:
    """The text of a block, with its link character count and tag count."""

    text: str
    link_chars: int
    n_tags: int
    block: Element
    opens_with_link: bool

    @property
    def is_mostly_links(self) -> bool:
        """Whether the line's link density exceeds ``MAX_LINK_DENSITY``."""
        return self.link_chars > MAX_LINK_DENSITY * len(self.text)

    @property
    def is_running_text(self) -> bool:
        """Whether the line is body text: neither a heading nor mostly links."""
        return self.block.tag not in HEADINGS and not self.is_mostly_links


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = self.root = Element("body", None)
        self.root.block = self.root
        self.elements = [self.root]
        self.lines = []
        self.title = ""
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._n_tags = 0
        self._opens_with_link = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            while (
                tag in CLOSED_BY.get(self.current.block.tag, ())
                and self.current.unseen == self.current.block.unseen
            ):
                self.handle_endtag(self.current.block.tag)
            self._end_line()
        self._n_tags += 1
        self.current.holds_control |= tag in CONTROLS
        if tag in VOID or tag in ("html", "head", "body"):
            return
        parent = self.current
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag, parent, attributes.get("class", ""), first_line=len(self.lines)
        )
        element.declared_furniture = parent.comments_began or _declares_boilerplate(
            tag, attributes
        )
        element.declared_content = _declares_content(tag, attributes)
        element.in_content = parent.in_content or (
            parent.declared_content and parent.tag != "main"
        )
        element.unseen = (
            parent.unseen or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.block = element if tag in BLOCKS else parent.block
        element.holds_main, element.holds_headline = (
            "main" in (tag, attributes.get("role")),
            tag == "h1",
        )
        self.elements.append(element)
        self._open[tag] += 1
        self.current = element

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in BLOCKS:
            self._end_line()
        while self._open[tag] and self._close_current() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self.current
        if element.tag == "title" and not element.parent.unseen:
            self.title += data
        elif not element.unseen and not (
            element.declared_furniture and element is not element.block
        ):
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0
            if self._opens_with_link is None and data.strip():
                self._opens_with_link = element.in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard library parser fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment so it is not emitted as text."""
        if re.match(r"<[a-zA-Z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self.current is not self.root:
            self._close_current()
        self._end_line()

    def _close_current(self) -> str:
        element = self.current
        parent = self.current.parent
        if element is element.block:
            self._end_line()
        parent.n_lines += element.n_lines
        parent.n_chars += element.n_chars
        parent.holds_main |= element.holds_main
        parent.holds_headline |= element.holds_headline
        parent.holds_control |= element.holds_control
        self._open[element.tag] -= 1
        self.current = parent
        return element.tag

    def _end_line(self) -> None:
        if self.current.unseen or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self.current.block
            if block.tag in HEADINGS - {"h1"} and COMMENTS_HEADING.fullmatch(text):
                block.declared_furniture = block.parent.comments_began = True
                block.parent.declared_furniture |= not block.parent.n_lines
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._n_tags,
                    block,
                    self._opens_with_link,
                )
            )
            block.n_lines += 1
            block.n_chars += len(text)
            self._n_tags = 0
        self._parts, self._link_chars, self._opens_with_link = [], 0, None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(HIDDEN_STYLE.search(attributes["style"]))
    )


def _declares_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or not attributes:
        return tag in BOILERPLATE_TAGS
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}"
    name_tokens = map(str.lower, NAME_WORD.findall(MODIFIER_CLASS.sub("", names)))
    return attributes.get(
        "role"
    ) in BOILERPLATE_ROLES or not BOILERPLATE_WORDS.isdisjoint(name_tokens)


def _declares_content(tag: str, attributes: dict[str, str]) -> bool:
    names = (attributes.get(name, "") for name in ("class", "id", "itemprop"))
    return tag in CONTENT_TAGS or (
        tag in CONTAINERS and any(map(CONTENT_NAME.search, names))
    )


def read_lines(html: str) -> tuple[str, list[Line], list[Element]]:
    """Parse a page and return its title, visible lines and elements (parents before children)."""
    reader = _LineReader()
    reader.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    reader.close()
    return " ".join(reader.title.split()), reader.lines, reader.elements
