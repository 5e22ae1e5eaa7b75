"""Parse real-world HTML into a tree of the page's visible content.

End tags implied by the HTML standard are inserted, unmatched end tags are ignored, and non-rendered elements are
omitted from the tree. Parsing is linear in the page length, regardless of nesting depth or unclosed tags.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

from closebook.llm.html_style import HIDDEN_STYLE_VALUES, MatchContext, Styles

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video".split()
)
_SCOPE_TAGS = ("button", "caption", "object", "table", "td", "template", "th")

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), (*_SCOPE_TAGS, *LISTS)),
    "dd": (("dd", "dt"), (*_SCOPE_TAGS, "dl")),
    "dt": (("dd", "dt"), (*_SCOPE_TAGS, "dl")),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
}

_MARKUP = re.compile(
    r"""< (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')?+ )*+) >?  # a tag
      | <!-- (?: -?> | .*? (?:--!?>|\Z) )  # a comment
      | <[!?/] [^>]*+ >?  # a declaration, or debris""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Element:
    """An HTML element whose children are elements and strings. Tables also track the depth of their nested tables."""

    __slots__ = (
        "attributes",
        "children",
        "context",
        "is_rendered",
        "is_visible",
        "nested_tables",
        "tag",
    )

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        context: MatchContext = MatchContext(),
    ):
        self.tag = tag
        self.attributes = attributes
        self.context = context
        self.children = []
        self.is_rendered = True
        self.is_visible = True
        self.nested_tables = 0

    def shows(self, child_tag: str | None) -> bool:
        """Return whether a child (None for a text node) is rendered. A closed ``details`` renders only its summary."""
        return self.is_rendered and (
            self.tag != "details" or "open" in self.attributes or child_tag == "summary"
        )


def build_tree(html: str) -> Element:
    """Parse a page and return the root element of its visible content."""
    tokens = list(
        _tokenize(
            html.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
    )
    stylesheets = []
    root_attributes = {"html": {}, "body": {}}
    for (kind, tag, content), (_, _, next_content) in pairwise(tokens):
        if kind == "start" and tag == "style":
            stylesheets.append(
                (_parse_attributes(content).get("media", ""), next_content)
            )
        elif kind == "start" and tag in root_attributes:
            root_attributes[tag].update(
                pair
                for pair in _parse_attributes(content).items()
                if pair[0] not in root_attributes[tag]
            )
    builder = _TreeBuilder(Styles(stylesheets), root_attributes)
    for kind, tag, content in tokens:
        if kind == "text":
            builder.text(content)
        elif kind == "start":
            builder.start(tag, content)
        else:
            builder.end(tag)
    return builder.finish()


def _parse_attributes(text: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(text)
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in reversed(matches)
    }


def _decode_entities(text: str) -> str:
    """Decode character references. Oversized numeric ones are invalid and can exceed Python's integer digit limit."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, tag name, content) for each start tag, end tag and text. A tag's content is its attribute text."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", "", _decode_entities(html[position : match.start()])
        (slash, tag, attributes), position = match.groups(), match.end()
        if tag is None:
            continue
        yield "end" if slash else "start", (tag := tag.lower()), attributes
        if tag in _RAW_TEXT_TAGS and not slash:
            end = _RAW_TEXT_ENDS[tag].search(html, position).start()
            yield "text", "", (
                _decode_entities(html[position:end])
                if tag == "textarea"
                else html[position:end]
            )
            position = end
    yield "text", "", _decode_entities(html[position:])


class _TreeBuilder:
    def __init__(self, styles: Styles, root_attributes: dict[str, dict[str, str]]):
        self._styles = styles
        self._open = [Element("", {})]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        for tag, attributes in root_attributes.items():
            self._push(tag, attributes)

    def finish(self) -> Element:
        self._close_from(1)
        return self._open[0]

    def text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.shows(None):
            self._children(parent, is_table_part=False).append(
                text if parent.is_visible else " "
            )

    def start(self, tag: str, attribute_text: str) -> None:
        if (
            tag in ("html", "head", "body", "colgroup")
            or tag in _TABLE_PARTS
            and not self._enter_table(tag)
        ):
            return
        if tag == "a":
            self.end(tag)
        if tag in _IMPLIED_END_TAGS:
            self._close_within(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close_within(("p",), _SCOPE_TAGS)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        self._push(tag, _parse_attributes(attribute_text))
        if (
            tag in _VOID_TAGS
            or attribute_text.endswith("/")
            and self._innermost(("math", "svg"))
        ):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, "")
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close_within((tag,), ("table", "template"))
        elif tag in BLOCKS:
            scope_tags = (*_SCOPE_TAGS, *LISTS) if tag == "li" else _SCOPE_TAGS
            if (
                not self._close_within(
                    HEADINGS if tag in HEADINGS else (tag,), scope_tags
                )
                and tag == "p"
            ):
                self.start(tag, "")
                self.end(tag)
        elif tag not in ("html", "body") and (depth := self._innermost((tag,))):
            self._end_inline(depth)

    def _end_inline(self, depth: int) -> None:
        """Handle an inline end tag. A block opened inside the element stays open unless the element is hidden."""
        element = self._open[depth]
        has_open_block = depth < len(self._open) - 1 and self._innermost(BLOCKS) > depth
        if not (has_open_block and element.is_rendered and element.is_visible):
            self._close_within(
                (element.tag,), () if element.tag == "template" else _SCOPE_TAGS
            )

    def _enter_table(self, tag: str) -> bool:
        """Close elements ended by a table part and open a row if a cell needs one. Return False outside a table."""
        if (
            not (table_depth := self._innermost(("table",)))
            or self._innermost(("template",)) > table_depth
        ):
            return False
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELLS
            else (*ROW_GROUPS, "table") if tag == "tr" else ("table",)
        )
        self._close_from(self._innermost(parent_tags) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push("tr", {})
        return True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        style, context = self._styles.of(tag, attributes, parent.context)
        element = Element(tag, attributes, context)
        visibility = style.get("visibility", "inherit")
        element.is_rendered = parent.shows(tag) and self._is_displayed(
            tag, attributes, style.get("display")
        )
        is_inherited = visibility in ("inherit", "unset", "revert")
        element.is_visible = (
            parent.is_visible
            if is_inherited
            else visibility not in HIDDEN_STYLE_VALUES["visibility"]
        )
        if element.is_rendered:
            self._children(parent, tag in _TABLE_PARTS).append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _is_displayed(
        self, tag: str, attributes: dict[str, str], display: str | None
    ) -> bool:
        if (
            tag in _UNRENDERED_TAGS
            or tag in ("defs", "desc", "metadata")
            and self._innermost(("svg",))
        ):
            return False
        if display:
            return display not in HIDDEN_STYLE_VALUES["display"]
        return "hidden" not in attributes and (tag != "dialog" or "open" in attributes)

    def _children(self, parent: Element, is_table_part: bool) -> list:
        """Return the child list to append to. Table content outside any cell is attached directly to the table."""
        if parent.tag in _TABLE_STRUCTURE_TAGS and not is_table_part:
            parent = self._open[self._depths["table"][-1]]
        return parent.children

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_within(self, tags, scope_tags) -> bool:
        depth = self._innermost(tags)
        if (
            not depth
            or depth < len(self._open) - 1
            and self._innermost(scope_tags) > depth
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed = self._open.pop()
            (depths := self._depths[closed.tag]).pop()
            if closed.tag == "table" and depths:
                outer_table = self._open[depths[-1]]
                outer_table.nested_tables = max(
                    outer_table.nested_tables, closed.nested_tables + 1
                )
