"""Parse HTML, including malformed markup, into a compact tree of block elements in linear time.

A node is ``[label, text, children]``. The label is the tag, plus a role suffix if the markup
indicates one. The text precedes the first child; any later text is stored as untagged children.
Inline markup is flattened into its block. Scripts, styles, comments and attributes are dropped.
"""

from __future__ import annotations

import re
from html import unescape

ARTICLE = ":article"
MAIN = ":main"
FURNITURE = ":furniture"
LINKS = ":links"

# As in browsers, elements nested beyond this depth become siblings. No text is lost.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)-\S+|[A-Z]?[a-z]+|[A-Z]+"
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{8})\d*")

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)

# Tags and class, id or role keywords that identify boilerplate (the FURNITURE role).
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)


def parse(html: str) -> list:
    """Parse HTML and return the root node, decoding entities and collapsing whitespace."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes[0]


class _TreeBuilder:
    """Build the tree using a stack of open block elements and a buffer of pending text."""

    def __init__(self) -> None:
        self.nodes, self._tags = [["", "", []]], [""]
        self._run = []
        self._linked = 0
        self._in_link = False
        # Tag of the inline boilerplate element being skipped, with one entry per nesting level.
        self._muted: list[str] = []
        self._has_content = False

    def add_text(self, text: str) -> None:
        if text and not self._muted:
            if "&" in text:
                text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._run.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._open(tag, attributes)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_run()
        elif tag not in _NON_TEXT_TAGS:
            self._in_link |= tag == "a"
            skip_text = (
                tag == self._muted[0]
                if self._muted
                else _classify_element(tag, attributes) == FURNITURE
            )
            if skip_text and not attributes.endswith("/"):
                self._muted.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            if tag in self._tags:
                while self._close() != tag:
                    pass
        elif self._muted and tag == self._muted[0]:
            self._muted.pop()
        self._in_link &= tag not in ("a", "li", "p", "td")

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            node = self.nodes[-1]
            is_link_dense = 2 * self._linked > len(text) and self._tags[-1] != "h1"
            if node[1] or node[2] or is_link_dense:
                node[2].append([LINKS if is_link_dense else "", text, []])
            else:
                node[1] = text
        self._run, self._linked, self._muted = [], 0, []

    def _open(self, tag: str, attributes: str) -> None:
        self.end_run()
        while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if len(self.nodes) > _MAX_DEPTH:
            self._close()
        role = _classify_element(tag, attributes, in_article="article" in self._tags)
        node = [tag + role, "", []]
        self.nodes[-1][2].append(node)
        self.nodes.append(node)
        self._tags.append(tag)
        if not self._has_content and (
            role == MAIN or tag == "h1" and "article" in self._tags
        ):
            # Ancestors of the main content are not boilerplate, regardless of their class names.
            self._has_content = True
            depth = len(self.nodes) if role == MAIN else self._tags.index("article") + 1
            *ancestors, content = self.nodes[:depth]
            content[0] = content[0].replace(FURNITURE, ARTICLE)
            for ancestor in ancestors:
                ancestor[0] = ancestor[0].removesuffix(FURNITURE)

    def _close(self) -> str:
        self.nodes.pop()
        return self._tags.pop()


def _classify_element(tag: str, attributes: str, in_article: bool = True) -> str:
    """Infer an element's role from its markup. A header inside an article counts as content."""
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    declared_role, keywords = tag, {tag}
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return FURNITURE
        if name in ("class", "id", "role"):
            keywords.update(part.lower() for part in _NAME_PART_PATTERN.findall(value))
            declared_role = value if name == "role" else declared_role
    if declared_role == "main":
        return MAIN
    if keywords & _BOILERPLATE_KEYWORDS or "header" in keywords and not in_article:
        return FURNITURE
    return ARTICLE if declared_role == "article" else ""
