"""Parse a web page into leaf text blocks and compute the features used to classify them.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages.
An *inset* is an inline element that is hidden or whose attributes suggest an advert, a notice or a comment.
It is emitted as a separate block after its enclosing block, so the model can decide whether to include it
in that block's text.
"""

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

# Tags grouped by how they affect text flow. All other tags, including unknown ones, delimit blocks.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
# Custom elements inside these tags are treated as inline.
_PROSE_TAGS = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 figcaption".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = (
    "script style title textarea noscript template iframe svg select".split()
)
# Maps an open tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr", "tbody", "tfoot"},
    "head": {"body"},
}
_PHRASING_TAGS = frozenset("button label audio video object canvas".split())
_ROOT_TAGS = ("", "html", "body")
_HEADER_LABELS = ("header", "named frame")
_LANDMARK_TAGS = frozenset(
    "article main nav header footer aside form button menu dialog figure blockquote table ul ol head".split()
)

# Keywords in class names, IDs and roles, grouped by the kind of element they indicate.
_HINT_WORDS = {
    "content": "article articlebody content entry main post story prose text inhalt contenu contenido",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar tabs skip",
    "frame": "header masthead topbar banner footer contentinfo colophon copyright legal",
    "side": "sidebar side aside complementary widget rail related recommended popular trending teaser",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion "
    "anzeige werbung publicite publicidad",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall disclaimer",
    "form": "newsletter subscribe signup login search",
    "comment": "comment comments reply replies respond discussion disqus feedback "
    "kommentar kommentare commentaire commentaires comentario comentarios",
    "meta": "share sharing social byline meta tags",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
# Classes like "has-sidebar" or "text-small" describe nearby elements or styling, not the element's own role.
_IGNORED_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-", "text-")
# IDs and ARIA labels are often derived from headings (e.g. "social-impact"), so they only count as hints
# if all their non-keyword tokens are in this set.
_GENERIC_CLASS_WORDS = frozenset(
    "area bar block bottom box buttons column container form global inner left links list our outer page panel "
    "primary right secondary section site slot the thread top unit wrap wrapper".split()
)
_INSET_LABELS = frozenset({"hidden", "named advert", "named notice", "named comment"})
_BOILERPLATE_LABELS = frozenset(
    {
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        *(f"named {hint}" for hint in _HINT_WORDS if hint != "content"),
    }
)
_TEXT_CUE_PATTERN = re.compile(
    r"(?P<legal>©|copyright|all rights reserved|privacy policy|terms of (?:use|service))|(?P<notice>\bcookies\b)"
    r"|(?P<appeal>subscribe|newsletter|sign up|log in|share this|read more)|(?P<advert>advertisement|sponsored)"
    r"|(?P<comment>\b(?:comments?|kommentare?|commentaires?|comentarios?|reply)\b|\bsays:|\bwrote:)"
)
_COMMENTS_HEADING = re.compile(
    r"(?:[0-9]+ |no |one |all |your |(?:reader|user)s?'? |(?:leave|add|post|write) an? )?"
    r"(?:comments?|kommentare?|commentaires?|comentarios?|reply|replies)[^a-z]*"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.S,
)
_SKIPPED_TAG_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_LENGTH_BIN_EDGES = (12, 30, 70, 150, 400)
_RATIO_BIN_EDGES = (0.05, 0.2, 0.5, 0.8)
_DOMINANT_PROSE_RATIO = 0.6


@dataclass(slots=True)
class _Element:
    """A block-level element.

    ``marks`` holds its own labels, ``context`` also includes those inherited from its ancestors, and
    ``prose`` is the number of non-link text characters it contains.
    """

    tag: str
    parent: "_Element | None"
    marks: set[str]
    context: frozenset[str] = frozenset()
    prose: int = 0
    has_headline: bool = False
    has_core: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block-level boundaries (excluding its insets), or a single inset.

    For a block with insets, ``pieces`` holds all text segments in document order, with insets at odd indices.
    """

    text: str
    element: _Element
    link_share: float
    features: list[str] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    insets: list["Block"] = field(default_factory=list)

    def line(self, keep_mask: Sequence[bool]) -> str:
        """Return the block's text, including the insets selected by ``keep_mask``."""
        if not self.insets:
            return self.text
        return _collapse_whitespace(
            piece
            for i, piece in enumerate(self.pieces)
            if i % 2 == 0 or keep_mask[i // 2]
        )


def _collapse_whitespace(parts: Iterable[str]) -> str:
    return " ".join("".join(parts).split())


def parse_blocks(page_html: str | None) -> list[Block]:
    """Parse a page into its non-empty blocks in document order, each followed by its insets.

    HTML entities are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    parser.feed(page_html or "")
    _assign_ancestor_context(*parser.elements)
    _add_block_features(parser.blocks)
    return [part for block in parser.blocks for part in (block, *block.insets)]


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._element = _Element("", None, set())
        self.elements = [self._element]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        # The current block's completed segments and insets, and the stack of open tags that delimit the active inset.
        self._pieces: list[str] = []
        self._insets: list[Block] = []
        self._inset_tags: list[str] = []

    def feed(self, page_html: str) -> None:
        pos = 0
        while match := _MARKUP.search(page_html, pos):
            if match.start() > pos:
                self._text(page_html[pos : match.start()])
            pos = match.end()
            closing_slash, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if (
                tag in _INLINE_TAGS
                or "-" in tag
                and self._element.tag in _PROSE_TAGS
                and not self._open[tag]
            ):
                self._inline(tag, bool(closing_slash), attributes)
            elif tag in _VOID_TAGS:
                if tag == "br":
                    self._text(" ")
                elif tag == "hr":
                    self._end_block()
            elif closing_slash:
                self._close(tag)
            elif tag not in _SKIPPED_TAG_END:
                self._start(tag, attributes)
            elif tag != "svg" or not attributes.endswith("/"):
                pos = _SKIPPED_TAG_END[tag].search(page_html, pos).end()
        self._text(page_html[pos:])
        self._end_block()
        while self._element.parent:
            self._pop()

    def _inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        if not self._inset_tags:
            if (
                attributes
                and not is_end_tag
                and (labels := _INSET_LABELS & _extract_hints(attributes, inline=True))
            ):
                content_type = "code" if self._open["pre"] else "text"
                features = [
                    "inset",
                    *(f"inset {label} in {content_type}" for label in sorted(labels)),
                ]
                self._insets.append(Block("", self._element, 0.0, features))
                self._inset_tags.append(tag)
                self._end_piece()
        elif tag == self._inset_tags[-1] and not is_end_tag:
            self._inset_tags.append(tag)
        elif tag == self._inset_tags[-1]:
            self._inset_tags.pop()
            if not self._inset_tags:
                self._end_piece()

    def _end_piece(self) -> None:
        self._pieces.append("".join(self._parts))
        self._parts = []

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text
            )
        self._parts.append(text)
        self._linked += len(text.strip()) * (self._in_link and not self._inset_tags)

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._element.tag, ())
            or self._element.tag == "p"
            and tag not in _PHRASING_TAGS
        ):
            self._pop()
        labels = (
            _extract_hints(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        if tag in _LANDMARK_TAGS:
            labels.add(f"nested {tag}" if tag == "article" and self._open[tag] else tag)
        self._element = _Element(tag, self._element, labels)
        self.elements.append(self._element)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        self._end_block()
        self._in_link = False
        while self._open[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._open[closed.tag] -= 1
        self._element.prose += closed.prose
        self._element.has_headline |= closed.has_headline
        return closed.tag

    def _end_block(self) -> None:
        if not (self._parts or self._pieces):
            return
        self._end_piece()
        if text := _collapse_whitespace(self._pieces[::2]):
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                Block(
                    text,
                    self._element,
                    link_chars / len(text),
                    [],
                    self._pieces,
                    self._insets,
                )
            )
            self._element.prose += len(text) - link_chars
            self._element.has_headline |= self._element.tag == "h1"
        elif text := _collapse_whitespace(self._pieces):
            self.blocks.append(
                Block(text, self._element, 0.0, [], self._pieces, self._insets)
            )
        for inset, piece in zip(self._insets, self._pieces[1::2]):
            inset.text = _collapse_whitespace([piece])
        self._pieces, self._insets, self._inset_tags, self._linked = [], [], [], 0


def _extract_hints(attributes: str, inline: bool = False) -> set[str]:
    """Extract hints about an element's role and visibility from its attributes.

    ``aria-label`` is ignored on inline elements, where it describes the link target rather than the element.
    """
    hints = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if (
            name in ("class", "id", "role", "itemprop")
            or name == "aria-label"
            and not inline
        ):
            tokens = [
                token
                for token in value.split()
                if not token.startswith(_IGNORED_CLASS_PREFIXES)
            ]
            words = {
                word.lower() for token in tokens for word in _NAME_WORD.findall(token)
            }
            if (
                name not in ("id", "aria-label")
                or words - _GENERIC_CLASS_WORDS <= _HINT_BY_WORD.keys()
            ):
                hints.update(
                    f"named {_HINT_BY_WORD[word]}"
                    for word in words
                    if word in _HINT_BY_WORD
                )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            hints.add("hidden")
    return hints


def _assign_ancestor_context(root: _Element, *elements: _Element) -> None:
    """Populate the ``context`` of each element. ``elements`` must be in document order.

    The content root is the longest ``article`` with a headline, falling back to ``main``. Its ancestors are
    only wrappers, so boilerplate labels are dropped from it and from them, even for a class like
    "sidebar-right" or an unclosed advert. Without a content root, an element that contains most of the
    non-link text may also be a wrapper, so its boilerplate labels become separate features.
    """
    articles = [
        element
        for element in elements
        if "article" in element.marks and element.has_headline
    ]
    main_elements = [element for element in elements if element.tag == "main"]
    content_root = ancestor = max(
        articles or main_elements, key=lambda element: element.prose, default=None
    )
    while ancestor:
        ancestor.has_core, ancestor = True, ancestor.parent
    story_element = _find_story_element(elements)
    for element in elements:
        labels = element.marks
        if element.has_core:
            labels = labels - _BOILERPLATE_LABELS
        elif articles and "article" in labels:
            labels = labels - {"article"} | {"other article"}
        elif not content_root and element.prose > _DOMINANT_PROSE_RATIO * root.prose:
            suffix = f"with most prose, headline {element.has_headline}"
            labels = {
                f"{label} {suffix}" if label in _BOILERPLATE_LABELS else label
                for label in labels
            }
        if not labels.isdisjoint(_BOILERPLATE_LABELS):
            labels = labels | {"surroundings"}
        elif element.parent is story_element and element.tag != "h1":
            labels = labels | {"beside headline"}
        inherited = element.parent.context
        element.context = inherited | labels if labels else inherited


def _find_story_element(elements: tuple[_Element, ...]) -> _Element | None:
    """Return the ``h1`` parent with the most non-link text, excluding root elements such as ``body``."""
    parents = [
        element.parent
        for element in elements
        if element.tag == "h1" and element.parent.tag not in _ROOT_TAGS
    ]
    return max(parents, key=lambda parent: parent.prose, default=None)


def _add_block_features(blocks: list[Block]) -> None:
    """Set each block's features from its ancestors, its text and its position in the page."""
    page_labels = frozenset().union(*{block.element.context for block in blocks})
    regions = [
        region
        for region in ("article", "main", "named content")
        if region in page_labels
    ]
    total_prose_chars = (
        sum(len(block.text) * (1 - block.link_share) for block in blocks) or 1
    )
    headline_indices = [
        i for i, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    in_comments = False
    for i, block in enumerate(blocks):
        text, element = block.text, block.element
        precedes_links = (
            i + 1 < len(blocks) and blocks[i + 1].link_share > _RATIO_BIN_EDGES[-1]
        )
        parent = element.parent or element
        length_bin = bisect(_LENGTH_BIN_EDGES, len(text))
        cues = (
            {
                f"says {cue.lastgroup}"
                for cue in _TEXT_CUE_PATTERN.finditer(text.lower())
            }
            if length_bin < 5
            else set()
        )
        if element.tag in ("h1", "h2", "h3", "h4"):
            in_comments = length_bin < 2 and bool(
                _COMMENTS_HEADING.fullmatch(text.lower())
            )
        block.features = [
            "bias",
            f"is {element.tag}",
            f"child of {parent.tag}",
            f"{element.tag} in {parent.tag}",
            *(
                ["itself surroundings"]
                if element.marks & _BOILERPLATE_LABELS and not element.has_core
                else []
            ),
            f"{element.tag} before links {precedes_links}",
            *element.context,
            *(
                f"outside {region}"
                for region in regions
                if region not in element.context
            ),
            *(
                f"{element.tag} in inner {label}"
                for label in _HEADER_LABELS
                if {label, *regions[:1]} <= element.context
            ),
            *(f"{cue} at size {length_bin}" for cue in cues),
            *(f"{cue} outside a paragraph" for cue in cues if element.tag != "p"),
            f"size {length_bin}",
            f"links {bisect(_RATIO_BIN_EDGES, block.link_share)}",
            f"holder's prose {bisect(_RATIO_BIN_EDGES, parent.prose / total_prose_chars)}",
            f"holder's headline {parent.has_headline and parent.tag not in _ROOT_TAGS}",
            f"sentence {text[-1] in '.!?…。'}",
            f"under comments {in_comments}",
            (
                "no headline"
                if not headline_indices
                else f"before headline {i < headline_indices[-1]}"
            ),
        ]
