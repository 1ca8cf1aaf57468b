"""Parse possibly malformed HTML into a tree of block elements and the text runs between them."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape

# Block elements by purpose: grouping other elements, holding article text, or holding boilerplate.
CONTAINER_TAGS = frozenset("div section article main center form table tr td".split())
LIST_TAGS = frozenset("ul ol dl".split())
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd th caption blockquote pre address figure figcaption details summary hgroup".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog noscript template iframe button select".split()
)
# Inline elements that are skipped if they are hidden or marked as an ad.
INLINE_TAGS = frozenset("span a ins small em i b strong".split())

# Keywords in a class, id or role that indicate boilerplate. Those for ads and third-party content always do.
AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo werbung anzeige".split()
)
NON_CONTENT_KEYWORDS = AD_KEYWORDS | frozenset(
    """comment comments reply replies disqus kommentar kommentare comentario comentarios commentaire commentaires
    notice cookie cookies consent popup modal newsletter subscribe signup login""".split()
)
# Layout keywords indicate boilerplate unless removing the element would also remove the article.
LAYOUT_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo
    sidebar aside complementary widget""".split()
)
# Ambiguous keywords only match on their own or with a widget keyword: "related-posts", but not "related-work".
AMBIGUOUS_KEYWORDS = frozenset(
    "related recommended share sharing social search alert".split()
)
WIDGET_KEYWORDS = frozenset(
    "posts articles stories content links list box bar buttons icons media form area".split()
)
# A class made up only of these keywords, such as "entry-content", indicates the main content.
CONTENT_KEYWORDS = frozenset("post article entry story content body text main".split())
# A class that starts or ends with one of these, such as "has-sidebar" or "comments-open", is a modifier and is ignored.
QUALIFIER_KEYWORDS = frozenset("has with no tag category".split())
STATE_KEYWORDS = frozenset("open closed enabled disabled on off free".split())
# Confidence that an element is boilerplate.
PLAIN, LIKELY, CERTAIN = range(3)
# The open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
_BLOCK_TAGS = CONTAINER_TAGS | LIST_TAGS | PARAGRAPH_TAGS | BOILERPLATE_TAGS
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(script|style|title|textarea)(?![\w-]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MARKER_ATTRIBUTE_RE = re.compile("class|id|hidden|style", re.IGNORECASE)
# Matches numeric counters, as in "post-17" or "item1234", but not digits that are part of a name such as "c2".
_COUNTER_RE = re.compile(r"(?<![a-z\d])\d+|\d{3,}")
TEXT_NODE_TAG = ""


@dataclass(slots=True)
class Node:
    """An element or text node. ``role`` is a hash of its path from the root and, for a text node, its text."""

    role: int
    parent: int
    tag: str
    mark: int = PLAIN
    is_named: bool = True
    n_chars: int = 0
    n_link_chars: int = 0
    text: str = ""


def hash_role(parent_role: int, label: str) -> int:
    """Return a non-negative hash, so that its bitwise complement can represent the element's end tag."""
    return (
        int.from_bytes(
            blake2b(
                label.encode(), digest_size=8, salt=parent_role.to_bytes(8)
            ).digest()
        )
        >> 1
    )


def parse_html(html: str) -> list[Node]:
    """Return the root and all nodes in document order, with scripts, styles, comments and inline tags stripped."""
    nodes = [Node(0, -1, "div")]
    stack = [0]
    open_tags = Counter()
    sibling_counts = Counter()

    def close_element() -> str:
        tag = nodes[stack.pop()].tag
        open_tags[tag] -= 1
        return tag

    for text, n_link_chars, is_end_tag, tag, attributes in _iter_text_runs(html):
        if text:
            role = hash_role(nodes[stack[-1]].role, f" {text}")
            nodes.append(
                Node(
                    role,
                    stack[-1],
                    TEXT_NODE_TAG,
                    PLAIN,
                    False,
                    len(text),
                    min(n_link_chars, len(text)),
                    text,
                )
            )
        if is_end_tag:
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            while (
                current_tag := nodes[stack[-1]].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            name, boilerplate_level, _ = _parse_attributes(attributes)
            boilerplate_level = (
                CERTAIN if tag in BOILERPLATE_TAGS else boilerplate_level
            )
            if open_tags["article"] and "header" in (tag, *name.split()):
                boilerplate_level = PLAIN
            # Unnamed layout containers are identified by their position among their siblings.
            is_named = bool(name) or tag not in ("div", "table", "tr", "td")
            sibling_counts[stack[-1], tag] += not is_named
            role = hash_role(
                nodes[stack[-1]].role,
                f"{tag} {name if is_named else sibling_counts[stack[-1], tag]}",
            )
            nodes.append(Node(role, stack[-1], tag, boilerplate_level, is_named))
            stack.append(len(nodes) - 1)
            open_tags[tag] += 1
            if boilerplate_level and _is_self_closing(attributes):
                close_element()
    return nodes


def _is_self_closing(attributes: str) -> bool:
    return attributes[-2:] in ("/", " /", '"/', "'/")


def _iter_text_runs(html: str) -> Iterator[tuple[str, int, bool, str, str]]:
    """Yield each block tag or line break, with the preceding text and its number of link characters.

    SVGs and inline ads are skipped up to their end tag, or to the end of the enclosing block if they are unclosed.
    """
    parts = []
    n_link_chars = 0
    in_link = False
    pos = 0
    skip_stack = []
    for match in _MARKUP_RE.finditer(html):
        if match.start() > pos and not skip_stack:
            parts.append(unescape(html[pos : match.start()]))
            n_link_chars += in_link * len(parts[-1])
        _, slash, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if tag in _BLOCK_TAGS or (tag in ("br", "hr") and not skip_stack):
            yield " ".join("".join(parts).split()), n_link_chars, bool(
                slash
            ), tag, attributes
            parts = []
            n_link_chars = 0
            in_link = in_link and not slash
            skip_stack = []
        elif skip_stack:
            if tag == skip_stack[0]:
                skip_stack = skip_stack[1:] if slash else [*skip_stack, tag]
        elif (
            (attributes or tag == "svg")
            and not slash
            and _should_skip_element(tag, attributes)
        ):
            skip_stack = [] if _is_self_closing(attributes) else [tag]
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
    trailing_text = "" if skip_stack else unescape(html[pos:])
    yield " ".join(
        "".join([*parts, trailing_text]).split()
    ), n_link_chars, False, "br", ""


def _should_skip_element(tag: str, attributes: str) -> bool:
    return tag == "svg" or bool(
        tag in INLINE_TAGS
        and _MARKER_ATTRIBUTE_RE.search(attributes)
        and _parse_attributes(attributes)[2]
    )


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, int, bool]:
    """Return an element's name (its first class or its id, with counters stripped), its boilerplate level, and
    whether it is hidden or an ad and should be skipped even when inline."""
    values = {
        name: value.strip("\"' ")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    labels = (
        _COUNTER_RE.sub("", values.get("class", "")),
        re.sub(r"\d", "", values.get("id", "")),
        values.get("role", ""),
    )
    names = [re.findall(r"[a-z]+|\d+", label) for label in " ".join(labels).split()]
    names = [
        tokens
        for tokens in names
        if tokens
        and tokens[0] not in QUALIFIER_KEYWORDS
        and tokens[-1] not in STATE_KEYWORDS
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    all_tokens = {token for tokens in names for token in tokens}
    boilerplate_level = PLAIN
    if is_hidden or all_tokens & NON_CONTENT_KEYWORDS:
        boilerplate_level = CERTAIN
    elif not any(CONTENT_KEYWORDS.issuperset(tokens) for tokens in names):
        is_widget = any(
            AMBIGUOUS_KEYWORDS.intersection(tokens)
            and (AMBIGUOUS_KEYWORDS | WIDGET_KEYWORDS).issuperset(tokens)
            for tokens in names
        )
        boilerplate_level = (
            LIKELY if is_widget or all_tokens & LAYOUT_KEYWORDS else PLAIN
        )
    return (
        " ".join(names[0]) if names else "",
        boilerplate_level,
        is_hidden or bool(all_tokens & AD_KEYWORDS),
    )
