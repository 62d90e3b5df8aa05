"""Tokenization of arbitrary HTML into a balanced stream of block-level tags and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 64
"""Beyond this nesting depth, only the outermost element of each role is kept. The rest only delimit text blocks."""

# HTML tag categories.
_IGNORED_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
_INLINE_CONTAINER_TAGS = frozenset("a ins small span".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_HEADER_TAGS = HEADINGS | {"th", "thead", "tr"}
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_TAGS_WITH_ROLE = HEADINGS | {"article", "main", "p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond search share sharing sidebar sidenav signup social sponsor sponsored submenu "
    "subscribe toolbar topnav widget".split()
)
# Name prefixes that describe an element's state or taxonomy rather than its purpose.
_STATE_WORDS = frozenset("has no with without".split())
_TAXONOMY_WORDS = frozenset("category tag topic".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(?P<unseen>{'|'.join(_IGNORED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", re.IGNORECASE
)
_ID_ATTRIBUTE = re.compile(
    r"""(?<![\w-])id\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?![\w-])(?![^=]*["'])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)


class StartTag(NamedTuple):
    """An element's start tag. The matching end tag is represented by ``None`` in the token stream."""

    tag: str
    label: str
    """The tag plus the words of its first class, id or role name, used to match elements across pages."""
    is_furniture: bool
    """Whether the tag or its attributes mark the element as boilerplate, such as a menu, ad or comment."""
    anchor: str = ""
    """The id normalized by :func:`slugify`, or empty if the element is boilerplate regardless of its id."""


class Block(NamedTuple):
    text: str
    n_linked: int
    """Approximate number of characters inside links."""


Token = StartTag | Block | None


def _is_boilerplate_name(tag: str, words: list[str], is_first: bool) -> bool:
    matched = _BOILERPLATE_WORDS.intersection(words)
    if (
        not matched
        or words[0] in _STATE_WORDS
        or (words[0] in _TAXONOMY_WORDS and not is_first)
    ):
        return False
    return tag not in _CONTENT_HEADER_TAGS or matched != {"header"}


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORDS.findall(name)]


def slugify(text: str) -> str:
    """Reduce text to lowercase ASCII letters, so that a heading matches an id generated from it."""
    return "".join(_words(text))


def _classify_tag(tag: str, attributes: str) -> StartTag:
    names = [
        _words(name) for name in " ".join(_NAME_ATTRIBUTES.findall(attributes)).split()
    ]
    has_boilerplate_name = any(
        _is_boilerplate_name(tag, words, index == 0)
        for index, words in enumerate(names)
    )
    label = f"{tag}.{'-'.join(names[0])}" if names else tag
    return StartTag(
        tag,
        label,
        tag in _BOILERPLATE_TAGS
        or has_boilerplate_name
        or bool(_HIDDEN.search(attributes)),
    )


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    if not attributes:
        return StartTag(tag, tag, tag in _BOILERPLATE_TAGS)
    if not (id_match := _ID_ATTRIBUTE.search(attributes)):
        return _classify_tag(tag, attributes)
    without_id = _classify_tag(tag, _ID_ATTRIBUTE.sub("", attributes))
    # Ignore heading ids: they are anchors generated from the heading text, such as "related-work".
    if tag in HEADINGS:
        return without_id
    return _classify_tag(tag, attributes)._replace(
        anchor="" if without_id.is_furniture else slugify(id_match[1])
    )


def _blocks_and_tags(html: str) -> Iterator[Block | StartTag | str]:
    """Yield start tags, end tag names and text blocks in document order, with inline markup stripped."""
    fragments = []
    n_linked = 0
    position = 0
    in_link = False
    in_code = False
    skip_stack = []
    for markup in [*_MARKUP.finditer(html), None]:
        start = markup.start() if markup else len(html)
        if position < start and not skip_stack:
            fragments.append(unescape(html[position:start]))
            n_linked += in_link * len(fragments[-1])
        _, slash, tag, attributes = (
            markup.groups() if markup else (None, "/", "html", "")
        )
        position = markup and markup.end()
        tag = tag and tag.lower()
        in_code = not slash if tag in ("code", "pre") else in_code
        if tag == "br":
            fragments.append(" ")
        elif tag in _INLINE_TAGS:
            in_link = (
                not slash and "href" in attributes.lower() if tag == "a" else in_link
            )
            if skip_stack and tag == skip_stack[0]:
                skip_stack = skip_stack[1:] if slash else [tag, *skip_stack]
            elif (
                not skip_stack
                and not in_code
                and attributes
                and tag in _INLINE_CONTAINER_TAGS
            ):
                skip_stack = (
                    [tag] if _parse_start_tag(tag, attributes).is_furniture else []
                )
        elif tag:
            if fragments and (text := " ".join("".join(fragments).split())):
                yield Block(text, min(n_linked, len(text)))
            fragments, n_linked, skip_stack = [], 0, []
            yield tag if slash else _parse_start_tag(tag, attributes)


def _limit_depth(tokens: list[Token]) -> Iterator[Token]:
    """Drop tags nested deeper than ``MAX_DEPTH`` unless they introduce a new role. Text blocks are preserved.

    A boilerplate element containing ``h1`` or ``main`` may be a false positive, so boilerplate inside it is also kept.
    """
    content_indices, open_indices = set(), []
    for index, token in enumerate(tokens):
        if isinstance(token, StartTag):
            open_indices.append(index)
            if token.tag in ("h1", "main"):
                content_indices.add(index)
        elif token is None and open_indices.pop() in content_indices:
            content_indices.update(open_indices[-1:])

    keep_stack, roles = [], []
    for index, token in enumerate(tokens):
        if isinstance(token, Block):
            yield token
        elif token:
            role = None
            if len(keep_stack) >= MAX_DEPTH and token.is_furniture:
                role = "frame" if index in content_indices else "furniture"
            elif len(keep_stack) >= MAX_DEPTH and token.tag in _TAGS_WITH_ROLE:
                role = token.tag
            keep_stack.append(
                len(keep_stack) < MAX_DEPTH or (role is not None and role not in roles)
            )
            if keep_stack[-1]:
                roles.append(role)
                yield token
        elif keep_stack.pop():
            roles.pop()
            yield None


def tokenize(html: str) -> list[Token]:
    """Tokenize HTML, decoding entities, collapsing whitespace, adding missing end tags and dropping unmatched ones."""
    tokens, open_tags, open_counts, exceeds_max_depth = [], [], Counter(), False

    def close_tag() -> None:
        open_counts[open_tags.pop()] -= 1
        tokens.append(None)

    for token in _blocks_and_tags(html):
        if isinstance(token, Block):
            tokens.append(token)
        elif isinstance(token, StartTag):
            while open_tags and (
                open_tags[-1] == "p"
                or open_tags[-1] in _IMPLIED_END_TAGS.get(token.tag, ())
            ):
                close_tag()
            if token.tag in _NO_CONTENT_TAGS:
                continue
            open_tags.append(token.tag)
            open_counts[token.tag] += 1
            tokens.append(token)
            exceeds_max_depth |= len(open_tags) > MAX_DEPTH
        elif open_counts[token]:
            while open_tags[-1] != token:
                close_tag()
            close_tag()
    tokens += [None] * len(open_tags)
    return list(_limit_depth(tokens)) if exceeds_max_depth else tokens
