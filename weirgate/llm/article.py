"""Extract a page's article from its text blocks, using slot statistics from the host's wrapper."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

from weirgate.llm.html_tokens import HEADINGS, Block, StartTag, Token, slugify
from weirgate.llm.wrappers import TEXT, Term, absorb, build_page_wrapper, text_hash

# Body text elements. Any other element is a container that may hold an article.
_FLOW_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Comment section headings in English, French, German and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?\W?|user|your) )?"
    r"(?:comments?|replies|responses|commentaires|kommentare|comentarios)[\W\d]*",
    re.IGNORECASE,
)

# Minimum number of pages a text must appear on to count as template text (the current page counts twice).
# The first threshold applies when locating the article, the second when removing notices from it.
_MIN_TEMPLATE_PAGES = 3
_MIN_NOTICE_PAGES = 6
_LINK_DENSITY_THRESHOLD = 0.8
_MARKED_BONUS = 4


@dataclass(slots=True, eq=False)
class _Element:
    start: StartTag
    parent: "_Element | None"
    first: int
    end: int = 0
    """Exclusive end index of the element's blocks, which start at ``first``."""
    children: list["_Element"] = field(default_factory=list)

    def kind(self) -> tuple:
        """Return a grouping key shared by similar siblings."""
        return self.parent, self.start.label, not self.children

    def descendants(self) -> Iterator["_Element"]:
        for child in self.children:
            yield child
            yield from child.descendants()

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class _FilledSlot:
    """A text block with its enclosing element and its wrapper slot."""

    text: str
    element: _Element
    slot: Term
    usual_length: float
    """The block's share of its container's non-link text length, averaged over the host's pages."""

    def is_template(self, min_pages: int) -> bool:
        slot = self.slot
        return (
            bool(slot.constants)
            and slot.n_pages >= min_pages
            and text_hash(self.text) in slot.constants
        )

    def is_subheading(self) -> bool:
        return self.element.start.tag in HEADINGS and self.element.start.tag != "h1"

    def weight(self) -> float:
        """Return the block's contribution to its container's score. Template text and headlines only break ties."""
        is_prose = self.element.start.tag != "h1" and not self.is_template(
            _MIN_TEMPLATE_PAGES
        )
        return self.usual_length if is_prose else self.usual_length / 1000


def _is_flow_content(label: str) -> bool:
    return (
        label == TEXT or label.startswith("(") or label.partition(".")[0] in _FLOW_TAGS
    )


def _filled_slots(aligned: Term) -> dict[int, tuple[Term, float]]:
    """Map each block index to its slot and average length, for the page just merged into the wrapper."""
    containers = {aligned: aligned}
    n_blocks = Counter()
    unfilled_chars = Counter()
    for term in aligned.terms():
        for child in term.children:
            containers[child] = (
                containers[term] if _is_flow_content(child.label) else child
            )
        if term.blocks:
            n_blocks[containers[term]] += len(term.blocks)
        elif term.n_chars and not term.constants:
            unfilled_chars[containers[term]] += term.n_chars - term.n_linked

    def average_length(slot: Term, container: Term) -> float:
        return (
            (slot.n_chars - slot.n_linked) / len(slot.blocks)
            + unfilled_chars[container] / n_blocks[container]
        ) / container.n_pages

    return {
        index: (slot, average_length(slot, container))
        for slot, container in containers.items()
        for index in slot.blocks
    }


class _Page:
    def __init__(self, tokens: list[Token], wrapper: Term | None):
        slots = _filled_slots(
            absorb(wrapper, build_page_wrapper(tokens))
            if wrapper
            else build_page_wrapper(tokens)
        )
        element = _Element(StartTag("", "", False), None, 0)
        self.elements, self.blocks = [element], []
        for token in [*tokens, None]:
            if isinstance(token, Block):
                self.blocks.append(
                    _FilledSlot(token.text, element, *slots[len(self.blocks)])
                )
            elif token:
                element = _Element(token, element, len(self.blocks))
                element.parent.children.append(element)
                self.elements.append(element)
            else:
                element.end, element = len(self.blocks), element.parent
        self.weights = [block.weight() for block in self.blocks]
        self.headlines = [
            index
            for index, block in enumerate(self.blocks)
            if block.element.start.tag == "h1"
            and not block.is_template(_MIN_NOTICE_PAGES)
        ]
        self._titled = {
            element
            for index in self.headlines
            for element in self.blocks[index].element.lineage()
        }
        self._namesakes = Counter(element.kind() for element in self.elements)
        self._sections = self._anchored_sections()
        self.in_furniture = self._furniture()
        for first, end in self._comments():
            self.in_furniture[first:end] = [True] * (end - first)

    def _anchored_sections(self) -> set[_Element]:
        """Find sibling paragraph containers whose ids are slugs of their headings and so do not indicate their role."""
        by_parent = defaultdict(list)
        for container in self.elements:
            if (
                container.start.anchor
                and container.first < container.end
                and any(inner.start.tag == "p" for inner in container.descendants())
            ):
                heading = self.blocks[container.first]
                is_anchored = (
                    heading.is_subheading()
                    and slugify(heading.text) == container.start.anchor
                )
                if is_anchored and not _COMMENTS_HEADING.fullmatch(heading.text):
                    by_parent[container.parent].append(container)
        groups = [
            siblings
            for siblings in by_parent.values()
            if not all(container.start.is_furniture for container in siblings)
        ]
        return {
            container
            for siblings in groups
            if len(siblings) > 1
            for container in siblings
        }

    def _furniture(self) -> list[bool]:
        """Flag boilerplate blocks. A container with a headline and most of the text is exempt, regardless of its name."""
        semantic_elements = [
            element for element in self.elements if element.start.tag == "main"
        ]
        semantic_elements += [
            element for element in self._titled if element.start.tag == "article"
        ]
        exempt = self._sections | {
            ancestor for element in semantic_elements for ancestor in element.lineage()
        }
        candidates = [
            element
            for element in self.elements
            if element.start.is_furniture and element not in exempt
        ]
        boilerplate_mask = self._covered(
            element for element in candidates if element not in self._titled
        )
        weights = [
            weight * (not is_boilerplate)
            for weight, is_boilerplate in zip(self.weights, boilerplate_mask)
        ]
        prefix_sums = [0, *accumulate(weights)]
        return self._covered(
            element
            for element in candidates
            if 2 * (prefix_sums[element.end] - prefix_sums[element.first])
            <= prefix_sums[-1]
        )

    def _comments(self) -> Iterator[tuple[int, int]]:
        """Yield the block ranges of reader comments that are not labeled as such in the markup.

        These are articles nested in an article that has its own paragraphs, or blocks under a comments heading.
        An author's section with such a heading is kept: it has plain paragraphs and is not on the host's other pages.
        """
        for outer in self.elements:
            if outer.start.tag == "article" and any(
                child.start.tag == "p" for child in outer.children
            ):
                nested_articles = [
                    element
                    for element in outer.descendants()
                    if element.start.tag == "article"
                ]
                yield from (
                    (element.first, element.end)
                    for element in nested_articles
                    if element not in self._titled
                )
        for index, block in enumerate(self.blocks):
            if block.is_subheading() and _COMMENTS_HEADING.fullmatch(block.text):
                container = block.element.parent
                has_own_text = any(
                    self.blocks[i].element.parent is container
                    for i in range(index + 1, container.end)
                )
                if not has_own_text or (
                    index == container.first and block.is_template(_MIN_NOTICE_PAGES)
                ):
                    yield index, container.end

    def _covered(self, elements: Iterable[_Element]) -> list[bool]:
        mask = [False] * len(self.blocks)
        for element in elements:
            mask[element.first : element.end] = [True] * (element.end - element.first)
        return mask

    def _is_one_of_several(self, element: _Element) -> bool:
        """Check whether a section or paragraph has similar siblings. Unnamed containers only match by coincidence."""
        is_named = (
            element.start.label not in ("div", "table", "td", "tr")
            or not element.children
        )
        has_similar_siblings = (
            is_named
            and element.start.tag != "td"
            and self._namesakes[element.kind()] > 1
        )
        return has_similar_siblings or element in self._sections

    def _box_of(self, element: _Element) -> _Element:
        while element.start.tag in _FLOW_TAGS or (
            not element.children and self._is_one_of_several(element)
        ):
            element = element.parent
        return element

    def article_box(self) -> _Element | None:
        """Find the container with the most non-template body text, expanded to its enclosing article or section group."""
        prose_weights, with_paragraphs = Counter(), set()
        for block, weight, is_boilerplate in zip(
            self.blocks, self.weights, self.in_furniture
        ):
            if weight and not is_boilerplate:
                prose_weights[self._box_of(block.element)] += weight
                if block.element.start.label == "p" and not block.is_template(
                    _MIN_TEMPLATE_PAGES
                ):
                    with_paragraphs.add(block.element.parent)
        if not prose_weights:
            return None

        def find_enclosing_article(container: _Element) -> _Element | None:
            return next(
                (
                    ancestor
                    for ancestor in container.lineage()
                    if ancestor.start.tag == "article"
                ),
                None,
            )

        def score(container: _Element) -> float:
            is_titled = container in self._titled or (
                container.parent in self._titled and container.parent.parent is not None
            )
            return prose_weights[container] * _MARKED_BONUS ** (
                is_titled + bool(find_enclosing_article(container))
            )

        best_container = max(prose_weights, key=score)
        if article := find_enclosing_article(best_container):
            return article
        for section in (best_container, best_container.parent):
            if section and section not in self._titled:
                follows_lead = (
                    section.parent in with_paragraphs & self._titled
                    and section.parent.parent
                )
                if follows_lead or self._is_one_of_several(section):
                    return section.parent
        return best_container

    def article(self) -> list[str]:
        container = self.article_box()
        if container is None:
            return []
        candidates = [
            index
            for index in range(container.first, container.end)
            if not self.in_furniture[index]
        ]
        notices = {
            index
            for index in candidates
            if self.blocks[index].is_template(_MIN_NOTICE_PAGES)
        }
        slots = {self.blocks[index].slot for index in candidates}
        if 2 * sum(len(self.blocks[index].text) for index in notices) > sum(
            s.n_chars / s.n_pages for s in slots
        ):
            # The host's pages are duplicates of one article, so keep the repeated text.
            notices = set()
        selected = {
            index
            for index in candidates
            if index not in notices and not self._is_link_box(index, container)
        }
        for index in sorted(notices, reverse=True):
            if index + 1 in selected and self._introduces_next(index, container):
                selected.add(index)
        return [
            self.blocks[index].text
            for index in sorted(selected | self._headline(container))
        ]

    def _introduces_next(self, index: int, article: _Element) -> bool:
        """Check whether a block, such as "Ingredients", is the next block's heading or its label in a table or list."""
        element = self.blocks[index].element
        if self.blocks[index].is_subheading() or element.start.tag == "dt":
            return index + 1 < element.parent.end
        if element.start.tag not in ("caption", "td", "th") or element is article:
            return False
        return index + 1 < next(
            (
                ancestor.end
                for ancestor in element.lineage()
                if ancestor.start.tag == "table"
            ),
            0,
        )

    def _is_link_box(self, index: int, article: _Element) -> bool:
        """Check whether a block is link-heavy and in a separate container, such as tags or related articles."""
        block = self.blocks[index]
        if block.slot.n_linked <= _LINK_DENSITY_THRESHOLD * block.slot.n_chars:
            return False
        container = self._box_of(block.element)
        return container is not article and container.start.tag == "div"

    def _headline(self, container: _Element) -> set[int]:
        """Find the headlines in the article, even in a header, or else the last preceding one that is not the site title."""
        if contained := {
            index
            for index in self.headlines
            if container.first <= index < container.end
        }:
            return contained
        preceding = [index for index in self.headlines if index < container.first]
        non_template = [
            index
            for index in preceding
            if not self.blocks[index].is_template(_MIN_TEMPLATE_PAGES)
        ]
        page_specific = [
            i
            for i in non_template
            if not self.in_furniture[i] or not self.blocks[i].slot.constants
        ]
        return set(page_specific[-1:]) or {
            index
            for index in (container.first - 1, container.first)
            if self._is_title(index, container)
        }

    def _is_title(self, index: int, container: _Element) -> bool:
        """Check whether a block is a non-template subheading of the container or its parent, directly or in a header."""
        if index < 0 or not self.blocks[index].is_subheading():
            return False
        block = self.blocks[index]
        containers = (container, container.parent)
        parent = block.element.parent
        is_in_header = (
            "header" in parent.start.label
            and parent.parent in containers
            and parent.parent.parent is not None
        )
        is_direct_child = parent in containers and not self.in_furniture[index]
        return (is_in_header or is_direct_child) and not block.is_template(
            _MIN_TEMPLATE_PAGES
        )


def load_page_wrapper(tokens: list[Token], serialized_wrapper: list) -> Term:
    """Load a host's wrapper for one page. Containers missing from the page cannot be aligned, so their contents are skipped."""
    labels = {token.label for token in tokens if isinstance(token, StartTag)}
    return Term.load(
        serialized_wrapper, lambda label: label in labels or _is_flow_content(label)
    )


def extract_article_text(tokens: list[Token], wrapper: Term | None) -> str:
    """Return a page's article blocks, separated by blank lines. The wrapper is mutated and cannot be reused."""
    return "\n\n".join(_Page(tokens, wrapper).article())
