"""Wrapper induction: infer page templates as union-free regular expressions by aligning token streams.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as a wrapper that matches
only itself, and aligning two wrappers produces one that matches the pages of both. Text mismatches
become slots. On tag mismatches, consecutive repeats become a repeated group, and any remaining
unmatched terms become optional. Because wrappers can be merged, a host's pages can be aligned in
parallel tasks. Tasks see a host's layouts in different orders, so elements with the same name are
matched even when they appear out of order.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence, Set
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from zlib import crc32

from weirgate.llm.html_tokens import Block, StartTag, Token

TEXT = "#text"

_MAX_GROUP_LENGTH = 4
_MAX_ALIGNMENT_SIZE = 100_000
"""Above this many sibling pairs, match by occurrence rank instead of by longest matching blocks."""


def text_hash(text: str) -> int:
    return crc32(text.encode())


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node: an element with children, a group of terms with a parenthesized label, or a text slot."""

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    n_pages: int = 1
    n_chars: int = 0
    n_linked: int = 0
    constants: Set[int] = frozenset()
    """Hashes of the texts that appear in this slot on all of its pages."""
    blocks: Sequence[int] = ()
    """Indices of the current page's blocks in this slot. Not serialized."""

    def dump(self) -> list:
        flags = [int(self.optional), int(self.repeated)]
        children = [child.dump() for child in self.children]
        return [
            self.label,
            children,
            *flags,
            self.n_pages,
            self.n_chars,
            self.n_linked,
            sorted(self.constants),
        ]

    @staticmethod
    def load(
        serialized: list, is_needed: Callable[[str], bool] = lambda _: True
    ) -> "Term":
        """Deserialize a term. Terms that fail ``is_needed`` keep only the direct children that define their shape."""
        label, children, *counts, constants = serialized
        if children and not is_needed(label):
            children = [[child[0], [], *child[2:]] for child in children]
        return Term(
            label,
            [Term.load(child, is_needed) for child in children],
            *counts,
            set(constants),
        )

    def terms(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        nodes = [self]
        for term in nodes:
            nodes += term.children
        return nodes

    def __str__(self) -> str:
        """Format as an expression such as ``<ul>(<li>#text</li>)+</ul>``, with ``#fixed`` for constant text."""
        body = "".join(map(str, self.children))
        if self.label == TEXT:
            body = "#fixed" if self.constants else TEXT
        elif not self.label.startswith("("):
            body = f"<{self.label}>{body}</{self.label}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


_Pair = tuple[Term | None, Term | None]


def build_page_wrapper(tokens: list[Token]) -> Term:
    stack, n_blocks = [Term("()")], 0
    for token in tokens:
        if isinstance(token, Block):
            slot = Term(
                TEXT,
                [],
                False,
                False,
                1,
                len(token.text),
                token.n_linked,
                {text_hash(token.text)},
                [n_blocks],
            )
            stack[-1].children.append(slot)
            n_blocks += 1
        elif isinstance(token, StartTag):
            stack.append(Term(token.label))
            stack[-2].children.append(stack[-1])
        else:
            stack.pop()
    return stack[0]


def absorb(term: Term, other: Term, same_pages: bool = False) -> Term:
    """Merge ``other`` into ``term`` in place so that it matches both. ``other`` must not be reused.

    Set ``same_pages`` when the two terms are repetitions within the same pages rather than from different pages.
    """
    if term.label == TEXT:
        if not same_pages:
            term.constants &= other.constants
        elif term.n_pages == other.n_pages:
            term.constants |= other.constants
        elif term.n_pages < other.n_pages:
            term.constants = other.constants
        term.n_chars += other.n_chars
        term.n_linked += other.n_linked
        term.blocks = term.blocks or []
        term.blocks += other.blocks
    else:
        term.children = _align(term.children, other.children, same_pages)
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.n_pages = (
        max(term.n_pages, other.n_pages) if same_pages else term.n_pages + other.n_pages
    )
    return term


def _label(term: Term) -> str:
    return term.label


def _structure_key(term: Term) -> tuple:
    """Return a key that distinguishes same-label elements, such as unnamed layout containers, by their child labels."""
    return term.label, *sorted({child.label for child in term.children})


def _constant_text_key(term: Term) -> tuple | Term:
    """Return a key that is equal for terms with the same label and the same non-empty set of constant texts."""
    constants = frozenset().union(*(node.constants for node in term.terms()))
    return (term.label, constants) if constants else term


def _align(terms: list[Term], other: list[Term], same_pages: bool) -> list[Term]:
    def labels_match() -> bool:
        return len(terms) == len(other) and all(
            left.label == right.label for left, right in zip(terms, other)
        )

    if not labels_match():
        terms, other = _collapse_repeats(terms), _collapse_repeats(other)
        terms, other = _group_single_occurrences(
            terms, other
        ), _group_single_occurrences(other, terms)
        if not labels_match():
            anchors = (
                [_constant_text_key]
                if len(terms) * len(other) > _MAX_ALIGNMENT_SIZE
                else []
            )
            return _merge_pairs(
                list(_match_terms(terms, other, [*anchors, _structure_key, _label])),
                same_pages,
            )
    return [absorb(left, right, same_pages) for left, right in zip(terms, other)]


def _match_terms(
    terms: list[Term], other: list[Term], key_fns: list[Callable]
) -> Iterator[_Pair]:
    """Pair terms by the first key function, then match the gaps by the next. Unmatched terms are paired with None."""
    if not (key_fns and terms and other):
        yield from ((term, None) for term in terms)
        yield from ((None, term) for term in other)
        return
    start = other_start = 0
    for pos, other_pos, length in _find_matching_blocks(
        list(map(key_fns[0], terms)), list(map(key_fns[0], other))
    ):
        yield from _match_terms(
            terms[start:pos], other[other_start:other_pos], key_fns[1:]
        )
        start = pos + length
        other_start = other_pos + length
        yield from zip(terms[pos:start], other[other_pos:other_start])


def _find_matching_blocks(keys: list, other: list) -> list[tuple[int, int, int]]:
    """Return ``(start, other_start, length)`` for each matching block in order, followed by a zero-length sentinel.

    For long lists, pair the n-th occurrences of each key and keep the largest set of non-crossing pairs
    (a longest increasing subsequence).
    """
    if len(keys) * len(other) <= _MAX_ALIGNMENT_SIZE:
        return SequenceMatcher(None, keys, other, autojunk=False).get_matching_blocks()
    positions = defaultdict(deque)
    for pos, key in enumerate(other):
        positions[key].append(pos)
    matches = {
        positions[key].popleft(): pos
        for pos, key in enumerate(keys)
        if positions.get(key)
    }
    tails, predecessors = [-1], {}
    for pos in matches:
        length = bisect_left(tails, pos)
        predecessors[pos], tails[length : length + 1] = tails[length - 1], [pos]
    blocks, pos = [(len(keys), len(other), 0)], tails[-1]
    while pos >= 0:
        blocks.append((matches[pos], pos, 1))
        pos = predecessors[pos]
    return blocks[::-1]


def _merge_pairs(pairs: list[_Pair], same_pages: bool) -> list[Term]:
    """Merge each pair into one term. Unmatched terms become optional, and are merged if they share a name."""
    unmatched_by_label, terms = defaultdict(deque), []
    for left, right in pairs:
        if not right and "." in left.label:
            unmatched_by_label[left.label].append(left)
    for left, right in pairs:
        if left and right:
            terms.append(absorb(left, right, same_pages))
        elif right and unmatched_by_label.get(right.label):
            absorb(unmatched_by_label[right.label].popleft(), right, same_pages)
        else:
            terms.append(left or right)
            terms[-1].optional = True
    return terms


def _make_group_term(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    return Term(
        f"({' '.join(map(_label, terms))})",
        terms,
        n_pages=max(term.n_pages for term in terms),
    )


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a pattern into one repeated term, shortest patterns first."""
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * width:
            break
        keys = list(map(_structure_key, terms))
        collapsed = []
        start = 0
        while start < len(terms):
            term = terms[start]
            end = start + 1
            pattern = keys[start : start + width]
            if pattern == keys[start + width : start + 2 * width]:
                term = _make_group_term(terms[start : start + width])
                end = start + width
                while pattern == keys[end : end + width]:
                    absorb(
                        term,
                        _make_group_term(terms[end : end + width]),
                        same_pages=True,
                    )
                    end += width
                term.repeated = True
            collapsed.append(term)
            start = end
        terms = collapsed
    return terms


def _group_single_occurrences(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group single occurrences of the patterns that repeat in ``other_terms``, so that they can be paired."""
    patterns = sorted(
        {
            tuple(map(_label, term.children))
            for term in other_terms
            if term.label.startswith("(")
        }
        - {()}
    )
    if not patterns:
        return terms
    labels, grouped, start = tuple(map(_label, terms)), [], 0
    while start < len(terms):
        width = next(
            (
                len(pattern)
                for pattern in patterns
                if labels[start : start + len(pattern)] == pattern
            ),
            1,
        )
        grouped.append(_make_group_term(terms[start : start + width]))
        start += width
    return grouped


def reset_page_state(wrapper: Term) -> int:
    """Clear the current page's block indices and return the size in terms, counting a slot once per constant hash."""
    size = 0
    for term in wrapper.terms():
        term.blocks = ()
        size += len(term.constants) or 1
    return size
