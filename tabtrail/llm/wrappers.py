"""Wrapper induction: union-free regular expressions over a site's tags and texts (after Crescenzi et al., 2001).

Each page starts as a wrapper that matches only itself. Aligning two wrappers resolves their mismatches: differing
texts become a variable slot, terms present on only one side become optional, and a recurring tag closes a repeated
group. Blocks that appear in any order become ``(a? b? c?)+``, which is still union-free. Labels are unique among
siblings, and when there are too many, the rare ones are merged into a wildcard term. Wrapper size therefore grows
with the site's distinct tag paths rather than its page count.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import xxhash

from tabtrail.llm.markup import BOILERPLATE_MARKER, TEXT, Node, to_wildcard_label

# Above this many sibling labels, at most half this number are kept and the rest become wildcards.
CROWDED_LABELS = 64


class Group(NamedTuple):
    """Consecutive terms, keyed by label, that share one quantifier."""

    terms: dict[str, Term]
    optional: bool = False
    repeated: bool = False


class Term(NamedTuple):
    """An element and the expression for its children, or a text node and the statistics for its position."""

    body: tuple[Group, ...] = ()
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    """Hash of the text shared by all occurrences. A text term without one is a variable slot."""
    witness: int | None = None
    """Hash of the source article, if all occurrences come from the same one."""

    @property
    def is_template(self) -> bool:
        """Whether the text at this position is constant across different articles."""
        return self.literal is not None and self.witness is None


def unify(left: Term, right: Term) -> Term:
    """Merge two terms into one that matches everything either of them matches."""
    return Term(
        (
            _simplify_groups(_align_groups(left.body, right.body))
            if left.body or right.body
            else ()
        ),
        left.occurrences + right.occurrences,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        left.literal if left.literal == right.literal else None,
        left.witness if left.witness == right.witness else None,
    )


def _groups_overlap(left: Group, right: Group) -> bool:
    return not left.terms.keys().isdisjoint(right.terms)


def _merge_groups(left: Group, right: Group) -> Group:
    terms = dict(left.terms)
    for label, term in right.terms.items():
        terms[label] = unify(terms[label], term) if label in terms else term
    return Group(
        terms, left.optional or right.optional, left.repeated or right.repeated
    )


def _align_groups(left: Iterable[Group], right: Iterable[Group]) -> Iterator[Group]:
    """Align two group sequences, marking mismatches as optional and deferring a left group that matches later."""
    left_queue = deque(left)
    right_queue = deque(right)
    while left_queue or right_queue:
        if (
            left_queue
            and right_queue
            and _groups_overlap(left_queue[0], right_queue[0])
        ):
            yield _merge_groups(left_queue.popleft(), right_queue.popleft())
        else:
            advance_right = not left_queue or any(
                _groups_overlap(left_queue[0], group) for group in right_queue
            )
            yield (right_queue if advance_right else left_queue).popleft()._replace(
                optional=True
            )


def _collapse_repeats(groups: Iterable[Group]) -> tuple[Group, ...]:
    """Collapse everything from a label's first occurrence through its recurrence into one repeated group."""
    collapsed: list[Group] = []
    seen: set[str] = set()
    for group in groups:
        if not seen.isdisjoint(group.terms):
            start = next(
                i
                for i, earlier in enumerate(collapsed)
                if _groups_overlap(earlier, group)
            )
            span = [*collapsed[start:], group]
            del collapsed[start:]
            group = Group(
                reduce(_merge_groups, span).terms,
                all(member.optional for member in span),
                True,
            )
        seen.update(group.terms)
        collapsed.append(group)
    return tuple(collapsed)


def _generalize_rare_labels(groups: tuple[Group, ...]) -> Iterator[Group]:
    """Replace all but the most frequently recurring labels with wildcards."""
    counts = Counter(
        {
            label: term.occurrences
            for group in groups
            for label, term in group.terms.items()
        }
    )
    common = {
        label
        for label, occurrences in counts.most_common(CROWDED_LABELS // 2)
        if occurrences > 1
    }
    for group in groups:
        members = (
            {label if label in common else to_wildcard_label(label): term}
            for label, term in group.terms.items()
        )
        yield reduce(
            _merge_groups, (group._replace(terms=member) for member in members)
        )


def _simplify_groups(groups: Iterable[Group]) -> tuple[Group, ...]:
    """Collapse repeated labels, then generalize rare ones if too many labels remain."""
    collapsed = _collapse_repeats(groups)
    too_many_labels = sum(len(group.terms) for group in collapsed) > CROWDED_LABELS
    return (
        _collapse_repeats(_generalize_rare_labels(collapsed))
        if too_many_labels
        else collapsed
    )


def _find_main_text(node: Node, is_boilerplate: bool = False) -> tuple[bool, int, str]:
    """Return ``(is_content, length, text)`` for the longest text, preferring text outside boilerplate."""
    candidates = (
        _find_main_text(
            child, is_boilerplate or child.label.endswith(BOILERPLATE_MARKER)
        )
        for child in node.children
    )
    return max(
        candidates,
        default=(bool(node.text) and not is_boilerplate, len(node.text), node.text),
    )


def infer_page_wrapper(page: Node) -> Term:
    """Infer the wrapper of a single page. Pages with the same main text count as duplicates of one article."""
    article_hash = xxhash.xxh3_64_intdigest(_find_main_text(page)[-1].encode())

    def build_term(node: Node) -> Term:
        if node.tag == TEXT:
            return Term(
                (),
                1,
                len(node.text),
                node.link_chars,
                xxhash.xxh3_64_intdigest(node.text.encode()),
                article_hash,
            )
        return Term(
            _simplify_groups(
                [Group({child.label: build_term(child)}) for child in node.children]
            )
        )

    return build_term(page)


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON."""
    return json.dumps(wrapper, separators=(",", ":"))


def loads(stored: str) -> Term:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""

    def parse_term(body: list, *stats: int | None) -> Term:
        groups = (
            Group(
                {label: parse_term(*fields) for label, fields in terms.items()}, *flags
            )
            for terms, *flags in body
        )
        return Term(tuple(groups), *stats)

    return parse_term(*json.loads(stored))


def pattern(wrapper: Term) -> str:
    """Format a wrapper for display. ``#text`` is a variable slot, ``#fixed`` is constant, and ``.*`` is a wildcard."""

    def format_term(label: str, term: Term) -> str:
        if label == TEXT:
            return TEXT if term.literal is None else "#fixed"
        return f"<{label}>{pattern(term)}</>"

    def format_group(group: Group) -> str:
        members = [format_term(*member) for member in group.terms.items()]
        body = (
            members[0]
            if len(members) == 1
            else " ".join(f"({member})?" for member in members)
        )
        quantifier = [["", "+"], ["?", "*"]][group.optional][group.repeated]
        return f"({body}){quantifier}" if quantifier else body

    return " ".join(map(format_group, wrapper.body))
