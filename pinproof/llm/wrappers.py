"""Wrapper induction with union-free regular expressions (Crescenzi et al., VLDB 2001).

A page's token stream is its initial wrapper. Two wrappers are generalised into one by aligning
them level by level. A text mismatch turns a constant into a slot. On a tag mismatch, a sequence
that repeats its neighbour becomes a repeated group, and any other sequence becomes optional.
Generalisation is a binary operation, so a host's pages can be combined with a tree reduction.
"""

import heapq
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterator
from functools import lru_cache, reduce
from itertools import accumulate
from operator import attrgetter

import numpy as np

from pinproof.llm.html_tokens import TEXT, Term, walk

# Larger alignment score matrices are computed in chunks, with identical results.
_SCORES_IN_MEMORY = 4_000_000

Slots = dict[Term, Term]


def digest(block: Term) -> int:
    """Return the CRC32 checksum that represents a block's text in a slot."""
    return zlib.crc32(block.text.encode())


def induce_page_wrapper(page: Term) -> tuple[Term, Slots]:
    """Return the wrapper for one page and a mapping from its text blocks to their slots."""
    slot_map: Slots = {}
    subtrees: Slots = {}
    for term in reversed(list(walk(page))):
        if term.key == TEXT:
            slot = Term(
                TEXT, chars=term.chars, link_chars=term.link_chars, digest=digest(term)
            )
            subtrees[term] = slot_map[term] = slot
            continue
        children = _collapse_repeats(
            [subtrees.pop(child) for child in term.children], slot_map
        )
        if named_keys := [child.key for child in children if " " in child.key]:
            key_counts = Counter(named_keys)
            for child in children:
                child.unique = key_counts[child.key] == 1
        subtrees[term] = Term(term.key, children)
    for term in reversed(slot_map):
        slot_map[term] = slot_map.get(slot_map[term], slot_map[term])
    return subtrees[page], slot_map


def generalise(wrapper: Term, other: Term) -> Term:
    """Extend ``wrapper`` in place to match the pages of ``other``, which must not be reused."""
    _unify(wrapper, other, None)
    return wrapper


def pruned(wrapper: Term) -> Term:
    """Finalise a host's wrapper in place by removing terms that occur on only one page.

    Such terms add nothing to that page's own wrapper. If sibling order has split a unique element
    across several positions, its occurrences are merged first so that all its pages are counted.
    """
    for term in walk(wrapper):
        merged_children: dict[str | Term, Term] = {}
        for child in term.children:
            first = merged_children.setdefault(
                child.key if child.unique else child, child
            )
            if first is not child:
                _unify(first, child, None)
        term.children = [child for child in merged_children.values() if child.pages > 1]
    return wrapper


def without(wrapper: Term, keys: Container[str]) -> Term:
    """Remove the terms with the given keys in place and return the wrapper."""
    for term in walk(wrapper):
        term.children = [child for child in term.children if child.key not in keys]
    return wrapper


def align_slots(page_wrapper: Term, wrapper: Term) -> Iterator[tuple[Term, Term]]:
    """Yield pairs of aligned slots from ``page_wrapper`` and ``wrapper``."""
    stack = [(wrapper, page_wrapper)]
    while stack:
        host_term, page_term = pair = stack.pop()
        if page_term.key == TEXT:
            yield page_term, host_term
            continue
        page_unique = {term.key: term for term in page_term.children if term.unique}
        matched = {
            term.key: term
            for term in host_term.children
            if term.unique and term.key in page_unique
        }
        remaining = (
            [term for term in parent.children if term.key not in matched]
            for parent in pair
        )
        stack += [(matched[key], page_unique[key]) for key in matched]
        stack += filter(all, _align(*remaining))


def format_wrapper(wrapper: Term) -> str:
    """Render a wrapper, e.g. ``<ul>(<li>#text</li>)+</ul>``, with ``#same`` for constant text."""
    parts, stack = [], [wrapper]
    while stack:
        if isinstance(term := stack.pop(), str):
            parts.append(term)
            continue
        start = end = ""
        if term.key == TEXT:
            start = TEXT if term.digest is None or term.pages == 1 else "#same"
        elif not _is_group(term):
            start, end = f"<{term.key}>", f"</{term.tag}>"
        if quantifier := ("", "?", "+", "*")[term.optional + 2 * term.repeated]:
            start, end = f"({start}", f"{end}){quantifier}"
        stack += [end, *reversed(term.children), start]
    return "".join(parts)


def to_json(wrapper: Term) -> str:
    """Serialize the terms as a flat pre-order list with child counts, avoiding deep nesting."""
    get_fields = attrgetter(
        "optional", "repeated", "pages", "chars", "link_chars", "digest", "unique"
    )
    records = [
        [term.key, len(term.children), *get_fields(term)] for term in walk(wrapper)
    ]
    return json.dumps(records, separators=(",", ":"))


def from_json(stored: str) -> Term:
    stack: list[Term] = []
    for key, num_children, *fields in reversed(json.loads(stored)):
        stack.append(Term(key, [stack.pop() for _ in range(num_children)], *fields))
    return stack.pop()


def _unify(target: Term, other: Term, slot_map: Slots | None) -> None:
    """Merge ``other`` into ``target``. Passing ``slot_map`` means both come from the same pages."""
    stack = [(target, other)]
    same_pages = slot_map is not None
    while stack:
        target, other = stack.pop()
        target.pages = (
            max(target.pages, other.pages) if same_pages else target.pages + other.pages
        )
        target.optional |= other.optional
        target.repeated |= other.repeated
        target.unique &= other.unique
        if target.key == TEXT:
            target.chars += other.chars
            target.link_chars += other.link_chars
            target.digest = target.digest if target.digest == other.digest else None
            if same_pages:
                slot_map[other] = target
            continue

        children = []
        for left, right in _align(target.children, other.children):
            children.append(left or right)
            if left and right:
                stack.append((left, right))
            else:
                children[-1].optional = True
                children[-1].unique &= not same_pages
        target.children = children


def _align(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing unmatched terms with ``None``."""
    if [term.key for term in left] == [term.key for term in right]:
        return list(zip(left, right))
    common_keys = {term.key for term in left} & {term.key for term in right}
    left_indices = [i for i, term in enumerate(left) if term.key in common_keys]
    right_indices = [j for j, term in enumerate(right) if term.key in common_keys]
    pairs, i, j = [], 0, 0
    for row, column in _find_best_alignment(
        [left[n] for n in left_indices], [right[n] for n in right_indices]
    ):
        pairs += _interleave_unmatched(
            left[i : left_indices[row]], right[j : right_indices[column]]
        )
        pairs.append((left[left_indices[row]], right[right_indices[column]]))
        i, j = left_indices[row] + 1, right_indices[column] + 1
    return pairs + _interleave_unmatched(left[i:], right[j:])


def _interleave_unmatched(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Interleave unmatched terms by key so that partial wrappers order layouts consistently."""
    left_only = [(term, None) for term in left]
    right_only = [(None, term) for term in right]
    if not (left_only and right_only):
        return left_only or right_only
    return list(
        heapq.merge(left_only, right_only, key=lambda pair: (pair[0] or pair[1]).key)
    )


def _find_best_alignment(left: list[Term], right: list[Term]) -> list[tuple[int, int]]:
    """Return ordered index pairs of terms with equal keys, preferring those with similar children.

    A pair with the same leading text outweighs all pairs without it, so the template's constant
    blocks align no matter how much variable text lies between them.
    """
    indices_by_key = defaultdict(list)
    for j, term in enumerate(right):
        indices_by_key[term.key].append(j)
    shapes = [_shape(term)[1] for term in right]
    # Variable text has no digest and becomes NaN, which never compares equal.
    leading_digests = np.array([_leading_text_digest(term) for term in right], float)

    @lru_cache(maxsize=64)
    def score_candidates(
        key: str, shape: frozenset[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = (shapes[j] for j in indices_by_key[key])
        similarities = [
            (len(shape & other) + 1) / (len(shape | other) + 1) for other in candidates
        ]
        return np.array(indices_by_key[key]), np.array(similarities)

    def compute_next_row(prev_row: np.ndarray, term: Term) -> np.ndarray:
        columns, match_scores = score_candidates(*_shape(term))
        if (leading_digest := _leading_text_digest(term)) is not None:
            match_scores = match_scores + len(right) * (
                leading_digests[columns] == leading_digest
            )
        row = prev_row.copy()
        row[columns + 1] = prev_row[columns] + match_scores
        return np.maximum.accumulate(np.maximum(row, prev_row))

    rows = _iter_score_rows_reversed(np.zeros(len(right) + 1), left, compute_next_row)
    pairs, row, j = [], next(rows), len(right)
    for i, prev_row in zip(reversed(range(len(left))), rows):
        j = int(row.searchsorted(row[j]))
        if row[j] != prev_row[j]:
            j -= 1
            pairs.append((i, j))
        row = prev_row
    return pairs[::-1]


def _iter_score_rows_reversed(
    first_row: np.ndarray,
    terms: list[Term],
    compute_next_row: Callable[[np.ndarray, Term], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield the rows of the alignment score matrix in reverse, ending with ``first_row``."""
    if len(terms) < 2 or len(terms) * len(first_row) <= _SCORES_IN_MEMORY:
        yield from reversed(
            list(accumulate(terms, compute_next_row, initial=first_row))
        )
        return
    head = terms[: len(terms) // 2]
    tail = terms[len(terms) // 2 :]
    yield from _iter_score_rows_reversed(
        reduce(compute_next_row, head, first_row), tail, compute_next_row
    )
    yield from _iter_score_rows_reversed(first_row, head[:-1], compute_next_row)


def _collapse_repeats(terms: list[Term], slot_map: Slots) -> list[Term]:
    """Collapse consecutive copies of a subsequence into a single repeated term."""
    shapes = None
    for period in range(1, len(terms) // 2 + 1):
        shapes = shapes or [_shape(term) for term in terms]
        if not _has_tandem_repeat(shapes, period):
            continue
        collapsed, start = [], 0
        while start < len(terms):
            unit, end = terms[start : start + period], start + period
            while shapes[start : start + period] == shapes[end : end + period]:
                for target, duplicate in zip(unit, terms[end : end + period]):
                    _unify(target, duplicate, slot_map)
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
            else:
                group = Term(f"({','.join(term.tag for term in unit)})", unit)
                collapsed.append(group if period > 1 else unit[0])
                collapsed[-1].repeated, start = True, end
        terms, shapes = collapsed, None
    return terms


def _has_tandem_repeat(shapes: list, period: int) -> bool:
    """Check whether any subsequence of length ``period`` is immediately followed by a copy.

    Any such subsequence includes an index divisible by ``period``, so only those are probed.
    """
    for probe in range(0, len(shapes) - period, period):
        start = stop = probe
        while stop + period < len(shapes) and shapes[stop] == shapes[stop + period]:
            stop += 1
        while start and shapes[start - 1] == shapes[start - 1 + period]:
            start -= 1
        if stop - start >= period:
            return True
    return False


def _shape(term: Term) -> tuple[str, frozenset[str]]:
    return term.key, frozenset([child.key for child in term.children])


def _leading_text_digest(term: Term) -> int | None:
    """Return the digest of a term's leading text if it is constant, otherwise ``None``."""
    while term.children:
        term = term.children[0]
    return term.digest


def _is_group(term: Term) -> bool:
    return term.key[0] == "("
