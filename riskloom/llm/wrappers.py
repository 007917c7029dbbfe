"""Wrapper induction: infer union-free regular expressions for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialized from one page and aligned with each remaining page. Text nodes become slots. Terms present on
only one side become a repeated group if they match their neighbour, and optional otherwise.
"""

from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import count, takewhile
from typing import Any

from riskloom.llm.html_tokens import CLOSE, TEXT

GROUP, REPEATED, OPTIONAL = "#group", "+", "?"
# Unnamed layout elements. Adjacent ones form a repeated group only if their count varies between pages.
LAYOUT_LABELS = frozenset(["div", "td", "tr", "table"])


@dataclass(eq=False)
class Term:
    """A wrapper tree node: an element, a text slot, or a ``GROUP``. ``members`` identifies what was merged into it."""

    label: str
    children: list["Term"] = field(default_factory=list)
    members: list = field(default_factory=list)
    repeated: bool = False
    optional: bool = False

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def slots(self) -> list["Term"]:
        """Return the text slots in document order."""
        return [term for term in self.walk() if term.label == TEXT]

    def tokens(self) -> Iterator[str]:
        """Serialize the children to the token format that ``parse`` reads."""
        stack: list[Term | str] = self.children[::-1]
        while stack:
            if isinstance(item := stack.pop(), Term):
                stack += (
                    [OPTIONAL] * item.optional
                    + [REPEATED] * item.repeated
                    + [CLOSE] * (item.label != TEXT)
                )
                stack += [*reversed(item.children), item.label]
            else:
                yield item


def parse(tokens: Iterable[str]) -> Term:
    """Parse ``tokens`` into a term tree. Each slot's ``members`` contains its own index."""
    stack, slot_ids = [Term("body")], count()
    for token in tokens:
        siblings = stack[-1].children
        if token == CLOSE:
            stack.pop()
        elif token == REPEATED:
            siblings[-1].repeated = True
        elif token == OPTIONAL:
            siblings[-1].optional = True
        elif token == TEXT:
            siblings.append(Term(TEXT, members=[next(slot_ids)]))
        else:
            siblings.append(Term(token))
            stack.append(siblings[-1])
    return stack[0]


def collapse_repeated_groups(page: Term) -> Term:
    """Collapse repetitions within a single page, such as consecutive paragraphs, into repeated groups."""
    for term in reversed([term for term in page.walk() if len(term.children) > 1]):
        term.children = _run_trampoline(_collapse_tandem_repeats(term.children))
    return page


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` in place to also match ``sample``, which is mutated and must not be reused."""
    return _run_trampoline(_merge(wrapper, sample))


def _run_trampoline(generator: Generator) -> Any:
    """Run a generator that yields sub-generators and is sent their results, avoiding the recursion limit."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _merge(wrapper: Term, sample: Term) -> Generator[Generator, Any, Term]:
    wrapper.members += sample.members
    wrapper.repeated |= sample.repeated
    wrapper.optional |= sample.optional
    if wrapper.label == TEXT:
        return wrapper
    merged = []
    left_terms = _wrap_matching_groups(wrapper.children, sample.children)
    right_terms = _wrap_matching_groups(sample.children, wrapper.children)
    for left, right in _align(left_terms, right_terms, (_term_signature, _term_key)):
        if not (left and right):
            (left or right).optional = True
        merged.append((yield _merge(left, right)) if left and right else left or right)
    wrapper.children = (
        (yield _collapse_tandem_repeats(merged)) if len(merged) > 1 else merged
    )
    return wrapper


def _term_key(term: Term) -> Hashable:
    return tuple(map(_term_key, term.children)) if term.label == GROUP else term.label


def _term_signature(term: Term, depth: int = 2) -> Hashable:
    """Return the term's key and the set of its children's signatures, down to ``depth`` levels."""
    return _term_key(term), depth and frozenset(
        _term_signature(child, depth - 1) for child in term.children
    )


def _align(
    left: list[Term], right: list[Term], key_funcs: Sequence[Callable[[Term], Hashable]]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align terms by the first key function, then the gaps by the next. Unmatched terms are paired with ``None``."""
    if not (key_funcs and left and right):
        yield from [(term, None) for term in left] + [(None, term) for term in right]
        return
    left_keys = list(map(key_funcs[0], left))
    right_keys = list(map(key_funcs[0], right))
    if left_keys == right_keys:
        yield from zip(left, right, strict=True)
        return
    prefix_len = len(
        list(
            takewhile(
                lambda pair: pair[0] == pair[1],
                zip(left_keys, right_keys, strict=False),
            )
        )
    )
    yield from zip(left[:prefix_len], right[:prefix_len], strict=True)
    left, right = left[prefix_len:], right[prefix_len:]
    for tag, i1, i2, j1, j2 in SequenceMatcher(
        None, left_keys[prefix_len:], right_keys[prefix_len:], autojunk=False
    ).get_opcodes():
        yield from _align(
            left[i1:i2], right[j1:j2], key_funcs if tag == "equal" else key_funcs[1:]
        )


def _wrap_matching_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Wrap each run of ``terms`` that matches a group in ``other_terms`` in its own ``GROUP``."""
    group_keys = {_term_key(term) for term in other_terms if term.label == GROUP}
    if not group_keys:
        return terms
    grouped = []
    periods = sorted(set(map(len, group_keys)))
    for term in terms:
        grouped.append(term)
        for period in periods:
            if tuple(map(_term_key, grouped[-period:])) in group_keys:
                grouped[-period:] = [Term(GROUP, grouped[-period:])]
    return grouped


def _is_repetition(
    earlier: list[Term], later: list[Term], known_to_repeat: bool
) -> bool:
    if [term.label for term in earlier] != [term.label for term in later]:
        return False
    may_repeat = known_to_repeat or any(map(_is_list_candidate, earlier + later))
    return may_repeat and list(map(_term_signature, earlier)) == list(
        map(_term_signature, later)
    )


def _is_list_candidate(term: Term) -> bool:
    return term.optional or term.repeated or term.label not in LAYOUT_LABELS


def _collapse_tandem_repeats(
    terms: list[Term],
) -> Generator[Generator, Any, list[Term]]:
    """Merge adjacent matching runs of terms, of any length, into a single repeated term or group."""
    collapsed, n_trailing_layout, group_periods = [], 0, set()
    for term in terms:
        collapsed.append(term)
        n_trailing_layout = 0 if _is_list_candidate(term) else n_trailing_layout + 1
        repeat_periods = (
            p
            for p in range(n_trailing_layout // 2 + 1, len(collapsed) // 2 + 1)
            if _labels_repeat(collapsed, p)
        )
        for period in sorted(
            {*repeat_periods, *(p for p in group_periods if p < len(collapsed))}
        ):
            later = collapsed[-period:]
            preceding = collapsed[-period - 1]
            extends_group = preceding.label == GROUP and _is_repetition(
                preceding.children, later, True
            )
            earlier = [preceding] if extends_group else collapsed[-2 * period : -period]
            if extends_group or _is_repetition(earlier, later, False):
                collapsed[-period - len(earlier) :], n_trailing_layout = [
                    (yield _merge_repetition(earlier, later))
                ], 0
                break
        if collapsed[-1].label == GROUP:
            group_periods.add(len(collapsed[-1].children))
    return collapsed


def _labels_repeat(terms: list[Term], period: int) -> bool:
    return all(
        terms[-offset].label == terms[-offset - period].label
        for offset in range(1, period + 1)
    )


def _merge_repetition(
    earlier: list[Term], later: list[Term]
) -> Generator[Generator, Any, Term]:
    all_optional = all(term.optional for term in earlier + later)
    for term in earlier + later:
        term.optional = False
    merged = yield _merge(
        *(run[0] if len(run) == 1 else Term(GROUP, run) for run in (earlier, later))
    )
    merged.repeated, merged.optional = True, all_optional
    return merged
