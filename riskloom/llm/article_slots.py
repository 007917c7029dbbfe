"""Select the text slots of a wrapper that contain the article, using slot statistics from all pages of the site.

The article is the container with the most non-link text that varies between pages, plus any sibling containers with
similar prose. Constant text, record lists and fixed inserts are excluded. Class names only count against a container
whose content is not article-like, which matters most for single-page sites.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from riskloom.llm.html_tokens import HEADINGS, TEXT
from riskloom.llm.wrappers import GROUP, Term

# Score multipliers for text in an article element, in a container with a headline, and in a record list.
ARTICLE_FACTOR = 10
HEADLINE_FACTOR = 3
RECORD_FACTOR = 0.2

# Tags, and words in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav template".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies footer hidden masthead menu modal nav navbar newsletter pager pagination popup promo replies "
    "sidebar signup sponsored subscribe toolbar topbar widget".split()
)
# Words that can indicate boilerplate, but can also be the topic of a section of the article.
AMBIGUOUS_WORDS = frozenset(
    "alert consent copyright discussion header navigation notice related reply share sharing social sponsor".split()
)
# Tags that contain prose, and tags that only structure a longer text.
PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
PART_TAGS = frozenset(
    [GROUP, *"blockquote dd dl dt figcaption figure li ol table td th tr ul".split()]
)

_MARKING_TAGS = BOILERPLATE_TAGS | {"form"}
_MARKING_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS


class SlotFacts(NamedTuple):
    """Statistics of a slot over all pages that have it. The digests are the min and max hash of its text per page."""

    pages: int
    blocks: int
    chars: int
    link_chars: int
    low_digest: int
    high_digest: int

    @classmethod
    def pooled(cls, partial_stats: Iterable["SlotFacts"]) -> "SlotFacts":
        *counts, low_digests, high_digests = zip(*partial_stats, strict=True)
        return cls(*map(sum, counts), min(low_digests), max(high_digests))

    @property
    def is_constant(self) -> bool:
        """Whether the slot occurs on multiple pages with identical text, which indicates template content."""
        return self.pages > 1 and self.low_digest == self.high_digest

    @property
    def weight(self) -> float:
        """Mean number of non-link characters per page, heavily discounted for template content."""
        return (
            (self.chars - self.link_chars)
            / self.pages
            * (0.01 if self.is_constant else 1)
        )


class _Slot(NamedTuple):
    number: int
    ancestors: tuple[Term, ...]
    facts: SlotFacts

    @property
    def tag(self) -> str:
        return _tag(self.ancestors[-1])

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and not self.facts.is_constant

    def below(self, root: Term) -> tuple[Term, ...]:
        return self.ancestors[self.ancestors.index(root) + 1 :]


def _tag(term: Term) -> str:
    return term.label.partition(" ")[0]


def _iter_slot_ancestors(page: Term) -> Iterator[tuple[Term, ...]]:
    """Yield the ancestors of each slot, root first, with slots in document order."""
    path, depths = [], {page: 0}
    for term in page.walk():
        path[depths.pop(term) :] = [term]
        depths |= dict.fromkeys(term.children, len(path))
        if term.label == TEXT:
            yield tuple(path[:-1])


def _group_by_ancestor(slots: list[_Slot]) -> dict[Term, list[_Slot]]:
    slots_by_ancestor = {}
    for slot in slots:
        for term in slot.ancestors:
            slots_by_ancestor.setdefault(term, []).append(slot)
    return slots_by_ancestor


def _total_weight(slots: Iterable[_Slot]) -> float:
    return sum(slot.facts.weight for slot in slots)


def _mean_paragraph_length(slots: Iterable[_Slot]) -> float:
    """Return the mean length, excluding links, of paragraphs that vary between pages and are not in a record list."""
    paragraphs = [
        slot
        for slot in slots
        if slot.tag in PROSE_TAGS - HEADINGS and not slot.facts.is_constant
    ]
    stats = [slot.facts for slot in paragraphs if not _find_container(slot)[1]]
    return sum(stat.chars - stat.link_chars for stat in stats) / max(
        sum(stat.blocks for stat in stats), 1
    )


def _is_article_like(slots: list[_Slot], paragraph_length: float) -> bool:
    """Check whether the slots contain only prose, with paragraphs averaging more than half of ``paragraph_length``."""
    return (
        all(slot.tag in PROSE_TAGS | PART_TAGS for slot in slots)
        and 2 * _mean_paragraph_length(slots) > paragraph_length
    )


def _drop_boilerplate(slots: list[_Slot]) -> list[_Slot]:
    """Drop slots in containers whose markup indicates boilerplate, unless the content suggests otherwise."""

    def get_markers(term: Term) -> frozenset[str]:
        tag, *words = term.label.split()
        return _MARKING_WORDS.intersection(words) | _MARKING_TAGS.intersection([tag])

    flagged = {
        term: term_slots
        for term, term_slots in _group_by_ancestor(slots).items()
        if get_markers(term)
    }
    flagged_numbers = {
        slot.number for term_slots in flagged.values() for slot in term_slots
    }
    mean_length = _mean_paragraph_length(
        slot for slot in slots if slot.number not in flagged_numbers
    )
    page_weight = _total_weight(slots)
    after_headline = {slot.number + 1 for slot in slots if slot.is_headline}
    dropped = set()
    for term, term_slots in flagged.items():
        markers, depth = get_markers(term), term_slots[0].ancestors.index(term)
        subtree_tags = {
            _tag(inner) for slot in term_slots for inner in slot.ancestors[depth:]
        }
        wraps_main_content = (
            subtree_tags & {"main", "h1"}
            and _total_weight(term_slots) > page_weight / 2
        )
        is_only_text = not mean_length and term_slots[0].number in after_headline
        is_prose = (markers <= AMBIGUOUS_WORDS or is_only_text) and _is_article_like(
            term_slots, mean_length
        )
        if _tag(term) in BOILERPLATE_TAGS or not (wraps_main_content or is_prose):
            ancestor_tags = {_tag(outer) for outer in term_slots[0].ancestors[:depth]}
            is_article_header = markers == {"header"} and ancestor_tags & {
                "article",
                "main",
            }
            dropped.update(
                slot.number
                for slot in term_slots
                if not (is_article_header and slot.tag in PROSE_TAGS)
            )
    return [slot for slot in slots if slot.number not in dropped]


def _find_container(slot: _Slot) -> tuple[Term, bool]:
    """Return the nearest container of a slot's text block, and whether a record list lies between the two."""
    page, *ancestors = slot.ancestors
    in_records = False
    for term in reversed(ancestors):
        is_block = term is slot.ancestors[-1] and (
            slot.tag in PROSE_TAGS or term.repeated
        )
        is_layout_cell = _tag(term) == "td" and term is not slot.ancestors[-1]
        if not (
            is_block or term.repeated or _tag(term) in PART_TAGS and not is_layout_cell
        ):
            return term, in_records
        in_records |= (
            term.repeated and not is_block and _tag(term) not in (GROUP, "section")
        )
    return page, in_records


def _find_article_root(slots: list[_Slot]) -> Term:
    """Return the container with the most non-template text, within the page's ``main`` element if it has one.

    An ``article`` tag or a headline boosts a container's score. Repeated records, such as comments and teasers, are
    down-weighted. Ties go to the first container.
    """
    main_slots = next(
        (
            term_slots
            for term, term_slots in _group_by_ancestor(slots).items()
            if _tag(term) == "main"
        ),
        slots,
    )
    scores = {}
    for slot in main_slots:
        term, in_records = _find_container(slot)
        scores[term] = scores.get(term, 0.0) + slot.facts.weight * (
            RECORD_FACTOR if in_records else 1
        )
    for term, term_slots in _group_by_ancestor(main_slots).items():
        if _tag(term) == "article" and not term.repeated:
            scores[term] = ARTICLE_FACTOR * _total_weight(term_slots)
    headline_ancestors = {
        term for slot in main_slots if slot.is_headline for term in slot.ancestors[1:]
    }
    return max(
        scores,
        key=lambda term: scores[term]
        * (HEADLINE_FACTOR if term in headline_ancestors else 1),
    )


def _drop_embedded_boilerplate(slots: list[_Slot], root: Term) -> list[_Slot]:
    """Drop boilerplate containers nested in the article after its first paragraph.

    A container that is not article-like is dropped if it starts with a template heading, or if it occurs exactly once
    on most pages and has only short, bare text. Record lists after the last paragraph, such as comments without
    boilerplate markers, are also dropped.
    """

    def get_enclosing_containers(slot: _Slot) -> list[Term]:
        return [term for term in slot.below(root) if _tag(term) in ("div", "article")]

    prose_slots = [
        slot
        for slot in slots
        if slot.tag in PROSE_TAGS and not get_enclosing_containers(slot)
    ]
    first_paragraph_no = next(
        (slot.number for slot in prose_slots if slot.tag == "p"), None
    )
    if first_paragraph_no is None:
        return slots
    mean_length = _mean_paragraph_length(prose_slots)
    n_pages = max(slot.facts.pages for slot in prose_slots)
    dropped = set()
    containers = {term for slot in slots for term in get_enclosing_containers(slot)}
    for term, term_slots in _group_by_ancestor(
        [slot for slot in slots if slot.number > first_paragraph_no]
    ).items():
        tags = {slot.tag for slot in term_slots}
        first_stats = term_slots[0].facts
        is_record = (
            term.repeated
            and len(tags) > 1
            and tags.isdisjoint(HEADINGS)
            and term_slots[0].number > prose_slots[-1].number
        )
        has_template_heading = first_stats.is_constant and term_slots[0].tag in HEADINGS
        is_fixed = first_stats.blocks == first_stats.pages > max(
            n_pages / 2, 1
        ) and tags == {"div"}
        is_insert = (
            has_template_heading
            or is_fixed
            and 2 * _total_weight(term_slots) < mean_length
        )
        if term in containers and (
            is_record or is_insert and not _is_article_like(term_slots, mean_length)
        ):
            dropped.update(slot.number for slot in term_slots)
    return [slot for slot in slots if slot.number not in dropped]


def _find_article_parts(slots: list[_Slot]) -> dict[Term, list[_Slot]]:
    """Return the slots of the article's main container and of article-like siblings without boilerplate markers."""
    root = _find_article_root(slots)
    slots_by_ancestor = _group_by_ancestor(slots)
    ancestors = slots_by_ancestor[root][0].ancestors
    if _tag(root) not in ("div", "section") or not (
        mean_length := _mean_paragraph_length(slots_by_ancestor[root])
    ):
        return {root: slots_by_ancestor[root]}

    def is_continuation(term: Term) -> bool:
        is_plain_container = _tag(term) in (
            "div",
            "section",
        ) and _MARKING_WORDS.isdisjoint(term.label.split())
        return (
            is_plain_container
            and term in slots_by_ancestor
            and _is_article_like(slots_by_ancestor[term], mean_length)
        )

    return {
        term: slots_by_ancestor[term]
        for term in ancestors[ancestors.index(root) - 1].children
        if term is root or is_continuation(term)
    }


def select_article_slots(wrapper: Term, slot_stats: Sequence[SlotFacts]) -> list[int]:
    """Return the numbers of the slots in ``wrapper`` that make up the article, given the statistics of each slot.

    Within the article, link lists and constant text are dropped, unless they are plain paragraphs or headings.
    If the article has no headline of its own, the nearest preceding one is included.
    """
    slots = _drop_boilerplate(
        [
            _Slot(number, *slot)
            for number, slot in enumerate(
                zip(_iter_slot_ancestors(wrapper), slot_stats, strict=True)
            )
        ]
    )
    if not slots:
        return []
    parts = _find_article_parts(slots).items()
    candidates = [
        (slot, root)
        for root, part_slots in parts
        for slot in _drop_embedded_boilerplate(part_slots, root)
    ]
    has_variable_text = not all(slot.facts.is_constant for slot, _ in candidates)

    def is_article_content(slot: _Slot, root: Term) -> bool:
        labels = {
            term.label
            for term in slot.below(root)
            if _tag(term) not in (GROUP, "section")
        }
        is_plain = labels <= PROSE_TAGS | PART_TAGS or slot.tag in HEADINGS
        is_link_list = 2 * slot.facts.link_chars > slot.facts.chars and not (
            labels <= PROSE_TAGS or slot.tag == "h1"
        )
        return not (
            has_variable_text
            and slot.facts.is_constant
            and not is_plain
            or is_link_list
        )

    headlines = [
        slot.number
        for slot in slots
        if slot.is_headline and slot.number < candidates[0][0].number
    ]
    headlines = (
        [] if any(slot.tag == "h1" for slot, _ in candidates) else headlines[-1:]
    )
    return headlines + [
        slot.number for slot, root in candidates if is_article_content(slot, root)
    ]
