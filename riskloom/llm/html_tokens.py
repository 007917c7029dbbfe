"""Tokenize HTML into a balanced stream of block-level tokens and the text blocks between them."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT, CLOSE = "#text", "/"

# Block-level elements, line-break elements, and void elements (which have no end tag).
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td "
    "template th tr ul".split()
)
LINE_BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SUBHEADINGS = HEADINGS - {"h1"}
# Inline elements whose content is not body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
# Elements with optional end tags: tag -> (open elements it implicitly closes, ancestors that bound the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Modifier classes, which describe a state or topic rather than the element's purpose.
_MODIFIER = re.compile(
    r"(?:has|with|no|is|tag|category)[-_]|.*[-_](?:open|closed|enabled|disabled|allowed)\Z"
)
# Headings that identify their container as a widget as reliably as a class name would.
_WIDGET_TITLE = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|share(?: this)?|advertisement",
    re.IGNORECASE,
)
_NAME_PART = re.compile("[A-Z]?[a-z0-9]+|[A-Z0-9]+")


class Block(NamedTuple):
    """A text block, with character references decoded and whitespace collapsed, and the length of its link text."""

    text: str
    link_chars: int


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(markup)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_display_none = _NOT_DISPLAYED.search(attrs.get("style", "")) is not None
    return (
        has_display_none
        or "hidden" in attrs
        or attrs.get("aria-hidden", "").lower() == "true"
    )


def _build_element_label(tag: str, raw_attrs: str) -> str:
    """Return the tag followed by the words in its class, id and role, omitting serial numbers and modifier classes."""
    if not raw_attrs:
        return tag
    attrs = _parse_attributes(raw_attrs)
    names = [
        re.sub(r"\d+", "-", attrs.get("id", "")),
        *(attrs.get(key, "") for key in ("class", "role", "itemprop")),
    ]
    names = [name for name in " ".join(names).split() if not _MODIFIER.match(name)]
    words = {
        part.lower()
        for name in names
        for part in _NAME_PART.findall(name)
        if not part.isdigit()
    }
    return " ".join([tag, *sorted(words | {"hidden"} if _is_hidden(attrs) else words)])


def _depth_after_implied_ends(stack: list[str], tag: str) -> int:
    """Return the stack depth after closing any elements that the start of ``tag`` implicitly ends."""
    tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, (None, None))
    for depth in reversed(range(len(stack)) if tags_to_close else ()):
        if stack[depth] in tags_to_close:
            return depth
        if stack[depth] in scope_tags:
            break
    return len(stack) - bool(stack and (stack[-1] == "p" or stack[-1] in HEADINGS))


def tokenize(html: str) -> tuple[tuple[str, ...], list[Block]]:
    """Return a page's tokens (element labels, ``CLOSE`` and ``TEXT``) and one block per ``TEXT`` token.

    Missing end tags are inserted and unmatched ones are ignored. There is no limit on nesting depth.
    """
    tokens, blocks, stack, text_buffer = [], [], [], []
    link_chars, in_link, skipped_tag, open_counts = 0, False, None, Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            is_container_title = (
                len(stack) > 1
                and stack[-1] in SUBHEADINGS
                and {TEXT, CLOSE}.isdisjoint(tokens[-2:])
            )
            if is_container_title and _WIDGET_TITLE.fullmatch(text):
                tokens[-2] += " widget"
            tokens.append(TEXT)
            blocks.append(Block(text, min(link_chars, len(text))))
        text_buffer.clear()
        link_chars = 0

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            tokens.append(CLOSE)
            open_counts[stack.pop()] -= 1

    parts = [None, None, None, *_MARKUP.split(html)]
    for closing, tag, raw_attrs, text in zip(
        parts[0::5], parts[1::5], parts[2::5], parts[3::5], strict=True
    ):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS:
            flush_block()
            skipped_tag, in_link = None, in_link and not closing
            if closing and open_counts[tag]:
                close_to_depth(
                    next(
                        depth
                        for depth in reversed(range(len(stack)))
                        if stack[depth] == tag
                    )
                )
            elif not closing:
                close_to_depth(_depth_after_implied_ends(stack, tag))
                stack.append(tag)
                open_counts[tag] += 1
                tokens.append(_build_element_label(tag, raw_attrs))
        elif tag in LINE_BREAK_TAGS:
            flush_block()
        elif tag == "a":
            in_link = not closing
        elif closing:
            skipped_tag = None if tag == skipped_tag else skipped_tag
        elif (
            tag
            and not skipped_tag
            and tag not in VOID_TAGS
            and not raw_attrs.endswith("/")
        ):
            skipped_tag = (
                tag
                if tag in NON_CONTENT_TAGS or _is_hidden(_parse_attributes(raw_attrs))
                else None
            )
        if text and not skipped_tag:
            text_buffer.append(unescape(text))
            link_chars += in_link * len(text_buffer[-1])
    flush_block()
    close_to_depth(0)
    return tuple(tokens), blocks
