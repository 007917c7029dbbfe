"""Match URLs against many glob rules at once with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Rules match the canonical form of a URL: a leading dot, the lowercased host, and the path. The leading dot lets
``*.example.com`` match a site and all its subdomains.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import lengths_to_offsets, iter_chunk_ranges
from riskloom.sources.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
# Limits on the rule characters compiled into one automaton, and on those sent to tasks in one pass over the pages.
AUTOMATON_CHARS = 1 << 12
MAX_CHARS_PER_PASS = 1 << 23
MAX_STATE_WORDS_PER_BATCH = 1 << 16

_MATCH_RESULT_TYPE = "struct<rule: string, verdict: string>"
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(r"\\.|\*\*+|.", re.DOTALL)
# Capture the last two host labels of a canonical URL, or of a glob where they are literal and no ``**`` precedes them.
_URL_SITE = re.compile(r"[^/]*(\.[^./]*\.[^./]*)/")
_GLOB_SITE = re.compile(r"(?:[^/*\\]|\*(?!\*))*(\.[^./*?\\]*\.[^./*?\\]*)/")

# Hostname patterns that indicate gambling, adult, pharmacy, spam and ad-tracking sites.
SUSPECT_HOSTS = (
    "*casino*",
    "*poker*",
    "*betting*",
    "*-bets.*",
    "*.bets-*",
    "*porn*",
    "*.xxx",
    "*.xxx-*",
    "*.adult-*",
    "*viagra*",
    "*-pills.*",
    "*.pills-*",
    "*.spam-*",
    "*.link-farm*",
    "*.ads.*",
    "*.ads-*",
    "*.adserver*",
)


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``verdict`` to canonical URLs that fully match ``glob``.

    ``?`` matches one non-slash character, ``*`` any number of them, and ``**`` anything. A backslash escapes the
    next character. If several rules match, the highest ``priority`` wins, with ties going to the first rule.
    """

    name: str
    glob: str
    verdict: str
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Build a rule for the prefix ``path`` on ``host`` and its subdomains. Longer rules have higher priority."""
    escaped = re.sub(r"([*?\\])", r"\\\1", host.lower() + (path or "/"))
    return Rule(host + path, f"*.{escaped}**", verdict, len(host + path))


def suspect_host_rules() -> list[Rule]:
    """Build rules that block ``SUSPECT_HOSTS``, with lower priority than any site rule."""
    return [
        Rule(host, host + path, BLOCK) for host in SUSPECT_HOSTS for path in ("", "/**")
    ]


class GlobAutomaton:
    """An NFA that packs many globs into one bit vector, with a start state per glob and a state per non-star token.

    For each character, ``advance`` masks the states it can transition into and ``stay`` those with a star self-loop.
    """

    def __init__(self, globs: Sequence[str]):
        patterns = [_GLOB_TOKEN.findall(glob) for glob in globs]
        literals = {
            token[-1] for tokens in patterns for token in tokens if token[0] not in "*?"
        }
        # The last row is a catch-all for characters that appear in no glob.
        self.alphabet = np.array(
            sorted(map(ord, literals | {"/"})) + [0x110000], np.uint32
        )
        char_to_row = {chr(code): row for row, code in enumerate(self.alphabet[:-1])}
        not_slash = self.alphabet != ord("/")

        n_words = (
            sum(1 + sum(token[0] != "*" for token in tokens) for tokens in patterns)
            // 64
            + 1
        )
        self.advance, self.stay = np.zeros((2, len(self.alphabet), n_words), np.uint64)
        self.initial, self.accepting = np.zeros((2, n_words), np.uint64)

        def set_bit(masks: np.ndarray, state: int, rows=...) -> None:
            masks[rows, state // 64] |= np.uint64(1 << state % 64)

        state, last_states = -1, []
        for tokens in patterns:
            set_bit(self.initial, state := state + 1)
            for token in tokens:
                if token[0] == "*":
                    set_bit(self.stay, state, not_slash if token == "*" else ...)
                else:
                    set_bit(
                        self.advance,
                        state := state + 1,
                        not_slash if token == "?" else char_to_row[token[-1]],
                    )
            set_bit(self.accepting, state)
            last_states.append(state)
        self.last_states = np.array(last_states, np.int64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        longest_first = np.argsort([-len(text) for text in texts], kind="stable")
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, MAX_STATE_WORDS_PER_BATCH // len(self.initial))
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._simulate([texts[row] for row in rows]) & self.accepting
            word_index = (accepted != 0).argmax(1)
            bits = accepted[np.arange(len(rows)), word_index]
            state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[rows] = np.where(
                bits != 0, np.searchsorted(self.last_states, state), -1
            )
        return matches

    def _simulate(self, texts: list[str]) -> np.ndarray:
        """Run all texts in lockstep and return their final active states. Texts must be sorted longest first."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        char_ids = np.searchsorted(self.alphabet, codes)
        char_ids[self.alphabet[char_ids] != codes] = len(self.alphabet) - 1
        lengths = np.array([len(text) for text in texts])
        starts = lengths_to_offsets(lengths)
        states = np.tile(self.initial, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            current_ids = char_ids[starts[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:n_active] = (
                shifted & self.advance[current_ids] | active & self.stay[current_ids]
            )
        return states


class GlobSet:
    """A set of globs, grouped by site and packed into lazily built automata of bounded size.

    A glob with a literal site cannot match other sites. Each URL therefore runs only through the automata containing
    its own site's globs or site-independent globs, so a long blocklist costs little more than a short one.
    """

    def __init__(self, globs: Sequence[str]):
        sites = [
            site_match[1] if (site_match := _GLOB_SITE.match(glob)) else ""
            for glob in globs
        ]
        by_site = sorted(range(len(globs)), key=sites.__getitem__)
        pack_ranges = iter_chunk_ranges(
            lengths_to_offsets([len(globs[glob_id]) for glob_id in by_site]),
            AUTOMATON_CHARS,
        )
        self.globs = globs
        self.packs = [np.sort(by_site[start:end]) for start, end in pack_ranges]
        self.packs_of = defaultdict(list)
        self.automata = {}
        for pack_id, glob_ids in enumerate(self.packs):
            for site in {sites[glob_id] for glob_id in glob_ids}:
                self.packs_of[site].append(pack_id)

    def first_match(self, urls: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each canonical URL, or ``len(self.globs)`` if none matches."""
        rows_by_pack = defaultdict(list)
        for row, site_match in enumerate(map(_URL_SITE.match, urls)):
            for pack_id in self.packs_of.get(site_match and site_match[1], ()):
                rows_by_pack[pack_id].append(row)
        first_matches = np.full(len(urls), len(self.globs))
        for pack_id, rows in (
            rows_by_pack | dict.fromkeys(self.packs_of[""], np.arange(len(urls)))
        ).items():
            if pack_id not in self.automata:
                self.automata[pack_id] = GlobAutomaton(
                    [self.globs[glob_id] for glob_id in self.packs[pack_id]]
                )
            matches = self.automata[pack_id].first_match([urls[row] for row in rows])
            first_matches[rows] = np.minimum(
                first_matches[rows],
                np.append(self.packs[pack_id], len(self.globs))[matches],
            )
        return first_matches


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, 2)


def classify_urls(
    pages_df: DataFrame,
    rules: Iterable[Rule],
    *,
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` name and the ``verdict`` to every row, without a shuffle.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. URLs are never truncated, duplicate rows get the same verdict, and empty input produces empty
    output. Existing columns with any of the four output names are replaced.

    Any number of rules is supported. They are sent to tasks in descending priority order, ``MAX_CHARS_PER_PASS``
    characters at a time, and the pages are materialized between passes.
    """
    sorted_rules = sorted(rules, key=lambda rule: -rule.priority)
    url_parts = {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}
    matched_df = pages_df.withColumns(
        url_parts | {"rule": F.lit(None).cast(_MATCH_RESULT_TYPE)}
    )
    for start, end in iter_chunk_ranges(
        lengths_to_offsets([len(rule.name + rule.glob) for rule in sorted_rules]),
        MAX_CHARS_PER_PASS,
    ):
        match_result = _match_first_rule(
            sorted_rules[start:end], F.concat(F.lit("."), "host", "path")
        )
        matched_df = (
            materialize_to_parquet(matched_df) if start else matched_df
        ).withColumn("rule", F.coalesce("rule", match_result))
    return matched_df.withColumns(
        {
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
            "rule": F.col("rule.rule"),
        }
    )


def _match_first_rule(rules: Sequence[Rule], canonical_url: Column) -> Column:
    """Return the name and verdict of the first matching rule, or null if none matches."""
    glob_set = GlobSet([rule.glob for rule in rules])
    match_results = pa.array(
        [*({"rule": rule.name, "verdict": rule.verdict} for rule in rules), None]
    )

    @F.arrow_udf(_MATCH_RESULT_TYPE)
    def match_rules(urls: pa.Array) -> pa.Array:
        return match_results.take(glob_set.first_match(urls.to_pylist()))

    return match_rules(canonical_url)
