"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, compress, groupby

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, n_words: int = 5) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[start : start + n_words])
        for start in range(max(1, len(tokens) - n_words + 1))
    )


def similar_rows(
    texts: list, threshold: float = 0.8, n_words: int = 5
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity for each pair of row indices that meets the threshold."""
    shingle_sets = [shingles(text, n_words) for text in texts]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    candidate_pairs = {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in candidate_pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def similarity_classes(
    rows: list[tuple], threshold: float = 0.8, n_words: int = 5
) -> list[tuple]:
    """Return (id, minimum id in its connected component, degree) for each (id, text) row."""
    edges = similar_rows([text for _, text in rows], threshold, n_words)
    components = [{row} for row in range(len(rows))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    degrees = Counter(row for pair in edges for row in pair)
    min_ids = [
        min((rows[row][0] for row in members if rows[row][0] is not None), default=None)
        for members in components
    ]
    return [
        (doc_id, min_ids[row], degrees[row]) for row, (doc_id, _) in enumerate(rows)
    ]


def remove_repeated_spans(
    texts: list, min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"x" * min_bytes
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for row, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_char != text_char),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def mix_targets(
    sizes: dict, weights: dict, max_copies: int = 3, budget: float = 1.0
) -> dict:
    """Allocate the budget across sources by weight, redistributing any amount above a source's cap."""
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = budget * sum(sizes.values())
    pending = {source for source in sizes if weights.get(source, 0) > 0}
    while pending:
        scale = remaining_budget / sum(weights[source] for source in pending)
        capped = {
            source
            for source in pending
            if scale * weights[source] > max_copies * sizes[source]
        }
        for source in capped or set(pending):
            targets[source] = min(scale * weights[source], max_copies * sizes[source])
            remaining_budget -= targets[source]
            pending.remove(source)
    return targets


def glob_matches(glob: str, text: str) -> bool:
    wildcards = {"?": "[^/]", "*": "[^/]*"}
    tokens = re.findall(r"\\.|\*\*+|.", glob, re.DOTALL)
    pattern = "".join(
        ".*" if token.startswith("**") else wildcards.get(token, re.escape(token[-1]))
        for token in tokens
    )
    return re.fullmatch(pattern, text, re.DOTALL) is not None


def run_length_encode(symbols: list) -> list[tuple]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]


def remove_duplicate_windows(rows: list[tuple], window: int) -> list[tuple]:
    """Return (id, word count, removed spans, remaining words) for each (id, text) row."""
    tokenized = [(doc_id, words(text)) for doc_id, text in rows]
    doc_ngrams = [
        [" ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for _, tokens in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(tokenized, doc_ngrams, strict=True):
        min_doc_ids.update(
            {
                ngram: min(doc_id, min_doc_ids.get(ngram, doc_id))
                for ngram in ngrams
                if doc_id is not None
            }
        )
    results = []
    for (doc_id, tokens), ngrams in zip(tokenized, doc_ngrams, strict=True):
        removal_mask = bytearray(len(tokens))
        for i, ngram in enumerate(ngrams):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removal_mask[i : i + window] = b"x" * window
        remaining = [
            word
            for word, is_removed in zip(tokens, removal_mask, strict=True)
            if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining,
            )
        )
    return results


def phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count the occurrences of each (language, n-gram) pair in (id, text, language) rows."""
    counts = Counter()
    for _, text, lang in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = tuple(words(clause))
            ngrams = (
                tokens[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(tokens) - n + 1)
            )
            counts.update(("und" if lang is None else lang, ngram) for ngram in ngrams)
    return counts


def collocations(
    rows: list[tuple], min_count: int, max_words: int, percent: int, top_k: int
) -> list[tuple]:
    """Return (language, rank, phrase, count, split index, left count, right count, language word count, score) rows."""
    counts = phrase_counts(rows, max_words)
    results = []
    for lang in {lang for lang, _ in counts}:
        freq = {
            ngram: n for (ngram_lang, ngram), n in counts.items() if ngram_lang == lang
        }
        total, scored = sum(n for ngram, n in freq.items() if len(ngram) == 1), []
        candidates = {
            " ".join(ngram): ngram
            for ngram, n in freq.items()
            if len(ngram) > 1 and n >= min_count
        }
        for phrase, ngram in candidates.items():
            containing = [
                other
                for text, other in candidates.items()
                if other != ngram and f" {phrase} " in f" {text} "
            ]
            if all(100 * freq[other] < percent * freq[ngram] for other in containing):
                score, k = min(
                    (
                        1000
                        * freq[ngram]
                        * total
                        // (freq[ngram[:k]] * freq[ngram[k:]]),
                        k,
                    )
                    for k in range(1, len(ngram))
                )
                scored.append(
                    (
                        phrase,
                        freq[ngram],
                        k,
                        freq[ngram[:k]],
                        freq[ngram[k:]],
                        total,
                        score,
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return results


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(row: tuple) -> str:
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each input node's inclusion proof, as one (slot, siblings) pair per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, (parent, slot) in zip(
            proofs, (divmod(pos, arity) for pos in positions), strict=True
        ):
            proof.append((slot, groups[parent][:slot] + groups[parent][slot + 1 :]))
        nodes, positions = [sha256(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def merkle_manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for rows whose first two fields are id and source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    entries = [
        (row[0] is not None, row[0] or 0, merkle_leaf(row), row[0], row[1])
        for row in rows
    ]
    groups = [
        sorted(entry for entry in entries if entry[-1] == source) for source in sources
    ]
    subtrees = [merkle_tree([entry[2] for entry in group], arity) for group in groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for (*_, leaf, doc_id, _), proof in zip(group, proofs, strict=True)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple]) -> str:
    for slot, siblings in proof:
        digest = sha256(*siblings[:slot], digest, *siblings[slot:])
    return digest


def character_histogram(text: str) -> list[int]:
    """Count characters by class.

    The classes are spaces, lowercase or uncased letters and marks, other letters, tabs and line breaks, punctuation,
    symbols, exclamation and question marks, digits, and everything else.
    """

    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        letter_flags = [
            category in ("Ll", "Lo", "Lm") or category[0] == "M",
            category[0] == "L",
        ]
        symbol_flags = [
            char in charset for charset in ("\t\n\v\f\r", ".,;:", "#*$%&|<>", "!?")
        ]
        return [
            char == " ",
            *letter_flags,
            *symbol_flags,
            category[0] == "N",
            True,
        ].index(True)

    char_counts = Counter(text)
    return [
        sum(n for char, n in char_counts.items() if classify_char(char) == char_class)
        for char_class in range(9)
    ]


def js_distance(counts, other_counts) -> float:
    p, q = (np.divide(hist, np.sum(hist)) for hist in (counts, other_counts))
    return (
        abs(
            sum(
                a * np.log2(2 * a / (a + b))
                for a, b in zip([*p, *q], [*q, *p], strict=True)
                if a
            )
            / 2
        )
        ** 0.5
    )


def quality_verdicts(texts: list[str]) -> list[tuple[bool, float, float]]:
    """Return (is kept, character JS distance, word JS distance) for each text under the default rules.

    The texts must be non-empty and share one language.
    """
    word_counts = Counter(
        word for text in texts for word in words(text) if len(word) <= 4
    )
    stopwords = sorted(
        word_counts, key=lambda word: (-word_counts[word], word.encode())
    )[:16]
    word_hists = [
        [*map(tokens.count, stopwords), sum(word not in stopwords for word in tokens)]
        for tokens in map(words, texts)
    ]
    histograms = list(zip(map(character_histogram, texts), word_hists, strict=True))
    passes_rules = [
        n_words >= 20 and 100 * n_repeated <= 30 * n_words
        for n_words, *_, n_repeated in map(quality_counts, texts)
    ]
    candidates = list(compress(histograms, passes_rules))
    medians = [
        np.median([np.rint(2000 * np.divide(h, sum(h))) for h in hists], 0)
        for hists in zip(*candidates, strict=True)
    ]
    dist_to_median = np.rint(
        [2000 * sum(map(js_distance, doc_hists, medians)) for doc_hists in candidates]
    )
    references = [
        np.sum(hists, 0)
        for hists in zip(
            *compress(candidates, dist_to_median <= np.median(dist_to_median)),
            strict=True,
        )
    ]
    verdicts = []
    for doc_hists, is_kept in zip(histograms, passes_rules, strict=True):
        distances = list(map(js_distance, doc_hists, references))
        for counts, distance, min_count, threshold in zip(
            doc_hists, distances, (100, 40), (0.17, 0.2), strict=True
        ):
            is_kept &= sum(counts) < min_count or distance**2 <= threshold**2 + (
                len(counts) - 1
            ) / (4 * np.log(2) * sum(counts))
        verdicts.append((bool(is_kept), *distances))
    return verdicts
