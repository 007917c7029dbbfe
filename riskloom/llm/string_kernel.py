"""A string subsequence kernel (Lodhi et al., 2002) and a support vector machine trained on its Nystroem features.

Two words are similar if they share three-character subsequences, with word boundaries counted as characters. A
subsequence may contain gaps, and its weight decays with each skipped character, so the kernel tolerates insertions and
deletions. The kernel of two sentences is the sum over all their word pairs. Because the landmarks are words, the margin
of a sentence is a sum over its words, and the kernel is evaluated only once per distinct word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import byte_view, concat_ranges, run_bounds, splitmix64

DECAY = 0.6
MAX_SKIPPED = 2
WORD_BATCH_SIZE = 128
SENTENCE_BATCH_SIZE = 1024
CODE_BITS = 48


class SubsequenceFeatures(NamedTuple):
    """Sparse L2-normalized vectors in COO format: word ``owners[i]`` has ``weights[i]`` for feature ``codes[i]``."""

    owners: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


def extract_subsequence_features(words: pa.Array) -> SubsequenceFeatures:
    """Return the hashed subsequence feature vector of each word."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.uint64), pc.utf8_length(padded).to_numpy()
    )
    keys = []
    for n_skipped in range(MAX_SKIPPED + 1):
        span = n_skipped + 2
        starts = np.flatnonzero(word_indices[span:] == word_indices[:-span])
        outer_chars = code_points[starts] << 42 | code_points[starts + span]
        base_keys = word_indices[starts] << (CODE_BITS + 2) | n_skipped
        for middle in range(1, span):
            keys.append(
                base_keys
                | splitmix64(outer_chars | code_points[starts + middle] << 21)
                >> (64 - CODE_BITS)
                << 2
            )
    keys = np.sort(np.concatenate(keys)).astype(np.int64)
    group_starts = run_bounds(keys >> 2)[:-1]
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[keys & 3], group_starts
    )
    word_indices, codes = np.divmod(keys[group_starts] >> 2, 1 << CODE_BITS)
    return SubsequenceFeatures(
        word_indices,
        codes,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        features = extract_subsequence_features(pa.array(self.words, pa.string()))
        order = np.argsort(features.codes, kind="stable")
        bounds = run_bounds(features.codes[order])
        self.codes = features.codes[order][bounds[:-1]]
        self.starts = bounds[:-1]
        self.n_holders = np.diff(bounds)
        self.holders = features.owners[order]
        self.weights = features.weights[order]

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks, in row blocks that fit in the CPU cache."""
        n_landmarks = len(self.words)
        for batch_start in range(0, max(len(words), 1), 16 * WORD_BATCH_SIZE):
            batch = words[batch_start : batch_start + 16 * WORD_BATCH_SIZE]
            word_indices, codes, weights = extract_subsequence_features(batch)
            code_indices = (
                pc.index_in(codes, pa.array(self.codes)).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(code_indices >= 0)
            word_indices = word_indices[matched]
            code_indices = code_indices[matched]
            weights = weights[matched]
            for block_start in range(0, max(len(batch), 1), WORD_BATCH_SIZE):
                n_rows = min(WORD_BATCH_SIZE, len(batch) - block_start)
                block_slice = slice(
                    *np.searchsorted(word_indices, [block_start, block_start + n_rows])
                )
                n_postings = self.n_holders[code_indices[block_slice]]
                posting_indices = concat_ranges(
                    self.starts[code_indices[block_slice]], n_postings
                )
                flat_indices = np.repeat(
                    (word_indices[block_slice] - block_start) * n_landmarks, n_postings
                ) + self.holders.take(posting_indices)
                products = np.repeat(
                    weights[block_slice], n_postings
                ) * self.weights.take(posting_indices)
                cosines = (
                    np.bincount(flat_indices, products, n_rows * n_landmarks)
                    .astype(np.float32)
                    .reshape(n_rows, n_landmarks)
                )
                # The cube is still a valid kernel, and suppresses the similarity of words that only share a syllable.
                yield cosines * cosines * cosines

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the full kernel matrix between ``words`` and the landmarks. The number of words must be bounded."""
        return np.concatenate(list(self.kernel_blocks(words)))

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark Gram matrix, which maps kernel values to Nystroem features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(pa.array(self.words, pa.string())).astype(np.float64)
        )
        return (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)


@dataclass(frozen=True)
class KernelSVM:
    """A fitted kernel SVM. The margin of a sentence is ``bias`` plus the sum of its ``word_values``."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_values(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        scores = [
            np.einsum("wl,l->w", block, self.coefficients)
            for block in self.landmarks.kernel_blocks(words)
        ]
        # Quantize to multiples of 2**-12 so that sums are exact and a margin does not depend on its batch.
        return np.round(np.concatenate(scores) * 4096) / 4096

    def margins(self, sentence_batches: Sequence[pa.ListArray]) -> list[np.ndarray]:
        """Return the margins for each batch of sentences, where a sentence is a list of dictionary-encoded words."""
        word_batches = [batch.flatten() for batch in sentence_batches]
        vocabulary = pc.dictionary_encode(
            pa.concat_arrays([words.dictionary for words in word_batches])
        )
        scores = self.word_values(vocabulary.dictionary)[vocabulary.indices.to_numpy()]
        scores = np.split(
            scores, np.cumsum([len(words.dictionary) for words in word_batches])[:-1]
        )
        return [
            self.bias
            + np.add.reduceat(
                batch_scores[words.indices.to_numpy()],
                batch.offsets.to_numpy()[:-1],
                dtype=float,
            )
            for batch, words, batch_scores in zip(
                sentence_batches, word_batches, scores, strict=True
            )
        ]


def fit_kernel_svm(
    landmarks: Landmarks,
    sentences: pa.ListArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> KernelSVM:
    """Fit a soft-margin SVM on a bounded number of non-empty sentences labeled 1 or -1.

    Minimizes the squared hinge loss, weighted by ``sample_weights``, with Newton steps in the primal (Chapelle, 2007).
    """
    whitening = landmarks.whitening()
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for batch_start in range(0, len(sentences), SENTENCE_BATCH_SIZE):
        batch = sentences[batch_start : batch_start + SENTENCE_BATCH_SIZE]
        words, offsets = pc.dictionary_encode(batch.flatten()), batch.offsets.to_numpy()
        kernel = landmarks.kernel(words.dictionary)
        sentence_kernels = [
            kernel[word_indices].sum(0)
            for word_indices in np.split(
                words.indices.to_numpy(), offsets[1:-1] - offsets[0]
            )
        ]
        features[batch_start : batch_start + len(batch), :-1] = (
            np.stack(sentence_kernels) @ whitening
        )
    features *= labels[:, None]

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - features @ weights.astype(np.float32), 0)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + sample_weights @ hinge_losses(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        support = np.flatnonzero(hinge_losses(weights))
        sqrt_sample_weights = np.sqrt(sample_weights[support], dtype=np.float32)
        scaled = features[support]
        scaled *= sqrt_sample_weights[:, None]
        direction = (
            np.linalg.solve(
                np.eye(len(weights)) + scaled.T @ scaled, scaled.T @ sqrt_sample_weights
            )
            - weights
        )
        previous_objective, weights = objective(weights), min(
            (weights + direction / 2**k for k in range(8)), key=objective
        )
        if objective(weights) > previous_objective * (1 - 1e-4):
            break
    return KernelSVM(
        landmarks, (whitening @ weights[:-1]).astype(np.float32), float(weights[-1])
    )
