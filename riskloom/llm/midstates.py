"""Bounded-size Merkle subtrees whose parent nodes cache their SHA-256 midstates.

A digest is 64 hex characters, exactly one SHA-256 block. The midstate cached before each child already covers all of
its left siblings, so they do not need to be rehashed when that child is replaced.
"""

import hashlib
from collections.abc import Iterable, Sequence

# One proof step: the node's index among its parent's children, and its sibling digests from left to right.
ProofStep = tuple[int, Sequence[str]]


class ParentNode:
    """An internal Merkle node that caches the hash state before each of its ``children``."""

    def __init__(self, children: Sequence[str]):
        self._midstates, hasher = [], hashlib.sha256()
        for child in children:
            self._midstates.append(hasher.copy())
            hasher.update(child.encode())
        self.children = children
        self.digest = hasher.hexdigest()
        self.steps = [
            (slot, [*children[:slot], *children[slot + 1 :]])
            for slot in range(len(children))
        ]

    def fold(self, slot: int, replacement: str) -> str:
        """Recompute this node's digest with ``replacement`` substituted for the child at ``slot``."""
        hasher = self._midstates[slot].copy()
        hasher.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return hasher.hexdigest()


class Subtree:
    """A subtree that hashes ``nodes`` into one ``digest`` over ``height`` levels, linked to the root by ``proof``."""

    def __init__(
        self,
        nodes: Sequence[str],
        arity: int,
        height: int,
        proof: Iterable[ProofStep] = (),
    ):
        self._arity = arity
        self._levels = []
        self._ancestors = []
        for _ in range(height):
            self._levels.append(
                [
                    ParentNode(nodes[start : start + arity])
                    for start in range(0, len(nodes), arity)
                ]
            )
            nodes = [parent.digest for parent in self._levels[-1]]
        (self.digest,) = nodes
        self.root = self.digest
        for slot, siblings in proof:
            ancestor = ParentNode([*siblings[:slot], self.root, *siblings[slot:]])
            self._ancestors.append((ancestor, slot))
            self.root = ancestor.digest

    def _path(self, index: int) -> list[tuple[ParentNode, int]]:
        path = []
        for level in self._levels:
            index, slot = divmod(index, self._arity)
            path.append((level[index], slot))
        return path + self._ancestors

    def proof(self, index: int) -> list[ProofStep]:
        """Return the inclusion proof from the node at ``index`` up to the root."""
        return [parent.steps[slot] for parent, slot in self._path(index)]

    def fold(self, index: int, replacement: str) -> str:
        """Recompute the root with ``replacement`` substituted for the node at ``index``."""
        for parent, slot in self._path(index):
            replacement = parent.fold(slot, replacement)
        return replacement


def root_from_proof(leaf: str, proof: Iterable[ProofStep]) -> str:
    """Compute the root from a leaf and its proof, so a single row can be verified against a published root."""
    return Subtree([leaf], arity=1, height=0, proof=proof).root
