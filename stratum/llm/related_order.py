"""Order documents so that related ones lie near each other.

A document's signature is the sum of its tokens' random vectors, weighted like a
BM25 query, so documents that share rare tokens have near signatures.  A tree of
planes, learnt from all documents, cuts the signatures into regions that hold
about the same amount of text.  Inside a region, documents are ordered
by the sides of fixed planes through its centre on which they lie.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from .words import group_bounds

DIMENSIONS = 64
CELLS_PER_REGION = 64
MOST_CELL_SIDES = 16
LEAST_GAP = 1e-4
SLACK = 0.1
REFINEMENTS = 8
SIDES = 32


@cache
def token_vectors(vocabulary: int) -> np.ndarray:
    """A fixed random vector for every token."""
    return np.random.default_rng(0).standard_normal((vocabulary, DIMENSIONS), dtype=np.float32)


def signatures(documents: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """One vector of length 1 per document; ``rarity`` weighs every token of the vocabulary."""
    vectors = token_vectors(len(rarity))
    terms, count, starts = distinct_tokens(documents)
    weight = (rarity[terms] * (count / (count + 1.2))).astype(np.float32)
    out = np.zeros((len(documents), DIMENSIONS), dtype=np.float32)
    for row, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        np.dot(weight[start:end], vectors.take(terms[start:end], axis=0), out=out[row])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def distinct_tokens(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's different tokens with their counts, one document after the other, and where each document starts."""
    owner = np.repeat(np.arange(len(documents), dtype=np.uint64), [len(ids) for ids in documents])
    packed = np.sort((owner << np.uint64(32)) | np.concatenate(documents).astype(np.uint64))
    bounds = group_bounds(packed)
    packed = packed[bounds[:-1]]
    starts = np.searchsorted(packed, np.arange(len(documents) + 1, dtype=np.uint64) << np.uint64(32))
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64), np.diff(bounds), starts


def cells(vectors: np.ndarray, regions: int) -> np.ndarray:
    """A number that near signatures share: on which sides of fixed planes they lie."""
    sides = min((CELLS_PER_REGION * regions - 1).bit_length(), MOST_CELL_SIDES)
    return (vectors @ token_vectors(SIDES)[:sides].T > 0) @ (1 << np.arange(sides))


def split_direction(means: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The direction between the means of two halves, starting from the direction in which signatures vary most."""
    plane = np.linalg.eigh(np.cov(means, rowvar=False, aweights=documents, ddof=0))[1][:, -1].astype(np.float32)
    for _ in range(REFINEMENTS):
        place = means @ plane
        order = np.argsort(place)
        below = np.cumsum(documents[order])
        upper = place >= place[order][np.searchsorted(below, below[-1] / 2)]
        if upper.all():
            break
        plane = np.average(means[upper], axis=0, weights=documents[upper]) - np.average(means[~upper], axis=0, weights=documents[~upper])
        plane = (plane / max(np.linalg.norm(plane), 1e-9)).astype(np.float32)
    return plane


class RelatedOrder:
    """Planes that part signatures into regions of about equal text size, numbered from left to right.

    They are learnt from cells: the mean signature, number of documents and text size of each.
    Signatures that no plane can part stay in one region.
    """

    def __init__(self, means: np.ndarray, documents: np.ndarray, sizes: np.ndarray, regions: int):
        self.planes, self.cuts, self.children, self.centres = [], [], [], []
        self.root = self._grown(means, documents, sizes, regions)
        self.planes = np.array(self.planes, dtype=np.float32).reshape(-1, DIMENSIONS)
        self.cuts, self.children = np.array(self.cuts), np.array(self.children, dtype=np.int64).reshape(-1, 2)
        self.centres = np.array(self.centres, dtype=np.float32)

    def _grown(self, means: np.ndarray, documents: np.ndarray, sizes: np.ndarray, regions: int) -> int:
        """The number of a new node, or -1 - the number of a new region."""
        if regions > 1 and len(means) > 1:
            plane = split_direction(means, documents)
            place = means @ plane
            order = np.argsort(place)
            ends = np.flatnonzero(np.diff(place[order]) > LEAST_GAP)
            if len(ends):
                share = np.cumsum(sizes[order])[ends] / sizes.sum()
                # Near the middle, the widest gap parts the fewest related documents.
                away = np.abs(share - regions // 2 / regions)
                best = np.argmax(np.where(away <= max(away.min(), SLACK), np.diff(place[order])[ends], 0))
                cut = place[order][ends[best]:ends[best] + 2].mean()
                low = min(max(round(regions * share[best]), 1), regions - 1)
                node, left = len(self.planes), place < cut
                self.planes.append(plane)
                self.cuts.append(cut)
                self.children.append(None)
                self.children[node] = (self._grown(means[left], documents[left], sizes[left], low),
                                       self._grown(means[~left], documents[~left], sizes[~left], regions - low))
                return node
        self.centres.append(np.average(means, axis=0, weights=documents) if len(means) else np.zeros(DIMENSIONS))
        return -len(self.centres)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where every signature stands in the order: its region, then its sides inside the region."""
        node = np.full(len(vectors), self.root)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.planes[at]) >= self.cuts[at]
            node[inner] = self.children[at, right.astype(np.int64)]
        region = -1 - node
        sides = (vectors - self.centres[region]) @ token_vectors(SIDES).T > 0
        return (region << SIDES) + sides @ (1 << np.arange(SIDES)[::-1])
