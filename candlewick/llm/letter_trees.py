"""Words in k-d trees over their letter counts, and the search for words one edit apart.

One edit raises the count of at most one letter by one and lowers that of at most one other. So a search goes down the
tree along the word's own counts, and crosses a cut only where the one step up or the one step down that an edit allows
leads across it. What is found is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Letters that are counted apart, by code point; others share a count with one of these.
LETTERS = 96
#: Words in a leaf, and pairs of words looked at side by side.
LEAF_WORDS, PAIRS = 16, 1 << 20

_random = np.random.RandomState(11)


def spelled(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word."""
    rows = np.arange(len(letters))[:, None] * LETTERS
    return np.bincount((rows + letters % LETTERS).ravel(), minlength=len(letters) * LETTERS).reshape(-1, LETTERS)


class Tree(NamedTuple):
    """For each node: the letter it cuts at (-1 in a leaf), the largest count that goes left, the left child (the right
    one follows it) or the leaf's number. `order` holds the words leaf by leaf, `bounds` where each leaf begins."""

    letter: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def build(counts: np.ndarray, leaf_words: int = LEAF_WORDS) -> Tree:
        """Cut where the words fall apart most evenly, down to leaves of `leaf_words` words or of equal counts."""
        nodes, order, bounds, todo = [[-1, 0, 0]], [], [0], [(0, np.arange(len(counts)))]
        while todo:
            node, own = todo.pop()
            here = counts[own]
            cuts = here.sum(axis=0) // max(len(own), 1)
            above = (here > cuts).sum(axis=0)
            letter = int(np.minimum(above, len(own) - above).argmax())
            if len(own) <= leaf_words or not above[letter]:
                nodes[node][2] = len(bounds) - 1
                order.append(own)
                bounds.append(bounds[-1] + len(own))
                continue
            right = here[:, letter] > cuts[letter]
            nodes[node] = [letter, int(cuts[letter]), len(nodes)]
            todo += [(len(nodes), own[~right]), (len(nodes) + 1, own[right])]
            nodes += [[-1, 0, 0], [-1, 0, 0]]
        return Tree(*np.array(nodes).T, np.concatenate(order), np.array(bounds))

    def leaf_of(self, counts: np.ndarray) -> np.ndarray:
        """The leaf that each word belongs to."""
        return self.search(counts, False, False)[1]

    def search(self, counts: np.ndarray, more: bool = True, fewer: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word and a leaf that may hold a word with one more letter, one letter fewer, or both changes."""
        word, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        up, down = (np.full(len(counts), -1 if allowed else LETTERS) for allowed in (more, fewer))
        found = []
        while len(word):
            letter = self.letter[node]
            ended = letter < 0
            if ended.any():
                found.append((word[ended], self.child[node[ended]]))
                word, node, up, down, letter = (x[~ended] for x in (word, node, up, down, letter))
            # the count of this letter that the sought word has, after the steps taken so far
            count, cut = counts[word, letter] + (up == letter) - (down == letter), self.cut[node]
            right = count > cut
            rise, fall = np.flatnonzero((count == cut) & (up < 0)), np.flatnonzero((count == cut + 1) & (down < 0))
            across = np.concatenate([rise, fall])
            up_across, down_across = up[across], down[across]
            up_across[: len(rise)], down_across[len(rise) :] = letter[rise], letter[fall]
            child = self.child[node]
            node = np.concatenate([child + right, (child + ~right)[across]])
            word = np.concatenate([word, word[across]])
            up, down = np.concatenate([up, up_across]), np.concatenate([down, down_across])
        words, leaves = zip(*found, strict=True) if found else ([word], [node])
        words, leaves = np.concatenate(words), np.concatenate(leaves)
        by_word = np.argsort(words, kind="stable")
        return words[by_word], leaves[by_word]


def _hashes(letters: np.ndarray) -> np.ndarray:
    weights = _random_weights(letters.shape[1])
    return (letters * weights).sum(axis=1, dtype=np.uint64)


_weights = np.zeros(0, np.uint64)


def _random_weights(n: int) -> np.ndarray:
    global _weights
    if len(_weights) < n:
        _weights = np.concatenate([_weights, _random.randint(1, 1 << 62, 2 * n).astype(np.uint64) * np.uint64(2) + np.uint64(1)])
    return _weights[:n]


def _one_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of two rows differ by exactly one replaced letter or, if `long` has one more, by that one."""
    if short.shape == long.shape:
        return (short != long).sum(axis=1) == 1
    n = short.shape[1]
    ahead, behind = short != long[:, :n], short != long[:, 1:]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), n)
    return ~(behind & (np.arange(n) >= first[:, None])).any(axis=1)


def near_words(tree: Tree, letters: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, word of the tree) that are exactly one edit apart, in batches.

    `letters` spells the words of the tree, `queries` words of the same length or with one letter fewer. One edit leaves
    the first or the second half of a word as it was, which most pairs of a leaf are ruled out by.
    """
    longer = letters.shape[1] - queries.shape[1]
    half = queries.shape[1] // 2
    heads, tails = _hashes(letters[:, :half]), _hashes(letters[:, half + longer :])
    query_heads, query_tails = _hashes(queries[:, :half]), _hashes(queries[:, half:])
    query, leaf = tree.search(letter_counts(queries), fewer=not longer)
    sizes = np.diff(tree.bounds)[leaf]
    ends = np.cumsum(sizes)
    start = 0
    while start < len(query):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right")))
        size = sizes[start:stop]
        q = np.repeat(query[start:stop], size)
        inner = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        w = tree.order[np.repeat(tree.bounds[leaf[start:stop]], size) + inner]
        alike = np.flatnonzero((query_heads[q] == heads[w]) | (query_tails[q] == tails[w]))
        q, w = q[alike], w[alike]
        step = max(1, 4 * PAIRS // letters.shape[1])
        for at in range(0, len(q), step):
            a, b = q[at : at + step], w[at : at + step]
            near = _one_apart(queries[a], letters[b])
            yield a[near], b[near]
        start = stop
