"""Variable-order Markov models over bytes, with frozen statistics and escape probabilities.

For each class of texts a tree of contexts, up to four bytes deep, holds how often each byte followed each context. The
code length of a byte is that of the deepest context that has seen it, plus the cost of escaping from every deeper
context that has not (escape method C). The code length of a text is its negative log-likelihood in bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from candlewick.llm.text import HashIndex, slices, utf8

#: Longest context in bytes.
DEPTH = 4
#: Bytes of text whose code lengths are worked out at once, or one longer text. Each takes some hundred bytes of memory.
AT_ONCE = 1 << 18


def _isolated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with DEPTH zero bytes before each text, so that no context reaches into another text; and the places
    of the texts' own bytes."""
    sizes = np.diff(offsets)
    places = np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1) * DEPTH, sizes)
    padded = np.zeros(len(data) + DEPTH * len(sizes), np.uint64)
    padded[places] = data
    return padded, places


def _grams(padded: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The last `length` bytes up to each place as one number, marked with the length so that lengths differ."""
    out = np.full(len(places), length, np.uint64)
    for back in range(length - 1, -1, -1):
        out = out << np.uint64(8) | padded[places - back]
    return out


def gram_counts(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length of context, from none to DEPTH bytes: the distinct contexts with the byte that follows, as numbers
    that differ between lengths, and how often each occurs in the texts."""
    padded, places = _isolated(*utf8(column))
    return [np.unique(_grams(padded, places, k + 1), return_counts=True) for k in range(DEPTH + 1)]


class ContextTrees:
    """Frozen byte statistics of several classes of texts."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self._freeze({name: gram_counts(pa.array(found, pa.string())) for name, found in texts.items()})

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: dict[str, np.ndarray]) -> ContextTrees:
        """Trees from distinct grams of all lengths, as `gram_counts` numbers them, and how often each class has them."""
        grams = grams.astype(np.uint64)
        order = np.argsort(grams)
        # The length stands above the bytes, so grams of one length are neighbours.
        cuts = np.searchsorted(grams[order], [np.uint64(k << (8 * k)) for k in range(1, DEPTH + 3)])
        trees = cls.__new__(cls)
        trees._freeze({
            name: [(grams[part], n[part]) for part in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))]
            for name, n in counts.items()
        })
        return trees

    def _freeze(self, found: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> None:
        self.classes = sorted(found)
        counts = [found[name] for name in self.classes]
        self.orders: list[tuple[HashIndex, np.ndarray, HashIndex, np.ndarray]] = []
        shorter = None
        for k in range(DEPTH + 1):
            grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(c[k][0] for c in counts)]))
            contexts, context = np.unique(self._context(grams, k), return_inverse=True)
            cost = np.zeros((len(grams), len(self.classes)), np.float32)
            escape = np.zeros((len(contexts), len(self.classes)), np.float32)
            below = np.full((len(grams), len(self.classes)), 8, np.float32)
            if k:
                mask = np.uint64((1 << (8 * k)) - 1)
                below = self._cost(shorter, (grams & mask) | np.uint64(k << (8 * k)))
            for column, c in enumerate(counts):
                n = np.zeros(len(grams))
                n[np.searchsorted(grams, c[k][0])] = c[k][1]
                total, kinds = np.bincount(context, n), np.bincount(context, n > 0)
                seen = total > 0
                escape[seen, column] = -np.log2(kinds[seen] / (total + kinds)[seen])
                own = -np.log2(np.maximum(n, 1) / np.maximum(total + kinds, 1)[context])
                cost[:, column] = np.where(n > 0, own, escape[context, column] + below[:, column])
            self.orders.append((HashIndex(grams), cost, HashIndex(contexts), escape))
            shorter = k

    @staticmethod
    def _context(grams: np.ndarray, k: int) -> np.ndarray:
        """The k bytes before the last one, marked with their number."""
        return (grams >> np.uint64(8)) & np.uint64((1 << (8 * k)) - 1) | np.uint64(k << (8 * k))

    def _cost(self, k: int, grams: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each gram of k + 1 bytes, one column per class."""
        index, cost, contexts, escape = self.orders[k]
        at = index.find(grams)
        out = cost[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            grams = grams[missing]
            context = contexts.find(self._context(grams, k))
            lost = np.where((context >= 0)[:, None], escape[context], np.float32(0))
            if k:
                mask = np.uint64((1 << (8 * k)) - 1)
                out[missing] = lost + self._cost(k - 1, (grams & mask) | np.uint64(k << (8 * k)))
            else:
                out[missing] = lost + np.float32(8)
        return out

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits needed for each text under each class."""
        texts = pa.RecordBatch.from_arrays([column], ["text"])
        found = [self._code_lengths(part.column("text")) for part in slices([texts], "text", AT_ONCE)]
        return np.concatenate([np.zeros((0, len(self.classes))), *found])

    def _code_lengths(self, column: pa.Array) -> np.ndarray:
        data, offsets = utf8(column)
        out = np.zeros((len(column), len(self.classes)))
        if len(data):
            padded, places = _isolated(data, offsets)
            cost = self._cost(DEPTH, _grams(padded, places, DEPTH + 1))
            full = np.flatnonzero(np.diff(offsets))
            out[full] = np.add.reduceat(cost, offsets[full], axis=0, dtype=np.float64)
        return out
