"""Spelling variants: which words of a corpus are one edit away from a much more frequent one.

Words lie in k-d trees over their letter counts, one tree for each length. The upper part of each tree deals the words
out to cells of a bounded size. A word is sent to its own cell, and to search to every cell that may hold a word one edit
away, of its own length or one letter longer. So tasks neither see the whole vocabulary nor compare all pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.letter_trees import Tree, letter_counts, near_words, spelled
from candlewick.llm.storage import saved
from candlewick.llm.text import slices

#: Shortest word, and fewest occurrences of a word, that are looked at.
SHORTEST, FEWEST = 5, 3
#: Words in a cell, about. Words that the cells are planned by, about, chosen by a hash: more do not change the result.
CELL_WORDS, PLANNING_WORDS = 20_000, 200_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 400_000

#: Latin-1 letters of a word, with A-Z turned to a-z; all else becomes a space.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def latin_words(text: str) -> list[bytes]:
    """The maximal runs of A-Z, a-z and U+00C0 to U+00FF in a text, in Latin-1, with A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_FOLDED).split()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row (word, n) for each word of `latin_words` with at least SHORTEST letters and FEWEST occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            words = [word for word in counts if len(word) >= SHORTEST]
            columns = [pa.array([word.decode("latin-1") for word in words], pa.string()), pa.array([counts[word] for word in words], pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in slices(batches, text_column):
            counts.update(latin_words(" ".join(filter(None, batch.column(text_column).to_pylist()))))
            if len(counts) > COUNTED:
                yield found()
        yield found()

    counted = docs.select(text_column).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def _plan(words: DataFrame, cell_words: int) -> dict[int, Tree]:
    """For each length of a word, the upper part of its tree."""
    sizes = dict(words.groupBy(F.char_length("word")).count().collect())
    part = min(1.0, PLANNING_WORDS / max(sum(sizes.values()), 1))
    large = [size for size, n in sizes.items() if n > cell_words]
    chosen = words.where(F.char_length("word").isin(large)).where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(part * (1 << 20)))
    by_size: dict[int, list[str]] = {size: [] for size in sizes}
    for row in chosen.select("word").collect():
        by_size[len(row["word"])].append(row["word"])
    return {
        size: Tree.build(letter_counts(spelled(sorted(own)) if own else np.zeros((0, 1), np.uint32)), max(1, int(part * cell_words)))
        for size, own in by_size.items()
    }


def near_forms(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """For rows (word, n) with distinct words: (word, n, n_near, near, near_n) for each.

    n_near counts the words that differ from it by exactly one inserted, deleted or replaced character. `near` is the most
    frequent of them, the first in code-point order if several are; it is NULL if there is none.
    """
    plan = words.sparkSession.sparkContext.broadcast(_plan(words, cell_words))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            sizes = np.array([len(text) for text in texts])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                counts = letter_counts(spelled([texts[i] for i in rows]))
                own = plan.value[size].leaf_of(counts)
                targets = []
                for longer in (0, 1):
                    if size + longer in plan.value:
                        word, leaf = plan.value[size + longer].search(counts, fewer=not longer)
                        targets.append((word, leaf | (size + longer) << 32, (leaf == own[word]) & (not longer)))
                word, cell, home = map(np.concatenate, zip(*targets, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(home), *batch.take(pa.array(rows[word])).select(["word", "n"]).columns],
                    ["cell", "home", "word", "n"],
                )

    placed = saved(words.select("word", "n").mapInArrow(dealt, "cell long, home boolean, word string, n long"), "letter-cells")
    # A cell that turns out larger than planned is split, and is then searched part by part.
    parts = placed.where("home").groupBy(F.col("cell").alias("sized")).agg(F.ceil(F.count("*") / (2 * cell_words)).alias("parts"))
    place = F.pmod(F.xxhash64("word"), F.col("parts"))
    spread = placed.join(parts, F.col("cell") == F.col("sized")).select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "home", "word", "n", place.alias("place")
    ).select("cell", "part", (F.col("home") & (F.col("part") == F.col("place"))).alias("home"), "word", "n")

    found = spread.groupBy("cell", "part").applyInArrow(_compared, "word string, n long, n_near long, near string, near_n long")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near")))
    merged = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def _compared(cell: pa.Table) -> pa.Table:
    """The near words of one cell's words among each other, and of the words sent to search it."""
    words, n = cell.column("word").to_pylist(), cell.column("n").to_numpy()
    home, sizes = cell.column("home").to_numpy(), np.array([len(word) for word in words])
    own = np.flatnonzero(home)
    rank = np.empty(len(words), np.int64)
    by_rank = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    rank[by_rank] = np.arange(len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if len(own):
        letters = spelled([words[i] for i in own])
        tree = Tree.build(letter_counts(letters))
        for longer in (0, 1):
            asking = np.flatnonzero(sizes == letters.shape[1] - longer)
            if not len(asking):
                continue
            for query, word in near_words(tree, letters, spelled([words[i] for i in asking])):
                for a, b in [(asking[query], own[word]), (own[word], asking[query])][: 1 + longer]:
                    np.add.at(n_near, a, 1)
                    np.minimum.at(best, a, rank[b])
    kept = np.flatnonzero(home | (n_near > 0))
    near = [by_rank[b] if b < len(words) else None for b in best[kept]]
    columns: dict[str, Any] = {
        "word": pa.array([words[i] for i in kept], pa.string()), "n": pa.array(n[kept]), "n_near": pa.array(n_near[kept]),
        "near": pa.array([None if i is None else words[i] for i in near], pa.string()),
        "near_n": pa.array([None if i is None else int(n[i]) for i in near], pa.int64()),
    }
    return pa.table(columns)


def _followed(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form): the last form that each word leads to. A form never leads back.

    Each round doubles the distance that every word has looked ahead.
    """
    ahead = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        step = ahead.select(F.col("word").alias("at"), F.col("root").alias("next"))
        ahead = saved(ahead.select("word", "root").join(step, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ), "roots")
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")


def group_variants(words: DataFrame, factor: int = 2, cell_words: int = CELL_WORDS) -> DataFrame:
    """For rows (word, n) with distinct words: (word, form, root, n, n_near, form_n) for each.

    The form of a word is its most frequent near word (see `near_forms`), if that is at least `factor` times as frequent
    (2 or more); otherwise it is NULL. The root is where a word leads if forms are followed to the last one; a word
    without a form is its own root. An empty table gives no rows. Other columns of `words` are not used.
    """
    near = saved(near_forms(words, cell_words), "near-words")
    has_form = F.coalesce(F.col("near_n") >= factor * F.col("n"), F.lit(False))
    forms = near.select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near", F.when(has_form, F.col("near_n")).alias("form_n")
    )
    roots = _followed(forms.where("form is not null")).withColumnRenamed("word", "leads")
    return forms.join(roots, F.col("word") == F.col("leads"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
