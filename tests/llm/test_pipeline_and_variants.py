"""Spelling variants, token alignment, document quality and the corpus pipeline against direct computations."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from candlewick.llm import context_trees, document_quality, language, letter_trees, spelling, token_alignment
from candlewick.llm.storage import saved

ODD = [None, "", " ", "  a  b ", "a\n b\n\n  c", "x▁y z", "日本 語　テ ス", "<s> </s><|endoftext|> é ½", "\x1c a\x00 \x85b", "x" * 3000]


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [5, 20_000])
def test_variants_equal_comparing_all_words(spark, cell_words):
    r = random.Random(6)
    words = {"".join(r.choices("abcé", k=r.randrange(5, 8))) for _ in range(250)} | {"q" * 400, "q" * 399, "漢字漢字漢", "漢字漢字"}
    counts = {word: r.choice([3, 3, 4, 8, 20, 50, 200]) for word in sorted(words)}
    table = saved(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3), "words")
    found = {row["word"]: tuple(row)[1:] for row in spelling.group_variants(table, cell_words=cell_words).collect()}
    near = {a: [b for b in words if one_apart(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    assert found.keys() == words
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word] == (form, root, counts[word], len(near[word]), counts.get(form))
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_tree_search_reaches_every_leaf_with_a_near_word():
    r = random.Random(8)
    words = sorted({"".join(r.choices("abcdef", k=7)) for _ in range(400)})
    letters = letter_trees.spelled(words)
    tree = letter_trees.Tree.build(letter_trees.letter_counts(letters), 4)
    found = {(int(a), int(b)) for pair in letter_trees.near_words(tree, letters, letters) for a, b in zip(*pair, strict=True)}
    assert found == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_apart(a, b)}


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([("Größe GRÖßE größe, shorter123Shorter shorter",), (None,), ("",), ("ab ab ab",)], "text string")
    assert dict(spelling.count_words(docs).collect()) == {"shorter": 3}


def _groups(pairs: token_alignment.TokenPairs, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups by going through both encodings of the whole text side by side."""
    a, b = pairs.first.encode(f" {text}", add_special_tokens=False).ids, pairs.second.encode(text or "")
    read = [[side.bytes[side.bounds[i] : side.bounds[i + 1]].tobytes() for i in ids] for side, ids in ((pairs.a, a), (pairs.b, b))]
    if not text or {b"".join(tokens) for tokens in read} != {f" {text}".encode()}:
        return []
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in read]
    groups, last = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        now = [e.index(end) + 1 for e in ends]
        groups.append((a[last[0] : now[0]], b[last[1] : now[1]]))
        last = now
    return groups


def _links(pairs: token_alignment.TokenPairs, group: tuple[list[int], list[int]]) -> list[tuple[int, int]]:
    spans = []
    for side, ids in zip((pairs.a, pairs.b), group, strict=True):
        ends = np.cumsum(side.sizes(np.array(ids))).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    return [(a, b) for a, s, e in spans[0] for b, x, y in spans[1] if s < y and x < e]


def test_aligned_tokens_equal_going_through_both_encodings(spark, tokenizer_dir):
    pairs = token_alignment.load(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    r = random.Random(9)
    texts = [*ODD, *("".join(r.choices("abthe  \n\té▁'.1漢 &", k=r.randrange(1, 40))) for _ in range(300)), "the the cat", "the the cat"]
    docs = saved(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int"), "texts")
    groups = [_groups(pairs, text) for text in texts]
    links = [[link for group in own for link in _links(pairs, group)] for own in groups]
    held = Counter(link for own in links for link in set(own))
    best: dict[int, int] = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    written = [";".join("|".join(",".join(map(str, ids)) for ids in group) for group in own) for own in groups]
    assert dict(token_alignment.align(docs, pairs).collect()) == dict(enumerate(written))
    for row in token_alignment.compare(docs, pairs).collect():
        own, found = groups[row["doc_id"]], links[row["doc_id"]]
        assert tuple(row)[1:-1] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(found),
            sum(held[link] == best[link[0]] for link in found), sum(held[link] for link in found),
        )
        assert bool(row["groups_sha256"]) == bool(own)
    assert token_alignment.compare(docs.limit(0), pairs).count() == 0


def test_what_token_alignment_shuffles_is_no_larger_than_the_texts(spark, tokenizer_dir, monkeypatch):
    pairs = token_alignment.load(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    r, tables = random.Random(5), []
    known = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(r.choice(known) for _ in range(300)) for _ in range(100)]  # made-up words
    monkeypatch.setattr(token_alignment, "saved", lambda *given: tables.append(saved(*given)) or tables[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert token_alignment.compare(docs, pairs).count() == len(texts)
    sent = tables[0].drop("n", "links").toArrow()
    assert sent.nbytes < sum(map(len, texts))


def test_quality_scores_equal_the_ratio_of_normal_densities(spark):
    r = random.Random(3)
    words = "lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod".split()
    make = lambda good: " ".join(w if good or r.random() < 0.5 else w.upper() + "!!" for w in r.choices(words, k=r.randrange(5, 60)))
    rows = [(i, make(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    measured = document_quality.measure(docs)
    model = document_quality.train(measured.where("doc_id < 200").join(docs.select("doc_id", "label"), "doc_id"))
    scores = dict(document_quality.score(measured, model).collect())
    assert all((scores[i] >= 0.5) == label for i, _, label in rows[200:])
    x = document_quality.statistics(pa.array([t for _, t, _ in rows]))
    logs = []
    for mean, factor, height in zip(model.means, model.factors, model.heights, strict=True):
        inverse = factor.T @ factor
        logs.append([height - 0.5 * (row - mean) @ inverse @ (row - mean) for row in x])
    assert np.allclose([scores[i] for i, *_ in rows], 1 / (1 + np.exp(np.array(logs[0]) - np.array(logs[1]))))


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD * 2)], "doc_id long, text string, measures string")
    measured = document_quality.measure(docs)
    model = document_quality.train(measured.selectExpr("measures", "cast(null as int) as label"))
    assert [row["score"] for row in document_quality.score(measured, model).collect()] == [0.5] * len(ODD) * 2
    assert document_quality.measure(docs.limit(0)).count() == 0


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up documents with repeated ids, odd texts and columns named like those used inside the stages."""
    r = random.Random(5)
    text = lambda: " ".join(r.choices("the cat sat on a mat and saw one more dog over there by night".split(), k=80))
    copied, junk = text(), base64.b64encode(bytes(r.randrange(256) for _ in range(600))).decode()
    rows = [(i // 2, text(), "en") for i in range(40)] + [(50, copied, "en"), (51, copied, None), (51, copied, None)]
    rows += [(60, junk, None), (61, None, "en"), (62, "123", "en"), (None, text(), None)]
    rows = [(*row, i, f"m{i}") for i, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, mark string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "an item that no text holds")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return docs, str(tmp_path)


def test_stages_keep_every_clean_text_and_column(spark, tables):
    docs, folder = tables
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = saved(stage(spark, rows, folder), name.replace(" ", "-"))
        assert rows.schema == docs.schema
    kept = rows.collect()
    assert {row["row"] for row in kept} - {40, 41, 42} == {*range(40), 46}
    assert len(kept) == 42 and all(row["mark"] == f"m{row['row']}" for row in kept)


def test_pipeline_of_an_empty_table_and_without_languages(spark, tables):
    docs, folder = tables
    assert language.identify(docs, language.train(docs.where("lang = 'xx'"))).where("lang_pred <> 'und'").count() == 0
    assert corpus_pipeline.keep_known_languages(spark, docs.selectExpr("doc_id", "text", "cast(null as string) as lang"), folder).count() == 45
    docs.limit(0).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_saved_rows_are_spread_over_files(spark):
    table = saved(spark.range(0, 10, numPartitions=1), "numbers", rows_per_file=4)
    assert len(table.inputFiles()) == 3 and sorted(r.id for r in table.collect()) == list(range(10))


def test_frequent_parts_are_aligned_once(monkeypatch, tokenizer_dir):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 8)
    pairs = token_alignment.load(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    aligned, align = [], pairs._align
    monkeypatch.setattr(pairs, "_align", lambda parts: (aligned.extend(parts), align(parts)))
    for i in range(6):
        found, _ = pairs.parts([f"the price of the coin {' '.join(f'x{i}{j}' for j in range(9))}", "the coin"])
        fresh = token_alignment.load(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
        assert [pairs.groups[p] for p in found[-2:]] == [fresh.groups[p] for p in fresh.parts(["the coin"])[0]]
        assert len(pairs.numbers) == len(pairs.groups) == len(pairs.counts) == len(pairs.starts) - 1 < 20
    assert aligned.count("the") == aligned.count("coin") == 1


def test_code_lengths_are_worked_out_for_few_texts_at_once(monkeypatch):
    trees = context_trees.ContextTrees({"a": ["one two three"], "b": ["eins zwei drei"]})
    texts = pa.array(["one", None, "", "zwei drei", "x" * 50, "two"])
    whole, sizes, work = trees.code_lengths(texts), [], trees._code_lengths
    monkeypatch.setattr(context_trees, "AT_ONCE", 10)
    monkeypatch.setattr(trees, "_code_lengths", lambda part: (sizes.append(len(part)), work(part))[1])
    assert (trees.code_lengths(texts) == whole).all() and sizes == [3, 1, 1, 1]
    assert trees.code_lengths(texts[:0]).shape == (0, 2)
