"""Corpus operators against direct computations, on small rows that include NULL, empty, tied and repeated ones."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

import corpus_pipeline
from candlewick.llm import (
    byte_bpe, decontamination, fingerprints, language, licenses, near_duplicates, queries, sequence_model, token_counts,
    toxicity, url_filter,
)
from candlewick.llm.components import components

#: Invented sentences in three made-up vocabularies.
VOCABULARY = {
    "aa": "lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod tempor".split(),
    "bb": "wokka zuffle brimp quandle frobby snark grumbo thwack plonk wibble".split(),
    "cc": "ñandú çedil óropa éclat ürsprung ßtrom ångel œuvre ìmpeto àncora".split(),
}
ODD = [None, "", " \n\t", "one", "ONE", "!!! 123", "日本語 テスト", "a\u2581b  c", "it's we'll 'tis\n\n  x", "x" * 3000]


def text(name: str, seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY[name], k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, each twice, under ids with a repeat and a NULL, beside columns with clashing names."""
    rows = [(i if i else None, t, i, "kept") for i, t in enumerate(ODD)] + [(3, t, 0, "again") for t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, score string").repartition(3)


def test_every_operator_gives_each_odd_row_a_result(spark, odd_docs, tokenizer_dir):
    counter = token_counts.load(f"{tokenizer_dir}/piece_bpe_32k.model")
    ranks = byte_bpe.load(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    trees = language.ContextTrees({"aa": [text("aa", 1)], "bb": [text("bb", 1)]})
    table = odd_docs.selectExpr("*", "true as learns")
    path = near_duplicates.saved(table, "odd")
    for rows in (path, path.limit(0)):
        results = [
            language.identify(rows, trees), toxicity.score(rows, toxicity.fit(["bad"] * 3, ["fine", "bad"], 0.1)),
            near_duplicates.near_duplicates(rows), fingerprints.compare_with_next(rows), fingerprints.fingerprint(rows),
            token_counts.count_tokens(rows, counter), token_counts.fit_budget(rows, counter, 3),
            byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks), sequence_model.score(rows),
        ]
        for result in results:
            assert result.count() == rows.count(), result.columns
        assert licenses.find_notices(rows).count() == 0


def test_token_counts_of_all_prefixes_equal_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    counter, library = token_counts.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for t in [*filter(None, ODD[:-1]), text("aa", 3), text("cc", 4), "def f(x):\n    return {x: 1}  # ==== \t"]:
        counts, _ = counter.prefixes(pa.array([t]), every=True)
        assert counts.tolist() == [len(library.encode(t[: i + 1])) for i in range(len(t))]


def test_tokens_of_long_runs_are_counted_exactly(tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    counter, library = token_counts.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(4)
    runs = ["=" * 1000, "ab" * 900, " " * 700, "é" * 300, *("".join(r.choices(letters, k=2000)) for letters in ("thein", "ae -="))]
    assert counter.prefixes(pa.array(runs))[0].tolist() == [len(library.encode(run)) for run in runs]
    assert counter.prefixes(pa.array(["=" * 200_000]))[0][0] == 12_502


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, tokenizer_dir):
    ranks = byte_bpe.load(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "he'd 's''ll 're' \r\n 'm", *(text(n, i) for n in VOCABULARY for i in range(3))]
    docs = near_duplicates.saved(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "texts")
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        t = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(t) and bytes(row["data"]) == t.encode()


def _groups(rows: dict[int, str | None], width: int) -> dict[int, int]:
    """Components by comparing every pair."""
    sets = {}
    for i, t in rows.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in rows}
    for a, b in itertools.combinations(sorted(rows), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [4, 2048])
def test_near_duplicates_equal_comparing_all_pairs(spark, block):
    rows, r = dict(enumerate(ODD[:-2])), random.Random(5)
    for base in range(6):
        words = text("aa", base, 80).split() + [f"w{base}x{i}" for i in range(80)]
        for _ in range(15):
            changed = [w if r.random() > 0.03 else f"n{r.random()}" for w in words]
            rows[len(rows)] = " ".join(changed)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    found = near_duplicates.near_duplicates(docs, width=4, block=block).collect()
    assert {f["doc_id"]: f["component_id"] for f in found} == _groups(rows, 4)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (1, 0)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_leaks_are_found_with_edits_and_clean_text_is_not():
    r = random.Random(2)
    items = [" ".join(f"{r.choice(VOCABULARY['aa'])}{r.randrange(90)}" for _ in range(30)) for _ in range(20)]
    texts = [None, "", text("aa", 9, 300)]
    for item in items:
        letters = list(item)
        for _ in range(len(letters) // 20):
            letters[r.randrange(len(letters))] = "q"
        texts.append(text("aa", 1) + " " + "".join(letters).upper() + " " + text("bb", 2))
    found = decontamination.ItemIndex(list(range(20)), items, 0.1).leaks(pa.array(texts))
    assert {(t - 3, i) for t, i, _, _ in found} == {(i, i) for i in range(20)}


def test_exact_copies_are_found_in_unspaced_text_and_of_short_items():
    r = random.Random(4)
    chinese = lambda n: "".join(chr(r.randrange(0x4E00, 0x9FA5)) for _ in range(n))
    code = lambda n: "".join(r.choices("abcxyz()[]=+;.", k=n))
    items = [make(n) for make in (chinese, code) for n in (7, 13, 20, 40, 65, 120)] + ["Two words", "-" * 70, "x y" * 30]
    texts = [make(300) + item + make(300) for item in items for make in (chinese, code)]
    texts += [f"({item})" for item in items] + [None, "", "-" * 5000]
    found = decontamination.ItemIndex(list(range(len(items))), items, 0.1).leaks(pa.array(texts))
    wanted = {(t, i) for t, whole in enumerate(texts) for i, item in enumerate(items) if item.lower() in (whole or "").lower()}
    assert wanted == {(t, i) for t, i, _, edits in found if edits == 0} and len(wanted) > 3 * len(items)


def test_region_distance_equals_plain_dynamic_programme():
    def plain(item, region):
        row = [0] * (len(region) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(region, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    r = random.Random(3)
    for _ in range(30):
        item, *regions = (bytes(r.choices(b"abc", k=r.randrange(1, 15))) for _ in range(5))
        assert decontamination.distances(item, regions).tolist() == [plain(item, region) for region in regions]


def test_language_held_out_accuracy(spark):
    trees = language.ContextTrees({name: [text(name, i) for i in range(5)] for name in VOCABULARY})
    rows = [(i, text(name, 100 + i, 8), name) for i, name in enumerate(list(VOCABULARY) * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r["lang_pred"] == r["lang"] for r in language.identify(docs, trees).join(docs, "doc_id").collect())


def test_toxicity_is_learned_without_clean_labels():
    # "grrk" and "blarg" are made-up insults.
    toxic = [text("aa", i) + (" grrk" if i % 2 else " blarg") for i in range(40)]
    unlabelled = [text("aa", 100 + i) + (" grrk" if i % 10 == 0 else "") for i in range(200)]
    weights, offset = toxicity.fit(toxic, unlabelled, 0.1)
    owner, feature = toxicity._presence([text("aa", 999, 500) + " grrk", text("aa", 998, 500)])
    bad, good = offset + np.bincount(owner, weights[feature], 2)
    assert bad > 0 > good


def test_fitting_toxicity_takes_little_memory_for_each_further_text():
    toxic = [text("aa", i) + " grrk" for i in range(40)]  # a made-up insult
    unlabelled = [" ".join(f"w{i}x{k}" for k in range(500)) for i in range(3000)]
    toxicity.fit(toxic, unlabelled[:10], 0.1)
    tracemalloc.start()
    toxicity.fit(toxic, unlabelled, 0.1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40 << 20


def test_fingerprints_ignore_order_and_change_step_by_step(spark):
    whole, turned, part, line = fingerprints.vectors(pa.array(["a b c\nd e", "d e\na b c", "a b c", "d e"]))[:, None]
    assert whole == turned and fingerprints.combined(part, line) == whole and fingerprints.combined(whole, line, -1) == part
    docs = spark.createDataFrame([(1, "a b c\nd e"), (2, "a b c")], "doc_id long, text string")
    changes = spark.createDataFrame([(1, "d e", -1)], "doc_id long, paragraph string, sign int")
    found = dict(fingerprints.amend(fingerprints.fingerprint(docs), changes).collect())
    assert found[1] == found[2]


def test_next_document_is_found_across_partitions(spark):
    rows = [(i, text("aa", i, 1 + i % 7)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_with_next(docs).collect()}
    for (i, own), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        edited = own[: len(own) - len(own) // 4] + after[: len(own) // 4]
        assert found[i] == fingerprints.sha256(edited.encode()).hexdigest()


def test_license_notices_with_changed_words(spark):
    notice = "PERMISSION is hereby granted, free of charge, to any one obtaining a copy of this software and its files"
    texts = [f"{text('aa', 1)}. Released under the MIT License. {text('bb', 1)}", "under the license of the MIT", None, notice]
    templates = {"MIT": "Released under the MIT License", "long": notice.replace("one", "person")}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_notices(docs, templates).collect()}
    assert found == {(0, "MIT"), (3, "long")}


def _licenses(spark, texts, *templates):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs, *templates).select("doc_id", "license").collect()
    return [sorted(name for i, name in found if i == k) for k in range(len(texts))]


def test_license_notices_that_differ_in_the_deciding_word(spark):
    templates = {
        "MIT": "Released under the MIT License", "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY": "Licensed under CC BY 4.0", "CC-BY-NC": "Licensed under CC BY-NC 4.0",
    }
    texts = [
        "Released under the BSD License", "Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0",
        "Licensed under the Mozilla Public License, Version 2.0",
        "Licensed under the MIT License or the Apache License, Version 2.0",
    ]
    assert _licenses(spark, texts, templates) == [[], ["CC-BY"], ["CC-BY-NC"], [], ["Apache-2.0", "MIT"]]
    assert _licenses(spark, ["Licensed under CC BY-SA 4.0"], {"CC-BY-NC": templates["CC-BY-NC"]}) == [[]]


def test_every_common_license_line_and_full_text_is_reported(spark):
    lines = {
        "All rights reserved.": "All-rights-reserved", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "licensed under the GNU General Public License, version 2, for 3 years": "GPL-2.0", "Licensed under the GNU GPL": "GPL",
        "Released under the BSD License": "BSD", "Licensed under CC BY 4.0": "CC-BY", "Licensed under CC BY-SA 4.0": "CC-BY-SA",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0", "Released under the ISC License": "ISC",
        "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0", "Licensed under the GNU GPL v2": "GPL-2.0",
        "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of "
        "the License, or (at your option) any later version.": "GPL-2.0-later",
        "Licensed under the Mozilla Public License, Version 1.1": "MPL-1.1", "SPDX-License-Identifier: GPL-3.0": "GPL-3.0",
    }
    whole = {
        t: name for name, given in licenses.TEMPLATES.items() if not isinstance(given, str) for t in given if len(t) > 600
    }
    assert len(whole) == 13
    texts = [f"{text('aa', 1)}. {t} {text('bb', 1)}" for t in [*lines, *whole]]
    assert _licenses(spark, texts) == [[name] for name in [*lines.values(), *whole.values()]]


def test_every_license_line_of_the_documents_is_reported(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    line = r"(?i)\b(licensed under|released under|all rights reserved)\b"
    wanted = {r["doc_id"] for r in docs.where(docs.text.rlike(line)).collect()}
    assert wanted and wanted == {r["doc_id"] for r in licenses.find_notices(docs).collect()}


def test_url_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme/x", "http://A.Example.NET/en/1?q#f", "http://example.network/en/", "https://b.net", "x://c.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in url_filter.judge(pages, ["example.net/en/"], ["net/"], None).collect()}
    assert [rows[i]["host"] for i in range(7)] == ["", "", "", "a.example.net", "example.network", "b.net", "c.net"]
    assert [rows[i]["rule"] for i in range(7)] == [None, None, None, "example.net/en/", None, None, "net/"]
    assert rows[3]["path"] == "/en/1" and rows[6]["verdict"] == "block" and rows[0]["verdict"] == "allow"


def test_clean_hosts_that_contain_an_unwanted_word_are_allowed(spark, tmp_path):
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/pages.parquet").select("page_id", "url")
    clean = ["downloads-eu.example.com", "uploads-1.example.com", "alphabets.example.org"]
    more = spark.createDataFrame([(-i, f"https://{h}/en/{i}") for i in range(1, 9) for h in clean], pages.schema)
    pages.union(more).write.parquet(str(tmp_path / "pages.parquet"))
    rows = queries.judge_urls(spark, str(tmp_path)).collect()
    assert {r["verdict"] for r in rows if r["host"] in clean} == {"allow"}
    assert {r["verdict"] for r in rows if "casino-win" in r["host"]} == {"block"}


def test_encoded_words_go_back_as_one_row_for_each_parcel():
    batch = pa.RecordBatch.from_pydict({"parcel": [7, 5, 7, 5, 7], "place": pa.array([2, 0, 0, 1, 1], pa.int32())})
    rows = byte_bpe._packed([batch], [b"aaaa", b"bb", b"cc", b"", b"dd"], 2).to_pylist()
    assert [row["parcel"] for row in rows] == [5, 7]
    assert [row["ids"] for row in rows] == [b"bb", b"ccddaaaa"]
    assert [np.frombuffer(row["sizes"], np.int32).tolist() for row in rows] == [[1, 0], [1, 1, 2]]
    assert [np.frombuffer(row["places"], np.int32).tolist() for row in rows] == [[0, 1], [0, 1, 2]]


def test_url_models_learn_from_every_url(spark):
    """Each random host is seen once, so it is only cheap to encode if the models counted that very URL."""
    letters = random.Random(1)
    hosts = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(6600)]
    accepted = spark.createDataFrame([(f"shop{i}.example.com/{i}",) for i in range(40)], "url string")
    rejected = spark.createDataFrame([(host,) for host in hosts[:6000]], "url string")
    bits = url_filter.train(accepted, rejected).trees.code_lengths(pa.array(hosts))[:, 1]
    assert bits[:6000].max() < 40 < bits[6000:].min()
    few = url_filter.train(accepted, rejected, most=2000).trees
    assert sum(len(order[1]) for order in few.orders) <= 2000 and len(few.orders[0][1]) >= 26


def test_baum_welch_raises_the_likelihood_and_forward_is_exact():
    texts = pa.array([text(name, i) for name in VOCABULARY for i in range(8)])
    hashes, endings, heads = sequence_model.text_words(texts)
    model = sequence_model._first_model(np.unique(hashes))
    tokens = model.classes(hashes, endings, heads)
    before = model.forward(*tokens).sum()
    for _ in range(5):
        model = model.updated(model.expected(*tokens))
        after = model.forward(*tokens).sum()
        assert after > before
        before = after
    codes = tokens[0][:3]
    paths = itertools.product(range(sequence_model.STATES), repeat=3)
    total = sum(
        model.start[p[0]] * model.moves[p[0], p[1]] * model.moves[p[1], p[2]] * np.prod(model.emits[codes, p]) for p in paths
    )
    assert model.forward(codes, np.array([0]), np.array([3]))[0] == pytest.approx(np.log(total))


def test_sequence_training_counts_only_the_first_piece_of_a_text_as_a_start():
    begins, lengths, first = sequence_model.pieces(np.array([1, 600, 256]))
    assert begins.tolist() == [0, 1, 257, 513, 601] and lengths.tolist() == [1, 256, 256, 88, 256]
    assert first.tolist() == [True, True, False, False, True]
    model = sequence_model._first_model(np.arange(5, dtype=np.uint64))
    counts = model.expected(np.arange(857) % 7, begins, lengths, first)
    assert counts[: sequence_model.STATES].sum() == pytest.approx(3)
    assert counts[sequence_model.STATES + sequence_model.STATES**2 : -1].sum() == pytest.approx(857)


def test_sequence_scores_equal_a_count_by_hand_and_a_plain_recursion(spark):
    """Base score, known tokens and the model's score, against loops over single words."""
    texts = [*ODD[:-1], *(text(name, i, 30 + 300 * (i == 2)) for name in VOCABULARY for i in range(4)), "wokka never-seen-word"]
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)]
    docs = near_duplicates.saved(spark.createDataFrame(rows, "doc_id long, text string, learns boolean"), "sequences")
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = Counter(w for _, t, learns in rows if learns for w in [*split(t), None])
    n, kinds = sum(counts.values()), len(counts)
    known = [w for w in counts if w]
    hashes = sequence_model.text_words(pa.array([" ".join(known)]))[0].view(np.int64)
    by_count = sorted(zip([-counts[w] for w in known], hashes.tolist(), strict=True))
    frequent = np.array([h for _, h in by_count]).view(np.uint64)
    model = sequence_model.trained(docs.where("learns").select("text"), frequent)
    found = {r["doc_id"]: r for r in sequence_model.score(docs).collect()}
    for i, t, _ in rows:
        tokens = [*split(t), None]
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in tokens))
        codes, _, _ = model.classes(*sequence_model.text_words(pa.array([t])))
        state, total = model.start * model.emits[codes[0]], 0.0
        for code in codes[1:]:
            total, state = total + math.log(state.sum()), state / state.sum() @ model.moves * model.emits[code]
        assert row["score"] == pytest.approx((total + math.log(state.sum())) / math.log(10), rel=1e-6)


def test_pipeline_stages_keep_clean_documents_once(spark):
    root = os.environ["TEST_DATA_DIR"]
    out = corpus_pipeline.run(spark, f"{root}/odd")
    assert out.where("not intact").count() == 0
    assert out.count() == out.select("doc_id").distinct().count() > 500
