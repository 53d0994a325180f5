"""Exact, near and line deduplication against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd

from eventide.llm import near_dedup
from eventide.llm.components import connected_components
from eventide.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, misra_gries
from eventide.llm.line_dedup import remove_repeated_windows
from eventide.llm.near_dedup import _parity, near_duplicates
from tests.llm.conftest import sentence


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(sets):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = [shingles(t) for t in texts]
    group = groups_by_brute_force(sets)
    rows = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in rows.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 6


def test_large_group_of_copies_around_the_limit(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PAIRS_PER_TEXT", 7)  # so that the pairs of one text are dealt to many parts
    rng = random.Random(8)
    words = sentence(rng, 150).split()
    edited = [" ".join(f"new{rng.random()}" if rng.random() < share else w for w in words)
              for share in (0.01, 0.02, 0.03, 0.04, 0.06) for _ in range(40)]
    rng.shuffle(edited)
    group = groups_by_brute_force([shingles(t) for t in edited])
    found = near_duplicates(spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))
    assert max(map(group.count, group)) > 80 and len(set(group)) > 20


def test_parity_bitmaps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 50, 3000, 40_000):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.concatenate((a[size // 5:], rng.integers(0, 1 << 63, size // 7, dtype=np.uint64))))
        unlike = sum(int(x).bit_count() for x in (_parity(a) ^ _parity(b)).view(np.uint64))
        assert unlike <= len(np.setxor1d(a, b))


def test_near_duplicates_of_loose_rows_and_empty_table(loose_rows, no_documents):
    rows = near_duplicates(loose_rows).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in rows) == [(-1, -1, True)] * 2 + [(3, 3, True)] * 2
    assert near_duplicates(no_documents).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 150)}


def test_exact_duplicates_equal_statement(documents, loose_rows, texts):
    con = duckdb.connect()
    frame = pd.DataFrame({"doc_id": range(len(texts)), "text": pd.Series(texts, dtype=object)})
    con.register("documents", frame)
    assert sorted(map(tuple, exact_duplicates(documents).collect())) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    rows = exact_duplicates(loose_rows).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows} == {(None, 3, 4, False), (3, 3, 4, True)}


def test_exact_duplicates_of_empty_table(no_documents):
    assert exact_duplicates(no_documents).count() == 0


def test_frequent_values_survive_bounded_counting():
    stream = [pd.Series(["hot"] * 30 + [f"{k}-{i}" for i in range(50)]) for k in range(20)]
    counts = misra_gries(iter(stream), k=10)
    assert "hot" in counts and len(counts) <= 10


def test_line_windows_equal_brute_force(documents, texts):
    places = defaultdict(list)
    for i, text in enumerate(texts):
        lines = [(k, x.strip(" ")) for k, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        for k in range(len(lines) - 2):
            places[tuple(x for _, x in lines[k:k + 3])].append((i, lines[k][0], lines[k + 2][0]))
    cut = defaultdict(set)
    for found in places.values():
        for i, start, end in sorted(found)[1:]:
            cut[i] |= set(range(start, end + 1))
    want = {i: t if i not in cut else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[i])
            for i, t in enumerate(texts)}
    result = remove_repeated_windows(documents)
    assert set(documents.columns) < set(result.columns)
    assert {r["doc_id"]: r["text"] for r in result.collect()} == want
    assert len(cut) >= 6


def test_line_windows_of_loose_rows_and_empty_table(loose_rows, no_documents):
    assert {r["lines_removed"] for r in remove_repeated_windows(loose_rows).collect()} == {0}
    assert remove_repeated_windows(no_documents).count() == 0


def test_passages_within_lines_are_cut(spark):
    rng = random.Random(8)

    def said(*words):
        return " ".join(sentence(rng, n).capitalize() + "." for n in words)

    first, passage, long = said(9, 9), said(20, 4, 30), said(55)
    own = [said(12, 12) for _ in range(8)]
    initials = "J. R. R. Tolkien wrote"
    texts = [f"{first} {passage} {own[0]}\n{long}", f"{own[1]} {passage} {own[2]}", f"{own[3]} {passage}\n{own[4]}",
             passage.replace(". ", ".\n"), f"{own[5]}\n{long} {own[6]}", f"{initials} {own[7]}", f"{initials} this."]
    want = [texts[0], f"{own[1]} {own[2]}", f"{own[3]} \n{own[4]}", "", f"{own[5]}\n{own[6]}", *texts[5:]]
    rows = remove_repeated_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text"] for r in sorted(rows)] == want
    assert [r["lines_removed"] for r in sorted(rows)] == [0, 0, 0, 3, 0, 0, 0]


def test_white_space_around_lines_does_not_count(spark):
    texts = ["one line\nand two\nand three\nown", "one line\r\nand two\r\nand three\r\nother", "\tone line\t\nand two \t\n\t\nand three\nlast"]
    rows = remove_repeated_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text"] for r in sorted(rows)] == [texts[0], "other", "last"]


def test_windows_of_sentences_equal_brute_force(spark):
    # Made-up texts of few short sentences, so that runs of three often repeat, within lines and over their ends.
    rng = random.Random(6)
    said = ["Yes.", "No!", "Who knows?", "A B.", "It rains today.", sentence(rng, 55) + "."]
    texts = ["".join(rng.choice(said) + rng.choice([" ", " ", "\n", "\n\n"]) for _ in range(rng.randint(1, 9))).strip() for _ in range(60)]

    def units(text):  # places count sentences, and blank lines too
        return [(k, u) for k, u in enumerate(u for line in text.split("\n") for u in re.split(r"(?<=[.!?]) ", line)) if u]

    places = defaultdict(list)
    for i, text in enumerate(texts):
        found = units(text)
        for k, (at, unit) in enumerate(found):
            for length in (1, 2, 3):
                rows = found[k:k + length]
                words = [len(u.split()) for _, u in rows]
                if len(rows) == length and (length == 3 or (sum(words) >= 50 and (length == 1 or max(words) < 50))):
                    places[tuple(u for _, u in rows)].append((i, at, rows[-1][0]))
    cut = defaultdict(set)
    for found in places.values():
        for i, start, end in sorted(found)[1:]:
            cut[i] |= set(range(start, end + 1))
    want = {i: [u for k, u in units(text) if k not in cut[i]] for i, text in enumerate(texts)}
    rows = remove_repeated_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [u for _, u in units(r["text"]) if u.strip()] for r in rows} == want
    assert sum(map(bool, cut.values())) > 20


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    sketches, setting = near_dedup._sketches, "spark.sql.execution.arrow.maxBytesPerBatch"

    def bounded(frames, width):
        for frame in frames:
            assert frame["text"].str.len().sum() < 6 << 20
            yield from sketches(iter([frame]), width)

    monkeypatch.setattr(near_dedup, "_sketches", bounded)
    before = spark.conf.get(setting)
    docs = spark.range(0, 12, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 200000) as text")
    assert near_dedup.near_duplicates(docs).where("kept").count() == 12
    assert spark.conf.get(setting) == before
