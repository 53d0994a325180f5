"""Quality, mixing, tokens and the pipeline."""

from __future__ import annotations

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from eventide.llm import quality
from eventide.llm.byte_bpe import PATTERN, RANKS_FILE, ByteBpe, decode_documents, encode_documents, token_digests
from eventide.llm.mixing import balance, mix_sources, source_targets
from eventide.llm.quality import document_quality, held_out, passage_features, score_quality, train_quality


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_tiktoken(documents, texts, reference):
    rows = {r["doc_id"]: r for r in decode_documents(encode_documents(documents)).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == reference.encode_ordinary(text or "")
        assert rows[i]["decoded"].decode() == (text or "")


def test_tokens_of_random_strings(ranks_path, reference):
    with open(ranks_path, "rb") as file:
        coder = ByteBpe(file.read())
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("abcdeot \n!'é日🙂 12") for _ in range(rng.randint(0, 40)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode_ordinary(text)


def test_token_rows_of_loose_rows_and_empty_table(loose_rows, no_documents):
    assert token_digests(loose_rows).count() == 4
    assert token_digests(no_documents).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scored = document_quality(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null"), "doc_id").collect()
    assert len(scored) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95


def test_quality_without_labels_and_with_odd_texts(spark, documents, no_documents):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    assert train_quality(documents, labels) is None
    assert {r["score"] for r in score_quality(documents, None).collect()} == {0.5}
    labels = documents.where(~held_out()).selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    model = train_quality(documents, labels)
    scores = [r["score"] for r in score_quality(documents, model).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(no_documents, model).count() == 0


def test_features_do_not_depend_on_neighbours(texts):
    alone = [next(passage_features([text])) for text in texts]
    for order in (range(len(texts)), range(len(texts))[::-1]):
        together = passage_features([texts[i] for i in order])
        assert all(np.array_equal(found, alone[i]) for i, found in zip(order, together, strict=True))


def test_training_takes_documents_whole(spark, monkeypatch):
    texts = [(i, ("plain words here " if i % 2 else "Odd, (words); here! ") * (60 + i)) for i in range(8)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)] * 2, "doc_id long, quality int")
    long_text = (9, "end. " * 64 * 40)

    def model(*more):
        return train_quality(spark.createDataFrame([*texts, *more], "doc_id long, text string"), labels)

    def same(a, b):
        return all(np.array_equal(a[name], b[name]) for name in a)

    without = model()
    assert not same(model(long_text), model((9, long_text[1] + "Another (last) passage")))
    assert same(model(long_text, long_text), model(long_text))
    monkeypatch.setattr(quality, "TRAINING_PASSAGES", 39)
    assert same(model(long_text), without)  # it has 40 passages, so it stays out


def test_targets_share_excess_again():
    assert source_targets([100, 10, 90], [1, 2, 3]) == pytest.approx([42.5, 30, 127.5])
    assert source_targets([0, 0], [1, 2]) == [0, 0]
    assert source_targets([], []) == []


def test_balancing_keeps_both_totals():
    rng = random.Random(1)
    sizes = [rng.randint(1, 500) for _ in range(300)]
    chances = [0.3] * 300
    open_ = balance(chances, sizes, np.random.default_rng(0))
    assert len(open_) <= 2 and all(c in (0, 1) for i, c in enumerate(chances) if i not in open_)
    assert sum(chances) == pytest.approx(90) and np.dot(chances, sizes) == pytest.approx(0.3 * sum(sizes))


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "word " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", None])) for i in range(2500)],
                                 "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
        assert r["taken"] <= 3 * r["size"]
    assert len(rows) == 2500
    for found in by_source.values():
        assert sum(r["taken"] for r in found) == pytest.approx(found[0]["target"], rel=0.01)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_mix_of_odd_and_empty_tables(documents, loose_rows, no_documents):
    assert mix_sources(documents).count() == documents.count()
    assert mix_sources(loose_rows).count() == 4
    assert mix_sources(no_documents).count() == 0


def test_pipeline_runs_on_small_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables).collect()
    assert 0 < len(result) and {r["doc_id"] for r in result} <= {r["doc_id"] for r in docs.collect()}
    assert all(r["n_tokens"] == len(r["ids"]) // 4 for r in result)


def test_pipeline_stages_take_odd_rows(spark, documents, loose_rows, no_documents, data_root):
    tables = os.path.join(data_root, "odd")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, loose_rows, tables).columns == loose_rows.columns
        assert stage(spark, no_documents, tables).count() == 0
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, loose_rows, tables).collect()} == {None, 3}


def test_stages_keep_different_texts_under_one_id(spark):
    # Made-up rows: one id with two unlike texts, one of them twice, and a column named like the score.
    texts = ["the first text has its own words and goes on", "something else altogether stands in this second one"]
    docs = spark.createDataFrame([(7, texts[0], "a", 1.0), (7, texts[1], "a", 1.0), (7, texts[1], "a", 1.0), (8, texts[0] + " now", "a", 1.0)],
                                 "doc_id long, text string, source string, own_score double")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    assert {r["text"] for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect()} == set(texts)
