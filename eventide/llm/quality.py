"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded from its
character classes and repeated words; a gated attention network weighs the passages, and the weighted
sum is scored. Training uses a bounded sample of labelled documents; scoring runs over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shingles import mix, text_groups, word_hashes
from eventide.session import run_folder
from eventide.sources import read_table

#: Words in a passage.
PASSAGE = 64
#: Training uses at most this many labelled documents, each whole, and at most this many passages of them in all.
TRAINING_DOCS, TRAINING_PASSAGES = 4000, 300_000
#: A document is accepted from this score on.
ACCEPTED = 0.3

_HIDDEN, _GATES, _PAIRS = 24, 12, 192
_CLASSES = 40


def _class_table() -> np.ndarray:
    """Class of each byte: letter case, digit, white space, non-ASCII, or the punctuation mark itself."""
    table = np.full(256, 4, np.int64)
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[32, *range(9, 14)]] = 3
    marks = [b for b in range(33, 127) if table[b] == 4]
    table[marks] = 5 + np.arange(len(marks))
    return table


_CLASS = _class_table()
#: Pairs of neighbouring classes are hashed to this many features.
_PAIR_FEATURE = (mix(np.arange(_CLASSES * _CLASSES, dtype=np.uint64)) % np.uint64(_PAIRS)).astype(np.int64)
FEATURES = _PAIRS + 3


def passage_features(texts) -> Iterator[np.ndarray]:
    """For each text, a row of features per passage of ``PASSAGE`` words; one row of zeros without words."""
    for group in text_groups(texts):
        data = b"\n".join(group)
        starts, words = word_hashes(data)
        offsets = np.cumsum([0] + [len(text) + 1 for text in group])
        bounds = np.searchsorted(starts, offsets)
        first_word = np.repeat(bounds[:-1], np.diff(bounds))
        index = np.arange(len(words)) - first_word
        opens = index % PASSAGE == 0
        passage = np.cumsum(opens) - 1
        n = int(opens.sum())
        counts = np.bincount(passage, minlength=n).astype(np.float32)
        codes = _CLASS[np.frombuffer(data, np.uint8)]
        pairs = _PAIR_FEATURE[codes[:-1] * _CLASSES + codes[1:]]
        begin = starts[opens]
        place = np.arange(len(pairs))
        of_byte = np.searchsorted(begin, place, side="right") - 1
        # a passage ends with its text; the last entry is for bytes before any word
        stop = np.append(offsets[np.searchsorted(offsets, begin, side="right")] - 2, 0)
        inside = place < stop[of_byte]
        found = np.bincount(of_byte[inside] * _PAIRS + pairs[inside], minlength=n * _PAIRS)[:n * _PAIRS]
        features = np.zeros((n, FEATURES), np.float32)
        if n:
            found = found.reshape(n, _PAIRS).astype(np.float32)
            features[:, :_PAIRS] = np.sqrt(found / found.sum(axis=1, keepdims=True).clip(1))
            for k in (1, 2):
                again = np.zeros(len(words), bool)
                again[k:] = (words[k:] == words[:-k]) & (index[k:] >= k)
                features[:, _PAIRS + k - 1] = np.bincount(passage[again], minlength=n) / counts
            features[:, _PAIRS + 2] = np.log1p(counts) / np.log1p(PASSAGE)
        rows = np.concatenate(([0], np.cumsum(opens)))[bounds]
        for a, b in zip(rows[:-1], rows[1:]):
            yield features[a:b] if b > a else np.zeros((1, FEATURES), np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: dict, x: np.ndarray, starts: np.ndarray) -> dict:
    """Passage encodings, gates, attention within each document (``starts``: its first row) and score."""
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ model["encode"] + model["encode_bias"])
    a, g = np.tanh(h @ model["content"]), _sigmoid(h @ model["gate"])
    weight = np.exp(np.clip((a * g) @ model["attend"], -30, 30))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    z = np.add.reduceat(weight[:, None] * h, starts)
    return {"sizes": sizes, "h": h, "a": a, "g": g, "weight": weight, "z": z,
            "score": _sigmoid(z @ model["out"] + model["out_bias"])}


def _gradients(model: dict, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict:
    f = _forward(model, x, starts)
    error = (f["score"] - y) / len(y)
    to_z = np.repeat(error[:, None] * model["out"], f["sizes"], axis=0)
    pull = (f["h"] * to_z).sum(axis=1)
    mean = np.repeat(np.add.reduceat(f["weight"] * pull, starts), f["sizes"])
    to_attention = (f["weight"] * (pull - mean))[:, None]
    to_a = to_attention * model["attend"] * f["g"] * (1 - f["a"] ** 2)
    to_g = to_attention * model["attend"] * f["a"] * f["g"] * (1 - f["g"])
    to_h = f["weight"][:, None] * to_z + to_a @ model["content"].T + to_g @ model["gate"].T
    to_h *= 1 - f["h"] ** 2
    return {"encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "content": f["h"].T @ to_a,
            "gate": f["h"].T @ to_g, "attend": (f["a"] * f["g"] * to_attention).sum(axis=0),
            "out": f["z"].T @ error, "out_bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64) -> dict:
    """Train on one feature matrix per document by Adam on the log loss; equal inputs give equal models."""
    rng = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, _HIDDEN), "encode_bias": (_HIDDEN,), "content": (_HIDDEN, _GATES),
              "gate": (_HIDDEN, _GATES), "attend": (_GATES,), "out": (_HIDDEN,), "out_bias": (1,)}
    model = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s)).astype(np.float32)
             for k, s in shapes.items()}
    model["encode"] *= 4
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for k in range(0, len(order), batch):
            chosen = order[k:k + batch]
            starts = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
            slope = _gradients(model, np.concatenate([bags[i] for i in chosen]), starts, labels[chosen])
            step += 1
            for name, value in model.items():
                g = slope[name] + 1e-5 * value
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.999 * second[name] + 0.001 * g * g
                value -= (0.005 * (first[name] / (1 - 0.9 ** step))
                          / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def _bags(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        bags = list(passage_features(frame["text"]))
        yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": frame["quality"], "passages": [len(bag) for bag in bags],
                            "bag": [bag.astype(np.float16).tobytes() for bag in bags]})


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of all, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Fit on up to ``TRAINING_DOCS`` labelled documents that aren't held out, chosen by hash of the id.

    A document enters with all its passages, or not at all where those chosen before it leave too little of
    ``TRAINING_PASSAGES``. Of different texts under one id, one is used. Rows with a null id or label are ignored.
    Returns None if no document is labelled.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
    order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    chosen = usable.select("doc_id", "quality").distinct().orderBy(*order).limit(TRAINING_DOCS)
    folder = run_folder(docs.sparkSession, "quality")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInPandas(_bags, "doc_id long, quality int, passages long, bag binary") \
        .groupBy("doc_id", "quality").agg(F.min(F.struct("passages", "bag")).alias("own")).select("doc_id", "quality", "own.*") \
        .write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    left, fitting = TRAINING_PASSAGES, []
    for row in found.select("doc_id", "quality", "passages").orderBy(*order).collect():  # TRAINING_DOCS rows at most
        if row["passages"] <= left:
            left -= row["passages"]
            fitting.append((row["doc_id"], row["quality"]))
    if not fitting:
        return None
    fitting = docs.sparkSession.createDataFrame(fitting, "doc_id long, quality int")
    rows = found.join(F.broadcast(fitting), ["doc_id", "quality"]).select("doc_id", "quality", "bag").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return fit(bags, np.array([r["quality"] for r in rows], np.float32))


def _scores(texts: pd.Series, model: dict | None) -> pd.Series:
    out: list[np.ndarray] = []
    bags: list[np.ndarray] = []

    def flush():
        if bags:
            starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
            out.append(_forward(model, np.concatenate(bags), starts)["score"])
            bags.clear()

    if model is None:
        return pd.Series(np.full(len(texts), 0.5))
    for bag in passage_features(texts):
        bags.append(bag)
        if len(bags) == 512:
            flush()
    flush()
    return pd.Series(np.concatenate(out).astype(float) if out else np.zeros(0))


def score_quality(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) from the whole text to every row of ``docs``.

    A column of that name is replaced. A null or empty text is a bag with one empty passage. Without a model every score is 0.5.
    """
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from map(partial(_scores, model=model), batches)

    return docs.withColumn("score", F.pandas_udf(scores, "double")("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document in ``documents``, learned from ``labels.quality`` outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
