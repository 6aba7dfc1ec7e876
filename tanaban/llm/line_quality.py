"""Scores documents for quality by labelling their lines good or bad.

A linear-chain conditional random field sees features of each line and of its neighbours,
and how good and bad lines follow each other. Forward-backward marginals give each line's
probability of being good; their mean, weighted by line length, is the document's quality.
The field learns from documents' labels: all lines of a document carry its label at first;
then lines of bad documents that look good (a header above junk) are taken as good. Last,
the mean's scale is fitted to the labels, so that a score of one half divides good from bad.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm import chains
from tanaban.llm.labelled import FOLDS, HELD_OUT, labelled_texts, training_labels
from tanaban.llm.rows import remainder, with_computed
from tanaban.sources.tables import read_table

#: The field is fitted on at most MAX_LABELLED labelled documents, and on a stretch of at most
#: MAX_LINES lines from the middle of each: 1.2 million lines, which take 0.4 GB.
MAX_LABELLED, MAX_LINES = 6000, 200
STEPS, RATE, RIDGE = 150, 0.1, 1e-3
THRESHOLD = 0.5
N_FEATURES = 11

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>=_~^{}[]\\/@+"
_ENDS = (b".", b"!", b"?", b":", b'"', b")")


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line with a word, and the lines' lengths in bytes."""
    rows, sizes, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)

        def share(signs: bytes) -> float:
            return (size - len(line.translate(None, signs))) / size

        upper, lower = share(_UPPER), share(_LOWER)
        follows = sum(a == b for a, b in zip(words, words[1:]))
        rows.append(
            (
                1.0,
                np.log1p(n) / 5,
                upper / (upper + lower + 0.01),
                min(1.0, 5 * share(_SYMBOLS)),
                min(1.0, 5 * share(_DIGITS)),
                min(1.0, 10 * share(b"!?")),
                len(set(words)) / n,
                follows / n,
                min(2.0, (size - n + 1) / n / 10),
                float(words[-1].endswith(_ENDS)),
                float(line in seen),
            )
        )
        sizes.append(size)
        seen.add(line)
    return np.array(rows, float).reshape(-1, N_FEATURES), np.array(sizes, float)


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features with those of the lines before and after (zero at the ends)."""
    none = np.zeros((1, features.shape[1]))
    return np.hstack([features, np.vstack([none, features[:-1]]), np.vstack([features[1:], none])])


def _marginals(x, offsets, lengths, model):
    """Of each line: probability of being good; and expected moves between bad and good."""
    weights, moves, first = model
    emit = np.exp(np.clip(np.stack([np.zeros(len(x)), x @ weights], axis=1), -30, 30))
    start = np.broadcast_to(np.exp(first), (len(offsets), 2))
    state, moved, _ = chains.marginals(emit, offsets, lengths, start, np.exp(moves))
    return state[:, 1], moved


def fit(documents: list[np.ndarray], labels: np.ndarray):
    """Weights, moves and start of the field that make the lines' labels likeliest."""
    lengths = np.array([len(d) for d in documents])
    offsets = np.cumsum(lengths) - lengths
    x = np.vstack([with_neighbours(d) for d in documents])
    of_document = np.repeat(labels, lengths)
    inner = np.ones(len(x), bool)
    inner[offsets + lengths - 1] = False
    good = of_document.copy()
    model = [np.zeros(x.shape[1]), np.zeros((2, 2)), np.zeros(2)]
    for _ in range(2):
        pairs = 2 * good[:-1][inner[:-1]] + good[1:][inner[:-1]]
        moves = np.bincount(pairs.astype(int), minlength=4).reshape(2, 2)
        opening = np.bincount(good[offsets].astype(int), minlength=2)
        mean, spread = [0 * p for p in model], [0 * p for p in model]
        for step in range(1, STEPS + 1):  # Adam
            p, moved = _marginals(x, offsets, lengths, model)
            opened = p[offsets].sum()
            found = [x.T @ (good - p), moves - moved, opening - [len(offsets) - opened, opened]]
            for i, gradient in enumerate(found):
                gradient = gradient / len(x) - RIDGE * model[i]
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                spread[i] = 0.99 * spread[i] + 0.01 * gradient**2
                model[i] = model[i] + RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
        p, _ = _marginals(x, offsets, lengths, model)
        good = np.where((of_document == 0) & (p > 0.5), 1.0, of_document)
    return model


def _document_means(p, sizes, offsets):
    return np.add.reduceat(p * sizes, offsets) / np.add.reduceat(sizes, offsets)


def fit_scale(means: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from the lines' mean to the document's label."""
    x = np.stack([means, np.ones(len(means))], axis=1)
    w = np.array([6.0, -3.0])
    for _ in range(50):  # Newton's method, with the ridge pulling to the first guess
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (labels - p) - 0.1 * (w - [6.0, -3.0])
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return (float(w[0]), float(w[1])) if w[0] > 0 else (6.0, -3.0)


def _sampled():
    def one(text):
        features, sizes = line_features(text)
        first = max(0, len(features) - MAX_LINES) // 2
        stretch = slice(first, first + MAX_LINES)
        return (features[stretch].ravel(), sizes[stretch]) if len(features) else (None, None)

    return lambda texts: list(zip(*map(one, texts), strict=True))


def _scorer(model, scale):
    slope, offset = scale

    def start():
        def score(texts):
            found = [line_features(t) for t in texts]
            lengths = np.array([len(f) for f, _ in found])
            some = np.flatnonzero(lengths)
            means, bad = np.zeros(len(found)), np.zeros(len(found), int)
            if len(some):
                sizes = np.concatenate([found[i][1] for i in some])
                x = np.vstack([with_neighbours(found[i][0]) for i in some])
                offsets = np.cumsum(lengths[some]) - lengths[some]
                p, _ = _marginals(x, offsets, lengths[some], model)
                means[some] = 1 / (1 + np.exp(-slope * _document_means(p, sizes, offsets) - offset))
                bad[some] = np.add.reduceat((p < 0.5).astype(int), offsets)
            return means, lengths, bad

        return score

    return start


def score_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """`doc_id`, `held_out`, `score` (0 to 1), `predicted`, `n_lines` and `n_bad_lines` for
    each row of `docs`.

    `labels` has `doc_id` and `quality`. Texts without a word (null, empty, blank) have no
    lines and score 0. Without training labels each line is as likely good as bad."""
    chosen = training_labels(labels, "quality", most)
    sample = with_computed(labelled_texts(docs, chosen), "features array<double>, sizes array<double>", _sampled, drop=["text"])
    rows = sample.where("features is not null").orderBy("_id").select("label", "features", "sizes").toArrow()
    documents = [np.array(f, float).reshape(-1, N_FEATURES) for f in rows["features"].to_pylist()]
    model, scale = [np.zeros(3 * N_FEATURES), np.zeros((2, 2)), np.zeros(2)], (6.0, -3.0)
    if documents:
        model = fit(documents, rows["label"].to_numpy())
        lengths = np.array([len(d) for d in documents])
        offsets = np.cumsum(lengths) - lengths
        p, _ = _marginals(np.vstack([with_neighbours(d) for d in documents]), offsets, lengths, model)
        scale = fit_scale(_document_means(p, np.concatenate(rows["sizes"].to_pylist()), offsets), rows["label"].to_numpy())
    scored = with_computed(docs.select("doc_id", "text"), "score double, n_lines long, n_bad_lines long", _scorer(model, scale), drop=["text"])
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each row of `documents`, learned from `labels`."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
