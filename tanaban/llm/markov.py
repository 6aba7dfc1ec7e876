"""Scores texts with a hidden Markov language model trained on the corpus.

Each latent state emits classes of words: the OWN_WORDS most frequent words have a class
each, all others share SHAPES classes by their last two letters, and the end of a text is a
class too. Within a class, a word's probability follows from its count, with one more count
for each word and for all unseen words together. So the model is a proper distribution over
all texts, its parameters have a fixed size, and every distinct word of the corpus counts.

- Word counts of all training documents are summed in tasks before they are shuffled.
- Counts of the COUNTED most frequent words travel to the tasks; the others stay a table,
  which the documents' rarer words are joined with by hash.
- Baum-Welch: tasks compute the expected counts of their documents and sum them up. The
  training documents come in blocks; after each block its new counts replace its old ones in
  the total, which gives the next parameters at once. So all documents count equally, and a
  few passes over them suffice until their likelihood settles. The first guess is noise.
- The scaled forward recursion gives the exact probability of each whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm import chains
from tanaban.llm.rows import remainder, with_computed
from tanaban.sources.tables import read_table
from tanaban.storage import stage

STATES = 8
#: Blocks that the training documents come in, and the part of their log likelihood that a
#: pass over all of them must gain for another one to follow.
BLOCKS, SETTLED = 8, 1e-3
OWN_WORDS, SHAPES, COUNTED = 4096, 1024, 131_072
END = OWN_WORDS + SHAPES
CLASSES = END + 1
#: Training sequences are cut into stretches of this length; scored ones never are.
STRETCH = 512
#: Positions whose state probabilities a task holds at once.
POSITIONS = 400_000
#: Expected count that every class has in every state beforehand.
PRIOR = 0.01
#: Distinct words that a task remembers or counts before it starts afresh.
REMEMBERED = 300_000
SEED = 42


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def _word_counts(batches):
    """Hash, shape and count of the distinct words of a task's texts."""
    from collections import Counter
    from zlib import crc32

    import pyarrow as pa
    from xxhash import xxh64_intdigest

    def table(words):
        return pa.RecordBatch.from_arrays(
            [
                pa.array([_signed(xxh64_intdigest(w, SEED)) for w in words], pa.int64()),
                pa.array([crc32(w.decode()[-2:].encode()) % SHAPES for w in words], pa.int32()),
                pa.array(list(words.values()), pa.int64()),
            ],
            names=["word", "shape", "n"],
        )

    words: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            words.update((text.as_py() or "").encode().lower().split())
            if len(words) > REMEMBERED:
                yield table(words)
                words.clear()
    yield table(words)


class Vocabulary:
    """What tasks need to know of the word counts; its size does not depend on the corpus."""

    def __init__(self, counts: DataFrame, n_docs: int):
        totals = counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
        top = counts.orderBy(F.desc("n"), "word").limit(COUNTED).toArrow()
        self.words, shape = top["word"].to_numpy(), top["shape"].to_numpy()
        self.log_n = np.log10(top["n"].to_numpy() + 1.0)
        self.log_end = float(np.log10(n_docs + 1))
        self.n_tokens = sum(r["n"] for r in totals) + n_docs
        self.n_words = sum(r["words"] for r in totals) + bool(n_docs)
        size = np.ones(SHAPES)  # one count for all unseen words
        for r in totals:
            size[r["shape"]] += r["n"] + r["words"]
        np.subtract.at(size, shape[:OWN_WORDS], top["n"].to_numpy()[:OWN_WORDS] + 1)
        self.log_size = np.log10(size)


def _encoder(vocabulary: Vocabulary):
    """Texts to classes, sums of log counts, and the hashes of words without a known count."""

    def start():
        from zlib import crc32

        from xxhash import xxh64_intdigest

        place = {w: i for i, w in enumerate(vocabulary.words.tolist())}
        log_n = np.r_[vocabulary.log_n, 0.0]
        unknown = len(log_n) - 1

        class Codes(dict):
            """Word to its place among the counted words, and its class."""

            def __missing__(self, w):
                i = place.get(_signed(xxh64_intdigest(w, SEED)), unknown)
                of = i if i < min(OWN_WORDS, unknown) else OWN_WORDS + crc32(w.decode()[-2:].encode()) % SHAPES
                self[w] = code = i << 16 | of
                return code

        codes = Codes()

        def one(text):
            words = (text or "").encode().lower().split()
            code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            at, of = code >> 16, code & 0xFFFF
            shared = of >= OWN_WORDS
            inside = log_n[at[shared]].sum() - vocabulary.log_size[of[shared] - OWN_WORDS].sum()
            rare = [_signed(xxh64_intdigest(words[i], SEED)) for i in np.flatnonzero(at == unknown)]
            base = log_n[at].sum() + vocabulary.log_end
            return len(words) + 1, int((at != unknown).sum()), float(base), float(inside), np.r_[of, END].astype(np.int16), rare

        def encode(texts):
            if len(codes) > REMEMBERED:
                codes.clear()
            return list(zip(*map(one, texts), strict=True))

        return encode

    return start


def _normal(start, moves, emitted):
    """Parameters from expected counts: start and typical state, moves, emission by class."""
    emitted = emitted + PRIOR
    moves = moves + PRIOR
    start = start + PRIOR
    typical = emitted.sum(axis=0)
    return start / start.sum(), typical / typical.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / typical


def _expected(codes, lengths, model):
    """Expected counts (first states, moves, emissions by class) of whole sequences, and
    their log likelihood."""
    first, typical, move, emit = model
    states = len(first)
    pieces = -(-lengths // STRETCH)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    size = np.minimum(STRETCH, np.repeat(lengths, pieces) - number * STRETCH)
    begin = np.cumsum(size) - size
    starts, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((len(emit), states))
    likelihood = 0.0
    lo = 0
    while lo < len(size):
        hi = max(lo + 1, int(np.searchsorted(begin, begin[lo] + POSITIONS)))
        part = codes[begin[lo] : begin[hi - 1] + size[hi - 1]]
        opening = number[lo:hi] == 0
        off = begin[lo:hi] - begin[lo]
        state, moved, total = chains.marginals(emit[part], off, size[lo:hi], np.where(opening[:, None], first, typical), move)
        starts += state[off[opening]].sum(axis=0)
        moves += moved
        likelihood += total.sum()
        for s in range(states):
            emitted[:, s] += np.bincount(part, state[:, s], len(emit))
        lo = hi
    return starts, moves, emitted, likelihood


def _sequences(column):
    """Values, offsets and lengths of an Arrow list column."""
    lengths = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy().astype(np.int64), np.cumsum(lengths) - lengths, lengths


def _counting(model):
    """A task's expected counts as rows of cell and value."""

    def run(batches):
        import pyarrow as pa

        total = None
        for batch in batches:
            if batch.num_rows:
                codes, _, lengths = _sequences(batch.column(0))
                found = np.concatenate([np.ravel(x) for x in _expected(codes, lengths, model)])
                total = found if total is None else total + found
        if total is not None:
            cells = np.flatnonzero(abs(total) > 1e-9)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "value"])

    return run


def blocks_of(encoded: DataFrame, most: int = BLOCKS) -> list[DataFrame]:
    """The rows of a written table in up to `most` parts, each of which reads its own files."""
    files = sorted(encoded.inputFiles())
    reader = encoded.sparkSession.read.schema(encoded.schema)
    return [reader.parquet(*files[i::most]) for i in range(min(most, len(files)))]


def train(blocks: Sequence[DataFrame], states: int = STATES, settled: float = SETTLED):
    """Model parameters after Baum-Welch over all rows of `blocks` (`codes`), with as many
    passes as it takes until one raises the log likelihood by no more than a part `settled`."""
    noise = np.random.default_rng(SEED).random((CLASSES, states)) + 0.5
    model, before = _normal(np.ones(states), np.ones((states, states)) + 20 * np.eye(states), noise), -np.inf
    found = np.zeros((len(blocks), states + states * states + CLASSES * states + 1))
    while True:
        for own, block in zip(found, blocks):
            cells = block.select("codes").mapInArrow(_counting(model), "cell int, value double")
            summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()  # as many rows as parameters
            own[:] = 0
            own[summed["cell"].to_numpy()] = summed["value"].to_numpy()
            starts, moves, emitted, _ = np.split(found.sum(axis=0), [states, states + states * states, found.shape[1] - 1])
            model = _normal(starts, moves.reshape(states, states), emitted.reshape(CLASSES, states))
        likelihood = found[:, -1].sum()
        if not likelihood - before > settled * abs(likelihood):
            return model
        before = likelihood


def _scoring(model, names):
    first, _, move, emit = model

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                score = chains.log_likelihood(*_sequences(batch.column("codes")), first, move, emit) / np.log(10)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score)], names=[*names, "classes"])

    return run


def score_texts(docs: DataFrame, training: str = "training") -> DataFrame:
    """`doc_id`, `training`, `n_tokens`, `n_known`, `train_tokens`, `base_score` (unigram
    model) and `score` (this model), both log10 probabilities, for each row of `docs`.

    The boolean column `training` marks the rows to learn from. Null and empty texts consist
    of their end alone. Without training rows every word is unseen. Repeated rows count as
    often as they occur."""
    learn = docs.where(F.col(training))
    counts = stage(
        learn.select("text").mapInArrow(_word_counts, "word long, shape int, n long")
        .groupBy("word").agg(F.first("shape").alias("shape"), F.sum("n").alias("n")),
        "word_counts",
    )
    vocabulary = Vocabulary(counts, learn.count())
    columns = "n_tokens long, counted long, base double, inside double, codes array<short>, rare array<long>"
    rows = docs.select("doc_id", F.col(training).alias("training"), "text", F.monotonically_increasing_id().alias("row"))
    encoded = stage(with_computed(rows, columns, _encoder(vocabulary), drop=["text"]), "word_classes")
    rare = (
        encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.count(F.lit(1)).alias("rare_known"))
    )
    model = train([block.where("training") for block in blocks_of(encoded)])
    names = ["row", "doc_id", "training", "n_tokens", "counted", "base", "inside"]
    scored = encoded.select(*names, "codes").mapInArrow(
        _scoring(model, names),
        "row long, doc_id long, training boolean, n_tokens long, counted long, base double, inside double, classes double",
    )
    rare_log, every = F.coalesce("rare_log", F.lit(0.0)), vocabulary.n_tokens + vocabulary.n_words + 1
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("counted") + F.coalesce("rare_known", F.lit(0)) + int(vocabulary.log_end > 0)).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * float(np.log10(every))).alias("base_score"),
        (F.col("classes") + F.col("inside") + rare_log).alias("score"),
    )


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each row of `documents`; a seventh of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs.select("doc_id", "text", (remainder(docs["doc_id"], 7) != 2).alias("training")))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])
