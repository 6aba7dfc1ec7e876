"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Text is encoded by merging adjacent symbols, best score first, leftmost first among equals,
taken from an agenda of all pairs that form a piece. No merge crosses from a word into the
space before the next one, so words are encoded apart and their ids remembered. The new
words of a batch share one agenda, a numpy matrix with a row for each word, from which every
step takes each word's best pair; a very long word has a heap of its own.
Every word that a task meets for the first time is checked against the sentencepiece
library, a batch at a time; decoding is the library's.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.rows import with_computed
from tanaban.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Words a task remembers before it starts afresh.
REMEMBERED = 600_000
#: Words in one agenda, and the characters from which a word gets a heap instead.
AGENDA_WORDS, LONG_WORD = 8192, 64
SPACE = "▁"


def default_model() -> str:
    """The vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """The pieces of a loaded library that text can be made of, and the merges they allow.

    A symbol is the id of a piece or, for a character that is no piece, its code point
    beyond all ids."""

    def __init__(self, library):
        import numpy as np

        self.size = size = library.get_piece_size()
        special = (library.is_control, library.is_unknown, library.is_unused, library.is_byte)
        self.ids = ids = {library.id_to_piece(i): i for i in range(size) if not any(is_kind(i) for is_kind in special)}
        self.cost = {piece: -library.get_score(i) for piece, i in ids.items()}
        self.raw = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(library.is_byte(i) for i in self.raw):
            raise ValueError("the vocabulary has no pieces for single bytes")

        self.of_char = np.arange(size, size + 0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        merges = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    merges[left << SYMBOL_BITS | right] = (i, self.cost[piece])
        # the last entry stands for pairs that form no piece
        self.pairs = np.array([*sorted(merges), -1])
        self.merged = np.array([*(merges[p][0] for p in sorted(merges)), NOTHING])
        self.order = np.array([*(merges[p][1] for p in sorted(merges)), np.inf])

    def _symbol(self, text: str) -> int | None:
        return self.ids.get(text, self.size + ord(text) if len(text) == 1 else None)

    def merge_of(self, left, right):
        """For arrays of symbols side by side, the places of their merges in `merged` and `order`."""
        import numpy as np

        pair = left << SYMBOL_BITS | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def spelled(self, symbols: list[int]) -> tuple[int, ...]:
        """The ids of symbols: characters that are no piece become pieces for their bytes."""
        if max(symbols) < self.size:
            return tuple(symbols)
        return tuple(i for s in symbols for i in ([s] if s < self.size else (self.raw[b] for b in chr(s - self.size).encode())))


#: Bits that hold any symbol, and the symbol that stands for none.
SYMBOL_BITS = 21
NOTHING = (1 << SYMBOL_BITS) - 1


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[tuple[int, ...]]:
    """The ids of each word, none of them empty, from one agenda for all."""
    import numpy as np

    lengths = np.fromiter(map(len, words), np.int64, len(words))
    columns = np.arange(lengths.max() + 2)  # with an empty one on each side
    inside = (columns > 0) & (columns <= lengths[:, None])
    symbols = np.full(inside.shape, NOTHING)
    symbols[inside] = vocabulary.of_char[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
    before, after = np.tile(columns - 1, (len(words), 1)), np.tile(columns + 1, (len(words), 1))
    merge = np.full(inside.shape, len(vocabulary.pairs) - 1)
    both = inside[:, :-1] & inside[:, 1:]
    merge[:, :-1][both] = vocabulary.merge_of(symbols[:, :-1][both], symbols[:, 1:][both])
    agenda = vocabulary.order[merge]
    row = np.arange(len(words))
    while len(row):
        i = agenda[row].argmin(axis=1)  # the leftmost among equals
        more = agenda[row, i] < np.inf
        row, i = row[more], i[more]
        j = after[row, i]
        h, k = before[row, i], after[row, j]
        symbols[row, i], symbols[row, j] = vocabulary.merged[merge[row, i]], NOTHING
        after[row, i], before[row, k] = k, i
        agenda[row, j] = np.inf
        for left, right in ((h, i), (i, k)):
            merge[row, left] = found = vocabulary.merge_of(symbols[row, left], symbols[row, right])
            agenda[row, left] = vocabulary.order[found]
    left_over = symbols != NOTHING
    flat, ends = symbols[left_over].tolist(), left_over.sum(axis=1).cumsum().tolist()
    return [vocabulary.spelled(flat[lo:hi]) for lo, hi in zip([0, *ends], ends)]


def encode_long_word(word: str, vocabulary: Vocabulary) -> tuple[int, ...]:
    """The ids of one word, from an agenda that is a heap."""
    from heapq import heapify, heappop, heappush

    cost = vocabulary.cost.get
    symbols = list(word)
    n = len(symbols)
    agenda = [(c, i, p) for i in range(n - 1) if (c := cost(p := word[i : i + 2])) is not None]
    heapify(agenda)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while agenda:
        _, i, piece = heappop(agenda)
        j = after[i]
        if j >= n or not symbols[i] or symbols[i] + symbols[j] != piece:
            continue  # one of the two has been merged meanwhile
        symbols[i], symbols[j] = piece, ""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (c := cost(p := piece + symbols[k])) is not None:
                heappush(agenda, (c, i, p))
        if (h := before[i]) >= 0 and (c := cost(p := symbols[h] + piece)) is not None:
            heappush(agenda, (c, h, p))
    return vocabulary.spelled([vocabulary._symbol(s) for s in symbols if s])


def _coder(model: bytes):
    def start():
        import re
        from itertools import chain

        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        vocabulary = Vocabulary(library)
        # words begin with their spaces, unless the vocabulary has pieces that span words
        spans_words = any(b == SPACE != a for p in vocabulary.ids for a, b in zip(p, p[1:]))
        word = re.compile("(?s).+" if spans_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        # tuples of numbers, which Python's garbage collector need not visit again and again
        known: dict[str, tuple[int, ...]] = {}

        def learn(new: list[str]) -> None:
            new.sort(key=len)
            short = sum(len(w) < LONG_WORD for w in new)
            for lo in range(0, short, AGENDA_WORDS):
                some = new[lo : min(lo + AGENDA_WORDS, short)]
                known.update(zip(some, encode_words(some, vocabulary)))
            known.update((w, encode_long_word(w, vocabulary)) for w in new[short:])

        def check(new: list[str]) -> None:
            """New words all begin with the space that the library puts before a text, unless
            the text is empty."""
            new = [w for w in new if w != SPACE]
            expected = library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)
            if wrong := next((w for w, ids in zip(new, expected) if known[w] != tuple(ids)), None):
                raise ValueError(f"the sentencepiece library encodes {wrong!r} in another way")

        def code(texts: list[str | None]):
            if len(known) > REMEMBERED:
                known.clear()
            words = [word.findall(library.normalize(text)) if text else [] for text in texts]
            if new := list(set(chain.from_iterable(words)).difference(known)):
                learn(new)
                check(new)
            encoded = [list(chain.from_iterable(map(known.__getitem__, ws))) for ws in words]
            return encoded, [library.decode(ids) if ids else "" for ids in encoded]

        return code

    return start


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """`docs` with `ids` (array of int, no begin or end ids) and `decoded`, their text.

    Null and empty texts give no ids and an empty text. The vocabulary file is read where
    the job is started and travels with the tasks."""
    model = Path(model_path or default_model()).read_bytes()
    return with_computed(docs, "ids array<int>, decoded string", _coder(model))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the ids of each row of `documents`, and of the decoded text."""
    coded = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
