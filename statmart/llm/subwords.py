"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A word starts as single characters. All adjacent pairs that form a piece of the vocabulary
wait in an agenda; the pair with the best score is merged, and its new neighbours join the
agenda, until no pair is left. The agendas of all words of a batch are the rows of one array,
so that each step merges the best pair of every word. Very long words, as in text without
spaces, have a heap each instead. Characters without a piece become bytes.

No piece holds a word boundary after other characters, so words never influence each other:
each distinct word is encoded once and remembered. The ``sentencepiece`` library encodes and
decodes the new words of every batch as well. Where it disagrees its result is taken and
the word is counted.
"""

from __future__ import annotations

import os
import re
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import per_document, read_table

MODEL_FILE = "piece_bpe_32k.model"
# Words remembered by a worker, about 250 bytes each and at most twice as much. It forgets all of them beyond this number.
REMEMBERED_WORDS = 600_000
# Longer words have their own agenda, and are forgotten after their batch.
LONG_WORD = 50
# New words that the library encodes as one text to check them.
CHECKED_TOGETHER = 100
LEAD = "a"  # a first word before them, as the library treats the start of a text differently
SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


def words_with_spaces(text: str | None) -> list[str]:
    """The words of a text, each with the spaces before it written as ``▁``.

    A text counts as having one more space in front.
    """
    return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


class SubwordCodec:
    """Encoder and decoder of one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(n)]
        special = {i for i in range(n) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in special if library.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in ids)
        if len(self.byte_ids) < 256 or crossing or library.normalize("a  ﬁ①\t") != f"{SPACE}a{SPACE * 2}ﬁ①\t":
            raise ValueError("the model needs byte pieces, no piece across words, and no normalisation")
        self.lead = library.encode(LEAD)
        self.numbers = [str(i) for i in range(n)]
        self.written: dict[str, str] = {}  # ids of each remembered word
        self.changed: dict[str, str] = {}  # decoded forms that differ from the word
        # Symbols are pieces and, from n upwards, characters that are no piece themselves.
        self.symbols = dict(ids)
        pairs = []
        for piece, i in ids.items():
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if all(len(part) == 1 or part in ids for part in (left, right)):
                    sides = [self.symbols.setdefault(part, len(self.symbols) + len(special)) for part in (left, right)]
                    pairs.append((*sides, -library.get_score(i), i))
        self.first_free = len(self.symbols) + len(special)
        ranks = {score: rank for rank, score in enumerate(sorted({score for *_, score, _ in pairs}))}  # 0: the best
        self.pairs = {left << 32 | right: (ranks[score], piece) for left, right, score, piece in pairs}
        self._store(self.pairs)

    def _store(self, pairs: dict[int, tuple[int, int]]) -> None:
        """Put the rank and piece of each pair into an open hash table that arrays can be looked up in."""
        bits = max(10, len(pairs).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        self.slots = np.full(2**bits + len(pairs), -1, np.int64)  # the last one is always free
        self.ranks = np.full(len(self.slots), NO_PAIR, np.int32)
        self.merged = np.zeros(len(self.slots), np.int32)
        starts = self._slot(np.fromiter(pairs, np.int64, len(pairs))).tolist()
        for (pair, value), at in zip(pairs.items(), starts, strict=True):
            while self.slots[at] >= 0:
                at += 1
            self.slots[at], (self.ranks[at], self.merged[at]) = pair, value

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slot of each pair of symbols, or a free one where it forms no piece."""
        wanted = left.astype(np.int64) << 32 | right
        at = self._slot(wanted)
        taken = self.slots[at]
        other = np.flatnonzero((taken != wanted) & (taken >= 0))
        while len(other):  # another pair has this slot: go on with the next one
            at[other] += 1
            taken = self.slots[at[other]]
            other = other[(taken != wanted[other]) & (taken >= 0)]
        return at

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words, whose leading spaces are written as ``▁``."""
        found = [self._merge_long(word) if len(word) > LONG_WORD else [] for word in words]
        by_length = sorted((k for k, word in enumerate(words) if len(word) <= LONG_WORD), key=lambda k: len(words[k]))
        start = 0
        while start < len(by_length):  # groups of similar lengths, so that rows are filled well
            end = start + 1
            longest = 2 * len(words[by_length[start]]) + 4
            while end < len(by_length) and len(words[by_length[end]]) <= longest:
                end += 1
            group = by_length[start:end]
            for k, ids in zip(group, self._merge([words[k] for k in group]), strict=True):
                found[k] = ids
            start = end
        return found

    def _merge_long(self, word: str) -> list[int]:
        """Ids of one word, in time that grows little faster than its length."""
        unknown: dict[str, int] = {}
        symbols = [self.symbols[c] if c in self.symbols else unknown.setdefault(c, self.first_free + len(unknown)) for c in word]
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        slots = self._find(np.array(symbols[:-1]), np.array(symbols[1:]))
        ranks, pieces = self.ranks[slots].tolist(), self.merged[slots].tolist()
        # Rank and place of a pair, and the pair itself: it is out of date once a half has been merged.
        agenda = [(ranks[at], at, symbols[at], symbols[at + 1], pieces[at]) for at in range(len(ranks)) if ranks[at] < NO_PAIR]
        heapify(agenda)
        while agenda:
            _, at, left, right, piece = heappop(agenda)
            other = after[at]
            if symbols[at] != left or other >= len(symbols) or symbols[other] != right:
                continue
            symbols[at], symbols[other] = piece, -1
            after[at] = after[other]
            if after[at] < len(symbols):
                before[after[at]] = at
            for first in (before[at], at):
                second = after[first] if first >= 0 else len(symbols)
                if second < len(symbols) and (pair := self.pairs.get(symbols[first] << 32 | symbols[second])):
                    heappush(agenda, (pair[0], first, symbols[first], symbols[second], pair[1]))
        numbers = {c: self.symbols[c] if c in self.symbols else unknown[c] for c in set(word)}
        plain = {number: [self.byte_ids[b] for b in c.encode()] for c, number in numbers.items() if number >= len(self.pieces)}
        return [i for s in symbols if s >= 0 for i in plain.get(s, (s,))]

    def _merge(self, words: list[str]) -> list[list[int]]:
        text = "".join(words)
        chars = set(text)
        number = {c: self.symbols.get(c, self.first_free + i) for i, c in enumerate(chars)}
        lengths = np.array([len(word) for word in words])
        width = int(lengths.max()) + 1
        filled = np.arange(width) < lengths[:, None]
        symbols = np.full(filled.shape, -1, np.int32)
        symbols[filled] = np.fromiter(map(number.__getitem__, text), np.int32, len(text))
        agenda = np.full(filled.shape, NO_PAIR, np.int32)
        agenda[:, :-1][filled[:, 1:]] = self.ranks[self._find(symbols[:, :-1][filled[:, 1:]], symbols[:, 1:][filled[:, 1:]])]
        rows, done = np.arange(len(words)), np.full(filled.shape, -1, np.int32)
        while len(rows):
            every = np.arange(len(rows))
            best = agenda.argmin(axis=1)  # the leftmost of equal ranks
            going = agenda[every, best] < NO_PAIR
            if not going.all():
                done[rows[~going], : symbols.shape[1]] = symbols[~going]
                symbols, agenda, rows, best = (x[going] for x in (symbols, agenda, rows, best))
                every = every[: len(rows)]
            piece = self.merged[self._find(symbols[every, best], symbols[every, best + 1])]
            keep = np.ones(symbols.shape, bool)
            keep[every, best + 1] = False  # the merged piece takes the left half's place
            shape = len(rows), symbols.shape[1] - 1
            symbols, agenda = symbols[keep].reshape(shape), agenda[keep].reshape(shape)
            symbols[every, best] = piece
            for at in (best - 1, best):
                row = np.flatnonzero(at >= 0)
                at = at[row]
                right = symbols[row, at + 1]
                agenda[row, at] = np.where(right >= 0, self.ranks[self._find(symbols[row, at], np.maximum(right, 0))], NO_PAIR)
        kept = done >= 0
        flat, ends = done[kept].tolist(), kept.sum(axis=1).cumsum().tolist()
        found = [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        plain = {number[c]: [self.byte_ids[b] for b in c.encode()] for c in chars if number[c] >= len(self.pieces)}
        if plain:
            found = [[i for s in ids for i in plain.get(s, (s,))] if not plain.keys().isdisjoint(ids) else ids for ids in found]
        return found

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the space that encoding puts in front."""
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ").removeprefix(" ")
        out, pending = [], bytearray()
        for i in [*ids, None]:
            if i in self.bytes:
                pending.append(self.bytes[i])
                continue
            out.append(pending.decode(errors="replace"))
            pending.clear()
            out.append(self.pieces[i] if i is not None else "")
        return "".join(out).replace(SPACE, " ").removeprefix(" ")

    def learn(self, words: list[str]) -> int:
        """Encode and decode new words, and return how many the library does differently."""
        found = self.encode_words(words)
        spelled = [self.decode(ids) for ids in found]
        wrong = 0
        # Runs of spaces would join the next word's spaces, so each is checked alone.
        plain = [k for k, word in enumerate(words) if word[-1] != SPACE]
        parts = [plain[i : i + CHECKED_TOGETHER] for i in range(0, len(plain), CHECKED_TOGETHER)]
        for part in parts + [[k] for k, word in enumerate(words) if word[-1] == SPACE]:
            ids = self.lead + [i for k in part for i in found[k]]
            text = LEAD + "".join([words[k] for k in part])
            if self.library.encode(text) == ids and self.library.decode(ids) == " ".join([LEAD, *[spelled[k] for k in part]]):
                continue
            for k in part:
                ids = self.library.encode(LEAD + words[k])[len(self.lead) :]
                text = self.library.decode(self.lead + ids)[len(LEAD) + 1 :]
                wrong += ids != found[k] or text != spelled[k]
                found[k], spelled[k] = ids, text
        numbers = self.numbers
        self.written.update(zip(words, [",".join([numbers[i] for i in ids]) for ids in found], strict=True))
        self.changed.update({w: " " + plain for w, plain in zip(words, spelled, strict=True) if w[1:].replace(SPACE, " ") != plain})
        return wrong

    def encode_batch(self, texts: list[str | None]) -> dict[str, list]:
        """``ids`` (numbers with commas), their number, the decoded text, and the words that the library corrected."""
        split = [words_with_spaces(text) for text in texts]
        words = set().union(*split)
        new = words - self.written.keys()
        if len(self.written) + len(new) > REMEMBERED_WORDS:
            self.written.clear()
            self.changed.clear()
            new = words
        corrected = self.learn(list(new)) if new else 0
        ids = [",".join(map(self.written.__getitem__, found)) for found in split]
        long = [word for word in new if len(word) > LONG_WORD]
        decoded = [(text or "").replace(SPACE, " ") for text in texts]
        if not words.isdisjoint(self.changed):
            decoded = ["".join([self.changed.get(w) or w.replace(SPACE, " ") for w in found])[1:] for found in split]
        for word in long:
            del self.written[word]
            self.changed.pop(word, None)
        return {
            "n_tokens": [text.count(",") + 1 if text else 0 for text in ids],
            "ids": ids,
            "decoded": decoded,
            "n_corrected": [corrected] + [0] * (len(texts) - 1),
        }


@cache
def codec_of(model: bytes) -> SubwordCodec:
    """The codec of a model, built once by each worker."""
    return SubwordCodec(model)


def default_model() -> str:
    """Path of the model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model: str, keep: list, text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with its tokens and what they decode to.

    ``model`` is the path of a SentencePiece model file on the driver; Spark hands the file to
    the executors. Adds ``n_tokens``, ``ids`` (decimal numbers with commas; split and cast them
    for an array), ``decoded``, and ``n_corrected``: words of the row's batch that the library
    encodes differently, at the batch's first row. A NULL or empty text has no tokens.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # half a megabyte

    def run(texts: list[str | None]) -> dict[str, object]:
        return codec_of(shared.value).encode_batch(texts)

    return per_document(docs, keep, text, "n_tokens long, ids string, decoded string, n_corrected long", run)


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the decoded text."""
    found = encode_documents(read_table(spark, location, "documents"), default_model(), ["doc_id"])
    digests = [F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return found.select("doc_id", "n_tokens", *digests, "n_corrected")
