"""SentencePiece encoding and decoding with a suffix array over each batch of text.

The distinct words of a batch are laid out as one text and its suffixes are
sorted, so a binary search gives every occurrence of every piece at once.
The occurrences become edges between text positions. In order of their end,
an edge is accepted where its piece can follow the piece accepted at its
start; for a vocabulary of merged pairs exactly one can, and the accepted
edges are the segmentation that merging pair by pair would give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table

MODEL_FILE = "piece_bpe_32k.model"

# What stands for a space inside pieces.
SPACE = "▁"

# Words of a text; no piece but runs of spaces reaches over their borders.
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")

# Characters of text that are encoded together.
BATCH_CHARACTERS = 6_000_000

# Where at most so many words reach on, each is walked by itself; arrays pay only for more.
FEW_WORDS = 64

NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, their merge order, and the ids that stand for single bytes."""

    pieces: list[str]
    order: np.ndarray
    normal: np.ndarray
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read the model file at ``path`` on this machine."""
        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        ids = range(model.vocab_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        pieces = [model.id_to_piece(i) for i in ids]
        order = np.array([-model.get_score(i) for i in ids]).astype(np.int64)
        words = cls(pieces, order, ~np.array(special), [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        words.tables, words.bytes_of  # made here once and sent along
        return words

    @cached_property
    def id_of(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if self.normal[i]}

    @cached_property
    def bytes_of(self) -> list[bytes]:
        """What each id adds to a decoded text."""
        added = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.normal)]
        for byte, i in enumerate(self.byte_ids):
            added[i] = bytes([byte])
        return added

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, merging the first pair of lowest order again and again."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.order[self.id_of[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.id_of]
            if not pairs:
                break
            _, k = min(pairs)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    @cached_property
    def tables(self) -> Tables:
        return Tables(self)


class Tables:
    """Arrays over piece ids by which many edges are checked at once; the id after the last is an unknown character."""

    def __init__(self, words: Vocabulary) -> None:
        size = len(words.pieces) + 1
        self.unknown = size - 1
        self.width = np.ones(size, np.int64)
        # When a piece is made, and the pieces at its outer ends before that.
        self.made = np.full(size, -1, np.int64)
        self.first, self.last = np.arange(size), np.arange(size)
        pairs, usable = {}, []
        for piece, i in words.id_of.items():
            for cut in range(1, len(piece)):
                a, b = words.id_of.get(piece[:cut]), words.id_of.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * size + b] = words.order[i]
        for piece, i in words.id_of.items():
            self.width[i] = len(piece)
            parts = self._last_merge(words, piece)
            if parts:
                usable.append(i)
            if len(parts) == 2:
                self.made[i] = words.order[i]
                self.first[i], self.last[i] = (words.id_of.get(p, self.unknown) for p in parts)
        self.size = size
        self.keys = np.array(sorted(pairs), np.int64)
        self.orders = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.keys)] = True
        self.usable = np.array(usable, np.int64)
        longest = int(self.width.max())
        self.letters = np.zeros((len(usable), longest), np.int64)
        for row, i in enumerate(usable):
            self.letters[row, : self.width[i]] = [ord(c) for c in words.pieces[i]]

    @staticmethod
    def _last_merge(words: Vocabulary, piece: str) -> list[str]:
        """The two pieces merged last into ``piece``; one for a character, none if merging never makes it."""
        if len(piece) == 1:
            return [piece]
        parts = list(piece)
        while len(parts) > 2:
            pairs = [(words.order[words.id_of[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in words.id_of]
            if not pairs:
                return []
            _, k = min(pairs)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key * 0x9E3779B1 >> 11) & ((1 << 22) - 1)

    def merge_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the pieces ``a`` and ``b`` side by side would merge."""
        key = a * self.size + b
        order = np.full(len(key), NEVER)
        some = np.nonzero(self.maybe[self._slot(key)])[0]
        place = np.minimum(np.searchsorted(self.keys, key[some]), len(self.keys) - 1)
        order[some] = np.where(self.keys[place] == key[some], self.orders[place], NEVER)
        return order

    def can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between the pieces ``a`` and ``b`` alone.

        The merges that made both are undone from the latest on. At each step
        the two pieces at the border must not have merged before one of them
        went into a larger one; of equal merges the left one comes first.
        """
        good = np.ones(len(a), bool)
        row = np.arange(len(a))
        until_a = until_b = np.full(len(a), NEVER)
        while len(row):
            order = self.merge_order(a, b)
            bad = (order < until_a) & (order <= until_b) & (order < NEVER)
            good[row[bad]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~bad & ((made_a >= 0) | (made_b >= 0))
            left = made_a > made_b
            a, b, until_a, until_b, row = (
                np.where(left, self.last[a], a)[go],
                np.where(left, b, self.first[b])[go],
                np.where(left, made_a, until_a)[go],
                np.where(left, until_b, made_b)[go],
                row[go],
            )
        return good

    @cached_property
    def plain(self) -> tuple[dict[int, int], list[int], list[int], list[int]]:
        """Merge orders by pair, and when and of what each piece is made, for looking up one at a time."""
        orders = dict(zip(self.keys.tolist(), self.orders.tolist()))
        return orders, self.made.tolist(), self.first.tolist(), self.last.tolist()

    def follows(self, a: int, b: int) -> bool:
        """What ``can_follow`` tells, for one pair."""
        orders, made, first, last = self.plain
        until_a = until_b = NEVER
        while True:
            order = orders.get(a * self.size + b, NEVER)
            if order < until_a and order <= until_b:
                return False
            if made[a] < 0 and made[b] < 0:
                return True
            if made[a] > made[b]:
                until_a, a = made[a], last[a]
            else:
                until_b, b = made[b], first[b]


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` by the ``depth`` characters from there on.

    As many characters as a number holds are compared first; then each
    position's rank is joined with that of the position after them.
    """
    letters = np.unique(text)
    rank = np.searchsorted(letters, text) + 1
    base = len(letters) + 2
    reach, key, power = 1, rank, base
    while reach < depth and power * base < NEVER // base:
        ahead = np.zeros(len(key), np.int64)
        ahead[: max(len(key) - reach, 0)] = rank[reach:]
        key = key * base + ahead
        reach, power = reach + 1, power * base
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        ahead = np.zeros(len(key), np.int64)
        ahead[: max(len(key) - reach, 0)] = rank[reach:]
        key = rank * (len(key) + 1) + ahead
        reach *= 2


def occurrences(text: np.ndarray, suffixes: np.ndarray, letters: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the range of ``suffixes`` that start with it, narrowed letter by letter."""
    low, high = np.zeros(len(width), np.int64), np.full(len(width), len(text))
    padded = np.concatenate([text, np.zeros(letters.shape[1], text.dtype)])
    for place in range(letters.shape[1]):
        row = np.nonzero((width > place) & (low < high))[0]
        if not len(row):
            break
        want = np.concatenate([letters[row, place], letters[row, place] + 1])
        a, b = np.tile(low[row], 2), np.tile(high[row], 2)
        while (a < b).any():
            mid = (a + b) // 2
            less = (padded[suffixes[np.minimum(mid, len(text) - 1)] + place] < want) & (a < b)
            a, b = np.where(less, mid + 1, a), np.where(less | (a >= b), b, mid)
        low[row], high[row] = a[: len(row)], a[len(row) :]
    return low, high


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for each i, ``counts[i]`` numbers each."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(int(counts.sum()))


def edges_by_end(text: np.ndarray, inside: np.ndarray, tables: Tables) -> np.ndarray:
    """The pieces that end at each position, a column for each length from the longest to one character.

    0 stands for no piece; a character that is no piece is an unknown one.
    """
    longest = tables.letters.shape[1]
    suffixes = sorted_suffixes(text, longest)
    width = tables.width[tables.usable]
    low, high = occurrences(text, suffixes, tables.letters, width)
    edges = np.zeros((len(text) + 1, longest), np.uint16 if tables.size < 1 << 16 else np.int32)
    for w in range(1, longest + 1):
        row = np.nonzero((width == w) & (low < high))[0]
        count = high[row] - low[row]
        edges[suffixes[_ranges(low[row], count)] + w, longest - w] = np.repeat(tables.usable[row], count)
    single = edges[1:, -1]
    single[inside & (single == 0)] = tables.unknown
    return edges


def accept_edges(edges: np.ndarray, offset: np.ndarray, tables: Tables) -> np.ndarray:
    """The piece accepted at each end position, in order of the positions' distance from their chunk's start."""
    longest = edges.shape[1]
    accepted = np.full(len(edges), -1, np.int64)
    by_offset = np.argsort(offset.astype(np.uint16) if offset.max(initial=0) < 1 << 16 else offset, kind="stable")
    bounds = np.searchsorted(offset, np.arange(1, int(offset.max(initial=0)) + 2), sorter=by_offset)
    for distance, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), 1):
        ends = by_offset[a:b]
        if distance > longest and len(ends) <= FEW_WORDS:
            _accept_onwards(edges, offset, ends.tolist(), accepted, tables)
            break
        options = edges[ends]
        while len(ends):
            column = np.argmax(options > 0, axis=1)
            row = np.arange(len(ends))
            piece = options[row, column].astype(np.int64)
            options[row, column] = 0
            width = longest - column
            good = width == distance
            inner = np.nonzero(width < distance)[0]
            good[inner] = tables.can_follow(accepted[ends[inner] - width[inner]], piece[inner])
            accepted[ends[good]] = piece[good]
            ends, options = ends[~good], options[~good]
    return accepted


def _accept_onwards(edges: np.ndarray, offset: np.ndarray, ends: list[int], accepted: np.ndarray, tables: Tables) -> None:
    """Fill in the pieces accepted from each of ``ends`` to the end of its chunk, one position after the other."""
    longest = edges.shape[1]
    follows = lru_cache(1 << 20)(tables.follows)
    borders = np.nonzero(offset == 0)[0]
    for first in ends:
        options = edges[first : borders[np.searchsorted(borders, first)]]
        row, column = np.nonzero(options)
        choices = zip(row.tolist(), (column - longest).tolist(), options[row, column].tolist())
        done = accepted[first - longest : first].tolist()
        for position, back, piece in choices:
            if position + longest == len(done) and follows(done[back], piece):
                done.append(piece)
        accepted[first : first + len(options)] = done[longest:]


def _walk_back(accepted: np.ndarray, start: int, place: int, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and pieces of one chunk from ``place`` back to its ``start``."""
    pieces = accepted[start : place + 1]
    widths, places = width[pieces].tolist(), []
    place -= start
    while place > 0:
        places.append(place)
        place -= widths[place]
    ends = np.array(places, np.int64)
    token = pieces[ends]
    return start + ends - width[token], token


def encode_chunks(chunks: list[str], words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all chunks one after the other, and the number of each chunk's tokens."""
    tables = words.tables
    if not chunks:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text = np.frombuffer(("\0".join(chunks) + "\0").encode("utf-32-le", "surrogatepass"), "<i4")
    length = np.fromiter(map(len, chunks), np.int64, len(chunks))
    start = np.cumsum(length + 1) - length - 1
    inside = np.ones(len(text), bool)
    inside[start + length] = False
    # An end is the position after a piece; the distance is 0 only at a chunk's start.
    offset = np.append(np.arange(len(text)) - np.repeat(start, length + 1), 0)
    accepted = accept_edges(edges_by_end(text, inside, tables), offset, tables)

    # Walk back from the chunks' ends.
    place, chunk, found = start + length, np.arange(len(chunks)), []
    while len(chunk) > FEW_WORDS:
        token = accepted[place]
        place = place - tables.width[token]
        found.append((chunk, place, token))
        more = place > start[chunk]
        place, chunk = place[more], chunk[more]
    for number, end in zip(chunk.tolist(), place.tolist()):
        places, token = _walk_back(accepted, int(start[number]), end, tables.width)
        found.append((np.full(len(token), number), places, token))
    chunk, place, token = (np.concatenate(x) for x in zip(*found))
    by_place = np.argsort(place)
    chunk, place, token = chunk[by_place], place[by_place], token[by_place]
    return _with_bytes(text, chunk, place, token, words, len(chunks))


def _with_bytes(
    text: np.ndarray, chunk: np.ndarray, place: np.ndarray, token: np.ndarray, words: Vocabulary, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unknown characters spelled as their UTF-8 bytes."""
    lone = np.nonzero(token == words.tables.unknown)[0]
    spelled = [chr(c).encode("utf-8", "surrogatepass") for c in text[place[lone]].tolist()]
    copies = np.ones(len(token), np.int64)
    copies[lone] = [len(s) for s in spelled]
    ids, owner = np.repeat(token, copies), np.repeat(chunk, copies)
    ids[ids == words.tables.unknown] = [words.byte_ids[b] for s in spelled for b in s]
    return ids, np.bincount(owner, minlength=n)


class Encoder(dict):
    """Encodes texts and remembers the chunks it has met, numbered in order of their first use.

    Once ``limit`` chunks are known it starts afresh, which bounds its memory.
    """

    def __init__(self, words: Vocabulary, limit: int = 500_000) -> None:
        super().__init__()
        self.words, self.limit = words, limit
        self._forget()

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number

    def _forget(self) -> None:
        self.clear()
        self.ids, self.size = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and the number of each text's tokens; none for NULL or empty."""
        if len(self) > self.limit:
            self._forget()
        numbers, counts = [np.empty(0, np.int64)], []
        for text in texts:
            parts = CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
            numbers.append(np.fromiter(map(self.__getitem__, parts), np.int64, len(parts)))
            counts.append(len(parts))
        ids, size = encode_chunks(list(islice(self, len(self.size), None)), self.words)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.size = np.concatenate([self.size, size])
        chunk = np.concatenate(numbers)
        first = np.cumsum(self.size) - self.size
        tokens = self.ids[_ranges(first[chunk], self.size[chunk])]
        ends = np.concatenate([[0], np.cumsum(self.size[chunk])])[np.cumsum([0, *counts])]
        return tokens, np.diff(ends)


def decode_tokens(ids: list[int], words: Vocabulary) -> str:
    """The text of token ids; the space put before the first word is left out."""
    text = b"".join(map(words.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Borders of runs of texts of about ``BATCH_CHARACTERS`` in all."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= BATCH_CHARACTERS:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def tokenise_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every row: ``(id_col, n_tokens, token_ids, decoded_equal)``.

    ``decoded_equal`` tells whether the ids decode to the very text; it fails
    only for texts that hold the character which stands for a space. The model
    file is read on the driver and sent to the executors. A NULL or empty text
    has no tokens. Repeated rows are kept, further columns are ignored, and an
    empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        encoder = Encoder(words)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in _portions(texts):
                ids, counts = encoder.encode(texts[a:b])
                borders = np.concatenate([[0], np.cumsum(counts)])
                same = [
                    decode_tokens(ids[x:y].tolist(), words) == (text or "")
                    for x, y, text in zip(borders[:-1], borders[1:], texts[a:b])
                ]
                lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32()))
                columns = [batch.column(0)[a:b], pa.array(counts, pa.int32()), lists, pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "token_ids", "decoded_equal"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    tokens = rows.mapInArrow(run, f"id {id_type}, n_tokens int, token_ids array<int>, decoded_equal boolean")
    return tokens.withColumnRenamed("id", id_col)


def default_model() -> str:
    """The model file in the folder named by the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece tokens of every stored document."""
    return tokenise_documents(read_table(spark, base_dir, "documents"), model_path or default_model())
