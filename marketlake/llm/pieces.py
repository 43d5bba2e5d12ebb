"""SentencePiece ids of texts by a streaming search, and their decoding."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"  # how a model's pieces write a space
SPACED_WORD = re.compile(" +[^ ]*")
# Longer words rarely come again: they aren't remembered.
KEPT = 9
MEMORY = 1_000_000
ROWS = 256


def read_model(path: str) -> dict:
    """What encoding and decoding need of a model file, as plain values that can be broadcast."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {i: model.id_to_piece(i).replace(MARK, " ") for i in range(model.get_piece_size())}
    plain = [i for i in pieces if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return {"ids": {pieces[i]: i for i in plain}, "rank": {pieces[i]: -model.get_score(i) for i in plain},
            "bytes": {int(pieces[i][3:5], 16): i for i in pieces if model.is_byte(i)}, "unknown": model.unk_id()}


class Found(dict):
    """Results of ``find``, each worked out when it is first looked up; ``count`` is called for each."""

    def __init__(self, find: Callable, count: Callable[[], object]):
        super().__init__()
        self.find, self.count = find, count

    def __missing__(self, key: str):
        self.count()
        self[key] = result = self.find(key)
        return result


class PieceEncoder:
    """Encodes with the pieces of a byte-pair SentencePiece model.

    The search goes through the text once. For every position it keeps a backpointer: the
    length of the last piece in the encoding of the text up to there. A piece may follow
    another only if merging their characters by priority gives just these two pieces, and
    exactly one last piece fits each position, so the path is the encoding that
    the model's own merges give. Backpointers reach back by the longest piece at
    most. Once all paths from that window meet in one boundary, the ids before it are final.

    Which pieces end at a position depends only on the longest end of the text up to there
    that some piece begins with. Each such end remembers what the next character makes of it,
    so a character costs one look-up, and one more for every piece that is tried.
    """

    def __init__(self, model: dict):
        """``model`` comes from ``read_model``."""
        self.ids, self.rank, self.bytes, self.unknown = model["ids"], model["rank"], model["bytes"], model["unknown"]
        self.longest = max(map(len, self.ids))
        # Without pieces that have a space behind another character, every word is encoded on its own.
        self.words_apart = not any(" " in piece.lstrip(" ") for piece in self.ids)
        self.spines: dict[str, tuple[list[str], list[str]]] = {}
        self.own = {piece: piece for piece in self.ids}
        self.begins = {piece[:k] for piece in self.ids for k in range(1, len(piece) + 1)}
        self.memo = WordMemo(self)
        self.forget()

    def forget(self) -> None:
        """Empties the tables that grow with the texts."""
        self.memo.clear()
        self.remembered = 0
        self.ends: dict[str, tuple[list[tuple[int, str, Found]], Found]] = {}
        self.after: dict[str, Found] = {}
        self.first = self.next_ends("")

    def count(self) -> None:
        self.remembered += 1

    def next_ends(self, end: str) -> Found:
        return Found(lambda char: self.pieces_at(end + char), self.count)

    def pieces_at(self, end: str) -> tuple[list[tuple[int, str, Found]], Found]:
        """The pieces that a text with this end may have last, longest first, each with its length
        and whether it may follow another; and the same for the text with one more character."""
        while len(end) > 1 and end not in self.begins:
            end = end[1:]
        if end not in self.ends:
            # The vocabulary's own strings are shared by all that refer to them. A single character may be none of its pieces.
            last = [self.own.get(end[k:], end[k:]) for k in range(len(end)) if end[k:] in self.own or k == len(end) - 1]
            self.ends[end] = [(len(piece), piece, self.pieces_before(piece)) for piece in last], self.next_ends(end)
        return self.ends[end]

    def pieces_before(self, piece: str) -> Found:
        if piece not in self.after:
            self.after[piece] = Found(lambda before: self.may_follow(before, piece), self.count)
        return self.after[piece]

    def merged(self, symbols: list[str]) -> tuple[list[str], tuple[str, str] | None]:
        """The symbols after all merges by priority, leftmost first among equals, and the last merge."""
        symbols, last = list(symbols), None
        while len(symbols) > 1:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            k = ranks.index(best)
            last = (symbols[k], symbols[k + 1])
            symbols[k:k + 2] = ["".join(last)]
        return symbols, last

    def edges(self, piece: str) -> tuple[list[str], list[str]]:
        """What stands at the left and at the right edge of a piece while it is merged, from
        its first or last character up to the whole. Empty if merging doesn't give the piece."""
        if piece not in self.spines:
            symbols, last = self.merged(list(piece))
            if len(symbols) > 1:
                self.spines[piece] = ([], [])
            elif last is None:
                self.spines[piece] = ([piece], [piece])
            else:
                self.spines[piece] = (self.edges(last[0])[0] + [piece], self.edges(last[1])[1] + [piece])
        return self.spines[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border while the two pieces grow towards it. ``left`` is empty at the start of a text."""
        if not left:
            return bool(self.edges(right)[0])
        a, b = self.edges(left)[1], self.edges(right)[0]
        if not a or not b:
            return False
        i = j = 0
        never = float("inf")
        while True:
            grow_left = self.rank[a[i + 1]] if i + 1 < len(a) else never
            grow_right = self.rank[b[j + 1]] if j + 1 < len(b) else never
            across = self.rank.get(a[i] + b[j], never)
            if across < grow_left and across <= grow_right:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` (a word with the space before it), each as soon as it is final."""
        last = [""]  # last[-k]: last piece up to k - 1 characters before the current one
        ends, window = self.first, 2 * self.longest
        for char in text:
            found, ends = ends[char]
            for length, piece, follows in found:
                if follows[last[-length]]:
                    last.append(piece)
                    break
            if len(last) > window:
                done = self.converged(last)
                if done:
                    yield from self.path(last, done)
                    last = last[done:]  # last[0] stays: what follows must fit it
        yield from self.path(last, len(last) - 1)

    def converged(self, last: list[str]) -> int:
        """The last boundary that the paths to all positions that a new piece can start from share."""
        ends = set(range(len(last) - self.longest, len(last)))
        while len(ends) > 1:
            newest = max(ends)
            ends.remove(newest)
            ends.add(newest - len(last[newest]))
        return max(0, ends.pop())

    @staticmethod
    def path(last: list[str], end: int) -> list[str]:
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for an empty or null one. Encoding puts a space in front."""
        if not text:
            return np.empty(0, dtype=np.int32)
        text = text.replace(MARK, " ")
        if not self.words_apart:
            words = [text]
        elif text[0] == " " or "  " in text:
            words = [word[1:] for word in SPACED_WORD.findall(f" {text}")]
        else:
            words = text.split(" ")
        if max(len(self.memo), self.remembered) > MEMORY:
            self.forget()
        return np.fromiter(chain.from_iterable(map(self.memo.__getitem__, words)), dtype=np.int32)

    def word_ids(self, word: str) -> tuple[int, ...]:
        return tuple([i for piece in self.stream(word) for i in self.piece_ids(piece)])

    def piece_ids(self, piece: str) -> list[int]:
        """A character that isn't in the vocabulary is written as its bytes."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode()]


class WordMemo(dict):
    """Ids of the words seen so far, without the one space before each; a new word is encoded when it is looked up."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encoder.word_ids(f" {word}")
        if len(word) <= KEPT:
            self[word] = ids
        return ids


class PieceDecoder:
    def __init__(self, model: dict):
        known = {i: piece.encode() for piece, i in model["ids"].items()} | {i: bytes([b]) for b, i in model["bytes"].items()}
        self.encoded = [known.get(i, b"") for i in range(max(known) + 1)]

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of the ids, without the space that encoding puts in front. Ids that stand for no text are left out."""
        joined = b"".join(map(self.encoded.__getitem__, () if ids is None else np.asarray(ids).tolist()))
        return joined.decode(errors="replace").removeprefix(" ")


def encoded_pieces(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Struct of ``ids``, equal to those of the model's own encoder, and ``exact``: whether
    decoding them gives the text again. It does, but for the character U+2581, which the
    vocabulary uses for the space and which returns as one. A null text counts as empty.

    The vocabulary is read once on the driver and broadcast; a Python worker keeps its
    encoder, with the words it has seen, for all its tasks.
    """
    shared = spark.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        here = shared.value
        if "encoder" not in here:
            here["encoder"], here["decoder"] = PieceEncoder(here), PieceDecoder(here)
        for texts in batches:
            for start in range(0, len(texts), ROWS):  # the ids of a whole batch would take much memory
                yield encode_rows(here, texts.slice(start, ROWS))

    def encode_rows(here: dict, texts: pa.Array) -> pa.Array:
        ids, exact = [], []
        for text in texts.to_pylist():
            ids.append(here["encoder"].encode(text))
            exact.append(here["decoder"].decode(ids[-1]) == (text or ""))
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, dtype=np.int32), *ids])))
        return pa.StructArray.from_arrays([lists, pa.array(exact, type=pa.bool_())], ["ids", "exact"])

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "ids array<int>, exact boolean")(text)


def decoded_text(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text of each array of ids; empty for null."""
    shared = spark.sparkContext.broadcast(read_model(model_path))

    def decode(rows: pd.Series) -> pd.Series:
        here = shared.value
        if "decoder" not in here:
            here["decoder"] = PieceDecoder(here)
        return pd.Series([here["decoder"].decode(ids) for ids in rows])

    decode.__annotations__ = {"rows": pd.Series, "return": pd.Series}
    return F.pandas_udf(decode, "string")(ids)
