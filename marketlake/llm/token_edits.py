"""Token counts that follow edits without encoding the whole text again."""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024
TREE_TYPE = "chars array<int>, tokens array<int>"


def leaf_ends(text: str, size: int = LEAF_CHARS) -> list[int]:
    """Where to cut a text into leaves of about ``size`` characters: always before a space
    that follows a character other than white space. No pre-token goes across such a
    place, and none looks beyond it, so the leaves' token counts add up."""
    ends, at = [], 0
    while at < len(text):
        at = text.find(" ", at + size)
        while at > 0 and text[at - 1].isspace():
            at = text.find(" ", at + 1)
        if at < 0:
            break
        ends.append(at)
    return [*ends, len(text)] if text else []


class TokenTree:
    """A segment tree over the leaves of one text: every node holds the characters and
    tokens below it. Node 1 is the root, the children of node k are 2k and 2k + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = np.array(chars, dtype=np.int32), np.array(tokens, dtype=np.int32)
        self.leaves = len(self.chars) // 2

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        tree = cls(np.zeros(2 * size), np.zeros(2 * size))
        for nodes, values in ((tree.chars, chars), (tree.tokens, tokens)):
            nodes[size:size + len(values)] = values
            level = size
            while level > 1:
                nodes[level // 2:level] = nodes[level:2 * level:2] + nodes[level + 1:2 * level:2]
                level //= 2
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2


class TokenCounter:
    """Builds and updates token trees with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("counter", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encoded = 0  # characters encoded so far

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        chars, tokens, start = [], [], 0
        for end in leaf_ends(text):
            chars.append(end - start)
            tokens.append(len(self.encoding.encode_ordinary(text[start:end])))
            start = end
        self.encoded += len(text)
        return chars, tokens

    def tree(self, text: str | None) -> TokenTree:
        return TokenTree.over(*self.leaves(text or ""))

    def edit(self, text: str, tree: TokenTree, edits: list[tuple[int, int, str]]) -> tuple[str, TokenTree]:
        """Replace text[start:end] by the new text for every (start, end, new), given in order and
        without overlaps. Only the leaves that the edits touch are encoded again, and those
        next to them when an edit reaches their border, where pre-tokens could now join."""
        if not text:
            new = "".join(new for _, _, new in edits)
            return new, self.tree(new)
        regions: list[list] = []  # first and last leaf, start and end, and the edits of leaves that are encoded together
        for start, end, new in edits:
            first, left = tree.leaf_at(max(0, start - 1))
            last, last_start = tree.leaf_at(min(end, len(text) - 1))
            right = last_start + int(tree.chars[last + tree.leaves])
            if regions and first <= regions[-1][1]:
                regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(right, regions[-1][3])
                regions[-1][4].append((start, end, new))
            else:
                regions.append([first, last, left, right, [(start, end, new)]])
        parts, made, reached = [], [], 0
        for first, last, left, right, inside in regions:
            parts.append(text[reached:left])
            region, at = [], left
            for start, end, new in inside:
                region += [text[at:start], new]
                at = end
            parts.append("".join([*region, text[at:right]]))
            made.append((first, last, *self.leaves(parts[-1])))
            reached = right
        edited = "".join([*parts, text[reached:]])
        if all(len(chars) <= last - first + 1 for first, last, chars, _ in made):
            for first, last, chars, tokens in made:
                for k in range(last - first + 1):
                    tree.put(first + k, *((chars[k], tokens[k]) if k < len(chars) else (0, 0)))
            return edited, tree
        leaves = []
        for values, column in ((tree.chars, 2), (tree.tokens, 3)):
            row, at = [], 0
            for region in made:
                row += [*values[tree.leaves + at:tree.leaves + region[0]].tolist(), *region[column]]
                at = region[1] + 1
            leaves.append([*row, *values[tree.leaves + at:].tolist()])
        return edited, TokenTree.over(*leaves)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def counter(shared) -> TokenCounter:
    """The Python worker's counter, kept beside the broadcast vocabulary for its later tasks."""
    here = shared.value
    if "counter" not in here:
        here["counter"] = TokenCounter(here["ranks"])
    return here["counter"]


def token_tree(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token tree of each text as a struct of two arrays; the first entries after index 0 are
    the totals. Empty and null texts have a tree of zeros."""
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [counter(shared).tree(t) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    build.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(build, TREE_TYPE)(text)


def edited_text(spark: SparkSession, text: Column, tree: Column, edits: Column, ranks_path: str) -> Column:
    """Each text and its token tree after edits: a struct of ``text``, ``chars``, ``tokens``,
    ``n_tokens_before``, ``n_tokens`` and ``chars_encoded``.

    ``edits`` is an array of (start, end, text): code points start to end, exclusive, give way to
    the new text. Positions are those of the text before any edit. Edits beyond its end
    are cut there, and an edit that overlaps an earlier one begins where that one
    ends. A null text counts as empty, null edits as none.
    """
    shared = spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})

    def apply(texts: pd.Series, trees: pd.DataFrame, all_edits: pd.Series) -> pd.DataFrame:
        rows, count = [], counter(shared)
        for text, chars, tokens, edits in zip(texts, trees["chars"], trees["tokens"], all_edits):
            text, tree, count.encoded, reached, plain = text or "", TokenTree(chars, tokens), 0, 0, []
            for edit in sorted([] if edits is None else edits, key=lambda e: (e["start"], e["end"])):
                start = min(max(edit["start"], reached), len(text))
                reached = min(max(edit["end"], start), len(text))
                plain.append((start, reached, edit["text"] or ""))
            before = int(tree.tokens[1])
            if plain:
                text, tree = count.edit(text, tree, plain)
            rows.append((text, tree.chars, tree.tokens, before, int(tree.tokens[1]), count.encoded))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "n_tokens_before", "n_tokens", "chars_encoded"])

    apply.__annotations__ = {"texts": pd.Series, "trees": pd.DataFrame, "all_edits": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(apply, f"text string, {TREE_TYPE}, n_tokens_before long, n_tokens long, chars_encoded long")(text, tree, edits)
