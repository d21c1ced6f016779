"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where a single space stands between two visible
characters; a pre-token always starts there, and no special token holds a space,
so segments are encoded on their own. A segment tree for each document keeps the characters and tokens of every
segment and their sums. An edit re-encodes the segments it touches, and a
neighbour where it comes so close to a cut that the cut may move, and updates
the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.llm.tokens import default_ranks, encoder
from listwright.session import ship_package

#: A segment ends at the first cut after so many characters.
SEGMENT_CHARS = 512
#: Characters on either side of a cut that decide whether it is one.
CONTEXT = 2

_CUT = re.compile(r"(?<=\S) (?=\S)")


class TokenTree:
    """Sums of characters and tokens; node i has the children 2i and 2i + 1, and the
    leaves, one for each segment, fill the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        cuts = [0]
        while cut := _CUT.search(text, cuts[-1] + SEGMENT_CHARS):
            cuts.append(cut.start())
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        leaves = 1 << (len(parts) - 1).bit_length()
        tree = cls([0] * 2 * leaves, [0] * 2 * leaves)
        for k, part in enumerate(parts):
            tree.chars[leaves + k], tree.tokens[leaves + k] = len(part), count(part)
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """(leaf, its first character) of the segment that holds a character."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, text: str, start: int, stop: int, new: str, count) -> tuple[str, int]:
        """The text with ``new`` in place of its characters from ``start`` to ``stop``,
        and how many characters had to be encoded."""
        first, begin = self._leaf_at(max(0, start - CONTEXT))
        last, last_begin = self._leaf_at(min(len(text), stop + CONTEXT))
        end = last_begin + self.chars[last]
        part = text[begin:start] + new + text[stop:end]
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first], self.tokens[first] = len(part), count(part)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return text[:begin] + part + text[end:], len(part)


def _with_columns(batch: pa.RecordBatch, added: dict) -> pa.RecordBatch:
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in added}
    return pa.RecordBatch.from_arrays([*kept.values(), *added.values()],
                                      names=[*kept, *added])


def _count_rows(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode
        for batch in batches:
            trees = [TokenTree.of(text.as_py() or "", lambda part: len(encode(part)))
                     for text in batch.column("text")]
            yield _with_columns(batch, {
                "n_tokens": pa.array([t.tokens[1] for t in trees], pa.int64()),
                "segment_chars": pa.array([t.chars for t in trees], pa.list_(pa.int64())),
                "segment_tokens": pa.array([t.tokens for t in trees], pa.list_(pa.int64()))})
    return run


def _edit_rows(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode
        for batch in batches:
            texts, trees, encoded = [], [], []
            for text, edits, chars, tokens in zip(*(batch.column(c) for c in (
                    "text", "edits", "segment_chars", "segment_tokens"))):
                text, done = text.as_py() or "", 0
                tree = TokenTree(chars.as_py(), tokens.as_py())
                for edit in edits.as_py() or []:
                    start = min(max(edit["start"] or 0, 0), len(text))
                    stop = min(max(edit["stop"] or 0, start), len(text))
                    text, n = tree.replace(text, start, stop, edit["text"] or "",
                                           lambda part: len(encode(part)))
                    done += n
                texts.append(text)
                trees.append(tree)
                encoded.append(done)
            yield _with_columns(batch, {
                "text": pa.array(texts, pa.string()),
                "n_tokens": pa.array([t.tokens[1] for t in trees], pa.int64()),
                "segment_chars": pa.array([t.chars for t in trees], pa.list_(pa.int64())),
                "segment_tokens": pa.array([t.tokens for t in trees], pa.list_(pa.int64())),
                "encoded_chars": pa.array(encoded, pa.int64())})
    return run


def _schema(docs: DataFrame, added: dict[str, T.DataType]) -> T.StructType:
    kept = [field for field in docs.schema.fields if field.name not in added]
    return T.StructType([*kept, *(T.StructField(n, kind) for n, kind in added.items())])


_TREE = {"n_tokens": T.LongType(), "segment_chars": T.ArrayType(T.LongType()),
         "segment_tokens": T.ArrayType(T.LongType())}


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with n_tokens and the segment tree (segment_chars, segment_tokens) of
    ``text``; columns of these names are replaced. A NULL text is empty."""
    ship_package(docs.sparkSession)
    return docs.mapInArrow(_count_rows(ranks_path or default_ranks()), _schema(docs, _TREE))


def recount_edited(counted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply ``edits`` to counted documents and bring their counts up to date.

    ``edits`` is an array of (start, stop, text) in characters; each one applies to
    the text that the edits before it left. Places beyond the text are moved to its
    end, and NULL edits or parts change nothing. The text, n_tokens and the tree are
    replaced; encoded_chars tells how many characters were encoded again."""
    ship_package(counted.sparkSession)
    added = {"text": T.StringType(), **_TREE, "encoded_chars": T.LongType()}
    edits = F.filter("edits", lambda edit: edit.isNotNull()).alias("edits")
    rows = counted.select(*[edits if c == "edits" else c for c in counted.columns])
    return rows.mapInArrow(_edit_rows(ranks_path or default_ranks()), _schema(counted, added))
