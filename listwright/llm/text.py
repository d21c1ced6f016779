"""Words and keys of texts that several operators share."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space. Most texts hold spaces and line breaks only, and are
    split without a pattern."""
    rare = reduce(or_, [text.contains(c) for c in "\t\x0b\x0c\r"])
    return F.array_remove(F.when(rare, F.split(text, r"[\x20\x09-\x0D]+")).otherwise(
        F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")), "")


def identified(docs: DataFrame) -> DataFrame:
    """(doc_id, row, text): ``row`` tells texts apart that share a doc_id. A NULL text
    is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")) \
        .select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words, words before each text) for texts without nulls."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    full = pc.greater(pc.binary_length(parts), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return parts.filter(full), before[ends]
