"""Subword tokens of document sections, from one encoding of the whole document.

Encoding sections apart would change the tokens at their edges and their
sum.  Here a document is encoded once, the tokens' places are joined to the
sections, and a token that crosses an edge goes to the section that holds
most of its bytes, or to the earlier one if both hold as many.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.sources.tables import table_path

#: How the text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space so long that the split pattern, which backs up at its end, would exhaust its stack.
_LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of a text with white space of any length.

    The split pattern makes a piece of all white space but the last character, which goes with what
    follows.  So a long run can be cut out there and merged as one piece.
    """
    tokens, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[at:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def section_of_tokens(token_sizes: np.ndarray, section_sizes: np.ndarray) -> np.ndarray:
    """Section of each token, where tokens and sections both tile the same bytes."""
    token_ends = np.cumsum(token_sizes)
    token_starts = token_ends - token_sizes
    section_ends = np.cumsum(section_sizes)
    first = np.searchsorted(section_ends, token_starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    for at in np.flatnonzero(last > first):
        edges = np.clip(section_ends[first[at]:last[at] + 1], token_starts[at], token_ends[at])
        first[at] += np.argmax(np.diff(edges, prepend=token_starts[at]))
    return first


def _count(ranks):
    @F.arrow_udf("array<struct<start: long, end: long, n_tokens: long>>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = ranks.value
        encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, rank in vocabulary.items():
            sizes[rank] = len(token)
        section = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())])
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                lines = (text or "").split("\n")
                lines[:-1] = [line + "\n" for line in lines[:-1]]
                of_section = section_of_tokens(sizes[np.array(encode(encoding, text or ""), np.int64)],
                                               np.array([len(line.encode()) for line in lines]))
                counts = np.bincount(of_section, minlength=len(lines)).tolist()
                ends = np.cumsum([len(line) for line in lines]).tolist()
                rows.append([{"start": s, "end": e, "n_tokens": n} for s, e, n in zip([0] + ends, ends, counts)])
            yield pa.array(rows, pa.list_(section))
    return count


def section_token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokens of every line of every text; the lines' counts add up to the document's.

    A line includes its line break.  A null or empty text is one empty line.
    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (characters) and ``n_tokens``.
    The vocabulary is read on the driver and sent to the tasks; its size doesn't depend on the data.
    """
    spark = docs.sparkSession
    runtime.ship_package(spark)
    count = _count(spark.sparkContext.broadcast(read_ranks(vocabulary_file)))
    counted = docs.select("doc_id", count("text").alias("sections"))
    # for a plain posexplode Spark adds a filter of empty arrays, which would encode every text twice
    return (counted.select("doc_id", F.posexplode_outer("sections").alias("section", "found"))
            .select("doc_id", F.col("section").cast("long").alias("section"), "found.*"))


def document_line_tokens(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count of every line of ``documents``.

    The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_token_counts(spark.read.parquet(table_path(source_dir, "documents")), path)
