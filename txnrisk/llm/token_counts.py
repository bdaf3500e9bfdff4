"""Token counts of whole documents, as a lower-case word BPE tokenizer gives them."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, ragged

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row's text.

    ``vocabulary`` is the path of a ``tokenizers`` file with word-end BPE.
    The distinct words of a few megabytes of text are merged together: each
    round joins every word's lowest-ranked pair, and the symbols that survive
    are counted. Special tokens written out in a text count as one token.

    A null text counts as empty, with 0 tokens. Repeated rows are counted one
    by one, a null id stays null, and other columns are not read.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bpe.WordVocabulary.load(vocabulary)
        for rows in ragged.chunks(batches):
            texts = pc.fill_null(rows.column("text"), "")
            _, sizes, codes, bounds = words.words(texts.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(ragged.run_sums(sizes[codes], bounds).astype(np.int64))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens per document, and whether it is longer than ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
