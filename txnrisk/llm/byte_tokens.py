"""Byte-level BPE: documents to token ids and back."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, ragged


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a ``tiktoken`` rank file. The pieces of a
    few megabytes of text are merged once for each distinct piece.

    A null or empty text has no ids (an empty value, not null). Repeated rows
    are encoded one by one, a null id stays null, other columns are not read.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = bpe.ByteVocabulary.load(vocabulary)
        for rows in ragged.chunks(batches):
            found = ranks.encode(*ragged.byte_view(rows.column("text")))
            raw, ends = found.ids.astype("<u4").tobytes(), (found.bounds * 4).tolist()
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the joined bytes of its tokens as ``decoded``; null ids give null."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = bpe.ByteVocabulary.load(vocabulary).piece
        for rows in batches:
            texts = [None if ids is None else b"".join(map(piece.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())],
                                             [*rows.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def document_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document with digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return decode_documents(encoded, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
