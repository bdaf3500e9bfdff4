"""Log-probabilities of whole documents under a unigram and a recurrent language model.

Words are numbered within blocks of a few megabytes of text. A block asks for
the corpus counts of its distinct words only, in hashed ranges that one task
sums for all blocks, so no row is made per word of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import ragged
from txnrisk.llm.gated_network import GatedModel, Moments
from txnrisk.session import cut_lineage

#: Distinct words of blocks that one task sums, about.
RANGE_WORDS = 2_000_000
#: The recurrent model tells the most frequent words apart, as many as the root of the number of training tokens,
#: but at least so many. So each is seen often enough to learn from. HIDDEN is the size of its state.
FEWEST_WORDS = 1023
HIDDEN = 16
#: Step size of each pass over the training documents.
RATES = (0.006, 0.002)
#: A task fits on about so many tokens for each word told apart, so the weights it sends are few beside its text.
TOKENS_PER_WORD = 500
#: Weights that one task averages.
SLICE = 1 << 14
#: Words scored together.
SCORED_WORDS = 3_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of the ids, by checksum. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word in lower case, bounds of each text in them)."""
    data, bounds = ragged.byte_view(texts)
    start, end = ragged.white_space_words(data, bounds)
    return ragged.span_hashes(ragged.lower_ascii(data), start, end), np.searchsorted(start, bounds)


def word_blocks(docs: DataFrame, ranges: int) -> DataFrame:
    """One row for each few megabytes of text: ids, word numbers, and distinct words by hash range.

    ``parts`` has for each range the hashes of the block's distinct words in
    it and how often they stand in training documents. Word numbers count
    through the parts in order.
    """

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, rows in enumerate(ragged.chunks(batches)):
            hashes, bounds = word_hashes(rows.column("text"))
            held = rows.column("held_out").to_numpy(zero_copy_only=False)
            codes, first = ragged.distinct(hashes)
            words = hashes[first]
            home = (words >> np.uint64(32)).astype(np.int64) * ranges >> 32
            order = np.argsort(home, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            codes = rank[codes]
            seen = np.bincount(codes[np.repeat(~held, np.diff(bounds))], minlength=len(words)).astype(np.uint32)
            cut = np.searchsorted(home[order], np.arange(ranges + 1))
            words = words[order]
            parts = [{"range": r, "words": words[a:b].tobytes(), "seen": zlib.compress(seen[a:b].tobytes(), 1)}
                     for r, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | n]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([held.tolist()], pa.list_(pa.bool_())), pa.array([np.diff(bounds).tolist()], pa.list_(pa.int64())),
                 pa.array([zlib.compress(codes.tobytes(), 1)], pa.binary()),
                 pa.array([parts], pa.list_(pa.struct([("range", pa.int32()), ("words", pa.binary()), ("seen", pa.binary())])))],
                ["block", "doc_id", "held_out", "n_words", "codes", "parts"])

    return docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(
        number, "block long, doc_id array<long>, held_out array<boolean>, n_words array<long>, codes binary, "
                "parts array<struct<range: int, words: binary, seen: binary>>")


def corpus_counts(blocks: DataFrame, frequent: int) -> DataFrame:
    """Corpus counts for each block's words of each range, and totals of the range.

    Rows with a block hold ``counts`` for its words; the row without holds
    the range's number of distinct training words and its most frequent ones.
    """

    def add(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
        seen = np.concatenate([np.frombuffer(zlib.decompress(x), np.uint32) for x in table.column("seen").to_pylist()])
        codes, first = ragged.distinct(np.concatenate(words))
        total = np.bincount(codes, seen, len(first)).astype(np.int64)
        top = np.lexsort((first, -total))[:frequent]
        top = top[total[top] > 0]
        ends = np.cumsum([len(x) for x in words])
        mine = [zlib.compress(total[codes[b - len(x):b]].tobytes(), 1) for x, b in zip(words, ends.tolist())]
        n = len(mine) + 1
        return pa.table({
            "range": pa.array([table.column("range")[0].as_py()] * n, pa.int32()),
            "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
            "counts": pa.array([*mine, None], pa.binary()),
            "n_distinct": pa.array([None] * (n - 1) + [int((total > 0).sum())], pa.int64()),
            "top_words": pa.array([None] * (n - 1) + [np.concatenate(words)[first[top]].view(np.int64).tolist()],
                                  pa.list_(pa.int64())),
            "top_counts": pa.array([None] * (n - 1) + [total[top].tolist()], pa.list_(pa.int64()))})

    return (blocks.select("block", F.inline("parts")).groupBy("range")
            .applyInArrow(add, "range int, block long, counts binary, n_distinct long, top_words array<long>, "
                               "top_counts array<long>"))


def block_words(parts: list[dict]) -> np.ndarray:
    """Hashes of a block's distinct words by number; ``parts`` are in order of their ranges."""
    return np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(p["words"], np.uint64) for p in parts)])


def fit_model(blocks: DataFrame, top: np.ndarray, counts: np.ndarray, tasks: int) -> GatedModel:
    """Fit the recurrent model on all training documents.

    Tokens 0.. are the ``top`` words (sorted hashes are not needed), then the
    document's end, then all other words; ``counts`` are their corpus counts.
    In each pass, every task goes on from the same weights with its own
    documents; the mean of what the tasks find, by number of tokens, is next.
    """
    model, end = GatedModel.start(counts.astype(float), HIDDEN), len(top)
    rows = blocks.select("held_out", "n_words", "codes", F.transform("parts", lambda p: F.struct(
        p["range"].alias("range"), p["words"].alias("words"))).alias("parts")).coalesce(tasks)

    def average(table: pa.Table) -> pa.Table:
        sizes, total = table.column("tokens").to_pylist(), 0
        for size, values in zip(sizes, table.column("weights")):
            total = total + np.frombuffer(values.as_buffer(), np.float32) * (size / sum(sizes))
        return pa.table({"slice": table.column("slice")[:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for rate in RATES:

        def fit(batches: Iterable[pa.RecordBatch], rate: float = rate) -> Iterator[pa.RecordBatch]:
            moments, seen = Moments(model.weights()), 0
            for row in (x for batch in batches for x in batch.to_pylist()):
                names = numbered(block_words(sorted(row["parts"], key=lambda p: p["range"])), top)
                size = np.array(row["n_words"], np.int64)
                tokens = np.insert(names[np.frombuffer(zlib.decompress(row["codes"]), np.uint32)], np.cumsum(size), end)
                tokens = tokens[np.repeat(~np.array(row["held_out"], bool), size + 1)]
                model.fit(tokens, end, moments, rate)
                seen += len(tokens)
            if seen:
                flat = np.concatenate([w.ravel() for w in model.weights()])
                cuts = range(0, len(flat), SLICE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(cuts)), pa.int32()), pa.array([seen] * len(cuts), pa.int64()),
                     pa.array([flat[a:a + SLICE].tobytes() for a in cuts], pa.binary())], ["slice", "tokens", "weights"])

        found = (rows.mapInArrow(fit, "slice int, tokens long, weights binary").groupBy("slice")
                 .applyInArrow(average, "slice int, weights binary").collect())
        if found:
            flat, at = np.frombuffer(b"".join(r["weights"] for r in sorted(found)), np.float32), 0
            for w in model.weights():
                w[...] = flat[at:at + w.size].reshape(w.shape)
                at += w.size
    return model


def numbered(words: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Place of each word in ``top``, or len(top) + 1."""
    if not len(top):
        return np.full(len(words), 1)
    order = np.argsort(top)
    at = np.minimum(np.searchsorted(top[order], words), len(top) - 1)
    return np.where(top[order[at]] == words, order[at], len(top) + 1)


def score_documents(docs: DataFrame, ranges: int) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Tokens are the words and one end for each document. ``base_score`` sums
    the log10 of smoothed word frequencies in training documents; ``score`` is
    the recurrent model's log10 probability of the text. That model shares
    the probability of all rarer words out by their frequency.

    A null or empty text is its end alone. Repeated rows count and score one
    by one; a row without id is in training.
    """
    blocks = cut_lineage(word_blocks(docs, ranges))
    sizes = F.arrays_zip("held_out", "n_words")
    totals = blocks.select(F.filter(sizes, lambda x: ~x["held_out"]).alias("x")).select(
        F.size("x").alias("docs"), F.aggregate("x", F.lit(0).cast("long"), lambda a, x: a + x["n_words"]).alias("words")
    ).agg(F.sum("docs"), F.sum("words")).first()
    ends, tokens = totals[0] or 0, (totals[0] or 0) + (totals[1] or 0)
    frequent = max(FEWEST_WORDS, round(tokens ** 0.5))
    found = cut_lineage(corpus_counts(blocks, frequent))
    kinds = (found.agg(F.sum("n_distinct")).first()[0] or 0) + (ends > 0)
    top = (found.filter("block IS NULL").select(F.inline(F.arrays_zip("top_words", "top_counts")))
           .orderBy(F.desc("top_counts"), "top_words").limit(frequent).collect())
    words = np.array([r["top_words"] for r in top], np.int64).view(np.uint64)
    mass = tokens + 0.5 * (kinds + 1)
    counts = np.array([*(r["top_counts"] for r in top), ends]) + 0.5
    rest = max(mass - counts.sum(), 0.5)
    model = fit_model(blocks, words, np.append(counts, rest), max(1, -(-tokens // (TOKENS_PER_WORD * frequent))))
    end = len(words)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def flush() -> pa.RecordBatch:
            ids, out, token, rare, known, base = (np.concatenate(x) if k else sum(x, [])
                                                  for k, x in enumerate(zip(*[h[:6] for h in held])))
            size = np.concatenate([h[6] for h in held])
            log = model.score(token, np.concatenate([[0], np.cumsum(size)]), end)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(out), pa.array(size), pa.array(known),
                 pa.array(np.full(len(size), tokens)), pa.array(base), pa.array(log / np.log(10) + rare)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                parts = sorted(row["parts"], key=lambda p: p["range"])
                own = block_words(parts)
                raw = dict(zip([c["range"] for c in row["found"] or []], [c["counts"] for c in row["found"] or []]))
                count = np.concatenate([np.zeros(0, np.int64), *(
                    np.frombuffer(zlib.decompress(raw[p["range"]]), np.int64) for p in parts)])
                codes = np.frombuffer(zlib.decompress(row["codes"]), np.uint32)
                bounds = np.concatenate([[0], np.cumsum(row["n_words"])]).astype(np.int64)
                name, log = numbered(own, words), np.log10((count + 0.5) / mass)
                rare = np.where(name == end + 1, np.log10((count + 0.5) / rest), 0)
                held.append((row["doc_id"], np.array(row["held_out"], bool), np.insert(name[codes], bounds[1:], end),
                             ragged.run_sums(rare[codes], bounds), ragged.run_sums((count > 0)[codes], bounds) + (ends > 0),
                             ragged.run_sums(log[codes], bounds) + np.log10((ends + 0.5) / mass), np.diff(bounds) + 1))
                if sum(len(h[2]) for h in held) >= SCORED_WORDS:
                    yield flush()
                    held = []
        if held:
            yield flush()

    answers = found.filter("block IS NOT NULL").groupBy("block").agg(
        F.collect_list(F.struct("range", "counts")).alias("found"))
    slim = F.transform("parts", lambda p: F.struct(p["range"].alias("range"), p["words"].alias("words")))
    return blocks.withColumn("parts", slim).join(answers, "block", "left").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by word frequencies and by the recurrent model."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one in 20 bytes of a block starts a word that is new to it.
    return score_documents(docs, max(1, -(-size // (20 * RANGE_WORDS))))
