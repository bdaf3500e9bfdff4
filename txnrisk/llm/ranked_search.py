"""Ranked lexical search by the Best Position Algorithm.

Every block of documents has a list for each query term, ordered by what the
term adds to a document's score (its impact). For a query, its lists are read
from the top in parallel. Each new document's entries in the other lists are
looked up at once, so its score is final, and these places count as seen too.
A document not yet seen can only stand behind the seen beginning of each list;
once the impacts there add up to less than the score to beat, the block is
done. See Akbarinia, Pacitti and Valduriez, "Best Position Algorithms for
Top-k Queries" (VLDB 2007).
"""

from __future__ import annotations

import dataclasses
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm import ragged
from txnrisk.session import cut_lineage

TOP = 50
#: Queries, and bytes of their texts, that one pass over the documents answers.
BLOCK_QUERIES, BLOCK_BYTES = 2000, 4 << 20
#: Entries of each list that the first step reads; every later step reads twice as many.
FIRST_STEP = 32


def term_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the runs of ASCII letters, digits and all characters beyond ASCII within each text."""
    lower = data | 0x20
    inside = np.concatenate([[False], (data >= 0x80) | ((lower >= 0x61) & (lower <= 0x7A)) | ((data >= 0x30) & (data <= 0x39)), [False]])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | first)), np.flatnonzero(inside[:-1] & (~inside[1:] | first)))


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each term with A-Z in lower case, bounds of each text in them)."""
    data, bounds = ragged.byte_view(texts)
    start, end = term_spans(data, bounds)
    return ragged.span_hashes(ragged.lower_ascii(data), start, end), np.searchsorted(start, bounds)


@dataclasses.dataclass
class Queries:
    """Distinct terms of a block of queries, in order of their hashes, and the terms of each query."""

    ids: list[int]
    terms: np.ndarray
    of_query: list[np.ndarray]

    @classmethod
    def read(cls, rows: list) -> Queries:
        """From rows (item_id, text); rows that repeat an id are one query with the terms of all."""
        hashes, bounds = term_hashes(pa.array([r["text"] for r in rows], pa.large_string()))
        terms, number = np.unique(hashes, return_inverse=True)
        of: dict[int, list[np.ndarray]] = {}
        for row, a, b in zip(rows, bounds, bounds[1:]):
            of.setdefault(row["item_id"], []).append(number[a:b])
        return cls(list(of), terms, [np.unique(np.concatenate(x)) for x in of.values()])


def posting_blocks(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row for each batch of documents: ids, lengths, and how often each of ``terms`` stands in each document.

    ``postings`` is a compressed list of (document, term, times), by document and term.
    ``holders`` counts the documents of the block that hold each term.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, found, before = [], [], [], 0
            for rows in ragged.chunks([batch]):
                hashes, bounds = term_hashes(rows.column("text"))
                at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                hit = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(len(rows)), np.diff(bounds))[hit] + before
                key, times = np.unique(owner * len(terms) + at[hit], return_counts=True)
                found.append(np.stack([key // max(len(terms), 1), key % max(len(terms), 1), times]).astype(np.uint32))
                ids += rows.column("doc_id").to_pylist()
                lengths.append(np.diff(bounds))
                before += len(rows)
            postings = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([np.concatenate(lengths).tolist()], pa.list_(pa.int64())),
                 pa.array([zlib.compress(postings.tobytes(), 1)], pa.binary()),
                 pa.array([np.bincount(postings[1], minlength=len(terms)).tolist()], pa.list_(pa.int64()))],
                ["doc_ids", "lengths", "postings", "holders"])

    return docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(
        find, "doc_ids array<long>, lengths array<long>, postings binary, holders array<long>")


@dataclasses.dataclass
class ImpactLists:
    """Impact lists of a block of documents, and the same entries by document for direct access."""

    #: By list: the documents from the highest impact down, the impacts, and where each term's list begins.
    docs: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    #: By document: the term and place of each entry in its list, and where each document begins.
    term_of: np.ndarray
    place_of: np.ndarray
    doc_bounds: np.ndarray

    @classmethod
    def build(cls, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int) -> ImpactLists:
        """From entries in order of documents."""
        order = np.lexsort((-impact, term))
        bounds = np.searchsorted(term[order], np.arange(n_terms + 1))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - bounds[term[order]]
        return cls(doc[order], impact[order], bounds, term, place, np.searchsorted(doc, np.arange(n_docs + 1)))

    def best(self, terms: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) among which are all whose sum of impacts over ``terms`` is in the block's ``top`` and
        at least ``least`` (and above 0), ties with the last of them included."""
        size = self.bounds[terms + 1] - self.bounds[terms]
        terms, size = terms[size > 0], size[size > 0]
        start = np.cumsum(size) - size
        slot = np.full(len(self.bounds) - 1, -1)
        slot[terms] = np.arange(len(terms))
        seen = np.zeros(int(size.sum()), bool)
        known = np.zeros(len(self.doc_bounds) - 1, bool)
        found, scores, read, step = [], np.zeros(0, np.int64), 0, FIRST_STEP
        while True:
            # The best position of a list is the end of its part that is seen without a gap.
            gaps = np.append(np.flatnonzero(~seen), len(seen))
            position = np.minimum(gaps[np.searchsorted(gaps, start)] - start, size)
            behind = position < size
            bound = int(self.impacts[self.bounds[terms[behind]] + position[behind]].sum())
            if len(scores) >= top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            if bound < max(least, 1):
                break
            count = np.clip(size - read, 0, step)
            new = np.unique(self.docs[ragged.ragged_index(self.bounds[terms] + np.minimum(read, size), count)])
            new = new[~known[new]]
            known[new] = True
            entries = self.doc_bounds[new + 1] - self.doc_bounds[new]
            at = ragged.ragged_index(self.doc_bounds[new], entries)
            mine = slot[self.term_of[at]]
            at, owner, mine = at[mine >= 0], np.repeat(np.arange(len(new)), entries)[mine >= 0], mine[mine >= 0]
            place = self.place_of[at]
            seen[start[mine] + place] = True
            score = np.zeros(len(new), np.int64)
            np.add.at(score, owner, self.impacts[self.bounds[terms[mine]] + place])
            found.append(new)
            scores = np.append(scores, score)
            read, step = read + step, 2 * step
        docs = np.concatenate([np.zeros(0, np.int64), *found])
        good = scores >= max(least, 1)
        return docs[good], scores[good]


def search(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """(item_id, doc_id, score): for each query of ``rows``, every task's ``top`` documents."""
    queries = Queries.read(rows)
    blocks = cut_lineage(posting_blocks(docs, queries.terms))
    texts, length = blocks.select(F.filter("lengths", lambda n: n > 0).alias("n")).agg(
        F.coalesce(F.sum(F.size("n")), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()
    holders = np.zeros(len(queries.terms), np.int64)
    for term, count in (blocks.select(F.posexplode("holders").alias("term", "n")).filter("n > 0")
                        .groupBy("term").agg(F.sum("n")).toLocalIterator()):
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for block in (x for batch in batches for x in batch.to_pylist()):
            ids, lengths = np.array(block["doc_ids"], np.int64), np.array(block["lengths"], np.int64)
            doc, term, times = np.frombuffer(zlib.decompress(block["postings"]), np.uint32).reshape(3, -1).astype(np.int64)
            damping = 50 + 50 * lengths * texts // max(length, 1)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * damping[doc]))
            lists = ImpactLists.build(doc, term, impact, len(ids), len(queries.terms))
            for n, terms in enumerate(queries.of_query):
                held_ids, held = best[n]
                found, scores = lists.best(terms, top, int(held[-1]) if len(held) == top else 0)
                if len(found):
                    held_ids, held = np.append(held_ids, ids[found]), np.append(held, scores)
                    order = np.lexsort((held_ids, -held))[:top]
                    best[n] = held_ids[order], held[order]
        size = [len(x) for x, _ in best]
        if sum(size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(queries.ids, np.int64), size)), pa.array(np.concatenate([x for x, _ in best])),
                 pa.array(np.concatenate([x for _, x in best]))], ["item_id", "doc_id", "score"])

    return blocks.select("doc_ids", "lengths", "postings").mapInArrow(answer, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each item's text, ties by smaller id.

    A term counts more the fewer documents hold it, the more often it stands
    in the document and the shorter that is; only whole numbers are summed.
    Statistics cover all documents with a term. Items are answered in blocks
    of bounded size, each in a pass over the documents.

    A null or empty text has no terms, so such documents and items have no
    rows in the result. Rows that repeat a doc_id are ranked one by one, rows
    that repeat an item_id are one item, and rows without id are left out.
    """
    items = items.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL")
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_QUERIES), -(-size // BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = search(docs, rows, top)
        # Several passes are stored one by one, so that one set of queries at a time is held.
        part = cut_lineage(part) if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), "doc_id"]
    # Ranks within slices first, so the last step sees few rows of an item however many tasks there were.
    slices = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    ranked = found.withColumn("rank", F.row_number().over(slices)).filter(F.col("rank") <= top)
    return (ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item, to find where its text may have leaked from."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
