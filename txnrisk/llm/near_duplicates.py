"""Near-duplicate documents by SuperMinHash signatures, confirmed on full shingle sets.

Signatures follow Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for
Jaccard Similarity Estimation" (2017): every shingle visits the signature's
slots in an order of its own, and its value grows with each step, so a
document is done as soon as no later step can lower a slot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import ragged
from txnrisk.llm.linking import link_components, meet_in_blocks, spanning_links
from txnrisk.session import cut_lineage

WORDS = 5
SIMILARITY_PERCENT = 75
#: 32 bands of 4 slots miss a pair at the least similarity with probability 5e-6.
BANDS = 32
BAND_SLOTS = 4
#: Pairs whose signatures agree in fewer slots are no candidates. At the least similarity
#: 96 of 128 slots agree on average, with a deviation of 5.
CANDIDATE_SLOTS = 68
#: Signatures, or shingles, that a task compares at once, about.
BLOCK_SIGNATURES = 20_000
BLOCK_SHINGLES = 1_000_000


def shingles(data: np.ndarray, bounds: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the distinct shingles, bounds of each text's set, in which they are sorted).

    Words are what blanks, tabs and line ends separate, with A-Z in lower
    case. A text with fewer than ``words`` words is one shingle; a text
    without words has none.
    """
    data = ragged.lower_ascii(data)
    start, end = ragged.white_space_words(data, bounds)
    value = ragged.span_hashes(data, start, end)
    first = np.searchsorted(start, bounds)
    count = np.diff(first)
    power = ragged.powers(words + 1)
    full = np.maximum(count - words + 1, 0)
    at = ragged.ragged_index(first[:-1], full)
    found = sum((value[at + j] * power[j] for j in range(words)), np.zeros(len(at), np.uint64))
    owner = np.repeat(np.arange(len(count)), full)
    few = np.flatnonzero((count > 0) & (count < words))
    whole = np.zeros(len(few), np.uint64)
    for j in range(words - 1):
        has = count[few] > j
        whole[has] += value[first[few[has]] + j] * power[j]
    found, owner = ragged.mix(np.append(found, whole)), np.append(owner, few)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def signatures(values: np.ndarray, bounds: np.ndarray, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """One row of ``slots`` SuperMinHash values for each non-empty set; empty sets keep the largest value."""
    count = np.diff(bounds)
    least = np.full((len(count), slots), np.int64(2**62))
    owner = np.repeat(np.arange(len(count)), count)
    order = None
    for step in range(slots):
        # Values of this step and later ones are at least step * 2**32.
        active = (least.max(axis=1) >= step << 32)[owner]
        if not active.any():
            break
        owner, values = owner[active], values[active]
        draw = ragged.mix(values + ragged.powers(slots + 2)[step + 1])
        swap = step + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % (slots - step)
        row = np.arange(len(values))
        if step == 0:
            slot = swap
        else:
            order = order[active] if order is not None else first_order(first[active], slots)
            slot = order[row, swap].astype(np.int64)
            order[row, swap] = order[:, step]
        if step == 0:
            first = swap
        np.minimum.at(least.reshape(-1), owner * slots + slot,
                      (step << 32) + (draw >> np.uint64(32)).astype(np.int64))
    return least


def first_order(swap: np.ndarray, slots: int) -> np.ndarray:
    """The order of slots of each value after its first step, which took slot ``swap``."""
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(swap), 1))
    order[np.arange(len(swap)), swap] = 0
    return order


def band_keys(least: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = ragged.mix(least.astype(np.uint64)).reshape(len(least), bands, -1)
    key = (parts * ragged.powers(parts.shape[2] + 1)[1:]).sum(axis=2, dtype=np.uint64)
    return ragged.mix(key + np.arange(bands, dtype=np.uint64)).view(np.int64)


def set_digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit digest that equal sets share."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(ragged.mix(values), dtype=np.uint64)])
    return ragged.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, bands, slots) of every row.

    ``slots`` holds a byte of each signature value. ``bands`` is empty for a
    text without words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ragged.chunks(batches):
            values, bounds = shingles(*ragged.byte_view(rows.column("text")))
            count = np.diff(bounds)
            least = signatures(values, bounds)
            keys, short = band_keys(least), ragged.mix(least.astype(np.uint64)).astype(np.uint8)
            ends = np.concatenate([[0], np.cumsum(np.where(count > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(count), pa.array(set_digests(values, bounds)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[count > 0].ravel())),
                 pa.array([x.tobytes() for x in short], pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "slots"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest long, bands array<long>, slots binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, shingles) with the whole set of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ragged.chunks(batches):
            values, bounds = shingles(*ragged.byte_view(rows.column("text")))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(set_digests(values, bounds)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))],
                ["doc_id", "digest", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, digest long, shingles array<long>")


def candidate_links(sketches: DataFrame) -> DataFrame:
    """Links (u, v) that connect documents which share a band and have alike signatures."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(len(ids), -1)
        u, v = spanning_links(len(ids), lambda i, rest: (slots[rest] == slots[i]).sum(axis=1) >= CANDIDATE_SLOTS)
        return pa.table({"u": ids[u], "v": ids[v]})

    keys = sketches.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")) \
        .filter("_low < _high").select("key")
    members = keys.join(shared, "key").join(sketches.select("doc_id", "slots"), "doc_id").withColumn("_one", F.lit(1))
    return (meet_in_blocks(members, "key", "doc_id", "_one", BLOCK_SIGNATURES).select("key", "block", "doc_id", "slots")
            .groupBy("key", "block").applyInArrow(compare, "u long, v long").distinct())


def confirmed_links(texts: DataFrame, members: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links (u, v) that connect documents of a ``component`` whose shingle sets are alike enough.

    Two sets are when 100 * intersection >= ``percent`` * union. ``members``
    has doc_id, digest, n_shingles and component, the group's smallest doc_id.

    A group too large for one task is first compared with that document. What
    is like it need not meet again, so it is dealt out in parts; only the
    other documents are copied to every part.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        code = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        bounds = np.concatenate([[0], np.cumsum(size)])
        order = np.argsort(code, kind="stable")
        holder = np.repeat(np.arange(len(ids)), size)[order]
        holders = np.bincount(code)
        first = np.cumsum(holders) - holders

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            own = code[bounds[i]:bounds[i + 1]]
            both = np.bincount(holder[ragged.ragged_index(first[own], holders[own])], minlength=len(ids))[rest]
            return 100 * both >= percent * (size[i] + size[rest] - both)

        u, v = spanning_links(len(ids), near)
        return pa.table({"u": ids[u], "v": ids[v]})

    def with_sets(rows: DataFrame) -> DataFrame:
        wanted = texts.join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
        return shingle_sets(wanted).join(rows, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])

    large = cut_lineage(members.groupBy("component").agg(F.sum("n_shingles").alias("_all"))
                        .filter(F.col("_all") > BLOCK_SHINGLES)
                        .select("component", F.ceil(F.col("_all") / BLOCK_SHINGLES).cast("int").alias("parts")))
    found, blocks = None, F.array(F.lit(0))
    if not large.isEmpty():
        dealt = members.join(large, "component")
        first = with_sets(dealt.filter("doc_id = component")).select("component", F.col("shingles").alias("first"))
        both = F.size(F.array_intersect("shingles", "first"))
        alike = 100 * both >= percent * (F.size("shingles") + F.size("first") - both)
        compared = cut_lineage(with_sets(dealt).join(first, "component").select("doc_id", "component", "parts", alike.alias("alike")))
        found = compared.filter("alike AND doc_id != component").select(F.col("component").alias("u"), F.col("doc_id").alias("v"))
        members = members.join(compared.drop("component"), "doc_id", "left")
        blocks = (F.when(F.col("parts").isNull(), blocks)
                  .when(F.col("alike"), F.array(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
                  .otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    rest = (with_sets(members).withColumn("block", F.explode(blocks)).select("component", "block", "doc_id", "shingles")
            .groupBy("component", "block").applyInArrow(compare, "u long, v long"))
    return rest if found is None else rest.unionByName(found)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest doc_id that
    links lead to, and ``kept`` marks the document with that id.

    Texts with equal sets are compared once. Null and empty texts, and texts
    without words, link with nothing. Rows that repeat an id count as one
    document; a row without id links with nothing and is kept.
    """
    sketches = cut_lineage(sketch(docs))
    words = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = words.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = (words.join(first.withColumnRenamed("doc_id", "u"), "digest")
              .filter("u != doc_id").select("u", F.col("doc_id").alias("v")))
    distinct = words.join(first, ["digest", "doc_id"], "left_semi")
    groups = link_components(candidate_links(distinct)).withColumnRenamed("node", "doc_id")
    members = groups.join(distinct.select("doc_id", "digest", "n_shingles"), "doc_id")
    found = link_components(confirmed_links(docs.select("doc_id", "text"), members).unionByName(copies))
    return (sketches.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
