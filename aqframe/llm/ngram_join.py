"""Size-aware join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are first treated as one.  The join then
works on two kinds of sets, with the boundary chosen by cost from the sizes
that the corpus holds:

* **Small sets** list all their subsets that are large enough to be the common
  part of a linked pair.  Two small sets are linked exactly if they list a
  common subset that is large enough for both, and the smallest set with a
  subset is linked with every set that is linked through it.  So each subset
  yields one link per set, never all pairs.
* **Large sets** are cut into as many blocks, by ranges of fingerprints, as a
  linked pair can have differing shingles, and one more.  A linked pair then has an
  equal block, so the inverted lists of block contents join all candidates into
  clusters.  Within a cluster, each set scans the inverted lists of its shingles,
  which gives its exact overlap with every other set.

Only links that join separate parts leave a task.  A cluster too large for one
task is split into bands of set sizes, since linked sets are of similar size, and a
band still too large is scanned in pairs of chunks, so no task holds more than two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb, exp, factorial, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.llm.batches import in_slices
from aqframe.llm.components import connected_components
from aqframe.llm.shingles import shingle_sets
from aqframe.llm.storage import Workspace
from aqframe.llm.tokens import ragged_take
from aqframe.llm.words import U64, mix

#: Sets of this size or more are always large: listing their subsets would cost too much.
SMALL_LIMIT = 40

#: Shingles per chunk of a cluster.
CHUNK_SHINGLES = 400_000

#: Up to this many differing shingles, equal blocks without any shingle count as a match too; beyond it, a
#: linked pair has no other equal block with a chance below one in a million.
EMPTY_BLOCKS_UP_TO = 12

#: Equal blocks to expect of a linked pair of large sets; it then has none with a chance below one in a million.
EQUAL_BLOCKS = 15


def differences(size: int, percent: int) -> int:
    """The most shingles in which a set can differ from a linked one that is not larger."""
    return 2 * size * (100 - percent) // (100 + percent)


def _size_class(size: int, percent: int) -> tuple[int, int, int]:
    """The size's class, its largest size, and that of the next class.

    Classes are as wide as needed for linked sets to lie in one class or in
    neighbouring ones.
    """
    place, top = 0, 1
    while top < size:
        place, top = place + 1, max(top + 1, -(-top * 100 // percent))
    return place, top, max(top + 1, -(-top * 100 // percent))


@lru_cache(maxsize=None)
def fewest_in_block(top: int, percent: int) -> int:
    """The most shingles that a block can be required to hold without losing linked pairs of a size class.

    Blocks of one or two shingles are often equal because two texts share a passage only, and would chain unlike
    texts into large clusters.  Linked pairs of large sets have many equal blocks, so the fuller ones do:
    ``EQUAL_BLOCKS`` of them are expected even for the least similar pair of the class.
    """
    blocks, part = differences(top, percent) + 1, percent / 100
    alike = 2 * part * top / (1 + part), 2 * (1 - part) * top / (1 + part)
    nested = part * part * top, (1 - part) * part * top
    fewest = 1
    while all(
        blocks * exp(-differing / blocks) * _at_least(fewest + 1, common / blocks) >= EQUAL_BLOCKS
        for common, differing in (alike, nested)
    ):
        fewest += 1
    return fewest


def _at_least(count: int, mean: float) -> float:
    """Chance that a Poisson variable reaches ``count``."""
    return 1 - exp(-mean) * sum(mean**k / factorial(k) for k in range(count))


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of one sorted set, under its own size class and the next."""
    own, *tops = _size_class(len(shingles), percent)
    keys = []
    for place, top in enumerate(tops, own):
        blocks = differences(top, percent) + 1
        block = ((shingles >> U64(32)) * U64(blocks)) >> U64(32)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        content, number = np.add.reduceat(mix(shingles), starts), block[starts]
        full = np.diff(starts, append=len(block)) >= fewest_in_block(top, percent)
        content, number = content[full], number[full]
        if blocks <= EMPTY_BLOCKS_UP_TO + 1 and len(number) < blocks:
            empty = np.setdiff1d(np.arange(blocks, dtype=U64), number)
            content, number = np.concatenate((content, np.zeros(len(empty), U64))), np.concatenate((number, empty))
        keys.append(mix(content + mix(number + U64((place + 1) << 32))))
    return np.concatenate(keys)


def subset_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Sizes and keys of all subsets that can be the common part of a linked pair."""
    size, values = len(shingles), mix(shingles)
    total, found = values.sum(dtype=U64), []
    for left_out in range(size * (100 - percent) // 100 + 1):
        picks = np.array(list(combinations(range(size), left_out)), dtype=np.int64).reshape(comb(size, left_out), left_out)
        found.append((size - left_out, mix(total - values[picks].sum(axis=1, dtype=U64))))
    return found


def choose_boundary(counts: dict[int, int], percent: int, limit: int = SMALL_LIMIT) -> int:
    """The size from which sets count as large, for the least work over all sets.

    A small set costs its subsets; a large one its blocks and, since its
    candidates are verified, its shingles.  Sets just below the boundary cost both.
    """

    def subsets(n: int) -> int:
        return sum(comb(n, k) for k in range(n * (100 - percent) // 100 + 1))

    def work(boundary: int) -> int:
        small = sum(c * subsets(n) for n, c in counts.items() if n < boundary)
        large = sum(c * (2 * differences(n, percent) + 2 + n) for n, c in counts.items() if 100 * n >= percent * boundary)
        return small + large

    return min(range(1, limit + 1), key=lambda b: (work(b), b))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, 128-bit digest, and the set itself if it is small."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, digests, small = [], [], []
            for s in shingle_sets((v.as_py() for v in batch.column(1)), width):
                sizes.append(len(s))
                digests.append((mix(s).sum(dtype=U64), mix(s ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64)))
                small.append(s.tobytes() if len(s) < SMALL_LIMIT else None)
            digest = np.array(digests, dtype=U64).reshape(-1, 2)
            columns = [batch.column(0), pa.array(sizes, pa.int32()), _signed(digest[:, 0]), _signed(digest[:, 1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(small, pa.binary())], names=["id", "n", "d1", "d2", "small"])

    return docs.mapInArrow(sketch, "id bigint, n int, d1 bigint, d2 bigint, small binary")


def _least_with(value: Column) -> Column:
    """The value of the document with the smallest id in a group."""
    return F.min(F.struct("id", value.alias("value")))["value"]


def _small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets: each set with the smallest set that shares a subset with it."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (identity, held) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                shingles = np.frombuffer(held.as_py(), dtype=U64)
                found = subset_keys(shingles, percent)
                keys = np.concatenate([k for _, k in found])
                common = np.repeat([c for c, _ in found], [len(k) for _, k in found]).astype(np.int32)
                columns = [np.full(len(keys), identity.as_py()), np.full(len(keys), len(shingles), np.int32), common]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), _signed(keys)], names=["id", "n", "common", "key"])

    listed = sets.select("id", "small").mapInArrow(subsets, "id bigint, n int, common int, key bigint")
    least = listed.groupBy("key", "common").agg(F.min(F.struct("n", "id")).alias("least"))
    union = F.col("n") + F.col("least.n") - F.col("common")
    linked = (F.col("id") != F.col("least.id")) & (100 * F.col("common") >= percent * union)
    return listed.join(least, ["key", "common"]).where(linked).select("id", F.col("least.id").alias("other"))


def _block_candidates(docs: DataFrame, width: int, percent: int, least: int) -> DataFrame:
    """Pairs that join all sets of ``least`` shingles or more with an equal block: each with the smallest id on its list."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = shingle_sets((v.as_py() for v in batch.column(1)), width)
            keys = [block_keys(s, percent) if len(s) >= least else s[:0] for s in sets]
            if keys:
                owners = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(owners)], names=["key", "id"])

    lists = docs.select("id", "text").mapInArrow(listed, "key bigint, id bigint")
    first = F.min("id").over(Window.partitionBy("key"))
    return lists.select("id", first.alias("other")).where("id != other").distinct()


def scan_links(ids: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that span all linked sets of a chunk, or of two chunks.

    Each set of the first chunk scans the inverted lists of the last chunk (the
    same one if there is one only) and counts its overlap with every set there.
    """
    sizes = np.array([len(s) for s in sets])
    listed = np.flatnonzero(parts == parts.max())
    shingles = np.concatenate([sets[i] for i in listed])
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], np.repeat(np.arange(len(listed)), sizes[listed])[order]
    group, links = np.arange(len(sets)), []
    for i in np.flatnonzero(parts == parts.min()).tolist():
        begin, end = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], side="right")
        overlap = np.bincount(owners[ragged_take(begin, end - begin)], minlength=len(listed))
        partners = listed[100 * overlap >= percent * (sizes[i] + sizes[listed] - overlap)]
        partners = partners[group[partners] != group[i]]
        if len(partners):
            groups, first = np.unique(group[partners], return_index=True)
            links += [(int(ids[i]), int(ids[partners[f]])) for f in first]
            group[np.isin(group, groups)] = group[i]
    return links


def _bands(clusters: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Where each set of a cluster is scanned: ``id``, ``cluster``, ``band`` and the band's number of ``chunks``.

    Linked sets lie in one band of sizes or in neighbouring ones, so each set of
    a large cluster goes to its own band and the one below.
    """
    sized = clusters.join(sizes, "id")
    large = sized.groupBy("cluster").agg((F.sum("size") > CHUNK_SHINGLES).alias("large"))
    band = F.floor(F.log("size") / log(100.1 / percent)).cast("int")
    bands = F.when(F.col("large"), F.array(band, band - 1)).otherwise(F.array(F.lit(0)))
    placed = sized.join(large, "cluster").withColumn("band", F.explode(bands))
    chunks = placed.groupBy("cluster", "band").agg(((F.sum("size") / CHUNK_SHINGLES).cast("int") + 1).alias("chunks"))
    return placed.join(chunks, ["cluster", "band"]).select("id", "cluster", "band", "chunks")


def _cluster_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links within clusters of candidates, from their whole texts."""

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            held = [s.tobytes() for s in shingle_sets((v.as_py() for v in batch.column(2)), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(held, pa.binary())], names=["id", "places", "held"])

    def scan(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(v.as_py(), dtype=U64) for v in table["held"]]
        links = scan_links(table["id"].to_numpy(), sets, table["part"].to_numpy(), percent)
        left, right = zip(*links, strict=True) if links else ((), ())
        return pa.table({"id": pa.array(left, pa.int64()), "other": pa.array(right, pa.int64())})

    places = clusters.groupBy("id").agg(F.collect_set(F.struct("cluster", "band", "chunks")).alias("places"))
    members = docs.join(places, "id").select("id", "places", "text")
    sets = members.mapInArrow(attach, "id bigint, places array<struct<cluster:bigint,band:int,chunks:int>>, held binary")
    placed = sets.select("id", "held", F.inline("places"))
    part = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = placed.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    pair = F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j")
    keyed = dealt.select("cluster", "band", *pair, "id", "part", "held")
    return keyed.groupBy("cluster", "band", "i", "j").applyInArrow(scan, "id bigint, other bigint")


def similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Join documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Ids are whole numbers.  Returns one row per document: ``id``, ``n_shingles`` (size of its
    set) and ``component_id`` (the smallest id reachable by links, its own
    included).  Null, empty and blank texts have an empty set and no links.
    Repeated rows are returned as often as they come; rows that share an id
    count as one document with the links of all of them; a row without an id has
    no component.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    workspace = Workspace(spark, "similar-documents")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = workspace.store(_sketches(docs, width))
    filled = sketches.where("n > 0 and id is not null")
    digest = ["d1", "d2"]
    firsts = workspace.store(filled.groupBy(*digest).agg(F.min("id").alias("first"), F.min("n").alias("size")))
    sizes = firsts.where(F.col("size") < SMALL_LIMIT).groupBy("size").count().collect()
    boundary = choose_boundary({r["size"]: r["count"] for r in sizes}, percent)

    distinct = filled.groupBy(*digest).agg(F.min("n").alias("n"), F.min("id").alias("id"), _least_with(F.col("small")).alias("small"))
    small = _small_links(distinct.where(F.col("n") < boundary), percent) if boundary > 1 else None
    # Repeats and clusters are stored before they meet the texts: where they turn out small, no text is shuffled.
    repeats = workspace.store(filled.join(firsts, F.col("id") == F.col("first"), "left_anti").select("id").distinct())
    single = docs.where("id is not null").join(repeats, "id", "left_anti")
    candidates = _block_candidates(single, width, percent, max(1, -(-percent * boundary // 100)))
    clusters = connected_components(candidates, workspace).toDF("id", "cluster")
    clusters = workspace.store(_bands(clusters, firsts.select(F.col("first").alias("id"), "size"), percent))
    links = _cluster_links(docs, clusters, width, percent)
    # Stored first: a task that finds links and contracts them at once would hold two Python workers.
    links = workspace.store(small.union(links) if small is not None else links)
    components = connected_components(links, workspace)

    placed = firsts.join(components, firsts["first"] == components["node"], "left").select(
        *digest, F.coalesce("component", "first").alias("component")
    )
    return sketches.join(placed, digest, "left").select(
        "id", F.col("n").cast("bigint").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    )
