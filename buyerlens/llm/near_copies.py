"""Cluster near-duplicates using Order MinHash buckets, exact verification and connected components.

Candidate pairs within a bucket are never materialised. Each member is first compared with the
bucket's hub (its most central text), which resolves a typical duplicate group in linear time. Only
unmatched members are then compared with the rest of the bucket, in tiles of bounded size, so that
no match is missed.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from buyerlens.llm.batches import map_texts, run_offsets, text_or_empty
from buyerlens.llm.components import connected_components, aggregate_by_key
from buyerlens.llm.order_minhash import OrderMinHash
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.sources.workspace import Scratch, stage

BLOCK_BYTES = 4 << 20

# Minimum size in bytes counted for each text, so the block size also bounds the texts per block.
_MIN_WEIGHT = 2048

# Bucket size, in blocks, above which pruning unmatchable members is cheaper than tiling them.
_HOT_BUCKET_BLOCKS = 4


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ID in its connected component.

    ``method`` defines a match. Identical texts always match, and null is treated as empty. A text
    shorter than a shingle counts as one shingle, and long texts are not truncated. Rows with the
    same ID share a cluster, and rows with a null ID have none. Other columns are ignored. Empty
    input gives empty output. ``block_bytes`` bounds task memory and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        sketches = stage(
            docs.where(isnotnull("doc_id")).select(
                "doc_id",
                unhex(sha2("text", 256)).alias("digest"),
                greatest(octet_length("text"), lit(_MIN_WEIGHT)).alias("weight"),
                map_texts(method.sketches, "array<long>", "text").alias("bands"),
            )
        )
        min_exprs = [F.min(name).alias(name) for name in ("doc_id", "weight", "bands")]
        unique_sketches = aggregate_by_key(sketches, "digest", *min_exprs)
        exact_matches = sketches.select("digest", col("doc_id").alias("other")).join(
            unique_sketches, "digest"
        )

        members = _get_bucket_members(unique_sketches)
        texts = stage(
            docs.join(
                broadcast_if_small(members.select("doc_id").distinct()),
                "doc_id",
                "semi",
            )
        )
        edges = _PairMatcher(texts, method, block_bytes).within_buckets(members)
        roots = connected_components(
            edges.union(exact_matches.select("doc_id", "other"))
        )
        clusters = docs.select("doc_id").join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        cluster_id = coalesce("root", "doc_id").alias("class_id")
        return scratch.keep(clusters.select("doc_id", cluster_id))


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster, preserving all columns.

    Rows with a null ID are always kept. If several rows share the smallest ID, the one whose text
    sorts first is kept. Only those tied rows are grouped.
    """
    clusters = cluster_near_duplicates(docs, method).where(isnotnull("doc_id"))
    is_canonical = (F.min("class_id") == col("doc_id")).alias("leads")
    id_flags = aggregate_by_key(
        clusters, "doc_id", is_canonical, (count("*") > 1).alias("repeats")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(id_flags.where("repeats or not leads")[["doc_id"]]),
        "doc_id",
        "anti",
    )
    tied_rows = rows.join(
        broadcast_if_small(id_flags.where("repeats and leads")[["doc_id"]]),
        "doc_id",
        "semi",
    )
    first_row = min_by("row", text_or_empty("row.text")).alias("row")
    return unique_rows.unionByName(tied_rows.groupBy("doc_id").agg(first_row)).select(
        "row.*"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with the ``hub`` of each bucket.

    The hub is the member with the most collisions across all of its buckets.
    """
    entries = sketches.select("doc_id", "weight", explode("bands").alias("group"))
    shared_buckets = aggregate_by_key(
        entries, "group", count("*").alias("count")
    ).where(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("reach")
    members = stage(
        entries.join(shared_buckets, "group").select(
            "group", "doc_id", "weight", centrality
        )
    )
    hubs = aggregate_by_key(
        members, "group", F.max(struct("reach", "doc_id"))["doc_id"].alias("hub")
    )
    return stage(members.drop("reach").join(hubs, "group"))


class _PairMatcher:
    """Finds near-duplicate pairs within groups of ``texts``."""

    def __init__(
        self, texts: DataFrame, method: OrderMinHash, block_bytes: int
    ) -> None:
        self._texts = texts
        self._method = method
        self._block_bytes = block_bytes

    def within_buckets(self, members: DataFrame) -> DataFrame:
        """Return edges (``doc_id``, ``other``) connecting all matching texts within each bucket."""
        is_hub = col("doc_id") == col("hub")
        hub_groups = members.withColumns({"group": col("hub"), "probe": is_hub}).drop(
            "hub"
        )
        hub_edges = stage(
            self._links(stage(hub_groups.distinct()).withColumn("known", col("doc_id")))
        )

        hubs_by_doc = hub_edges.groupBy(col("other")).agg(
            collect_set("doc_id").alias("hubs")
        )
        non_hubs = members.where(~is_hub).join(
            hubs_by_doc.toDF("doc_id", "hubs"), "doc_id", "left"
        )
        non_hubs = non_hubs.select(
            "group",
            "doc_id",
            "weight",
            (~array_contains("hubs", col("hub")).eqNullSafe(True)).alias("probe"),
            coalesce(array_min("hubs"), "doc_id").alias("known"),
        )
        return hub_edges.union(
            stage(self._links(self._without_hopeless(stage(non_hubs))))
        )

    def _without_hopeless(self, members: DataFrame) -> DataFrame:
        """Prune members of hot buckets that provably have no further match there.

        Hot buckets form when many texts share a passage. To match, at least the threshold fraction
        of a text's shingles must occur in a text outside its ``known`` cluster.
        """
        is_hot = F.max("probe") & (
            F.sum("weight") > _HOT_BUCKET_BLOCKS * self._block_bytes
        )
        hot_buckets = aggregate_by_key(
            members, "group", is_hot.alias("is_crowd")
        ).where("is_crowd")
        if hot_buckets.count() == 0:
            return members
        hot_members = stage(members.join(hot_buckets, "group", "semi"))
        hot_texts = self._texts.join(
            hot_members.select("doc_id", "known").distinct(), "doc_id"
        )
        shingle_lists = map_texts(
            self._method.shingle_lists, "array<long>", "text"
        ).alias("shingles")
        shingles = stage(hot_texts.select("doc_id", "known", shingle_lists)).select(
            "doc_id",
            "known",
            size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        spans_clusters = (F.min("known") != F.max("known")).alias("shared")
        shared_shingles = aggregate_by_key(shingles, "shingle", spans_clusters).where(
            "shared"
        )
        has_min_overlap = count("*") >= floor(self._method.threshold * F.min("size"))
        overlap_flags = (
            shingles.join(shared_shingles, "shingle", "semi")
            .groupBy("doc_id")
            .agg(has_min_overlap.alias("hope"))
        )
        candidates = hot_members.join(overlap_flags.where("hope"), "doc_id", "semi")
        return stage(members.join(hot_buckets, "group", "anti").unionByName(candidates))

    def _links(self, members: DataFrame) -> DataFrame:
        """Compare each ``probe`` with all members of its group and return (probe, match) edges."""
        method = self._method
        block = col("block")
        partner = col("partner")
        tiles = (
            self._blocks(members)
            .join(self._texts, "doc_id")
            .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
            .select(
                xxhash64("group", sort_array(array(block, partner))).alias("tile"),
                "doc_id",
                "known",
                "text",
                (col("probe") & (block <= partner)).alias("probe"),
                (block >= partner).alias("target"),
            )
        )
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(
                lambda batches: _match_tiles(batches, method), "doc_id long, other long"
            )
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` to compare with the group's first ``n_partners`` blocks.

        A small group fits in one block. In a large group, probes occupy the first blocks, and
        non-probe blocks are never compared with each other.
        """
        is_probe = col("probe")
        groups = aggregate_by_key(
            members,
            "group",
            count("*").alias("n_members"),
            (F.sum("weight") <= self._block_bytes).alias("small"),
            *[
                ceil(
                    F.sum(col("weight") * condition.cast("long")) / self._block_bytes
                ).alias(name)
                for name, condition in (
                    ("n_probing", is_probe),
                    ("n_resting", ~is_probe),
                )
            ],
        )
        groups = groups.where((col("n_members") > 1) & (col("n_probing") > 0))
        is_small, n_probe_blocks, n_other_blocks = map(
            col, ("small", "n_probing", "n_resting")
        )
        id_hash = xxhash64("doc_id")
        block = when(is_small, 0).when(is_probe, pmod(id_hash, n_probe_blocks))
        n_partners = when(is_small, 1).when(is_probe, n_probe_blocks + n_other_blocks)
        return members.join(groups, "group").select(
            *members.columns,
            block.otherwise(n_probe_blocks + pmod(id_hash, n_other_blocks)).alias(
                "block"
            ),
            n_partners.otherwise(n_probe_blocks).alias("n_partners"),
        )


def _match_tiles(
    batches: Iterable[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_ids, doc_ids, cluster_ids, is_probe, is_target = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "doc_id", "known", "probe", "target")
        )
        edges = []
        for start, stop in pairwise(run_offsets(tile_ids)):
            tile = slice(start, stop)
            if (cluster_ids[tile] != cluster_ids[start]).any():
                candidate_indices = np.flatnonzero(is_probe[tile]), np.flatnonzero(
                    is_target[tile]
                )
                tile_edges = method.links(
                    batch["text"][tile], cluster_ids[tile], *candidate_indices
                )
                edges += [
                    (start + probe, start + target) for probe, target in tile_edges
                ]
        if edges:
            yield pa.record_batch(
                [doc_ids[list(indices)] for indices in zip(*edges)], ["doc_id", "other"]
            )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending
