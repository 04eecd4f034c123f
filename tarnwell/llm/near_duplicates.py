"""Find groups of near-duplicate documents using LSH banding over SetSketch registers.

1. Sketch every text, and keep one representative for each set of exact duplicates.
2. Bucket documents by band. Cluster the buckets by their smallest document ids (the ``circle``
   column), so near-duplicates that collide in many bands are co-located only once.
3. Split each cluster into tiles of bounded size. Within a tile, filter unconnected pairs that share a
   band by their maximum-likelihood similarity estimate, then verify them on their full shingle sets.
4. If a cluster spans several tiles, compare documents outside its largest component so far with the
   rest of the cluster. A pair that shares a bucket is therefore skipped only if already connected.

Each tile returns only a spanning forest. Cost is roughly linear for a group of any size whose members
are mostly similar; only outliers in oversized buckets cost more, and they are distributed across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tarnwell.errors import InvalidSetting
from tarnwell.llm.blocks import (
    Columns,
    map_text_blocks,
    salted_lookup_join,
    pack,
    get_utf8_texts,
    unpack,
)
from tarnwell.llm.set_sketch import compute_band_keys, estimate_jaccard, sketch_sets
from tarnwell.llm.words import TokenizedTexts, lengths_to_offsets, concat_ranges
from tarnwell.operators.components import connected_components
from tarnwell.operators.skew import prune_to_keys
from tarnwell.sources.scratch import materialize

_BLOCK_BYTES = 1 << 18
# The digest distinguishes rows that share an id.
_TEXT_KEY_COLUMNS = ["doc_id", "digest"]
# Per-document overhead added to the shingle count, so that tiles of short documents are also bounded.
_DOCUMENT_WEIGHT = 512
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria for documents, and the allowed false negative rate at the threshold."""

    shingle_words: int = 5
    threshold_percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.threshold_percent < 100
        ):
            raise InvalidSetting(
                "shingles and bands are not empty, and the threshold lies between 0 and 100"
            )

    @property
    def bands(self) -> int:
        collision_probability = (self.threshold_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))

    @property
    def registers(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        threshold = self.threshold_percent / 100
        return threshold - _STANDARD_ERRORS * math.sqrt(
            max(threshold * (1 - threshold), 0.16) / self.registers
        )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each document is treated as a set of word shingles, with A-Z lowercased and words split on ASCII
    whitespace; a text shorter than the shingle size is one shingle. Documents share an edge if their
    Jaccard similarity reaches the threshold. The component id is the smallest id in the connected
    component, and that document is kept. ``tile_shingles`` bounds task memory and does not affect results.

    A null or blank text has an empty set and no edges. A row with a null id has no edges and no
    component, and is kept. Rows that share an id are treated as one document, and each is returned.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        "text",
        _text_digest().alias("digest"),
    )
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = materialize(
        _find_exact_duplicates(eligible.select("doc_id", "digest")), "exact-copies"
    )
    unique_docs = materialize(
        eligible.join(exact_duplicates, _TEXT_KEY_COLUMNS, "left_anti").dropDuplicates(
            _TEXT_KEY_COLUMNS
        ),
        "originals",
    )

    clusters = materialize(_cluster_buckets(unique_docs, similarity), "circles")
    clustered_docs = unique_docs.join(clusters, "doc_id", "left_semi")
    with_texts = clustered_docs.join(
        prune_to_keys(texts, clusters, "doc_id"), _TEXT_KEY_COLUMNS
    )
    candidates = materialize(
        with_texts.dropDuplicates(_TEXT_KEY_COLUMNS).drop("digest"), "candidates"
    )

    tiler = _Tiler(candidates, similarity, tile_shingles)
    members = materialize(tiler.with_parts(clusters, "circle"), "circle-members")
    edges = materialize(tiler.within_parts(members), "links").union(
        exact_duplicates.select("doc_id", "other")
    )
    oversized_clusters = members.filter("parts > 1").drop("part", "parts")
    components = _find_connected_components(edges)
    if not oversized_clusters.isEmpty():
        new_edges = materialize(
            tiler.across_parts(oversized_clusters, components), "links"
        )
        components = (
            components
            if new_edges.isEmpty()
            else _find_connected_components(new_edges.union(components))
        )

    component_id = coalesce("group_id", "doc_id")
    return salted_lookup_join(
        sketches.select("doc_id", "n_shingles"), components, "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, deduplicated by non-null id and text."""
    packed = pack(documents)
    duplicates = near_duplicate_groups(packed, similarity).filter("NOT kept")
    retained = packed.filter("doc_id IS NOT NULL").join(
        duplicates, "doc_id", "left_anti"
    )
    deduped = retained.dropDuplicates(["doc_id", "text"]).union(
        packed.filter("doc_id IS NULL")
    )
    return unpack(deduped, documents)


def compute_shingle_sets(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as one concatenated array, plus offsets."""
    words = TokenizedTexts(texts, lower=True)
    hashes = words.window_hashes(shingle_size)
    shingle_sets = []
    for text, start, count in zip(texts, words.bounds.tolist(), words.counts.tolist()):
        if count >= shingle_size:
            sorted_hashes = np.sort(hashes[start : start + count - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            text_hash = xxhash.xxh3_64_intdigest(b" ".join(text.lower().split()))
            shingle_sets.append(np.array([text_hash] if count else [], np.uint64))
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_sets(
            get_utf8_texts(block), similarity.shingle_words
        )
        sketches = sketch_sets(hashes, offsets, similarity.registers).astype("<u2")
        return [np.diff(offsets), [sketch.tobytes() for sketch in sketches]]

    return map_text_blocks(
        texts,
        sketch_block,
        "n_shingles long, sketch binary",
        ["doc_id", "digest"],
        _BLOCK_BYTES,
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return each exact duplicate, with the smallest id that has the same text as ``other``."""
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
    )
    duplicate_digests = materialize(
        id_ranges.filter("other < last").drop("last"), "repeated-texts"
    )
    return salted_lookup_join(digests, duplicate_digests, "digest").filter(
        "doc_id != other"
    )


def _cluster_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``weight`` and the cluster id (``circle``) of each bucket it shares.

    A bucket's leader is its smallest document id, and its cluster id is that document's smallest leader.
    Only one hop is followed, so that chains of random collisions do not merge into one giant cluster.
    """
    band_bytes = 2 * similarity.band_rows
    bands = (
        substring("sketch", band * band_bytes + 1, band_bytes)
        for band in range(similarity.bands)
    )
    keys = array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    banded = sketches.select("doc_id", weight, explode(keys).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared = materialize(buckets.filter("leader < last").drop("last"), "shared-buckets")
    doc_leaders = (
        salted_lookup_join(prune_to_keys(banded, shared, "bucket"), shared, "bucket")
        .drop("bucket")
        .distinct()
    )
    doc_leaders = materialize(doc_leaders, "leaders")
    min_leaders = materialize(
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "circle"),
        "leaders",
    )
    return (
        salted_lookup_join(doc_leaders, min_leaders, "leader").drop("leader").distinct()
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``group_id`` of each connected document, excluding the smallest id in each component."""
    endpoints = edges.select(
        explode(array("doc_id", "other")).alias("doc_id"), col("other").alias("link")
    )
    return connected_components(endpoints.distinct(), "doc_id", "link")


@dataclass(frozen=True)
class _Tiler:
    """Assigns cluster members to tiles and computes (``doc_id``, ``other``) edges for each tile."""

    candidates: DataFrame
    similarity: SimilarityConfig
    tile_shingles: int

    def with_parts(self, members: DataFrame, key: str) -> DataFrame:
        """Add each key's partition count (``parts``) and each member's partition index (``part``)."""
        counts = members.groupBy(key).agg(
            ceil(F.sum("weight") / self.tile_shingles).alias("parts")
        )
        return salted_lookup_join(members, counts, key).withColumn(
            "part", pmod(xxhash64(key, "doc_id"), "parts")
        )

    def within_parts(self, members: DataFrame) -> DataFrame:
        """Find edges within partitions. Replicating the cluster's smallest id to each usually connects them."""
        all_parts = sequence(lit(0), col("parts") - 1)
        parts = when(col("doc_id") == col("circle"), all_parts).otherwise(array("part"))
        assignments = members.withColumn("part", explode(parts))
        return self._link(
            assignments.selectExpr(
                "array(circle, part) tile", "doc_id", "doc_id label", "true asks"
            )
        )

    def across_parts(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Merge connected clusters, then compare each outlier partition with every partition in its cluster."""
        for source_col, target_col in (("circle", "circle"), ("doc_id", "label")):
            joined = salted_lookup_join(
                members, components.toDF(source_col, "group_id"), source_col, "left"
            )
            relabelled = joined.withColumn(
                target_col, coalesce("group_id", source_col)
            ).drop("group_id")
            members = materialize(relabelled.distinct(), "crowds")
        plans = (
            members.groupBy("circle", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("circle")
            .agg(
                F.max(struct("weight", "label")).alias("largest"),
                F.sum("weight").alias("total"),
            )
            .filter("total > largest.weight")
            .selectExpr(
                "circle",
                "largest.label AS main",
                f"ceil(largest.weight / {self.tile_shingles}) AS main_parts",
                f"ceil((total - largest.weight) / {self.tile_shingles}) AS stray_parts",
            )
        )
        # Outlier partitions are numbered first, and a tile is a pair of partitions in ascending order.
        part_hash = "xxhash64(circle, doc_id)"
        assignments = salted_lookup_join(
            members, materialize(plans, "tile-plans"), "circle"
        ).selectExpr(
            *("circle", "doc_id", "label"),
            f"if(label = main, stray_parts + pmod({part_hash}, main_parts), pmod({part_hash}, stray_parts)) part",
            "explode(sequence(0, stray_parts + if(label = main, 0, main_parts) - 1)) partner",
        )
        tile = "array(circle, least(part, partner), greatest(part, partner)) AS tile"
        return self._link(
            assignments.selectExpr(tile, "doc_id", "label", "part <= partner AS asks")
        )

    def _link(self, assignments: DataFrame) -> DataFrame:
        similarity = self.similarity
        tiles = assignments.join(self.candidates, "doc_id").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: _merge_tile_labels(tile, similarity), "doc_id long, other long"
        )


def _merge_tile_labels(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the labels of verified pairs that include a probe row (``asks``); return old-to-new label edges."""
    initial_labels = tile["label"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    band_keys = compute_band_keys(sketches, similarity.band_rows)
    hashes, offsets = compute_shingle_sets(
        get_utf8_texts(tile), similarity.shingle_words
    )
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    last_seen_row = np.full(len(unique_hashes), -1)

    labels = initial_labels.copy()
    unvisited = np.ones(len(tile), bool)
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[row]))
        candidates = candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)]
        if len(candidates):
            estimates = estimate_jaccard(
                sketches[row], sizes[row], sketches[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= similarity.least_estimate]
        if len(candidates):
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match = 100 * overlap >= similarity.threshold_percent * (
                sizes[row] + sizes[candidates] - overlap
            )
            labels_to_merge = np.append(labels[candidates[is_match]], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = labels != initial_labels
    return pa.table({"doc_id": initial_labels[changed], "other": labels[changed]})
