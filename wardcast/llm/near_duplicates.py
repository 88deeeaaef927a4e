"""N-gram Jaccard similarity self-join, using MinHash LSH banding and exact verification.

Exact duplicates are collapsed into one node. Nodes that share a band hash form a bucket, identified
by its minimum node id, the leader. Near duplicates share most of their buckets, so all buckets with
the same leader are verified as one group, and a text is shuffled once per leader instead of once
per band or candidate pair. Each pair is assigned to the leader of its first matching band, so it is
verified exactly once.

Large groups are split into chunks, and each pair of chunks forms a tile of bounded size. A tile
returns link counts and a spanning forest rather than the matching pairs.

Tiling alone would take quadratic time on a large group of near duplicates. Its members are
therefore first compared with a small sample (the panel) to select a core, within which pairwise
comparison is skipped. The consensus is the set of n-grams found in most sampled texts. It
approximates the original text, even if that is not in the corpus. Jaccard distance is a metric, so
by the triangle inequality all texts within half the maximum distance of the consensus are linked to
each other. When only cluster membership is needed, a single link to the sample's largest connected
component is enough to add a text to the core.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from wardcast.functions.arrays import to_list_array, to_matrix
from wardcast.llm.components import connected_components
from wardcast.llm.frames import (
    select_id_and_text,
    make_group_udf,
    valid_utf8_text,
    staged,
    exclude_documents,
)
from wardcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
    ngram_ids,
    slice_batches,
)
from wardcast.operators.lookups import join_lookup
from wardcast.runtime import (
    SEED,
    broadcast_if_small,
    compute_partitions,
    ensure_parallelism,
)

MAX_HASHES = 128
CHUNK_GRAMS = 300_000
# Fixed overhead added to each text's n-gram count, which also limits the number of texts per chunk.
TEXT_GRAMS = 1000
# Maximum sample size, as a number of texts and as a fraction of a chunk.
PANEL_TEXTS = 7
PANEL_SHARE = 0.5
ALONE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word n-gram sets meet the Jaccard ``threshold``.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words,
    including an empty one, is treated as a single n-gram. A pair exactly at the threshold is found
    with probability at least ``recall``, and the false negative rate drops steeply above it.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    seed: int = SEED

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "Need a width of 1 or more, a threshold in (0, 1], a recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows) that meets the recall within ``MAX_HASHES``."""
        for rows in range(MAX_HASHES, 0, -1):
            collision_prob = min(max(self.threshold**rows, 1e-12), self.recall)
            bands = math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if bands * rows <= MAX_HASHES:
                break
        return bands, rows


_CoreSelector = Callable[[SimilarityConfig, pa.ChunkedArray, int], np.ndarray]


def _tokenize_and_pad(
    texts: pa.Array, width: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, their codes (short texts padded with -1), and n-gram offsets and counts."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, width)
    codes = np.insert(
        words.codes, np.repeat(words.firsts[1:], lengths - words.counts), -1
    )
    counts = lengths - width + 1
    return words, codes, concat_ranges(lengths_to_offsets(lengths)[:-1], counts), counts


def _compute_band_hashes(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    random_ints = np.random.default_rng(similarity.seed).integers(
        1 << 32, size=similarity.banding()
    )
    multipliers = random_ints.astype(np.uint32) | 1
    for batch in slice_batches(batches):
        words, codes, starts, counts = _tokenize_and_pad(
            batch["text"], similarity.width
        )
        word_hashes = np.append(words.vocabulary_hashes(), HASH_MULTIPLIER)[codes]
        ngrams = (
            ngram_hashes(word_hashes, similarity.width)[starts].astype(np.uint32) | 1
        )
        offsets = lengths_to_offsets(counts)[:-1]
        permuted = np.empty_like(ngrams)
        keys = []
        for band, band_multipliers in enumerate(multipliers):
            key = np.full(len(batch), band << 32, np.uint64)
            for multiplier in band_multipliers:
                np.multiply(ngrams, multiplier, out=permuted)
                minhash = np.minimum.reduceat(permuted, offsets)
                key = (key ^ (key >> np.uint64(29)) ^ minhash) * HASH_MULTIPLIER
            keys.append(key.view(np.int64))
        with_counts = batch.drop_columns("text").append_column(
            "grams", pa.array(counts)
        )
        yield with_counts.append_column("keys", to_list_array(np.column_stack(keys)))


def _find_shared_ngrams(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Return each text's n-gram set size and shared n-gram ids, plus an upper bound on the ids."""
    _, codes, starts, counts = _tokenize_and_pad(texts, width)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    entries = np.sort(text_indices << 32 | ngram_ids(codes, starts, width))
    text_indices, ngrams = np.divmod(entries[np.diff(entries, prepend=-1) > 0], 1 << 32)
    is_shared = np.bincount(ngrams)[ngrams] > 1
    split_points = np.searchsorted(text_indices[is_shared], np.arange(1, len(counts)))
    return (
        np.bincount(text_indices),
        np.split(ngrams[is_shared], split_points),
        len(starts),
    )


def _min_overlap_fraction(threshold: float) -> float:
    """Return the minimum overlap as a fraction of two sets' summed sizes, allowing for ties."""
    return threshold / (1 + threshold) * (1 - 1e-12)


def _meets_jaccard_threshold(
    threshold: float,
    ngrams: np.ndarray,
    size: int,
    sizes: np.ndarray,
    ngram_sets: list[np.ndarray],
) -> np.ndarray:
    """Flag sets that meet ``threshold`` against a set with this ``size`` and shared ``ngrams``."""
    cumulative_hits = lengths_to_offsets(
        np.isin(np.concatenate(ngram_sets), ngrams, kind="table")
    )
    overlaps = np.diff(
        cumulative_hits[lengths_to_offsets([len(ids) for ids in ngram_sets])]
    )
    return overlaps >= _min_overlap_fraction(threshold) * (size + sizes)


def _is_near_consensus(
    similarity: SimilarityConfig, texts: pa.ChunkedArray, panel: int
) -> np.ndarray:
    """Flag texts near enough to the consensus of the first ``panel`` texts to be pairwise linked."""
    sizes, ngram_sets, _ = _find_shared_ngrams(texts, similarity.width)
    consensus = np.flatnonzero(
        2 * np.bincount(np.concatenate(ngram_sets[:panel])) > panel
    )
    size = len(consensus) if panel > 1 else sizes[0]
    return _meets_jaccard_threshold(
        (1 + similarity.threshold) / 2, consensus, size, sizes, ngram_sets
    )


def _is_linked_to_sample(
    similarity: SimilarityConfig, texts: pa.ChunkedArray, panel: int
) -> np.ndarray:
    """Flag texts linked to the largest connected component of the first ``panel`` texts."""
    sizes, ngram_sets, _ = _find_shared_ngrams(texts, similarity.width)
    linked = np.array(
        [
            _meets_jaccard_threshold(similarity.threshold, *sample, sizes, ngram_sets)
            for sample in zip(ngram_sets[:panel], sizes)
        ]
    )
    reachable = np.linalg.matrix_power(
        linked[:, :panel] | np.eye(panel, dtype=bool), panel
    )
    return linked[reachable[reachable.sum(axis=1).argmax()]].any(axis=0)


def _select_core_members(
    similarity: SimilarityConfig, settle: _CoreSelector, chunk: pa.Table
) -> pa.Table:
    """Return a chunk's core members. The sample is sorted so all chunks use the same order."""
    chunk = chunk.sort_by([("on_panel", "descending"), ("node", "ascending")])
    is_sample = chunk["on_panel"].to_numpy()
    is_core = settle(similarity, chunk["text"], int(is_sample.sum()))
    return chunk.select(["node", "core", "copies"]).filter(is_core & ~is_sample)


def _owned_pair_mask(tile: pa.Table) -> np.ndarray:
    """Flag pairs that share no core and whose first shared bucket has the tile's leader."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    order = np.arange(len(tile)) if low == high else tile["chunk"].to_numpy()
    unassigned = order[:, None] < order
    owned = np.zeros((len(tile), len(tile)), bool)
    cores = tile["core"].fill_null(ALONE).to_numpy()
    unassigned &= (cores[:, None] != cores) | (cores == ALONE)
    for leaders in to_matrix(tile["leaders"]).T:
        collisions = unassigned & (leaders[:, None] == leaders) & (leaders != ALONE)
        owned |= collisions & (leaders == leader)
        unassigned ^= collisions
    return owned


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return each linked node's matching document count and minimum connected node in the tile."""
    pairs = _owned_pair_mask(tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    parents = nodes.copy()
    if pairs.any():
        sizes, ngram_sets, id_bound = _find_shared_ngrams(
            tile["text"], similarity.width
        )
        lengths = np.array([len(ids) for ids in ngram_sets])
        present = np.zeros(id_bound, bool)
        min_fraction = _min_overlap_fraction(similarity.threshold)
        pairs &= np.minimum(lengths[:, None], lengths) >= min_fraction * (
            sizes[:, None] + sizes
        )
        for i in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[i])
            present[ngram_sets[i]] = True
            hits = present[np.concatenate([ngram_sets[j] for j in candidates.tolist()])]
            present[ngram_sets[i]] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(lengths[candidates])[:-1], dtype=np.int32
            )
            linked = candidates[
                overlaps >= min_fraction * (sizes[i] + sizes[candidates])
            ]
            link_counts[i] += copies[linked].sum()
            link_counts[linked] += copies[i]
            roots = parents[np.append(linked, i)]
            if roots.min() < roots.max():
                parents[np.isin(parents, roots)] = roots.min()
    return pa.table({"node": nodes, "parent": parents, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_candidates(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return the nodes that share an LSH bucket, with each band's bucket leader in ``leaders``."""
    keys = nodes.select("node", posexplode("keys").alias("band", "key"))
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    by_band = (
        join_lookup(keys, staged(buckets.filter("members > 1")), ["key"], "members")
        .groupBy("node")
        .agg(map_from_entries(collect_list(struct("band", "leader"))).alias("by_band"))
    )
    leaders = expr(
        f"transform(sequence(0, {num_bands - 1}), at -> nvl(by_band[at], {ALONE}))"
    )
    return nodes.drop("keys").join(
        by_band.select("node", leaders.alias("leaders")), "node"
    )


def _get_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``text`` of each candidate ``node``."""
    # Adding doc_id to the join key avoids skew from duplicates; only the node's own row is needed.
    join_key = struct("digest", "doc_id").alias("identity")
    candidate_keys = broadcast_if_small(candidates.select(join_key, "node"))
    matched = texts.select(join_key, "text").join(candidate_keys, "identity")
    return matched.select("node", "text").dropDuplicates(["node"])


def _chunk_count(condition: Column) -> Column:
    """Return an aggregate for the number of chunks needed by the nodes matching ``condition``."""
    weight = F.sum(when(condition, col("grams") + TEXT_GRAMS).otherwise(0))
    return least(ceil(weight / CHUNK_GRAMS), count_if(condition))


def _sample_large_groups(members: DataFrame) -> DataFrame:
    """Sample nodes into ``panel`` for each ``core`` group that spans multiple chunks."""
    hash_bucket = pmod(F.hash("node"), PANEL_TEXTS)
    sampled_nodes = [
        F.min(when(hash_bucket == i, col("node"))) for i in range(PANEL_TEXTS)
    ]
    groups = members.groupBy("core").agg(
        count("*").alias("members"),
        _chunk_count(lit(True)).alias("chunks"),
        array_compact(array(*sampled_nodes)).alias("panel"),
    )
    max_sample_size = expr(f"greatest(int({PANEL_SHARE} * members / chunks), 1)")
    return groups.filter("chunks > 1").withColumn(
        "panel", F.slice("panel", 1, max_sample_size)
    )


def _find_cores(
    candidate_texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    settle: _CoreSelector,
) -> DataFrame:
    """Group candidates by minimum leader, used as the ``core`` id, and return the core members.

    Groups that fit in one chunk are skipped and handled by tile verification.
    """
    min_leader = array_min(array_remove("leaders", ALONE)).alias("core")
    members = candidates.select("node", "copies", "grams", min_leader)
    large_groups = staged(_sample_large_groups(members))
    chunked_members = (
        join_lookup(members, large_groups.drop("panel"), ["core"], "members")
        .join(candidate_texts, "node")
        .withColumns(
            {"chunk": pmod(xxhash64("node"), "chunks"), "on_panel": lit(False)}
        )
    )
    samples = (
        large_groups.select("core", "chunks", explode("panel").alias("node"))
        .join(candidate_texts, "node")
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumn("on_panel", lit(True))
    )
    return (
        chunked_members.unionByName(samples, allowMissingColumns=True)
        .repartition(compute_partitions(candidate_texts.sparkSession), "core", "chunk")
        .groupBy("core", "chunk")
        .applyInArrow(
            make_group_udf(_select_core_members, similarity, settle),
            "node long, core long, copies long",
        )
    )


def _assign_chunks(candidates: DataFrame) -> DataFrame:
    """Assign each (node, leader) a ``chunk``, to be compared with the first ``faced`` chunks.

    A group's largest core goes in the last chunks, which are not compared with each other.
    """
    leader_col = explode(array_distinct(array_remove("leaders", ALONE))).alias("leader")
    members = candidates.select(
        "node", "copies", "grams", "leaders", "core", leader_col
    )
    largest_cores = (
        members.groupBy("leader", "core")
        .agg(count("*").alias("members"), count("core").alias("in_core"))
        .groupBy("leader")
        .agg(
            F.sum("members").alias("members"),
            expr("max((in_core, core)).core AS largest"),
        )
    )
    members = join_lookup(members, staged(largest_cores), ["leader"], "members").drop(
        "members"
    )
    in_largest_core = coalesce(col("core") == col("largest"), lit(False))
    groups = members.groupBy("leader").agg(
        count("*").alias("members"),
        _chunk_count(~in_largest_core).alias("open_chunks"),
        _chunk_count(in_largest_core).alias("core_chunks"),
    )
    core_chunk = expr("open_chunks + pmod(xxhash64(node), core_chunks)")
    chunk = when(in_largest_core, core_chunk).otherwise(
        expr("pmod(xxhash64(node), open_chunks)")
    )
    num_paired_chunks = col("open_chunks") + when(in_largest_core, 0).otherwise(
        col("core_chunks")
    )
    members = join_lookup(
        members, staged(groups.filter("open_chunks > 0")), ["leader"], "members"
    )
    return members.withColumns({"chunk": chunk, "faced": num_paired_chunks})


def _build_tiles(candidate_texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each text to its tiles: chunk pairs (``low``, ``high``), numbered consecutively."""
    capped_high = "least(high, open_chunks)"
    tile_number = expr(
        f"{capped_high} * ({capped_high} + 1) DIV 2 + (high - {capped_high}) * open_chunks + low"
    )
    tile_cols = ["leader", "low", "high", tile_number.alias("number")]
    return (
        assignments.join(candidate_texts, "node")
        .withColumn("facing", explode(sequence(lit(0), col("faced") - 1)))
        .withColumns(
            {"low": least("chunk", "facing"), "high": greatest("chunk", "facing")}
        )
        .select(*tile_cols, "chunk", "node", "copies", "leaders", "core", "text")
    )


def _tile_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify the candidate pairs in every tile and return node parents and link counts."""
    # Assign a group's tiles to consecutive partitions; hash partitioning would let some collide.
    num_partitions = compute_partitions(tiles.sparkSession)
    partition_id = expr(f"int(pmod(hash(leader) + number, {num_partitions}))")
    return (
        tiles.withColumn("spot", partition_id)
        .repartitionById(num_partitions, "spot")
        .groupBy("spot", "leader", "number")
        .applyInArrow(
            make_group_udf(_verify_tile, similarity),
            "node long, parent long, links long",
        )
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Set each member's parent to its core's minimum node; count other core documents as links."""
    agg_exprs = ["count(*) AS members", "sum(copies) AS rows", "min(node) AS parent"]
    totals = cores.groupBy("core").agg(*map(expr, agg_exprs))
    with_totals = join_lookup(cores, staged(totals), ["core"], "members")
    return with_totals.selectExpr("node", "parent", "rows - copies AS links")


def _build_clusters(
    documents: DataFrame, similarity: SimilarityConfig, settle: _CoreSelector
) -> DataFrame:
    """Compute cluster ids and link counts, treating all texts in a core as pairwise linked."""
    texts = select_id_and_text(documents, valid_utf8_text())
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    schema = "doc_id long, digest binary, grams long, keys array<long>"
    signatures = staged(
        ensure_parallelism(texts).mapInArrow(
            partial(_compute_band_hashes, similarity), schema
        )
    )
    nodes = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("grams").alias("grams"),
        first("keys").alias("keys"),
    )
    nodes = staged(nodes.withColumn("node", monotonically_increasing_id()))
    candidates = staged(_find_candidates(nodes, similarity.banding()[0]))
    candidate_texts = staged(_get_candidate_texts(texts, candidates))
    cores = staged(_find_cores(candidate_texts, candidates, similarity, settle))
    assignments = _assign_chunks(candidates.join(cores.drop("copies"), "node", "left"))
    links = staged(
        _tile_links(_build_tiles(candidate_texts, assignments), similarity).union(
            _build_core_links(cores)
        )
    )

    linked_nodes = staged(
        nodes.join(connected_components(links.filter("parent < node")), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "digest",
            "doc_id",
            "copies",
            "nvl(parent, node) AS root",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    clusters = linked_nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("size")
    )
    cluster_lookup = staged(
        join_lookup(linked_nodes.drop("doc_id"), staged(clusters), ["root"], "size")
    )
    clustered = join_lookup(
        signatures.select("doc_id", "digest"),
        cluster_lookup,
        ["digest"],
        "copies",
        "left",
    )
    return clustered.selectExpr(
        "doc_id", "nvl(class_id, doc_id) AS class_id", "nvl(n_links, 0) AS n_links"
    )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by whole-text similarity and return ``doc_id``, ``class_id``, ``n_links``.

    ``n_links`` counts the other rows whose similarity is at or above the threshold. A cluster is a
    connected component of linked rows, and ``class_id`` is its minimum ``doc_id``. Each input row
    produces one output row. Repeated rows are linked like any other duplicates, as are all texts
    that are null or have no words. ``class_id`` is null only if the cluster has no non-null id.
    Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    return _build_clusters(documents, similarity, _is_near_consensus)


def drop_near_copies(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each cluster's minimum ``doc_id``. Rows sharing an id are kept or dropped together."""
    is_canonical = bool_or(col("doc_id").eqNullSafe(col("class_id"))).alias("leads")
    keep_flags = (
        _build_clusters(documents, similarity, _is_linked_to_sample)
        .groupBy("doc_id")
        .agg(is_canonical)
    )
    return exclude_documents(documents, keep_flags.filter("NOT leads"))
