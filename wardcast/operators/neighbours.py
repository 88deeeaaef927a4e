"""The k-nearest-neighbour join used by imputation, oversampling and the k-NN classifier.

Donors (candidate neighbours) have ``row_id``, ``features`` and optionally ``offers``, an array of
values that defaults to the features. Queries have ``row_id``, ``features`` and ``needs``, an array
of indices into ``offers``. Each index gets its own neighbours, among the donors with a non-null
value there. One join thus covers every missing column of a row, or every cross-validation fold.

The distance is the mean squared difference over the columns present in both rows. Rows with no
such column are not comparable. Ties are broken by lowest donor id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    first,
    pmod,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from wardcast.functions.arrays import iter_batch_slices, to_matrix
from wardcast.functions.distances import (
    NEIGHBOURS_TYPE,
    SEARCH_COLUMNS,
    DonorMatches,
    QueryBatch,
)
from wardcast.functions.donor_tree import DonorTree, NearestCandidates
from wardcast.operators.cells import assign_cell, partition_space
from wardcast.operators.slicing import salted_cogroup
from wardcast.operators.splitting import sample_rows
from wardcast.operators.tiles import (
    repartition_round_robin,
    iter_rows,
    serialize_row,
    tiles,
    deserialize_field,
    partition_as_table,
)
from wardcast.runtime import (
    checkpoint,
    create_local_dataframe,
    ensure_parallelism,
    task_slots,
)

# Maximum number of values in a donor block, regardless of row width.
BLOCK_VALUES = 12_000_000
# Maximum number of values on either side of a tile, which is serialized as a single row.
TILE_VALUES = 3_000_000
ROUTED_VALUES = 1 << 20
SLICE_ROWS = 16_384
FIRST_PROBES = 2
# An approximate search uses about this many cells even when there are few donors.
MIN_CELLS = 16
CALIBRATION_QUERIES = 500


@dataclass(frozen=True)
class SearchConfig:
    """Nearest-neighbour search settings.

    With ``tolerance`` 0 the search is exact: up to ``block_rows`` donors are broadcast (fewer for
    wide rows), and larger donor sets are searched block by block. Otherwise the donors are always
    partitioned into cells of ``cell_rows``, and each query probes just enough cells to keep the
    relative error of the summed distance within ``tolerance``, as measured on a query sample.
    """

    tolerance: float = 0.0
    block_rows: int = 200_000
    cell_rows: int = 16_384


EXACT = SearchConfig()
APPROXIMATE = SearchConfig(tolerance=0.1)


def mean_value(neighbours_col: str = "neighbours") -> Column:
    """Average the neighbours' values, summing nearest first; null if there are no neighbours."""
    sum_sql = f"aggregate({neighbours_col}.value, 0D, (total, value) -> total + value)"
    return expr(f"try_divide({sum_sql}, size({neighbours_col}))")


def find_nearest_neighbours(
    queries: DataFrame, donors: DataFrame, k: int, search: SearchConfig = EXACT
) -> DataFrame:
    """Return one row per query and ``need``, with the query's other columns and ``neighbours``.

    ``neighbours`` lists up to ``k`` structs of distance, donor_id and value, nearest first.
    """
    donors = checkpoint(_drop_excess_duplicates(donors, k))
    row_width_sql = " + ".join(f"size({name})" for name in donors.columns[1:])
    n_donors, row_width = donors.selectExpr("count(*)", f"max({row_width_sql})").first()
    search = replace(
        search, block_rows=min(search.block_rows, BLOCK_VALUES // (row_width or 1))
    )
    tile_rows = max(min(search.block_rows, TILE_VALUES // (row_width or 1)), 1)
    if search.tolerance and n_donors:
        search = replace(
            search, cell_rows=min(search.cell_rows, max(n_donors // MIN_CELLS, k))
        )
    elif n_donors <= tile_rows:
        return _against_broadcast(queries, donors, k)
    queries = checkpoint(ensure_parallelism(queries))
    if not search.tolerance:
        return _BlockIndex(donors, n_donors, k, tile_rows).search(queries)
    index = _CellIndex(donors, n_donors, k, search)
    return index.search(queries, index.probes_for(queries))


def _drop_excess_duplicates(donors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids among duplicate donors, since the rest can never be selected.

    Spark applies the limit map-side first, so a large group of duplicates is never fully shuffled.
    """
    dedup_keys = [xxhash64("features"), col("features")]
    output_cols = ["row_id", "features"]
    if "offers" in donors.columns:
        dedup_keys.append(transform("offers", lambda x: x.isNull()))
        output_cols.append("offers")
    row_number = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("row_id"))
    ranked_df = donors.withColumn("copy_no", row_number)
    return ranked_df.filter(col("copy_no") <= k).select(*output_cols)


def _result_schema(queries: DataFrame) -> StructType:
    passthrough_fields = queries.drop(*SEARCH_COLUMNS).schema.fields
    result_fields = StructType.fromDDL(f"need int, neighbours {NEIGHBOURS_TYPE}").fields
    return StructType(passthrough_fields + result_fields)


def _against_broadcast(queries: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    broadcast_donors = queries.sparkSession.sparkContext.broadcast(donors.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donor_tree = None
        for batch in filter(len, batches):
            donor_tree = donor_tree or DonorTree(broadcast_donors.value)
            yield from donor_tree.search(pa.table(batch), k).to_batches()

    return ensure_parallelism(queries).mapInArrow(
        search_partition, _result_schema(queries)
    )


class _BlockIndex:
    """Exact search index over spatially partitioned blocks of donors.

    In high dimensions most blocks may contain a neighbour, so routing each query to all of them
    would shuffle queries times blocks rows. Instead, each query partition searches its home block
    first, then is paired with the other blocks in tiles, and only closer matches are shuffled.
    """

    def __init__(
        self, donors: DataFrame, n_donors: int, k: int, block_rows: int
    ) -> None:
        def serialize_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in partition_as_table(batches):
                yield serialize_row(
                    block=table["block"][0].as_py(), donors=DonorTree(table)
                )

        self.k, self.spark = k, donors.sparkSession
        self.tree, assigned_df = partition_space(
            ensure_parallelism(donors), n_donors, -(-3 * block_rows // 4)
        )
        is_nonempty_leaf = (self.tree.column < 0) & (self.tree.size > 0)
        block_counts = -(-self.tree.size[is_nonempty_leaf] // block_rows)
        block_counts = dict(
            zip(self.tree.cell[is_nonempty_leaf].tolist(), block_counts.tolist())
        )
        self.home_blocks = dict(
            zip(block_counts, accumulate(block_counts.values(), initial=0))
        )
        blocks_df = repartition_round_robin(assigned_df, "cell", block_counts, "block")
        self.blocks = checkpoint(
            blocks_df.mapInArrow(serialize_block, "block long, donors binary")
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the nearest donors across all blocks. ``queries`` must be checkpointed."""
        k = self.k

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            candidates_by_part = {}
            for tile in iter_rows(batches):
                if (part_id := tile["part"].as_py()) not in candidates_by_part:
                    candidates_by_part[part_id] = NearestCandidates(
                        *deserialize_field(tile["asked"]), k
                    )
                deserialize_field(tile["donors"]).offer_to(candidates_by_part[part_id])
            return (
                serialize_row(part=part_id, found=candidates.settle())
                for part_id, candidates in candidates_by_part.items()
            )

        def merge_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            best_matches = DonorMatches.joined([])
            query_batch = None
            for row in iter_rows(batches):
                best_matches = DonorMatches.best(
                    [best_matches, deserialize_field(row["found"])], k
                )
                query_batch = (
                    deserialize_field(row["form"])
                    if row["form"].is_valid
                    else query_batch
                )
            yield from (
                query_batch.filled(best_matches).to_batches(SLICE_ROWS)
                if query_batch
                else ()
            )

        # Donors missing a column cannot impute it, so route nulls to the low side of a split.
        points = expr("transform(features, x -> coalesce(x, double('-inf')))")
        assigned_df = queries.withColumn(
            "_cell", assign_cell(self.spark, self.tree, points)
        )
        n_values = F.sum(expr(f"1 + size(features) + {3 * k} * size(needs)"))
        cell_sizes = dict(sorted(assigned_df.groupBy("_cell").agg(n_values).collect()))
        if not cell_sizes:
            return self.spark.createDataFrame([], _result_schema(queries))
        max_partition_size = min(
            TILE_VALUES, -(-sum(cell_sizes.values()) // task_slots(self.spark))
        )
        partition_counts = {
            cell: -(-size // max_partition_size) for cell, size in cell_sizes.items()
        }
        home_matches_df = checkpoint(self._at_home(assigned_df, partition_counts))
        closer_matches_df = (
            tiles(self.blocks, home_matches_df.select("part", "home", "asked"))
            .filter("block != home")
            .mapInArrow(search_tiles, "part long, found binary")
        )
        return (
            home_matches_df.select("part", "found", "form")
            .unionByName(closer_matches_df, allowMissingColumns=True)
            .repartitionById(sum(partition_counts.values()), col("part").cast("int"))
            .mapInArrow(merge_matches, _result_schema(queries))
        )

    def _at_home(self, assigned_df: DataFrame, counts: dict[int, int]) -> DataFrame:
        """Search each query partition's home block, returning one row of matches per partition."""
        k = self.k

        def search_home_block(queries: pa.Table, home_block: pa.Table) -> pa.Table:
            points, requests, query_batch = QueryBatch.of(
                queries.drop_columns(["_cell", "_part"])
            )
            candidates = NearestCandidates(points, requests, k)
            deserialize_field(home_block["donors"][0]).offer_to(candidates)
            matches = candidates.settle()
            search_state = points, requests._replace(radius=candidates.radius)
            part_id = home_block["_part"][0].as_py()
            block_id = home_block["block"][0].as_py()
            return pa.table(
                serialize_row(
                    part=part_id,
                    home=block_id,
                    asked=search_state,
                    found=matches,
                    form=query_batch,
                )
            )

        home_block_ids = [
            self.home_blocks[cell]
            for cell, count in counts.items()
            for _ in range(count)
        ]
        part_to_block_df = create_local_dataframe(
            self.spark, enumerate(home_block_ids), "_part int, block long"
        )
        blocks_df = self.blocks.join(
            broadcast(part_to_block_df), "block"
        ).repartitionById(len(home_block_ids), "_part")
        grouped_queries = repartition_round_robin(
            assigned_df, "_cell", counts, "_part"
        ).groupBy("_part")
        schema = "part long, home long, asked binary, found binary, form binary"
        return grouped_queries.cogroup(blocks_df.groupBy("_part")).applyInArrow(
            search_home_block, schema
        )


class _CellIndex:
    """Approximate search index that routes queries to the cells that may contain their neighbours."""

    def __init__(
        self, donors: DataFrame, n_donors: int, k: int, search: SearchConfig
    ) -> None:
        spark = donors.sparkSession
        self.k, self.tolerance = k, search.tolerance
        tree, assigned_df = partition_space(
            ensure_parallelism(donors), n_donors, search.cell_rows
        )
        self.tree = spark.sparkContext.broadcast(tree)
        is_nonempty_leaf = (tree.column < 0) & (tree.size > 0)
        self.n_cells = int(is_nonempty_leaf.sum())
        # Shard oversized cells that could not be split; their queries are replicated to every shard.
        shard_counts = -(-tree.size[is_nonempty_leaf] // search.block_rows)
        shards_per_cell = zip(
            tree.cell[is_nonempty_leaf].tolist(), shard_counts.tolist()
        )
        self.shards = broadcast(
            create_local_dataframe(spark, shards_per_cell, "cell long, shards long")
        )
        shard_id = pmod(xxhash64("row_id"), "shards")
        self.donors = checkpoint(
            assigned_df.join(self.shards, "cell").withColumn("shard", shard_id)
        )

    def _visit(self, queries: DataFrame, choices: Sequence[int] = (0,)) -> DataFrame:
        """For each probe count in ``choices``, search that many of each query's closest cells.

        A probe count of 0 searches all cells within the query's radius.
        """
        tree, k, n_cells = self.tree, self.k, self.n_cells

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, n_probes in (
                (batch, n_probes) for batch in batches for n_probes in choices
            ):
                points = to_matrix(batch["features"])
                radius = np.inf if n_probes else batch["radius"].to_numpy()
                max_sq_distance = (
                    radius * np.maximum((~np.isnan(points)).sum(1), 1) * (1 + 1e-9)
                )
                batch = batch.append_column("probes", pa.repeat(n_probes, len(batch)))
                values_per_query = (n_probes or n_cells) * points.shape[1]
                for batch_slice in iter_batch_slices(
                    len(batch), values_per_query, ROUTED_VALUES
                ):
                    query_indices, cell_ids = tree.value.reachable(
                        points[batch_slice], max_sq_distance[batch_slice], n_probes
                    )
                    yield batch[batch_slice].take(query_indices).append_column(
                        "cell", pa.array(cell_ids)
                    )

        def search_shard(shard_queries: pa.Table, donors: pa.Table) -> pa.Table:
            shard_queries = shard_queries.drop_columns(["cell", "shard", "_slice"])
            return DonorTree(donors).search(shard_queries, k)

        with_probes_df = queries.withColumn("probes", expr("0L"))
        routed_schema = StructType(with_probes_df.schema.fields[:]).add(
            "cell", LongType()
        )
        routed_df = (
            queries.mapInArrow(route_queries, routed_schema)
            .join(self.shards, "cell")
            .withColumn("shard", expr("explode(sequence(0L, shards - 1))"))
            .drop("shards")
        )
        schema = _result_schema(with_probes_df)
        return salted_cogroup(
            routed_df, self.donors, ["cell", "shard"], search_shard, schema, SLICE_ROWS
        )

    def _merged(self, matches_df: DataFrame) -> DataFrame:
        top_k_sql = f"slice(sort_array(array_distinct(flatten(collect_list(neighbours)))), 1, {self.k})"
        group_cols = matches_df.drop("neighbours").columns
        return matches_df.groupBy(*group_cols).agg(expr(f"{top_k_sql} AS neighbours"))

    def search(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Probe the closest cells, falling back to all cells for queries with too few neighbours."""
        matches_df = checkpoint(
            self._merged(self._visit(queries, [n_probes]).drop("probes"))
        )
        radius_sql = (
            f"max(coalesce(get(neighbours, {self.k - 1}).distance, double('inf')))"
        )
        radii_df = matches_df.groupBy("row_id").agg(expr(f"{radius_sql} AS radius"))
        radii_df = radii_df.filter("radius = double('inf')")
        comparable_df = queries.filter("array_max(features) IS NOT NULL")
        incomplete_df = checkpoint(comparable_df.join(radii_df.hint("merge"), "row_id"))
        if incomplete_df.isEmpty():
            return matches_df
        return self._merged(
            matches_df.unionByName(
                self._visit(ensure_parallelism(incomplete_df)).drop("probes")
            )
        )

    def probes_for(self, queries: DataFrame) -> int:
        """Return the smallest power-of-two probe count that meets the tolerance on a query sample."""
        sample_df = checkpoint(
            ensure_parallelism(sample_rows(queries, CALIBRATION_QUERIES))
        )
        probe_counts = [
            FIRST_PROBES << step for step in range((self.n_cells - 1).bit_length() or 1)
        ]
        matches_df = self._merged(self._visit(sample_df, probe_counts))
        total_distance = expr(
            "aggregate(neighbours.distance, 0D, (sum, one) -> sum + sqrt(one))"
        )
        # The largest probe count covers every cell. Queries with too few neighbours end up exact too.
        exact_distance = first(total_distance).over(
            Window.partitionBy("row_id", "need").orderBy(desc("probes"))
        )
        effective_distance = when(
            F.size("neighbours") == self.k, total_distance
        ).otherwise(exact_distance)
        distance_by_probes = dict(
            matches_df.withColumn("reached", effective_distance)
            .groupBy("probes")
            .sum("reached")
            .collect()
        )
        max_distance = (1 + self.tolerance) * distance_by_probes.get(
            probe_counts[-1], 0
        )
        return next(
            n_probes
            for n_probes in probe_counts
            if distance_by_probes.get(n_probes, 0) <= max_distance
        )
