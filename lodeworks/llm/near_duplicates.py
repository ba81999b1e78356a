"""Near-duplicate detection using LSH banding over SetSketch registers, followed by exact verification.

1. Every text is sketched, and texts with identical shingle sets are linked to one representative.
2. Representatives that match on a band of registers share a bucket. Buckets with the same minimum id form a
   neighbourhood, so each text is shuffled to a few tasks rather than to one per band.
3. Each neighbourhood is split into blocks of bounded size. A task estimates similarities from the registers,
   verifies likely matches against the full sets, and emits only a spanning forest.
4. Any unresolved pairs span different components of one neighbourhood. Only members outside its largest
   component need comparing with the other blocks, so a very large duplicate cluster takes linear work.

No bucket is capped or dropped, and candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodeworks.llm import setsketch
from lodeworks.llm.buffers import (
    RangeHasher,
    chunk_slices,
    run_slices,
    rebatch_by_group,
)
from lodeworks.llm.columns import unique_column_name
from lodeworks.llm.shingles import ShingleSets
from lodeworks.llm.shipping import ship_library
from lodeworks.operators.graphs import connected_components
from lodeworks.operators.joins import skew_aware_join
from lodeworks.sources.sizing import get_full_parallelism, repartition_scan
from lodeworks.sources.workspace import materialize, stored_result

# Each text counts as at least this many bytes, which bounds the number of texts in a block.
_MIN_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. Banding and similarity estimation each have a false negative probability of at most ``miss``.
    Each task compares blocks of about ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_registers: int = 4
    miss: float = 1e-6
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        if self.sure_bands < 1:
            raise ValueError(
                "these bands would miss too many pairs; use more or shorter ones"
            )

    @cached_property
    def sure_bands(self) -> int:
        """Lower bound on a near-duplicate pair's matching bands, which holds with probability at least ``1 - miss``."""
        return setsketch.binomial_lower_bound(
            self.bands, self.threshold**self.band_registers, self.miss
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using exact integer arithmetic."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator


@stored_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    ``component_id`` is the minimum id in a connected component of near duplicates, and that document is ``kept``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle;
    a text that is null or has no words has no shingles and matches nothing. Rows that share an id are treated as
    one document with the edges of all their texts. Rows with a null id are kept and belong to no component.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    sketches = materialize(
        repartition_scan(texts, "doc_id").mapInArrow(
            partial(_sketch_batches, similarity), schema
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_edges = _identical_set_edges(valid_sketches)
    duplicates = exact_edges.selectExpr("j AS doc_id", "digest").hint("merge")
    representatives = valid_sketches.join(duplicates, ["doc_id", "digest"], "anti")
    components = _find_components(
        _find_candidates(representatives, texts, similarity),
        exact_edges.drop("digest"),
        similarity,
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, with all their columns.

    Rows with the same id and text are deduplicated deterministically. All rows with a null id are kept.
    """
    id_col = unique_column_name(docs, "listed_id")
    groups = near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    flagged = materialize(
        groups.groupBy(F.col("doc_id").alias(id_col), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    id_matches = F.col("doc_id") == F.col(id_col)
    repeated_ids = flagged.filter("kept").select(id_col)
    unique = docs.join(flagged.select(id_col).hint("merge"), id_matches, "anti")
    return (
        unique
        if repeated_ids.isEmpty()
        else unique.union(
            _drop_exact_duplicates(docs.join(repeated_ids, id_matches, "semi"))
        )
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id, text``. Partial aggregation deduplicates within each task before the shuffle."""
    packed = docs.select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
    )
    return (
        packed.groupBy("doc_id", "digest")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


@stored_result
def _identical_set_edges(sketches: DataFrame) -> DataFrame:
    """Return ``i, j, digest`` edges from each duplicate ``j`` to the minimum id ``i`` with the same shingle set."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("i"), F.max("doc_id").alias("last")
    )
    shared_digests = materialize(id_ranges.filter("i < last").drop("last"))
    return skew_aware_join(
        sketches.selectExpr("doc_id AS j", "digest"), shared_digests, ["digest"]
    ).filter("i < j")


@stored_result
def _find_candidates(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, neighbourhoods, weight, text`` for documents that may have a near duplicate."""
    assignments = _assign_neighbourhoods(sketches, similarity)
    with_text = texts.filter(F.col("text").isNotNull()).join(
        assignments.hint("merge"), "doc_id"
    )
    return with_text.distinct().withColumn(
        "weight", F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT))
    )


@stored_result
def _assign_neighbourhoods(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, neighbourhoods``, listing the minimum ids of the buckets a document shares with others.

    Near duplicates share at least ``sure_bands`` buckets, so they still collide if each skips ``sure_bands - 1``.
    Each document skips its largest buckets, which are the ones that boilerplate fills with unrelated texts.
    """
    band_bytes = similarity.band_registers * setsketch.REGISTER_DTYPE.itemsize
    registers = materialize(sketches.select("doc_id", "registers"))
    bands = registers.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substr("registers", F.col("band") * band_bytes + 1, F.lit(band_bytes))
    )
    doc_buckets = bands.select("doc_id", bucket.alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("smallest")
    )
    shared_buckets = materialize(bucket_stats.filter("members > 1"))

    ids_by_bucket_size = F.sort_array(
        F.collect_set(F.struct("members", "bucket", "smallest"))
    )["smallest"]
    n_retained = F.size("all") - (similarity.sure_bands - 1)
    return (
        doc_buckets.join(shared_buckets.hint("merge"), "bucket")
        .groupBy("doc_id")
        .agg(ids_by_bucket_size.alias("all"))
        .filter(n_retained > 0)
        .select(
            "doc_id",
            F.array_distinct(F.slice("all", 1, n_retained)).alias("neighbourhoods"),
        )
    )


def _find_components(
    candidates: DataFrame, exact_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for documents connected to a smaller id."""
    members = candidates.select(
        F.explode("neighbourhoods").alias("neighbourhood"), "doc_id", "weight", "text"
    )
    block_counts = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum("weight") / similarity.block_bytes).alias("blocks"),
        F.min("doc_id").alias("anchor"),
    )
    oversized = materialize(block_counts.filter("blocks > 1"))
    components = connected_components(
        _links(_single_block_tiles(members, oversized), similarity).unionByName(
            exact_edges
        )
    )
    if oversized.isEmpty():
        return components

    doc_components = components.toDF("doc_id", "component")
    labelled_members = skew_aware_join(members, oversized, ["neighbourhood"]).join(
        doc_components, "doc_id", "left"
    )
    labelled_members = materialize(
        labelled_members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    cross_block_edges = materialize(
        _links(_block_pair_tiles(labelled_members, similarity), similarity)
    )
    if cross_block_edges.isEmpty():
        return components
    return connected_components(
        components.toDF("i", "j").unionByName(cross_block_edges)
    )


def _single_block_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a neighbourhood's ``anchor`` to all its blocks to connect duplicates."""
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("doc_id") == F.col("anchor"), _all_blocks(n_blocks)
    ).otherwise(_assigned_block(n_blocks))
    assigned = skew_aware_join(
        members, oversized, ["neighbourhood"], "left"
    ).withColumn("block", F.explode(block_ids))
    return assigned.withColumns(
        {"tile": F.xxhash64("neighbourhood", "block"), "component": F.col("doc_id")}
    )


def _block_pair_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that pair every member with every member outside the neighbourhood's largest component."""
    component_weights = members.groupBy("neighbourhood", "component").agg(
        F.sum("weight").alias("weight")
    )
    neighbourhood_stats = component_weights.groupBy("neighbourhood").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / similarity.block_bytes).alias(
            "outer_blocks"
        ),
    )

    def build_tile_ids(rows: Column, columns: Column) -> Column:
        return F.flatten(
            F.transform(
                rows,
                lambda row: F.transform(
                    columns, lambda col: F.xxhash64("neighbourhood", row, col)
                ),
            )
        )

    n_blocks = F.col("blocks")
    n_outer_blocks = F.col("outer_blocks")
    row_tiles = build_tile_ids(_assigned_block(n_blocks), _all_blocks(n_outer_blocks))
    row_and_col_tiles = F.array_union(
        row_tiles,
        build_tile_ids(_all_blocks(n_blocks), _assigned_block(n_outer_blocks)),
    )
    tile_ids = F.when(F.col("component") == F.col("largest"), row_tiles).otherwise(
        row_and_col_tiles
    )
    joined = skew_aware_join(
        members,
        materialize(neighbourhood_stats.filter("outer_blocks > 0")),
        ["neighbourhood"],
    )
    return joined.withColumn("tile", F.explode(tile_ids))


def _assigned_block(n_blocks: Column) -> Column:
    return F.array(F.pmod(F.xxhash64("neighbourhood", "doc_id"), n_blocks))


def _all_blocks(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified ``i, j`` edges that span the near-duplicate components within each ``tile``."""
    rows = tiles.select("tile", "doc_id", "component", "text")
    partitioned = rows.repartition(
        get_full_parallelism(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", "doc_id")
    return partitioned.mapInArrow(
        partial(_find_tile_edges, similarity), "i bigint, j bigint"
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            sets, registers = _shingle_and_sketch(
                batch["text"][chunk], similarity, hasher
            )
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "n_shingles": sets.sizes(),
                "digest": sets.digests(),
                "registers": [row.tobytes() for row in registers],
            }
            yield pa.record_batch(columns)


def _find_tile_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for table in rebatch_by_group(batches, "tile", "text"):
        sets, registers = _shingle_and_sketch(table["text"], similarity, hasher)
        components, sizes = table["component"].to_numpy(), sets.sizes()
        find_neighbours = partial(
            _find_near_duplicates, similarity, sets, registers, sizes
        )
        tiles = (
            tile.start + np.flatnonzero(sizes[tile])
            for tile in run_slices(table["tile"].to_numpy())
        )
        edges = [
            edge
            for rows in tiles
            for edge in _spanning_star_edges(rows, components, find_neighbours)
        ]
        endpoints = table["doc_id"].to_numpy()[
            np.array(edges, np.int64).reshape(-1, 2).T
        ]
        yield pa.record_batch({"i": endpoints[0], "j": endpoints[1]})


def _spanning_star_edges(
    unvisited: np.ndarray,
    components: np.ndarray,
    find_neighbours: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting the first unvisited row to the rows reachable from it, until all are visited.

    Rows are only compared with unvisited rows, and visiting a row marks its whole known component as visited.
    """
    while len(unvisited):
        root, matches, frontier = unvisited[0], unvisited[:1], []
        while True:
            if len(matches):
                is_reached = np.isin(components[unvisited], components[matches])
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
            if not (frontier and len(unvisited)):
                break
            matches = find_neighbours(frontier.pop(), unvisited)
            yield from ((root, neighbour) for neighbour in matches)


def _find_near_duplicates(
    similarity: SimilarityConfig,
    sets: ShingleSets,
    registers: np.ndarray,
    sizes: np.ndarray,
    one: int,
    others: np.ndarray,
) -> np.ndarray:
    """Filter ``others`` to near duplicates of ``one`` by band matches, then estimated and exact Jaccard similarity."""
    register_matches = (registers[others] == registers[one]).reshape(
        len(others), similarity.bands, -1
    )
    others = others[register_matches.all(axis=2).sum(axis=1) >= similarity.sure_bands]
    if len(others):
        sketches = registers[one], sizes[one], registers[others], sizes[others]
        others = others[
            setsketch.may_reach_threshold(
                *sketches, similarity.threshold, similarity.miss
            )
        ]
    if len(others):
        intersection = sets.intersections(one, others)
        others = others[
            similarity.is_reached(
                intersection, sizes[one] + sizes[others] - intersection
            )
        ]
    return others


def _shingle_and_sketch(
    texts: pa.Array | pa.ChunkedArray, similarity: SimilarityConfig, hasher: RangeHasher
) -> tuple[ShingleSets, np.ndarray]:
    sets = ShingleSets.of(texts, similarity.shingle_words, hasher)
    return sets, setsketch.sketch(
        *sets.elements(), len(texts), similarity.bands * similarity.band_registers
    )
