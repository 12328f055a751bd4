"""Cluster near-duplicate documents with an exact n-gram Jaccard join on parity sketches.

1. `SketchJoin` groups texts into neighbourhoods so that every similar pair shares at least one.
2. Tasks filter pairs within a neighbourhood by Hamming distance, verify the candidates against
   their exact shingle sets, and emit a spanning forest instead of all matching pairs.
3. A neighbourhood too large for one task is split into overlapping tiles, which connect a cluster
   of near-duplicates in linear time. Members still outside its largest component are then compared
   against every tile.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    find_runs,
    split_batches,
    rebatch_by_key,
)
from marginflow.llm.components import find_component_roots, with_roots
from marginflow.llm.frames import enrich_from_lookup, unique_column_name
from marginflow.llm.link_counts import count_similar_rows
from marginflow.llm.parity_sketch import Sketcher
from marginflow.llm.sketch_join import (
    SketchJoin,
    count_tiles,
    explode_tiles,
    assign_tile,
    text_digest,
)
from marginflow.operators.joins import lookup
from marginflow.sources.scratch import stage, working_tables

Batches = Iterator[pa.RecordBatch]

# Columns of the per-text lookup table that is joined back to the documents.
_CLASS_COLUMNS = ("digest", "n_shingles", "root", "smallest_id")


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Text is split on whitespace, with A-Z lowercased. Two documents are linked when the Jaccard
    similarity of their shingle sets is at least `threshold`. A text shorter than `shingle_words`
    produces one shingle. Null or blank text has no shingles or links and is its own component.
    Returns one row per input row, matched on its own text even if its id is duplicated or null; a
    component with only null ids has a null `component_id`. `tile_shingles` limits how much a task
    compares at once and does not affect the result.
    """
    sketcher = _build_sketcher(threshold, shingle_words)
    classes = _build_text_classes(documents, sketcher, id_col, text_col, tile_shingles)
    return _with_components(documents, classes, id_col, text_col)


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Add the `near_duplicates` columns and `n_links`, the number of other rows linked to each row.

    Identical texts and duplicate rows each count as a link; a text with no words has no links.
    Exact duplicates add no comparisons, but an exact count requires comparing all distinct texts in
    a near-duplicate cluster. Use `near_duplicates` to avoid that cost if only components are needed.
    """
    sketcher = _build_sketcher(threshold, shingle_words)
    with working_tables(documents.sparkSession):
        join = SketchJoin.of(documents, sketcher, id_col, text_col, tile_shingles)
        with_counts = lookup(
            _find_components(join), count_similar_rows(join), ["text_id"]
        )
        match_count = F.col("copies") - 1 + F.zeroifnull("partners")
        n_links = (
            F.when(F.col("n_shingles") > 0, match_count).otherwise(0).alias("n_links")
        )
        classes = stage(
            with_counts.select(*_CLASS_COLUMNS, n_links), "classes", keep=True
        )
    return _with_components(documents, classes, id_col, text_col, "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 100_000,
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each `near_duplicates` component.

    Ties on id go to the text that sorts first. Documents with no words are not treated as
    duplicates of each other, so one such row is kept per id.
    """
    sketcher = _build_sketcher(threshold, shingle_words)
    classes = _build_text_classes(documents, sketcher, id_col, text_col, tile_shingles)
    temp_col = unique_column_name(documents, "class")
    join_keys = {"digest": text_digest(F.col(text_col))}
    text_class = F.col(temp_col)
    enriched = enrich_from_lookup(
        documents, classes, join_keys, lambda match: F.struct(match.alias(temp_col))
    )
    deduped = enriched.filter(
        (text_class.n_shingles == 0) | text_class.smallest_id.eqNullSafe(F.col(id_col))
    )
    id_counts = documents.groupBy(F.col(id_col).alias("id")).count()
    if not id_counts.filter("count > 1").isEmpty():
        window = Window.partitionBy(
            F.when(text_class.n_shingles > 0, text_class.root), id_col
        ).orderBy(text_col)
        deduped = deduped.withColumn(temp_col, F.row_number().over(window)).filter(
            text_class == 1
        )
    return deduped.drop(temp_col)


def _build_sketcher(threshold: float, shingle_words: int) -> Sketcher:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingles need at least one word"
        )
    return Sketcher(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


def _build_text_classes(
    documents: DataFrame,
    sketcher: Sketcher,
    id_col: str,
    text_col: str,
    tile_shingles: int,
) -> DataFrame:
    with working_tables(documents.sparkSession):
        join = SketchJoin.of(documents, sketcher, id_col, text_col, tile_shingles)
        return stage(
            _find_components(join).select(*_CLASS_COLUMNS), "classes", keep=True
        )


def _with_components(
    documents: DataFrame,
    classes: DataFrame,
    id_col: str,
    text_col: str,
    *extra_cols: str,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `extra_cols` by joining to `classes` on text digest."""

    def build_result(match: Column) -> Column:
        component_id = F.when(match.n_shingles > 0, match.smallest_id).otherwise(
            F.col(id_col)
        )
        return F.struct(
            match.n_shingles.alias("n_shingles"),
            component_id.alias("component_id"),
            *(match[name].alias(name) for name in extra_cols),
        )

    return enrich_from_lookup(
        documents, classes, {"digest": text_digest(F.col(text_col))}, build_result
    )


def _find_components(join: SketchJoin) -> DataFrame:
    """Return each distinct text with the `root` and `smallest_id` of its connected component."""
    first_pass = _assign_overlapping_tiles(
        lookup(join.members, join.tiling, ["leader"], "inner")
    )
    roots = find_component_roots(
        _find_spanning_edges(first_pass, join.suspects, join.sketcher)
    )
    oversized = join.tiling.filter("tiles > 2")
    if not oversized.isEmpty():
        oversized_members = lookup(join.members, oversized, ["leader"], "inner")
        oversized_members = stage(
            with_roots(oversized_members, roots, "text_id", "node"), "crowd"
        )
        second_pass = _build_cross_component_cells(
            oversized_members, join.tile_shingles
        )
        roots = find_component_roots(
            _find_spanning_edges(second_pass, join.suspects, join.sketcher), roots
        )

    texts_with_roots = with_roots(
        join.texts.drop("text", "bands"), roots, "text_id", "root"
    )
    min_ids = texts_with_roots.groupBy("root").agg(
        F.min("first_id").alias("smallest_id")
    )
    return lookup(texts_with_roots, min_ids, ["root"])


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign a small neighbourhood to one cell, and each member of a large one to up to two."""
    overlapping_tiles = F.array_distinct(
        F.array(assign_tile("tiles", 0), assign_tile("tiles", 1))
    )
    tile_ids = F.when(F.col("tiles") > 2, overlapping_tiles).otherwise(
        F.array(F.lit(0))
    )
    return members.withColumn("tile", F.explode(tile_ids)).select(
        F.xxhash64("leader", "tile").alias("cell"),
        "sketch",
        F.col("text_id").alias("node"),
        F.lit(True).alias("probes"),
    )


def _build_cross_component_cells(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build cells pairing a neighbourhood's members with those outside its largest component."""
    largest_components = (
        members.groupBy("leader", "node")
        .count()
        .groupBy("leader")
        .agg(F.max_by("node", F.struct("count", "node")).alias("largest"))
    )
    unmerged = stage(
        lookup(members, largest_components, ["leader"]).filter("node <> largest"),
        "outsiders",
    )
    probe_tiling = count_tiles(unmerged, "rows", tile_shingles).drop("size")

    def assign_cells(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        grid = lookup(df, probe_tiling, ["leader"], "inner")
        return grid.select("*", row.alias("row"), column.alias("column")).select(
            F.xxhash64("leader", "row", "column").alias("cell"),
            "sketch",
            "node",
            F.lit(is_probe).alias("probes"),
        )

    probes = assign_cells(
        unmerged, assign_tile("rows", 2), explode_tiles("tiles"), True
    )
    return probes.unionByName(
        assign_cells(members, explode_tiles("rows"), assign_tile("tiles", 3), False)
    )


def _find_spanning_edges(
    cells: DataFrame, candidates: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return edges that give each cell the same connected components as all its similar pairs."""

    def link_cells(batches: Batches) -> Batches:
        for batch in rebatch_by_key(split_batches(batches), "cell"):
            hashes, sizes = sketcher.shingle_sets(batch["text"])
            offsets = sizes_to_offsets(sizes)
            nodes = batch["node"].to_numpy()
            roots = nodes.copy()
            for start, count in zip(*find_runs(batch["cell"].to_numpy())):
                rows = slice(start, start + count)
                cell_hashes = hashes[offsets[rows.start] : offsets[rows.stop]]
                roots[rows] = _find_cell_roots(
                    sketcher, batch[rows], cell_hashes, sizes[rows]
                )
            yield pa.record_batch(
                {"low": roots[roots != nodes], "high": nodes[roots != nodes]}
            )

    with_text = lookup(
        cells, candidates.select("sketch", "band", "text"), ["sketch"], "inner"
    )
    sorted_cells = with_text.repartition("cell").sortWithinPartitions(
        "cell", F.desc("probes"), "sketch"
    )
    return sorted_cells.mapInArrow(link_cells, "low long, high long")


def _find_cell_roots(
    sketcher: Sketcher, cell: pa.RecordBatch, hashes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each row of a cell.

    Each probe row is compared with the rows after it. Pairs are skipped if they are already
    connected or their sketch distance rules out a match.
    """
    roots = cell["node"].to_numpy().copy()
    texts = as_binary(cell["text"])
    sketches = sketcher.bits(hashes, sizes, cell["band"][0].as_py())
    get_shingles = cache(lambda row: sketcher.exact_set(texts[row].as_py()))
    for row in range(cell["probes"].true_count):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        for other in sketcher.within_reach(sketches, sizes, row, candidates):
            if roots[other] != roots[row] and sketcher.are_similar(
                get_shingles(row), get_shingles(other)
            ):
                low, high = sorted((roots[row], roots[other]))
                roots[roots == high] = low
    return roots
