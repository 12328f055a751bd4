"""Compute exact link counts per text for a Jaccard join without materialising the pairs.

Each task compares two tiles of one neighbourhood and emits a partial count per text. A pair can
appear in several neighbourhoods, so it is counted only in the larger text's band, and only in the
first neighbourhood the two texts share within that band.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import as_binary
from marginflow.llm.parity_sketch import Sketcher, size_to_band
from marginflow.llm.sketch_join import SketchJoin, explode_tiles, assign_tile
from marginflow.operators.joins import lookup


def count_similar_rows(join: SketchJoin) -> DataFrame:
    """Count rows with similar but non-identical text as `partners` per `text_id`, omitting zeros."""
    sketcher = join.sketcher
    leaders = join.members.groupBy("sketch").agg(
        F.collect_list("leader").alias("leaders")
    )
    candidates = lookup(
        join.suspects, join.texts.select("text_id", "copies"), ["text_id"]
    )
    candidates = lookup(candidates, leaders, ["sketch"], "inner")

    members = lookup(join.members, join.tiling, ["leader"], "inner")
    tile_pairs = members.select(
        "leader",
        "sketch",
        assign_tile("tiles", 0).alias("tile"),
        explode_tiles("tiles").alias("other"),
    )
    cells = lookup(tile_pairs, candidates, ["sketch"], "inner").select(
        "leader",
        "tile",
        "text_id",
        "text",
        "band",
        "copies",
        F.least("tile", "other").alias("low"),
        F.greatest("tile", "other").alias("high"),
        F.filter("leaders", lambda x: x < F.col("leader")).alias("earlier"),
    )

    def count_matches(cell: pa.Table) -> pa.Table:
        return _count_cell_matches(sketcher, cell.sort_by("tile"))

    by_cell = cells.groupBy("leader", "low", "high")
    partial_counts = by_cell.applyInArrow(count_matches, "text_id long, partners long")
    return partial_counts.groupBy("text_id").agg(F.sum("partners").alias("partners"))


def _count_cell_matches(sketcher: Sketcher, cell: pa.Table) -> pa.Table:
    """Count matches between low-tile rows and later high-tile rows. The tiles may be the same."""
    texts = as_binary(cell["text"].combine_chunks())
    copies = cell["copies"].to_numpy()
    band, low, high = (cell[name][0].as_py() for name in ("band", "low", "high"))
    hashes, sizes = sketcher.shingle_sets(texts)
    sketches = sketcher.bits(hashes, sizes, band)
    in_own_band = size_to_band(sizes) == band
    earlier_leaders = [set(leaders) for leaders in cell["earlier"].to_pylist()]
    get_shingles = cache(lambda row: sketcher.exact_set(texts[row].as_py()))

    tiles = cell["tile"].to_numpy()
    rows = np.arange(len(cell))
    match_counts = np.zeros_like(copies)
    for row in rows[tiles == low].tolist():
        candidates = rows[
            (tiles == high) & (rows > row) & (in_own_band | in_own_band[row])
        ]
        for other in sketcher.within_reach(sketches, sizes, row, candidates):
            is_first_occurrence = earlier_leaders[row].isdisjoint(
                earlier_leaders[other]
            )
            if is_first_occurrence and sketcher.are_similar(
                get_shingles(row), get_shingles(other)
            ):
                match_counts[row] += copies[other]
                match_counts[other] += copies[row]
    return pa.table({"text_id": cell["text_id"], "partners": match_counts}).filter(
        match_counts > 0
    )
