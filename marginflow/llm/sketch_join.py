"""Generate similarity candidates with a pigeonhole join on parity sketches.

1. Deduplicate identical texts.
2. Look up every sketch block across the corpus. A text with too few shared blocks cannot have a
   match, which prunes most of a corpus.
3. Join the remaining texts on their rarest shared blocks; the pigeonhole principle determines how
   many are required. Texts whose blocks have the same minimum sketch ID form a neighbourhood.

Any two similar texts share a neighbourhood. Candidate pairs are never materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.arrays import (
    map_slices,
    to_list_array,
    find_runs,
    mix64,
    split_batches,
    to_struct_array,
)
from marginflow.llm.frames import with_struct_fields
from marginflow.llm.parity_sketch import Sketcher
from marginflow.operators.joins import lookup, lookup_small
from marginflow.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

# A sketch ID is `text_id * _BANDS + band`.
_BANDS = 32
_NO_SKETCH = -1
_MIN_BUCKETS = 64
_BUCKET_SHINGLES = 4_000_000
# Per-text overhead, in shingles, used to size tiles; it also bounds the number of texts per tile.
_TEXT_WEIGHT = 500


@dataclass(frozen=True)
class SketchJoin:
    """The join's staged tables.

    `texts` has one row per distinct text, `suspects` per candidate sketch, `members` per
    candidate and neighbourhood, and `tiling` per neighbourhood with more than one member.
    """

    sketcher: Sketcher
    tile_shingles: int
    texts: DataFrame
    suspects: DataFrame
    members: DataFrame
    tiling: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        sketcher: Sketcher,
        id_col: str,
        text_col: str,
        tile_shingles: int,
    ) -> "SketchJoin":
        """Self-join the documents on their text sketches and stage the resulting tables."""
        texts = stage(_distinct_texts(documents, sketcher, id_col, text_col), "texts")
        candidates = stage(_find_candidates(texts, sketcher), "suspects")
        members = stage(_assign_neighbourhoods(candidates, sketcher), "members")
        tiling = stage(
            count_tiles(members, "tiles", tile_shingles).filter("size > 1"), "tiling"
        )
        return cls(sketcher, tile_shingles, texts, candidates, members, tiling)


def text_digest(text: Column) -> Column:
    """Return the SHA-256 join key that links a document to its row in `SketchJoin.texts`."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def count_tiles(members: DataFrame, output_col: str, tile_shingles: int) -> DataFrame:
    """Compute each neighbourhood's `size` and the number of tiles needed for its members."""
    weight = F.least(F.col("n_shingles") + _TEXT_WEIGHT, F.lit(tile_shingles))
    return members.groupBy("leader").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum(weight) / tile_shingles).alias(output_col),
    )


def assign_tile(count_col: str, seed: int) -> Column:
    """Hash a sketch to one of `count_col` tiles. Each `seed` gives an independent assignment."""
    return F.pmod(F.xxhash64("sketch", F.lit(seed)), F.col(count_col))


def explode_tiles(count_col: str) -> Column:
    """Generate one row per tile index, reading the number of tiles from `count_col`."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _distinct_texts(
    documents: DataFrame, sketcher: Sketcher, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate texts and add an ID, a shingle count and the shared blocks required per band."""

    def compute_metadata(texts: pa.Array) -> pa.Array:
        hashes, sizes = sketcher.shingle_sets(texts)
        parts = [
            (part.rows, part.bands, part.needed)
            for part in sketcher.band_keys(hashes, sizes)
        ]
        rows, bands, min_shared = np.hstack([np.empty((3, 0), np.int64), *parts])
        order = np.argsort(rows, kind="stable")
        entries = to_struct_array(band=bands[order], needed=min_shared[order])
        bands_per_text = to_list_array(entries, np.bincount(rows, minlength=len(sizes)))
        return to_struct_array(n_shingles=sizes, bands=bands_per_text)

    @F.arrow_udf("n_shingles long, bands array<struct<band: long, needed: long>>")
    def metadata_udf(texts: pa.Array) -> pa.Array:
        return map_slices(compute_metadata, texts)

    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    distinct = documents.groupBy(text).agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("copies")
    )
    return with_struct_fields(distinct, metadata_udf("text")).withColumns(
        {
            "digest": text_digest(F.col("text")),
            "text_id": F.monotonically_increasing_id(),
        }
    )


def _find_candidates(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Find sketches that share enough blocks with the rest of the corpus to be possible matches.

    The corpus has one block per two shingles, so keys are shuffled as arrays and partitioned into
    enough buckets to keep each bucket small.
    """
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(_MIN_BUCKETS, total_shingles // _BUCKET_SHINGLES)
    packed = texts.select("text_id", "text").mapInArrow(
        partial(_pack_keys, sketcher, buckets),
        "bucket int, keys array<long>, sketches array<long>",
    )
    partial_counts = packed.repartitionById(buckets, "bucket").mapInArrow(
        _count_shared_keys, "sketch long, shared long"
    )
    counts = partial_counts.groupBy("sketch").agg(F.sum("shared").alias("shared"))
    sketches = texts.select("text_id", "n_shingles", F.inline("bands")).withColumn(
        "sketch", F.col("text_id") * _BANDS + F.col("band")
    )
    candidates = (
        lookup(sketches, counts, ["sketch"], "inner")
        .filter("shared >= needed")
        .drop("shared")
    )
    candidates = stage(candidates, "sketches")
    return lookup_small(
        texts.select("text_id", "text"), candidates, ["text_id"], "inner"
    )


def _iter_block_keys(
    sketcher: Sketcher, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the texts' block keys and their sketch IDs as parallel arrays."""
    for batch in split_batches(batches):
        text_ids = batch["text_id"].to_numpy()
        for part in sketcher.band_keys(*sketcher.shingle_sets(batch["text"])):
            yield part.keys, np.repeat(
                text_ids[part.rows] * _BANDS + part.bands, part.counts
            )


def _pack_keys(sketcher: Sketcher, buckets: int, batches: Batches) -> Batches:
    """Hash-partition block keys into buckets.

    Keys duplicated within a batch are already known to be shared, so they are salted to avoid skew
    from boilerplate. One sentinel entry without a sketch ID remains under each original key.
    """
    for batch in batches:
        parts = list(_iter_block_keys(sketcher, [batch]))
        if not parts:
            continue
        keys, sketch_ids = map(np.concatenate, zip(*parts))
        is_duplicate = _is_duplicated(keys)
        sentinel_keys = np.unique(keys[is_duplicate])
        keys[is_duplicate] ^= mix64(sketch_ids[:1].view(np.uint64))
        keys = np.concatenate((keys, sentinel_keys))
        sketch_ids = np.concatenate(
            (sketch_ids, np.full(len(sentinel_keys), _NO_SKETCH))
        )

        bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts, sizes = find_runs(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "keys": to_list_array(keys[order].view(np.int64), sizes),
                "sketches": to_list_array(sketch_ids[order], sizes),
            }
        )


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    _, sizes = find_runs(keys[order])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[np.repeat(sizes > 1, sizes)]] = True
    return is_duplicate


def _count_shared_keys(bucket: Batches) -> Batches:
    """Count the keys in this bucket that each sketch shares with another sketch."""
    parts = [(batch["keys"].flatten(), batch["sketches"].flatten()) for batch in bucket]
    if parts:
        keys, sketch_ids = map(np.concatenate, zip(*parts))
        matched_ids = sketch_ids[_is_duplicated(keys) & (sketch_ids != _NO_SKETCH)]
        yield pa.record_batch(
            list(np.unique(matched_ids, return_counts=True)), ["sketch", "shared"]
        )


def _assign_neighbourhoods(candidates: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Assign each candidate to the `leader` of each of its rarest shared blocks (prefix filtering).

    Two similar texts have `needed` blocks in common, so the rarest of those is not among the
    `needed - 1` most frequent blocks of either. Blocks with the same leader (minimum sketch ID) are
    grouped, so a text is assigned to only a few neighbourhoods however many blocks it shares.
    """

    def emit_candidate_keys(batches: Batches) -> Batches:
        for batch in batches:
            _, unique_indices = np.unique(
                batch["text_id"].to_numpy(), return_index=True
            )
            for keys, sketch_ids in _iter_block_keys(
                sketcher, [batch.take(unique_indices)]
            ):
                starts, sizes = find_runs(sketch_ids)
                mask = np.repeat(
                    np.isin(sketch_ids[starts], batch["sketch"].to_numpy()), sizes
                )
                key_batch = pa.record_batch(
                    {"key": keys.view(np.int64), "sketch": sketch_ids}
                )
                yield key_batch.filter(mask)

    candidate_texts = candidates.select("sketch", "text_id", "text")
    blocks = candidate_texts.mapInArrow(emit_candidate_keys, "key long, sketch long")
    key_stats = blocks.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("sketch").alias("leader")
    )
    block_counts = (
        lookup(blocks, key_stats.filter("holders > 1"), ["key"], "inner")
        .groupBy("sketch", "holders", "leader")
        .agg(F.count("*").alias("blocks"))
    )
    frequency_window = Window.partitionBy("sketch").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    running_counts = (
        block_counts.withColumn("reach", F.sum("blocks").over(frequency_window))
        .groupBy("sketch", "leader")
        .agg(F.max("reach").alias("reach"))
    )
    members = lookup(
        running_counts, candidates.drop("text"), ["sketch"], "inner"
    ).filter("reach >= needed")
    return members.select("leader", "sketch", "text_id", "n_shingles")
