"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a Hamming radius of each other only if some bit-flipped variant is within
half that radius (rounded up) of both. Each distinct fingerprint therefore emits all such variants,
and fingerprints that share a variant become candidate pairs.

The shuffle key is the variant's low-order bits, called its *prefix* (the ``stem`` column). All of a
fingerprint's variants with the same prefix are shuffled as one row and expanded afterwards. At radius
4, that is tens to hundreds of rows for 2,081 variants. The prefix length is chosen so that the
variants for each prefix fit in one task.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    xxhash64,
)

from streamgauge.llm.arrays import (
    is_repeated,
    sequence_indices,
    concat_ranges,
    run_start_mask,
)
from streamgauge.llm.components import connected_components, local_roots
from streamgauge.llm.corpus import unused_column_name, sanitized_text
from streamgauge.llm.tasks import bucket_count, settle, ship_library, make_text_udf
from streamgauge.llm.words import Words, xxh64
from streamgauge.operators.lookup import lookup_join
from streamgauge.sources.tables import union_all

BITS = 64

_PREFIXES_PER_TASK = 16
_SKEW_FACTOR = 4
_SPLIT_BITS = 8
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``text_hash`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Texts that are null or have
    no words get fingerprint 0 and are matched like any other. Duplicate rows and ids are preserved.
    Rows with a null id still connect other rows, and ``component_id`` is null if all ids in the
    component are null. Long texts are not truncated, other columns are dropped, and empty input
    produces no groups.
    """
    return _assign_components(docs, shingle, radius).select(
        "doc_id", "fingerprint", "text_hash", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one unmodified row from each group found by :func:`find_near_duplicate_groups`.

    The row with the minimum ``doc_id`` (nulls last) is kept. Ties are broken by the text hash and
    then by a hash of the full row. Exact duplicate rows are reduced to one.
    """
    temp_col = unused_column_name(docs)
    representatives = (
        _assign_components(docs, shingle, radius)
        .select(col("leader").alias(temp_col))
        .distinct()
    )
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(sanitized_text())
    join_condition = doc_id.eqNullSafe(col(temp_col)["doc_id"]) & (
        text_hash == col(temp_col)["text_hash"]
    )
    matched_docs = docs.join(settle(representatives), join_condition, "left_semi")
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return matched_docs
    window = Window.partitionBy(doc_id, text_hash).orderBy(
        xxhash64(to_json(struct("*")))
    )
    return (
        matched_docs.withColumn(temp_col, row_number().over(window))
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )


def _assign_components(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Return each document's fingerprint and its component's representative (``leader``)."""
    if shingle < 1 or radius < 0:
        raise ValueError("shingle must be at least 1, and radius at least 0")
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle), "long", 1 << 20
    )
    doc_fingerprints = settle(
        docs.select(
            col("doc_id").cast("long"),
            fingerprint_udf(sanitized_text()).alias("fingerprint"),
            xxhash64(sanitized_text()).alias("text_hash"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = settle(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(build_fingerprint_edges(nodes, radius))
    joined = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = settle(joined.withColumn("root", coalesce("root", "fingerprint")))
    representatives = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    mapping = lookup_join(
        with_roots.drop("leader"), representatives, "root", spread_by=["fingerprint"]
    ).drop("root")
    return lookup_join(
        doc_fingerprints,
        settle(mapping),
        "fingerprint",
        spread_by=["doc_id", "text_hash"],
    )


def fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is
    ``shingle`` consecutive words, or the whole text if it is shorter, with ASCII letters lowercased.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    doc_idx = sequence_indices(shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    doc_ends = words.offsets[1:][doc_idx]
    word_indices = (starts + offset for offset in range(shingle))
    shingle_words = (
        words.values.take(pa.array(idx, mask=idx >= doc_ends)) for idx in word_indices
    )
    shingles = pc.binary_join_element_wise(*shingle_words, b" ", null_handling="skip")
    hash_bytes = xxh64(shingles).astype("<u8").view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(doc_idx << 8 | byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(bits.view("<i8").ravel())


def build_fingerprint_edges(
    nodes: DataFrame, radius: int, variants_per_prefix: int = 1 << 19
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values within the Hamming radius.

    The edges give the same connected components as the full set of pairs within the radius. Each
    prefix gets about ``variants_per_prefix`` variants. Prefixes skewed by a cluster of similar
    fingerprints are split on additional bits, repeatedly if needed.
    """
    spark = nodes.sparkSession
    max_flips = (radius + 1) // 2
    ship_library(spark)
    n_variants = nodes.count() * len(_bit_flip_masks(0, BITS, max_flips))
    n_prefixes = bucket_count(spark, n_variants, variants_per_prefix)
    skew_threshold = _SKEW_FACTOR * max(
        n_variants // n_prefixes, variants_per_prefix // _SKEW_FACTOR
    )

    variants = nodes.select("fingerprint", col("fingerprint").alias("variant"))
    parts, fixed_bits, prefix_bits = [], 0, min(math.ceil(math.log2(n_prefixes)), BITS)
    while True:
        variants = _extend_prefixes(variants, fixed_bits, prefix_bits, max_flips)
        sizes = lit(
            [
                len(_bit_flip_masks(prefix_bits, BITS, max_flips - flips))
                for flips in range(max_flips + 1)
            ]
        )
        loads = variants.groupBy("stem").agg(F.sum(sizes[col("spent")]).alias("load"))
        if (
            prefix_bits == BITS
            or (
                hot_prefixes := settle(loads.filter(col("load") > skew_threshold))
            ).isEmpty()
        ):
            break
        joined = lookup_join(variants, hot_prefixes, "stem", spread_by=["fingerprint"])
        parts.append(joined.filter(col("load").isNull()))
        variants = settle(
            joined.filter(col("load").isNotNull()).select("fingerprint", "variant")
        )
        fixed_bits, prefix_bits = prefix_bits, min(prefix_bits + _SPLIT_BITS, BITS)

    return (
        union_all(
            part.select("bits", "stem", "fingerprint") for part in (*parts, variants)
        )
        .repartition(
            bucket_count(spark, n_prefixes, _PREFIXES_PER_TASK), "bits", "stem"
        )
        .groupBy("bits", "stem")
        .applyInArrow(
            lambda group: _build_collision_edges(radius, group), "left long, right long"
        )
    )


@cache
def _bit_flip_masks(low: int, high: int, most: int) -> np.ndarray:
    """Return all bitmasks with up to ``most`` bits set, at positions in ``[low, high)``."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset) for size in range(most + 1) for subset in combinations(bits, size)
    ]
    return np.array(masks, np.uint64)


def _extend_prefixes(
    variants: DataFrame, fixed_bits: int, prefix_bits: int, max_flips: int
) -> DataFrame:
    """Enumerate all bit flips in ``[fixed_bits, prefix_bits)``, up to ``max_flips`` flips in total."""

    def hamming_distance() -> Column:
        return bit_count(col("variant").bitwiseXOR(col("fingerprint")))

    def build_masks(most: int) -> Column:
        masks_csv = ",".join(
            map(str, _bit_flip_masks(fixed_bits, prefix_bits, most).view(np.int64))
        )
        return split(lit(masks_csv), ",").cast("array<long>")

    mask_lookup = array(
        *(build_masks(max_flips - flips) for flips in range(max_flips + 1))
    )
    exploded = variants.select(
        "fingerprint", "variant", explode(mask_lookup[hamming_distance()]).alias("mask")
    )
    flipped = exploded.withColumn("variant", col("variant").bitwiseXOR(col("mask")))
    prefix = shiftrightunsigned(
        shiftleft("variant", BITS - prefix_bits), BITS - prefix_bits
    )
    columns = {
        "bits": lit(prefix_bits),
        "stem": prefix if prefix_bits else lit(0),
        "spent": hamming_distance(),
    }
    return flipped.drop("mask").withColumns(columns)


def _build_collision_edges(radius: int, group: pa.Table) -> pa.Table:
    """Expand one prefix's variants and build edges between fingerprints that share a variant.

    Each fingerprint is paired only with the one nearest to the shared variant. This preserves
    connectivity: if two fingerprints' distances to the variant sum to at most the radius, both are
    within the radius of the nearest one.
    """
    prefix_bits = group["bits"][0].as_py()
    max_flips = (radius + 1) // 2
    hashes = np.sort(group["fingerprint"].to_numpy()).view(np.uint64)
    centers = hashes & ~np.uint64((1 << prefix_bits) - 1) | group[
        "stem"
    ].to_numpy().astype(np.uint64)
    distances = np.bitwise_count(centers ^ hashes)
    hamming_balls = [
        (
            np.flatnonzero(distances == flips).astype(np.int32),
            _bit_flip_masks(prefix_bits, BITS, max_flips - flips),
        )
        for flips in range(max_flips + 1)
    ]
    variants = np.concatenate(
        [(centers[idx, None] ^ masks).ravel() for idx, masks in hamming_balls]
    )
    source_idx = np.concatenate(
        [np.repeat(idx, len(masks)) for idx, masks in hamming_balls]
    )

    is_collision = is_repeated(variants)
    variants = variants[is_collision]
    source_idx = source_idx[is_collision].astype(np.int64)
    order = np.lexsort(
        [hashes[source_idx], np.bitwise_count(variants ^ hashes[source_idx]), variants]
    )
    is_run_start = run_start_mask(variants[order])
    source_idx = source_idx[order]
    nearest_idx = source_idx[is_run_start][np.cumsum(is_run_start) - 1]
    left, right = np.divmod(
        np.unique(nearest_idx * len(hashes) + source_idx), len(hashes)
    )
    within_radius = np.bitwise_count(hashes[left] ^ hashes[right]) <= radius

    roots = local_roots(len(hashes), left[within_radius], right[within_radius])
    is_non_root = roots != np.arange(len(hashes))
    signed_hashes = hashes.view(np.int64)
    return pa.table(
        {"left": signed_hashes[is_non_root], "right": signed_hashes[roots[is_non_root]]}
    )
