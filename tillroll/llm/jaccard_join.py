"""Exact Jaccard self-join of documents on their word shingles, using prefix trees.

1. Order shingles globally, rarest first. Shingles unique to a document only count towards its size, and those with
   identical posting lists are merged into one weighted token. Documents with too few shared shingles are pruned.
2. Deduplicate identical sets, and sort similar ones into blocks of bounded size.
3. Send each set to the blocks whose prefixes share a token with its own, and probe each block's prefix tree.
4. Return link counts and a spanning forest from each task, never the pairs. Merge the forests into components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    lookup_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    run_starts,
    to_lists,
    to_structs,
)
from tillroll.llm.components import union_edges, connected_components
from tillroll.llm.frames import find_hot_keys, deduplicate_by_id, store
from tillroll.llm.packets import (
    bucket_count,
    hash_to_bucket,
    gather,
    packet_schema,
    scatter,
)
from tillroll.llm.prefix_tree import PrefixTree
from tillroll.llm.texts import MEGABYTE, Words, iter_chunks

# A token packs a frequency class above a hash of this many bits, so that tokens sort rarest first.
_HASH_BITS = 56
# Fixed load each set adds to a block on top of its token count; this bounds the number of sets per block.
_SET_LOAD = 256
# Probe load per task, as a multiple of the block load.
_PROBE_BLOCKS = 4


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    block_load: int = 1 << 18,
    hot_holders: int = 1_000,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest doc_id in its component) and n_links for each document.

    A document's set is the distinct shingles of `words` words in its ASCII-lowercased text; a shorter text is one
    shingle. Two documents are linked if intersection / union >= threshold. Shingles are compared by 56-bit hashes.

    Counting every link is quadratic in a group's distinct near duplicates, with the work spread over many tasks.
    If `count_links` is false, n_links is omitted and sets already known to be connected are not compared.

    A null text or one without words has an empty set and no links. Rows are deduplicated by doc_id, keeping the
    greatest text. A row with a null doc_id gets its shingle count, no links and a null component. Other columns are
    ignored. `block_load` and `hot_holders` only tune how work is partitioned and never affect the result.
    """
    if words < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie between 0.001 and 1."
        )
    tree_join = _TreeJoin(Fraction(threshold).limit_denominator(1000), block_load)
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    texts = docs.select(
        F.col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    stats = store(_compute_shingle_stats(texts, words))
    sizes = stats.select(inline("sizes"))

    sets = _shared_tokens(texts, words, stats, hot_holders).join(sizes, "doc_id")
    n_shared = F.col("remaining")[0]
    # Two sets can be equal only if neither has a shingle that is unique to it.
    set_key = struct(
        "anchor",
        xxhash64("tokens", when(n_shared < F.col("size"), F.col("doc_id"))).alias(
            "hash"
        ),
    )
    sets = store(
        sets.filter(_meets_threshold(n_shared, tree_join.ratio)).withColumn(
            "identity", set_key
        )
    )
    distinct_sets = sets.groupBy("identity", "size", "tokens", "remaining").agg(
        F.min("doc_id").alias("id"), count("*").alias("copies")
    )
    blocks = store(_assign_blocks(distinct_sets, block_load))
    forest = (
        tree_join.all_links(blocks)
        if count_links
        else tree_join.connecting_links(blocks, hot_holders)
    )

    degrees = forest.groupBy(F.col("node").alias("id")).agg(
        F.sum("links").alias("links")
    )
    set_components = (
        blocks.join(_find_roots(forest), "id", "left")
        .join(degrees, "id", "left")
        .selectExpr(
            "identity",
            "coalesce(root, id) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    doc_components = sets.select("doc_id", "identity").join(
        store(set_components), "identity"
    )
    result = sizes.join(doc_components, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each component of `jaccard_components`, preserving all columns.

    Rows are deduplicated by doc_id. Rows with a null doc_id and texts without words are all kept.
    """
    duplicates = (
        jaccard_components(docs, count_links=False, **options)
        .filter("doc_id > component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs, "doc_id", "text").join(
        store(duplicates), "doc_id", "left_anti"
    )


def _find_roots(forest: DataFrame) -> DataFrame:
    return connected_components(
        forest.filter("parent < node").select("node", "parent")
    ).toDF("id", "root")


def _meets_threshold(n_shingles: Column, ratio: Fraction) -> Column:
    return n_shingles * ratio.denominator >= F.col("size") * ratio.numerator


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each chunk of documents, yield their ids and the row index and hash of each of their distinct shingles."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"], 2 * MEGABYTE):
            words = Words.of(pc.ascii_lower(batch["text"][chunk]))
            counts = np.diff(words.per_text)
            # Zero padding between texts completes the single shingle of a short text.
            offsets = lengths_to_offsets(counts + width - 1)
            padded = np.zeros(offsets[-1] + width, np.uint64)
            padded[concat_ranges(offsets[:-1], counts)] = words.hashes()
            rolling = np.zeros(offsets[-1], np.uint64)
            for shift in range(width):
                rolling = rolling * GOLDEN_GAMMA + padded[shift : shift + len(rolling)]
            counts = np.maximum(counts - width + 1, counts > 0)
            row_idx = offsets_to_row_indices(lengths_to_offsets(counts))
            hashes = _truncate_hashes(
                mix64(rolling[concat_ranges(offsets[:-1], counts)])
            )
            dedup_keys = hashes.view(np.uint64) + row_idx.view(np.uint64) * GOLDEN_GAMMA
            order = np.argsort(dedup_keys)
            duplicates = order[~run_starts(dedup_keys[order])]
            yield batch["doc_id"][chunk], np.delete(row_idx, duplicates), np.delete(
                hashes, duplicates
            )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _rank_by_frequency(hashes: np.ndarray, n_docs: np.ndarray) -> np.ndarray:
    return (2 * np.log2(n_docs)).astype(np.int64) << _HASH_BITS | hashes


def _compute_shingle_stats(texts: DataFrame, words: int) -> DataFrame:
    """Return one row per chunk with each document's set size and the shingles found in over two of its documents."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row_idx, hashes in _shingle_sets(batches, words):
            shingles, n_docs = np.unique(hashes, return_counts=True)
            columns = {
                "sizes": to_structs(
                    doc_id=ids, size=np.bincount(row_idx, minlength=len(ids))
                ),
                "common": to_structs(
                    shingle=shingles[n_docs > 2], holders=n_docs[n_docs > 2]
                ),
            }
            yield pa.record_batch(
                {
                    name: to_lists(col, np.array([0, len(col)]))
                    for name, col in columns.items()
                }
            )

    schema = "sizes array<struct<doc_id long, size long>>, common array<struct<shingle long, holders long>>"
    return texts.mapInArrow(count_shingles, schema)


def _shared_tokens(
    texts: DataFrame, words: int, stats: DataFrame, hot_holders: int
) -> DataFrame:
    """Return each document's sorted tokens, with the number of shingles remaining from each token onward.

    Postings are bucketed by shingle hash. A hot shingle is already known to be shared, so its postings need not be
    co-located: it becomes a token of its own and is bucketed by document id instead.
    """
    spark = texts.sparkSession
    n_buckets = bucket_count(
        spark, stats.select(inline("sizes")).agg(F.sum("size")).first()[0] or 0
    )
    hot_keys = spark.sparkContext.broadcast(
        find_hot_keys(stats.select(inline("common")), "shingle", "holders", hot_holders)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_shingles, n_docs = hot_keys.value
        for ids, row_idx, hashes in _shingle_sets(batches, words):
            ids = ids.to_numpy()[row_idx]
            hot_idx = lookup_indices(hashes, hot_shingles)
            is_hot = hot_idx >= 0
            hashes[is_hot] = _rank_by_frequency(hashes[is_hot], n_docs[hot_idx[is_hot]])
            yield scatter(
                hash_to_bucket(np.where(is_hot, ids, hashes), n_buckets),
                ids=ids,
                hashes=hashes,
            )

    def merge_shingles(packets: pa.Table) -> pa.Table:
        ids, hashes = gather(packets, ids=np.int64, hashes=np.int64)
        order = np.argsort(hashes)
        ids, hashes = ids[order], hashes[order]
        offsets = run_offsets(hashes)
        starts, n_docs = offsets[:-1], np.diff(offsets)
        is_hot = hashes[starts] >> _HASH_BITS > 0
        starts, n_docs, is_hot = (
            column[is_hot | (n_docs > 1)] for column in (starts, n_docs, is_hot)
        )
        signatures = row_sums(
            mix64(ids[concat_ranges(starts, n_docs)]), lengths_to_offsets(n_docs)
        )
        tokens = np.where(
            is_hot,
            hashes[starts],
            _rank_by_frequency(_truncate_hashes(signatures), n_docs),
        )
        tokens, first_idx, weights = np.unique(
            tokens, return_index=True, return_counts=True
        )
        ids, n_docs = (
            ids[concat_ranges(starts[first_idx], n_docs[first_idx])],
            n_docs[first_idx],
        )
        fields = {
            "ids": ids,
            "tokens": tokens.repeat(n_docs),
            "weights": weights.astype(np.int32).repeat(n_docs),
        }
        return pa.table(scatter(hash_to_bucket(ids, n_buckets), **fields))

    return (
        texts.filter("doc_id IS NOT NULL")
        .mapInArrow(emit_postings, packet_schema("ids", "hashes"))
        .groupBy("bucket")
        .applyInArrow(merge_shingles, packet_schema("ids", "tokens", "weights"))
        .groupBy("bucket")
        .applyInArrow(
            _order_tokens,
            "doc_id long, tokens array<long>, remaining array<long>, anchor long",
        )
    )


def _order_tokens(packets: pa.Table) -> pa.Table:
    """Build the sorted sets. The anchor, a weighted MinHash of a set's more frequent half, groups near duplicates."""
    ids, tokens, weights = gather(
        packets, ids=np.int64, tokens=np.int64, weights=np.int32
    )
    order = np.lexsort((tokens, ids))
    runs = run_offsets(ids[order], tokens[order])
    ids = ids[order[runs[:-1]]]
    tokens = tokens[order[runs[:-1]]]
    weights = row_sums(weights[order], runs)
    offsets = run_offsets(ids)
    cum_weights = lengths_to_offsets(weights)
    row_idx = offsets_to_row_indices(offsets)
    remaining = cum_weights[offsets[1:]][row_idx] - cum_weights[:-1]

    suffix_weights = np.clip(
        remaining[offsets[:-1]][row_idx] / 2 - (remaining - weights), 0, weights
    )
    scores = suffix_weights / -np.log(((mix64(tokens) >> 12) + 0.5) / 2.0**52)
    top_tokens = np.where(
        scores == np.maximum.reduceat(scores, offsets[:-1])[row_idx], tokens, 0
    )
    return pa.table(
        {
            "doc_id": ids[offsets[:-1]],
            "tokens": to_lists(tokens, offsets),
            "remaining": to_lists(remaining, offsets),
            "anchor": np.maximum.reduceat(top_tokens, offsets[:-1]),
        }
    )


def _assign_blocks(sets: DataFrame, block_load: int) -> DataFrame:
    """Add `block`, the first id of each run of adjacent sets in anchor order. A large group spans many blocks."""
    keys = ["identity.anchor", "size", "id"]
    sets = (
        sets.withColumn("load", size("tokens") + _SET_LOAD)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = run_offsets(
                lengths_to_offsets(batch["load"].to_numpy())[:-1] // block_load
            )
            yield batch.append_column(
                "block", batch["id"].take(offsets[offsets_to_row_indices(offsets)])
            )

    return sets.mapInArrow(add_block_ids, f"{sets.schema.toDDL()}, block long")


@dataclass(frozen=True)
class _TreeJoin:
    """Similarity join that routes sets to their candidate blocks. Results are forests (node, parent, links).

    Uses prefix filtering: the whole overlap of two linked sets lies at or after their first shared token, so that
    token is in a prefix of the larger set and a shorter prefix of the smaller. Tokens are joined by block, not by set.
    """

    ratio: Fraction
    block_load: int

    def all_links(self, blocks: DataFrame) -> DataFrame:
        return self._walk(
            blocks, self._callers(blocks).join(self._entrances(blocks), "token")
        )

    def connecting_links(self, blocks: DataFrame, min_group_size: int) -> DataFrame:
        """Probe with one representative per large group first, then skip pairs already in the same component."""
        priority = struct(
            F.col("remaining")[0] / F.col("size"), F.col("tokens")[0], "id"
        )
        groups = blocks.groupBy("identity.anchor").agg(
            F.max(priority)["id"].alias("id"), count("*").alias("sets")
        )
        representatives = store(
            blocks.join(
                groups.filter(F.col("sets") >= min_group_size), "id", "left_semi"
            )
        )
        if representatives.count() == 0:
            return self.all_links(blocks)
        prefixes = blocks.select("block", self._early(self.ratio)).distinct()
        seed_forest = self._walk(
            blocks,
            self._callers(representatives).join(prefixes, "token"),
            each_pair_once=False,
        )

        component = coalesce(F.col("root").cast("string"), lit("")).alias("circle")
        labeled = store(
            blocks.join(_find_roots(seed_forest), "id", "left").select(
                *blocks.columns, component
            )
        )
        probes = self._callers(labeled, "circle")
        index = self._entrances(labeled, F.col("circle").alias("hosts"))
        unconnected_pairs = (
            probes.select("token", "circle")
            .distinct()
            .join(index.select("token", "hosts").distinct(), "token")
            .filter("circle != hosts OR circle = ''")
        )
        candidates = probes.join(unconnected_pairs, ["token", "circle"]).join(
            index, ["token", "hosts"]
        )
        return seed_forest.union(self._walk(blocks, candidates))

    def _early(self, ratio: Fraction) -> Column:
        return explode(
            F.filter(
                "tokens", lambda _, i: _meets_threshold(F.col("remaining")[i], ratio)
            )
        ).alias("token")

    def _entrances(self, sets: DataFrame, *keys: Column) -> DataFrame:
        return sets.select(
            "block", *keys, self._early(2 * self.ratio / (1 + self.ratio))
        ).distinct()

    def _callers(self, sets: DataFrame, *keys: str) -> DataFrame:
        probes = sets.select(
            F.col("block").alias("home"), *keys, "id", "load", self._early(self.ratio)
        )
        return probes.groupBy("token", "home", *keys).agg(
            collect_list("id").alias("ids"), F.max("load").alias("load")
        )

    def _walk(
        self, blocks: DataFrame, candidates: DataFrame, each_pair_once: bool = True
    ) -> DataFrame:
        """Probe each block's prefix tree with its candidate sets, in batches of bounded load."""
        routes = candidates.groupBy("block", "home").agg(
            array_distinct(flatten(collect_set("ids"))).alias("ids"),
            F.max("load").cast("long").alias("heaviest"),
        )
        load = least(
            size("ids") * F.col("heaviest"), self.block_load + F.col("heaviest")
        )
        offset = F.sum(load).over(Window.partitionBy("block").orderBy("home")) - load
        routes = store(
            routes.select(
                "block",
                floor(offset / _PROBE_BLOCKS / self.block_load).alias("lot"),
                "ids",
            )
        )

        columns = ["id", "size", "copies", "tokens", "remaining"]
        build_side = blocks.select("block", *columns).join(
            routes.select("block", "lot").distinct(), "block"
        )
        # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
        probe_side = routes.selectExpr(
            "block AS host", "lot AS turn", "explode(ids) AS id"
        ).join(blocks.select(*(F.col(name).alias(name) for name in columns)), "id")
        ratio = self.ratio
        cogrouped = build_side.groupBy("block", "lot").cogroup(
            probe_side.groupBy("host", "turn")
        )

        def probe_block(members: pa.Table, probes: pa.Table) -> pa.Table:
            return _spanning_forest(
                members, probes, PrefixTree(members, ratio, each_pair_once)
            )

        return store(
            cogrouped.applyInArrow(probe_block, "node long, parent long, links long")
        )


def _spanning_forest(members: pa.Table, probes: pa.Table, tree: PrefixTree) -> pa.Table:
    """For each set matched in a task, return the smallest id in its local component and its linked document count."""
    ids, copies = (
        np.concatenate([members[name], probes[name]]) for name in ("id", "copies")
    )
    ids, first_idx, nodes = np.unique(ids, return_index=True, return_inverse=True)
    copies = copies[first_idx]
    labels = np.arange(len(ids))
    degrees = np.zeros(len(ids), np.int64)
    for member_idx, probe_idx in tree.links(probes):
        left = nodes[member_idx]
        right = nodes[len(members) + probe_idx]
        union_edges(labels, left, right)
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
    return pa.table({"node": ids, "parent": ids[labels], "links": degrees}).filter(
        degrees > 0
    )
