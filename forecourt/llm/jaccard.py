"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Signature trees find the similar pairs. So that each tree fits in one task, documents are first partitioned into
*blocks*, such that any two similar documents share at least one block:

1. Shingles are ordered globally, rarest first. Two similar sets must share a shingle among their first
   few (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
2. Documents are grouped by prefix shingle. Groups with the same minimum document id are merged into a block,
   so a cluster of near-duplicates is compared a few times rather than once per shingle. A document that shares
   too few shingles to have a match, such as one that only quotes a passage, is not assigned to any block.
3. A block too large for one task is split into *cells*. A first pass over overlapping cells connects its
   near-duplicates. A second pass covers every pair of its members that is not connected yet.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from forecourt.llm.signature_tree import (
    Node,
    SimilarityTraversal,
    build_tree,
    find_similar_leaves,
)
from forecourt.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    select_id_and_text,
    build_list_array,
    map_chunks,
    tally,
    with_key_aggregates,
    exclude_documents,
    working_tables,
)
from forecourt.llm.words import (
    LOWERCASE_TABLE,
    TokenizedBatch,
    rolling_reduce,
    rolling_hashes,
)
from forecourt.operators.frames import column, empty_table
from forecourt.operators.graph import connected_components
from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

MAX_CELL_DOCUMENTS = 256
# A document with more shingles than this counts as several, so that a cell's memory is bounded too.
_SHINGLES_PER_DOCUMENT = 2_000
_NUM_COUNTERS = 1 << 22
# Extend a prefix by one shingle per this many in the set. Each extra shingle raises the required prefix overlap by one.
_SHINGLES_PER_WITNESS = 40
_PAIRS_SCHEMA = "doc_id bigint, other_id bigint, similarity double"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_documents: int = MAX_CELL_DOCUMENTS,
) -> DataFrame:
    """Cluster ``docs (doc_id, text)`` into connected components of pairs with similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A document's shingle set is its distinct n-grams of
    ``shingle_words`` words, compared by 64-bit hashes. A shorter text is one shingle. A null text or one without
    words has no shingles and matches nothing. Rows that share an id are one document, which can match on any of
    its texts. A row with a null id matches nothing and has no cluster. Other columns are ignored.

    Args:
        cell_documents: the number of documents per signature tree. Affects performance only, never the result.

    Returns:
        For each row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component)
        and ``representative_id`` (the minimum id with an identical shingle set).
    """
    with working_tables(docs.sparkSession) as scope:
        summaries, duplicate_sets, blocks = _prepare_blocks(
            docs, shingle_words, threshold, cell_documents
        )
        with_representatives = skew_aware_join(
            summaries.drop("prefix"), duplicate_sets, "digest"
        ).withColumn(
            "node",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")),
        )
        clusters = skew_aware_join(
            with_representatives, blocks.components(), "node"
        ).select(
            "doc_id",
            F.col("size").cast("bigint").alias("n_shingles"),
            F.coalesce("component", "node").alias("component_id"),
            F.col("node").alias("representative_id"),
        )
        return scope.keep(clusters, "similarity-classes")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_documents: int = MAX_CELL_DOCUMENTS,
) -> DataFrame:
    """Return all similar pairs of :func:`cluster_near_duplicates` representatives as ``(doc_id, other_id, similarity)``.

    The smaller id comes first. The number of pairs is quadratic in cluster size, so prefer
    :func:`cluster_near_duplicates` when only the clusters are needed.
    """
    with working_tables(docs.sparkSession) as scope:
        *_, blocks = _prepare_blocks(docs, shingle_words, threshold, cell_documents)
        return scope.keep(blocks.pairs(), "similar-pairs")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`cluster_near_duplicates` cluster, with all its columns.

    Texts that share an id are kept or dropped together. Rows with the same id and text are deduplicated to the one
    whose JSON sorts first, so that reruns are deterministic. Rows with a null id are all kept, and a text without
    words is never a duplicate of another document's.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    rows_per_id = clusters.filter("doc_id = component_id").groupBy("doc_id").count()
    multi_row_ids = materialize(
        rows_per_id.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    single_row_docs = exclude_documents(docs, duplicate_ids.union(multi_row_ids))
    if multi_row_ids.isEmpty():
        return single_row_docs
    row = F.struct(*map(column, docs.columns))
    row_groups = docs.join(multi_row_ids, "doc_id", "left_semi").groupBy(
        "doc_id", "text"
    )
    return single_row_docs.union(
        row_groups.agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*")
    )


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text.

    A shingle's top byte decreases with its length and the remaining bytes are its hash. Long shingles therefore sort
    first, and unrelated texts are least likely to share those.
    """
    words = TokenizedBatch(texts, LOWERCASE_TABLE)
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    lengths = rolling_reduce(
        np.add, words.padded(words.ends - words.starts, padded_counts), width
    )
    shingles = rolling_hashes(words.padded(words.hashes(), padded_counts), width) >> 8
    shingles |= np.maximum(255 - lengths, 0).view(np.uint64) << 56
    shingle_sets = []
    for start, count in zip(
        (np.cumsum(padded_counts) - padded_counts).tolist(),
        np.maximum(padded_counts - width + 1, 0).tolist(),
    ):
        doc_shingles = np.sort(shingles[start : start + count])
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def _prepare_blocks(
    docs: DataFrame, width: int, threshold: float, capacity: int
) -> tuple[DataFrame, DataFrame, "_Blocks"]:
    """Return each row's shingle set summary, the ``first_id`` of each duplicated set, and the blocks to search."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_id_and_text(docs)
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, width)
    )
    summarize = partial(
        _summarize_shingle_sets,
        width=width,
        threshold=min_similarity,
        commonness=frequencies,
    )
    summaries = materialize(
        map_chunks(
            texts,
            summarize,
            "doc_id bigint, size int, digest binary, prefix array<bigint>",
        )
    )
    frequencies.destroy()

    comparable = summaries.filter("doc_id IS NOT NULL AND size > 0")
    digest_counts = comparable.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
    )
    duplicate_sets = materialize(
        digest_counts.filter("rows > 1").drop("rows"), "copied-sets"
    )
    distinct_sets = skew_aware_join(comparable, duplicate_sets, "digest").filter(
        "first_id IS NULL OR first_id = doc_id"
    )
    return (
        summaries,
        duplicate_sets,
        _Blocks(
            _assign_blocks(distinct_sets, min_similarity),
            texts,
            width,
            min_similarity,
            capacity,
        ),
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_NUM_COUNTERS - 1)


def _estimate_shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Count all shingles in a fixed-size table of hashed counters, and quantize each counter from 0 (rare) to 255.

    Any shingle order gives the same pairs. Ordering by frequency keeps boilerplate out of the prefixes.
    """

    def count_shingles(counters: np.ndarray, piece: pa.RecordBatch) -> None:
        np.add.at(
            counters,
            _counter_index(np.concatenate(compute_shingle_sets(piece["text"], width))),
            np.float32(1),
        )

    counters = tally(texts.select("text"), count_shingles, (_NUM_COUNTERS,), np.float32)
    median_count = np.median(counters)
    noise_margin = 3 * np.sqrt(median_count) + 4
    return (
        np.ceil(8 * np.log2(np.maximum((counters - median_count) / noise_margin, 1)))
        .clip(0, 255)
        .astype(np.uint8)
    )


def _summarize_shingle_sets(
    piece: pa.RecordBatch, width: int, threshold: Fraction, commonness: Broadcast
) -> Columns:
    shingle_sets = compute_shingle_sets(piece["text"], width)
    prefixes = []
    for shingles in shingle_sets:
        max_unmatched = (
            len(shingles)
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        rarest_first = np.argsort(
            commonness.value[_counter_index(shingles)], kind="stable"
        )
        prefixes.append(
            shingles[
                rarest_first[
                    : max_unmatched + 1 + len(shingles) // _SHINGLES_PER_WITNESS
                ]
            ]
        )
    return {
        "doc_id": piece["doc_id"],
        "size": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "prefix": build_list_array(
            np.concatenate(prefixes).view(np.int64),
            [len(prefix) for prefix in prefixes],
        ),
    }


def _assign_blocks(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(block, doc_id, size, is_host)`` such that any two similar sets share a block where the smaller is a host.

    The first shingle that two similar sets share lies in the prefix of both, and in the shorter indexing prefix of
    the smaller one, the *host* (Xiao, Wang, Lin and Yu, 2008). Extending the prefixes by k shingles raises their
    required overlap by k (Wang, Li and Feng, 2012).
    """
    num, denom = threshold.as_integer_ratio()
    size = F.col("size").cast("bigint")
    rank = F.col("rank").cast("bigint")
    in_prefix = rank * denom <= size * (denom - num)
    is_host = rank * (denom + num) <= size * (denom - num)
    passes_length_filter = (size >= F.col("smallest_host")) & (
        size * num <= F.col("largest_host") * denom
    )
    min_extra_overlap = F.expr(
        f"bigint(size) * {num} DIV {denom * _SHINGLES_PER_WITNESS}"
    )
    with working_tables(summaries.sparkSession) as scope:
        prefixes = materialize(summaries.select("doc_id", "size", "prefix"), "prefixes")
        postings = with_key_aggregates(
            prefixes.select(
                "doc_id", "size", F.posexplode("prefix").alias("rank", "shingle")
            ),
            "shingle",
            block=F.min("doc_id"),
            last_id=F.max("doc_id"),
            smallest_host=F.min(F.when(is_host, size)),
            largest_host=F.max(F.when(is_host, size)),
        )
        shared_postings = postings.filter("block < last_id").groupBy(
            "block", "doc_id", "size"
        )
        members = shared_postings.agg(
            F.count("*").alias("shared"),
            F.max(in_prefix & passes_length_filter).alias("fits"),
            F.max(is_host).alias("is_host"),
        )
        members = members.withColumn(
            "shared", F.sum("shared").over(Window.partitionBy("doc_id"))
        )
        return scope.keep(
            members.filter(F.col("fits") & (F.col("shared") > min_extra_overlap)).drop(
                "shared", "fits"
            )
        )


class _Blocks:
    """Runs the signature tree search over blocks of any size."""

    def __init__(
        self,
        members: DataFrame,
        texts: DataFrame,
        width: int,
        threshold: Fraction,
        capacity: int,
    ):
        self._width = width
        self._threshold = threshold
        self._capacity = capacity
        weighted = members.withColumn(
            "weight", F.ceil(F.col("size") / _SHINGLES_PER_DOCUMENT)
        )
        blocks = weighted.groupBy("block").agg(
            F.sum("weight").alias("block_weight"), F.count("*").alias("members")
        )
        blocks = materialize(blocks.filter("members > 1"), "blocks")
        self._members = skew_aware_join(weighted, blocks, "block", "inner")
        self._texts = materialize(
            texts.join(
                self._members.select("doc_id"), "doc_id", "left_semi"
            ).distinct(),
            "texts",
        )

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every matched document, labelling each component by its minimum id."""
        components = materialize(
            _min_id_components(
                materialize(self._links(self._overlapping_cells()), "links")
            ),
            "components",
        )
        remaining_cells = materialize(self._open_cells(components), "open-cells")
        if remaining_cells.isEmpty():
            return components
        new_edges = materialize(self._links(remaining_cells), "links")
        if new_edges.isEmpty():
            return components
        merged = _min_id_components(new_edges)
        return materialize(
            _relabel_components(components, merged).union(merged).distinct(),
            "components",
        )

    def pairs(self) -> DataFrame:
        """Return ``(doc_id, other_id, similarity)`` for every similar pair."""
        width = self._width
        threshold = self._threshold
        schema = ddl_to_arrow_schema(_PAIRS_SCHEMA)

        def find_cell_pairs(cell: pa.Table) -> pa.Table:
            tree = _build_cell_tree(cell, width)
            records = [
                dict(zip(schema.names, pair))
                for pair in find_similar_leaves(tree, tree, threshold)
            ]
            return pa.Table.from_pylist(records, schema)

        small_blocks = self._members.filter(F.col("block_weight") <= self._capacity)
        cells = self._open_cells(
            empty_table(small_blocks.sparkSession, "node bigint, component bigint")
        )
        cells = cells.union(
            small_blocks.selectExpr("block", "0 AS cell", "doc_id", "doc_id AS label")
        )
        return (
            self._with_texts(cells)
            .applyInArrow(find_cell_pairs, _PAIRS_SCHEMA)
            .filter("doc_id < other_id")
            .distinct()
        )

    def _overlapping_cells(self) -> DataFrame:
        """Assign a small block to one cell, and hash each member of a large block to two so edges connect across cells."""
        weight = F.col("block_weight")
        num_cells = F.when(
            weight > self._capacity, F.ceil(2 * weight / self._capacity)
        ).otherwise(1)
        cell_ids = [
            F.pmod(F.xxhash64(F.lit(seed), "block", "doc_id"), num_cells)
            for seed in (0, 1)
        ]
        return self._members.select(
            "block",
            F.explode(F.array_distinct(F.array(*cell_ids))).alias("cell"),
            "doc_id",
            F.expr("doc_id AS label"),
        )

    def _open_cells(self, components: DataFrame) -> DataFrame:
        """Return cells that cover every candidate pair in the large blocks that is not connected yet.

        Each block has three sides: its largest (main) component, the remaining hosts, and the remaining non-hosts
        (``guests``). Each side is split into partitions of half a cell. Two non-hosts, or two members of the main
        component, need not be compared.
        """
        large_blocks = self._members.filter(F.col("block_weight") > self._capacity)
        labelled = large_blocks.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("component", "doc_id")), "crowded"
        )
        per_label = labelled.groupBy("block", "label").agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(if(is_host, weight, 0)) AS host_weight"),
        )
        per_block = per_label.groupBy("block").agg(
            F.expr("max(struct(weight, label, host_weight)) AS main"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(host_weight) AS host_weight"),
        )
        half_capacity = self._capacity / 2
        partition_counts = per_block.filter("weight > main.weight").selectExpr(
            "block",
            "main.label AS main_label",
            f"ceil((host_weight - main.host_weight) / {half_capacity}D) AS hosts",
            f"ceil((weight - main.weight - host_weight + main.host_weight) / {half_capacity}D) AS guests",
            f"ceil(main.weight / {half_capacity}D) AS mains",
        )
        with_sides = skew_aware_join(
            labelled, materialize(partition_counts, "sides"), "block", "inner"
        ).selectExpr(
            "block",
            "doc_id",
            "label",
            "hosts + guests + mains AS parts",
            "is_host AND label != main_label AS meets_own_side",
            "CASE WHEN label = main_label THEN hosts + guests WHEN is_host THEN 0 ELSE hosts END AS side_start",
            "CASE WHEN label = main_label THEN mains WHEN is_host THEN hosts ELSE guests END AS side_parts",
        )
        return (
            with_sides.withColumn(
                "part", F.expr("side_start + pmod(xxhash64(doc_id), side_parts)")
            )
            .withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
            .filter(
                "meets_own_side OR other < side_start OR other >= side_start + side_parts"
            )
            .selectExpr(
                "block",
                "least(part, other) * parts + greatest(part, other) AS cell",
                "doc_id",
                "label",
            )
        )

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between the labels of similar documents in each cell, at most one per document."""
        width, threshold = self._width, self._threshold

        def find_cell_edges(cell: pa.Table) -> pa.Table:
            edges = np.array(
                SimilarityTraversal(_build_cell_tree(cell, width), threshold).links(),
                np.int64,
            ).reshape(-1, 2)
            return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

        return self._with_texts(cells).applyInArrow(
            find_cell_edges, "a bigint, b bigint"
        )

    def _with_texts(self, cells: DataFrame) -> GroupedData:
        return cells.join(self._texts, "doc_id").groupBy("block", "cell")


def _build_cell_tree(cell: pa.Table, width: int) -> Node:
    labelled_sets = zip(
        compute_shingle_sets(cell["text"], width), cell["label"].to_pylist()
    )
    return build_tree(
        *zip(*((shingles, label) for shingles, label in labelled_sets if len(shingles)))
    )


def _min_id_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for materialized ``edges (a, b)`` in which ``b`` is the smaller id.

    The edges mostly form stars around a cluster's minimum id, so contracting each node into its smallest neighbour
    first leaves very little to iterate over.
    """
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "b")
    parents = materialize(
        endpoints.groupBy("node").agg(F.min("b").alias("component")), "leaders"
    )
    contracted = skew_aware_join(
        edges.join(parents.toDF("a", "of_a"), "a"),
        parents.toDF("b", "of_b"),
        "b",
        key_source=edges,
    )
    merged = materialize(
        connected_components(contracted.selectExpr("of_a AS a", "of_b AS b")), "merged"
    )
    min_ids = materialize(
        merged.groupBy("component").agg(F.min("node").alias("smallest")), "smallest"
    )
    return _relabel_components(
        parents,
        skew_aware_join(merged, min_ids, "component").select("node", "smallest"),
    )


def _relabel_components(components: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        components,
        materialize(label_mapping.toDF("component", "new_name"), "names"),
        "component",
    )
    return joined.select("node", F.coalesce("new_name", "component").alias("component"))
