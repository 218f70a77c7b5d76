"""Exact Jaccard self-join of word shingle sets, using dual traversal of signature trees.

Each tree node stores the bitwise OR of its descendants' token bitmaps and their size range. A pair
of nodes is expanded only if the resulting upper bound on overlap can reach the threshold. In a
single corpus-wide tree the upper bitmaps would saturate and prune nothing, so a forest is used:

1. Identical sets are deduplicated. Each set is indexed in the trees keyed by its rarest tokens, at
   least one of which any two similar sets must share (prefix filtering).
2. These trees are traversed using only the bitmaps. The candidate pairs connect the sets into
   neighbourhoods; most sets belong to none.
3. Tokens are fetched only for sets in a neighbourhood. One higher-resolution tree per neighbourhood
   is traversed, and the remaining candidate pairs are verified exactly.

Tasks emit a spanning forest and counts rather than all pairs. Bucket sizes are not capped, so no
matches are lost. Shingles are compared by their length and a 57-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventferry.llm import arrays, shingles
from eventferry.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_texts,
    named,
    pack_columns,
    slice_batches,
    unpack_columns,
)
from eventferry.llm.shingles import ShingleSets
from eventferry.llm.signature_trees import (
    SignatureForest,
    count_common_bits,
    meets_jaccard_threshold,
    union_pairs,
)
from eventferry.llm.tree_cells import (
    CELL_KEYS,
    compute_components,
    connect,
    group_offsets,
    traverse_all,
    plan_subtree_pairs,
)
from eventferry.operators.joins import lookup_join, sparse_lookup_join
from eventferry.sources.folders import materialize

# Approximate size limits for one partition of a tree.
PART_SETS = 256
PART_TOKENS = 1 << 19
PART_BITMAP_BITS = 1 << 25

_FINE_BITS_PER_TOKEN = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Shingles are ``shingle_words`` words long, with ASCII letters lowercased. A shorter text yields
    one shingle; a text without words yields none and is never linked. Ids must be integers. Rows
    that share an id form one document, linked through any of its texts. Rows with a null id are
    never linked.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    id_column: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "a join needs shingles of a word or more and a similarity in (0, 1]"
            )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    def components(self, docs: DataFrame, *, count_links: bool = False) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``.

        ``component_id`` is the smallest id in the row's connected component. ``count_links`` adds
        ``n_links``, the number of other rows it is directly linked to. This requires comparing all
        distinct texts in a near-duplicate cluster, which is quadratic in their number.
        """
        ids = named(self.id_column).cast("bigint")
        texts = pack_columns(docs, self.text, [self.id_column], set_id=ids)
        rows = _with_set_representatives(self._describe(texts))
        sets = rows.filter("stands_for_set")
        links = self._links(
            self._fetch(self._neighbourhoods(sets), sets, texts), count_links
        )
        members = rows.select("row", "size", "copies", col("first_id").alias("set_id"))
        n_links = col("copies") - 1 + zeroifnull("links")
        return unpack_columns(
            lookup_join(members, links, ["set_id"], "left"),
            col("size").alias("n_shingles"),
            coalesce("component_id", "set_id").alias("component_id"),
            *([n_links.alias("n_links")] if count_links else []),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each component's lowest-id document with all columns."""
        ids = named(self.id_column).alias("id")
        packed = docs.select(struct(*map(named, docs.columns)).alias("row"), ids)
        texts = docs.select(ids, named(self.text).alias("text"))
        components = JaccardJoin(self.shingle_words, self.similarity, "id").components(
            texts
        )
        duplicate_ids = materialize(
            components.filter("id != component_id").select("id"), "dropped"
        )
        return unpack_columns(
            sparse_lookup_join(packed, duplicate_ids, ["id"], "left_anti")
        )

    def _frequencies(self, texts: DataFrame) -> np.ndarray:
        """Estimate each slot's log2 frequency from tokens shared by texts in the same batch.

        Used only to order tokens. Any order gives the same links, but a good one keeps trees small.
        """

        def count_shared_tokens(batches: Batches) -> Batches:
            for batch in slice_batches(batches, BATCH_BYTES):
                sets = ShingleSets.of(
                    batch["text"].cast(pa.string()), self.shingle_words
                )
                tokens, doc_counts = sets.shared_tokens()
                yield pa.record_batch(
                    {"slot": shingles.frequency_slots(tokens), "holders": doc_counts}
                )

        counts = map_batches(
            texts.select("text"), count_shared_tokens, "slot bigint, holders bigint"
        )
        magnitude = log2(F.sum("holders")).cast("tinyint").alias("magnitude")
        table = (
            counts.groupBy(col("slot").cast("int").alias("slot"))
            .agg(magnitude)
            .toArrow()
        )
        frequencies = np.zeros(1 << shingles.SLOT_BITS, np.int8)
        frequencies[table["slot"].to_numpy()] = table["magnitude"].to_numpy()
        return frequencies

    def _describe(self, texts: DataFrame) -> DataFrame:
        frequencies = texts.sparkSession.sparkContext.broadcast(
            self._frequencies(texts)
        )

        def compute_signatures(text_batch: pa.Array) -> dict:
            sets = ShingleSets.of(text_batch, self.shingle_words)
            return {
                "size": sets.sizes,
                "digest": sets.digests(),
                "roots": sets.rarest(frequencies.value, self._threshold),
                "bitmap": sets.signatures(),
            }

        output_schema = "size bigint, digest binary, roots array<bigint>, bitmap binary"
        return map_texts(texts, compute_signatures, output_schema)

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id`` and ``root`` for sets with a candidate match after bitmap filtering."""
        postings = sets.select("set_id", explode("roots").alias("root"))
        trees = postings.groupBy("root").agg(
            count("*").alias("sets"),
            bit_xor(xxhash64("set_id")).alias("roll"),
        )
        # Near-duplicates share most of their roots, so deduplicate trees with identical members.
        distinct_trees = (
            trees.filter("sets > 1")
            .groupBy("sets", "roll")
            .agg(F.min("root").alias("root"))
        )
        distinct_trees = materialize(distinct_trees.drop("roll"), "trees")
        shared_postings = sparse_lookup_join(postings, distinct_trees, ["root"])
        # Each pair is compared in the size band of its smaller set.
        min_match_size = floor(col("size") * float(self._threshold))
        bands = sequence(_size_band(min_match_size), _size_band(col("size")))
        parts_per_set = greatest(
            lit(1 / PART_SETS), F.pow(2, col("band") + 1) / PART_BITMAP_BITS
        )
        members = (
            shared_postings.join(sets.select("set_id", "size", "bitmap"), "set_id")
            .withColumn("band", explode(bands))
            .withColumn("parts", ceil(col("sets") * least(parts_per_set, lit(1))))
        )
        members = materialize(members.drop("sets"), "members")
        return connect(members, self._tie_by_bitmaps, "a bigint, b bigint").toDF(
            "set_id", "root"
        )

    def _tie_by_bitmaps(self, cells: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(group_offsets(cells, "band")):
            rows = cells[start:end]
            width_bytes = (2 << rows["band"][0].as_py()) // 8
            data, offsets = arrays.to_byte_buffer(rows["bitmap"].cast(pa.binary()))
            chunks = data.view(np.uint64).reshape(-1, width_bytes // 8)
            folded_bitmaps = np.bitwise_or.reduceat(chunks, offsets[:-1] // width_bytes)
            tree_offsets, tree_pairs = plan_subtree_pairs(rows)
            forest = SignatureForest(
                folded_bitmaps, rows["size"].to_numpy(), tree_offsets
            )
            ids, id_indices = np.unique(rows["set_id"].to_numpy(), return_inverse=True)
            parents = np.arange(len(ids))
            for left, right in forest.candidates(tree_pairs, self._threshold):
                union_pairs(parents, id_indices[left], id_indices[right])
            is_child = ids != ids[parents]
            yield pa.record_batch({"a": ids[parents][is_child], "b": ids[is_child]})

    def _fetch(
        self, neighbourhoods: DataFrame, sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the members of each neighbourhood's tree with their ``tokens``."""
        candidates = neighbourhoods.join(
            sets.select("set_id", "size", "copies"), "set_id"
        )
        candidates = materialize(candidates, "neighbours")
        parts_needed = greatest(count("*") / PART_SETS, F.sum("size") / PART_TOKENS)
        part_counts = candidates.groupBy("root").agg(
            least(ceil(parts_needed), count("*")).alias("parts")
        )

        def tokenize(text_batch: pa.Array) -> dict:
            shingled = ShingleSets.of(text_batch, self.shingle_words)
            return {
                "size": shingled.sizes,
                "tokens": arrays.to_binary_array(shingled.tokens, shingled.bounds),
            }

        lookup = lookup_join(candidates.drop("size"), part_counts, ["root"])
        candidate_texts = sparse_lookup_join(
            texts.drop("row"), lookup, ["set_id"]
        ).distinct()
        members = map_texts(candidate_texts, tokenize, "size bigint, tokens binary")
        return materialize(members.withColumn("band", lit(0)), "members")

    def _links(self, members: DataFrame, count_links: bool) -> DataFrame:
        """Return ``set_id`` and ``component_id`` for each linked set.

        ``count_links`` adds ``links``, the number of matching rows with a different shingle set.
        """
        schema = "a bigint, b bigint, links bigint"
        if count_links:
            edges = materialize(
                traverse_all(members, self._check_cells, schema), "links"
            )
            counts = edges.groupBy(col("b").alias("node")).agg(
                F.sum("links").alias("links")
            )
            labels = compute_components(edges).join(counts, "node")
        else:
            labels = connect(members, self._check_cells, schema)
        component_ids = labels.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        linked = lookup_join(labels, component_ids, ["component"]).withColumnRenamed(
            "node", "set_id"
        )
        return materialize(linked.drop("component"), "linked")

    def _check_cells(self, cells: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cell_ranges = pairwise(group_offsets(cells, *CELL_KEYS))
        yield pa.concat_batches(
            [self._check_cell(cells[start:end]) for start, end in cell_ranges]
        )

    def _check_cell(self, cell: pa.RecordBatch) -> pa.RecordBatch:
        """Verify a cell's candidate pairs and return one row per linked set ``b``.

        ``a`` is the smallest set id in its component and ``links`` is its link count, both local
        to this cell.
        """
        data, offsets = arrays.to_byte_buffer(cell["tokens"].cast(pa.binary()))
        sets = ShingleSets(data.view(np.int64), offsets // 8)
        sizes = sets.sizes
        ids = cell["set_id"].to_numpy()
        row_counts = cell["copies"].to_numpy()
        width_bits = max(_FINE_BITS_PER_TOKEN << int(sizes.max()).bit_length(), 64)
        bitmaps = (
            sets.bitmaps(np.full(len(ids), width_bits))
            .view(np.uint64)
            .reshape(len(ids), -1)
        )
        tree_offsets, tree_pairs = plan_subtree_pairs(cell)
        exact_bitmaps = sets.exact_bitmaps()
        parents = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for left, right in SignatureForest(bitmaps, sizes, tree_offsets).candidates(
            tree_pairs, self._threshold
        ):
            overlap = count_common_bits(exact_bitmaps, left, right)
            is_match = meets_jaccard_threshold(
                overlap, sizes[left] + sizes[right], self._threshold
            )
            left, right = left[is_match], right[is_match]
            union_pairs(parents, left, right)
            np.add.at(link_counts, left, row_counts[right])
            np.add.at(link_counts, right, row_counts[left])
        min_ids = ids.copy()
        np.minimum.at(min_ids, parents, ids)
        return pa.record_batch(
            {"a": min_ids[parents], "b": ids, "links": link_counts}
        ).filter(link_counts > 0)


def _with_set_representatives(signatures: DataFrame) -> DataFrame:
    """Choose one representative row per distinct shingle set.

    Adds the set's row count (``copies``), its smallest id (``first_id``) and a flag marking the
    representative (``stands_for_set``).
    """
    is_linkable = (col("size") > 0) & col("set_id").isNotNull()
    keys = {
        "digest": when(is_linkable, col("digest")),
        "key": monotonically_increasing_id(),
    }
    keyed = materialize(signatures.withColumns(keys), "described")
    duplicate_groups = keyed.groupBy("digest").agg(
        F.min(struct("set_id", "key")).alias("first"), count("*").alias("copies")
    )
    duplicate_groups = materialize(duplicate_groups.filter("copies > 1"), "equals")
    annotated = sparse_lookup_join(
        keyed, duplicate_groups, ["digest"], "left"
    ).withColumns(
        {
            "first_id": coalesce("first.set_id", "set_id"),
            "copies": coalesce("copies", lit(1)),
            "stands_for_set": is_linkable
            & (col("key") == coalesce("first.key", "key")),
        }
    )
    return materialize(annotated.drop("digest", "key", "first"), "sets")


def _size_band(size: Column) -> Column:
    return greatest(length(F.bin(greatest(size - 1, lit(0)))), lit(shingles.MIN_BAND))
