"""Jaccard similarity self-join: similar pairs, connected components and deduplication."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.frames import alias_columns, unique_column_name
from pricetide.llm.columns import text_column
from pricetide.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    compute_star_edges,
)
from pricetide.llm.jaccard.index import index_texts, text_digest
from pricetide.llm.jaccard.settings import JoinSettings
from pricetide.llm.jaccard.verify import (
    LINKS_SCHEMA,
    build_candidate_groups,
    paired_slice_tiles,
    single_slice_tiles,
    slice_count,
    find_tile_links,
    verify_tiles,
)
from pricetide.operators.joins import join_dimension, salted_join
from pricetide.workspace import materialize_as_table


def _row_key(digest: Column) -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.concat(digest, doc_id.cast("binary"))


def _with_root(
    df: DataFrame, node_col: str, roots: DataFrame, root_col: str
) -> DataFrame:
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


class JaccardJoin:
    """Similarity self-join of `documents` (`doc_id`, `text`). Materializes its index on creation.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of
    distinct shingles; a text shorter than the shingle width forms a single shingle. Two documents
    are linked if their intersection is at least `min_percent` of their union. There are no false
    negatives. Shingles are compared by 64-bit hashes.

    A null or wordless text has an empty set and matches nothing, not even its duplicates. Every row
    is a document, even if its `doc_id` is null or duplicated. Other columns do not affect matching.
    """

    def __init__(
        self, documents: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        self.documents = documents
        self.settings = settings
        metadata_cols = alias_columns(
            digest=text_digest(), bytes=F.octet_length(text_column())
        )
        self._rows = materialize_as_table(
            documents.select("doc_id", *metadata_cols), "text_digests"
        )
        (text_bytes,) = self._rows.agg(F.sum("bytes")).first()
        self._index = index_texts(documents, text_bytes or 0, settings)
        self._groups = build_candidate_groups(self._index)

    def members(self) -> DataFrame:
        """Return each row's `doc_id`, `text_id` (shared by exact duplicates) and `n_shingles`."""
        texts = self._index.select(
            "digest", "text_id", F.col("size").alias("n_shingles")
        )
        return salted_join(self._rows, texts, ["digest"]).select(
            "doc_id", "text_id", "n_shingles"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts: ids `left` < `right`, `n_common`, `n_union`.

        The number of pairs is quadratic in the size of a near-duplicate group. Use `components` if
        only the groups are needed.
        """
        settings = self.settings
        tiles = paired_slice_tiles(
            self._groups.withColumn("is_open", F.lit(True)), settings
        )
        verified_links = verify_tiles(
            tiles,
            self._index,
            lambda tile: find_tile_links(tile, settings),
            LINKS_SCHEMA,
        )
        return verified_links.distinct()

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` and `component_size`.

        Rows are grouped into connected components of the similarity graph. A component's id is its
        smallest `doc_id`, and is null only if every `doc_id` in it is null.
        """
        rows = self._rooted_rows()
        component_stats = (
            rows.where(F.col("size") > 0)
            .groupBy("root")
            .agg(*alias_columns(smallest=F.min("doc_id"), rows=F.count("*")))
            .where(F.col("rows") > 1)
        )
        return salted_join(rows, component_stats, ["root"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("smallest", "doc_id").alias("component_id"),
            F.coalesce("rows", F.lit(1)).alias("component_size"),
        )

    def representatives(self) -> DataFrame:
        """Return the row with the smallest `doc_id` in each component, with all input columns.

        Null ids sort last, and ties are broken by the smaller text digest. Rows with the same id
        and text are deduplicated.
        """
        rows = self._rooted_rows()
        key_col = unique_column_name("row_key", self.documents)
        row_key = _row_key(F.col("digest"))
        first_key = F.min_by(
            row_key, F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
        )
        component_keys = (
            rows.where(F.col("size") > 0)
            .groupBy("root")
            .agg(first_key.alias(key_col))
            .select(key_col)
        )
        empty_text_keys = (
            rows.where(F.col("size") == 0).select(row_key.alias(key_col)).distinct()
        )
        return (
            self.documents.withColumn(key_col, _row_key(text_digest()))
            .dropDuplicates([key_col])
            .join(component_keys.unionByName(empty_text_keys), key_col, "left_semi")
            .drop(key_col)
        )

    def _rooted_rows(self) -> DataFrame:
        """Return each row with its set `size` and `root`, the smallest text id in its component."""
        texts = _with_root(self._index, "text_id", self._roots(), "root")
        rows_with_root = salted_join(
            self._rows, texts.select("digest", "size", "root"), ["digest"]
        )
        return materialize_as_table(rows_with_root.drop("bytes"), "rooted_rows")

    def _roots(self) -> DataFrame:
        """Compute components of the distinct texts, skipping pairs already known to be connected.

        The first pass compares texts within each slice and against the hub. This fully resolves
        single-slice groups and connects most of a large group to its hub. The second pass compares
        only the members still disconnected from the hub against the other slices.
        """
        num_slices = slice_count(F.lit(True), self.settings).alias("slices")
        large_groups = materialize_as_table(
            self._groups.groupBy("hub").agg(num_slices).where(F.col("slices") > 1),
            "large_groups",
        )
        sliced_groups = join_dimension(
            self._groups, large_groups, ["hub"], "left"
        ).fillna({"slices": 1})
        roots = connected_components(
            self._spanning_edges(single_slice_tiles(sliced_groups))
        )
        if large_groups.isEmpty():
            return roots

        members = _with_root(
            sliced_groups.where(F.col("slices") > 1), "text_id", roots, "root"
        )
        hub_roots = materialize_as_table(
            _with_root(large_groups, "hub", roots, "hub_root"), "hub_roots"
        )
        members = materialize_as_table(
            join_dimension(members, hub_roots.drop("slices"), ["hub"]).select(
                "hub",
                "text_id",
                "size",
                (F.col("root") != F.col("hub_root")).alias("is_open"),
            ),
            "open_members",
        )
        if members.where("is_open").isEmpty():
            return roots
        extra_edges = self._spanning_edges(paired_slice_tiles(members, self.settings))
        return connected_components(roots.unionByName(extra_edges))

    def _spanning_edges(self, tiles: DataFrame) -> DataFrame:
        settings = self.settings

        def compute_tile_edges(tile: pa.Table) -> pa.Table:
            links = find_tile_links(tile, settings)
            return compute_star_edges(
                links["left"].to_numpy(), links["right"].to_numpy()
            )

        return verify_tiles(tiles, self._index, compute_tile_edges, EDGES_SCHEMA)
