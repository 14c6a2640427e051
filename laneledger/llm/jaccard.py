"""Jaccard similarity join and near-duplicate clustering over word n-grams.

Exact duplicates are first collapsed into one text. An LSH forest then finds candidate texts, which
are grouped into blocks of bounded size so that similar texts stay together. Each task processes a
tile (one block, or two blocks that share a forest node) and computes exact similarities from the
words themselves. A text is thus shuffled once per tile, and candidate pairs never become rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    Batches,
    document_key,
    map_batches,
    stored,
    text,
)
from laneledger.llm.groups import (
    connected_components,
    aggregate_groups,
    salted_join_groups,
    flag_candidate_rows,
    with_group_aggregates,
)
from laneledger.llm.lsh_forest import (
    build_forest,
    choose_search_depths,
    find_shared_nodes,
)
from laneledger.llm.shingles import (
    SimilarityConfig,
    compute_batch_signatures,
    summarize,
    verify_candidates,
)

# Target number of shingles and approximate maximum number of texts per block.
_BLOCK_SHINGLES = 1 << 18
_BLOCK_TEXTS = 512

# Number of a node's blocks compared with the same parent block in the first pass.
_FAN_OUT = 64

_NODE_KEY = ["tree", "prefix"]


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and number of matches (``n_links``).

    A cluster is a connected component of the similarity graph, identified by its smallest
    ``doc_id`` (nulls first). Repeated rows match like any other exact duplicates. Other columns are
    ignored. Counting visits every edge between distinct texts; tiles spread that work evenly.
    """
    search = _SimilaritySearch(docs, config)
    matches = search.summarize(search.tiles(search.meetings()))
    clusters = search.classes(matches, _find_components(matches))
    return clusters.select(
        "doc.doc_id", F.col("head.doc_id").alias("class_id"), "n_links"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Exact duplicates are represented by their smallest id. Unlike the clusters, this result can be
    quadratic in size.
    """
    search = _SimilaritySearch(docs, config)

    def compute_pairs(batches: Batches) -> Batches:
        for matches in verify_candidates(batches, config):
            ids = matches.members.field("doc_id")
            pair = {"one": ids.take(matches.one), "other": ids.take(matches.other)}
            yield pa.record_batch({**pair, "jaccard": matches.jaccard})

    tiles = search.tiles(search.meetings())
    return map_batches(
        tiles, compute_pairs, "one bigint, other bigint, jaccard double"
    ).select(
        F.sort_array(F.array("one", "other"))[0].alias("doc_id"),
        F.greatest("one", "other").alias("other_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, with its columns unchanged.

    Clusters are the same as in ``cluster_near_duplicates``, but redundant edges aren't searched
    for. Each node's blocks are first compared along a spanning tree, then only where texts from
    different clusters still share a node. The cost is thus linear in a near-duplicate group's size.
    """
    search = _SimilaritySearch(docs, config)
    spanning_pairs = search.spanning_meetings()
    matches = search.summarize(search.tiles(spanning_pairs))
    components = _find_components(matches)
    remaining_pairs = stored(search.open_meetings(components).subtract(spanning_pairs))
    if not remaining_pairs.isEmpty():
        matches = matches.union(
            search.summarize(search.tiles(remaining_pairs, alone=False))
        )
        components = _find_components(matches)

    clustered = stored(search.classes(matches, components).filter(F.col("n_links") > 0))
    flagged = flag_candidate_rows(
        docs.select(document_key(), F.struct("*").alias("row")), clustered, "doc"
    )
    duplicates = clustered.filter(F.col("doc") != F.col("head"))
    deduplicated = (
        flagged.filter("suspect")
        .dropDuplicates(["doc"])
        .join(duplicates, "doc", "left_anti")
    )
    return flagged.filter("NOT suspect").unionByName(deduplicated).select("row.*")


class _SimilaritySearch:
    """Materialized state of a similarity search: distinct texts, shared forest nodes and blocks."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig) -> None:
        depths = choose_search_depths(config.threshold, config.recall, config.trees)
        docs = docs.select(document_key(), text())
        self._similarity = config
        schema = f"doc {DOCUMENT_KEY_TYPE}, digest binary, shingles bigint, paths array<bigint>"
        signatures = map_batches(
            docs,
            lambda batches: (compute_batch_signatures(b, config) for b in batches),
            schema,
        )
        self._rows = stored(signatures)

        signature_aggs = (
            F.any_value(name).alias(name) for name in ("shingles", "paths")
        )
        texts = aggregate_groups(
            self._rows, ["digest"], F.min("doc").alias("doc"), *signature_aggs
        )
        self._texts = stored(
            texts.withColumn("text_id", F.monotonically_increasing_id())
        )
        leaves = stored(find_shared_nodes(build_forest(self._texts), depths))
        assignments = _assign_blocks(leaves, self._texts)
        self._leaves = leaves.join(assignments.select("text_id", "block"), "text_id")
        self._visits = stored(self._leaves.select(*_NODE_KEY, "block").distinct())

        member = F.struct("text_id", "doc.doc_id", "copies", "text")
        self._blocks = stored(
            flag_candidate_rows(docs, assignments, "doc")
            .filter("suspect")
            .join(assignments.hint("shuffle_hash"), "doc")
            .groupBy("block")
            .agg(F.collect_set(member).alias("members"))
        )

    def meetings(self) -> DataFrame:
        """Return all pairs of blocks that share a forest node, with ``block < other``."""
        return _build_block_pairs(self._visits, self._visits, _NODE_KEY)

    def spanning_meetings(self) -> DataFrame:
        """Return block pairs that form a spanning tree over each node's blocks."""
        position = (
            F.row_number().over(Window.partitionBy(_NODE_KEY).orderBy("block")) - 1
        )
        ranked = self._visits.withColumn("place", position)
        with_parent = ranked.withColumn(
            "place", F.floor((F.col("place") - 1) / _FAN_OUT)
        )
        return stored(_build_block_pairs(with_parent, ranked, [*_NODE_KEY, "place"]))

    def open_meetings(self, components: DataFrame) -> DataFrame:
        """Return block pairs that contain a text outside their shared node's largest component."""
        joined = self._leaves.join(
            components.toDF("text_id", "component"), "text_id", "left"
        )
        labelled = stored(
            joined.withColumn("component", F.coalesce("component", "text_id"))
        )
        node_stats = (
            labelled.groupBy(*_NODE_KEY, "component")
            .count()
            .groupBy(_NODE_KEY)
            .agg(
                F.sum("count").alias("group_size"),
                F.max_by("component", "count").alias("main"),
            )
        )
        with_stats = salted_join_groups(
            labelled, stored(node_stats), _NODE_KEY, "text_id"
        )
        unresolved = (
            with_stats.filter("component != main")
            .select(*_NODE_KEY, "block")
            .distinct()
        )
        return _build_block_pairs(unresolved, self._visits, _NODE_KEY)

    def tiles(self, block_pairs: DataFrame, alone: bool = True) -> DataFrame:
        """Build a ``(members, others)`` tile per block pair, plus one per block if ``alone``."""
        other_blocks = self._blocks.toDF("other", "others")
        joined = block_pairs.join(self._blocks, "block").join(other_blocks, "other")
        tiles = joined.repartition("block", "other").select("members", "others")
        return (
            tiles.union(self._blocks.select("members", F.lit(None))) if alone else tiles
        )

    def summarize(self, tiles: DataFrame) -> DataFrame:
        """Return each tile's matched texts as ``node``, smallest ``other`` and ``links`` count."""
        config = self._similarity

        def summarize_batches(batches: Batches) -> Batches:
            return map(summarize, verify_candidates(batches, config))

        return stored(
            map_batches(
                tiles, summarize_batches, "node bigint, other bigint, links bigint"
            )
        )

    def classes(self, matches: DataFrame, components: DataFrame) -> DataFrame:
        """Return each row's key ``doc``, its cluster's smallest key ``head`` and ``n_links`` found."""
        members = stored(
            matches.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
            .join(
                self._texts.select(F.col("text_id").alias("node"), "digest", "doc"),
                "node",
            )
        )
        clustered = with_group_aggregates(
            members, ["component"], "node", F.min("doc").alias("head")
        )
        joined = self._texts.join(
            clustered.select("digest", "head", "links"), "digest", "left"
        )
        text_clusters = joined.select(
            "digest",
            "group_size",
            F.coalesce("head", "doc").alias("head"),
            (F.col("group_size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        return salted_join_groups(
            self._rows.select("doc", "digest"), stored(text_clusters), ["digest"], "doc"
        )


def _find_components(matches: DataFrame) -> DataFrame:
    return connected_components(matches.filter("node != other").select("node", "other"))


def _build_block_pairs(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    pairs = left.join(right.withColumnRenamed("block", "other"), key).filter(
        "block != other"
    )
    ordered = pairs.select(F.least("block", "other"), F.greatest("block", "other"))
    return ordered.toDF("block", "other").distinct()


def _assign_blocks(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """Group candidate texts by the smallest ``text_id`` in their nodes, splitting large groups."""
    with_stats = with_group_aggregates(
        leaves, ["tree", "prefix"], "text_id", F.min("text_id").alias("least")
    )
    weight = F.greatest("shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_TEXTS)).alias(
        "weight"
    )
    candidates = stored(
        with_stats.filter(F.col("group_size") > 1)
        .groupBy("text_id")
        .agg(F.min("least").alias("leader"))
        .join(texts, "text_id")
        .select("text_id", "leader", "doc", F.col("group_size").alias("copies"), weight)
    )
    num_parts = F.ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("parts")
    block = F.struct("leader", F.pmod(F.xxhash64("doc"), F.col("parts")).alias("part"))
    with_parts = with_group_aggregates(candidates, ["leader"], "text_id", num_parts)
    return stored(with_parts.select("text_id", "doc", "copies", block.alias("block")))
