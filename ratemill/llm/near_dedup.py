"""Cluster near-duplicate documents with an inverted-index join on their MinHash signatures.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. A node is indexed under each coordinate-value pair of its signature. Two nodes are candidates if they collide in
   enough posting lists. With ``t`` collisions required, they must share a list other than their ``t - 1`` longest. The
   remaining lists are a node's *prefix*. Prefix filtering skips the long lists caused by boilerplate (Sarawagi and
   Kirpal 2004; Li et al. 2008).
3. Nodes with too many shingles that no other candidate has are pruned. This is exact and removes most boilerplate.
4. Lists are merged in *tiles* of bounded size, where every candidate is verified on the full shingle sets. A tile
   returns one label per node and never pairs.
5. Nodes are first compared within their ``home`` bucket (the smallest node in their prefix lists), which connects a
   near-duplicate cluster of any size in linear time. Then only the lists that still contain different labels are
   merged in full, so no link is missed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratemill.llm.components import find_connected_components
from ratemill.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    require_positive,
    temp_column_name,
    with_computed_columns,
    with_annotation,
)
from ratemill.llm.kernels.minhash import SimilarityConfig, link_tiles, sign_block
from ratemill.llm.steps import CheckpointManager
from ratemill.operators.skew import skew_join

# Fixed weight per node, added to its shingle count. It limits cells of short documents to about a thousand nodes.
NODE_WEIGHT = 512
CELL_WEIGHT = 1 << 19


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Return one row per document with its key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each connected component of linked documents is identified by its smallest ``doc_id``, and that document is kept.
    Words are split on ASCII whitespace, with A to Z lowercased. ``cell_weight`` is the approximate number of shingles
    on one side of a tile, and never changes the result.

    A text that is null or has no words is never linked, and neither is a row with a null id, which is kept and has no
    component. Duplicate rows count as one document and get the same result. No other input column is read or returned.
    """
    require_positive(cell_weight=cell_weight)
    with CheckpointManager("near-duplicates") as checkpoints:
        doc_digests, nodes, prefixes = _build_signature_index(
            checkpoints, documents, config
        )
        candidates = checkpoints.store(
            _with_shingles(nodes.join(prefixes, "node"), documents, config)
        )

        home_tiles = _build_home_tiles(
            checkpoints,
            _filter_linkable_nodes(checkpoints, candidates, config),
            cell_weight,
        )
        initial_roots = find_connected_components(
            checkpoints, _link_within_tiles(home_tiles, candidates, config)
        )
        labels = (
            home_tiles.select("node").distinct().join(initial_roots, "node", "left")
        )
        labels = labels.select("node", coalesce("root", "node").alias("label"))
        remaining_links = _link_within_tiles(
            _build_remaining_tiles(
                checkpoints, candidates.join(labels, "node"), cell_weight
            ),
            candidates,
            config,
        )
        components = checkpoints.store(
            _assign_component_ids(
                nodes,
                find_connected_components(
                    checkpoints, initial_roots.union(remaining_links)
                ),
            )
        )

        doc_components = doc_digests.join(components, "set_digest", "left")
        component_id = coalesce(when(_is_eligible(), col("component_id")), "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return checkpoints.result(
            doc_components.select(
                *DOCUMENT_KEY,
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that :func:`group_near_duplicates` keeps, unchanged."""
    duplicates = group_near_duplicates(documents, config).filter(~col("kept"))
    flag_col = temp_column_name()
    flagged = with_annotation(
        documents,
        duplicates.select(*DOCUMENT_KEY).distinct().withColumn("note", lit(True)),
        flag_col,
    )
    return flagged.filter(col(flag_col).isNull()).drop(flag_col)


def _is_eligible() -> Column:
    return col("doc_id").isNotNull() & (col("n_shingles") > 0)


def _build_signature_index(
    checkpoints: CheckpointManager, documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's shingle set digest, the nodes, and the candidates' prefixes.

    Signature checkpoints are released as early as possible.
    """
    keyed_texts = documents.select(*document_key(), "text")
    schema = "n_shingles bigint, set_digest binary, signature array<bigint>"
    with CheckpointManager("signatures") as node_checkpoints:
        with CheckpointManager("signatures") as doc_checkpoints:
            signatures = doc_checkpoints.store(
                with_computed_columns(
                    keyed_texts, schema, partial(sign_block, config)
                ).drop("text")
            )
            doc_digests = checkpoints.store(signatures.drop("signature"))
            nodes = node_checkpoints.store(
                _deduplicate_shingle_sets(signatures.filter(_is_eligible()))
            )
        return (
            doc_digests,
            checkpoints.store(nodes.drop("signature")),
            _prefixes(checkpoints, nodes, config),
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a unique ``node`` id and the key of its first document."""
    first_doc = F.min(struct(*DOCUMENT_KEY, "n_shingles", "signature"))
    shingle_sets = signatures.groupBy("set_digest").agg(first_doc.alias("first"))
    return shingle_sets.select(
        monotonically_increasing_id().alias("node"), "set_digest", "first.*"
    )


def _prefixes(
    checkpoints: CheckpointManager, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``prefix`` of each node that shares enough postings to be a candidate.

    Its ``home`` bucket is the smallest node id in any of its prefix lists.
    """
    postings = nodes.select("node", explode("signature").alias("posting"))
    posting_stats = postings.groupBy("posting").agg(
        count("*").alias("size"), F.min("node").alias("head")
    )
    shared_postings = checkpoints.store(posting_stats.filter(col("size") > 1))
    lists_by_size = sort_array(collect_list(struct("size", "posting", "head")))
    node_lists = (
        postings.join(shared_postings, "posting")
        .groupBy("node")
        .agg(lists_by_size.alias("lists"))
    )
    n_extra = F.size("lists") - config.min_collisions
    prefix = F.slice("lists", 1, n_extra + 1)
    home_bucket = array_min(prefix["head"]).alias("home")
    return checkpoints.store(
        node_lists.filter(n_extra >= 0).select(
            "node", prefix["posting"].alias("prefix"), home_bucket
        )
    )


def _with_shingles(
    nodes: DataFrame, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets and signatures for the few nodes that need them, as they are larger than their texts."""
    texts = nodes.join(
        select_keyed_texts(documents), list(DOCUMENT_KEY)
    ).dropDuplicates(list(DOCUMENT_KEY))
    candidates = with_computed_columns(
        texts,
        "signature array<bigint>, shingles array<bigint>",
        partial(sign_block, config),
    )
    return candidates.select(
        "node", "home", "n_shingles", "prefix", "signature", "shingles"
    )


def _filter_linkable_nodes(
    checkpoints: CheckpointManager, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the nodes that could reach the similarity threshold if one other node had all their shared shingles."""
    shingles = candidates.select("node", explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("owners"), F.min("node").alias("node")
    )
    unshared_counts = (
        shingle_counts.filter(col("owners") == 1)
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    node_stats = candidates.select("node", "home", "n_shingles").join(
        unshared_counts, "node", "left"
    )
    size = col("n_shingles")
    return checkpoints.store(
        node_stats.filter(
            100 * (size - zeroifnull("unshared")) >= config.percent * size
        )
    )


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + NODE_WEIGHT)


def _split_into_cells(
    nodes: DataFrame, keys: list[str], cell_weight: int, *extra_aggs: Column
) -> DataFrame:
    """Hash-partition each group of nodes into ``parts`` of bounded weight, and add ``extra_aggs`` over the group."""
    n_parts = least(ceil(_total_weight() / cell_weight), count("*"))
    groups = nodes.groupBy(*keys).agg(n_parts.alias("parts"), *extra_aggs)
    return skew_join(nodes, groups, keys).withColumn(
        "part", pmod(xxhash64("node"), col("parts"))
    )


def _build_home_tiles(
    checkpoints: CheckpointManager, nodes: DataFrame, cell_weight: int
) -> DataFrame:
    """Build a tile per part of each ``home`` bucket, replicating a few hub nodes to all parts to connect their labels.

    The node with the fewest shingles is a hub, since pages that share a template resemble it more than each other.
    """
    hubs = array(F.min("node"), F.max("node"), min_by("node", "n_shingles")).alias(
        "hubs"
    )
    is_hub = array_contains("hubs", col("node"))
    all_parts = sequence(lit(0), col("parts") - 1)
    assignments = _split_into_cells(nodes, ["home"], cell_weight, hubs).withColumns(
        {
            "part": explode(when(is_hub, all_parts).otherwise(array("part"))),
            "label": col("node"),
        }
    )
    return checkpoints.store(
        _assign_to_tile(assignments, struct("home", "part"), lit(True), lit(True))
    )


def _build_remaining_tiles(
    checkpoints: CheckpointManager, labelled_nodes: DataFrame, cell_weight: int
) -> DataFrame:
    """Build a tile for every pair of cells that have nodes with different labels in the same prefix list."""
    nodes = checkpoints.store(
        labelled_nodes.select("node", "label", "home", "n_shingles", "prefix")
    )
    postings = nodes.select("node", "label", explode("prefix").alias("posting"))
    mixed_label_lists = (
        postings.groupBy("posting")
        .agg(_common_label().alias("only"))
        .filter(col("only").isNull())
    )
    pending_postings = checkpoints.store(
        skew_join(postings, mixed_label_lists, ["posting"], "left_semi")
    )

    # A label with many nodes gets dedicated cells, which do not need to be compared with each other again.
    pending_nodes = nodes.drop("prefix").join(
        pending_postings.select("node").distinct(), "node"
    )
    label_sizes = pending_nodes.groupBy("label").agg(
        (2 * _total_weight() > cell_weight).alias("is_large")
    )
    group_key = when(col("is_large"), col("label")).otherwise(col("home"))
    pending_nodes = checkpoints.store(
        skew_join(pending_nodes, label_sizes, ["label"]).withColumn("group", group_key)
    )
    cell_id = xxhash64("is_large", "group", "part").alias("cell")
    cells = checkpoints.store(
        _split_into_cells(pending_nodes, ["is_large", "group"], cell_weight).select(
            "node", "label", cell_id
        )
    )

    cell_postings = pending_postings.join(cells.drop("label"), "node").groupBy(
        "posting", "cell"
    )
    pairs = _candidate_cell_pairs(
        checkpoints.store(
            cell_postings.agg(_common_label().alias("label"), count("*").alias("size"))
        )
    )
    sides = checkpoints.store(
        pairs.withColumn("cell", explode(array_distinct(array("posted", "probing"))))
    )
    is_build_side, is_probe_side = (
        col("cell") == col(side) for side in ("posted", "probing")
    )
    return _assign_to_tile(
        sides.join(cells, "cell"),
        struct("posted", "probing"),
        is_build_side,
        is_probe_side,
    )


def _candidate_cell_pairs(cell_postings: DataFrame) -> DataFrame:
    """Return the cell pairs to compare, skipping pairs where both cells hold only a posting list's dominant label."""
    largest = F.max(when(col("label").isNotNull(), struct("size", "label")))
    dominant_labels = cell_postings.groupBy("posting").agg(
        largest["label"].alias("lead")
    )
    non_dominant_cells = skew_join(cell_postings, dominant_labels, ["posting"]).filter(
        _may_differ("label", "lead")
    )
    other_cells = cell_postings.select(
        "posting", col("cell").alias("other_cell"), col("label").alias("other_label")
    )
    pairs = non_dominant_cells.join(other_cells, "posting").filter(
        _may_differ("label", "other_label")
    )
    cell_cols = "cell", "other_cell"
    return pairs.select(
        least(*cell_cols).alias("posted"), greatest(*cell_cols).alias("probing")
    ).distinct()


def _common_label() -> Column:
    """Return the label shared by all rows of a group, or null if they differ."""
    return when(F.min("label") == F.max("label"), F.min("label"))


def _may_differ(left_col: str, right_col: str) -> Column:
    return coalesce(col(left_col) != col(right_col), lit(True))


def _assign_to_tile(
    nodes: DataFrame, tile_key: Column, is_build_side: Column, is_probe_side: Column
) -> DataFrame:
    """Assign nodes to tiles by hashing ``tile_key``. A collision merges tiles, which can only find more true links."""
    return nodes.select(
        "node",
        "label",
        xxhash64(tile_key).alias("tile"),
        is_build_side.alias("is_posted"),
        is_probe_side.alias("probes"),
    )


def _link_within_tiles(
    assignments: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    tile_nodes = assignments.join(
        candidates.select("node", "prefix", "signature", "shingles"), "node"
    )
    tiles = tile_nodes.repartition("tile").sortWithinPartitions(
        "tile", "probes", desc("is_posted"), "node"
    )
    return tiles.mapInArrow(partial(link_tiles, config), "node bigint, label bigint")


def _assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    node_roots = nodes.select("node", "set_digest", "doc_id").join(
        roots, "node", "left"
    )
    node_roots = node_roots.withColumn("root", coalesce("root", "node"))
    component_ids = node_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(node_roots, component_ids, ["root"]).select(
        "set_digest", "component_id"
    )
