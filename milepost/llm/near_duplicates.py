"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates are never joined.
2. Each document is indexed under every (coordinate, value) token in its signature. Two signatures with T collisions
   must share a token outside the T - 1 most frequent of each, so only this prefix of short posting lists is merged.
3. Posting lists with the same minimum node form a neighbourhood, which is partitioned into tiles of bounded size.
   Within each tile, pairs with enough collisions are verified against their full shingle sets.
4. Already connected pairs are skipped, both within a tile and for entire tiles. A large cluster therefore costs
   about one comparison per document, and no step enumerates all pairs in a cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from milepost.llm.columns import document_key_columns, filter_by_key
from milepost.llm.kernels import apply_text_kernel
from milepost.llm.minhash import SHINGLES_TYPE, SKETCH_TYPE, MinHash
from milepost.operators.frames import alias_columns
from milepost.operators.graphs import connected_components
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize, materialize_job

# Nodes get one unit of weight per this many shingles, rounded up, to bound tile size in bytes as well as rows.
_SHINGLES_PER_WEIGHT = 1024
# Use larger blocks for cross-block comparison, since each node is replicated once per block.
_PAIRED_BLOCK_FACTOR = 4
# Up to this many blocks, pairing them is cheaper than first pruning nodes that cannot match. The result is the same.
_MAX_UNPRUNED_BLOCKS = 4


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash | None = None, block_nodes: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every input row.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased, and are never truncated.
    ``component_id`` is the minimum doc_id in the connected component, and the document with that id is flagged ``kept``.
    `block_nodes` controls the tile size and does not affect the result.

    Null texts and texts without words never match. Duplicate rows get the same result, while rows that share only
    an id are evaluated on their own texts. A null id is kept only if its component has no other id. Columns other
    than doc_id and text are ignored, and empty input returns no rows.
    """
    minhash = minhash or MinHash()

    def run_job() -> DataFrame:
        sketched = documents.select(
            *document_key_columns(),
            apply_text_kernel(minhash.sketch, "text", SKETCH_TYPE).alias("sketch")
        )
        row_no = monotonically_increasing_id().alias("row_no")
        sketches = materialize(
            sketched.select("doc_id", "text_hash", "sketch.*", row_no)
        )
        nodes = materialize(_deduplicate_shingle_sets(sketches))
        members = materialize(
            _build_neighbourhoods(
                _build_prefix_postings(sketches, nodes, minhash.min_collisions)
            )
        )
        texts = materialize(_get_member_texts(members, nodes, documents))
        return _flag_representatives(
            sketches, nodes, _find_components(members, texts, minhash, block_nodes)
        )

    return materialize_job(documents.sparkSession, run_job)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Keep one row per near-duplicate component, with all columns unchanged.

    If several rows share the id and text of a kept document, keep the one whose JSON representation sorts first.
    """
    key_counts = (
        find_near_duplicates(documents, minhash)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    affected_keys = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    unaffected_rows = filter_by_key(documents, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_rows
    duplicate_rows = filter_by_key(documents, duplicate_keys, "left_semi").select(
        *document_key_columns(), struct("*").alias("row")
    )
    deduplicated_rows = duplicate_rows.groupBy("doc_id", "text_hash").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected_rows.union(deduplicated_rows.select("row.*"))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set, with a representative document's key and the minimum doc_id as ``least_id``."""
    representative = F.min(
        struct(col("row_no").alias("node"), "doc_id", "text_hash", "n_shingles")
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(*alias_columns(example=representative, least_id=F.min("doc_id")))
    )
    return distinct_sets.select("set_digest", "example.*", "least_id")


def _build_prefix_postings(
    sketches: DataFrame, nodes: DataFrame, min_collisions: int
) -> DataFrame:
    """Return (``token``, ``node``, ``weight``) postings for each node's prefix, excluding tokens that occur only once."""
    postings = sketches.select(
        col("row_no").alias("node"), explode("signature").alias("token")
    )
    shared_tokens = materialize(postings.groupBy("token").count().filter("count > 1"))
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    node_tokens = (
        postings.join(shared_tokens, "token")
        .groupBy("node")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    prefix = F.slice("tokens", 1, size("tokens") - min_collisions + 1)
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT)
    eligible_nodes = node_tokens.filter(size("tokens") >= min_collisions).join(
        nodes, "node"
    )
    prefixes = materialize(
        eligible_nodes.select("node", *alias_columns(weight=weight, prefix=prefix))
    )
    return prefixes.select(explode("prefix").alias("token"), "node", "weight")


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Group posting lists by their minimum node (``owner``) and collect the ``tokens`` of each ``node`` per group."""
    token_stats = postings.groupBy("token").agg(
        F.min("node").alias("owner"), count("*").alias("length")
    )
    owners = materialize(token_stats.filter("length > 1").drop("length"))
    postings_with_owner = postings.join(owners, "token")
    return postings_with_owner.groupBy("owner", "node", "weight").agg(
        collect_list("token").alias("tokens")
    )


def _get_member_texts(
    members: DataFrame, nodes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each ``node`` that belongs to a neighbourhood."""
    member_nodes = nodes.join(members.select("node"), "node", "left_semi")
    lookup_keys = materialize(
        member_nodes.select("node", "doc_id", "text_hash").toDF(
            "node", "wanted_id", "wanted_hash"
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("wanted_id")) & (
        col("text_hash") == col("wanted_hash")
    )
    matched_documents = documents.select(*document_key_columns(), "text").join(
        broadcast_if_small(lookup_keys), join_condition
    )
    return matched_documents.select(
        "node", make_valid_utf8("text").alias("text")
    ).distinct()


def _find_components(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Find the ``component`` of each linked ``node``, comparing first within blocks and then across pairs of blocks."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(texts, "node").groupBy("owner", "home", "guest")
        return materialize(
            grouped.applyInArrow(
                lambda tile: minhash.links_in_tile(tile), "a bigint, b bigint"
            )
        )

    block_counts = members.groupBy("owner").agg(
        ceil(F.sum("weight") / block_nodes).alias("n_blocks")
    )
    multi_block_owners = broadcast_if_small(
        materialize(block_counts.filter("n_blocks > 1"))
    )
    intra_block_edges = find_edges(
        _build_single_block_tiles(
            members.join(multi_block_owners, "owner", "left").fillna({"n_blocks": 1})
        )
    )
    components = materialize(connected_components(intra_block_edges))
    if multi_block_owners.isEmpty():
        return components

    candidates = members.join(multi_block_owners, "owner", "left_semi").join(
        components, "node", "left"
    )
    candidates = materialize(
        candidates.withColumn("component", coalesce("component", "node"))
    )
    unresolved = _find_unresolved_neighbourhoods(
        candidates, block_nodes * _PAIRED_BLOCK_FACTOR
    )
    if not unresolved.filter(col("n_fringe") > _MAX_UNPRUNED_BLOCKS).isEmpty():
        candidates = materialize(
            _prune_low_overlap_nodes(
                candidates.join(unresolved, "owner", "left_semi"), texts, minhash
            )
        )
        unresolved = _find_unresolved_neighbourhoods(
            candidates, block_nodes * _PAIRED_BLOCK_FACTOR
        )
    cross_block_edges = find_edges(_block_pairs(candidates.join(unresolved, "owner")))
    return (
        components
        if cross_block_edges.isEmpty()
        else materialize(connected_components(cross_block_edges.union(components)))
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("owner", "node"), n_blocks)


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block. The owner is replicated to every block to connect its near duplicates."""
    n_blocks = col("n_blocks")
    owner_blocks = when(col("node") == col("owner"), sequence(lit(0), n_blocks - 1))
    assignments = members.withColumn(
        "home", explode(owner_blocks.otherwise(array(_assign_block(n_blocks))))
    )
    tile_columns = alias_columns(
        guest=col("home"), visiting=lit(False), component=col("node")
    )
    return assignments.select("owner", "home", "node", "tokens", *tile_columns)


def _prune_low_overlap_nodes(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop nodes that share too few shingles with other members to reach the similarity threshold.

    Short documents with common boilerplate collide often and would otherwise all be compared pairwise.
    """
    member_texts = texts.join(members.select("node"), "node", "left_semi")
    shingle_sets = member_texts.select(
        "node",
        apply_text_kernel(minhash.shingle_lists, "text", SHINGLES_TYPE).alias("set"),
    )
    shingles = shingle_sets.withColumn("size", size("set")).select(
        "node", "size", explode("set").alias("shingle")
    )
    aggregations = alias_columns(n=count("*"), node=F.min("node"), size=F.min("size"))
    unshared_shingles = shingles.groupBy("shingle").agg(*aggregations).filter("n = 1")
    has_low_overlap = 100 * (col("size") - col("count")) < minhash.min_percent * col(
        "size"
    )
    return members.join(
        unshared_shingles.groupBy("node", "size").count().filter(has_low_overlap),
        "node",
        "left_anti",
    )


def _find_unresolved_neighbourhoods(members: DataFrame, block_nodes: int) -> DataFrame:
    """Find neighbourhoods with multiple components, with the largest as ``core`` and block counts for it and the rest."""
    component_weights = members.groupBy("owner", "component").agg(
        F.sum("weight").alias("weight")
    )
    aggregations = alias_columns(
        core=F.max(struct("weight", "component"))["component"],
        n_core=ceil(F.max("weight") / block_nodes),
        n_fringe=ceil((F.sum("weight") - F.max("weight")) / block_nodes),
    )
    return broadcast_if_small(
        materialize(
            component_weights.groupBy("owner").agg(*aggregations).filter("n_fringe > 0")
        )
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build tiles covering every node pair in an unresolved neighbourhood, except pairs within its core component.

    Core blocks get the highest indices, so they pair with non-core blocks only as ``guest``, never as ``home``.
    """
    in_core = col("component") == col("core")
    n_core = col("n_core")
    n_fringe = col("n_fringe")
    block = when(in_core, n_fringe + _assign_block(n_core)).otherwise(
        _assign_block(n_fringe)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_fringe).otherwise(n_fringe + n_core) - 1
    )
    replicated_members = members.withColumn("partner", explode(partner_blocks))
    tile_columns = alias_columns(
        home=least(block, "partner"),
        guest=greatest(block, "partner"),
        visiting=block > col("partner"),
    )
    return replicated_members.select(
        "owner", "node", "tokens", "component", *tile_columns
    )


def _flag_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    min_ids = materialize(
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("linked_id"))
    )
    labelled_nodes = nodes.join(
        components.join(broadcast_if_small(min_ids), "component"), "node", "left"
    )
    component_ids = materialize(
        labelled_nodes.select(
            "set_digest", coalesce("linked_id", "least_id").alias("component_id")
        )
    )

    rows = sketches.drop("signature")
    empty_text_rows = rows.filter("n_shingles = 0").withColumn(
        "component_id", col("doc_id")
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    labelled_rows = rows.join(component_ids, "set_digest").unionByName(empty_text_rows)
    return labelled_rows.select(
        "doc_id", "n_shingles", "component_id", is_representative, "text_hash"
    )
