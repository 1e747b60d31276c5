"""Near-duplicate clustering using bottom-k sketches with a single hash function.

1. Texts with identical shingle sets collapse into one node, whose sketch is the set's smallest hashes.
2. Each sketch value has a posting list. Similar sketches share most values, including one of their
   rarest, so a node is indexed only under its rarest values (prefix filtering).
3. Within a posting list, nodes whose sketches overlap enough are assigned to a tile of bounded size.
   One task estimates their similarity from the union's sketch and verifies it on the full sets.

Step 3 runs twice. The first pass compares only within small cells of two posting lists per node,
which connects large duplicate clusters at linear cost. The second pass covers every posting list in
full, but compares only nodes that are not yet connected. Posting lists are never truncated.

Sketches cannot distinguish a cluster's members from near misses just below the threshold. Nodes in
posting lists with many unconnected nodes are therefore reindexed by the rarest shingles of their
full sets. This filter is exact, and separates most near misses from the cluster and from each other
without generating candidate pairs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from beatbook.llm import sketches
from beatbook.llm.batches import text_udf
from beatbook.llm.corpus import doc_join_key, pack_and_join
from beatbook.llm.expressions import let
from beatbook.llm.sketches import SimilarityConfig
from beatbook.operators.components import connected_components
from beatbook.operators.joins import lookup_join, salted_join
from beatbook.operators.ordering import with_position
from beatbook.operators.sizing import shuffle_partitions
from beatbook.workspace import materialize

# Upper bounds on the expected number of nodes and shingles per cell.
_CELL_NODES = 256
_CELL_SHINGLES = 2**18
# A tile is expected to merge blocks from at most this many posting lists.
_TILE_LISTS = 32
_MEMBER = ("node", "doc", "component", "n_lists", "n_shingles", "spare", "signature")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size
    counts as one shingle; a text without words has none and matches nothing. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null, and ``kept`` indicates
    whether that is the row's own id. Rows that share an id are each evaluated on their own text.
    """
    rows = _with_leaders(docs, similarity)
    doc_id = col("doc.doc_id")
    leader_id = col("leader.doc_id")
    return rows.select(
        doc_id,
        "n_shingles",
        leader_id.alias("component_id"),
        doc_id.eqNullSafe(leader_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus all rows without words.

    Ties between rows with the same id, including exact duplicates, are broken by row content.
    """
    rows = _with_leaders(docs, similarity).filter("n_shingles > 0")
    doc_counts = rows.groupBy(
        "doc", (col("doc") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        doc_counts.filter("NOT leads OR count > 1").drop("count")
    )
    deduplicated = pack_and_join(
        docs, doc_join_key(), duplicate_keys, "left_anti"
    ).select("row")
    if not (duplicated_leaders := duplicate_keys.filter("leads")).isEmpty():
        leader_groups = (
            pack_and_join(docs, doc_join_key(), duplicated_leaders)
            .filter("leads")
            .groupBy("doc")
        )
        unique_leaders = leader_groups.agg(
            min_by("row", col("row").cast("string")).alias("row")
        )
        deduplicated = deduplicated.union(unique_leaders.select("row"))
    return deduplicated.select("row.*")


def _with_leaders(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` and ``n_shingles``, with its cluster's first ``doc`` as ``leader``."""
    sketch_udf = text_udf(
        partial(sketches.sketch_texts, similarity=similarity), sketches.SKETCH_TYPE
    )
    sketched = materialize(
        docs.select(doc_join_key(), sketch_udf("text").alias("set")).select(
            "doc", "set.*"
        )
    )
    distinct_sets = (
        sketched.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(struct(col("doc.doc_id").isNull().alias("nameless"), "doc")).alias(
                "first"
            ),
            count("*").alias("copies"),
            *(
                first(name).alias(name)
                for name in ("n_shingles", "sketch", "signature", "spare")
            ),
        )
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    singletons = nodes.withColumns({"doc": col("first.doc"), "component": col("node")})
    indexed_nodes = materialize(_with_rarest_values(singletons, "sketch", col("spare")))
    initial_components = connected_components(
        _links(docs, _assign_cells(indexed_nodes), similarity)
    )
    with_components = indexed_nodes.drop("component").join(
        initial_components, "node", "left"
    )
    indexed_nodes = materialize(
        with_components.withColumn("component", coalesce("component", "node"))
    )
    remaining_edges = _links(
        docs,
        _assign_blocks(_unresolved_postings(docs, indexed_nodes, similarity)),
        similarity,
    )
    labeled = nodes.join(
        connected_components(initial_components.union(remaining_edges)), "node", "left"
    )

    clustered = materialize(
        labeled.filter("copies > 1 OR component IS NOT NULL").select(
            "fingerprint", "first", coalesce("component", "node").alias("component")
        )
    )
    component_leaders = clustered.groupBy("component").agg(
        F.min("first")["doc"].alias("leader")
    )
    leaders = lookup_join(clustered, component_leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    doc_fingerprints = sketched.select("doc", "n_shingles", "fingerprint")
    joined = lookup_join(doc_fingerprints, leaders, ["fingerprint"], "left")
    return joined.select("doc", "n_shingles", coalesce("leader", "doc").alias("leader"))


def _with_rarest_values(nodes: DataFrame, values: str, spare: Column) -> DataFrame:
    """Return nodes that share one of their rarest ``values``, with those values as ``entries``.

    If a similar node lacks at most ``spare`` values, the rarest value that the two have in common
    is among the ``spare + 1`` rarest of each. ``n_shared`` counts all values shared with other nodes.
    """
    postings = nodes.select("node", explode(values).alias("value"))
    value_counts = postings.groupBy("value").agg(count("*").alias("holders"))
    shared_values = materialize(value_counts.filter("holders > 1"))
    # The number of shared values grows with the corpus, so they are never broadcast.
    shared_postings = salted_join(
        postings, shared_values, ["value"], left_rows="holders"
    )
    by_frequency = sort_array(collect_list(struct("holders", "value"))).alias("shared")
    node_metadata = nodes.select(
        *(name for name in _MEMBER if name != "n_lists"),
        F.size(values).alias("retained"),
    )
    joined = node_metadata.join(
        shared_postings.groupBy("node").agg(by_frequency), "node"
    )
    prefix_length = spare + 1 - (col("retained") - F.size("shared"))
    entries = F.slice("shared", 1, prefix_length.cast("int"))
    return joined.filter(prefix_length > 0).select(
        *node_metadata.drop("retained").columns,
        entries.alias("entries"),
        F.size(entries).alias("n_lists"),
        F.size("shared").alias("n_shared"),
    )


def _cell_load() -> Column:
    """Return the fraction of a cell's capacity that a node uses."""
    shingle_load = F.pow(2, ceil(log2("n_shingles"))) / _CELL_SHINGLES
    return least(greatest(shingle_load, lit(1 / _CELL_NODES)), lit(1.0))


def _assign_cells(indexed_nodes: DataFrame) -> DataFrame:
    """Hash each node into cells of two posting lists, as blocks that are compared internally."""

    def cell_key(entry: Column) -> Column:
        bucket = pmod(xxhash64("doc", entry.value), ceil(entry.holders * _cell_load()))
        return struct(entry.value, _cell_load(), bucket)

    smallest_two = F.slice(sort_array(transform("entries", cell_key)), 1, 2)
    by_cell = indexed_nodes.withColumn("cell", explode(smallest_two)).groupBy("cell")
    cells = by_cell.agg(collect_list(struct(*_MEMBER)).alias("probes"))
    return cells.filter("size(probes) > 1").selectExpr(
        "0L AS place", "probes", "probes AS targets"
    )


def _unresolved_postings(
    docs: DataFrame, indexed_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return postings that cover every pair of similar nodes that is not yet connected.

    A posting list with one row of blocks has linear cost. Larger lists are replaced with lists built
    from full shingle sets, unless that would cost even more, as for long texts with no rare shingles.
    """

    def estimate_cost(posting_lists: DataFrame) -> float:
        return posting_lists.agg(F.sum("work")).first()[0] or 0.0

    postings = _build_postings(indexed_nodes)
    posting_lists = _unresolved_posting_lists(postings)
    unresolved = lookup_join(postings, posting_lists, ["value"], stored=True)
    if not (large_list_cost := estimate_cost(posting_lists.filter("rows > 1"))):
        return unresolved

    large_list_members = materialize(
        unresolved.filter("rows > 1").select("member.*").distinct()
    )
    exact_postings = _full_set_postings(docs, large_list_members, similarity)
    exact_lists = _unresolved_posting_lists(exact_postings)
    if estimate_cost(exact_lists) >= large_list_cost:
        return unresolved
    n_lists = count("*").over(Window.partitionBy("member.node")).cast("int")
    reindexed = lookup_join(exact_postings, exact_lists, ["value"], stored=True)
    recounted = reindexed.withColumn(
        "member", col("member").withField("n_lists", n_lists)
    )
    return unresolved.filter("rows = 1").unionByName(recounted)


def _build_postings(indexed_nodes: DataFrame) -> DataFrame:
    """Explode entries into postings. ``remaining`` counts a node's shared values from this one on."""
    members = indexed_nodes.select(
        "n_shared",
        "entries",
        _cell_load().alias("bulk"),
        struct(*_MEMBER).alias("member"),
    )
    postings = members.select("*", posexplode("entries.value").alias("rarer", "value"))
    return postings.selectExpr(
        "value", "bulk", "member", "n_shared - rarer AS remaining"
    )


def _full_set_postings(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index the materialized ``members`` by each shingle that could be a similar pair's rarest.

    Such a pair has at most ``remaining`` shingles in common. This determines ``max_match_size``, the
    size of the largest set that could still be similar to the node.
    """
    percent = similarity.percent
    size = col("member.n_shingles")
    shingle_udf = text_udf(
        partial(sketches.shingle_lists, similarity=similarity), "array<long>"
    )
    shingle_sets = _with_texts(docs, members).select(
        *_MEMBER, shingle_udf("text").alias("shingles")
    )
    max_missing = floor(col("n_shingles") * (100 - percent) / 100)
    indexed_nodes = materialize(
        _with_rarest_values(materialize(shingle_sets), "shingles", max_missing)
    )

    max_match_size = floor(col("remaining") * (100 + percent) / percent) - size
    postings = _build_postings(indexed_nodes)
    bounds = postings.groupBy("value").agg(
        F.min(size).alias("least"), F.max(max_match_size).alias("most")
    )
    with_bounds = lookup_join(postings, bounds, ["value"])
    return with_bounds.filter(
        (max_match_size >= col("least")) & (size <= col("most"))
    ).drop("least", "most")


def _unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Materialize posting lists that span multiple components, with their block grid dimensions.

    Lists with identical members are deduplicated. ``work`` is the total load of a list's blocks.
    """

    def cell_count(load: Column) -> Column:
        # Round up to a power of two so a cluster's lists are partitioned alike and share tiles.
        return F.pow(2, ceil(log2(greatest(load, lit(1.0))))).cast("long")

    component_loads = postings.groupBy("value", "member.component").agg(
        F.sum("bulk").alias("bulk"), bit_xor(xxhash64("member.node")).alias("members")
    )
    total_load = F.sum("bulk")
    probe_load = F.sum("bulk") - F.max("bulk")
    posting_lists = component_loads.groupBy("value").agg(
        count("*").alias("components"),
        bit_xor("members").alias("members"),
        max_by("component", "bulk").alias("largest"),
        cell_count(probe_load).alias("rows"),
        cell_count(total_load).alias("columns"),
        (
            probe_load * cell_count(total_load) + total_load * cell_count(probe_load)
        ).alias("work"),
    )
    distinct_lists = posting_lists.filter("components > 1").dropDuplicates(
        ["components", "members"]
    )
    return materialize(distinct_lists.drop("components", "members"))


def _assign_blocks(unresolved: DataFrame) -> DataFrame:
    """Build blocks pairing each node outside a list's largest component with the entire list."""

    def replicate_side(
        nodes: DataFrame, hash_axis: str, replica_axis: str, output_col: str
    ) -> DataFrame:
        return nodes.select(
            *("value", "rows", "columns"),
            pmod(xxhash64("member.doc"), col(f"{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"{replica_axis}s") - 1)).alias(replica_axis),
            col("member").alias(output_col),
        )

    probes = replicate_side(
        unresolved.filter("member.component != largest"), "row", "column", "probes"
    )
    targets = replicate_side(unresolved, "column", "row", "targets")
    grid_key = xxhash64("rows", "columns", "row", "column").alias("place")
    combined = probes.unionByName(targets, True).select(
        "value", grid_key, "probes", "targets"
    )
    # Blocks are small in bytes but expensive to process, so the partitions must not be coalesced.
    by_block = combined.repartition(
        shuffle_partitions(combined), "value", "place"
    ).groupBy("value", "place")
    blocks = by_block.agg(
        *(collect_list(name).alias(name) for name in ("probes", "targets"))
    )
    non_empty = blocks.filter("size(probes) > 0 AND size(targets) > 0")
    salt = pmod("value", ceil(array_max("targets.n_lists") / _TILE_LISTS))
    return non_empty.select(xxhash64("place", salt).alias("place"), "probes", "targets")


def _links(
    docs: DataFrame, blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges within the blocks. Only texts with overlapping sketches are shuffled.

    Similar nodes co-occur in many posting lists. Blocks with the same ``place`` and anchor (the target
    in the most lists) merge into one tile, so a tile has no more blocks than one node has lists.
    """
    filter_overlapping = partial(sketches.overlapping, percent=similarity.percent)
    anchor = array_max(transform("targets", lambda x: struct(x.n_lists, x.node))).node
    candidates = blocks.mapInArrow(
        filter_overlapping, blocks.schema.toNullable()
    ).select(
        xxhash64("place", anchor).alias("tile"),
        transform(
            concat("probes", "targets"), lambda x: struct(x.node, x.component, x.doc)
        ).alias("members"),
    )
    # Sorting makes duplicates adjacent, so deduplicate by comparing with the previous member.
    distinct_members = let(
        sort_array(flatten(collect_list("members"))),
        lambda members: F.filter(
            members, lambda x, i: ~x.eqNullSafe(get(members, i - 1))
        ),
    )
    tiles = candidates.groupBy("tile").agg(distinct_members.alias("members"))
    return _verify_candidates(docs, tiles, similarity)


def _verify_candidates(
    docs: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Co-locate the texts of each tile's ``members`` and return edges between the similar ones.

    Tile sizes are skewed: most are tiny and a few are full. Tiles are assigned to tasks round-robin,
    largest first, because hash partitioning would put several full tiles in the same task.
    """
    ranked_tiles = with_position(tiles, [F.size("members").desc(), "tile"], "number")
    tile_members = ranked_tiles.select("number", inline("members")).toDF(
        "tile", "node", "component", "doc"
    )
    member_texts = _with_texts(docs, tile_members).drop("doc")

    n_tasks = shuffle_partitions(member_texts)
    assigned = member_texts.withColumn("task", (col("tile") % n_tasks).cast("int"))
    edges = (
        assigned.repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(
            lambda tile: sketches.find_verified_links(tile, similarity),
            "node long, component long",
        )
    )
    # Materialize so that each task does not hold a second Python worker for the next step.
    return materialize(edges)


def _with_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Join ``text`` onto the materialized ``members`` by ``doc``. No other text is shuffled."""
    keyed_docs = docs.select(doc_join_key(), "text")
    texts = lookup_join(
        keyed_docs, members.select("doc"), ["doc"], "left_semi", stored=True
    )
    return texts.dropDuplicates(["doc"]).join(members, "doc")
