"""Near-duplicate detection using tensored MinHash LSH with exact Jaccard verification.

Documents with identical shingle sets are deduplicated into one *node*. Nodes that share a table key
form a *bucket*. Instead of enumerating all pairs in a bucket, each member is verified against the
most central one, which resolves a cluster of near duplicates with one comparison per member.

Some buckets still span several connected components after that, for example when documents quote
the same passage. Their members are rebucketed by their rarest shingles (prefix filtering), at least
one of which any matching pair must share. They are then compared with a growing number of *pivots*
until every candidate pair has been checked.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.llm.columns import deterministic_uniform
from transitloom.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    Annotated,
    select_with_document_key,
)
from transitloom.llm.minhash import (
    TensoredMinHash,
    table_keys,
    symmetric_difference_lower_bound,
)
from transitloom.llm.stars import contract_to_stars
from transitloom.operators.common.graphs import connected_components
from transitloom.operators.common.keys import first_per_key
from transitloom.sources.scratch import materialize, materialize_job

_MEMBER_COLUMNS = ["key", "node", "n_shingles", "centrality"]
_PIVOT_GROWTH = 16


def near_duplicate_groups(
    docs: DataFrame, method: TensoredMinHash | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    uses its full word sequence as its only shingle. Null or blank text has no shingles, matches
    nothing and is kept. Texts are shingled without truncation.

    Exactly one row per component is kept, the one with the smallest id, even if rows or ids are
    duplicated. Null ids sort last; a component with only null ids has a null ``component_id``.
    Empty input produces empty output.
    """
    groups = _annotate(docs, method or TensoredMinHash())
    is_kept = groups["leads"] & (groups.copy_number == 0)
    return groups.with_columns("n_shingles", "component_id", kept=is_kept)


def drop_near_duplicates(
    docs: DataFrame, method: TensoredMinHash | None = None
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, preserving the input schema."""
    groups = _annotate(docs, method or TensoredMinHash())
    return groups.where(groups["leads"] & (groups.copy_number == 0))


def _annotate(docs: DataFrame, method: TensoredMinHash) -> Annotated:
    def find_groups() -> DataFrame:
        sketched_docs = select_with_document_key(docs, method.sketch().alias("sketch"))
        sketches = materialize(sketched_docs.select(*DOCUMENT_KEY, "sketch.*"))
        non_empty_sketches = sketches.where(col("n_shingles") > 0)
        nodes = materialize(first_per_key(non_empty_sketches, ["node"], *DOCUMENT_KEY))
        return _assign_component_ids(
            sketches, nodes, _find_components(docs, nodes, method)
        )

    return Annotated.by_table(docs, materialize_job(docs.sparkSession, find_groups))


def _find_components(
    docs: DataFrame, nodes: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that shares a bucket with another."""
    initial_columns = {
        "component": col("node"),
        "shareable": col("n_shingles"),
        "parity": lit(None).cast("array<bigint>"),
    }
    members = _materialize_unresolved_members(
        _bucket_members(nodes).withColumns(initial_columns), method
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        *DOCUMENT_KEY, "node"
    )
    texts = (
        select_with_document_key(docs, "text")
        .join(candidate_nodes, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    shingle_sets = materialize(
        texts.select("node", method.shingles().alias("set")).select("node", "set.*")
    )

    components = shingle_sets.select("node", col("node").alias("component"))
    n_pivots = 0
    while not members.isEmpty():
        edges = _verified(_pivot_pairs(members, n_pivots, method), shingle_sets, method)
        components = _merge_components(components, edges)
        all_pairs_checked = (col("bucket_size") == 2) | (col("outsiders") <= n_pivots)
        unresolved = members.where(~all_pairs_checked).drop("component")
        members = _materialize_unresolved_members(
            unresolved.join(components, "node"), method
        )
        if not n_pivots:
            members = _materialize_unresolved_members(
                _rebucket_by_rare_shingles(members, shingle_sets, method), method
            )
        n_pivots = max(n_pivots, 1) * _PIVOT_GROWTH
    return components


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and table key, skipping half keys that are unique to one node.

    Most documents have no near duplicates, so their table keys are never generated. A node's
    ``centrality`` is the sum of the node counts of its shared half keys, plus a fractional
    tiebreaker.
    """
    half_keys = nodes.select("node", "n_shingles", explode("half_keys").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().where(col("count") > 1)
    candidate_nodes = (
        half_keys.join(with_partitioning_barrier(shared_half_keys), "half")
        .groupBy("node", "n_shingles")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("agreeing"),
        )
        .where(F.size("halves") > 1)
        .withColumn(
            "centrality", col("agreeing") + deterministic_uniform("centrality", "node")
        )
    )
    members = materialize(candidate_nodes).withColumn(
        "key", explode(table_keys(col("halves")))
    )
    return members.select(_MEMBER_COLUMNS)


def _materialize_unresolved_members(
    members: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Materialize the members that could still match another component in their bucket.

    ``shareable`` is an upper bound on a member's shingle overlap with any node it first collides
    with in this bucket. ``outsiders`` counts the members outside the bucket's largest component;
    every unchecked pair includes at least one of them.
    """
    component_hash = xxhash64("component")
    component_stats = members.groupBy("key", component_hash.alias("faction")).agg(
        count("*").alias("size"),
        F.max("centrality").alias("centre"),
        F.min("n_shingles").alias("smallest"),
    )
    bucket_stats = component_stats.groupBy("key").agg(
        F.sum("size").alias("bucket_size"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        max_by(
            "faction", col("size") + deterministic_uniform("largest", "faction")
        ).alias("largest"),
        F.max("centre").alias("centre"),
        F.min("smallest").alias("smallest"),
    )
    max_overlap = col("shareable")
    best_match_size = greatest("smallest", "shareable")
    return materialize(
        members.select(*_MEMBER_COLUMNS, "component", "shareable", "parity")
        .join(
            with_partitioning_barrier(bucket_stats.where(col("outsiders") > 0)), "key"
        )
        .where(method.is_link(max_overlap, col("n_shingles"), best_match_size))
        .withColumn("is_outsider", component_hash != col("largest"))
        .drop("smallest", "largest")
    )


def _pivot_pairs(
    members: DataFrame, n_pivots: int, method: TensoredMinHash
) -> DataFrame:
    """Generate candidate pairs by joining each member to its bucket's pivots.

    The pivots are the most central member and about ``n_pivots`` members sampled from outside the
    largest component.
    """
    is_sampled = col("is_outsider") & (
        deterministic_uniform("pivot", "node") * col("outsiders") < n_pivots
    )
    pivots = members.where(is_sampled | (col("centrality") == col("centre")))
    sizes = col("member.n_shingles"), col("pivot.n_shingles")
    min_difference = symmetric_difference_lower_bound(
        col("member.parity"), col("pivot.parity")
    )
    max_overlap = least(
        "member.shareable",
        "pivot.shareable",
        shiftright(sum(sizes) - min_difference, 1),
    )
    return (
        members.alias("member")
        .join(pivots.alias("pivot"), "key")
        .where(col("member.component") != col("pivot.component"))
        .where(method.is_link(max_overlap, *sizes))
        .select("member.node", "pivot.node", "member.component", "pivot.component")
        .toDF("node", "pivot", "a", "b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Return component edges ``(a, b)`` for the pairs that pass an exact Jaccard check."""
    shingle_sets = shingle_sets.select("node", "shingles")
    overlap = F.size(array_intersect("shingles", "pivot_shingles"))
    return (
        pairs.join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .join(shingle_sets, "node")
        .where(method.is_link(overlap, F.size("shingles"), F.size("pivot_shingles")))
        .select("a", "b")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    merged = connected_components(
        components.toDF("member", "node"), contract_to_stars(edges)
    )
    return merged.select(col("member").alias("node"), col("leader").alias("component"))


def _rebucket_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, method: TensoredMinHash
) -> DataFrame:
    """Rebucket nodes by each shingle that could be the rarest one shared by a matching pair.

    ``shareable`` counts that shingle and all of the node's more frequent ones, and must be large
    enough to meet the threshold. ``centrality`` is recomputed to favor the node with the most
    frequent shingles, which is the source document of a near-duplicate cluster.
    """
    nodes = members.select("node", "n_shingles", "component").distinct()
    nodes = materialize(nodes.join(shingle_sets, "node"))
    occurrences = nodes.select("node", explode("shingles").alias("key"))
    shared_shingles = occurrences.groupBy("key").count().where(col("count") > 1)
    node_window = Window.partitionBy("node")
    ranked = occurrences.join(with_partitioning_barrier(shared_shingles), "key").select(
        "key",
        "node",
        row_number().over(node_window.orderBy(desc("count"), "key")).alias("shareable"),
        F.sum("count").over(node_window).alias("agreeing"),
    )
    max_overlap = col("shareable")
    size = col("n_shingles")
    return materialize(
        ranked.join(nodes, "node")
        .where(method.is_link(max_overlap, size, max_overlap))
        .withColumn(
            "centrality",
            (col("agreeing") + deterministic_uniform("centrality", "node")) / size,
        )
        .drop("agreeing", "shingles")
    )


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document the id of its component's representative.

    The representative is the document with the smallest key, and is flagged by ``leads``.
    """
    document_key = struct(*DOCUMENT_KEY)
    node_components = nodes.join(components, "node", "left").select(
        coalesce("component", "node").alias("component"),
        "node",
        document_key.alias("first"),
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("first")
    )
    node_representatives = node_components.drop("first").join(
        with_partitioning_barrier(representatives), "component"
    )
    representative_key = coalesce("first", document_key)
    return (
        sketches.select(*DOCUMENT_KEY, "node", "n_shingles")
        .distinct()
        .join(node_representatives, "node", "left")
        .select(
            *DOCUMENT_KEY,
            "n_shingles",
            nullif(representative_key["sort_id"], lit(NULL_ID_SENTINEL)).alias(
                "component_id"
            ),
            (representative_key == document_key).alias("leads"),
        )
    )
