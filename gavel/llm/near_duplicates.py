"""Near-duplicate clustering with MinHash LSH, sequential Bayesian pruning, and exact verification.

Only connected components are needed, which avoids enumerating all pairs in an LSH bucket:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket has a pivot, and the buckets that share a pivot form its neighbourhood. Every member is compared with the
   pivot, which connects most documents in any duplicate group.
3. If a neighbourhood still spans several groups, the members outside its largest group are compared with all others,
   unless an exact bound rules them out. No edge needed for connectivity is lost, regardless of bucket size.

Comparisons run in tiles of bounded size. Each tile emits only a spanning forest, so it has fewer edges than documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gavel.llm.membership import filter_by_keys
from gavel.llm.minhash import PROFILE_TYPE, SKETCH_TYPE, MinHash
from gavel.llm.words import map_text_slices
from gavel.operators.graph import connected_components
from gavel.operators.skew import join_summary
from gavel.session import milestones, materialize_as_parquet

# Approximate number of shingles per tile side. A fixed overhead per document also bounds the document count.
TILE_SHINGLES = 1_000_000
DOCUMENT_WEIGHT = 2_000


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` (if the ids match).

    Text is split on ASCII whitespace, with A-Z lowercased. A null or blank text has no shingles and matches nothing,
    and a text shorter than the shingle length forms a single shingle. Rows that share an id are still compared by their
    own text. A null id becomes the ``component_id`` only if the group has no non-null id.
    """
    grouped = _assign_duplicate_groups(docs, minhash, id_column, text_column)
    return grouped.select(
        col("doc.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("root.id").alias("component_id"),
        expr("doc.id <=> root.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each group from :func:`near_duplicate_groups`."""
    grouped = _assign_duplicate_groups(docs, minhash, id_column, text_column)
    by_doc = grouped.groupBy("doc.id", "doc.key", expr("doc = root AS kept"))
    duplicates = materialize_as_parquet(by_doc.count().filter("NOT kept OR count > 1"))
    join_keys = {"id": col(id_column), "key": _row_key(id_column, text_column)}
    unaffected = filter_by_keys(docs, duplicates, join_keys, "anti")
    repeated_roots = duplicates.filter("kept")
    if repeated_roots.isEmpty():
        return unaffected
    deduplicated = (
        filter_by_keys(docs, repeated_roots, join_keys, "semi")
        .groupBy(join_keys["key"])
        .agg(first(struct("*")).alias("row"))
    )
    return unaffected.union(deduplicated.select("row.*"))


def _row_key(id_column: str, text_column: str) -> Column:
    return xxhash64(id_column, text_column)


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``doc`` (id and row key), shingle set ``size``, and ``root`` (the smallest doc in its group)."""
    id_fields = isnull(id_column).alias("unnamed"), col(id_column).alias("id")
    doc = struct(*id_fields, _row_key(id_column, text_column).alias("key"))
    texts = docs.select(doc.alias("doc"), col(text_column).alias("text"))
    sketched = texts.select(
        "doc",
        map_text_slices(minhash.sketches, col("text"), SKETCH_TYPE).alias("sketch"),
    )
    sketches = materialize_as_parquet(sketched.select("doc", "sketch.*"))
    by_digest = sketches.filter("size > 0").groupBy("digest", "size", "signature")
    with milestones() as milestone:
        distinct_sets = materialize_as_parquet(
            by_digest.agg(F.min("doc").alias("doc"), count("*").alias("copies"))
        )
        groups = _cluster_distinct_sets(
            texts, distinct_sets.selectExpr("doc.key", "*"), minhash
        )
        duplicates = distinct_sets.join(
            groups, col("doc") == col("node"), "left"
        ).filter("copies > 1 OR root IS NOT NULL")
        roots = milestone(
            duplicates.selectExpr("digest", "copies", "coalesce(root, doc) AS root")
        )
    digests = sketches.drop("signature")
    joined = join_summary(
        digests.filter("size > 0"), roots, ["digest"], "copies", "left"
    )
    all_docs = joined.unionByName(digests.filter("size = 0"), allowMissingColumns=True)
    return all_docs.selectExpr("doc", "size", "coalesce(root, doc) AS root")


def _cluster_distinct_sets(
    texts: DataFrame, distinct_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Cluster the distinct shingle sets and return ``node`` and ``root`` for every non-root member."""
    members = materialize_as_parquet(_build_neighbourhoods(distinct_sets, minhash))
    n_members = members.count()
    member_texts = filter_by_keys(
        texts, members, {"key": col("doc.key")}, "semi"
    ).dropDuplicates(["doc"])
    profiled = member_texts.select(
        "doc",
        map_text_slices(minhash.profiles, col("text"), PROFILE_TYPE).alias("profile"),
    )
    profiles = materialize_as_parquet(profiled.select("doc.key", "doc", "profile.*"))

    pivot_candidates = members.selectExpr(
        "*", "key AS group", "key = pivot AS is_probe", "size AS reach"
    )
    groups = connected_components(
        _find_similar_pairs(pivot_candidates, n_members, profiles, minhash)
    )

    non_pivots = members.filter("key != pivot").join(
        groups.selectExpr("node.key", "root.key AS group"), "key", "left"
    )
    unresolved = materialize_as_parquet(
        _get_unresolved_members(
            non_pivots.withColumn("group", coalesce("group", "key")), n_members
        )
    )
    if unresolved.isEmpty():
        return groups
    candidates = materialize_as_parquet(
        _prune_by_max_overlap(unresolved, profiles, minhash)
    )
    new_edges = materialize_as_parquet(
        _find_similar_pairs(candidates, n_members, profiles, minhash)
    )
    return (
        groups if new_edges.isEmpty() else connected_components(groups.union(new_edges))
    )


def _build_neighbourhoods(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Map bucket members to their bucket's ``pivot``: the member with the most copies, which tends to be central."""
    bands = distinct_sets.select(
        "*", explode(sequence(lit(0), lit(minhash.n_bands - 1))).alias("band")
    )
    band_values = col("signature").substr(
        col("band") * minhash.band_bytes + 1, lit(minhash.band_bytes)
    )
    bucketed = bands.withColumn("bucket", xxhash64("band", band_values))
    priority = "shiftleft(least(copies, 65535), 47) | shiftrightunsigned(key, 17)"
    buckets = bucketed.groupBy("bucket").agg(
        count("*").alias("n"), expr(f"max_by(key, {priority}) AS pivot")
    )
    shared_buckets = materialize_as_parquet(buckets.filter("n > 1"))
    members = join_summary(
        bucketed.select("bucket", "key", "size"), shared_buckets, ["bucket"], "n"
    )
    return members.select("pivot", "key", "size").distinct()


def _get_unresolved_members(members: DataFrame, n_members: int) -> DataFrame:
    """Return members of neighbourhoods that span several groups, marking those outside the largest group as probes."""
    group_stats = members.groupBy("pivot", "group").agg(
        count("*").alias("part"), F.min("size").alias("smallest")
    )
    neighbourhoods = group_stats.groupBy("pivot").agg(
        expr("sum(part) AS n"),
        expr("max(struct(part, group)) AS largest"),
        expr("min(smallest) AS smallest"),
    )
    unresolved = join_summary(
        members,
        neighbourhoods.filter("n > largest.part"),
        ["pivot"],
        "n",
        n_keys=n_members,
    )
    return unresolved.selectExpr(
        "pivot",
        "key",
        "size",
        "group",
        "smallest",
        "group != largest.group AS is_probe",
    )


def _prune_by_max_overlap(
    members: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add ``reach``, an upper bound on shingle overlap, and drop members that cannot match in their neighbourhood.

    Shingles unique to one member cannot contribute to an overlap. This prunes, in linear time, the many documents that
    collide only on boilerplate, as well as heavily edited copies.
    """
    shingles = profiles.join(members, "key", "semi").select(
        "key", explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("key").alias("key"), count("*").alias("owners")
    )
    unique_counts = (
        doc_frequencies.filter("owners = 1")
        .groupBy("key")
        .agg(count("*").alias("private"))
    )
    bounded = members.join(unique_counts, "key", "left").withColumn(
        "reach", expr("size - zeroifnull(private)")
    )
    return bounded.filter(
        minhash.reaches(col("reach"), col("size"), greatest("smallest", "reach"))
    )


def _find_similar_pairs(
    members: DataFrame, n_members: int, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find similarity edges between each neighbourhood's probes (tile rows) and all of its members (tile columns)."""
    weight = f"(size + {DOCUMENT_WEIGHT}) / {TILE_SHINGLES}"
    layouts = members.groupBy("pivot").agg(
        expr("count(*) AS n"),
        expr(f"ceil(sum({weight}) FILTER (WHERE is_probe)) AS n_rows"),
        expr(f"ceil(sum({weight})) AS n_columns"),
    )
    with_layout = join_summary(
        members,
        layouts.filter("n > 1 AND n_rows > 0"),
        ["pivot"],
        "n",
        n_keys=n_members,
    )
    as_column = "i -> struct(i AS tile_row, pmod(key, n_columns) AS tile_column, false AS is_row)"
    as_row = (
        "j -> struct(pmod(key, n_rows) AS tile_row, j AS tile_column, true AS is_row)"
    )
    tile_assignments = f"""concat(transform(sequence(0, n_rows - 1), {as_column}),
                        if(is_probe, transform(sequence(0, n_columns - 1), {as_row}), array()))"""
    tiles = with_layout.join(profiles, "key").selectExpr(
        "*", f"inline({tile_assignments})"
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        columns = "group", "size", "reach", "is_probe", "is_row"
        group, size, max_overlap, is_probe, is_row = (
            tile[name].to_numpy() for name in columns
        )
        right, left = (
            grid.ravel()
            for grid in np.meshgrid(np.flatnonzero(~is_row), np.flatnonzero(is_row))
        )
        is_canonical = ~is_probe[right] | (group[left] < group[right])
        is_candidate = is_canonical & minhash.reaches(
            np.minimum(max_overlap[left], max_overlap[right]), size[left], size[right]
        )
        left, right = minhash.spanning_links(
            tile, group, left[is_candidate], right[is_candidate]
        ).T
        return pa.table(
            {"one": tile["doc"].take(left), "other": tile["doc"].take(right)}
        )

    doc_type = profiles.schema["doc"].dataType
    edge_schema = StructType().add("one", doc_type).add("other", doc_type)
    return tiles.groupBy("pivot", "tile_row", "tile_column").applyInArrow(
        find_tile_edges, edge_schema
    )
