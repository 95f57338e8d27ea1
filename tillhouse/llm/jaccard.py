"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group stores the union of its members' shingles as its
tokens. A document's overlap with that union is an upper bound on its overlap with any member, so
groups below the threshold are pruned (Li, Yu and Koudas, "LES3", VLDB 2021). The steps are:

1. Count all shingles. Shingles unique to one document cannot overlap and are excluded from the
   matrix, as are documents with too many unique shingles to reach the threshold.
2. Deduplicate documents with the same size and shared shingles, such as exact copies, to one
   representative.
3. Group the representatives by MinHash, split oversized groups, and store the unions.
4. Probe the sparse matrix with each member's rarest tokens to find candidate groups.
5. Apply the upper bound and verify the remaining candidates. Each verified pair of groups yields
   edge counts and a spanning forest, one row per linked member, rather than the matching pairs.

A large cluster of near-duplicates spans many groups that are all candidates for each other. When
only components are needed, each of those groups is first compared with a single hub group, and
members connected that way are not compared again.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    checkpoint,
    checkpoint_result,
    select_document_texts,
    exclude_documents,
)
from tillhouse.llm.repeats import WindowHashes, find_repeated_intervals
from tillhouse.llm.token_groups import (
    GROUP_SCHEMA,
    TokenGroup,
    build_group,
    compare_groups,
)
from tillhouse.llm.words import (
    HASH_BASES,
    TokenizedTexts,
    lengths_to_offsets,
    interval_mask,
    duplicate_masks,
    make_text_udf,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_summary

GROUP_MEMBERS = 512
TOKENS_PER_GROUP = 1 << 16

# Groups are compared with a hub first if more than this many share a probe token.
CROWD = 8


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace and ASCII-lowercased, and shingles are compared by 64-bit
    hash. Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    id in its connected component) and ``n_links`` (the number of other documents it matches).

    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles or
    links. Long texts are not truncated, and the threshold is inclusive. Rows with a null id are
    dropped and duplicate ids count once. Other columns are ignored; empty input returns no rows.
    """
    return checkpoint_result(
        partial(_similarity_join, documents, shingle_words, percent, _find_all_edges)
    )


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the same rows as :func:`jaccard_join`, without ``n_links``.

    Edges between already connected documents can be skipped, so the cost of a large cluster of
    near-duplicates is linear in its size rather than quadratic.
    """
    run_join = partial(
        _similarity_join, documents, shingle_words, percent, _find_spanning_edges
    )
    return checkpoint_result(run_join).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns."""
    components = jaccard_components(documents, shingle_words, percent)
    return exclude_documents(documents, components.filter("doc_id <> component_id"))


def _similarity_join(
    documents: DataFrame,
    shingle_words: int,
    percent: int,
    find_links: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    profiles = _build_shingle_profiles(
        select_document_texts(documents), shingle_words, percent
    )
    sets = checkpoint(
        profiles.filter(col("digest").isNotNull())
        .groupBy("digest", "size", "shared", "least")
        .agg(
            F.min("doc_id").alias("member"),
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
        )
    )
    components = checkpoint(
        _assign_components(sets, find_links(sets, percent), percent)
    )

    # Documents that cannot match have a null digest, which would skew the join into one partition.
    singletons = profiles.filter(col("digest").isNull()).select("doc_id", "size")
    candidates = profiles.filter(col("digest").isNotNull()).select(
        "doc_id", "size", "digest"
    )
    labeled = candidates.join(components, ["digest", "size"], "left")
    return labeled.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_all_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Find all similarity edges, counting each once."""
    groups = _groups(sets)
    return _find_group_edges(
        groups, _find_candidate_pairs(_select_prefix_tokens(groups, percent)), percent
    )


def _find_spanning_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Find enough edges to produce the same components as :func:`_find_all_edges`.

    Large clusters found through hubs are labeled in the ``camp`` column. Each cluster's members are
    regrouped separately, and those groups are compared only with groups outside the cluster. If
    there are no large clusters, the initial groups and probes are reused.
    """
    groups = _groups(sets)
    probes = _select_prefix_tokens(groups, percent)
    hub_pairs = _spokes(probes)
    if hub_pairs.isEmpty():
        return _find_group_edges(groups, _find_candidate_pairs(probes), percent)

    hub_edges = _compare_group_pairs(_paired(groups, hub_pairs), percent)
    clusters = _find_large_clusters(hub_edges)
    if clusters.isEmpty():
        return _find_group_edges(groups, _find_candidate_pairs(probes), percent)

    grouping_hash = when(col("camp").isNull(), col("least")).otherwise(
        xxhash64("camp", "least")
    )
    groups = _groups(
        sets.join(clusters, "member", "left").withColumn("least", grouping_hash)
    )
    probes = (
        _select_prefix_tokens(groups, percent)
        .join(clusters.withColumnRenamed("member", "group_id"), "group_id", "left")
        .withColumn("camp", coalesce("camp", "group_id"))
    )
    return hub_edges.unionByName(
        _find_group_edges(
            groups, _find_cross_cluster_pairs(checkpoint(probes)), percent
        )
    )


def _build_shingle_profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each document's ``size``, and its shared ``tokens`` if there are enough to match."""
    shared = find_repeated_intervals(texts, partial(_hash_shingles_32, width), 1)
    profile_udf = make_text_udf(
        partial(_profile_batch, width, percent),
        "size bigint, shared bigint, least bigint, tokens binary",
    )
    profiles = texts.join(shared, "doc_id", "left").select(
        "doc_id", profile_udf("text", coalesce("intervals", array())).alias("profile")
    )
    digest = when(col("shared") > 0, unhex(sha2("tokens", 256)))
    return checkpoint(
        profiles.select("doc_id", "profile.*").withColumn("digest", digest)
    )


def _shingles(
    width: int, texts: pa.Array
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, and the first offset and hash of each text's distinct shingles."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    starts, stops = words.windows(width, keep_short=True)
    hashes = words.rabin_karp(starts, stops)
    is_first, _ = duplicate_masks(hashes, words.rows[starts])
    return words, starts[is_first], hashes[is_first]


def _hash_shingles_32(width: int, texts: pa.Array) -> WindowHashes:
    """Hash shingles to 32 bits for counting. A collision only retains a prunable shingle."""
    words, starts, hashes = _shingles(width, texts)
    rows = words.rows[starts]
    return WindowHashes(
        rows,
        starts - words.bounds[rows],
        hashes >> 32,
        hashes * np.uint64(HASH_BASES[1]),
    )


def _profile_batch(
    width: int, percent: int, texts: pa.Array, shared: pa.Array
) -> pa.Array:
    words, starts, hashes = _shingles(width, texts)
    offsets = words.bounds[
        np.repeat(np.arange(len(texts)), shared.value_lengths().to_numpy())
    ]
    endpoints = (
        shared.flatten().field(name).to_numpy() + offsets for name in ("start", "stop")
    )
    rows = words.rows[starts]
    is_shared = interval_mask(len(words.rows), *endpoints)[starts]
    sizes = np.bincount(rows, minlength=len(texts))
    shared_counts = np.bincount(rows[is_shared], minlength=len(texts))
    shared_counts[100 * shared_counts < percent * sizes] = 0
    shared_hashes = hashes[is_shared & (shared_counts > 0)[rows]].view(np.int64)
    tokens = [
        np.sort(part)
        for part in np.split(shared_hashes, lengths_to_offsets(shared_counts)[1:])[:-1]
    ]
    min_hashes = pa.array(
        [part[0] if len(part) else None for part in tokens], pa.int64()
    )
    packed_tokens = pa.array([part.tobytes() for part in tokens], pa.binary())
    names = ["size", "shared", "least", "tokens"]
    return pa.StructArray.from_arrays(
        [sizes, shared_counts, min_hashes, packed_tokens], names
    )


def _groups(sets: DataFrame) -> DataFrame:
    """Group sets by MinHash, salting oversized groups.

    The probability that two sets share a MinHash is approximately their Jaccard similarity.
    """
    load_factor = greatest(
        count("*") / GROUP_MEMBERS, F.sum("shared") / TOKENS_PER_GROUP
    )
    oversized = (
        sets.groupBy("least").agg(ceil(load_factor).alias("parts")).filter("parts > 1")
    )
    salt = pmod(xxhash64("member"), coalesce("parts", lit(1)))
    members = join_summary(sets, oversized, ["least"], "left").select(
        "least", salt.alias("part"), "member", "size", "copies", "tokens"
    )
    return checkpoint(
        members.groupBy("least", "part").applyInArrow(build_group, GROUP_SCHEMA)
    )


def _select_prefix_tokens(groups: DataFrame, percent: int) -> DataFrame:
    """Select the prefix-filter probes: each ``token`` that could be a member's first overlap."""
    matrix = groups.select("group_id", posexplode("tokens").alias("column", "token"))
    degrees = (
        matrix.groupBy("token").agg(count("*").alias("degree")).filter("degree > 1")
    )
    shared_tokens = (
        join_summary(matrix, degrees, ["token"])
        .groupBy("group_id")
        .agg(collect_list(struct("column", "degree")).alias("crossings"))
    )
    return checkpoint(
        groups.join(shared_tokens, "group_id").mapInArrow(
            partial(_generate_probes, percent),
            "token bigint, early boolean, weight bigint, group_id bigint",
        )
    )


def _find_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Find the pairs of groups that share one of their rarest tokens."""
    early_probes = probes.filter("early").select("token", _group_key("one"))
    pairs = early_probes.join(probes.select("token", _group_key("other")), "token")
    return _order_pairs_by_weight(pairs.filter("one <> other"))


def _find_cross_cluster_pairs(probes: DataFrame) -> DataFrame:
    """Find pairs like :func:`_find_candidate_pairs`, without generating any within a cluster."""
    early_probes = probes.filter("early").select(
        "token", col("camp").alias("home"), _group_key("one")
    )
    cluster_matches = join_summary(
        early_probes, probes.select("token", "camp").distinct(), ["token"]
    )
    other_probes = probes.select("token", "camp", _group_key("other"))
    return _order_pairs_by_weight(
        cluster_matches.filter("home <> camp").join(other_probes, ["token", "camp"])
    )


def _spokes(probes: DataFrame) -> DataFrame:
    """Pair each group with a hub: the highest-weight group that shares its most frequent probe.

    Only probes shared by more than ``CROWD`` groups are considered.
    """
    hubs = probes.groupBy("token").agg(
        count("*").alias("holders"), F.max(_group_key("hub")).alias("hub")
    )
    candidate_hubs = join_summary(
        probes, hubs.filter(col("holders") > CROWD), ["token"]
    )
    target = F.max(struct("holders", "hub"))["hub"]["group_id"].alias("target")
    hub_pairs = candidate_hubs.groupBy(col("group_id").alias("query")).agg(target)
    return checkpoint(hub_pairs.filter("query <> target"))


def _find_large_clusters(links: DataFrame) -> DataFrame:
    """Return the cluster id (``camp``) of each ``member`` of a component too large for one group."""
    components = _find_components(links)
    large_components = (
        components.groupBy("component").count().filter(col("count") > GROUP_MEMBERS)
    )
    members = join_summary(components, large_components, ["component"])
    return checkpoint(members.selectExpr("node AS member", "component AS camp"))


def _find_components(links: DataFrame) -> DataFrame:
    return checkpoint(
        connected_components(links.selectExpr("member AS a", "root AS b"))
    )


def _group_key(name: str) -> Column:
    return struct("weight", "group_id").alias(name)


def _order_pairs_by_weight(pairs: DataFrame) -> DataFrame:
    """Deduplicate (``one``, ``other``) group pairs, with the lower-weight group as ``query``."""
    return pairs.select(
        least("one", "other")["group_id"].alias("query"),
        greatest("one", "other")["group_id"].alias("target"),
    ).distinct()


def _generate_probes(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes = []
        for row in batch.to_struct_array():
            columns, degrees = (
                field.to_numpy() for field in row["crossings"].values.flatten()
            )
            probes.append(TokenGroup(row).rarest_tokens(columns, degrees, percent))
        tokens, is_early = map(np.concatenate, zip(*probes))
        rows = np.repeat(
            np.arange(len(probes)), [len(group_tokens) for group_tokens, _ in probes]
        )
        group_columns = {
            name: batch[name].take(rows) for name in ("weight", "group_id")
        }
        yield pa.record_batch({"token": tokens, "early": is_early, **group_columns})


def _find_group_edges(
    groups: DataFrame, candidate_pairs: DataFrame, percent: int
) -> DataFrame:
    """Find the edges within each group and between the groups in ``candidate_pairs``."""
    self_pairs = _as_join_side(groups, "query").filter(size("query_group.members") > 1)
    return _compare_group_pairs(
        _paired(groups, candidate_pairs).unionByName(
            self_pairs, allowMissingColumns=True
        ),
        percent,
    )


def _paired(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join both groups onto each pair, the larger last so that it is not shuffled once per pair."""
    return pairs.join(_as_join_side(groups, "query"), "query").join(
        _as_join_side(groups, "target"), "target"
    )


def _as_join_side(groups: DataFrame, side: str) -> DataFrame:
    return groups.select(
        col("group_id").alias(side), struct("*").alias(f"{side}_group")
    )


def _compare_group_pairs(group_pairs: DataFrame, percent: int) -> DataFrame:
    inputs = group_pairs.select("query_group", "target_group")
    schema = "member bigint, root bigint, links bigint"
    return checkpoint(inputs.mapInArrow(partial(_open, percent), schema))


def _open(percent: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            compare_groups(
                TokenGroup(query),
                TokenGroup(target) if target.is_valid else None,
                percent,
            )
            for query, target in zip(*batch.columns)
        ]
        yield pa.record_batch(list(np.hstack(edges)), names=["member", "root", "links"])


def _assign_components(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for the documents each linked set represents."""
    components = _find_components(links)
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = join_summary(components, min_ids, ["component"]).withColumnRenamed(
        "node", "member"
    )
    edge_counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + _count_edges_among_copies(percent)
    return (
        sets.drop("tokens")
        .join(edge_counts, "member", "left")
        .join(labels, "member", "left")
        .withColumns(
            {"component_id": coalesce("component_id", "member"), "n_links": n_links}
        )
        .filter("n_links > 0")
        .select("digest", "size", "component_id", "n_links")
    )


def _count_edges_among_copies(percent: int) -> Column:
    """Count a document's edges to the other documents represented by the same set.

    The intersection of any two such documents is exactly the set's shared shingles.
    """
    union_size = 2 * col("size") - col("shared")
    return when(
        100 * col("shared") >= percent * union_size, col("copies") - 1
    ).otherwise(0)
