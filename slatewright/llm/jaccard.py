"""Exact Jaccard similarity join on word shingles using a token-group matrix, and near-duplicate removal built on it.

A token is the 64-bit hash of a shingle. The join has five steps:

1. Documents with identical tokens are deduplicated into one *set*, and a prefix filter drops sets that share too few
   tokens with the rest of the corpus.
2. Sets of equal size that differ only in tokens no other set has, such as a template filled in with serial numbers,
   have the same *profile* and the same matches. One representative is compared per profile.
3. Similar sets are partitioned into *groups* of bounded size. The matrix stores the union of each group's tokens.
4. Each set probes the groups that contain one of its rarest tokens. Its overlap with a group's union is an upper bound
   on its overlap with every member, and only groups whose bound reaches the threshold are verified.
5. Verifying a group emits connected components and link counts, never the matching pairs themselves.

Counting links requires comparing all groups of a near-duplicate cluster with each other. Finding components does not:
a cluster that spans many groups is first compared with one of them, and the sets this connects are marked *settled*
and skip each other's groups. They are still compared with all other sets, including those under the cluster's other
anchors (blocking keys), so the components are unchanged.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import (
    sequences_to_list_array,
    from_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    count_values,
    to_struct_array,
)
from slatewright.llm.columns import document_key, unique_column_name
from slatewright.llm.components import connected_components
from slatewright.llm.words import WHITE_SPACE, Words
from slatewright.operators.skew import join_lookup, repartition_by_keys
from slatewright.session import default_settings, materialize

# Approximate number of query tokens per verification task, as a multiple of the group's token budget.
_QUERY_SHARE = 8
# A set's extended prefix (``lead``) exceeds its standard prefix by about its minimum overlap divided by this value.
_PREFIX_MARGIN = 12
# Every step is materialized, so its shuffle files can be deleted immediately instead of at the next garbage collection.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than ``width`` words is one shingle; a
    text that is null or has no words has no links. The threshold is inclusive. Returns one row per input row with
    only the id, ``n_shingles``, ``component_id`` (the smallest id in its connected component, including its own) and
    ``n_links`` (the number of other rows it links with). Duplicate rows are treated like any other copies, and null
    ids sort last. ``group_tokens`` controls task size and does not affect the result. Disabling ``count_links`` omits
    ``n_links`` and needs far fewer comparisons for large near-duplicate clusters.
    """
    components = _compute_components(
        documents, width, threshold, group_tokens, id_column, text_column, count_links
    )
    output_columns = [
        F.col("key.id").alias(id_column),
        "n_shingles",
        F.col("first.id").alias("component_id"),
    ]
    return (
        components.select(*output_columns, "n_links")
        if count_links
        else components.select(output_columns)
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_tokens: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``jaccard_components``. Duplicate rows are kept once."""
    components = _compute_components(
        documents,
        width,
        threshold,
        group_tokens,
        id_column,
        text_column,
        count_links=False,
    )
    key_column = unique_column_name(documents, "key")
    canonical_keys = (
        components.filter("key = first")
        .select(F.col("key").alias(key_column))
        .distinct()
    )
    deduplicated = documents.withColumn(
        key_column, document_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return deduplicated.join(canonical_keys, key_column, "left_semi").drop(key_column)


def _compute_components(
    documents: DataFrame,
    width: int,
    threshold: float,
    group_tokens: int,
    id_column: str,
    text_column: str,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, smallest component key (``first``) and optionally ``n_links``."""
    share = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not 0 < share <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is above 0 and at most 1."
        )
    texts = documents.select(
        document_key(id_column, text_column).alias("key"),
        F.col(text_column).alias("text"),
    )
    with default_settings(documents.sparkSession, _SPARK_CONF):
        signatures = texts.withColumn(
            "outline",
            map_slices(
                F.col("text"),
                partial(_compute_signatures, width, share),
                _SIGNATURE_SCHEMA,
            ),
        )
        rows = materialize(
            signatures.select(
                "key", "outline.*", F.monotonically_increasing_id().alias("row")
            )
        )
        aggregations = [
            F.min("row").alias("set_id"),
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
        ]
        sets = materialize(
            rows.filter("size > 0").groupBy("fingerprint", "size").agg(*aggregations)
        )

        token_arrays = map_slices(
            F.col("text"), partial(_build_token_arrays, width), "array<long>"
        ).alias("tokens")
        # The candidate sets grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
        candidates = join_lookup(
            texts,
            materialize(_apply_prefix_filter(rows, sets, share)).hint("shuffle_hash"),
            ["key"],
        )
        candidates = materialize(
            candidates.select("set_id", "copies", "size", token_arrays).dropDuplicates(
                ["set_id"]
            )
        )
        profiles = materialize(_build_profiles(candidates, share))
        tokens = candidates.select("set_id", "tokens")
        assignments = materialize(
            _assign_groups(_select_representatives(profiles), group_tokens)
        )

        matches = []
        if (
            not count_links
            and not (multi_group_sets := assignments.filter("pieces > 1")).isEmpty()
        ):
            matches.append(
                materialize(
                    _compare_with_first_groups(
                        multi_group_sets, tokens, share, group_tokens
                    )
                )
            )
            assignments = _assign_groups(
                _mark_settled(assignments, matches[0]), group_tokens
            )
        members = materialize(assignments.join(tokens, "set_id"))
        queries = materialize(_find_candidate_queries(members, share))
        matches.append(materialize(_open_groups(members, queries, share, group_tokens)))
    components = _join_components_to_rows(
        rows,
        sets,
        _resolve_linked_sets(
            profiles, members, reduce(DataFrame.union, matches), share
        ),
    )
    return components if count_links else components.drop("n_links")


def _resolve_linked_sets(
    profiles: DataFrame, members: DataFrame, matches: DataFrame, share: Fraction
) -> DataFrame:
    """Return each linked set with its component ``root`` and ``n_links``, the row count of the sets it matches."""
    roots = connected_components(matches.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = (
        matches.groupBy("set_id")
        .agg(F.sum("n_links").alias("outside"))
        .join(roots, "set_id", "left")
    )
    representatives = members.join(link_counts, "set_id", "left").selectExpr(
        "profile",
        "copies AS rows",
        "coalesce(root, set_id) AS root",
        "coalesce(outside, 0) AS outside",
    )
    n_shared = F.col("n_shared")
    matches_within_profile = share.denominator * n_shared >= share.numerator * (
        2 * F.col("size") - n_shared
    )
    n_links = F.col("outside") + F.when(
        matches_within_profile, F.col("rows") - F.col("copies")
    ).otherwise(0)
    linked_sets = join_lookup(profiles, representatives, ["profile"]).filter(
        n_links > 0
    )
    return linked_sets.select("set_id", "root", n_links.alias("n_links"))


def _join_components_to_rows(
    rows: DataFrame, sets: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    linked_sets = linked_sets.join(sets.select("set_id", "key"), "set_id")
    linked_sets = join_lookup(
        linked_sets,
        linked_sets.groupBy("root").agg(F.min("key").alias("first")),
        ["root"],
    )
    set_components = sets.join(
        linked_sets.select("set_id", "n_links", "first"), "set_id", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(first, key) AS first",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    return join_lookup(
        rows, set_components.filter("n_links > 0"), ["fingerprint"], "left"
    ).selectExpr(
        "key",
        "size AS n_shingles",
        "coalesce(first, key) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def _min_overlap(size: Column, share: Fraction) -> Column:
    """Return the minimum number of tokens a set of ``size`` must share with another to reach threshold ``share``."""
    return _ceil_div(size * share.numerator, share.denominator)


def _iter_token_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = Words(pc.ascii_lower(texts), WHITE_SPACE)
    shingle_starts, hashes = words.shingles(width)
    return map(
        sorted_distinct,
        np.split(
            hashes.view(np.int64), np.searchsorted(shingle_starts, words.offsets[1:-1])
        ),
    )


def _build_token_arrays(width: int, texts: pa.Array) -> pa.Array:
    return sequences_to_list_array(list(_iter_token_sets(texts, width)))


_SIGNATURE_SCHEMA = "fingerprint binary, size long, lead array<long>"


def _compute_signatures(width: int, share: Fraction, texts: pa.Array) -> pa.Array:
    """Return each text's 128-bit fingerprint, token count and prefix (``lead``, about the smallest fifth of tokens)."""
    token_sets = list(_iter_token_sets(texts, width))
    sizes = np.array([len(tokens) for tokens in token_sets], np.int64)
    min_overlaps = -(-sizes * share.numerator // share.denominator)
    prefix_sizes = sizes - min_overlaps - (-min_overlaps // _PREFIX_MARGIN)
    return to_struct_array(
        fingerprint=pa.array(
            [blake2b(tokens, digest_size=16).digest() for tokens in token_sets]
        ),
        size=sizes,
        lead=sequences_to_list_array(
            [tokens[:count] for tokens, count in zip(token_sets, prefix_sizes)]
        ),
    )


def _apply_prefix_filter(
    rows: DataFrame, sets: DataFrame, share: Fraction
) -> DataFrame:
    """Keep sets with enough prefix tokens that also occur in another set's prefix. The rest cannot have a link.

    The j-th smallest token shared by two linked sets is among the first ``size - min_overlap + j`` tokens of each. So
    their prefixes share at least as many tokens as the smaller set's margin, and that set's size is at least the
    minimum overlap.
    """
    token_stats = rows.select("row", F.explode("lead").alias("token")).groupBy("token")
    # A token is unique to one set if its row count equals the number of copies of the set that has its first row.
    token_stats = token_stats.agg(
        F.min("row").alias("set_id"), F.count("*").alias("copies")
    )
    with_unique_counts = sets.join(
        token_stats.groupBy("set_id", "copies").count(), ["set_id", "copies"], "left"
    )
    min_overlap = _min_overlap(F.col("size"), share)
    n_shared = (
        F.col("size")
        - min_overlap
        + _ceil_div(min_overlap, _PREFIX_MARGIN)
        - F.coalesce("count", F.lit(0))
    )
    n_required = _ceil_div(_min_overlap(min_overlap, share), _PREFIX_MARGIN)
    return with_unique_counts.filter(n_shared >= n_required).select(
        "key", "set_id", "copies", "size"
    )


def _build_profiles(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the sets that share enough tokens for a link, each with its ``profile``, ``probes`` and ``anchor``.

    The probes are a set's rarest shared tokens, enough that any two linked sets have one in common. The anchor is a
    blocking key: the set's smallest token of near-median frequency. This excludes both document-specific edits and
    boilerplate, so near duplicates tend to get the same anchor.
    """
    set_columns = ["set_id", "copies", "size"]
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").count().filter("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token"))).alias(
        "shared"
    )
    ranked = (
        join_lookup(tokens, frequencies, ["token"]).groupBy("set_id").agg(rarest_first)
    )

    n_shared = F.size("shared").cast("long")
    n_probes = (n_shared - _min_overlap(F.col("size"), share) + 1).cast("int")
    median = F.expr("shared[size(shared) div 2].count")
    typical_tokens = F.filter(
        "shared", lambda token: token["count"].between(median / 2, median * 2)
    )
    eligible_sets = ranked.join(sets.select(set_columns), "set_id").filter(n_probes > 0)
    return eligible_sets.select(
        *set_columns,
        n_shared.alias("n_shared"),
        F.struct(
            *(F.xxhash64(F.lit(salt), "size", "shared.token") for salt in "ab")
        ).alias("profile"),
        F.slice("shared.token", 1, n_probes).alias("probes"),
        F.array_min(typical_tokens["token"]).alias("anchor"),
    )


def _select_representatives(profiles: DataFrame) -> DataFrame:
    """Select one set to represent all rows of each profile, with ``settled`` initialized to false."""
    first_set = F.min(F.struct("set_id", "size", "anchor", "probes")).alias("first")
    representatives = profiles.groupBy("profile").agg(
        first_set, F.sum("copies").alias("copies")
    )
    return representatives.select(
        "profile", "first.*", "copies", F.lit(False).alias("settled")
    )


def _assign_groups(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Assign each set a ``group`` by anchor, salting frequent anchors across ``pieces`` groups."""
    group_counts = sets.groupBy("anchor").agg(
        _ceil_div(F.sum("size"), group_tokens).alias("pieces")
    )
    with_group_counts = join_lookup(sets.drop("pieces"), group_counts, ["anchor"])
    return with_group_counts.withColumn(
        "group", F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), "pieces"))
    )


def _compare_with_first_groups(
    assignments: DataFrame, tokens: DataFrame, share: Fraction, group_tokens: int
) -> DataFrame:
    """Compare every set with the first group of its own anchor."""
    first_group = F.xxhash64("anchor", F.lit(0).cast("long"))
    sets = assignments.select(
        "set_id",
        "copies",
        "size",
        (F.col("group") == first_group).alias("hosts"),
        first_group.alias("group"),
    )
    members, queries = (
        materialize(tokens.join(sets.filter(condition), "set_id"))
        for condition in ("hosts", "NOT hosts")
    )
    return _open_groups(members, queries, share, group_tokens)


def _mark_settled(assignments: DataFrame, matches: DataFrame) -> DataFrame:
    """Mark the sets connected by ``matches`` as ``settled``, and give each of their components its own anchor."""
    components = connected_components(matches.select("set_id", "root"))
    roots = components.select(
        F.explode(F.array("node", "root")).alias("set_id"), "root"
    ).distinct()
    is_settled = F.col("root").isNotNull()
    anchor = F.when(is_settled, F.xxhash64("anchor", "root")).otherwise(F.col("anchor"))
    return (
        assignments.join(roots, "set_id", "left")
        .withColumns({"settled": is_settled, "anchor": anchor})
        .drop("root")
    )


def _find_candidate_queries(members: DataFrame, share: Fraction) -> DataFrame:
    """Pair each set with every later ``group`` whose token union overlaps it enough for a member to match.

    A settled set is already connected to every set with the same anchor, so it skips those groups.
    """
    probes = members.select("*", F.explode("probes").alias("token"))
    anchor_index = probes.select("token", "anchor", "pieces").distinct()
    query_probes = probes.selectExpr(
        "token", "set_id", "group AS own", "if(settled, anchor, NULL) AS known"
    )
    matched_anchors = (
        join_lookup(query_probes, anchor_index, ["token"])
        .filter("anchor IS DISTINCT FROM known")
        .drop("token", "known")
    )
    groups = F.transform(
        F.expr("sequence(0L, pieces - 1)"), lambda salt: F.xxhash64("anchor", salt)
    )
    candidates = (
        matched_anchors.distinct()
        .withColumn("group", F.explode(groups))
        .filter("own < group")
    )
    queries = join_lookup(
        candidates, members.select("set_id", "copies", "size", "tokens"), ["set_id"]
    )

    token_union = F.array_distinct(F.flatten(F.collect_list("tokens"))).alias(
        "token_union"
    )
    matrix = members.groupBy("group").agg(
        token_union, F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    max_overlap = F.least(F.size(F.array_intersect("token_union", "tokens")), "largest")
    min_union_size = F.col("size") + F.greatest(
        F.col("smallest") - max_overlap, F.lit(0)
    )
    can_match = share.denominator * max_overlap >= share.numerator * min_union_size
    candidate_queries = join_lookup(queries, matrix, ["group"]).filter(can_match)
    return candidate_queries.select("group", "set_id", "copies", "size", "tokens")


def _open_groups(
    members: DataFrame, queries: DataFrame, share: Fraction, group_tokens: int
) -> DataFrame:
    """Compare each group with its queries in hash-partitioned batches; batch 0 also compares members pairwise."""
    batch_counts = queries.groupBy("group").agg(
        _ceil_div(F.sum("size"), _QUERY_SHARE * group_tokens).alias("batches")
    )

    def group_by_batch(sets: DataFrame, batch_expr: str):
        batched = join_lookup(sets, batch_counts, ["group"], "left")
        batched = batched.selectExpr("group", batch_expr, "set_id", "copies", "tokens")
        return repartition_by_keys(batched, ["group", "batch"]).groupBy(
            "group", "batch"
        )

    def compare_batch(
        key: tuple[pa.Scalar, ...], member_table: pa.Table, query_table: pa.Table
    ) -> pa.Table:
        return _compare_group(
            member_table, query_table, share, among_members=key[1].as_py() == 0
        )

    replicated_members = group_by_batch(
        members, "explode(sequence(0L, coalesce(batches, 1L) - 1)) AS batch"
    )
    partitioned_queries = group_by_batch(
        queries, "pmod(xxhash64(set_id), batches) AS batch"
    )
    return replicated_members.cogroup(partitioned_queries).applyInArrow(
        compare_batch, "set_id long, root long, n_links long"
    )


class _DeltaEncodedGroup:
    """Token sets stored as their symmetric differences from a core: the tokens present in a majority of the sets.

    The differences never outnumber the tokens, and for near duplicates they are only a small fraction of them.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        members = np.arange(len(offsets) - 1)
        self._union, token_counts = count_values(tokens)
        self._in_core = 2 * token_counts > len(members)
        token_keys = offsets_to_parent_indices(offsets) << 32 | np.searchsorted(
            self._union, tokens
        )
        core_keys = members[:, None] << 32 | np.flatnonzero(self._in_core)
        member_indices, self._differences = np.divmod(
            np.setxor1d(token_keys, core_keys.ravel(), assume_unique=True), 1 << 32
        )
        self._offsets = np.searchsorted(member_indices, np.arange(len(offsets)))

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return the size of each member's intersection with ``tokens``, which must be distinct."""
        indices = np.searchsorted(self._union, tokens)
        indices = indices[self._union.take(indices, mode="clip") == tokens]
        in_core = self._in_core[indices]
        deltas = np.zeros(len(self._union), np.int8)
        deltas[indices] = np.where(in_core, -1, 1)
        return np.count_nonzero(in_core) + np.diff(
            lengths_to_offsets(deltas[self._differences])[self._offsets]
        )


def _compare_group(
    members: pa.Table, queries: pa.Table, share: Fraction, among_members: bool
) -> pa.Table:
    """Return each set linked in this batch, with the smallest set id in its local component and its link count."""
    sets = (
        pa.concat_tables([members, queries], promote_options="default")
        if len(members)
        else members
    )
    ids = sets["set_id"].to_numpy()
    copies = sets["copies"].to_numpy()
    tokens, offsets = from_list_array(sets["tokens"])
    sizes = np.diff(offsets)
    group = _DeltaEncodedGroup(*from_list_array(members["tokens"]))

    labels = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for query in range(1 if among_members else len(members), len(ids)):
        overlaps = group.overlaps(tokens[offsets[query] : offsets[query + 1]])[:query]
        union_sizes = sizes[: len(overlaps)] + sizes[query] - overlaps
        neighbors = np.flatnonzero(
            share.denominator * overlaps >= share.numerator * union_sizes
        )
        if len(neighbors):
            n_links[neighbors] += copies[query]
            n_links[query] += copies[neighbors].sum()
            neighbor_labels = labels[neighbors]
            labels[query] = neighbor_labels[0]
            if (neighbor_labels != neighbor_labels[0]).any():
                labels[np.isin(labels, neighbor_labels)] = neighbor_labels[0]
    roots = ids.copy()
    np.minimum.at(roots, labels, ids)
    return pa.table({"set_id": ids, "root": roots[labels], "n_links": n_links}).filter(
        n_links > 0
    )
