"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Uses prefix filtering: with shingles in a global order, rarest first, two similar sets must share two shingles in their
prefixes. This reduces the similarity join to an overlap join (see `overlap_join`), whose candidates are then verified.

Two preprocessing steps avoid generating all pairs within large duplicate clusters. Identical sets are deduplicated
before the join. Sets on a long posting list are first compared with its pivot (its most representative set), since
sets connected that way need no further comparison with each other. The overlap join finds all remaining edges, and no
edge between different groups is missed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.arrays import SLICE_BYTES
from orderlake.llm.bloom import possibly_repeated
from orderlake.llm.documents import (
    wrap_rows,
    document_key,
    first_per_key,
    document_sort_key,
)
from orderlake.llm.exact_dedup import MAX_FILTER_BYTES
from orderlake.llm.overlap_join import SUBSET_COST, overlapping_pairs
from orderlake.llm.shingle_sets import PARITY_WORDS, shingle_sets
from orderlake.operators.components import connected_components
from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage

# Sets on a posting list longer than this are compared with the list's pivot before candidate pairs are generated.
_LONG_LIST = 64


def _distinct_sets(shingled_docs: DataFrame) -> DataFrame:
    first_values = [
        first(name).alias(name) for name in ("size", "shared", "commonness", "parity")
    ]
    sets = (
        shingled_docs.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min(document_sort_key()).alias("senior"), *first_values)
    )
    return sets.withColumns(
        {"set": monotonically_increasing_id(), "unshared": col("size") - size("shared")}
    )


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build posting lists for the sets' prefix shingles, dropping singleton lists. Each entry has its list's `pivot`.

    An entry's `room` is the number of shingles in its set from this one onward. At the second shingle shared by two
    matching sets, `room` is at least their intersection size minus one.
    """
    min_overlap = expr(f"({percent} * size + 99) div 100")
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 2).cast("int"))
    entries = sets.select(
        "set",
        "commonness",
        "size",
        "unshared",
        posexplode(prefix).alias("at", "element"),
    )
    list_stats = entries.groupBy("element").agg(
        max_by("set", "commonness").alias("pivot"), count("*").alias("length")
    )
    entries = entries.selectExpr("set", "element", "size - unshared - at AS room")
    return skew_join(entries, list_stats.filter("length > 1"), "element", "inner")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the staged (`set`, `partner`) pairs that meet the Jaccard similarity threshold."""
    partners = sets.selectExpr(
        "set AS partner", "size AS partner_size", "shared AS partner_shared"
    )
    joined = skew_join(pairs, sets.select("set", "size", "shared"), "set", "inner")
    joined = skew_join(joined, partners, "partner", "inner", probe=pairs)
    overlap = size(array_intersect("shared", "partner_shared")).cast("long")
    return joined.filter(
        (100 + percent) * overlap >= percent * expr("size + partner_size")
    ).select("set", "partner")


def _passes_similarity_bounds(
    percent: int, one: Column, other: Column, room: Column
) -> Column:
    """Check two bounds that every match satisfies: on the remaining overlap and on the known symmetric difference."""
    total_size = one["size"] + other["size"]
    bit_diffs = [
        bit_count(one["parity"][word].bitwiseXOR(other["parity"][word]))
        for word in range(PARITY_WORDS)
    ]
    min_difference = sum(bit_diffs, one["unshared"] + other["unshared"])
    can_reach_overlap = (100 + percent) * (room + 1) >= percent * total_size
    return can_reach_overlap & (
        (100 + percent) * min_difference <= (100 - percent) * total_size
    )


def _with_root(rows: DataFrame, node: str, roots: DataFrame, name: str) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", node), node, "left")
    return joined.withColumn(name, coalesce("root", node)).drop("root")


def _unresolved_sets(
    postings: DataFrame, sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build the overlap join's input: sets with at least two entries in posting lists that span multiple groups."""
    entries = _with_root(postings, "set", roots, "group")
    by_element = entries.groupBy("element", "group").count().groupBy("element")
    list_stats = by_element.agg(
        F.max(struct("count", "group")).alias("major"), count("*").alias("groups")
    )
    cross_group_entries = skew_join(
        entries, list_stats.filter("groups > 1"), "element", "inner", probe=postings
    )
    num_skipped = when(
        col("group") == col("major.group"), col("major.count")
    ).otherwise(0)
    set_elements = cross_group_entries.groupBy("set").agg(
        F.max("group").alias("group"),
        sort_array(collect_list(struct("element", "room"))).alias("elements"),
        F.sum(col("length") - num_skipped).alias("scan_cost"),
    )
    set_metadata = sets.select(
        "set", struct("size", "unshared", "parity").alias("traits")
    )
    return set_elements.filter(size("elements") >= 2).join(set_metadata, "set")


def _cluster_sets(sets: DataFrame, percent: int, subset_cost: float) -> DataFrame:
    postings = stage(_postings(sets, percent))
    long_list_entries = postings.filter(f"set != pivot AND length > {_LONG_LIST}")
    pivot_pairs = long_list_entries.groupBy(
        "set", col("pivot").alias("partner")
    ).count()
    roots = connected_components(
        _links(stage(pivot_pairs.filter("count >= 2").drop("count")), sets, percent)
    )
    grouped = _with_root(sets.select("set", "digest", "senior"), "set", roots, "group")

    unresolved = stage(_unresolved_sets(postings, sets, roots))
    edges = _links(
        stage(
            overlapping_pairs(
                unresolved, partial(_passes_similarity_bounds, percent), subset_cost
            )
        ),
        sets,
        percent,
    )
    group_edges = _with_root(
        _with_root(edges, "set", roots, "set"), "partner", roots, "partner"
    )
    return _with_root(grouped, "group", connected_components(group_edges), "group")


def _with_canonical_docs(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    block_bytes: int,
    subset_cost: float,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, shingle set `size` and its group's canonical document (`senior`)."""
    if not 50 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 50 and at most 100 percent, and a shingle needs a word"
        )
    shingled_docs = stage(shingle_sets(docs, shingle_words, percent, block_bytes))
    grouped = stage(
        _cluster_sets(stage(_distinct_sets(shingled_docs)), percent, subset_cost)
    )
    canonical_docs = grouped.groupBy("group").agg(F.min("senior").alias("senior"))
    canonical_by_digest = skew_join(
        grouped.drop("senior"), canonical_docs, "group", "inner"
    ).select("digest", "senior")
    rows = shingled_docs.select("doc_id", "text_hash", "size", "digest")
    singletons = rows.filter("digest IS NULL").withColumn("senior", document_sort_key())
    return singletons.unionByName(
        skew_join(rows.dropna(subset="digest"), canonical_by_digest, "digest", "inner")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = SLICE_BYTES,
    subset_cost: float = SUBSET_COST,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's set holds its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a shorter text is a
    single shingle. Two documents are connected if their Jaccard similarity is at least `percent` percent. Shingles are
    compared by 64-bit fingerprints, with no sampling or capping.

    A null text or one without words has an empty set and matches nothing. Duplicate rows and ids are treated as
    ordinary documents. Documents with null ids still connect others, but `component_id` is null only if every id in
    the component is. Other columns are ignored. Texts are never truncated, and an empty corpus returns no rows.
    `block_bytes` and `subset_cost` affect performance only.
    """
    rows = _with_canonical_docs(docs, shingle_words, percent, block_bytes, subset_cost)
    return rows.selectExpr(
        "doc_id", "size AS n_shingles", "senior.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest id from each of the `near_duplicate_groups`, with all columns unchanged.

    Rows with the same id and text are deduplicated even if they have no words. A Bloom filter selects the candidates
    for removal, and all other rows pass through without a shuffle.
    """
    rows = _with_canonical_docs(docs, shingle_words, percent, SLICE_BYTES, SUBSET_COST)
    is_non_canonical = (col("senior") != document_sort_key()).alias("is_junior")
    keys = stage(
        rows.select(struct("doc_id", "text_hash").alias("key"), is_non_canonical)
    )
    non_canonical_keys = keys.filter("is_junior")
    # Add non-canonical keys a second time so the Bloom filter flags them as duplicates.
    is_candidate = possibly_repeated(
        keys.union(non_canonical_keys), xxhash64("key"), MAX_FILTER_BYTES
    )
    keyed = wrap_rows(docs, key=document_key())
    deduplicated = first_per_key(keyed.filter(is_candidate)).join(
        non_canonical_keys.distinct(), "key", "anti"
    )
    return keyed.filter(~is_candidate).unionByName(deduplicated).select("row.*")
