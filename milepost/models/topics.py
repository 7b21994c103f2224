"""Cluster accidents into topics based on their free-text descriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    ln,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from milepost.functions.text import extract_words
from milepost.operators.frames import (
    deduplicate_by_id,
    alias_columns,
    with_columns_evaluated_once,
)
from milepost.operators.ranking import top_per_key
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize, materialize_job

PLACE_COLUMNS = ("street", "city", "county")

# A term is treated as a place name if it has at most this many description occurrences per address occurrence.
_PLACE_NAME_USAGE_RATIO = 4
_CANDIDATES_PER_PASS = 256
_TERMS_PER_LABEL = 3
_COSINE_DIGITS = 9


def cluster_descriptions(
    accidents: DataFrame, min_similarity: float = 0.8, min_share: float = 0.0002
) -> DataFrame:
    """Cluster accidents by the terms in their full descriptions, without a preset number of clusters.

    Returns each accident's ``topic`` and that topic's representative ``topic_terms``; both are null if the description
    shares no term with any cluster leader. Place names, inferred from the table's own addresses, are excluded. All
    other terms are weighted by inverse document frequency and by inverse position, as in PositionRank.

    Uses leader clustering over wordings (distinct term sequences). A wording that matches no existing cluster becomes
    a leader if `min_share` of all accidents have a cosine similarity of at least `min_similarity` with it and with no
    earlier leader. The most frequent wordings are tried first, and the search stops only when no wording qualifies,
    so a rare topic is not absorbed into another however much its wordings vary.
    """

    def assign_topics() -> DataFrame:
        documents = materialize(_extract_terms(accidents))
        wording_counts = materialize(
            documents.groupBy("wording", "terms").agg(count("*").alias("n"))
        )
        document_count = documents.count()
        vectors = materialize(
            _build_unit_vectors(wording_counts, _compute_idf(documents, document_count))
        )
        leaders = _find_leaders(vectors, min_similarity, min_share * document_count)
        clusters = materialize(
            _assign_nearest_leader(vectors, leaders).select("wording", "topic")
        )
        topics = materialize(
            clusters.join(
                broadcast_if_small(materialize(_build_topic_labels(vectors, clusters))),
                "topic",
            )
        )
        assigned = documents.join(broadcast_if_small(topics), "wording", "left")
        return assigned.select(col("id").alias("accident_id"), "topic", "topic_terms")

    return materialize_job(accidents.sparkSession, assign_topics)


def _extract_terms(accidents: DataFrame) -> DataFrame:
    """Return each id's ``address`` tokens, distinct non-address ``terms`` in order, and their hash as ``wording``."""
    address = array_distinct(extract_words(concat_ws(" ", *PLACE_COLUMNS)))
    deduplicated = with_columns_evaluated_once(
        deduplicate_by_id(accidents, "description", *PLACE_COLUMNS), address=address
    )
    documents = with_columns_evaluated_once(
        deduplicated, terms=array_except(extract_words("description"), "address")
    )
    return documents.select(
        "id", "address", "terms", xxhash64("terms").alias("wording")
    )


def _compute_idf(documents: DataFrame, document_count: int) -> DataFrame:
    """Compute the inverse document frequency (``idf``) of each ``term``, excluding place names."""
    text_terms = documents.select(
        explode("terms").alias("term"), lit(True).alias("in_text")
    )
    occurrences = text_terms.union(documents.select(explode("address"), lit(False)))
    counts = occurrences.groupBy("term").agg(
        *alias_columns(n_texts=count_if("in_text"), n_places=count_if(~col("in_text")))
    )
    vocabulary = counts.filter(
        col("n_texts") > _PLACE_NAME_USAGE_RATIO * col("n_places")
    )
    return materialize(
        vocabulary.select(
            "term", ln((document_count + 1) / col("n_texts")).alias("idf")
        )
    )


def _build_unit_vectors(wording_counts: DataFrame, idf_weights: DataFrame) -> DataFrame:
    """Return each ``wording``, its count ``n`` and an L2-normalized ``vector`` of (term, idf, value) structs."""
    terms = wording_counts.select(
        "wording", "n", posexplode("terms").alias("position", "term")
    )
    ordered_terms = sort_array(collect_list(struct("position", "term", "idf")))
    weighted = transform(
        ordered_terms,
        lambda entry, rank: entry.withField("value", entry["idf"] / (rank + 1)),
    )
    vectors = (
        terms.join(broadcast_if_small(idf_weights), "term")
        .groupBy("wording", "n")
        .agg(weighted.alias("vector"))
    )
    squared_norm = aggregate(
        "vector.value", lit(0.0), lambda acc, value: acc + value * value
    )
    normalized = transform(
        "vector", lambda entry: entry.withField("value", entry["value"] / col("length"))
    )
    return with_columns_evaluated_once(vectors, length=sqrt(squared_norm)).select(
        "wording", "n", normalized.alias("vector")
    )


def _find_leaders(
    vectors: DataFrame, min_similarity: float, min_support: float
) -> list[int]:
    """Return the leader wordings. Their supporting accidents are disjoint, so there are at most 1 / min_share."""
    leaders, unassigned = [], vectors
    while new_leaders := _find_next_leaders(unassigned, min_similarity, min_support):
        leaders += new_leaders
        assigned = materialize(
            _assign_nearest_leader(unassigned, new_leaders).filter(
                col("cosine") >= min_similarity
            )
        )
        unassigned = materialize(unassigned.join(assigned, "wording", "left_anti"))
    return leaders


def _find_next_leaders(
    unassigned: DataFrame, min_similarity: float, min_support: float
) -> list[int]:
    """Return the next batch of leaders among the unassigned wordings; it is empty only if none qualifies.

    Two cheap heuristics run first, so that large clusters are assigned before the pairwise similarity join.
    """

    def filter_by_support(proposals: list[int]) -> list[int]:
        if not proposals:
            return []
        assigned = _assign_nearest_leader(unassigned, proposals).filter(
            col("cosine") >= min_similarity
        )
        support = (
            assigned.groupBy("topic")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= min_support)
        )
        return [
            proposals[topic]
            for topic, _ in sorted(
                support.collect(), key=lambda row: (-row.n, row.topic)
            )
        ]

    if new_leaders := filter_by_support(
        _select_dissimilar_candidates(
            unassigned.sort(desc("n"), "wording"), min_similarity
        )
    ):
        return new_leaders

    # Relax the pruning bounds to keep similarities that round up to `min_similarity`.
    min_cosine = min_similarity - 10**-_COSINE_DIGITS
    prefixes = materialize(_build_prefix_index(unassigned, min_cosine))
    candidates = materialize(
        unassigned.join(
            _prune_by_support_bound(prefixes, min_support), "wording", "left_semi"
        )
    )
    if candidates.isEmpty():
        return []
    # Sorting by hash gives an unbiased sample, which should hit any cluster with a large share of the candidates.
    if new_leaders := filter_by_support(
        _select_dissimilar_candidates(candidates.sort("wording"), min_similarity)
    ):
        return new_leaders

    similar_pairs = _compute_cosine_similarities(
        _generate_candidate_pairs(candidates, prefixes, min_cosine), unassigned
    ).filter(col("cosine") >= min_similarity)
    supported = (
        similar_pairs.groupBy("wording")
        .agg(F.sum("n").alias("support"))
        .filter(col("support") >= min_support)
    )
    verified = _select_dissimilar_candidates(
        candidates.join(materialize(supported), "wording").sort(desc("n"), "wording"),
        min_similarity,
    )
    # Competing candidates can split their accidents so that none reaches `min_support`, but each qualifies alone.
    return filter_by_support(verified) or verified[:1]


def _select_dissimilar_candidates(
    candidates: DataFrame, min_similarity: float
) -> list[int]:
    """Greedily select mutually dissimilar wordings from the first `_CANDIDATES_PER_PASS` candidates."""
    selected = {}
    for candidate in candidates.take(_CANDIDATES_PER_PASS):
        weights = {entry.term: entry.value for entry in candidate.vector}
        cosines = (
            sum(weight * other.get(term, 0) for term, weight in weights.items())
            for other in selected.values()
        )
        if all(cosine < min_similarity for cosine in cosines):
            selected[candidate.wording] = weights
    return list(selected)


def _build_prefix_index(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Index each wording's rarest terms for prefix filtering: any pair that reaches `min_cosine` shares one of them.

    A term's ``rest`` is its suffix norm: the L2 norm of the vector without all rarer terms. The cosine similarity is
    at most the product of the two suffix norms at the rarest shared term.
    """
    entries = vectors.select("wording", "n", inline("vector"))
    document_frequencies = materialize(
        entries.groupBy("term").agg(F.sum("n").alias("uses"))
    )
    frequency_window = Window.partitionBy("wording").orderBy(desc("uses"), "term")
    suffix_norm = sqrt(F.sum(col("value") * col("value")).over(frequency_window))
    suffix_norms = entries.join(
        broadcast_if_small(document_frequencies), "term"
    ).select("wording", "n", "term", suffix_norm.alias("rest"))
    return suffix_norms.filter(col("rest") >= min_cosine)


def _prune_by_support_bound(prefixes: DataFrame, min_support: float) -> DataFrame:
    """Keep the wordings that would reach `min_support` if every wording sharing a prefix term were a match."""
    term_support = materialize(
        prefixes.groupBy("term").agg(F.sum("n").alias("holders"))
    )
    by_wording = prefixes.join(broadcast_if_small(term_support), "term").groupBy(
        "wording", "n"
    )
    bounds = by_wording.agg(F.sum(col("holders") - col("n")).alias("others"))
    return materialize(
        bounds.filter(col("n") + col("others") >= min_support).select("wording")
    )


def _generate_candidate_pairs(
    candidates: DataFrame, prefixes: DataFrame, min_cosine: float
) -> DataFrame:
    """Pair each candidate ``wording`` with every ``other`` that could reach `min_cosine`, including itself."""
    candidate_prefixes = materialize(
        prefixes.join(candidates, "wording", "left_semi").drop("n")
    )
    other_prefixes = prefixes.select(
        "term", *alias_columns(other=col("wording"), other_rest=col("rest"))
    )
    # Repartition before the join, because even a small file can fan out into many pairs.
    repartitioned = other_prefixes.repartition(
        prefixes.sparkSession.sparkContext.defaultParallelism, "other"
    )
    pairs = repartitioned.join(broadcast_if_small(candidate_prefixes), "term").filter(
        col("rest") * col("other_rest") >= min_cosine
    )
    return pairs.select("wording", "other").distinct()


def _compute_cosine_similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each pair's ``wording``, the other wording's accident count ``n``, and their ``cosine`` similarity."""
    weights = map_from_arrays("vector.term", "vector.value")
    left_vectors = vectors.select("wording", weights.alias("values"))
    right_vectors = vectors.select(
        "n", *alias_columns(other=col("wording"), other_values=weights)
    )
    joined = pairs.join(broadcast_if_small(left_vectors), "wording").join(
        broadcast_if_small(right_vectors), "other"
    )
    products = map_zip_with(
        "values", "other_values", lambda _, left, right: zeroifnull(left * right)
    )
    cosine = aggregate(
        map_values(products), lit(0.0), lambda acc, product: acc + product
    )
    return joined.select(
        "wording", "n", F.round(cosine, _COSINE_DIGITS).alias("cosine")
    )


def _assign_nearest_leader(vectors: DataFrame, leaders: list[int]) -> DataFrame:
    """Assign each wording the index of its nearest leader as ``topic``, along with their ``cosine`` similarity."""
    entries = vectors.select("wording", "n", inline("vector"))
    topic = (
        array_position(lit(leaders).cast("array<bigint>"), col("wording")).cast("int")
        - 1
    )
    leader_weights = materialize(
        entries.filter(topic >= 0).select(
            "term", *alias_columns(topic=topic, centre=col("value"))
        )
    )
    by_pair = entries.join(broadcast_if_small(leader_weights), "term").groupBy(
        "wording", "n", "topic"
    )
    cosines = by_pair.agg(
        F.round(F.sum(col("value") * col("centre")), _COSINE_DIGITS).alias("cosine")
    )
    nearest_topic = max_by("topic", struct("cosine", -col("topic")))
    return cosines.groupBy("wording", "n").agg(
        *alias_columns(topic=nearest_topic, cosine=F.max("cosine"))
    )


def _build_topic_labels(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Label each topic with its top terms by TF-IDF, as ``topic_terms``."""
    entries = vectors.join(clusters, "wording").select("topic", "n", inline("vector"))
    scores = entries.groupBy("topic", "term").agg(
        (-F.sum("n") * F.max("idf")).alias("rank")
    )
    top_terms = top_per_key(scores, ["topic"], ["rank", "term"], _TERMS_PER_LABEL)
    ranked = top_terms.groupBy("topic").agg(
        sort_array(collect_list(struct("rank", "term"))).alias("best")
    )
    label_terms = F.filter(
        "best", lambda entry: entry["rank"] < col("best")[0]["rank"] / 2
    )
    return ranked.select(
        "topic", array_join(label_terms["term"], ", ").alias("topic_terms")
    )
