"""Topic clustering of resources, using spherical k-means on the words of their names, descriptions and columns.

The catalog is clustered recursively. Each *branch* is fitted in a single task on a bounded sample: the fit deliberately
over-clusters the sample, then merges clusters with similar centroids. The sparse centroids are kept in a DataFrame, and
a join assigns all of the branch's resources to them. A branch with more topics than one fit can separate is split
again, as are the resources that match no centroid. The number of topics is therefore determined by the data, and the
memory needed on any single node does not grow with the input.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns
from portalyard.functions.text import tokens
from portalyard.operators.graph import find_component_roots
from portalyard.operators.joins import join_lookup, join_salted
from portalyard.operators.learning.centres import CENTROID_SCHEMA, fit_centroids
from portalyard.operators.learning.features import tokenize_resources
from portalyard.operators.ordering import first_per_key, number_rows, top_per_key
from portalyard.sources.scratch import materialize

SAMPLE_RESOURCES = 8192
MAX_CLUSTERS = 256
WORDS_PER_TOPIC = 8

# The title frequency at which a word gets full weight, and the minimum weight, for words that never appear in a title.
_FULL_TITLE_SHARE, _UNTITLED_WEIGHT = 0.05, 0.05
_WORDS_PER_NAME = 3


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return ``(word, weight, share)`` for every word that occurs in at least two resources.

    Catalog texts contain a lot of boilerplate and standard columns. Unlike those, topical words also tend to appear
    in titles, so each word's inverse document frequency (IDF) is weighted by how often it occurs in a title.
    """
    n_documents = documents.count()
    occurrences = documents.selectExpr(
        "name_words", "explode(array_distinct(words)) AS word"
    )
    word_counts = occurrences.groupBy("word").agg(
        *to_columns(
            "count(*) AS n", "count_if(array_contains(name_words, word)) AS n_titles"
        )
    )
    title_weight = f"IF(word RLIKE '^[0-9]+$', 0, sqrt(least(n_titles / n / {_FULL_TITLE_SHARE}, 1)))"
    weight = (
        f"ln(({n_documents} + 1) / n) * greatest({title_weight}, {_UNTITLED_WEIGHT})"
    )
    return word_counts.filter("n >= 2").selectExpr(
        "word", f"{weight} AS weight", f"n / {n_documents} AS share"
    )


def _vectorize_documents(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(resource_id, terms)``: each vocabulary ``word``, its L2-normalized ``weight`` and corpus ``mean``."""
    term_counts = (
        documents.selectExpr("resource_id", "explode(words) AS word")
        .groupBy("resource_id", "word")
        .count()
    )
    normalized_weight = "count * weight / sqrt(sum(pow(count * weight, 2)) OVER (PARTITION BY resource_id)) AS weight"
    known_terms = join_lookup(
        term_counts, vocabulary, ["word"], spread_by=["resource_id"]
    )
    weights = materialize(
        known_terms.selectExpr("resource_id", "word", normalized_weight)
    )
    means = weights.groupBy("word").agg(
        (F.sum("weight") / max(1, documents.count())).alias("mean")
    )
    by_resource = join_lookup(
        weights, materialize(means), ["word"], spread_by=["resource_id"]
    ).groupBy("resource_id")
    return materialize(
        by_resource.agg(
            F.expr("sort_array(collect_list(struct(word, weight, mean))) AS terms")
        )
    )


def _split_clusters(
    documents: DataFrame, sample_size: int, max_clusters: int
) -> DataFrame:
    """Assign materialized ``(resource_id, terms, cluster)`` rows to subclusters; ``open`` flags those to split again."""
    sizes = materialize(documents.groupBy("cluster").count())
    with_sizes = join_lookup(documents, sizes, ["cluster"], spread_by=["resource_id"])
    sample = with_sizes.filter(
        f"pmod(xxhash64(resource_id, cluster), count) < {sample_size:d}"
    ).groupBy("cluster")
    centroids = materialize(
        sample.applyInArrow(
            lambda table: fit_centroids(table, max_clusters), CENTROID_SCHEMA
        )
    )

    terms = documents.selectExpr("resource_id", "cluster", "inline(terms)")
    matched_terms = join_lookup(
        terms, centroids, ["cluster", "word"], spread_by=["resource_id"]
    )
    cosine = F.expr("round(sum(weight * share), 9) AS cosine")
    similarities = matched_terms.groupBy(
        "resource_id", "centre", "part", "is_open"
    ).agg(cosine)
    nearest = first_per_key(similarities, ["resource_id"], ["-cosine", "centre"])
    assignments = documents.join(nearest, "resource_id", "left")
    subcluster_exprs = (
        "xxhash64(cluster, part) AS cluster",
        "is_open IS NOT FALSE AS open",
    )
    return materialize(
        assignments.selectExpr("resource_id", "terms", *subcluster_exprs)
    )


def _cluster_documents(
    documents: DataFrame, sample_size: int, max_clusters: int
) -> tuple[DataFrame, bool]:
    """Return the documents with their ``cluster``, and whether more than one level of splitting was needed."""
    split = partial(_split_clusters, sample_size=sample_size, max_clusters=max_clusters)
    levels = []
    branches = documents.selectExpr("*", "0L AS cluster")
    while not levels or not branches.isEmpty():
        levels.append(split(branches))
        branches = levels[-1].filter("open").drop("open")
    return (
        reduce(DataFrame.union, levels).filter("NOT open").drop("open"),
        len(levels) > 1,
    )


def _describe_topics(assignments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Number the clusters by descending size and name each after the words that are overrepresented in it."""
    aggregates = to_columns(
        "count(*) AS topic_size", "struct(-count(*), min(resource_id)) AS place"
    )
    sizes = assignments.groupBy("cluster").agg(*aggregates)
    numbered = number_rows(sizes, ["place"]).selectExpr(
        "cluster", "topic_size", "int(i) AS topic_id"
    )
    word_counts = (
        assignments.selectExpr("cluster", "explode(terms.word) AS word")
        .groupBy("cluster", "word")
        .count()
    )
    word_stats = word_counts.join(numbered, "cluster").join(vocabulary, "word")
    relevance_order = "weight * count * ln(count / topic_size / share) DESC, word"
    top_words = top_per_key(word_stats, ["cluster"], relevance_order, WORDS_PER_TOPIC)
    topics = top_words.groupBy("cluster", "topic_id", "topic_size").agg(
        *to_columns("sort_array(collect_list(struct(rank, word))).word AS topic_words")
    )
    name_expr = (
        f"array_join(slice(topic_words, 1, {_WORDS_PER_NAME}), ', ') AS topic_name"
    )
    return materialize(topics.selectExpr("*", name_expr))


def _merge_split_topics(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Merge clusters of the same topic that ended up in different branches.

    Each top word votes for the largest cluster that lists it. A cluster is merged with any cluster that gets at least
    ``WORDS_PER_TOPIC / 2`` of its votes.
    """
    words = topics.selectExpr("cluster", "topic_id", "explode(topic_words) AS word")
    leaders = words.groupBy("word").agg(F.min_by("cluster", "topic_id").alias("leader"))
    votes = (
        join_salted(words, leaders, ["word"], spread_by=["cluster"])
        .groupBy("cluster", "leader")
        .count()
    )
    roots = find_component_roots(
        votes.filter(f"2 * count >= {WORDS_PER_TOPIC}").drop("count")
    ).toDF("cluster", "merged")
    joined = join_lookup(
        assignments, roots, ["cluster"], "left", spread_by=["resource_id"]
    )
    return joined.selectExpr(
        "resource_id", "terms", "coalesce(merged, cluster) AS cluster"
    )


def resource_topics(
    resources: DataFrame,
    sample_size: int = SAMPLE_RESOURCES,
    max_clusters: int = MAX_CLUSTERS,
) -> DataFrame:
    """Return each resource with its topic's ID, name, top words and size, or nulls if it shares no word with another.

    Each fit samples about ``sample_size`` resources and produces at most ``max_clusters`` clusters. The total number
    of topics is unbounded.
    """
    name_words = f"{tokens('name')} AS name_words"
    documents = materialize(
        tokenize_resources(resources).selectExpr(
            "resource_id", "domain", "name", name_words, "words"
        )
    )
    vocabulary = materialize(_build_vocabulary(documents))
    assignments, is_multilevel = _cluster_documents(
        _vectorize_documents(documents, vocabulary), sample_size, max_clusters
    )
    if is_multilevel:
        assignments = _merge_split_topics(
            assignments, _describe_topics(assignments, vocabulary)
        )
    topics = _describe_topics(assignments, vocabulary)
    labeled = join_lookup(
        assignments.select("resource_id", "cluster"),
        topics,
        ["cluster"],
        spread_by=["resource_id"],
    )
    return documents.join(labeled, "resource_id", "left").select(
        "resource_id",
        "domain",
        "name",
        "topic_id",
        "topic_name",
        "topic_words",
        "topic_size",
    )
