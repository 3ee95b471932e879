"""Friend-recommendation queries over the ``friend_lists`` and ``lookup_requests`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import communities, graph, network
from kith.sources import sinks
from kith.sources.tables import read_table
from kith.session import scratch_path


def _lists(spark: SparkSession, root: str, dedupe: bool = False) -> DataFrame:
    return graph.friend_lists(read_table(spark, root, "friend_lists"), dedupe=dedupe)


def recommend_friends(spark: SparkSession, root: str) -> DataFrame:
    """Top ten non-friends per user by mutual friends."""
    return graph.recommend_friends(_lists(spark, root))


def direct_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.direct_edges(_lists(spark, root))


def friend_pairs(spark: SparkSession, root: str) -> DataFrame:
    return graph.friend_pairs(_lists(spark, root))


def tagged_connections(spark: SparkSession, root: str) -> DataFrame:
    return graph.tagged_connections(_lists(spark, root))


def mutual_friend_counts(spark: SparkSession, root: str) -> DataFrame:
    return graph.mutual_friend_counts(_lists(spark, root))


def exclude_direct_friends(spark: SparkSession, root: str) -> DataFrame:
    return graph.candidate_pairs(_lists(spark, root))


def mirror_candidates(spark: SparkSession, root: str) -> DataFrame:
    return graph.mirror_candidates(graph.candidate_pairs(_lists(spark, root)))


def top_k_candidates(spark: SparkSession, root: str) -> DataFrame:
    lists = _lists(spark, root)
    return graph.top_k_candidates(graph.mirror_candidates(graph.candidate_pairs(lists, both_ways=True), both_ways=True))


def recommendation_lists(spark: SparkSession, root: str) -> DataFrame:
    lists = _lists(spark, root)
    top = graph.top_k_candidates(graph.mirror_candidates(graph.candidate_pairs(lists, both_ways=True), both_ways=True))
    return graph.recommendation_lists(top)


def pair_expansion_by_user(spark: SparkSession, root: str) -> DataFrame:
    return graph.pair_expansion_by_user(_lists(spark, root))


def recommend_friends_all_users(spark: SparkSession, root: str) -> DataFrame:
    return graph.recommend_friends(_lists(spark, root), include_empty=True)


def recommend_friends_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return graph.recommend_friends(_lists(spark, root, dedupe=True))


def recommend_friends_symmetric(spark: SparkSession, root: str) -> DataFrame:
    return graph.recommend_friends_symmetric(_lists(spark, root))


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    return graph.recommend_for_users(_lists(spark, root), read_table(spark, root, "lookup_requests"))


def recommendations_for_requests(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "lookup_requests")
    return graph.recommendations_for_requests(_lists(spark, root), requests)


def users_without_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return graph.users_without_recommendations(_lists(spark, root))


def symmetric_friend_lists(spark: SparkSession, root: str) -> DataFrame:
    return graph.symmetric_friend_lists(_lists(spark, root))


def graph_pair_totals(spark: SparkSession, root: str) -> DataFrame:
    return graph.graph_pair_totals(_lists(spark, root))


def approx_candidate_pair_count(spark: SparkSession, root: str) -> DataFrame:
    return graph.approx_candidate_pair_count(_lists(spark, root))


def write_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Write the recommendation lines to a fresh folder; returns ``(position, line)``."""
    written = sinks.write_recommendations(
        graph.recommend_friends(_lists(spark, root)), scratch_path(spark, "recommendations")
    )
    return written.select("position", "line")


def write_adjacency_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the symmetric graph as adjacency text to a fresh folder; returns ``(position, line)``."""
    lists = graph.symmetric_friend_lists(_lists(spark, root))
    return sinks.write_adjacency_lines(lists, scratch_path(spark, "adjacency"))


def candidate_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of candidate pairs per mutual-friend count, to see how scores are spread."""
    return graph.candidate_score_histogram(_lists(spark, root))


def recommendations_by_degree(spark: SparkSession, root: str) -> DataFrame:
    """Per power-of-two bucket of list entries: users, users served, full lists and mean best score."""
    return graph.recommendations_by_degree(_lists(spark, root))


def recommendation_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per user, recommendations on the graph as listed against the symmetric graph's."""
    return graph.recommendation_overlap(_lists(spark, root))


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    """The separate circle of every user, which recommendations never lead out of."""
    return network.friend_components(_lists(spark, root))


def user_influence(spark: SparkSession, root: str) -> DataFrame:
    """How much each user is listed by influential users: whom to suggest where mutual friends are missing."""
    return network.user_influence(_lists(spark, root))


def friend_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Per user, how many pairs of its friends are friends: closed circles leave few new people to recommend."""
    return network.friend_triangles(_lists(spark, root))


def recommendation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every recommendation with the mutual friends behind it."""
    lists = _lists(spark, root)
    return network.recommendation_reasons(lists, top_k_candidates(spark, root))


def friend_list_faults(spark: SparkSession, root: str) -> DataFrame:
    """Owners whose lists distort scores, with the kinds and numbers of their faults."""
    return graph.friend_list_faults(_lists(spark, root))


def request_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many lookup requests were broken, answered or went away empty-handed."""
    return graph.request_coverage_by_day(_lists(spark, root), read_table(spark, root, "lookup_requests"))


def friend_reach_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """How many users are within one, two, three or more steps of each other."""
    return network.friend_reach(_lists(spark, root))


def friend_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of users with many friendships inside and few outside, finer than the separate circles."""
    return communities.friend_communities(_lists(spark, root))
