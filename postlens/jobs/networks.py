"""Per-dataset graph analysis of mentions, retweets, replies and hashtag co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import communities, hashtags, network, retweets, threads
from postlens.sources.tables import read_table


def mention_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's outgoing and incoming mentions, neighbours and reciprocal edges."""
    return network.mention_degrees(
        network.mention_links(read_table(spark, data_dir, "posts"))
    )


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each dataset's mention graph."""
    return network.mention_components(
        network.mention_links(read_table(spark, data_dir, "posts"))
    )


def mention_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = network.PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each account's PageRank in its dataset's mention graph."""
    return network.pagerank(
        network.mention_links(read_table(spark, data_dir, "posts")), iterations
    )


def network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected accounts and hashtags in each dataset."""
    edges = communities.interaction_graph(read_table(spark, data_dir, "posts"))
    return communities.find_communities(edges)


def retweet_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dataset's weighted graph of retweets between accounts."""
    return retweets.retweet_network(read_table(spark, data_dir, "posts"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each dataset's reply threads, with every post's root, depth and thread size."""
    return threads.reply_threads(read_table(spark, data_dir, "posts"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and their association strength in each dataset."""
    return hashtags.hashtag_cooccurrence(read_table(spark, data_dir, "posts"))
