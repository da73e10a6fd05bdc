"""Top-k rankings of hashtags, mentions, links, authors, photos and retweets per dataset.

`k` is the number of rows kept per dataset and chart; 0 means no limit.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_output_path
from postlens.operators import hashtags, panels, retweets
from postlens.operators.catalog import is_published, is_started
from postlens.scale.scratch import materialize
from postlens.sources.outputs import WRITERS
from postlens.sources.tables import read_table


def top_hashtags(
    spark: SparkSession, data_dir: str, k: int = panels.TOP_ENTITIES
) -> DataFrame:
    """Rank each dataset's most used hashtags."""
    return panels.top_hashtags(read_table(spark, data_dir, "posts"), k)


def top_mentions(
    spark: SparkSession, data_dir: str, k: int = panels.TOP_ENTITIES
) -> DataFrame:
    """Rank each dataset's most mentioned accounts."""
    return panels.top_mentions(read_table(spark, data_dir, "posts"), k)


def top_links(
    spark: SparkSession, data_dir: str, k: int = panels.TOP_LINKS
) -> DataFrame:
    """Rank each dataset's most shared URLs and most linked domains."""
    return panels.top_links(read_table(spark, data_dir, "posts"), k)


def top_authors(
    spark: SparkSession, data_dir: str, k: int = panels.TOP_AUTHORS
) -> DataFrame:
    """Rank each dataset's authors by follower count and by follow ratio."""
    return panels.top_authors(read_table(spark, data_dir, "posts"), k)


def top_photos(
    spark: SparkSession, data_dir: str, k: int = panels.TOP_PHOTOS
) -> DataFrame:
    """Rank each dataset's most posted photos."""
    return panels.top_photos(read_table(spark, data_dir, "posts"), k)


def top_retweets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = retweets.TOP_RETWEETS,
) -> DataFrame:
    """Rank each dataset's most retweeted original posts and save the rankings as CSV."""
    ranked = materialize(retweets.top_retweets(read_table(spark, data_dir, "posts"), k))
    WRITERS["top_retweets"](ranked, get_output_path(spark, output_dir, "top_retweets"))
    return ranked


def public_summary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ranking panels for each published dataset's summary page."""
    published = read_table(spark, data_dir, "datasets").filter(
        is_published() & is_started()
    )
    return panels.summary_pages(published, read_table(spark, data_dir, "posts"))


def refine_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest narrower searches by adding a top hashtag, mention or author to each search term."""
    datasets = read_table(spark, data_dir, "datasets")
    return panels.refine_terms(datasets, read_table(spark, data_dir, "posts"))


def hashtag_drilldown(
    spark: SparkSession, data_dir: str, k: int = panels.TOP_ENTITIES
) -> DataFrame:
    """Summarise each dataset filtered by each of its top hashtags."""
    return hashtags.hashtag_drilldown(read_table(spark, data_dir, "posts"), k)
