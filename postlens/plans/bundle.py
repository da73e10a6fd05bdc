"""Export a shareable bundle of each dataset's derived files and photos, excluding raw posts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postlens.plans.flow import Batch
from postlens.scale.skew import lookup_join
from postlens.sources.bundles import write_bundles
from postlens.sources.outputs import CSV_LAYOUTS

# Maps each result to its file name in the bundle.
BUNDLE_FILES = {
    "hashtag_counts": "count-hashtags.csv",
    "url_counts": "count-urls.csv",
    "domain_counts": "count-domains.csv",
    "mention_counts": "count-mentions.csv",
    "photo_counts": "count-media.csv",
    "follower_counts": "count-followers.csv",
    "follow_ratios": "follow-ratio.csv",
    "hashtag_edges": "edgelist-hashtags.csv",
    "mention_edges": "edgelist-mentions.csv",
    "top_retweets": "retweets.csv",
    "flat_posts_csv": "tweets.csv",
    "quick_sample": "sample.csv",
    "post_id_list": "tweet-ids.txt",
    "dataset_summaries": "summary.json",
    "match_media": "media-graph.json",
    "fetch_media": "media-checksums-md5.txt",
}


def export_bundles(batch: Batch) -> None:
    """Bundle the output files of upstream steps and record each file in `export_bundle`."""

    def build_entries(result_name: str) -> DataFrame:
        header = (
            ",".join(CSV_LAYOUTS[result_name][0]) + "\n"
            if result_name in CSV_LAYOUTS
            else ""
        )
        source = batch.files(result_name).withColumnRenamed("folder", "source")
        return source.withColumns(
            {"member": lit(BUNDLE_FILES[result_name]), "blank": lit(header)}
        )

    folders = batch.read("datasets").selectExpr("dataset_id", "date_path AS folder")
    entries = reduce(DataFrame.union, map(build_entries, BUNDLE_FILES)).join(
        folders, "dataset_id"
    )
    photos = lookup_join(
        batch.read("media_files"), folders, ["dataset_id"], spread=["file"]
    )
    written_files = write_bundles(entries, photos, batch.commit.folder("bundles"))
    batch.commit.write("export_bundle", written_files)
