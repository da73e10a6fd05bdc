"""Test that photo matching sends at most file names to Python workers, never bytes or pixels."""

from itertools import combinations

import pytest

from postlens import jobs
from postlens.jobs import deliveries, images
from postlens.operators import components
from postlens.plans.flow import Flow
from postlens.plans.summary import resolve_steps, summary_steps
from postlens.scale.limits import SHARD_ROWS
from postlens.sources.store import DatasetStore
from postlens.sources.tables import read_table
from tests.support.pictures import convert_image, generate_image, png
from tests.support.rows import (
    dataset,
    create_df,
    post,
    collect_sorted_rows,
    write_tables,
)

IMAGE_NAMES = [f"{n:02}.png" for n in range(12)]
# Allows for each file's count, manifest and cluster rows, but not its image content.
OVERHEAD_BYTES = 200 * len(IMAGE_NAMES)


@pytest.fixture
def data_dir(tmp_path):
    """Write one dataset with the same synthetic image under each name in `IMAGE_NAMES`."""
    return write_tables(
        tmp_path / "in",
        datasets=[dataset(1)],
        posts=[post(0, photos=IMAGE_NAMES)],
        media_responses=[
            (name, 200, None, png(generate_image(1))) for name in IMAGE_NAMES
        ],
    )


@pytest.fixture
def sent(spark, monkeypatch):
    """Return an accumulator of the bytes sent to Python workers through `mapInArrow`."""
    total_bytes = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def track_bytes(batch):
        total_bytes.add(batch.nbytes)
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(track_bytes, batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return total_bytes


def test_flow_resumed_after_download_sends_no_images_to_python(
    spark, data_dir, tmp_path, sent
):
    inputs = {name: read_table(spark, data_dir, name) for name in ("datasets", "posts")}
    steps = summary_steps(
        jobs.get_photo_fetcher(spark, data_dir), jobs.DEFAULT_RUN_TIME
    )
    for target_step in ("fetch_media", "photo_matches"):
        flow = Flow(spark, str(tmp_path / "flow"), resolve_steps(steps, [target_step]))
        flow.run(inputs)
    assert flow.read("photo_matches").count() == len(IMAGE_NAMES) ** 2
    assert 0 < sent.value <= OVERHEAD_BYTES


def test_incremental_clustering_sends_no_images_to_python(
    spark, data_dir, tmp_path, sent
):
    for batch_id in ("first", "second"):
        clusters_df = deliveries.add_to_image_clusters(
            spark, data_dir, str(tmp_path / "out"), batch_id
        )
    assert clusters_df.count() == len(IMAGE_NAMES)
    assert sent.value <= OVERHEAD_BYTES


def test_cluster_summary_sends_no_images_to_python(spark, data_dir, sent):
    assert [row.files for row in images.cluster_summary(spark, data_dir).collect()] == [
        len(IMAGE_NAMES)
    ]
    assert sent.value <= OVERHEAD_BYTES


def test_matching_stored_photos_sends_no_images_to_python(spark, data_dir, sent):
    assert images.match_media(spark, data_dir).count() == len(IMAGE_NAMES)
    assert 0 < sent.value <= OVERHEAD_BYTES


def test_matching_mixed_format_store_sends_no_images_to_python(spark, tmp_path, sent):
    contents = [
        convert_image(spark, png(generate_image(1, 96, 128)), fmt)
        for fmt in ("jpeg", "gif", "png")
    ]
    rows = [(1, name, contents[n % 3]) for n, name in enumerate(IMAGE_NAMES)]
    files_df = create_df(spark, "dataset_id BIGINT, file STRING, content BINARY", rows)
    with DatasetStore(spark, str(tmp_path)).replace(files_df.limit(1)) as commit:
        commit.write_unshuffled("media_files", files_df)
    matched_df = images.match_media_store(spark, str(tmp_path))
    assert matched_df.filter("cluster_id IS NOT NULL").count() == len(IMAGE_NAMES)
    assert 0 < sent.value <= OVERHEAD_BYTES


def test_image_pairs_sends_no_images_to_python(spark, data_dir, sent):
    assert (
        images.image_pairs(spark, data_dir).count()
        == len(IMAGE_NAMES) * (len(IMAGE_NAMES) - 1) // 2
    )
    assert sent.value <= OVERHEAD_BYTES


def test_highly_compressible_edges_are_still_sharded(spark, monkeypatch):
    names = [f"{n:03}.png" for n in range(100)]
    shard_rows = 500
    edges_df = create_df(
        spark,
        "scope INT, a STRING, b STRING",
        [(1, *p) for p in combinations(names, 2)],
    )
    oversized_shards = spark.sparkContext.accumulator(0)
    find_components = components._find_shard_components

    def find_components_spy(shard):
        oversized_shards.add(int(shard.num_rows > 1.5 * shard_rows))
        return find_components(shard)

    map_shards = components.map_shards
    monkeypatch.setattr(
        components,
        "map_shards",
        lambda df, keys, _, ddl: map_shards(df, keys, find_components_spy, ddl),
    )
    spark.conf.set(SHARD_ROWS.key, shard_rows)
    try:
        actual = collect_sorted_rows(
            components.connected_components(edges_df, ["scope"])
        )
    finally:
        spark.conf.unset(SHARD_ROWS.key)
    assert actual == [(1, name, names[0], len(names)) for name in names]
    assert oversized_shards.value == 0
