import os
import tempfile

import pytest

from listwright.plans import patches as batch_patches
from listwright.plans import pages as P
from listwright.sources.tables import read_table
from listwright.streaming import first_seen, patch_counts, patch_upsert, profile_stream
from listwright.streaming.common import BatchLog, fresh_state_dir, stream_table
from oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_first_seen(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(first_seen.run_stream_first_seen_urls(spark, folder), folder,
                first_seen.FIRST_SEEN_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_patch_counts(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(patch_counts.run_stream_patch_counts(spark, folder), folder,
                patch_counts.PATCH_COUNTS_SQL)


@pytest.mark.parametrize("which", ["odd"])
def test_patch_upsert_equals_batch(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(patch_upsert.run_stream_patch_upsert(spark, folder), folder,
                batch_patches.APPLY_ITEM_PATCHES_SQL)


def _split_table(spark, folder, name, parts, order):
    """Write a table as ``parts`` files in arrival order, one per trigger."""
    out = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    df = read_table(spark, folder, name)
    target = f"{out}/{name}.parquet"
    df.repartitionByRange(parts, order).write.parquet(target)
    return out


def test_patch_upsert_restart(spark, odd):
    """Three files streamed as three batches, then a restart that reads a
    fourth file: the result equals the batch job over all files."""
    from pyspark.sql import functions as F

    pros = read_table(spark, odd, "pros")
    patches = read_table(spark, odd, "pro_patches")
    src = tempfile.mkdtemp(prefix="patches-", dir="/tmp")
    folder = f"{src}/pro_patches.parquet"
    first, rest = patches.filter(F.col("patch_id") % 4 != 3), patches.filter(F.col("patch_id") % 4 == 3)
    first.repartitionByRange(3, "patch_id").write.parquet(folder)
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    patch_upsert.stream_patch_upsert(spark, pros, stream, state)
    rest.coalesce(1).write.mode("append").parquet(folder)
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    got = patch_upsert.stream_patch_upsert(spark, pros, stream, state)
    want = batch_patches.apply_item_patches(pros, patches).table
    assert rows_of_spark(got) == rows_of_spark(want)


def test_profile_stream_equals_batch(spark, sf001):
    got = profile_stream.run_stream_profile_extract(spark, sf001)
    pages = read_table(spark, sf001, "crawl_pages")
    good = P.ingest_pages(pages).good.withColumn("http_status", P.F.lit(200))
    want = P.profile_fields_with_fetch(good).select(*profile_stream.OUT)
    assert rows_of_spark(got.select(*profile_stream.OUT)) == rows_of_spark(want)


def test_patch_counts_restart_and_redelivery(spark, odd):
    """Items in three files of random order (copies land in different
    batches), then a restart after the whole table is delivered once more:
    nothing counts twice."""
    from pyspark.sql import functions as F

    patches = read_table(spark, odd, "pro_patches")
    src = tempfile.mkdtemp(prefix="patches-", dir="/tmp")
    folder = f"{src}/pro_patches.parquet"
    (patches.withColumn("_r", F.rand(11)).repartitionByRange(3, "_r").drop("_r")
     .write.parquet(folder))
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    patch_counts.stream_patch_counts(spark, stream, state)
    patches.coalesce(1).write.mode("append").parquet(folder)
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    got = patch_counts.stream_patch_counts(spark, stream, state)
    assert_same(got, odd, patch_counts.PATCH_COUNTS_SQL)


@pytest.mark.parametrize("lateness", [None, "3650 days"])
def test_first_seen_restart_late_and_redelivered(spark, odd, lateness):
    """Items in three files of random order, so early-emitted items arrive
    late; a restart then sees the whole table once more."""
    from pyspark.sql import functions as F

    patches = read_table(spark, odd, "pro_patches")
    src = tempfile.mkdtemp(prefix="patches-", dir="/tmp")
    folder = f"{src}/pro_patches.parquet"
    (patches.withColumn("_r", F.rand(5)).repartitionByRange(3, "_r").drop("_r")
     .write.parquet(folder))
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    first_seen.stream_first_seen(spark, stream, state, lateness)
    patches.coalesce(1).write.mode("append").parquet(folder)
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    got = first_seen.stream_first_seen(spark, stream, state, lateness)
    assert_same(got, odd, first_seen.FIRST_SEEN_SQL)


def test_first_seen_passes_on_new_or_earlier_items_only(spark, odd):
    """The whole table arrives three times: nothing is passed on after the first time."""
    patches = read_table(spark, odd, "pro_patches")
    src = tempfile.mkdtemp(prefix="patches-", dir="/tmp")
    for _ in range(3):
        patches.coalesce(1).write.mode("append").parquet(f"{src}/pro_patches.parquet")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    first_seen.stream_first_seen(spark, stream_table(spark, src, "pro_patches", max_files_per_trigger=1), state)
    passed = spark.read.schema(first_seen.CHANGES).parquet(f"{state}/changes")
    assert passed.count() == patches.filter("bbb_url IS NOT NULL").select("bbb_url").distinct().count()


def test_profile_stream_restart_and_redelivery(spark, odd):
    """Pages in three files of random order, then a restart that sees every
    page once more: the result equals the batch extraction."""
    from pyspark.sql import functions as F

    pages = read_table(spark, odd, "crawl_pages")
    src = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    folder = f"{src}/crawl_pages.parquet"
    (pages.withColumn("_r", F.rand(3)).repartitionByRange(3, "_r").drop("_r")
     .write.parquet(folder))
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    stream = stream_table(spark, src, "crawl_pages", max_files_per_trigger=1)
    profile_stream.stream_profile_extract(spark, stream, state)
    pages.coalesce(1).write.mode("append").parquet(folder)
    stream = stream_table(spark, src, "crawl_pages", max_files_per_trigger=1)
    got = profile_stream.stream_profile_extract(spark, stream, state)
    good = P.ingest_pages(pages).good.withColumn("http_status", P.F.lit(200))
    want = P.profile_fields_with_fetch(good).select(*profile_stream.OUT)
    assert rows_of_spark(got.select(*profile_stream.OUT)) == rows_of_spark(want)


def test_patch_upsert_random_order_and_redelivery(spark, odd):
    """Patches in three files of random order, so late items arrive after
    newer ones; a restart then sees every patch once more."""
    from pyspark.sql import functions as F

    pros = read_table(spark, odd, "pros")
    patches = read_table(spark, odd, "pro_patches")
    src = tempfile.mkdtemp(prefix="patches-", dir="/tmp")
    folder = f"{src}/pro_patches.parquet"
    (patches.withColumn("_r", F.rand(9)).repartitionByRange(3, "_r").drop("_r")
     .write.parquet(folder))
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    patch_upsert.stream_patch_upsert(spark, pros, stream, state)
    patches.coalesce(1).write.mode("append").parquet(folder)
    stream = stream_table(spark, src, "pro_patches", max_files_per_trigger=1)
    got = patch_upsert.stream_patch_upsert(spark, pros, stream, state)
    want = batch_patches.apply_item_patches(pros, patches).table
    assert rows_of_spark(got) == rows_of_spark(want)


def test_unreadable_batch_log_is_an_error(spark):
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        BatchLog(spark, "nowhere://store/log").latest("pros")
    assert BatchLog(spark, fresh_state_dir(spark, "empty-log")).latest("pros") is None
