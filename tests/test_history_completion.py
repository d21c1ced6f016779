import datetime as dt

import pytest

from listwright import schemas
from listwright.plans import completion, history, matching, patches, phrases
from oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_profile_history_equals_sql(spark, sf001, odd, which):
    folder = odd if which == "odd" else sf001
    assert_same(history.run_profile_history(spark, folder), folder, history.PROFILE_HISTORY_SQL)


@pytest.mark.parametrize("busy_items", [0, 5])
def test_profile_history_of_busy_profiles_equals_sql(spark, odd, monkeypatch, busy_items):
    monkeypatch.setattr(history, "BUSY_ITEMS", busy_items)
    assert_same(history.run_profile_history(spark, odd), odd, history.PROFILE_HISTORY_SQL)


def test_profile_history_moves_items_once(spark, odd):
    plan = history.run_profile_history(spark, odd)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange ") == 1


def _items(spark, items):
    fields = ", ".join(f"{f} {schemas.PRO_PATCHES[f].dataType.simpleString()}"
                       for f in schemas.PATCH_FIELDS)
    return spark.createDataFrame(items, "patch_id long, emitted_at timestamp, source string, "
                                        f"bbb_url string, present_fields array<string>, {fields}")


@pytest.mark.parametrize("busy_items", [0, 1000])
def test_profile_history_of_items_without_time_or_url(spark, monkeypatch, busy_items):
    """Such items set nothing and give no row; a first item that sets only NULL gives one
    for a profile not seen before."""
    monkeypatch.setattr(history, "BUSY_ITEMS", busy_items, raising=False)
    days = [dt.datetime(2024, 1, d) for d in range(1, 4)]

    def item(n, at, url, city):
        return (n, at, "profile", url, ["city"], *[city if f == "city" else None
                                                   for f in schemas.PATCH_FIELDS])

    table = _items(spark, [
        item(1, None, "u", "Ames"), item(2, days[0], "u", None), item(3, days[1], "u", "Boone"),
        item(3, days[1], "u", "Boone"), item(4, days[0], "v", None), item(5, days[2], "v", "Ames"),
        item(6, days[0], None, "Ames")])
    rows = history.profile_history(table).orderBy("bbb_url", "valid_from").collect()
    assert [(r.bbb_url, r.valid_from, r.valid_to, r.city) for r in rows] == [
        ("u", days[1], None, "Boone"), ("v", days[0], days[2], None), ("v", days[2], None, "Ames")]
    assert history.profile_history(table.limit(0)).count() == 0


def test_profile_history_spans(spark):
    def item(n, at, **held):
        return (n, dt.datetime(2024, 1, *at), "profile", "u", list(held),
                *[held.get(f) for f in schemas.PATCH_FIELDS])

    items = [item(5, (3, 9), city="Ames"), item(1, (1, 8), phone_no="None"),
             item(2, (1, 9), city="Boone"), item(3, (1, 9), city="Ames"),
             item(4, (2, 9), city="Ames"), item(6, (3, 10), city=None), item(7, (5, 1), state="IA")]
    rows = history.profile_history(_items(spark, items)).orderBy("valid_from").collect()
    times = [dt.datetime(2024, 1, *t) for t in ((1, 8), (1, 9), (3, 10), (5, 1))]
    assert [(r.valid_from, r.valid_to, r.city, r.state) for r in rows] == list(zip(
        times, [*times[1:], None], [None, "Ames", None, None], [None, None, None, "IA"]))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_complete_pros_fills_gaps_only(spark, sf001, odd, which):
    folder = odd if which == "odd" else sf001
    listings = spark.read.parquet(f"{folder}/review_site_listings.parquet") \
        .withColumnRenamed("url", "listing_url")
    places = spark.read.parquet(f"{folder}/map_places.parquet") \
        .withColumnRenamed("address", "address_line_1")
    before = patches.run_apply_item_patches(spark, folder)
    reviews = {r._id: r for r in matching.review_site_match(before, listings).collect()}
    place_ids = {r._id: r.google_id for r in matching.place_id_match(before, places).collect()}
    services = {r.mongoid: r.subcats for r in phrases.run_match_subcategories(spark, folder).collect()}
    unknown = {None, "", "None", "NoMatch", "NoPhoneMatch", "NoAddressMatch"}
    want = {}
    for r in before.collect():
        row = r.asDict()
        if row["yelp_id"] in unknown:
            row["yelp_id"] = reviews[r._id].yelp_id
            row["yelp_url"] = reviews[r._id].yelp_url or row["yelp_url"]
        if row["google_id"] in unknown:
            row["google_id"] = place_ids[r._id]
        row["subcats"] = row["subcats"] or services.get(r._id) or row["subcats"]
        want[r._id] = row
    done = completion.run_complete_pros(spark, folder)
    got = {r._id: r.asDict() for r in done.collect()}
    assert got == want and done.count() == before.count()

    again = completion.complete_pros(
        done, spark.read.parquet(f"{folder}/pro_patches.parquet"), listings, places,
        spark.read.parquet(f"{folder}/corpus.parquet"),
        spark.read.parquet(f"{folder}/service_types.parquet"))
    assert rows_of_spark(again) == rows_of_spark(done)
