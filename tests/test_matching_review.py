from listwright.plans import matching, merge
from listwright.sources.tables import read_table


def test_review_site_match_rules(spark):
    # businesses and listings made up for the test
    pros = spark.createDataFrame(
        [("a", "Acme Plumbing", "(512) 555-0100"), ("b", "Plumbing ACME", "512-555-0199"),
         ("c", "Zeta Pools", "512 555 0100"), ("d", None, None)],
        "_id string, company_name string, phone_no string")
    listings = spark.createDataFrame(
        [("L1", "u1", "acme plumbing", "+1 512 555 0100"), ("L2", "u2", "Other", "1")],
        "listing_id string, listing_url string, name string, phone string")
    got = {r._id: (r.yelp_id, r.yelp_url)
           for r in matching.review_site_match(pros, listings).collect()}
    assert got == {"a": ("L1", "u1"), "b": ("NoPhoneMatch", None), "c": ("NoMatch", None),
                   "d": ("NoMatch", None)}


def test_place_id_match_rules(spark):
    # addresses and places made up for the test
    pros = spark.createDataFrame(
        [("a", "(512) 555-0100", "1 Main St", "78701"), ("b", "512.555.0100", "9 Elm Rd", "78701"),
         ("c", "999", "1 Main St", "78701")],
        "_id string, phone_no string, address_line_1 string, zip_code string")
    places = spark.createDataFrame([("P1", "5125550100", "1 main st", "78701-1234")],
                                   "place_id string, phone string, address_line_1 string, "
                                   "zip_code string")
    got = {r._id: r.google_id for r in matching.place_id_match(pros, places).collect()}
    assert got == {"a": "P1", "b": "NoAddressMatch", "c": "NoPhoneMatch"}


def test_review_sheet_lists_only_differing_columns(spark, odd):
    comp = read_table(spark, odd, "companies")
    sheet = merge.merge_review_sheet(comp, read_table(spark, odd, "merge_decisions"))
    rows = sheet.collect()
    by_cell = {}
    for r in rows:
        by_cell.setdefault((r.group_key, r.column_name), set()).add(r.value)
    assert all(len(v) > 1 or None in v for v in by_cell.values())
    assert all(r.column_name not in ("id", "created_at", "updated_at") for r in rows)
