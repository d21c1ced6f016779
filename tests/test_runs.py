"""Jobs that change several tables in one run."""

import os
from collections import Counter, defaultdict

import pytest

from listwright.plans import merge, publish, subcats, sync, update_run
from listwright.sources import runs
from listwright.sources.tables import read_table
from oracle import assert_same


def tables(spark, which, *names):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    return [read_table(spark, folder, name) for name in names]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_update_run_equals_its_jobs_in_sequence(spark, which):
    pros, companies, decisions = tables(spark, which, "pros", "companies", "merge_decisions")
    step = sync.fill_ratings(pros, companies).table
    step = sync.flag_accredited(pros, step).table
    step = sync.sync_place_ids(pros, step).table
    want = merge.merge_companies(step, decisions).table
    got = update_run.company_update_run(pros, companies, decisions)
    assert Counter(map(str, got.table.collect())) == Counter(map(str, want.collect()))
    before, after = ({r.id: r for r in t.collect()} for t in (companies, step))
    changed = {(i, c) for i, r in before.items() for c in update_run.UPDATED if r[c] != after[i][c]}
    logged = {(r.id, r.column) for r in update_run.update_companies(pros, companies)[1].collect()}
    assert changed and logged == changed
    gone = {r.id: r.survivor_id for r in got.deleted.collect()}
    left = {r.id for r in got.table.collect()}
    assert gone.keys() == before.keys() - left and set(gone.values()) <= left


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_services_pass_to_the_surviving_company(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(merge.run_merge_with_services(spark, folder), folder, merge.MERGED_SERVICES_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_publish_and_link(spark, which, tmp_path):
    pros, companies, partners, services = tables(
        spark, which, "pros", "companies", "partner_slugs", "service_types")
    result = publish.publish_and_link(pros, companies, partners, services)
    added = {r._id: r.id for r in publish.new_company_ids(pros, companies).collect()}
    by_id = {r._id: r for r in pros.collect()}
    holders = Counter(r.bbb_url for r in companies.select("bbb_url").collect())
    holders.update(by_id[i].bbb_url for i in added)
    keys = defaultdict(int)
    for r in subcats.service_lookup(services).collect():
        keys[r.key] = r.servicetype_id
    want, without = set(), set()
    for i, company in added.items():
        offered = by_id[i].subcats or []
        if by_id[i].bbb_url is not None and holders[by_id[i].bbb_url] == 1 and offered and all(
                s in keys for s in offered):
            want |= {(i, company, keys[s]) for s in offered}
        else:
            without.add(i)
    assert want and {tuple(r) for r in result.links.collect()} == want
    assert {r._id for r in result.rejects.collect()} == without

    # The run is published as a whole, and its log names every published pro.
    folder, out = os.path.join(os.environ["TEST_DATA_DIR"], which), str(tmp_path)
    names = ["companies", "company_industry", "company_services", "load_log"]
    before = {n: read_table(spark, folder, n).count() for n in names}
    runs.write_table(result.companies, f"{out}/runs/stopped", "companies")
    assert runs.read_with_runs(spark, folder, out, "companies").count() == before["companies"]
    runs.commit_run({n: getattr(result, n) for n in names}, out)
    for name in names:
        assert runs.read_with_runs(spark, folder, out, name).count() == before[name] + getattr(
            result, name).count()
    parsed = subcats.parse_load_log(result.load_log).collect()
    assert {r.value for r in parsed if r.kind == "id"} == added.keys()


def test_link_rejects_say_why(spark):
    # Rows made up for the test.
    pros = spark.createDataFrame([("a", "u1", ["roofs"]), ("b", "u2", ["roofs"]), ("c", None, ["roofs"]),
                                  ("d", "u3", None), ("e", "u3", ["roofs", None])],
                                 "_id string, bbb_url string, subcats array<string>")
    companies = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u2"), (4, "u3")], "id long, bbb_url string")
    services = spark.createDataFrame([(7, "Roofs"), (9, "roofs ")], "id long, name string")
    links, rejects = subcats.offered_services(pros, companies, services)
    assert [tuple(r) for r in links.collect()] == [("a", 1, 9)]
    assert {(r._id, r.reason) for r in rejects.collect()} == {
        ("b", "several_companies"), ("c", "no_company"), ("d", "no_subcats"), ("e", "unknown_subcat")}
