import os
from collections import Counter, defaultdict

import pytest

from listwright.plans import clusters as c
from listwright.sources.tables import read_table


def union_find(rows):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        for key in c.KEYS:
            if r[key] is not None and r[key] not in c.NO_KEY:
                a, b = sorted((root(r.record), root(f"~{key}:{r[key]}")))
                parent[b] = a
    return {r.record: root(r.record) for r in rows}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_business_clusters(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = c.records(read_table(spark, folder, "pros"), read_table(spark, folder, "companies")).collect()
    want = union_find(rows)
    sizes = Counter(want[r.record] for r in rows)
    got = c.run_business_clusters(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter((r.record, want[r.record], sizes[want[r.record]]) for r in rows)
    assert max(sizes.values()) > 2


def test_value_held_by_a_third_of_all_records_and_long_chains(spark):
    # Records made up for the test: 1,000 share a URL, 200 form one chain of links.
    rows = [(f"pro:{k:05}", "https://a.example/x" if k < 1000 else None,
             f"y{(k + 1) // 2}" if 1000 <= k < 1200 else None, f"p{k // 2}" if 1000 <= k < 1200 else "None")
            for k in range(3000)]
    found = c.clusters(spark.createDataFrame(rows, "record string, bbb_url string, yelp_url string, place_id string"))
    sizes = Counter(r.business for r in found.collect())
    assert sizes["pro:00000"] == 1000 and sizes["pro:01000"] == 200 and len(sizes) == 1802


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_golden_records(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = c.records(read_table(spark, folder, "pros"), read_table(spark, folder, "companies")).collect()
    of, groups = union_find(rows), defaultdict(list)
    for r in rows:
        groups[of[r.record]].append(r)

    def value(r, field):
        return None if r[field] in c.NO_VALUE else r[field]

    def age(r):
        return (r.updated_at is None, -r.updated_at.timestamp() if r.updated_at else 0, r.record)

    want = Counter()
    for business, members in groups.items():
        members.sort(key=age)
        best = [next((value(r, f) for r in members if value(r, f) is not None), None)
                for f in ("name", "phone_no", "website")]
        address = max(members, key=lambda r: sum(value(r, f) is not None for f in c.ADDRESS))
        kinds = Counter(r.record.split(":")[0] for r in members)
        want[business, *best, *(value(address, f) for f in c.ADDRESS), kinds["pro"], kinds["company"]] += 1
    assert Counter(map(tuple, c.run_golden_records(spark, folder).collect())) == want
