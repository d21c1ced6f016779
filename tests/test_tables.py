import os
import tempfile

import pytest

from listwright import schemas
from listwright.plans import publish, subcats
from listwright.sources.tables import append_table, read_table, write_table


def test_write_then_read_is_exact(spark, odd):
    out = tempfile.mkdtemp(prefix="tables-test-")
    comp = read_table(spark, odd, "companies")
    write_table(comp, out, "companies")
    back = read_table(spark, out, "companies")
    assert sorted(back.collect()) == sorted(comp.collect())
    with pytest.raises(Exception):
        write_table(comp, out, "companies")


def test_append_publish_and_links(spark, odd):
    out = tempfile.mkdtemp(prefix="tables-test-")
    comp = read_table(spark, odd, "companies")
    write_table(comp, out, "companies")
    res = publish.publish_accredited(read_table(spark, odd, "pros"), comp,
                                     read_table(spark, odd, "partner_slugs"))
    new_rows = res.companies.collect()
    append_table(res.companies, out, "companies")
    after = read_table(spark, out, "companies")
    assert after.count() == comp.count() + len(new_rows)
    assert after.select("id").distinct().count() == after.count()
    links = subcats.link_subcategories(
        read_table(spark, odd, "load_log"), read_table(spark, odd, "pros"), after,
        read_table(spark, odd, "service_types"), read_table(spark, odd, "company_services"))
    write_table(read_table(spark, odd, "company_services"), out, "company_services")
    append_table(links.links, out, "company_services")
    assert os.path.isdir(os.path.join(out, "company_services.parquet"))


def test_seed_csv_keeps_fields_as_text(spark, tmp_path):
    from listwright.sources.tables import read_seed_csv
    columns = spark.createDataFrame([], schemas.SEEDS).columns
    values = {c: f" 0{k} " for k, c in enumerate(columns)}
    path = tmp_path / "seeds.csv"
    path.write_text(",".join(columns) + "\n" + ",".join(values.values()) + "\n")
    assert [r.asDict() for r in read_seed_csv(spark, str(path)).collect()] == [values]


def test_log_text_is_numbered_in_file_order(spark, tmp_path):
    from listwright.sources.tables import read_log_text
    lines = [f"line {k * 7 % 50}" for k in range(50)] + ["", "last"]
    path = tmp_path / "run.log"
    path.write_text("\n".join(lines) + "\n")
    got = {r.line_no: r.value for r in read_log_text(spark, str(path)).collect()}
    assert got == dict(enumerate(lines, 1))
