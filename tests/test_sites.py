"""The fact of several sites against the single-site fact of each, with its keys renamed to the usual ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickfold.plans.fact import build_event_fact
from clickfold.plans.sites import build_site_event_fact, site_event_fact, write_site_event_fact
from clickfold.sources.tables import read_table, read_web_events
from sql_compare import canonical

USUAL = {"user_id": "login_id", "user_company": "company", "user_plan": "plan", "is_pro_user_flag": "is_pro"}


def rows(df):
    return canonical(tuple(r) for r in df.collect())


def with_usual_keys(events, settings, site):
    """The site's rows with listed keys renamed, and unlisted uses of the usual keys taken away."""
    names = {k: f"unlisted {k}" for k in USUAL.values()}
    names |= {s.param_key: USUAL[s.column_name] for s in settings if s.site_id == site and s.column_name in USUAL}
    renamed = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    entry = lambda p: p.withField("key", F.coalesce(renamed[p["key"]], p["key"]))
    return events.where(F.col("site_id") == site).withColumn("event_params", F.transform("event_params", entry))


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_each_site_equals_its_own_fact(spark, sample_dir, odd_dir, which):
    root = sample_dir if which == "sample" else odd_dir
    events, settings = read_table(spark, root, "site_events"), read_table(spark, root, "site_param_keys").collect()
    got = site_event_fact(spark, root).cache()
    sites = [r[0] for r in events.select("site_id").distinct().collect()]
    for site in sites:
        want = build_event_fact(with_usual_keys(events, settings, site))
        assert rows(got.where(F.col("site_id") == site).drop("site_id")) == rows(want)
    assert {r[0] for r in got.select("site_id").distinct().collect()} == set(sites)


def test_site_with_the_usual_keys_and_one_without_any(spark, sample_dir):
    raw = read_web_events(spark, sample_dir)
    listed = [("a", c, k) for c, k in USUAL.items()] * 2 + [("a", "other_column", "source"), ("c", "user_id", "x")]
    settings = spark.createDataFrame(listed, "site_id string, column_name string, param_key string")
    got = build_site_event_fact(raw.withColumn("site_id", F.explode(F.array(F.lit("a"), F.lit("b")))), settings)
    assert rows(got.where("site_id = 'a'").drop("site_id")) == rows(build_event_fact(raw))
    other = got.where("site_id = 'b'")
    assert other.count() == build_event_fact(raw).count()
    assert other.where(" or ".join(f"{c} is not null" for c in USUAL)).count() == 0


def test_bad_date_leaves_the_stored_fact(spark, sample_dir, tmp_path):
    events, settings = (read_table(spark, sample_dir, n) for n in ("site_events", "site_param_keys"))
    path = str(tmp_path / "fact")
    write_site_event_fact(events.limit(5), settings, path)
    before = rows(spark.read.parquet(path))
    with pytest.raises(ValueError):
        write_site_event_fact(events.withColumn("event_date", F.lit("20260230")), settings, path)
    assert rows(spark.read.parquet(path)) == before
