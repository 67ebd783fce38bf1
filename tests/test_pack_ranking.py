"""The ranking found through packs equals the direct one."""

from shelfpulse import config
from shelfpulse.plans import jobs, mentions, packing


def test_few_packs_first(spark, data_root, monkeypatch):
    monkeypatch.setattr(config, "TOP_PACKS", 3)
    folder = f"{data_root}/sf0.01"
    want = mentions.weekly_top_books_from_posts(spark, folder).collect()
    assert sorted(packing.top_books_via_packs(spark, folder).collect()) == sorted(want)


def test_ranking_job_takes_any_folder_and_the_published_catalog(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    jobs.catalog_job(spark, folder, out_dir=f"{scratch}/a/catalog")
    top = jobs.ranking_job(spark, folder, out_dir=f"{scratch}/a/top", catalog_out=f"{scratch}/a/catalog")
    assert sorted(top.collect()) == sorted(jobs.ranking_job(spark, folder, out_dir=f"{scratch}/b").collect())
