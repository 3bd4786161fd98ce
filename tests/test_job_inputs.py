"""Jobs started from plain text files, with parameters, and from a saved fit."""

from quire.operators import kmeans as KM
from quire.plans import clustering, recommend
from tests.helpers import bag, data_dir


def test_recommend_from_a_folder_of_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text("1,a,5\n1,b,3\n2,a,2\nnot a rating\n")
    (tmp_path / "in" / "two.tsv").write_text("2\tc\t4\n3\td\t1\n")
    got = recommend.recommend_from_files(
        spark, output_dir=str(tmp_path / "out"), files=str(tmp_path / "in"), users=[1]
    )
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [
        (1, "a", 13.0, 1), (1, "b", 8.0, 2), (1, "c", 5.0, 3), (1, "d", 0.0, 4)
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1


def test_cluster_a_folder_of_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.csv").write_text("1,1,,9,Chess\n1,2,,0,Cooking\n2,3,1,10\n2,4,2,20\n2,5,2,x\n")
    got = clustering.cluster_postings_from_files(
        spark, output_dir=str(tmp_path / "out"), files=str(tmp_path / "in"),
        domains=["Chess", "Cooking"], how=clustering.Clustering(k=2, spread=1000),
    )
    assert sorted((r.cx, r.cy, r.size) for r in got.collect()) == [(0, 10, 1), (1000, 20, 1)]


def test_reports_from_a_saved_fit(spark, tmp_path, monkeypatch):
    tables, how, saved = data_dir("sf0.001"), clustering.Clustering(k=5), str(tmp_path / "fit")
    jobs = [clustering.largest_cluster, clustering.cluster_medians, clustering.cluster_domain_breakdown]
    fitted = [bag(job(spark, tables, how).collect()) for job in jobs]
    assert clustering.kmeans_fit(spark, tables, how, saved).count() == 5
    monkeypatch.setattr(KM, "fit", None)  # a second fit would fail
    assert [bag(job(spark, tables, how, saved).collect()) for job in jobs] == fitted
