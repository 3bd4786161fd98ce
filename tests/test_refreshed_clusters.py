"""Clusters that move on with each new posting export."""

import pytest

from quire.plans import clustering
from tests.helpers import assert_same_bag, bag, data_dir, duck_rows


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_refreshed_clusters_equal_their_sql(spark, tables):
    folder = data_dir(tables)
    assert_same_bag(clustering.refresh_clusters_with_export(spark, folder), duck_rows(clustering.REFRESH_CLUSTERS_SQL, folder))


def test_exports_count_once_and_failed_ones_not_at_all(spark, tmp_path):
    tables, state = data_dir("sf0.001"), f"{tmp_path}/state"
    domain = spark.read.parquet(f"{tables}/domains.parquet").orderBy("position").first()["domain"]
    # Made-up exports: a new answered question and a broken line; then one with a domain that is not listed.
    (tmp_path / "good").write_text(f"1,900000001,,3,{domain}\n2,900000002,900000001,7,\nbroken\n")
    (tmp_path / "bad").write_text("1,900000003,,3,no such domain\n2,900000004,900000003,7,\n")

    def refresh(name=None):
        return bag(clustering.refresh_clusters_with_export(spark, tables, state, files=name and f"{tmp_path}/{name}").collect())

    n_points = clustering.question_points(spark, tables).count()
    first = refresh("good")
    assert sum(row[5] for row in first) == n_points + 1
    with pytest.raises(Exception, match="unlisted domain"):
        refresh("bad")
    assert refresh("good") == first
    second = refresh()
    assert [row[1:3] for row in second] == [row[3:5] for row in first]
    assert sum(row[5] for row in second) > n_points + 1
    assert refresh() == second
