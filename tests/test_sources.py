"""Documents and tables read through other Spark sources give the same facts."""

from __future__ import annotations

from eventide.plans.facts import push_facts
from eventide.sources import scan_documents, scan_table
from tests.eventdocs import docs_frame, golden_docs


def test_documents_from_json_lines_match_parquet(spark, tmp_path):
    docs = docs_frame(spark, golden_docs())
    docs.write.json(str(tmp_path / "docs_json"))
    docs.write.parquet(str(tmp_path / "docs_parquet"))
    from_json = scan_documents(spark, "json", {"path": str(tmp_path / "docs_json")})
    from_parquet = scan_documents(spark, "parquet", {"path": str(tmp_path / "docs_parquet")})
    assert sorted(push_facts(from_json).collect()) == sorted(push_facts(from_parquet).collect())
    assert push_facts(from_json).count() == 5


def test_relational_table_from_catalog_and_files(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    frame.createOrReplaceTempView("eventide_test_table")
    frame.write.parquet(str(tmp_path / "t"))
    try:
        by_name = scan_table(spark, "table", {"name": "eventide_test_table"})
        by_path = scan_table(spark, "parquet", {"path": str(tmp_path / "t")})
        assert sorted(by_name.collect()) == sorted(by_path.collect())
    finally:
        spark.catalog.dropTempView("eventide_test_table")
