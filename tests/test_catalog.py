"""Catalog listings over a database registered from the landed tables."""

from __future__ import annotations

import pytest

from lendlake.plans import catalog


def test_definitions_skip_views_and_mapping_store(spark, small):
    db = catalog.register_tables(spark, small, database="catalog_test")
    spark.range(3).createOrReplaceTempView("not_a_table")
    defs = catalog.table_definitions(spark, db)
    tables = {r.table_name for r in defs.select("table_name").distinct().collect()}
    assert len(tables) == 11 and "not_a_table" not in tables
    lf = [(r.position, r.column_name, r.column_type) for r in
          defs.where("table_name = 'landing_files'").orderBy("position").collect()]
    assert lf == [(1, "file_key", "string"), (2, "size_bytes", "bigint"), (3, "modified_at", "timestamp"),
                  (4, "header_line", "string")]
    names = {r.column_name for r in catalog.distinct_columns(defs).collect()}
    assert "LoanNumber" in names and "loan_id" in names and "id" not in names
    # Registering again points the catalog at the same files and copies nothing.
    catalog.register_tables(spark, small, database="catalog_test")
    assert catalog.table_definitions(spark, db).count() == defs.count()


def test_empty_database_has_no_definitions(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS empty_catalog_test")
    assert catalog.table_definitions(spark, "empty_catalog_test").count() == 0


def test_tables_of_others_are_never_dropped(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken_catalog_test")
    spark.range(3).write.mode("overwrite").saveAsTable("taken_catalog_test.loan_master_data")
    with pytest.raises(ValueError, match="not registered"):
        catalog.table_definitions_job(spark, small, database="taken_catalog_test")
    assert spark.table("taken_catalog_test.loan_master_data").count() == 3
