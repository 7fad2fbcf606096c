"""Mapping suggestions recover held-out stored mappings of the partner tape."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendlake.plans import catalog
from lendlake.sources.tables import read_table


def test_held_out_mappings_are_recovered(spark, small):
    tape = read_table(spark, small, "partner_loan_tape")
    mappings = read_table(spark, small, "field_mappings")
    defs = read_table(spark, small, "cleansed_definitions")
    targets = {r.column_name for r in defs.where("table_name = 'loan_master_data_cleansed'").collect()}
    usable = {(r.source_column, r.target_column) for r in mappings.collect()
              if r.source_column in tape.columns and r.target_column in targets}
    hits = 0
    for source, target in sorted(usable):
        held_out = mappings.where(F.col("source_column").isNull() | (F.col("source_column") != source))
        got = {r.column_name: r.suggested_target for r in
               catalog.suggest(spark, {"partner_loan_tape": tape}, held_out, defs).collect()}
        hits += got.get(source) == target
    assert len(usable) == 9 and hits == len(usable), hits
