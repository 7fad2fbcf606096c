"""Value containment and the stored profile against exact counts."""

from __future__ import annotations

from lendlake.plans import profiles
from lendlake.plans.incremental import files_landed
from lendlake.session import fresh_database
from lendlake.sources.tables import RAW_TABLES, read_table, read_tables, text_columns


def test_containment_is_close_to_exact_for_every_pair(spark, data_dir):
    root = str(data_dir / "sf0.01")
    values = {}
    for t, df in read_tables(spark, root, RAW_TABLES).items():
        rows = df.select(*text_columns(df)).toPandas()
        for c in rows:
            values[t, c] = {v.strip(" ") for v in rows[c].dropna().unique()} - {""}
    got = profiles.related_columns(spark, root, sample=1500).collect()
    want = {(*a, *b) for a in values for b in values if a[0] != b[0] and a[1] != b[1]}
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)
    for r in got:
        a, b = values[r.table_a, r.column_a], values[r.table_b, r.column_b]
        exact = len(a & b) / len(a) if a else None
        assert r.containment == exact if exact in (None, 0, 1) else abs(r.containment - exact) <= 0.05, r


def test_stored_profile_reads_only_new_files(spark, odd):
    tables, landing = read_tables(spark, odd, RAW_TABLES), read_table(spark, odd, "landing_files")
    exact = {(r.table_name, r.column_name): r for r in profiles.column_profile(spark, odd).collect()}
    times = sorted(r[0] for r in landing.select("modified_at").collect())
    for cut in (times[0], times[len(times) // 2]):
        got = profiles.profile_new_files(spark, odd, cut).collect()
        assert len(got) == len(exact)
        for r in got:
            e = exact[r.table_name, r.column_name]
            assert (r.rows, r.nulls, r.blanks, r.min_len, r.max_len) == (e.rows, e.nulls, e.blanks, e.min_len, e.max_len)
            assert abs(r.approx_distinct - e.distinct_values) <= 0.05 * e.distinct_values, r
    store = fresh_database(spark, "profile")
    profiles.add_to_profile(spark, store, tables, files_landed(landing))
    before = sorted(map(str, profiles.stored_profile(spark, store, tables).collect()))
    # Without new files the raw tables are not even looked at.
    profiles.add_to_profile(spark, store, {}, files_landed(landing))
    assert sorted(map(str, profiles.stored_profile(spark, store, tables).collect())) == before
