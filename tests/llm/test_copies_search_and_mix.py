"""Near-copies, shared lines, code search, mixing and the pipeline against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest
import xxhash
from pyspark.sql import functions as F

from lendlake.llm import code_search, mixing, near_copies, repeated_lines


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i: i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(fps):
    """Smallest id reachable over links of two bits or fewer."""
    root = {i: i for i, _ in fps}
    changed = True
    while changed:
        changed = False
        for i, a in fps:
            for j, b in fps:
                if (a ^ b).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One  two", "É One\x0btwo three FOUR", "a b c " * 5, "w " * 700_000 + "end of it", "x" * 2_500_000 + " y z w"])
def test_fingerprints_match_plain_ones(text):
    assert near_copies.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    fps = []
    for _ in range(12):
        f = rng.getrandbits(64)
        for _ in range(12):
            fps.append(f)
            for _ in range(rng.choice([0, 1, 2, 3])):
                f ^= 1 << rng.randrange(64)
    fps = [(i, f) for i, f in enumerate(fps)]
    signed = lambda f: f - (1 << 64) if f >> 63 else f
    table = spark.createDataFrame([(signed(f),) for f in {f for _, f in fps}], "fp long")
    roots = {r.node: r.root for r in near_copies.link(table, 2).collect()}
    want = plain_components(fps)
    groups = defaultdict(set)
    for i, f in fps:
        groups[roots.get(signed(f), signed(f))].add(i)
    assert {frozenset(g) for g in groups.values()} == {frozenset(i for i in want if want[i] == r) for r in set(want.values())}


def test_grouping_with_odd_rows(spark):
    rows = [(5, "one two three four"), (3, "ONE two  three\nfour"), (7, None), (6, ""), (8, "quite another text here"), (8, "quite another text here"), (None, "one two three four")]
    got = near_copies.group(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert Counter((r.id, r.component) for r in got) == Counter([(5, 3), (3, 3), (None, 3), (7, 6), (6, 6), (8, 8), (8, 8)])
    assert near_copies.group(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0


def test_shared_lines_match_a_plain_count(spark):
    rng = random.Random(4)
    pool = ["É line", "é line", "Menu ", "\tmenu", "MENU", "", " ", "home", "İx", "k", "K"]
    rows = [(i // 2, "\n".join(rng.choice([*pool, f"own {i}"]) for _ in range(rng.choice([1, 3, 90])))) for i in range(60)] + [(None, "home"), (7, None), (7, "")]
    key = lambda s: re.sub(r"[A-Z]", lambda m: m[0].lower(), s.strip(" \t\n\v\f\r"))
    held = Counter(k for _, t in rows for k in {key(s) for s in (t or "").split("\n")} if k)
    want = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [s for s in lines if held[key(s)] < 10]
        want[i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_lines string")
    got = repeated_lines.drop(docs, "doc_id", "text").select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
    assert Counter(map(tuple, got)) == want
    assert repeated_lines.drop(docs.limit(0), "doc_id", "text").count() == 0


def test_frequent_and_rare_shared_lines_go_alike(spark, monkeypatch):
    rows = [(i, f"menu\nown {i}\npart {i % 20}\nMenu") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frequent in (1, 8, 10_000):  # none, only the menu line, all
        monkeypatch.setattr(repeated_lines, "FREQUENT", frequent)
        assert {r.text for r in repeated_lines.drop(docs, "doc_id", "text").collect()} == {f"own {i}" for i in range(300)}


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(i, f"same\nown {i}\nsame") for i in range(12)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.drop(docs, "doc_id", "text", keep_first=True).collect()}
    assert got[0] == "same\nown 0" and all(got[i] == f"own {i}" for i in range(1, 12))


def test_search_matches_brute_force(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    rows = [(i, rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 5, 20])))) for i in range(900)]
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in rows]
    table = spark.createDataFrame([*signed, (None, 5), (1000, None)], "id long, code long")
    got = defaultdict(list)
    for r in code_search.nearest(table, table.where("id % 30 = 0"), 5).orderBy("rank").collect():
        got[r.query].append((r.distance, r.neighbour))
    for q, c in rows[::30]:
        assert got[q] == sorted(((c ^ d).bit_count(), i) for i, d in rows if i != q)[:5]
    few = table.where("id < 3")
    assert code_search.nearest(few, few, 5).count() == 6
    assert code_search.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_search_sends_no_table_to_every_task(spark, monkeypatch):
    plans = []
    plan = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    stored = code_search.stored
    monkeypatch.setattr(code_search, "stored", lambda df, name: (plan(df), stored(df, name))[1])
    table = spark.createDataFrame([(i, i * i) for i in range(200)], "id long, code long")
    plan(code_search.nearest(table, table.where("id < 20"), 5))
    assert sum("Join" in p for p in plans) > 2 and not any("Broadcast" in p for p in plans)


def test_search_meets_few_of_many_codes(spark):
    rng = random.Random(8)
    codes, queries = [rng.getrandbits(64) for _ in range(50_000)], 20
    kth = [sorted((c ^ q).bit_count() for c in codes)[10] for q in codes[:queries]]
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "code long")
    assert sorted(code_search.sampled_distances(table, table.limit(0), 11)) == []
    assert all(12 < d < 24 for d in code_search.sampled_distances(table, table, 11))
    segments = code_search.choose_segments(len(codes), kth)
    assert sum(length for _, length in segments) == 64
    met = 0
    for q, far in zip(codes, kth):
        radius = far // len(segments)
        for start, length in segments:
            cut = (1 << length) - 1
            met += sum(comb(length, r) for r in range(radius + 1)) + sum(((c ^ q) >> start & cut).bit_count() <= radius for c in codes)
    assert met < queries * len(codes) / 2


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, target, free = sum(sizes.values()), {}, set(names)
    while True:
        share = (total - sum(target.values())) / max(1, sum(weight[s] for s in free))
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        free -= over


@pytest.mark.parametrize("sizes", [{"b": 1000, "a": 10, "Z": 40, None: 3}, {"a": 5}, {"a": 0, "b": 0}, {"é": 7, "z": 7, "c": 100000, "d": 1, "e": 2}])
def test_targets_match_step_by_step_sharing(spark, sizes):
    got = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choice(["a", "a", "a", "b", None])) for i in range(3000)] + [(3001, None, "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, shard int")
    mixed = mixing.mix(docs, "doc_id", "text", "source").select("doc_id", "text", "source", "shard").collect()
    sizes, taken = Counter(), Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    for r in mixed:
        taken[r.source] += len((r.text or "").split())
    for s, target in plain_targets(sizes).items():
        assert taken[s] == pytest.approx(target, rel=0.02)
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3 and len({r.shard for r in mixed}) == 16
    assert Counter(mixed) == Counter(mixing.mix(docs, "doc_id", "text", "source").select("doc_id", "text", "source", "shard").collect())
    assert mixing.mix(docs.limit(0), "doc_id", "text", "source").count() == 0


def test_sources_of_one_document_or_without_ids_stay_in_the_mix(spark):
    # Targets: 950 words of "a", 1900 of "b", and the 2850 of "c" that the others leave.
    rows = [(1, "w " * 1000, "a"), *((None, f"w{i} " * 10, "b") for i in range(200)), *((i, "w " * 10, "c") for i in range(10, 280))]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "text", "source").collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    assert taken["a"] == 1000 and taken["b"] == pytest.approx(1900, rel=0.02) and taken["c"] == pytest.approx(2850, rel=0.02)


def test_words_taken_are_those_of_the_mixed_rows(spark, monkeypatch):
    rows = [(i % 150 or None, f"w{i % 200} " * (i % 7), "ab"[i % 3 > 0]) for i in range(400)] + [(5, None, None), (6, "one two", "a"), (6, "one two", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn, draw = [], mixing.draw
    monkeypatch.setattr(mixing, "draw", lambda *a, **k: drawn.append(draw(*a, **k)) or drawn[-1])
    got = mixing.words_taken(docs, *mixing.plan(docs, "doc_id", "text", "source")).collect()
    assert len(got) == len(rows) and len(drawn) == 1
    taken, mixed = Counter(), Counter()
    for r in got:
        taken[r.doc_id] += r.taken
        assert r.taken == r.size * len(r.shards)
    for r in drawn[0].collect():
        mixed[r.doc_id] += len((r.text or "").split())
    assert taken == mixed


def test_large_shards_take_several_partitions(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "a") for i in range(500)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, "doc_id", "text", "source", levels=1, partition_bytes=800).withColumn("part", F.spark_partition_id())
    shards = defaultdict(set)
    for r in mixed.collect():
        shards[r.part].add(r.shard)
    assert len(shards) == mixed.rdd.getNumPartitions() == 6 and all(len(s) == 1 for s in shards.values())


def test_pipeline_keeps_rows_without_an_id_of_their_own(spark, tmp_path):
    import corpus_pipeline

    # Made-up texts: a benchmark item, a near-copy of one text, and ids that are NULL or repeated.
    item = " ".join(f"item{i}" for i in range(60)) + "."
    text = {k: " ".join(f"{k}{i}" for i in range(200)) for k in "abcd"}
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(5, text["a"]), (5, text["b"]), (5, text["b"]), (None, text["c"]), (None, text["a"]), (None, text["d"]),
                                  (7, text["c"]), (None, item), (5, item + " " + text["d"])], "doc_id long, text string")
    one = corpus_pipeline.keep_one_near_copy(spark, docs, str(tmp_path))
    names = {v: k for k, v in text.items()} | {item: "item", item + " " + text["d"]: "item d"}
    assert Counter((r.doc_id, names[r.text]) for r in one.collect()) == Counter(
        [(5, "a"), (5, "b"), (7, "c"), (None, "d"), (None, "item"), (5, "item d")])
    clean = corpus_pipeline.drop_contaminated(spark, one, str(tmp_path))
    assert Counter((r.doc_id, names[r.text]) for r in clean.collect()) == Counter([(5, "a"), (5, "b"), (7, "c"), (None, "d")])


def test_pipeline_runs_on_whole_and_empty_tables(spark, small, tmp_path):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, small)
    assert set(spark.read.parquet(f"{small}/documents.parquet").columns) <= set(out.columns) and out.count() > 100
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
        assert docs.count() == 0


def test_pipeline_keeps_columns_of_any_name(spark, small, tmp_path):
    import corpus_pipeline

    names = ["_id", "_Source", "score", "Rejected", "lang_pred", "n_lines", "n_dropped", "shard", "_row", "_own", "_copy", "_content", "a.b", "back`tick"]
    item = " ".join(f"item{i}" for i in range(60)) + "."
    docs = spark.read.parquet(f"{small}/documents.parquet").drop("n_chars")
    top = docs.agg(F.max("doc_id")).first()[0]
    # Made-up additions to clean texts: a line that twenty share, a copy of one text, a benchmark item.
    base = [r for r in docs.where("length(text) > 400").orderBy("doc_id").limit(22).collect()]
    rows = [(top + 1 + i, f"A line that many documents share.\n{r.text} word{i} more{i}", r.lang, "planted") for i, r in enumerate(base[:20])]
    rows += [(top + 50, rows[3][1], rows[3][2], "planted"), (top + 60, base[20].text + " " + item, base[20].lang, "planted")]
    planted = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    named = planted.select("*", *(F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n) for n in names))
    named.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*named.columns, "shard_"]
    kept = out.collect()
    assert len(kept) > 100 and all(r[n] == f"{n} {r.doc_id}" for r in kept for n in names)
    ids = {r.doc_id for r in kept}
    assert top + 60 not in ids and top + 50 not in ids
    assert not any("many documents share" in r.text for r in kept) and any(r.source == "planted" for r in kept)
