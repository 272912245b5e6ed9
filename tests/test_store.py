"""The store's log: loads, streams and rewrites that share one store."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starloom.operators.projection import project_typed
from starloom.plans import maintenance
from starloom.plans.arrivals import ARRIVALS as S
from starloom.plans.load import fact_rows_by_batch, prepare_and_store_dimensions, run_load, stored_fact
from starloom.sources import store
from starloom.sources.store import Change, commit, read_stored_calendar, read_version, save_rows
from tests.builders import lookups, raw_rows


@pytest.fixture()
def out(tmp_path):
    return f"{tmp_path}/store"


def rows(spark, *given):
    """Stored rows from (cicid, month, batch, port) with an arrival on the day of that number; all else is NULL."""
    empty = dict.fromkeys(S.stored_columns)
    made = [
        {**empty, "cicid": i, "i94yr": 2016, "i94mon": month, "source_file": batch, "port_id": port, "arr_date": dt.date(2016, month or 1, i % 28 + 1)}
        for i, month, batch, port in given
    ]
    return spark.createDataFrame([tuple(r.values()) for r in made], S.stored_schema_ddl())


def add(spark, out, *given):
    adds = save_rows(rows(spark, *given), out, S)
    return commit(spark, out, S, lambda version: Change("append", adds))


def ids(spark, out, version=None):
    return sorted(r.cicid for r in stored_fact(spark, out, S, version=version).collect())


def dates(spark, out):
    found = [r.arr_date for r in read_stored_calendar(spark, out).collect()]
    assert len(found) == len(set(found))
    return {(d.month, d.day - 1) for d in found}


def test_versions_and_withdrawal(spark, out, monkeypatch):
    monkeypatch.setattr(store, "FULL_EVERY", 3)
    assert ids(spark, out) == [] and dates(spark, out) == set()
    first = add(spark, out, (1, 4, "a", "NYC"), (2, 4, "b", "NYC"), (3, None, "a", "NYC"), (1, 4, "b", "NYC"))
    add(spark, out, (5, 5, "b", "LAX"), (2, 4, "c", "NYC"))
    assert dates(spark, out) == {(4, 1), (4, 2), (1, 3), (5, 5)}
    gone = maintenance.withdraw_batches(spark, out, S, ["a", "never loaded"])
    assert ids(spark, out) == [1, 2, 2, 5] and dates(spark, out) == {(4, 1), (4, 2), (5, 5)}
    assert maintenance.withdraw_batches(spark, out, S, ["a"]) == gone
    add(spark, out, (1, 4, "a", "NYC"), (3, None, "a", "NYC"))
    assert {r.source_file: r.fact_rows for r in fact_rows_by_batch(spark, out, S).collect()} == {"a": 2, "b": 3, "c": 1}
    assert read_version(spark, out).number == 3
    assert ids(spark, out, first) == ids(spark, out, read_version(spark, out, 0)) == [1, 1, 2, 3]
    changes = maintenance.changes_between(spark, out, S, first, read_version(spark, out)).collect()
    assert sorted((r.cicid, r.change, r.copies) for r in changes) == [(2, "added", 1), (5, "added", 1)]


def test_concurrent_commits_lose_nothing(spark, out):
    """Eight loads with a date in common, and a withdrawal among them, take turns."""
    add(spark, out, (90, 4, "old", "NYC"), (91, 4, "kept", "NYC"))
    jobs = [lambda i=i: add(spark, out, (i, 4, f"b{i}", "NYC"), (28, 4, f"b{i}", "NYC")) for i in range(1, 9)]
    jobs.insert(3, lambda: maintenance.withdraw_batches(spark, out, S, ["old"]))
    with ThreadPoolExecutor(9) as pool:
        list(pool.map(lambda job: job(), jobs))
    assert ids(spark, out) == sorted([*range(1, 9), *[28] * 8, 91])
    assert dates(spark, out) == {(4, i) for i in range(9)} | {(4, 91 % 28)}


def test_a_load_that_dies_leaves_the_store_as_it_was(spark, out, monkeypatch):
    add(spark, out, (1, 4, "a", "NYC"), (2, 4, "b", "NYC"))

    def die(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(store, "create_once", die)
        with pytest.raises(OSError):
            maintenance.withdraw_batches(spark, out, S, ["a"])
    assert ids(spark, out) == [1, 2] and dates(spark, out) == {(4, 1), (4, 2)}


def test_compaction_makes_even_files(spark, out):
    for k in range(4):
        add(spark, out, *((100 * k + i, month, "a", "NYC") for i in range(25) for month in (4, None)), (1, 5, "b", "NYC"))
    before, version = Counter(ids(spark, out)), read_version(spark, out)
    after = maintenance.compact(spark, out, S, rows_per_file=40)
    assert Counter(ids(spark, out)) == Counter(ids(spark, out, version)) == before
    sizes = store.contents(spark, out, S, after).groupBy("i94mon", "file").agg(F.sum("rows").alias("n")).collect()
    by_month = {m: sorted(r.n for r in sizes if r.i94mon == m) for m in (4, 5, None)}
    assert [len(by_month[m]) for m in (4, 5, None)] == [3, 1, 3]
    assert all(max(n) <= 2 * min(n) for n in by_month.values())
    assert maintenance.compact(spark, out, S, rows_per_file=40) == after


def test_summaries_count_changed_months_only(spark, out):
    attributes = {"port_id": F.col("port_id")}
    add(spark, out, (1, 4, "a", "NYC"), (2, 4, "a", "LAX"), (3, 5, "b", None))
    assert maintenance.refresh_summaries(spark, out, S, attributes) == ["i94yr=2016/i94mon=4", "i94yr=2016/i94mon=5"]
    add(spark, out, (4, 5, "c", "NYC"))
    assert maintenance.refresh_summaries(spark, out, S, attributes) == ["i94yr=2016/i94mon=5"]
    maintenance.withdraw_batches(spark, out, S, ["a"])
    assert maintenance.refresh_summaries(spark, out, S, attributes) == []
    got = {tuple(r) for r in maintenance.read_summaries(spark, out, S).collect()}
    assert got == {(2016, 5, "port_id", None, 1), (2016, 5, "port_id", "NYC", 1)}


def typed(spark, name, *records):
    return project_typed(raw_rows(spark, *({"source_file": name, **r} for r in records)), S)


def test_new_members_are_adopted(spark, out):
    """Unknown ports and countries wait for a lookup that has them; members that go become the default again."""
    batch = typed(
        spark, "a.csv", {"cicid": "1", "i94port": "BOS"}, {"cicid": "2", "i94port": "SFO"}, {"cicid": "3", "i94port": None},
        {"cicid": "4", "i94port": "bos"}, {"cicid": "5", "i94port": "BOS", "i94res": "777", "arrdate": "20570"},
    )
    run_load(spark, batch, lookups(spark), out, S)
    ports = spark.createDataFrame([("BOS", "BOSTON, MA")], "port_id string, location_ir94 string")
    countries = spark.createDataFrame([("101", "A", None), ("777", "B", None)], "country_id string, country string, region string")
    new = lookups(spark, port_codes=ports, countries=countries)
    changes = maintenance.adopt_dimensions(spark, new, out, S).collect()
    assert {(r.rule, r.old_key, r.new_key, r.rows, str(r.first_date)) for r in changes} == {
        ("ports", "888", "BOS", 2, "2016-04-22"), ("ports", "SFO", "888", 1, "2016-04-22"), ("resid", "999", "777", 1, "2016-04-26"),
    }
    fresh = run_load(spark, batch, new, f"{out}-fresh", S).fact(spark).collect()
    assert Counter(stored_fact(spark, out, S).collect()) == Counter(fresh)
    back = maintenance.adopt_dimensions(spark, lookups(spark), out, S).collect()
    assert {(r.old_key, r.new_key) for r in back} == {("BOS", "888"), ("888", "SFO"), ("777", "999")}


def test_adopted_members_change_rows_where_they_lie(spark, out):
    """Rows aren't dealt out again: each file of a month is written anew with the rows that it had."""
    for cicid in ("1", "2"):
        run_load(spark, typed(spark, f"{cicid}.csv", {"cicid": cicid, "i94port": "BOS"}), lookups(spark), out, S)
    ports = spark.createDataFrame([("BOS", "BOSTON, MA")], "port_id string, location_ir94 string")
    maintenance.adopt_dimensions(spark, lookups(spark, port_codes=ports), out, S)
    held = store.read_store(spark, out, S).groupBy("file").agg(F.collect_list("cicid").alias("ids"), F.min("port_id").alias("port"))
    assert sorted((r.ids, r.port) for r in held.collect()) == [([1], "BOS"), ([2], "BOS")]


def test_stream_between_batch_loads(spark, out, tmp_path):
    from starloom.streaming.loads import read_batch_stream, start_fact_stream

    run_load(spark, typed(spark, "a.csv", {"cicid": "1"}, {"cicid": "2"}), lookups(spark), out, S)
    dims, _ = prepare_and_store_dimensions(spark, lookups(spark), out, S)
    arriving = raw_rows(spark, {"cicid": "1", "source_file": "s.csv"}, {"cicid": "3", "source_file": "s.csv"})
    for cicid in (1, 3):  # the second start goes on where the first ended
        arriving.where(F.col("cicid") == cicid).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = read_batch_stream(spark, f"{tmp_path}/in", arriving.schema)
        start_fact_stream(stream, dims, out, f"{tmp_path}/progress", S, partitions=2).await_all()
    corrected = typed(spark, "a.csv", {"cicid": "2", "gender": "M"})
    run_load(spark, corrected, lookups(spark), out, S, mode="correct")
    assert ids(spark, out) == [1, 2, 3]
    assert len(dates(spark, out)) == 1


def test_history_of_members(spark, out):
    """A changed label ends one row and begins another, and a member that returns begins anew."""
    ddl = "dimension string, key string, label string, region string"
    a, b, c = ("ports", "A", "old", None), ("ports", "B", None, None), ("ports", "A", "new", None)
    days = [dt.date(2016, 1, 1), dt.date(2016, 7, 1), dt.date(2017, 1, 1), dt.date(2017, 7, 1)]
    for day, members in zip(days, ([a, b], [c, b], [a], [a]), strict=True):
        maintenance.record_delivery(spark, spark.createDataFrame(members, ddl), day, out)
    got = {tuple(r) for r in maintenance.read_history(spark, out).collect()}
    assert got == {(*a, days[0], days[1]), (*b, days[0], days[2]), (*c, days[1], days[2]), (*a, days[2], None)}
    with pytest.raises(ValueError, match="not later"):
        maintenance.record_delivery(spark, spark.createDataFrame([a], ddl), days[3], out)


def unmatched(out, spark, **options):
    from starloom.plans.unmatched import refresh_unmatched, worst_values

    new = refresh_unmatched(spark, out, S)
    return new, [tuple(r) for r in worst_values(spark, out, S, **options).sort("rule", "rank").collect()]


def test_worst_values_of_all_loads(spark, out):
    assert unmatched(out, spark) == (0, [])
    ports = ["BOS", "BOS", "XX", "NYC", None]
    run_load(spark, typed(spark, "a.csv", *({"cicid": str(i), "i94port": p} for i, p in enumerate(ports))), lookups(spark), out, S)
    assert unmatched(out, spark) == (1, [("ports", 1, "BOS", 2, 0), ("ports", 2, "XX", 1, 0)])
    more = [{"cicid": str(i), "i94port": "XX", "i94res": "777", "i94mon": "5"} for i in range(3)]
    run_load(spark, typed(spark, "b.csv", *more), lookups(spark), out, S)
    both = [("ports", 1, "XX", 4, 0), ("ports", 2, "BOS", 2, 0), ("resid", 1, "777", 3, 0)]
    assert unmatched(out, spark) == (1, both)
    assert unmatched(out, spark, per_rule=1, by=["i94mon"])[1] == [(4, "ports", 1, "BOS", 2, 0), (5, "ports", 1, "XX", 3, 0), (5, "resid", 1, "777", 3, 0)]
    maintenance.withdraw_batches(spark, out, S, ["a.csv"])
    assert unmatched(out, spark) == (0, [("ports", 1, "XX", 3, 0), ("resid", 1, "777", 3, 0)])


def test_counts_of_many_worst_values_keep_their_bound(spark, out, monkeypatch):
    from starloom.plans import unmatched as module

    monkeypatch.setattr(module, "TRACKED_VALUES", 48)
    for batch in ("a.csv", "b.csv"):
        ports = ["P1"] * 300 + ["P2"] * 200 + [f"{batch[0]}{i}" for i in range(500)]
        run_load(spark, typed(spark, batch, *({"cicid": str(i), "i94port": p} for i, p in enumerate(ports))), lookups(spark), out, S)
    got = unmatched(out, spark, per_rule=2)[1]
    assert [r[2] for r in got] == ["P1", "P2"] and got[0][4] == 110
    assert abs(got[0][3] - 600) <= 110 and abs(got[1][3] - 400) <= 110
