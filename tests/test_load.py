"""End-to-end loads on hand-built batches: round trips, reruns and resume."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.operators.projection import project_typed
from starloom.plans.arrivals import ARRIVALS as S
from starloom.plans.load import run_load, stored_fact
from tests.builders import lookups, raw_rows


def _batches(spark):
    rows = []
    for month, name in ((4, "april.csv"), (5, "may.csv"), (6, "june.csv")):
        for i in range(1, 6):
            rows.append({"cicid": str(month * 100 + i), "i94mon": str(month), "source_file": name, "arrdate": str(20540 + 30 * (month - 4) + i)})
    rows.append({"cicid": "401", "i94mon": "4", "source_file": "april.csv", "arrdate": "20541"})  # repeated row
    rows.append({"cicid": None, "i94mon": "5", "source_file": "may.csv"})  # no key
    rows.append({"cicid": "401", "i94mon": "5", "source_file": "may.csv", "arrdate": "20541"})  # resent next month
    return project_typed(raw_rows(spark, *rows), S)


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="starloom-load-") + "/store"


def _per_month(spark, out):
    return {(r.i94yr, r.i94mon): r["count"] for r in stored_fact(spark, out, S).groupBy("i94yr", "i94mon").count().collect()}


def test_load_round_trip_and_reports(spark, out):
    typed = _batches(spark)
    result = run_load(spark, typed, lookups(spark), out, S)
    stored = stored_fact(spark, out, S)
    assert stored.columns == list(S.output_columns)
    assert stored.count() == 16
    rec = {r.source_file: r for r in result.reconciliation.collect()}
    assert all(r.balanced for r in rec.values())
    assert (rec["april.csv"].duplicates, rec["may.csv"].null_keys, rec["may.csv"].rows_saved) == (1, 1, 6)
    integrity = result.integrity.where(F.col("rule") == "depart_date").collect()
    assert all(r.null_after == r.null_before + r.incorrect for r in integrity)
    # Dates read back as dates, not strings; NULL fields come back as NULL.
    assert dict(stored.dtypes)["arr_date"] == "date"
    assert stored.where(F.col("insnum").isNull()).count() == 16


def test_append_doubles_but_replace_does_not(spark, out):
    typed = _batches(spark)
    run_load(spark, typed, lookups(spark), out, S, mode="replace")
    once = _per_month(spark, out)
    run_load(spark, typed, lookups(spark), out, S, mode="replace")
    assert _per_month(spark, out) == once
    run_load(spark, typed, lookups(spark), out, S, mode="append")
    assert _per_month(spark, out) == {k: 2 * v for k, v in once.items()}
    calendar = result_calendar(spark, out)
    assert calendar.count() == calendar.select("arr_date").distinct().count()


def result_calendar(spark, out):
    from starloom.sources.store import read_stored_calendar

    return read_stored_calendar(spark, out)


def test_resume_finishes_without_doubling(spark, out):
    typed = _batches(spark)
    run_load(spark, typed.where(F.col("source_file") == "april.csv"), lookups(spark), out, S)
    # A stopped run left part of may's rows in the store and no ledger entry.
    from starloom.operators import cleaning, conform, dimensions

    keys = conform.key_sets(dimensions.rule_dimensions(lookups(spark), S), S)
    may = cleaning.clean_fact(typed.where(F.col("source_file") == "may.csv"), S)
    conform.conform_fact(may, keys, S).limit(2).write.partitionBy("i94yr", "i94mon").mode("append").json(out + "/i94records")
    result = run_load(spark, typed, lookups(spark), out, S, mode="resume")
    assert set(result.loaded_files) == {"may.csv", "june.csv"}
    assert _per_month(spark, out) == {(2016, 4): 5, (2016, 5): 6, (2016, 6): 5}
    dates = result_calendar(spark, out)
    assert dates.count() == dates.select("arr_date").distinct().count()


def test_replace_keeps_untouched_months(spark, out):
    typed = _batches(spark)
    run_load(spark, typed, lookups(spark), out, S)
    corrected = typed.where((F.col("source_file") == "june.csv") & (F.col("cicid") % 2 == 0))
    run_load(spark, corrected, lookups(spark), out, S, mode="replace")
    assert _per_month(spark, out) == {(2016, 4): 5, (2016, 5): 6, (2016, 6): 2}


def test_unknown_mode_rejected(spark, out):
    with pytest.raises(ValueError):
        run_load(spark, _batches(spark), lookups(spark), out, S, mode="upsert")


def test_csv_batches_bind_columns_by_header_name(spark, tmp_path):
    from starloom.sources.fact_files import scan_fact_csv

    a = tmp_path / "jan.csv"
    b = tmp_path / "feb.csv"
    a.write_text("cicid,i94port,arrdate\n1.0,NYC,20566.0\n2.0,,20567\n")
    b.write_text("arrdate,cicid,i94port\n 20600,3.0,LAX\n")
    df = scan_fact_csv(spark, [str(a), str(b)])
    got = sorted((r.cicid, r.i94port, r.arrdate, r.source_file) for r in df.collect())
    assert got == [
        ("1.0", "NYC", "20566.0", "jan.csv"),
        ("2.0", None, "20567", "jan.csv"),
        ("3.0", "LAX", " 20600", "feb.csv"),
    ]


def test_mixed_folder_skips_hidden_and_rejects_unknown(spark, tmp_path):
    from starloom.sources.fact_files import group_by_reader

    groups = group_by_reader([f"{tmp_path}/a.csv", f"{tmp_path}/.swap", f"{tmp_path}/b.sas7bdat", f"{tmp_path}/c.parquet"])
    assert groups == {"csv": [f"{tmp_path}/a.csv"], "sas": [f"{tmp_path}/b.sas7bdat"], "parquet": [f"{tmp_path}/c.parquet"]}
    with pytest.raises(ValueError):
        group_by_reader([f"{tmp_path}/notes.txt"])


def test_batch_without_kept_rows_is_recorded_and_not_reloaded(spark, out):
    from starloom.plans.load import read_ledger

    typed = _batches(spark).unionByName(project_typed(raw_rows(spark, {"cicid": None, "i94mon": "4", "source_file": "empty.csv"}), S))
    run_load(spark, typed, lookups(spark), out, S)
    ledger = read_ledger(spark, out)
    assert ledger.where(F.col("source_file") == "empty.csv").first().rows == 0
    result = run_load(spark, typed, lookups(spark), out, S, mode="resume")
    assert result.loaded_files == ()
    assert _per_month(spark, out) == {(2016, 4): 5, (2016, 5): 6, (2016, 6): 5}


def test_file_helpers(spark, tmp_path):
    from starloom.sources.files import exists, first_line, remove_tree

    f = tmp_path / "batch.csv"
    f.write_text("a,b\r\n1,2\n")
    assert exists(spark, str(f)) and exists(spark, f"file:{f}")
    assert not exists(spark, str(tmp_path / "missing"))
    assert first_line(spark, str(f)) == b"a,b"
    d = tmp_path / "staging"
    d.mkdir()
    (d / "part").write_text("x")
    remove_tree(spark, str(d))
    assert not d.exists()


def test_load_quarantines_removed_rows(spark, out):
    from starloom.plans.load import QUARANTINE_FOLDER

    result = run_load(spark, _batches(spark), lookups(spark), out, S)
    q = spark.read.json(f"{out}/{QUARANTINE_FOLDER}/run_id={result.run_id}")
    got = sorted((r.source_file, r.reason, r.removed) for r in q.collect())
    assert got == [("april.csv", "duplicate", 1), ("may.csv", "null_key", 1)]


def _rows_per_batch(spark, out):
    from starloom.plans.load import fact_rows_by_batch

    return {r.source_file: r.fact_rows for r in fact_rows_by_batch(spark, out, S).collect()}


def _some(spark, name, month, *ids):
    return project_typed(raw_rows(spark, *({"cicid": str(i), "i94mon": month, "source_file": name} for i in ids)), S)


def test_resume_keeps_finished_batches_that_are_not_given(spark, out):
    a, b = _some(spark, "a.csv", "4", 1, 2, 3), _some(spark, "b.csv", "4", 4, 5)
    no_period = _some(spark, "c.csv", None, 6, 7)
    run_load(spark, a.unionByName(no_period), lookups(spark), out, S)
    assert run_load(spark, b, lookups(spark), out, S, mode="resume").loaded_files == ("b.csv",)
    assert run_load(spark, a.unionByName(b).unionByName(no_period), lookups(spark), out, S, mode="resume").loaded_files == ()
    assert _rows_per_batch(spark, out) == {"a.csv": 3, "b.csv": 2, "c.csv": 2}


def test_resume_restores_what_a_replacement_took(spark, out):
    both_months = _some(spark, "a.csv", "4", 1, 2).unionByName(_some(spark, "a.csv", "5", 3))
    april = _some(spark, "b.csv", "4", 4)
    run_load(spark, both_months, lookups(spark), out, S)
    run_load(spark, april, lookups(spark), out, S, mode="replace")
    assert _rows_per_batch(spark, out) == {"a.csv": 1, "b.csv": 1}
    run_load(spark, both_months.unionByName(april), lookups(spark), out, S, mode="resume")
    assert _rows_per_batch(spark, out) == {"a.csv": 3, "b.csv": 1}


def test_rows_saved_are_counted_by_the_write(spark, out, monkeypatch):
    """Rows that are lost on the way to the store make the reconciliation fail for their batch only."""
    from starloom.plans import load

    write = load.write_fact
    monkeypatch.setattr(load, "write_fact", lambda rows, *a, **b: write(rows.where("cicid != 402"), *a, **b))
    result = run_load(spark, _batches(spark), lookups(spark), out, S)
    assert {r.source_file: r.balanced for r in result.reconciliation.collect()} == {
        "april.csv": False, "may.csv": True, "june.csv": True,
    }


def test_arrivals_are_valid_up_to_today_by_default(spark, out):
    from starloom.plans.arrivals import arrivals_schema

    late = project_typed(raw_rows(spark, {"arrdate": "21215", "i94yr": "2018", "i94mon": "2"}), S)
    dates = [r.arr_date.isoformat() for r in run_load(spark, late, lookups(spark), out, arrivals_schema()).fact(spark).collect()]
    assert dates == ["2018-01-31"]


def _write_csv(path, df):
    path.write_text("\n".join([",".join(df.columns), *(",".join(v or "" for v in r) for r in df.collect())]) + "\n")


def test_load_from_folders_keeps_all_lookup_columns(spark, out, tmp_path):
    from starloom.plans.load import load_folders

    batches, tables = tmp_path / "batches", tmp_path / "lookups"
    batches.mkdir(), tables.mkdir()
    _write_csv(batches / "april.csv", raw_rows(spark, {"cicid": "1"}, {"cicid": "2"}).drop("source_file"))
    for name, table in lookups(spark).items():
        wide = table.withColumn("note", F.lit("n")) if name == "states" else table
        wide = wide.select([F.regexp_replace(c, ",", ";").alias(c) for c in wide.columns])
        _write_csv(tables / f"{name}.csv", wide)
    result = load_folders(spark, str(batches), str(tables), out, S)
    assert result.fact(spark).count() == 2 and result.loaded_files == ("april.csv",)
    assert {r.note for r in spark.read.json(f"{out}/addr").collect()} == {"n"}


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_batch_without_a_required_column_is_named(spark, tmp_path, kind):
    from starloom.sources.fact_files import scan_fact_batches

    rows = raw_rows(spark, {}).drop("source_file")
    for name, df in (("good", rows), ("bad", rows.drop("cicid"))):
        if kind == "csv":
            _write_csv(tmp_path / f"{name}.csv", df)
        else:
            df.toPandas().to_parquet(tmp_path / f"{name}.parquet")
    with pytest.raises(ValueError, match=f"bad.{kind}: missing columns cicid"):
        scan_fact_batches(spark, str(tmp_path), S)
