"""The payments load against a replay in plain Python, day by day. All records are made up."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from costlens.plans import loads

FIELDS = set(loads.PAYMENT_FIELDS)


def day(n):
    return dt.date(2026, 12, 1) + dt.timedelta(days=n)


def record(rng, landed, **extra):
    paid = landed - dt.timedelta(days=rng.choice([0, 0, 1, 2, 3, 4, 5, 9]))
    updated = dt.datetime(2026, 12, 1, 8) + dt.timedelta(hours=rng.randint(0, 12 * 24))
    return {"payment_id": rng.randint(1, 12), "order_id": rng.randint(1, 99), "amount": rng.randint(1, 9999) / 100,
            "method": rng.choice(["card", None, "Überweisung"]), "paid_on": paid.isoformat(),
            "updated_at": updated.isoformat() + "Z", **extra}


def replay(rows, lookback=3):
    """One load per day; returns the table."""
    table, started = {}, False
    for landed in sorted({r[1] for r in rows}):
        found = []
        for landing_id, on, text in rows:
            if on == landed:
                try:
                    parsed = json.loads(text)
                except ValueError:
                    continue
                if isinstance(parsed, dict):
                    found.append((landing_id, parsed))
        if set().union(*[r for _, r in found]) != FIELDS:
            continue
        newest = max((v[1]["paid_on"] for v in table.values()), default=None)
        least = str(dt.date.fromisoformat(newest) - dt.timedelta(days=lookback)) if newest and started else ""
        started = True
        for landing_id, r in found:
            if all(r.get(k) for k in ("payment_id", "paid_on", "updated_at")) and r["paid_on"] >= least:
                version = (r["updated_at"], landed, landing_id)
                if r["payment_id"] not in table or version > table[r["payment_id"]][0]:
                    table[r["payment_id"]] = version, r
    return {k: (r["order_id"], r["amount"] and Decimal(str(r["amount"])), r["method"], r["paid_on"], r["updated_at"])
            for k, (_, r) in table.items()}


def rows_of(table):
    return {r.payment_id: (r.order_id, r.amount, r.method, str(r.paid_on), r.updated_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
            for r in table.collect()}


def land(spark, folder, rows):
    spark.createDataFrame(rows, "landing_id long, landed_on date, record string").write.mode("overwrite").parquet(
        f"{folder}/payment_landings.parquet")


def landings(seed):
    rng = random.Random(seed)
    rows = []
    for n in range(12):
        extra = {"fee": 1} if n == 4 else {}
        for _ in range(rng.randint(1, 7)):
            r = record(rng, day(n), **extra)
            if n == 6:
                del r["amount"]
            rows.append((len(rows), day(n), json.dumps(r)))
    rows += [(900, day(2), rows[3][2][:40]), (901, day(3), "[1, 2]"), (902, day(5), "no JSON"),
             (903, day(7), json.dumps(record(rng, day(7), payment_id=None))),
             (904, day(8), json.dumps(record(rng, day(8), paid_on="someday")))]
    return [r if "someday" not in r[2] else (r[0], r[1], r[2].replace('"someday"', "null")) for r in rows] + [rows[0]]


@pytest.mark.parametrize("seed", [0, 3])
def test_equals_a_load_per_day_at_once_or_in_steps(spark, scratch_dir, seed):
    rows = landings(seed)
    expected = replay(rows)
    land(spark, f"{scratch_dir}/all", rows)
    once = loads.payments_incremental_load(spark, f"{scratch_dir}/all", f"{scratch_dir}/once")
    assert rows_of(once) == expected
    for last in (0, 7, 11):
        land(spark, f"{scratch_dir}/step{last}", [r for r in rows if r[1] <= day(last)])
        steps = loads.payments_incremental_load(spark, f"{scratch_dir}/step{last}", f"{scratch_dir}/steps")
    assert rows_of(steps) == expected


def test_refused_days_quarantine_rerun_and_full_refresh(spark, scratch_dir):
    rows, path = landings(9), f"{scratch_dir}/payments"
    land(spark, scratch_dir, rows)
    first = rows_of(loads.payments_incremental_load(spark, scratch_dir, path))
    files = sorted(spark.read.parquet(path).inputFiles())
    assert rows_of(loads.payments_incremental_load(spark, scratch_dir, path)) == first
    assert sorted(spark.read.parquet(path).inputFiles()) == files
    days = spark.read.parquet(f"{path}__days")
    assert {r.landed_on for r in days.where("refused").collect()} == {day(4), day(6)}
    kept = {r.landing_id for r in spark.read.parquet(f"{path}__quarantine").collect()}
    assert kept == {900, 901, 902, 903, 904}
    full = loads.payments_incremental_load(spark, scratch_dir, path, full_refresh=True)
    good = [(i, d, json.loads(t)) for i, d, t in rows if i < 900]
    newest = {}
    for i, d, r in good:
        newest[r["payment_id"]] = max(newest.get(r["payment_id"], ("",)), (r["updated_at"], d, i))
    assert {r.payment_id: r.updated_at.strftime("%Y-%m-%dT%H:%M:%SZ") for r in full.collect()} == {
        k: v[0] for k, v in newest.items()}
    assert "paid_on=" in spark.read.parquet(path).inputFiles()[0]


def test_landings_of_the_raw_tables(spark, sf_dir, data_dir, scratch_dir):
    for n, folder in enumerate((sf_dir, f"{data_dir}/odd")):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/payment_landings.parquet").collect()]
        assert rows_of(loads.payments_incremental_load(spark, folder, f"{scratch_dir}/{n}")) == replay(rows)
