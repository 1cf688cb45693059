"""Streams over files the test lands: equal to the batch jobs, also across a restart."""

import datetime
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.test_fold import frames, make_case
from vitrina.operators import fold as fo
from vitrina.plans import analytics as an
from vitrina.sources.storage import VersionedTable, list_names
from vitrina.streaming import backfill, daily_price, fold_stream, price_drops


def land(offers, folder, cuts):
    """Write offers in seq ranges as separate files, one job each, in seq order."""
    bounds = [-1] + cuts + [10**12]
    for i in range(len(bounds) - 1):
        part = offers.where((F.col("seq") > bounds[i]) & (F.col("seq") <= bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/file={i:05d}")


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="vitrina-test-")


def test_fold_stream_equals_batch_with_redelivery_and_restart(spark, run_dir):
    rows, state = make_case(11)
    o, s = frames(spark, rows, state)
    expected = {tuple(r) for r in fo.fold(o, s).collect()}
    landing = f"{run_dir}/landing"
    # first delivery: two files; then a restart sees two more, one of them re-delivering old rows
    land(o.where(F.col("seq") <= 1500), landing, [800])
    fold_stream.start_fold_stream(spark, f"{landing}/file=*", s, f"{run_dir}/out")
    rest = o.where(F.col("seq") > 1500)
    rest.coalesce(1).write.parquet(f"{landing}/file=00010")
    o.where(F.col("seq") < 300).coalesce(1).write.parquet(f"{landing}/file=00011")
    fold_stream.start_fold_stream(spark, f"{landing}/file=*", s, f"{run_dir}/out")
    got = {tuple(r) for r in fold_stream.latest_snapshot(spark, f"{run_dir}/out").collect()}
    assert got == expected
    # a replayed batch whose version exists is skipped
    table = fold_stream.snapshot_table(spark, f"{run_dir}/out")
    assert not table.publish(fo.fold(o, s), table.latest())


def test_daily_and_alert_streams_equal_batch(spark, run_dir):
    rows, _ = make_case(12)
    for r in rows:
        r["precio"] = None if r["precio"] is None else f"{(hash(r['precio']) % 7 + 1) * 1000} COP"
    o, _ = frames(spark, rows, [])
    landing = f"{run_dir}/landing"
    land(o, landing, [700, 1400, 2100])
    daily_price.start_daily_price_stream(spark, f"{landing}/file=*", f"{run_dir}/daily")
    price_drops.start_price_drop_stream(spark, f"{landing}/file=*", f"{run_dir}/drops")
    got = {tuple(r) for r in daily_price.daily_prices(spark, f"{run_dir}/daily").collect()}
    k = an.of.unified(fo.keyed(o.dropDuplicates(["seq"])).where(F.col("reject").isNull())) \
        .where(F.col("precio_num").isNotNull())
    exp = k.groupBy("tienda", "product_id", F.to_date("scraped_at").alias("day")).agg(
        F.min("precio_num"), F.max("precio_num"), F.max_by("precio_num", "seq"), F.count(F.lit(1)))
    assert got == {tuple(r) for r in exp.collect()}
    alerts = {tuple(r) for r in price_drops.emitted_alerts(spark, f"{run_dir}/drops").collect()}
    p = k.select(*fo.KEY, "seq", F.col("precio_num").alias("price"))
    from vitrina.operators.windows import prefix_value

    h = prefix_value(p, fo.KEY, "seq", "price", "old", "last").where(
        "old is not null and price <> old and price <= old * 0.9")
    assert alerts == {(r["seq"], r["tienda"], r["product_id"], r["old"], r["price"]) for r in h.collect()}


def test_fold_stream_rewrites_only_touched_buckets(spark, run_dir):
    rows, state = make_case(13)
    o, s = frames(spark, rows, state)
    mid = sorted(r["seq"] for r in rows)[len(rows) // 2]
    first, later = o.where(F.col("seq") <= mid), o.where(F.col("seq") > mid)
    # the second file holds the later rows of one product only, so it touches one bucket
    pid = fo.keyed(later).where(F.col("reject").isNull()).select("product_id").first()[0]
    mine = fo.keyed(later).where(F.col("product_id") == pid).select("seq")
    one = later.join(mine, "seq")
    rest = later.join(mine, "seq", "left_anti")
    landing = f"{run_dir}/landing"
    first.coalesce(1).write.parquet(f"{landing}/file=00000")
    fold_stream.start_fold_stream(spark, f"{landing}/file=*", s, f"{run_dir}/out", n_buckets=16)
    table = fold_stream.snapshot_table(spark, f"{run_dir}/out")
    before = table.info(table.latest())["buckets"]
    one.coalesce(1).write.parquet(f"{landing}/file=00001")
    fold_stream.start_fold_stream(spark, f"{landing}/file=*", s, f"{run_dir}/out", n_buckets=16)
    after = table.info(table.latest())["buckets"]
    assert len({b for b in after if before.get(b) != after[b]}) == 1
    assert set(before) <= set(after)
    rest.coalesce(1).write.parquet(f"{landing}/file=00002")
    fold_stream.start_fold_stream(spark, f"{landing}/file=*", s, f"{run_dir}/out", n_buckets=16)
    # rows count whatever the order of the files they arrive in
    expected = {tuple(r) for r in fo.fold(o, s).collect()}
    got = {tuple(r) for r in fold_stream.latest_snapshot(spark, f"{run_dir}/out").collect()}
    assert got == expected


def test_fold_stream_takes_interleaved_and_repeated_files(spark, run_dir):
    rows, state = make_case(29)
    o, s = frames(spark, rows, state)
    landing = f"{run_dir}/landing"
    odd = o.where(F.col("seq") % 2 == 1)
    for k, part in enumerate([odd, o.where(F.col("seq") % 2 == 0), odd]):
        part.coalesce(1).write.parquet(f"{landing}/file={k:05d}")
        fold_stream.start_fold_stream(spark, f"{landing}/file=*", s, f"{run_dir}/out")
    expected = {tuple(r) for r in fo.fold(o, s).collect()}
    assert {tuple(r) for r in fold_stream.latest_snapshot(spark, f"{run_dir}/out").collect()} == expected


def test_daily_prices_count_interleaved_rows_once(spark, run_dir):
    rows, state = make_case(31)
    o, _ = frames(spark, rows, state)
    landing = f"{run_dir}/landing"
    odd = o.where(F.col("seq") % 2 == 1)
    for k, part in enumerate([odd, o.where(F.col("seq") % 2 == 0), odd]):
        part.coalesce(1).write.parquet(f"{landing}/file={k:05d}")
    daily_price.start_daily_price_stream(spark, f"{landing}/file=*", f"{run_dir}/daily")
    whole = daily_price.daily_partials(o.dropDuplicates(["seq"])).withColumn("last", F.col("last.p"))
    expected = {tuple(r) for r in whole.collect()}
    assert expected
    assert {tuple(r) for r in daily_price.daily_prices(spark, f"{run_dir}/daily").collect()} == expected


def test_price_drops_keep_late_rows_and_ignore_repeats(spark, run_dir):
    """Late means later than a newer price of the same product; other products don't matter."""
    rows, _ = make_case(12)
    for i, r in enumerate(rows):
        r["precio"] = f"{(i * 5 % 7 + 1) * 1000} COP"
    o, _ = frames(spark, rows, [])
    o = o.dropDuplicates(["seq"]).cache()
    parts = [o.where(F.col("seq") % 2 == 1), o.where(F.col("seq") % 2 == 0)]
    for k, part in enumerate([*parts, parts[0]]):
        part.coalesce(1).write.parquet(f"{run_dir}/landing/file={k:05d}")
    price_drops.start_price_drop_stream(spark, f"{run_dir}/landing/file=*", f"{run_dir}/drops")
    last, alerts, late = {}, set(), set()
    for part in parts:
        before = dict(last)
        for r in sorted(price_drops.priced_rows(part).collect(), key=lambda r: r["seq"]):
            key = (r["tienda"], r["product_id"])
            if key in before and r["seq"] < before[key][0]:
                late.add((*key, r["seq"], r["price"]))
                continue
            if key in last and r["price"] <= 0.9 * last[key][1]:
                alerts.add((r["seq"], *key, last[key][1], r["price"]))
            last[key] = (r["seq"], r["price"])
    assert alerts and late
    found = [tuple(r) for r in price_drops.emitted_alerts(spark, f"{run_dir}/drops").collect()]
    assert len(found) == len(alerts) and set(found) == alerts
    assert {tuple(r) for r in price_drops.late_prices(spark, f"{run_dir}/drops").collect()} == late


def test_backfill_in_any_order_equals_batch(spark, run_dir):
    rows, state = make_case(31)
    o, s = frames(spark, rows, state)
    expected = {tuple(r) for r in fo.fold(o, s).collect()}
    landing, out = f"{run_dir}/landing", f"{run_dir}/out"
    # Later rows first, then a stop; then earlier ones, rows delivered before, and a file that mixes both.
    o.where("seq > 1500").coalesce(1).write.parquet(f"{landing}/file=0")
    backfill.start_backfill_stream(spark, f"{landing}/file=*", s, out, merge_every=2)
    o.where("seq between 900 and 1800").coalesce(1).write.parquet(f"{landing}/file=1")
    o.where("seq % 3 = 0").coalesce(1).write.parquet(f"{landing}/file=2")
    o.where("seq < 900").coalesce(1).write.parquet(f"{landing}/file=3")
    backfill.start_backfill_stream(spark, f"{landing}/file=*", s, out, merge_every=2)
    assert {tuple(r) for r in backfill.live_snapshot(spark, out).collect()} == expected
    refused = fo.keyed(o).where("reject is not null").select("seq", "reject").distinct()
    assert {(r.seq, r.reason) for r in backfill.rejected_offers(spark, out).collect()} == {tuple(r) for r in refused.collect()}


def test_no_finished_day_is_lost_when_a_batch_stops_halfway(spark, run_dir, monkeypatch):
    rows, _ = make_case(32)
    for r in rows:
        r["precio"] = None if r["precio"] is None else f"{len(r['nombre']) * 1000} COP"
        r["scraped_at"] += datetime.timedelta(days=r["seq"] // 200)
    o, _ = frames(spark, rows, [])
    landing, out = f"{run_dir}/landing", f"{run_dir}/daily"
    land(o.where("seq % 7 <> 0"), landing, [1000, 2000])
    publish = VersionedTable.publish

    def stop(table, df, version, **more):
        if version == 2 and table.root.endswith("finished_days"):
            raise RuntimeError("stopped for the test")
        return publish(table, df, version, **more)

    monkeypatch.setattr(VersionedTable, "publish", stop)
    with pytest.raises(StreamingQueryException):
        daily_price.start_daily_price_stream(spark, f"{landing}/file=*", out)
    monkeypatch.undo()
    o.where("seq % 7 = 0").coalesce(1).write.parquet(f"{landing}/file=9")  # rows of days finished before
    daily_price.start_daily_price_stream(spark, f"{landing}/file=*", out)
    end = VersionedTable(spark, f"{out}/daily")
    last = end.info(end.latest())["horizon"]
    expected = daily_price.daily_prices(spark, out).where(F.col("day") <= F.lit(last).cast("date"))
    assert expected.count() > 0
    assert {tuple(r) for r in daily_price.finished_days(spark, out).select(expected.columns).collect()} == {tuple(r) for r in expected.collect()}


def test_waiting_files_make_one_batch_that_keeps_no_state_store(spark, run_dir):
    rows, _ = make_case(33)
    for r in rows:
        r["precio"] = "1000 COP"
    o, _ = frames(spark, rows, [])
    for first, last in [(0, 1500), (1500, 10**9), (0, 400)]:
        part = o.where((F.col("seq") >= first) & (F.col("seq") < last))
        part.repartition(3).write.parquet(f"{run_dir}/landing/file={first + last}")
        daily_price.start_daily_price_stream(spark, f"{run_dir}/landing/file=*", f"{run_dir}/daily", files_per_batch=None)
        price_drops.start_price_drop_stream(spark, f"{run_dir}/landing/file=*", f"{run_dir}/drops", files_per_batch=None)
    for job, table in [("daily", "daily"), ("drops", "last_price")]:
        assert VersionedTable(spark, f"{run_dir}/{job}/{table}").versions() == [1, 2, 3]
        assert "state" not in list_names(spark, f"{run_dir}/{job}/checkpoint")
    priced = price_drops.priced_rows(o.dropDuplicates(["seq"])).count()
    assert daily_price.daily_prices(spark, f"{run_dir}/daily").agg(F.sum("n_obs")).first()[0] == priced
    assert price_drops.late_prices(spark, f"{run_dir}/drops").count() == 0


def test_fold_stream_adds_to_buckets_and_merges_them_now_and_then(spark, run_dir):
    rows, state = make_case(34)
    o, s = frames(spark, rows, state)
    land(o, f"{run_dir}/landing", [700, 1400, 2100])
    fold_stream.start_fold_stream(spark, f"{run_dir}/landing/file=*", s, f"{run_dir}/out", n_buckets=1, merge_every=3)
    table = fold_stream.snapshot_table(spark, f"{run_dir}/out")
    held = [table.info(v)["buckets"]["0"] for v in range(5)]
    assert held[1] == [held[0], held[1][1]] and held[2][:2] == held[1] and held[4][0] == held[3]
    expected = {tuple(r) for r in fo.fold(o, s).collect()}
    assert {tuple(r) for r in fold_stream.latest_snapshot(spark, f"{run_dir}/out").collect()} == expected
