"""Streamed scoring of phone lines: stored model, restarts and rejected lines.  All lines are made up for the test."""

import math
import random

import pytest

from statforge.plans import phones
from statforge.sources.lines import strip_cr
from statforge.streaming import batches, phone_stream


def phone(i, price):
    draw = random.Random(i)
    return ",".join([*(f"{draw.random() * 100:.1f}" for _ in phones.FIELDS[1:]), str(price)])


GOOD = [phone(i, (i * 7 % 20) // 5) for i in range(60)]
BAD = ["", "battery_power,blue", phone(1, 1) + ",5", phone(2, "NA"), "?" + phone(3, 0)]


def arrive(spark, folder, part, lines):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(f"{folder}/part={part}")


def test_stop_between_the_two_tables_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    phone_stream.store_model(spark.createDataFrame([(x,) for x in GOOD + BAD], "line string"), f"{base}/model")
    run = lambda: phone_stream.score_stream(spark, f"{base}/in/*", f"{base}/model", f"{base}/out", f"{base}/checkpoint", 1)
    arrive(spark, f"{base}/in", 0, [GOOD[0], GOOD[0] + "\r", *BAD])
    arrive(spark, f"{base}/in", 1, GOOD[1:30])

    whole = batches.write_once

    def stopped(folder, batch_id, tables):
        first = next(iter(tables))
        tables[first].write.parquet(f"{folder}/batch={batch_id}/stopped/{first}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(phone_stream, "write_once", stopped)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert phone_stream.rejected_lines(spark, f"{base}/out").count() == 0

    def stopped_after_both(folder, batch_id, tables):
        whole(folder, batch_id, tables)
        raise RuntimeError("stopped")

    monkeypatch.setattr(phone_stream, "write_once", stopped_after_both)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(phone_stream, "write_once", whole)
    run()
    arrive(spark, f"{base}/in", 2, [GOOD[5], *BAD[:2]])
    scored = run().toPandas()
    assert sorted(scored["line"]) == sorted([GOOD[0], GOOD[0] + "\r", *GOOD[1:30], GOOD[5]])
    assert sorted(r["line"] for r in phone_stream.rejected_lines(spark, f"{base}/out").collect()) == sorted(BAD + BAD[:2])

    weights = {r["feature"]: r["weight"] for r in spark.read.parquet(f"{base}/model").collect()}
    for row in scored.itertuples():
        fields = dict(zip(phones.FIELDS, row.line.strip().split(",")))
        score = sum(w * float(fields[f]) for f, w in weights.items())
        assert row.probability == pytest.approx(1 / (1 + math.exp(-score))) and row.predicted == (score > 0)
        assert row.label == (float(fields["price_range"]) >= 1)


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("a\r\n",)], "line string")
    assert [r[0] for r in lines.select(strip_cr(lines["line"])).collect()] == ["a", "a\r", "a", "a\r\n"]
