"""Publishing layers: rerunning gives the same tables; counts are reported."""

from tests import fixtures as fx
from windload.operators import readings as rd
from windload.plans import jobs, layers
from windload.sources.catalog import scan_table


def test_refresh_twice_is_idempotent(spark, scratch):
    readings, turbines = fx.golden_readings(spark), fx.turbines(spark)
    first = layers.refresh_layers(readings, turbines, scratch, "wf_test")
    gold_a = sorted(tuple(r) for r in first.gold.collect())
    second = layers.refresh_layers(readings, turbines, scratch, "wf_test")
    assert second.counts == first.counts == {"bronze": 7, "silver": 8, "gold": 2}
    assert sorted(tuple(r) for r in scan_table(spark, scratch, "wf_test", "gold").collect()) == gold_a
    assert spark.table("wf_test.silver").count() == 8
    counts = {r.layer: r.n_rows for r in scan_table(spark, scratch, "wf_test", "layer_counts").collect()}
    assert counts == {"bronze": 7, "silver": 8, "gold": 2}


def test_fill_counts_parse_readings_once(spark, scratch, monkeypatch):
    fx.golden_readings(spark).write.parquet(f"{scratch}/scada_readings.parquet")
    fx.turbines(spark).write.parquet(f"{scratch}/turbines.parquet")
    parsed = []
    parse = rd.parse_reading_time
    monkeypatch.setattr(rd, "parse_reading_time", lambda text: parsed.append(text) or parse(text))
    counts = jobs.silver_fill_counts(spark, scratch).first()
    assert (counts.n_raw, counts.n_slots, counts.n_gaps) == (7, 8, 2)
    assert len(parsed) == 1
