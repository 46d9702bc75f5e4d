"""Dictionaries that grow keep every index, in one update or many."""

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from roadpulse import queries as q
from roadpulse.operators import scoring
from roadpulse.plans import growing
from tests.conftest import rows_of


def test_daily_updates_equal_one_update(spark, small_dir, scratch):
    complete = q.drop_incomplete(spark, small_dir)
    base = q._entries(spark, small_dir, q.DEFAULT_INDEXER).where("input_col IN ('id', 'type')")
    whole = rows_of(q.index_update(spark, small_dir).collect())
    grown = growing.GrowingDictionary(f"{scratch}/d", base)
    day = F.to_date("reading_time")
    loads = [complete.where(day < "2024-03-04"), complete.where((day >= "2024-03-04") & (day < "2024-03-05")), complete.where(day >= "2024-03-05")]
    for load, rows in enumerate(loads):
        grown.update(rows, load)
    assert rows_of(grown.entries(spark).collect()) == whole
    # Repeated loads and readings that were seen before add nothing.
    grown.update(loads[1], 1)
    grown.update(complete, 3)
    assert rows_of(grown.entries(spark).collect()) == whole
    indexes = grown.entries(spark).where("input_col = 'id'").select("label_index").collect()
    assert sorted(r.label_index for r in indexes) == list(range(len(indexes)))


def test_saved_models_score_as_before(spark, small_dir):
    model = scoring.load_speed_model(q._models(spark, small_dir), q.DEFAULT_MODEL)
    model = replace(model, handle_invalid="keep")
    typed, saved = q.readings_typed(spark, small_dir), q._category_index(spark, small_dir)
    grown = q.index_update(spark, small_dir).withColumn("indexer_id", F.lit(model.indexer_id))
    before = scoring.score_speed(typed, model, saved)
    then = scoring.score_speed(typed, model, growing.as_of(grown, date(2024, 2, 29)))
    assert rows_of(then.collect()) == rows_of(before.collect())
    assert growing.as_of(grown, date(2024, 3, 2)).count() < grown.count()
