"""What a day's end shows depends on the last paid visit of each visitor's day alone."""

from __future__ import annotations

import datetime as dt

from paidtrail.operators import history
from paidtrail.sources import schemas


def test_one_visit_a_day_is_put_in_order(spark):
    def at(day, hour):
        return dt.datetime(2026, 1, day, hour)

    visits = [("a", at(1, 9), "vk", "cpc", "x"), ("a", at(1, 12), "yandex", "cpc", "x"), ("a", at(3, 9), "vk", "cpc", "x"), (None, at(2, 9), "vk", "cpc", None)]
    leads = [("a", "1", at(1, 10), 1, None, 142), ("a", "2", at(2, 8), 20, None, 142), ("a", "3", at(3, 8), 300, None, 142), ("a", "4", at(3, 9), None, None, 1)]
    sessions, lead_rows = spark.createDataFrame(visits, schemas.SESSIONS_CORE), spark.createDataFrame(leads, schemas.LEADS_CORE)
    epochs = history._epochs(sessions, lead_rows).collect()
    assert {(r.visitor_id, r.visit_date, r._next and r._next.day, r._first_lead and r._first_lead.created_at) for r in epochs} == {
        ("a", at(1, 12), 3, at(2, 8)), ("a", at(3, 9), None, at(3, 9)), (None, at(2, 9), None, None)} and len(epochs) == 3
    found = history.attributed_revenue_as_of_day(sessions, lead_rows).collect()
    assert {(r.as_of_date.day, *r[1:]) for r in found} == {
        (1, "yandex", 1, 0, None), (2, "yandex", 1, 1, 20), (2, "vk", 0, 0, None), (3, "vk", 1, 1, None)}
