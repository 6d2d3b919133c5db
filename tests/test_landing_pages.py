"""Landing-page report against a brute-force count over small built rows.

The rows include a visitor holding most visits and most leads, a lead created at
the very instant of a page's first visit, repeated lead rows, a NULL landing page,
a NULL visitor and an organic-only visitor.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from paidtrail.operators import sequence, traffic
from paidtrail.sources import schemas

T0 = dt.datetime(2023, 6, 1, 8, 0)


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _rows():
    visits, leads = [], []
    for i in range(400):  # one visitor with most of the traffic, over five pages
        visits.append(("hot", _at(i * 7), f"/p{i % 5}", "vk", "cpc" if i % 3 else "organic", "c1", None))
    for i in range(150):
        leads.append(("L%03d" % i, "hot", _at(i * 19), 100 + i, None, 142, None))
    leads.append(("L000", "hot", _at(0), 100, None, 142, None))  # repeated export row
    visits += [("a", _at(50), "/p1", "yandex", "cpc", "c2", None),
               ("a", _at(90), None, "yandex", "cpc", "c2", None),
               ("b", _at(60), "/p2", "google", "organic", None, None),
               (None, _at(70), "/p1", "vk", "cpc", "c1", None),
               (None, _at(71), "/no-cookie", "vk", "cpc", "c1", None),
               ("c", _at(10), "/p9", "vk", None, "c1", None)]
    leads += [("La", "a", _at(90), 5, None, 1, None),  # same instant as the NULL page's first visit
              ("Lb", "b", _at(30), 7, None, 1, None),  # before b's only visit
              ("Lx", None, _at(99), 9, None, 1, None)]
    return visits, leads


def _brute(visits, leads):
    first, paid, pages = {}, defaultdict(bool), set()
    for visitor, at, page, _source, medium, _campaign, _content in visits:
        pages.add(page)
        if visitor is None:
            continue
        key = (page, visitor)
        first[key] = min(first.get(key, at), at)
        paid[key] |= medium is not None and medium != "organic"
    lead_set = {(v, lid, at) for lid, v, at, *_ in leads if v is not None}
    out = {page: [0, 0, 0, 0] for page in pages}
    for (page, visitor), at in first.items():
        after = {lid for v, lid, t in lead_set if v == visitor and t >= at}
        row = out[page]
        row[0] += 1
        row[1] += paid[(page, visitor)]
        row[2] += bool(after)
        row[3] += len(after)
    return sorted(((p, *r) for p, r in out.items()), key=lambda r: (r[0] is None, r[0] or ""))


def test_landing_pages_match_brute_force(spark):
    visits, leads = _rows()
    sessions = spark.createDataFrame(visits, schemas.SESSIONS_FULL)
    lead_df = spark.createDataFrame(leads, schemas.LEADS_FULL)
    got = [tuple(r) for r in traffic.landing_page_performance(sessions, lead_df).collect()]
    got.sort(key=lambda r: (r[0] is None, r[0] or ""))
    assert got == _brute(visits, leads)


def test_only_short_rows_of_visitors_with_leads_are_put_in_order(spark, monkeypatch):
    visits, leads = _rows()
    ordered, scan = [], sequence.ordered_scan
    monkeypatch.setattr(sequence, "ordered_scan", lambda rows, *a, **b: ordered.append(rows) or scan(rows, *a, **b))
    traffic.landing_page_performance(spark.createDataFrame(visits, schemas.SESSIONS_FULL), spark.createDataFrame(leads, schemas.LEADS_FULL))
    assert "landing_page" not in ordered[0].columns
    assert {r.visitor_id for r in ordered[0].collect()} == {"hot", "a", "b"}
