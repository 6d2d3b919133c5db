"""A hand-made edge fixture: eight visitors whose attribution is worked out by hand.

All rows are made up for the tests.  Times are given to the minute; an empty
field is NULL.
"""

from __future__ import annotations

import datetime as dt

from paidtrail.sources import schemas

SESSIONS = """\
a,2023-06-01 10:00,vk,cpc,x
a,2023-06-02 23:30,yandex,cpc,x
a,2023-06-03 09:00,google,organic,
b,2023-06-01 10:00,vk,cpc,x
b,2023-06-05 10:00,vk,cpc,x
c,2023-06-01 12:00,vk,cpc,x
d,2023-06-01 12:00,yandex,organic,
e,2023-06-01 12:00,vk,,x
f,2023-06-01 08:00,yandex,cpc,x
f,2023-06-01 08:00,vk,cpc,x
g,2023-07-01 08:00,telegram,cpp,"""

LEADS = """\
a,1,2023-06-04 00:10,1000,Оплачено,142
b,2,2023-06-02 10:00,500,won,142
c,3,2023-06-01 12:00,0,lost,143
c,4,2023-06-09 12:00,700,won,142
d,5,2023-06-02 12:00,300,won,142
f,6,2023-06-11 08:00,50,lost,143
z,7,2023-06-02 09:00,,,143"""

ADS = """\
vk_ads,2023-06-01,vk,cpc,x,60
vk_ads,2023-06-01,vk,cpc,x,40
vk_ads,2023-06-02,vk,cpc,x,30
ya_ads,2023-06-02,yandex,cpc,x,160"""


def _value(text, kind):
    if text == "":
        return None
    if kind == "ts":
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")
    if kind == "date":
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    if kind == "int":
        return int(text)
    return text


def _rows(block, kinds):
    return [tuple(_value(v, k) for v, k in zip(line.split(","), kinds)) for line in block.splitlines()]


def frames(spark):
    sessions = spark.createDataFrame(_rows(SESSIONS, ["s", "ts", "s", "s", "s"]), schemas.SESSIONS_CORE)
    leads = spark.createDataFrame(_rows(LEADS, ["s", "s", "ts", "int", "s", "int"]), schemas.LEADS_CORE)
    ad_schema = "feed string, " + schemas.ADS_CORE.simpleString()[len("struct<"):-1].replace(":", " ")
    ads = spark.createDataFrame(_rows(ADS, ["s", "date", "s", "s", "s", "int"]), ad_schema)
    return sessions, leads, ads
