"""Search words that bring leads and sales, from the terms that ad platforms add to landing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import descending_time_key, is_purchase
from paidtrail.operators.sequence import ordered_scan

#: Words in the longest phrase.
LONGEST = 3
_UNKNOWN = "\ufffd"


def search_term(url: Column) -> Column:
    """Decoded value of the first ``utm_term`` parameter of ``url``, NULL if its percent-encoding isn't UTF-8 text.

    Empty without such a parameter.  Decoding marks wrong bytes by the replacement character instead of
    failing, so one that the term itself holds is made a question mark before it is looked for.
    """
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    value = F.regexp_extract(query, r"(?:^|&)utm_term(?:=([^&]*))?(?:&|\z)", 1)
    checked = F.try_url_decode(F.regexp_replace(value, f"(?i)%EF%BF%BD|{_UNKNOWN}", "?"))
    readable = ~value.rlike("%(?![0-9A-Fa-f]{2})") & ~F.contains(checked, F.lit(_UNKNOWN))
    return F.when(readable, F.try_url_decode(value))


def phrases(term: Column) -> Column:
    """Distinct runs of one to three successive words of ``term``, in lower case."""
    def runs(words: Column, length: int) -> Column:
        return F.filter(F.transform(words, lambda _, i: F.slice(words, i + 1, length)), lambda run: F.size(run) == length)

    def joined(words: Column) -> Column:
        return F.array_distinct(F.transform(F.concat(*[runs(words, n) for n in range(1, LONGEST + 1)]), lambda run: F.array_join(run, " ")))

    # As the one element of an array, a term is split once, not again for each of its words.
    return F.transform(F.array(F.filter(F.split(F.lower(term), "[ -]"), lambda word: word != "")), joined)[0]


def search_phrase_performance(sessions_full: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors per phrase, and their leads, purchases and revenue at or after a visit with it.

    Plan: visitors are counted from their distinct terms, brought together by visitor before they are cut into phrases.
    Only visitors with leads need times, and of these only the first visit with a phrase matters.  An ordered scan from new
    to old gives it the running totals of the leads since, so a visitor's phrases and leads are never paired.
    """
    visits = sessions_full.where(F.col("visitor_id").isNotNull() & F.col("landing_page").contains("utm_term")) \
        .select("visitor_id", search_term(F.col("landing_page")).alias("term"), F.col("visit_date").alias("at")).where("term <> ''")
    phrase = F.explode(phrases(F.col("term"))).alias("phrase")
    visitors = visits.select("visitor_id", "term").distinct().repartition("visitor_id") \
        .select("visitor_id", phrase).distinct().groupBy("phrase").agg(F.count("*").alias("visitors"))

    lead_rows = leads.where(F.col("visitor_id").isNotNull()).dropDuplicates(["lead_id"]) \
        .select("visitor_id", F.col("created_at").alias("at"), "amount", "status_id")
    reached = visits.join(lead_rows.select("visitor_id").distinct(), "visitor_id", "left_semi") \
        .groupBy("visitor_id", "term").agg(F.min("at").alias("at")) \
        .select("visitor_id", "at", phrase).groupBy("visitor_id", "phrase").agg(F.min("at").alias("at"))
    rows = reached.withColumn("is_visit", F.lit(1)) \
        .unionByName(lead_rows.withColumn("is_visit", F.lit(0)), allowMissingColumns=True) \
        .withColumn("newest_first", descending_time_key("at"))
    totals = {
        "leads": 1 - F.col("is_visit"),
        "purchases": F.coalesce(is_purchase().cast("int"), F.lit(0)),
        "amounts": F.col("amount").isNotNull().cast("int"),
        "revenue": F.coalesce("amount", F.lit(0)),
    }
    won = ordered_scan(rows, ["visitor_id"], ["newest_first", "is_visit"], sums=totals).where("is_visit = 1") \
        .groupBy("phrase").agg(*[F.sum(name).alias(name) for name in totals])
    return visitors.join(won, "phrase", "left").select(
        "phrase", "visitors", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("leads", "purchases")],
        F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue"))
