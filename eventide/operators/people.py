"""Who is behind the devices: profiles of persons, likely buyers, and devices that are no visitors at all."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.measures import ratio
from eventide.operators.analyses import stitch_users
from eventide.operators.orders import net_orders, order_events
from eventide.operators.star import Star, label
from eventide.session import stored

CHANNEL = "first_user_default_channel_group"


def _earliest(*columns: str) -> Column:
    """Order by the columns, NULLs last."""
    return F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def person_profiles(star: Star) -> DataFrame:
    """One row per person: devices, first and last day, channel of the first touch, sessions, orders and net revenue.

    Devices that share a signed-in id, directly or through others, are one person.  A person's
    orders are netted over the person's own events, so an order id used by two persons
    counts for both with their own part.  Events are reduced to one row per device first.
    """
    fact = star["fact_events"].where("user_key is not null")
    people = stored(stitch_users(fact).select("user_key", "person_key"), "people")
    touch = _earliest("user_first_touch_timestamp", "event_timestamp", "event_id")
    devices = fact.groupBy("user_key").agg(
        F.min("date_key").alias("first_seen"), F.max("date_key").alias("last_seen"),
        F.min_by("traffic_source_key", touch).alias("traffic_source_key"), F.min(touch).alias("touch"),
    )
    visits = star["fact_sessions"].where("user_key is not null").groupBy("user_key").agg(F.count(F.lit(1)).alias("sessions"))
    persons = people.join(devices, "user_key").join(visits, "user_key", "left").groupBy("person_key").agg(
        F.count(F.lit(1)).alias("devices"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.min_by("traffic_source_key", "touch").alias("traffic_source_key"), F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
    )
    bought = net_orders(order_events(fact, "purchase", "refund").join(people, "user_key"), "person_key").groupBy("person_key").agg(
        F.count_if(F.col("purchase_events") > 0).alias("orders"), F.sum(F.col("net_revenue").cast("decimal(38,6)")).alias("net_revenue"),
    )
    out = label(star, "fact_events", persons, [CHANNEL]).join(bought, "person_key", "left")
    return out.select(
        "person_key", "devices", "first_seen", "last_seen", F.col(CHANNEL).alias("channel_group"), "sessions",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("net_revenue", F.lit(0)).cast("double").alias("net_revenue"),
    )


# ---- likely buyers -----------------------------------------------------------------

SIGNALS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
# Behaviour is counted over the last days only, so that it means the same early and late in the history.
RECENT_DAYS = (7, 28)
# How many earlier dates the model learns from, each with the behaviour before it and the purchases after it.
SNAPSHOTS = 3


def behaviour(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """(user_key, raw): what every device seen by ``as_of`` did in the last days before it."""
    past = fact.where(F.col("user_key").isNotNull() & (F.col("date_key") <= F.lit(as_of)))
    age = F.datediff(F.lit(as_of), "date_key")
    figures = {"since_last": F.min(age)}
    for days in RECENT_DAYS:
        recent = age < days
        figures[f"events_{days}"] = F.count_if(recent)
        figures[f"active_days_{days}"] = F.size(F.collect_set(F.when(recent, F.col("date_key"))))
        for name in SIGNALS:
            figures[f"{name}_{days}"] = F.count_if(recent & (F.col("event_name") == name))
    rows = past.groupBy("user_key").agg(*[F.log1p(f.cast("double")).alias(n) for n, f in figures.items()])
    return VectorAssembler(inputCols=list(figures), outputCol="raw").transform(rows).select("user_key", "raw")


def purchase_propensity(fact: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """(user_key, score): the probability that a device seen by ``as_of`` buys within the next ``days`` days.

    A logistic regression learns from earlier dates, spaced by ``days``, whose following
    purchases are known by ``as_of``; later events are never read.  Without any purchase
    to learn from, every score is 0.
    """
    known = fact.where(F.col("date_key") <= F.lit(as_of)).select("user_key", "date_key", "event_name")
    parts = []
    for k in range(1, SNAPSHOTS + 1):
        at = as_of - dt.timedelta(days=k * days)
        after = F.col("date_key").between(F.lit(at + dt.timedelta(days=1)), F.lit(at + dt.timedelta(days=days)))
        buyers = known.where(after & (F.col("event_name") == "purchase")).select("user_key").distinct().withColumn("label", F.lit(1.0))
        parts.append(behaviour(known, at).join(buyers, "user_key", "left").fillna(0.0, ["label"]))
    past = stored(parts[0].unionByName(parts[1]).unionByName(parts[2]).select("raw", "label"), "propensity-training")
    now = behaviour(known, as_of)
    if past.where("label = 1").isEmpty():
        return now.select("user_key", F.lit(0.0).alias("score"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(past)
    model = LogisticRegression(regParam=0.01).fit(scaler.transform(past))
    return model.transform(scaler.transform(now)).select("user_key", vector_to_array("probability")[1].alias("score"))


# ---- automated traffic -------------------------------------------------------------

# What a page does by itself when it is opened; everything else needs a visitor.
PASSIVE_EVENTS = ("page_view", "screen_view", "session_start", "first_visit", "first_open")
# A device is taken for a crawler if in so many sessions at most this share of its events and sessions shows a visitor.
LEAST_SESSIONS, ACTIVE_SHARE = 30, 0.05


def automated_traffic(star: Star, least_sessions: int = LEAST_SESSIONS, active_share: float = ACTIVE_SHARE) -> DataFrame:
    """Devices that behave like crawlers, with their traffic and what the site's rates would be without each.

    Such a device hardly does anything but open pages, is hardly ever engaged and never
    buys, over so many sessions that this is no accident.  ``engagement_rate`` and ``conversion_rate`` are those of all
    sessions; the columns ending in ``_without`` leave out the device's own sessions.
    """
    events = star["fact_events"].where("user_key is not null").groupBy("user_key").agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("date_key")).alias("active_days"),
        F.count_if(~F.col("event_name").isin(*PASSIVE_EVENTS)).alias("active_events"),
    )
    counts = [F.count(F.lit(1)).alias("sessions"), F.count_if("is_engaged").alias("engaged"), F.count_if("has_purchase").alias("bought")]
    devices = star["fact_sessions"].where("user_key is not null").groupBy("user_key").agg(*counts).join(events, "user_key")
    per_day = F.col("sessions") / F.col("active_days")
    idle = (F.col("active_events") <= active_share * F.col("events")) & (F.col("engaged") <= active_share * F.col("sessions"))
    found = devices.where((F.col("sessions") >= least_sessions) & idle & (F.col("bought") == 0))
    total = star["fact_sessions"].agg(*counts).select(*[F.col(c).alias(f"all_{c}") for c in ("sessions", "engaged", "bought")])
    rate = lambda c: ratio(F.col(f"all_{c}"), F.col("all_sessions"))
    without = lambda c: ratio(F.col(f"all_{c}") - F.col(c), F.col("all_sessions") - F.col("sessions"))
    return found.crossJoin(F.broadcast(total)).select(
        "user_key", "events", "sessions", "active_days", per_day.alias("sessions_a_day"),
        ratio(F.col("sessions"), F.col("all_sessions")).alias("share_of_sessions"),
        rate("engaged").alias("engagement_rate"), without("engaged").alias("engagement_rate_without"),
        rate("bought").alias("conversion_rate"), without("bought").alias("conversion_rate_without"),
    )
