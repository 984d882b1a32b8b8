import pytest
from pyspark.sql import functions as F

from eventide.functions.channels import CHANNEL_GROUPS, channel_group

CASES = [
    ("(direct)", "(none)", "(direct)", "Direct"),
    ("(direct)", None, None, "Direct"),
    ("google", "cpc", "Cross-Network-pmax", "Cross-network"),
    ("amazon", "cpc", "x", "Paid Shopping"),
    ("google", "cpc", "brand", "Paid Search"),
    ("google", "cpm", "retarget", "Paid Search"),
    ("facebook", "paid_social", "x", "Paid Social"),
    ("youtube", "cpv", "x", "Paid Video"),
    ("display-net.example", "cpm", "x", "Display"),
    ("partner-ads.example", "ppc", "x", "Paid Other"),
    ("newsletter", "email", "eshop_week", "Organic Shopping"),
    ("ig", "social", "x", "Organic Social"),
    ("l.instagram.example", "referral", "x", "Organic Social"),
    ("youtube", "video", "x", "Organic Video"),
    ("bing", "organic", "x", "Organic Search"),
    ("Google", "Organic", "x", "Organic Search"),
    ("www.google.com", "referral", "x", "Referral"),
    ("newsletter", "email", "workshop_invite", "Email"),
    ("affiliate-hub.example", "affiliate", "x", "Affiliates"),
    ("podcast-net.example", "audio", "x", "Audio"),
    ("sms", "text", "x", "SMS"),
    ("firebase", "notification", "x", "Mobile Push Notifications"),
    ("somewhere", "thing", "x", "Unassigned"),
    (None, None, None, "Unassigned"),
    # a line break after a site name must not count as the end of the name
    ("google\n", "organic-ish", "x", "Unassigned"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame(CASES, "s string, m string, c string, want string")
    return df.select("want", channel_group(F.col("s"), F.col("m"), F.col("c")).alias("got")).collect()


def test_each_case(classified):
    for row in classified:
        assert row["got"] == row["want"]


def test_all_groups_reachable(classified):
    assert {r["got"] for r in classified} == set(CHANNEL_GROUPS)
