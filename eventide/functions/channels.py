"""Default channel grouping of a first-touch source, medium and campaign.

The three inputs are lower-cased and NULL is read as ``''``.  Five flags are
derived (paid, search, social, video, shopping) and the first matching rule of
an ordered list names the group.  The site lists are a declared approximation of
the public default channel definitions, so they are parameters: pass a changed
:class:`ChannelRules` to extend them.

Patterns use ``\\z`` (end of input) rather than ``$``, which in Java regular
expressions also matches before a final line break.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sites whose source marks a search engine (no ``www.`` prefix is allowed).
SEARCH_SITES = (
    "google", "bing", "yahoo", "baidu", "duckduckgo", "ecosia", "yandex",
    "naver", "ask", "aol", "seznam", "startpage", "qwant", "brave",
)
# Social sites, allowed behind ``www.``, ``m.``, ``l.`` or ``lm.``.
SOCIAL_SITES = (
    "facebook", "instagram", "twitter", "t", "x", "linkedin", "lnkd", "pinterest", "reddit",
    "tiktok", "snapchat", "whatsapp", "tumblr", "quora", "vk", "weibo", "wechat",
)
# Short social sources matched exactly.
SOCIAL_SHORT = ("ig", "fb")
# Video sites, allowed behind ``www.`` or ``m.``.
VIDEO_SITES = ("youtube", "vimeo", "twitch", "dailymotion")
# Shopping sites, allowed behind ``www.`` or ``m.``.
SHOPPING_SITES = ("shopify", "amazon", "ebay", "etsy", "walmart", "alibaba", "aliexpress", "shopping.google")

DISPLAY_MEDIUMS = ("display", "banner", "expandable", "interstitial", "cpm")
SOCIAL_MEDIUMS = ("social", "social-network", "social-media", "sm", "social network", "social media")
REFERRAL_MEDIUMS = ("referral", "app", "link")
EMAIL_VALUES = ("email", "e-mail", "e_mail", "e mail")
DIRECT_MEDIUMS = ("(not set)", "(none)", "")
PAID_MEDIUMS = ("ppc", "retargeting")

# A site name fills the whole source apart from an optional dotted suffix.
SITE_SUFFIX = r"(\.[a-z.]+)?\z"

CHANNEL_GROUPS = (
    "Direct", "Cross-network", "Paid Shopping", "Paid Search", "Paid Social", "Paid Video",
    "Display", "Paid Other", "Organic Shopping", "Organic Social", "Organic Video",
    "Organic Search", "Referral", "Email", "Affiliates", "Audio", "SMS",
    "Mobile Push Notifications", "Unassigned",
)


def _alternation(names: tuple[str, ...]) -> str:
    return "(" + "|".join(n.replace(".", r"\.") for n in names) + ")"


@dataclass(frozen=True)
class ChannelRules:
    search_sites: tuple[str, ...] = SEARCH_SITES
    social_sites: tuple[str, ...] = SOCIAL_SITES
    social_short: tuple[str, ...] = SOCIAL_SHORT
    video_sites: tuple[str, ...] = VIDEO_SITES
    shopping_sites: tuple[str, ...] = SHOPPING_SITES

    def search_pattern(self) -> str:
        return "^" + _alternation(self.search_sites) + SITE_SUFFIX

    def social_pattern(self) -> str:
        return r"^(www\.|m\.|l\.|lm\.)?" + _alternation(self.social_sites) + SITE_SUFFIX

    def video_pattern(self) -> str:
        return r"^(www\.|m\.)?" + _alternation(self.video_sites) + SITE_SUFFIX

    def shopping_pattern(self) -> str:
        return r"^(www\.|m\.)?" + _alternation(self.shopping_sites) + SITE_SUFFIX


# Campaign names that mark shopping: "shopping" anywhere, or "shop" at the start,
# after an "e" or after a non-letter.
SHOPPING_CAMPAIGN = r"shopping|(^|e|[^a-z])shop"


def channel_group(source: Column, medium: Column, campaign: Column, rules: ChannelRules = ChannelRules()) -> Column:
    """The default channel group of a (source, medium, campaign) triple."""
    s = F.lower(F.coalesce(source, F.lit("")))
    m = F.lower(F.coalesce(medium, F.lit("")))
    c = F.lower(F.coalesce(campaign, F.lit("")))

    paid = m.contains("cp") | m.isin(*PAID_MEDIUMS) | m.startswith("paid")
    search = s.rlike(rules.search_pattern())
    social = s.rlike(rules.social_pattern()) | s.isin(*rules.social_short)
    video = s.rlike(rules.video_pattern())
    shopping = s.rlike(rules.shopping_pattern()) | c.rlike(SHOPPING_CAMPAIGN)

    ordered = [
        ((s == "(direct)") & m.isin(*DIRECT_MEDIUMS), "Direct"),
        (c.contains("cross-network"), "Cross-network"),
        (shopping & paid, "Paid Shopping"),
        (search & paid, "Paid Search"),
        (social & paid, "Paid Social"),
        (video & paid, "Paid Video"),
        (m.isin(*DISPLAY_MEDIUMS), "Display"),
        (paid, "Paid Other"),
        (shopping, "Organic Shopping"),
        (social | m.isin(*SOCIAL_MEDIUMS), "Organic Social"),
        (video | m.contains("video"), "Organic Video"),
        (search | (m == "organic"), "Organic Search"),
        (m.isin(*REFERRAL_MEDIUMS), "Referral"),
        (s.isin(*EMAIL_VALUES) | m.isin(*EMAIL_VALUES), "Email"),
        (m == "affiliate", "Affiliates"),
        (m == "audio", "Audio"),
        ((s == "sms") | (m == "sms"), "SMS"),
        (m.endswith("push") | m.contains("mobile") | m.contains("notification") | (s == "firebase"),
         "Mobile Push Notifications"),
    ]
    expr = F.when(ordered[0][0], F.lit(ordered[0][1]))
    for cond, group in ordered[1:]:
        expr = expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("Unassigned"))
