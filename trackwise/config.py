"""Default vocabularies of the deal tracker and the article triage.

All of these are plain configuration: every operator takes them as
arguments, so the same code runs over any text table with other labels,
tick groups or keyword lists.
"""

from __future__ import annotations

import re

# The 18 tracker headings the classifier predicts presence for, in score order.
LABELS: tuple[str, ...] = (
    "Organization", "Type", "Activity", "Industry", "Country", "Region",
    "Telecoms operator", "Alternative service provider", "Vendor", "Other partners",
    "Other partner type", "Technology", "Use cases", "Additional technologies",
    "Main network type", "Deal structure", "Value (US$m)", "Date",
)

# Tick-box groups: heading names in the order they are joined when collapsed.
TECH_TICKS: tuple[str, ...] = (
    "Private 5G", "Private LTE", "CBRS", "MulteFire", "Network Slicing",
    "Fixed Wireless Access (FWA)",
)
USE_CASE_TICKS: tuple[str, ...] = ("IoT", "Enterprise workforce")
ADD_TECH_TICKS: tuple[str, ...] = ("Edge computing", "Slice", "AI", "Other")

# Derived heading -> its tick group.
TICK_GROUPS: dict[str, tuple[str, ...]] = {
    "Technology": TECH_TICKS,
    "Use cases": USE_CASE_TICKS,
    "Additional technologies": ADD_TECH_TICKS,
}

# Spreadsheet missing-value tokens: a cell equal to one of these (exactly,
# case and blanks included) is read as missing.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Technology taxonomy for article tagging: category -> literal keywords.
TECH_TAXONOMY: dict[str, tuple[str, ...]] = {
    "IoT": ("IoT", "Internet of Things", "sensor", "sensors", "smart device", "connected device"),
    "edge computing": ("edge computing", "edge AI", "edge analytics"),
    "network slicing": ("network slicing", "network slice"),
    "AR": ("AR", "augmented reality"),
    "VR": ("VR", "virtual reality"),
    "robots/drones": ("robot", "robots", "robotics", "drone", "drones",
                      "autonomous vehicle", "autonomous machines"),
    "AI/ML": ("AI", "artificial intelligence", "machine learning", "ML",
              "deep learning", "neural network"),
}

# Topic categories: (substring of the lower-cased reply line, topic), tested in order.
TOPIC_RULES: tuple[tuple[str, str], ...] = (
    ("private network", "LTE/5G private networks"),
    ("fixed wireless", "fixed wireless access"),
    ("network slicing", "network slicing"),
)

# Kinds of news, as recorded model replies name them.
NEWS_TYPES: tuple[str, ...] = (
    "Alliance or sales partnership", "Certification or integration", "Contract win",
    "Investment or merger", "Network rollout", "Product or service launch", "R&D",
    "Spectrum access", "Trials",
)

# Fixed triage outcome values.
SHORT_MIN_CHARS = 10
NOT_APPLICABLE = "N/A"
NO_TAGS = "None"
NO_REASON = "No reason provided"
SHORT_REASON = "Content too short or empty"
SHORT_SUMMARY = "Error: Content too short or empty"
NOT_RELEVANT_SUMMARY = "Not relevant for summarization"
ERROR = "Error"

EVALUATION_TEMPLATE = (
    "Evaluate this article: {content} Reply with Relevance:, Topic Category:, "
    "News Category: and Reason: lines."
)
SUMMARY_TEMPLATE = "Summarise this article in one paragraph of at most 100 words: {content}"

# Prompt for a hosted model. The replies' fields are what parse_relevance and
# its companions read; {news_types} is filled from NEWS_TYPES.
EVALUATION_RUBRIC = """An editor keeps a list of deals around private LTE/5G networks, fixed wireless
access and network slicing. Would the article below give that list a new or changed entry?

It would if a named organisation did something: {news_types}. It would not if the text only
comments, forecasts, advertises or invites.

<article>
{content}
</article>

Reply with these lines and nothing else.
Relevance: Y if it would, N if not
Topic Category: private networks, fixed wireless access or network slicing
News Category: one of the listed kinds
Reason: why, in a sentence
"""

SUMMARY_RUBRIC = """Summarise the article below in one paragraph of at most 100 words.
Keep to the private-network, fixed-wireless or network-slicing deal it
reports, use only facts stated in the article, and leave out promotion.

Article:
{content}
"""


def label_slug(label: str) -> str:
    """Column-name form of a heading: lower case, non-alphanumeric runs as '_'.

    'Value (US$m)' -> 'value_us_m', 'Telecoms operator' -> 'telecoms_operator'.
    """
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")


# Tracker heading -> column of the tracker table. Headings map to their slug,
# except the two typed columns whose stored names differ.
TRACKER_COLUMN_OVERRIDES: dict[str, str] = {
    "Value (US$m)": "value_usd_m",
    "Date": "deal_date",
}


def tracker_column(heading: str) -> str:
    """Column of the tracker table that holds a heading's cells."""
    return TRACKER_COLUMN_OVERRIDES.get(heading, label_slug(heading))


# Column layout of a tracker export (sheet 'Data' from column D, or CSV).
TRACKER_SCHEMA = (
    "entry_id bigint, deal_id bigint, snapshot string, sheet_row int, description string, "
    "organization string, type string, activity string, industry string, country string, "
    "region string, telecoms_operator string, alternative_service_provider string, vendor string, "
    "other_partners string, other_partner_type string, main_network_type string, "
    "deal_structure string, value_usd_m double, deal_date date, private_5g string, "
    "private_lte string, cbrs string, multefire string, network_slicing string, "
    "fixed_wireless_access_fwa string, iot string, enterprise_workforce string, "
    "edge_computing string, slice string, ai string, other string, technology string, "
    "use_cases string, additional_technologies string")


def schema_names(ddl: str) -> list[str]:
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]
