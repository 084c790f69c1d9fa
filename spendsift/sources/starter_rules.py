"""A starter rulebook for North American statements, used when a job is given no rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.operators.categorize import Rulebook
from spendsift.schema import TABLE_SCHEMAS

# Default categories in priority order, each with generic keywords for that type of business.
# Merchant names are not included; ``next_keywords_cover`` suggests them from your own statements.
STARTER_KEYWORDS = {
    "Car Care": (
        "AUTO DETAIL",
        "AUTO SPA",
        "CARWASH",
        "BODY SHOP",
        "WINDSHIELD",
        "TOWING",
    ),
    "Coffee": (
        "ESPRESSO",
        "ROASTER",
        "BARISTA",
        "CAFE",
        "CAFÉ",
        "TEA HOUSE",
        "TEA ROOM",
    ),
    "Cash & ATM": ("CASH ADVANCE", "CASH MACHINE", "CASH KIOSK", "TELLER"),
    "Dining": (
        "RESTAURANT",
        "BISTRO",
        "DINER",
        "PIZZ",
        "SUSHI",
        "TAQUER",
        "BURGER",
        "GRILL",
    ),
    "Entertainment": (
        "CINEMA",
        "THEATER",
        "THEATRE",
        "CONCERT",
        "STREAMING",
        "BOX OFFICE",
    ),
    "Gas/Automotive": (
        "FUEL",
        "GASOLINE",
        "GAS STATION",
        "PETROL",
        "EV CHARGING",
        "MUFFLER",
    ),
    "Groceries": (
        "SUPERMARKET",
        "GREENGROCER",
        "BUTCHER",
        "BAKERY",
        "PRODUCE",
        "FARMERS MARKET",
    ),
    "Health Care": ("CLINIC", "HOSPITAL", "MEDICAL", "DENTAL", "OPTICIAN", "PHYSIO"),
    "Humanitarian": ("DONATION", "CHARITY", "RELIEF FUND", "FOOD BANK"),
    "Lodging": (
        "MOTEL",
        "HOSTEL",
        "GUESTHOUSE",
        "BED AND BREAKFAST",
        "SUITES",
        "CAMPGROUND",
    ),
    "Mobile Pay": ("MOBILE PAYMENT", "WALLET", "P2P", "E-TRANSFER"),
    "Other_Travel": ("TRAVEL AGENCY", "CAR RENTAL", "CRUISE", "PASSPORT", "DUTY FREE"),
    "Recreation": ("FITNESS", "GYM", "GOLF", "BOWLING", "CLIMBING", "YOGA"),
    "Rent": ("RENT PAYMENT", "LANDLORD", "APARTMENTS", "PROPERTY MANAGEMENT"),
    "Merchandise": (
        "DEPARTMENT STORE",
        "HARDWARE",
        "ELECTRONICS",
        "APPAREL",
        "FURNITURE",
    ),
    "Thrifting": ("SECOND HAND", "CONSIGNMENT", "FLEA MARKET", "RESALE", "VINTAGE"),
    "Transit": ("TAXI", "RIDESHARE", "FERRY", "COMMUTER", "FARE CARD", "BIKE SHARE"),
    "Airfare": ("AIRWAYS", "FLIGHT", "BAGGAGE FEE", "AIR TICKET"),
}

# Default groups, each with regex patterns for the labels that map to it.
STARTER_GROUPS = {
    "Car Care": (r"auto[_\s]*insurance",),
    "Household": (
        "coffee",
        r"dining[_\s]*out",
        "dining",
        "grocery",
        "groceries",
        "food & dining",
    ),
    "Other_Services": (
        "shopping",
        "pharmacy",
        "merchandise",
        "other",
        r"business[_\s]*services",
    ),
    "Travel": (
        "lodging",
        "airfare",
        r"other[_\s]*travel",
        r"gas[_\s]*/[_\s]*automotive",
        r"gas[_\s]*/[_\s]*fuel",
        "vacation",
    ),
}


def starter_keyword_rules(spark: SparkSession) -> DataFrame:
    """Return the starter keywords as a rule table, to use directly or save and customize."""
    rules = [
        (priority, category, keyword)
        for priority, (category, keywords) in enumerate(
            STARTER_KEYWORDS.items(), start=1
        )
        for keyword in keywords
    ]
    return spark.createDataFrame(rules, TABLE_SCHEMAS["keyword_rules"])


def starter_group_rules(spark: SparkSession) -> DataFrame:
    """Return the starter groups as a rule table, to use directly or save and customize."""
    rules = [
        (pattern, group)
        for group, patterns in STARTER_GROUPS.items()
        for pattern in patterns
    ]
    numbered_rules = [(position, *rule) for position, rule in enumerate(rules, start=1)]
    return spark.createDataFrame(numbered_rules, TABLE_SCHEMAS["group_rules"])


def starter_rulebook(spark: SparkSession) -> Rulebook:
    """Build a rulebook from the starter keyword and group rules."""
    return Rulebook(starter_keyword_rules(spark), starter_group_rules(spark))
