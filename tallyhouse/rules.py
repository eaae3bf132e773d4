"""Declarative business rules: aliases, timestamp formats, limits, defaults and buckets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Aliases = Mapping[str, Sequence[str]]

# Standard currency codes mapped to their uppercase aliases.
CURRENCIES: Aliases = {
    "INR": ("INR", "₹", "INR ₹", "₹ INR"),
    "USD": ("USD", "$", "$ USD", "USD $"),
    "EUR": ("EUR", "€", "€ EUR", "EUR €"),
    "AED": ("AED",),
    "GBP": ("GBP", "£", "£ GBP", "GBP £"),
    "YEN": ("YEN", "¥", "¥ YEN", "YEN ¥", "JPY"),
}

# Standard device types mapped to their lowercase aliases.
DEVICES: Aliases = {
    "Android": ("android", "android platform"),
    "IOS": ("ios", "iphone", "i phone", "apple", "ios app"),
    "Website": ("web", "website", "web portal", "browser"),
    "USSD": ("ussd", "unstructured supplementary service data"),
}

# Standard payment methods mapped to their lowercase aliases. Published metrics count the
# misspelled "onilne wallet" as "E-Wallet" and "online wallet" as "Other Method".
PAYMENT_METHODS: Aliases = {
    "Credit Card": ("credit card", "cc", "cc card", "credit"),
    "E-Wallet": ("wallet", "e wallet", "onilne wallet", "app wallet"),
    "Debit Card": ("debit card", "db", "db card", "debit"),
    "UPI": ("upi", "upi payment"),
    "Net Banking": ("netbanking", "net banking"),
}

# Fixed-width input formats for payment timestamps. All timestamps are in UTC.
TIME_FORMATS: Mapping[str, str] = {
    "iso": "yyyy-MM-dd HH:mm:ss",
    "day_first_seconds": "dd-MM-yyyy HH:mm:ss",
    "day_first_minutes": "dd-MM-yyyy HH:mm",
}

# Maximum amount of a single payment, in the payment's own currency.
MAX_AMOUNT = 100_000

# Lineage label for rows ingested from the JSON Lines feeds.
FEED_SOURCE = "github_api"

# Cleaned statuses used by measures. Other statuses are kept but only count toward totals.
SUCCESS = "Success"
FAILED = "Failed"
REFUNDED = "Refunded"
PENDING = "Pending"
MEASURED_STATUSES = (SUCCESS, FAILED, REFUNDED, PENDING)

# Placeholders for missing or unrecognized values.
OTHER_METHOD = "Other Method"
UNKNOWN_DEVICE = "Unknown Device"
UNKNOWN_STATUS = "Unknown Status"
UNKNOWN_MERCHANT = "Unknown Merchant"
UNKNOWN_CATEGORY = "Unknown Category"
UNKNOWN_CITY = "Unknown City"
UNKNOWN_TIER = "Unknown Tier"

TRANSACTION_DEFAULTS = {
    "merchant_id": UNKNOWN_MERCHANT,
    "transaction_status": UNKNOWN_STATUS,
    "customer_city": UNKNOWN_CITY,
}
MERCHANT_DEFAULTS = {
    "merchant_name": UNKNOWN_MERCHANT,
    "merchant_category": UNKNOWN_CATEGORY,
    "merchant_city": UNKNOWN_CITY,
    "merchant_tier": UNKNOWN_TIER,
}

# Time segments by inclusive hour range. All other hours and null timestamps map to NIGHT.
DAYTIME_SEGMENTS = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 21)}
NIGHT = "Night"
TIME_SEGMENTS = (*DAYTIME_SEGMENTS, NIGHT)
PEAK_SEGMENTS = ("Morning", "Evening")

# Amount buckets by inclusive upper bound.
HIGH_VALUE_BUCKET = "High Value (50001-100000)"
AMOUNT_BUCKETS = {
    "Micro (0-500)": 500,
    "Small (501-5000)": 5_000,
    "Medium (5001-20000)": 20_000,
    "Large (20001-50000)": 50_000,
    HIGH_VALUE_BUCKET: 100_000,
}
OVERSIZE_BUCKET = "Above 1L"


@dataclass(frozen=True, eq=False)
class CleansingRules:
    """Cleansing rules that callers can override, for example to add an alias."""

    currencies: Aliases = field(default_factory=lambda: CURRENCIES)
    devices: Aliases = field(default_factory=lambda: DEVICES)
    payment_methods: Aliases = field(default_factory=lambda: PAYMENT_METHODS)
    time_formats: Mapping[str, str] = field(default_factory=lambda: TIME_FORMATS)
    max_amount: float = MAX_AMOUNT

    @property
    def method_names(self) -> tuple[str, ...]:
        """All possible payment method values after cleansing."""
        return (*self.payment_methods, OTHER_METHOD)

    @property
    def device_names(self) -> tuple[str, ...]:
        """All possible device type values after cleansing."""
        return (*self.devices, UNKNOWN_DEVICE)


DEFAULT_RULES = CleansingRules()
