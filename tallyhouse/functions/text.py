"""Text normalization and value labeling expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    concat,
    concat_ws,
    initcap,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    replace,
    substr,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

from tallyhouse.rules import (
    DEFAULT_RULES,
    OTHER_METHOD,
    UNKNOWN_DEVICE,
    Aliases,
    CleansingRules,
)


def title_case(text: Column | str) -> Column:
    """Trim surrounding spaces and capitalize each space-separated word."""
    text = trim(text)
    # ``initcap`` is slow, and a single ASCII word does not need its Unicode handling.
    is_ascii_word = (octet_length(text) == char_length(text)) & ~text.contains(" ")
    capitalized = concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
    return when(is_ascii_word, capitalized).otherwise(initcap(text))


def resolve_alias(text: Column, aliases: Aliases) -> Column:
    """Map ``text`` to its canonical value, or null if it is not a known alias."""
    mapping = {
        alias: canonical
        for canonical, variants in aliases.items()
        for alias in variants
    }
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup, text)


def normalize_currency(
    raw: Column | str, rules: CleansingRules = DEFAULT_RULES
) -> Column:
    """Normalize the currency code. Unmapped values pass through uppercased; null stays null."""
    cleaned = upper(trim(raw))
    return coalesce(resolve_alias(cleaned, rules.currencies), cleaned)


def normalize_method(
    raw: Column | str, rules: CleansingRules = DEFAULT_RULES
) -> Column:
    """Normalize the payment method, treating underscores and hyphens as spaces. Never null."""
    for separator in "_-":
        raw = replace(raw, lit(separator), lit(" "))
    method = resolve_alias(lower(trim(raw)), rules.payment_methods)
    return coalesce(method, lit(OTHER_METHOD))


def normalize_device(
    raw: Column | str, rules: CleansingRules = DEFAULT_RULES
) -> Column:
    """Normalize the device type. Null and unmapped values become ``UNKNOWN_DEVICE``."""
    return coalesce(resolve_alias(lower(trim(raw)), rules.devices), lit(UNKNOWN_DEVICE))


def band_label(
    value: Column, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose upper bound is at least ``value``, else ``default``."""
    bands = (when(value <= bound, label) for label, bound in upper_bounds.items())
    return coalesce(*bands, lit(default))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
