"""Parse scraped prices and convert them to US dollars using exact decimal arithmetic."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.exact import integer_divide
from pricelens.functions.text import is_missing
from pricelens.schema import DISCOUNT, MONEY_TYPE, NO_DISCOUNT

US_DOLLAR = "USD"

# Exchange rates in US dollars per unit, keyed by currency token. The first matching token is
# used, so order matters: "C" (Canadian dollars) is checked after the longer tokens.
FIXED_RATES = {
    "EUR": Decimal("1.04"),
    "GBP": Decimal("1.24"),
    "AU": Decimal("0.63"),
    "C": Decimal("0.74"),
    "₹": Decimal("0.01"),
}

# Amounts must be below 10^12, and rates have at most four decimal places.
MAX_INTEGER_DIGITS = 12
RATE_SCALE = 4

# Decimal scale used to multiply amounts. Digits beyond this scale only contribute a carry.
AMOUNT_SCALE = 6

# A valid price has a digit, at most one decimal point and a bounded integer part. The common format is tried first.
_COMMON_PRICE_PATTERN = rf"[^0-9.]*+[0-9][0-9,]{{0,{MAX_INTEGER_DIGITS - 1}}}+"
_GENERAL_PRICE_PATTERN = (
    rf"(?=[^0-9]*+[0-9])[^1-9.]*+(?:[0-9][^0-9.]*+){{0,{MAX_INTEGER_DIGITS}}}+"
)
_VALID_PRICE_PATTERN = (
    rf"\A(?:{_COMMON_PRICE_PATTERN}|{_GENERAL_PRICE_PATTERN})(?:\.[^.]*+)?\z"
)

# A country-specific dollar symbol or currency code, such as "HK $" or "SGD".
_DOLLAR_CURRENCY_PATTERN = r"(?<![A-Za-z])(?:[A-Z]{1,3} ?\$|[A-Z]{2}D(?![A-Za-z]))"


def has_amount(price: Column) -> Column:
    """Check whether the digits and decimal points form a single number below 10^12. Never returns null."""
    return ~is_missing(price) & price.rlike(_VALID_PRICE_PATTERN)


def find_first_token(price: Column, tokens: Sequence[str]) -> Column:
    """Return the first of ``tokens`` that the price contains (case-sensitive), or null if none match."""
    return F.coalesce(
        *[F.when(price.contains(token), token) for token in tokens],
        F.lit(None).cast("string"),
    )


def currency(price: Column) -> Column:
    """Return the price's fixed-rate currency token (default USD), or null if the price can't be parsed."""
    return F.when(
        has_amount(price),
        F.coalesce(find_first_token(price, list(FIXED_RATES)), F.lit(US_DOLLAR)),
    )


def convert_price(price: Column, rate: Column) -> Column:
    """Multiply the amount by ``rate`` exactly and round half up to cents. Return null if there is no amount.

    The amount is parsed by removing everything except digits and decimal points. Commas are therefore
    always treated as thousands separators, and a range such as ``$1.00 to $2.00`` can't be parsed.
    """
    number = F.regexp_replace(price, "[^0-9.]+", "")
    max_length = F.length(F.substring_index(number, ".", 1)) + 1 + AMOUNT_SCALE
    truncated = F.left(number, max_length).cast(
        f"decimal({MAX_INTEGER_DIGITS + AMOUNT_SCALE},{AMOUNT_SCALE})"
    )
    carry = F.when(
        F.length(number) > max_length,
        _compute_carry(F.substr(number, max_length + 1), rate),
    ).otherwise(0)
    return F.round(carry + F.when(has_amount(price), truncated * rate), 2)


def usd_price(price: Column) -> Column:
    """Convert the price to US dollars at the fixed rates, returning null if it can't be parsed."""
    rates = [
        F.when(price.contains(token), F.lit(rate))
        for token, rate in FIXED_RATES.items()
    ]
    return convert_price(price, F.coalesce(*rates, F.lit(Decimal("1.00")))).cast(
        MONEY_TYPE
    )


def misreading(price: Column) -> Column:
    """Return the reason the fixed rules likely misinterpret a parseable price, or null if there is none."""
    detected_currency = currency(price)
    is_non_us_dollar = price.rlike(_DOLLAR_CURRENCY_PATTERN) & ~price.contains("US")
    reason = (
        F.when(price.rlike(r"\A[^0-9]*\p{L}\."), "abbreviation_point")
        .when(price.rlike(r",[0-9]{1,2}[^0-9.,]*\z"), "decimal_comma")
        .when(
            price.rlike(r"[0-9](?=[^0-9]*?[\p{L}\p{Pd}\p{Sc}~/(+])[^0-9]*+[0-9]"),
            "several_numbers",
        )
        .when(
            price.rlike(r"\A[^0-9]*+[1-9][0-9]{0,2}\.[0-9]{3}[^0-9]*+\z"),
            "thousands_point",
        )
        .when(
            (detected_currency == "C") & ~price.rlike(r"CAD|CA? ?\$"),
            "not_canadian_dollars",
        )
        .when(
            (detected_currency == US_DOLLAR)
            & (is_non_us_dollar | ~price.rlike(r"USD|\$")),
            "not_us_dollars",
        )
    )
    return F.when(has_amount(price), reason)


def promotion_label(is_discounted: Column) -> Column:
    """Map a discount flag to the promotion label stored in records."""
    return F.when(is_discounted, DISCOUNT).otherwise(NO_DISCOUNT)


def _compute_carry(excess_digits: Column, rate: Column) -> Column:
    """Use long multiplication to compute the carry that digits beyond ``AMOUNT_SCALE`` add to the product."""
    scaled_rate = (rate * 10**RATE_SCALE).cast("bigint")
    carry = F.aggregate(
        F.reverse(F.split(excess_digits, "")),
        F.lit(0).cast("bigint"),
        lambda acc, digit: integer_divide(
            digit.try_cast("int") * scaled_rate + acc, F.lit(10)
        ),
    )
    return carry.cast("decimal(10,0)") * Decimal(1).scaleb(-AMOUNT_SCALE - RATE_SCALE)
