"""Extract listing fields from the title and bullets of a product card."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import SPACE, WORD, null_if_empty, strip, remove_phrase

# A title starts with the brand (matched non-greedily), followed by a one- or two-word model.
TITLE_PATTERN = rf"\A([^\n]*?){SPACE}+({WORD}+{SPACE}*{WORD}*){SPACE}"

# Patterns for a memory size and for a phone's first bullet, such as "8 GB RAM | 128 GB ROM".
SIZE_PATTERN = f"[0-9]+{SPACE}*GB"
PHONE_MEMORY_PATTERN = (
    rf"\A({SIZE_PATTERN})?{SPACE}*RAM{SPACE}*\|?{SPACE}*({SIZE_PATTERN})?{SPACE}*ROM"
)

# A laptop card lists processor, RAM, operating system and storage, in this order.
MIN_LAPTOP_BULLETS = 4


def title_fields(title: Column) -> dict[str, Column]:
    """Extract ``brand`` and ``model``. Both are null if the title doesn't match ``TITLE_PATTERN``."""
    matched_title = F.when(title.rlike(TITLE_PATTERN), title)
    return {
        "brand": strip(F.regexp_extract(matched_title, TITLE_PATTERN, 1)),
        "model": strip(F.regexp_extract(matched_title, TITLE_PATTERN, 2)),
    }


def bullet_fields(category: Column, bullets: Column) -> dict[str, Column]:
    """Extract ``processor``, ``ram`` and ``storage`` by category. Unknown categories use the tablet rules."""
    phone = _extract_phone_fields(bullets)
    laptop = _extract_laptop_fields(bullets)
    tablet = _extract_tablet_fields(bullets)
    is_phone = category == "smartphones"
    is_laptop = category == "laptops"
    return {
        name: strip(
            F.when(is_phone, phone[name])
            .when(is_laptop, laptop[name])
            .otherwise(tablet[name])
        )
        for name in ("processor", "ram", "storage")
    }


def card_rejection_reason(category: Column, title: Column, bullets: Column) -> Column:
    """Return the reason a card is rejected as a listing, or null if it is valid."""
    return (
        F.when(title.isNull(), "no_title")
        .when(F.size(bullets) == 0, "no_bullets")
        .when(
            (category == "laptops") & (F.size(bullets) < MIN_LAPTOP_BULLETS),
            "too_few_bullets",
        )
    )


def _extract_phone_fields(bullets: Column) -> dict[str, Column]:
    memory = F.get(bullets, 0)
    return {
        "processor": remove_phrase(_find_processor_bullet(bullets), "Processor"),
        "ram": null_if_empty(F.regexp_extract(memory, PHONE_MEMORY_PATTERN, 1)),
        "storage": null_if_empty(F.regexp_extract(memory, PHONE_MEMORY_PATTERN, 2)),
    }


def _extract_laptop_fields(bullets: Column) -> dict[str, Column]:
    leading_size_pattern = F.lit(rf"\A{SIZE_PATTERN}")
    return {
        "processor": F.get(bullets, 0),
        "ram": F.regexp_substr(F.get(bullets, 1), leading_size_pattern),
        "storage": F.regexp_substr(F.get(bullets, 3), leading_size_pattern),
    }


def _extract_tablet_fields(bullets: Column) -> dict[str, Column]:
    memory = F.split(F.get(bullets, 0), r"\|")
    return {
        "processor": remove_phrase(_find_processor_bullet(bullets), "Processor:"),
        "ram": remove_phrase(
            _find_last_match(memory, lambda part: part.contains("RAM")), "RAM"
        ),
        "storage": remove_phrase(
            _find_last_match(
                memory, lambda part: part.contains("ROM") & ~part.contains("RAM")
            ),
            "ROM",
        ),
    }


def _find_processor_bullet(bullets: Column) -> Column:
    return _find_last_match(bullets, lambda bullet: bullet.contains("Processor"))


def _find_last_match(texts: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.try_element_at(F.filter(texts, predicate), F.lit(-1))
