"""Store settings pivoted into receipt-header fields, and per-store overrides.

Settings arrive as ``(store, field_id, field_value)`` rows. One ``groupBy``
on the store with one conditional ``max`` per field turns them into columns;
unlike ``pivot`` it needs no extra pass to find the pivot values, and field
ids match exactly (case and blanks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.profiles import STANDARD, Profile

# Header column and the setting that fills it.
HEADER_COLUMNS = (
    ("title", "COMP_TITLE"), ("street", "COMP_STREET"), ("city", "COMP_CITY"),
    ("prov", "COMP_PROV"), ("postcode", "COMP_POS"), ("phone_area", "COMP_PHONE_AREA"),
    ("phone_num", "COMP_PHONE_NUM"),
)
HOMEPAGE_KEY, HOMEPAGE_OVERRIDE_KEY = "COMP_HOMEPAGE", "STANDARD_TC1"

HEADER_NAMES = tuple(c for c, _ in HEADER_COLUMNS) + ("tax_number", "homepage")


def _setting(key: str):
    return F.max(F.when(F.col("field_id") == key, F.col("field_value")))


def store_header(system_parm: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """One row per store with the receipt-header fields.

    The homepage is the ``STANDARD_TC1`` value where that setting exists and
    is not NULL (for profiles that use it), else ``COMP_HOMEPAGE``.
    """
    homepage = (F.coalesce(_setting(HOMEPAGE_OVERRIDE_KEY), _setting(HOMEPAGE_KEY))
                if profile.tc1_homepage else _setting(HOMEPAGE_KEY))
    return system_parm.groupBy("store").agg(
        *[_setting(key).alias(name) for name, key in HEADER_COLUMNS],
        _setting(profile.tax_number_key).alias("tax_number"),
        homepage.alias("homepage"),
    )


def store_overrides(system_parm: DataFrame, overrides: DataFrame) -> DataFrame:
    """Extra title fields ``title1, title2`` from a caller-supplied table.

    ``overrides`` holds ``store, title1, title2``; stores it does not name
    get NULLs. Matching is exact on the store code.
    """
    stores = system_parm.select("store").distinct()
    return stores.join(overrides.select("store", "title1", "title2"), "store", "left")
