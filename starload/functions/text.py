"""Text standardization expressed as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around codes: space, tab, LF, CR, form feed, vertical tab.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

# Referral codes after stripping and upper-casing, and their descriptions.
REFERRAL_DESCRIPTIONS = {
    "OA": "Online Advertising",
    "AM": "Affiliate Marketing",
    "": "None",
}
REFERRAL_FALLBACK = "Unknown"

# A valid address: three LF-separated lines; line 3 is "city, STATE ZIP" with
# exactly one comma and two tokens after it, white space (space, tab, CR,
# form feed, vertical tab) optional around and required between the tokens.
ADDRESS_PATTERN = (
    r"\A([^\n]*)\n([^\n]*)\n([^\n,]*),[ \t\r\f\x0B]*"
    r"([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]+([^ \t\r\f\x0B\n,]+)[ \t\r\f\x0B]*\z"
)


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def decode_referral(raw: Column) -> Column:
    """Strip, upper-case and look up a referral code; NULL stays NULL."""
    code = F.upper(strip_space(raw))
    out = F.when(raw.isNull(), F.lit(None).cast("string"))
    for k, v in REFERRAL_DESCRIPTIONS.items():
        out = out.when(code == k, F.lit(v))
    return out.otherwise(F.lit(REFERRAL_FALLBACK))


def address_is_valid(text: Column) -> Column:
    return F.coalesce(text.rlike(ADDRESS_PATTERN), F.lit(False))


def address_parts(text: Column) -> dict[str, Column]:
    """The five parts of a valid address; NULL for invalid or NULL text.

    ``regexp_extract`` gives an empty string on a miss, so every part is
    guarded by the validity test.
    """
    valid = address_is_valid(text)
    names = ("name", "street_number", "city", "state", "zip")
    return {
        n: F.when(valid, F.regexp_extract(text, ADDRESS_PATTERN, i + 1)) for i, n in enumerate(names)
    }
