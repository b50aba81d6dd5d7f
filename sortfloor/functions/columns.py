"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from built-in Spark functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: str | Column) -> Column:
    """Enum standardisation: upper case, spaces trimmed."""
    return F.upper(F.trim(col(c)))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def parse_iso_utc(c: str | Column) -> Column:
    """ISO-8601 UTC text, with or without fractions (``2025-08-18T07:35:12.204Z``), to a timestamp.

    ``NaT``, empty or malformed text gives NULL instead of an error.  Text
    that is marked as UTC goes through Spark's native string-to-timestamp
    cast, which is several times cheaper per row than a pattern formatter.
    """
    text = col(c)
    utc = text.endswith("Z") | text.endswith("+00:00")
    shaped = utc & (F.substring(text, 11, 1) == "T")
    return F.when(shaped, text.try_cast("timestamp"))


def utc_date_of_text(text: str | Column, parsed: Column) -> Column:
    """UTC calendar date of a parsed ISO time, taken from the text itself.

    The first ten characters of a valid ISO-8601 UTC time are its UTC date,
    which keeps the result independent of the session time zone.
    """
    return F.when(parsed.isNotNull(), F.to_date(F.substring(col(text), 1, 10)))


def week_start(date_col: str | Column) -> Column:
    """Monday on or before the date (``dayofweek`` is 1 on Sunday)."""
    d = col(date_col)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, NULL when the divisor is 0 or NULL."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


def share(cond: Column) -> Column:
    """Aggregate: share of rows for which ``cond`` is true, as a double."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def radial_zone(ratio: Column) -> Column:
    """Zone of a die by its unrounded normalised radius."""
    return (F.when(ratio < 0.35, "Center").when(ratio < 0.65, "Inner")
            .when(ratio < 0.82, "Outer").otherwise("Edge"))


def ring_of(r_norm: Column) -> Column:
    """Ring 0-3 on the rounded normalised radius; NULL radius is ring 3."""
    return (F.when(r_norm < 0.35, 0).when(r_norm < 0.65, 1)
            .when(r_norm < 0.82, 2).otherwise(3))


def sector_of(theta: Column) -> Column:
    """One of eight 45-degree sectors of the angle in (-pi, pi]."""
    return F.least(F.lit(7), F.floor((theta + F.lit(math.pi)) / F.lit(math.pi / 4)).cast("int"))


# Probable cause shown for each wafer-map pattern class; every other class
# shows the last text.
LIKELY_CAUSES = (
    (("Edge-Ring", "Edge-Loc"), "Probe contact / edge process (planarity, bevel etch)"),
    (("Center",), "Center process non-uniformity (CMP, implant, deposition)"),
    (("Donut",), "Radial process ring (spin coat, thermal)"),
    (("Scratch",), "Mechanical handling scratch"),
    (("Loc",), "Localized defect cluster (particle, reticle)"),
    (("Random",), "Elevated random defectivity"),
    (("Near-full",), "Gross wafer failure"),
)
NO_PATTERN_CAUSE = "No systematic pattern"


def likely_cause(pattern_class: str | Column) -> Column:
    c = col(pattern_class)
    out = None
    for classes, cause in LIKELY_CAUSES:
        cond = c.isin(*classes)
        out = F.when(cond, cause) if out is None else out.when(cond, cause)
    return out.otherwise(NO_PATTERN_CAUSE)


def period_tag(date_col: str | Column, start: str, end: str,
               labels: tuple[str, str, str] = ("1-Pre-Event", "2-During Event", "3-Post-Event")) -> Column:
    """Tag a date as before, inside (inclusive) or after an event window."""
    d = col(date_col)
    return (F.when(d < F.lit(start).cast("date"), labels[0])
            .when(d <= F.lit(end).cast("date"), labels[1])
            .otherwise(labels[2]))


def dollar_text(amount: Column) -> Column:
    """``$`` then the amount with comma thousands and two decimals."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def cpk(value: Column, lsl: Column, usl: Column, std: Column) -> Column:
    """Process capability of one measurement against its limits.

    Two-sided when both limits exist and lsl < usl; otherwise the upper
    limit alone when present (this also covers lsl >= usl), else the lower.
    """
    s3 = F.lit(3.0) * F.nullif(std, F.lit(0.0))
    upper = (usl - value) / s3
    lower = (value - lsl) / s3
    return (F.when(lsl.isNotNull() & usl.isNotNull() & (lsl < usl), F.least(upper, lower))
            .when(usl.isNotNull(), upper)
            .when(lsl.isNotNull(), lower))
