"""UTC day and text renderings of timestamps that ignore the session zone.

Spark renders and truncates timestamps in the session time zone.  These
expressions work from ``unix_micros`` instead, so a UTC day or a UTC text is
the same whatever zone a caller's session uses, and they stay ordinary
Catalyst expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    # Without the part of the day the division is exact, also for instants far from 1970.
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, plus the fraction of a second.

    The fraction is left out when zero, written with three digits when it is
    a whole number of milliseconds and with six otherwise, which is how a
    warehouse casts a timestamp to text.  The ``+00`` zone suffix is not
    included.
    """
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(of_day / F.lit(MICROS_PER_SECOND)).cast("int")
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND)).cast("int")
    clock = F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(ts).cast("string"),
        F.floor(seconds / 3600).cast("int"),
        F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds, F.lit(60)),
    )
    fraction_text = (
        F.when(fraction == 0, F.lit(""))
        .when(F.pmod(fraction, F.lit(1000)) == 0, F.format_string(".%03d", (fraction / 1000).cast("int")))
        .otherwise(F.format_string(".%06d", fraction))
    )
    return F.when(micros.isNotNull(), F.concat(clock, fraction_text))
