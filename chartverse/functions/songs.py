"""Column expressions for song identifiers and chart dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    pmod,
    replace,
    sequence,
    substring_index,
    weekday,
    when,
)

from chartverse.functions.text import strip_text

# Separators between the primary artist and featured artists, applied in this order.
FEATURED_ARTIST_SEPARATORS = (" x ", "featuring", " duet ", " with ")

# The start of the year in which the charts began.
FIRST_CHART_DATE = date(1959, 1, 1)


def primary_artist(
    credit: Column, separators: Sequence[str] = FEATURED_ARTIST_SEPARATORS
) -> Column:
    """The lower-case lead artist of a credit such as `Ann Duet With Bo`."""
    artist = lower(credit)
    for separator in separators:
        artist = substring_index(artist, separator, 1)
    return replace(strip_text(artist), lit("\n"))


def song_key(title: Column, artist: Column) -> Column:
    """Build the lookup key for a song's lyrics. Hyphens in names can cause key collisions."""
    return concat(title, lit("-"), artist)


def year_and_decade(date_col: Column) -> tuple[Column, Column]:
    """Return the year of `date_col` and the first year of its decade."""
    year = F.year(date_col)
    return year, year - pmod(year, lit(10))


def iso_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null for invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def _get_calendar_bounds(as_of: date, first_date: date) -> tuple[date, date]:
    latest = as_of - timedelta(days=as_of.weekday() + 2)
    weeks_back = max(0, (latest - first_date).days // 7 + 1)
    return latest - timedelta(weeks=weeks_back), latest


def chart_calendar(as_of: date, first_date: date = FIRST_CHART_DATE) -> Column:
    """Return weekly chart dates, from the Saturday before `first_date` to the Saturday before `as_of`'s week."""
    earliest, latest = _get_calendar_bounds(as_of, first_date)
    return sequence(lit(earliest), lit(latest), expr("INTERVAL 7 DAYS"))


def is_chart_date(
    date_col: Column, as_of: date, first_date: date = FIRST_CHART_DATE
) -> Column:
    """Check whether `date_col` is in `chart_calendar`. The range predicate can be pushed down to the scan."""
    earliest, latest = _get_calendar_bounds(as_of, first_date)
    return date_col.between(earliest, latest) & (weekday(date_col) == latest.weekday())
