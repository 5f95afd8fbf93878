"""Parse dates in common formats and write other dates in the same format."""

from datetime import date

import regex

MONTHS = """
    January February March April May June July August September October November December
""".split()

_YEAR = r"(?P<year>[0-9]{4})"
_DAY = r"(?P<day>[0-9]{1,2})"
_MONTH_NAME = f"(?P<month>{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
# Formats are tried in order, so ambiguous slash-separated dates are parsed as month-first.
_DATE_FORMATS = [
    rf"{_YEAR}-(?P<month>[0-9]{{2}})-{_DAY}",
    rf"(?P<month>0?[1-9]|1[0-2])/{_DAY}/{_YEAR}",
    rf"{_DAY}[./-](?P<month>[0-9]{{1,2}})[./-]{_YEAR}",
    rf"{_DAY} {_MONTH_NAME} {_YEAR}",
    rf"{_MONTH_NAME} {_DAY}, {_YEAR}",
]
DATE_PATTERN = regex.compile(rf"\b(?:{'|'.join(_DATE_FORMATS)})\b")


def parse_date(date_str: str) -> date | None:
    """Parse a string matching `DATE_PATTERN`, returning None if it is not a valid calendar date."""
    year, month, day = DATE_PATTERN.fullmatch(date_str).group("year", "month", "day")
    if month.isalpha():
        month = 1 + [name[:3] for name in MONTHS].index(month[:3])
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def format_date_like(value: date, template: str) -> str:
    """Format a date with the field order, separators and month style of a `DATE_PATTERN` match."""
    match = DATE_PATTERN.fullmatch(template)
    width = min(len(match["day"]), len(match["month"]))
    replacements = {
        "year": f"{value.year:04}",
        "month": f"{value.month:0{width}}",
        "day": f"{value.day:0{width}}",
    }
    if match["month"].isalpha():
        month_name = MONTHS[value.month - 1]
        replacements.update(
            month=month_name if match["month"] in MONTHS else month_name[:3],
            day=str(value.day),
        )
    for field in sorted(replacements, key=match.start, reverse=True):
        template = (
            template[: match.start(field)]
            + replacements[field]
            + template[match.end(field) :]
        )
    return template


def list_days_in_year(year: int) -> list[date]:
    """Return every date in `year`, from 1 January to 31 December."""
    first = date(year, 1, 1).toordinal()
    last = date(year, 12, 31).toordinal()
    return [date.fromordinal(ordinal) for ordinal in range(first, last + 1)]
