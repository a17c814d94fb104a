"""Native column expressions for forum text: times, dates, ids, URLs.

Everything here builds a Spark ``Column`` from built-in functions, so it
runs inside whole-stage code generation.  Parsers never raise: text that is
not what it claims to be becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_TIME_RE = r"^(?i)([a-z]{3} \d{1,2}, \d{4}) at (\d{1,2}):(\d{2}) ([ap]m)$"
_DATE_RE = r"^([A-Za-z]{3} \d{1,2}, \d{4})(?!\d)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def forum_date(c: ColumnOrName) -> Column:
    """Leading ``MMM d, yyyy`` of the text as a date; later text is ignored.

    The month abbreviation may be in any case.  Any year with four digits is
    accepted; an impossible day (``Feb 30``) gives null.
    """
    head = F.regexp_extract(_col(c), _DATE_RE, 1)
    return F.try_to_date(F.nullif(head, F.lit("")), "MMM d, yyyy")


def forum_time(c: ColumnOrName) -> Column:
    """``Mar 26, 2018 at 9:48 PM`` as a zone-less timestamp, else null.

    Month and AM/PM may be in any case; 12 AM is hour 0 and 12 PM hour 12.
    The value is built from its parts, so the session time zone never shifts
    it and a daylight-saving gap cannot move it.
    """
    s = F.trim(_col(c))
    day = forum_date(F.regexp_extract(s, _TIME_RE, 1))
    hour = F.regexp_extract(s, _TIME_RE, 2).try_cast("int")
    minute = F.regexp_extract(s, _TIME_RE, 3).try_cast("int")
    pm = F.lower(F.regexp_extract(s, _TIME_RE, 4)) == F.lit("pm")
    ok = hour.between(1, 12) & minute.between(0, 59)
    h24 = (hour % 12) + F.when(pm, 12).otherwise(0)
    return F.when(ok, day.cast("timestamp_ntz")
                  + F.make_dt_interval(F.lit(0), h24, minute, F.lit(0)))


def member_id(c: ColumnOrName) -> Column:
    """Member id from a link ``members/slug.ID/`` (or ``members/ID/``)."""
    raw = F.regexp_extract(_col(c), r"members/(?:[^/]*\.)?(-?\d+)/?", 1)
    return raw.try_cast("bigint")


def thread_id_from_url(c: ColumnOrName) -> Column:
    """Digits after the last ``.`` of the ``threads/slug.ID/`` part."""
    raw = F.regexp_extract(_col(c), r"threads/[^/]*\.(\d+)/", 1)
    return raw.try_cast("bigint")


def post_ref(c: ColumnOrName) -> Column:
    """Digits after ``#post-`` in a permalink, null when there are none."""
    return F.regexp_extract(_col(c), r"#post-(\d+)", 1).try_cast("bigint")


def canonical_thread_url(c: ColumnOrName) -> Column:
    """Base URL of a thread: strip ``/page-N`` (and its ``/``), keep a
    trailing ``/``, reject anything else with null."""
    u = _col(c)
    page = r"/page-\d+/?$"
    return (F.when(u.rlike(page), F.regexp_replace(u, page, "/"))
            .when(u.endswith("/"), u))


def thread_page_url(base: ColumnOrName, page: ColumnOrName) -> Column:
    """URL of page ``page`` of a thread with base URL ``base``."""
    b, p = _col(base), _col(page)
    return F.when(p == 1, b).otherwise(F.concat(b, F.lit("page-"), p.cast("string")))


def unicode_trim(c: ColumnOrName) -> Column:
    """Trim Unicode white space (no-break space, newlines, tabs) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def shorten_location(c: ColumnOrName, width: int = 18) -> Column:
    """Cut a location longer than ``width`` code points for a digest card.

    The cut is at the last plain space whose 0-based index is at most
    ``width`` (keeping the text before it), or after ``width`` characters
    when there is no such space; ``...`` follows.
    """
    s = _col(c)
    before_space = F.regexp_extract(s, r"(?s)^(.{0,%d}) " % width, 1)
    has_space = F.substring(s, 1, width + 1).contains(" ")
    cut = F.when(has_space, before_space).otherwise(F.substring(s, 1, width))
    return F.when(F.char_length(s) <= width, s).otherwise(F.concat(cut, F.lit("...")))


def collapse_blank_lines(c: ColumnOrName) -> Column:
    """Collapse runs of blank lines and ``<br/>`` lines, to a fixed point.

    Three newlines become two; three ``<br/>`` joined by a newline and four
    spaces become two so joined; then three joined by a bare newline become
    two.  Each rule is applied as one regular expression over whole runs,
    which reaches the same fixed point as repeating the pairwise rewrite.
    """
    s = _col(c)
    s = F.regexp_replace(s, r"\n{3,}", "\n\n")
    s = F.regexp_replace(s, r"<br/>(?:\n    <br/>){2,}", "<br/>\n    <br/>")
    s = F.regexp_replace(s, r"<br/>(?:\n<br/>){2,}", "<br/>\n<br/>")
    return s


def member_slug(name: ColumnOrName) -> Column:
    """Profile slug of a member name: lower case, spaces as hyphens."""
    return F.replace(F.lower(_col(name)), F.lit(" "), F.lit("-"))


def escaped(text: Column) -> Column:
    """Plain text as markup, also between double quotes."""
    for mark, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(mark), F.lit(name))
    return text
