"""Column functions for cleaning registry text.

Every function takes and returns a Spark ``Column`` built from built-in
expressions only, so the work stays inside whole-stage code generation and
Catalyst can fold constants (for example a search query) at plan time.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by the registry's trim, the set JavaScript's
# String.prototype.trim uses: U+0009-000D, 0020, 00A0, 1680, 2000-200A,
# 2028, 2029, 202F, 205F, 3000 and FEFF.
JS_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a Java regular-expression class body.
JS_WHITESPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)

# A Hangul syllable is written with the letters of its number: 21 vowels for
# each of 19 first consonants, and 28 endings (the first is none) for each vowel.
HANGUL_FIRST = "".join(map(chr, range(0x1100, 0x1113)))
HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
HANGUL_ENDINGS = "".join(map(chr, range(0x11A8, 0x11C3)))

# The registry's loose e-mail rule: no white space or '@' in the three parts.
_EMAIL_PART = rf"[^{JS_WHITESPACE_CLASS}@]+"
LOOSE_EMAIL_PATTERN = rf"\A{_EMAIL_PART}@{_EMAIL_PART}\.{_EMAIL_PART}\z"

# The HTML standard's pattern for <input type="email">.
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
FORM_EMAIL_PATTERN = (
    r"\A[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@" + _LABEL + r"(?:\." + _LABEL + r")*\z"
)

# ASCII white space stripped by an HTML input before checking its value.
HTML_WHITESPACE = "\t\n\f\r "

# The three statuses the entry form offers, and the badge each one shows.
STATUS_SEVERITY = {"ATIVO": "ok", "PENDENTE": "warn", "BLOQUEADO": "bad"}
FORM_STATUSES = ["ATIVO", "PENDENTE", "BLOQUEADO"]


@cache
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """How characters fold: those with one counterpart, then those dropped; the counterparts; and those that become several.

    Taken from the Unicode tables: canonical decomposition without the
    characters that have the Diacritic property. Ideographs and Hangul syllables
    from U+3400 to U+F8FF are left out, as is all from U+30000 on, where none has
    a table entry.
    """
    chars = "".join(map(chr, [*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x30000)]))
    dropped = set(regex.findall(r"\p{Diacritic}", chars))
    single, several = {}, {}
    for ch in chars:
        plain = unicodedata.normalize("NFD", ch)
        if plain == ch:
            continue
        plain = "".join(c for c in plain if c not in dropped)
        if not plain:
            dropped.add(ch)
        elif len(plain) > 1:
            several[ch] = plain
        elif ch not in dropped:
            single[ch] = plain
    return "".join(single) + "".join(sorted(dropped)), "".join(single.values()), several


def col_or_name(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """The value, or '' when null."""
    return F.coalesce(col_or_name(c), F.lit(""))


def js_trim(c: Column | str) -> Column:
    """Trim JavaScript white space from both ends."""
    return F.btrim(col_or_name(c), F.lit(JS_WHITESPACE))


def strip_line_breaks(c: Column | str) -> Column:
    """Drop every CR and LF, as a single-line form field does."""
    return F.translate(col_or_name(c), "\r\n", "")


def digits_only(c: Column | str) -> Column:
    """Keep ASCII digits 0-9 in order; null gives ''."""
    return F.regexp_replace(blank_if_null(c), "[^0-9]", "")


def cpf_ok(c: Column | str) -> Column:
    """True when exactly eleven ASCII digits remain."""
    return F.length(digits_only(c)) == 11


def check_email(c: Column | str) -> Column:
    """True when the trimmed value is X@X.X with no white space or extra '@'."""
    return F.coalesce(js_trim(col_or_name(c)).rlike(LOOSE_EMAIL_PATTERN), F.lit(False))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Trimmed, non-empty parts joined by one space, first name first."""
    a = F.nullif(js_trim(blank_if_null(first)), F.lit(""))
    b = F.nullif(js_trim(blank_if_null(last)), F.lit(""))
    return F.concat_ws(" ", a, b)


def normalize_status(c: Column | str) -> Column:
    """'' becomes ATIVO; anything else is upper-cased and left untrimmed."""
    v = blank_if_null(c)
    return F.when(v == "", F.lit("ATIVO")).otherwise(F.upper(v))


def status_label(c: Column | str) -> Column:
    """The status upper-cased (full case mapping), not trimmed."""
    return F.upper(blank_if_null(c))


def status_severity(label: Column | str) -> Column:
    """Badge severity of an upper-cased status label; null for anything else."""
    lab = col_or_name(label)
    expr = None
    for status, severity in STATUS_SEVERITY.items():
        expr = (F.when(lab == status, F.lit(severity)) if expr is None
                else expr.when(lab == status, F.lit(severity)))
    return expr


def clean_birth_date(c: Column | str) -> Column:
    """The value when it is a real yyyy-MM-dd date with year 0001-9999, else ''."""
    v = blank_if_null(c)
    shaped = v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.substring(v, 1, 4) != "0000")
    real = F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return F.when(shaped & real, v).otherwise(F.lit(""))


def _in_letters(c: Column) -> Column:
    """A text whose Hangul syllables and two-part letters are written out, character by character."""
    several = fold_tables()[2]
    parts = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])

    def written(ch: Column) -> Column:
        at = F.ascii(ch) - 0xAC00
        syllable = F.concat(F.substring(F.lit(HANGUL_FIRST), F.floor(at / 588).cast("int") + 1, F.lit(1)),
                            F.substring(F.lit(HANGUL_VOWELS), F.floor(at % 588 / 28).cast("int") + 1, F.lit(1)),
                            F.when(at % 28 > 0, F.substring(F.lit(HANGUL_ENDINGS), at % 28, F.lit(1))).otherwise(""))
        return F.when(ch.between("\uac00", "\ud7a3"), syllable).otherwise(F.coalesce(F.element_at(parts, ch), ch))

    # One range is quick to test; Latin, Greek and Cyrillic letters lie below the first that becomes several.
    return F.when(c.rlike(f"[^\\x00-{chr(ord(min(several)) - 1)}]"), F.array_join(F.transform(F.split(c, ""), written), "")).otherwise(c)


def fold_text(c: Column | str) -> Column:
    """Accent- and case-blind search key: trim, lower-case, decompose, drop diacritics."""
    source, target, _ = fold_tables()
    lowered = F.lower(js_trim(blank_if_null(c)))
    # Most texts hold none of the characters that fold: in ASCII these are ^ and ` alone.
    return F.when(lowered.rlike(r"[^\x00-\x5D\x5F\x61-\x7F]"), F.translate(_in_letters(lowered), source, target)).otherwise(lowered)


def fold_python(text: str | None) -> str:
    """The same fold for a driver-side literal such as a search query."""
    return regex.sub(r"\p{Diacritic}", "", unicodedata.normalize("NFD", (text or "").strip(JS_WHITESPACE).lower()))


def html_escape(c: Column | str) -> Column:
    """Replace & first, then < > " ' by their HTML entities."""
    v = col_or_name(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#039;")):
        v = F.replace(v, F.lit(raw), F.lit(entity))
    return v


def html_trim(c: Column | str) -> Column:
    """Strip the ASCII white space an HTML input ignores at both ends."""
    return F.btrim(col_or_name(c), F.lit(HTML_WHITESPACE))


def form_email_ok(c: Column | str) -> Column:
    """True when the value passes the entry form's e-mail pattern."""
    return F.coalesce(html_trim(blank_if_null(c)).rlike(FORM_EMAIL_PATTERN), F.lit(False))


def bad_recipient(c: Column | str) -> Column:
    """An address that cannot go into a To header: empty or with , ; < > \" CR LF."""
    v = blank_if_null(c)
    return (v == "") | v.rlike("[\r\n,;<>\"]")


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp shifted so that formatting it in the session zone shows UTC wall time."""
    return F.to_utc_timestamp(col_or_name(ts), F.current_timezone())
