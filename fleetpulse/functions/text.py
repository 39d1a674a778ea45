"""Tidying identifiers and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.settings import Labels

QR_CODE_LENGTH = 6

_WHITESPACE_CLASS = r"\p{IsWhite_Space}"
_CASED_LETTER_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip_nonprintable(text: Column) -> Column:
    """Remove control, format and separator characters other than the plain space."""
    return F.regexp_replace(text, r"[\p{C}\p{Z}&&[^ ]]", "")


def strip_whitespace(text: Column, *, also: str = "") -> Column:
    """Remove outer Unicode white space and the regex class ``also``; ``trim`` knows only the plain space."""
    space = f"[{_WHITESPACE_CLASS}{also}]"
    # The look-behind keeps a long inner run of spaces from being rescanned at each of them.
    return F.regexp_replace(text, rf"\A{space}++|(?<!{space}){space}++\z", "")


def capitalize_words(text: Column) -> Column:
    """Title-case every character that does not follow a cased one; ``initcap`` looks only for spaces."""

    def capitalized(run: Column) -> Column:
        return F.concat(F.initcap(run.substr(1, 1)), F.substr(run, F.lit(2)))

    runs = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_LETTER_CLASS}]+|[^{_CASED_LETTER_CLASS}]+"), 0
    )
    return F.array_join(F.transform(runs, capitalized), "")


def normalize_serial(serial: Column) -> Column:
    """A serial without the usual slips of typing it in: outer spaces and lower-case ASCII."""
    return F.translate(
        F.trim(serial), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )


def qr_code(serial: Column) -> Column:
    """The end of a serial, as printed on the sensor's sticker."""
    return F.right(serial, F.lit(QR_CODE_LENGTH))


def build_position_url(position_id: Column, base: str) -> Column:
    """The address of a position's page in the web application."""
    return F.concat(
        F.lit(f"{base.rstrip('/')}/positions/"),
        position_id.cast("string"),
        F.lit("?tab=global"),
    )


def has_letter(text: Column) -> Column:
    """Whether ``text`` has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def format_firmware_name(firmware: Column, labels: Labels) -> Column:
    """The firmware as reported, or "undefined" if it lacks the letters of a real name."""
    return F.when(has_letter(firmware), firmware).otherwise(labels.undefined)


def format_yes_no(condition: Column, labels: Labels) -> Column:
    """A condition as display text. Null reads as no."""
    return F.when(condition, labels.yes).otherwise(labels.no)
