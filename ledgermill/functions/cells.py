"""Expressions for a worksheet row's `cells`, an array of struct<v, fill> starting at column A."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.money import LINE_AMOUNT_TYPE
from ledgermill.functions.text import empty_to_null, is_full_match, or_empty
from ledgermill.vocabulary import MARK_COLOURS, SUMMARY_KEYWORDS

NUMBER_PATTERN = r"-?[0-9]{1,15}(\.[0-9]+)?"


def cell_text(index: Column | int) -> Column:
    """Return the cell text at a 0-based index, or null if the cell is empty or missing."""
    return empty_to_null(F.get("cells", index)["v"])


def header_index(headers: Column | str, header: Column | str) -> Column:
    """Return the 0-based index of the first exact match for `header`, or -1 if not found."""
    return (F.array_position(headers, header) - 1).cast("int")


def last_non_empty_position(texts: Column) -> Column:
    """Return the 1-based position of the last non-empty string, or null if there is none."""
    return F.array_max(
        F.transform(texts, lambda text, index: F.when(text != "", index + 1))
    )


def parse_number(text: Column) -> Column:
    """Parse a plain decimal, rounded to cents. Other input, even a padded number, returns null."""
    return F.when(is_full_match(text, NUMBER_PATTERN), text).cast(LINE_AMOUNT_TYPE)


def has_summary_keyword(text: Column) -> Column:
    """Return whether the text contains a subtotal keyword (false for null)."""
    return or_empty(text).rlike("|".join(SUMMARY_KEYWORDS))


@dataclass(frozen=True)
class ColourRule:
    """Rule for excluding lines from booking based on cell fill colour.

    Checks the cell at `position`, regardless of its header. By default a marker colour may match
    anywhere in the ARGB code, which also matches red (FFFF0000); `strict` compares the RGB part.
    """

    position: int = 5
    strict: bool = False

    def fill(self) -> Column:
        """Return the fill colour of the cell at `position`."""
        return F.get("cells", self.position)["fill"]

    def marks(self, fill: Column) -> Column:
        """Return whether the fill matches a marker colour (false for null)."""
        colours = "|".join(MARK_COLOURS.values())
        end_anchor = r"\z" if self.strict else ""
        return fill.isNotNull() & fill.rlike(f"(?i)({colours}){end_anchor}")

    def is_marked(self) -> Column:
        """Return whether the row is marked for exclusion."""
        return self.marks(self.fill())


DEFAULT_COLOUR_RULE = ColourRule()
