"""Expressions for parsing manually entered invoice numbers, lists and ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.text import is_full_match

INVOICE_NUMBER_TYPE = "decimal(20,0)"
ITEM_SEPARATORS = "、,/"
NUMBER_PATTERN = "[0-9]{1,20}"
ITEM_PATTERN = f"{NUMBER_PATTERN}(-{NUMBER_PATTERN})?"
# Larger ranges are treated as data entry errors.
MAX_RANGE_SIZE = 1000


def parse_ranges(invoice_no: Column) -> Column:
    """Parse each listed item into a struct<first, last>, with both fields null if malformed."""
    # Normalize separators: splitting on anything but one literal character compiles a regex per row.
    normalized = F.translate(invoice_no, ITEM_SEPARATORS, "," * len(ITEM_SEPARATORS))
    items = F.transform(F.split(normalized, ","), _validate_item)
    # Fast path: most lines contain a single number and need no splitting.
    is_single = is_full_match(invoice_no, NUMBER_PATTERN)
    single_range = _range_struct(invoice_no, invoice_no)
    return F.when(is_single, F.array(single_range)).otherwise(
        F.transform(items, _parse_item_range)
    )


def validate_ranges(ranges: Column) -> Column:
    """Return the output of `parse_ranges` if every range has a valid size, otherwise null."""

    def has_valid_size(item: Column) -> Column:
        return (item["last"] - item["first"]).between(0, MAX_RANGE_SIZE - 1)

    return F.when(F.forall(ranges, has_valid_size), ranges)


def expand_ranges(ranges: Column) -> Column:
    """Expand the output of `validate_ranges` into an array of distinct invoice numbers."""

    def expand_range(item: Column) -> Column:
        offsets = F.sequence(F.lit(0), (item["last"] - item["first"]).cast("int"))
        return F.transform(
            offsets, lambda offset: (item["first"] + offset).cast(INVOICE_NUMBER_TYPE)
        )

    numbers = F.flatten(F.transform(ranges, expand_range))
    return F.when(F.array_size(ranges) > 1, F.array_distinct(numbers)).otherwise(
        numbers
    )


def _validate_item(item: Column) -> Column:
    return F.when(is_full_match(F.trim(item), ITEM_PATTERN), F.trim(item))


def _parse_item_range(item: Column) -> Column:
    """Parse a range, completing an abbreviated end from its start: 00012345-47 ends at 00012347."""
    first = F.substring_index(item, "-", 1)
    suffix = F.substring_index(item, "-", -1)
    return _range_struct(
        first, F.concat(F.left(first, F.length(first) - F.length(suffix)), suffix)
    )


def _range_struct(first: Column, last: Column) -> Column:
    return F.struct(
        first.cast(INVOICE_NUMBER_TYPE).alias("first"),
        last.cast(INVOICE_NUMBER_TYPE).alias("last"),
    )
